"""Structured Streaming drivers: triggers, fan-out sinks and stream pipelines."""
