"""Operators for preparing text corpora: archives, quality, duplicates, tokens and packing.

Each module holds one operator with a general DataFrame interface;
``pingcast.llm.queries`` applies them to whole tables. Nothing outside this
subpackage imports it.
"""
