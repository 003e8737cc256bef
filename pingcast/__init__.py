"""pingcast: geo-marketing message processing on Apache Spark.

The library decodes JSON messages from topic envelopes, cleans and
deduplicates client GPS pings, matches them to nearby ad campaigns with a
grid-based distance join, and delivers active restaurant campaigns to their
subscribers. Every transformation is a DataFrame-to-DataFrame function that
works on batch tables and on Structured Streaming alike; sources and sinks
sit at the edges (``pingcast.sources``), streaming drivers in
``pingcast.streaming`` and runnable jobs over a folder of tables in
``pingcast.plans``.
"""

__version__ = "0.1.0"
