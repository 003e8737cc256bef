"""Runnable jobs over a folder of tables.

Each job takes a ``SparkSession`` and the folder holding the input tables
(one Parquet dataset per table, named ``<table>.parquet``) and returns its
result as a DataFrame. Batch jobs return a lazy plan; stream jobs run their
streaming query to completion over the messages available now and return
the table their sink wrote. Intermediate and sink tables go under the
session's work root (see ``pingcast.session``).
"""
