"""Micro-batch sinks for ``foreachBatch`` handlers such as ``pipelines.delivery``.

Each returns a callable ``(batch_df, batch_id) -> None``.
"""

from pyspark.sql import DataFrame

from pingcast.sources.jdbc import JdbcConnection, append_table
from pingcast.sources.tables import write_batch
from pingcast.sources.topics import TopicConnection, write_topic
from pingcast.streaming.runner import BatchSink


def jdbc_sink(conn: JdbcConnection, table: str, num_connections: int | None = None) -> BatchSink:
    """Append each micro-batch to a database table (at least once per batch)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_table(batch, conn, table, num_connections)

    return sink


def topic_sink(conn: TopicConnection, topic: str) -> BatchSink:
    """Publish each micro-batch's ``key`` and ``value`` rows to a topic (at least once)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_topic(batch, conn, topic)

    return sink


def files_sink(path: str) -> BatchSink:
    """Write each micro-batch to its own folder of a Parquet table (exactly once per batch id)."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)

    return sink
