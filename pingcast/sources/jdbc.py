"""Relational tables over JDBC."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcConnection:
    """Database URL and login. The password never appears in ``repr``."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    driver: str | None = "org.postgresql.Driver"

    def options(self) -> dict[str, str]:
        opts = {"url": self.url}
        if self.driver:
            opts["driver"] = self.driver
        if self.user is not None:
            opts["user"] = self.user
        if self.password is not None:
            opts["password"] = self.password
        return opts


@dataclass(frozen=True)
class JdbcPartitioning:
    """Split a table scan into ``num_partitions`` range queries on a numeric column."""

    column: str
    lower_bound: int
    upper_bound: int
    num_partitions: int

    def options(self) -> dict[str, str]:
        return {
            "partitionColumn": self.column,
            "lowerBound": str(self.lower_bound),
            "upperBound": str(self.upper_bound),
            "numPartitions": str(self.num_partitions),
        }


def table_reader_options(conn: JdbcConnection, table: str, partitioning: JdbcPartitioning | None = None) -> dict:
    """Reader options for a schema-qualified table (``schema.table``)."""
    opts = {**conn.options(), "dbtable": table}
    if partitioning is not None:
        opts.update(partitioning.options())
    return opts


def read_table(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    partitioning: JdbcPartitioning | None = None,
) -> DataFrame:
    """A whole table, its schema taken from the database.

    Without ``partitioning`` the scan is one task; pass one for large tables.
    Filters and column selections on the result are pushed into the query.
    """
    return spark.read.format("jdbc").options(**table_reader_options(conn, table, partitioning)).load()


def append_table(df: DataFrame, conn: JdbcConnection, table: str, num_connections: int | None = None) -> None:
    """Append rows to an existing table; the database fills generated columns.

    ``num_connections`` caps concurrent writers so the database is not
    flooded by a wide cluster.
    """
    writer = df.write.format("jdbc").options(**conn.options()).option("dbtable", table).mode("append")
    if num_connections:
        writer = writer.option("numPartitions", str(num_connections))
    writer.save()
