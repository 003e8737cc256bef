"""Comparing Spark results with DuckDB reference SQL as multisets of rows."""

import collections
import datetime
import math

import duckdb


def normalise(value):
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def rows_of(records) -> collections.Counter:
    return collections.Counter(tuple(normalise(v) for v in r) for r in records)


def duckdb_rows(tables_dir: str, names, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cursor = con.execute(sql)
    columns = [d[0] for d in cursor.description]
    return columns, cursor.fetchall()


def assert_same_rows(spark_df, tables_dir: str, sql: str, tables) -> None:
    columns, expected = duckdb_rows(tables_dir, tables, sql)
    assert [c.lower() for c in columns] == [c.lower() for c in spark_df.columns]
    got = rows_of(spark_df.collect())
    want = rows_of(expected)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}"
    )
