"""Comparison helpers: run reference SQL on DuckDB and compare rows with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from reckon.schemas import TABLES

TABLE_NAMES = tuple(TABLES)


def normal(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, decimal.Decimal):
        return int(value)
    if isinstance(value, list):
        return tuple(normal(v) for v in value)
    return value


def spark_rows(df) -> tuple[list[str], Counter]:
    return df.columns, Counter(tuple(normal(v) for v in row) for row in df.collect())


def duck_connection(source_dir: str | None = None, tables: dict[str, pa.Table] | None = None) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        if tables is not None:
            con.register(name, tables[name])
        else:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    if source_dir and os.path.exists(f"{source_dir}/image_writes.parquet"):
        con.execute(f"CREATE VIEW image_writes AS SELECT * FROM read_parquet('{source_dir}/image_writes.parquet')")
    return con


def duck_rows(con, sql: str) -> tuple[list[str], Counter]:
    rel = con.sql(sql)
    return list(rel.columns), Counter(tuple(normal(v) for v in row) for row in rel.fetchall())


def write_tables(folder: str, tables: dict[str, pa.Table]) -> str:
    """Write small test tables as ``{folder}/{name}.parquet`` with the library schemas."""
    for name, table in tables.items():
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """A pyarrow table of ``rows`` with the schema of table ``name``; missing columns are NULL."""
    schema = _arrow_schema(name)
    cols = {f.name: [r.get(f.name) for r in rows] for f in schema}
    return pa.table(cols, schema=schema)


def _arrow_schema(name: str) -> pa.Schema:
    from pyspark.sql import types as T

    def conv(t):
        if isinstance(t, T.StringType):
            return pa.string()
        if isinstance(t, T.IntegerType):
            return pa.int32()
        if isinstance(t, T.LongType):
            return pa.int64()
        if isinstance(t, T.BooleanType):
            return pa.bool_()
        if isinstance(t, T.TimestampType):
            return pa.timestamp("us", tz="UTC")
        if isinstance(t, T.ArrayType):
            return pa.list_(conv(t.elementType))
        raise TypeError(t)

    return pa.schema([pa.field(f.name, conv(f.dataType)) for f in TABLES[name].fields])


def frame(spark, name: str, rows: list[dict]):
    """A DataFrame of ``rows`` with the schema of table ``name``; missing columns are NULL."""
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def as_set(df, *cols) -> Counter:
    cols = cols or tuple(df.columns)
    return Counter(tuple(normal(r[c]) for c in cols) for r in df.collect())


def rows(*tuples) -> Counter:
    """A multiset of expected rows, to compare with :func:`as_set`."""
    return Counter(tuple(t) for t in tuples)
