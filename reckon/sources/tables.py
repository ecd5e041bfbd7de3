"""Scans of the detail and summary tables.

A table can live in Parquet files, in the session catalog, or in a relational
database reached over JDBC. Whatever the source, the result has exactly the
columns and types of :mod:`reckon.schemas`, so every operator sees one layout.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from collections.abc import Callable
from typing import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reckon import schemas


@dataclass(frozen=True)
class Source:
    """Where one table is read from.

    ``kind`` is ``"parquet"`` (``location`` is a path), ``"table"`` (a catalog table
    name) or ``"jdbc"`` (``location`` is the database table; ``options`` carry
    ``url``, credentials and, for a parallel read, ``partitionColumn``,
    ``lowerBound``, ``upperBound`` and ``numPartitions``). ``columns`` maps source
    column names to ours when they differ.
    """

    kind: str
    location: str
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Mapping[str, str] | None = None


def read_table(spark: SparkSession, source: Source | str, schema: StructType) -> DataFrame:
    """Scan one table and return it with exactly the columns of ``schema``.

    A plain string is a Parquet path. Parquet is read with the explicit schema, so
    nothing is inferred and the scan only reads the columns a query uses.
    """
    if isinstance(source, str):
        source = Source("parquet", source)
    if source.kind == "parquet":
        require(footer_columns(spark, source.location), schema.names, source.location)
        return spark.read.options(**dict(source.options)).schema(schema).parquet(source.location)
    if source.kind == "table":
        raw = spark.read.table(source.location)
    elif source.kind == "jdbc":
        raw = spark.read.format("jdbc").options(**dict(source.options)).option("dbtable", source.location).load()
    else:
        raise ValueError(f"unknown source kind {source.kind!r}")
    return conform(raw, schema, source.columns, source.location)


def footer_columns(spark: SparkSession, location: str) -> list[str]:
    """The columns of a Parquet table, from the footer of one of its files.

    Only the first file found is opened, however many the table has. A table
    partitioned by folders also has the columns in their names.
    """
    jvm, conf = spark._jvm, spark._jsc.hadoopConfiguration()
    pattern = jvm.org.apache.hadoop.fs.Path(location)
    fs = pattern.getFileSystem(conf)
    for root in fs.globStatus(pattern) or []:
        files = fs.listFiles(root.getPath(), True)
        while files.hasNext():
            path = files.next().getPath()
            inside = path.toUri().getPath()[len(root.getPath().toUri().getPath()) :].split("/")
            if any(x[:1] in ("_", ".") and "=" not in x for x in [*inside, path.getName()]):
                continue
            reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(path, conf))
            try:
                fields = reader.getFooter().getFileMetaData().getSchema().getFields()
                return [x.getName() for x in fields] + [x.partition("=")[0] for x in inside[:-1] if "=" in x]
            finally:
                reader.close()
    raise FileNotFoundError(f"no Parquet files in {location}")


def require(present: list[str], wanted: list[str], name: str) -> None:
    """Raise if a source lacks a column: read as NULL, it would silently empty the repaired summary."""
    missing = [x for x in wanted if x not in present]
    if missing:
        raise ValueError(f"{name} has no column {', '.join(missing)}")


def conform(raw: DataFrame, schema: StructType, columns: Mapping[str, str] | None = None, name: str = "the table") -> DataFrame:
    """Rename and cast ``raw`` to ``schema``.

    Columns that the mapping ``columns`` leaves out may be missing and are then typed
    NULLs; a source without any other column is refused.
    """
    renamed = {ours: theirs for theirs, ours in (columns or {}).items()}
    present = set(raw.columns)
    require(raw.columns, [renamed.get(x, x) for x in schema.names if not columns or x in renamed], name)
    out = []
    for f in schema.fields:
        theirs = renamed.get(f.name, f.name)
        col = F.col(f"`{theirs}`") if theirs in present else F.lit(None)
        out.append(col.cast(f.dataType).alias(f.name))
    return raw.select(*out)


class Inputs:
    """The five tables of one snapshot, as attributes; each is opened when first used.

    A job therefore needs only its own tables, and only the rights to read those.
    """

    def __init__(self, open_table: Callable[[str], DataFrame]):
        self._open = open_table

    def __getattr__(self, name: str) -> DataFrame:
        if name not in schemas.TABLES:
            raise AttributeError(name)
        table = self._open(name)
        setattr(self, name, table)
        return table


def read_inputs(spark: SparkSession, source_dir: str) -> Inputs:
    """Read the five tables stored as ``{source_dir}/{table}.parquet``.

    The scans are lazy: a query only reads the tables and columns it uses.
    """
    return Inputs(lambda name: read_table(spark, os.path.join(source_dir, f"{name}.parquet"), schemas.TABLES[name]))


def jdbc_sources(
    url: str,
    options: Mapping[str, str] | None = None,
    tables: Mapping[str, str] | None = None,
    table_options: Mapping[str, Mapping[str, str]] | None = None,
) -> dict[str, Source]:
    """Sources for the five tables in the service's relational database.

    ``tables`` maps our table names to database table names (by default the
    application's quoted CamelCase names); ``options`` are JDBC options for every
    table, for example credentials; ``table_options`` add options per table, such
    as ``partitionColumn``, ``lowerBound``, ``upperBound`` and ``numPartitions`` for
    a parallel read of a large detail table.
    """
    names = {
        "images": '"Images"',
        "image_storage": '"ImageStorage"',
        "adjuncts": '"Adjuncts"',
        "customer_storage": '"CustomerStorage"',
        "entity_counters": '"EntityCounters"',
    }
    names.update(tables or {})
    per_table = table_options or {}
    return {
        t: Source("jdbc", names[t], {"url": url, **(options or {}), **per_table.get(t, {})}, schemas.DATABASE_COLUMNS[t])
        for t in names
    }
