"""Publishing results.

Outputs are written once, to a location that no input is read from, and become
visible in one step: the files are written into a hidden staging folder beside the
target and the folder is renamed into place only after the write job has
committed. A stopped run therefore leaves no partial output under the target name,
and a rerun starts again from the inputs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names of what lies directly in the folder ``path``; none if it doesn't exist."""
    fs, hpath = _fs(spark, path)
    return [x.getPath().getName() for x in fs.listStatus(hpath)] if fs.exists(hpath) else []


def _normal(path: str) -> str:
    p = path.rstrip("/")
    return p[len("file:"):] if p.startswith("file:") else p


def check_target(target: str, inputs: list[str]) -> None:
    """Refuse a target that is, contains or lies inside one of the input locations.

    Overwriting a path that the same plan reads would destroy the input mid-read.
    """
    t = _normal(target)
    for i in inputs:
        s = _normal(i)
        if t == s or t.startswith(s + "/") or s.startswith(t + "/"):
            raise ValueError(f"output {target!r} overlaps input {i!r}")


def publish(df: DataFrame, target: str, inputs: list[str] | tuple[str, ...] = (), fmt: str = "parquet") -> str:
    """Write ``df`` to ``target`` all at once and return ``target``.

    ``target`` must not exist yet and must not overlap any path in ``inputs``.
    """
    spark = df.sparkSession
    check_target(target, list(inputs))
    if exists(spark, target):
        raise FileExistsError(f"{target} already exists; outputs are written once to a new location")
    # Readers skip names that begin with "_", but not if they hold "=" like partition folders.
    staging = f"{target.rstrip('/').rpartition('/')[0]}/_staging-{uuid.uuid4().hex}"
    df.write.format(fmt).mode("errorifexists").save(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, target)
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staging} to {target}")
    return target


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append ``df`` to the table at ``path`` in one write job."""
    df.write.format(fmt).mode("append").save(path)


def work_dir(spark: SparkSession, name: str = "reckon") -> str:
    """A fresh folder name under the session's shared checkpoint folder.

    The cluster names its shared folder in ``spark.checkpoint.dir``; every executor
    can read what is written there, unlike a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stage_in_database(df: DataFrame, url: str, table: str, options: dict[str, str] | None = None, columns: dict[str, str] | None = None) -> None:
    """Write ``df`` to a staging table of a relational database over JDBC.

    Spark's JDBC writer commits per partition and cannot upsert, so a repair is
    handed to the database as a staging table (for example a changeset) that the
    database's owner applies in one transaction with its own MERGE or UPSERT.
    The staging table is replaced on every call. ``columns`` renames our column
    names to the database's.
    """
    out = df
    for ours, theirs in (columns or {}).items():
        out = out.withColumnRenamed(ours, theirs)
    writer = out.write.format("jdbc").option("url", url).option("dbtable", table).option("truncate", "true")
    writer.options(**(options or {})).mode("overwrite").save()


def publish_and_read(df: DataFrame, target: str, inputs: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """:func:`publish` ``df`` and return the published copy, read with ``df``'s schema
    (so no job is spent inferring it from the files)."""
    publish(df, target, inputs)
    return df.sparkSession.read.schema(df.schema).parquet(target)


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new work folder and return it read back with its own schema.

    Reading the written copy cuts the lineage: later steps, and recomputation after a
    lost executor, start from these files instead of the inputs.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
