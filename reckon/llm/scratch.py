"""Intermediate tables that are given up once later ones have been written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.sources.sinks import work_dir, write_and_read

#: Whether Spark removes a query's shuffle files when it ends.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Tables in a new folder of their own under the session's shared work folder.

    Large intermediate results needn't stay on disk until the job ends. Only tables that
    this object has written can be dropped, and only when no later step reads them.
    """

    def __init__(self, spark: SparkSession, name: str) -> None:
        self._spark = spark
        self._folder = work_dir(spark, name)
        self._written: set[str] = set()

    def write(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and return it read back; ``name`` must be new.

        Nothing reads the shuffle files behind it afterwards, so they go at once.
        """
        conf = self._spark.conf
        before = conf.get(_CLEANUP, None)
        conf.set(_CLEANUP, "true")
        try:
            out = write_and_read(df, f"{self._folder}/{name}")
        finally:
            conf.unset(_CLEANUP) if before is None else conf.set(_CLEANUP, before)
        self._written.add(name)
        return out

    def drop(self, name: str) -> None:
        """Remove a table that :meth:`write` has made."""
        self._written.remove(name)
        path = self._spark._jvm.org.apache.hadoop.fs.Path(f"{self._folder}/{name}")
        path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(path, True)
