"""Per-space image counts and storage totals kept current as detail files arrive.

The detail table is read as a Structured Streaming file source with its explicit schema
and each micro-batch is aggregated per (customer, space); :mod:`reckon.streaming.batches`
publishes and adds up these parts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from reckon import schemas
from reckon.operators.counters import space_image_counts
from reckon.operators.storage import space_storage_totals
from reckon.sources.sinks import work_dir
from reckon.streaming import batches

STORAGE_COLUMNS = ("customer", "space", "id", "size", "thumbnail_size", "adjunct_size")


def _sums(aggregate: Callable[[DataFrame], DataFrame], columns: tuple[str, ...]) -> batches.Reduction:
    """Per-space sums of ``columns``; a measure stays NULL while all its inputs are NULL."""
    fields = [StructField(c, IntegerType()) for c in schemas.SPACE_KEYS] + [StructField(c, LongType()) for c in columns]
    added = [F.sum(c).cast("long").alias(c) for c in columns]
    return batches.Reduction(StructType(fields), aggregate, lambda parts: parts.groupBy(*schemas.SPACE_KEYS).agg(*added))


def image_counts() -> batches.Reduction:
    return _sums(space_image_counts, ("image_count",))


def storage_totals() -> batches.Reduction:
    return _sums(space_storage_totals, ("image_count", "image_bytes", "thumbnail_bytes", "adjunct_bytes"))


def start_space_image_counts(spark: SparkSession, source: str, table: str, checkpoint: str, **options) -> StreamingQuery:
    """Start counting images per space; ``options`` as for :func:`reckon.streaming.batches.start`."""
    return batches.start(spark, source, schemas.IMAGES, schemas.SPACE_KEYS, image_counts(), table, checkpoint, **options)


def start_space_storage_totals(spark: SparkSession, source: str, table: str, checkpoint: str, **options) -> StreamingQuery:
    """Start summing image storage per space; ``options`` as for :func:`reckon.streaming.batches.start`."""
    return batches.start(spark, source, schemas.IMAGE_STORAGE, STORAGE_COLUMNS, storage_totals(), table, checkpoint, **options)


def current_space_image_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current per-space image counts."""
    return batches.current(spark, table, image_counts())


def current_space_storage_totals(spark: SparkSession, table: str) -> DataFrame:
    """Current per-space storage totals; ``adjunct_bytes`` stays NULL while all sizes are NULL."""
    return batches.current(spark, table, storage_totals())


def streaming_space_image_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``images`` from ``source_dir`` to completion and return the counts."""
    root = work_dir(spark, "stream-image-counts")
    start_space_image_counts(spark, f"{source_dir}/images*.parquet", f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return current_space_image_counts(spark, f"{root}/table")


def streaming_space_storage_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``image_storage`` from ``source_dir`` to completion and return the totals."""
    root = work_dir(spark, "stream-storage-totals")
    start_space_storage_totals(spark, f"{source_dir}/image_storage*.parquet", f"{root}/table", f"{root}/checkpoint").awaitTermination()
    return current_space_storage_totals(spark, f"{root}/table")
