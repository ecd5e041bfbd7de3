"""A copy of ``image_storage`` kept current from the application's stream of writes.

Recalculations can then read the copy instead of the live database. Of each image only the
write with the greatest number matters, so that is all a batch keeps. Deletions are kept
too: an older write that arrives later must not bring an image back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reckon import schemas
from reckon.sources import read_inputs
from reckon.sources.sinks import publish_and_read, work_dir
from reckon.streaming import batches

VALUES = ("customer", "space", "size", "thumbnail_size", "adjunct_size")
COLUMNS = ("id", *VALUES)
_KEPT = ("id", "write_no", "deleted", *VALUES)


def newest_writes(writes: DataFrame) -> DataFrame:
    """Of each image the write with the greatest ``write_no``, whenever it arrived."""
    newest = F.max_by(F.struct(*_KEPT[1:]), "write_no").alias("newest")
    return writes.groupBy("id").agg(newest).select("id", "newest.*")


WRITES = batches.Reduction(StructType([schemas.IMAGE_WRITES[x] for x in _KEPT]), newest_writes, newest_writes)


def apply_writes(image_storage: DataFrame, newest: DataFrame) -> DataFrame:
    """``image_storage`` after the ``newest`` writes.

    A written image has one row with the values of its write, or none if that deleted it.
    Other rows stay as they are, repeated ones and those without an id included.
    """
    # Rows without an id can't match; kept out of the join, they don't meet in one task.
    named = image_storage.where("id is not null").join(newest.select("id"), "id", "left_anti")
    rows = [image_storage.where("id is null"), named, newest.where("not deleted")]
    return rows[0].select(*COLUMNS).unionByName(rows[1].select(*COLUMNS)).unionByName(rows[2].select(*COLUMNS))


def start_image_writes(spark: SparkSession, source: str, table: str, checkpoint: str, **options) -> StreamingQuery:
    """Start gathering the writes under ``source``; ``options`` as for :func:`reckon.streaming.batches.start`."""
    return batches.start(spark, source, schemas.IMAGE_WRITES, _KEPT, WRITES, table, checkpoint, **options)


def current_image_storage(spark: SparkSession, image_storage: DataFrame, table: str) -> DataFrame:
    """``image_storage`` with all writes that were gathered under ``table``."""
    return apply_writes(image_storage, batches.current(spark, table, WRITES))


def streaming_storage_replica(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream ``image_writes`` from ``source_dir`` to completion and return the copy that was written."""
    root = work_dir(spark, "storage-replica")
    start_image_writes(spark, f"{source_dir}/image_writes*.parquet", f"{root}/writes", f"{root}/checkpoint").awaitTermination()
    return publish_and_read(current_image_storage(spark, read_inputs(spark, source_dir).image_storage, f"{root}/writes"), f"{root}/image_storage")
