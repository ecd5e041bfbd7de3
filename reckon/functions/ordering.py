"""Dense 1-based positions in a total order, computed without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task. Instead the
rows are range-partitioned on the order and sorted inside each partition; there,
``monotonically_increasing_id()`` holds the partition index in its upper 31 bits
and the row's place in the sorted partition in its lower 33 bits. A partition's
offset is the number of rows in the partitions before it, so a row's position is
its offset plus its place. The ranges come from a random sample, so another shuffle
could split the rows elsewhere: the sorted rows are written once, with partition and
place, and both the offsets and the positions come from that copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.sources.sinks import work_dir, write_and_read

_ID = "_position_id"
_PART = "_position_part"
_OFFSET = "_position_offset"
_ROW_BITS = 33


def with_position(df: DataFrame, order: list[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """Return ``df`` with an int column ``name`` numbering its rows 1..n by ``order``.

    ``order`` must be a total order (unique keys); ties get an arbitrary order. The
    result is not sorted; sort on ``name`` if the consumer needs rows in order. The
    rows are written to the session's shared work folder.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order).withColumn(_ID, F.monotonically_increasing_id())
    rows = write_and_read(ranged, work_dir(spark, "positions")).withColumn(_PART, F.shiftright(F.col(_ID), _ROW_BITS).cast("int"))
    sizes = rows.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        _PART,
        F.coalesce(F.sum("_n").over(Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFFSET),
    )
    # One row per partition: bounded by the partition count, safe to broadcast.
    numbered = rows.join(F.broadcast(offsets), _PART)
    place = F.col(_ID).bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return numbered.withColumn(name, (F.col(_OFFSET) + place + 1).cast("int")).drop(_ID, _PART, _OFFSET)
