"""Connected components and set filters for tables too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reckon.sources.sinks import work_dir, write_and_read

#: Bits of a filter, 1 MB; with many more values than this, more rows pass than need to.
FILTER_BITS = 1 << 23
#: The most values of a key whose rows are joined by a broadcast.
HUBS = 1 << 16
#: Links that are joined up within one task.
TOGETHER = 1 << 20


def look_up(rows: DataFrame, found: DataFrame, key: str, total: int) -> DataFrame:
    """``rows`` joined with ``found``, which has one row for each value of ``key``.

    ``found`` also has ``held``, how many of the ``total`` rows (at most) have that value;
    it is left out of the result. Rows of a frequent value stay where they are and get
    theirs by a broadcast, so no value fills a task. That is at most :data:`HUBS` values.
    """
    most = max(256, total // HUBS)
    frequent = F.broadcast(found.where(F.col("held") > most).drop("held"))
    others = rows.join(frequent.select(key), key, "left_anti").join(found.where(F.col("held") <= most).drop("held"), key)
    return rows.join(frequent, key).unionByName(others)


def components(links: DataFrame) -> DataFrame:
    """The component of each node: ``node`` and ``root``, the least node of its component.

    ``links`` has two columns of integers without NULLs. Tasks first join up a bounded
    number of links each. If there are several, every round then links the neighbours of
    each node to the least of them, first the greater ones and then the others, until only
    stars are left; that takes few rounds even for long chains. Each round is written to
    the shared work folder. Nodes without links are left out.
    """
    folder = work_dir(links.sparkSession, "components")
    a, b = links.columns
    links = write_and_read(links.select(F.col(a).alias("node"), F.col(b).alias("root")).where("node <> root").distinct(), f"{folder}/links")
    tasks = max(1, -(-links.count() // TOGETHER))
    stars, before, level = write_and_read(links.repartition(tasks).mapInArrow(_joined, "node long, root long"), f"{folder}/0"), None, 0
    if tasks == 1:
        return stars
    held = F.count(F.lit(1)).alias("held")
    while (now := _content(stars)) != before:
        before, level = now, level + 1
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"), held)
        large = look_up(both.where("root > node"), least, "node", 2 * now[0]).select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.unionByName(least.select("node", F.col("least").alias("root"))).where("node <> root").distinct()
        least = large.groupBy("node").agg(F.min("root").alias("least"), held)
        small = look_up(large, least, "node", 2 * now[0]).select(F.col("root").alias("node"), F.col("least").alias("root"))
        small = small.unionByName(least.select("node", F.col("least").alias("root")))
        stars = write_and_read(small.where("node <> root").distinct(), f"{folder}/{level}")
    return stars


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of all links in a task, each with the least node that it is joined to there."""
    found = [np.stack([x.to_numpy() for x in batch.columns]) for batch in batches if len(batch)]
    if not found:
        return
    nodes, places = np.unique(np.concatenate(found, axis=1), return_inverse=True)
    one, other = places.reshape(2, -1)
    root, before = np.arange(len(nodes)), None
    # The greater root of each link is put below the lesser one, until no link has two.
    while before is None or (root != before).any():
        before = root.copy()
        np.minimum.at(root, np.maximum(root[one], root[other]), np.minimum(before[one], before[other]))
        while (root != root[root]).any():
            root = root[root]
    below = root != np.arange(len(nodes))
    yield pa.record_batch([pa.array(nodes[below]), pa.array(nodes[root[below]])], names=["node", "root"])


def _content(links: DataFrame) -> tuple:
    """A count and a checksum by which two sets of links can be compared."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def set_filter(values: DataFrame, size: int = FILTER_BITS):
    """A broadcast bitmap of the 64-bit hashes in the one column of ``values``.

    It has ``size`` bits whatever the number of values.
    """
    bit = F.pmod(F.col(values.columns[0]), F.lit(size))
    parts = values.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    filled = np.zeros(size // 8 + 4096, np.uint8)
    for part, bits in parts.collect():
        # Parts are numbered from 1; the values of part 1 begin with bit 1, and 0 is in part 0.
        filled[part * 4096 : part * 4096 + len(bits)] = np.frombuffer(bits, np.uint8)
    return values.sparkSession.sparkContext.broadcast(filled)


def in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be in the set; never false for one that is."""
    bit = hashes.view(np.int64) % (8 * (len(bits) - 4096))
    part = np.where(bit > 0, (bit - 1) // 32768 + 1, 0)
    place = np.where(bit > 0, (bit - 1) % 32768, 0)
    return bits[part * 4096 + place // 8] >> (place % 8).astype(np.uint8) & 1 > 0


def may_hold(filled, column: Column) -> Column:
    """Whether a 64-bit hash may be in a :func:`set_filter`."""
    test = F.arrow_udf(lambda x: pa.array(in_filter(filled.value, x.to_numpy(zero_copy_only=False).astype(np.int64))), "boolean")
    return test(column)
