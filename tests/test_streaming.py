"""Streamed per-space counts equal the batch counts, across batches and restarts."""

from __future__ import annotations

import os

from reckon.operators.counters import space_image_counts
from reckon.operators.storage import space_storage_totals
from reckon.sources import read_inputs
from reckon import schemas
from reckon.streaming import counts, replica
from tests.helpers import as_set, rows as rows_of


def _split(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in ``folder``, in shuffled order (late rows included)."""
    df.repartition(parts).write.parquet(folder)


def test_image_counts_over_many_batches_and_a_restart(spark, scratch, data_dir):
    images = read_inputs(spark, f"{data_dir}/odd").images
    first, second = images.randomSplit([0.7, 0.3], seed=7)
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint"
    _split(spark, first, source, 4)
    counts.start_space_image_counts(spark, source, table, checkpoint, max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert as_set(counts.current_space_image_counts(spark, table)) == as_set(space_image_counts(first))
    assert sorted(os.listdir(f"{table}/base")) == ["upto=1", "upto=3"]
    # a restart with no new files adds nothing
    counts.start_space_image_counts(spark, source, table, checkpoint).awaitTermination()
    assert as_set(counts.current_space_image_counts(spark, table)) == as_set(space_image_counts(first))
    # new files are picked up and counted once
    second.repartition(3).write.mode("append").parquet(source)
    counts.start_space_image_counts(spark, source, table, checkpoint, max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert as_set(counts.current_space_image_counts(spark, table)) == as_set(space_image_counts(images))


def test_storage_totals_keep_null_adjunct_bytes(spark, scratch, data_dir):
    image_storage = read_inputs(spark, f"{data_dir}/odd").image_storage
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint"
    _split(spark, image_storage, source, 3)
    counts.start_space_storage_totals(spark, source, table, checkpoint, max_files_per_trigger=1).awaitTermination()
    assert as_set(counts.current_space_storage_totals(spark, table)) == as_set(space_storage_totals(image_storage))


def test_nothing_streamed_yet_reads_as_empty(spark, scratch):
    assert counts.current_space_image_counts(spark, f"{scratch}/none").count() == 0


def test_a_batch_replayed_after_a_stop_is_not_counted_twice(spark, scratch, data_dir):
    images = read_inputs(spark, f"{data_dir}/sf0.01").images
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint"
    _split(spark, images, source, 4)
    counts.start_space_image_counts(spark, source, table, checkpoint, max_files_per_trigger=1, compact_every=2).awaitTermination()
    expected = as_set(space_image_counts(images))
    assert as_set(counts.current_space_image_counts(spark, table)) == expected
    # A stop after the last batch was published but before it was committed: the
    # checkpoint then lacks that batch's commit, so the restart replays the batch.
    commits = sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit())
    os.remove(f"{checkpoint}/commits/{commits[-1]}")
    if os.path.exists(f"{checkpoint}/commits/.{commits[-1]}.crc"):
        os.remove(f"{checkpoint}/commits/.{commits[-1]}.crc")
    counts.start_space_image_counts(spark, source, table, checkpoint, max_files_per_trigger=1, compact_every=2).awaitTermination()
    assert as_set(counts.current_space_image_counts(spark, table)) == expected
    assert sorted(int(n) for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()) == commits


def test_a_stop_while_a_folder_was_staged_leaves_the_totals_right(spark, scratch, data_dir):
    images = read_inputs(spark, f"{data_dir}/odd").images
    source, table, checkpoint = f"{scratch}/in", f"{scratch}/table", f"{scratch}/checkpoint"
    _split(spark, images, source, 4)
    # What a stop during the first batch and during the first compaction leaves behind.
    for folder in ("parts/after=-1", "base"):
        os.makedirs(f"{table}/{folder}/_staging-0/_temporary")
        assert counts.current_space_image_counts(spark, table).count() == 0
    counts.start_space_image_counts(spark, source, table, checkpoint, max_files_per_trigger=1, compact_every=3).awaitTermination()
    assert as_set(counts.current_space_image_counts(spark, table)) == as_set(space_image_counts(images))


def test_only_the_newest_base_and_later_parts_are_read(spark, scratch, data_dir):
    images = read_inputs(spark, f"{data_dir}/odd").images
    source, table = f"{scratch}/in", f"{scratch}/table"
    _split(spark, images, source, 5)
    counts.start_space_image_counts(spark, source, table, f"{scratch}/checkpoint", max_files_per_trigger=1, compact_every=2).awaitTermination()
    read = {x.split("/table/")[1].rpartition("/")[0] for x in counts.current_space_image_counts(spark, table).inputFiles()}
    assert read == {"base/upto=3", "parts/after=3/batch_id=4"}


def test_the_replica_does_not_depend_on_batches_or_order(spark, scratch):
    # Made-up writes: an old one that arrives after a deletion, a copy, and a NULL size.
    base = spark.createDataFrame(
        [("a", 1, 1, 5, 1, 0), ("a", 1, 1, 5, 1, 0), ("b", 1, 1, 6, 1, 0), (None, 1, 2, 7, 1, None), (None, 1, 2, 7, 1, None), ("B", 1, 1, 8, 1, 0)],
        "id string, customer int, space int, size long, thumbnail_size long, adjunct_size long",
    )
    writes = [(3, True, "a"), (1, False, "a"), (2, False, "b"), (4, False, "c"), (4, False, "c"), (6, True, "d"), (5, False, "d")]
    rows = [(n, None, deleted, i, 2, 9, n * 10, n, None) for n, deleted, i in writes]
    want = rows_of(("B", 1, 1, 8, 1, 0), (None, 1, 2, 7, 1, None), (None, 1, 2, 7, 1, None), ("b", 2, 9, 20, 2, None), ("c", 2, 9, 40, 4, None))
    for name, order in (("one", rows), ("other", rows[::-1])):
        source, table, checkpoint = (f"{scratch}/{name}-{x}" for x in ("in", "table", "checkpoint"))
        for part in (order[:4], order[4:]):
            spark.createDataFrame(part, schemas.IMAGE_WRITES).repartition(2).write.mode("append").parquet(source)
            replica.start_image_writes(spark, source, table, checkpoint, max_files_per_trigger=1, compact_every=3).awaitTermination()
        assert as_set(replica.current_image_storage(spark, base, table)) == want
