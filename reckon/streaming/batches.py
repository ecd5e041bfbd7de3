"""Tables that a stream of files keeps current, batch by batch.

Each micro-batch is reduced on the executors and published as
``{table}/parts/after=B/batch_id=N``. Every ``compact_every`` batches the parts so far are
folded into a new base, ``{table}/base/upto=N``; later parts go to ``after=N``. Only the
newest base and the parts after it are opened, so reading stays cheap however long the
stream runs.

Exactly once: the checkpoint records which files make up each batch. A restart replays an
unfinished batch with the same id and the same files; a part or base that was already
published is left as it is (its content is determined by the batch), and one that was not
is written again. Each is published all at once, so a reader never sees half a batch, and
staging folders that a stop left behind are never read. No streaming state store is
needed, and late rows count like any other: nothing is dropped for its time.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reckon.sources.sinks import exists, folder_names, publish


@dataclass(frozen=True)
class Reduction:
    """How rows become parts: ``schema`` of a part, ``start`` makes one from new rows, and
    ``fold`` makes one from the rows of several, in any order."""

    schema: StructType
    start: Callable[[DataFrame], DataFrame]
    fold: Callable[[DataFrame], DataFrame]


def newest_base(spark: SparkSession, table: str, before: int | None = None) -> int:
    """The last batch in the newest base of ``table``, or -1 if there is none.

    With ``before``, only bases of earlier batches count.
    """
    found = [int(name.partition("=")[2]) for name in folder_names(spark, f"{table}/base") if name.startswith("upto=")]
    return max((x for x in found if before is None or x < before), default=-1)


def current(spark: SparkSession, table: str, how: Reduction, upto: int | None = None) -> DataFrame:
    """Everything published under ``table``, folded; with ``upto``, batches up to and including it."""
    last = newest_base(spark, table, upto)
    parts = f"{table}/parts/after={last}"
    batches = [name for name in folder_names(spark, parts) if name.startswith("batch_id=")]
    folders = [f"{parts}/{name}" for name in batches if upto is None or int(name.partition("=")[2]) <= upto]
    if last >= 0:
        folders.append(f"{table}/base/upto={last}")
    return how.fold(spark.read.schema(how.schema).parquet(*folders) if folders else spark.createDataFrame([], how.schema))


def start(
    spark: SparkSession,
    source: str,
    schema: StructType,
    used: tuple[str, ...],
    how: Reduction,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = True,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start reducing the ``used`` columns of the files under ``source`` into ``table``.

    With ``once`` the query processes every file present and stops; otherwise it keeps
    running and picks up new files each minute.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A batch that is handed over can't narrow its scan any more.
    stream = reader.parquet(source).select(*used)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        part = f"{table}/parts/after={newest_base(spark, table, batch_id)}/batch_id={batch_id}"
        if not exists(spark, part):
            publish(how.start(batch), part)
        if compact_every and (batch_id + 1) % compact_every == 0:
            base = f"{table}/base/upto={batch_id}"
            if not exists(spark, base):
                publish(current(spark, table, how, upto=batch_id), base)

    writer = stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="1 minute")).start()
