"""Draw documents that resemble a target corpus: importance resampling on hashed words.

Runs of words are hashed into a fixed number of buckets. A bucket's gain tells how much
more frequent it is in the target texts than in the corpus, and a document's weight is the
mean gain of its features, looked up in an array. Random numbers from the Gumbel
distribution are added to the weights, so that taking the highest sums draws documents
without replacement in proportion to their importance.

The exact order comes from parallel sorting by regular sampling: every run of rows is
sorted where it lies and gives samples at regular places, these give splitters, each
segment between two splitters is merged in one task, and the segments' sizes, added up,
turn places into ranks. Documents, even ones of equal score, are ordered by
score and id, so no score can fill a segment.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reckon.llm.text import documents
from reckon.sources.sinks import work_dir, write_and_read

#: Bytes that end a word: all of ASCII but digits and, after folding A-Z, letters.
_ENDS = bytes(x for x in range(128) if not (chr(x).isdigit() or chr(x).islower()))
_TO_BLANK = bytes.maketrans(_ENDS, b" " * len(_ENDS))


@dataclass(frozen=True)
class Settings:
    """Features are runs of 1 to ``longest`` words in ``buckets`` buckets. ``percent`` of the
    documents with ``min_words`` or more are drawn. ``runs`` bounds the sorted runs and so
    the samples that reach the driver, at most two for each pair of runs."""

    longest: int = 1
    buckets: int = 10_000
    min_words: int = 20
    percent: int = 10
    seed: int = 2024
    runs: int = 256


def feature_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of digits, letters and characters beyond ASCII, with A-Z folded."""
    return text.encode().lower().translate(_TO_BLANK).split() if text else []


def feature_buckets(text: str | None, settings: Settings) -> tuple[np.ndarray, int]:
    """The bucket of each feature of a text, repeats included, and its number of words."""
    words = feature_words(text)
    found = list(words)
    for n in range(2, settings.longest + 1):
        found += map(b" ".join, zip(*(words[i:] for i in range(n))))
    return np.fromiter(map(zlib.crc32, found), np.int64, len(found)) % settings.buckets, len(words)


def bucket_counts(docs: DataFrame, settings: Settings) -> np.ndarray:
    """How many features of all ``text`` fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(settings.buckets, np.int64)
        for batch in batches:
            for text in batch[0]:
                total += np.bincount(feature_buckets(text.as_py(), settings)[0], minlength=settings.buckets)
        yield pa.record_batch([pa.array(np.arange(settings.buckets)), pa.array(total)], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(settings.buckets, np.int64)
    for bucket, n in found.collect():
        total[bucket] = n
    return total


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log ratio of each bucket's share in the target and in the corpus, rounded down."""
    own, other = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * own / ((s + 1) * other))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def score_documents(docs: DataFrame, gains: np.ndarray, settings: Settings = Settings()) -> DataFrame:
    """``docs`` with ``n_features``, ``n_words``, ``weight`` and ``score``.

    The weight is the mean gain of the features, rounded down, and 0 without features; the
    random part of the score depends on the seed and ``doc_id`` alone, so reruns agree.
    """

    @F.arrow_udf("n_features long, n_words long, weight long")
    def weighed(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            found, n_words = feature_buckets(text.as_py(), settings)
            rows.append((len(found), n_words, int(gains[found].sum()) // len(found) if len(found) else 0))
        return pa.StructArray.from_arrays([pa.array(x, pa.int64()) for x in [*zip(*rows)] or [()] * 3], ["n_features", "n_words", "weight"])

    drawn = F.concat(F.lit(f"{settings.seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    number = F.conv(F.substring(F.sha2(drawn, 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((number + 0.5) / 4294967296.0)))
    scored = docs.withColumn("_weighed", weighed("text"))
    return scored.withColumns({x: F.col(f"_weighed.{x}") for x in ("n_features", "n_words", "weight")} | {"score": F.col("_weighed.weight") + noise}).drop("_weighed")


def _samples(rows: DataFrame, most: int) -> DataFrame:
    """Rows at regular places of each sorted run, and how many rows each stands for."""

    def regular(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, step, seen = [], 1, 0
        for batch in batches:
            first = -seen % step
            kept += zip(*(x.to_pylist() for x in batch.slice(first).take(pa.array(range(0, max(len(batch) - first, 0), step))).columns))
            seen += len(batch)
            while len(kept) > 2 * most:
                kept, step = kept[::2], 2 * step
        if kept:
            scores, ids = zip(*kept)
            yield pa.record_batch([pa.array(scores, pa.int64()), pa.array(ids, pa.int64()), pa.array([step] * len(kept), pa.int64())], names=["score", "doc_id", "stands_for"])

    return rows.select("score", "doc_id").mapInArrow(regular, "score long, doc_id long, stands_for long")


def _order(*before: Column) -> list[Column]:
    return [*before, F.desc("score"), F.asc_nulls_last("doc_id")]


def rank_by_score(rows: DataFrame, runs: int = 256) -> DataFrame:
    """``rows`` with ``rank``: 1 for the highest ``score``, ties going to the smaller ``doc_id``.

    Rows without an id come last among those of their score; rows that are equal in both
    get ranks of their own in any order. ``rows`` should be a written table: it is read twice.
    """
    sorted_runs = rows.coalesce(runs).sortWithinPartitions(*_order())
    last = (1 << 63) - 1
    found = sorted((-s, last if i is None else i, n) for s, i, n in _samples(sorted_runs, runs).collect())
    places = np.cumsum([n for *_, n in found])
    at = np.searchsorted(places, np.arange(1, runs) * (places[-1] / runs)) if found else []
    splitters = sorted({found[i][:2] for i in at})
    scores, ids = (np.array(x, np.int64) for x in ([s for s, _ in splitters], [i for _, i in splitters]))

    @F.arrow_udf("int")
    def segment(own: pa.Array, doc_ids: pa.Array) -> pa.Array:
        out = []
        for i in range(0, len(own), 4096):
            score = -own[i : i + 4096].to_numpy(zero_copy_only=False)[:, None]
            doc_id = doc_ids[i : i + 4096].fill_null(last).to_numpy(zero_copy_only=False)[:, None]
            out.append(((scores < score) | ((scores == score) & (ids < doc_id))).sum(1))
        return pa.array(np.concatenate(out) if out else [], pa.int32())

    dealt = rows.withColumn("_segment", segment("score", "doc_id"))
    sizes = dict(dealt.groupBy("_segment").count().collect())
    before = np.cumsum([0] + [sizes.get(i, 0) for i in range(len(splitters))]).tolist()
    place = F.row_number().over(Window.partitionBy("_segment").orderBy(*_order()))
    return dealt.withColumn("rank", place + F.element_at(F.array(*map(F.lit, before)), F.col("_segment") + 1).cast("long")).drop("_segment")


def resample(docs: DataFrame, target: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) without the text, scored and ranked by likeness to ``target`` (``text``).

    Adds ``n_features``, ``weight``, ``score`` and ``rank``; documents that aren't drawn
    have no rank. NULL and empty texts have no features, weight 0 and are never drawn, nor
    is anything from an empty table. Repeated rows are scored and drawn each on its own.
    """
    gains = bucket_gains(bucket_counts(docs, settings), bucket_counts(target, settings))
    scored = write_and_read(score_documents(docs, gains, settings).drop("text"), f"{work_dir(docs.sparkSession, 'resampling')}/scored")
    long_enough = F.col("n_words") >= settings.min_words
    drawn = settings.percent * scored.where(long_enough).count() // 100
    ranked = rank_by_score(scored.where(long_enough), settings.runs)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(scored.where(~long_enough).withColumn("rank", F.lit(None).cast("long"))).drop("n_words")


def benchmark_like_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is drawn."""
    target = spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet")
    found = resample(documents(spark, source_dir).select("doc_id", "text"), target.select("text"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
