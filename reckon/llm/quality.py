"""Quality rules: reject texts that compress too well or not at all.

Repetitive text (templates, lists of one phrase, copied lines) compresses far better
than prose, and noise (keys, encoded data, random letters) far worse. The whole text
and each fixed chunk of it are compressed with zstandard, and the ratio of compressed
to original size must lie within a band that depends on the length, since short texts
compress less. Simple counts of words, symbols, repeated lines and repeated phrases
are reported beside it, and two of them reject a text on their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from reckon.llm.text import documents, window_hashes, word_hashes, words

_SPACES = " \t\n\v\f\r"
_SYMBOLS = "#*$%&|<>"

_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_ARROW = pa.struct(
    [(x, pa.int64()) for x in _COUNTS]
    + [("base_failed", pa.bool_()), ("kept", pa.bool_()), ("ratio", pa.float64()), ("bad_chunks", pa.int64())]
)
MEASURES = from_arrow_type(_ARROW)


@dataclass(frozen=True)
class Rules:
    """Limits of :func:`judge_quality`.

    ``bands`` holds (length in bytes, lowest ratio, highest ratio) in ascending order;
    between two lengths the limits follow the logarithm of the length. The lowest
    ratios lie about a quarter or more under those of prose in European languages, legal
    texts with their set phrases among them. Texts and
    chunks shorter than the first length are not judged by compression. A text is
    also rejected if more than ``max_bad_chunks`` of its chunks break their limits.
    """

    min_words: int = 20
    repeat_percent: int = 30
    window: int = 8
    chunk_bytes: int = 4096
    max_bad_chunks: float = 1 / 3
    level: int = 3
    bands: tuple[tuple[int, float, float], ...] = (
        (128, 0.38, 0.98),
        (256, 0.38, 0.88),
        (512, 0.36, 0.80),
        (1024, 0.33, 0.70),
        (2048, 0.30, 0.64),
        (4096, 0.27, 0.60),
        (8192, 0.25, 0.58),
        (16384, 0.235, 0.56),
        (131072, 0.22, 0.55),
        (1 << 20, 0.21, 0.55),
        (1 << 23, 0.20, 0.55),
    )


def repeated_words(found: list[bytes], window: int) -> int:
    """How many words lie in a ``window``-word run that the text holds twice or more.

    Hashes find the runs that may repeat; only those are compared word by word.
    """
    hashes = window_hashes(word_hashes(found), window)
    if len(hashes) < 2:
        return 0
    order = np.argsort(hashes, kind="stable")
    same = hashes[order][1:] == hashes[order][:-1]
    if not same.any():
        return 0
    maybe = order[np.r_[same, False] | np.r_[False, same]]
    starts: dict[tuple[bytes, ...], list[int]] = {}
    for i in maybe.tolist():
        starts.setdefault(tuple(found[i : i + window]), []).append(i)
    edges = np.zeros(len(found) + 1, np.int64)
    for at in starts.values():
        if len(at) > 1:
            np.add.at(edges, at, 1)
            np.add.at(edges, np.add(at, window), -1)
    return int((np.cumsum(edges) > 0).sum())


def compression(data: bytes, rules: Rules, compress) -> tuple[float, int, int]:
    """The ratio of the whole text, and how many of its fixed chunks break their limits, of how many."""
    chunks = [data[i : i + rules.chunk_bytes] for i in range(0, len(data), rules.chunk_bytes)]
    if len(chunks) > 1 and len(chunks[-1]) < rules.chunk_bytes:
        chunks[-2:] = [chunks[-2] + chunks[-1]]
    ratios = [len(compress(x)) / len(x) for x in chunks]
    bad = sum(not within(len(x), ratio, rules) for x, ratio in zip(chunks, ratios))
    return ratios[0] if len(chunks) == 1 else len(compress(data)) / len(data), bad, len(chunks)


def within(n_bytes: int, ratio: float, rules: Rules) -> bool:
    """Whether a text of ``n_bytes`` may have this compression ratio."""
    lengths, low, high = zip(*rules.bands)
    if n_bytes < lengths[0]:
        return True
    at, known = np.log(n_bytes), np.log(lengths)
    return bool(np.interp(at, known, low) <= ratio <= np.interp(at, known, high))


def measure(text: str | None, rules: Rules, compress) -> dict:
    """Counts, compression and verdict of one text, as in :data:`MEASURES`."""
    text = text or ""
    found, data = words(text), text.encode()
    lines = [x for x in text.split("\n") if x.strip(_SPACES)]
    n_repeat = repeated_words(found, rules.window)
    failed = len(found) < rules.min_words or 100 * n_repeat > rules.repeat_percent * len(found)
    ratio, bad, chunks = compression(data, rules, compress) if data else (None, 0, 0)
    return {
        "n_words": len(found),
        "word_chars": len(text) - sum(map(text.count, _SPACES)),
        "n_symbols": sum(map(text.count, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": n_repeat,
        "base_failed": failed,
        "kept": not failed and within(len(data), ratio, rules) and bad <= rules.max_bad_chunks * chunks,
        "ratio": ratio,
        "bad_chunks": bad,
    }


def judge_quality(docs: DataFrame, rules: Rules = Rules(), text: str = "text", name: str = "quality") -> DataFrame:
    """``docs`` with a struct column ``name`` of :data:`MEASURES`.

    A NULL or empty text has no words and is rejected. Rows are judged one by one, so
    repeated rows get equal results; an existing column of that name is replaced.
    """

    @F.arrow_udf(MEASURES)
    def judged(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=rules.level).compress
        return pa.array([measure(x.as_py(), rules, compress) for x in texts], _ARROW)

    return docs.withColumn(name, judged(F.col(text)))


def compression_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's counts and whether the quality rules keep it."""
    return judge_quality(documents(spark, source_dir).select("doc_id", "text")).select("doc_id", "quality.*")


def keep_good(docs: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """The documents that the quality rules keep, with their own columns; NULL and empty texts go."""
    return judge_quality(docs, rules, name="_quality").where("_quality.kept").select(*docs.columns)
