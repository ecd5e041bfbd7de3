"""Words and word shingles of a text, as used by several operators.

Words are runs of characters other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return); that is exactly how ``bytes.split``
splits UTF-8 text. Comparing without case folds A-Z only, which is ``bytes.lower``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash

SHINGLE_WORDS = 5

#: Odd 64-bit multipliers, one for each word of a window; they only need to differ.
_MULTIPLIERS = np.random.default_rng(20240501).integers(1 << 62, 1 << 63, 64, dtype=np.uint64) | np.uint64(1)


def documents(spark, source_dir: str):
    """The ``documents`` table of ``source_dir``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/documents.parquet")


def words(text: str | None) -> list[bytes]:
    """The words of ``text`` in UTF-8; none for NULL."""
    return text.encode().split() if text else []


def folded_words(text: str | None) -> list[bytes]:
    """:func:`words` with A-Z in lower case."""
    return text.encode().lower().split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word, the same in every process."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each run of ``width`` words, from the hashes of the words."""
    n = len(hashes) - width + 1
    if n <= 0:
        return hashes[:0]
    out = hashes[:n] * _MULTIPLIERS[0]
    for i in range(1, width):
        out += hashes[i : i + n] * _MULTIPLIERS[i]
    return out


def shingles(text: str | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """The sorted distinct hashes of the ``width``-word shingles of a text.

    A text with fewer words has one shingle, all of them; one without words has none.
    """
    hashes = word_hashes(folded_words(text))
    return np.unique(window_hashes(hashes, min(width, max(len(hashes), 1))))


def groups(sizes: Iterable[int], rows: int = 256, characters: int = 1 << 20) -> Iterator[slice]:
    """Consecutive rows to handle together, so that a task's memory doesn't depend on the
    batch: at most ``rows``, and ``characters`` in all unless one row alone has more."""
    start = total = i = 0
    for i, size in enumerate(sizes, 1):
        if i - 1 > start and (i - 1 - start >= rows or total + size > characters):
            yield slice(start, i - 1)
            start, total = i - 1, 0
        total += size
    if i > start:
        yield slice(start, i)


def runs(batches: Iterable[pa.RecordBatch], keys: int) -> Iterator[tuple[tuple, list[tuple]]]:
    """Consecutive rows with equal values in the first ``keys`` columns: these values, and
    the other columns of each row. Runs may reach over batches."""
    parts = (batch.slice(i, 64) for batch in batches for i in range(0, len(batch), 64))
    rows = (row for part in parts for row in zip(*(x.to_pylist() for x in part.columns)))
    for key, same in groupby(rows, lambda row: row[:keys]):
        yield key, [row[keys:] for row in same]
