"""Document fingerprints: bottom-k sketches of word shingles.

A fingerprint is the k smallest distinct hashes of a text's shingles. Those of two
parts give that of the whole, and two fingerprints tell how much two texts have in
common, how much of one lies in the other and how many distinct shingles each has.
A text with fewer than k shingles is kept whole, and all of these are then exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.llm.text import shingles

K = 256
#: Bytes that are kept of each hash.
_BYTES = 6


def sketch(text: str | None, k: int = K) -> bytes:
    """The fingerprint of a text; a text without words has an empty one."""
    return pack(shingles(text)[:k])


def pack(hashes: np.ndarray) -> bytes:
    """Ascending 64-bit hashes as a fingerprint."""
    return hashes.astype(">u8").view(np.uint8).reshape(-1, 8)[:, :_BYTES].tobytes()


def unpack(fingerprint: bytes) -> np.ndarray:
    """The hashes in a fingerprint, ascending."""
    out = np.zeros((len(fingerprint) // _BYTES, 8), np.uint8)
    out[:, 8 - _BYTES :] = np.frombuffer(fingerprint, np.uint8).reshape(-1, _BYTES)
    return out.view(">u8")[:, 0].astype(np.uint64)


def merge(fingerprints: list[bytes], k: int = K) -> bytes:
    """The fingerprint of all parts together."""
    every = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(unpack, fingerprints)]))[:k]
    return pack(every << np.uint64(64 - 8 * _BYTES))


def resemblance(a: bytes, b: bytes, k: int = K) -> float:
    """Estimated share of the distinct shingles of two texts that both have (Jaccard); 1 for two empty texts."""
    x, y = unpack(a), unpack(b)
    both = np.union1d(x, y)[:k]
    return float(np.isin(both, np.intersect1d(x, y)).mean()) if len(both) else 1.0


def distinct_shingles(a: bytes, k: int = K) -> float:
    """Estimated number of distinct shingles."""
    x = unpack(a)
    return float(len(x)) if len(x) < k else (k - 1) * 2.0 ** (8 * _BYTES) / float(x[k - 1])


def containment(a: bytes, b: bytes, k: int = K) -> float:
    """Estimated share of the first text's distinct shingles that the second has too; 1 for an empty text."""
    if not a:
        return 1.0
    return min(1.0, resemblance(a, b, k) * distinct_shingles(merge([a, b], k), k) / distinct_shingles(a, k))


def fingerprint(docs: DataFrame, text: str = "text", name: str = "fingerprint", k: int = K) -> DataFrame:
    """``docs`` with the fingerprint of each whole text in binary column ``name``."""
    made = F.arrow_udf(lambda texts: pa.array([sketch(x.as_py(), k) for x in texts], pa.binary()), "binary")
    return docs.withColumn(name, made(F.col(text)))


def merge_fingerprints(parts: DataFrame, by: str, name: str = "fingerprint", k: int = K) -> DataFrame:
    """One fingerprint for each value of string column ``by``, from those of its parts.

    Each task first merges what it has, so a value with most of the rows sends one
    fingerprint from each task. NULL is a value like others; NULL fingerprints are empty.
    """

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str | None, bytes] = {}
        for batch in batches:
            for key, part in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                total[key] = merge([total.get(key, b""), part or b""], k)
        if total:
            yield pa.record_batch([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.binary())], names=[by, name])

    schema = f"`{by}` string, `{name}` binary"
    return parts.select(by, name).mapInArrow(merged, schema).repartition(by).mapInArrow(merged, schema)


def compare_texts(docs: DataFrame, text: str, others: list[str], name: str = "compared", k: int = K) -> DataFrame:
    """``docs`` with the fingerprint of string column ``text`` compared with those of columns ``others``.

    Adds a struct column ``name``: ``fingerprint``, ``n_shingles`` (estimated number of
    distinct ones), and for each of ``others`` in order its fingerprint in array
    ``others`` and the estimated resemblance in array ``resemblances``. A NULL text is empty.
    """

    @F.arrow_udf("fingerprint binary, n_shingles double, others array<binary>, resemblances array<double>")
    def compared(*columns: pa.Array) -> pa.Array:
        # Versions of a text tend to stand near each other, so the last few are remembered.
        known = lru_cache(2 * len(columns))(lambda value: sketch(value, k))
        out = []
        for own, *rest in zip(*columns):
            first, *found = (known(x.as_py() or "") for x in (own, *rest))
            out.append((first, distinct_shingles(first, k), found, [resemblance(first, x, k) for x in found]))
        kinds = [pa.binary(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.float64())]
        columns = [pa.array(x, kind) for x, kind in zip([*zip(*out)] or [()] * 4, kinds)]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "n_shingles", "others", "resemblances"])

    return docs.withColumn(name, compared(*map(F.col, (text, *others))))
