"""Language identification with hyperdimensional letter profiles.

Every letter has a fixed random vector of +1 and -1. A three-letter sequence is the
product of its letters' vectors, each rotated by its place, so that "the" and "het"
differ; a text is the sum of its sequences, and a language the sum of its texts.
Vectors of unlike sequences are nearly orthogonal, so the cosine between a text and
a language tells how much of their letter sequences they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.text import documents, groups

UNKNOWN = "und"
DIMENSIONS = 1024
#: Letter sequences that are counted at once.
_PIECE = 1 << 20
#: Unlike letter sequences whose vectors are held at once.
_SEQUENCES = 1 << 14


@cache
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def letter_vectors(letters: np.ndarray) -> np.ndarray:
    """A vector of +1 and -1 for each code point, the same in every process.

    The signs are the bits of mixed numbers, so each of all letters has a vector of its own
    and no table of them is needed. Code point 0 stands for everything that is no letter.
    """
    x = (letters[:, None].astype(np.uint64) << np.uint64(8)) + np.arange(DIMENSIONS // 64, dtype=np.uint64) + np.uint64(1)
    x *= np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    bits = np.unpackbits((x ^ (x >> np.uint64(31))).astype("<u8").view(np.uint8), axis=1)
    return bits.astype(np.int8) * 2 - 1


def bundle(texts: list[str], rows: list[int], n_rows: int) -> np.ndarray:
    """Sum the letter-sequence vectors of each text into the row given for it."""
    out = np.zeros((n_rows, DIMENSIONS), np.float32)
    # A blank on both sides of a text, so that its first and last letters begin and end words.
    lowered = [f" {x.lower()} " for x in texts]
    sizes = [len(x) for x in lowered]
    row_of, text_of = np.repeat(np.array(rows, np.int64), sizes), np.repeat(np.arange(len(texts)), sizes)
    points = np.frombuffer("".join(lowered).encode("utf-32-le", "surrogatepass"), np.uint32)
    points = np.where(_letters()[points], points, 0)
    for start in range(0, len(points) - 2, _PIECE):
        part = points[start : start + _PIECE + 2]
        letters, symbols = np.unique(np.append(part, 0), return_inverse=True)
        base = len(letters)
        codes = (symbols[:-3] * base + symbols[1:-2]) * base + symbols[2:-1]
        # A sequence that reaches into the next text belongs to neither.
        here = (codes > 0) & (text_of[start : start + len(codes)] == text_of[start + 2 : start + 2 + len(codes)])
        if not here.any():
            continue
        used, column = np.unique(codes[here], return_inverse=True)
        signs = letter_vectors(letters)
        first, second, third = (np.roll(signs, place, axis=1) for place in (2, 1, 0))
        at = row_of[start : start + len(codes)][here]
        low, n = at.min(), at.max() - at.min() + 1
        for i in range(0, len(used), _SEQUENCES):
            some = used[i : i + _SEQUENCES]
            vectors = (first[some // base**2] * second[some // base % base] * third[some % base]).astype(np.float32)
            mine = (column >= i) & (column < i + len(some)) if len(used) > _SEQUENCES else slice(None)
            counts = np.bincount((at[mine] - low) * len(some) + column[mine] - i, minlength=n * len(some))
            out[low : low + n] += counts.reshape(n, -1).astype(np.float32) @ vectors
    return out


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """The unit vector of each language in ``docs`` (``text``, ``lang``); NULLs are left out.

    Each task sums its own texts; what reaches the driver is one vector per language.
    """

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            texts, langs = batch["text"].to_pylist(), batch["lang"].to_pylist()
            for part in groups(map(len, texts)):
                names = sorted(set(langs[part]))
                for name, vector in zip(names, bundle(texts[part], [names.index(x) for x in langs[part]], len(names))):
                    total[name] = total.get(name, 0) + vector.astype(np.float64)
        if total:
            yield pa.record_batch([pa.array(total.keys()), pa.array([x.tolist() for x in total.values()])], names=["lang", "vector"])

    parts = docs.select("text", "lang").where("text is not null and lang is not null").mapInArrow(sums, "lang string, vector array<double>")
    summed = parts.select("lang", F.posexplode("vector")).groupBy("lang", "pos").agg(F.sum("col").alias("value"))
    profiles: dict[str, np.ndarray] = {}
    for lang, pos, value in summed.collect():
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[pos] = value
    return {name: v / np.linalg.norm(v) for name, v in sorted(profiles.items()) if v.any()}


def predict_language(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language (0 to 1).

    A text that is NULL or has no letter gets ``und`` and 0, as does every text if no
    language was learned; ties go to the first language by name.
    """
    names = [*profiles]
    against = np.array([*profiles.values()], np.float32).reshape(-1, DIMENSIONS).T

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        values = [x or "" for x in texts.to_pylist()]
        langs, scores = [], []
        for part in groups(map(len, values)):
            own = bundle(values[part], [*range(part.stop - part.start)], part.stop - part.start)
            size = np.linalg.norm(own, axis=1)
            cosines = own @ against / np.maximum(size, 1)[:, None] if names else np.zeros((len(own), 1))
            known = (size > 0) & bool(names)
            langs += [names[i] if ok else UNKNOWN for i, ok in zip(cosines.argmax(1).tolist(), known.tolist())]
            scores += np.where(known, cosines.max(1).clip(0, 1), 0).tolist()
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang_pred", "score"])

    return docs.withColumn("_language", predicted(F.col(text))).withColumns({x: F.col(f"_language.{x}") for x in ("lang_pred", "score")}).drop("_language")


def identified_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's predicted language, learned from four fifths of the documents.

    ``held_out`` marks the fifth that was not learned from.
    """
    docs = documents(spark, source_dir).withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False)))
    profiles = learn_languages(docs.where("not held_out"))
    return predict_language(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
