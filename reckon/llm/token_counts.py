"""Token counts of the fields or sections of a document.

Encoding the parts of a document one by one gives other tokens than encoding the
document, since tokens may cross the boundaries. Here each document is encoded once,
whole; every token covers a span of its bytes, and the span is looked up among the
parts' spans. A token that crosses a boundary is allocated by an explicit rule.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.llm.bpe import codec, shared_vocabulary
from reckon.llm.text import documents, groups


def first_part(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A token counts for the part that holds its first byte."""
    return np.bincount(np.searchsorted(bounds, starts, "right") - 1, minlength=len(bounds) - 1)


def last_part(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A token counts for the part that holds its last byte."""
    return np.bincount(np.searchsorted(bounds, ends - 1, "right") - 1, minlength=len(bounds) - 1)


def shared_out(starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A token is divided among its parts by the bytes it has in each."""
    known = np.concatenate([[0], ends])
    return np.diff(np.interp(bounds, known, np.arange(len(known))))


RULES: dict[str, Callable] = {"first": first_part, "last": last_part, "share": shared_out}


def count_tokens(docs: DataFrame, parts: Column, rule: str = "first", vocabulary: str | None = None, name: str = "part_tokens") -> DataFrame:
    """``docs`` with the tokens of each of its ``parts`` in an array column ``name``.

    ``parts`` is an array of strings that follow each other in the document: sections
    of one text, or several fields. A NULL part is empty and has no tokens; NULL
    instead of an array gives an empty array. The counts of a document add up to the
    tokens of its whole text under every rule of :data:`RULES`.
    """
    content, allocate = shared_vocabulary(docs.sparkSession, vocabulary), RULES[rule]

    @F.arrow_udf("array<double>")
    def counted(arrays: pa.Array) -> pa.Array:
        own = codec(content.value)
        lengths = np.array([*map(len, own.tokens)])
        rows = [[x or "" for x in row or []] for row in arrays.to_pylist()]
        texts, out = ["".join(x) for x in rows], []
        for part in groups(map(len, texts)):
            for pieces, ids in zip(rows[part], own.encode(texts[part])):
                bounds = np.cumsum([0, *(len(x.encode()) for x in pieces)])
                ends = np.cumsum(lengths[ids])
                out.append(allocate(np.concatenate([[0], ends[:-1]]), ends, bounds).astype(float) if len(ends) else np.zeros(len(pieces)))
        return pa.array(out, pa.list_(pa.float64()))

    return docs.withColumn(name, counted(parts))


def line_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The tokens of each line of every document, line breaks included.

    One row for each line: ``section`` numbers a document's lines from 0. A NULL text
    has one empty line.
    """
    lines = F.split(F.coalesce("text", F.lit("")), "(?<=\n)")
    counted = count_tokens(documents(spark, source_dir).select("doc_id", lines.alias("lines")), F.col("lines"))
    each = counted.select("doc_id", F.posexplode(F.arrays_zip(F.transform("lines", F.length).alias("n_chars"), F.col("part_tokens").alias("n_tokens"))).alias("section", "x"))
    return each.select("doc_id", "section", F.col("x.n_chars").cast("long").alias("n_chars"), F.col("x.n_tokens").cast("long").alias("n_tokens"))
