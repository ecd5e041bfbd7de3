"""Prepare a corpus for training: keep good documents, remove boilerplate and near
duplicates, mix the sources and encode the result.

``STAGES`` names the steps in order. Each takes ``(spark, docs, source_dir)`` and
returns a DataFrame; all but the last keep the columns of their input, whatever their
names. NULL and empty texts go with the first stage; repeated rows are kept until one of
each group of near duplicates is chosen, and an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.llm import bpe, lines, mixing, near_duplicates, quality
from reckon.llm.text import documents
from reckon.sources.sinks import work_dir, write_and_read


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality.keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without lines that many sources share."""
    return lines.drop_boilerplate(docs)


def near_duplicate_join(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def source_mix(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.take_copies(docs)


def tokens(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents with their token ids instead of the text."""
    return bpe.encode_texts(docs).drop("text")


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicate_join),
    ("source mix", source_mix),
    ("tokens", tokens),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each is written to the shared work folder."""
    folder, docs = work_dir(spark, "corpus"), documents(spark, source_dir)
    for i, (_, stage) in enumerate(STAGES):
        docs = write_and_read(stage(spark, docs, source_dir), f"{folder}/{i}")
    return docs
