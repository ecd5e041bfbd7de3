"""Named input checks and detail cross-checks, each a function of ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.operators import audit, validation
from reckon.sources import read_inputs
from reckon.sources.sinks import publish, work_dir


def _quarantine(spark: SparkSession, rows: DataFrame, name: str) -> DataFrame:
    target = f"{work_dir(spark, 'quarantine')}/{name}"
    publish(rows, target)
    return spark.read.parquet(target)


def detail_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detail rows with a NULL customer or space, written to a quarantine folder."""
    t = read_inputs(spark, source_dir)
    return _quarantine(spark, validation.detail_key_violations(t.images, t.image_storage), "detail_key_violations")


def malformed_asset_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hosted adjuncts with a malformed asset id, written to a quarantine folder."""
    t = read_inputs(spark, source_dir)
    return _quarantine(spark, validation.malformed_asset_ids(t.adjuncts), "malformed_asset_ids")


def invalid_counter_scopes(spark: SparkSession, source_dir: str) -> DataFrame:
    return validation.invalid_counter_scopes(read_inputs(spark, source_dir).entity_counters)


def summary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_inputs(spark, source_dir)
    return validation.summary_key_violations(t.customer_storage, t.entity_counters)


def input_validation_report(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_inputs(spark, source_dir)
    return validation.input_validation_report(t.images, t.image_storage, t.adjuncts, t.customer_storage, t.entity_counters)


def detail_count_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_inputs(spark, source_dir)
    return audit.detail_count_mismatch(t.images, t.image_storage)


def repeated_detail_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_inputs(spark, source_dir)
    return audit.repeated_detail_rows(t.images, t.image_storage)


def unmatched_detail_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_inputs(spark, source_dir)
    return audit.unmatched_detail_ids(t.images, t.image_storage)
