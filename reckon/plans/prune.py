"""Named queries of counter pruning, each a function of ``(spark, source_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reckon.operators import prune as pr
from reckon.plans import jobs
from reckon.schemas import CUSTOMER_IMAGES, SPACE_IMAGES
from reckon.sources import read_inputs
from reckon.sources.sinks import work_dir


def _flagged(spark: SparkSession, source_dir: str) -> DataFrame:
    t = read_inputs(spark, source_dir)
    return pr.flag_prunable(t.entity_counters, t.images)


def prunable_space_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.prunable_space_counters(_flagged(spark, source_dir))


def prunable_customer_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.prunable_customer_counters(_flagged(spark, source_dir))


def delete_space_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.kept_counters(_flagged(spark, source_dir), SPACE_IMAGES)


def delete_customer_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return pr.kept_counters(_flagged(spark, source_dir), CUSTOMER_IMAGES)


def _run(spark: SparkSession, source_dir: str, delete: bool) -> jobs.JobRun:
    t = read_inputs(spark, source_dir)
    return jobs.run_prune_job(
        spark, t.images, t.entity_counters,
        jobs.JobOutputs.under(work_dir(spark, "prune-job"), "prune"),
        delete=delete,
        input_paths=[f"{source_dir}/images.parquet", f"{source_dir}/entity_counters.parquet"],
    )


def prune_counters_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The review step: the numbered list of counters pruning would remove."""
    return _run(spark, source_dir, delete=False).report


def prune_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prune with deletion switched on; returns the kept counters it published."""
    return _run(spark, source_dir, delete=True).table


def prune_counters_deleted(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prune with deletion switched on; returns the deleted rows it published."""
    return _run(spark, source_dir, delete=True).deleted
