"""Named queries of the storage reconciliation, each a function of
``(spark, source_dir)`` reading the tables stored under ``source_dir``.

Queries that only compute return lazy DataFrames. Queries whose purpose is a
write (the job, its dry run, the changeset, the metrics table) run it into a fresh
folder under the session's shared checkpoint folder and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.ordering import with_position
from reckon.functions.time import DEFAULT_AS_OF
from reckon.operators import audit
from reckon.operators import storage as st
from reckon.operators.metrics import MetricsSettings, storage_drift_metrics as fold_storage_drift, storage_metrics_table as storage_metrics
from reckon.plans import jobs
from reckon.sources import read_inputs
from reckon.sources.sinks import append_table, work_dir

DATABASE = "images"
NAMESPACE = "reconciliation"


def _tables(spark: SparkSession, source_dir: str):
    return read_inputs(spark, source_dir)


def _paired(t) -> DataFrame:
    return st.pair_storage(t.customer_storage, st.actual_storage(t.image_storage, t.adjuncts))


def _repaired(t, as_of=DEFAULT_AS_OF) -> DataFrame:
    return st.reconcile_storage(t.customer_storage, _paired(t), as_of)


def _report(t) -> DataFrame:
    return st.storage_drift_report(_paired(t))


def _input_paths(source_dir: str) -> list[str]:
    return [f"{source_dir}/{name}.parquet" for name in ("image_storage", "adjuncts", "customer_storage")]


def hosted_adjuncts(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.hosted_adjuncts(_tables(spark, source_dir).adjuncts)


def adjunct_asset_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.adjunct_asset_keys(_tables(spark, source_dir).adjuncts)


def hosted_adjunct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.hosted_adjunct_counts(_tables(spark, source_dir).adjuncts)


def space_storage_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.space_storage_totals(_tables(spark, source_dir).image_storage)


def actual_storage(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return st.actual_storage(t.image_storage, t.adjuncts)


def paired_storage(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.paired_storage(_paired(_tables(spark, source_dir)))


def storage_deltas(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.storage_deltas(_paired(_tables(spark, source_dir)))


def storage_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(_tables(spark, source_dir))


def live_space_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.live_space_drift(_report(_tables(spark, source_dir)))


def emptied_space_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Emptied spaces only need the image storage keys; adjuncts are never read."""
    t = _tables(spark, source_dir)
    keys = st.storage_keys(t.image_storage).select(*st.SPACE_KEYS, *[F.lit(0).cast("long").alias(m) for m in st.MEASURES])
    return st.emptied_space_drift(st.storage_drift_report(st.pair_storage(t.customer_storage, keys)))


def emptied_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return st.emptied_spaces(t.customer_storage, t.image_storage)


def ordered_storage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drift report numbered in published order: changed, then new, then emptied."""
    report = _report(_tables(spark, source_dir))
    rank = F.when(F.col("status") == st.CHANGED, 0).when(F.col("status") == st.NEW, 1).otherwise(2)
    numbered = with_position(report.withColumn("_rank", rank), [F.col("_rank"), F.col("customer"), F.col("space")])
    return numbered.select("position", *st.REPORT_COLUMNS)


def storage_drift_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return fold_storage_drift(_report(_tables(spark, source_dir)))


def storage_metrics_table(spark: SparkSession, source_dir: str, settings: MetricsSettings | None = None) -> DataFrame:
    """The five metric rows, appended to a metrics table unless publishing is off."""
    settings = settings or MetricsSettings(database_name=DATABASE, namespace=NAMESPACE)
    rows = storage_metrics(_report(_tables(spark, source_dir)), settings)
    if not settings.enabled:
        return rows
    target = f"{work_dir(spark, 'storage-metrics')}/metrics"
    append_table(rows, target)
    return spark.read.parquet(target)


def customer_drift_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.customer_drift_summary(_report(_tables(spark, source_dir)))


def upsert_storage(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    return st.upsert_storage(t.customer_storage, st.actual_storage(t.image_storage, t.adjuncts), as_of)


def zero_emptied_spaces(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    t = _tables(spark, source_dir)
    return st.zero_emptied_spaces(t.customer_storage, t.image_storage, as_of)


def update_storage_totals(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return st.update_storage_totals(_tables(spark, source_dir).customer_storage, as_of)


def storage_total_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.total_rows(_tables(spark, source_dir).customer_storage)


def storage_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return st.storage_rollup(_repaired(_tables(spark, source_dir)))


def total_row_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return audit.total_row_drift(t.customer_storage, _repaired(t))


def storage_rerun_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of a second run against the first run's repaired summary (always empty)."""
    t = _tables(spark, source_dir)
    actual = st.actual_storage(t.image_storage, t.adjuncts)
    repaired = st.reconcile_storage(t.customer_storage, st.pair_storage(t.customer_storage, actual), DEFAULT_AS_OF)
    return st.storage_drift_report(st.pair_storage(repaired, actual))


def customer_storage_actual(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return audit.customer_storage_actual(st.actual_storage(t.image_storage, t.adjuncts))


def stale_customer_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return audit.stale_customer_totals(_tables(spark, source_dir).customer_storage)


def customers_without_total_row(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return audit.customers_without_total_row(t.customer_storage, t.image_storage)


def stale_total_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return audit.stale_total_rows(t.customer_storage, t.image_storage)


def policy_reset_spaces(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return audit.policy_reset_spaces(t.customer_storage, t.image_storage)


def orphan_hosted_adjuncts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return audit.orphan_hosted_adjuncts(t.adjuncts, t.image_storage)


def storage_repair_changeset(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Inserted and changed summary rows, staged for a merge into the service's database.

    Runs the storage job as a dry run with the changeset switched on and metrics
    off: the changeset and the drift report come from one snapshot of the inputs.
    """
    t = _tables(spark, source_dir)
    run = jobs.run_storage_job(
        spark, t.image_storage, t.adjuncts, t.customer_storage,
        jobs.JobOutputs.under(work_dir(spark, "storage-changeset"), "storage"),
        as_of=as_of, dry_run=True, metrics=MetricsSettings(database_name=DATABASE, enabled=False),
        input_paths=_input_paths(source_dir), changeset=True,
    )
    return run.changeset


def reconcile_storage(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, dry_run: bool = False) -> DataFrame:
    """Run the storage job and return the repaired summary it published."""
    t = _tables(spark, source_dir)
    run = jobs.run_storage_job(
        spark, t.image_storage, t.adjuncts, t.customer_storage,
        jobs.JobOutputs.under(work_dir(spark, "storage-job"), "storage"),
        as_of=as_of, dry_run=dry_run, metrics=MetricsSettings(database_name=DATABASE, namespace=NAMESPACE),
        input_paths=_input_paths(source_dir),
    )
    return run.report if dry_run else run.table


def reconcile_storage_dry_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the storage job without repairing and return the drift report it published."""
    return reconcile_storage(spark, source_dir, dry_run=True)


def customer_storage_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Images and bytes added per customer and month, and the bytes held so far."""
    t = _tables(spark, source_dir)
    return st.customer_storage_growth(t.images, t.image_storage)


def reconcile_adjunct_sizes(spark: SparkSession, source_dir: str, dry_run: bool = False) -> DataFrame:
    """Image storage with recomputed adjunct bytes; on a dry run, the rows that would change."""
    t = _tables(spark, source_dir)
    outputs = jobs.JobOutputs.under(work_dir(spark, "adjunct-sizes"), "adjunct_sizes")
    run = jobs.run_adjunct_size_job(spark, t.image_storage, t.adjuncts, outputs, dry_run=dry_run, input_paths=_input_paths(source_dir))
    return run.report if dry_run else run.table


def rebuild_customer_storage(spark: SparkSession, source_dir: str, as_of=DEFAULT_AS_OF, dry_run: bool = False) -> DataFrame:
    """The rebuilt storage summary; on a dry run, the stored rows that would be merged."""
    t = _tables(spark, source_dir)
    outputs = jobs.JobOutputs.under(work_dir(spark, "storage-rebuild"), "rebuild")
    run = jobs.run_storage_rebuild_job(
        spark, t.image_storage, t.adjuncts, t.customer_storage, outputs, as_of=as_of, dry_run=dry_run, input_paths=_input_paths(source_dir)
    )
    return run.report if dry_run else run.table
