"""Named queries of the counter reconciliation, each a function of
``(spark, source_dir)``; see :mod:`reckon.plans.storage` for the conventions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.ordering import with_position
from reckon.functions.time import DEFAULT_AS_OF
from reckon.operators import audit
from reckon.operators import counters as ct
from reckon.operators.metrics import METRIC_COLUMNS, MetricsSettings, counter_drift_metrics as fold_counter_drift, counter_metrics_table as counter_metrics
from reckon.plans import jobs
from reckon.plans.storage import DATABASE, NAMESPACE
from reckon.schemas import TABLES
from reckon.sources import read_inputs
from reckon.sources.sinks import append_table, work_dir
from reckon.sources.tables import Inputs


def _tables(spark: SparkSession, source_dir: str):
    return read_inputs(spark, source_dir)


def _paired(t) -> DataFrame:
    return ct.pair_counters(t.entity_counters, ct.space_image_counts(t.images))


def _repaired(t) -> DataFrame:
    return ct.reconcile_counters(t.entity_counters, _paired(t))


def _report(t) -> DataFrame:
    return ct.counter_drift_report(_paired(t))


def _input_paths(source_dir: str) -> list[str]:
    return [f"{source_dir}/{name}.parquet" for name in ("images", "entity_counters")]


def space_image_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ct.space_image_counts(_tables(spark, source_dir).images)


def customer_image_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return ct.customer_image_counts(_tables(spark, source_dir).images)


def space_image_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return ct.space_image_counters(_tables(spark, source_dir).entity_counters)


def space_counter_targets(spark: SparkSession, source_dir: str) -> DataFrame:
    return ct.space_counter_targets(ct.space_image_counts(_tables(spark, source_dir).images))


def paired_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return ct.paired_counters(_paired(_tables(spark, source_dir)))


def counter_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return _report(_tables(spark, source_dir))


def missing_space_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return ct.missing_space_counters(_paired(_tables(spark, source_dir)))


def orphan_space_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    return ct.orphan_space_counters(_paired(_tables(spark, source_dir)))


def ordered_counter_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The drift report numbered by customer, then scope compared as text."""
    numbered = with_position(_report(_tables(spark, source_dir)), [F.col("customer"), F.col("scope")])
    return numbered.select("position", *ct.REPORT_COLUMNS)


def counter_drift_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return fold_counter_drift(_report(_tables(spark, source_dir)))


def counter_metrics_table(spark: SparkSession, source_dir: str, settings: MetricsSettings | None = None) -> DataFrame:
    """The two metric rows, appended to a metrics table unless publishing is off."""
    settings = settings or MetricsSettings(database_name=DATABASE, namespace=NAMESPACE)
    rows = counter_metrics(_report(_tables(spark, source_dir)), settings)
    if not settings.enabled:
        return rows
    target = f"{work_dir(spark, 'counter-metrics')}/metrics"
    append_table(rows, target)
    return spark.read.parquet(target)


def upsert_counters(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return ct.upsert_counters(t.entity_counters, ct.space_image_counts(t.images))


def update_counter_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return ct.update_counter_totals(_tables(spark, source_dir).entity_counters)


def counter_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return ct.counter_rollup(_repaired(_tables(spark, source_dir)))


def counter_total_inflation(spark: SparkSession, source_dir: str) -> DataFrame:
    t = _tables(spark, source_dir)
    return audit.counter_total_inflation(_repaired(t), t.images)


def counter_rerun_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Drift of a second run against the first run's repaired counters: the orphans only."""
    t = _tables(spark, source_dir)
    counts = ct.space_image_counts(t.images)
    repaired = ct.reconcile_counters(t.entity_counters, ct.pair_counters(t.entity_counters, counts))
    return ct.counter_drift_report(ct.pair_counters(repaired, counts))


def counter_repair_changeset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Inserted and changed counter rows, staged for a merge into the service's database.

    Runs the counter job as a dry run with the changeset switched on and metrics off.
    """
    t = _tables(spark, source_dir)
    run = jobs.run_counter_job(
        spark, t.images, t.entity_counters,
        jobs.JobOutputs.under(work_dir(spark, "counter-changeset"), "counters"),
        dry_run=True, metrics=MetricsSettings(database_name=DATABASE, enabled=False),
        input_paths=_input_paths(source_dir), changeset=True,
    )
    return run.changeset


def reconcile_counters(spark: SparkSession, source_dir: str, dry_run: bool = False) -> DataFrame:
    """Run the counter job and return the repaired counters it published."""
    t = _tables(spark, source_dir)
    run = jobs.run_counter_job(
        spark, t.images, t.entity_counters,
        jobs.JobOutputs.under(work_dir(spark, "counter-job"), "counters"),
        dry_run=dry_run, metrics=MetricsSettings(database_name=DATABASE, namespace=NAMESPACE),
        input_paths=_input_paths(source_dir),
    )
    return run.report if dry_run else run.table


def reconcile_counters_dry_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the counter job without repairing and return the drift report it published."""
    return reconcile_counters(spark, source_dir, dry_run=True)


def scheduled_recalculation(
    spark: SparkSession,
    source_dir: str,
    as_of=DEFAULT_AS_OF,
    database_name: str = DATABASE,
    app_version: str = "1.0",
    namespace: str = NAMESPACE,
    dry_run: bool = False,
) -> DataFrame:
    """Both jobs on one snapshot of the inputs; returns the seven metric rows appended."""
    t = _tables(spark, source_dir)
    root = work_dir(spark, "scheduled")
    paths = [f"{source_dir}/{n}.parquet" for n in ("images", "image_storage", "adjuncts", "customer_storage", "entity_counters")]
    metrics = MetricsSettings(database_name=database_name, namespace=namespace, app_version=app_version)
    jobs.run_scheduled(spark, t, root, as_of=as_of, dry_run=dry_run, metrics=metrics, input_paths=paths)
    return spark.read.parquet(f"{root}/metrics").select(*METRIC_COLUMNS)


def metrics_history(
    spark: SparkSession,
    source_dir: str,
    first_as_of=DEFAULT_AS_OF,
    second_as_of=DEFAULT_AS_OF + dt.timedelta(days=1),
    database_name: str = DATABASE,
    app_version: str = "1.0",
    namespace: str = NAMESPACE,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """The shared metrics table after two scheduled runs, the second on the repaired tables.

    Shows that a repair holds: what is left of the drift are counters without images.
    """
    t = _tables(spark, source_dir)
    root = work_dir(spark, "metrics-history")
    for run, as_of in (("first", first_as_of), ("second", second_as_of)):
        metrics = MetricsSettings(database_name, namespace, app_version, names, recorded_at=as_of)
        jobs.run_scheduled(spark, t, f"{root}/{run}", as_of=as_of, metrics=metrics, metrics_path=f"{root}/metrics")
        repaired = {"customer_storage": f"{root}/{run}/storage_table", "entity_counters": f"{root}/{run}/counters_table"}
        t = Inputs(lambda name: spark.read.parquet(repaired.get(name, f"{source_dir}/{name}.parquet")))
    return spark.read.parquet(f"{root}/metrics")


def customer_images_drift_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer counters that differ from the images of their customer."""
    t = _tables(spark, source_dir)
    return ct.customer_images_drift_report(t.entity_counters, t.images)


def rebuild_counters(spark: SparkSession, source_dir: str, dry_run: bool = False) -> DataFrame:
    """The counters rebuilt from the images; on a dry run, those that would be deleted."""
    t = _tables(spark, source_dir)
    outputs = jobs.JobOutputs.under(work_dir(spark, "counter-rebuild"), "rebuild")
    run = jobs.run_rebuild_job(spark, t.images, t.entity_counters, outputs, dry_run=dry_run, input_paths=_input_paths(source_dir))
    return run.deleted if dry_run else run.table


def raise_next_space_ids(spark: SparkSession, source_dir: str, dry_run: bool = False) -> DataFrame:
    """All counters, with no id in use to be handed out again; on a dry run, those that would be raised."""
    outputs = jobs.JobOutputs.under(work_dir(spark, "space-ids"), "space_ids")
    paths = [f"{source_dir}/{name}.parquet" for name in TABLES]
    run = jobs.run_space_id_job(spark, _tables(spark, source_dir), outputs, dry_run=dry_run, input_paths=paths)
    return run.report if dry_run else run.table


def customer_counter_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per customer: drifted space counters by direction, orphans and absolute drift."""
    return audit.customer_counter_drift(_report(_tables(spark, source_dir)))
