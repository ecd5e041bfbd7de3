"""The three jobs: storage reconciliation, counter reconciliation and pruning.

Each job

1. reads its inputs once and writes a *snapshot* -- the paired, summary-sized
   table every output is derived from -- into its work folder. This cuts the
   lineage (a lost executor recomputes from the snapshot, not from the detail
   tables), and the report, the repaired table and the metrics all come from one
   reading of the inputs;
2. checks the snapshot (NULL detail keys, repeated summary keys, non-integer
   customer scopes) and stops before any write if a check fails; a malformed
   hosted asset id already fails step 1;
3. publishes the drift report, then the repaired table (skipped on a dry run),
   each once and all at once, to locations no input is read from;
4. appends its drift metrics to the metrics table, last, so a failed run
   publishes no metrics. Without metrics settings none are published.

A rerun after a stop starts again from the inputs with a fresh work folder.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon.functions.keys import is_integer_text
from reckon.functions.time import DEFAULT_AS_OF
from reckon.operators import audit
from reckon.operators import counters as ct
from reckon.operators import prune as pr
from reckon.operators import storage as st
from reckon.operators.metrics import MetricsSettings, counter_metrics_table, storage_metrics_table, with_time
from reckon.operators.space_ids import highest_space_ids, next_space_ids
from reckon.operators.validation import ValidationError
from reckon.schemas import COUNTER_KEYS, CUSTOMER_IMAGES, MEASURES, SPACE_IMAGES, SPACE_KEYS
from reckon.sources.sinks import append_table, check_target, publish_and_read, write_and_read
from reckon.sources.tables import Inputs

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class JobOutputs:
    """Output locations of one run, all under ``root`` by default.

    ``report`` and ``table`` (the repaired summary or the kept counters) must not
    exist yet; ``metrics`` is appended to; ``work`` holds the snapshot;
    ``changeset`` receives the rows a repair inserts or changes, when asked for.
    """

    report: str
    table: str
    metrics: str
    work: str
    deleted: str | None = None
    changeset: str | None = None

    @classmethod
    def under(cls, root: str, job: str, metrics: str | None = None) -> "JobOutputs":
        root = root.rstrip("/")
        return cls(
            report=f"{root}/{job}_report",
            table=f"{root}/{job}_table",
            metrics=metrics or f"{root}/metrics",
            work=f"{root}/{job}_work",
            deleted=f"{root}/{job}_deleted",
            changeset=f"{root}/{job}_changeset",
        )


@dataclass
class JobRun:
    """What a run published, read back from where it was written."""

    report: DataFrame
    table: DataFrame | None
    metrics: DataFrame | None
    snapshot: DataFrame
    deleted: DataFrame | None = None
    changeset: DataFrame | None = None


def _check_outputs(outputs: JobOutputs, input_paths) -> None:
    for path in (outputs.report, outputs.table, outputs.work, outputs.metrics, outputs.deleted, outputs.changeset):
        if path:
            check_target(path, list(input_paths))


def fail_on(spark: SparkSession, checks: DataFrame) -> None:
    """``checks`` has columns (check, violations); raise if any count is non-zero."""
    results = checks.collect()
    for r in results:
        log.info("check %s: %d violations", r["check"], r["violations"])
    failed = [f"{r['check']}: {r['violations']}" for r in results if r["violations"]]
    if failed:
        raise ValidationError("input checks failed, nothing written: " + "; ".join(failed))


# --- storage ------------------------------------------------------------------------


def storage_snapshot(image_storage: DataFrame, adjuncts: DataFrame, customer_storage: DataFrame) -> DataFrame:
    """The paired space rows plus the stored total rows, flagged by ``is_total``."""
    paired = st.pair_storage(customer_storage, st.actual_storage(image_storage, adjuncts)).withColumn("is_total", F.lit(False))
    totals = st.total_rows(customer_storage).select(
        *SPACE_KEYS,
        F.lit(False).alias("in_detail"),
        F.lit(True).alias("in_summary"),
        "storage_policy",
        "last_calculated",
        *[F.col(m).alias(f"{m}_stored") for m in MEASURES],
        *[F.lit(None).cast("long").alias(f"{m}_actual") for m in MEASURES],
        F.lit(True).alias("is_total"),
    )
    return paired.unionByName(totals)


def split_storage_snapshot(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(paired space rows, stored summary as it was) from a storage snapshot."""
    paired = snapshot.filter(~F.col("is_total")).drop("is_total")
    stored = snapshot.filter("in_summary").select(
        *SPACE_KEYS, "storage_policy", *[F.col(f"{m}_stored").alias(m) for m in MEASURES], "last_calculated"
    )
    return paired, stored


def storage_checks(snapshot: DataFrame) -> DataFrame:
    """NULL keys among the detail groups and repeated stored space keys."""
    null_keys = snapshot.filter(F.col("in_detail") & (F.col("customer").isNull() | F.col("space").isNull())).agg(
        F.count(F.lit(1)).alias("violations")
    ).select(F.lit("NULL customer or space in image_storage").alias("check"), "violations")
    repeated = (
        snapshot.filter(F.col("in_summary") & ~F.col("is_total"))
        .groupBy(*SPACE_KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("repeated (customer, space) in customer_storage").alias("check"), "violations")
    )
    return null_keys.unionByName(repeated)


def run_storage_job(
    spark: SparkSession,
    image_storage: DataFrame,
    adjuncts: DataFrame,
    customer_storage: DataFrame,
    outputs: JobOutputs,
    *,
    as_of=DEFAULT_AS_OF,
    dry_run: bool = False,
    metrics: MetricsSettings | None = None,
    input_paths=(),
    changeset: bool = False,
    check: bool | None = None,
) -> JobRun:
    """Recompute, report, repair (unless ``dry_run``) and measure customer storage.

    With ``changeset`` the rows the repair inserts or changes are published too,
    for applying to the summary's own database as a merge; they come from the
    same snapshot as the report, and are written even on a dry run.

    A hosted adjunct with a malformed asset id fails the snapshot step; NULL detail
    keys or repeated stored keys fail the checks. Either way nothing is published.
    A dry run without a changeset writes no rows of the summary, so by default it
    skips the checks that guard them; ``check`` overrides this either way.
    """
    metrics = metrics or MetricsSettings(database_name="", enabled=False)
    metrics.check()
    _check_outputs(outputs, input_paths)
    snapshot = write_and_read(storage_snapshot(image_storage, adjuncts, customer_storage), f"{outputs.work}/snapshot")
    if (changeset or not dry_run) if check is None else check:
        fail_on(spark, storage_checks(snapshot))
    paired, stored = split_storage_snapshot(snapshot)

    report = publish_and_read(st.storage_drift_report(paired), outputs.report, input_paths)
    log.info("storage drift report published to %s", outputs.report)
    spaces, totals = st.repair_parts(stored, paired, as_of)
    changes = None
    if changeset:
        changes = publish_and_read(audit.storage_repair_changeset(stored, spaces, totals, paired), outputs.changeset, input_paths)
    table = None
    if not dry_run:
        table = publish_and_read(st.summary_of(spaces, totals), outputs.table, input_paths)
        log.info("repaired storage summary published to %s", outputs.table)
    metric_rows = storage_metrics_table(report, metrics)
    if metrics.enabled:
        append_table(with_time(metric_rows, metrics), outputs.metrics)
        log.info("storage metrics appended to %s", outputs.metrics)
    return JobRun(report=report, table=table, metrics=metric_rows, snapshot=snapshot, changeset=changes)


# --- counters -----------------------------------------------------------------------


def counter_snapshot(images: DataFrame, entity_counters: DataFrame) -> DataFrame:
    """Paired space counters and counts, plus every other counter row as it is."""
    paired = ct.pair_counters(entity_counters, ct.space_image_counts(images)).withColumn("counter_type", F.lit(SPACE_IMAGES))
    others = ct.other_counters(entity_counters).select(
        "customer",
        "scope",
        F.lit(True).alias("has_counter"),
        F.lit(False).alias("has_images"),
        F.col("next_value").alias("stored"),
        F.lit(None).cast("int").alias("space"),
        F.lit(None).cast("long").alias("actual"),
        "counter_type",
    )
    return paired.unionByName(others)


def split_counter_snapshot(snapshot: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(paired space counters, stored counter table as it was) from a counter snapshot."""
    paired = snapshot.filter(F.col("counter_type") == SPACE_IMAGES).drop("counter_type")
    stored = snapshot.filter("has_counter").select("counter_type", "scope", "customer", F.col("stored").alias("next_value"))
    return paired, stored


def counter_checks(snapshot: DataFrame) -> DataFrame:
    """NULL image keys, repeated counter keys and non-integer customer counter scopes."""
    null_keys = snapshot.filter(F.col("has_images") & (F.col("customer").isNull() | F.col("space").isNull())).agg(
        F.count(F.lit(1)).alias("violations")
    ).select(F.lit("NULL customer or space in images").alias("check"), "violations")
    repeated = (
        snapshot.filter("has_counter")
        .groupBy(*COUNTER_KEYS)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col("n") > 1)
        .agg(F.count(F.lit(1)).alias("violations"))
        .select(F.lit("repeated (counter_type, scope, customer) in entity_counters").alias("check"), "violations")
    )
    scopes = snapshot.filter((F.col("counter_type") == CUSTOMER_IMAGES) & ~is_integer_text(F.col("scope"))).agg(
        F.count(F.lit(1)).alias("violations")
    ).select(F.lit("non-integer customer-images scope").alias("check"), "violations")
    return null_keys.unionByName(repeated).unionByName(scopes)


def run_counter_job(
    spark: SparkSession,
    images: DataFrame,
    entity_counters: DataFrame,
    outputs: JobOutputs,
    *,
    dry_run: bool = False,
    metrics: MetricsSettings | None = None,
    input_paths=(),
    changeset: bool = False,
    check: bool | None = None,
) -> JobRun:
    """Recount, report, repair (unless ``dry_run``) and measure the image counters.

    With ``changeset`` the counters the repair inserts or changes are published
    too, from the same snapshot as the report, even on a dry run. ``check`` as for
    :func:`run_storage_job`.
    """
    metrics = metrics or MetricsSettings(database_name="", enabled=False)
    metrics.check()
    _check_outputs(outputs, input_paths)
    snapshot = write_and_read(counter_snapshot(images, entity_counters), f"{outputs.work}/snapshot")
    if (changeset or not dry_run) if check is None else check:
        fail_on(spark, counter_checks(snapshot))
    paired, stored = split_counter_snapshot(snapshot)

    report = publish_and_read(ct.counter_drift_report(paired), outputs.report, input_paths)
    log.info("counter drift report published to %s", outputs.report)
    repaired = ct.reconcile_counters(stored, paired)
    changes = None
    if changeset:
        changes = publish_and_read(audit.counter_repair_changeset(stored, repaired), outputs.changeset, input_paths)
    table = None
    if not dry_run:
        table = publish_and_read(repaired, outputs.table, input_paths)
        log.info("repaired counters published to %s", outputs.table)
    metric_rows = counter_metrics_table(report, metrics)
    if metrics.enabled:
        append_table(with_time(metric_rows, metrics), outputs.metrics)
        log.info("counter metrics appended to %s", outputs.metrics)
    return JobRun(report=report, table=table, metrics=metric_rows, snapshot=snapshot, changeset=changes)


# --- pruning ------------------------------------------------------------------------


def run_prune_job(
    spark: SparkSession,
    images: DataFrame,
    entity_counters: DataFrame,
    outputs: JobOutputs,
    *,
    delete: bool = False,
    input_paths=(),
) -> JobRun:
    """Preview dead counters and, only when ``delete`` is set, remove them.

    The preview (``outputs.report``), the deleted rows (``outputs.deleted``) and the
    kept counters (``outputs.table``) are all derived from one flagged snapshot, so
    exactly the previewed rows are deleted -- unless images is empty, when the
    preview still lists the dead counters but nothing is deleted.
    """
    _check_outputs(outputs, input_paths)
    snapshot = write_and_read(pr.flag_prunable(entity_counters, images), f"{outputs.work}/snapshot")
    repeated = (
        snapshot.groupBy(*COUNTER_KEYS).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
        .agg(F.count(F.lit(1)).alias("violations")).select(F.lit("repeated counter keys").alias("check"), "violations")
    )
    fail_on(spark, repeated)
    report = publish_and_read(pr.prune_preview(snapshot), outputs.report, input_paths)
    log.info("prune preview published to %s", outputs.report)
    table = deleted = None
    if delete:
        deleted = publish_and_read(pr.deleted_counters(snapshot), outputs.deleted, input_paths)
        table = publish_and_read(pr.kept_counters(snapshot), outputs.table, input_paths)
        log.info("pruned counters published to %s, deleted rows to %s", outputs.table, outputs.deleted)
    return JobRun(report=report, table=table, metrics=None, snapshot=snapshot, deleted=deleted)


# --- complete rebuilds --------------------------------------------------------------


def run_rebuild_job(
    spark: SparkSession, images: DataFrame, entity_counters: DataFrame, outputs: JobOutputs, *, dry_run: bool = False, input_paths=()
) -> JobRun:
    """Make the image counters match the images completely.

    Publishes the counters that no image backs (``outputs.deleted``) and, unless
    ``dry_run``, the rebuilt counters (``outputs.table``).
    """
    _check_outputs(outputs, input_paths)
    snapshot = write_and_read(counter_snapshot(images, entity_counters), f"{outputs.work}/snapshot")
    fail_on(spark, counter_checks(snapshot))
    paired, stored = split_counter_snapshot(snapshot)
    flagged = ct.flag_rebuilt(stored, paired)
    deleted = publish_and_read(flagged.filter("deleted").select(*ct.COUNTER_COLUMNS), outputs.deleted, input_paths)
    table = None
    if not dry_run:
        kept = flagged.filter("not deleted").select("counter_type", "scope", "customer", F.col("rebuilt").alias("next_value"))
        table = publish_and_read(kept, outputs.table, input_paths)
    return JobRun(report=deleted, table=table, metrics=None, snapshot=snapshot, deleted=deleted)


def run_adjunct_size_job(
    spark: SparkSession, image_storage: DataFrame, adjuncts: DataFrame, outputs: JobOutputs, *, dry_run: bool = False, input_paths=()
) -> JobRun:
    """Recompute the adjunct bytes of every stored image.

    Publishes the rows that change, with the old and new value (``outputs.report``),
    and, unless ``dry_run``, the repaired table (``outputs.table``).
    """
    _check_outputs(outputs, input_paths)
    snapshot = write_and_read(st.recomputed_adjunct_sizes(image_storage, adjuncts), f"{outputs.work}/snapshot")
    changed = snapshot.filter(~F.col("adjunct_size").eqNullSafe(F.col("recomputed")))
    report = publish_and_read(changed.select("id", *SPACE_KEYS, "adjunct_size", "recomputed"), outputs.report, input_paths)
    table = None
    if not dry_run:
        repaired = snapshot.withColumn("adjunct_size", F.col("recomputed")).drop("recomputed")
        table = publish_and_read(repaired, outputs.table, input_paths)
    return JobRun(report=report, table=table, metrics=None, snapshot=snapshot)


def run_storage_rebuild_job(
    spark: SparkSession,
    image_storage: DataFrame,
    adjuncts: DataFrame,
    customer_storage: DataFrame,
    outputs: JobOutputs,
    *,
    as_of=DEFAULT_AS_OF,
    dry_run: bool = False,
    input_paths=(),
) -> JobRun:
    """Rebuild the storage summary completely, mending what the repair refuses or never fixes.

    Publishes the stored rows that are merged into one (``outputs.report``) and, unless
    ``dry_run``, the rebuilt summary (``outputs.table``). NULL detail keys stop the job.
    """
    _check_outputs(outputs, input_paths)
    actual = write_and_read(st.actual_storage(image_storage, adjuncts), f"{outputs.work}/snapshot")
    unnamed = F.count_if(F.col("customer").isNull() | F.col("space").isNull()).alias("violations")
    fail_on(spark, actual.agg(unnamed).select(F.lit("NULL customer or space in image_storage").alias("check"), "violations"))
    merged = publish_and_read(st.repeated_summary_rows(customer_storage), outputs.report, input_paths)
    table = None if dry_run else publish_and_read(st.rebuilt_storage(customer_storage, actual, as_of), outputs.table, input_paths)
    return JobRun(report=merged, table=table, metrics=None, snapshot=actual)


def run_space_id_job(spark: SparkSession, inputs: Inputs, outputs: JobOutputs, *, dry_run: bool = False, input_paths=()) -> JobRun:
    """Raise the counters that hand out space ids over every id in use.

    Publishes the raised counters with their old and corrected values (``outputs.report``)
    and, unless ``dry_run``, all counters (``outputs.table``).
    """
    _check_outputs(outputs, input_paths)
    highest = highest_space_ids(inputs.images, inputs.image_storage, inputs.adjuncts, inputs.customer_storage, inputs.entity_counters)
    snapshot = write_and_read(next_space_ids(inputs.entity_counters, highest), f"{outputs.work}/snapshot")
    report = publish_and_read(snapshot.where("corrected > next_value"), outputs.report, input_paths)
    table = None
    if not dry_run:
        table = publish_and_read(snapshot.withColumn("next_value", F.col("corrected")).drop("corrected"), outputs.table, input_paths)
    return JobRun(report=report, table=table, metrics=None, snapshot=snapshot)


# --- both jobs on one snapshot of the inputs ---------------------------------------


def run_scheduled(
    spark: SparkSession,
    inputs,
    root: str,
    *,
    as_of=DEFAULT_AS_OF,
    dry_run: bool = False,
    metrics: MetricsSettings | None = None,
    input_paths=(),
    changeset: bool = False,
    metrics_path: str | None = None,
) -> DataFrame:
    """Run the storage job and the counter job and return the metrics both appended.

    The jobs share no table, so their order changes no value; they are submitted
    concurrently and Spark interleaves their tasks on the cluster. A failing job
    publishes nothing; the other still finishes, and the failure is raised afterwards.
    """
    metrics = metrics or MetricsSettings(database_name="", enabled=False)
    metrics.check()
    metrics_path = metrics_path or f"{root.rstrip('/')}/metrics"
    # The jobs run concurrently with publishing off; their metrics are appended one
    # after the other afterwards, because two writes into one folder at the same
    # time would share the folder's temporary commit area.
    quiet = replace(metrics, enabled=False)

    def storage_job() -> JobRun:
        return run_storage_job(
            spark, inputs.image_storage, inputs.adjuncts, inputs.customer_storage,
            JobOutputs.under(root, "storage", metrics_path), as_of=as_of, dry_run=dry_run, metrics=quiet, input_paths=input_paths,
            changeset=changeset,
        )

    def counter_job() -> JobRun:
        return run_counter_job(
            spark, inputs.images, inputs.entity_counters,
            JobOutputs.under(root, "counters", metrics_path), dry_run=dry_run, metrics=quiet, input_paths=input_paths,
            changeset=changeset,
        )

    with ThreadPoolExecutor(max_workers=2) as pool:
        futures = [pool.submit(storage_job), pool.submit(counter_job)]
    runs = [f.result() for f in futures if f.exception() is None]
    if metrics.enabled:
        for run in runs:
            append_table(with_time(run.metrics, metrics), metrics_path)
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]
    return runs[0].metrics.unionByName(runs[1].metrics)
