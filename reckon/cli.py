"""Command line: run one of the jobs.

    python -m reckon storage   --source-dir DIR --output-dir OUT [--dry-run] [--as-of TS]
    python -m reckon counters  --source-dir DIR --output-dir OUT [--dry-run]
    python -m reckon prune     --source-dir DIR --output-dir OUT [--delete]
    python -m reckon scheduled --source-dir DIR --output-dir OUT [--dry-run]
    python -m reckon validate  --source-dir DIR --output-dir OUT

On a cluster: ``spark-submit --py-files reckon.zip reckon/__main__.py storage ...``.

``validate`` writes the six input checks both repairs need and exits with status 1
if any fails. ``--as-of`` defaults to the time the run starts, taken once, so
every row a run stamps carries the same value.

Inputs are ``{source-dir}/{table}.parquet``, or the service's database with
``--jdbc-url`` (plus ``--jdbc-option key=value`` for credentials and partitioned
reads, per table with ``--jdbc-table-option image_storage:partitionColumn=Customer``).
Every output goes under ``--output-dir``, which must be a fresh folder
that no input is read from; ``--metrics-dir`` names a shared metrics table to
append to instead of ``{output-dir}/metrics``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import logging

from pyspark.sql import SparkSession

from reckon import schemas
from reckon.operators import validation
from reckon.operators.metrics import MetricsSettings
from reckon.plans import jobs
from reckon.sources.sinks import publish
from reckon.sources.tables import Inputs, jdbc_sources, read_inputs, read_table


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="reckon", description="Reconcile summary tables with their detail tables.")
    p.add_argument("job", choices=["storage", "counters", "prune", "scheduled", "validate"])
    p.add_argument("--source-dir", help="folder holding {table}.parquet for the five tables")
    p.add_argument("--jdbc-url", help="read the five tables from this database instead")
    p.add_argument("--jdbc-option", action="append", default=[], metavar="KEY=VALUE", help="JDBC option for every table")
    p.add_argument("--jdbc-table-option", action="append", default=[], metavar="TABLE:KEY=VALUE", help="JDBC option for one table")
    p.add_argument("--output-dir", required=True, help="fresh folder for every output of the run; no input may lie in it")
    p.add_argument("--metrics-dir", help="metrics table to append to (default: {output-dir}/metrics)")
    p.add_argument("--as-of", help="run timestamp written into repaired rows (default: now, UTC)")
    p.add_argument("--dry-run", action="store_true", help="report and measure, write no repaired table")
    p.add_argument("--delete", action="store_true", help="prune: actually write the pruned counter table")
    p.add_argument("--changeset", action="store_true", help="storage, counters, scheduled: also write the rows the repairs insert or change")
    p.add_argument("--database-name", default="images", help="metric dimension: the database reconciled")
    p.add_argument("--namespace", default="reconciliation", help="metric namespace")
    p.add_argument("--app-version", default="1.0", help="metric dimension: the version of this job")
    p.add_argument("--metric-name", action="append", default=[], metavar="MEASURE=NAME", help="publish a measure's drift under another name")
    p.add_argument("--no-metrics", action="store_true", help="do not append metrics")
    return p


def _inputs(spark: SparkSession, args) -> tuple[Inputs, list[str]]:
    if args.jdbc_url:
        options = dict(o.split("=", 1) for o in args.jdbc_option)
        per_table: dict[str, dict[str, str]] = {}
        for o in args.jdbc_table_option:
            table, _, pair = o.partition(":")
            key, _, value = pair.partition("=")
            per_table.setdefault(table, {})[key] = value
        sources = jdbc_sources(args.jdbc_url, options, table_options=per_table)
        return Inputs(lambda name: read_table(spark, sources[name], schemas.TABLES[name])), []
    if not args.source_dir:
        raise SystemExit("give --source-dir or --jdbc-url")
    paths = [f"{args.source_dir}/{t}.parquet" for t in schemas.TABLES]
    return read_inputs(spark, args.source_dir), paths


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    logging.basicConfig(level=logging.INFO, format="%(asctime)s %(name)s %(message)s")
    as_of = args.as_of or dt.datetime.now(dt.timezone.utc).replace(microsecond=0).isoformat()
    spark = SparkSession.builder.appName(f"reckon-{args.job}").config("spark.sql.session.timeZone", "UTC").getOrCreate()
    inputs, paths = _inputs(spark, args)
    root = args.output_dir.rstrip("/")
    metrics = MetricsSettings(
        database_name=args.database_name, namespace=args.namespace, app_version=args.app_version, enabled=not args.no_metrics,
        names=dict(x.split("=", 1) for x in args.metric_name), recorded_at=as_of,
    )
    metrics_path = args.metrics_dir or f"{root}/metrics"
    if args.job == "storage":
        jobs.run_storage_job(
            spark, inputs.image_storage, inputs.adjuncts, inputs.customer_storage, jobs.JobOutputs.under(root, "storage", metrics_path),
            as_of=as_of, dry_run=args.dry_run, metrics=metrics, input_paths=paths, changeset=args.changeset,
        )
    elif args.job == "counters":
        jobs.run_counter_job(
            spark, inputs.images, inputs.entity_counters, jobs.JobOutputs.under(root, "counters", metrics_path),
            dry_run=args.dry_run, metrics=metrics, input_paths=paths, changeset=args.changeset,
        )
    elif args.job == "prune":
        jobs.run_prune_job(spark, inputs.images, inputs.entity_counters, jobs.JobOutputs.under(root, "prune"), delete=args.delete, input_paths=paths)
    elif args.job == "scheduled":
        jobs.run_scheduled(spark, inputs, root, as_of=as_of, dry_run=args.dry_run, metrics=metrics, input_paths=paths, changeset=args.changeset, metrics_path=metrics_path)
    else:
        report = validation.input_validation_report(inputs.images, inputs.image_storage, inputs.adjuncts, inputs.customer_storage, inputs.entity_counters)
        publish(report, f"{root}/validation", paths)
        rows = spark.read.parquet(f"{root}/validation").collect()
        try:
            validation.require_passed(rows, validation.STORAGE_CHECKS | validation.COUNTER_CHECKS)
        except validation.ValidationError as exc:
            raise SystemExit(f"{exc}") from exc
