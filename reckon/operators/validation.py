"""Input checks the repair jobs run before they may write.

Each check returns the offending rows (for a quarantine table) and the
validation report counts them. All checks are filters or grouped counts on the
inputs, evaluated by the executors; only the six counts reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.keys import asset_segment, is_integer_text
from reckon.operators.counters import customer_image_counters
from reckon.operators.storage import hosted_adjuncts, space_rows
from reckon.schemas import COUNTER_KEYS

VIOLATION_COLUMNS = ("table_name", "customer", "space", "counter_type", "scope", "copies")


def null_key_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows with a NULL customer or space, labelled with their table."""
    return df.filter(F.col("customer").isNull() | F.col("space").isNull()).select(
        F.lit(table_name).alias("table_name"), "id", "customer", "space"
    )


def detail_key_violations(images: DataFrame, image_storage: DataFrame) -> DataFrame:
    """Detail rows of either table with a NULL customer or space."""
    return null_key_rows(images, "images").unionByName(null_key_rows(image_storage, "image_storage"))


def malformed_asset_ids(adjuncts: DataFrame) -> DataFrame:
    """Hosted adjuncts whose first or second asset id segment is not an integer text."""
    asset = F.col("asset_id")
    good = is_integer_text(asset_segment(asset, 1)) & is_integer_text(asset_segment(asset, 2))
    return hosted_adjuncts(adjuncts).filter(~good).select("asset_id", "adjunct_id", "origin")


def invalid_counter_scopes(entity_counters: DataFrame) -> DataFrame:
    """``customer-images`` rows whose scope is not an integer text."""
    return customer_image_counters(entity_counters).filter(~is_integer_text(F.col("scope")))


def repeated_storage_keys(customer_storage: DataFrame) -> DataFrame:
    """(customer, space) keys held by more than one space row; total rows may repeat."""
    return (
        space_rows(customer_storage)
        .groupBy("customer", "space")
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            F.lit("customer_storage").alias("table_name"),
            "customer",
            "space",
            F.lit(None).cast("string").alias("counter_type"),
            F.lit(None).cast("string").alias("scope"),
            "copies",
        )
    )


def repeated_counter_keys(entity_counters: DataFrame) -> DataFrame:
    """(counter_type, scope, customer) keys held by more than one counter row."""
    return (
        entity_counters.groupBy(*COUNTER_KEYS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .filter(F.col("copies") > 1)
        .select(
            F.lit("entity_counters").alias("table_name"),
            "customer",
            F.lit(None).cast("int").alias("space"),
            "counter_type",
            "scope",
            "copies",
        )
    )


def summary_key_violations(customer_storage: DataFrame, entity_counters: DataFrame) -> DataFrame:
    return repeated_storage_keys(customer_storage).unionByName(repeated_counter_keys(entity_counters))


def _count(df: DataFrame, check: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), "violations"
    )


def input_validation_report(images, image_storage, adjuncts, customer_storage, entity_counters) -> DataFrame:
    """Six rows (check_name, table_name, violations, passed), zero counts included."""
    parts = [
        _count(null_key_rows(image_storage, "image_storage"), "null_key", "image_storage"),
        _count(null_key_rows(images, "images"), "null_key", "images"),
        _count(malformed_asset_ids(adjuncts), "malformed_asset_id", "adjuncts"),
        _count(invalid_counter_scopes(entity_counters), "non_integer_scope", "entity_counters"),
        _count(repeated_storage_keys(customer_storage), "repeated_key", "customer_storage"),
        _count(repeated_counter_keys(entity_counters), "repeated_key", "entity_counters"),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.withColumn("passed", F.col("violations") == 0)


STORAGE_CHECKS = {("null_key", "image_storage"), ("malformed_asset_id", "adjuncts"), ("repeated_key", "customer_storage")}
COUNTER_CHECKS = {("null_key", "images"), ("non_integer_scope", "entity_counters"), ("repeated_key", "entity_counters")}


class ValidationError(RuntimeError):
    """An input check failed; the job stops before writing anything."""


def require_passed(report_rows, checks: set[tuple[str, str]]) -> None:
    """Raise :class:`ValidationError` if any of ``checks`` failed in the collected report."""
    failed = [f"{r['check_name']} on {r['table_name']}: {r['violations']}" for r in report_rows if (r["check_name"], r["table_name"]) in checks and not r["passed"]]
    if failed:
        raise ValidationError("input checks failed: " + "; ".join(failed))
