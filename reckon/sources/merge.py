"""Applying a repair in place to a catalog table that supports MERGE.

Table formats with row-level operations (for example Delta Lake or Apache
Iceberg tables in a Spark catalog) can take the repair as one MERGE commit
instead of a new copy: rows the repair leaves as they were are not rewritten,
and a MERGE that fails leaves the table as it was. The changeset (inserted and
changed rows) is computed from the same snapshot as the drift report, and the
report is published before the merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reckon import schemas
from reckon.functions.time import DEFAULT_AS_OF
from reckon.operators import counters as ct, storage as st
from reckon.operators.metrics import MetricsSettings
from reckon.plans import jobs


def merge_storage_changeset(changeset: DataFrame, target_table: str) -> None:
    """MERGE a storage changeset into ``target_table`` in one commit.

    Space rows match on (customer, space); total rows match on the customer and a
    NULL space. All total rows of a customer take the same values, so the
    changeset carries one row per customer for them.
    """
    spaces = changeset.filter(F.col("space").isNotNull())
    totals = changeset.filter(F.col("space").isNull()).dropDuplicates(["customer"])
    source = spaces.unionByName(totals).alias("c")
    t = F.col(f"{target_table}.customer")
    cond = (t == F.col("c.customer")) & F.col(f"{target_table}.space").eqNullSafe(F.col("c.space"))
    values = {c: F.col(f"c.{c}") for c in st.SUMMARY_COLUMNS}
    source.mergeInto(target_table, cond).whenMatched().update(values).whenNotMatched().insert(values).merge()


def merge_counter_changeset(changeset: DataFrame, target_table: str) -> None:
    """MERGE a counter changeset into ``target_table`` on (counter_type, scope, customer)."""
    source = changeset.alias("c")
    cond = None
    for k in schemas.COUNTER_KEYS:
        part = F.col(f"{target_table}.{k}") == F.col(f"c.{k}")
        cond = part if cond is None else cond & part
    values = {c: F.col(f"c.{c}") for c in ct.COUNTER_COLUMNS}
    source.mergeInto(target_table, cond).whenMatched().update(values).whenNotMatched().insert(values).merge()


def merge_storage_summary(spark: SparkSession, image_storage: DataFrame, adjuncts: DataFrame, target_table: str, root: str, *, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Repair the storage summary held in ``target_table`` in place; returns its content.

    The storage job runs on the table's current content without writing a new
    copy: it checks the keys, publishes the drift report and the changeset under
    ``root``, and the changeset is then merged in one commit.
    """
    stored = spark.read.table(target_table).select(*st.SUMMARY_COLUMNS)
    run = jobs.run_storage_job(
        spark, image_storage, adjuncts, stored, jobs.JobOutputs.under(root, "storage"),
        as_of=as_of, dry_run=True, check=True, changeset=True, metrics=MetricsSettings(database_name="", enabled=False),
    )
    merge_storage_changeset(run.changeset, target_table)
    return spark.read.table(target_table)


def merge_entity_counters(spark: SparkSession, images: DataFrame, target_table: str, root: str) -> DataFrame:
    """Repair the counters held in ``target_table`` in place; returns its content."""
    stored = spark.read.table(target_table).select(*ct.COUNTER_COLUMNS)
    run = jobs.run_counter_job(
        spark, images, stored, jobs.JobOutputs.under(root, "counters"),
        dry_run=True, check=True, changeset=True, metrics=MetricsSettings(database_name="", enabled=False),
    )
    merge_counter_changeset(run.changeset, target_table)
    return spark.read.table(target_table)
