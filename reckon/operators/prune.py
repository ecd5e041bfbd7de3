"""Pruning of dead counters.

A ``space-images`` counter is prunable when its value is 0 and no images row has
its customer and a space whose id as text equals its scope. A ``customer-images``
counter is prunable when its value is 0 and no images row has the customer its
scope names. The review lists every prunable counter; the delete removes them
only if the images table has rows at all: an empty source is far more likely a
broken load than a service without images.

Every counter row gets its flags in one pass (:func:`flag_prunable`), so the
preview, the deleted rows and the kept rows all come from the same rows and
agree whenever images is not empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.keys import space_text
from reckon.functions.ordering import with_position
from reckon.operators.counters import COUNTER_COLUMNS, customer_image_counters, scope_customer, space_image_counters
from reckon.schemas import CUSTOMER_IMAGES, SPACE_IMAGES


def flag_prunable(entity_counters: DataFrame, images: DataFrame) -> DataFrame:
    """All counter rows with ``candidate``, ``prunable`` and ``report_customer``.

    ``candidate`` marks the zero counters that no image backs; ``prunable`` is the
    same guarded by images having rows, and is what a delete removes.
    ``report_customer`` is the row's customer for a space counter and its scope read
    as an int for a customer counter (the customer the counter is about).
    """
    images_present = images.select(F.lit(1)).exists()
    # One scan of images: its distinct (customer, space) pairs, partially aggregated
    # map-side. Space ids become text only on these aggregated rows.
    keys = images.select("customer", "space").distinct()
    live_spaces = keys.select("customer", space_text(F.col("space")).alias("scope"), F.lit(True).alias("_live"))
    live_customers = keys.select(F.col("customer").alias("scope_customer")).distinct().withColumn("_live", F.lit(True))

    dead = (F.col("next_value") == 0) & F.col("_live").isNull()
    spaces = space_image_counters(entity_counters).join(live_spaces, ["customer", "scope"], "left").select(
        *COUNTER_COLUMNS, F.col("customer").alias("report_customer"), dead.alias("candidate")
    )
    customers = scope_customer(customer_image_counters(entity_counters)).join(live_customers, "scope_customer", "left").select(
        *COUNTER_COLUMNS, F.col("scope_customer").alias("report_customer"), dead.alias("candidate")
    )
    rest = entity_counters.filter(~F.col("counter_type").isin(SPACE_IMAGES, CUSTOMER_IMAGES) | F.col("counter_type").isNull()).select(
        *COUNTER_COLUMNS, F.lit(None).cast("int").alias("report_customer"), F.lit(False).alias("candidate")
    )
    flagged = spaces.unionByName(customers).unionByName(rest)
    return flagged.withColumn("prunable", F.col("candidate") & images_present)


def prunable_space_counters(flagged: DataFrame) -> DataFrame:
    """Zero space counters that no image backs."""
    return flagged.filter(F.col("candidate") & (F.col("counter_type") == SPACE_IMAGES)).select("customer", "scope", "next_value")


def prunable_customer_counters(flagged: DataFrame) -> DataFrame:
    """Zero customer counters whose customer has no images, keyed by that customer."""
    return flagged.filter(F.col("candidate") & (F.col("counter_type") == CUSTOMER_IMAGES)).select(
        F.col("report_customer").alias("customer"), "scope", "next_value"
    )


def kept_counters(flagged: DataFrame, counter_type: str | None = None) -> DataFrame:
    """Counter rows that pruning keeps; with ``counter_type``, only that type is pruned."""
    removed = F.col("prunable") if counter_type is None else F.col("prunable") & (F.col("counter_type") == counter_type)
    return flagged.filter(~removed).select(*COUNTER_COLUMNS)


def deleted_counters(flagged: DataFrame) -> DataFrame:
    """Counter rows that pruning removes, with their own values."""
    return flagged.filter("prunable").select(*COUNTER_COLUMNS)


def prune_preview(flagged: DataFrame) -> DataFrame:
    """The prunable rows in review order, numbered from 1, listed even when images is empty.

    Customer counters first, by the customer their scope names; then space
    counters, by customer; ties by scope as text, then by the customer column.
    """
    rows = flagged.filter("candidate").select(
        "counter_type",
        F.col("report_customer").alias("customer"),
        "scope",
        "next_value",
        F.col("customer").alias("_row_customer"),
        F.when(F.col("counter_type") == CUSTOMER_IMAGES, F.lit(0)).otherwise(F.lit(1)).alias("_level"),
    )
    order = [F.col("_level"), F.col("customer"), F.col("scope"), F.col("_row_customer")]
    return with_position(rows, order).select("position", "counter_type", "customer", "scope", "next_value")
