"""Counter reconciliation: recount images per space, compare with the stored
``space-images`` counters, upsert them and roll them up into ``customer-images``.

``entity_counters`` is polymorphic, keyed ``(counter_type, scope, customer)``. For
``space-images`` the scope is the space id as text and ``customer`` the owner; for
``customer-images`` the scope is the customer id as text and ``customer`` plays no
part. Other counter types pass through every step untouched.

A space counter matches a space when its scope equals the space id written as
plain decimal text, so a padded scope such as '07' matches nothing. The images
table is aggregated per space before any join (map-side partial aggregation), so
the joins and roll-ups only see summary-sized data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reckon.functions.keys import required_integer, space_text
from reckon.schemas import CUSTOMER_IMAGES, SPACE_IMAGES

COUNTER_COLUMNS = ("counter_type", "scope", "customer", "next_value")
REPORT_COLUMNS = ("customer", "space", "scope", "actual", "stored", "delta")


def space_image_counts(images: DataFrame) -> DataFrame:
    """Number of images rows per (customer, space), repeated rows counted each time."""
    return images.groupBy("customer", "space").agg(F.count(F.lit(1)).alias("image_count"))


def customer_image_counts(images: DataFrame) -> DataFrame:
    """Number of images rows per customer."""
    return images.groupBy("customer").agg(F.count(F.lit(1)).alias("image_count"))


def space_image_counters(entity_counters: DataFrame) -> DataFrame:
    """The ``space-images`` rows (exact type match)."""
    return entity_counters.filter(F.col("counter_type") == SPACE_IMAGES)


def customer_image_counters(entity_counters: DataFrame) -> DataFrame:
    """The ``customer-images`` rows."""
    return entity_counters.filter(F.col("counter_type") == CUSTOMER_IMAGES)


def other_counters(entity_counters: DataFrame) -> DataFrame:
    """Rows of every type other than ``space-images``."""
    return entity_counters.filter(~F.col("counter_type").eqNullSafe(SPACE_IMAGES))


def space_counter_targets(counts: DataFrame) -> DataFrame:
    """Per-space counts shaped as the ``space-images`` rows the repair writes."""
    return counts.select(
        F.lit(SPACE_IMAGES).alias("counter_type"),
        space_text(F.col("space")).alias("scope"),
        "customer",
        F.col("image_count").alias("next_value"),
    )


def pair_counters(entity_counters: DataFrame, counts: DataFrame) -> DataFrame:
    """Full outer join of the stored space counters with the per-space counts.

    Matched on the customer and on the scope text equal to the space id as text.
    One row per counter and per counted space: ``has_counter`` / ``has_images``
    flags, ``stored`` (the counter's value), ``space`` and ``actual`` (the count).
    """
    stored = space_image_counters(entity_counters).select("customer", "scope", F.lit(True).alias("has_counter"), F.col("next_value").alias("stored"))
    counted = counts.select("customer", space_text(F.col("space")).alias("scope"), "space", F.lit(True).alias("has_images"), F.col("image_count").alias("actual"))
    paired = stored.join(counted, ["customer", "scope"], "full")
    return paired.select(
        "customer",
        "scope",
        F.coalesce("has_counter", F.lit(False)).alias("has_counter"),
        F.coalesce("has_images", F.lit(False)).alias("has_images"),
        "stored",
        "space",
        "actual",
    )


def paired_counters(paired: DataFrame) -> DataFrame:
    """Every stored space counter with its matched space and count (NULL when none)."""
    return paired.filter("has_counter").select("customer", "scope", "stored", "space", "actual")


def counter_drift_report(paired: DataFrame) -> DataFrame:
    """Space counters that are orphans or differ from their space's image count.

    delta = actual − stored, NULL for an orphan (a counter matching no space with
    images). Counters in sync, and counted spaces without a counter, are absent.
    """
    delta = F.col("actual") - F.col("stored")
    return paired.filter(F.col("has_counter") & ~delta.eqNullSafe(0)).select(
        "customer", "space", "scope", "actual", "stored", delta.alias("delta")
    )


def missing_space_counters(paired: DataFrame) -> DataFrame:
    """Spaces with images that no space counter matches (the repair inserts them)."""
    return paired.filter(F.col("has_images") & ~F.col("has_counter")).select("customer", "space", "actual")


def orphan_space_counters(paired: DataFrame) -> DataFrame:
    """Space counters matching no space with images; prunable when their value is 0."""
    return paired.filter(F.col("has_counter") & ~F.col("has_images")).select(
        "customer", "scope", F.col("stored").alias("next_value"), (F.col("stored") == 0).alias("prunable")
    )


def repaired_space_counters(paired: DataFrame) -> DataFrame:
    """Space counters after the upsert: counted spaces get their count, others keep theirs."""
    return paired.select(
        F.lit(SPACE_IMAGES).alias("counter_type"),
        "scope",
        "customer",
        F.when(F.col("has_images"), F.col("actual")).otherwise(F.col("stored")).alias("next_value"),
    )


def upsert_counters(entity_counters: DataFrame, counts: DataFrame) -> DataFrame:
    """Insert or overwrite the space counter of every space that has images.

    Every other row is unchanged: orphan and padded-scope space counters, customer
    counters and other types.
    """
    spaces = repaired_space_counters(pair_counters(entity_counters, counts))
    return spaces.unionByName(other_counters(entity_counters).select(*COUNTER_COLUMNS))


def counter_rollup(entity_counters: DataFrame) -> DataFrame:
    """Per customer with space counters: the sum of their values, orphans included."""
    return space_image_counters(entity_counters).groupBy("customer").agg(F.sum("next_value").alias("total"))


def scope_customer(entity_counters: DataFrame) -> DataFrame:
    """Adds ``scope_customer``: the scope of a ``customer-images`` row read as an int.

    A customer counter whose scope is not an integer text fails the query; rows of
    other types are never parsed.
    """
    is_customer = F.col("counter_type") == CUSTOMER_IMAGES
    return entity_counters.withColumn(
        "scope_customer", F.when(is_customer, required_integer(F.col("scope"), "customer-images scope"))
    )


def _apply_counter_rollup(customer_counters: DataFrame, rollup: DataFrame) -> DataFrame:
    keyed = scope_customer(customer_counters)
    joined = keyed.join(rollup.select(F.col("customer").alias("scope_customer"), F.col("total").alias("_total")), "scope_customer", "left")
    return joined.select(
        "counter_type",
        "scope",
        "customer",
        F.when(F.col("_total").isNotNull(), F.col("_total")).otherwise(F.col("next_value")).alias("next_value"),
    )


def update_counter_totals(entity_counters: DataFrame) -> DataFrame:
    """Roll the space counters up into the existing ``customer-images`` rows.

    A customer counter whose scope, read as an int, is a customer with space
    counters gets their sum; all other rows are unchanged and none is created.
    """
    rollup = counter_rollup(entity_counters)
    updated = _apply_counter_rollup(customer_image_counters(entity_counters), rollup)
    rest = entity_counters.filter(~F.col("counter_type").eqNullSafe(CUSTOMER_IMAGES))
    return rest.select(*COUNTER_COLUMNS).unionByName(updated)


def reconcile_counters(entity_counters: DataFrame, paired: DataFrame) -> DataFrame:
    """The repaired counter table: upsert space counters, then roll them up.

    Fused onto one :func:`pair_counters` result. Equivalent to
    :func:`upsert_counters` followed by :func:`update_counter_totals`.
    """
    spaces = repaired_space_counters(paired)
    rollup = spaces.groupBy("customer").agg(F.sum("next_value").alias("total"))
    customers = _apply_counter_rollup(customer_image_counters(entity_counters), rollup)
    rest = entity_counters.filter(~F.col("counter_type").isin(SPACE_IMAGES, CUSTOMER_IMAGES) | F.col("counter_type").isNull())
    return spaces.unionByName(customers).unionByName(rest.select(*COUNTER_COLUMNS))


def customer_images_drift_report(entity_counters: DataFrame, images: DataFrame) -> DataFrame:
    """Customer counters that differ from their customer's number of images.

    A counter belongs to the customer its scope names. ``actual`` and ``delta`` are
    NULL where that customer has no images; ``scope``, ``stored`` and ``delta`` are
    NULL for a customer with images but no counter.
    """
    stored = scope_customer(customer_image_counters(entity_counters)).select(
        F.col("scope_customer").alias("customer"), "scope", F.col("next_value").alias("stored")
    )
    counted = customer_image_counts(images).withColumnRenamed("image_count", "actual")
    delta = F.col("actual") - F.col("stored")
    return stored.join(counted, "customer", "full").filter(~delta.eqNullSafe(0)).select("customer", "scope", "actual", "stored", delta.alias("delta"))


def flag_rebuilt(entity_counters: DataFrame, paired: DataFrame) -> DataFrame:
    """All counters after a complete rebuild from the images, with the rows it deletes.

    ``rebuilt`` is the new value; ``deleted`` marks counters that no image backs,
    whatever their value. With no images at all nothing is deleted or changed.
    """
    live = paired.filter("has_images")
    totals = live.groupBy(F.col("customer").alias("scope_customer")).agg(F.sum("actual").alias("_total"))
    spaces = paired.select(
        F.lit(SPACE_IMAGES).alias("counter_type"), "scope", "customer", F.col("stored").alias("next_value"),
        F.col("actual").alias("rebuilt"), (~F.col("has_images")).alias("_dead"),
    )
    customers = scope_customer(customer_image_counters(entity_counters)).join(totals, "scope_customer", "left").select(
        *COUNTER_COLUMNS, F.col("_total").alias("rebuilt"), F.col("_total").isNull().alias("_dead")
    )
    rest = entity_counters.filter(~F.col("counter_type").isin(SPACE_IMAGES, CUSTOMER_IMAGES) | F.col("counter_type").isNull()).select(
        *COUNTER_COLUMNS, F.col("next_value").alias("rebuilt"), F.lit(False).alias("_dead")
    )
    flagged = spaces.unionByName(customers).unionByName(rest).withColumn("deleted", F.col("_dead") & live.select(F.lit(1)).exists())
    return flagged.withColumn("rebuilt", F.when(F.col("_dead"), F.col("next_value")).otherwise(F.col("rebuilt"))).drop("_dead")
