"""Audits around the two repairs: side effects the jobs do not report, summary
rows they never touch, and cross-checks of the detail tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.deltas import any_nonzero, nz
from reckon.operators import storage as st
from reckon.operators.counters import COUNTER_COLUMNS, customer_image_counts, space_image_counters
from reckon.schemas import DEFAULT_POLICY, MEASURES


def policy_reset_spaces(customer_storage: DataFrame, image_storage: DataFrame) -> DataFrame:
    """Stored live spaces whose policy is not exactly 'default'; the upsert resets it."""
    live = st.storage_keys(image_storage)
    rows = st.space_rows(customer_storage).filter(~F.col("storage_policy").eqNullSafe(DEFAULT_POLICY))
    return rows.join(live, list(st.SPACE_KEYS), "left_semi").select("customer", "space", F.col("storage_policy").alias("old_policy"))


def customers_without_total_row(customer_storage: DataFrame, image_storage: DataFrame) -> DataFrame:
    """Customers with image storage rows or stored space rows but no total row.

    ``live_spaces`` is the number of distinct spaces the customer has in image storage.
    """
    live = st.storage_keys(image_storage).groupBy("customer").agg(F.count("space").alias("live_spaces"))
    stored = st.space_rows(customer_storage).select("customer").distinct()
    tracked = live.select("customer").unionByName(stored).distinct()
    with_total = st.total_rows(customer_storage).select("customer")
    missing = tracked.join(with_total, "customer", "left_anti")
    return missing.join(live, "customer", "left").select("customer", F.coalesce("live_spaces", F.lit(0).cast("long")).alias("live_spaces"))


def stale_total_rows(customer_storage: DataFrame, image_storage: DataFrame) -> DataFrame:
    """Total rows of customers with neither space rows nor image storage rows."""
    spaced = st.space_rows(customer_storage).select("customer").distinct()
    # distinct first: the anti join then shuffles one row per customer, not every detail row
    live = image_storage.select("customer").distinct()
    return (
        st.total_rows(customer_storage)
        .join(spaced, "customer", "left_anti")
        .join(live, "customer", "left_anti")
        .select(*st.SUMMARY_COLUMNS)
    )


def _total_vs(totals: DataFrame, sums: DataFrame) -> DataFrame:
    """total − sum per measure (NULL as 0) for totals of customers in ``sums``; non-zero only."""
    joined = totals.join(sums.select("customer", *[F.col(m).alias(f"_sum_{m}") for m in MEASURES]), "customer", "inner")
    deltas = [(nz(F.col(m)) - nz(F.col(f"_sum_{m}"))) for m in MEASURES]
    return joined.filter(any_nonzero(deltas)).select("customer", *[d.alias(f"{m}_delta") for d, m in zip(deltas, MEASURES)])


def stale_customer_totals(customer_storage: DataFrame) -> DataFrame:
    """Stored total rows that disagree with the sum of the customer's stored space rows."""
    return _total_vs(st.total_rows(customer_storage), st.storage_rollup(customer_storage))


def total_row_drift(customer_storage: DataFrame, repaired: DataFrame) -> DataFrame:
    """How the repair changes each total row: old − new per measure, NULL as 0."""
    return _total_vs(st.total_rows(customer_storage), st.storage_rollup(repaired))


def customer_storage_actual(actual: DataFrame) -> DataFrame:
    """Per customer with image storage rows: each measure summed over its live spaces."""
    return actual.groupBy("customer").agg(*[F.sum(m).alias(m) for m in MEASURES])


def customer_drift_summary(report: DataFrame) -> DataFrame:
    """Per customer in a storage drift report: spaces per status and absolute drift per measure."""
    status = F.col("status")
    return report.groupBy("customer").agg(
        F.count_if(status == st.CHANGED).cast("long").alias("changed_spaces"),
        F.count_if(status == st.NEW).cast("long").alias("new_spaces"),
        F.count_if(status == st.EMPTIED).cast("long").alias("emptied_spaces"),
        *[F.sum(F.abs(f"{m}_delta")).cast("long").alias(m) for m in MEASURES],
    )


def orphan_hosted_adjuncts(adjuncts: DataFrame, image_storage: DataFrame) -> DataFrame:
    """Hosted adjunct rows per space that has no image storage row; storage totals skip them."""
    counts = st.hosted_adjunct_counts(adjuncts)
    return counts.join(st.storage_keys(image_storage), list(st.SPACE_KEYS), "left_anti").select(
        "customer", "space", F.col("adjunct_count").alias("hosted_adjuncts")
    )


def detail_count_mismatch(images: DataFrame, image_storage: DataFrame) -> DataFrame:
    """Spaces whose number of images rows differs from their number of image storage rows.

    Both tables are counted in one grouped aggregate over their union (map-side
    partial aggregation), so no join is needed to line the two counts up.
    """
    keys = images.select("customer", "space", F.lit(True).alias("_image")).unionByName(
        image_storage.select("customer", "space", F.lit(False).alias("_image"))
    )
    counted = keys.groupBy("customer", "space").agg(
        F.count_if(F.col("_image")).cast("long").alias("images_rows"),
        F.count_if(~F.col("_image")).cast("long").alias("storage_rows"),
    )
    return counted.filter(F.col("images_rows") != F.col("storage_rows"))


def counter_total_inflation(repaired: DataFrame, images: DataFrame) -> DataFrame:
    """Per customer: rolled-up space counters after repair minus the real image count.

    Orphan counters survive the repair, so the roll-up exceeds the real number of
    images by exactly their values. Only customers with a non-zero gap are listed.
    """
    rolled = space_image_counters(repaired).groupBy("customer").agg(F.sum("next_value").alias("rolled_up"))
    real = customer_image_counts(images).select("customer", F.col("image_count").alias("actual_images"))
    joined = rolled.join(real, "customer", "left").select(
        "customer", "rolled_up", F.coalesce("actual_images", F.lit(0).cast("long")).alias("actual_images")
    )
    return joined.withColumn("inflation", F.col("rolled_up") - F.col("actual_images")).filter(F.col("inflation") != 0)


def storage_repair_changeset(customer_storage: DataFrame, repaired_spaces: DataFrame, repaired_totals: DataFrame, paired: DataFrame) -> DataFrame:
    """Rows the storage repair inserts or changes, with their new values.

    Space rows are matched on (customer, space) through the paired table: a live
    space without a stored row is an insert, any other row that differs from its
    stored row in any column (NULL-safe, ``last_calculated`` included) is an update.
    Total rows are compared one for one with the row they were derived from.
    """
    cols = ["storage_policy", *MEASURES, "last_calculated"]
    old = paired.select(
        "customer", "space", "in_summary", F.col("storage_policy").alias("_old_storage_policy"),
        *[F.col(f"{m}_stored").alias(f"_old_{m}") for m in MEASURES], F.col("last_calculated").alias("_old_last_calculated"),
    )
    spaces = repaired_spaces.join(old, ["customer", "space"], "inner")
    same = [F.col(c).eqNullSafe(F.col(f"_old_{c}")) for c in cols]
    unchanged = same[0]
    for s in same[1:]:
        unchanged = unchanged & s
    space_changes = spaces.filter(~F.col("in_summary") | ~unchanged).select(
        F.when(F.col("in_summary"), F.lit("update")).otherwise(F.lit("insert")).alias("action"), *st.SUMMARY_COLUMNS
    )
    total_changes = repaired_totals.filter("_changed").select(F.lit("update").alias("action"), *st.SUMMARY_COLUMNS)
    return space_changes.unionByName(total_changes)


def counter_repair_changeset(entity_counters: DataFrame, repaired: DataFrame) -> DataFrame:
    """Rows of the repaired counters that are new or whose value changed."""
    old = entity_counters.select("counter_type", "scope", "customer", F.lit(True).alias("_had"), F.col("next_value").alias("_old"))
    joined = repaired.join(old, ["counter_type", "scope", "customer"], "left")
    new = F.col("_had").isNull()
    changed = new | ~F.col("_old").eqNullSafe(F.col("next_value"))
    return joined.filter(changed).select(
        F.when(new, F.lit("insert")).otherwise(F.lit("update")).alias("action"), *COUNTER_COLUMNS
    )


def repeated_detail_rows(images: DataFrame, image_storage: DataFrame) -> DataFrame:
    """Per space: how many images and image storage rows repeat an id seen before.

    The jobs count repeated rows each time, so copies from a duplicated ingest
    inflate the recomputed totals. Rows without an id are not counted as copies.
    The ids of both tables are counted in one grouped aggregate with map-side
    partial aggregation, so a space holding many copies of one id costs one row
    per task, and a second, summary-sized aggregate folds them per space.
    """
    ids = images.select("customer", "space", "id", F.lit(True).alias("_image")).unionByName(
        image_storage.select("customer", "space", "id", F.lit(False).alias("_image"))
    )
    per_id = ids.filter(F.col("id").isNotNull()).groupBy("customer", "space", "id", "_image").agg(F.count(F.lit(1)).alias("_n"))
    out = per_id.groupBy("customer", "space").agg(
        F.coalesce(F.sum(F.when(F.col("_image"), F.col("_n") - 1)), F.lit(0)).cast("long").alias("image_copies"),
        F.coalesce(F.sum(F.when(~F.col("_image"), F.col("_n") - 1)), F.lit(0)).cast("long").alias("storage_copies"),
    )
    return out.filter((F.col("image_copies") > 0) | (F.col("storage_copies") > 0))


def unmatched_detail_ids(images: DataFrame, image_storage: DataFrame) -> DataFrame:
    """Per space: images without a storage row, and storage rows (and bytes) without an image.

    Matching is on the image id alone; NULL ids match nothing and are left out.
    Copies are first collapsed per (customer, space, id) with map-side partial
    aggregation, so even an id repeated across a third of all rows becomes one row
    per task. Both collapsed sides then cross one shuffle by id together: a window
    over each id (a handful of rows) tells whether the other table holds it too.
    """
    img = images.filter(F.col("id").isNotNull()).groupBy("customer", "space", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.lit(0).cast("long").alias("_bytes"), F.lit(True).alias("_image")
    )
    sto = image_storage.filter(F.col("id").isNotNull()).groupBy("customer", "space", "id").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_bytes"), F.lit(False).alias("_image")
    )
    per_id = Window.partitionBy("id")
    both = img.unionByName(sto).select(
        "customer", "space", "_n", "_bytes", "_image",
        F.max("_image").over(per_id).alias("_id_in_images"),
        F.max(~F.col("_image")).over(per_id).alias("_id_in_storage"),
    )
    image_only = F.col("_image") & ~F.col("_id_in_storage")
    storage_only = ~F.col("_image") & ~F.col("_id_in_images")
    lone = both.filter(image_only | storage_only)
    return lone.groupBy("customer", "space").agg(
        F.coalesce(F.sum(F.when(image_only, F.col("_n"))), F.lit(0)).cast("long").alias("images_without_storage"),
        F.coalesce(F.sum(F.when(storage_only, F.col("_n"))), F.lit(0)).cast("long").alias("storage_without_image"),
        F.coalesce(F.sum(F.when(storage_only, F.col("_bytes"))), F.lit(0)).cast("long").alias("storage_without_image_bytes"),
    )


def customer_counter_drift(report: DataFrame) -> DataFrame:
    """Per customer in a counter drift report: counters too low, too high and orphaned,
    and the sum of absolute non-NULL deltas. The columns sum, over all customers, to
    the counter drift metrics (orphans are the deletes needed)."""
    delta = F.col("delta")
    return report.groupBy("customer").agg(
        F.count_if(delta > 0).cast("long").alias("too_low"),
        F.count_if(delta < 0).cast("long").alias("too_high"),
        F.count_if(delta.isNull()).cast("long").alias("orphans"),
        F.coalesce(F.sum(F.abs(delta)), F.lit(0)).cast("long").alias("total_delta"),
    )
