"""Storage reconciliation: recompute per-space storage from the detail tables,
compare it with the stored summary and repair the summary.

The stored summary ``customer_storage`` holds two levels in one table: one row per
space, and customer total rows marked by a NULL ``space``. Space 0 is a real space.

Plan shape. The detail tables are large and the summary is small, so each detail
table is scanned once and aggregated per ``(customer, space)`` before anything is
joined; Spark's partial aggregation runs map-side, so a very large customer or a
hot space costs one row per task before the shuffle. Everything after the
aggregation is summary-sized. One full outer join of the stored space rows with the
actual storage (:func:`pair_storage`) serves the report, the upsert and the zeroing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reckon.functions.deltas import any_nonzero, nz
from reckon.functions.keys import asset_prefix, asset_segment, prefix_segment, required_integer
from reckon.functions.time import as_of_column
from reckon.schemas import DEFAULT_POLICY, MEASURES, SPACE_KEYS

SUMMARY_COLUMNS = ("customer", "space", "storage_policy", *MEASURES, "last_calculated")

CHANGED, NEW, EMPTIED = "changed", "new", "emptied"


def _keys() -> list[str]:
    return list(SPACE_KEYS)


def _ts(as_of) -> Column:
    """One timestamp for the whole run, so every row it stamps carries the same value."""
    return as_of_column(as_of)


# --- detail side ------------------------------------------------------------------


def hosted_adjuncts(adjuncts: DataFrame) -> DataFrame:
    """Adjuncts the service hosts itself: ``origin`` neither NULL nor ''.

    White space is not trimmed, so an origin of ' ' counts as hosted.
    """
    return adjuncts.filter(F.col("origin").isNotNull() & (F.col("origin") != ""))


def adjunct_asset_keys(adjuncts: DataFrame) -> DataFrame:
    """Hosted adjuncts with the integer customer and space taken from their asset id.

    The first two '/'-separated segments of ``asset_id`` must be integer texts; the
    first hosted row where one is not fails the query. Unhosted rows are never parsed.
    """
    asset = F.col("asset_id")
    return hosted_adjuncts(adjuncts).select(
        "asset_id",
        "adjunct_id",
        required_integer(asset_segment(asset, 1), "asset id customer", asset).alias("customer"),
        required_integer(asset_segment(asset, 2), "asset id space", asset).alias("space"),
    )


def hosted_adjunct_counts(adjuncts: DataFrame) -> DataFrame:
    """Number of hosted adjunct rows per (customer, space) of their asset id; not distinct.

    The rows are first counted per pair of segment texts (map-side partial
    aggregation), and only those pairs are parsed: the parse runs once per distinct
    pair instead of once per adjunct, and a malformed pair still fails the query.
    Texts such as '7' and ' +7' name the same space and are merged afterwards.
    """
    prefix = hosted_adjuncts(adjuncts).select(asset_prefix(F.col("asset_id")).alias("_prefix"))
    by_text = prefix.groupBy(
        prefix_segment(F.col("_prefix"), 1).alias("_customer_text"), prefix_segment(F.col("_prefix"), 2).alias("_space_text")
    ).agg(F.count(F.lit(1)).alias("_n"))
    shown = F.concat(F.col("_customer_text"), F.lit("/"), F.col("_space_text"))
    parsed = by_text.select(
        required_integer(F.col("_customer_text"), "asset id customer", shown).alias("customer"),
        required_integer(F.col("_space_text"), "asset id space", shown).alias("space"),
        "_n",
    )
    return parsed.groupBy(*_keys()).agg(F.sum("_n").cast("long").alias("adjunct_count"))


def space_storage_totals(image_storage: DataFrame) -> DataFrame:
    """Per (customer, space): image count (non-NULL ids) and the three byte sums.

    A NULL-id row adds bytes but no count. ``adjunct_bytes`` is NULL when every
    ``adjunct_size`` of the space is NULL.
    """
    return image_storage.groupBy(*_keys()).agg(
        F.count("id").alias("image_count"),
        F.sum("size").alias("image_bytes"),
        F.sum("thumbnail_size").alias("thumbnail_bytes"),
        F.sum("adjunct_size").alias("adjunct_bytes"),
    )


def actual_storage(image_storage: DataFrame, adjuncts: DataFrame) -> DataFrame:
    """The five measures of every space that has image storage rows.

    Hosted adjuncts are counted per space of their asset id and attached to the
    space totals; a space without hosted adjuncts gets 0, and adjuncts of spaces
    without image storage rows are dropped. Both sides are aggregated first, so the
    join is between two summary-sized tables partitioned on the same keys.
    """
    totals = space_storage_totals(image_storage)
    counts = hosted_adjunct_counts(adjuncts)
    joined = totals.join(counts, _keys(), "left")
    return joined.select(
        *_keys(),
        "image_count",
        "image_bytes",
        "thumbnail_bytes",
        F.coalesce("adjunct_count", F.lit(0).cast("long")).alias("adjunct_count"),
        "adjunct_bytes",
    )


def storage_keys(image_storage: DataFrame) -> DataFrame:
    """The distinct (customer, space) pairs that have image storage rows."""
    return image_storage.select(*_keys()).distinct()


# --- summary side -----------------------------------------------------------------


def space_rows(customer_storage: DataFrame) -> DataFrame:
    """Space-level rows of the summary (``space`` not NULL)."""
    return customer_storage.filter(F.col("space").isNotNull())


def total_rows(customer_storage: DataFrame) -> DataFrame:
    """Customer total rows of the summary (``space`` NULL); a customer may have several."""
    return customer_storage.filter(F.col("space").isNull())


def pair_storage(customer_storage: DataFrame, actual: DataFrame) -> DataFrame:
    """Full outer join of the stored space rows with the actual storage.

    One row per space known to either side, with ``in_summary`` / ``in_detail``
    flags, the stored row's ``storage_policy`` and ``last_calculated``, and
    ``<measure>_stored`` / ``<measure>_actual`` columns. Branch on the flags, never on
    a NULL measure: a stored measure may itself be NULL.
    """
    stored = space_rows(customer_storage).select(
        *_keys(),
        F.lit(True).alias("in_summary"),
        "storage_policy",
        "last_calculated",
        *[F.col(m).alias(f"{m}_stored") for m in MEASURES],
    )
    live = actual.select(*_keys(), F.lit(True).alias("in_detail"), *[F.col(m).alias(f"{m}_actual") for m in MEASURES])
    paired = stored.join(live, _keys(), "full")
    return paired.select(
        *_keys(),
        F.coalesce("in_detail", F.lit(False)).alias("in_detail"),
        F.coalesce("in_summary", F.lit(False)).alias("in_summary"),
        "storage_policy",
        "last_calculated",
        *[f"{m}_stored" for m in MEASURES],
        *[f"{m}_actual" for m in MEASURES],
    )


def paired_storage(paired: DataFrame) -> DataFrame:
    """Spaces with image storage rows, each with its stored row's measures (NULL if none)."""
    return paired.filter("in_detail").select(
        *_keys(), "in_summary", *[f"{m}_stored" for m in MEASURES], *[f"{m}_actual" for m in MEASURES]
    )


def storage_deltas(paired: DataFrame) -> DataFrame:
    """stored − actual per measure for every paired space, NULL or missing read as 0."""
    return paired.select(
        *_keys(),
        "in_detail",
        "in_summary",
        *[(nz(F.col(f"{m}_stored")) - nz(F.col(f"{m}_actual"))).alias(f"{m}_delta") for m in MEASURES],
    )


# --- drift report -----------------------------------------------------------------

REPORT_COLUMNS = (
    "customer",
    "space",
    "status",
    *[f"{m}_{part}" for m in MEASURES for part in ("stored", "actual", "delta")],
)


def storage_drift_report(paired: DataFrame) -> DataFrame:
    """Every drifted space: stored, actual and delta (stored − actual) per measure.

    ``status`` is ``changed`` (stored and live, some delta non-zero), ``new`` (live
    but not stored; stored columns NULL) or ``emptied`` (stored but without image
    storage rows, some stored measure non-zero; actual columns 0). Spaces in sync,
    and emptied spaces already at zero, are absent. NULL reads as 0 in every delta.
    """
    status = (
        F.when(F.col("in_summary") & F.col("in_detail"), F.lit(CHANGED))
        .when(F.col("in_detail"), F.lit(NEW))
        .otherwise(F.lit(EMPTIED))
    )
    zero = F.lit(0).cast("long")
    cols = [F.col("customer"), F.col("space"), status.alias("status")]
    deltas = []
    for m in MEASURES:
        stored = F.col(f"{m}_stored")
        actual = F.when(F.col("in_detail"), F.col(f"{m}_actual")).otherwise(zero)
        delta = nz(stored) - nz(actual)
        deltas.append(delta)
        cols += [stored.alias(f"{m}_stored"), actual.alias(f"{m}_actual"), delta.alias(f"{m}_delta")]
    return paired.filter(any_nonzero(deltas)).select(*cols)


def live_space_drift(report: DataFrame) -> DataFrame:
    """The ``changed`` and ``new`` rows of a storage drift report."""
    return report.filter(F.col("status").isin(CHANGED, NEW))


def emptied_space_drift(report: DataFrame) -> DataFrame:
    """The ``emptied`` rows of a storage drift report."""
    return report.filter(F.col("status") == EMPTIED)


def emptied_spaces(customer_storage: DataFrame, image_storage: DataFrame) -> DataFrame:
    """Stored space rows whose space has no image storage row, zero or not."""
    return space_rows(customer_storage).join(storage_keys(image_storage), _keys(), "left_anti")


# --- repair -----------------------------------------------------------------------


def _summary(df: DataFrame) -> DataFrame:
    return df.select(*SUMMARY_COLUMNS)


def repaired_space_rows(paired: DataFrame, as_of) -> DataFrame:
    """Space rows after the upsert and the zeroing, from a :func:`pair_storage` result.

    Live spaces take their actual measures, policy 'default' and ``as_of``; stored
    spaces without image storage rows are zeroed and stamped, keeping their policy.
    """
    live = F.col("in_detail")
    return paired.select(
        *_keys(),
        F.when(live, F.lit(DEFAULT_POLICY)).otherwise(F.col("storage_policy")).alias("storage_policy"),
        *[F.when(live, F.col(f"{m}_actual")).otherwise(F.lit(0).cast("long")).alias(m) for m in MEASURES],
        _ts(as_of).alias("last_calculated"),
    )


def upsert_storage(customer_storage: DataFrame, actual: DataFrame, as_of) -> DataFrame:
    """Insert or overwrite the row of every space with image storage rows.

    Each live space gets one row with its actual measures, policy 'default' and
    ``as_of``, even when nothing drifted or the summary repeats its key. All other
    rows, total rows included, are unchanged.
    """
    measured = actual.withColumns({"storage_policy": F.lit(DEFAULT_POLICY), "last_calculated": _ts(as_of)})
    others = customer_storage.join(actual.select(*_keys()), _keys(), "left_anti")
    return _summary(measured).unionByName(_summary(others))


def zero_emptied_spaces(customer_storage: DataFrame, image_storage: DataFrame, as_of) -> DataFrame:
    """Zero and stamp every space row whose space has no image storage row.

    The row and its policy stay, even when the measures were already 0. Other rows
    are unchanged.
    """
    keys = storage_keys(image_storage).withColumn("_live", F.lit(True))
    spaces = space_rows(customer_storage).join(keys, _keys(), "left")
    dead = F.col("_live").isNull()
    zeroed = spaces.select(
        *_keys(),
        "storage_policy",
        *[F.when(dead, F.lit(0).cast("long")).otherwise(F.col(m)).alias(m) for m in MEASURES],
        F.when(dead, _ts(as_of)).otherwise(F.col("last_calculated")).alias("last_calculated"),
    )
    return _summary(zeroed).unionByName(_summary(total_rows(customer_storage)))


def storage_rollup(customer_storage: DataFrame) -> DataFrame:
    """Per customer with space rows: the sum of each measure over them.

    NULLs are skipped and an all-NULL measure stays NULL. Space 0 is included.
    """
    return space_rows(customer_storage).groupBy("customer").agg(*[F.sum(m).alias(m) for m in MEASURES])


def _apply_rollup(totals: DataFrame, rollup: DataFrame, as_of) -> DataFrame:
    """Write ``rollup`` and ``as_of`` into the given total rows; policy is kept.

    The result carries ``_changed``: whether the row now differs from what it was.
    """
    matched = totals.join(rollup.select("customer", F.lit(True).alias("_rolled"), *[F.col(m).alias(f"_{m}") for m in MEASURES]), "customer", "left")
    hit = F.col("_rolled").isNotNull()
    stamp = _ts(as_of)
    same = F.col("last_calculated").eqNullSafe(stamp)
    for m in MEASURES:
        same = same & F.col(m).eqNullSafe(F.col(f"_{m}"))
    return matched.select(
        "customer",
        "space",
        "storage_policy",
        *[F.when(hit, F.col(f"_{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES],
        F.when(hit, stamp).otherwise(F.col("last_calculated")).alias("last_calculated"),
        (hit & ~same).alias("_changed"),
    )


def update_storage_totals(customer_storage: DataFrame, as_of) -> DataFrame:
    """Roll the space rows up into the existing total rows of the same customer.

    Every total row of a customer with space rows gets the sums and ``as_of``; total
    rows of customers without space rows, and all space rows, are unchanged. No
    total row is created.
    """
    rolled = _apply_rollup(total_rows(customer_storage), storage_rollup(customer_storage), as_of)
    return _summary(space_rows(customer_storage)).unionByName(_summary(rolled))


def repair_parts(customer_storage: DataFrame, paired: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """The repaired space rows and the rolled-up total rows (with ``_changed``)."""
    spaces = repaired_space_rows(paired, as_of)
    rollup = spaces.groupBy("customer").agg(*[F.sum(m).alias(m) for m in MEASURES])
    totals = _apply_rollup(total_rows(customer_storage), rollup, as_of)
    return spaces, totals


def summary_of(spaces: DataFrame, totals: DataFrame) -> DataFrame:
    """The whole summary table from the parts :func:`repair_parts` returns."""
    return _summary(spaces).unionByName(_summary(totals))


def reconcile_storage(customer_storage: DataFrame, paired: DataFrame, as_of) -> DataFrame:
    """The repaired summary: upsert live spaces, zero emptied ones, roll up totals.

    Equivalent to :func:`upsert_storage`, then :func:`zero_emptied_spaces`, then
    :func:`update_storage_totals`, fused onto one :func:`pair_storage` result.
    """
    return summary_of(*repair_parts(customer_storage, paired, as_of))


def customer_storage_growth(images: DataFrame, image_storage: DataFrame) -> DataFrame:
    """Images and bytes added per customer and month (UTC), and the bytes held so far.

    The month is that of the image's creation; storage rows whose image is unknown
    have month NULL, which counts as the earliest.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created") / 86400).cast("int"))
    months = images.filter("id is not null").groupBy("id").agg(F.min(F.trunc(day, "month")).alias("month"))
    byte_sums = {"image_bytes": "size", "thumbnail_bytes": "thumbnail_size", "adjunct_bytes": "adjunct_size"}
    added = image_storage.join(months, "id", "left").groupBy("customer", "month").agg(
        F.count("id").alias("image_count"), *[F.coalesce(F.sum(x), F.lit(0)).alias(name) for name, x in byte_sums.items()]
    )
    so_far = Window.partitionBy("customer").orderBy(F.col("month").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0)
    return added.withColumn("held_bytes", F.sum(sum(map(F.col, byte_sums), F.lit(0))).over(so_far).cast("long"))


def recomputed_adjunct_sizes(image_storage: DataFrame, adjuncts: DataFrame) -> DataFrame:
    """``image_storage`` with ``recomputed``: the bytes of each image's hosted adjuncts.

    0 without hosted adjuncts, NULL if none of them has a size. Rows without an id
    keep their stored value.
    """
    sizes = hosted_adjuncts(adjuncts).groupBy(F.col("asset_id").alias("id")).agg(F.sum("size").alias("_sum"), F.lit(True).alias("_hosted"))
    new = F.when(F.col("id").isNull(), F.col("adjunct_size")).when(F.col("_hosted"), F.col("_sum")).otherwise(F.lit(0))
    return image_storage.join(sizes, "id", "left").select(*image_storage.columns, new.alias("recomputed"))


def rebuilt_storage(customer_storage: DataFrame, actual: DataFrame, as_of) -> DataFrame:
    """The summary rebuilt from actual storage: one row for each space and each customer.

    Spaces without image storage rows are all 0. Every customer of either table has one
    total row, the sums of its space rows. Of several stored rows, the policy of the
    latest stays, ties going to the first by code point.
    """
    latest = F.struct(F.coalesce(-F.unix_micros("last_calculated"), F.lit((1 << 63) - 1)), "storage_policy")
    stored = customer_storage.groupBy(*_keys()).agg(F.min_by("storage_policy", latest).alias("stored_policy"))
    live = actual.withColumn("live", F.lit(True))
    paired = live.join(space_rows(stored), _keys(), "full")
    policy = F.when(F.col("live"), F.lit(DEFAULT_POLICY)).otherwise(F.col("stored_policy"))
    measures = [F.when(F.col("live"), F.col(m)).otherwise(F.lit(0).cast("long")).alias(m) for m in MEASURES]
    spaces = paired.select(*_keys(), policy.alias("storage_policy"), *measures)
    sums = storage_rollup(spaces).withColumn("live", F.lit(True))
    totals = sums.join(total_rows(stored).select("customer", "stored_policy"), "customer", "full")
    policy = F.coalesce("stored_policy", F.lit(DEFAULT_POLICY)).alias("storage_policy")
    totals = totals.select("customer", F.lit(None).cast("int").alias("space"), policy, *measures)
    return _summary(spaces.unionByName(totals).withColumn("last_calculated", _ts(as_of)))


def repeated_summary_rows(customer_storage: DataFrame) -> DataFrame:
    """The stored rows that share their customer and space, or are totals of one customer."""
    several = customer_storage.groupBy(*_keys()).count().where("count > 1").select(*(F.col(x).alias(f"_{x}") for x in _keys()))
    same = [F.col(x).eqNullSafe(F.col(f"_{x}")) for x in _keys()]
    return _summary(customer_storage.join(several, same, "left_semi"))
