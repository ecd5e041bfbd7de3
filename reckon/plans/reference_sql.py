"""Reference SQL of the named queries.

Each statement restates what a query returns in plain SQL over the five tables
(registered as views ``images``, ``image_storage``, ``adjuncts``,
``customer_storage`` and ``entity_counters``), written independently of the
DataFrame code. The tests run it on DuckDB and compare its rows with the Spark
result. Queries whose result depends on a run (streamed partials, positions of a
published order) are covered by their own tests instead where SQL cannot state
the result.

Defaults the SQL bakes in: ``as_of`` 2025-01-01 00:00:00 UTC, metrics namespace
'reconciliation', database 'images', app version '1.0'.
"""

from __future__ import annotations

AS_OF = "TIMESTAMPTZ '2025-01-01 00:00:00+00'"

# An integer text: optional white space, optional sign, digits, optional white space.
_INT_TEXT = r"'^\s*[+-]?[0-9]+\s*$'"


def _int(expr: str) -> str:
    """The int an integer text denotes, NULL otherwise."""
    return f"(CASE WHEN regexp_matches({expr}, {_INT_TEXT}) THEN TRY_CAST(regexp_replace({expr}, '^\\s+|\\s+$', '', 'g') AS INTEGER) END)"


MEASURES = ("image_count", "image_bytes", "thumbnail_bytes", "adjunct_count", "adjunct_bytes")

# Actual storage per space with image storage rows.
ACTUAL_STORAGE_CTE = f"""
hosted AS (
  SELECT * FROM adjuncts WHERE origin IS NOT NULL AND origin <> ''),
adjunct_keys AS (
  SELECT asset_id, adjunct_id,
         {_int("split_part(asset_id, '/', 1)")} AS customer,
         {_int("split_part(asset_id, '/', 2)")} AS space
  FROM hosted),
adjunct_counts AS (
  SELECT customer, space, count(*) AS adjunct_count FROM adjunct_keys GROUP BY customer, space),
space_totals AS (
  SELECT customer, space, count(id) AS image_count,
         CAST(sum(size) AS BIGINT) AS image_bytes,
         CAST(sum(thumbnail_size) AS BIGINT) AS thumbnail_bytes,
         CAST(sum(adjunct_size) AS BIGINT) AS adjunct_bytes
  FROM image_storage GROUP BY customer, space),
actual AS (
  SELECT t.customer, t.space, t.image_count, t.image_bytes, t.thumbnail_bytes,
         CAST(coalesce(a.adjunct_count, 0) AS BIGINT) AS adjunct_count, t.adjunct_bytes
  FROM space_totals t LEFT JOIN adjunct_counts a ON a.customer = t.customer AND a.space = t.space)
"""

# Stored space rows and the pairing of stored with actual, with presence flags.
PAIRED_STORAGE_CTE = ACTUAL_STORAGE_CTE + """,
stored AS (SELECT *, true AS present FROM customer_storage WHERE space IS NOT NULL),
live AS (SELECT *, true AS present FROM actual),
paired AS (
  SELECT coalesce(s.customer, l.customer) AS customer, coalesce(s.space, l.space) AS space,
         coalesce(s.present, false) AS in_summary, coalesce(l.present, false) AS in_detail,
         s.storage_policy, s.last_calculated,
         s.image_count AS image_count_stored, s.image_bytes AS image_bytes_stored,
         s.thumbnail_bytes AS thumbnail_bytes_stored, s.adjunct_count AS adjunct_count_stored,
         s.adjunct_bytes AS adjunct_bytes_stored,
         l.image_count AS image_count_actual, l.image_bytes AS image_bytes_actual,
         l.thumbnail_bytes AS thumbnail_bytes_actual, l.adjunct_count AS adjunct_count_actual,
         l.adjunct_bytes AS adjunct_bytes_actual
  FROM stored s FULL OUTER JOIN live l ON s.customer = l.customer AND s.space = l.space)
"""


def _report_select(source: str) -> str:
    cols = []
    for m in MEASURES:
        actual = f"(CASE WHEN in_detail THEN {m}_actual ELSE 0 END)"
        cols.append(f"{m}_stored, CAST({actual} AS BIGINT) AS {m}_actual, CAST(coalesce({m}_stored, 0) - coalesce({actual}, 0) AS BIGINT) AS {m}_delta")
    nonzero = " OR ".join(f"coalesce({m}_stored, 0) - coalesce(CASE WHEN in_detail THEN {m}_actual ELSE 0 END, 0) <> 0" for m in MEASURES)
    return f"""
  SELECT customer, space,
         CASE WHEN in_summary AND in_detail THEN 'changed' WHEN in_detail THEN 'new' ELSE 'emptied' END AS status,
         {", ".join(cols)}
  FROM {source} WHERE {nonzero}"""


REPORT_CTE = PAIRED_STORAGE_CTE + ",\nreport AS (" + _report_select("paired") + ")\n"

# Repaired summary: live spaces upserted, dead ones zeroed, totals rolled up.
REPAIRED_CTE = REPORT_CTE + f""",
repaired_spaces AS (
  SELECT customer, space,
         CASE WHEN in_detail THEN 'default' ELSE storage_policy END AS storage_policy,
         {", ".join(f"CAST(CASE WHEN in_detail THEN {m}_actual ELSE 0 END AS BIGINT) AS {m}" for m in MEASURES)},
         {AS_OF} AS last_calculated
  FROM paired),
repaired_rollup AS (
  SELECT customer, {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in MEASURES)}
  FROM repaired_spaces GROUP BY customer),
stored_totals AS (SELECT * FROM customer_storage WHERE space IS NULL),
repaired_totals AS (
  SELECT t.customer, t.space, t.storage_policy,
         {", ".join(f"CASE WHEN r.customer IS NOT NULL THEN r.{m} ELSE t.{m} END AS {m}" for m in MEASURES)},
         CASE WHEN r.customer IS NOT NULL THEN {AS_OF} ELSE t.last_calculated END AS last_calculated,
         r.customer IS NOT NULL AS rolled,
         {", ".join(f"t.{m} AS old_{m}" for m in MEASURES)}, t.last_calculated AS old_last_calculated
  FROM stored_totals t LEFT JOIN repaired_rollup r ON r.customer = t.customer),
repaired AS (
  SELECT customer, space, storage_policy, {", ".join(MEASURES)}, last_calculated FROM repaired_spaces
  UNION ALL
  SELECT customer, space, storage_policy, {", ".join(MEASURES)}, last_calculated FROM repaired_totals)
"""

SUMMARY_COLS = "customer, space, storage_policy, image_count, image_bytes, thumbnail_bytes, adjunct_count, adjunct_bytes, last_calculated"
REPORT_COLS = "customer, space, status, " + ", ".join(f"{m}_stored, {m}_actual, {m}_delta" for m in MEASURES)

# Per-space image counts and the pairing of space counters with them.
COUNTS_CTE = """
counts AS (SELECT customer, space, CAST(space AS VARCHAR) AS scope_text, count(*) AS actual FROM images GROUP BY customer, space),
space_counters AS (SELECT * FROM entity_counters WHERE counter_type = 'space-images'),
paired_counters AS (
  SELECT c.customer, c.scope, c.next_value AS stored, n.space, n.actual
  FROM space_counters c LEFT JOIN counts n ON n.customer = c.customer AND n.scope_text = c.scope),
counter_report AS (
  SELECT customer, space, scope, actual, stored, actual - stored AS delta
  FROM paired_counters WHERE (actual - stored) IS DISTINCT FROM 0)
"""

REPAIRED_COUNTERS_CTE = COUNTS_CTE + f""",
upserted_spaces AS (
  SELECT 'space-images' AS counter_type, coalesce(c.scope, n.scope_text) AS scope,
         coalesce(c.customer, n.customer) AS customer,
         CASE WHEN n.customer IS NOT NULL THEN n.actual ELSE c.next_value END AS next_value
  FROM space_counters c FULL OUTER JOIN counts n ON n.customer = c.customer AND n.scope_text = c.scope),
counter_rollup AS (SELECT customer, CAST(sum(next_value) AS BIGINT) AS total FROM upserted_spaces GROUP BY customer),
repaired_customers AS (
  SELECT e.counter_type, e.scope, e.customer, coalesce(r.total, e.next_value) AS next_value
  FROM entity_counters e LEFT JOIN counter_rollup r ON r.customer = {_int("e.scope")}
  WHERE e.counter_type = 'customer-images'),
repaired_counters AS (
  SELECT * FROM upserted_spaces
  UNION ALL SELECT * FROM repaired_customers
  UNION ALL SELECT counter_type, scope, customer, next_value FROM entity_counters
            WHERE counter_type NOT IN ('space-images', 'customer-images'))
"""

PRUNE_CTE = f"""
image_spaces AS (SELECT DISTINCT customer, CAST(space AS VARCHAR) AS scope FROM images),
image_customers AS (SELECT DISTINCT customer FROM images),
any_images AS (SELECT EXISTS (SELECT 1 FROM images) AS present),
candidate_spaces AS (
  SELECT e.* FROM entity_counters e
  WHERE e.counter_type = 'space-images' AND e.next_value = 0
    AND NOT EXISTS (SELECT 1 FROM image_spaces i WHERE i.customer = e.customer AND i.scope = e.scope)),
candidate_customers AS (
  SELECT e.*, {_int("e.scope")} AS scope_customer FROM entity_counters e
  WHERE e.counter_type = 'customer-images' AND e.next_value = 0
    AND NOT EXISTS (SELECT 1 FROM image_customers i WHERE i.customer = {_int("e.scope")})),
prunable_spaces AS (SELECT * FROM candidate_spaces WHERE (SELECT present FROM any_images)),
prunable_customers AS (SELECT * FROM candidate_customers WHERE (SELECT present FROM any_images)),
prunable AS (
  SELECT counter_type, scope, customer, next_value FROM prunable_spaces
  UNION ALL SELECT counter_type, scope, customer, next_value FROM prunable_customers)
"""


def _metrics_rows(job: str, rows: list[tuple[str, str, str]], source: str) -> str:
    parts = [
        f"SELECT 'reconciliation' AS namespace, '{name}' AS metric_name, '{unit}' AS unit, CAST({expr} AS BIGINT) AS value, "
        f"'images' AS database_name, '1.0' AS app_version, '{job}' AS job_name FROM {source}"
        for name, unit, expr in rows
    ]
    return "\nUNION ALL ".join(parts)


STORAGE_METRIC_TOTALS = "storage_totals AS (SELECT " + ", ".join(
    f"CAST(coalesce(sum(abs({m}_delta)), 0) AS BIGINT) AS {m}" for m in MEASURES
) + " FROM report)"
STORAGE_METRIC_ROWS = [
    ("SpaceImageSizeDelta", "Bytes", "image_bytes"),
    ("SpaceImageNumberDelta", "Count", "image_count"),
    ("SpaceThumbnailSizeDelta", "Bytes", "thumbnail_bytes"),
    ("SpaceAdjunctSizeDelta", "Bytes", "adjunct_bytes"),
    ("SpaceAdjunctNumberDelta", "Count", "adjunct_count"),
]
COUNTER_METRIC_TOTALS = (
    "counter_totals AS (SELECT CAST(coalesce(sum(abs(delta)), 0) AS BIGINT) AS total_delta, "
    "CAST(count(*) FILTER (WHERE delta IS NULL) AS BIGINT) AS deletes_needed FROM counter_report)"
)
COUNTER_METRIC_ROWS = [("SpaceTotalDelta", "Count", "total_delta"), ("CustomerDeleteMetrics", "Count", "deletes_needed")]


SQL: dict[str, str] = {
    "hosted_adjuncts": "SELECT asset_id, adjunct_id, origin, media_type, size, created FROM adjuncts WHERE origin IS NOT NULL AND origin <> ''",
    "adjunct_asset_keys": "WITH " + ACTUAL_STORAGE_CTE + " SELECT asset_id, adjunct_id, customer, space FROM adjunct_keys",
    "hosted_adjunct_counts": "WITH " + ACTUAL_STORAGE_CTE + " SELECT customer, space, adjunct_count FROM adjunct_counts",
    "space_storage_totals": "WITH " + ACTUAL_STORAGE_CTE + " SELECT customer, space, image_count, image_bytes, thumbnail_bytes, adjunct_bytes FROM space_totals",
    "actual_storage": "WITH " + ACTUAL_STORAGE_CTE + " SELECT * FROM actual",
    "paired_storage": "WITH " + PAIRED_STORAGE_CTE + " SELECT customer, space, in_summary, "
    + ", ".join(f"{m}_stored" for m in MEASURES) + ", " + ", ".join(f"{m}_actual" for m in MEASURES)
    + " FROM paired WHERE in_detail",
    "storage_deltas": "WITH " + PAIRED_STORAGE_CTE + " SELECT customer, space, in_detail, in_summary, "
    + ", ".join(f"CAST(coalesce({m}_stored, 0) - coalesce({m}_actual, 0) AS BIGINT) AS {m}_delta" for m in MEASURES)
    + " FROM paired",
    "storage_drift_report": "WITH " + REPORT_CTE + f" SELECT {REPORT_COLS} FROM report",
    "reconcile_storage_dry_run": "WITH " + REPORT_CTE + f" SELECT {REPORT_COLS} FROM report",
    "live_space_drift": "WITH " + REPORT_CTE + f" SELECT {REPORT_COLS} FROM report WHERE status IN ('changed', 'new')",
    "emptied_space_drift": "WITH " + REPORT_CTE + f" SELECT {REPORT_COLS} FROM report WHERE status = 'emptied'",
    "ordered_storage_report": "WITH " + REPORT_CTE + f"""
 SELECT CAST(row_number() OVER (ORDER BY CASE status WHEN 'changed' THEN 0 WHEN 'new' THEN 1 ELSE 2 END, customer, space) AS INTEGER) AS position,
        {REPORT_COLS} FROM report""",
    "emptied_spaces": f"""
SELECT {SUMMARY_COLS} FROM customer_storage c
WHERE space IS NOT NULL AND NOT EXISTS (SELECT 1 FROM image_storage i WHERE i.customer = c.customer AND i.space = c.space)""",
    "storage_drift_metrics": "WITH " + REPORT_CTE + ", " + STORAGE_METRIC_TOTALS + " SELECT " + ", ".join(MEASURES) + " FROM storage_totals",
    "storage_metrics_table": "WITH " + REPORT_CTE + ", " + STORAGE_METRIC_TOTALS + " "
    + _metrics_rows("customer_storage_recalculator", STORAGE_METRIC_ROWS, "storage_totals"),
    "customer_drift_summary": "WITH " + REPORT_CTE + """
 SELECT customer,
        count(*) FILTER (WHERE status = 'changed') AS changed_spaces,
        count(*) FILTER (WHERE status = 'new') AS new_spaces,
        count(*) FILTER (WHERE status = 'emptied') AS emptied_spaces, """
    + ", ".join(f"CAST(sum(abs({m}_delta)) AS BIGINT) AS {m}" for m in MEASURES)
    + " FROM report GROUP BY customer",
    "upsert_storage": "WITH " + ACTUAL_STORAGE_CTE + f"""
 SELECT customer, space, 'default' AS storage_policy, {", ".join(MEASURES)}, {AS_OF} AS last_calculated FROM actual
 UNION ALL SELECT {SUMMARY_COLS} FROM customer_storage c
 WHERE NOT EXISTS (SELECT 1 FROM actual a WHERE a.customer = c.customer AND a.space = c.space)""",
    "zero_emptied_spaces": f"""
WITH live AS (SELECT DISTINCT customer, space FROM image_storage)
SELECT c.customer, c.space, c.storage_policy,
       {", ".join(f"CASE WHEN l.customer IS NULL THEN 0 ELSE c.{m} END AS {m}" for m in MEASURES)},
       CASE WHEN l.customer IS NULL THEN {AS_OF} ELSE c.last_calculated END AS last_calculated
FROM customer_storage c LEFT JOIN live l ON l.customer = c.customer AND l.space = c.space
WHERE c.space IS NOT NULL
UNION ALL SELECT {SUMMARY_COLS} FROM customer_storage WHERE space IS NULL""",
    "update_storage_totals": f"""
WITH sums AS (
  SELECT customer, {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in MEASURES)}
  FROM customer_storage WHERE space IS NOT NULL GROUP BY customer)
SELECT {SUMMARY_COLS} FROM customer_storage WHERE space IS NOT NULL
UNION ALL
SELECT t.customer, t.space, t.storage_policy,
       {", ".join(f"CASE WHEN s.customer IS NOT NULL THEN s.{m} ELSE t.{m} END AS {m}" for m in MEASURES)},
       CASE WHEN s.customer IS NOT NULL THEN {AS_OF} ELSE t.last_calculated END AS last_calculated
FROM customer_storage t LEFT JOIN sums s ON s.customer = t.customer
WHERE t.space IS NULL""",
    "storage_total_rows": f"SELECT {SUMMARY_COLS} FROM customer_storage WHERE space IS NULL",
    "reconcile_storage": "WITH " + REPAIRED_CTE + f" SELECT {SUMMARY_COLS} FROM repaired",
    "storage_rollup": "WITH " + REPAIRED_CTE + " SELECT * FROM repaired_rollup",
    "total_row_drift": "WITH " + REPAIRED_CTE + " SELECT customer, "
    + ", ".join(f"CAST(coalesce(old_{m}, 0) - coalesce({m}, 0) AS BIGINT) AS {m}_delta" for m in MEASURES)
    + " FROM repaired_totals WHERE rolled AND ("
    + " OR ".join(f"coalesce(old_{m}, 0) - coalesce({m}, 0) <> 0" for m in MEASURES) + ")",
    "storage_rerun_report": "WITH " + REPAIRED_CTE + """,
 rerun_paired AS (
   SELECT coalesce(s.customer, l.customer) AS customer, coalesce(s.space, l.space) AS space,
          s.customer IS NOT NULL AS in_summary, l.customer IS NOT NULL AS in_detail, """
    + ", ".join(f"s.{m} AS {m}_stored" for m in MEASURES) + ", " + ", ".join(f"l.{m} AS {m}_actual" for m in MEASURES) + """
   FROM repaired_spaces s FULL OUTER JOIN actual l ON s.customer = l.customer AND s.space = l.space),
 rerun AS (""" + _report_select("rerun_paired") + f") SELECT {REPORT_COLS} FROM rerun",
    "storage_repair_changeset": "WITH " + REPAIRED_CTE + f"""
 SELECT CASE WHEN p.in_summary THEN 'update' ELSE 'insert' END AS action,
        r.customer, r.space, r.storage_policy, {", ".join(f"r.{m}" for m in MEASURES)}, r.last_calculated
 FROM repaired_spaces r JOIN paired p ON p.customer = r.customer AND p.space = r.space
 WHERE NOT p.in_summary
    OR r.storage_policy IS DISTINCT FROM p.storage_policy
    OR r.last_calculated IS DISTINCT FROM p.last_calculated
    OR {" OR ".join(f"r.{m} IS DISTINCT FROM p.{m}_stored" for m in MEASURES)}
 UNION ALL
 SELECT 'update', customer, space, storage_policy, {", ".join(MEASURES)}, last_calculated FROM repaired_totals
 WHERE rolled AND (last_calculated IS DISTINCT FROM old_last_calculated OR {" OR ".join(f"{m} IS DISTINCT FROM old_{m}" for m in MEASURES)})""",
    "customer_storage_actual": "WITH " + ACTUAL_STORAGE_CTE + " SELECT customer, "
    + ", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in MEASURES) + " FROM actual GROUP BY customer",
    "stale_customer_totals": f"""
WITH sums AS (
  SELECT customer, {", ".join(f"CAST(sum({m}) AS BIGINT) AS {m}" for m in MEASURES)}
  FROM customer_storage WHERE space IS NOT NULL GROUP BY customer)
SELECT t.customer, {", ".join(f"CAST(coalesce(t.{m}, 0) - coalesce(s.{m}, 0) AS BIGINT) AS {m}_delta" for m in MEASURES)}
FROM customer_storage t JOIN sums s ON s.customer = t.customer
WHERE t.space IS NULL AND ({" OR ".join(f"coalesce(t.{m}, 0) - coalesce(s.{m}, 0) <> 0" for m in MEASURES)})""",
    "customers_without_total_row": """
WITH live AS (SELECT customer, count(DISTINCT space) AS live_spaces FROM image_storage GROUP BY customer),
tracked AS (SELECT customer FROM image_storage UNION SELECT customer FROM customer_storage WHERE space IS NOT NULL)
SELECT t.customer, CAST(coalesce(l.live_spaces, 0) AS BIGINT) AS live_spaces
FROM tracked t LEFT JOIN live l ON l.customer = t.customer
WHERE NOT EXISTS (SELECT 1 FROM customer_storage c WHERE c.customer = t.customer AND c.space IS NULL)""",
    "stale_total_rows": f"""
SELECT {SUMMARY_COLS} FROM customer_storage t
WHERE space IS NULL
  AND NOT EXISTS (SELECT 1 FROM customer_storage c WHERE c.customer = t.customer AND c.space IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM image_storage i WHERE i.customer = t.customer)""",
    "policy_reset_spaces": """
SELECT customer, space, storage_policy AS old_policy FROM customer_storage c
WHERE space IS NOT NULL AND storage_policy IS DISTINCT FROM 'default'
  AND EXISTS (SELECT 1 FROM image_storage i WHERE i.customer = c.customer AND i.space = c.space)""",
    "orphan_hosted_adjuncts": "WITH " + ACTUAL_STORAGE_CTE + """
 SELECT customer, space, adjunct_count AS hosted_adjuncts FROM adjunct_counts a
 WHERE NOT EXISTS (SELECT 1 FROM image_storage i WHERE i.customer = a.customer AND i.space = a.space)""",
    # counters
    "space_image_counts": "SELECT customer, space, count(*) AS image_count FROM images GROUP BY customer, space",
    "customer_image_counts": "SELECT customer, count(*) AS image_count FROM images GROUP BY customer",
    "space_image_counters": "SELECT counter_type, scope, customer, next_value FROM entity_counters WHERE counter_type = 'space-images'",
    "space_counter_targets": "SELECT 'space-images' AS counter_type, CAST(space AS VARCHAR) AS scope, customer, count(*) AS next_value FROM images GROUP BY customer, space",
    "paired_counters": "WITH " + COUNTS_CTE + " SELECT customer, scope, stored, space, actual FROM paired_counters",
    "counter_drift_report": "WITH " + COUNTS_CTE + " SELECT * FROM counter_report",
    "reconcile_counters_dry_run": "WITH " + COUNTS_CTE + " SELECT * FROM counter_report",
    "counter_rerun_report": "WITH " + REPAIRED_COUNTERS_CTE + """
 SELECT c.customer, n.space, c.scope, n.actual, c.next_value AS stored, n.actual - c.next_value AS delta
 FROM repaired_counters c LEFT JOIN counts n ON n.customer = c.customer AND n.scope_text = c.scope
 WHERE c.counter_type = 'space-images' AND (n.actual - c.next_value) IS DISTINCT FROM 0""",
    "ordered_counter_report": "WITH " + COUNTS_CTE + """
 SELECT CAST(row_number() OVER (ORDER BY customer, scope) AS INTEGER) AS position, customer, space, scope, actual, stored, delta
 FROM counter_report""",
    "missing_space_counters": "WITH " + COUNTS_CTE + """
 SELECT n.customer, n.space, n.actual FROM counts n
 WHERE NOT EXISTS (SELECT 1 FROM space_counters c WHERE c.customer = n.customer AND c.scope = n.scope_text)""",
    "orphan_space_counters": "WITH " + COUNTS_CTE + """
 SELECT customer, scope, stored AS next_value, stored = 0 AS prunable FROM paired_counters WHERE space IS NULL""",
    "customer_counter_drift": "WITH " + COUNTS_CTE + """
 SELECT customer,
        count(*) FILTER (WHERE delta > 0) AS too_low,
        count(*) FILTER (WHERE delta < 0) AS too_high,
        count(*) FILTER (WHERE delta IS NULL) AS orphans,
        CAST(coalesce(sum(abs(delta)), 0) AS BIGINT) AS total_delta
 FROM counter_report GROUP BY customer""",
    "counter_drift_metrics": "WITH " + COUNTS_CTE + ", " + COUNTER_METRIC_TOTALS + " SELECT total_delta, deletes_needed FROM counter_totals",
    "counter_metrics_table": "WITH " + COUNTS_CTE + ", " + COUNTER_METRIC_TOTALS + " "
    + _metrics_rows("entity_counter_recalculator", COUNTER_METRIC_ROWS, "counter_totals"),
    "upsert_counters": "WITH " + REPAIRED_COUNTERS_CTE + """
 SELECT * FROM upserted_spaces
 UNION ALL SELECT counter_type, scope, customer, next_value FROM entity_counters WHERE counter_type <> 'space-images'""",
    "update_counter_totals": f"""
WITH rollup AS (SELECT customer, CAST(sum(next_value) AS BIGINT) AS total FROM entity_counters WHERE counter_type = 'space-images' GROUP BY customer)
SELECT e.counter_type, e.scope, e.customer,
       CASE WHEN e.counter_type = 'customer-images' AND r.customer IS NOT NULL THEN r.total ELSE e.next_value END AS next_value
FROM entity_counters e LEFT JOIN rollup r ON e.counter_type = 'customer-images' AND r.customer = {_int("e.scope")}""",
    "reconcile_counters": "WITH " + REPAIRED_COUNTERS_CTE + " SELECT * FROM repaired_counters",
    "counter_rollup": "WITH " + REPAIRED_COUNTERS_CTE + " SELECT customer, total FROM counter_rollup",
    "counter_total_inflation": "WITH " + REPAIRED_COUNTERS_CTE + """,
 real AS (SELECT customer, count(*) AS n FROM images GROUP BY customer)
 SELECT r.customer, r.total AS rolled_up, CAST(coalesce(x.n, 0) AS BIGINT) AS actual_images,
        CAST(r.total - coalesce(x.n, 0) AS BIGINT) AS inflation
 FROM counter_rollup r LEFT JOIN real x ON x.customer = r.customer
 WHERE r.total - coalesce(x.n, 0) <> 0""",
    "counter_repair_changeset": "WITH " + REPAIRED_COUNTERS_CTE + """
 SELECT CASE WHEN e.counter_type IS NULL THEN 'insert' ELSE 'update' END AS action,
        r.counter_type, r.scope, r.customer, r.next_value
 FROM repaired_counters r LEFT JOIN entity_counters e
   ON e.counter_type = r.counter_type AND e.scope = r.scope AND e.customer = r.customer
 WHERE e.counter_type IS NULL OR e.next_value IS DISTINCT FROM r.next_value""",
    # pruning
    "prunable_space_counters": "WITH " + PRUNE_CTE + " SELECT customer, scope, next_value FROM candidate_spaces",
    "prunable_customer_counters": "WITH " + PRUNE_CTE + " SELECT scope_customer AS customer, scope, next_value FROM candidate_customers",
    "delete_space_counters": "WITH " + PRUNE_CTE + """
 SELECT * FROM entity_counters e WHERE NOT EXISTS (
   SELECT 1 FROM prunable_spaces p WHERE p.counter_type = e.counter_type AND p.scope = e.scope AND p.customer = e.customer)""",
    "delete_customer_counters": "WITH " + PRUNE_CTE + """
 SELECT * FROM entity_counters e WHERE NOT EXISTS (
   SELECT 1 FROM prunable_customers p WHERE p.counter_type = e.counter_type AND p.scope = e.scope AND p.customer = e.customer)""",
    "prune_counters": "WITH " + PRUNE_CTE + """
 SELECT * FROM entity_counters e WHERE NOT EXISTS (
   SELECT 1 FROM prunable p WHERE p.counter_type = e.counter_type AND p.scope = e.scope AND p.customer = e.customer)""",
    "prune_counters_deleted": "WITH " + PRUNE_CTE + " SELECT * FROM prunable",
    "prune_counters_preview": "WITH " + PRUNE_CTE + """,
 rows AS (
   SELECT counter_type, scope_customer AS customer, scope, next_value, customer AS row_customer, 0 AS level FROM candidate_customers
   UNION ALL SELECT counter_type, customer, scope, next_value, customer, 1 FROM candidate_spaces)
 SELECT CAST(row_number() OVER (ORDER BY level, customer, scope, row_customer) AS INTEGER) AS position,
        counter_type, customer, scope, next_value FROM rows""",
    # checks
    "detail_key_violations": """
SELECT 'images' AS table_name, id, customer, space FROM images WHERE customer IS NULL OR space IS NULL
UNION ALL
SELECT 'image_storage', id, customer, space FROM image_storage WHERE customer IS NULL OR space IS NULL""",
    "malformed_asset_ids": f"""
SELECT asset_id, adjunct_id, origin FROM adjuncts
WHERE origin IS NOT NULL AND origin <> ''
  AND ({_int("split_part(asset_id, '/', 1)")} IS NULL OR {_int("split_part(asset_id, '/', 2)")} IS NULL)""",
    "invalid_counter_scopes": f"""
SELECT counter_type, scope, customer, next_value FROM entity_counters
WHERE counter_type = 'customer-images' AND {_int("scope")} IS NULL""",
    "summary_key_violations": """
SELECT 'customer_storage' AS table_name, customer, space, CAST(NULL AS VARCHAR) AS counter_type, CAST(NULL AS VARCHAR) AS scope, count(*) AS copies
FROM customer_storage WHERE space IS NOT NULL GROUP BY customer, space HAVING count(*) > 1
UNION ALL
SELECT 'entity_counters', customer, CAST(NULL AS INTEGER), counter_type, scope, count(*)
FROM entity_counters GROUP BY counter_type, scope, customer HAVING count(*) > 1""",
    "input_validation_report": f"""
WITH c AS (
  SELECT 'null_key' AS check_name, 'image_storage' AS table_name,
         (SELECT count(*) FROM image_storage WHERE customer IS NULL OR space IS NULL) AS violations
  UNION ALL SELECT 'null_key', 'images', (SELECT count(*) FROM images WHERE customer IS NULL OR space IS NULL)
  UNION ALL SELECT 'malformed_asset_id', 'adjuncts', (SELECT count(*) FROM adjuncts WHERE origin IS NOT NULL AND origin <> ''
      AND ({_int("split_part(asset_id, '/', 1)")} IS NULL OR {_int("split_part(asset_id, '/', 2)")} IS NULL))
  UNION ALL SELECT 'non_integer_scope', 'entity_counters', (SELECT count(*) FROM entity_counters
      WHERE counter_type = 'customer-images' AND {_int("scope")} IS NULL)
  UNION ALL SELECT 'repeated_key', 'customer_storage', (SELECT count(*) FROM (SELECT customer, space FROM customer_storage
      WHERE space IS NOT NULL GROUP BY customer, space HAVING count(*) > 1))
  UNION ALL SELECT 'repeated_key', 'entity_counters', (SELECT count(*) FROM (SELECT 1 FROM entity_counters
      GROUP BY counter_type, scope, customer HAVING count(*) > 1)))
SELECT check_name, table_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM c""",
    "detail_count_mismatch": """
WITH a AS (SELECT customer, space, count(*) AS n FROM images GROUP BY customer, space),
     b AS (SELECT customer, space, count(*) AS n FROM image_storage GROUP BY customer, space)
SELECT coalesce(a.customer, b.customer) AS customer, coalesce(a.space, b.space) AS space,
       CAST(coalesce(a.n, 0) AS BIGINT) AS images_rows, CAST(coalesce(b.n, 0) AS BIGINT) AS storage_rows
FROM a FULL OUTER JOIN b ON a.customer = b.customer AND a.space = b.space
WHERE coalesce(a.n, 0) <> coalesce(b.n, 0)""",
    "repeated_detail_rows": """
WITH a AS (SELECT customer, space, CAST(sum(n - 1) AS BIGINT) AS c FROM
           (SELECT customer, space, id, count(*) AS n FROM images WHERE id IS NOT NULL GROUP BY customer, space, id) GROUP BY customer, space),
     b AS (SELECT customer, space, CAST(sum(n - 1) AS BIGINT) AS c FROM
           (SELECT customer, space, id, count(*) AS n FROM image_storage WHERE id IS NOT NULL GROUP BY customer, space, id) GROUP BY customer, space)
SELECT coalesce(a.customer, b.customer) AS customer, coalesce(a.space, b.space) AS space,
       coalesce(a.c, 0) AS image_copies, coalesce(b.c, 0) AS storage_copies
FROM a FULL OUTER JOIN b ON a.customer = b.customer AND a.space = b.space
WHERE coalesce(a.c, 0) > 0 OR coalesce(b.c, 0) > 0""",
    "unmatched_detail_ids": """
WITH a AS (SELECT customer, space, count(*) AS n FROM images i
           WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM image_storage s WHERE s.id = i.id) GROUP BY customer, space),
     b AS (SELECT customer, space, count(*) AS n, CAST(sum(size) AS BIGINT) AS bytes FROM image_storage s
           WHERE id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM images i WHERE i.id = s.id) GROUP BY customer, space)
SELECT coalesce(a.customer, b.customer) AS customer, coalesce(a.space, b.space) AS space,
       CAST(coalesce(a.n, 0) AS BIGINT) AS images_without_storage, CAST(coalesce(b.n, 0) AS BIGINT) AS storage_without_image,
       CAST(coalesce(b.bytes, 0) AS BIGINT) AS storage_without_image_bytes
FROM a FULL OUTER JOIN b ON a.customer = b.customer AND a.space = b.space""",
    # streaming: the final result equals the batch aggregate over the whole table
    "streaming_space_image_counts": "SELECT customer, space, count(*) AS image_count FROM images GROUP BY customer, space",
    "streaming_space_storage_totals": "WITH " + ACTUAL_STORAGE_CTE + " SELECT customer, space, image_count, image_bytes, thumbnail_bytes, adjunct_bytes FROM space_totals",
}
SQL["scheduled_recalculation"] = (
    "WITH " + REPORT_CTE + ", " + STORAGE_METRIC_TOTALS + ", " + COUNTS_CTE + ", " + COUNTER_METRIC_TOTALS + " "
    + _metrics_rows("customer_storage_recalculator", STORAGE_METRIC_ROWS, "storage_totals")
    + "\nUNION ALL " + _metrics_rows("entity_counter_recalculator", COUNTER_METRIC_ROWS, "counter_totals")
)

SQL["metrics_history"] = f"""
WITH first_run AS ({SQL["scheduled_recalculation"]})
SELECT {AS_OF} AS recorded_at, * FROM first_run
UNION ALL
SELECT {AS_OF} + INTERVAL 1 DAY, * REPLACE (CASE WHEN metric_name = 'CustomerDeleteMetrics' THEN value ELSE 0 END AS value) FROM first_run"""
SQL["customer_images_drift_report"] = f"""
WITH c AS (SELECT {_int("scope")} AS customer, scope, next_value FROM entity_counters WHERE counter_type = 'customer-images'),
     n AS (SELECT customer, count(*) AS actual FROM images GROUP BY customer)
SELECT coalesce(c.customer, n.customer) AS customer, c.scope, n.actual, c.next_value AS stored, n.actual - c.next_value AS delta
FROM c FULL OUTER JOIN n ON c.customer = n.customer
WHERE n.actual IS DISTINCT FROM c.next_value OR n.actual IS NULL"""
SQL["rebuild_counters"] = f"""
WITH e AS (SELECT * FROM entity_counters)
SELECT 'space-images' AS counter_type, CAST(space AS VARCHAR) AS scope, customer, count(*) AS next_value FROM images GROUP BY customer, space
UNION ALL
SELECT counter_type, scope, e.customer, n FROM e JOIN (SELECT customer AS owner, count(*) AS n FROM images GROUP BY customer)
  ON owner = {_int("scope")} WHERE counter_type = 'customer-images'
UNION ALL
SELECT * FROM e WHERE counter_type IS NULL OR counter_type NOT IN ('space-images', 'customer-images') OR NOT EXISTS (SELECT 1 FROM images)"""
SQL["customer_storage_growth"] = """
WITH m AS (SELECT id, min(CAST(date_trunc('month', created) AS DATE)) AS month FROM images GROUP BY id),
     g AS (SELECT s.customer, m.month, count(s.id) AS image_count, CAST(coalesce(sum(size), 0) AS BIGINT) AS image_bytes,
                  CAST(coalesce(sum(thumbnail_size), 0) AS BIGINT) AS thumbnail_bytes, CAST(coalesce(sum(adjunct_size), 0) AS BIGINT) AS adjunct_bytes
           FROM image_storage s LEFT JOIN m ON s.id = m.id GROUP BY s.customer, m.month)
SELECT g.*, (SELECT CAST(sum(h.image_bytes + h.thumbnail_bytes + h.adjunct_bytes) AS BIGINT) FROM g h
             WHERE h.customer IS NOT DISTINCT FROM g.customer AND (h.month IS NULL OR h.month <= g.month)) AS held_bytes
FROM g"""
SQL["reconcile_adjunct_sizes"] = """
WITH a AS (SELECT asset_id, CAST(sum(size) AS BIGINT) AS bytes FROM adjuncts WHERE origin <> '' GROUP BY asset_id)
SELECT s.* REPLACE (CASE WHEN s.id IS NULL THEN s.adjunct_size WHEN a.asset_id IS NULL THEN 0 ELSE a.bytes END AS adjunct_size)
FROM image_storage s LEFT JOIN a ON s.id = a.asset_id"""


def reference_sql(name: str) -> str | None:
    """The reference SQL of query ``name``, or None if it has none."""
    return SQL.get(name)
SQL["rebuild_customer_storage"] = "WITH " + ACTUAL_STORAGE_CTE + f""",
kept AS (
  SELECT customer, space, storage_policy FROM customer_storage
  QUALIFY row_number() OVER (PARTITION BY customer, space ORDER BY last_calculated DESC, storage_policy) = 1),
spaces AS (
  SELECT customer, space, 'default' AS storage_policy, {", ".join(MEASURES)} FROM actual
  UNION ALL
  SELECT customer, space, storage_policy, 0, 0, 0, 0, 0 FROM kept k
  WHERE space IS NOT NULL AND NOT EXISTS (SELECT 1 FROM actual a WHERE a.customer = k.customer AND a.space = k.space)),
customers AS (SELECT customer FROM spaces UNION SELECT customer FROM customer_storage)
SELECT *, {AS_OF} AS last_calculated FROM spaces
UNION ALL
SELECT c.customer, NULL, coalesce((SELECT storage_policy FROM kept k WHERE k.customer = c.customer AND k.space IS NULL), 'default'),
       {", ".join(f"CASE WHEN count(s.customer) > 0 THEN CAST(sum({m}) AS BIGINT) ELSE 0 END" for m in MEASURES)}, {AS_OF}
FROM customers c LEFT JOIN spaces s ON s.customer = c.customer GROUP BY c.customer"""


def _plain(expr: str) -> str:
    """The int that a text of plain digits denotes, NULL otherwise."""
    return f"(CASE WHEN regexp_full_match({expr}, '[0-9]+') THEN TRY_CAST({expr} AS INTEGER) END)"


SQL["raise_next_space_ids"] = f"""
WITH used AS (
  SELECT customer, space FROM images UNION ALL SELECT customer, space FROM image_storage
  UNION ALL SELECT customer, space FROM customer_storage
  UNION ALL SELECT {_plain("split_part(asset_id, '/', 1)")}, {_plain("split_part(asset_id, '/', 2)")} FROM adjuncts
  UNION ALL SELECT customer, {_plain("scope")} FROM entity_counters WHERE counter_type = 'space-images'),
top AS (SELECT customer AS owner, CAST(max(space) AS BIGINT) AS space FROM used WHERE space IS NOT NULL GROUP BY customer)
SELECT counter_type, scope, e.customer, CASE WHEN top.space >= next_value THEN top.space + 1 ELSE next_value END AS next_value
FROM entity_counters e LEFT JOIN top ON counter_type = 'space' AND owner = {_int("scope")}"""
SQL["streaming_storage_replica"] = """
WITH newest AS (SELECT * FROM image_writes QUALIFY row_number() OVER (PARTITION BY id ORDER BY write_no DESC) = 1)
SELECT id, customer, space, size, thumbnail_size, adjunct_size FROM image_storage s
WHERE NOT EXISTS (SELECT 1 FROM newest n WHERE n.id = s.id)
UNION ALL SELECT id, customer, space, size, thumbnail_size, adjunct_size FROM newest WHERE NOT deleted"""
