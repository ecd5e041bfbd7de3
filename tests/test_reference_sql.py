"""Every query with reference SQL returns exactly the rows DuckDB computes from it,
on the regular tables and on the odd ones (NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import pytest

from reckon.operators.validation import COUNTER_CHECKS, STORAGE_CHECKS, ValidationError
from reckon.plans import checks, counters, prune, storage
from reckon.plans.reference_sql import SQL
from reckon.streaming import counts as streaming, replica
from tests.helpers import duck_connection, duck_rows, spark_rows

MODULES = (storage, counters, prune, checks, streaming, replica)

# Queries that write a repaired table refuse inputs that fail the checks guarding it.
GUARDS = {
    "reconcile_storage": STORAGE_CHECKS,
    "reconcile_counters": COUNTER_CHECKS,
    "scheduled_recalculation": STORAGE_CHECKS | COUNTER_CHECKS,
    "metrics_history": STORAGE_CHECKS | COUNTER_CHECKS,
    "rebuild_counters": COUNTER_CHECKS,
    "storage_repair_changeset": STORAGE_CHECKS,
    "counter_repair_changeset": COUNTER_CHECKS,
}


def plan(name):
    for module in MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


def test_every_reference_sql_has_a_query():
    for name in SQL:
        plan(name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, data_dir, folder, name):
    source = f"{data_dir}/{folder}"
    con = duck_connection(source)
    failed = {(r[0], r[1]) for r in con.sql(SQL["input_validation_report"]).fetchall() if not r[3]}
    if failed & GUARDS.get(name, set()):
        with pytest.raises(ValidationError):
            plan(name)(spark, source)
        return
    got_cols, got = spark_rows(plan(name)(spark, source))
    want_cols, want = duck_rows(con, SQL[name])
    assert got_cols == want_cols
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:3]} extra {list(extra.items())[:3]}"


HEADLINE = ["storage_drift_report", "reconcile_storage", "counter_drift_report", "reconcile_counters", "prune_counters", "scheduled_recalculation"]


@pytest.mark.parametrize("name", HEADLINE)
def test_headline_queries_at_the_largest_scale(spark, data_dir, name):
    source = f"{data_dir}/sf0.1"
    got_cols, got = spark_rows(plan(name)(spark, source))
    want_cols, want = duck_rows(duck_connection(source), SQL[name])
    assert got_cols == want_cols and got == want
