"""Laws that tie the queries together, checked on the regular and the odd tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reckon.operators import storage as st
from reckon.operators.counters import update_counter_totals
from reckon.plans import counters, storage
from reckon.schemas import MEASURES
from reckon.sources import read_inputs

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_drift_sums_to_the_storage_metrics(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    per_customer = storage.customer_drift_summary(spark, src).agg(*[F.sum(m).alias(m) for m in MEASURES]).first().asDict()
    totals = storage.storage_drift_metrics(spark, src).first().asDict()
    assert {m: per_customer[m] or 0 for m in MEASURES} == totals


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_counter_drift_sums_to_the_counter_metrics(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    per_customer = counters.customer_counter_drift(spark, src).agg(F.sum("total_delta"), F.sum("orphans")).first()
    totals = counters.counter_drift_metrics(spark, src).first()
    assert (per_customer[0] or 0, per_customer[1] or 0) == (totals.total_delta, totals.deletes_needed)


@pytest.mark.parametrize("folder", FOLDERS)
def test_counter_rollup_is_what_the_repair_writes(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    rollup = {r.customer: r.total for r in counters.counter_rollup(spark, src).collect()}
    repaired = counters.upsert_counters(spark, src)
    for r in update_counter_totals(repaired).filter("counter_type = 'customer-images'").collect():
        if int(r.scope) in rollup:
            assert r.next_value == rollup[int(r.scope)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_inflation_is_the_value_of_orphan_counters(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    orphans = counters.orphan_space_counters(spark, src).groupBy("customer").agg(F.sum("next_value").alias("v"))
    expected = {r.customer: r.v for r in orphans.collect() if r.v}
    got = {r.customer: r.inflation for r in counters.counter_total_inflation(spark, src).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", FOLDERS)
def test_storage_rollup_is_what_the_repair_writes_into_totals(spark, data_dir, folder):
    src = f"{data_dir}/{folder}"
    rollup = {r.customer: r for r in storage.storage_rollup(spark, src).collect()}
    t = read_inputs(spark, src)
    repaired = st.reconcile_storage(t.customer_storage, st.pair_storage(t.customer_storage, st.actual_storage(t.image_storage, t.adjuncts)), "2025-01-01T00:00:00")
    for row in st.total_rows(repaired).collect():
        if row.customer in rollup:
            assert all(row[m] == rollup[row.customer][m] for m in MEASURES)
