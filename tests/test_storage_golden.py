"""Storage reconciliation on a small hand-worked case.

The expected summary, drift and metrics were worked out by hand from the rules:
upsert every live space (policy reset to 'default'), zero and stamp emptied
spaces, roll the space rows up into existing total rows only.
"""

from __future__ import annotations

import datetime as dt

import pytest

from reckon.operators import audit
from reckon.operators import storage as st
from reckon.functions.ordering import with_position
from tests.helpers import as_set, frame, rows
from pyspark.sql import functions as F

T0 = dt.datetime(2024, 7, 1)
T1 = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    image_storage = frame(spark, "image_storage", [
        dict(id="1/0/a", customer=1, space=0, size=5, thumbnail_size=1, adjunct_size=0),
        dict(id="1/1/a", customer=1, space=1, size=100, thumbnail_size=10, adjunct_size=7),
        dict(id="1/1/b", customer=1, space=1, size=200, thumbnail_size=20, adjunct_size=0),
        dict(id="1/10/a", customer=1, space=10, size=40, thumbnail_size=4, adjunct_size=3),
        dict(id="2/1/a", customer=2, space=1, size=50, thumbnail_size=5, adjunct_size=0),
    ])
    adjuncts = frame(spark, "adjuncts", [
        dict(asset_id="1/1/a", adjunct_id="x", origin="https://example.org/x"),
        dict(asset_id="1/1/a", adjunct_id="w", origin=" "),
        dict(asset_id="1/1/b", adjunct_id="e", origin=""),
        dict(asset_id="1/1/b", adjunct_id="n", origin=None),
        dict(asset_id="1/10/a", adjunct_id="y", origin="https://example.org/y"),
        dict(asset_id="1/2/z", adjunct_id="z", origin="https://example.org/z"),
        dict(asset_id="junk", adjunct_id="j", origin=None),
    ])
    stored_rows = [
        (1, None, "gold", 9, 999, 99, 9, 9),
        (1, 0, "gold", 1, 5, 1, 0, 0),
        (1, 1, "default", 1, 100, 10, 1, 7),
        (1, 2, "gold", 5, 100, 50, 3, 30),
        (1, 3, "default", 0, 0, 0, 0, 0),
        (2, 1, "default", 2, 80, 5, 0, 0),
        (3, None, "default", 4, 400, 40, 0, 0),
    ]
    cols = ["customer", "space", "storage_policy", "image_count", "image_bytes", "thumbnail_bytes", "adjunct_count", "adjunct_bytes"]
    customer_storage = frame(spark, "customer_storage", [dict(zip(cols, r), last_calculated=T0) for r in stored_rows])
    return image_storage, adjuncts, customer_storage


def test_actual_storage(tables):
    image_storage, adjuncts, _ = tables
    got = as_set(st.actual_storage(image_storage, adjuncts))
    assert got == rows(
        (1, 0, 1, 5, 1, 0, 0),
        (1, 1, 2, 300, 30, 2, 7),
        (1, 10, 1, 40, 4, 1, 3),
        (2, 1, 1, 50, 5, 0, 0),
    )


def test_repaired_summary(tables):
    image_storage, adjuncts, customer_storage = tables
    paired = st.pair_storage(customer_storage, st.actual_storage(image_storage, adjuncts))
    got = as_set(st.reconcile_storage(customer_storage, paired, T1))
    t0, t1 = T0.isoformat(), T1.isoformat()
    assert got == rows(
        (1, None, "gold", 4, 345, 35, 3, 10, t1),
        (1, 0, "default", 1, 5, 1, 0, 0, t1),
        (1, 1, "default", 2, 300, 30, 2, 7, t1),
        (1, 2, "gold", 0, 0, 0, 0, 0, t1),
        (1, 3, "default", 0, 0, 0, 0, 0, t1),
        (1, 10, "default", 1, 40, 4, 1, 3, t1),
        (2, 1, "default", 1, 50, 5, 0, 0, t1),
        (3, None, "default", 4, 400, 40, 0, 0, t0),
    )


def test_fused_repair_equals_the_three_steps(tables):
    image_storage, adjuncts, customer_storage = tables
    actual = st.actual_storage(image_storage, adjuncts)
    stepwise = st.update_storage_totals(
        st.zero_emptied_spaces(st.upsert_storage(customer_storage, actual, T1), image_storage, T1), T1
    )
    fused = st.reconcile_storage(customer_storage, st.pair_storage(customer_storage, actual), T1)
    assert as_set(stepwise) == as_set(fused)


def test_report_order(tables):
    image_storage, adjuncts, customer_storage = tables
    report = st.storage_drift_report(st.pair_storage(customer_storage, st.actual_storage(image_storage, adjuncts)))
    rank = F.when(F.col("status") == "changed", 0).when(F.col("status") == "new", 1).otherwise(2)
    ordered = with_position(report.withColumn("_r", rank), [F.col("_r"), F.col("customer"), F.col("space")])
    got = [(r.position, r.customer, r.space) for r in ordered.orderBy("position").collect()]
    assert got == [(1, 1, 1), (2, 2, 1), (3, 1, 10), (4, 1, 2)]


def test_side_effect_audits(tables):
    image_storage, adjuncts, customer_storage = tables
    assert as_set(audit.policy_reset_spaces(customer_storage, image_storage)) == rows((1, 0, "gold"))
    assert as_set(audit.stale_total_rows(customer_storage, image_storage), "customer") == rows((3,))
    assert as_set(audit.customers_without_total_row(customer_storage, image_storage)) == rows((2, 1))
    assert as_set(audit.orphan_hosted_adjuncts(adjuncts, image_storage)) == rows((1, 2, 1))
