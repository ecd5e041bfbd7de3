"""Counter reconciliation and pruning on a small hand-worked case."""

from __future__ import annotations

from collections import Counter

import pytest

from reckon.operators import counters as ct
from reckon.operators import prune as pr
from tests.helpers import as_set, frame

IMAGE_COPIES = [(1, 1, 2), (1, 2, 1), (1, 4, 1), (1, 10, 3), (2, 1, 1), (5, 1, 1)]
BEFORE = [
    ("space-images", "1", 1, 2),
    ("space-images", "2", 1, 0),
    ("space-images", "10", 1, 5),
    ("space-images", "7", 1, 4),
    ("space-images", "8", 1, 0),
    ("customer-images", "1", 0, 99),
    ("customer-images", "2", 0, 0),
    ("customer-images", "3", 0, 0),
    ("customer-images", "4", 0, 6),
    ("other", "x", 1, 42),
]
COLS = ("counter_type", "scope", "customer", "next_value")


@pytest.fixture(scope="module")
def tables(spark):
    images = frame(spark, "images", [dict(id=f"{c}/{s}/{i}", customer=c, space=s) for c, s, n in IMAGE_COPIES for i in range(n)])
    counters = frame(spark, "entity_counters", [dict(zip(COLS, r)) for r in BEFORE])
    return images, counters


def test_repaired_counters(tables):
    images, counters = tables
    repaired = ct.reconcile_counters(counters, ct.pair_counters(counters, ct.space_image_counts(images)))
    assert as_set(repaired) == Counter([
        ("space-images", "1", 1, 2),
        ("space-images", "2", 1, 1),
        ("space-images", "10", 1, 3),
        ("space-images", "7", 1, 4),
        ("space-images", "8", 1, 0),
        ("space-images", "4", 1, 1),
        ("space-images", "1", 2, 1),
        ("space-images", "1", 5, 1),
        ("customer-images", "1", 0, 11),
        ("customer-images", "2", 0, 1),
        ("customer-images", "3", 0, 0),
        ("customer-images", "4", 0, 6),
        ("other", "x", 1, 42),
    ])


def test_fused_repair_equals_upsert_then_rollup(tables):
    images, counters = tables
    counts = ct.space_image_counts(images)
    stepwise = ct.update_counter_totals(ct.upsert_counters(counters, counts))
    fused = ct.reconcile_counters(counters, ct.pair_counters(counters, counts))
    assert as_set(stepwise) == as_set(fused)


def test_rerun_reports_only_the_orphans(tables):
    images, counters = tables
    counts = ct.space_image_counts(images)
    repaired = ct.reconcile_counters(counters, ct.pair_counters(counters, counts))
    again = ct.counter_drift_report(ct.pair_counters(repaired, counts))
    assert as_set(again, "scope", "delta") == Counter([("7", None), ("8", None)])


def test_prune(tables):
    images, counters = tables
    flagged = pr.flag_prunable(counters, images)
    assert as_set(pr.deleted_counters(flagged)) == Counter([("space-images", "8", 1, 0), ("customer-images", "3", 0, 0)])
    kept = as_set(pr.kept_counters(flagged))
    assert sum(kept.values()) == len(BEFORE) - 2 and ("space-images", "2", 1, 0) in kept
    preview = [tuple(r) for r in pr.prune_preview(flagged).orderBy("position").collect()]
    assert preview == [(1, "customer-images", 3, "3", 0), (2, "space-images", 1, "8", 0)]


def test_prune_deletes_nothing_when_images_is_empty(tables, spark):
    _, counters = tables
    empty = frame(spark, "images", [])
    flagged = pr.flag_prunable(counters, empty)
    assert pr.deleted_counters(flagged).count() == 0
    # the review still lists every zero counter that no image backs
    assert pr.prune_preview(flagged).count() == 4 and pr.prunable_space_counters(flagged).count() == 2
    report = ct.counter_drift_report(ct.pair_counters(counters, ct.space_image_counts(empty)))
    assert report.filter("delta IS NULL").count() == 5


def test_padded_scope_is_an_orphan_and_a_new_counter_is_inserted(spark):
    images = frame(spark, "images", [dict(id="1/7/a", customer=1, space=7)])
    counters = frame(spark, "entity_counters", [dict(counter_type="space-images", scope="007", customer=1, next_value=1)])
    paired = ct.pair_counters(counters, ct.space_image_counts(images))
    assert as_set(ct.counter_drift_report(paired), "scope", "delta") == Counter([("007", None)])
    assert as_set(ct.missing_space_counters(paired)) == Counter([(1, 7, 1)])
    assert as_set(ct.reconcile_counters(counters, paired)) == Counter([("space-images", "007", 1, 1), ("space-images", "7", 1, 1)])
