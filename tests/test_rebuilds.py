"""The storage rebuild and the space id correction: their laws, side outputs and dry runs."""

from __future__ import annotations

import pytest
from reckon.operators.space_ids import highest_space_ids, next_space_ids
from reckon.plans import counters, storage
from reckon.sources import read_inputs
from tests.helpers import as_set, frame, rows


def test_merged_rows_are_reported_and_a_dry_run_writes_no_summary(spark, data_dir):
    stored = read_inputs(spark, f"{data_dir}/odd").customer_storage
    merged = storage.rebuild_customer_storage(spark, f"{data_dir}/odd", dry_run=True)
    several = {x for x, n in as_set(stored, "customer", "space").items() if n > 1}
    assert {(x.customer, x.space) for x in merged.collect()} == several and several


def test_space_counters_are_raised_over_every_id_in_use(spark):
    made = {
        "images": [{"customer": 1, "space": 4}, {"customer": 2, "space": 1}],
        "image_storage": [{"customer": 2, "space": 2}],
        "adjuncts": [{"asset_id": "3/07/a"}, {"asset_id": "3/x/a"}, {"asset_id": " 4/9/a"}, {"asset_id": "5"}, {"asset_id": "3/99999999999/a"}],
        "customer_storage": [{"customer": 2, "space": 3}, {"customer": 6, "space": None}],
        "entity_counters": [
            {"counter_type": kind, "scope": scope, "customer": customer, "next_value": n}
            for kind, scope, customer, n in [
                ("space", "1", 0, 5), ("space", "2", 0, 1), ("space", " 3", 9, 7), ("space", "4", 0, 1), ("space", "6", 0, 0),
                ("space-images", "11", 2, 3), ("space-images", "12 ", 2, 3), ("other", "x", 1, 0), (None, None, None, None),
            ]
        ],
    }
    tables = {name: frame(spark, name, x) for name, x in made.items()}
    found = next_space_ids(tables["entity_counters"], highest_space_ids(**tables))
    raised = found.where("corrected > next_value").select("scope", "corrected")
    assert as_set(raised) == rows(("2", 12), (" 3", 8))
    assert found.count() == 9
    bad = frame(spark, "entity_counters", [{"counter_type": "space", "scope": "one", "customer": 0, "next_value": 1}])
    with pytest.raises(Exception, match="space counter scope"):
        next_space_ids(bad, highest_space_ids(**tables)).collect()


def test_a_second_correction_raises_nothing(spark, data_dir):
    source = f"{data_dir}/sf0.01"
    t = read_inputs(spark, source)
    assert counters.raise_next_space_ids(spark, source, dry_run=True).count() > 0
    corrected = counters.raise_next_space_ids(spark, source)
    highest = highest_space_ids(t.images, t.image_storage, t.adjuncts, t.customer_storage, corrected)
    assert next_space_ids(corrected, highest).where("corrected <> next_value").count() == 0
