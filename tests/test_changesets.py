"""Applying a repair changeset to the stored table gives the repaired table."""

from __future__ import annotations

import pytest
from reckon.operators import audit
from reckon.operators import counters as ct
from reckon.sources import read_inputs
from tests.helpers import as_set


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_counter_changeset_law(spark, data_dir, folder):
    t = read_inputs(spark, f"{data_dir}/{folder}")
    stored = t.entity_counters
    repaired = ct.reconcile_counters(stored, ct.pair_counters(stored, ct.space_image_counts(t.images)))
    change = audit.counter_repair_changeset(stored, repaired)
    keys = ["counter_type", "scope", "customer"]
    applied = stored.join(change, keys, "left_anti").unionByName(change.drop("action"))
    assert as_set(applied) == as_set(repaired)
    assert change.filter("action = 'insert'").join(stored, keys, "left_semi").count() == 0
