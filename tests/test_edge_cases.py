"""Odd inputs: NULL ids and sizes, empty detail tables, malformed ids and integer texts."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reckon.functions.keys import integer_value, required_integer
from reckon.operators import storage as st
from tests.helpers import frame

T0, T1 = dt.datetime(2024, 7, 1), dt.datetime(2025, 1, 1)


def test_integer_texts(spark):
    texts = [" 12 ", "+5", "-3", "\t7", "007", "1.5", "", "1e3", "99999999999", "2147483647", "x", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(integer_value(F.col("t")).alias("v")).collect()]
    assert got == [12, 5, -3, 7, 7, None, None, None, None, 2147483647, None, None]


def test_required_integer_fails_on_the_first_bad_row(spark):
    df = spark.createDataFrame([("1",), ("nope",)], "t string")
    with pytest.raises(Exception, match="malformed scope: 'nope'"):
        df.select(required_integer(F.col("t"), "scope")).collect()


def test_null_id_adds_bytes_but_no_count_and_null_adjunct_sizes_stay_null(spark):
    image_storage = frame(spark, "image_storage", [
        dict(id=None, customer=1, space=1, size=10, thumbnail_size=1, adjunct_size=None),
        dict(id="a", customer=1, space=1, size=5, thumbnail_size=1, adjunct_size=None),
    ])
    row = st.space_storage_totals(image_storage).first()
    assert (row.image_count, row.image_bytes, row.adjunct_bytes) == (1, 15, None)
    stored = frame(spark, "customer_storage", [dict(customer=1, space=1, storage_policy="default", image_count=1, image_bytes=15, thumbnail_bytes=2, adjunct_count=0, adjunct_bytes=0, last_calculated=T0)])
    report = st.storage_drift_report(st.pair_storage(stored, st.actual_storage(image_storage, frame(spark, "adjuncts", []))))
    assert report.count() == 0


def test_malformed_hosted_asset_ids_fail_but_unhosted_ones_are_never_parsed(spark):
    ok = frame(spark, "adjuncts", [dict(asset_id="junk", adjunct_id="a", origin=None), dict(asset_id="1/2/x/y", adjunct_id="b", origin=" ")])
    assert [tuple(r) for r in st.hosted_adjunct_counts(ok).collect()] == [(1, 2, 1)]
    for bad in ("junk", "1", "1/x/y"):
        df = frame(spark, "adjuncts", [dict(asset_id=bad, adjunct_id="a", origin="http://h")])
        with pytest.raises(Exception, match="malformed asset id"):
            st.hosted_adjunct_counts(df).collect()


def test_empty_image_storage_zeroes_every_space_and_total(spark):
    stored = frame(spark, "customer_storage", [
        dict(customer=1, space=None, storage_policy="gold", image_count=3, image_bytes=3, thumbnail_bytes=3, adjunct_count=3, adjunct_bytes=3, last_calculated=T0),
        dict(customer=1, space=4, storage_policy="gold", image_count=3, image_bytes=3, thumbnail_bytes=3, adjunct_count=3, adjunct_bytes=None, last_calculated=T0),
    ])
    empty = frame(spark, "image_storage", [])
    repaired = st.reconcile_storage(stored, st.pair_storage(stored, st.actual_storage(empty, frame(spark, "adjuncts", []))), T1)
    rows = {r.space: r for r in repaired.collect()}
    for r in rows.values():
        assert (r.image_count, r.image_bytes, r.adjunct_bytes, r.storage_policy) == (0, 0, 0, "gold")
        assert r.last_calculated == T1


def test_space_zero_is_a_space_not_a_total(spark):
    stored = frame(spark, "customer_storage", [
        dict(customer=1, space=0, storage_policy="default", image_count=2, image_bytes=2, thumbnail_bytes=2, adjunct_count=0, adjunct_bytes=0, last_calculated=T0),
        dict(customer=1, space=None, storage_policy="default", image_count=0, image_bytes=0, thumbnail_bytes=0, adjunct_count=0, adjunct_bytes=0, last_calculated=T0),
    ])
    assert st.total_rows(stored).count() == 1
    rolled = st.update_storage_totals(stored, T1).filter("space IS NULL").first()
    assert rolled.image_count == 2
