"""The jobs' writes: order, dry runs, input checks, write-once targets and reruns."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from reckon.operators.validation import ValidationError
from reckon.plans import jobs
from reckon.sources import read_inputs
from reckon.sources.sinks import publish
from tests.helpers import as_set, frame

AS_OF = dt.datetime(2025, 1, 1)


def small_tables(spark):
    image_storage = frame(spark, "image_storage", [
        dict(id="1/1/a", customer=1, space=1, size=10, thumbnail_size=1, adjunct_size=2),
        dict(id="1/2/a", customer=1, space=2, size=20, thumbnail_size=2, adjunct_size=None),
    ])
    adjuncts = frame(spark, "adjuncts", [dict(asset_id="1/1/a", adjunct_id="a", origin="http://h")])
    customer_storage = frame(spark, "customer_storage", [
        dict(customer=1, space=None, storage_policy="default", image_count=0, image_bytes=0, thumbnail_bytes=0, adjunct_count=0, adjunct_bytes=0, last_calculated=dt.datetime(2024, 8, 1)),
        dict(customer=1, space=1, storage_policy="default", image_count=1, image_bytes=99, thumbnail_bytes=1, adjunct_count=1, adjunct_bytes=2, last_calculated=dt.datetime(2024, 8, 1)),
        dict(customer=1, space=3, storage_policy="default", image_count=4, image_bytes=40, thumbnail_bytes=4, adjunct_count=0, adjunct_bytes=0, last_calculated=dt.datetime(2024, 8, 1)),
    ])
    return image_storage, adjuncts, customer_storage


def test_null_detail_key_stops_before_any_write(spark, scratch):
    image_storage, adjuncts, customer_storage = small_tables(spark)
    bad = image_storage.unionByName(frame(spark, "image_storage", [dict(id="x", customer=1, space=None, size=1, thumbnail_size=1)]))
    out = jobs.JobOutputs.under(scratch, "storage")
    with pytest.raises(ValidationError):
        jobs.run_storage_job(spark, bad, adjuncts, customer_storage, out)
    assert not os.path.exists(out.report) and not os.path.exists(out.table) and not os.path.exists(out.metrics)


def test_repeated_summary_key_stops_before_any_write(spark, scratch):
    image_storage, adjuncts, customer_storage = small_tables(spark)
    doubled = customer_storage.unionByName(customer_storage.filter("space = 1"))
    out = jobs.JobOutputs.under(scratch, "storage")
    with pytest.raises(ValidationError):
        jobs.run_storage_job(spark, image_storage, adjuncts, doubled, out)
    assert not os.path.exists(out.report) and not os.path.exists(out.table)


def test_malformed_hosted_asset_id_fails_the_job(spark, scratch):
    image_storage, adjuncts, customer_storage = small_tables(spark)
    bad = adjuncts.unionByName(frame(spark, "adjuncts", [dict(asset_id="junk", adjunct_id="j", origin="http://h")]))
    out = jobs.JobOutputs.under(scratch, "storage")
    with pytest.raises(Exception, match="malformed asset id"):
        jobs.run_storage_job(spark, image_storage, bad, customer_storage, out)
    assert not os.path.exists(out.report) and not os.path.exists(out.table)


def test_targets_are_written_once_and_never_over_an_input(spark, scratch):
    df = spark.range(3)
    target = publish(df, f"{scratch}/t")
    with pytest.raises(FileExistsError):
        publish(df, target)
    with pytest.raises(ValueError):
        publish(df, f"{scratch}/src/out", inputs=[f"{scratch}/src"])
    assert sorted(r.id for r in spark.read.parquet(target).collect()) == [0, 1, 2]
    assert not any(name.startswith("_staging") for name in os.listdir(scratch))


def test_storage_rerun_reports_nothing(spark, scratch, data_dir):
    t = read_inputs(spark, f"{data_dir}/odd")
    first = jobs.run_storage_job(spark, t.image_storage, t.adjuncts, t.customer_storage.dropDuplicates(["customer", "space"]), jobs.JobOutputs.under(scratch, "first"))
    second = jobs.run_storage_job(spark, t.image_storage, t.adjuncts, first.table, jobs.JobOutputs.under(scratch, "second"))
    assert second.report.count() == 0
    assert as_set(second.table) == as_set(first.table)


def test_counter_rerun_reports_only_orphans(spark, scratch, data_dir):
    t = read_inputs(spark, f"{data_dir}/odd")
    first = jobs.run_counter_job(spark, t.images, t.entity_counters, jobs.JobOutputs.under(scratch, "first"))
    second = jobs.run_counter_job(spark, t.images, first.table, jobs.JobOutputs.under(scratch, "second"))
    orphans = as_set(first.report.filter("delta IS NULL"))
    assert as_set(second.report) == orphans
    rolled = {r.customer: r.total for r in second.table.filter("counter_type = 'space-images'").groupBy("customer").agg({"next_value": "sum"}).withColumnRenamed("sum(next_value)", "total").collect()}
    for r in second.table.filter("counter_type = 'customer-images'").collect():
        if int(r.scope) in rolled:
            assert r.next_value == rolled[int(r.scope)]


def test_prune_is_a_dry_run_unless_asked(spark, scratch, data_dir):
    t = read_inputs(spark, f"{data_dir}/sf0.01")
    preview_only = jobs.run_prune_job(spark, t.images, t.entity_counters, jobs.JobOutputs.under(scratch, "look"))
    assert preview_only.table is None and not os.path.exists(f"{scratch}/look_table")
    run = jobs.run_prune_job(spark, t.images, t.entity_counters, jobs.JobOutputs.under(scratch, "prune"), delete=True)
    kept, deleted, everything = as_set(run.table), as_set(run.deleted), as_set(t.entity_counters)
    assert kept + deleted == everything and not (set(kept) & set(deleted))
    assert sum(deleted.values()) == preview_only.report.count()
    # a pruned counter never has images
    live = {(r.customer, str(r.space)) for r in t.images.select("customer", "space").distinct().collect()}
    assert not [k for k in deleted if k[0] == "space-images" and (k[2], k[1]) in live]


def test_prune_with_empty_images_previews_but_deletes_nothing(spark, scratch, data_dir):
    t = read_inputs(spark, f"{data_dir}/sf0.01")
    empty = t.images.limit(0)
    run = jobs.run_prune_job(spark, empty, t.entity_counters, jobs.JobOutputs.under(scratch, "prune"), delete=True)
    assert run.report.count() > 0
    assert run.deleted.count() == 0
    assert as_set(run.table) == as_set(t.entity_counters)


def test_counter_job_checks_stop_before_any_write(spark, scratch):
    images = frame(spark, "images", [dict(id="a", customer=1, space=1)])
    counters = frame(spark, "entity_counters", [
        dict(counter_type="space-images", scope="1", customer=1, next_value=3),
        dict(counter_type="customer-images", scope="one", customer=0, next_value=3),
    ])
    out = jobs.JobOutputs.under(scratch, "bad_scope")
    with pytest.raises(ValidationError, match="non-integer customer-images scope"):
        jobs.run_counter_job(spark, images, counters, out)
    assert not os.path.exists(out.report) and not os.path.exists(out.table)

    null_key = images.unionByName(frame(spark, "images", [dict(id="b", customer=1, space=None)]))
    good = counters.filter("counter_type = 'space-images'")
    out = jobs.JobOutputs.under(scratch, "null_key")
    with pytest.raises(ValidationError, match="NULL customer or space in images"):
        jobs.run_counter_job(spark, null_key, good, out)
    assert not os.path.exists(out.report)


def test_a_rebuild_without_images_deletes_nothing(spark, scratch):
    images = frame(spark, "images", [])
    counters = frame(spark, "entity_counters", [{"counter_type": t, "scope": "4", "customer": 4, "next_value": 2} for t in ("space-images", "customer-images", "space")])
    run = jobs.run_rebuild_job(spark, images, counters, jobs.JobOutputs.under(scratch, "rebuild"))
    assert run.deleted.count() == 0 and as_set(run.table) == as_set(counters)


def test_a_dry_rebuild_lists_the_deleted_counters_only(spark, scratch):
    images = frame(spark, "images", [{"id": "1/2/a", "customer": 1, "space": 2}])
    counters = frame(spark, "entity_counters", [{"counter_type": "space-images", "scope": x, "customer": 1, "next_value": 5} for x in ("2", "02", "3")])
    run = jobs.run_rebuild_job(spark, images, counters, jobs.JobOutputs.under(scratch, "rebuild"), dry_run=True)
    assert run.table is None and {x.scope for x in run.deleted.collect()} == {"02", "3"}
