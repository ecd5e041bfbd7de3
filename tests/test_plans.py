"""Plan shape: no Python evaluation, no cartesian product, filters and columns pushed
into the scans, each detail table scanned once, positions without a one-task window."""

from __future__ import annotations

import contextlib
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reckon.functions.ordering import with_position
from reckon.plans import counters, storage


def plan_text(df, run: bool = False) -> str:
    if run:
        df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scans(text: str, table: str) -> int:
    return sum(1 for line in text.splitlines() if line.startswith("Location:") and f"/{table}]" in line)


def test_storage_report_plan(spark, data_dir):
    text = plan_text(storage.storage_drift_report(spark, f"{data_dir}/sf0.01"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text
    assert "IsNotNull(origin)" in text and "Not(EqualTo(origin,))" in text
    assert "ReadSchema: struct<asset_id:string,origin:string>" in text
    assert "ReadSchema: struct<id:string,customer:int,space:int,size:bigint,thumbnail_size:bigint,adjunct_size:bigint>" in text
    assert "PushedFilters: [IsNotNull(space)]" in text
    assert "HashAggregate" in text and "partial_count" in text


def test_repaired_summary_scans_each_detail_table_once(spark, data_dir, scratch):
    from reckon.plans import jobs
    from reckon.sources import read_inputs

    t = read_inputs(spark, f"{data_dir}/sf0.01")
    snapshot = jobs.storage_snapshot(t.image_storage, t.adjuncts, t.customer_storage)
    text = plan_text(snapshot)
    assert scans(text, "image_storage.parquet") == 1
    assert scans(text, "adjuncts.parquet") == 1


def test_counter_report_plan(spark, data_dir):
    text = plan_text(counters.counter_drift_report(spark, f"{data_dir}/sf0.01"))
    assert "PushedFilters: [IsNotNull(counter_type), EqualTo(counter_type,space-images)]" in text
    assert "ReadSchema: struct<customer:int,space:int>" in text
    assert "CartesianProduct" not in text


def test_positions_do_not_use_a_single_partition_window(spark):
    df = spark.range(0, 5000, 1, 8).select((F.col("id") * 7919 % 5000).alias("k"))
    numbered = with_position(df, [F.col("k")], partitions=8)
    rows = numbered.collect()
    assert sorted((r.position, r.k) for r in rows) == [(i + 1, i) for i in range(5000)]
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        numbered.explain()
    text = out.getvalue()
    # sizes and positions come from one written copy, so the rows aren't split again
    assert "rangepartitioning" not in text
    assert "hashpartitioning(k" not in text and "row_number" not in text


def test_positions_of_a_million_wide_rows(spark, scratch):
    # more rows than range partitioning samples whole, and a column besides the order
    df = spark.range(0, 1_000_000, 1, 8).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.sha2(F.col("id").cast("string"), 256).alias("other"))
    with_position(df, [F.col("k")], partitions=16).write.parquet(f"{scratch}/out")
    found = spark.read.parquet(f"{scratch}/out").agg(F.countDistinct("position"), F.min("position"), F.max("position"), F.count("other")).first()
    assert tuple(found) == (1_000_000, 1, 1_000_000, 1_000_000)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    keys=st.lists(st.tuples(st.integers(0, 3), st.text("ab12", max_size=3)), unique=True, max_size=40),
    partitions=st.integers(1, 12),
)
def test_positions_match_a_plain_sort(spark, keys, partitions):
    # few distinct first keys, so some range partitions are empty or hold most rows
    df = spark.createDataFrame(keys, "a int, b string")
    numbered = with_position(df, [F.col("a"), F.col("b")], partitions=partitions)
    got = sorted((r.position, r.a, r.b) for r in numbered.collect())
    want = [(i + 1, a, b) for i, (a, b) in enumerate(sorted(keys, key=lambda k: (k[0], k[1].encode())))]
    assert got == want
