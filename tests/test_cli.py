"""The command line runs each job with arguments and writes under the output folder."""

from __future__ import annotations

import os

import pytest

from reckon.cli import main


def test_storage_dry_run_and_prune_from_the_command_line(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    main(["storage", "--source-dir", source, "--output-dir", f"{scratch}/s", "--dry-run", "--database-name", "db"])
    assert sorted(os.listdir(f"{scratch}/s")) == ["metrics", "storage_report", "storage_work"]
    metrics = spark.read.parquet(f"{scratch}/s/metrics")
    assert metrics.count() == 5 and {r.database_name for r in metrics.collect()} == {"db"}

    main(["prune", "--source-dir", source, "--output-dir", f"{scratch}/p", "--delete"])
    assert {"prune_report", "prune_table", "prune_deleted"} <= set(os.listdir(f"{scratch}/p"))

    main(["counters", "--source-dir", source, "--output-dir", f"{scratch}/c", "--no-metrics", "--changeset"])
    assert "metrics" not in os.listdir(f"{scratch}/c") and {"counters_table", "counters_changeset"} <= set(os.listdir(f"{scratch}/c"))


def test_validate_writes_the_checks_and_fails_on_a_bad_input(spark, data_dir, scratch):
    main(["validate", "--source-dir", f"{data_dir}/sf0.001", "--output-dir", f"{scratch}/ok"])
    assert spark.read.parquet(f"{scratch}/ok/validation").count() == 6
    # the odd tables repeat summary keys
    with pytest.raises(SystemExit):
        main(["validate", "--source-dir", f"{data_dir}/odd", "--output-dir", f"{scratch}/odd"])
