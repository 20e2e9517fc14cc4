"""Tests for scratch directories, broadcast and collect size limits, and the CLI."""

from types import SimpleNamespace

import pytest

from tideline import cli, runtime


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.scratch_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_path_uses_configured_checkpoint_dir():
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert runtime.new_scratch_path(session).startswith(
        "hdfs:///shared/tideline-"
    ) and checkpoint_dirs == ["hdfs:///shared/"]


def test_dataframes_over_size_limit_are_not_broadcast_or_collected(spark):
    df = spark.range(10).selectExpr("id", "if(id < 2, repeat('é', 100), NULL) AS text")
    assert runtime.size_in_bytes(df) == 560
    assert runtime.broadcast_if_small(df, 559) is df
    assert runtime.broadcast_if_small(df, 560) is not df
    with pytest.raises(ValueError, match="at most 9 numbers"):
        runtime.collect_bounded(df, 9, "numbers")


def test_cli_runs_job_and_writes_result(spark, data_dir, data, tmp_path):
    cli.main(
        [
            "mpa_repair",
            data_dir,
            "--output",
            f"{tmp_path}/layers",
            "--result",
            f"{tmp_path}/result",
        ]
    )
    counts = [
        spark.read.parquet(f"{tmp_path}/{table}").count()
        for table in ("result", "layers/repaired")
    ]
    assert counts == [len(data["mpa"])] * 2
