"""Tests for scratch paths, concurrent actions and the CLI."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from lakesmith.cli import build_parser, main
from lakesmith.concurrency import run_concurrently
from lakesmith.jobs import JOBS
from lakesmith.scratch import new_scratch_path
from tests.odd_rows import utc
from tests.support import to_multiset


def make_stub_session(master, **conf):
    """Return a minimal SparkSession stub for resolving scratch paths."""
    spark_context = SimpleNamespace(
        master=master, applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    cluster_session = make_stub_session(
        "yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert new_scratch_path(cluster_session, "x").startswith(
        "hdfs:///shared/lakesmith-app-1/x-"
    )
    assert new_scratch_path(cluster_session, "x") != new_scratch_path(
        cluster_session, "x"
    )
    assert Path(
        new_scratch_path(make_stub_session("local[2]"), "x")
    ).parent.parent.is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(make_stub_session("yarn"), "x")


def test_concurrent_actions_inherit_job_tags_and_all_finish_before_raising(spark):
    spark_context, results = spark.sparkContext, []
    spark_context.addJobTag("together")
    try:
        assert run_concurrently(
            spark, lambda: set(spark_context.getJobTags()), int
        ) == [{"together"}, 0]
    finally:
        spark_context.removeJobTag("together")
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]


def test_cli_resolves_every_job_by_name_and_parses_job_options():
    parser = build_parser()
    for name, job in JOBS.items():
        assert parser.parse_args(["run", name, "somewhere"]).function is job
    options = parser.parse_args(
        ["run", "snapshot_as_of", "x", "--instants", "2025-01-02"]
    )
    assert options.instants == [utc(2025, 1, 2)]


def test_cli_table_maintenance_commands(spark, lake, capsys):
    def run_cli(command, *args):
        assert (
            main([command, "gold.numbers", *args, "--gold", lake.locations["gold"]])
            == 0
        )

    table = lake.gold("numbers")
    table.replace(spark.range(4))
    run_cli("delete", "id > 0")
    run_cli("add-column", "note", "string")
    run_cli("restore", "2")
    run_cli("compact")
    assert to_multiset(table.read()) == to_multiset(
        (number, None) for number in range(4)
    )
    assert len(table.current().folders) == 1
    run_cli("drop")
    assert not table.exists()
    assert main(["history", "gold.numbers"]) == 1
    assert "--lake" in capsys.readouterr().err


def test_cli_end_to_end_workflow(spark, odd_source, lake, tmp_path, capsys):
    def run_cli(*args, expected_exit_code=0):
        assert main([*args, "--lake", str(tmp_path / "lake")]) == expected_exit_code
        return "".join(capsys.readouterr())

    ranking_table = "gold.q3_shipping_priority"
    assert ranking_table in run_cli("refresh", odd_source)
    run_cli("check", odd_source)
    assert "building_orders" in run_cli("tables")
    assert "zstd" in run_cli("formats")
    assert "|100 " in run_cli("rank", "--top", "1")

    run_cli("delete", ranking_table, "orderkey = 100")
    assert "|source|100 " in run_cli("check", odd_source, expected_exit_code=1)
    assert "no snapshot 9" in run_cli(
        "rollback", ranking_table, "9", expected_exit_code=1
    )
    assert "false" in run_cli("rollback", ranking_table, "1")
    run_cli("check", odd_source)

    run_cli("mark-restore-point", "checked")
    run_cli("delete", ranking_table, "true")
    run_cli("restore-layers", "checked")
    run_cli("check", odd_source)

    run_cli("backfill", "silver.building_orders", "orderpriority", "bronze.orders")
    rename_output = run_cli(
        "rename-column", "silver.building_orders", "orderpriority", "urgency"
    )
    assert "urgency" in rename_output
    assert "3-NORMAL" in run_cli("sql", "SELECT urgency FROM silver_building_orders")

    run_cli(
        "run",
        "bronze_ingest_customer",
        odd_source,
        "--output",
        str(tmp_path / "result"),
    )
    assert to_multiset(spark.read.parquet(str(tmp_path / "result"))) == to_multiset(
        lake.bronze("customer").read()
    )
    assert "unused" in run_cli("space")
