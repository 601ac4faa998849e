"""Tests that streams recover from mid-batch crashes without data loss or duplicates."""

import time
from datetime import date
from functools import partial
from unittest.mock import patch

import pytest

from lakesmith.expected import load_expected_sql
from lakesmith.plans.medallion import gold, silver
from lakesmith.plans.medallion.bronze import load_bronze, reload_tables
from lakesmith.plans.versions import change_feed
from lakesmith.sources.parquet import read_table
from lakesmith.sources.schemas import SCHEMAS
from lakesmith.streaming import batches, changes, layers, matching, monitoring, ranking
from lakesmith.streaming.batches import MicroBatch, StreamConfig
from lakesmith.streaming.files import read_file_stream, replay
from tests import odd_rows
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    to_multiset,
    get_file_codecs,
    crash_on_commit,
    get_snapshot_operations,
    get_physical_plan,
    session_settings,
    write_source,
)


class InputFolder:
    """A landing directory and file stream for one source table."""

    def __init__(self, spark, folder, name):
        self.spark = spark
        self.name = name
        self.folder = folder / name
        self.deliveries = 0
        (self.folder / "inbox").mkdir(parents=True)
        self.stream = read_file_stream(spark, str(self.folder / "inbox"), SCHEMAS[name])

    def deliver(self, rows):
        self.deliveries += 1
        staging_dir = write_source(
            self.folder / str(self.deliveries), **{self.name: rows}
        )
        staged_df = read_table(self.spark, staging_dir, self.name)
        staged_df.write.parquet(str(self.folder / "inbox"), mode="append")


@pytest.fixture
def feed(spark, tmp_path):
    return partial(InputFolder, spark, tmp_path)


@pytest.fixture
def run(lake, tmp_path):
    """Return a function that runs a query from its checkpoint over all available input."""

    def run_query(start_query, *feeds):
        config = StreamConfig(str(tmp_path / "checkpoint"))
        start_query(*(feed.stream for feed in feeds), lake, config).awaitTermination()

    return run_query


@pytest.fixture
def run_and_crash(run, monkeypatch):
    """Like `run`, but crash after the batch's first commit, before Spark checkpoints the batch."""
    commit_once = MicroBatch.commit_once

    def commit_and_crash(*args):
        commit_once(*args)
        raise SimulatedCrash("crashed after committing")

    def run_query_and_crash(*args):
        with monkeypatch.context() as patcher, pytest.raises(
            Exception, match="crashed after"
        ):
            patcher.setattr(MicroBatch, "commit_once", commit_and_crash)
            run(*args)

    return run_query_and_crash


def test_bronze_ingests_each_line_exactly_once(feed, run, run_and_crash, lake):
    line_feed = feed("src_lineitem")
    table = lake.bronze("lineitem")
    line_feed.deliver([odd_rows.line(1)] * 2)
    run_and_crash(layers.start_bronze_lines, line_feed)
    line_feed.deliver([odd_rows.line(1), odd_rows.line(None)])
    run(layers.start_bronze_lines, line_feed)
    assert to_multiset(table.read().select("orderkey")) == to_multiset(
        [[1], [1], [1], [None]]
    )
    assert sorted(to_multiset(table.read().select("_ingested_at")).values()) == [2, 2]
    assert (get_snapshot_operations(table), get_file_codecs(table)) == (
        ["append", "append"],
        {"ZSTD"},
    )


def test_stream_appends_to_bronze_table_partitioned_by_month(
    spark, odd_source, feed, run, lake
):
    line_feed = feed("src_lineitem")
    table = lake.bronze("lineitem")
    reload_tables(
        {table: read_table(spark, odd_source, "src_lineitem")}, by_ship_month=True
    )
    line_feed.deliver(
        [odd_rows.line(-1, shipdate=date(2001, 2, 3)), odd_rows.line(-1, shipdate=None)]
    )
    run(layers.start_bronze_lines, line_feed)
    ingested_df = table.read().filter("orderkey = -1")
    assert to_multiset(ingested_df.select("ship_month")) == to_multiset(
        [["2001-02"], [None]]
    )


def test_processing_time_trigger_picks_up_new_files(feed, lake, tmp_path):
    line_feed = feed("src_lineitem")
    table = lake.bronze("lineitem")
    config = StreamConfig(str(tmp_path / "checkpoint"), "200 milliseconds")
    query = layers.start_bronze_lines(line_feed.stream, lake, config)
    try:
        line_feed.deliver([odd_rows.line(1)])
        deadline = time.monotonic() + 60
        while not table.exists() and time.monotonic() < deadline:
            time.sleep(0.1)
        assert query.isActive and table.read().count() == 1
    finally:
        query.stop()


def test_negative_revenue_line_drops_order_from_ranking(
    spark, odd_source, feed, run, run_and_crash, lake
):
    silver.silver_building_orders(spark, odd_source, lake)
    line_feed = feed("src_lineitem")
    ranking_table = lake.gold(gold.SHIPPING_PRIORITY)

    def get_top_order_revenues():
        return dict(ranking_table.read().select("orderkey", "revenue").collect())

    line_feed.deliver(odd_rows.line(key, float(key)) for key in range(1, 12))
    run(layers.start_gold_ranking, line_feed)
    assert get_top_order_revenues() == {key: key for key in range(2, 12)}
    line_feed.deliver(
        [odd_rows.line(11, -10.5), odd_rows.line(2, None), odd_rows.line(3, 0.25)]
    )
    run_and_crash(layers.start_gold_ranking, line_feed)
    run(layers.start_gold_ranking, line_feed)
    assert get_top_order_revenues() == {key: key for key in range(1, 11)} | {3: 3.25}


def test_pending_lines_match_late_orders_across_crashes(feed, run, run_and_crash, lake):
    order_feed = feed("src_orders")
    line_feed = feed("src_lineitem")
    orderdate = date(1995, 1, 1)
    shipdates = [date(1994, 12, 31), orderdate, date(1995, 5, 1), date(1995, 5, 2)]
    line_feed.deliver(
        [
            *(odd_rows.line(1, shipdate=shipdate) for shipdate in shipdates),
            odd_rows.line(3),
        ]
    )
    order_feed.deliver([odd_rows.make_order(2, orderdate=orderdate)])
    run(matching.start_matching, order_feed, line_feed)
    assert lake.silver(matching.MATCHES).read().isEmpty()

    order_feed.deliver([odd_rows.make_order(1, orderdate=orderdate)])
    line_feed.deliver([odd_rows.line(2, shipdate=orderdate)] * 2)
    run_and_crash(matching.start_matching, order_feed, line_feed)
    with crash_on_commit(f"silver.{matching.PENDING_LINES}"):
        run(matching.start_matching, order_feed, line_feed)
    run(matching.start_matching, order_feed, line_feed)
    matches_df = lake.silver(matching.MATCHES).read().select("orderkey", "days_to_ship")
    assert to_multiset(matches_df) == to_multiset([(1, 0), (1, 120), (2, 0), (2, 0)])
    assert to_multiset(
        lake.silver(matching.PENDING_LINES).read().select("orderkey")
    ) == to_multiset([[3]])


@pytest.mark.parametrize(
    ("name", "start", "layer", "result"),
    [
        ("order_changes", changes.start_order_upsert, "silver", changes.CHANGED_ORDERS),
        (
            "run_log",
            monitoring.start_hourly_report,
            "gold",
            monitoring.HOURLY_RUN_TIMES,
        ),
    ],
)
def test_stream_includes_late_rows_and_deduplicates_across_batches(
    odd_source, feed, run, run_and_crash, lake, name, start, layer, result
):
    rows = odd_rows.TABLES[name]
    source_feed = feed(name)
    source_feed.deliver(rows[1::2])
    run_and_crash(start, source_feed)
    source_feed.deliver(rows)
    run(start, source_feed)
    actual = lake.table(layer, result).read().toArrow()
    assert_matches_sql(
        actual, load_expected_sql("lakesmith.streaming", result), odd_source
    )


def test_matching_does_not_rewrite_unrelated_pending_lines(feed, run, lake):
    order_feed = feed("src_orders")
    line_feed = feed("src_lineitem")
    pending_table = lake.silver(matching.PENDING_LINES)
    order_feed.deliver(odd_rows.make_order(key) for key in range(1, 9000, 1000))
    line_feed.deliver(odd_rows.line(key) for key in range(0, 9000, 1000))
    run(matching.start_matching, order_feed, line_feed)
    folders_before = set(pending_table.current().folders)

    order_feed.deliver([odd_rows.make_order(3000)])
    line_feed.deliver([odd_rows.line(5001)])
    with patch.object(
        matching, "materialize", wraps=matching.materialize
    ) as materialize_spy:
        run(matching.start_matching, order_feed, line_feed)
    input_files = [
        file
        for call in materialize_spy.call_args_list
        for file in call.args[0].inputFiles()
    ]
    assert sum(matching.SEEN_ORDERS in file for file in input_files) == 1
    assert set(pending_table.current().folders) < folders_before
    assert to_multiset(
        lake.silver(matching.MATCHES).read().select("orderkey")
    ) == to_multiset([[3000], [5001]])


def test_reinserted_order_is_ranked_with_all_its_lines(
    spark, odd_source, feed, run, lake
):
    load_bronze(lake, odd_source, "customer")
    orders_df = read_table(spark, odd_source, "src_orders")
    change_feed.initialize_cdc_table(lake.silver(change_feed.CURRENT_ORDERS), orders_df)
    cdc_feed = feed("order_changes")
    line_feed = feed("src_lineitem")
    run_ranking = partial(run, ranking.start_ranking_from_changes, cdc_feed, line_feed)

    def get_top_order_revenues():
        return dict(
            row[:2] for row in lake.gold(gold.SHIPPING_PRIORITY).read().collect()
        )

    line_feed.deliver(
        [odd_rows.line(1, 5.0), odd_rows.line(2, 3.0), odd_rows.line(3, 1.0)]
    )
    cdc_feed.deliver(
        odd_rows.change(key, "D", key, odd_rows.utc(1996, 1, 2)) for key in (1, 2)
    )
    run_ranking()
    assert get_top_order_revenues() == {3: 1.0}

    line_feed.deliver([odd_rows.line(1, 2.0)])
    reinsert_event = odd_rows.change(3, "I", 1, odd_rows.utc(1996, 1, 3))
    cdc_feed.deliver(
        [reinsert_event, odd_rows.change(4, "U", 2, odd_rows.utc(1996, 1, 1))]
    )
    with crash_on_commit(f"silver.{gold.ORDER_REVENUE}"):
        run_ranking()
    run_ranking()
    assert get_top_order_revenues() == {1: 7.0, 3: 1.0}


@pytest.mark.parametrize(
    ("name", "start"),
    [
        ("order_changes", changes.start_order_upsert),
        ("run_log", monitoring.start_hourly_report),
    ],
)
def test_deduplication_uses_no_python_udfs(spark, odd_source, lake, name, start):
    with patch.object(StreamConfig, "start") as mock_start:
        start(read_table(spark, odd_source, name), lake, StreamConfig("unused"))
    plan = get_physical_plan(mock_start.call_args.args[0])
    assert "Arrow" not in plan and "Python" not in plan


def test_stream_compacts_target_table(spark, odd_source, lake, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    assert layers.stream_bronze_ingest(spark, odd_source, lake).count() == len(
        odd_rows.LINES
    )
    assert get_snapshot_operations(lake.bronze("lineitem")) == [
        "append",
        "append",
        "compact",
        "append",
    ]


def test_replay_sets_state_partition_count_without_modifying_caller_session(
    spark, cramped
):
    conf_keys = ["spark.sql.shuffle.partitions", "spark.sql.session.timeZone"]
    observed_values = []

    def start_query(stream_df, config):
        observed_values.extend(map(stream_df.sparkSession.conf.get, conf_keys))
        return config.start(stream_df, lambda batch: None)

    with session_settings(spark, {conf_keys[0]: "5000"}):
        replay(start_query, [spark.range(3)])
        assert spark.conf.get(conf_keys[0]) == "5000"
    assert observed_values == [
        str(spark.sparkContext.defaultParallelism),
        spark.conf.get(conf_keys[1]),
    ]


def test_replay_runs_three_batches_from_clean_state(spark, odd_source, lake):
    for _ in range(2):
        assert layers.stream_bronze_ingest(spark, odd_source, lake).count() == len(
            odd_rows.LINES
        )
        assert get_snapshot_operations(lake.bronze("lineitem")) == ["append"] * 3
