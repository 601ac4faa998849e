"""Tests for medallion layer builds: persisted output, crash recovery and idempotency."""

import re
from datetime import date
from operator import itemgetter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, expr, lit

from lakesmith import Lake, errors
from lakesmith.plans.marts.rankings import shipping_priority_by_cutoff
from lakesmith.plans.medallion import (
    erasure,
    gold,
    incremental,
    landing,
    partitioned,
    silver,
)
from lakesmith.plans.medallion.bronze import (
    bronze_ingest_customer,
    load_bronze,
    reload_tables,
)
from lakesmith.plans.medallion.direct import shipping_priority
from lakesmith.plans.medallion.question import Question
from lakesmith.plans.medallion.reader import inspect_layer
from lakesmith.plans.medallion.refresh import (
    RefreshAttempt,
    validate_gold,
    get_layer_tables,
    medallion_refresh,
    refresh_from_prefixed_source,
)
from lakesmith.plans.quality.reconcile import (
    publish_if_reconciled,
    reconcile_rankings,
    reconcile_replica,
)
from lakesmith.plans.versions import change_feed
from lakesmith.plans.versions.evolution import evolve_and_backfill
from lakesmith.sources.deliveries import split_by_boundaries
from lakesmith.sources.orders import read_for_loading, read_order_source
from lakesmith.sources.parquet import read_table
from lakesmith.sources.schemas import ORDER_COLUMNS
from lakesmith.tables.lake import LAYERS
from tests.odd_rows import CHANGES, CUTOFF, ORDERS, utc
from tests.support import (
    to_multiset,
    get_file_codecs,
    crash_on_commit,
    data_dir,
    data_files,
    get_snapshot_operations,
    get_physical_plan,
)

RANKING_SCHEMA = "orderkey long, revenue double, orderdate date, shippriority int"
EXPECTED_RANKING = [(1, 10.001, CUTOFF, None), (2, None, CUTOFF, 0)]


def test_second_refresh_replaces_all_tables_with_same_totals(
    spark, odd_source, tmp_path
):
    lake = Lake(spark, {layer: f"file:{tmp_path}/{layer}-store" for layer in LAYERS})
    summary_columns = ["tbl", "rows_cnt", "revenue"]
    runs = [
        to_multiset(medallion_refresh(spark, odd_source, lake).select(summary_columns))
        for _ in range(2)
    ]
    assert runs[0] == runs[1]
    for table in get_layer_tables(lake):
        assert get_snapshot_operations(table) == ["append"]
        assert table.location.startswith(lake.locations[table.name.partition(".")[0]])


def test_refresh_from_prefixed_source_matches_known_results(spark, lake):
    ranking_df = refresh_from_prefixed_source(spark, data_dir("sf0.01"), lake)
    first, *_, tenth = ranking_df.orderBy(desc("revenue")).collect()
    assert (first.orderkey, f"{first.revenue:.2f}") == (5253, "520542.18")
    assert (tenth.orderkey, f"{tenth.revenue:.2f}") == (8712, "336417.66")
    counts = [table.read().count() for table in get_layer_tables(lake)]
    assert counts == [1500, 15_000, 60_000, 90, 333, 10]


def test_reload_changes_only_ingestion_timestamp(spark, odd_source, lake):
    first_df, second_df = (
        bronze_ingest_customer(spark, odd_source, lake) for _ in range(2)
    )
    assert to_multiset(first_df.drop("_ingested_at")) == to_multiset(
        second_df.drop("_ingested_at")
    )
    [first_ts], [second_ts] = (
        to_multiset(df.select("_ingested_at")) for df in (first_df, second_df)
    )
    assert first_ts < second_ts
    assert second_df.dtypes[-1] == ("_ingested_at", "timestamp_ntz")


def test_crashed_refresh_resumes_with_persisted_params(spark, odd_source, lake):
    source = read_for_loading(spark, odd_source)
    with pytest.raises(errors.LakeError, match="no refresh"):
        RefreshAttempt.resume(lake)
    RefreshAttempt.start(lake).run(source)
    before = [table.current() for table in get_layer_tables(lake)]

    params = Question("MACHINERY", date(1995, 4, 1), 3)
    with crash_on_commit("silver.order_lines"):
        RefreshAttempt.start(lake, params).run(source)
    after_crash = [table.current() for table in get_layer_tables(lake)]
    assert [old == new for old, new in zip(before, after_crash)] == [False] * 4 + [
        True
    ] * 2

    RefreshAttempt.resume(Lake(spark, lake.locations)).run(source)
    after_resume = [table.current() for table in get_layer_tables(lake)]
    assert [old == new for old, new in zip(after_crash, after_resume)] == [True] * 4 + [
        False
    ] * 2
    [only_order] = lake.gold(gold.SHIPPING_PRIORITY).read().collect()
    assert (only_order.orderkey, only_order.revenue) == (37, None)
    assert all(get_file_codecs(table) == {"ZSTD"} for table in get_layer_tables(lake))


def test_refresh_with_new_bronze_location_rebuilds_downstream_layers(
    spark, odd_source, lake, tmp_path
):
    source = read_for_loading(spark, odd_source)
    RefreshAttempt.start(lake).build(source)
    relocated_lake = Lake(
        spark, {**lake.locations, "bronze": str(tmp_path / "new-bronze")}
    )
    RefreshAttempt.start(relocated_lake, Question(top=2)).build(source)
    assert relocated_lake.gold(gold.SHIPPING_PRIORITY).read().count() == 2


def test_ranking_excludes_cutoff_date_and_breaks_ties_by_date_then_key(
    spark, odd_source
):
    ranking = shipping_priority(read_order_source(spark, odd_source)).collect()
    assert [order.orderkey for order in ranking] == [100, 32, 40, 5, 8, 11, 1, 4, 7, 10]


@settings(max_examples=6)
@given(
    st.sampled_from(["BUILDING", "building", ""]),
    st.dates(date(1994, 12, 1), date(1996, 1, 10)),
    st.integers(1, 30),
)
def test_medallion_ranking_matches_direct_query(
    spark, odd_source, segment, cutoff, top_n
):
    source = read_order_source(spark, odd_source)
    params = Question(segment, cutoff, top_n)
    gold_df = gold.get_top_orders(
        gold.compute_order_revenue(silver.build_segment_lines(source, params)), params
    )
    assert gold_df.collect() == shipping_priority(source, params).collect()


def test_reconciliation_compares_distinct_rows_rounded_to_cents(lake, frame):
    candidates = {
        "within a cent": [(1, 10.002, CUTOFF, None), EXPECTED_RANKING[1]],
        "repeated": EXPECTED_RANKING * 2,
        "short": EXPECTED_RANKING[:1],
        "changed": [(1, 11.001, CUTOFF, None), EXPECTED_RANKING[1]],
    }
    tables = {name: lake.gold(f"candidate_{n}") for n, name in enumerate(candidates)}
    for name, rows in candidates.items():
        tables[name].replace(frame(rows, RANKING_SCHEMA))
    assert to_multiset(
        reconcile_rankings(frame(EXPECTED_RANKING, RANKING_SCHEMA), tables)
    ) == to_multiset(
        [
            ("within a cent", 0, 0, 0),
            ("repeated", 0, 0, 0),
            ("short", 1, 0, 1),
            ("changed", 1, 1, 2),
        ]
    )


def test_validate_gold_raises_on_mismatch(lake, frame):
    lake.gold(gold.SHIPPING_PRIORITY).replace(
        frame(EXPECTED_RANKING[:1], RANKING_SCHEMA)
    )
    with pytest.raises(errors.ReconciliationError) as exc_info:
        validate_gold(lake, frame(EXPECTED_RANKING, RANKING_SCHEMA))
    assert to_multiset(exc_info.value.rows) == to_multiset(
        [("source", *EXPECTED_RANKING[1])]
    )


def test_candidate_is_published_only_if_reconciled(lake, frame):
    table = lake.gold("ranking")
    diff_table = lake.gold("differences")
    expected_df = frame(EXPECTED_RANKING, RANKING_SCHEMA)
    table.replace(frame([], RANKING_SCHEMA))
    assert not publish_if_reconciled(
        table, frame(EXPECTED_RANKING[:1], RANKING_SCHEMA), expected_df, diff_table
    )
    assert (table.read().count(), diff_table.read().count()) == (0, 1)
    assert publish_if_reconciled(table, expected_df, expected_df, diff_table)
    assert (table.read().count(), diff_table.read().count()) == (2, 0)


def test_reconcile_replica_uses_multiset_semantics(frame):
    source_df = frame(
        [(1, "a"), (1, "a"), (1, "b"), (None, None)], "part int, text string"
    )
    replica_df = frame(
        [(1, "a"), *[(1, "b")] * 3, (None, None), (2, "c")], "part int, text string"
    )
    assert to_multiset(
        reconcile_replica(source_df, replica_df, col("part"))
    ) == to_multiset([(1, 3, 4, 1, 2), (None, 1, 1, 0, 0), (2, 0, 1, 0, 1)])


def test_inspect_layer_returns_no_rows_for_missing_location(spark, tmp_path):
    assert inspect_layer(spark, "bronze", str(tmp_path / "nothing")).count() == 0
    assert list(tmp_path.iterdir()) == []


def test_landed_files_can_be_reloaded_after_crash(spark, odd_source, lake):
    landed_df = read_table(spark, odd_source, "landed_orders")
    with crash_on_commit(f"bronze.{landing.QUARANTINE_TABLE}"):
        landing.load_landed_lines(lake, landed_df.filter("file_name = 'a.psv'"))
    landing.load_landed_lines(lake, landed_df)
    ingested_df = landing.bronze_ingest_delimited(spark, odd_source, lake)
    assert to_multiset(ingested_df.select("file_name", "line_no")) == to_multiset(
        landed_df.select("file_name", "line_no")
    )

    raw_columns = ["file_name", "line_no", "raw_line"]
    assert to_multiset(
        lake.bronze(landing.QUARANTINE_TABLE).read().select(raw_columns)
    ) <= to_multiset(landed_df.select(raw_columns))
    assert (
        lake.bronze(landing.ACCEPTED_TABLE)
        .read()
        .filter("_source <> file_name")
        .isEmpty()
    )


def test_late_arriving_lines_overwrite_only_affected_partitions(
    spark, odd_source, lake
):
    table = lake.bronze("lineitem")
    lines_df = read_table(spark, odd_source, "src_lineitem")
    on_time_df, late_df = split_by_boundaries(
        lines_df, "receiptdate", [date(1995, 7, 1)]
    )
    reload_tables({table: on_time_df}, by_ship_month=True)
    first_snapshot_id = table.current().snapshot_id
    for _ in range(2):
        months = partitioned.reload_months(table, lines_df, late_df)
        assert to_multiset(table.read().select(lines_df.columns)) == to_multiset(
            lines_df
        )
    assert {None, "1995-03"} <= set(months) and "1995-04" not in months

    versions = [
        table.scan(table.version(snapshot_id), with_file=True)
        for snapshot_id in (first_snapshot_id, None)
    ]
    before, after = (
        to_multiset(df.filter("ship_month = '1995-04'")) for df in versions
    )
    assert before == after
    assert partitioned.reload_months(
        table, lines_df, lines_df.filter("shipdate IS NULL")
    ) == [None]
    assert to_multiset(table.read().select(lines_df.columns)) == to_multiset(lines_df)


def test_silver_prunes_bronze_partitions_before_cutoff_month(spark, odd_source, lake):
    RefreshAttempt.start(lake, by_ship_month=True).run(
        read_for_loading(spark, odd_source)
    )
    [partition_filters] = re.findall(
        "PartitionFilters: .*", get_physical_plan(silver.lines_from_bronze(lake))
    )
    assert ">= 1995-03)" in partition_filters


def test_schema_evolution_creates_two_snapshots_and_preserves_first_schema(
    spark, odd_source, lake
):
    evolve_and_backfill(spark, odd_source, lake)
    table = lake.silver(silver.SEGMENT_ORDERS)
    assert get_snapshot_operations(table) == ["append", "overwrite"]
    assert table.read(table.current().parent_id).columns == table.read().columns[:5]


def test_cdc_merge_is_independent_of_batching_and_arrival_order(
    spark, odd_source, lake
):
    expected = to_multiset(change_feed.merge_upsert_orders(spark, odd_source))
    table = lake.silver("orders")
    changes_df = read_table(spark, odd_source, "order_changes")
    change_feed.initialize_cdc_table(table, read_table(spark, odd_source, "src_orders"))
    for batch_filter in ("change_id % 2 = 0", "change_id % 2 = 1", "change_id < 25"):
        change_feed.merge_changes(table, changes_df.filter(batch_filter))
    assert to_multiset(change_feed.read_active_orders(table)) == expected
    assert get_snapshot_operations(table) == ["append", *["overwrite"] * 3]


@pytest.mark.parametrize(
    "instant", [utc(1995, 1, 1), utc(1996, 1, 15), utc(1996, 2, 2)]
)
def test_version_history_supports_point_in_time_queries(spark, odd_source, instant):
    orders = {order["orderkey"]: order for order in ORDERS}
    for change in sorted(CHANGES, key=itemgetter("changed_at", "change_id")):
        if change["changed_at"] <= instant:
            orders[change["orderkey"]] = None if change["op"] == "D" else change
    history_df = change_feed.order_version_history(spark, odd_source)
    assert to_multiset(
        change_feed.get_orders_as_of(history_df, instant)
    ) == to_multiset(
        map(order.get, ORDER_COLUMNS) for order in orders.values() if order
    )


def test_silver_matches_full_rebuild_after_batch_replay(spark, odd_source, lake):
    source = read_order_source(spark, odd_source)
    changes_df = read_table(spark, odd_source, "order_changes")
    cdc_table = lake.silver(change_feed.CURRENT_ORDERS)
    load_bronze(lake, odd_source)
    incremental.start_incremental(lake)
    with crash_on_commit("silver.order_lines"):
        incremental.apply_order_changes(lake, changes_df)
    for _ in range(2):
        incremental.apply_order_changes(lake, changes_df)
        rebuilt_df = silver.build_segment_lines(
            source._replace(orders=change_feed.read_active_orders(cdc_table))
        )
        assert to_multiset(lake.silver(silver.ORDER_LINES).read()) == to_multiset(
            rebuilt_df
        )


def test_incremental_batch_rewrites_only_affected_key_ranges(spark, lake):
    load_bronze(lake, data_dir("sf0.01"))
    incremental.start_incremental(lake)
    tables = lake.tables("silver")
    ranking = lake.gold(gold.SHIPPING_PRIORITY)
    before = {
        name: data_files(table) for name, table in (tables | {"gold": ranking}).items()
    }
    changes_df = read_table(spark, data_dir("sf0.01"), "order_changes")
    incremental.apply_order_changes(lake, changes_df.limit(0))
    assert list(map(data_files, [*tables.values(), ranking])) == list(before.values())

    top_orderkey = ranking.read().first().orderkey
    delete_df = changes_df.limit(1).withColumns(
        {"op": lit("D"), "orderkey": expr(f"{top_orderkey}L")}
    )
    incremental.apply_order_changes(lake, delete_df)
    assert ranking.read().filter(col("orderkey") != top_orderkey).count() == 10
    for name, table in tables.items():
        assert len(table.current().folders) > 4
        assert len(data_files(table) - before[name]) == (
            name != incremental.UNSHIPPED_LINES
        )


def test_interrupted_erasure_completes_on_retry(spark, odd_source, lake):
    gold.gold_shipping_priority(spark, odd_source, lake)
    has_negative_balance = col("acctbal") < 0
    for table_name in ("silver.order_lines", "bronze.orders", "bronze.customer"):
        with crash_on_commit(table_name):
            erasure.delete_customers(lake, has_negative_balance)
    erasure.delete_customers(lake, has_negative_balance)
    for table in get_layer_tables(lake):
        df = table.read()
        erased_filter = (
            "orderkey IN (32, 34)" if "orderkey" in df.columns else "custkey IN (2, 4)"
        )
        assert df.filter(erased_filter).isEmpty() and not df.isEmpty()
        assert (
            not table.read(table.current().first_entry_no)
            .filter(erased_filter)
            .isEmpty()
        )


def test_rerunning_a_cutoff_replaces_only_its_rows(spark, odd_source, lake):
    all_rankings = to_multiset(shipping_priority_by_cutoff(spark, odd_source, lake))
    assert (
        to_multiset(shipping_priority_by_cutoff(spark, odd_source, lake, [CUTOFF]))
        == all_rankings
    )
    result_df = shipping_priority_by_cutoff(
        spark, odd_source, lake, [CUTOFF], segment="NOBODY"
    )
    assert (
        to_multiset(result_df)
        == to_multiset(row for row in all_rankings if row[0] != CUTOFF)
        != all_rankings
    )
