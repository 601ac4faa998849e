"""Tests that check the operators' large-input code paths against brute-force results."""

import random
import re
import statistics
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    lead,
    lit,
    row_number,
    spark_partition_id,
    when,
)

from lakesmith.operators import compare, joins, merge
from lakesmith.operators.intervals import count_overlaps, summarize_sessions
from lakesmith.operators.ordered import (
    with_running_totals_and_leads,
    get_top_n_per_group,
)
from lakesmith.operators.reachability import find_shortest_paths
from lakesmith.operators.summaries import (
    compute_exact_medians,
    find_frequent_values,
    profile_columns,
)
from tests.odd_rows import DEFAULT_START_TIME
from tests.support import to_multiset, get_physical_plan, session_settings

pytestmark = pytest.mark.usefixtures("cramped")

NULLABLE_SMALL_INTS = st.none() | st.integers(0, 3)
PAIRS = st.lists(st.tuples(NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS), max_size=25)


def make_skewed_keys(count, seed=0):
    """Generate skewed keys, of which about a third are 7 and about a tenth are null."""
    rng = random.Random(seed)
    return [
        rng.choices([7, None, rng.randrange(200)], [33, 10, 57])[0]
        for _ in range(count)
    ]


def largest_task_share(df):
    rows_per_partition = to_multiset(df.select(spark_partition_id()))
    return max(rows_per_partition.values()) / rows_per_partition.total()


@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_salted_join_matches_plain_join(frame, how):
    facts_df = frame(
        [(key, n % 5) for n, key in enumerate(make_skewed_keys(2000))],
        "key long, fact int",
    )
    lookup_df = frame(
        [(key, str(key)) for key in (*range(100), 7, None)], "key int, name string"
    )
    joined_df = joins.lookup_join(facts_df, lookup_df, "key", how)
    assert "_salt" in get_physical_plan(joined_df)
    assert to_multiset(joined_df) == to_multiset(facts_df.join(lookup_df, "key", how))


@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_small_fact_table_is_broadcast_when_lookup_is_large(spark, frame, how):
    facts_df = frame(
        [(1, "a"), (1, "a"), (-1, "b"), (None, "c")], "key long, fact string"
    )
    lookup_df = spark.range(100_000).selectExpr("id AS key", "-id AS name")
    expected = to_multiset(facts_df.join(lookup_df, "key", how))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        joined_df = joins.lookup_join(facts_df, lookup_df, "key", how)
        assert "BroadcastHashJoin" in get_physical_plan(joined_df)
        assert to_multiset(joined_df) == expected


def test_salting_distributes_duplicate_rows_from_single_input_partition(spark):
    facts_df = spark.range(0, 60_000, 1, 1).selectExpr("if(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(60_000).toDF("key")
    shuffle_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, shuffle_conf):
        assert largest_task_share(facts_df.join(lookup_df, "key")) > 0.33
        assert largest_task_share(joins.lookup_join(facts_df, lookup_df, "key")) < 0.06


def test_hot_keys_are_salted_by_frequency_and_only_their_rows_are_sorted(spark):
    key_expr = (
        "CASE WHEN id < 30000 THEN id % 1500 WHEN id < 30060 THEN -1 ELSE id END AS key"
    )
    facts_df = spark.range(0, 31_000, 1, 2).selectExpr(key_expr)
    lookup_df = spark.range(-1, 31_000).toDF("key")
    assert to_multiset(joins.find_hot_keys(facts_df, ["key"]).select("_salts")) == {
        (8,): 1500,
        (16,): 1,
    }

    joined_df = joins.lookup_join(facts_df, lookup_df, "key")
    union_plan = get_physical_plan(joined_df).partition("Union")[2]
    assert re.findall(r"Sort|BroadcastHashJoin \w+", union_plan)[:3] == [
        "BroadcastHashJoin LeftOuter",
        "Sort",
        "BroadcastHashJoin Inner",
    ]
    partitions_per_key = Counter(
        key for key, _ in to_multiset(joined_df.select("key", spark_partition_id()))
    )
    assert sum(partitions_per_key[key] > 1 for key in range(1500)) >= 1499
    assert {partitions_per_key[key] for key in range(30_060, 31_000)} == {1}


def test_salted_partition_assignment_is_independent_of_input_order(spark):
    def get_partition_assignments(ids_df):
        facts_df = ids_df.selectExpr("id % 2 AS key", "id % 50 AS fact")
        joined_df = joins.lookup_join(facts_df, spark.range(9).toDF("key"), "key")
        return to_multiset(joined_df.select("*", spark_partition_id()))

    assignments = get_partition_assignments(spark.range(0, 3000, 1, 1))
    assert assignments == get_partition_assignments(spark.range(2999, -1, -1, 1))
    assert len(assignments) > 4 * 50


@pytest.mark.parametrize(
    ("limit", "join"), [("1m", "BroadcastHashJoin"), ("1", "SortMergeJoin")]
)
def test_aggregate_and_join_result_is_independent_of_join_strategy(
    spark, frame, limit, join
):
    rows = [(key, n % 2) for n, key in enumerate(make_skewed_keys(500))]
    lookup_df = (
        spark.range(10**6).filter("id < 100").selectExpr("id AS key", "-id AS name")
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        facts_df = frame(rows, "key long, part int")
        totals_df = joins.aggregate_and_join(
            facts_df, lookup_df, "key", F.count("*"), by=[col("part")]
        )
        assert to_multiset(totals_df.collect()) == to_multiset(
            (key, -key, part, n)
            for (key, part), n in Counter(rows).items()
            if key in range(100)
        )
        assert join in get_physical_plan(totals_df).partition("Initial Plan")[0]


def test_lookup_join_rejects_join_types_incompatible_with_salting(spark):
    with pytest.raises(ValueError, match="how must be"):
        joins.lookup_join(spark.range(1), spark.range(1), "id", "full")


@pytest.mark.parametrize("group_by", [[], ["key"]])
def test_running_totals_and_leads_match_window_functions(frame, group_by):
    df = frame(
        [
            (key, n, None if n > 700 or n % 7 == 0 else n)
            for n, key in enumerate(make_skewed_keys(1500))
        ],
        "key long, n int, amount int",
    )
    amount, order_by = col("amount"), [desc("n")]
    window = Window.partitionBy(*group_by).orderBy(*order_by)
    result_df = with_running_totals_and_leads(
        df,
        order_by,
        group_by,
        totals={"no": lit(1), "sum": amount},
        following={"next": amount},
    )
    expected = [
        expr.over(window) for expr in (row_number(), F.sum(amount), lead(amount))
    ]
    assert to_multiset(result_df) == to_multiset(df.select("*", *expected))


def test_running_totals_distribute_single_group_across_partitions(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "40"}):
        numbered_df = with_running_totals_and_leads(
            spark.range(40_000), ["id"], totals={"no": lit(1)}
        )
        assert largest_task_share(numbered_df.filter(col("no") == col("id") + 1)) < 0.2


@pytest.mark.parametrize("top", [2, 1001])
def test_top_n_per_group(frame, top):
    rows = [(n % 2 or None, n) for n in range(2100)]
    ranked_df = get_top_n_per_group(frame(rows, "key int, n int"), ["key"], ["n"], top)
    assert to_multiset(ranked_df) == to_multiset(
        (key, n, n // 2 + 1) for key, n in rows[: 2 * top]
    )


@settings(max_examples=8)
@given(PAIRS, PAIRS)
def test_set_and_bag_comparisons(frame, left, right):
    dfs = frame(left, "a int, b int"), frame([(b, a) for a, b in right], "b int, a int")
    only_left = set(left) - set(right)
    only_right = set(right) - set(left)
    assert to_multiset(compare.symmetric_difference(*dfs)) == to_multiset(
        [
            *(("left", *row) for row in only_left),
            *(("right", *row) for row in only_right),
        ]
    )
    assert to_multiset(compare.bag_difference(*dfs)) == Counter(left) - Counter(right)


def test_bag_difference_distributes_duplicate_rows_across_partitions(spark):
    def make_duplicate_rows(count):
        return spark.range(count).select(lit("same").alias("text"))

    diff_df = compare.bag_difference(
        make_duplicate_rows(300_007), make_duplicate_rows(4)
    )
    assert diff_df.count() == 300_003
    assert largest_task_share(diff_df) < 0.5


def test_diff_by_key_detects_inserts_updates_and_deletes(frame):
    old_df = frame([(1, None), (2, None), (3, "x"), (4, None)], "key int, text string")
    new_df = frame([(1, None), (2, ""), (3, "x"), (5, None)], "key int, text string")
    assert to_multiset(compare.diff_by_key(old_df, new_df, ["key"])) == to_multiset(
        [
            ("old", "update", 2, None),
            ("new", "update", 2, ""),
            ("old", "delete", 4, None),
            ("new", "insert", 5, None),
        ]
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "1m"])
@settings(max_examples=10)
@given(
    *[
        st.dictionaries(
            NULLABLE_SMALL_INTS, st.tuples(NULLABLE_SMALL_INTS, NULLABLE_SMALL_INTS)
        )
    ]
    * 2
)
def test_upsert_keeps_latest_row_and_sums_amounts(
    frame, broadcast_limit, existing, incoming
):
    def make_df(name, rows):
        values = [(name, key, *value) for key, value in rows.items()]
        return frame(values, "side string, key int, version int, amount int")

    expected = []
    for key in existing | incoming:
        candidates = [
            (name, *s[key])
            for name, s in [("old", existing), ("new", incoming)]
            if key in s
        ]
        name, version, _ = max(
            candidates, key=lambda row: -1 if row[1] is None else row[1]
        )
        amounts = [amount for *_, amount in candidates if amount is not None]
        expected.append((name, key, version, sum(amounts) if amounts else None))
    target_df = make_df("old", existing)
    source_df = make_df("new", incoming)
    large_input_conf = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100",
        "spark.sql.autoBroadcastJoinThreshold": broadcast_limit,
    }
    with session_settings(target_df.sparkSession, large_input_conf):
        merged_df = merge.upsert_rows(
            target_df, source_df, ["key"], newer_by=["version"], summed=["amount"]
        )
        assert to_multiset(merged_df) == to_multiset(expected)


def test_shortest_paths_match_breadth_first_search(frame):
    rng = random.Random(1)
    edges = [(n, n + 1) for n in range(40)] + [(30, 20), (5, 5), (3, 9), (3, 9)]
    edges += [(100 + n, 35) for n in range(50)]
    edges += [(rng.randrange(200, 220), rng.randrange(200, 220)) for _ in range(30)]
    expected = []
    for origin in {start for start, _ in edges}:
        visited, frontier, hops = {origin}, {origin}, 0
        while frontier := {end for start, end in edges if start in frontier} - visited:
            visited, hops = visited | frontier, hops + 1
            expected += [(origin, end, hops) for end in frontier]
    assert to_multiset(
        find_shortest_paths(frame(edges, "upstream int, downstream int"))
    ) == to_multiset(expected)


def test_overlap_counts_match_pairwise_comparison(frame):
    rng = random.Random(2)
    starts = [key or 0 for key in make_skewed_keys(400)]
    intervals = [
        (n, start, start + rng.randint(1, 9)) for n, start in enumerate(starts)
    ]
    expected = []
    for n, start, end in intervals[::2]:
        overlapping_starts = [
            s for m, s, e in intervals if m != n and s < end and e > start
        ]
        expected.append(
            (
                n,
                start,
                end,
                len(overlapping_starts),
                sum(s <= start for s in overlapping_starts),
            )
        )
    df = frame(intervals, "n int, start int, end int")
    assert to_multiset(
        count_overlaps(df, "start", "end", col("n") % 2 == 0)
    ) == to_multiset(expected)


def test_sessionization_matches_sequential_scan(frame):
    rng, gap = random.Random(3), timedelta(minutes=7)
    events = [
        (n % 3, DEFAULT_START_TIME + timedelta(minutes=rng.randrange(500)))
        for n in range(300)
    ]
    sessions = []
    for key, event_time in sorted(events):
        if sessions and sessions[-1][0] == key and event_time - sessions[-1][3] <= gap:
            sessions[-1][2:] = sessions[-1][2] + 1, event_time
        else:
            sessions.append([key, event_time, 1, event_time])
    df = frame(events, "key int, at timestamp")
    result_df = summarize_sessions(
        df, "key", "at", gap, sums={"events": lit(1)}, maxima={"end": col("at")}
    )
    assert to_multiset(result_df) == to_multiset(sessions)


def test_medians_are_exact(frame):
    rng, groups = random.Random(4), defaultdict(list)
    for key in make_skewed_keys(900):
        groups[key].append(rng.randrange(150))
    rows = [(key, value) for key, values in groups.items() for value in (*values, None)]
    assert to_multiset(
        compute_exact_medians(frame(rows, "key int, value long"), ["key"], "value")
    ) == to_multiset(
        (key, len(values), min(values), statistics.median(values), max(values))
        for key, values in groups.items()
    )


def test_frequent_values_finds_key_present_only_in_last_partition(spark):
    n = col("id")
    key_expr = (
        when(n >= 99_000, -1).when(n % 101 == 0, -2).when(n % 3 == 1, -3).otherwise(n)
    )
    keys_df = spark.range(0, 100_000, 1, 20).select(key_expr.alias("key"))
    counts = to_multiset(keys_df)
    assert counts[(-2,)] < 1000 == counts[(-1,)]
    assert to_multiset(find_frequent_values(keys_df, "key", 0.01)) == to_multiset(
        (value, counts[(value,)], 100_000) for value in (-1, -3)
    )


def test_profile_distinguishes_nulls_from_edge_case_values(frame):
    rows = [("", 0.0, None), ("NULL", -0.0, None), ("a", None, None), ("A", 1.5, None)]
    assert to_multiset(
        profile_columns(frame(rows, "text string, number double, day date"))
    ) == to_multiset([("text", 4, 0, 4), ("number", 4, 1, 2), ("day", 4, 4, 0)])
