"""Tests for delete, merge, restore and compaction operations on stored tables."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from lakesmith import Lake, errors
from lakesmith.plans.medallion.bronze import SHIP_MONTH, with_ship_month
from lakesmith.plans.versions.evolution import swap_column_names
from lakesmith.sources.parquet import read_table
from lakesmith.tables import edits, metadata, recovery
from lakesmith.tables.compaction import compact
from tests.support import (
    to_multiset,
    get_file_codecs,
    data_dir,
    data_files,
    get_snapshot_operations,
    session_settings,
)

SCHEMA = "text string, key int"
FIRST_LOAD = [("a", 1), ("a", 1), (None, 2), ("n", None)]
SECOND_LOAD = [("c", 3), ("d", 4)]


@pytest.fixture
def table(lake, frame):
    table = lake.silver("notes")
    table.replace(frame(FIRST_LOAD, SCHEMA))
    table.append(frame(SECOND_LOAD, SCHEMA))
    return table


def test_delete_preserves_null_predicate_rows_and_unaffected_folders(table):
    before = table.current()
    assert edits.delete_rows(table, col("key") < 2) == 2
    assert to_multiset(table.read()) == to_multiset(
        [(None, 2), ("n", None), *SECOND_LOAD]
    )
    assert len(set(before.folders) & set(table.current().folders)) == 1
    assert to_multiset(table.read(before.snapshot_id)) == to_multiset(
        FIRST_LOAD + SECOND_LOAD
    )

    files = data_files(table)
    assert edits.delete_rows(table, col("key") < 2) == 0
    assert data_files(table) == files
    assert get_snapshot_operations(table) == ["append", "append", "delete", "delete"]


@pytest.mark.parametrize("partition_by", [None, "key"])
def test_deleting_all_rows_preserves_schema(lake, frame, partition_by):
    table = lake.silver("emptied")
    table.replace(frame(FIRST_LOAD, SCHEMA), partition_by)
    assert edits.delete_rows(table, lit(True)) == 4
    assert edits.delete_rows(table, lit(True)) == 0
    assert (table.read().count(), table.read().dtypes) == (
        0,
        [("text", "string"), ("key", "int")],
    )


def test_delete_handles_special_characters_in_partition_values_and_path(
    spark, tmp_path, frame
):
    table = Lake.under(spark, tmp_path / "a lake+100%").silver("parted")
    texts = ["a b", "a+b", "50%", "x/y", "k=v", "*", "{", "}", None]
    table.replace(
        frame([(text, key) for text in texts for key in (1, 2)], SCHEMA), "text"
    )
    table.rename_column("text", "label")
    assert edits.delete_rows(table, col("key") == 1) == len(texts)
    assert to_multiset(table.read()) == to_multiset((text, 2) for text in texts)


@settings(max_examples=5)
@given(st.sets(st.integers(1, 4), min_size=1))
def test_rollback_undoes_any_delete(table, deleted_keys):
    snapshot_id = table.current().snapshot_id
    edits.delete_rows(table, col("key").isin(*deleted_keys))
    assert to_multiset(table.read()) == to_multiset(
        row for row in FIRST_LOAD + SECOND_LOAD if row[1] not in deleted_keys
    )
    table.rollback(snapshot_id)
    assert to_multiset(table.read()) == to_multiset(FIRST_LOAD + SECOND_LOAD)


def test_merge_update_sets_nulls_without_inserting_or_deleting(table, frame):
    source_df = frame(
        [(None, 1), ("b", 2), ("x", 9), ("y", 9), ("z", None), ("z", None)], SCHEMA
    )
    for _ in range(2):
        assert edits.merge_update(table, source_df, ["key"], ["text"]) == 3
        assert to_multiset(table.read()) == to_multiset(
            [(None, 1), (None, 1), ("b", 2), ("n", None), *SECOND_LOAD]
        )
    assert get_snapshot_operations(table)[2:] == ["overwrite", "overwrite"]


def test_ambiguous_merge_raises_without_writing(table, frame):
    before, files = table.current(), data_files(table)
    with pytest.raises(errors.AmbiguousMergeError) as exc_info:
        edits.merge_update(
            table, frame([("x", 3), ("x", 3), ("y", 4)], SCHEMA), ["key"], ["text"]
        )
    assert to_multiset(exc_info.value.rows) == to_multiset([(3, 2)])
    assert (table.current(), data_files(table)) == (before, files)


def test_keyed_edits_rewrite_only_folders_with_matching_keys(table, frame):
    [unaffected_folder] = table.version(table.current().parent_id).folders
    edits.upsert(table, frame([("C", 3), ("e", 5)], SCHEMA), ["key"])
    edits.replace_keys(
        table, frame([(4,)], "key int"), frame([("D", 4), ("D", 4)], SCHEMA)
    )
    edits.delete_keys(table, frame([(5,), (None,)], "key int"))
    edits.replace_rows(table, col("key") > 5, frame([("f", 6)], SCHEMA))
    assert to_multiset(table.read()) == to_multiset(
        [*FIRST_LOAD, ("C", 3), ("D", 4), ("D", 4), ("f", 6)]
    )
    assert unaffected_folder in table.current().folders


def test_filters_resolve_swapped_column_names(lake, frame):
    table = lake.silver("swapped")
    table.replace(frame([(1, 100)], "high int, low int"))
    swap_column_names(table, "high", "low")
    table.append(frame([(2, 200)], "low int, high int"))
    assert to_multiset(table.read().filter("high >= 100")) == to_multiset(
        [(1, 100), (2, 200)]
    )
    with pytest.raises(errors.SchemaError):
        swap_column_names(table, "high", "missing")
    assert table.read().columns == ["low", "high"]


def test_restore_reinserts_each_deleted_row_once_with_current_schema(table, frame):
    edits.delete_rows(table, col("key") == 1)
    delete_snapshot_id = table.current().snapshot_id
    table.append(frame([("a", 1)], SCHEMA))
    table.rename_column("text", "label")
    assert (
        recovery.restore_deleted(table, delete_snapshot_id)
        == table.current().snapshot_id
    )
    assert recovery.restore_deleted(table, delete_snapshot_id) is None
    assert to_multiset(table.read().select("label", "key")) == to_multiset(
        [*FIRST_LOAD, *SECOND_LOAD, ("a", 1)]
    )


def test_restore_skips_rolled_back_delete_and_rejects_non_delete_snapshot(table):
    append_snapshot_id = table.current().snapshot_id
    edits.delete_rows(table, col("key") == 1)
    delete_snapshot_id = table.current().snapshot_id
    table.rollback(append_snapshot_id)
    assert recovery.restore_deleted(table, delete_snapshot_id) is None
    with pytest.raises(errors.LakeError, match="not a delete"):
        recovery.restore_deleted(table, append_snapshot_id)


def test_compaction_merges_small_files_and_skips_compacted_files(spark, lake):
    target_bytes = 100_000
    table = lake.with_codec("bronze", "gzip").bronze("fragments")
    for batch in range(3):
        table.append(
            spark.range(0, 8000, 1, 20).selectExpr(f"sha1(id || '-{batch}') AS text")
        )
    before = table.current().snapshot_id
    compact(table, target_bytes)
    sizes = [file.file_size_in_bytes for file in metadata.files(table).collect()]
    assert len(sizes) > 1 and sum(sizes) / len(sizes) >= target_bytes / 4
    assert to_multiset(table.read()) == to_multiset(table.read(before))
    assert (get_file_codecs(table), get_snapshot_operations(table)[3:]) == (
        {"GZIP"},
        ["compact"],
    )

    files = data_files(table)
    compact(table, target_bytes // 4)
    assert data_files(table) == files


def test_compaction_merges_overhead_dominated_files_into_one(spark, lake):
    table = lake.bronze("crumbs")
    table.replace(spark.range(0, 60, 1, 60))
    compact(table, 8000)
    assert (metadata.files(table).count(), table.read().count()) == (1, 60)


def test_compaction_terminates_when_max_records_per_file_is_set(spark, lake):
    table = lake.bronze("limited")
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "2"}):
        table.replace(spark.range(0, 6, 1, 6))
        compact(table)
    assert (metadata.files(table).count(), table.read().count()) == (3, 6)


def test_compaction_merges_within_partitions(lake, frame):
    table = lake.bronze("parted")
    table.replace(frame([("a", 1), ("b", 2)], SCHEMA), "text")
    [unaffected_folder] = [
        folder for folder in table.current().folders if folder.endswith("=b")
    ]
    table.append(frame([("a", 3)], SCHEMA))
    compact(table)
    assert unaffected_folder in table.current().folders
    assert metadata.files(table).count() == 2
    assert to_multiset(table.read()) == to_multiset([("a", 1), ("b", 2), ("a", 3)])


def test_compaction_is_idempotent_and_rewrites_only_partitions_with_new_rows(
    spark, lake
):
    target_bytes = 60_000
    table = lake.bronze("lineitem")
    lines_df = with_ship_month(read_table(spark, data_dir("sf0.1"), "src_lineitem"))
    with session_settings(spark, {"spark.sql.files.maxRecordsPerFile": "900"}):
        load_snapshot_id = table.replace(lines_df, SHIP_MONTH)
    compact(table, target_bytes)
    file_count = metadata.files(table).count()
    assert (
        1.5 * len(table.current().folders)
        < file_count
        < metadata.files(table, load_snapshot_id).count() / 2
    )
    assert (
        table.read().exceptAll(lines_df).isEmpty()
        and table.read().count() == lines_df.count()
    )

    compacted_files = data_files(table)
    compact(table, target_bytes)
    assert data_files(table) == compacted_files
    for _ in range(2):
        table.append(lines_df.filter("shipdate = DATE '1995-06-01'"))
    compact(table, target_bytes)
    assert {file.parent.name for file in data_files(table) - compacted_files} == {
        "ship_month=1995-06"
    }


def test_keyed_edits_read_and_rewrite_only_affected_key_ranges(spark, lake, frame):
    table = lake.silver("ranged")
    edits.upsert(
        table, spark.range(-4000, 4000).selectExpr("'old' text", "int(id) key"), ["key"]
    )
    table.rename_column("key", "id")
    initial_version = table.current()
    schema = "text string, id int"
    assert len(initial_version.folders) >= 16 and initial_version.names == [
        "text",
        "id",
    ]

    def apply_keyed_edits(df):
        edits.upsert(table, df, ["id"])
        edits.merge_update(table, df, ["id"], ["text"])
        edits.delete_keys(table, df.select("id"))
        edits.replace_keys(table, df.select("id"), df)

    files = data_files(table)
    apply_keyed_edits(frame([], schema))
    assert data_files(table) == files

    single_row_df = frame([("new", -700)], schema)
    apply_keyed_edits(single_row_df)
    assert len(set(initial_version.folders) - set(table.current().folders)) == 1
    assert len({file.parent.name for file in data_files(table) - files}) == 1
    assert (
        edits.read_matching_key_ranges(table, single_row_df).count()
        == initial_version.key_ranges.width
    )
    assert to_multiset(table.read()) == to_multiset(
        ("new" if n == -700 else "old", n) for n in range(-4000, 4000)
    )


def test_extreme_keys_do_not_exceed_key_range_count(spark, lake, frame):
    table = lake.silver("ranged")
    schema = "key long, amount int"
    edits.upsert(table, frame([], schema), ["key"])
    keys = [None, -(2**63), 2**63 - 1, *(n**7 for n in range(300))]
    for _ in range(2):
        edits.upsert(
            table, frame([(key, 1) for key in keys], schema), ["key"], summed=["amount"]
        )
    assert to_multiset(table.read()) == to_multiset((key, 2) for key in keys)
    assert len(table.current().folders) == table.current().key_ranges.count
