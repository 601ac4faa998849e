"""Tests for table commits, schema evolution, time travel and rollback."""

from datetime import date
from pathlib import Path

import duckdb
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit, raise_error

from lakesmith import Lake, commands, errors
from lakesmith.tables import census, metadata, reports
from lakesmith.tables.folders import Folder
from lakesmith.tables.journal import TransactionLog
from tests.support import (
    to_multiset,
    get_file_codecs,
    data_files,
    get_snapshot_operations,
)

SCHEMA = "key int, text string"
ROWS = [(1, "a"), (2, None), (2, None)]


@pytest.fixture
def table(lake, frame):
    table = lake.silver("notes")
    table.replace(frame(ROWS, SCHEMA))
    return table


def test_table_is_readable_from_another_session_and_duckdb(spark, lake, table):
    reader_lake = Lake(spark.newSession(), {"silver": lake.locations["silver"]})
    assert to_multiset(commands.tables(reader_lake)) == to_multiset(
        [("silver", "tpch", "notes")]
    )
    assert to_multiset(reader_lake.silver("notes").read()) == to_multiset(ROWS)
    files = [
        row.file_path.removeprefix("file:") for row in metadata.files(table).collect()
    ]
    assert to_multiset(
        duckdb.read_parquet(files, hive_partitioning=False).fetchall()
    ) == to_multiset(ROWS)


def test_replace_discards_history_without_breaking_existing_readers(table, frame):
    first_id = table.current().snapshot_id
    original_df = table.read()
    table.append(frame([(3, "c")], SCHEMA))
    table.replace(frame([(date(1995, 1, 1),)], "day date"))
    assert get_snapshot_operations(table) == ["append"]
    assert table.read().columns == ["day"]
    assert to_multiset(original_df) == to_multiset(ROWS)
    with pytest.raises(errors.UnknownSnapshotError):
        table.read(first_id)


def test_drop_is_idempotent_and_table_name_is_reusable(lake, table, frame):
    table.drop()
    table.drop()
    assert lake.tables("silver") == {}
    with pytest.raises(errors.TableNotFoundError):
        table.read()
    table.append(frame([(9, "z")], SCHEMA))
    assert to_multiset(table.read()) == to_multiset([(9, "z")])


def test_failed_and_uncommitted_writes_are_not_visible(spark, lake, table, frame):
    failing_df = spark.range(1).select(
        lit(1).alias("key"), raise_error("no").cast("string")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        table.append(failing_df.toDF("key", "text"))
    staged_write = table.draft_overwrite(frame([(9, "z")], SCHEMA))
    lake.silver("unborn").draft_replacement(frame(ROWS, SCHEMA))
    assert to_multiset(staged_write.read()) == to_multiset([(9, "z")])
    assert to_multiset(table.read()) == to_multiset(ROWS)
    assert list(lake.tables("silver")) == ["notes"]


def test_commit_based_on_outdated_version_is_rejected(lake, table, frame):
    staged_write = table.draft_overwrite(frame([(9, "z")], SCHEMA))
    lake.silver("notes").append(frame([(3, "c")], SCHEMA))
    with pytest.raises(errors.OutdatedVersionError):
        staged_write.commit()
    assert to_multiset(table.read()) == to_multiset([*ROWS, (3, "c")])
    assert get_snapshot_operations(table) == ["append", "append"]


def test_appends_match_columns_by_name_and_type(table, frame):
    table.append(frame([("c", 3)], "TEXT string, key int"))
    for schema in (
        "key long, text string",
        "key int",
        "key int, text string, more int",
    ):
        with pytest.raises(errors.SchemaError):
            table.append(frame([], schema))
    assert to_multiset(table.read()) == to_multiset([*ROWS, (3, "c")])


@pytest.mark.parametrize("codec", ["GZIP", "SNAPPY", "NONE", "ZSTD"])
def test_table_retains_original_codec(lake, frame, codec):
    lake.with_codec("gold", codec).gold("notes").replace(frame(ROWS, SCHEMA))
    table = lake.gold("notes")
    table.append(frame(ROWS, SCHEMA))
    assert get_file_codecs(table) == {codec.replace("NONE", "UNCOMPRESSED")}
    assert to_multiset(table.read()) == to_multiset(ROWS * 2)
    settings_df = reports.get_format_settings([table]).select("value")
    assert to_multiset(settings_df) == to_multiset([["PARQUET"], [codec.lower()]])


def test_schema_changes_are_metadata_only_and_create_no_snapshot(table):
    first_id = table.current().snapshot_id
    files_before = data_files(table)
    table.add_column("added", "long")
    table.rename_column("text", "odd `name`.here")
    assert (data_files(table), get_snapshot_operations(table)) == (
        files_before,
        ["append"],
    )
    assert to_multiset(metadata.describe(table)) == to_multiset(
        [(1, "key", "int"), (2, "odd `name`.here", "string"), (3, "added", "bigint")]
    )
    assert to_multiset(table.read()) == to_multiset((*row, None) for row in ROWS)
    assert table.read(first_id).columns == ["key", "text"]
    with pytest.raises(AnalysisException):
        table.read().select("text")


def test_old_column_name_does_not_resolve_in_filters_or_sorts(table):
    table.rename_column("text", "label")
    with pytest.raises(AnalysisException):
        table.read().filter("text = 'a'").collect()
    with pytest.raises(AnalysisException):
        table.read().orderBy("text").collect()


def test_reusing_column_name_creates_new_column(table, frame):
    table.rename_column("text", "label")
    table.add_column("text", "int")
    table.append(frame([(3, "c", 30)], "key int, label string, text int"))
    assert to_multiset(table.read()) == to_multiset(
        [*((*row, None) for row in ROWS), (3, "c", 30)]
    )


@pytest.mark.parametrize(
    ("change", "arguments"),
    [
        ("add_column", ("KEY", "int")),
        ("rename_column", ("missing", "other")),
        ("rename_column", ("key", "text")),
    ],
)
def test_invalid_schema_changes_are_rejected(table, change, arguments):
    version_before = table.current()
    with pytest.raises(errors.SchemaError):
        getattr(table, change)(*arguments)
    assert table.current() == version_before


def test_rollback_restores_rows_and_schema_without_copying_files(table, frame):
    good_snapshot_id = table.current().snapshot_id
    table.add_column("added", "int")
    bad_snapshot_id = table.overwrite(frame([], f"{SCHEMA}, added int"))
    files_before = data_files(table)
    timestamps_before = to_multiset(metadata.history(table).select("made_current_at"))
    table.rollback(good_snapshot_id)
    assert to_multiset(table.read()) == to_multiset(ROWS)
    assert to_multiset(metadata.refs(table)) == to_multiset(
        [("main", good_snapshot_id)]
    )
    assert table.read(bad_snapshot_id).columns == ["key", "text", "added"]
    assert data_files(table) == files_before
    assert (
        to_multiset(metadata.history(table).select("made_current_at"))
        == timestamps_before
    )


def test_history_tracks_ancestry_across_rollbacks_between_branches(table, frame):
    def commit():
        return table.append(frame([], SCHEMA))

    def get_current_ancestry():
        rows = metadata.history(table).filter("is_current_ancestor").collect()
        return {row.snapshot_id: row.parent_id for row in rows}

    first_id = table.current().snapshot_id
    second_id = commit()
    _ = commit()
    table.rollback(first_id)
    fourth_id = commit()
    assert get_current_ancestry() == {first_id: None, fourth_id: first_id}
    table.rollback(second_id)
    assert get_current_ancestry() == {first_id: None, second_id: first_id}
    fifth_id = commit()
    assert get_current_ancestry() == {
        first_id: None,
        second_id: first_id,
        fifth_id: second_id,
    }


def test_unknown_snapshots_are_rejected(table):
    table.add_column("added", "int")
    for snapshot_id in (0, table.current().entry_no, 99):
        for operation in (table.read, table.rollback):
            with pytest.raises(errors.UnknownSnapshotError):
                operation(snapshot_id)


def test_file_summary_matches_files_on_disk(table):
    sizes = [file.stat().st_size for file in data_files(table)]
    assert to_multiset(reports.file_summary(table)) == to_multiset(
        [(len(sizes), sum(sizes), 0.0)]
    )
    assert to_multiset(reports.count_table_rows([table])) == to_multiset(
        [("silver.notes", 3)]
    )


@pytest.mark.parametrize("name", ["../up", "", "_hidden", "a.b", "a*"])
def test_unsafe_table_names_are_rejected(lake, name):
    with pytest.raises(errors.LakeError):
        lake.gold(name)


def test_transaction_log_finds_latest_entry(spark, tmp_path):
    for entry_no in range(1, 19):
        log = TransactionLog(Folder(spark, str(tmp_path / "journal")))
        assert log.last_number() == entry_no - 1
        log.write(entry_no, {"text": "ヌ"})
        assert (log.last_number(), log.read(entry_no)) == (entry_no, {"text": "ヌ"})


def test_sql_reads_current_snapshot(lake, table, frame):
    first_id = table.current().snapshot_id
    table.append(frame([(3, "c")], SCHEMA))
    assert commands.sql(lake, "SELECT count(*) FROM silver_notes").first()[0] == 4
    assert (commands.show(table).count(), commands.show(table, first_id).count()) == (
        4,
        3,
    )


def test_folder_usage_identifies_reclaimable_storage(lake, table, frame):
    table.overwrite(frame(ROWS, SCHEMA))
    table.draft_overwrite(frame(ROWS, SCHEMA))
    dropped_table = lake.gold("dropped")
    partitioned_table = lake.gold("parted")
    dropped_table.replace(frame(ROWS, SCHEMA))
    dropped_table.drop()
    partitioned_table.replace(frame(ROWS, SCHEMA))
    partitioned_table.replace(
        frame([(1, "a+b c/d%"), (2, None)], SCHEMA), partition_by="text"
    )
    usage_rows = census.classify_folder_usage(lake).collect()
    assert to_multiset(
        (row.table_name, row.usage) for row in usage_rows
    ) == to_multiset(
        [
            *(("notes", usage) for usage in ("history", "current", "unused")),
            ("dropped", "unused"),
            *(("parted", usage) for usage in ("unused", "current", "current")),
        ]
    )
    parquet_files = Path(lake.locations["gold"]).parent.rglob("*.parquet")
    assert sum(row.bytes for row in usage_rows) == sum(
        file.stat().st_size for file in parquet_files
    )
