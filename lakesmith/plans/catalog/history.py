"""Snapshot history reports: ancestry, rollbacks, time travel and expiration.

A table's *current ancestry* is the head snapshot of its main branch plus all of its ancestors. It
is determined by parent links alone, since timestamps and IDs are unreliable after a rollback.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, explode, lit, min_by, when

from lakesmith.operators.ancestry import find_roots, find_ancestors
from lakesmith.operators.combine import union_all
from lakesmith.operators.joins import lookup_join
from lakesmith.plans.catalog.listings import SNAPSHOT_KEY, read_current_refs
from lakesmith.sources.parquet import read_table

MONTH_STARTS = tuple(datetime(2025, month, 1, tzinfo=UTC) for month in (2, 3, 4))

# Up to this many versions, one join per version is cheaper than traversing the full ancestry.
_SHALLOW_HISTORY_LIMIT = 4


def get_current_ancestry(snapshots: DataFrame, heads: DataFrame) -> DataFrame:
    """Return `snapshot_id` and `steps_back` for each table's head and all of its ancestors."""
    ancestry = find_ancestors(
        _to_parent_edges(snapshots), heads.select(*SNAPSHOT_KEY).toDF("tree", "node")
    )
    return ancestry.select(
        col("node").alias("snapshot_id"), col("steps").alias("steps_back")
    )


def snapshot_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """List all snapshots, flagging those in the current ancestry with their distance from head."""
    snapshots, ancestry = _read_snapshots_and_ancestry(spark, source_dir)
    return snapshots.join(ancestry, "snapshot_id", "left").select(
        *SNAPSHOT_KEY,
        "parent_id",
        "operation",
        col("committed_at").alias("made_current_at"),
        col("steps_back").isNotNull().alias("is_current_ancestor"),
        "steps_back",
    )


def rollback_fork_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the fork point, if any, of each snapshot outside the current ancestry.

    `records_change` is the net change in row count since the fork point.
    """
    snapshots, ancestry = _read_snapshots_and_ancestry(spark, source_dir)
    # The fork point is the parent of the diverged branch's root, if that parent is in the listing.
    branches = find_roots(
        _to_parent_edges(snapshots.join(ancestry, "snapshot_id", "left_anti"))
    ).select(
        col("tree").alias("table_id"),
        col("node").alias("snapshot_id"),
        "root_parent",
        "steps",
    )
    fork_candidates = snapshots.select(
        "table_id",
        col("snapshot_id").alias("root_parent"),
        col("snapshot_id").alias("fork_snapshot_id"),
        col("total_records").alias("fork_records"),
    )
    has_fork = col("fork_snapshot_id").isNotNull()
    return (
        lookup_join(branches, fork_candidates, ["table_id", "root_parent"], "left")
        .join(snapshots, SNAPSHOT_KEY)
        .select(
            *SNAPSHOT_KEY,
            "operation",
            "fork_snapshot_id",
            when(has_fork, col("steps") + 1).alias("steps_from_fork"),
            (col("total_records") - col("fork_records")).alias("records_change"),
        )
    )


def snapshot_as_of(
    spark: SparkSession, source_dir: str, instants: Sequence[datetime] = MONTH_STARTS
) -> DataFrame:
    """Return the latest snapshot in each table's current ancestry as of each of `instants`."""
    snapshots, ancestry = _read_snapshots_and_ancestry(spark, source_dir)
    as_of = explode(lit(sorted(set(instants)))).alias("as_of")
    detail_columns = ["snapshot_id", "committed_at", "schema_no", "total_records"]
    as_of_snapshots = (
        snapshots.join(ancestry, "snapshot_id")
        .select("*", as_of)
        .filter(col("committed_at") <= col("as_of"))
        .groupBy("table_id", "as_of")
        .agg(*(min_by(name, "steps_back").alias(name) for name in detail_columns))
    )
    table_instants = read_table(spark, source_dir, "lake_tables").select(
        "table_id", as_of
    )
    return table_instants.join(as_of_snapshots, ["table_id", "as_of"], "left")


def mass_delete_recovery_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find commits that removed over half of a table's rows, and the snapshot to roll back to.

    `still_current` is false if the commit has already been rolled back.
    """
    snapshots, ancestry = _read_snapshots_and_ancestry(spark, source_dir)
    snapshots_with_counts = snapshots.filter(col("total_records").isNotNull())
    commits = snapshots_with_counts.filter(col("parent_id").isNotNull()).select(
        *SNAPSHOT_KEY,
        "operation",
        "committed_at",
        col("parent_id").alias("rollback_to"),
        col("total_records").alias("rows_after"),
    )
    parents = snapshots_with_counts.select(
        "table_id",
        col("snapshot_id").alias("rollback_to"),
        col("total_records").alias("rows_before"),
    )
    return (
        lookup_join(commits, parents, ["table_id", "rollback_to"])
        .filter(col("rows_after") < col("rows_before") - col("rows_after"))
        .join(ancestry, "snapshot_id", "left")
        .select(
            *SNAPSHOT_KEY,
            "operation",
            "committed_at",
            "rollback_to",
            "rows_before",
            "rows_after",
            col("steps_back").isNotNull().alias("still_current"),
        )
    )


def snapshot_expiry_plan(
    spark: SparkSession,
    source_dir: str,
    keep_since: datetime = datetime(2025, 3, 22, tzinfo=UTC),
    keep_versions: int = 3,
) -> DataFrame:
    """Report which snapshots can be expired, without deleting anything.

    The `verdict` is the first that applies: `referenced` if a branch or tag points to the snapshot,
    `rollback_point` if it is among the last `keep_versions` in the current ancestry, `recent` if it
    was committed at or after `keep_since`, and otherwise `expire`.
    """
    snapshots = read_table(spark, source_dir, "lake_snapshots")
    referenced = read_table(spark, source_dir, "lake_refs").select(*SNAPSHOT_KEY)
    rollback_points = _get_recent_snapshots(
        snapshots, read_current_refs(spark, source_dir), keep_versions
    )
    protected = (
        referenced.withColumn("is_named", lit(True))
        .unionByName(rollback_points.withColumn("is_named", lit(False)))
        .groupBy(*SNAPSHOT_KEY)
        .agg(bool_or("is_named").alias("is_named"))
    )
    verdict = (
        when(col("is_named"), "referenced")
        .when(~col("is_named"), "rollback_point")
        .when(col("committed_at") >= keep_since, "recent")
        .otherwise("expire")
    )
    return snapshots.join(protected, SNAPSHOT_KEY, "left").select(
        *SNAPSHOT_KEY, "committed_at", verdict.alias("verdict")
    )


def _get_recent_snapshots(
    snapshots: DataFrame, heads: DataFrame, count: int
) -> DataFrame:
    """Return `table_id` and `snapshot_id` for each head and its nearest `count` - 1 ancestors."""
    if count > _SHALLOW_HISTORY_LIMIT:
        recent_ancestry = get_current_ancestry(snapshots, heads).filter(
            col("steps_back") < count
        )
        return snapshots.join(recent_ancestry, "snapshot_id").select(*SNAPSHOT_KEY)
    levels = [heads]
    for _ in range(count - 1):
        children = snapshots.join(levels[-1], SNAPSHOT_KEY, "left_semi")
        levels.append(children.select("table_id", "parent_id").toDF(*SNAPSHOT_KEY))
    return union_all(levels)


def _read_snapshots_and_ancestry(
    spark: SparkSession, source_dir: str
) -> tuple[DataFrame, DataFrame]:
    snapshots = read_table(spark, source_dir, "lake_snapshots")
    return snapshots, get_current_ancestry(
        snapshots, read_current_refs(spark, source_dir)
    )


def _to_parent_edges(snapshots: DataFrame) -> DataFrame:
    edges = snapshots.select(*SNAPSHOT_KEY, "parent_id", "committed_at")
    return edges.toDF("tree", "node", "parent", "born")
