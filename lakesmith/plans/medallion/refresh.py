"""Full refresh: rebuild all six tables, reconcile Gold with the source and report table sizes.

Each attempt is recorded in a journal before it starts, and each table commit is tagged with the
refresh ID. Together these let a later attempt resume an interrupted refresh.
"""

import logging
import uuid
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from lakesmith.concurrency import run_concurrently
from lakesmith.errors import LakeError, ReconciliationError
from lakesmith.functions.money import line_revenue
from lakesmith.plans.medallion import gold, silver
from lakesmith.plans.medallion.bronze import SOURCE_LABEL, reload_tables
from lakesmith.plans.medallion.direct import diff_rankings, shipping_priority
from lakesmith.plans.medallion.question import DEFAULT_RANKING_PARAMS, Question
from lakesmith.scratch import materialize
from lakesmith.sources.orders import OrderTables, read_for_loading, read_prefixed_source
from lakesmith.tables import reports
from lakesmith.tables.folders import Folder
from lakesmith.tables.journal import TransactionLog
from lakesmith.tables.lake import Lake
from lakesmith.tables.table import Table
from lakesmith.tables.version import CODEC_PROPERTY, FORMAT_PROPERTY

logger = logging.getLogger(__name__)

REFRESH_PROPERTY = "refresh.id"
ATTEMPT_PROPERTY = "refresh.attempt"

REFRESH_AUDIT = "refresh_audit"
_LAST_RUN_PROPERTY = "audit.last-run"

# Tables downstream of Bronze in build order, as (layer, table name, transform function).
DERIVED_TABLES = (
    ("silver", silver.SEGMENT_ORDERS, silver.orders_from_bronze),
    ("silver", silver.ORDER_LINES, silver.lines_from_bronze),
    ("gold", gold.SHIPPING_PRIORITY, gold.ranking_from_silver),
)


@dataclass(frozen=True)
class RefreshAttempt:
    """A single attempt at a full refresh of a lake."""

    lake: Lake
    refresh_id: str
    attempt: int
    question: Question
    label: str
    by_ship_month: bool

    @classmethod
    def start(
        cls,
        lake: Lake,
        question: Question = DEFAULT_RANKING_PARAMS,
        label: str = SOURCE_LABEL,
        by_ship_month: bool = False,
    ) -> Self:
        """Start a refresh that will rebuild every table. See `reload_tables` for the options."""
        refresh = cls(lake, uuid.uuid4().hex, 1, question, label, by_ship_month)
        return refresh._noted_as(_get_refresh_journal(lake).last_number() + 1)

    @classmethod
    def resume(cls, lake: Lake) -> Self:
        """Resume the lake's latest refresh with its original parameters."""
        journal = _get_refresh_journal(lake)
        entry_no = journal.last_number()
        if not entry_no:
            raise LakeError("This lake has no refresh to resume.")
        entry = journal.read(entry_no)
        question = Question(
            entry["segment"], date.fromisoformat(entry["cutoff"]), entry["top"]
        )
        attempt = entry["attempt"] + 1
        resumed = cls(
            lake, entry["id"], attempt, question, entry["label"], entry["by_ship_month"]
        )
        return resumed._noted_as(entry_no + 1)

    def run(
        self,
        source: Mapping[str, DataFrame],
        truth: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Build the tables, record the audit, and raise `ReconciliationError` on a Gold mismatch.

        Gold is compared with a ranking computed directly from `truth`, which defaults to `source`.
        """
        _, expected = run_concurrently(
            self.lake.spark,
            lambda: self.build(source),
            lambda: materialize(
                shipping_priority(OrderTables(**truth or source), self.question)
            ),
        )
        differences = _diff_gold_ranking(self.lake, expected)
        diff_count = differences.count()
        record_audit(self.lake, diff_count)
        _require_no_differences(differences, diff_count)

    def build(
        self, source: Mapping[str, DataFrame], stop_before: str | None = None
    ) -> None:
        """Build and commit the tables in order, skipping those already committed by this refresh.

        `stop_before` names a Silver or Gold table to write but leave uncommitted, simulating an
        interrupted run. The attempt aborts on the first failure.
        """
        bronze_sources = {
            self._table("bronze", name): source[name] for name in OrderTables._fields
        }
        pending = {
            table: df
            for table, df in bronze_sources.items()
            if not self._is_done(table)
        }
        reload_tables(pending, self.label, self.by_ship_month)
        for layer, name, transform in DERIVED_TABLES:
            table = self._table(layer, name)
            if self._is_done(table):
                continue
            staged_write = table.draft_replacement(transform(self.lake, self.question))
            if table.name == stop_before:
                return
            staged_write.commit()
            logger.info("Committed %s", table.name)

    def _table(self, layer: str, name: str) -> Table:
        properties = {REFRESH_PROPERTY: self.refresh_id, ATTEMPT_PROPERTY: self.attempt}
        return self.lake.table(layer, name).stamping(properties)

    def _is_done(self, table: Table) -> bool:
        return table.setting(REFRESH_PROPERTY) == self.refresh_id

    def _noted_as(self, entry_no: int) -> Self:
        entry = asdict(self.question) | {
            "cutoff": self.question.cutoff.isoformat(),
            "id": self.refresh_id,
            "attempt": self.attempt,
            "label": self.label,
            "by_ship_month": self.by_ship_month,
        }
        _get_refresh_journal(self.lake).write(entry_no, entry)
        return self


def _get_refresh_journal(lake: Lake) -> TransactionLog:
    return TransactionLog(
        Folder(lake.spark, f"{lake.namespace_location('bronze')}/_refreshes")
    )


def validate_gold(lake: Lake, expected: DataFrame) -> None:
    """Raise `ReconciliationError` if the stored Gold ranking differs from `expected`."""
    differences = _diff_gold_ranking(lake, expected)
    _require_no_differences(differences, differences.count())


def record_audit(lake: Lake, diff_count: int) -> None:
    """Append each table's row count, format and codec, and Gold's `diff_count`, to the audit table.

    The Gold table `refresh_audit` numbers each run and retains its history across refreshes.
    """
    audit_table = lake.gold(REFRESH_AUDIT)
    run_no = int(audit_table.setting(_LAST_RUN_PROPERTY) or 0) + 1

    def build_audit_row(table: Table) -> DataFrame:
        version = table.current()
        is_gold = table.name.startswith("gold.")
        return table.scan(version).agg(
            count("*").alias("rows_cnt"),
            lit(version.properties[FORMAT_PROPERTY]).alias("file_format"),
            lit(version.properties[CODEC_PROPERTY]).alias("codec"),
            lit(diff_count if is_gold else None).cast("bigint").alias("diff_rows"),
        )

    audit_rows = reports.union_table_reports(
        get_layer_tables(lake), build_audit_row
    ).select(lit(run_no).alias("run_no"), "*")
    audit_table.stamping({_LAST_RUN_PROPERTY: run_no}).append(audit_rows.coalesce(1))


def _diff_gold_ranking(lake: Lake, expected: DataFrame) -> DataFrame:
    return diff_rankings(expected, lake.gold(gold.SHIPPING_PRIORITY).read())


def _require_no_differences(differences: DataFrame, diff_count: int) -> None:
    logger.info("Gold against the source: diff_rows = %d", diff_count)
    if diff_count:
        raise ReconciliationError(
            f"Gold and the source differ in {diff_count} rows.", differences
        )


def get_layer_tables(lake: Lake) -> list[Table]:
    """Return the six tables of a refresh in build order."""
    derived_tables = [lake.table(layer, name) for layer, name, _ in DERIVED_TABLES]
    return [*map(lake.bronze, OrderTables._fields), *derived_tables]


def get_layer_report_inputs(lake: Lake) -> dict[str, reports.ReportInput]:
    """Map each table's name to its pinned current version and revenue expression, if any."""
    revenue_by_table = {
        "bronze.lineitem": line_revenue(),
        f"silver.{silver.ORDER_LINES}": "line_revenue",
        f"gold.{gold.SHIPPING_PRIORITY}": "revenue",
    }
    return {
        table.name: reports.pin_report_input(table, revenue_by_table.get(table.name))
        for table in get_layer_tables(lake)
    }


def compute_layer_metrics(lake: Lake) -> DataFrame:
    """Return row count, revenue, file count and size for the six stored tables, sorted by name."""
    return (
        reports.compute_totals_and_sizes("tbl", get_layer_report_inputs(lake))
        .drop("snapshots")
        .orderBy("tbl")
    )


def medallion_refresh(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> DataFrame:
    """Rebuild Bronze, Silver and Gold, reconcile Gold with the source, and return table metrics."""
    lake = lake or Lake.scratch(spark)
    source = read_for_loading(spark, source_dir)
    RefreshAttempt.start(lake, question).run(source)
    return compute_layer_metrics(lake)


def medallion_resume(
    spark: SparkSession, source_dir: str, lake: Lake | None = None
) -> DataFrame:
    """Simulate a restart: stop a refresh just before it commits the Silver lines, then resume it.

    Returns each table's snapshot count, row count and the attempt that committed it.
    """
    lake = lake or Lake.scratch(spark)
    source = read_for_loading(spark, source_dir)
    RefreshAttempt.start(lake).build(source, stop_before=f"silver.{silver.ORDER_LINES}")
    RefreshAttempt.resume(lake).build(source)

    def summarize_table(table: Table) -> DataFrame:
        version = table.current()
        return table.scan(version).agg(
            lit(int(version.properties[ATTEMPT_PROPERTY])).alias("committed_by"),
            lit(version.snapshot_count).cast("bigint").alias("snapshots"),
            count("*").alias("rows_cnt"),
        )

    return reports.union_table_reports(get_layer_tables(lake), summarize_table)


def refresh_from_prefixed_source(
    spark: SparkSession,
    source_dir: str,
    lake: Lake | None = None,
    question: Question = DEFAULT_RANKING_PARAMS,
) -> DataFrame:
    """Build all layers from tables with TPC-H column prefixes, and return the stored ranking."""
    lake = lake or Lake.scratch(spark)
    source = read_prefixed_source(spark, source_dir)
    RefreshAttempt.start(lake, question).build(source)
    return lake.gold(gold.SHIPPING_PRIORITY).read()
