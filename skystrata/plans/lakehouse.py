"""The lakehouse layers under one root directory, and the refresh that propagates new messages through them."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from skystrata.functions.flights import IS_CANCELLED
from skystrata.functions.sql import aliased_columns
from skystrata.functions.times import timestamp_literal
from skystrata.monitoring.plausibility import (
    TOO_FEW,
    TOO_MANY,
    GrowthRule,
    check_latest_counts,
)
from skystrata.operators.events import parse_messages
from skystrata.plans.bronze import ResumeOffsets, QuarantineRouter, capture
from skystrata.plans.gold import is_current, refresh_star
from skystrata.plans.silver import SilverTable, merge_stream
from skystrata.plans.workflow import Workflow
from skystrata.reports.star import FACT_TABLE
from skystrata.runtime.scratch import materialize
from skystrata.runtime.streams import process_available_batches
from skystrata.schema import (
    BIGINT,
    BRONZE_LINEAGE_COLUMNS,
    BRONZE_TASK,
    GOLD_TASK,
    MESSAGE_SCHEMA,
    ROW_NUMBER,
    SILVER_TASK,
    SUCCESS,
    TASK_TIMEOUT_SECONDS,
    TEXT,
    TIMESTAMP,
    Field,
    event_schema,
    raw_bronze_schema,
    build_schema,
)
from skystrata.tables.append import AppendTable, Journal
from skystrata.tables.versioned import TableSet

_COUNT_SCHEMA = build_schema(layer_name=TEXT, checked_at=TIMESTAMP, row_count=BIGINT)

logger = logging.getLogger(__name__)


class RefreshError(Exception):
    """Raised when a refresh task does not succeed."""


@dataclass(frozen=True)
class ValidationResult:
    """Row counts for all tables, and any validation failures."""

    counts: DataFrame
    problems: list[str]


class Lakehouse:
    """The Bronze, Silver and Gold layers, with their streaming checkpoints and the workflow log.

    Bronze has a column for each field in Silver's mapping, so its schema evolves when a field is added.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        key: Sequence[str] | None = None,
        task_limit_seconds: float = TASK_TIMEOUT_SECONDS,
    ):
        self.spark = spark
        self.root = root
        self.silver = SilverTable(spark, f"{root}/silver", key)
        self.gold = TableSet(spark, f"{root}/gold")
        self.workflow = Workflow(spark, f"{root}/workflow", task_limit_seconds)

    @property
    def raw(self) -> AppendTable:
        """The raw Bronze table, which stores every message delivery with its payload."""
        return AppendTable(
            self.spark,
            f"{self.root}/bronze/raw",
            raw_bronze_schema(self._event_fields()),
        )

    @property
    def router(self) -> QuarantineRouter:
        """The router for the valid and quarantine tables. The valid table omits payloads to avoid duplicating them."""
        fields = self._event_fields()
        return QuarantineRouter(
            self.spark,
            f"{self.root}/bronze",
            raw_bronze_schema(fields),
            event_schema(fields),
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the current tables of all layers, keyed by name."""
        router = self.router
        return {
            "bronze_raw": self.raw.read(),
            "bronze_valid": router.valid.read(),
            "quarantine": router.quarantine.read(),
            "silver": self.silver.read(),
            **self.gold.read(),
        }

    def messages(self, since: datetime | None = None) -> DataFrame:
        """Return ingested messages as the hub delivered them, optionally only those enqueued at or after ``since``."""
        messages = self.raw.read().select(*MESSAGE_SCHEMA.names)
        return (
            messages.where(f"eh_enqueued_time >= {timestamp_literal(since)}")
            if since
            else messages
        )

    def replayed(self, bronze_rows: DataFrame) -> DataFrame:
        """Reparse raw or quarantined rows from their payloads, as the mapping may have changed since ingestion."""
        return parse_messages(
            bronze_rows, self._event_fields(), keep=BRONZE_LINEAGE_COLUMNS
        )

    def ingest(self, messages: DataFrame, resume: bool = False) -> None:
        """Append new messages to raw Bronze, then route each stored batch to the valid and quarantine tables.

        If the checkpoint is lost, set ``resume`` to skip messages already in Bronze. The skip also applies to
        all later runs.
        """
        raw = self.raw
        router = self.router
        checkpoint = f"{self.root}/checkpoints/bronze"
        offsets = ResumeOffsets(self.spark, f"{checkpoint}/positions")
        if resume:
            offsets.take_from(raw)

        def write_batch(batch: DataFrame, batch_name: str) -> None:
            router.route_batch(raw.append(batch, batch_name), batch_name)

        process_available_batches(
            capture(offsets.skip_captured(messages), self._event_fields()),
            f"{checkpoint}/stream",
            write_batch,
        )

    def merge_silver(self) -> None:
        """Merge unprocessed valid Bronze rows into Silver."""
        merge_stream(
            self.router.valid.stream(), self.silver, f"{self.root}/checkpoints/silver"
        )

    def refresh_gold(self) -> None:
        """Rebuild the star schema unless it is already up to date with Silver."""
        if not is_current(self.gold, self.silver):
            refresh_star(self.silver, self.gold)

    def tasks(
        self, open_stream: Callable[[], DataFrame]
    ) -> dict[str, Callable[[], None]]:
        """Return the refresh tasks in dependency order.

        The stream is opened inside the first task, so an unreachable source is logged as a task failure.
        """
        return {
            BRONZE_TASK: lambda: self.ingest(open_stream()),
            SILVER_TASK: self.merge_silver,
            GOLD_TASK: self.refresh_gold,
        }

    def refresh(
        self, open_stream: Callable[[], DataFrame], trigger_type: str = "MANUAL"
    ) -> None:
        """Run the tasks through the workflow; raise ``RefreshError`` unless all of them succeed."""
        states = self.workflow.run(self.tasks(open_stream), trigger_type)
        if set(states.values()) != {SUCCESS}:
            alert = self.workflow.alerts.read().orderBy(desc("run_id")).first()
            raise RefreshError(f"{alert.task_name} failed: {alert.error_message}")

    def validate(
        self,
        max_age: timedelta = timedelta(hours=24),
        growth_rule: GrowthRule = GrowthRule(),
        now: datetime | None = None,
    ) -> ValidationResult:
        """Run post-refresh checks for empty layers, row count reconciliation, freshness and anomalous growth.

        Row counts are logged, and ``growth_rule`` is evaluated against the counts from earlier validations.
        """
        now = now or datetime.now(UTC)
        tables = self.tables()
        totals = [
            compute_table_totals(df).selectExpr(f"'{name}' AS table_name", "*")
            for name, df in tables.items()
        ]
        counts = materialize(reduce(DataFrame.unionByName, totals))
        row_counts = dict(
            map(tuple, counts.select("table_name", "row_count").collect())
        )
        recent_rows = tables["bronze_raw"].where(
            f"ingest_ts >= {timestamp_literal(now - max_age)}"
        )
        failure_conditions = {
            "a layer is empty": not (
                row_counts["bronze_raw"]
                and row_counts["silver"]
                and row_counts.get(FACT_TABLE)
            ),
            "valid and quarantined rows do not add up to raw": (
                row_counts["bronze_valid"] + row_counts["quarantine"]
                != row_counts["bronze_raw"]
            ),
            "the fact and Silver differ in size": row_counts.get(FACT_TABLE)
            != row_counts["silver"],
            "Gold is older than Silver": not is_current(self.gold, self.silver),
            f"nothing was ingested within {max_age}": recent_rows.isEmpty(),
        }
        problems = [
            problem for problem, failed in failure_conditions.items() if failed
        ] + self._implausible(row_counts, now, growth_rule)
        if problems:
            logger.warning("the refresh left problems: %s", "; ".join(problems))
        return ValidationResult(counts, problems)

    def _implausible(
        self, row_counts: Mapping[str, int], now: datetime, growth_rule: GrowthRule
    ) -> list[str]:
        count_log = Journal(
            self.spark, f"{self.root}/workflow/layer_counts", _COUNT_SCHEMA
        )
        layer_counts = {
            "bronze": row_counts["bronze_raw"],
            "silver": row_counts["silver"],
            "gold": row_counts.get(FACT_TABLE, 0),
        }
        count_log.record(
            {"layer_name": layer, "checked_at": now, "row_count": count}
            for layer, count in layer_counts.items()
        )
        return [
            f"{row.layer_name} grew by {row.rows_added} rows, not by {row.fewest_expected:g} to {row.most_expected:g}"
            for row in check_latest_counts(count_log.read(), growth_rule)
            .where(f"verdict IN ('{TOO_FEW}', '{TOO_MANY}')")
            .collect()
        ]

    def _event_fields(self) -> tuple[Field, ...]:
        return (*self.silver.fields, ROW_NUMBER)


def compute_table_totals(df: DataFrame) -> DataFrame:
    """Compute a table's row count and, for flight tables, the total delay minutes and cancellations."""
    has_flight_columns = "dep_delay_minutes" in df.columns
    return df.agg(
        *aliased_columns(
            row_count="count(*)",
            delay_minutes=(
                "coalesce(sum(dep_delay_minutes), 0)"
                if has_flight_columns
                else "bigint(NULL)"
            ),
            cancelled_flights=(
                f"count_if({IS_CANCELLED})" if has_flight_columns else "bigint(NULL)"
            ),
        )
    )
