"""Bronze: capture every message, then route it to the valid table or to quarantine."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from skystrata.functions.sql import aliased_columns
from skystrata.operators.events import parse_messages
from skystrata.operators.expectations import BRONZE_EXPECTATIONS, Expectations
from skystrata.operators.joins import Lookup
from skystrata.runtime.session import run_concurrently
from skystrata.runtime.streams import process_available_batches
from skystrata.schema import BIGINT, EVENT_FIELDS, TEXT, TIMESTAMP, Field, build_schema
from skystrata.tables.append import AppendTable, Journal
from skystrata.tables.versioned import TableSet, VersionedTable

ALL_RULES = "all_rules"
_METRIC_SCHEMA = build_schema(
    batch_name=TEXT, rule_name=TEXT, passed=BIGINT, failed=BIGINT
)


class ReconciliationError(Exception):
    """Raised when row counts or contents fail a reconciliation check."""


def capture(messages: DataFrame, fields: Sequence[Field] = EVENT_FIELDS) -> DataFrame:
    """Parse messages into rows with the columns of both Bronze schemas. No messages are dropped."""
    return parse_messages(messages, fields).selectExpr(
        "*",
        "current_timestamp() AS ingest_ts",
        "if(readable, NULL, payload) AS corrupt_record",
    )


def ingest(messages: DataFrame, bronze: AppendTable, checkpoint: str) -> None:
    """Append the stream's new messages to Bronze, writing each delivery exactly once."""
    process_available_batches(capture(messages), checkpoint, bronze.append)


def resume_ingestion(
    open_stream: Callable[[], DataFrame], bronze: AppendTable, checkpoint: str
) -> None:
    """Resume ingestion after the highest offsets in a Bronze table that was loaded without this checkpoint.

    The source is opened first, so nothing is written if it is unreachable.
    """
    messages = open_stream()
    offsets = ResumeOffsets(bronze.spark, f"{checkpoint}/positions")
    offsets.take_from(bronze)
    ingest(offsets.skip_captured(messages), bronze, f"{checkpoint}/stream")


class ResumeOffsets:
    """The highest offset per partition ingested into Bronze before the current stream started."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path)

    def take_from(self, bronze: AppendTable) -> None:
        """Save the offsets only once. Recomputing them after a partial run would skip out-of-order messages."""
        if not self._table.version().number:
            self._table.replace(
                bronze.read()
                .groupBy("eh_partition_id")
                .agg(*aliased_columns(last_offset="max(eh_offset)"))
            )

    def skip_captured(self, messages: DataFrame) -> DataFrame:
        """Keep messages after their partition's saved offset. Partitions without one are not filtered."""
        if not self._table.version().number:
            return messages
        joined_df = Lookup(self._table.read(), ["eh_partition_id"]).join(
            messages, "left"
        )
        return joined_df.where("last_offset IS NULL OR eh_offset > last_offset").drop(
            "last_offset"
        )


class QuarantineRouter:
    """Routes Bronze rows to the valid or quarantine table and records per-batch metrics."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        valid_schema: StructType | None = None,
        expectations: Expectations = BRONZE_EXPECTATIONS,
    ):
        quarantine_schema = build_schema(
            schema, quarantine_reason=TEXT, quarantine_ts=TIMESTAMP
        )
        self.valid = AppendTable(spark, f"{path}/valid", valid_schema or schema)
        self.quarantine = AppendTable(spark, f"{path}/quarantine", quarantine_schema)
        self.metrics = Journal(spark, f"{path}/expectation_metrics", _METRIC_SCHEMA)
        self._expectations = expectations
        self._adoptions = TableSet(spark, f"{path}/adopted_expectations")
        self._enforce_adopted()

    def adopt(self, expectations: Expectations) -> None:
        """Quarantine previously valid rows that fail ``expectations``, and apply these rules to future batches too.

        The new quarantine reason replaces the previous one. This operation is idempotent.
        """
        saved_rules = self._adoptions.version().notes.get("rules", {})
        if expectations.rules.items() <= self._expectations.rules.items():
            return
        if conflicts := [
            name
            for name, rule in self._expectations.rules.items()
            if expectations.rules.get(name, rule) != rule
        ]:
            raise ValueError(
                f"the expectations {conflicts} exist with another condition"
            )
        batch_name = (
            f"withdrawn-{uuid.uuid5(uuid.NAMESPACE_OID, expectations.all_met())}"
        )
        with self._adoptions.release(
            rules=saved_rules | dict(expectations.rules), reason=expectations.reason
        ):
            invalid_df = expectations.quarantined(self.valid.read())
            aligned_df = (
                self.quarantine.read()
                .limit(0)
                .unionByName(invalid_df, allowMissingColumns=True)
            )
            self.quarantine.append(aligned_df, batch_name)
        self._enforce_adopted()

    def route_stream(self, bronze_df: DataFrame, checkpoint: str) -> None:
        process_available_batches(bronze_df, checkpoint, self.route_batch)

    def route_batch(self, df: DataFrame, batch_name: str) -> None:
        """Write each row to exactly one table, and record pass and fail counts per rule.

        Raises ``ReconciliationError`` if the written row counts do not match the observed counts.
        """
        expectations = self._expectations
        observation = Observation()
        checks = {rule: expectations.met(rule) for rule in expectations.rules}
        checks[ALL_RULES] = expectations.all_met()
        count_exprs = {
            rule: f"array(count_if({check}), count_if(NOT {check}))"
            for rule, check in checks.items()
        }
        quarantined_df = expectations.quarantined(
            df.observe(observation, *aliased_columns(**count_exprs))
        )
        written_counts = run_concurrently(
            self.valid.spark,
            lambda: self.valid.append(expectations.valid(df), batch_name).count(),
            lambda: self.quarantine.append(quarantined_df, batch_name).count(),
        )
        counts = observation.get
        if written_counts != list(counts[ALL_RULES]):
            raise ReconciliationError(
                f"batch {batch_name}: valid and quarantine hold {written_counts} rows, not {counts[ALL_RULES]}"
            )
        metrics = (
            {
                "batch_name": batch_name,
                "rule_name": rule,
                "passed": passed,
                "failed": failed,
            }
            for rule, (passed, failed) in counts.items()
        )
        self.metrics.record(metrics, batch_name)

    def read(self) -> DataFrame:
        """Return the union of the valid and quarantine tables, with each row's table in ``routed_to``."""
        valid_df = self.valid.read().withColumn("routed_to", lit("valid"))
        quarantined_df = self.quarantine.read().withColumn(
            "routed_to", lit("quarantine")
        )
        return valid_df.unionByName(quarantined_df, allowMissingColumns=True)

    def _enforce_adopted(self) -> None:
        if metadata := self._adoptions.version().notes:
            self.valid.retained = Expectations(**metadata).all_met()
            self._expectations = Expectations(
                {**self._expectations.rules, **metadata["rules"]}, metadata["reason"]
            )
