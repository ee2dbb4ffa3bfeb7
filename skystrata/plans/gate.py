"""Schema drift gate: only messages enqueued before the first day with breaking drift are merged into Silver."""

import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, time
from functools import partial

from pyspark.sql import DataFrame

from skystrata.functions.sql import aliased_columns
from skystrata.functions.times import timestamp_literal
from skystrata.monitoring import drift
from skystrata.operators.events import parse_flight_messages
from skystrata.plans.evolution import remap_fields, require_same_schema
from skystrata.plans.gold import is_current, refresh_star
from skystrata.plans.silver import SilverTable
from skystrata.runtime.scratch import materialize, materialize_with_metrics
from skystrata.runtime.session import run_concurrently
from skystrata.schema import MESSAGE_SCHEMA, RECENCY_ORDER, Field
from skystrata.tables.append import AppendTable
from skystrata.tables.keyed import MergeReport
from skystrata.tables.versioned import TableSet

_DRIFT_COLUMNS = ["enqueue_date", "new_fields", "missing_fields", "retyped_fields"]

logger = logging.getLogger(__name__)


class SchemaDriftGate:
    """Stateful schema drift check. Each run reads only new messages, and unresolved drift stays blocking across runs.

    ``records`` holds the tables 'observed_schema', 'verdicts' and 'alerts', with a few rows per day. The first
    replay adds 'replays', which records whether each re-evaluated day was ``released``.
    """

    def __init__(self, silver: SilverTable, path: str):
        self.records = TableSet(silver.spark, path)
        self._silver = silver
        self._held = AppendTable(silver.spark, f"{path}/held", MESSAGE_SCHEMA)

    @property
    def held_from(self) -> date | None:
        """The earliest date with unresolved breaking drift, if any."""
        iso_date = self.records.version().notes.get("held_from")
        return iso_date and date.fromisoformat(iso_date)

    def held_messages(self) -> DataFrame:
        return self._held.read().where(_enqueued_since(self.held_from))

    def admit(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Check a batch against the schema history; merge messages before the first breaking day and hold the rest.

        Retrying the last batch with the same ``batch_name`` is a no-op. A message redelivered in a later batch
        is counted again in its day's metrics, but does not change any flight.
        """
        if batch_name and self.records.version().notes.get("last_batch") == batch_name:
            return
        daily_schemas = self._with_earlier(
            drift.compute_daily_schema(messages, self._silver.fields)
        )
        verdicts, first_breaking_day = _classify_drift(daily_schemas)
        held_from = min(
            filter(None, [self.held_from, first_breaking_day]), default=None
        )
        if held_from:
            logger.warning(
                "breaking drift; holding back all messages enqueued from %s on",
                held_from,
            )
        is_held = _enqueued_since(held_from)
        run_concurrently(
            self._silver.spark,
            lambda: self._held.append(messages.where(is_held), batch_name),
            lambda: self._silver.merge_messages(messages.where(f"NOT ({is_held})")),
        )
        self._record(daily_schemas, verdicts, held_from, last_batch=batch_name)

    def replay(
        self,
        renames: Mapping[str, str],
        value_mappings: Mapping[str, Mapping[str, str]],
        gold: TableSet,
    ) -> MergeReport:
        """Update Silver's field mapping, re-evaluate the held days, and merge those before the first that still breaks.

        Previously merged flights are not reprocessed. The merge runs first as a single commit, so a run that
        fails at any point is safe to retry. Gold is refreshed last.
        """
        fields = remap_fields(self._silver.fields, renames, value_mappings)
        require_same_schema(self._silver, fields)
        report = (
            self._release(fields)
            if self.held_from
            else MergeReport(version_before=self._silver.version().number)
        )
        if fields != self._silver.fields:
            self._silver.set_fields(fields)
        if not is_current(gold, self._silver):
            refresh_star(self._silver, gold)
        return report

    def _release(self, fields: Sequence[Field]) -> MergeReport:
        held = self.held_messages()
        was_held = f"enqueue_date >= DATE '{self.held_from}'"
        daily_schemas = self._with_earlier(
            drift.compute_daily_schema(held, fields), f"NOT {was_held}"
        )
        verdicts, held_from = _classify_drift(daily_schemas)
        report = self._silver.merge(
            parse_flight_messages(
                held.where(f"NOT ({_enqueued_since(held_from)})"), fields
            ),
            RECENCY_ORDER,
        )
        replay_columns = aliased_columns(
            released="propagated", replayed_at="current_timestamp()"
        )
        self._record(
            daily_schemas,
            verdicts,
            held_from,
            verdicts.where(was_held).select("enqueue_date", *replay_columns),
        )
        return report

    def _with_earlier(
        self, daily_schemas: DataFrame, history_filter: str = "true"
    ) -> DataFrame:
        if (history := self.records.read().get("observed_schema")) is not None:
            daily_schemas = drift.merge_daily_schemas(
                history.where(history_filter), daily_schemas
            )
        return materialize(daily_schemas)

    def _record(
        self,
        daily_schemas: DataFrame,
        verdicts: DataFrame,
        held_from: date | None,
        replays: DataFrame | None = None,
        **metadata: object,
    ) -> None:
        """Overwrite the schemas and verdicts, and append new alerts and replays."""
        tables = self.records.read()
        if held_from:
            verdicts = verdicts.withColumn(
                "propagated", verdicts.enqueue_date < held_from
            )
        alerts = verdicts.where(f"verdict != '{drift.NO_DRIFT}'").selectExpr(
            "*", "current_timestamp() AS raised_at"
        )
        if "alerts" in tables:
            alerts = alerts.join(tables["alerts"], _DRIFT_COLUMNS, "anti")
        for name, new_rows in {"alerts": alerts, "replays": replays}.items():
            if new_rows is not None:
                tables[name] = (
                    tables[name].unionByName(new_rows) if name in tables else new_rows
                )
        tables |= {"observed_schema": daily_schemas, "verdicts": verdicts}
        metadata = (
            self.records.version().notes
            | metadata
            | {"held_from": held_from and held_from.isoformat()}
        )
        with self.records.release(**metadata) as write:
            run_concurrently(
                self.records.spark,
                *(partial(write, name, df) for name, df in tables.items()),
            )


def _classify_drift(daily_schemas: DataFrame) -> tuple[DataFrame, date | None]:
    """Return the daily drift verdicts and the first date with breaking drift, if any."""
    first_breaking_expr = (
        f"string(min(if(verdict = '{drift.BREAKING}', enqueue_date, NULL)))"
    )
    verdicts, metrics = materialize_with_metrics(
        drift.classify_daily_drift(daily_schemas), day=first_breaking_expr
    )
    return verdicts, metrics["day"] and date.fromisoformat(metrics["day"])


def _enqueued_since(day: date | None) -> str:
    """Build a filter for messages enqueued on or after ``day``, using the raw timestamp to allow Parquet pushdown."""
    return (
        f"eh_enqueued_time >= {timestamp_literal(datetime.combine(day, time(), UTC))}"
        if day
        else "false"
    )
