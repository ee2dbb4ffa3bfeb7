"""Five daily pipeline health checks for operators."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from skystrata.functions.sql import comma_separated, aliased_columns
from skystrata.functions.times import INGEST_DATE, utc_date
from skystrata.monitoring.quality import is_unexpected_growth
from skystrata.monitoring.runs import is_success_of
from skystrata.operators.events import select_usable_flights
from skystrata.operators.expectations import IS_VALID
from skystrata.schema import BUSINESS_KEY, GOLD_TASK, KEY_FIELDS, SILVER_TASK, TASKS
from skystrata.tables.versioned import VersionedTable

# SQL conditions on the end-of-day state. A condition that is null because of missing data counts as a failure.
CHECKS = {
    "run_ok": "completed_on <= check_date",
    "counts_ok": "bronze_rows > 0 AND flight_rows > 0",
    "fresh_ok": "new_rows > 0",
    "quarantine_ok": f"NOT {is_unexpected_growth('quarantined_rows', 'quarantined_day_before')}",
    "order_ok": "gold_started >= silver_ended",
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class HealthStatus:
    """Health check result for the latest day; ``check_date`` is ``None`` if no task has ever run."""

    check_date: date | None
    failed_checks: list[str]

    @property
    def healthy(self) -> bool:
        return not self.failed_checks


def run_health_check(
    events: DataFrame, task_runs: DataFrame, report: VersionedTable
) -> HealthStatus:
    """Write the health report and return the status of the latest day."""
    version = report.replace(compute_daily_health(events, task_runs))
    latest = report.read(version).orderBy(desc("check_date")).first()
    health = (
        HealthStatus(latest.check_date, latest.failed_checks)
        if latest
        else HealthStatus(None, ["run_ok"])
    )
    if not health.healthy:
        logger.warning(
            "failed checks on %s: %s",
            health.check_date,
            ", ".join(health.failed_checks),
        )
    return health


def compute_daily_health(events: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Evaluate the health checks as of the end of each day on which a task started.

    The checks verify that the last run succeeded, the layers are non-empty, Bronze received rows, quarantine did not
    spike, and Gold was refreshed after Silver. ``failed_checks`` lists the ones that failed.
    """
    check_exprs = [
        f"({condition}) IS TRUE AS {name}" for name, condition in CHECKS.items()
    ]
    failures = comma_separated(f"if({name}, NULL, '{name}')" for name in CHECKS)
    return (
        _state_at_end_of_day(events, task_runs)
        .where("tasks_started > 0")
        .join(_completed_runs(task_runs), "run_id", "left")
        .selectExpr(
            "check_date", "bronze_rows", "flight_rows", "quarantined_rows", *check_exprs
        )
        .selectExpr(
            "*",
            f"{' AND '.join(CHECKS)} AS healthy",
            f"array_compact(array({failures})) AS failed_checks",
        )
    )


def _state_at_end_of_day(events: DataFrame, task_runs: DataFrame) -> DataFrame:
    """Return the end-of-day state for each day with activity. The unpartitioned window sees only one row per day."""
    date_window = "OVER (ORDER BY check_date)"
    is_consecutive_day = f"lag(check_date) {date_window} = check_date - 1"
    return _daily_activity(events, task_runs).selectExpr(
        "check_date",
        "tasks_started",
        "new_rows",
        "quarantined_rows",
        f"sum(new_rows) {date_window} AS bronze_rows",
        f"sum(new_flights) {date_window} AS flight_rows",
        f"if({is_consecutive_day}, lag(quarantined_rows) {date_window}, 0) AS quarantined_day_before",
        f"(max(last_task) {date_window}).run_id AS run_id",
        f"max(gold_started) {date_window} AS gold_started",
        f"max(silver_ended) {date_window} AS silver_ended",
    )


def _daily_activity(events: DataFrame, task_runs: DataFrame) -> DataFrame:
    def aggregate_by_day(
        df: DataFrame, date_expr: str, **aggregations: str
    ) -> DataFrame:
        return df.groupBy(*aliased_columns(check_date=date_expr)).agg(
            *aliased_columns(**aggregations)
        )

    flights = select_usable_flights(events, KEY_FIELDS, keep=["ingest_ts"])
    first_seen = flights.groupBy(*BUSINESS_KEY).agg(
        *aliased_columns(ingest_ts="min(ingest_ts)")
    )
    daily_metrics = [
        aggregate_by_day(
            events,
            INGEST_DATE,
            new_rows="count(*)",
            quarantined_rows=f"count_if(NOT {IS_VALID})",
        ),
        aggregate_by_day(first_seen, INGEST_DATE, new_flights="count(*)"),
        aggregate_by_day(task_runs, utc_date("started_at"), tasks_started="count(*)"),
        aggregate_by_day(
            task_runs.where("ended_at IS NOT NULL"),
            utc_date("ended_at"),
            last_task="max(struct(ended_at, task_run_id, run_id))",
            gold_started=f"max(started_at) FILTER (WHERE {is_success_of(GOLD_TASK)})",
            silver_ended=f"max(ended_at) FILTER (WHERE {is_success_of(SILVER_TASK)})",
        ),
    ]
    return reduce(
        lambda left, right: left.join(right, "check_date", "full"), daily_metrics
    ).fillna(0)


def _completed_runs(task_runs: DataFrame) -> DataFrame:
    """Return the runs in which every task succeeded, with their completion date."""
    first_successes = {
        task: f"min(ended_at) FILTER (WHERE {is_success_of(task)})" for task in TASKS
    }
    completed = (
        task_runs.groupBy("run_id").agg(*aliased_columns(**first_successes)).dropna()
    )
    return completed.selectExpr(
        "run_id", f"{utc_date(f'greatest({comma_separated(TASKS)})')} AS completed_on"
    )
