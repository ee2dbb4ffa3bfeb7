"""Volume anomaly detection: compare each layer's growth with its baseline to catch unusually small or large feeds."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame

from skystrata.functions.sql import column_map, aliased_columns
from skystrata.functions.times import to_micros
from skystrata.monitoring.runs import is_success_of
from skystrata.operators.events import select_usable_flights
from skystrata.operators.ordered import OrderedGroups, running_sum
from skystrata.runtime.scratch import materialize
from skystrata.schema import BUSINESS_KEY, GOLD_TASK, KEY_FIELDS, SILVER_TASK

EMPTY = "empty"
NO_HISTORY = "no_history"
TOO_FEW = "too_few"
TOO_MANY = "too_many"
PLAUSIBLE = "plausible"

# Sentinel timestamps in microseconds. _START marks Silver's initial load, and _BEFORE_START precedes all data.
_START = f"{-(2**62)}L"
_BEFORE_START = f"{-(2**62) - 1}L"
_CHECK_COLUMNS = ("run_id", "layer_name", "checked_at")


@dataclass(frozen=True)
class GrowthRule:
    """Row growth within the last ``span`` should lie between ``low`` and ``high`` times the baseline.

    The baseline is the median growth over the preceding ``earlier_spans`` spans, counting only positive growth.
    """

    span: timedelta = timedelta(hours=24)
    earlier_spans: int = 7
    low: float = 0.5
    high: float = 2.0

    def instants(self, checks: DataFrame) -> DataFrame:
        """Explode each check into one row per lookback timestamp ``at``, which is ``back`` spans before the check."""
        lookbacks = checks.selectExpr(
            "*", f"explode(sequence(0, {self.earlier_spans + 1})) AS back"
        )
        return lookbacks.selectExpr(
            "*", f"unix_micros(checked_at) - back * {to_micros(self.span)}L AS at"
        )

    def judge(self, sizes: DataFrame) -> DataFrame:
        """Return each check's verdict and expected range, given the ``size`` at its ``instants`` (null if unknown)."""
        growth = "size - lead(size) OVER (PARTITION BY run_id, layer_name ORDER BY back) AS growth"
        aggregations = aliased_columns(
            row_count="max(size) FILTER (WHERE back = 0)",
            rows_added="max(growth) FILTER (WHERE back = 0)",
            usual_added="median(growth) FILTER (WHERE back > 0 AND growth > 0)",
        )
        verdict = f"""CASE
            WHEN row_count = 0 THEN '{EMPTY}'
            WHEN usual_added IS NULL THEN '{NO_HISTORY}'
            WHEN rows_added < fewest_expected THEN '{TOO_FEW}'
            WHEN rows_added > most_expected THEN '{TOO_MANY}'
            ELSE '{PLAUSIBLE}'
        END AS verdict"""
        bounds = column_map(
            fewest_expected=f"usual_added * {self.low}D",
            most_expected=f"usual_added * {self.high}D",
        )
        growth_metrics = (
            sizes.selectExpr("*", growth).groupBy(*_CHECK_COLUMNS).agg(*aggregations)
        )
        return growth_metrics.withColumns(bounds).selectExpr("*", verdict)


def check_counts_after_runs(
    task_runs: DataFrame,
    events: DataFrame,
    initial_flights: DataFrame,
    rule: GrowthRule = GrowthRule(),
) -> DataFrame:
    """Check Bronze, Silver and Gold growth at the end of every run, reconstructing row counts from the run log.

    ``initial_flights`` is Silver's initial load. A successful task syncs its layer with the upstream layer as of the
    task's start, so each lookup reduces to a point-in-time count of what had reached Bronze.
    """
    runs = (
        task_runs.groupBy("run_id")
        .agg(*aliased_columns(checked_at="max(ended_at)"))
        .where("checked_at IS NOT NULL")
    )
    lookups = rule.instants(
        runs.selectExpr("*", "explode(array('bronze', 'silver', 'gold')) AS layer_name")
    )
    lookups = _rewind_to_last_successful_start(
        GOLD_TASK, task_runs, lookups, "layer_name = 'gold'", otherwise=_BEFORE_START
    )
    lookups = _rewind_to_last_successful_start(
        SILVER_TASK,
        task_runs,
        lookups,
        "layer_name != 'bronze'",
        f"least(at, {_START})",
    )

    ingest_micros = "unix_micros(ingest_ts) AS at"
    flight_events = select_usable_flights(
        events, KEY_FIELDS, keep=["ingest_ts"]
    ).selectExpr(*BUSINESS_KEY, ingest_micros)
    flights = flight_events.union(
        initial_flights.selectExpr(*BUSINESS_KEY, _START)
    ).groupBy(*BUSINESS_KEY)
    new_flights = flights.agg(*aliased_columns(at="min(at)")).selectExpr(
        "true AS of_flights", "at"
    )
    ingest_counts = (
        new_flights.union(events.selectExpr("false", ingest_micros))
        .groupBy("of_flights", "at")
        .count()
    )

    keyed_lookups = lookups.selectExpr("*", "layer_name != 'bronze' AS of_flights")
    # Ingest counts have a null run_id, so they sort before lookups with the same timestamp.
    timeline = materialize(
        ingest_counts.unionByName(keyed_lookups, allowMissingColumns=True)
    )
    sizes = OrderedGroups.of(
        timeline, ["of_flights"], ["at", *_CHECK_COLUMNS, "back"]
    ).scan(size=running_sum("count"))
    return rule.judge(sizes.rows().where("run_id IS NOT NULL"))


def check_latest_counts(
    counts: DataFrame, rule: GrowthRule = GrowthRule()
) -> DataFrame:
    """Check each layer's latest count using only a log of ``layer_name``, ``checked_at`` and ``row_count``."""
    latest = counts.groupBy("layer_name").agg(
        *aliased_columns(checked_at="max(checked_at)", run_id="count(*)")
    )
    entries = counts.selectExpr(
        "layer_name", "unix_micros(checked_at) AS at", "row_count"
    )
    size = "last(row_count) IGNORE NULLS OVER (PARTITION BY layer_name ORDER BY at) AS size"
    timeline = entries.unionByName(
        rule.instants(latest), allowMissingColumns=True
    ).selectExpr("*", size)
    return rule.judge(timeline.where("back IS NOT NULL").drop("row_count"))


def _rewind_to_last_successful_start(
    task: str, task_runs: DataFrame, lookups: DataFrame, condition: str, otherwise: str
) -> DataFrame:
    """Where ``condition`` holds, set ``at`` to the latest start of a successful attempt that had ended by then."""
    successes = task_runs.where(is_success_of(task))
    completions = successes.selectExpr(
        "unix_micros(ended_at) AS at", "unix_micros(started_at) AS started"
    )
    adjusted_time = column_map(
        at=f"if({condition}, coalesce(max(started) OVER (ORDER BY at), {otherwise}), at)"
    )
    timeline = lookups.unionByName(completions, allowMissingColumns=True).withColumns(
        adjusted_time
    )
    return timeline.where("run_id IS NOT NULL").drop("started")
