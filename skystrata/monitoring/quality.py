"""Data quality metrics for Bronze by ingest date (duplicates included) and for Silver by month."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from skystrata.functions.flights import IS_CANCELLED, IS_FLOWN
from skystrata.functions.ratios import percent
from skystrata.functions.sql import comma_separated, aliased_columns, quoted
from skystrata.functions.times import INGEST_DATE, scheduled_date
from skystrata.operators.expectations import (
    IS_VALID,
    PROPOSED_EXPECTATIONS,
    Expectations,
)
from skystrata.schema import DELAY_CAUSES, MESSAGE_ID, SOURCE_FIELDS


def is_unexpected_growth(count: str, previous: str) -> str:
    """Return a SQL predicate for whether a count more than doubled, treating a null or zero previous count as one."""
    return f"({count} > 2 * greatest({previous}, 1))"


def bronze_preview(events: DataFrame, rows: int = 5) -> DataFrame:
    """Return the most recently ingested rows, to confirm that ingestion works.

    The cutoff is computed from ``ingest_ts`` alone, then used as a filter so that Parquet can skip older data.
    """
    cutoff = (
        events.select("ingest_ts")
        .orderBy(desc("ingest_ts"))
        .limit(rows)
        .agg(F.min("ingest_ts"))
    )
    recent = events.where(col("ingest_ts") >= cutoff.scalar())
    return recent.orderBy(*map(desc, ("ingest_ts", *MESSAGE_ID))).limit(rows)


def expectation_metrics(
    events: DataFrame, expectations: Expectations = PROPOSED_EXPECTATIONS
) -> DataFrame:
    """Count passes and failures per day and rule; ``failed_only`` counts rows that fail only that rule."""
    checks = {rule: expectations.met(rule) for rule in expectations.rules}
    failure_count = " + ".join(f"int(NOT {condition})" for condition in checks.values())
    metrics = (f"""struct(
            {quoted(rule)} AS rule_name,
            count_if({condition}) AS passed,
            count_if(NOT {condition}) AS failed,
            count_if(NOT {condition} AND {failure_count} = 1) AS failed_only
        )""" for rule, condition in checks.items())
    return _unpivot_daily_metrics(events, metrics)


def compute_feed_volumes(events: DataFrame) -> DataFrame:
    """Count total and quarantined rows per carrier and day. Rows with a null carrier form their own group."""
    feeds = events.groupBy(
        "op_unique_carrier", *aliased_columns(ingest_date=INGEST_DATE)
    )
    return feeds.agg(
        *aliased_columns(
            raw_rows="count(*)", quarantined_rows=f"count_if(NOT {IS_VALID})"
        )
    )


def quarantine_growth(events: DataFrame) -> DataFrame:
    """Track daily quarantine counts per carrier and flag spikes, to identify broken feeds."""
    carrier_window = "OVER (PARTITION BY op_unique_carrier ORDER BY ingest_date)"
    is_spike = is_unexpected_growth("quarantined_rows", "previous_quarantined")
    return (
        compute_feed_volumes(events)
        .selectExpr(
            "*",
            f"sum(quarantined_rows) {carrier_window} AS quarantine_total",
            f"lag(quarantined_rows) {carrier_window} AS previous_quarantined",
        )
        .selectExpr(
            "*", f"previous_quarantined IS NOT NULL AND {is_spike} AS unexpected_growth"
        )
    )


def null_growth_profile(events: DataFrame) -> DataFrame:
    """Count null and empty values per day and source field, alongside the previous ingest date's null rate."""
    profiles = (f"""struct(
            '{field.bronze}' AS column_name,
            count(*) AS row_count,
            count(*) - count({field.bronze}) AS null_rows,
            count_if({field.bronze} = '') AS empty_rows
        )""" for field in SOURCE_FIELDS)
    return (
        _unpivot_daily_metrics(events, profiles)
        .selectExpr("*", f"{percent('null_rows', 'row_count')} AS null_pct")
        .selectExpr(
            "*",
            "lag(null_pct) OVER (PARTITION BY column_name ORDER BY ingest_date) AS previous_null_pct",
        )
    )


def silver_value_audit(flights: DataFrame, year: int) -> DataFrame:
    """Count correctly typed flights that violate business rules, per month and rule.

    Bronze's expectations are only structural, so these flights reach the reports. Nothing is filtered here.
    """
    date = scheduled_date(year)
    causes = DELAY_CAUSES.values()
    attributed_minutes = " + ".join(f"coalesce({minutes}, 0L)" for minutes in causes)
    airport_pattern = quoted(r"^[A-Z0-9]{3}\z")
    violations = {
        "real_date": f"{date} IS NULL",
        "weekday_matches_date": f"weekday({date}) + 1 != coalesce(day_of_week, 0)",
        "well_formed_airports": f"NOT (origin_code RLIKE {airport_pattern} AND dest_code RLIKE {airport_pattern})",
        "flown_or_cancelled": f"({IS_FLOWN} OR {IS_CANCELLED}) IS NOT TRUE",
        "delay_known_if_flown": f"{IS_FLOWN} AND dep_delay_minutes IS NULL",
        "no_delay_if_cancelled": f"{IS_CANCELLED} AND dep_delay_minutes IS NOT NULL",
        "delay_within_a_day": "dep_delay_minutes < 0 OR dep_delay_minutes >= 24 * 60",
        "causes_add_up": f"coalesce({comma_separated(causes)}) IS NOT NULL AND {attributed_minutes} != arr_delay_minutes",
    }
    counts = {rule: f"count_if({condition})" for rule, condition in violations.items()}
    return (
        flights.groupBy("month_num")
        .agg(*aliased_columns(flights="count(*)", **counts))
        .unpivot(["month_num", "flights"], list(counts), "rule_name", "failed")
        .selectExpr("month_num", "rule_name", "flights - failed AS passed", "failed")
    )


def _unpivot_daily_metrics(events: DataFrame, structs: Iterable[str]) -> DataFrame:
    """Aggregate by ingest date first, then unpivot to one row per day and metric struct."""
    return (
        events.groupBy(*aliased_columns(ingest_date=INGEST_DATE))
        .agg(*aliased_columns(figures=f"array({comma_separated(structs)})"))
        .selectExpr("ingest_date", "inline_outer(figures)")
    )
