"""Anomaly detection on the daily ingest volume of each carrier's feed.

Counts are square-root transformed, so Poisson noise has a standard deviation of about 0.5 regardless of feed
size. The model uses the median and median absolute deviation (MAD) on that scale, so the outages and spikes it
should flag do not widen its bounds.
"""

from pyspark.sql import DataFrame

from skystrata.functions.sql import column_map
from skystrata.monitoring.quality import compute_feed_volumes
from skystrata.operators.days import fill_missing_dates
from skystrata.runtime.scratch import materialize

_FEED_COLUMN = "op_unique_carrier"
_POISSON_SQRT_STDDEV = 0.5
_MAD_TO_STANDARD_DEVIATION = 1.4826


def flag_implausible_days(events: DataFrame, deviations: float = 3.0) -> DataFrame:
    """Return the fitted bounds and anomaly flags per feed and day, starting from each feed's first day.

    ``volume_verdict`` is 'low', 'high' or 'normal'; a day with no rows is evaluated with a count of zero.
    ``quarantine_high`` is true when the quarantine rate exceeds the upper bound for that day's volume.
    """
    volumes = materialize(compute_feed_volumes(events))
    max_ingest_date = volumes.selectExpr("max(ingest_date)").scalar()
    baselines = column_map(
        expected_rows=_feed_median("raw_rows"),
        expected_share=_feed_median("quarantine_share"),
    )
    margins = column_map(
        rows_margin=_anomaly_margin("raw_rows", "expected_rows", deviations),
        quarantine_margin=_anomaly_margin(
            "quarantine_share * raw_rows", "expected_share * raw_rows", deviations
        ),
    )
    bounds = column_map(
        min_plausible_rows=_shift_on_sqrt_scale("expected_rows", "-rows_margin"),
        max_plausible_rows=_shift_on_sqrt_scale("expected_rows", "rows_margin"),
        # Expect at least one quarantined row so that a few invalid rows on a clean feed are not flagged.
        max_quarantined=_shift_on_sqrt_scale(
            "greatest(expected_share * raw_rows, 1)", "quarantine_margin"
        ),
    )
    return (
        fill_missing_dates(volumes, [_FEED_COLUMN], "ingest_date", max_ingest_date)
        .fillna(0)
        .selectExpr("*", "try_divide(quarantined_rows, raw_rows) AS quarantine_share")
        .withColumns(baselines)
        .withColumns(margins)
        .withColumns(bounds)
        .selectExpr(
            _FEED_COLUMN,
            "ingest_date",
            "raw_rows",
            "expected_rows",
            "min_plausible_rows",
            "max_plausible_rows",
            """CASE
                WHEN raw_rows < min_plausible_rows THEN 'low'
                WHEN raw_rows > max_plausible_rows THEN 'high'
                ELSE 'normal'
            END AS volume_verdict""",
            "quarantined_rows",
            "quarantine_share",
            "expected_share",
            "try_divide(least(max_quarantined, raw_rows), raw_rows) AS max_plausible_share",
            "quarantined_rows > max_quarantined AS quarantine_high",
        )
        .selectExpr("*", "volume_verdict != 'normal' OR quarantine_high AS flagged")
    )


def _feed_median(expr: str) -> str:
    return f"median({expr}) OVER (PARTITION BY {_FEED_COLUMN})"


def _anomaly_margin(count: str, expected: str, deviations: float) -> str:
    mad = _feed_median(f"abs(sqrt({count}) - sqrt({expected}))")
    return f"{deviations} * greatest({_MAD_TO_STANDARD_DEVIATION} * {mad}, {_POISSON_SQRT_STDDEV})"


def _shift_on_sqrt_scale(count: str, margin: str) -> str:
    """Return a SQL expression for ``count`` shifted by ``margin`` on the square-root scale."""
    return f"pow(greatest(sqrt({count}) + {margin}, 0), 2)"
