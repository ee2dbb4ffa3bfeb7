"""Additive figures of flights. Reports that need no others take either flights or finer tallies of them."""

from pyspark.sql import DataFrame

from skystrata.functions.flights import FLOWN_DELAY, IS_CANCELLED, IS_FLOWN, IS_ON_TIME
from skystrata.functions.ratios import ratio_in_hundredths, rounded_percent
from skystrata.functions.sql import aliased_columns

# The mean delay of a tally's flown flights, as a whole number of hundredths and in minutes.
MEAN_HUNDREDTHS = ratio_in_hundredths("delay_minutes", "known_delays")
MEAN_DELAY = f"({MEAN_HUNDREDTHS} / 100)"
CANCELLATION_RATE = rounded_percent("cancelled_flights", "flights")

_METRICS = {
    "flights": "count(*)",
    "flown_flights": f"count_if({IS_FLOWN})",
    "cancelled_flights": f"count_if({IS_CANCELLED})",
    "on_time_flights": f"count_if({IS_ON_TIME})",
    "known_delays": f"count({FLOWN_DELAY})",
    "delay_minutes": f"sum({FLOWN_DELAY})",
}


def aggregate_metrics(rows: DataFrame, *by: str, **more_figures: str) -> DataFrame:
    """The figures per group. Those that the caller does not use are not computed, and their columns not read."""
    is_tallied = set(_METRICS) <= set(rows.columns)
    figures = {name: f"sum({name})" for name in _METRICS} if is_tallied else _METRICS
    return rows.groupBy(*by).agg(*aliased_columns(**figures, **more_figures))
