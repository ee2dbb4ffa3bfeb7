"""The Gold star schema: the fact table, its three dimensions and the daily route mart."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from skystrata.functions.flights import FLOWN_DELAY, IS_CANCELLED
from skystrata.functions.ratios import to_wide_decimal
from skystrata.functions.sql import comma_separated, aliased_columns
from skystrata.functions.times import day_name
from skystrata.operators.joins import Lookup
from skystrata.operators.newest import most_frequent
from skystrata.schema import FACT_COLUMNS, LINEAGE_COLUMNS, ROUTE_KEY, SILVER_SCHEMA

FACT_TABLE = "fact_flights"
DATE_KEY = ("month_num", "day_of_month")
ROUTE_DAY_KEY = (*ROUTE_KEY, *DATE_KEY)

_AIRPORT_COLUMNS = [
    f"{side}_{suffix}"
    for side in ("origin", "dest")
    for suffix in ("code", "airport_id", "city_name")
]
# Columns the airport dimension needs in addition to the fact columns.
AIRPORT_DETAIL_COLUMNS = (
    *(name for name in _AIRPORT_COLUMNS if name not in ROUTE_KEY),
    *LINEAGE_COLUMNS,
)


def fact_flights(flights: DataFrame) -> DataFrame:
    """Build the fact table from the reporting columns and any columns added to Silver by schema evolution."""
    evolved_columns = [
        name for name in flights.columns if name not in SILVER_SCHEMA.names
    ]
    return flights.selectExpr(*FACT_COLUMNS, *evolved_columns)


def dim_carrier(flights: DataFrame) -> DataFrame:
    """Build the carrier dimension from the distinct non-null carrier codes."""
    return flights.select("carrier_code").dropna().distinct()


def unpivot_airports(flights: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Unpivot each flight's origin and destination into ``airport_code``, ``airport_id`` and ``city_name``."""
    return flights.selectExpr(
        f"stack(2, {comma_separated(_AIRPORT_COLUMNS)}) AS (airport_code, airport_id, city_name)",
        *passthrough_columns,
    )


def dim_airport(flights: DataFrame) -> DataFrame:
    """Build the airport dimension with the latest non-null ID and non-empty city name for each code."""
    # max() over a struct would sort all flights. Packing time and offset into one number allows hash aggregation.
    time_and_offset = (
        f"{to_wide_decimal('unix_micros(eh_enqueued_time)')} * {2**64} + eh_offset"
    )
    recency = f"struct(max(eh_enqueued_time), eh_partition_id, max({time_and_offset}))"
    routes = flights.groupBy(*_AIRPORT_COLUMNS, "eh_partition_id").agg(
        *aliased_columns(recency=recency)
    )
    latest_aggs = aliased_columns(
        airport_id="max_by(airport_id, struct(recency, airport_id)) FILTER (WHERE airport_id IS NOT NULL)",
        city_name="max_by(city_name, struct(recency, city_name)) FILTER (WHERE city_name != '')",
    )
    return unpivot_airports(routes, "recency").groupBy("airport_code").agg(*latest_aggs)


def dim_date(flights: DataFrame) -> DataFrame:
    """Build the date dimension with the most frequent weekday for each month and day that has flights.

    Flights have no year, so the weekday cannot be derived and invalid dates are retained.
    """
    return (
        flights.where("day_of_month IS NOT NULL")
        .groupBy(
            *DATE_KEY,
            *aliased_columns(
                weekday="if(day_of_week BETWEEN 1 AND 7, day_of_week, NULL)"
            ),
        )
        .count()
        .groupBy(*DATE_KEY)
        .agg(*aliased_columns(day_of_week=most_frequent("weekday", "count")))
        .selectExpr("*", f"{day_name('day_of_week')} AS day_name")
    )


DIMENSIONS = {
    builder.__name__: builder for builder in (dim_carrier, dim_airport, dim_date)
}


def denormalize_flights(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Join the fact table to its dimensions to add ``origin_city``, ``dest_city`` and ``day_name``."""
    city_lookup = Lookup(
        tables["dim_airport"].select("airport_code", "city_name"), ["airport_code"]
    )
    flights = tables[FACT_TABLE]
    for side in ("origin", "dest"):
        flights = city_lookup.join(flights, "left", on=[f"{side}_code"])
        flights = flights.withColumnRenamed("city_name", f"{side}_city")
    return Lookup(tables["dim_date"].select(*DATE_KEY, "day_name"), DATE_KEY).join(
        flights, "left"
    )


def daily_route_totals(flights: DataFrame) -> DataFrame:
    """Aggregate flight counts, cancellations and flown flights' delay minutes by route and day."""
    return flights.groupBy(*ROUTE_DAY_KEY).agg(
        *aliased_columns(
            flights="count(*)",
            cancelled_flights=f"count_if({IS_CANCELLED})",
            delay_minutes=f"coalesce(sum({FLOWN_DELAY}), 0)",
        )
    )
