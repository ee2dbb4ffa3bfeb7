"""Recover quarantined events by looking up missing airport codes from their airport ids."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from skystrata.functions.numerals import cast_field
from skystrata.functions.sql import aliased_columns
from skystrata.operators.events import IS_USABLE
from skystrata.operators.joins import Lookup, null_safe_join
from skystrata.operators.newest import most_frequent, get_latest_per_key
from skystrata.plans.silver import SilverTable
from skystrata.reports.star import unpivot_airports
from skystrata.runtime.scratch import materialize
from skystrata.runtime.session import run_concurrently
from skystrata.schema import BRONZE_RECENCY_ORDER, MESSAGE_ID, get_fields_by_name
from skystrata.tables.versioned import VersionedTable

_INGEST_KEY = [*MESSAGE_ID, "ingest_ts"]


def build_airport_code_lookup(flights: DataFrame) -> DataFrame:
    """Return the most frequent non-empty ``airport_code`` for each ``airport_id``."""
    return (
        unpivot_airports(flights)
        .where("airport_id IS NOT NULL AND airport_code != ''")
        .groupBy("airport_id", "airport_code")
        .count()
        .groupBy("airport_id")
        .agg(*aliased_columns(airport_code=most_frequent("airport_code", "count")))
    )


def fill_missing_airport_codes(
    events: DataFrame, airport_codes: DataFrame
) -> DataFrame:
    """Fill null origin and destination codes from the corresponding airport ids, leaving other values unchanged."""
    lookup = Lookup(airport_codes, ["airport_id"])
    for code_column in ("origin", "dest"):
        airport_id_expr = cast_field(*get_fields_by_name(f"{code_column}_airport_id"))
        events = (
            lookup.join(
                events.selectExpr("*", f"{airport_id_expr} AS airport_id"), "left"
            )
            .withColumn(code_column, coalesce(code_column, "airport_code"))
            .drop("airport_id", "airport_code")
        )
    return events


def repair_quarantine(
    quarantine: DataFrame,
    airport_codes: DataFrame,
    silver: SilverTable,
    unrepairable_table: VersionedTable,
) -> DataFrame:
    """Merge successfully repaired events into Silver, and overwrite ``unrepairable_table`` with the rest.

    Returns each distinct quarantined row with its codes after repair and an ``outcome``: 'unrepairable', 'merged',
    or 'superseded' if a newer version of the flight took precedence.
    """
    repaired = materialize(
        fill_missing_airport_codes(quarantine.distinct(), airport_codes)
    )
    version_before = silver.version().number
    unrepairable = repaired.where(f"NOT {IS_USABLE}")
    run_concurrently(
        silver.spark,
        lambda: silver.merge_events(repaired),
        lambda: unrepairable_table.replace(unrepairable),
    )

    candidates = silver.flights_of(repaired).select(*silver.key, *BRONZE_RECENCY_ORDER)
    merged_events = null_safe_join(
        get_latest_per_key(candidates, silver.key, BRONZE_RECENCY_ORDER),
        silver.read_changes(since=version_before).select(*silver.key),
        silver.key,
        "semi",
    )
    return repaired.join(
        merged_events.selectExpr(*_INGEST_KEY, "true AS won"), _INGEST_KEY, "left"
    ).selectExpr(
        *_INGEST_KEY,
        "origin AS origin_code",
        "dest AS dest_code",
        f"CASE WHEN won THEN 'merged' WHEN {IS_USABLE} THEN 'superseded' ELSE 'unrepairable' END AS outcome",
    )
