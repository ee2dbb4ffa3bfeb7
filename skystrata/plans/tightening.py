"""Add Bronze expectations and apply them retroactively to data that is already loaded."""

from pyspark.sql import DataFrame

from skystrata.functions.sql import comma_separated
from skystrata.operators.events import select_usable_flights
from skystrata.operators.expectations import Expectations
from skystrata.operators.joins import Lookup, null_safe_join
from skystrata.operators.newest import get_latest_per_key
from skystrata.plans.bronze import QuarantineRouter
from skystrata.plans.gold import is_current, refresh_star
from skystrata.plans.silver import SilverTable
from skystrata.runtime.scratch import materialize
from skystrata.schema import BRONZE_LINEAGE_COLUMNS, BRONZE_RECENCY_ORDER, RECENCY_ORDER
from skystrata.tables.versioned import TableSet

KEPT = "kept"
REVERTED = "reverted"
REMOVED = "removed"


def enforce_new_expectations(
    expectations: Expectations,
    router: QuarantineRouter,
    silver: SilverTable,
    gold: TableSet,
) -> DataFrame:
    """Quarantine previously valid rows that fail ``expectations``, and retract them from Silver and then Gold.

    Returns each affected flight's key, its failing row count as ``withdrawn_events``, and the ``outcome`` for its
    stored row: 'kept', 'reverted' to the latest event that still passes, or 'removed'. Only affected flights are
    written. Silver must already have merged all valid rows. Raw Bronze is not modified.

    Rows are removed from the valid table only after Silver is corrected, so a failed run is safe to retry.
    Rerunning after a success is a no-op.
    """
    classified = _classify_affected_flights(expectations, router.valid.read(), silver)
    columns = (
        (
            name
            if name in silver.key
            else f"if(outcome = '{REVERTED}', {name}, NULL) AS {name}"
        )
        for name in silver.read().columns
    )
    silver.upsert(
        classified.where(f"outcome != '{KEPT}'").selectExpr(*columns),
        removed="eh_enqueued_time IS NULL",
    )
    router.adopt(expectations)
    if not is_current(gold, silver):
        refresh_star(silver, gold)
    return classified.select(*silver.key, "withdrawn_events", "outcome")


def _classify_affected_flights(
    expectations: Expectations, valid_events: DataFrame, silver: SilverTable
) -> DataFrame:
    """Return the outcome and the latest passing event, if any, for each flight with a failing event."""
    flagged = valid_events.selectExpr("*", f"{expectations.all_met()} AS passes")
    events = select_usable_flights(
        flagged, silver.fields, keep=[*BRONZE_LINEAGE_COLUMNS, "passes"]
    )
    affected_keys = Lookup(
        events.where("NOT passes").select(silver.key).distinct(), silver.key
    )
    recency = f"struct({comma_separated(RECENCY_ORDER)})"
    candidates = get_latest_per_key(
        affected_keys.join(events, "semi"),
        silver.key,
        ["passes", *BRONZE_RECENCY_ORDER],
        withdrawn_events="count_if(NOT passes)",
        newest=f"max(struct({recency} AS recency, ingest_ts, passes))",
    )
    stored = silver.read_groups(affected_keys.table, silver.version()).selectExpr(
        *silver.key, f"{recency} AS stored"
    )
    outcome_expr = f"""CASE
        WHEN newest.passes OR stored > newest.recency THEN '{KEPT}'
        WHEN passes THEN '{REVERTED}'
        ELSE '{REMOVED}'
    END AS outcome"""
    return materialize(
        null_safe_join(candidates, stored, silver.key, "left").selectExpr(
            "*", outcome_expr
        )
    )
