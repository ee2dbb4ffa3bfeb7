"""Completeness and latency checks: whether every message reached each layer, and with how much lag."""

from collections.abc import Mapping
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from skystrata.functions.flights import FLOWN_DELAY
from skystrata.functions.ratios import percent
from skystrata.functions.sql import (
    comma_separated,
    aliased_columns,
    string_array_literal,
)
from skystrata.functions.times import (
    ENQUEUE_DATE,
    timestamp_literal,
    scheduled_date,
    seconds_between,
    utc_date,
)
from skystrata.operators.columns import with_non_inlined_column
from skystrata.operators.events import IS_USABLE, select_usable_flights
from skystrata.operators.expectations import IS_VALID
from skystrata.operators.joins import Lookup, null_safe_join
from skystrata.operators.newest import group_by_key
from skystrata.operators.ordered import OrderedGroups, lag_non_null
from skystrata.runtime.scratch import materialize
from skystrata.schema import (
    BRONZE_RECENCY_ORDER,
    BUSINESS_KEY,
    KEY_FIELDS,
    LINEAGE_COLUMNS,
    MESSAGE_ID,
    RECENCY_ORDER,
    get_fields_by_name,
)

_PARTITION_COLUMN = "eh_partition_id"


def layer_freshness_and_lag(
    layers: Mapping[str, DataFrame],
    as_of: datetime,
    max_age: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return the latest enqueue time and the lag behind the upstream layer, per layer and partition."""
    indexed_layers = (
        df.selectExpr(f"{i} AS layer", *LINEAGE_COLUMNS)
        for i, df in enumerate(layers.values())
    )
    messages = reduce(DataFrame.unionByName, indexed_layers)
    keys = ["layer", _PARTITION_COLUMN]
    aggs = aliased_columns(
        row_count="count(*)",
        newest_enqueued="max(eh_enqueued_time)",
        last_offset="max(eh_offset)",
    )
    partition_stats = Lookup(messages.groupBy(*keys).agg(*aggs), keys)

    upstream_messages = messages.selectExpr("layer + 1 AS layer", *MESSAGE_ID).where(
        f"layer < {len(layers)}"
    )
    unconsumed = partition_stats.join(upstream_messages, "left").where(
        "last_offset IS NULL OR eh_offset > last_offset"
    )
    backlog = (
        _build_offset_bitmaps(unconsumed, *keys)
        .groupBy(*keys)
        .agg(*aliased_columns(pending="sum(bit_count(bits))"))
    )

    explode_layers = (
        f"posexplode({string_array_literal(layers)}) AS (layer, layer_name)"
    )
    grid = (
        partition_stats.table.select(_PARTITION_COLUMN)
        .distinct()
        .selectExpr(_PARTITION_COLUMN, explode_layers)
    )
    upstream_latest = (
        f"lag(newest_enqueued) OVER (PARTITION BY {_PARTITION_COLUMN} ORDER BY layer)"
    )
    return (
        partition_stats.join(grid, "left")
        .join(backlog, keys, "left")
        .selectExpr(
            "layer_name",
            _PARTITION_COLUMN,
            "coalesce(row_count, 0) AS row_count",
            "newest_enqueued",
            f"(newest_enqueued >= {timestamp_literal(as_of - max_age)}) IS TRUE AS is_fresh",
            f"{seconds_between('newest_enqueued', upstream_latest)} AS lag_seconds",
            "if(layer > 0, coalesce(pending, 0), NULL) AS pending_messages",
        )
    )


def layer_count_reconciliation(events: DataFrame, silver: DataFrame) -> DataFrame:
    """Reconcile daily Bronze row counts against Silver. Stale or missing flights require a backfill.

    Each valid row is unusable, superseded, or the latest version of its flight. The latest version is current, stale
    or missing in Silver.
    """
    version = f"struct({comma_separated(RECENCY_ORDER)})"
    bronze_latest = group_by_key(
        select_usable_flights(events, KEY_FIELDS), BUSINESS_KEY
    ).agg(*aliased_columns(sent=f"max({version})"))
    silver_versions = silver.selectExpr(*BUSINESS_KEY, f"{version} AS held")
    status_aggs = {
        "current_in_silver": "count_if(held >= sent)",
        "stale_in_silver": "count_if(held < sent)",
        "missing_in_silver": "count_if(held IS NULL)",
    }
    status_counts = (
        null_safe_join(bronze_latest, silver_versions, BUSINESS_KEY, "left")
        .groupBy(*aliased_columns(enqueue_date=utc_date("sent.eh_enqueued_time")))
        .agg(*aliased_columns(winners="count(*)", **status_aggs))
    )
    return (
        events.groupBy(*aliased_columns(enqueue_date=ENQUEUE_DATE))
        .agg(
            *aliased_columns(
                raw_rows="count(*)",
                valid_rows=f"count_if({IS_VALID})",
                usable=f"count_if({IS_USABLE})",
            )
        )
        .join(status_counts, "enqueue_date", "left")
        .fillna(0)
        .selectExpr(
            "enqueue_date",
            "raw_rows",
            "valid_rows",
            "raw_rows - valid_rows AS quarantined_rows",
            "valid_rows - usable AS unusable_rows",
            "usable - winners AS superseded_rows",
            *status_aggs,
        )
    )


def offset_gaps(*layers: DataFrame) -> DataFrame:
    """Return the offset ranges missing from all layers, between offsets present in at least one layer.

    Offsets are packed into bitmaps before the shuffle. Enqueue times are then looked up only for the two messages
    at the boundaries of each gap.
    """
    messages = reduce(
        DataFrame.unionByName, (layer.selectExpr(*LINEAGE_COLUMNS) for layer in layers)
    )
    bitmaps = materialize(_build_offset_bitmaps(messages, _PARTITION_COLUMN))
    present_offsets = (
        "filter(sequence(base, base + 63), (candidate, bit) -> getbit(bits, bit) = 1)"
    )
    gaps = (
        OrderedGroups.of(bitmaps, [_PARTITION_COLUMN], ["base"])
        .scan(last_before=lag_non_null("base + (length(bin(bits)) - 1)"))
        .rows()
        .where("bit_count(bits) < 64 OR last_before + 1 < base")
        .selectExpr(_PARTITION_COLUMN, "last_before", f"{present_offsets} AS present")
        .selectExpr("*", "posexplode_outer(present) AS (place, above)")
        .selectExpr(
            _PARTITION_COLUMN,
            "coalesce(get(present, place - 1), last_before) AS below",
            "above",
        )
        .where("below + 1 < above")
    )
    gap_cols = aliased_columns(
        first_missing="below + 1",
        last_missing="above - 1",
        missing_messages="above - below - 1",
    )
    time_aggs = aliased_columns(
        before_time="max(eh_enqueued_time) FILTER (WHERE eh_offset = below)",
        after_time="min(eh_enqueued_time) FILTER (WHERE eh_offset = above)",
    )
    boundaries = Lookup(
        gaps.selectExpr("*", "explode(array(below, above)) AS eh_offset"), MESSAGE_ID
    )
    return (
        boundaries.join(messages).groupBy(_PARTITION_COLUMN, *gap_cols).agg(*time_aggs)
    )


def late_arrival_profile(events: DataFrame, silver: DataFrame, year: int) -> DataFrame:
    """Count events, flights and flights present in Silver by the days from scheduled date to enqueue date."""
    days_late = f"datediff({ENQUEUE_DATE}, {scheduled_date(year)})"
    event_counts = (
        with_non_inlined_column(
            select_usable_flights(events, KEY_FIELDS), "days_late", days_late
        )
        .where("days_late IS NOT NULL")
        .groupBy(*BUSINESS_KEY, "days_late")
        .count()
    )
    cumulative_pct = percent(
        "sum(event_rows) OVER (ORDER BY days_late)", "sum(event_rows) OVER ()"
    )
    return (
        null_safe_join(
            event_counts,
            silver.selectExpr(*BUSINESS_KEY, "true AS held"),
            BUSINESS_KEY,
            "left",
        )
        .groupBy("days_late")
        .agg(
            *aliased_columns(
                event_rows="sum(count)",
                flights="count(*)",
                flights_in_silver="count(held)",
            )
        )
        .selectExpr("*", f"{cumulative_pct} AS cumulative_pct")
    )


def late_data_restatement(
    events: DataFrame, flights: DataFrame, published_at: datetime
) -> DataFrame:
    """Compare each carrier's monthly metrics at publication time with their current values.

    Both snapshots merge Bronze into Silver's ``flights``: one uses only data known at ``published_at``, and the other
    uses all data. Flights first reported after publication increase ``flights_now``. ``corrected_flights`` counts
    previously known flights whose departure delay or cancellation status has since changed.
    """
    columns = [*BUSINESS_KEY, "dep_delay_minutes", "cancelled"]
    cutoff = timestamp_literal(published_at)
    bronze_versions = select_usable_flights(
        events, get_fields_by_name(*columns), keep=BRONZE_RECENCY_ORDER
    )
    versions = bronze_versions.unionByName(
        flights.select(*columns, *RECENCY_ORDER), allowMissingColumns=True
    )
    outcome = f"struct(dep_delay_minutes, cancelled, {FLOWN_DELAY} AS flown_delay)"
    # The Silver row has no ingest timestamp and takes precedence on ties, as it does in a merge.
    latest_version = f"max(struct(struct({comma_separated(RECENCY_ORDER)}) AS recency, ingest_ts IS NULL, ingest_ts, {outcome} AS outcome))"
    version_aggs = aliased_columns(
        latest=f"{latest_version}.outcome",
        stored=f"{latest_version} FILTER (WHERE ingest_ts IS NULL AND eh_enqueued_time < {cutoff})",
        early=f"{latest_version} FILTER (WHERE ingest_ts < {cutoff})",
        late=f"{latest_version} FILTER (WHERE ingest_ts >= {cutoff})",
    )
    # Silver may contain a message that was enqueued before the cutoff but ingested after it.
    published = "greatest(early, if(stored.recency = late.recency, NULL, stored)).outcome AS published"
    monthly_aggs = aliased_columns(
        flights_then="count(published)",
        flights_now="count(*)",
        corrected_flights="count_if(published != latest)",
        avg_delay_then="avg(published.flown_delay)",
        avg_delay_now="avg(latest.flown_delay)",
    )
    snapshots = (
        group_by_key(versions, BUSINESS_KEY)
        .agg(*version_aggs)
        .selectExpr("*", published)
    )
    return snapshots.groupBy("carrier_code", "month_num").agg(*monthly_aggs)


def _build_offset_bitmaps(messages: DataFrame, *keys: str) -> DataFrame:
    """Pack the distinct offsets per key into 64-bit bitmaps, where bit i of ``bits`` represents offset ``base`` + i."""
    grouped = messages.groupBy(*keys, *aliased_columns(base="eh_offset & ~63L"))
    return grouped.agg(
        *aliased_columns(bits="bit_or(shiftleft(1L, int(eh_offset & 63)))")
    )
