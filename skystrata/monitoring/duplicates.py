"""Duplicate monitoring: how often flights and files are resent or corrected, and what changed."""

from pyspark.sql import DataFrame

from skystrata.functions.ratios import to_wide_decimal
from skystrata.functions.sql import null_safe_hash, comma_separated, aliased_columns
from skystrata.functions.times import INGEST_DATE
from skystrata.operators.events import select_usable_flights
from skystrata.operators.joins import Lookup
from skystrata.operators.ordered import (
    OrderedGroups,
    lead_non_null,
    lag_non_null,
    running_sum,
)
from skystrata.runtime.scratch import materialize
from skystrata.schema import (
    BRONZE_RECENCY_ORDER,
    BUSINESS_KEY,
    KEY_FIELDS,
    MESSAGE_ID,
    SOURCE_FIELDS,
)

# 2 ** 15 registers give a standard error of about 0.6 percent.
_SKETCH_SIZE_LOG2 = 15
_FINGERPRINT_LANES = 3
_OUTCOME_COLUMNS = ("dep_delay_minutes", "arr_delay_minutes", "cancelled")


def duplicate_profile(events: DataFrame) -> DataFrame:
    """Count flights by their number of usable Bronze rows, and how many of them changed between rows."""
    return (
        _fingerprint_events(events)
        .groupBy(*BUSINESS_KEY)
        .agg(
            *aliased_columns(copies="count(*)", changed="min(content) != max(content)")
        )
        .groupBy("copies")
        .agg(
            *aliased_columns(
                flights="count(*)",
                surplus_rows="sum(copies - 1)",
                changed_flights="count_if(changed)",
            )
        )
    )


def flight_version_history(events: DataFrame) -> DataFrame:
    """Build each flight's SCD Type 2 history. An unchanged resend does not create a new version."""
    return (
        OrderedGroups.of(
            _fingerprint_events(events),
            BUSINESS_KEY,
            BRONZE_RECENCY_ORDER,
            ignore_copies=True,
        )
        .scan(content_before=lag_non_null("content"))
        .where("content IS DISTINCT FROM content_before")
        .scan(version_no=running_sum("1"), valid_to=lead_non_null("eh_enqueued_time"))
        .rows()
        .selectExpr(
            *BUSINESS_KEY,
            "int(version_no) AS version_no",
            *_OUTCOME_COLUMNS,
            *MESSAGE_ID,
            "eh_enqueued_time AS valid_from",
            "valid_to",
        )
    )


def estimated_flights(events: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct flights with HyperLogLog sketches, giving Silver's expected row count."""
    key_hash = null_safe_hash(BUSINESS_KEY)
    return (
        select_usable_flights(events, KEY_FIELDS, keep=["ingest_ts"])
        .groupBy(*aliased_columns(ingest_date=INGEST_DATE))
        .agg(
            *aliased_columns(
                usable_rows="count(*)",
                sketch=f"hll_sketch_agg({key_hash}, {_SKETCH_SIZE_LOG2})",
            )
        )
        .selectExpr(
            "ingest_date",
            "usable_rows",
            "hll_sketch_estimate(sketch) AS estimated_flights",
            "hll_sketch_estimate(hll_union_agg(sketch) OVER (ORDER BY ingest_date)) AS estimated_flights_to_date",
        )
    )


def detect_resent_files(lines: DataFrame) -> DataFrame:
    """For each CSV export, count the records seen in earlier files and find the earliest file it duplicates.

    Records are compared by their SHA-256 digest. Files are compared by sums over those digests, which ignore record
    order but are sensitive to duplicate records. This avoids pairwise file comparisons.
    """
    headers = Lookup(
        lines.groupBy("file_id").agg(*aliased_columns(header_no="min(line_no)")),
        ["file_id"],
    )
    digests = materialize(
        headers.join(lines)
        .where("line_no = header_no OR line_text != ''")
        .selectExpr(
            "file_id",
            "line_no > header_no AS is_record",
            "unhex(sha2(line_text, 256)) AS digest",
        )
    )
    hash_sums = comma_separated(
        f"sum({to_wide_decimal(f'xxhash64({salt}, is_record, digest)')})"
        for salt in range(_FINGERPRINT_LANES)
    )
    files = materialize(
        digests.groupBy("file_id").agg(
            *aliased_columns(
                record_count="count_if(is_record)", fingerprint=f"array({hash_sums})"
            )
        )
    )
    new_record_counts = (
        digests.where("is_record")
        .groupBy("digest", "file_id")
        .count()
        .groupBy("digest")
        .agg(*aliased_columns(file_id="min(file_id)", records="min_by(count, file_id)"))
        .groupBy("file_id")
        .agg(*aliased_columns(new_records="sum(records)"))
    )
    return (
        Lookup(
            files.groupBy("fingerprint").agg(*aliased_columns(original="min(file_id)")),
            ["fingerprint"],
        )
        .join(files)
        .join(new_record_counts, "file_id", "left")
        .selectExpr(
            "file_id",
            "record_count",
            "record_count - coalesce(new_records, 0) AS records_seen_before",
            "nullif(original, file_id) AS copy_of",
        )
    )


def _fingerprint_events(events: DataFrame) -> DataFrame:
    """Return the usable rows with a ``content`` hash of their typed non-key fields, to avoid shuffling those fields.

    Hashes are compared only within one flight, so the risk of a 64-bit collision is negligible.
    """
    content_hash = null_safe_hash(
        field.silver for field in SOURCE_FIELDS if field.silver not in BUSINESS_KEY
    )
    flights = select_usable_flights(events, keep=BRONZE_RECENCY_ORDER)
    return flights.selectExpr(
        *BUSINESS_KEY,
        *BRONZE_RECENCY_ORDER,
        *_OUTCOME_COLUMNS,
        f"{content_hash} AS content",
    )
