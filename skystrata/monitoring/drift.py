"""Detect schema drift between incoming messages and the fields that Silver expects.

Each message is first reduced to a schema signature: its unknown fields, missing fields and type mismatches.
Only signatures are shuffled, never payloads, and redelivered messages are counted once.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skystrata.functions.numerals import is_blank, is_mismatch
from skystrata.functions.sql import (
    comma_separated,
    aliased_columns,
    quoted,
    string_array_literal,
)
from skystrata.functions.times import ENQUEUE_DATE, INGEST_DATE
from skystrata.operators.columns import with_non_inlined_column
from skystrata.operators.events import parse_messages
from skystrata.operators.newest import most_frequent
from skystrata.runtime.scratch import materialize
from skystrata.schema import (
    LINEAGE_COLUMNS,
    MESSAGE_ID,
    REQUIRED_FIELDS,
    ROW_NUMBER,
    SOURCE_FIELDS,
    TEXT,
    Field,
)

NO_DRIFT = "none"
ADDITIVE = "additive"
BREAKING = "breaking"


def detect_field_drift(
    messages: DataFrame, fields: Sequence[Field], value_fields: Sequence[Field] = ()
) -> DataFrame:
    """Parse ``value_fields`` as strings and add arrays of each message's ``unknown`` and ``absent`` field names.

    Both arrays are null if the payload is not ``readable``. A field sent under an alias counts as present.
    """
    expected_names = comma_separated(quoted(field.source) for field in fields)
    known_names = comma_separated(
        quoted(name) for field in (*fields, ROW_NUMBER) for name in field.member_names
    )
    aliased_names = _source_names_where(
        [field for field in fields if field.aliases],
        lambda field: f"arrays_overlap(names, {string_array_literal(field.aliases)})",
    )
    # Set operations build a hash table per row. Skip them in the common case where all fields are present in order.
    is_complete = (
        f"filter(names, name -> name IN ({expected_names})) = array({expected_names})"
    )
    events = parse_messages(messages, value_fields)
    return with_non_inlined_column(
        events, "names", "if(readable, json_object_keys(payload), NULL)"
    ).selectExpr(
        "*",
        f"array_distinct(filter(names, name -> name NOT IN ({known_names}))) AS unknown",
        f"if({is_complete}, array(), array_except(array({expected_names}), names || {aliased_names})) AS absent",
    )


def reason_codes(
    messages: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Return one row per message and violation, with a reason code so that operators can distinguish failure types."""
    null_required = _source_names_where(
        REQUIRED_FIELDS, lambda field: f"readable AND {field.bronze} IS NULL"
    )
    violations = f"""explode(map(
        'parse_failure', if(readable, NULL, array(string(NULL))),
        'missing_required_field', {null_required},
        'type_mismatch', mismatched,
        'contract_drift', unknown
    )) AS (reason_code, field_names)"""
    return (
        detect_field_drift(
            messages, fields, [*REQUIRED_FIELDS, *_integer_fields(fields)]
        )
        .selectExpr(
            "*",
            f"{_source_names_where(_integer_fields(fields), is_mismatch)} AS mismatched",
        )
        .selectExpr(*MESSAGE_ID, violations)
        .selectExpr(*MESSAGE_ID, "reason_code", "explode(field_names) AS field_name")
        .distinct()
    )


def new_fields(
    messages: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Report additive drift: each unknown top-level field, with when and how often it was sent."""
    aggs = aliased_columns(
        messages="count(*)",
        first_seen="min(eh_enqueued_time)",
        last_seen="max(eh_enqueued_time)",
        days_seen=f"count(DISTINCT {ENQUEUE_DATE})",
    )
    return (
        detect_field_drift(messages, fields)
        .selectExpr(*LINEAGE_COLUMNS, "explode_outer(unknown) AS field_name")
        .where("field_name IS NOT NULL")
        .distinct()
        .groupBy("field_name")
        .agg(*aggs)
    )


def missing_fields(
    messages: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Report the source fields missing from any of each day's messages, with a rename candidate where one exists.

    An unknown name is a rename candidate for a field if every message containing that name is missing the field.
    """
    signatures = materialize(
        _count_daily(detect_field_drift(messages, fields), "unknown", "absent")
    )
    explode_absent = "explode(absent) AS field_name"
    unknown_df = signatures.selectExpr("*", "explode(unknown) AS name")

    def count_messages_by(df: DataFrame, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(*aliased_columns(messages="sum(messages)"))

    rename_candidates = (
        count_messages_by(
            unknown_df.selectExpr("*", explode_absent), "name", "field_name"
        )
        .join(count_messages_by(unknown_df, "name"), ["name", "messages"], "semi")
        .drop("messages")
    )
    suggested_renames = (
        count_messages_by(unknown_df, "enqueue_date", "name")
        .join(rename_candidates, "name")
        .groupBy("enqueue_date", "field_name")
        .agg(*aliased_columns(rename_candidate=most_frequent("name", "messages")))
    )
    return (
        count_messages_by(
            signatures.selectExpr("*", explode_absent), "enqueue_date", "field_name"
        )
        .withColumnRenamed("messages", "absent_messages")
        .join(count_messages_by(signatures, "enqueue_date"), "enqueue_date")
        .join(suggested_renames, ["enqueue_date", "field_name"], "left")
        .selectExpr(
            "enqueue_date",
            "field_name",
            "messages",
            "absent_messages",
            "absent_messages = messages AS vanished",
            "rename_candidate",
        )
    )


def type_mismatches(
    events: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Report type drift: Bronze values that become null when cast to integer, per day and column."""
    integer_fields = _integer_fields(fields)
    mismatch_exprs = {
        f"bad_{field.bronze}": f"if({is_mismatch(field)}, {field.bronze}, NULL)"
        for field in integer_fields
    }
    column_stats = comma_separated(
        f"struct('{field.bronze}' AS column_name, {mismatch_col} AS value, count_if(NOT {is_blank(field)}) AS filled)"
        for field, mismatch_col in zip(integer_fields, mismatch_exprs)
    )
    aggs = aliased_columns(
        filled_values="sum(filled)",
        mismatches="sum(filled) FILTER (WHERE value IS NOT NULL)",
        distinct_mismatches="count(DISTINCT value)",
        example_value="min(value)",
    )
    # Grouping by the mismatched values collapses each day's clean rows into a single row before unpivoting.
    return (
        events.select("*", *aliased_columns(ingest_date=INGEST_DATE, **mismatch_exprs))
        .groupBy("ingest_date", *mismatch_exprs)
        .agg(*aliased_columns(per_column=f"array({column_stats})"))
        .selectExpr("ingest_date", "inline_outer(per_column)")
        .groupBy("ingest_date", "column_name")
        .agg(*aggs)
        .where("mismatches > 0")
    )


def compute_daily_schema(
    messages: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Compute the schema observed on each day, with one row per expected field and per unknown field seen.

    ``carrying`` counts the readable messages containing the field, and ``lacking`` those missing an expected field.
    ``typed_values`` and ``mismatches`` are zero for non-integer fields.
    """
    integer_fields = _integer_fields(fields)
    signatures = detect_field_drift(messages, fields, integer_fields).selectExpr(
        "*",
        f"{_source_names_where(integer_fields, is_blank)} AS blank",
        f"{_source_names_where(integer_fields, is_mismatch)} AS mismatched",
    )

    def count_if_field_in(array_col: str) -> str:
        return f"sum(if(array_contains({array_col}, field_name), messages, 0))"

    aggs = aliased_columns(
        expected=f"array_contains({_source_names(fields)}, field_name)",
        carrying=f"sum(messages) - {count_if_field_in('absent')}",
        lacking=count_if_field_in("absent"),
        typed_values=count_if_field_in("well_typed"),
        mismatches=count_if_field_in("mismatched"),
    )
    return (
        _count_daily(signatures, "unknown", "absent", "blank", "mismatched")
        .selectExpr(
            "*",
            f"array_except({_source_names(integer_fields)}, blank || mismatched) AS well_typed",
        )
        .selectExpr("*", f"explode({_source_names(fields)} || unknown) AS field_name")
        .groupBy("enqueue_date", "field_name")
        .agg(*aggs)
    )


def merge_daily_schemas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two ``compute_daily_schema`` results by summing their counts per day and field."""
    count_aggs = {
        name: f"sum({name})"
        for name in ("carrying", "lacking", "typed_values", "mismatches")
    }
    grouped = left.unionByName(right).groupBy("enqueue_date", "field_name")
    return grouped.agg(*aliased_columns(expected="bool_or(expected)", **count_aggs))


def classify_daily_drift(daily_schema: DataFrame) -> DataFrame:
    """Classify each day's drift in a ``compute_daily_schema`` result.

    New fields are additive; dropped fields and type changes are breaking. A day is ``propagated`` if neither it nor
    any earlier day has a breaking change.
    """
    is_new = "NOT expected"
    is_missing = "carrying = 0"
    is_retyped = "mismatches > typed_values"

    def concat_names_where(condition: str) -> str:
        return f"array_join(sort_array(collect_list(field_name) FILTER (WHERE {condition})), ',')"

    aggs = aliased_columns(
        messages="max(carrying + lacking)",
        new_fields=concat_names_where(is_new),
        missing_fields=concat_names_where(is_missing),
        retyped_fields=concat_names_where(is_retyped),
        verdict=f"""CASE
            WHEN bool_or({is_missing} OR {is_retyped}) THEN '{BREAKING}'
            WHEN bool_or({is_new}) THEN '{ADDITIVE}'
            ELSE '{NO_DRIFT}'
        END""",
    )
    propagated = (
        f"bool_and(verdict != '{BREAKING}') OVER (ORDER BY enqueue_date) AS propagated"
    )
    return daily_schema.groupBy("enqueue_date").agg(*aggs).selectExpr("*", propagated)


def _count_daily(signatures: DataFrame, *array_cols: str) -> DataFrame:
    """Count distinct readable messages per day and combination of ``array_cols`` values."""
    return (
        signatures.where("readable")
        .selectExpr(*MESSAGE_ID, f"{ENQUEUE_DATE} AS enqueue_date", *array_cols)
        .distinct()
        .groupBy("enqueue_date", *array_cols)
        .agg(*aliased_columns(messages="count(*)"))
    )


def _integer_fields(fields: Sequence[Field]) -> list[Field]:
    return [field for field in fields if field.data_type != TEXT]


def _source_names(fields: Sequence[Field]) -> str:
    return string_array_literal(field.source for field in fields)


def _source_names_where(
    fields: Sequence[Field], predicate: Callable[[Field], str]
) -> str:
    """Return a SQL array expression with the source names of the fields that satisfy ``predicate``."""
    names = comma_separated(
        f"if({predicate(field)}, {quoted(field.source)}, '')" for field in fields
    )
    return f"array_remove(CAST(array({names}) AS ARRAY<STRING>), '')"
