"""Parse messages into events with string fields, and cast events to typed flights."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType

from skystrata.functions.json_text import may_be_reformatted, quote_json_values
from skystrata.functions.numerals import cast_field
from skystrata.functions.sql import comma_separated, quoted
from skystrata.operators.columns import with_non_inlined_column
from skystrata.operators.expectations import IS_VALID
from skystrata.schema import (
    BOOLEAN,
    EVENT_FIELDS,
    LINEAGE_COLUMNS,
    REQUIRED_FIELDS,
    SOURCE_FIELDS,
    TEXT,
    Field,
    get_fields_by_name,
    build_schema,
)

# Only usable events reach Silver: those that pass validation and have a numeric month.
IS_USABLE = (
    f"({IS_VALID} AND {cast_field(*get_fields_by_name('month_num'))} IS NOT NULL)"
)

# Random JSON key, to avoid collisions with keys sent by producers.
_SENTINEL = f"m{uuid.uuid4().hex[:16]}"
_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'damage'
)"""


def with_parsed_payload(
    messages: DataFrame, fields: Sequence[Field], keep: Sequence[str] = LINEAGE_COLUMNS
) -> DataFrame:
    """Parse each payload once, adding ``readable`` and the JSON member columns that ``field_text`` reads.

    A payload is readable if it is exactly one well-formed JSON object. ``from_json`` alone ignores trailing content,
    so the payload is wrapped in an array with a sentinel as the second element, and is readable only if the sentinel
    is parsed too. If the parser could reformat a value, the members are taken from a third element, a copy with
    such values quoted. For duplicate JSON keys, the last value is used.
    """
    member_names = dict.fromkeys(
        name for field in fields for name in field.member_names
    )
    element_schema = build_schema(
        **dict.fromkeys(member_names, TEXT), **{_SENTINEL: BOOLEAN}
    )
    envelope_schema = build_schema(
        **{_SENTINEL: ArrayType(element_schema)}, damage=TEXT
    )
    prefix = f'{{"{_SENTINEL}":['
    sentinel_element = f',{{"{_SENTINEL}":true}}'
    quoted_copy = f"if({may_be_reformatted('payload')}, ',' || {quote_json_values('payload')}, '')"
    document = (
        f"'{prefix}' || payload || '{sentinel_element}' || {quoted_copy} || ']}}'"
    )
    parse_expr = f"from_json({document}, {quoted(envelope_schema.json())}, {_STRICT_JSON_OPTIONS})"

    elements = f"parsed.{_SENTINEL}"
    is_well_formed = f"parsed.damage IS NULL AND get({elements}, 0) IS NOT NULL AND get({elements}, 1).{_SENTINEL}"
    payload_slice = f"slice({elements}, if(size({elements}) = 3, 3, 1), 1)"
    member_columns = comma_separated(map(_member_column, [*member_names, _SENTINEL]))
    return (
        with_non_inlined_column(
            messages.selectExpr(*keep, "payload"), "parsed", parse_expr
        )
        .selectExpr("*", f"coalesce({is_well_formed}, false) AS readable")
        .selectExpr(
            "*",
            f"inline_outer(if(readable, {payload_slice}, NULL)) AS ({member_columns})",
        )
    )


def field_text(field: Field) -> str:
    """Return SQL that reads a field from ``with_parsed_payload`` output, resolving aliases and normalizing values."""
    text = f"coalesce({comma_separated(map(_member_column, field.member_names))})"
    if not field.spellings:
        return text
    when_clauses = " ".join(
        f"WHEN {quoted(raw)} THEN {quoted(canonical)}"
        for raw, canonical in field.spellings
    )
    return f"CASE {text} {when_clauses} ELSE {text} END"


def parse_messages(
    messages: DataFrame,
    fields: Sequence[Field] = EVENT_FIELDS,
    keep: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Parse messages into events with ``keep``, ``payload``, ``readable`` and each field under its Bronze name.

    JSON strings are unquoted, and other values are kept as JSON text. A field is null if its member is null or
    missing, or if the payload is malformed.
    """
    field_exprs = {
        field.bronze: f"{field_text(field)} AS {field.bronze}" for field in fields
    }
    return with_parsed_payload(messages, fields, keep).selectExpr(
        *keep, "payload", "readable", *field_exprs.values()
    )


def select_usable_flights(
    events: DataFrame,
    fields: Sequence[Field] = SOURCE_FIELDS,
    keep: Sequence[str] = LINEAGE_COLUMNS,
) -> DataFrame:
    """Filter to usable events, casting and renaming ``fields`` to the Silver schema and passing ``keep`` through."""
    return events.where(IS_USABLE).selectExpr(
        *(f"{cast_field(field)} AS {field.silver}" for field in fields), *keep
    )


def parse_flight_messages(
    messages: DataFrame, fields: Sequence[Field] = SOURCE_FIELDS
) -> DataFrame:
    """Convert usable messages to typed flights with lineage columns, parsing only the fields needed."""
    return select_usable_flights(
        parse_messages(messages, [*REQUIRED_FIELDS, *fields]), fields
    )


def _member_column(name: str) -> str:
    """Hex-encode a JSON key into a safe column name, since keys are case-sensitive and may contain any character."""
    return f"_member_{name.encode().hex()}"
