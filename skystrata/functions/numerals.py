"""Safe casts for raw event strings. Invalid input never raises, with or without ANSI mode."""

from skystrata.functions.sql import quoted
from skystrata.schema import TEXT, Field

_DECIMAL_PATTERN = quoted(r"^ *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z")


def cast_field(field: Field, raw_expr: str | None = None) -> str:
    """Cast a string expression, by default the field's Bronze column, to the field's Silver type.

    String fields are unchanged. Integer fields accept decimal notation and truncate the fraction, so "0800" becomes
    800 and " 14.75 " becomes 14. Other strings and out-of-range numbers become null.
    """
    raw_expr = raw_expr or field.bronze
    if field.data_type == TEXT:
        return raw_expr
    integer_part = f"try_cast(substring_index({raw_expr}, '.', 1) AS {field.data_type.simpleString()})"
    return f"CASE WHEN {raw_expr} RLIKE {_DECIMAL_PATTERN} THEN {integer_part} END"


def is_blank(field: Field) -> str:
    """Check whether a field's Bronze value is null, empty or only spaces."""
    return f"({field.bronze} IS NULL OR trim({field.bronze}) = '')"


def is_mismatch(field: Field) -> str:
    """Check whether a field's Bronze value is non-blank but casts to null."""
    return f"(NOT {is_blank(field)} AND {cast_field(field)} IS NULL)"
