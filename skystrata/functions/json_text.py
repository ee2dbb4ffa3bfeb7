"""Preserve the raw text of values in a JSON object.

Spark's parser reformats non-string values when it reads them as strings: 5.00 becomes 5.0, 1e2 becomes 100.0,
12345678.0 becomes 1.2345678E7, and nested values lose their whitespace. Quoting them before parsing prevents this.
"""

from skystrata.functions.arrays import let, prefix_sums
from skystrata.functions.sql import quoted

_REFORMATTED_VALUE_PATTERN = quoted(r":\s*+(?:[\[{]|-0|-?\d++[.eE])")
# Match a string, a number, a bracket, or a sequence of any other characters.
_TOKEN_PATTERN = quoted(
    r'(?s)"(?:[^"\\]++|\\.)*+"?|[-\d][-+.\deE]*+|[\[\]{}]|[^-\d"\[\]{}]++'
)
_ESCAPES = {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r", "\t": r"\t"}


def may_be_reformatted(payload: str) -> str:
    """Check whether Spark's parser might reformat a value in the payload.

    False when all values are guaranteed to be strings, plain integers, booleans or null, as in nearly every payload.
    """
    return f"{payload} RLIKE {_REFORMATTED_VALUE_PATTERN}"


def quote_json_values(payload: str) -> str:
    """Quote each top-level number, array and object in a well-formed JSON object, preserving its raw text."""
    escaped = "token"
    for character, escape in _ESCAPES.items():
        escaped = f"replace({escaped}, {quoted(character)}, {quoted(escape)})"
    rewritten = f"""CASE
        WHEN depths[at] = 2 AND steps[at] = 1 THEN '"' || token
        WHEN depths[at] = 1 AND steps[at] = -1 THEN token || '"'
        WHEN depths[at] > 1 THEN {escaped}
        WHEN contains('-0123456789', left(token, 1)) THEN '"' || token || '"'
        ELSE token
    END"""
    return let(
        f"array_join(transform(tokens, (token, at) -> {rewritten}), '')",
        tokens=f"regexp_extract_all({payload}, {_TOKEN_PATTERN}, 0)",
        steps="transform(tokens, token -> int(token IN ('{', '[')) - int(token IN ('}', ']')))",
        depths=prefix_sums("steps"),
    )
