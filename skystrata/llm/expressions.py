"""SQL expression builders for arrays of span structs with ``kind``, ``start`` and ``end`` fields."""

from collections.abc import Sequence

from skystrata.functions.sql import string_array_literal


def filter_spans_by_kind(spans: str, kinds: Sequence[str]) -> str:
    return f"filter({spans}, _span -> array_contains({string_array_literal(kinds)}, _span.kind))"


def format_spans(spans: str) -> str:
    """Return SQL that formats an array of spans as comma-separated ``kind:start:end`` entries."""
    return f"array_join(transform({spans}, _span -> concat_ws(':', _span.kind, _span.start, _span.end)), ',')"
