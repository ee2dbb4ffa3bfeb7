"""Helpers for replacing spans in document text."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, length


def replace_spans(text: str, spans: Iterable[tuple[int, int, str]]) -> str:
    """Replace each (start, end, marker) span with its marker.

    Spans must be sorted by start. Overlapping spans are merged and use the first span's marker.
    """
    parts, cursor = [], 0
    for start, end, marker in spans:
        if start >= cursor:
            parts += [text[cursor:start], marker]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def with_edited_text(docs: DataFrame, edited_text: Column) -> DataFrame:
    """Update ``text``, and ``n_chars`` if that column exists, wherever ``edited_text`` is not null."""
    updates = {"text": coalesce(edited_text, "text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = coalesce(
            length(edited_text).cast(docs.schema["n_chars"].dataType), "n_chars"
        )
    return docs.withColumns(updates)
