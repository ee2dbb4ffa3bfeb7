"""Handle schema drift by adding fields, remapping them and reprocessing messages."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from skystrata.functions.numerals import cast_field
from skystrata.functions.sql import quoted
from skystrata.operators.events import (
    field_text,
    parse_flight_messages,
    with_parsed_payload,
)
from skystrata.plans.gold import refresh_star
from skystrata.plans.silver import SilverTable
from skystrata.schema import RECENCY_ORDER, REQUIRED_FIELDS, Field, silver_schema
from skystrata.tables.keyed import MergeReport
from skystrata.tables.versioned import TableSet

logger = logging.getLogger(__name__)


def is_field_present(messages: DataFrame, field: Field) -> bool:
    """Return whether ``field`` is non-null in any message. Only payloads that may contain its name are parsed."""
    prefilter = " OR ".join(
        f"contains(payload, {quoted(text)})" for text in (*field.member_names, "\\")
    )
    return (
        not with_parsed_payload(messages.where(prefilter), [field])
        .where(f"{field_text(field)} IS NOT NULL")
        .isEmpty()
    )


def add_silver_field(
    messages: DataFrame,
    field: Field,
    silver: SilverTable,
    gold: TableSet,
    required: bool = True,
    fill_stored: bool = False,
) -> MergeReport:
    """Add ``field`` to the Silver schema, merge ``messages`` and refresh Gold.

    The new column is null for existing flights; ``fill_stored`` backfills those whose message is in ``messages``.
    If no event has a value for the field, raises ``ValueError`` when ``required`` and logs a warning otherwise.
    """
    if not is_field_present(messages, field):
        if required:
            raise ValueError(f"no incoming event carries {field.source}")
        logger.warning(
            "adopting %s although no incoming event carries it", field.source
        )
    if field not in silver.fields:
        silver.set_fields([*silver.fields, field])
    report = silver.merge_messages(messages, ties_replace=fill_stored)
    refresh_star(silver, gold)
    return report


def remap_fields(
    fields: Sequence[Field],
    renames: Mapping[str, str],
    value_mappings: Mapping[str, Mapping[str, str]],
) -> tuple[Field, ...]:
    """Return ``fields`` with new JSON key aliases and value mappings added to the given source fields."""
    if unknown_fields := {*renames, *value_mappings} - {
        field.source for field in fields
    }:
        raise ValueError(f"not source fields: {sorted(unknown_fields)}")

    def remap_field(field: Field) -> Field:
        names = dict.fromkeys(
            [*field.member_names, renames.get(field.source, field.source)]
        )
        merged_mapping = dict(field.spellings) | dict(
            value_mappings.get(field.source, {})
        )
        return replace(
            field, aliases=tuple(names)[1:], spellings=tuple(merged_mapping.items())
        )

    return tuple(map(remap_field, fields))


def reprocess(
    messages: DataFrame, fields: Sequence[Field], silver: SilverTable, gold: TableSet
) -> MergeReport:
    """Upsert the flights whose events parse differently under ``fields``, save that mapping and refresh Gold.

    A first pass parses only the remapped fields to find the affected messages. Each replaces an existing row from
    the same message, but never a newer one. The mapping is saved after the merge, so a run that fails in between
    is safe to retry.
    """
    changes = _validate_field_changes(silver, fields)
    diff_exprs = (
        f"{cast_field(old, field_text(old))} IS DISTINCT FROM {cast_field(new, field_text(new))}"
        for old, new in changes
    )
    remapped_fields = [field for pair in changes for field in pair]
    affected_df = with_parsed_payload(messages, remapped_fields).where(
        " OR ".join(diff_exprs) or "false"
    )
    report = silver.merge(
        parse_flight_messages(affected_df, fields), RECENCY_ORDER, ties_replace=True
    )
    silver.set_fields(fields)
    refresh_star(silver, gold)
    return report


def require_same_schema(silver: SilverTable, fields: Sequence[Field]) -> None:
    if silver_schema(fields) != silver_schema(silver.fields):
        raise ValueError("the updated mapping changes the Silver schema")


def _validate_field_changes(
    silver: SilverTable, fields: Sequence[Field]
) -> list[tuple[Field, Field]]:
    """Return the changed ``(old, new)`` field pairs, raising ``ValueError`` if they cannot be applied in place."""
    require_same_schema(silver, fields)
    changes = [(old, new) for old, new in zip(silver.fields, fields) if old != new]
    protected_cols = {*silver.key, *(field.silver for field in REQUIRED_FIELDS)}
    if unsafe_fields := [
        new.source for _, new in changes if new.silver in protected_cols
    ]:
        raise ValueError(
            f"remapping {unsafe_fields} changes which flights exist; rebuild Silver instead"
        )
    return changes
