"""Format multimodal conversations for fine-tuning using only built-in Spark functions.

A turn is serialized as ``<s>``, its role, a newline, its parts and ``</s>``. Text parts are rendered inline; an image,
audio clip or document becomes a numbered placeholder such as ``<image:0>``, which the trainer expands to the recorded
token count. Every special token begins with ``<``. That character is escaped in roles and text, so content cannot be
mistaken for a special token, even when concatenated with the next part.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from skystrata.functions.arrays import let, prefix_sums
from skystrata.functions.sql import comma_separated, aliased_columns, quoted
from skystrata.operators.columns import with_non_inlined_column
from skystrata.operators.ordered import OrderedGroups, running_sum

TURN_START, TURN_END = "<s>", "</s>"
TRAINED_ROLE = "assistant"
PART_TYPES = ("text", "image", "audio", "document")
PART_FIELDS = {
    "type": "STRING",
    "text": "STRING",
    "uri": "STRING",
    "width": "INT",
    "height": "INT",
    "seconds": "DOUBLE",
    "pages": "INT",
}

_TEXT_ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
_ROLE_ESCAPES = (*_TEXT_ESCAPES, ("\n", "&#10;"))
# Per-turn overhead: the start token, the role with its newline, and the end token.
_TOKENS_PER_TURN = 3
_TOKEN_PATTERN = quoted(r"[\p{L}\p{N}]+|\S")


class RenderedPart(NamedTuple):
    """SQL expressions for a part's expanded token count (``tokens``) and its ``text``, which is null for attachments."""

    tokens: str
    text: str = "string(NULL)"


@dataclass(frozen=True)
class PartVisitor:
    """Builds one SQL CASE branch per part type. An attachment of unknown size counts as one token."""

    patch_pixels: int = 28
    audio_tokens_per_second: int = 25
    tokens_per_page: int = 258

    def visit(self, part: str) -> str:
        """Return SQL for a (type, uri, tokens, text) struct. Null parts and unknown types are treated as text."""
        exprs_by_type = {}
        for name in PART_TYPES:
            tokens, text = getattr(self, f"visit_{name}")(part)
            exprs_by_type[name] = (
                f"struct('{name}' AS type, {part}.uri AS uri, bigint({tokens}) AS tokens, {text} AS text)"
            )
        default_expr = exprs_by_type.pop("text")
        branches = " ".join(
            f"WHEN '{name}' THEN {expr}" for name, expr in exprs_by_type.items()
        )
        return f"CASE {part}.type {branches} ELSE {default_expr} END"

    def visit_text(self, part: str) -> RenderedPart:
        """Escape the text and estimate its token count from words and punctuation, without a tokenizer."""
        text = f"coalesce({part}.text, '')"
        return RenderedPart(
            f"regexp_count({text}, {_TOKEN_PATTERN})", _replace_all(text, _TEXT_ESCAPES)
        )

    def visit_image(self, part: str) -> RenderedPart:
        n_cols, n_rows = (
            f"greatest(ceil({part}.{dim} / {self.patch_pixels}), 1)"
            for dim in ("width", "height")
        )
        return RenderedPart(f"{n_cols} * {n_rows}")

    def visit_audio(self, part: str) -> RenderedPart:
        return RenderedPart(
            f"greatest(try_cast(ceil({part}.seconds * {self.audio_tokens_per_second}) AS INT), 1)"
        )

    def visit_document(self, part: str) -> RenderedPart:
        return RenderedPart(f"greatest({part}.pages * {self.tokens_per_page}L, 1)")


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Convert each turn's plain ``text`` column to a ``parts`` array with a single text part."""
    values = {"type": "'text'", "text": "text"}
    fields = comma_separated(
        f"CAST({values.get(name, 'NULL')} AS {dtype}) AS {name}"
        for name, dtype in PART_FIELDS.items()
    )
    return turns.selectExpr(
        "conv_id", "turn", "role", f"array(struct({fields})) AS parts"
    )


def format_conversations(
    turns: DataFrame, visitor: PartVisitor = PartVisitor(), segment_turns: int = 256
) -> DataFrame:
    """Format turns with a ``conv_id``, a ``turn`` number, a ``role`` and an array of ``parts`` (``PART_FIELDS``).

    Returns one row per zero-based ``segment`` of up to ``segment_turns`` turns, so long conversations are neither
    truncated nor collected in a single task. Each row has ``n_turns``, the ``formatted`` text, the ``loss_spans``
    (end-exclusive code point offsets of assistant content), the ``attachments`` in placeholder order, and
    ``n_tokens`` after placeholder expansion.

    Turns are ordered by number (nulls last), then by role and content. Duplicate rows are kept as separate turns.
    A null role or content is treated as empty. All turns with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input produces no segments.
    """
    parts_expr = (
        f"transform(coalesce(parts, array()), part -> {visitor.visit('part')}) AS parts"
    )
    indexed_df = _index_turns_and_attachments(
        turns.selectExpr("conv_id", "turn", "coalesce(role, '') AS role", parts_expr)
    )
    placeholder = "concat('<', part.type, ':', part.number, '>')"
    body = (
        f"array_join(transform(parts, part -> coalesce(part.text, {placeholder})), '')"
    )
    turn_struct = f"""struct(
        place,
        role = '{TRAINED_ROLE}' AS is_trained,
        concat('{TURN_START}', {_replace_all("role", _ROLE_ESCAPES)}, '\\n') AS head,
        {body} AS body,
        transform(
            filter(parts, part -> part.text IS NULL),
            part -> struct({placeholder} AS placeholder, part.type AS type, part.uri AS uri, part.tokens AS tokens)
        ) AS attachments
    )"""
    segments = indexed_df.groupBy(
        "conv_id", *aliased_columns(segment=f"(place - 1) DIV {segment_turns}")
    ).agg(
        *aliased_columns(
            turns=f"sort_array(collect_list({turn_struct}))",
            n_tokens=f"sum(aggregate(parts.tokens, {_TOKENS_PER_TURN}L, (total, more) -> total + more))",
        )
    )
    turn_lengths = f"transform(turns, one -> length(one.head) + length(one.body) + {len(TURN_END)})"
    body_end = f"ends[at] - {len(TURN_END)}"
    loss_span = f"if(one.is_trained, struct({body_end} - length(one.body) AS start, {body_end} AS end), NULL)"
    columns = aliased_columns(
        n_turns="bigint(size(turns))",
        formatted=f"array_join(transform(turns, one -> concat(one.head, one.body, '{TURN_END}')), '')",
        loss_spans=let(
            f"array_compact(transform(turns, (one, at) -> {loss_span}))",
            ends=prefix_sums(turn_lengths),
        ),
        attachments="flatten(turns.attachments)",
    )
    return segments.select("conv_id", "segment", *columns, "n_tokens")


def parse_conversations(segments: DataFrame) -> DataFrame:
    """Parse ``formatted`` back into ``turns`` (role, text) and add ``loss_text``, the text within the loss spans."""
    turn_pattern = quoted(
        f"{TURN_START}([^\n]*+)\n((?:[^<]++|<(?!{TURN_END[1:]}))*+){TURN_END}"
    )
    roles, texts = (
        f"regexp_extract_all(formatted, {turn_pattern}, {group})" for group in (1, 2)
    )
    turn_struct = f"struct({_unescape('head', _ROLE_ESCAPES)} AS role, {_unescape('body', _TEXT_ESCAPES)} AS text)"
    span_text = _unescape(
        "substring(formatted, span.start + 1, span.end - span.start)", _TEXT_ESCAPES
    )
    parsed_df = with_non_inlined_column(
        segments, "turns", f"zip_with({roles}, {texts}, (head, body) -> {turn_struct})"
    )
    return parsed_df.selectExpr(
        "*", f"array_join(transform(loss_spans, span -> {span_text}), '') AS loss_text"
    )


def _index_turns_and_attachments(turns: DataFrame) -> DataFrame:
    """Assign each turn a one-based ``place`` and each attachment a zero-based ``number`` within its conversation."""
    keyed_df = turns.selectExpr("*", "turn IS NULL AS is_unnumbered")
    attachments_in_turn = "size(filter(parts, part -> part.text IS NULL))"
    ordered_groups = OrderedGroups.of(
        keyed_df, ["conv_id"], ["is_unnumbered", "turn", "role", "parts"]
    )
    indexed_df = ordered_groups.scan(
        place=running_sum("1"), attached=running_sum(attachments_in_turn)
    ).rows()
    fields = comma_separated(
        f"part.{name} AS {name}" for name in ("type", "uri", "tokens", "text")
    )
    parts_expr = let(
        f"transform(parts, (part, at) -> struct({fields}, before + so_far[at] - 1 AS number))",
        before=f"attached - {attachments_in_turn}",
        so_far=prefix_sums("transform(parts, part -> int(part.text IS NULL))"),
    )
    return indexed_df.selectExpr("conv_id", "place", "role", f"{parts_expr} AS parts")


def _replace_all(expr: str, replacements: Iterable[tuple[str, str]]) -> str:
    for old, new in replacements:
        expr = f"replace({expr}, {quoted(old)}, {quoted(new)})"
    return expr


def _unescape(expr: str, escapes: tuple[tuple[str, str], ...]) -> str:
    return _replace_all(expr, ((escaped, raw) for raw, escaped in reversed(escapes)))
