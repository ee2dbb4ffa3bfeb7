"""Scan for secrets with a trigram inverted index, using only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query. The posting lists of those trigrams identify candidate
documents, and the regex runs only on those. A rule with no required trigrams runs on every document.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from skystrata.functions.arrays import let, prefix_sums
from skystrata.functions.sql import comma_separated, aliased_columns, quoted
from skystrata.llm.trigram_queries import MATCH_ALL, Query, build_trigram_query
from skystrata.operators.columns import with_non_inlined_column
from skystrata.operators.joins import Lookup


@dataclass(frozen=True)
class Rule:
    """A secret detection rule whose ``pattern`` is a Java regex that must not match the empty string.

    Matches are leftmost and non-overlapping. A match is discarded, and not retried, if capture group ``value_group``
    has fewer than ``min_length`` characters.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 1

    @property
    def query(self) -> Query:
        return build_trigram_query(self.pattern)


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# The published formats of widely used credentials.
FORMAT_RULES = (
    Rule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule("google", r"\bAIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("url_login", r"://[^\s:/@]++:[^\s/@]++@"),
)
DEFAULT_RULES = (*BASE_RULES, *FORMAT_RULES)


def build_trigram_index(
    docs: DataFrame, trigrams: Collection[str] | None = None
) -> DataFrame:
    """Return distinct (``trigram``, ``doc_id``) postings for the ASCII trigrams in each lowercased text.

    Persist the full index to try new rules without rescanning the corpus. For a one-off scan, pass the
    ``trigrams`` that the rules use, so that only their postings are shuffled.
    """
    # Slicing bytes takes constant time, whereas slicing a string counts characters from the start.
    lowercased_df = with_non_inlined_column(
        docs.select("doc_id", "text"), "bytes", "binary(lower(text))"
    )
    positions = lowercased_df.selectExpr(
        "doc_id",
        "bytes",
        "explode(sequence(1, greatest(length(bytes) - 2, 1))) AS place",
    )
    postings = positions.selectExpr(
        "string(substring(bytes, place, 3)) AS trigram", "doc_id"
    )
    trigram = col("trigram")
    return postings.where(
        trigram.rlike(r"\p{ASCII}{3}") if trigrams is None else trigram.isin(*trigrams)
    ).distinct()


def candidates(index: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each ``doc_id`` that matches an indexed rule's trigram query, with the ``kinds`` of the matching rules.

    All posting lists are intersected in one aggregation by document, so frequent trigrams do not become hot keys.
    """
    postings = index.where(col("trigram").isin(*_collect_rule_trigrams(rules)))
    doc_trigrams = postings.groupBy("doc_id").agg(
        *aliased_columns(present="collect_set(trigram)")
    )
    indexed_rules = (rule for rule in rules if rule.query != MATCH_ALL)
    kinds = comma_separated(
        f"if({rule.query.sql('present')}, {quoted(rule.kind)}, NULL)"
        for rule in indexed_rules
    )
    doc_kinds = doc_trigrams.selectExpr(
        "doc_id", f"array_compact(array({kinds})::ARRAY<STRING>) AS kinds"
    )
    return doc_kinds.where("size(kinds) > 0")


def scan(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each ``doc_id`` with its secret ``spans`` (kind, start, end), sorted by start and then rule order.

    Offsets are in code points with exclusive ends; null or empty text has no spans. ``index`` is the precomputed
    output of ``build_trigram_index`` for these documents, and is built if omitted.

    Long text is not truncated. All rows are returned, including duplicates and rows with a null id. Other columns are
    ignored, and empty input yields no rows.
    """
    if index is None:
        index = build_trigram_index(docs, _collect_rule_trigrams(rules))
    docs_with_kinds = Lookup(candidates(index, rules), ["doc_id"]).join(
        docs.select("doc_id", "text"), "left"
    )
    sorted_spans = f"sort_array(concat({comma_separated(_match_rule_spans(rule, rank) for rank, rule in enumerate(rules))}))"
    spans = f"transform({sorted_spans}, span -> struct(span.kind AS kind, span.start AS start, span.end AS end))"
    return with_non_inlined_column(docs_with_kinds, "spans", spans).select(
        "doc_id", "spans"
    )


def _collect_rule_trigrams(rules: Sequence[Rule]) -> list[str]:
    return sorted({trigram for rule in rules for trigram in rule.query.trigrams()})


def _match_rule_spans(rule: Rule, rank: int) -> str:
    """Build SQL for a rule's spans. Spark returns no match offsets, so they are derived from match and gap lengths."""
    pattern = quoted(rule.pattern)
    kind = quoted(rule.kind)
    span = f"struct(ends[at] - length(found) AS start, {rank} AS rank, {kind} AS kind, ends[at] AS end)"
    validated_spans = f"transform(matches, (found, at) -> if(length(secrets[at]) >= {rule.min_length}, {span}, NULL))"
    spans = let(
        f"array_compact({validated_spans})",
        matches=f"regexp_extract_all(text, {pattern}, 0)",
        secrets=f"regexp_extract_all(text, {pattern}, {rule.value_group})",
        gaps=f"split(text, {pattern}, -1)",
        ends=prefix_sums(
            "transform(matches, (found, at) -> length(gaps[at]) + length(found))"
        ),
    )
    is_candidate = (
        "true"
        if rule.query == MATCH_ALL
        else f"kinds IS NOT NULL AND array_contains(kinds, {kind})"
    )
    return f"if({is_candidate} AND text RLIKE {pattern}, {spans}, array())"
