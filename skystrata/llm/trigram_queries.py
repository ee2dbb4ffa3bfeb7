"""Translate a regular expression into a Boolean query over a text's lowercased trigrams.

Based on Cox, "Regular expression matching with a trigram index" (2012). Every matching text satisfies the query.
Unsupported syntax adds no constraints, so it can cause false positives but never false negatives.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass
from re import _constants as syntax
from re import _parser
from typing import NamedTuple

from skystrata.functions.sql import quoted

_MAX_EXACT_STRINGS = 16
# Syntax that Java and Python parse differently: nested character classes, class intersections, and \v.
_JAVA_ONLY_SYNTAX = re.compile(r"\[[^\]]*\[|&&|\\v")


@dataclass(frozen=True)
class Query:
    """A Boolean query that combines ``operands`` (trigrams or subqueries) with an ``operator`` (AND or OR)."""

    operator: str
    operands: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        return {
            trigram
            for operand in self.operands
            for trigram in (
                [operand] if isinstance(operand, str) else operand.trigrams()
            )
        }

    def sql(self, trigrams_expr: str) -> str:
        """Render the query as a SQL predicate on the array expression ``trigrams_expr``."""
        predicates = (
            (
                f"array_contains({trigrams_expr}, {quoted(operand)})"
                if isinstance(operand, str)
                else operand.sql(trigrams_expr)
            )
            for operand in self.operands
        )
        return f"({f' {self.operator} '.join(sorted(predicates)) or 'true'})"


MATCH_ALL = Query("AND", frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the trigram query for a pattern, or return ``MATCH_ALL`` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(_parser.parse(pattern)).query()
    except re.error:
        return MATCH_ALL


class _RegexInfo(NamedTuple):
    """A subpattern's exact match set (``spellings``) if small, or else a query its matches satisfy (``demands``)."""

    spellings: frozenset[str] | None = None
    demands: Query = MATCH_ALL

    def query(self) -> Query:
        if self.spellings is None:
            return self.demands
        return _any_of(
            _all_of(text[i : i + 3] for i in range(len(text) - 2))
            for text in self.spellings
        )


_EMPTY_STRING_SET = frozenset([""])


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    """Take the cross product of adjacent nodes' exact sets, flushing it to a query whenever it cannot be extended."""
    clauses, exact_strings = [], _EMPTY_STRING_SET
    for info in (_analyze_node(*node) for node in nodes):
        if (
            info.spellings
            and len(exact_strings) * len(info.spellings) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = frozenset(
                prefix + suffix for prefix in exact_strings for suffix in info.spellings
            )
        else:
            clauses += [_RegexInfo(exact_strings).query(), info.demands]
            exact_strings = info.spellings or _EMPTY_STRING_SET
    return (
        _RegexInfo(demands=_all_of([*clauses, _RegexInfo(exact_strings).query()]))
        if clauses
        else _RegexInfo(exact_strings)
    )


def _analyze_node(opcode: int, argument: object) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL if chr(argument).isascii():
            return _RegexInfo(frozenset([chr(argument).lower()]))
        case syntax.RANGE if argument[1] - argument[0] < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node(syntax.LITERAL, code)
                    for code in range(argument[0], argument[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in argument])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in argument[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation(
                    [_RegexInfo(_EMPTY_STRING_SET), _analyze_sequence(body)]
                )
            return _RegexInfo(
                demands=_analyze_sequence([*body] * min(min_repeats, 3)).query()
            )
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return _RegexInfo(_EMPTY_STRING_SET)
    return _RegexInfo()


def _analyze_alternation(alternatives: list[_RegexInfo]) -> _RegexInfo:
    if all(info.spellings for info in alternatives):
        exact_strings = frozenset().union(*(info.spellings for info in alternatives))
        if len(exact_strings) <= _MAX_EXACT_STRINGS:
            return _RegexInfo(exact_strings)
    return _RegexInfo(demands=_any_of(info.query() for info in alternatives))


def _all_of(operands: Iterable[Query | str]) -> Query:
    return Query("AND", frozenset(operands) - {MATCH_ALL})


def _any_of(operands: Iterable[Query]) -> Query:
    operands = frozenset(operands)
    return MATCH_ALL if MATCH_ALL in operands else Query("OR", operands)
