"""Tests for secret scanning. All credentials are synthetic."""

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from skystrata.llm import queries
from skystrata.llm.corpus import read_table
from skystrata.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    candidates,
    scan,
    build_trigram_index,
)
from skystrata.llm.trigram_queries import MATCH_ALL, build_trigram_query
from tests.comparing import sort_rows, get_query_plan, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_prose

ROWS = [
    (1, f"😀é Token = '{'ab12' * 6}' and API_KEY:abcdef, passwd=short"),
    (2, f"token:token: abcdefg AKIA{'X' * 15} AKIA{'X' * 16}{'0' * 24}"),
    (3, f"{'f' * 23} {'f' * 24}"),
    (
        4,
        f"ghp_{'x' * 36} -----BEGIN RSA PRIVATE KEY----- https://user:made-up@example.org xoxb-{'1' * 10}",
    ),
    (5, f"{make_prose(5, 3000)} " + "secret=abcdef " * 2000),
    (6, "toKen=abcdefgh; tok oke ken"),
    (6, "password=another-text"),
    (None, "apikey=no-id-here"),
    *make_edge_case_rows(),
]
PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "B", "abc", "ba", "[ab]", "[^a]", "[a-c]", ".", r"\b", "(?=a)"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.lists(inner, min_size=2, max_size=3).map(
            lambda options: f"({'|'.join(options)})"
        ),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{4,}"])).map(
            lambda pair: "(?:{}){}".format(*pair)
        ),
    ),
    max_leaves=6,
)


def reference_spans(text, rules=DEFAULT_RULES):
    matches = (
        (rule, match)
        for rule in rules
        for match in re.finditer(rule.pattern, text or "", re.ASCII)
    )
    spans = [
        (rule.kind, *match.span())
        for rule, match in matches
        if len(match[rule.value_group]) >= rule.min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_of(matches_df):
    return sort_rows(
        (doc_id, list(map(tuple, spans))) for doc_id, spans in matches_df.collect()
    )


def matches_query(query, text):
    operand_matches = (
        (
            operand in text.lower()
            if isinstance(operand, str)
            else matches_query(operand, text)
        )
        for operand in query.operands
    )
    return all(operand_matches) if query.operator == "AND" else any(operand_matches)


@settings(max_examples=300, deadline=None, database=None)
@given(
    PATTERNS,
    st.lists(st.sampled_from(["a", "B", "b", "abc", "ba", " "]), max_size=6).map(
        "".join
    ),
)
def test_every_regex_match_satisfies_trigram_query(pattern, text):
    assert all(
        matches_query(build_trigram_query(pattern), match[0])
        for match in re.finditer(pattern, text)
    )


def test_queries_include_required_trigrams():
    assignment_query, access_key_query, hex_query = (rule.query for rule in BASE_RULES)
    assert access_key_query.trigrams() == {"aki", "kia"}
    assert (
        matches_query(assignment_query, "APIkey")
        and matches_query(assignment_query, "api_key")
        and not matches_query(assignment_query, "api key")
    )
    assert (
        hex_query
        == build_trigram_query(r"\p{L}bc")
        == build_trigram_query("[a[b]]cd")
        == MATCH_ALL
    )


def test_spans_match_reference_scan(spark):
    matches_df = scan(make_documents_df(spark, ROWS))
    assert spans_of(matches_df) == sort_rows(
        (doc_id, reference_spans(text)) for doc_id, text in ROWS
    )
    assert not re.search("Python|InArrow|Pandas", get_query_plan(matches_df))


def test_prebuilt_index_selects_candidates_for_any_rules(spark):
    docs_df = make_documents_df(spark, ROWS[:4])
    rules = [Rule("short", "sh[io]rt")]
    index_df = build_trigram_index(docs_df).cache()
    assert collect_rows(candidates(index_df, BASE_RULES)) == [
        (1, ["assign"]),
        (2, ["assign", "access"]),
    ]
    assert spans_of(scan(docs_df, rules, index_df)) == [
        (doc_id, reference_spans(text, rules)) for doc_id, text in ROWS[:4]
    ]


def test_only_unindexed_rules_and_empty_input(spark):
    assert spans_of(scan(make_documents_df(spark, ROWS[2:3]), BASE_RULES[2:])) == [
        (3, [("hex", 24, 48)])
    ]
    assert scan(make_documents_df(spark, [])).isEmpty()


def test_query_on_sample_corpus(spark, data_root):
    def serialize_spans(text, rules):
        return ",".join(
            ":".join(map(str, span)) for span in reference_spans(text, rules)
        )

    data_dir, expected = f"{data_root}/sf0.01", []
    for doc_id, text in collect_rows(
        read_table(spark, data_dir, "documents"), "doc_id", "text"
    ):
        base_spans = serialize_spans(text, BASE_RULES)
        counts = [base_spans.count(rule.kind) for rule in BASE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(base_spans.encode()).hexdigest(),
                serialize_spans(text, DEFAULT_RULES),
            )
        )
    assert collect_rows(queries.secret_spans(spark, data_dir)) == expected
