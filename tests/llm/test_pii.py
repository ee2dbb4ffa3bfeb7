"""Tests for PII detection and redaction. All names, addresses and numbers are synthetic."""

import hashlib
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skystrata.llm import queries
from skystrata.llm.corpus import read_table
from skystrata.llm.pii import PiiTagger
from skystrata.llm.pii_examples import generate_synthetic_examples
from skystrata.llm.pii_patterns import Span, find_pattern_spans
from skystrata.llm.pii_segments import Tokens
from skystrata.llm.semi_crf import Candidates, SemiCrf
from tests.comparing import collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_prose

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a@.+- (é0",
    "255",
    "256",
    "0255",
    "1.2.",
    "x.org",
    "4111 1111 1111 1111",
    "+1 555",
    "5550100",
]


def is_valid_match(kind, text):
    digits = [int(digit) for digit in re.findall("[0-9]", text)]
    luhn_sum = sum(
        digit if index % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for index, digit in enumerate(digits[::-1])
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in text.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def reference_spans(text):
    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]


def detect_pii(text, tagger=None):
    return [
        (kind, text[start:end])
        for kind, start, end in (tagger or PiiTagger.default()).spans_of([text])[0]
    ]


def enumerate_segmentations(n_tokens, start=0):
    if start == n_tokens:
        yield []
    for size, label in [(1, 0), *product((1, 2, 3), (1, 2))]:
        if start + size <= n_tokens:
            yield from (
                [(start, start + size, label), *rest]
                for rest in enumerate_segmentations(n_tokens, start + size)
            )


@settings(max_examples=500, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert find_pattern_spans(text) == reference_spans(text)


@pytest.mark.parametrize("seed", range(5))
def test_decode_finds_highest_scoring_segmentation(seed):
    rng = np.random.default_rng(seed)
    ends, sizes = np.array(
        [(end, size) for end in range(1, 6) for size in (1, 2, 3) if size <= end]
    ).T
    candidates = Candidates(
        np.zeros_like(ends), ends, sizes, np.arange(len(ends))[:, None], (1, 5, 3)
    )
    model = SemiCrf(rng.normal(size=(len(ends), 2)), rng.normal(size=(3, 3)))
    scores = model.segment_scores(candidates)

    def score_segmentation(segments):
        path = [0, *(label for *_, label in segments), 0]
        emission_score = sum(
            scores[end, end - start - 1, 0, label] for start, end, label in segments
        )
        return emission_score + model.transitions[path[:-1], path[1:]].sum()

    expected = [
        (0, *segment)
        for segment in max(enumerate_segmentations(5), key=score_segmentation)
        if segment[2]
    ]
    assert sorted(model.decode(candidates)) == expected


def test_model_detects_entities_missed_by_patterns():
    text = (
        "Dear Ana Lopez, call 415-555-0132 or write to jo [at] example [dot] org or jo@example.org. "
        "She was born on 12/03/1981 and lives at 221 Baker Street. Dr. Smith has SSN 000-05-1120."
    )
    assert detect_pii(text) == [
        ("person", "Ana Lopez"),
        ("dial_number", "415-555-0132"),
        ("mailbox", "jo [at] example [dot] org"),
        ("email", "jo@example.org"),
        ("birth_date", "12/03/1981"),
        ("street", "221 Baker Street"),
        ("person", "Smith"),
        ("national_id", "000-05-1120"),
    ]


def test_no_false_positives_on_pii_like_text():
    assert not detect_pii(
        "Version 3.2.1 came out on 12/03/1999 with 4,500 fixes at 10:30. The name of the game."
    )
    assert not detect_pii(
        "In 2020 New York had 8,804,190 people. Chapter 12 Main Results. Batch 1234567890123456."
    )


def test_accuracy_on_unseen_snippets():
    texts, true_spans = zip(*generate_synthetic_examples(400, seed=1))
    predicted_spans = PiiTagger.default().spans_of(texts)
    exact_matches = [
        {span[1:] for span in actual} == {span[1:] for span in expected}
        for actual, expected in zip(predicted_spans, true_spans)
    ]
    assert np.mean(exact_matches) > 0.97


def test_long_texts_are_fully_scanned_in_linear_time():
    text = (
        "a" * 300_000
        + " @ ! "
        + "7" * 100_000
        + " "
        + "then call 415-555-0132 and " * 400
    )
    assert detect_pii(text) == [("dial_number", "415-555-0132")] * 400


def test_learns_new_entity_type_from_annotated_rows(spark):
    rows = [
        (f"badge Q-{number} seen", [("badge", 6, 11)]) for number in range(100, 160)
    ]
    rows += [(f"room {number} seen", []) for number in range(100, 160)] + [(None, None)]
    annotated_df = spark.createDataFrame(
        rows, "text STRING, spans ARRAY<STRUCT<kind: STRING, start: INT, end: INT>>"
    )
    assert detect_pii("in room 512 badge Q-777 seen", PiiTagger.fit(annotated_df)) == [
        ("badge", "Q-777")
    ]


def test_entities_without_digits_symbols_or_titles_are_learned_and_redacted(spark):
    examples = []
    for seed in range(400):
        first_word, second_word, *_ = (
            word
            for word in re.findall("[a-z]+", make_prose(seed, 20).lower())
            if len(word) == 6
        )
        name = f"{first_word} {second_word}".title()
        address = f"{first_word} at {second_word} dot org"
        examples += [
            (f"{name} wrote", [Span("person", 0, len(name))]),
            (make_prose(seed, 12), []),
        ]
        examples.append((f"ask {address}", [Span("mailbox", 4, 4 + len(address))]))
    tagger = PiiTagger.from_examples(examples, ["person", "mailbox"])
    docs_df = make_documents_df(
        spark,
        [
            (1, "Ana Lopez wrote"),
            (2, "ask jo at example dot org"),
            (3, make_prose(999)),
        ],
    )
    expected = [(1, "[PERSON] wrote"), (2, "ask [MAILBOX]"), (3, make_prose(999))]
    assert collect_rows(tagger.redact(docs_df), "doc_id", "text") == expected


def test_score_pruning_preserves_decoded_entities():
    texts = [text for text, _ in generate_synthetic_examples(300, seed=2)] + [
        "",
        make_prose(1),
        "415-555-0132 " * 40,
    ]
    model = PiiTagger.default().model
    tokens = Tokens.of(texts)
    unpruned = model.decode(tokens.candidates())
    expected = [
        (tokens.firsts[text_index] + start, tokens.firsts[text_index] + end, label)
        for text_index, start, end, label in unpruned
    ]
    assert len(expected) > 100 and sorted(
        model.decode_sparse(tokens.contenders(model))
    ) == sorted(expected)


def test_warns_on_span_not_aligned_to_token_boundaries():
    with pytest.warns(UserWarning, match="whole tokens"):
        PiiTagger.from_examples(
            [("Ana Lopez wrote", [Span("person", 1, 9)])], ["person"]
        )


def test_redaction_changes_only_documents_with_pii(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "😀 jo@example.org at 192.0.2.1"),
            (2, make_prose(2)),
            *make_edge_case_rows(),
        ],
    )
    redacted_df = PiiTagger.default().redact(docs_df).cache()
    assert collect_rows(
        redacted_df.where("doc_id = 1"), "text", "n_chars", "spans"
    ) == [("😀 [EMAIL] at [IP]", 17, "extra")]
    assert collect_rows(redacted_df.where("NOT doc_id <=> 1")) == collect_rows(
        docs_df.where("NOT doc_id <=> 1")
    )
    assert PiiTagger.default().find(make_documents_df(spark, [])).isEmpty()


def test_query_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    texts = dict(
        collect_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    )
    result = collect_rows(queries.personal_data_spans(spark, data_dir))
    assert len(result) == len(texts)
    for doc_id, *counts, digest, serialized_spans in result:
        pattern_spans = [
            ":".join(map(str, span))
            for span in sorted(reference_spans(texts[doc_id]), key=lambda span: span[1])
        ]
        assert counts == [
            sum(span.startswith(kind) for span in pattern_spans)
            for kind in REFERENCE_PATTERNS
        ]
        assert digest == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        assert set(pattern_spans) <= set(serialized_spans.split(",")) and bool(
            pattern_spans
        ) == bool(serialized_spans)
