import random
import re
from itertools import combinations

import pytest
import regex

from skystrata.llm.spot_signatures import SpotSigs, jaccard
from tests.comparing import sort_rows, get_query_plan, collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_low_quality_text,
    make_edge_case_rows,
    make_prose,
)
from tests.llm.graphs import find_component_roots


def reference_signatures(text, spot_sigs=SpotSigs()):
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    content_words = [word for word in words if word not in spot_sigs.anchors]
    signatures = set()
    offset = 0
    gap = 0
    for word in words:
        offset, gap = (
            (offset, 0) if word in spot_sigs.anchors else (offset + 1, gap + 1)
        )
        if not gap or gap > spot_sigs.max_gap or words[:gap] == content_words[:offset]:
            next_words = content_words[
                offset : offset + spot_sigs.chain_length * spot_sigs.spot_distance
            ]
            signatures.add(
                (
                    word,
                    *next_words[spot_sigs.spot_distance - 1 :: spot_sigs.spot_distance],
                )
            )
    return signatures or {text or ""}


def jaccard_similarity(left, right):
    return len(left & right) / len(left | right)


def reference_clusters(rows, threshold=0.8):
    doc_signatures = [
        (doc_id, reference_signatures(text))
        for doc_id, text in rows
        if doc_id is not None
    ]
    roots = find_component_roots(
        (id_a, id_b)
        for (id_a, set_a), (id_b, set_b) in combinations(doc_signatures, 2)
        if jaccard_similarity(set_a, set_b) >= threshold
    )
    return sort_rows((doc_id, roots.get(doc_id, doc_id)) for doc_id, _ in rows)


def mutate_text(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


@pytest.mark.parametrize(
    "method",
    [SpotSigs(), SpotSigs(["the", "of"], chain_length=2, spot_distance=2, max_gap=3)],
)
def test_signature_counts_and_similarity_match_reference(spark, method):
    texts = [
        make_prose(1),
        mutate_text(make_prose(1), 5, 0),
        make_prose(1).upper().replace(".", " !"),
        make_low_quality_text(1),
        "the",
        "",
        None,
        "?",
    ]
    signatures_df = make_documents_df(spark, enumerate(texts)).selectExpr(
        "doc_id", f"{method.signatures('text')} AS own"
    )
    pairs_df = signatures_df.selectExpr(
        "*", "first(own) OVER (ORDER BY doc_id) AS other"
    )
    signature_sets = [reference_signatures(text, method) for text in texts]
    similarity_df = pairs_df.selectExpr(
        "doc_id", "size(own)", jaccard("own", "other"), method.are_near("own", "other")
    )
    assert collect_rows(similarity_df) == [
        (
            doc_id,
            len(signatures),
            jaccard_similarity(signatures, signature_sets[0]),
            jaccard_similarity(signatures, signature_sets[0]) >= 0.8,
        )
        for doc_id, signatures in enumerate(signature_sets)
    ]
    assert not re.search("Python|InArrow|Pandas", get_query_plan(signatures_df))


def test_clusters_match_brute_force(spark):
    shared_passage = make_prose(50, 60)
    texts = [
        mutate_text(make_prose(seed % 4, 200), seed % 11, seed) + shared_passage
        for seed in range(90)
    ]
    texts += [
        " ".join(make_prose(60, 400).split()[:n_words])
        for n_words in range(100, 400, 25)
    ]
    rows = [
        *enumerate(random.Random(0).sample(texts, len(texts))),
        *make_edge_case_rows(),
    ]
    assert collect_rows(
        SpotSigs().classes(make_documents_df(spark, rows))
    ) == reference_clusters(rows)


def test_pruning_preserves_matches_between_small_sets_at_threshold(spark):
    rng = random.Random(1)
    phrases = [f"the a{i} b{i} c{i} d{i}" for i in range(16)]
    rows = [
        (doc_id, " ".join(rng.sample(phrases, rng.randint(3, 10))))
        for doc_id in range(400)
    ]
    expected = reference_clusters(rows)
    assert 100 < len({cluster_id for _, cluster_id in expected}) < 380
    assert collect_rows(SpotSigs().classes(make_documents_df(spark, rows))) == expected


def test_templated_pages_avoid_all_pairs_comparison(spark, monkeypatch):
    def make_phrases(name, count):
        return " ".join(f"the {name} a{i} b{i} c{i}" for i in range(count))

    unique_phrase_counts = [15] * 300 + [8] * 50 + [11] * 50
    rows = [
        (page, f"{make_phrases('template', 85)} {make_phrases(f'page{page}', count)}")
        for page, count in enumerate(unique_phrase_counts)
    ]
    pair_counts = []
    original_verify = SpotSigs._verify

    def verify_spy(spot_sigs, pairs_df, signatures_by_node):
        pair_counts.append(pairs_df.select("node", "other").distinct().count())
        return original_verify(spot_sigs, pairs_df, signatures_by_node)

    monkeypatch.setattr(SpotSigs, "_verify", verify_spy)
    assert collect_rows(
        SpotSigs().classes(make_documents_df(spark, rows))
    ) == reference_clusters(rows)
    assert sum(pair_counts) <= len(rows)


def test_empty_input(spark):
    assert SpotSigs().classes(make_documents_df(spark, [])).isEmpty()
