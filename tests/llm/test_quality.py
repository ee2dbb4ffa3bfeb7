import zlib

import numpy as np
import pyarrow as pa
import pytest

from skystrata.llm import queries
from skystrata.llm.corpus import read_table
from skystrata.llm.quality import QualityRanker, fit_pairwise_ranker
from skystrata.llm.quality_signals import SIGNALS, compute_signals
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_low_quality_text,
    make_labels_df,
    make_edge_case_rows,
    make_prose,
)

TRAINING_ROWS = [
    (seed, make_low_quality_text(seed) if seed % 5 == 0 else make_prose(seed))
    for seed in range(150)
]


@pytest.fixture(scope="module")
def ranker(spark):
    labels = [(seed, int(seed % 5 != 0)) for seed, _ in TRAINING_ROWS] + [
        (1, 1),
        (2, 0),
        (3, None),
        (None, 0),
        (999, 1),
    ]
    return QualityRanker.fit(
        make_documents_df(
            spark, TRAINING_ROWS + TRAINING_ROWS[:3] + make_edge_case_rows()
        ),
        make_labels_df(spark, labels),
    )


def test_pairwise_ranker_recovers_true_weights():
    rng = np.random.default_rng(0)
    features, (left, right) = rng.normal(size=(300, 3)), rng.integers(
        300, size=(2, 5000)
    )
    left_preferred = (features[left] - features[right]) @ [2, -1, 0] > rng.logistic(
        size=5000
    )
    weights = fit_pairwise_ranker(
        features,
        np.where(left_preferred, left, right),
        np.where(left_preferred, right, left),
    )
    assert weights == pytest.approx([2, -1, 0], abs=0.15)


def test_signals_are_computed_per_text():
    rows = compute_signals(pa.array(["GO GO GO GO GO | the", "", "the the the"]))
    actual = dict(zip(SIGNALS, rows[0]))
    expected = {
        "shouted": 0.5,
        "letterless": 0.1,
        "most_frequent_word": 0.4,
        "stutters": 0.4,
        "repeated_triples": 0.2,
    }
    assert {name: actual[name] for name in expected} == expected
    assert not rows[1].any()
    assert np.array_equal(rows[2], compute_signals(pa.array(["the the the"]))[0])


def test_drops_unseen_low_quality_text_and_keeps_prose(spark, ranker):
    docs_df = make_documents_df(
        spark,
        [
            (seed, make_low_quality_text(seed) if seed % 2 else make_prose(seed))
            for seed in range(200, 240)
        ],
    )
    filtered_df = ranker.keep(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_rows(filtered_df, "doc_id", "score") == [
        (seed, "extra") for seed in range(200, 240, 2)
    ]


def test_clean_corpus_is_retained_unless_reject_share_is_set(spark, ranker):
    docs_df = make_documents_df(
        spark, [(seed, make_prose(seed, seed - 200)) for seed in range(300, 400)]
    )
    assert ranker.keep(docs_df).count() == 100
    assert ranker.keep(docs_df, reject_share=0.25).count() == pytest.approx(75, abs=2)


def test_edge_case_rows_are_scored_and_identical_texts_score_equally(spark, ranker):
    scored_rows = collect_rows(
        ranker.score(make_documents_df(spark, make_edge_case_rows())),
        "doc_id",
        "score",
        "accepted",
    )
    scores = {doc_id: score for doc_id, score, _ in scored_rows}
    assert len(scored_rows) == len(make_edge_case_rows())
    assert all(
        0 <= score <= 1 and accepted == (score >= 0.7)
        for _, score, accepted in scored_rows
    )
    assert scores[9000] == scores[9001] and scores[9009] == scores[9010]


@pytest.mark.parametrize(
    "rows, stated",
    [([], []), (TRAINING_ROWS[:6], []), (TRAINING_ROWS[:6], [(0, 0), (5, 0)])],
)
def test_keeps_all_documents_when_no_preference_pairs_exist(spark, rows, stated):
    docs_df = make_documents_df(spark, rows)
    assert QualityRanker.fit(docs_df, make_labels_df(spark, stated)).keep(
        docs_df
    ).count() == len(rows)


def test_held_out_labels_are_excluded_from_training(spark):
    training_df = queries.QUALITY_HOLDOUT.training_labels(
        make_labels_df(spark, [(doc_id, 1) for doc_id in range(50)]), "label"
    )
    assert collect_rows(training_df) == [
        (doc_id, 1) for doc_id in range(50) if zlib.crc32(str(doc_id).encode()) % 4 != 2
    ]


def test_held_out_accuracy_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    held_out_df = (
        queries.quality_scores(spark, data_dir)
        .where("held_out")
        .join(read_table(spark, data_dir, "labels"), "doc_id")
    )
    predictions, labels = np.array(collect_rows(held_out_df, "predicted", "quality")).T
    assert (
        predictions[labels == 1].mean() >= 0.98
        and predictions[labels == 0].mean() <= 0.1
    )
