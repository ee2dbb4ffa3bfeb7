import random

import numpy as np
import pyarrow as pa
import pytest

from skystrata.llm import queries
from skystrata.llm.corpus import read_table
from skystrata.llm.factorization import (
    TrainingExamples,
    FactorizationMachine,
    SparseRows,
)
from skystrata.llm.hashed_terms import count_terms
from skystrata.llm.toxicity import ToxicityModel
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_labels_df,
    make_edge_case_rows,
    make_prose,
)

# Synthetic abuse of fictional groups. Each word is equally common in both classes, so only pairs predict the label.
PHRASE_LABELS = {
    "rotten zorbians": 1,
    "rotten apples": 0,
    "cheer zorbians": 0,
    "cheer apples": 1,
}


def make_labeled_docs(seeds):
    phrases = [random.Random(seed).choice(list(PHRASE_LABELS)) for seed in seeds]
    rows = [
        (seed, f"{make_prose(seed, 10)} {phrase}")
        for seed, phrase in zip(seeds, phrases)
    ]
    return rows, [(seed, PHRASE_LABELS[phrase]) for seed, phrase in zip(seeds, phrases)]


def fit_model(spark, **options):
    rows, labels = make_labeled_docs(range(1000, 1400))
    docs_df = make_documents_df(spark, rows + make_edge_case_rows())
    return ToxicityModel.fit(
        docs_df,
        make_labels_df(spark, [*labels, (9000, 0), (9001, None), (-7, 0)]),
        **options,
    )


def compute_accuracy(spark, model):
    rows, labels = make_labeled_docs(range(2000, 2200))
    scores = collect_rows(model.score(make_documents_df(spark, rows)))
    return np.mean(
        [(score >= 0.5) == label for (_, score), (_, label) in zip(scores, labels)]
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(spark)


def test_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(6, 5)) * (rng.random((6, 5)) < 0.6)
    machine = FactorizationMachine(0.3, rng.normal(size=5), rng.normal(size=(2, 5)))
    interactions = np.triu(machine.factors.T @ machine.factors, k=1)
    expected = [0.3 + row @ machine.weights + row @ interactions @ row for row in dense]
    assert machine.logits(
        SparseRows(*dense.nonzero(), dense[dense != 0], dense.shape)
    ) == pytest.approx(expected)


def test_terms_ignore_case_and_punctuation_and_share_stems():
    counts = count_terms(pa.array(["“ÉCLAIR!”", "éclair", "éclairs", "lé"]))
    uppercase, lowercase, inflected, short = (
        set(counts.terms[counts.texts == index]) for index in range(4)
    )
    assert (
        uppercase == lowercase
        and len(uppercase) == 5
        and len(uppercase & inflected) == 4
        and len(short) == 1
    )


def test_learns_interactions_that_linear_model_misses(spark, model):
    assert compute_accuracy(spark, model) >= 0.95
    assert compute_accuracy(spark, fit_model(spark, rank=0)) <= 0.8


def test_learns_rare_neutral_word_interactions_in_long_documents(spark):
    # Each paired word occurs in 5% of documents, far from the other word. Half of the rest contain a synthetic insult.
    pairs = [(*phrase.split(), label) for phrase, label in PHRASE_LABELS.items()]
    train_templates = pairs + [("", "", 0), ("", "dolt", 1)] * 18

    def make_corpus(seeds, templates):
        samples = [(seed, *templates[seed % len(templates)]) for seed in seeds]
        rows = [
            (seed, f"{first} {make_prose(seed, 300)} {last}")
            for seed, first, last, _ in samples
        ]
        return make_documents_df(spark, rows), [
            (seed, label) for seed, *_, label in samples
        ]

    train_df, train_labels = make_corpus(range(2400), train_templates)
    test_df, test_labels = make_corpus(range(5000, 5200), pairs)
    scores = collect_rows(
        ToxicityModel.fit(train_df, make_labels_df(spark, train_labels)).score(test_df)
    )
    assert (
        np.mean(
            [
                (score >= 0.5) == label
                for (_, score), (_, label) in zip(scores, test_labels)
            ]
        )
        >= 0.95
    )


def test_every_training_term_has_weight_and_factors(model):
    rows, _ = make_labeled_docs(range(1000, 1400))
    terms = np.unique(count_terms(pa.array([text for _, text in rows])).terms)
    assert len(terms) > 4000 and model.machine.weights[terms].all()
    assert model.machine.factors[:, terms].any(axis=0).all()


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    dense = (
        rng.normal(size=(6, 5))
        * (rng.random((6, 5)) < 0.6)
        * (np.arange(6) % 5 > 0)[:, None]
    )
    blocks = [
        TrainingExamples(
            SparseRows(*dense.nonzero(), dense[dense != 0], dense.shape),
            np.arange(6) % 2,
            np.ones(6),
        )
    ] * 2

    def compute_loss(params):
        return FactorizationMachine(
            params[0], params[1:6], params[6:].reshape(2, 5)
        ).loss(blocks, np.arange(5))

    params = rng.normal(size=16)
    numerical_grad = [
        (compute_loss(params + step)[0] - compute_loss(params - step)[0]) / 2e-5
        for step in 1e-5 * np.eye(16)
    ]
    assert compute_loss(params)[1] == pytest.approx(numerical_grad, abs=1e-4)


def test_examples_without_terms_train_only_the_bias(spark):
    docs_df = make_documents_df(spark, [(1, None), (2, "!!!")])
    scores = collect_rows(
        ToxicityModel.fit(docs_df, make_labels_df(spark, [(1, 1), (2, 1)])).score(
            docs_df
        )
    )
    assert [score > 0.5 for _, score in scores] == [True, True]


def test_edge_cases_are_scored_and_duplicate_texts_score_equally(spark, model):
    scores = collect_rows(model.score(make_documents_df(spark, make_edge_case_rows())))
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        dict(scores)[9000] == dict(scores)[9001]
        and dict(scores)[9009] == dict(scores)[9010]
    )


def test_empty_tables(spark):
    empty_model = ToxicityModel.fit(
        make_documents_df(spark, []), make_labels_df(spark, [])
    )
    assert empty_model.score(make_documents_df(spark, [])).isEmpty()
    assert collect_rows(
        empty_model.score(make_documents_df(spark, [(1, "anything")]))
    ) == [(1, 0.5)]


def test_held_out_accuracy_on_the_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    labeled_df = scored_df.join(read_table(spark, data_dir, "labels"), "doc_id")
    predictions, labels = np.array(collect_rows(labeled_df, "predicted", "toxic")).T
    assert (
        predictions[labels == 1].mean() >= 0.85
        and predictions[labels == 0].mean() <= 0.01
    )
