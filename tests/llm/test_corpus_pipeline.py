"""End-to-end pipeline tests on a small corpus with synthetic PII."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from skystrata.llm.tokenizing import TOKEN_ID_DTYPE
from skystrata.runtime.scratch import staged
from tests.comparing import collect_rows
from tests.llm.corpora import (
    make_documents_df,
    make_low_quality_text,
    make_labels_df,
    make_edge_case_rows,
    reference_token_ids,
    make_prose,
    table,
)

BENCHMARK_ITEM = make_prose(500, 20).rstrip(".")
BASE_ROWS = [
    (seed, make_low_quality_text(seed) if seed % 5 == 0 else make_prose(seed))
    for seed in range(100)
]
INJECTED_ROWS = [
    (100, make_prose(1)),
    (101, f"{make_prose(101)} {BENCHMARK_ITEM}."),
    (102, f"{make_prose(102)} jo@example.org"),
]


def corpus(spark, data_dir, rows, labels, benchmark_items):
    make_documents_df(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    make_labels_df(spark, labels).toDF("doc_id", "quality").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    table(spark, benchmark_items, item_id=pa.int64(), text=pa.string()).write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return the output DataFrame of each pipeline stage, keyed by stage name."""
    labels = [(seed, int(seed % 5 != 0)) for seed, _ in BASE_ROWS]
    data_dir = corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        BASE_ROWS + INJECTED_ROWS + make_edge_case_rows(),
        labels,
        [(1, BENCHMARK_ITEM)],
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        docs_df = stage_outputs[name] = staged(stage(spark, docs_df, data_dir))
    return stage_outputs


def test_each_stage_applies_only_expected_changes(results):
    expected = dict(row for row in BASE_ROWS if row[0] % 5) | dict(INJECTED_ROWS)
    changes_by_stage = {
        "quality": {},
        "near_dedup": {100: None},
        "decontamination": {101: f"{make_prose(101)} [REMOVED]."},
        "pii": {102: f"{make_prose(102)} [EMAIL]"},
    }
    for name, changes in changes_by_stage.items():
        expected = {
            doc_id: text for doc_id, text in (expected | changes).items() if text
        }
        assert (
            dict(
                collect_rows(
                    results[name].where("doc_id BETWEEN 0 AND 999"), "doc_id", "text"
                )
            )
            == expected
        )


def test_preserves_input_schema(spark, results):
    assert results["pii"].dtypes == make_documents_df(spark, []).dtypes


def test_packs_all_retained_documents(results):
    texts_by_doc = dict(collect_rows(results["pii"], "doc_id", "text"))
    token_ids_by_doc = {}
    for doc_id, _, token_bytes in collect_rows(
        results["packing"], "doc_id", "piece", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(token_bytes, TOKEN_ID_DTYPE)
        )
    assert token_ids_by_doc == dict(
        zip(texts_by_doc, reference_token_ids(texts_by_doc.values(), end_id=0))
    )


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus(spark, tmp_path, [], [], [])).isEmpty()
