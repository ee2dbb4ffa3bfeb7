import hashlib
import re
import string

import pyarrow as pa
import pytest

from skystrata.llm import decontamination, queries
from skystrata.llm.corpus import read_table
from skystrata.llm.decontamination import Decontaminator
from skystrata.llm.words import Words
from skystrata.runtime.scratch import staged
from skystrata.runtime.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.comparing import sort_rows, get_query_plan, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_prose, table

BENCHMARK_ITEMS = [
    (2, make_prose(100, 25)),
    (10, make_prose(100, 25)),
    (3, make_prose(101, 10)),
    (4, "Naïve  café"),
    (4, "two words"),
    (5, None),
    (6, "?!"),
    (None, "no id"),
    (7, "la " * 12),
]
ROWS = [
    (1, f"{make_prose(1)} {BENCHMARK_ITEMS[0][1].upper()} {make_prose(2)}"),
    (2, f"😀 naïve-café! {make_prose(3)} {BENCHMARK_ITEMS[2][1]}"),
    (3, " ".join(BENCHMARK_ITEMS[2][1].split()[:9])),
    (4, "naïve"),
    (5, "café NAÏVE café"),
    (6, "la " * 300),
    (7, "two words"),
    *make_edge_case_rows(),
]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokenize_words(text):
    return tuple(
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))
    )


def reference_contamination(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize_words(text)
        for start in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(words[start : start + 10], set()).add(item_id)
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in rows:
        words = tokenize_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if item_ids := item_ids_by_ngram.get(words[start : start + size]):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids - {None})
        )


def benchmark(spark, items=BENCHMARK_ITEMS):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 500, "block_bytes": 250}])
def test_find_matches_brute_force_across_shard_and_block_sizes(spark, sizes):
    matches_df = Decontaminator(benchmark(spark), **sizes).find(
        make_documents_df(spark, ROWS, partitions=1)
    )
    assert collect_rows(matches_df.drop("spans")) == sort_rows(
        reference_contamination(ROWS, BENCHMARK_ITEMS)
    )


@pytest.mark.parametrize("block_bytes", [400, 10_000])
def test_remove_replaces_merged_spans_and_preserves_other_data(spark, block_bytes):
    docs_df = make_documents_df(
        spark,
        [
            (1, "😀 Naïve-café, two words! Stay; two  words"),
            (2, "two clean words"),
            (3, None),
        ],
    )
    cleaned_df = Decontaminator(benchmark(spark), block_bytes=block_bytes).remove(
        docs_df
    )
    assert cleaned_df.columns == docs_df.columns
    assert collect_rows(cleaned_df, "doc_id", "text", "n_chars", "found") == [
        (1, "😀 [REMOVED]! Stay; [REMOVED]", 28, "extra"),
        (2, "two clean words", 15, "extra"),
        (3, None, None, "extra"),
    ]


def test_earlier_blocks_stage_one_row_per_distinct_matched_text(spark, monkeypatch):
    staged_dfs = []

    def staged_spy(df):
        staged_dfs.append(staged(df))
        return staged_dfs[-1]

    monkeypatch.setattr(decontamination, "staged", staged_spy)
    items = [(1, "red fox"), (2, "blue hen"), (3, "fox trot")]
    rows = list(
        enumerate(["a red fox trot"] * 30 + [make_prose(seed) for seed in range(30)])
    )
    matches_df = Decontaminator(benchmark(spark, items), block_bytes=1).find(
        make_documents_df(spark, rows)
    )
    assert collect_rows(matches_df.drop("spans")) == sort_rows(
        reference_contamination(rows, items)
    )
    assert [df.count() for df in staged_dfs] == [1, 0]


def test_remove_handles_hot_key_duplicates_without_broadcast(spark, configure):
    configure(BROADCAST_BYTES, 0)
    configure(HOT_KEY_ROWS, 10)
    rows = [
        *enumerate(["a red fox trot"] * 60),
        (None, "red fox"),
        (60, "clean"),
        (61, None),
    ]
    docs_df = make_documents_df(spark, rows).selectExpr(
        "*", "1 AS doc", "2 AS digest", "3 AS _salt", "4 AS item_ids"
    )
    cleaned_df = Decontaminator(
        benchmark(spark, [(1, "red fox"), (2, "fox trot")]), block_bytes=1
    ).remove(docs_df)
    assert cleaned_df.dtypes == docs_df.dtypes
    expected = [
        *enumerate(["a [REMOVED]"] * 60),
        (None, "[REMOVED]"),
        (60, "clean"),
        (61, None),
    ]
    assert collect_rows(cleaned_df, "doc_id", "text") == sort_rows(expected)


def test_benchmark_is_tokenized_only_on_executors(spark, monkeypatch):
    # The patch only affects the driver: Python workers on the executors re-import the class.
    monkeypatch.delattr(Words, "of")
    matches_df = Decontaminator(benchmark(spark).repartition(3), block_bytes=400).find(
        make_documents_df(spark, ROWS)
    )
    assert collect_rows(matches_df.drop("spans")) == sort_rows(
        reference_contamination(ROWS, BENCHMARK_ITEMS)
    )


def test_loads_blocks_from_spark_only_filesystem(spark, tmp_path, monkeypatch):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.blocks.link./shared", tmp_path.as_uri()
    )
    monkeypatch.setattr(
        "skystrata.llm.benchmark_blocks.scratch_folder",
        lambda _: "viewfs://blocks/shared/new blocks",
    )
    matches_df = Decontaminator(benchmark(spark)).find(make_documents_df(spark, ROWS))
    assert collect_rows(matches_df.drop("spans")) == sort_rows(
        reference_contamination(ROWS, BENCHMARK_ITEMS)
    )


def test_empty_inputs(spark):
    assert (
        Decontaminator(benchmark(spark), block_bytes=400)
        .find(make_documents_df(spark, []))
        .isEmpty()
    )
    assert Decontaminator(benchmark(spark)).find(make_documents_df(spark, [])).isEmpty()
    assert collect_rows(
        Decontaminator(benchmark(spark, [])).find(
            make_documents_df(spark, [(1, "a b")])
        )
    ) == [(1, 2, 0, [], [])]


def test_corpus_is_scanned_once_without_shuffle(spark, data_root):
    docs_df = read_table(spark, f"{data_root}/sf0.001", "documents")
    plan = get_query_plan(Decontaminator(benchmark(spark)).remove(docs_df))
    assert "Exchange" not in plan and plan.count("over_batch(") == 1


def test_query_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = collect_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = [
        (
            doc_id,
            n_words,
            n_matched,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            n_matched > 0,
        )
        for doc_id, n_words, n_matched, item_ids in reference_contamination(
            rows, collect_rows(read_table(spark, data_dir, "benchmark"))
        )
    ]
    assert any(row[-1] for row in expected)
    assert collect_rows(queries.benchmark_contamination(spark, data_dir)) == expected
