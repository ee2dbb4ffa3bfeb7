import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from skystrata.llm import queries, simhash
from skystrata.llm.components import find_connected_components
from skystrata.llm.corpus import read_table
from skystrata.runtime.settings import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.comparing import sort_rows, collect_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, make_prose, table
from tests.llm.graphs import find_component_roots


def reference_fingerprint(text):
    words = re.findall(
        rb"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "").encode(),
    )
    shingles = [
        b" ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    rows_with_id = [row for row in fingerprints if row[0] is not None]
    roots = find_component_roots(
        (id_a, id_b)
        for (id_a, hash_a), (id_b, hash_b) in combinations(rows_with_id, 2)
        if (hash_a ^ hash_b).bit_count() <= 3
    )
    return sort_rows(
        (doc_id, fingerprint, roots.get(doc_id, doc_id))
        for doc_id, fingerprint in fingerprints
    )


def collect_unsigned_fingerprints(df):
    return sort_rows(
        (doc_id, fingerprint % 2**64, component)
        for doc_id, fingerprint, component in collect_rows(df)
    )


@pytest.mark.parametrize(
    "free_bits, distance", [(-1, 3), (0x0F0F_3333_5555_0101, 3), (-1, 1), (-1, 0)]
)
def test_masks_cover_all_bit_differences_within_hamming_distance(free_bits, distance):
    masks = np.array(simhash.covering_masks(free_bits, distance), np.int64)
    assert masks.all() and not (masks & ~free_bits).any()
    differences = np.array(
        [sum(1 << bit for bit in bits) for bits in combinations(range(64), distance)],
        np.uint64,
    )
    assert (differences[:, None] & masks.view(np.uint64) == 0).any(axis=1).all()


@pytest.mark.parametrize("bucket_size", [40, 10_000])
def test_components_match_brute_force_with_skewed_buckets(spark, bucket_size):
    rng = random.Random(1)
    centres = [rng.getrandbits(64) for _ in range(12)] + [0] * 8
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 5)))
        for _ in range(500)
    )
    fingerprints = [
        (doc_id, rng.choice(centres) ^ mask) for doc_id, mask in enumerate(flip_masks)
    ]
    signed_rows = [
        (doc_id, (fingerprint + 2**63) % 2**64 - 2**63)
        for doc_id, fingerprint in fingerprints
    ]
    fingerprints_df = table(
        spark, signed_rows, doc_id=pa.int64(), fingerprint=pa.int64()
    )
    assert collect_unsigned_fingerprints(
        simhash.with_components(fingerprints_df, bucket_size=bucket_size)
    ) == reference_components(fingerprints)


def test_components_of_path_and_star_graphs_without_broadcast(spark, configure):
    configure(BROADCAST_BYTES, 0)
    configure(HOT_KEY_ROWS, 50)
    path_nodes = random.Random(2).sample(range(40), 40)
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((1000, leaf) for leaf in range(800, 1000)),
        (5000, 5000),
    ]
    components_df = find_connected_components(
        table(spark, edges, one=pa.int64(), other=pa.int64())
    )
    assert collect_rows(components_df) == sorted(
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    )


def test_edge_case_rows(spark):
    rows = make_edge_case_rows()
    components_df = simhash.with_components(
        simhash.compute_fingerprints(make_documents_df(spark, rows))
    )
    assert collect_unsigned_fingerprints(components_df) == reference_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )


def test_deduplication_keeps_one_document_per_component(spark):
    long_text = make_prose(1, 4000)
    rows = [
        (5, long_text),
        (3, f"{long_text} more"),
        (3, f"{long_text} more"),
        (4, long_text.upper()),
        (6, make_prose(2)),
        (8, None),
        (7, ""),
    ]
    docs_df = make_documents_df(spark, [*rows, (None, "x"), (None, "x"), (None, "y")])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_rows(deduplicated_df, "doc_id", "stays") == [
        (doc_id, "extra") for doc_id in (None, None, 3, 6, 7)
    ]


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).isEmpty()


def test_query_on_sample_corpus(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    rows = collect_rows(read_table(spark, data_dir, "documents"), "doc_id", "text")
    expected = reference_components(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    result_df = queries.simhash_components(spark, data_dir)
    assert collect_rows(result_df) == [
        (doc_id, f"{fingerprint:016x}", root) for doc_id, fingerprint, root in expected
    ]
