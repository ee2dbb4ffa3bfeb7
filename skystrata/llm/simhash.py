"""Near-duplicate detection with SimHash and covering locality-sensitive hashing.

Fingerprints are bucketed by bit masks chosen so that any pair within the Hamming distance threshold collides under at
least one mask (Pagh, "Locality-sensitive hashing without false negatives", 2016). No matching pair is missed, and
every candidate pair is verified.

Fingerprints are deduplicated before bucketing. Oversized buckets are split recursively on the bits their mask does not
use, until they are small enough or too few bits remain for them to be large. Tasks emit a spanning forest of their
buckets rather than all matching pairs.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import cycle, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from skystrata.functions.sql import comma_separated, aliased_columns
from skystrata.llm.batches import map_arrow_partitions, apply_text_udf
from skystrata.llm.components import find_connected_components
from skystrata.operators.joins import Lookup, broadcast_if_small, estimate_total_bytes
from skystrata.runtime.scratch import materialize, materialize_with_metrics

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS = 64
_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash of a text: the bits set in more than half of its shingles' XXH64 hashes.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(_BITS, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, _BITS)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.int32)
        num_shingles = num_shingles + len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each document's ``doc_id`` and 64-bit ``fingerprint``.

    Null or empty texts get fingerprint 0, long texts are not truncated, and a tied bit is left unset. Duplicate rows
    are preserved, other columns are ignored, and empty input returns no rows.
    """

    def hash_texts(texts: pa.Array) -> list:
        return [
            [
                compute_simhash(text, shingle_words)
                for text in texts.cast(pa.large_binary()).to_pylist()
            ]
        ]

    hashed = apply_text_udf(
        docs.sparkSession, hash_texts, pa.schema({"fingerprint": pa.int64()})
    )
    return docs.select(
        col("doc_id").cast("bigint"), hashed["fingerprint"].alias("fingerprint")
    )


def with_components(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = 1 << 13,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so all texts without words share
    a component. Rows with a null id add no edges and get a null component. ``bucket_size`` limits the number of
    fingerprints compared per bucket and does not affect the result.
    """
    fingerprints = materialize(fingerprints.select("doc_id", "fingerprint"))
    by_fingerprint = fingerprints.where("doc_id IS NOT NULL").groupBy("fingerprint")
    nodes = materialize(
        by_fingerprint.agg(*aliased_columns(node="min(doc_id)", copies="count(*)"))
    )
    buckets = _build_candidate_buckets(
        nodes.select("fingerprint", "node"), max_distance, bucket_size
    )
    edges = map_arrow_partitions(
        buckets,
        partial(_link_near_duplicates, max_distance),
        pa.schema({"node": pa.int64(), "root": pa.int64()}),
    )
    duplicates = (
        Lookup(find_connected_components(edges), ["node"])
        .join(nodes, "left")
        .where("copies > 1 OR root IS NOT NULL")
    )
    root_lookup = Lookup(
        duplicates.selectExpr("fingerprint", "coalesce(root, node) AS root"),
        ["fingerprint"],
    )
    component_expr = "if(doc_id IS NULL, NULL, coalesce(root, doc_id)) AS component_id"
    return root_lookup.join(fingerprints, "left").selectExpr(
        "doc_id", "fingerprint", component_expr
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each component, deduplicating its rows.

    Rows with a null id are kept, one per distinct text. Texts are not shuffled if the ids to drop can be broadcast.
    """
    grouped = with_components(
        compute_fingerprints(docs, shingle_words), max_distance
    ).groupBy("doc_id")
    doc_stats = grouped.agg(
        *aliased_columns(stays="bool_or(doc_id <=> component_id)", n_rows="count(*)")
    )
    duplicate_ids = doc_stats.where("NOT stays OR n_rows > 1")
    duplicate_ids, metrics = materialize_with_metrics(
        duplicate_ids,
        bytes=estimate_total_bytes(duplicate_ids.schema),
        repeated="count_if(stays)",
    )

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        ids = broadcast_if_small(ids, metrics["bytes"]).alias("ids")
        return docs.alias("docs").join(ids, expr("docs.doc_id <=> ids.doc_id"), how)

    unique_docs = filter_by_ids(duplicate_ids, "anti")
    if not metrics["repeated"]:
        return unique_docs
    return unique_docs.union(
        filter_by_ids(duplicate_ids.where("stays"), "semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def covering_masks(free_bits: int, max_distance: int) -> list[int]:
    """Build signed 64-bit masks over ``free_bits`` such that, for any ``max_distance`` bits, some mask excludes them.

    The free bits are labelled round-robin with the non-zero vectors of dimension ``max_distance + 1`` over GF(2). Mask
    v selects the bits whose label has an odd dot product with v. No ``max_distance`` labels can span the space, so
    some v is orthogonal to all of them.
    """
    vectors = range(1, 2 << max_distance)
    bits = [
        bit for bit in (np.int64(1) << np.arange(_BITS)).tolist() if free_bits & bit
    ]
    labelled_bits = list(zip(bits, cycle(vectors)))
    return [
        sum(bit for bit, label in labelled_bits if (label & vector).bit_count() % 2)
        for vector in vectors
    ]


def _build_candidate_buckets(
    nodes: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return a ``members`` array per bucket. Any two fingerprints within ``max_distance`` share at least one bucket."""
    bucket_key = ["mask", "masked"]
    # With fewer free bits than labels, a mask could be empty. The few free bits already bound such a bucket's size.
    can_split = f"bit_count(~mask) >= {(2 << max_distance) - 1}"
    members, masks, levels = nodes.selectExpr("*", "0L AS mask"), [0], []
    while True:
        submask_entries = comma_separated(
            f"{mask}L, {_long_array_literal(covering_masks(~mask, max_distance))}"
            for mask in masks
        )
        members = members.selectExpr(
            "*", f"explode(map({submask_entries})[mask]) AS added"
        ).select(
            "fingerprint",
            "node",
            *aliased_columns(
                mask="mask | added", masked="fingerprint & (mask | added)"
            ),
        )
        oversized = Lookup(
            members.groupBy(bucket_key)
            .count()
            .where(f"count > {bucket_size} AND {can_split}")
            .select(bucket_key),
            bucket_key,
        )
        leaf_buckets = oversized.join(members, "anti").groupBy(bucket_key)
        levels.append(
            leaf_buckets.agg(
                *aliased_columns(members="collect_list(struct(fingerprint, node))")
            )
        )
        if not (
            masks := [
                mask for (mask,) in oversized.table.select("mask").distinct().collect()
            ]
        ):
            return (
                reduce(DataFrame.union, levels)
                .where("size(members) > 1")
                .select("members")
            )
        members = materialize(oversized.join(members, "semi"))


def _long_array_literal(numbers: list[int]) -> str:
    return f"array({comma_separated(f'{number}L' for number in numbers)})"


def _link_near_duplicates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Compare bucket members pairwise and link each node to the smallest node in its batch-local component."""
    for batch in batches:
        members = batch["members"].flatten()
        sizes = batch["members"].value_lengths().to_numpy()
        fingerprints = members.field("fingerprint").to_numpy().view(np.uint64)
        nodes, node_indices = np.unique(
            members.field("node").to_numpy(), return_inverse=True
        )
        roots = np.arange(len(nodes))
        left = np.arange(len(fingerprints))
        remaining_in_bucket = np.repeat(sizes.cumsum(), sizes) - left - 1
        for offset in range(1, sizes.max(initial=0)):
            left = left[remaining_in_bucket[left] >= offset]
            matches = left[
                np.bitwise_count(fingerprints[left] ^ fingerprints[left + offset])
                <= max_distance
            ]
            _union(roots, node_indices[matches], node_indices[matches + offset])
        roots = nodes[_find(roots, np.arange(len(nodes)))]
        yield nodes[nodes != roots], roots[nodes != roots]


def _union(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    while len(left):
        left = _find(parents, left)
        right = _find(parents, right)
        left, right = (
            np.maximum(left, right)[left != right],
            np.minimum(left, right)[left != right],
        )
        np.minimum.at(parents, left, right)


def _find(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Return the root of each node, applying path halving to ``parents`` in place."""
    while not np.array_equal(grandparents := parents[parents[nodes]], nodes):
        parents[nodes], nodes = grandparents, grandparents
    return nodes
