"""Toxicity classification with a factorization machine over hashed terms.

Each term has a linear weight and a few latent factors, whose dot products model pairwise interactions. This lets the
model learn that an insult combined with the mention of a group is toxic, even if neither is on its own.

All hash buckets are used in training and scoring. The labelled sample stays on the executors, which return one
gradient per task for each optimizer step. Scoring requires no shuffle.
"""

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from skystrata.functions.sql import aliased_columns
from skystrata.llm.batches import (
    TEXT_EXPR,
    map_arrow_partitions,
    apply_text_udf,
    slice_by_bytes,
)
from skystrata.llm.factorization import (
    TrainingExamples,
    FactorizationMachine,
    RegularizationScales,
    SparseRows,
)
from skystrata.llm.hashed_terms import BUCKET_BITS, count_terms
from skystrata.llm.labels import MAX_EXAMPLES, sample_examples
from skystrata.llm.optimize import sigmoid

TOXICITY_THRESHOLD = 0.5

_NUM_BUCKETS = 1 << BUCKET_BITS
# Added to each text's word count so that a single term cannot dominate a very short text.
_PRIOR_WORDS = 100
# Caps one document's contribution to a term's count, regardless of how often it repeats the term.
_MAX_TERM_COUNT = 3
_PRIOR_TERM_COUNT = 2
# The G statistic at which a term's log odds ratio is shrunk by half.
_G_TEST_SHRINKAGE = 15
# The base factor scale, then the document frequency and the term count per document at which its square is halved.
_USUAL_SCALE = 0.25
_RARE_DOCS = 20
_COMMON_MENTIONS = 0.1
# The factor scale for terms the linear model clearly fails on, and the squared error z-score that yields half of it.
_PAIR_SCALE, _HALF_PAIR_TRUST = 2, 100
_COARSE_TOLERANCE = 1e-2
# Target text bytes per partition, and a cap on the partition count to limit the number of gradients.
_PART_BYTES, _MOST_PARTS = 8 * 1024**2, 32
_BLOCK_BYTES = 512 * 1024
_BUCKET_STATS_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "toxic": pa.float32(),
        "clean": pa.float32(),
        "docs": pa.int32(),
    }
)


@dataclass(frozen=True)
class ToxicityModel:
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        rank: int = 4,
        l2_penalty: float = 2.0,
    ) -> "ToxicityModel":
        """Train on at most ``max_examples`` labelled documents, where a ``label`` of 1 means toxic.

        With no examples, every score is 0.5. With only one class, all scores are biased toward that class.
        """
        sample = sample_examples(docs, labels, struct("text"), max_examples)
        examples = sample.selectExpr("doc_id", "label", f"{TEXT_EXPR} AS text")
        aggregations = aliased_columns(
            toxic="count_if(label = 1)",
            clean="count_if(label = 0)",
            size="sum(octet_length(text))",
        )
        num_toxic, num_clean, text_bytes = examples.agg(*aggregations).first()
        if not num_toxic + num_clean:
            return cls(FactorizationMachine.blank(_NUM_BUCKETS))
        blocks = _blocks(
            examples, text_bytes, (num_clean + 1) / (num_toxic + 1)
        ).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            return cls(
                _fitted(
                    partial(_run_per_partition, blocks),
                    _collect_bucket_stats(examples, num_toxic + num_clean),
                    rank,
                    l2_penalty,
                )
            )
        finally:
            blocks.unpersist()

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a toxicity ``score`` between 0 and 1, computed from the untruncated text.

        Texts that are null, empty or have no known terms are scored by the bias alone. Every row is scored, including
        duplicates and rows with a null id. Other columns are ignored, and empty input returns no rows.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self.machine)

        def score_texts(texts: pa.Array) -> list[np.ndarray]:
            return [sigmoid(broadcast_model.value.logits(_extract_features(texts)))]

        scored = apply_text_udf(
            docs.sparkSession, score_texts, pa.schema({"score": pa.float64()})
        )
        return docs.select("doc_id", scored["score"].alias("score"))


def _extract_features(texts: pa.Array) -> SparseRows:
    """Return one sparse row per text with the square root of each bucket's length-normalized term frequency."""
    term_counts = count_terms(texts)
    values = np.sqrt(
        term_counts.counts
        * (_PRIOR_WORDS / (term_counts.words + _PRIOR_WORDS))[term_counts.texts],
        dtype=np.float32,
    )
    rows = term_counts.texts.astype(np.min_scalar_type(len(texts)))
    return SparseRows(
        rows, term_counts.terms.astype(np.int32), values, (len(texts), _NUM_BUCKETS)
    )


def _blocks(examples: DataFrame, text_bytes: int, toxic_weight: float) -> RDD:
    """Build an RDD of ``TrainingExamples`` in an order determined by ``doc_id``, with at most one partition per core."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"], _BLOCK_BYTES):
                labels = batch["label"][rows].to_numpy() == 1
                block = TrainingExamples(
                    _extract_features(batch["text"][rows]),
                    labels,
                    np.where(labels, toxic_weight, 1),
                )
                yield ([pickle.dumps(block)],)

    partitioned = examples.repartition(
        min(text_bytes // _PART_BYTES + 1, _MOST_PARTS), "doc_id"
    )
    encoded = map_arrow_partitions(
        partitioned.sortWithinPartitions("doc_id"),
        encode,
        pa.schema({"block": pa.binary()}),
    )
    coalesced = encoded.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    return coalesced.rdd.map(lambda row: pickle.loads(row.block))


def _run_per_partition(
    blocks: RDD, compute: Callable[[Iterator[TrainingExamples]], tuple]
) -> list[tuple]:
    broadcast_fn = blocks.context.broadcast(compute)
    try:
        return blocks.mapPartitions(
            lambda partition: [broadcast_fn.value(partition)]
        ).collect()
    finally:
        broadcast_fn.destroy()


class _BucketStats(NamedTuple):
    """Per-class term counts and document frequencies (``docs``) for the ``buckets`` seen in ``examples`` documents."""

    buckets: np.ndarray
    toxic: np.ndarray
    clean: np.ndarray
    docs: np.ndarray
    examples: int


def _fitted(
    run_per_partition: Callable[[Callable], list],
    stats: _BucketStats,
    rank: int,
    l2_penalty: float,
) -> FactorizationMachine:
    """Fit a coarse linear model, use its errors to scale the factors, then fit weights and factors jointly."""

    def compute_losses(model: FactorizationMachine) -> list[tuple[float, np.ndarray]]:
        return run_per_partition(partial(model.loss, columns=stats.buckets))

    scales = RegularizationScales(
        stats.buckets, _compute_weight_scales(stats), np.ones(len(stats.buckets))
    )
    linear_model = FactorizationMachine.blank(_NUM_BUCKETS).fit(
        compute_losses, scales, 0, l2_penalty, _COARSE_TOLERANCE
    )
    errors, errors_by_bucket = zip(*run_per_partition(linear_model.misses))
    factor_scales = _compute_factor_scales(
        stats, np.concatenate(errors), sum(errors_by_bucket)[stats.buckets]
    )
    return linear_model.fit(
        compute_losses, scales._replace(factors=factor_scales), rank, l2_penalty
    )


def _compute_weight_scales(stats: _BucketStats) -> np.ndarray:
    """Return each bucket's absolute log odds ratio, shrunk according to its G statistic.

    Scales are floored so that the squared scales of a typical document's terms sum to at least 1.
    """
    _, toxic, clean, doc_freq, num_examples = stats
    toxic_prior = (toxic.sum() + 1) / (toxic.sum() + clean.sum() + 2)
    classes = ((toxic, toxic_prior), (clean, 1 - toxic_prior))
    g_statistic = 2 * sum(
        counts * np.log(np.where(counts > 0, counts / (toxic + clean) / prior, 1))
        for counts, prior in classes
    )
    log_odds = np.log(
        (toxic / toxic_prior + _PRIOR_TERM_COUNT)
        / (clean / (1 - toxic_prior) + _PRIOR_TERM_COUNT)
    )
    return np.maximum(
        abs(log_odds) * g_statistic / (g_statistic + _G_TEST_SHRINKAGE),
        np.sqrt(num_examples / max(doc_freq.sum(), 1)),
    )


def _compute_factor_scales(
    stats: _BucketStats, errors: np.ndarray, errors_by_bucket: np.ndarray
) -> np.ndarray:
    """Return a positive factor scale for every bucket, even those that are not predictive on their own.

    The linear model mispredicts documents containing a term that matters only in interactions, so a term's scale grows
    with the excess ``errors`` on its documents. With no excess, the scale is lower for very common terms and for rare
    terms, which would overfit individual documents.
    """
    _, toxic, clean, doc_freq, num_examples = stats
    base_scales = _USUAL_SCALE / np.sqrt(
        (1 + _RARE_DOCS / doc_freq)
        * (1 + (toxic + clean) / (_COMMON_MENTIONS * num_examples))
    )
    excess_error = (errors_by_bucket - doc_freq * errors.mean()).clip(0)
    z_squared = excess_error**2 / ((doc_freq + _RARE_DOCS) * max(errors.var(), 1e-12))
    return np.maximum(
        base_scales, _PAIR_SCALE * z_squared / (z_squared + _HALF_PAIR_TRUST)
    )


def _collect_bucket_stats(examples: DataFrame, num_examples: int) -> _BucketStats:
    sums = aliased_columns(toxic="sum(toxic)", clean="sum(clean)", docs="sum(docs)")
    totals = (
        map_arrow_partitions(
            examples, _compute_partial_bucket_stats, _BUCKET_STATS_SCHEMA
        )
        .groupBy("bucket")
        .agg(*sums)
    )
    return _BucketStats(
        *(column.to_numpy() for column in totals.toArrow().sort_by("bucket").columns),
        num_examples,
    )


def _compute_partial_bucket_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield per-bucket toxic and clean term counts and document frequencies for each slice of examples."""
    for batch in batches:
        for rows in slice_by_bytes(batch["text"]):
            term_counts = count_terms(batch["text"][rows])
            # Round to multiples of 1/16, which sum exactly, so that the model does not depend on the partitioning.
            capped_counts = (
                np.round(16 * np.minimum(np.sqrt(term_counts.counts), _MAX_TERM_COUNT))
                / 16
            )
            is_toxic = batch["label"][rows].to_numpy()[term_counts.texts]
            buckets = pa.array(term_counts.terms).dictionary_encode()
            bucket_indices = buckets.indices.to_numpy()
            toxic, clean = (
                np.bincount(bucket_indices, capped_counts * class_mask)
                for class_mask in (is_toxic, 1 - is_toxic)
            )
            yield buckets.dictionary, toxic, clean, np.bincount(bucket_indices)
