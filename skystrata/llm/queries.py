"""Queries that run the operators on a corpus directory, replacing large outputs with digests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skystrata.functions.sql import aliased_columns
from skystrata.llm import packing, secret_scan, simhash
from skystrata.llm.corpus import read_documents, read_table
from skystrata.llm.decontamination import Decontaminator
from skystrata.llm.expressions import format_spans, filter_spans_by_kind
from skystrata.llm.labels import Holdout
from skystrata.llm.pii import PiiTagger
from skystrata.llm.pii_patterns import PATTERN_KINDS
from skystrata.llm.quality import QualityRanker
from skystrata.llm.spot_signatures import SpotSigs
from skystrata.llm.toxicity import TOXICITY_THRESHOLD, ToxicityModel
from skystrata.runtime.scratch import scratch_folder

TOXICITY_HOLDOUT = Holdout(folds=5, remainder=0)
QUALITY_HOLDOUT = Holdout(folds=4, remainder=2)


def spot_signature_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id among its near duplicates, using spot signatures."""
    return SpotSigs().classes(read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the holdout labels."""
    labels = TOXICITY_HOLDOUT.training_labels(
        read_table(spark, data_dir, "labels"), "toxic"
    )
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        ToxicityModel.fit(docs, labels).score(docs),
        TOXICITY_HOLDOUT,
        f"score >= {TOXICITY_THRESHOLD}D",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest for the fixed-format kinds."""
    return _build_span_report(
        PiiTagger.default().find(read_documents(spark, data_dir)), PATTERN_KINDS
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk with its checksum and its position in a training sequence."""
    chunks = packing.chunk_documents(read_documents(spark, data_dir), end_id=0)
    return packing.pack(
        chunks.selectExpr(
            "doc_id", "piece", "start", "length", "crc32(ids) AS ids_crc32"
        )
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id among its near duplicates."""
    components = simhash.with_components(
        simhash.compute_fingerprints(read_documents(spark, data_dir))
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the holdout labels."""
    labels = QUALITY_HOLDOUT.training_labels(
        read_table(spark, data_dir, "labels"), "quality"
    )
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        QualityRanker.fit(docs, labels).score(docs), QUALITY_HOLDOUT, "accepted"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, with counts and a digest for the base rule matches."""
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    return _build_span_report(
        secret_scan.scan(read_documents(spark, data_dir)), base_kinds
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and summarize the matching items."""
    overlaps = Decontaminator(read_table(spark, data_dir, "benchmark")).find(
        read_documents(spark, data_dir)
    )
    summary_cols = aliased_columns(
        n_items="bigint(size(item_ids))",
        items_sha256="sha2(array_join(item_ids, ','), 256)",
        contaminated="n_hit > 0",
    )
    return overlaps.select("doc_id", "n_words", "n_hit", *summary_cols)


def _select_predictions(
    scored_df: DataFrame, holdout: Holdout, positive_condition: str
) -> DataFrame:
    held_out = holdout.contains().alias("held_out")
    return scored_df.select(
        "doc_id",
        held_out,
        "score",
        *aliased_columns(predicted=f"int({positive_condition})"),
    )


def _build_span_report(detections: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    counts = {
        f"n_{kind}": f"bigint(size({filter_spans_by_kind('spans', [kind])}))"
        for kind in base_kinds
    }
    base_digest = (
        f"sha2({format_spans(filter_spans_by_kind('spans', base_kinds))}, 256)"
    )
    return detections.select(
        "doc_id",
        *aliased_columns(
            **counts, base_sha256=base_digest, spans=format_spans("spans")
        ),
    )
