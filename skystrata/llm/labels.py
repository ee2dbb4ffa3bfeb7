"""Labelled examples for the classifiers."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from skystrata.functions.sql import aliased_columns
from skystrata.runtime.scratch import materialize

MAX_EXAMPLES = 20_000


@dataclass(frozen=True)
class Holdout:
    """A deterministic holdout split: documents where ``crc32(string(doc_id)) % folds`` equals ``remainder``."""

    folds: int
    remainder: int

    def contains(self) -> Column:
        return expr(f"crc32(string(doc_id)) % {self.folds} = {self.remainder}")

    def training_labels(self, labels: DataFrame, label_col: str) -> DataFrame:
        """Return ``doc_id`` and ``label_col`` (aliased to ``label``) for documents outside the holdout set."""
        return labels.where(~self.contains()).select(
            "doc_id", col(label_col).alias("label")
        )


def sample_examples(
    docs: DataFrame, labels: DataFrame, features: Column, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and the fields of ``features`` for at most ``max_examples`` labelled documents.

    Documents are sampled by a hash of their id, so the sample is deterministic. Null and conflicting labels are
    ignored, and repeated rows are deduplicated.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND int(label) IN (0, 1)").groupBy(
        "doc_id"
    )
    consistent_labels = labels_by_doc.agg(
        *aliased_columns(label="avg(int(label))")
    ).where("label IN (0, 1)")
    sampled_labels = consistent_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    grouped = examples.select("doc_id", "label", features.alias("features")).groupBy(
        "doc_id", "label"
    )
    return materialize(
        grouped.agg(*aliased_columns(features="min(features)")).select(
            "doc_id", "label", "features.*"
        )
    )
