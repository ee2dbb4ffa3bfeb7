"""Score document quality with a Bradley-Terry ranking model.

A document's *strength* is a weighted sum of its features, and it is preferred to another with probability
sigmoid(difference of strengths). The weights are learned from preference pairs. Documents whose strength falls
below a corpus-wide quantile are rejected.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, exp, floor

from skystrata.llm.batches import apply_text_udf
from skystrata.llm.labels import MAX_EXAMPLES, sample_examples
from skystrata.llm.optimize import logistic_loss, minimize
from skystrata.llm.quality_signals import SIGNALS, compute_signals
from skystrata.runtime.scratch import materialize

QUALITY_THRESHOLD = 0.7

# Each signal is encoded piecewise-linearly between these knots, so its effect can be nonlinear.
_KNOTS = np.array([0, 0.1, 0.25, 0.5, 1])
_PAIRS_PER_EXAMPLE = 4
_L2_PENALTY = 0.5
# Bin width of the strength histogram. Features are bounded, so the number of bins is too.
_BIN_WIDTH = 1 / 256


@dataclass(frozen=True)
class QualityRanker:
    """A linear ranker with feature ``weights`` and a logistic calibration from strength to P(label = 1)."""

    weights: np.ndarray
    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> "QualityRanker":
        """Train on at most ``max_examples`` documents, ranking ``label`` 1 above ``label`` 0.

        Unless both labels occur there are no preference pairs, so all documents get equal strength and are accepted.
        """
        schema = pa.schema(dict.fromkeys(SIGNALS, pa.float64()))
        signals = apply_text_udf(
            docs.sparkSession, lambda texts: compute_signals(texts).T, schema
        )
        examples = (
            sample_examples(docs, labels, signals, max_examples)
            .toArrow()
            .sort_by("doc_id")
        )
        features = _build_features(
            np.column_stack([examples[name].to_numpy() for name in SIGNALS])
        )
        return cls.from_features(features, examples["label"].to_numpy() == 1)

    @classmethod
    def from_features(
        cls, features: np.ndarray, is_positive: np.ndarray
    ) -> "QualityRanker":
        weights = fit_pairwise_ranker(features, *_sample_preference_pairs(is_positive))
        return cls(weights, *_calibrate(features @ weights, is_positive))

    def strength(self, spark: SparkSession) -> Column:
        """Compute the strength of the ``text`` column; identical texts get identical strengths."""

        def compute_strengths(texts: pa.Array) -> list[np.ndarray]:
            return [
                (_build_features(compute_signals(texts)) * self.weights).sum(axis=1)
            ]

        return apply_text_udf(
            spark, compute_strengths, pa.schema({"strength": pa.float64()})
        )["strength"]

    def score(self, docs: DataFrame, reject_share: float | None = None) -> DataFrame:
        """Return ``doc_id``, ``strength``, ``score`` (``QUALITY_THRESHOLD`` at the strength cutoff) and ``accepted``.

        Null text is scored as empty, and long text is not truncated. Ties are accepted or rejected together. All rows
        are scored, including duplicates and rows with a null id. Other columns are ignored, and empty input yields
        no rows.
        """
        strengths = materialize(
            docs.select("doc_id", self.strength(docs.sparkSession).alias("strength"))
        )
        score = _calibrated_score(
            col("strength"), self.threshold(strengths, reject_share)
        )
        return strengths.withColumns(
            {"score": score, "accepted": score >= QUALITY_THRESHOLD}
        )

    def keep(self, docs: DataFrame, reject_share: float | None = None) -> DataFrame:
        """Return the accepted documents. The input is scanned twice (threshold, then filter) but never shuffled."""
        strength = self.strength(docs.sparkSession)
        threshold = self.threshold(
            docs.select(strength.alias("strength")), reject_share
        )
        return docs.where(_calibrated_score(strength, threshold) >= QUALITY_THRESHOLD)

    def threshold(
        self, strengths: DataFrame, reject_share: float | None = None
    ) -> float:
        """Estimate the ``reject_share`` quantile of the ``strength`` column from a histogram of all rows.

        Ties are accepted or rejected together, whichever is closer to the target. ``reject_share`` defaults to the
        fraction of rows predicted to be low quality, so nothing is dropped from a clean corpus.
        """
        histogram = strengths.groupBy(
            floor(col("strength") / _BIN_WIDTH).alias("bin")
        ).count()
        bins, counts = (
            column.to_numpy() for column in histogram.toArrow().sort_by("bin").columns
        )
        if not len(bins):
            return 0.0
        if reject_share is not None:
            reject_count = reject_share * counts.sum()
        else:
            is_negative = self.slope * (bins + 0.5) * _BIN_WIDTH + self.intercept < 0
            reject_count = counts @ is_negative if self.weights.any() else 0
        cutoffs = np.concatenate(
            [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
        )
        return float(
            cutoffs[np.abs(np.append(0, counts.cumsum()) - reject_count).argmin()]
            * _BIN_WIDTH
        )


def fit_pairwise_ranker(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> np.ndarray:
    """Fit weights that minimize the L2-regularized logistic loss on ``features[winners] - features[losers]``."""
    differences = features[winners] - features[losers]

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = logistic_loss(differences @ weights, 1)
        return (
            loss + _L2_PENALTY / 2 * weights @ weights,
            errors @ differences + _L2_PENALTY * weights,
        )

    return minimize(objective, np.zeros(features.shape[1]))


def _build_features(signals: np.ndarray) -> np.ndarray:
    ramps = ((signals[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS)).clip(0, 1)
    return ramps.reshape(-1, len(SIGNALS) * (len(_KNOTS) - 1))


def _sample_preference_pairs(is_positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sample a few random (positive, negative) index pairs per example instead of enumerating all pairs."""
    rng = np.random.default_rng(0)
    class_indices = (np.flatnonzero(is_positive), np.flatnonzero(~is_positive))
    num_pairs = (
        _PAIRS_PER_EXAMPLE * len(is_positive) if all(map(len, class_indices)) else 0
    )
    winners, losers = (
        rng.permutation(np.resize(indices, num_pairs)) for indices in class_indices
    )
    return winners, losers


def _calibrate(strengths: np.ndarray, is_positive: np.ndarray) -> list[float]:
    """Fit a slope and intercept by Platt scaling. Smoothed targets keep them finite when the classes are separable."""
    num_positive = is_positive.sum()
    num_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    inputs = np.column_stack([strengths, np.ones(len(strengths))])

    def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
        loss, errors = logistic_loss(inputs @ coefficients, targets)
        return loss, errors @ inputs

    return minimize(objective, np.zeros(2)).tolist()


def _calibrated_score(strength: Column, threshold: float) -> Column:
    return 1 / (
        1
        + exp(
            threshold - strength - math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD))
        )
    )
