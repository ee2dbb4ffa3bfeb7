"""Predict the probability of a flight outcome from schedule features known in advance.

The model is a logistic regression on hashed categorical features. Its L2 penalty is equivalent to a fixed number
of flights, so low-volume routes shrink toward their carrier and airport effects, while high-volume routes are
fitted mostly from their own data. Flights with identical features are pre-aggregated into weighted rows, so
training iterates over distinct feature combinations rather than individual flights.
"""

import logging
from dataclasses import asdict, dataclass
from datetime import UTC, datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from skystrata.functions.flights import (
    HAS_KNOWN_DELAY,
    IS_CANCELLED,
    IS_FLOWN,
    IS_LATE,
    ROUTE_LABEL,
)
from skystrata.functions.sql import aliased_columns
from skystrata.operators.convergence import require_converged
from skystrata.runtime.filesystem import Location
from skystrata.runtime.scratch import materialize
from skystrata.schema import BIGINT, DOUBLE, FACT_COLUMNS, TEXT, TIMESTAMP, build_schema
from skystrata.tables.append import Journal

# All features available to the models. None depends on the flight's outcome, which prevents target leakage.
CATEGORICAL_FEATURES = {
    "carrier": "carrier_code",
    "origin": "origin_code",
    "dest": "dest_code",
    "route": ROUTE_LABEL,
    "hour": "crs_dep_time DIV 100",
    "weekday": "day_of_week",
    "distance": "distance_miles DIV 500",
}

_HASH_BUCKETS = 2**15
_PRIOR_PRECISION = 10.0
_MIN_PROBABILITY = 1e-6
_SCORE_BINS = 100_000
_TRAINING_SCHEMA = build_schema(
    trained_at=TIMESTAMP,
    model_path=TEXT,
    flights=BIGINT,
    outcome_share=DOUBLE,
    mean_probability=DOUBLE,
    log_loss=DOUBLE,
    area_under_roc=DOUBLE,
)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class PredictionTarget:
    """A binary target: ``happened`` is the label predicate, and ``known`` selects the labeled flights."""

    known: str
    happened: str
    categories: tuple[str, ...]
    probability_column: str


LATE_DEPARTURE = PredictionTarget(
    HAS_KNOWN_DELAY,
    IS_LATE,
    ("carrier", "origin", "dest", "route", "hour", "weekday"),
    "late_probability",
)
CANCELLATION = PredictionTarget(
    f"({IS_FLOWN} OR {IS_CANCELLED})",
    IS_CANCELLED,
    ("carrier", "origin", "route", "hour", "distance"),
    "cancel_probability",
)


@dataclass(frozen=True)
class EvaluationMetrics:
    """Metrics comparing predicted probabilities with actual outcomes. Undefined metrics are ``None``."""

    flights: int
    outcome_share: float | None
    mean_probability: float | None
    log_loss: float | None
    area_under_roc: float | None


class StoredModel:
    """The saved models for one target. ``trainings`` logs each training run with its holdout metrics."""

    def __init__(self, spark: SparkSession, path: str, outcome: PredictionTarget):
        self.outcome = outcome
        self.trainings = Journal(spark, f"{path}/trainings", _TRAINING_SCHEMA)
        self._fitted = Location(spark, f"{path}/fitted")

    def train(self, flights: DataFrame, last_training_month: int = 6) -> DataFrame:
        """Fit and save a model on flights up to the given month, then evaluate on later ones and return them scored."""
        labeled = flights.where(self.outcome.known)
        is_training = f"month_num <= {last_training_month:d}"
        model_path = self._fitted.unique_child().path
        fit(labeled.where(is_training), self.outcome).save(model_path)
        holdout = labeled.where(f"NOT {is_training}").select(*FACT_COLUMNS)
        # Reload the model: a freshly fitted one references the session through its training summary, so it cannot
        # be serialized for tasks.
        scored = materialize(
            score(holdout, PipelineModel.load(model_path), self.outcome)
        )
        metrics = evaluate(scored, self.outcome)
        self.trainings.record(
            [
                {
                    "trained_at": datetime.now(UTC),
                    "model_path": model_path,
                    **asdict(metrics),
                }
            ]
        )
        logger.info(
            "saved a model of %s at %s: %s",
            self.outcome.probability_column,
            model_path,
            metrics,
        )
        return scored

    def score(self, flights: DataFrame) -> DataFrame:
        """Score flights with the latest model, including flights that have not yet departed."""
        latest_run = self.trainings.read().orderBy(desc("trained_at")).first()
        if latest_run is None:
            raise FileNotFoundError(f"no model has been saved in {self._fitted.path}")
        return score(flights, PipelineModel.load(latest_run.model_path), self.outcome)


def fit(
    flights: DataFrame,
    outcome: PredictionTarget,
    tolerance: float = 1e-5,
    max_iterations: int = 1000,
) -> PipelineModel:
    """Fit a model on labeled flights until the relative change in loss falls below ``tolerance``.

    Raises ``ConvergenceError`` if training does not converge within ``max_iterations``.
    """
    feature_cols = [f"_{name}" for name in outcome.categories]
    label = aliased_columns(label=f"double({outcome.happened})")
    train_df = (
        _with_categorical_features(flights)
        .groupBy(*feature_cols, *label)
        .agg(*aliased_columns(weight="count(*)"))
    )
    # A pseudocount of 0.5 per class keeps the fit well defined when one class never occurs.
    prior = flights.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.5D AS weight"
    )
    train_df = materialize(train_df.unionByName(prior, allowMissingColumns=True))
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_PRIOR_PRECISION / train_df.agg(F.sum("weight")).first()[0],
        standardization=False,
        family="binomial",
        maxIter=max_iterations,
        tol=tolerance,
        predictionCol="",
        rawPredictionCol="",
    )
    hasher = FeatureHasher(
        numFeatures=_HASH_BUCKETS, inputCols=feature_cols, outputCol="features"
    )
    model = Pipeline(stages=[hasher, regression]).fit(train_df)
    require_converged(model.stages[-1].summary.totalIterations, max_iterations)
    return model


def score(
    flights: DataFrame, model: PipelineModel, outcome: PredictionTarget
) -> DataFrame:
    """Add the predicted probability, which is strictly between 0 and 1 even for null or unseen categories."""
    scored = model.transform(_with_categorical_features(flights)).withColumn(
        "_both", vector_to_array(col("probability"))
    )
    clipped = f"least(greatest(_both[1], {_MIN_PROBABILITY}), 1 - {_MIN_PROBABILITY})"
    return scored.selectExpr(
        *flights.columns, f"{clipped} AS {outcome.probability_column}"
    )


def evaluate(scored: DataFrame, outcome: PredictionTarget) -> EvaluationMetrics:
    """Compute evaluation metrics in a single pass. ROC AUC uses a fixed number of score bins."""
    is_positive = outcome.happened
    probability = outcome.probability_column
    bin_aggs = aliased_columns(
        flights="count(*)",
        hits=f"count_if({is_positive})",
        misses=f"count_if(NOT {is_positive})",
        expected=f"sum({probability})",
        loss=f"sum(-ln(if({is_positive}, {probability}, 1 - {probability})))",
    )
    metrics_df = (
        scored.groupBy(*aliased_columns(bin=f"floor({probability} * {_SCORE_BINS})"))
        .agg(*bin_aggs)
        .selectExpr("*", "sum(misses) OVER (ORDER BY bin) - misses / 2 AS outranked")
        .selectExpr(
            "coalesce(sum(flights), 0) AS flights",
            "sum(hits) / sum(flights) AS outcome_share",
            "sum(expected) / sum(flights) AS mean_probability",
            "sum(loss) / sum(flights) AS log_loss",
            "try_divide(sum(hits * outranked), double(sum(hits)) * sum(misses)) AS area_under_roc",
        )
    )
    return EvaluationMetrics(**metrics_df.first().asDict())


def _with_categorical_features(flights: DataFrame) -> DataFrame:
    return flights.selectExpr(
        "*",
        *(f"string({expr}) AS _{name}" for name, expr in CATEGORICAL_FEATURES.items()),
    )
