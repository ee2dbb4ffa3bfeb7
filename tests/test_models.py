import math
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from skystrata.models import route_clusters
from skystrata.models.ingest_volume import flag_implausible_days
from skystrata.models.outcomes import CANCELLATION, LATE_DEPARTURE, StoredModel, fit
from skystrata.operators.convergence import ConvergenceError
from skystrata.operators.kmeans import assign_clusters
from skystrata.schema import BUSINESS_KEY
from skystrata.sources.datasets import SILVER_FLIGHTS
from tests.builders import make_bronze_df, bronze_row, flight, flights_of, make_df
from tests.comparing import collect_rows


@pytest.fixture
def flights(spark, data_root):
    return SILVER_FLIGHTS.read(spark, f"{data_root}/sf0.01")


def log_loss(labels, probability):
    return -np.mean(np.log(np.where(labels, probability, 1 - probability)))


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        pd.Series(scores).rank()[labels].sum() - positives * (positives + 1) / 2
    ) / (positives * negatives)


@pytest.mark.parametrize(
    "outcome", [LATE_DEPARTURE, CANCELLATION], ids=["late departure", "cancellation"]
)
def test_model_beats_baselines_on_holdout_and_records_metrics(
    spark, tmp_path, flights, outcome
):
    model = StoredModel(spark, str(tmp_path), outcome)
    columns = ["carrier_code", f"{outcome.happened} AS happened"]
    holdout_pdf = (
        model.train(flights)
        .selectExpr(*columns, f"{outcome.probability_column} AS chance")
        .toPandas()
    )
    train_pdf = (
        flights.where(f"{outcome.known} AND month_num <= 6")
        .selectExpr(*columns)
        .toPandas()
    )
    base_rate = train_pdf.happened.mean()
    carrier_baseline = holdout_pdf.carrier_code.map(
        train_pdf.groupby("carrier_code").happened.mean()
    ).fillna(base_rate)

    loss = log_loss(holdout_pdf.happened, holdout_pdf.chance)
    auc = area_under_roc(holdout_pdf.happened, holdout_pdf.chance)
    assert (
        len(holdout_pdf) == flights.where(f"{outcome.known} AND month_num > 6").count()
    )
    assert loss < 0.98 * log_loss(holdout_pdf.happened, base_rate)
    assert auc >= area_under_roc(holdout_pdf.happened, carrier_baseline)
    assert holdout_pdf.chance.mean() == pytest.approx(base_rate, rel=0.25)
    metrics = model.trainings.read().first()
    assert (metrics.log_loss, metrics.area_under_roc) == pytest.approx(
        (loss, auc), abs=1e-3
    )


def test_scores_have_no_label_leakage_and_match_after_reload(spark, tmp_path, flights):
    flipped_df = flights.withColumn(
        "cancelled", expr("if(month_num > 6, 1 - cancelled, cancelled)")
    )
    StoredModel(spark, str(tmp_path / "flipped"), CANCELLATION).train(flipped_df)
    scored_df = StoredModel(spark, str(tmp_path / "true"), CANCELLATION).train(flights)

    schedules_df = scored_df.selectExpr(
        *BUSINESS_KEY,
        "day_of_week",
        "distance_miles",
        "cancel_probability AS first_score",
    )
    rescored_df = StoredModel(spark, str(tmp_path / "flipped"), CANCELLATION).score(
        schedules_df
    )
    assert rescored_df.where("abs(cancel_probability - first_score) > 1e-9").isEmpty()


def test_probabilities_are_nonzero_without_positive_training_labels(spark, tmp_path):
    null_features = dict.fromkeys(
        ["carrier_code", "crs_dep_time", "day_of_week", "distance_miles"]
    )
    rows = [
        *map(flight, range(20)),
        flight(month_num=7),
        flight(month_num=7, origin_code="NEW", **null_features),
    ]
    scored_df = StoredModel(spark, str(tmp_path), CANCELLATION).train(
        flights_of(spark, *rows)
    )
    assert [
        0 < probability < 0.2
        for (probability,) in collect_rows(scored_df, "cancel_probability")
    ] == [True, True]


def test_training_converges_or_raises_at_max_iterations(flights):
    labeled_df = flights.where(CANCELLATION.known)
    *_, previous_loss, final_loss = (
        fit(labeled_df, CANCELLATION).stages[-1].summary.objectiveHistory
    )
    assert final_loss == pytest.approx(previous_loss, rel=1e-5)
    with pytest.raises(ConvergenceError):
        fit(labeled_df, CANCELLATION, max_iterations=3)
    with pytest.raises(ConvergenceError):
        assign_clusters(
            route_clusters.compute_route_features(flights),
            route_clusters.FEATURES,
            4,
            restarts=1,
            max_iterations=1,
        )


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def reference_kmeans(points, num_clusters, rng):
    centroids = points[rng.choice(len(points), num_clusters, replace=False)]
    for _ in range(50):
        labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in set(labels)]
        )
    return labels


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_route_clustering_is_deterministic_and_near_best_reference_inertia(
    spark, data_root, scale
):
    flights_df = SILVER_FLIGHTS.read(spark, f"{data_root}/{scale}")
    clustered_df = route_clusters.cluster_routes(flights_df)
    routes_pdf = clustered_df.toPandas()
    rng = np.random.default_rng(0)
    features = routes_pdf[list(route_clusters.FEATURES)].to_numpy()
    points = (features - features.mean(axis=0)) / features.std(axis=0)
    best_inertia = min(
        within_cluster_sum_of_squares(points, reference_kmeans(points, 4, rng))
        for _ in range(50)
    )

    assert (
        within_cluster_sum_of_squares(points, routes_pdf.cluster_id.to_numpy())
        <= 1.1 * best_inertia
    )
    cluster_sizes = dict(
        collect_rows(
            route_clusters.describe_clusters(clustered_df), "cluster_id", "routes"
        )
    )
    assert cluster_sizes == {
        label: (routes_pdf.cluster_id == label).sum() for label in range(4)
    }
    assert collect_rows(
        route_clusters.cluster_routes(flights_df.repartition(3))
    ) == collect_rows(clustered_df)


@pytest.mark.parametrize("distinct_points", [1, 3, 4])
def test_up_to_k_distinct_points_get_separate_clusters(spark, distinct_points):
    rows = [(0.0, 7.0)] * 500 + [(float(x), 7.0) for x in range(distinct_points)]
    clustered_df = assign_clusters(
        make_df(spark, rows, "x double, constant double"), ["x", "constant"], 4
    )
    assert (
        len(set(collect_rows(clustered_df, "cluster_id")))
        == len(set(collect_rows(clustered_df)))
        == distinct_points
    )


def test_flags_only_days_with_anomalous_volume_or_quarantine_rate(spark):
    volumes = {day: 40 + round(5 * math.sin(day)) for day in range(20)} | {
        5: 0,
        10: 160,
    }
    rows = [
        bronze_row(
            offset,
            minute=day * 24 * 60,
            DEST=None if offset < (20 if day == 15 else day % 2) else "BBB",
        )
        for day, volume in volumes.items()
        for offset in range(volume)
    ]
    flagged_df = flag_implausible_days(make_bronze_df(spark, *rows)).where("flagged")
    assert collect_rows(
        flagged_df, "ingest_date", "volume_verdict", "quarantine_high"
    ) == [
        (date(2025, 11, 6), "low", False),
        (date(2025, 11, 11), "high", False),
        (date(2025, 11, 16), "normal", True),
    ]
