from __future__ import annotations

import math
import random
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression

from hailstar.catalog import named_queries
from hailstar.dataset import Dataset
from hailstar.learning import queries
from hailstar.learning.durations import drop_duration_outliers
from hailstar.learning.features import NotConvergedError, fit_weighted_model
from hailstar.learning.forecast import forecast_pickups
from hailstar.learning.rhythms import cluster_profiles, hourly_profiles
from hailstar.learning.tariffs import fit_tariffs
from tests.compare import records
from tests.rows import (
    NOON,
    UNLISTED_ZONE_ID,
    make_cleaned_trips,
    make_fact_and_zones,
    make_trip,
    write_inputs,
)


@pytest.fixture(params=["small_tables", "medium_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def to_pandas_df(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def test_duration_model_outperforms_median_baseline(spark, folder):
    trips_pdf = to_pandas_df(drop_duration_outliers(Dataset(spark, folder).trips))
    train_pdf = trips_pdf[trips_pdf.pickup_datetime_utc < "2025-01-01"]
    scored_pdf = to_pandas_df(queries.trip_duration_model(spark, folder))
    actual = scored_pdf.trip_duration_seconds
    baseline_mae = (actual - train_pdf.trip_duration_seconds.median()).abs().mean()
    assert len(scored_pdf) == len(trips_pdf) - len(train_pdf)
    assert (actual - scored_pdf.predicted_seconds).abs().mean() <= 0.6 * baseline_mae


def test_tip_model_meets_auc_and_calibration_thresholds(spark, folder):
    scored_pdf = to_pandas_df(queries.generous_tip_model(spark, folder))
    n_pos = scored_pdf.generous.sum()
    n_neg = (~scored_pdf.generous).sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.generous].mean() - (n_pos + 1) / 2
    ) / n_neg
    assert auc >= 0.62
    assert scored_pdf.probability.mean() == pytest.approx(
        scored_pdf.generous.mean(), abs=0.05
    )


@pytest.mark.parametrize("history", [0, 1, 40], ids=["none", "one", "some"])
def test_models_avoid_target_leakage_and_handle_unseen_categories(
    spark, tmp_path, history
):
    train_trips = [
        make_trip(NOON, 300 + 60 * n, trip_distance=n, tip_amount=n % 4)
        for n in range(history)
    ]
    unseen_features = {
        "pulocationid": UNLISTED_ZONE_ID,
        "dolocationid": 5,
        "vendorid": 42,
        "trip_distance": 0,
    }
    holdout_trips = [
        make_trip(
            "2025-02-01", seconds, tip_amount=tip, total_amount=tip, **unseen_features
        )
        for seconds, tip in ((60, 0), (10800, 9))
    ]
    input_dir = write_inputs(tmp_path, train_trips, holdout_trips)
    first, second = to_pandas_df(
        queries.trip_duration_model(spark, input_dir)
    ).predicted_seconds
    assert 0 < first == second < math.inf
    first, second = to_pandas_df(
        queries.generous_tip_model(spark, input_dir)
    ).probability
    assert 0 <= first == second <= 1


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_tariffs_match_numpy_least_squares(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    trips_pdf = to_pandas_df(drop_duration_outliers(Dataset(spark, input_dir).trips))
    trips_pdf = trips_pdf[(trips_pdf.rate_code_id == 1) & (trips_pdf.trip_distance > 0)]
    actual = {
        row[:2]: row[2:] for row in records(queries.fare_tariff_fit(spark, input_dir))
    }
    for key, group in trips_pdf.groupby(
        ["service_type", trips_pdf.pickup_datetime_utc.dt.year]
    ):
        if len(group) >= 30:
            features = [
                np.ones(len(group)),
                group.trip_distance,
                group.trip_duration_seconds / 60,
            ]
            design_matrix = np.array(features, float).T
            fares = group.fare_amount.to_numpy(float)
            coefficients = np.linalg.lstsq(design_matrix, fares)[0]
            rmse = np.sqrt(np.mean((design_matrix @ coefficients - fares) ** 2))
            assert actual.pop(key) == pytest.approx(
                (len(group), *coefficients, rmse), abs=1e-7
            )
    assert not actual


def test_fit_raises_when_solver_does_not_converge(spark):
    train_df = spark.range(60).selectExpr(
        "id % 7 AS kind", "double(id % 2) AS label", "id AS trips"
    )
    with pytest.raises(NotConvergedError):
        fit_weighted_model(
            train_df, ["kind"], [], LogisticRegression, 1.0, max_iterations=1
        )


def test_tariff_is_recovered_unless_features_are_collinear(spark):
    def make_metered_trip(miles: float, minutes: int) -> dict:
        fare = round(3 + 2.5 * miles + 0.5 * minutes, 3)
        return make_trip(seconds=60 * minutes, trip_distance=miles, fare_amount=fare)

    varied_trips = [make_metered_trip(n / 10, 1 + n % 7) for n in range(1, 31)]
    collinear_trips = [make_metered_trip(n / 10, 2 + 3 * n) for n in range(1, 31)]
    green_fit, yellow_fit = sorted(
        records(fit_tariffs(make_cleaned_trips(spark, varied_trips, collinear_trips)))
    )
    assert yellow_fit[2:] == pytest.approx((30, 3, 2.5, 0.5, 0), abs=1e-6)
    assert green_fit[2:] == (30, None, None, None, None)


def test_forecast_outperforms_seasonal_naive_baseline(spark, folder):
    pickups_df = (
        Dataset(spark, folder).fact.groupBy("pu_zone_sk", "pickup_date_sk").count()
    )
    counts = {(zone, day): trip_count for zone, day, trip_count in records(pickups_df)}
    zones_with_history = {
        zone for zone, day in counts if zone is not None and day < 20250801
    }
    forecasts = records(queries.zone_demand_forecast(spark, folder))
    assert (
        len({row[:2] for row in forecasts})
        == len(forecasts)
        == 31 * len(zones_with_history)
    )

    errors, baseline_errors = [], []
    for zone, day, actual, forecast in forecasts:
        assert actual == counts.get((zone, 20250800 + day.day), 0) and forecast >= 0
        errors.append(actual - forecast)
        baseline_errors.append(
            actual - counts.get((zone, 20250725 + (day.day - 1) % 7), 0)
        )
    assert np.linalg.norm(errors) <= 0.95 * np.linalg.norm(baseline_errors)


def test_forecast_captures_weekly_seasonality_without_lookahead(spark):
    past_trips = [make_trip(NOON + timedelta(weeks=week)) for week in range(4)] * 3
    future_trips = [make_trip("2024-04-03")] * 50 + [
        make_trip("2024-04-03", pulocationid=2)
    ]
    fact_df, _ = make_fact_and_zones(spark, past_trips + future_trips)
    forecasts = sorted(
        records(forecast_pickups(fact_df, date(2024, 4, 1), date(2024, 4, 3)))
    )
    assert [row[2] for row in forecasts] == [0, 0, 50]
    assert [row[3] for row in forecasts] == pytest.approx([0, 3, 0])


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_each_zone_is_assigned_to_nearest_centroid(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    trips_pdf = to_pandas_df(
        Dataset(spark, input_dir).fact.select("pu_zone_sk", "pickup_time_sk").dropna()
    )
    counts = pd.crosstab(trips_pdf.pu_zone_sk, trips_pdf.pickup_time_sk)
    counts = counts[counts.sum(axis=1) >= 20]
    profiles = counts.div(counts.sum(axis=1), axis=0)

    clusters_pdf = (
        to_pandas_df(queries.zone_profile_clusters(spark, input_dir))
        .set_index("pu_zone_sk")
        .sort_index()
    )
    centroids = profiles.groupby(clusters_pdf.cluster_id).mean()
    distances = ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert clusters_pdf.total_trips.to_dict() == counts.sum(axis=1).to_dict()
    assert list(centroids.index) == list(
        clusters_pdf.drop_duplicates("cluster_id").index
    )
    assert len(centroids) == 4
    assert clusters_pdf.squared_distance.to_numpy() == pytest.approx(
        distances.min(axis=1), abs=1e-9
    )


@pytest.mark.parametrize(
    "hours", [(8, 8, 8, 8, 8), (8, 8, 20, 20, 3), (8, 8, 20, 3, 4)]
)
def test_cluster_count_does_not_exceed_distinct_profiles(spark, hours):
    trips = [
        make_trip(NOON.replace(hour=hour), pulocationid=zone)
        for zone, hour in enumerate(hours, 1)
    ]
    fact_df, _ = make_fact_and_zones(spark, trips * 20)
    assert sorted(records(cluster_profiles(hourly_profiles(fact_df)))) == [
        (zone, 20, hours.index(hour) + 1, 0.0) for zone, hour in enumerate(hours, 1)
    ]


def test_only_injected_anomalies_are_flagged(spark, tmp_path):
    rng = random.Random(2)

    def sample_trip(
        miles=3.0, minutes_per_mile=5.0, fare_per_mile=3.0, tip_rate=0.2, overcharge=0.0
    ) -> dict:
        miles *= rng.uniform(0.85, 1.15)
        fare = round(3 + fare_per_mile * miles, 2)
        tip = round(fare * tip_rate * rng.uniform(0.5, 1), 2)
        seconds = round(60 * minutes_per_mile * miles * rng.uniform(0.7, 1.4))
        amounts = {"tip_amount": tip, "total_amount": fare + tip + 4.5 + overcharge}
        return make_trip(
            seconds=seconds, trip_distance=round(miles, 2), fare_amount=fare, **amounts
        )

    # Inject one synthetic anomaly per signal.
    anomalies = {
        ("distance_for_route", "high"): sample_trip(miles=40),
        ("time_for_distance", "low"): sample_trip(minutes_per_mile=0.1),
        ("fare_for_distance", "high"): sample_trip(fare_per_mile=30),
        ("tip_for_fare", "high"): sample_trip(tip_rate=20),
        ("unexplained_total", "high"): sample_trip(overcharge=200),
    }
    input_dir = write_inputs(
        tmp_path, [*(sample_trip() for _ in range(300)), *anomalies.values()]
    )
    scored_pdf = to_pandas_df(queries.trip_anomaly_scores(spark, input_dir))
    flagged_pdf = scored_pdf[scored_pdf.is_anomaly]
    assert len(scored_pdf) == 305
    assert sorted(zip(flagged_pdf.main_signal, flagged_pdf.direction)) == sorted(
        anomalies
    )


def test_every_trip_gets_a_finite_anomaly_score(spark, odd_tables):
    scores = to_pandas_df(queries.trip_anomaly_scores(spark, odd_tables)).anomaly_score
    assert len(scores) == Dataset(spark, odd_tables).trips.count()
    assert np.isfinite(scores).all() and (scores >= 0).all()


@pytest.mark.parametrize("name", named_queries("learning", "network"))
def test_learning_and_network_queries_handle_no_valid_trips(spark, tmp_path, name):
    rows = named_queries()[name](
        spark, write_inputs(tmp_path, [make_trip(extra=-1)])
    ).collect()
    assert len(rows) == (6 if name in ("zone_flow_rank", "zone_catchments") else 0)
