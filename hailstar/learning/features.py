"""Shared feature engineering and training helpers for the trip models."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from hailstar.functions import clock
from hailstar.sources import scratch

HOUR = "hour(pickup_datetime_utc)"
HOUR_OF_WORKDAY_OR_WEEKEND = f"{HOUR} + IF(weekday(pickup_datetime_utc) >= 5, 24, 0)"

_NUM_HASHED_FEATURES = 1 << 14


class NotConvergedError(RuntimeError):
    """Raised when a solver reaches its iteration limit without converging."""


def log_bucket_sql(value_sql: str, buckets_per_log_unit: int) -> str:
    """Return a SQL expression that buckets a non-negative value on a natural log scale."""
    return f"ceil(log1p({value_sql}) * {buckets_per_log_unit})"


def split_by_pickup_time(
    trips: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split trips into those picked up before ``cutoff`` and those picked up at or after it."""
    is_before_cutoff = expr(f"pickup_datetime_utc < {clock.time_literal(cutoff)}")
    return trips.filter(is_before_cutoff), trips.filter(~is_before_cutoff)


def with_features(trips: DataFrame, features: Mapping[str, str]) -> DataFrame:
    return trips.withColumns(
        {name: expr(feature) for name, feature in features.items()}
    )


def fit_weighted_model(
    trip_groups: DataFrame,
    categorical_cols: list[str],
    numeric_cols: list[str],
    estimator_factory: Callable[..., Estimator],
    l2_penalty: float,
    max_iterations: int = 1000,
) -> PipelineModel | None:
    """Fit a linear model on aggregated trips, each row with a ``label`` and a ``trips`` weight.

    The solver iterates over the groups, whose count plateaus as trips are added. Categorical
    features are hashed, so unseen and null values need no special handling. ``l2_penalty`` is the
    ridge penalty in units of trips, which shrinks the coefficients of rare categories toward zero.
    Returns None if there are no trips. Raises ``NotConvergedError`` on reaching ``max_iterations``.
    """
    trip_groups, metrics = scratch.materialize_with_metrics(
        trip_groups, trips=F.sum("trips")
    )
    if not metrics["trips"]:
        return None
    hasher = FeatureHasher(
        inputCols=categorical_cols + numeric_cols,
        categoricalCols=categorical_cols,
        numFeatures=_NUM_HASHED_FEATURES,
        outputCol="features",
    )
    estimator = estimator_factory(
        weightCol="trips",
        regParam=l2_penalty / metrics["trips"],
        standardization=False,
        maxIter=max_iterations,
        tol=1e-4,
    )
    model = Pipeline(stages=[hasher, estimator]).fit(trip_groups)
    if model.stages[-1].summary.totalIterations >= max_iterations:
        raise NotConvergedError(
            f"The loss was still falling after {max_iterations} iterations"
        )
    return model
