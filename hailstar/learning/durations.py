"""Trip duration prediction from features available at booking time."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, ln

from hailstar.gold.fact import with_duration
from hailstar.learning import features

# Durations outside this range mostly come from meters started by mistake or left running.
MIN_DURATION_SECONDS = 60
MAX_DURATION_SECONDS = 10800

_FALLBACK_SECONDS_PER_MILE = 300
_NUMERIC_FEATURES = {"log_distance": "ln(trip_distance + 0.25)"}
_CATEGORICAL_FEATURES = {
    "service": "service_type",
    "start_hour": features.HOUR_OF_WORKDAY_OR_WEEKEND,
    "origin_borough": "pickup_borough",
    "destination_borough": "dropoff_borough",
    "distance_class": features.log_bucket_sql("trip_distance", 4),
    # Use the route type as a proxy for distance when the meter recorded none.
    "unmeasured_route": """IF(trip_distance > 0, NULL, IF(pu_location_id = do_location_id,
        'within zone', concat_ws(' to ', pickup_borough, dropoff_borough)))""",
}


def drop_duration_outliers(trips: DataFrame) -> DataFrame:
    """Add ``trip_duration_seconds`` and keep cleaned trips lasting one minute to three hours."""
    duration = col("trip_duration_seconds")
    return with_duration(trips).filter(
        duration.between(MIN_DURATION_SECONDS, MAX_DURATION_SECONDS)
    )


@dataclass(frozen=True)
class DurationModel:
    """Linear regression of log duration on distance, start hour, service and both boroughs.

    Traffic effects are multiplicative, so they are additive on the log scale. Predictions
    estimate the geometric rather than the arithmetic mean duration.
    """

    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, trips: DataFrame) -> DurationModel:
        """Fit the model on silver trips, which must have a positive ``trip_duration_seconds``."""
        training_df = (
            features.with_features(trips, _CATEGORICAL_FEATURES | _NUMERIC_FEATURES)
            .groupBy(*_CATEGORICAL_FEATURES)
            .agg(
                count("*").alias("trips"),
                avg(ln("trip_duration_seconds")).alias("label"),
                *(avg(name).alias(name) for name in _NUMERIC_FEATURES),
            )
        )
        return cls(
            features.fit_weighted_model(
                training_df,
                [*_CATEGORICAL_FEATURES],
                [*_NUMERIC_FEATURES],
                LinearRegression,
                1.0,
            )
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to silver trips."""
        if self.pipeline is None:
            scored_df = trips
            seconds = f"trip_distance * {_FALLBACK_SECONDS_PER_MILE}"
        else:
            features_df = features.with_features(
                trips, _CATEGORICAL_FEATURES | _NUMERIC_FEATURES
            )
            scored_df = self.pipeline.transform(features_df)
            seconds = "exp(prediction)"
        clamped_seconds = f"least(greatest({seconds}, {MIN_DURATION_SECONDS}D), {MAX_DURATION_SECONDS}D)"
        return scored_df.selectExpr(
            *trips.columns, f"{clamped_seconds} AS predicted_seconds"
        )
