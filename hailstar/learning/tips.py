"""Predict which card-paid trips get a generous tip. Cash tips are never recorded."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from hailstar.learning import features

_CARD_PAYMENT_TYPE = 1

# To avoid target leakage, features must not use the tip or the total that includes it.
_CATEGORICAL_FEATURES = {
    "service": "service_type",
    "vendor": "vendor_id",
    "part_of_day": f"{features.HOUR} DIV 2",
    "origin_borough": "pickup_borough",
    "destination_borough": "dropoff_borough",
    "fare_class": features.log_bucket_sql("fare_amount", 3),
    "distance_class": features.log_bucket_sql("trip_distance", 2),
}


def card_trips(trips: DataFrame) -> DataFrame:
    """Filter cleaned trips to card-paid fares and label tips of at least 20% as ``generous``."""
    card_paid_df = trips.filter(
        f"payment_type_id = {_CARD_PAYMENT_TYPE} AND fare_amount > 0 AND tip_amount IS NOT NULL"
    )
    return card_paid_df.withColumn("generous", expr("5 * tip_amount >= fare_amount"))


@dataclass(frozen=True)
class GenerousTipModel:
    """A logistic regression on service, vendor, time of day, boroughs, fare and distance."""

    pipeline: PipelineModel | None

    @classmethod
    def fit(cls, trips: DataFrame) -> GenerousTipModel:
        """Train on silver trips that have the ``generous`` label column."""
        trip_groups = (
            features.with_features(trips, _CATEGORICAL_FEATURES)
            .groupBy(
                *_CATEGORICAL_FEATURES, col("generous").cast("double").alias("label")
            )
            .agg(count("*").alias("trips"))
        )
        return cls(
            features.fit_weighted_model(
                trip_groups, [*_CATEGORICAL_FEATURES], [], LogisticRegression, 5.0
            )
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the ``probability`` of a generous tip to silver trips."""
        if self.pipeline is None:
            return trips.withColumn("probability", lit(0.5))
        scored_df = self.pipeline.transform(
            features.with_features(trips, _CATEGORICAL_FEATURES)
        )
        positive_probability = vector_to_array(col("probability"))[1]
        return scored_df.withColumn("probability", positive_probability).selectExpr(
            *trips.columns, "probability"
        )
