"""Estimate the standard tariff from observed fares."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, year

from hailstar.learning.durations import drop_duration_outliers

_STANDARD_RATE = 1

# Regression variables scaled to integers: thousandths of a mile, seconds, thousandths of a dollar.
_VARIABLES = {
    "x": "CAST(trip_distance * 1000 AS BIGINT)",
    "t": "trip_duration_seconds",
    "y": "CAST(fare_amount * 1000 AS BIGINT)",
}
_PAIRS = list(combinations_with_replacement(_VARIABLES, 2))

# The moments are exact, so the threshold only has to absorb a few floating-point rounding errors.
_SINGULARITY_THRESHOLD = 4e-15


def fit_tariffs(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit base fare, per-mile and per-minute prices by least squares, per service and pickup year.

    A single aggregation computes exact sums of products, and each group's normal equations are
    solved in closed form. All estimates are null where distance and duration are collinear.
    """
    metered_trips = drop_duration_outliers(trips).filter(
        f"rate_code_id = {_STANDARD_RATE} AND trip_distance > 0"
    )
    terms = {name: name for name in _VARIABLES} | {
        a + b: f"{a} * {b}" for a, b in _PAIRS
    }
    sum_exprs = (
        f"sum(CAST({term} AS DECIMAL(18, 0))) AS sum_{name}"
        for name, term in terms.items()
    )
    covariances = {
        a + b: expr(f"CAST(n * sum_{a}{b} - sum_{a} * sum_{b} AS DOUBLE) / n / n")
        for a, b in _PAIRS
    }
    determinant = f"IF(xx * tt - xt * xt > {_SINGULARITY_THRESHOLD} * xx * tt, xx * tt - xt * xt, NULL)"
    return (
        metered_trips.withColumns(
            {name: expr(variable) for name, variable in _VARIABLES.items()}
        )
        .groupBy("service_type", year("pickup_datetime_utc").alias("year"))
        .agg(count("*").alias("n"), *map(expr, sum_exprs))
        .filter(f"n >= {min_trips}")
        .withColumns(covariances)
        .selectExpr(
            "*",
            f"(xy * tt - ty * xt) / {determinant} AS per_x",
            f"(ty * xx - xy * xt) / {determinant} AS per_t",
        )
        .selectExpr(
            "service_type",
            "year",
            "n AS total_trips",
            "(sum_y - per_x * sum_x - per_t * sum_t) / n / 1000 AS base_fare",
            "per_x AS per_mile",
            "per_t * 60 / 1000 AS per_minute",
            "sqrt(abs(yy - per_x * xy - per_t * ty)) / 1000 AS rmse",
        )
    )
