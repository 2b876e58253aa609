"""Single-pass, bounded-memory approximate aggregations for exploration before an exact run."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    pmod,
    sqrt,
    xxhash64,
    year,
)

from hailstar.functions import clock
from hailstar.gold.star import filter_known_pickup_zones
from hailstar.reports.travel import filter_positive_duration

_PERCENTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

# A HyperLogLog (HLL) sketch with 2 ** 14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14

# A frequent-items sketch with m counters overcounts by at most 3.5 / m of its input rows.
_OVERCOUNT_PER_COUNTER = 3.5
_ROUTE_SHARDS = 64


def duration_estimates(fact: DataFrame) -> DataFrame:
    """Compute nearest-rank p50, p90 and p99 trip duration per pickup zone.

    Durations are whole seconds, so each task can build a small histogram with a hash aggregate.
    Individual trips are never sorted or shuffled.
    """
    histogram = (
        filter_positive_duration(filter_known_pickup_zones(fact))
        .groupBy("pu_zone_sk", col("trip_duration_seconds").alias("seconds"))
        .count()
    )
    percentiles = (
        expr(
            f"double(min(IF(so_far >= {quantile} * total_trips, seconds, NULL))) AS {name}"
        )
        for name, quantile in _PERCENTILES.items()
    )
    return (
        histogram.selectExpr(
            "*",
            "sum(count) OVER (PARTITION BY pu_zone_sk ORDER BY seconds) AS so_far",
            "sum(count) OVER (PARTITION BY pu_zone_sk) AS total_trips",
        )
        .groupBy("pu_zone_sk", "total_trips")
        .agg(*percentiles)
    )


def distinct_route_estimates(trips: DataFrame) -> DataFrame:
    """Estimate distinct routes per service and ``period`` (a month, a year or 'all').

    Trips are pre-aggregated by route because building this many sketches directly would make
    Spark sort them. Monthly HLL sketches are built once and merged for yearly and overall totals.
    """
    route_hash = xxhash64("pu_location_id", "do_location_id").alias("route")
    month = clock.month_number_from_timestamp("pickup_datetime_utc").alias("month")
    sketch = hll_sketch_agg("route", _REGISTER_BITS).alias("routes")
    monthly_sketches = (
        trips.groupBy("service_type", month, route_hash)
        .count()
        .groupBy("service_type", "month")
        .agg(F.sum("count").alias("trips"), sketch)
    )
    return (
        monthly_sketches.withColumn("label", clock.month_label("month"))
        .withColumn("period", expr("explode(array(label, left(label, 4), 'all'))"))
        .groupBy("service_type", "period")
        .agg(
            F.sum("trips").alias("total_trips"),
            hll_sketch_estimate(hll_union_agg("routes")).alias("distinct_routes"),
        )
    )


def frequent_route_estimates(trips: DataFrame, share: float = 0.001) -> DataFrame:
    """Return all routes with at least ``share`` of total trips, and none below ``0.75 * share``.

    Frequent-items sketches overestimate counts by at most ``share / 4`` of total trips, regardless
    of row order. Routes are sharded across several sketches so they can be merged in parallel.
    """
    num_counters = math.ceil(4 * _OVERCOUNT_PER_COUNTER / share)
    num_candidates = math.ceil(2 / share)
    shard_key = pmod(F.hash("pu_location_id", "do_location_id"), _ROUTE_SHARDS)
    route_sql = "concat(pu_location_id, ' ', do_location_id)"
    shards = trips.groupBy(shard_key).agg(
        count("*").alias("trips"),
        expr(f"approx_top_k({route_sql}, {num_candidates}, {num_counters}) AS leaders"),
    )
    return (
        shards.selectExpr(
            "sum(trips) AS trips", "flatten(collect_list(leaders)) AS leaders"
        )
        .selectExpr("trips", "inline(leaders) AS (route, estimated_trips)")
        .filter(f"estimated_trips >= trips * {share}")
        .selectExpr(
            "CAST(split_part(route, ' ', 1) AS BIGINT) AS pu_location_id",
            "CAST(split_part(route, ' ', 2) AS BIGINT) AS do_location_id",
            "estimated_trips",
        )
    )


def revenue_estimates(
    trips: DataFrame, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Estimate revenue and its standard error per service and year from a sample.

    Uses the Horvitz-Thompson estimator, with each trip sampled independently.
    """
    amount = col("total_amount").cast("double")
    variance = F.sum(amount * amount) * ((1 - fraction) / fraction**2)
    return (
        trips.sample(fraction=fraction, seed=seed)
        .groupBy("service_type", year("pickup_datetime_utc").alias("year"))
        .agg(
            count("total_amount").alias("sampled_trips"),
            (F.sum(amount) / fraction).alias("estimated_revenue"),
            sqrt(variance).alias("standard_error"),
        )
        .filter("sampled_trips > 0")
    )
