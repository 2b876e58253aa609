"""Auditing of raw rows rejected by cleaning. Inputs must have ``file_year`` and ``file_month``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, explode, expr, split, when

from hailstar.functions import numbers
from hailstar.services import Service
from hailstar.silver import validity
from hailstar.silver.trips import Feeds, transform_and_union_feeds
from hailstar.sources.inputs import FILE_MONTH

_QUARANTINED_VALUES = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "ratecodeid",
    "pulocationid",
    "dolocationid",
    "passenger_count",
    "trip_distance",
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "congestion_surcharge",
    "trip_type",
)


def quarantine(feeds: Feeds) -> DataFrame:
    """Return invalid raw rows with their original values and all rejection ``reasons``."""

    def select_rejected_rows(df: DataFrame, service: Service) -> DataFrame:
        return (
            df.filter(~validity.is_valid(service.limits))
            .withColumn("reasons", validity.reasons(service.limits))
            .selectExpr("service_type", *FILE_MONTH, *_QUARANTINED_VALUES, "reasons")
        )

    return transform_and_union_feeds(feeds, select_rejected_rows)


def limit_impact(rejected_df: DataFrame) -> DataFrame:
    """Aggregate quarantined rows and revenue by rejection reason, service and file year.

    The ``sole_reason`` metrics cover rows with no other violation, which would be recovered by
    removing that limit alone.
    """
    total_amount = numbers.to_decimal("total_amount", 2)
    is_sole_reason = "reason = reasons"
    return (
        rejected_df.groupBy("service_type", "file_year", "reasons")
        .agg(count("*").alias("trips"), F.sum(total_amount).alias("paid"))
        .withColumn("reason", explode(split("reasons", ",")))
        .groupBy(
            "service_type",
            "file_year",
            expr("split_part(reason, ':', 1) AS column_name"),
            expr("split_part(reason, ':', 2) AS fault"),
        )
        .agg(
            expr("sum(trips) AS failing_rows"),
            expr(f"sum(IF({is_sole_reason}, trips, 0)) AS sole_reason_rows"),
            numbers.sum_amounts(f"IF({is_sole_reason}, paid, 0)").alias(
                "sole_reason_revenue"
            ),
        )
    )


def _stages(service: Service) -> dict[str, Column]:
    """Return the drop condition for each cleaning stage, in evaluation order."""
    numeric_limits = [limit for limit in service.limits if not limit.is_time]
    time_limits = [limit for limit in service.limits if limit.is_time]
    return {
        "dropped_null": validity.violates_limits(service.limits, "null"),
        "dropped_negative": validity.violates_limits(numeric_limits, "low"),
        "dropped_over_cap": validity.violates_limits(numeric_limits, "high"),
        "dropped_out_of_period": validity.violates_limits(time_limits, "low", "high"),
    }


def reconcile_row_counts(feeds: Feeds, zones: DataFrame) -> DataFrame:
    """Count raw, dropped and retained rows per monthly file.

    Dropped rows are attributed to the first stage they fail. ``unlisted_zone_rows`` counts
    retained rows with an unmatched zone, which zone-level reports may exclude.
    """

    def reconcile_feed(df: DataFrame, service: Service) -> DataFrame:
        stages = _stages(service)
        first_failed_stage = coalesce(
            *(when(condition, i) for i, condition in enumerate(stages.values()))
        )
        for prefix in ("pu", "do"):
            zone_keys = zones.selectExpr(f"zone_sk AS {prefix}_zone_sk")
            df = df.join(
                zone_keys, expr(f"{prefix}locationid = {prefix}_zone_sk"), "left"
            )
        drop_count_exprs = (
            f"count_if(stage = {i}) AS {name}" for i, name in enumerate(stages)
        )
        return (
            df.withColumn("stage", first_failed_stage)
            .groupBy("service_type", *FILE_MONTH)
            .agg(
                count("*").alias("raw_rows"),
                *map(expr, drop_count_exprs),
                expr("count_if(stage IS NULL) AS silver_rows"),
                expr(
                    "count_if(stage IS NULL AND (pu_zone_sk IS NULL OR do_zone_sk IS NULL))"
                    " AS unlisted_zone_rows"
                ),
            )
        )

    return transform_and_union_feeds(feeds, reconcile_feed)


def vendor_scores(feeds: Feeds) -> DataFrame:
    """Count valid, store-and-forward and implausible rows per service, file year and vendor."""

    def score_feed(df: DataFrame, service: Service) -> DataFrame:
        return (
            df.withColumn("valid", validity.is_valid(service.limits))
            .groupBy("service_type", "file_year", "vendorid")
            .agg(
                count("*").alias("raw_rows"),
                expr("count_if(valid) AS valid_rows"),
                expr("count_if(valid) / count(*) AS valid_share"),
                expr("count_if(valid AND store_and_fwd_flag = 'Y') AS forwarded_rows"),
                expr("count_if(valid AND trip_distance = 0) AS no_distance_rows"),
                expr(
                    "count_if(valid AND dropoff_datetime <= pickup_datetime) AS no_duration_rows"
                ),
            )
        )

    return transform_and_union_feeds(feeds, score_feed)
