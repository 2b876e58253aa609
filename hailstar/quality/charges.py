"""Financial audits: total reconciliation, refunds and fare outliers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, year

from hailstar.functions import clock, numbers
from hailstar.operators.combine import as_lookup
from hailstar.operators.quantiles import exact_quantiles
from hailstar.services import Service
from hailstar.silver import validity
from hailstar.silver.trips import Feeds, transform_and_union_feeds
from hailstar.sources.inputs import FILE_MONTH

_SHARED_CHARGES = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "congestion_surcharge",
)
_RIDE_KEY = (
    "service_type",
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
)


def total_mismatches(feeds: Feeds) -> DataFrame:
    """Reconcile raw totals with the sum of their charges, counting rows per monthly file and vendor.

    Amounts are compared to the cent, and null charges are treated as zero. A row is unchecked if
    its total is null or any amount is NaN or out of range.
    """

    def compute_differences(df: DataFrame, service: Service) -> DataFrame:
        difference = numbers.to_decimal("total_amount", 2)
        for charge in (*_SHARED_CHARGES, service.fee_column):
            difference -= numbers.to_decimal(f"coalesce({charge}, 0)", 2)
        return df.select(
            "service_type", *FILE_MONTH, "vendorid", difference.alias("difference")
        )

    return (
        transform_and_union_feeds(feeds, compute_differences)
        .groupBy("service_type", *FILE_MONTH, "vendorid")
        .agg(
            F.expr("count_if(difference IS NULL) AS unchecked_rows"),
            F.expr("count_if(difference = 0) AS matching_rows"),
            F.expr("count_if(difference <> 0) AS mismatched_rows"),
            numbers.sum_amounts("difference").alias("net_difference"),
        )
    )


def _count_by_sign(payments: DataFrame, *extra_aggs: Column) -> DataFrame:
    return payments.groupBy(*_RIDE_KEY, F.abs("total").alias("amount")).agg(
        F.expr("count_if(total > 0) AS charges"),
        F.expr("count_if(total < 0) AS reversals"),
        *extra_aggs,
    )


def match_reversals(feeds: Feeds) -> DataFrame:
    """Count charges, refunds and matched pairs for each ride and amount that has a refund.

    Cleaning drops a refund because of its negative total but keeps the charge. Both are counted in
    a single aggregation, which avoids a many-to-many join on duplicated rides.
    """
    total = numbers.to_decimal("total_amount", 2).alias("total")
    return (
        _count_by_sign(
            transform_and_union_feeds(feeds, lambda df, _: df.select(*_RIDE_KEY, total))
        )
        .filter("reversals > 0")
        .withColumn("matched", least("charges", "reversals"))
        .withColumn(
            "cancelled_amount", F.expr("CAST(matched * amount AS DECIMAL(28, 2))")
        )
    )


def net_revenue(feeds: Feeds) -> DataFrame:
    """Return gross, re-sent, refunded and net revenue of valid trips per pickup month and service.

    At most one charge per ride counts as net revenue. A raw row with a negated amount refunds one
    charge of that amount, and cancels the amount unless a later file charges it again. Net revenue
    is the largest uncancelled amount in the ride's latest file. All other charges are re-sent
    records: exact duplicates, or versions superseded by a correction.
    """

    def select_payments(df: DataFrame, service: Service) -> DataFrame:
        total = numbers.to_decimal("total_amount", 2).alias("total")
        payments = df.filter(
            validity.is_valid(service.limits) | (col("total_amount") < 0)
        )
        return payments.select(
            *_RIDE_KEY, total, clock.month_number(*FILE_MONTH).alias("filed")
        )

    amounts = _count_by_sign(
        transform_and_union_feeds(feeds, select_payments),
        F.expr("max(IF(total > 0, filed, NULL)) AS last_charged"),
        F.expr("max(IF(total < 0, filed, NULL)) AS last_refunded"),
    )
    not_cancelled = "reversals = 0 OR (charges > 1 AND last_charged > last_refunded)"
    revenue_exprs = {
        "gross_revenue": "gross",
        "resent_revenue": "gross - refunded - net",
        "refunded_revenue": "refunded",
        "net_revenue": "net",
    }
    return (
        amounts.filter("charges > 0")
        .groupBy(*_RIDE_KEY)
        .agg(
            F.expr("sum(CAST(charges * amount AS DECIMAL(24, 2))) AS gross"),
            F.expr("sum(IF(reversals > 0, amount, 0)) AS refunded"),
            F.expr(
                f"max(struct(last_charged, IF({not_cancelled}, amount, 0) AS net)).net AS net"
            ),
        )
        .groupBy(
            clock.month_number_from_timestamp("pickup_datetime").alias("month"),
            "service_type",
        )
        .agg(
            *(
                numbers.sum_amounts(expr).alias(name)
                for name, expr in revenue_exprs.items()
            )
        )
        .select(
            clock.month_label("month").alias("year_month_key"),
            "service_type",
            *revenue_exprs,
        )
    )


def fare_outliers(trips: DataFrame, iqr_multiplier: float = 1.5) -> DataFrame:
    """Return cleaned trips whose fare is outside Tukey's fences for their route and year.

    The fences are ``iqr_multiplier`` interquartile ranges beyond the exact quartiles. Only routes
    with at least one outlier are joined back to the trips.
    """
    group_keys = ["year", "pu_location_id", "do_location_id"]
    trips_with_year = trips.withColumn("year", year("pickup_datetime_utc"))
    quantiles = {"cheapest": 0, "fare_q1": 0.25, "fare_q3": 0.75, "dearest": 1}
    fences = (
        exact_quantiles(
            trips_with_year, group_keys, "fare_amount", quantiles, "DECIMAL(20, 5)"
        )
        .selectExpr(
            "*",
            f"fare_q1 - {iqr_multiplier} * (fare_q3 - fare_q1) AS low_fence",
            f"fare_q3 + {iqr_multiplier} * (fare_q3 - fare_q1) AS high_fence",
        )
        .filter("cheapest < low_fence OR dearest > high_fence")
        .drop("row_count", "cheapest", "dearest")
    )
    return (
        trips_with_year.join(as_lookup(fences), group_keys)
        .filter("fare_amount < low_fence OR fare_amount > high_fence")
        .selectExpr(
            "service_type",
            "vendor_id",
            "pickup_datetime_utc",
            "pu_location_id",
            "do_location_id",
            "trip_distance",
            "fare_amount",
            "fare_q1",
            "fare_q3",
            "IF(fare_amount < low_fence, 'low', 'high') AS side",
        )
    )
