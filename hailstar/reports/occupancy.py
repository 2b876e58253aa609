"""Trip concurrency and occupancy, computed with a sweep-line algorithm to avoid a self-join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, explode, expr, lead, sequence

from hailstar.functions import clock
from hailstar.functions.clock import SECONDS_PER_HOUR

# The sweep sorts events only within time buckets of this length.
_SLICE_SECONDS = 900


def _concurrency_deltas(trips: DataFrame) -> DataFrame:
    """Return ``(instant, step)`` deltas in the active trip count, starting from zero each day.

    A trip spanning multiple days is added again at each midnight it reaches. Trips spanning the
    same midnights are aggregated before exploding the date range.
    """
    intervals = trips.filter("dropoff_datetime_utc > pickup_datetime_utc").selectExpr(
        "pickup_datetime_utc AS pickup",
        "dropoff_datetime_utc AS dropoff",
        "CAST(CAST(pickup_datetime_utc AS DATE) + 1 AS TIMESTAMP_NTZ) AS first_midnight",
        "CAST(CAST(dropoff_datetime_utc AS DATE) AS TIMESTAMP_NTZ) AS last_midnight",
    )
    return (
        intervals.selectExpr(
            "stack(3, pickup, pickup, 1, dropoff, dropoff, -1, first_midnight, last_midnight, 1)"
            " AS (since, until, step)"
        )
        .filter("since <= until")
        .groupBy("since", datediff("until", "since").alias("further_days"))
        .agg(F.sum("step").alias("step"))
        .selectExpr("since", "step", "explode(sequence(0, further_days)) AS days")
        .selectExpr("since + days * INTERVAL '1' DAY AS instant", "step")
    )


def daily_peak_concurrency(trips: DataFrame) -> DataFrame:
    """Return each day's peak number of concurrent cleaned trips and when it first occurs.

    Peaks are computed per time bucket relative to its starting count, then offset by a running
    total over the day's buckets. This avoids sorting a full day of events in one task.
    """
    bucket_window = Window.partitionBy("slice").orderBy("instant")
    bucket_peaks = (
        _concurrency_deltas(trips)
        .withColumn("slice", clock.time_bucket("instant", _SLICE_SECONDS))
        .withColumn("rise", F.sum("step").over(bucket_window))
        .withColumn("peak_rise", F.max("rise").over(Window.partitionBy("slice")))
        .groupBy("slice", "peak_rise")
        .agg(
            F.sum("step").alias("net"),
            expr("min(instant) FILTER (WHERE rise = peak_rise) AS peak_at"),
        )
    )
    day_window = Window.partitionBy("trip_date")
    starting_count = F.sum("net").over(day_window.orderBy("slice")) - col("net")
    return (
        bucket_peaks.withColumn("trip_date", col("peak_at").cast("date"))
        .withColumn("level", starting_count + col("peak_rise"))
        .withColumn("peak_trips", F.max("level").over(day_window))
        .filter("level = peak_trips AND peak_trips > 0")
        .groupBy("trip_date", "peak_trips")
        .agg(F.min("peak_at").alias("peak_at"))
    )


def hourly_occupancy(trips: DataFrame) -> DataFrame:
    """Compute active trips and occupied seconds per service and clock hour from cleaned trips.

    Each trip emits events only for its first and last hour, with the unoccupied seconds in each.
    A running total fills in the hours between, so the cost per trip is independent of its duration.
    """
    hour = SECONDS_PER_HOUR
    intervals = trips.select(
        "service_type",
        clock.time_bucket("pickup_datetime_utc").alias("first_second"),
        (clock.time_bucket("dropoff_datetime_utc") - 1).alias("last_second"),
    ).filter("last_second >= first_second")
    hourly_events = (
        intervals.selectExpr(
            "service_type",
            f"""stack(2, first_second DIV {hour}, 1, 0, first_second % {hour},
                         last_second DIV {hour}, 0, 1, {hour - 1} - last_second % {hour})
                AS (marked_hour, started, ended, unused)""",
        )
        .groupBy("service_type", "marked_hour")
        .agg(*(F.sum(name).alias(name) for name in ("started", "ended", "unused")))
    )
    hour_window = Window.partitionBy("service_type").orderBy("marked_hour")
    return (
        hourly_events.withColumns(
            {
                "continuing": F.sum(expr("started - ended")).over(hour_window),
                "next_marked": lead("marked_hour").over(hour_window),
            }
        )
        .withColumn(
            "last_hour", expr("IF(continuing > 0, next_marked - 1, marked_hour)")
        )
        .withColumn("clock_hour", explode(sequence("marked_hour", "last_hour")))
        .withColumn(
            "active_trips", expr("continuing + IF(clock_hour = marked_hour, ended, 0)")
        )
        .select(
            "service_type",
            clock.time_bucket_start("clock_hour", hour).alias("hour_start"),
            "active_trips",
            expr(
                f"active_trips * {hour} - IF(clock_hour = marked_hour, unused, 0)"
                " AS occupied_seconds"
            ),
        )
    )
