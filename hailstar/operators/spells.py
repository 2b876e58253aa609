"""Sessionization: group events into sessions separated by more than a given inactivity gap."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr

from hailstar.functions import clock


def build_partial_sessions(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Pre-aggregate events into ``(keys, first_at, last_at, row_count)`` per key and time bucket.

    Buckets are ``gap_seconds`` wide, so events in one bucket always belong to the same session.
    This limits even a hot key to one row per bucket.
    """
    bucket = clock.time_bucket(time_col, gap_seconds).alias("interval_number")
    return (
        events.groupBy(*keys, bucket)
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            count("*").alias("row_count"),
        )
        .drop("interval_number")
    )


def merge_sessions(
    sessions: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Merge sessions that overlap or are at most ``gap_seconds`` apart, preserving the schema."""
    window = Window.partitionBy(*keys).orderBy("first_at")
    max_previous_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        expr(f"first_at - INTERVAL {gap_seconds} SECONDS") > max_previous_end
    )
    return (
        sessions.withColumn("opens_spell", is_new_session)
        .withColumn("spell", count_if("opens_spell").over(window))
        .groupBy(*keys, "spell")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
        )
        .drop("spell")
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Return the sessions for each key. A gap of exactly ``gap_seconds`` does not end a session."""
    return merge_sessions(
        build_partial_sessions(events, keys, time_col, gap_seconds), keys, gap_seconds
    )
