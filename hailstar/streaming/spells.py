"""Streaming sessionization of pickups per location, with support for late-arriving trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, year
from pyspark.sql.streaming import StreamingQuery

from hailstar.operators.spells import merge_sessions, build_partial_sessions
from hailstar.silver.trips import Feeds, unify_trips
from hailstar.sources.table import Partition
from hailstar.streaming.job import StreamTarget, merge_into

_SESSIONS_TABLE = ("busy_spells", "end_year")
_LOCATION_KEY = ["pu_location_id"]


def track_pickup_sessions(
    feeds: Feeds, target: StreamTarget, gap_seconds: int = 900
) -> StreamingQuery:
    """Sessionize pickups per location, splitting on gaps longer than ``gap_seconds``.

    A late-arriving trip can extend a session or merge two. Superseded sessions are removed.
    """
    table = target.table(*_SESSIONS_TABLE)

    def with_end_year(sessions: DataFrame) -> DataFrame:
        return sessions.withColumn("end_year", year("last_at"))

    def merge(partial_sessions: DataFrame) -> DataFrame:
        return with_end_year(
            merge_sessions(partial_sessions, _LOCATION_KEY, gap_seconds)
        )

    def get_affected_partitions(partial_sessions: DataFrame) -> set[Partition]:
        """Return the partitions that the batch may modify.

        Sessions that ended more than ``gap_seconds`` before the batch's first pickup can't change.
        """
        min_year = partial_sessions.selectExpr(
            f"year(min(first_at) - INTERVAL {gap_seconds} SECONDS)"
        ).head()[0]
        candidate_sessions = table.read().filter(col("end_year") >= lit(min_year))
        return table.partitions_of(partial_sessions.unionByName(candidate_sessions))

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        partial_sessions = with_end_year(
            build_partial_sessions(
                batch, _LOCATION_KEY, "pickup_datetime_utc", gap_seconds
            )
        )
        if batch_id == 0:
            table.overwrite(table.gather(merge(partial_sessions)))
        else:
            merge_into(
                table, batch_id, partial_sessions, merge, get_affected_partitions
            )

    pickups = unify_trips(feeds).select(*_LOCATION_KEY, "pickup_datetime_utc")
    return target.start(pickups, "busy_spells", apply_batch)


def read_pickup_sessions(target: StreamTarget) -> DataFrame:
    sessions = target.table(*_SESSIONS_TABLE).read()
    return sessions.selectExpr(
        *_LOCATION_KEY,
        "first_at AS first_pickup",
        "last_at AS last_pickup",
        "row_count AS total_trips",
    )
