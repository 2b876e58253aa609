"""Infer runs of trips that one cab could have driven back to back. Records have no vehicle id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from hailstar.operators.chains import chain_lengths
from hailstar.operators.layout import tasks_for_count
from hailstar.operators.queueing import CLAIM, EXPIRY, OFFER, match_fifo
from hailstar.sources import scratch
from hailstar.tuning import small_reads

_TRIP_ORDER = ("pickup", "dropoff", "pu_location_id", "do_location_id", "item")
_RUN_START_KEY = ("service_type", "start_date")


def daily_runs(trips: DataFrame, max_wait_minutes: int = 30) -> DataFrame:
    """Return the run count, total trips and longest run per service and start date.

    After a dropoff, a cab waits at that location for up to ``max_wait_minutes``. Pickups there are
    matched to waiting cabs of the same service in FIFO order. Only cleaned trips with a positive
    duration are included.
    """
    with small_reads(trips.sparkSession):
        runs = _count_runs_by_length(trips, max_wait_minutes)
    return runs.groupBy(*_RUN_START_KEY).agg(
        expr("sum(chains) AS chains"),
        expr("sum(chains * length) AS total_trips"),
        expr("max(length) AS longest_chain"),
    )


def _count_runs_by_length(trips: DataFrame, max_wait_minutes: int) -> DataFrame:
    """Count runs by service, start date and length, with a bounded number of trips per task."""
    indexed_trips = scratch.materialize(
        trips.filter("dropoff_datetime_utc > pickup_datetime_utc").selectExpr(
            "monotonically_increasing_id() AS item",
            "service_type",
            "pickup_datetime_utc AS pickup",
            "dropoff_datetime_utc AS dropoff",
            "pu_location_id",
            "do_location_id",
        )
    )
    num_tasks = tasks_for_count(trips.sparkSession, indexed_trips.count())
    # Timestamp ties sort as offer, claim, expiry, so both bounds of the wait window are inclusive.
    events = indexed_trips.selectExpr(
        "*",
        f"""stack(3, do_location_id, dropoff, {OFFER},
                     pu_location_id, pickup, {CLAIM},
                     do_location_id, dropoff + INTERVAL {max_wait_minutes} MINUTES, {EXPIRY})
            AS (stand, instant, kind)""",
    )
    sort_cols = ["service_type", "stand", "instant", "kind", *_TRIP_ORDER]
    matches = match_fifo(events, sort_cols, num_tasks)
    links = matches.groupBy("item").agg(
        expr("max(IF(claims, ticket, NULL)) AS link_in"),
        expr("max(IF(claims, NULL, ticket)) AS link_out"),
    )
    starts = indexed_trips.selectExpr(
        "item", "service_type", "CAST(pickup AS DATE) AS start_date"
    )
    return chain_lengths(starts.join(links, "item", "left"), _RUN_START_KEY, num_tasks)
