"""Named streaming jobs. Each processes the available input files and returns its output table.

Rerunning a job with the same ``target`` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hailstar.services import YELLOW
from hailstar.silver.zones import stage_zones
from hailstar.sources.inputs import InputFolder, InputStreams
from hailstar.sources.scratch import target_or_scratch
from hailstar.streaming import ingest, spells, totals
from hailstar.streaming.job import StreamTarget
from hailstar.streaming.months import DailyTotals, MonthlyLedger


def _open_streams_and_target(
    spark: SparkSession, folder: str, target: str | None
) -> tuple[InputStreams, StreamTarget]:
    return InputStreams(spark, folder), StreamTarget(
        spark, target_or_scratch(spark, target)
    )


def stream_fact_trips(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Clean both services' trips, add surrogate keys and append to the clustered fact table."""
    streams, output = _open_streams_and_target(spark, folder, target)
    zones = stage_zones(streams.zone_lookup())
    ingest.append_to_fact(streams.feeds(), zones, output).awaitTermination()
    return ingest.streamed_fact(output).read()


def stream_distinct_trips(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Deduplicate incoming yellow taxi records, no matter how late the duplicates arrive."""
    streams, output = _open_streams_and_target(spark, folder, target)
    ingest.deduplicate_stream(streams.raw(YELLOW), YELLOW, output).awaitTermination()
    return ingest.read_deduplicated(YELLOW, output)


def stream_revenue_upsert(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Upsert the monthly revenue and tip report, updating past months with late-arriving trips."""
    streams, output = _open_streams_and_target(spark, folder, target)
    zones = stage_zones(streams.zone_lookup())
    totals.track_revenue(streams.feeds(), zones, output).awaitTermination()
    return totals.read_revenue(output)


def stream_zone_hourly_demand(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Aggregate pickups, passengers and revenue per location in hourly tumbling windows."""
    streams, output = _open_streams_and_target(spark, folder, target)
    totals.track_hourly_demand(streams.feeds(), output).awaitTermination()
    return totals.read_hourly_demand(output)


def stream_sliding_speed(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Compute traffic speed per borough over one-hour windows that slide every 15 minutes."""
    streams, output = _open_streams_and_target(spark, folder, target)
    zones = stage_zones(streams.zone_lookup())
    totals.track_speed(streams.feeds(), zones, output).awaitTermination()
    return totals.read_speed(output)


def stream_check_monitor(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Track each monthly file's row rejection rate and alert when it exceeds 10%."""
    streams, output = _open_streams_and_target(spark, folder, target)
    totals.track_rejections(streams.feeds(), output).awaitTermination()
    return totals.read_rejections(output)


def stream_zone_busy_spells(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Sessionize pickups per location, with a maximum gap of 15 minutes between pickups."""
    streams, output = _open_streams_and_target(spark, folder, target)
    spells.track_pickup_sessions(streams.feeds(), output).awaitTermination()
    return spells.read_pickup_sessions(output)


def stream_month_replace(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Update daily yellow taxi totals as reissued monthly files replace earlier versions.

    The original files are read on the first run. Later months also arrive as reissues.
    """
    streams, output = _open_streams_and_target(spark, folder, target)
    daily_totals = DailyTotals(YELLOW, output)
    originals = InputFolder(spark, folder).raw(YELLOW)
    daily_totals.follow(originals, streams.reissues(YELLOW)).awaitTermination()
    return daily_totals.read()


def stream_month_close(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Close yellow taxi months after a one-month grace period and store late trips separately."""
    streams, output = _open_streams_and_target(spark, folder, target)
    ledger = MonthlyLedger(YELLOW, output)
    ledger.follow(streams.raw(YELLOW)).awaitTermination()
    return ledger.read()
