from __future__ import annotations

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from hailstar.bronze.file_batch import LOAD_LOG
from hailstar.bronze.store import LINEAGE_COLUMNS, BronzeStore
from hailstar.catalog import named_queries
from hailstar.operators import layout
from hailstar.services import GREEN, YELLOW
from hailstar.sources.inputs import InputStreams
from hailstar.sources.table import Table
from hailstar.streaming import queries, totals
from hailstar.streaming.ingest import append_to_fact, ingest_files, streamed_fact
from hailstar.streaming.job import StreamTarget
from hailstar.streaming.months import MonthlyLedger
from tests.compare import assert_same_table, records
from tests.odd_tables import make_edge_case_trips
from tests.rows import (
    parse_timestamp,
    corrupt_first_column,
    data_files,
    staged_zones,
    make_trip,
    write_inputs,
    write_monthly_file,
    write_table,
)
from tests.stops import inject_failure

STREAMING_QUERIES = named_queries("streaming")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that adds input files, restarts a job and returns its output table."""
    delivery_ids = iter(range(100))

    def run_job(job, **tables):
        input_dir = write_inputs(
            tmp_path / "input", delivery=next(delivery_ids), **tables
        )
        return job(spark, input_dir, str(tmp_path / "lake"))

    return run_job


def remove_last_checkpoint_commit(lake) -> None:
    """Delete the last checkpoint commit to simulate a crash between batch write and commit."""
    [commits_dir] = lake.glob("checkpoints/*/commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_empty_input_files_produce_empty_output(deliver, name):
    assert deliver(STREAMING_QUERIES[name]).isEmpty()
    assert deliver(STREAMING_QUERIES[name]).isEmpty()


def test_batch_that_fails_during_publish_is_applied_exactly_once(deliver):
    deliver(queries.stream_revenue_upsert, yellow=[make_trip()])
    with inject_failure(Table, "replace_partitions", after=True), pytest.raises(
        StreamingQueryException
    ):
        deliver(queries.stream_revenue_upsert, yellow=[make_trip()])
    assert records(deliver(queries.stream_revenue_upsert)) == [
        ("2024-03", "North", 33, 4, 20.0)
    ]


def test_batch_rewrites_only_affected_year_partitions(tmp_path, deliver):
    deliver(
        queries.stream_zone_hourly_demand, yellow=[make_trip("2023-03-05"), make_trip()]
    )
    files_before = data_files(tmp_path / "lake/hourly_demand/year=2023")
    deliver(queries.stream_zone_hourly_demand, yellow=[make_trip()])
    assert (
        files_before
        and data_files(tmp_path / "lake/hourly_demand/year=2023") == files_before
    )


def test_running_query_picks_up_new_files(spark, tmp_path):
    streams = InputStreams(
        spark,
        write_inputs(tmp_path / "input", [make_trip()] * 9 + [make_trip(extra=-1)]),
    )
    target = StreamTarget(spark, str(tmp_path / "lake"), interval="100 milliseconds")
    query = totals.track_rejections(streams.feeds(), target)
    try:
        query.processAllAvailable()
        assert records(totals.read_rejections(target)) == [
            ("yellow", 2024, 3, 10, 1, 0.1, False)
        ]
        write_inputs(tmp_path / "next", [make_trip(extra=-1)], delivery=1)
        relative_path = "yellow_trips.parquet/part-1.parquet"
        (tmp_path / "next" / relative_path).rename(tmp_path / "input" / relative_path)
        query.processAllAvailable()
        assert records(totals.read_rejections(target).select("raw_rows", "alert")) == [
            (11, True)
        ]
    finally:
        query.stop()


def test_batch_replay_after_reclustering_is_idempotent(spark, tmp_path):
    target = StreamTarget(spark, str(tmp_path / "lake"))
    march_trips = [make_trip(f"2024-03-{day:02d}") for day in range(1, 32)]
    for delivery_id in range(4):
        streams = InputStreams(
            spark, write_inputs(tmp_path / "input", march_trips, delivery=delivery_id)
        )
        append_to_fact(
            streams.feeds(), staged_zones(spark), target, 1
        ).awaitTermination()
        remove_last_checkpoint_commit(tmp_path / "lake")
    [month_stats] = streamed_fact(target).fragmentation().collect()
    assert month_stats.trips == 4 * 31 and month_stats.overlap <= 2


def test_late_pickup_merges_sessions_across_year_boundary(deliver):
    boundary_trips = [make_trip("2023-12-31 23:50"), make_trip("2024-01-01 00:20")]
    assert deliver(queries.stream_zone_busy_spells, yellow=boundary_trips).count() == 2
    assert records(
        deliver(queries.stream_zone_busy_spells, green=[make_trip("2024-01-01 00:05")])
    ) == [
        (1, parse_timestamp("2023-12-31 23:50"), parse_timestamp("2024-01-01 00:20"), 3)
    ]


def test_reissue_replaces_previous_version_even_without_valid_trips(deliver):
    def run_and_get_dates(**tables) -> list[str]:
        daily_totals = deliver(queries.stream_month_replace, **tables)
        return sorted(str(day) for day, _, _ in records(daily_totals))

    out_of_period_trip = make_trip("2019-07-01", file_year=2024, file_month=3)
    assert run_and_get_dates(yellow=[out_of_period_trip, make_trip("2024-04-01")]) == [
        "2019-07-01",
        "2024-04-01",
    ]
    assert run_and_get_dates(
        reissues=[make_trip(extra=-1, issued_at=parse_timestamp("2025-02-01"))]
    ) == ["2024-04-01"]
    assert run_and_get_dates(
        reissues=[make_trip(issued_at=parse_timestamp("2025-01-01"))]
    ) == ["2024-04-01"]


def test_month_is_published_exactly_once_on_close(spark, tmp_path, deliver):
    ledger = MonthlyLedger(YELLOW, StreamTarget(spark, str(tmp_path / "lake")))
    january_trip = make_trip("2024-01-20")
    future_trip = make_trip("2025-08-01", file_year=2024, file_month=2)
    deliver(
        queries.stream_month_close,
        yellow=[january_trip, january_trip | {"file_month": 2}, future_trip],
    )
    assert ledger.published.read().isEmpty()

    deliver(queries.stream_month_close, yellow=[make_trip("2024-03-01", extra=-1)])
    remove_last_checkpoint_commit(tmp_path / "lake")
    months = deliver(
        queries.stream_month_close, yellow=[january_trip | {"file_month": 4}]
    )

    assert records(ledger.published.read()) == [("2024-01", 2, 33, 1)]
    assert records(ledger.late_trips.read().select("file_month", "total_amount")) == [
        (4, 16.5)
    ]
    assert sorted(records(months)) == [
        ("2024-01", 2, 33, 1, 16.5, True),
        ("2025-08", 1, 16.5, 0, 0, False),
    ]


def test_file_that_would_change_closed_month_is_rejected(tmp_path, deliver):
    deliver(
        queries.stream_month_close,
        yellow=[make_trip("2024-01-20"), make_trip("2024-03-01")],
    )
    files_before = data_files(tmp_path / "lake")
    with pytest.raises(
        StreamingQueryException, match="2024-02 has trips of a closed month"
    ):
        deliver(
            queries.stream_month_close, yellow=[make_trip("2024-01-21", file_month=2)]
        )
    assert data_files(tmp_path / "lake") == files_before


def test_replay_and_reclustering_read_only_affected_partitions(spark, tmp_path):
    target = StreamTarget(spark, str(tmp_path / "lake"))
    fact_dir = tmp_path / "lake/streamed_fact"

    def restart_stream(delivery_id: int, trips: list[dict]) -> None:
        streams = InputStreams(
            spark, write_inputs(tmp_path / "input", trips, delivery=delivery_id)
        )
        append_to_fact(
            streams.feeds(), staged_zones(spark), target, 1
        ).awaitTermination()

    restart_stream(0, [make_trip("2023-01-01")])
    # Corrupt the earlier month's files to verify that they aren't opened again.
    for path in data_files(fact_dir):
        (fact_dir / path).write_bytes(b"damaged")
    restart_stream(1, [make_trip()])
    remove_last_checkpoint_commit(tmp_path / "lake")
    restart_stream(2, [make_trip()])
    assert streamed_fact(target).table.read([(2024, 3)]).count() == 2


def test_deduplication_reads_full_records_only_on_hash_match(tmp_path, deliver):
    table_dir = tmp_path / "lake/distinct_yellow"
    edge_case_trip = make_trip(extra=math.nan, mta_tax=None, tolls_amount=0.0)
    deliver(
        queries.stream_distinct_trips,
        yellow=[make_trip("2023-01-01"), edge_case_trip, make_trip(None)],
    )
    for path in data_files(table_dir / "pickup_year=2023"):
        corrupt_first_column(table_dir / "pickup_year=2023" / path)
    duplicates = [
        edge_case_trip | {"tolls_amount": -0.0, "file_month": 9},
        make_trip(None),
    ]
    new_trips = [
        make_trip("2023-01-01", tip_amount=3),
        edge_case_trip | {"extra": None, "mta_tax": math.nan},
    ]
    assert (
        deliver(queries.stream_distinct_trips, yellow=duplicates + new_trips).count()
        == 5
    )


def test_file_ingestion_tolerates_schema_drift_and_corrupt_files(spark, tmp_path):
    landing = tmp_path / "landing"
    bronze = BronzeStore(spark, str(tmp_path / "lake"))
    write_table(
        pa.table({"Passenger_Count": [3]}), landing / "yellow_tripdata_2024-01.parquet"
    )
    corrupt_first_column(write_monthly_file(landing, YELLOW, "2024-02", [make_trip()]))
    for month in ("2024-03", "2024-04"):
        write_monthly_file(landing, YELLOW, month, [make_trip()])
        ingest_files(
            YELLOW, str(landing), StreamTarget(spark, bronze.folder)
        ).awaitTermination()

    bronze_trips = bronze.read(YELLOW).select("source_month", "passenger_count")
    assert sorted(records(bronze_trips)) == [(1, 3.0), (3, 1.0), (4, 1.0)]
    log = bronze.log(LOAD_LOG).read().orderBy("source_month")
    assert [row.status for row in log.collect()] == [
        "loaded",
        "unreadable",
        "loaded",
        "loaded",
    ]


def test_landing_files_are_ingested_into_bronze_exactly_once(spark, tmp_path):
    landing = tmp_path / "landing"
    lake = tmp_path / "lake"

    def restart_stream():
        ingest_files(
            YELLOW, str(landing), StreamTarget(spark, str(lake))
        ).awaitTermination()
        return BronzeStore(spark, str(lake)).read(YELLOW)

    first_file = write_monthly_file(
        landing, YELLOW, "2024-05", make_edge_case_trips(50, seed=7)
    )
    write_monthly_file(landing, GREEN, "2024-05", [make_trip()])
    assert_same_table(
        restart_stream().drop(*LINEAGE_COLUMNS), pq.read_table(first_file)
    )

    remove_last_checkpoint_commit(lake)
    write_monthly_file(landing, YELLOW, "2023-11", [make_trip(), make_trip()])
    write_monthly_file(landing, YELLOW, "2023-11-part2", [make_trip()])
    bronze_trips = restart_stream()
    counts = (
        bronze_trips.dropna(subset=LINEAGE_COLUMNS)
        .groupBy("source_year", "source_month")
        .count()
    )
    assert sorted(records(counts)) == [
        (2023, 11, 3),
        (2024, 5, pq.read_metadata(first_file).num_rows),
    ]

    files_before = data_files(lake)
    restart_stream()
    assert data_files(lake) == files_before


def test_small_batch_joined_with_zones_uses_few_write_tasks(
    spark, tmp_path, monkeypatch
):
    task_counts = []
    original_tasks_for = layout.tasks_for

    def capture_task_count(*args):
        task_counts.append(original_tasks_for(*args))
        return 1

    monkeypatch.setattr(layout, "tasks_for", capture_task_count)
    zones = [(zone_id, "North", f"Zone {zone_id}") for zone_id in range(300)]
    input_dir = write_inputs(tmp_path, [make_trip()] * 2, [make_trip()], zones=zones)
    assert queries.stream_fact_trips(spark, input_dir).count() == 3
    assert task_counts and max(task_counts) <= 2 * spark.sparkContext.defaultParallelism
