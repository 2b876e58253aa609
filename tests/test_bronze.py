from __future__ import annotations

import math
import uuid
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError

from hailstar.bronze.audit import coverage
from hailstar.bronze.backfill import ingest_new_files, backfill
from hailstar.bronze.deliveries import append_revisions, reload_revised_months
from hailstar.bronze.file_batch import LOAD_LOG
from hailstar.bronze.repair import RESUME_LOG, drop_repeated_loads, resume_files
from hailstar.bronze.store import LINEAGE_COLUMNS, BronzeStore
from hailstar.months import Month
from hailstar.services import FIRST_MONTH, GREEN, LAST_MONTH, SERVICES, YELLOW
from hailstar.sources.inputs import InputFolder, with_source_month, with_file_metadata
from hailstar.sources.literals import create_literal_df
from hailstar.sources.monthly_files import (
    EmptyManifestError,
    list_available_files,
    build_manifest,
)
from hailstar.sources.table import Table
from tests.compare import assert_same_table, records
from tests.rows import (
    parse_timestamp,
    corrupt_first_column,
    data_files,
    make_trip,
    write_inputs,
    write_monthly_file,
    write_table,
)

JANUARY, JUNE = Month(2024, 1), Month(2024, 6)


@pytest.fixture
def source(tmp_path):
    return tmp_path / "source"


@pytest.fixture
def bronze(spark, tmp_path) -> BronzeStore:
    return BronzeStore(spark, str(tmp_path / "lake"))


@pytest.fixture
def load(spark, source, bronze):
    """Provide a function that backfills yellow and returns each month's status and row count."""

    def run_backfill(
        first: Month = JANUARY, last: Month = JUNE, **options
    ) -> list[tuple]:
        status_df = backfill(
            spark, [YELLOW], first, last, str(source), bronze.folder, **options
        )
        return records(status_df.select("status", "rows_loaded"))

    return run_backfill


def read_fares(bronze: BronzeStore) -> list[tuple]:
    return sorted(records(bronze.read(YELLOW).select("source_month", "fare_amount")))


def test_manifest_lists_every_month():
    manifest = build_manifest([GREEN], FIRST_MONTH, LAST_MONTH, "s3a://bucket/trips/")
    assert len(manifest) == 128
    assert manifest[-1].path == "s3a://bucket/trips/green_tripdata_2025-08.parquet"


def test_empty_manifest_raises(load):
    with pytest.raises(EmptyManifestError):
        load(JUNE, JANUARY)


def test_backfill_preserves_rows_and_adds_lineage(source, bronze, load):
    trips = [
        make_trip(),
        make_trip(),
        make_trip("2077-07-07", tip_amount=math.nan, vendorid=None),
    ]
    path = write_monthly_file(source, YELLOW, "2024-02", trips)
    load()

    bronze_df = bronze.read(YELLOW)
    assert_same_table(bronze_df.drop(*LINEAGE_COLUMNS), pq.read_table(path))
    [lineage] = bronze_df.select(*LINEAGE_COLUMNS).distinct().collect()
    assert uuid.UUID(lineage.run_id)
    assert (lineage.source_year, lineage.source_month) == (2024, 2)
    assert abs(lineage.ingest_ts - datetime.now(UTC).replace(tzinfo=None)) < timedelta(
        minutes=30
    )
    assert lineage.source_bytes == path.stat().st_size
    assert lineage.source_path.endswith(path.name)


def test_rerun_overwrites_partitions_unless_append_is_set(source, bronze, load):
    for month in ("2024-01", "2024-06"):
        write_monthly_file(source, YELLOW, month, [make_trip(fare_amount=1)])
    load()
    write_monthly_file(source, YELLOW, "2024-06", [make_trip(fare_amount=2)])
    load(JUNE, JUNE)
    assert read_fares(bronze) == [(1, 1), (6, 2)]
    load(JUNE, JUNE, append=True)
    assert read_fares(bronze) == [(1, 1), (6, 2), (6, 2)]
    assert bronze.log(LOAD_LOG).read().select("run_id").distinct().count() == 3


def test_bad_files_are_reported_without_affecting_other_months(source, bronze, load):
    trips = [make_trip(fare_amount=fare) for fare in range(100)]
    paths = {
        month: write_monthly_file(source, YELLOW, f"2024-0{month}", trips)
        for month in range(2, 7)
    }
    # Simulate corruption: truncate one file, and overwrite another's data but keep its footer.
    paths[2].write_bytes(paths[2].read_bytes()[:1000])
    paths[3].write_bytes(b"PAR1" + b"\xff" * 996 + paths[3].read_bytes()[1000:])
    write_monthly_file(source, YELLOW, "2024-04", [])

    assert load() == [
        ("missing", 0),
        ("unreadable", 0),
        ("unreadable", 0),
        ("empty", 0),
        ("loaded", 100),
        ("loaded", 100),
    ]
    assert read_fares(bronze) == [
        (month, fare) for month in (5, 6) for fare in range(100)
    ]
    errors_df = bronze.log(LOAD_LOG).read().filter("error_text IS NOT NULL")
    assert sorted(records(errors_df.select("source_month"))) == [(1,), (2,), (3,)]


def test_reloading_corrupt_file_preserves_existing_partition(source, bronze, load):
    path = write_monthly_file(source, YELLOW, "2024-06", [make_trip()])
    load(JUNE, JUNE)
    path.write_bytes(b"")
    assert load(JUNE, JUNE) == [("unreadable", 0)]
    assert read_fares(bronze) == [(6, 10)]


def test_backfill_handles_schema_drift(source, bronze, load):
    utc_timestamps = pa.array(
        [parse_timestamp("2024-03-10 02:30")], pa.timestamp("us", tz="UTC")
    )
    columns_by_month = {
        1: {
            "Fare_Amount": [5],
            "VendorID": pa.array([2], pa.int32()),
            "Odd.Note": ["a"],
        },
        2: {
            "tpep_pickup_datetime": utc_timestamps,
            "airport_fee": pa.nulls(1),
            "levy": [3],
        },
        3: {"levy": [0.5], "vendorid": [6.0]},
        4: {"vendorid": [1.5]},
        5: {"fare_amount": ["ten"]},
        6: {"LEVY": pa.array([4], pa.int16()), "late_note": ["b"]},
    }
    for month, columns in columns_by_month.items():
        write_table(
            pa.table(columns), source / f"yellow_tripdata_2024-0{month}.parquet"
        )
    assert [status for status, _ in load(JANUARY, Month(2024, 5))[2:]] == [
        "loaded",
        "unreadable",
        "unreadable",
    ]
    load(JUNE, JUNE)

    columns = [
        "vendorid",
        "fare_amount",
        "tpep_pickup_datetime",
        "`odd.note`",
        "levy",
        "late_note",
    ]
    assert records(bronze.read(YELLOW).orderBy("source_month").select(columns)) == [
        (2, 5.0, None, "a", None, None),
        (None, None, parse_timestamp("2024-03-10 02:30"), None, 3.0, None),
        (6, None, None, None, 0.5, None),
        (None, None, None, None, 4.0, "b"),
    ]


def make_reissues(spark, input_dir, *specs: tuple[int, str, float]):
    rows = [
        make_trip(file_month=month, issued_at=parse_timestamp(day), fare_amount=fare)
        for month, day, fare in specs
    ]
    inputs = InputFolder(spark, write_inputs(input_dir, reissues=rows))
    return with_source_month(with_file_metadata(inputs.reissues(YELLOW)))


def test_only_newer_revision_overwrites_partition(
    spark, tmp_path, source, bronze, load
):
    for month in ("2024-01", "2024-02"):
        write_monthly_file(source, YELLOW, month, [make_trip(fare_amount=1)])
    load()
    table = bronze.table(YELLOW)
    january_files = data_files(
        tmp_path / "lake/bronze_yellow/source_year=2024/source_month=1"
    )

    newer_df = make_reissues(
        spark, tmp_path / "newer", (2, "2025-02-01", 3), (7, "2025-02-01", 3)
    )
    older_df = make_reissues(spark, tmp_path / "older", (2, "2025-01-01", 2))
    assert reload_revised_months(newer_df, table) == [Month(2024, 2), Month(2024, 7)]
    assert reload_revised_months(older_df, table) == []
    reload_revised_months(newer_df, table)

    assert read_fares(bronze) == [(1, 1), (2, 3), (7, 3)]
    assert (
        data_files(tmp_path / "lake/bronze_yellow/source_year=2024/source_month=1")
        == january_files
    )


def test_each_appended_revision_gets_unique_run_id(spark, tmp_path, bronze):
    specs = [
        (2, "2025-01-01", 1),
        (2, "2025-01-01", 2),
        (2, "2025-02-01", 3),
        (3, "2025-02-01", 4),
    ]
    append_revisions(make_reissues(spark, tmp_path, *specs), bronze.table(YELLOW))
    run_ids = [
        uuid.UUID(run_id) for run_id, in records(bronze.read(YELLOW).select("run_id"))
    ]
    assert (len(run_ids), len(set(run_ids)), run_ids[0].version) == (4, 3, 3)


def test_resume_loads_only_changed_months_and_is_idempotent(
    tmp_path, source, bronze, load
):
    sparse_trip = make_trip(extra=None, tip_amount=math.nan)
    for month in range(1, 5):
        write_monthly_file(
            source, YELLOW, f"2024-0{month}", [sparse_trip, sparse_trip, make_trip()]
        )
    load()
    january_files = data_files(
        tmp_path / "lake/bronze_yellow/source_year=2024/source_month=1"
    )
    write_monthly_file(
        source, YELLOW, "2024-01", [make_trip(), sparse_trip, sparse_trip]
    )
    write_monthly_file(
        source, YELLOW, "2024-02", [sparse_trip, make_trip(), make_trip()]
    )
    swapped_trip = sparse_trip | {"extra": 0.5, "mta_tax": None}
    write_monthly_file(
        source, YELLOW, "2024-03", [sparse_trip, swapped_trip, make_trip()]
    )
    (source / "yellow_tripdata_2024-04.parquet").unlink()
    write_monthly_file(source, YELLOW, "2024-05", [make_trip()])

    def resume() -> list[tuple]:
        report_df = resume_files(bronze, YELLOW, JANUARY, JUNE, str(source))
        return [row[2:5] for row in sorted(records(report_df))]

    assert resume() == [
        ("kept", 3, 3),
        ("reloaded", 3, 3),
        ("reloaded", 3, 3),
        ("no_source", 3, 3),
        ("loaded", 0, 1),
    ]
    assert {action for action, _, _ in resume()} == {"kept", "no_source"}
    assert (
        data_files(tmp_path / "lake/bronze_yellow/source_year=2024/source_month=1")
        == january_files
    )
    assert bronze.log(RESUME_LOG).read().count() == 10


def test_resume_reports_corrupt_files_and_loads_valid_ones(source, bronze, load):
    paths = [
        write_monthly_file(source, YELLOW, f"2024-0{n}", [make_trip()])
        for n in range(1, 5)
    ]
    load(JANUARY, JANUARY)
    # Simulate corruption: truncate two files, one of which is already loaded.
    for path in paths[:2]:
        path.write_bytes(path.read_bytes()[:1000])
    corrupt_first_column(paths[2])

    report = sorted(records(resume_files(bronze, YELLOW, JANUARY, JUNE, str(source))))

    assert [(*row[1:5], bool(row[5])) for row in report] == [
        (1, "unreadable", 1, 1, True),
        (2, "unreadable", 0, 0, True),
        (3, "unreadable", 0, 0, True),
        (4, "loaded", 0, 1, False),
    ]
    assert read_fares(bronze) == [(1, 10), (4, 10)]


def test_read_error_fails_load_instead_of_skipping_month(source, load, monkeypatch):
    path = write_monthly_file(source, YELLOW, "2024-06", [make_trip()])
    original_replace = Table.replace_partitions

    def replace_with_source_missing(table: Table, df) -> None:
        moved_path = path.rename(path.with_suffix(".away"))
        try:
            original_replace(table, df)
        finally:
            moved_path.rename(path)

    monkeypatch.setattr(Table, "replace_partitions", replace_with_source_missing)
    with pytest.raises(Py4JJavaError, match="FileNotFoundException"):
        load()


def test_file_open_error_is_not_treated_as_corruption(source, load):
    (source / "yellow_tripdata_2024-06.parquet").mkdir(parents=True)
    with pytest.raises(Py4JJavaError, match="directory"):
        load()


def test_partial_ingest_is_retried_without_duplicates(
    spark, tmp_path, source, bronze, monkeypatch
):
    monkeypatch.setattr("hailstar.sources.table.ROWS_PER_FILE", 1)
    write_monthly_file(source, YELLOW, "2024-06 a+b", [make_trip(fare_amount=1)])
    ingest_new_files(bronze, YELLOW, list_available_files(spark, YELLOW, str(source)))
    table_path = tmp_path / "lake/bronze_yellow"
    initial_files = data_files(table_path)
    write_monthly_file(
        source, YELLOW, "2024-06", [make_trip(fare_amount=2), make_trip(fare_amount=3)]
    )
    ingest_new_files(bronze, YELLOW, list_available_files(spark, YELLOW, str(source)))
    (table_path / min(data_files(table_path) - initial_files)).unlink()

    ingest_new_files(bronze, YELLOW, list_available_files(spark, YELLOW, str(source)))

    assert read_fares(bronze) == [(6, 1), (6, 2), (6, 3)]


def test_deduplication_keeps_largest_load_and_latest_on_tie(spark):
    times = {
        1: ["00:00", "01:00", "02:00:00.000001"],
        2: ["00:00", "00:00", "05:00", "05:30"],
    }
    rows = [
        (2024, month, parse_timestamp(f"2025-01-01 {time}"))
        for month in times
        for time in times[month]
    ]
    schema = "source_year INT, source_month INT, ingest_ts TIMESTAMP_NTZ"
    deduplicated_df = drop_repeated_loads(create_literal_df(spark, rows, schema))
    assert sorted(records(deduplicated_df)) == rows[:2] + rows[-2:]
    assert_same_table(drop_repeated_loads(deduplicated_df), deduplicated_df)


def test_coverage_lists_missing_months_even_for_empty_service(source, bronze, load):
    for month in ("2024-01", "2024-03", "2024-06"):
        write_monthly_file(source, YELLOW, month, [make_trip(), make_trip()])
    load()
    bronze_dfs = {service: bronze.read(service) for service in SERVICES}
    assert sorted(records(coverage(bronze_dfs, JANUARY, Month(2024, 4)))) == [
        ("green", None, None, 4, 0, 0, "2024-01,2024-02,2024-03,2024-04"),
        ("yellow", "2024-01", "2024-03", 4, 2, 4, "2024-02,2024-04"),
    ]
