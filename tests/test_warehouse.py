from __future__ import annotations

import csv
from pathlib import Path

import pytest

from hailstar.cli import main
from hailstar.months import Month
from hailstar.plans.end_to_end import run_all
from hailstar.plans.warehouse import Warehouse
from hailstar.reports.standard import STANDARD_REPORTS
from hailstar.services import GREEN, YELLOW
from hailstar.silver.zones import DuplicateZoneError
from hailstar.sources.inputs import InputFolder, with_source_month
from hailstar.sources.table import Table
from tests.compare import assert_files_sorted, assert_same_table, records
from tests.costs import stages_run
from tests.rows import (
    ZONES,
    data_files,
    make_trip,
    write_inputs,
    write_monthly_file,
    write_table,
    zones_table,
)
from tests.stops import InjectedFailure, inject_failure

OUT_OF_MONTH_TRIP = make_trip("2024-01-15", file_month=3)
OTHER_FILE_TRIPS = [
    make_trip("2024-01-15"),
    OUT_OF_MONTH_TRIP | {"file_month": 2},
    make_trip("2024-05-01"),
]
OLD_MARCH_TRIPS = [
    make_trip(vendorid=7),
    OUT_OF_MONTH_TRIP,
    make_trip("2023-06-01 04:00", file_year=2024, file_month=3),
]
NEW_MARCH_TRIPS = [make_trip(payment_type=4), make_trip("2024-02-02", file_month=3)]
GREEN_TRIPS = [make_trip(vendorid=7), OUT_OF_MONTH_TRIP]


def read_bronze_inputs(spark, input_dir: str):
    inputs = InputFolder(spark, input_dir)
    feeds = {
        service: with_source_month(raw_df) for service, raw_df in inputs.feeds().items()
    }
    return (
        feeds,
        inputs.zone_lookup(),
        [str(path) for path in Path(input_dir).glob("*.parquet")],
    )


def built(spark, base_dir: Path, yellow_trips: list[dict]) -> Warehouse:
    warehouse = Warehouse(spark, str(base_dir / "lake"))
    warehouse.build(
        *read_bronze_inputs(spark, write_inputs(base_dir, yellow_trips, GREEN_TRIPS))
    )
    return warehouse


def refresh_march(warehouse: Warehouse, input_dir: Path, trips: list[dict]) -> None:
    feeds, *_ = read_bronze_inputs(warehouse.spark, write_inputs(input_dir, trips))
    warehouse.refresh(YELLOW, feeds[YELLOW], [Month(2024, 3)])


def assert_same_models(actual: Warehouse, expected: Warehouse) -> None:
    for model in expected.layers:
        assert_same_table(actual.read(model), expected.read(model))


def is_fact(table: Table) -> bool:
    return table.path.endswith("fact_trips")


def test_build_rejects_duplicate_zones_before_writing(spark, tmp_path):
    inputs = read_bronze_inputs(
        spark, write_inputs(tmp_path, [make_trip()], zones=ZONES + ZONES[:1])
    )
    with pytest.raises(DuplicateZoneError):
        Warehouse(spark, str(tmp_path / "lake")).build(*inputs)
    assert not (tmp_path / "lake").exists()


def test_restart_skips_completed_models_and_rebuild_overwrites_them(spark, tmp_path):
    inputs = read_bronze_inputs(
        spark, write_inputs(tmp_path, OTHER_FILE_TRIPS, GREEN_TRIPS)
    )
    warehouse = Warehouse(spark, str(tmp_path / "lake"))
    with inject_failure(Table, "overwrite", when=is_fact), pytest.raises(
        InjectedFailure
    ):
        warehouse.build(*inputs)
    silver_files = data_files(tmp_path / "lake/silver_trips")

    row_counts = {
        model: row_count for model, _, row_count in records(warehouse.build(*inputs))
    }
    assert data_files(tmp_path / "lake/silver_trips") == silver_files
    assert (
        len(row_counts) == 13
        and row_counts["fact_trips"] == row_counts["silver_trips"] == 5
    )

    warehouse.build(*inputs)
    assert data_files(tmp_path / "lake/silver_trips").isdisjoint(silver_files)
    join_query = (
        "SELECT count(*) FROM fact_trips JOIN dim_date ON date_sk = pickup_date_sk"
    )
    assert records(spark.sql(join_query)) == [(5,)]


def test_interrupted_build_starts_over_when_inputs_change(spark, tmp_path):
    with inject_failure(Table, "overwrite", when=is_fact), pytest.raises(
        InjectedFailure
    ):
        built(spark, tmp_path, [make_trip()])
    assert built(spark, tmp_path, OTHER_FILE_TRIPS).read("fact_trips").count() == 5


@pytest.mark.parametrize(
    "march", [NEW_MARCH_TRIPS, [make_trip(fare_amount=-1)]], ids=["changed", "emptied"]
)
def test_refresh_matches_rebuild_and_rewrites_only_affected_partitions(
    spark, tmp_path, march
):
    warehouse = built(spark, tmp_path / "old", OTHER_FILE_TRIPS + OLD_MARCH_TRIPS)
    lake_dir = tmp_path / "old/lake"
    files_before = data_files(lake_dir)

    refresh_march(warehouse, tmp_path / "issue", march)

    assert_same_models(
        warehouse, built(spark, tmp_path / "new", OTHER_FILE_TRIPS + march)
    )
    rewritten_dirs = {str(path.parent) for path in files_before - data_files(lake_dir)}
    assert {
        path for path in rewritten_dirs if not path.startswith(("dim_", "key_usage"))
    } == {
        "silver_yellow/source_year=2024/source_month=3",
        "silver_trips/service_type=yellow/source_year=2024/source_month=3",
        "fact_trips/pickup_year=2024/pickup_month=3/misfiled=0",
        "fact_trips/pickup_year=2024/pickup_month=1/misfiled=1",
        "fact_trips/pickup_year=2023/pickup_month=6/misfiled=1",
    }


def test_fact_files_are_sorted_after_build_and_refresh(spark, configure, tmp_path):
    configure("spark.sql.maxConcurrentOutputFileWriters", 0)
    march_trips = [
        make_trip(f"2024-03-{1 + n * 7 % 30:02d}", pulocationid=1 + n * 3 % 4)
        for n in range(300)
    ]
    warehouse = built(spark, tmp_path, march_trips)
    assert_files_sorted(tmp_path / "lake/fact_trips")
    refresh_march(warehouse, tmp_path / "issue", march_trips[::-1])
    assert_files_sorted(tmp_path / "lake/fact_trips")


def test_refresh_recovers_from_interrupted_publish_without_data_loss(spark, tmp_path):
    warehouse = built(spark, tmp_path / "old", OTHER_FILE_TRIPS + OLD_MARCH_TRIPS)
    with inject_failure(Table, "replace_partitions", when=is_fact), pytest.raises(
        InjectedFailure
    ):
        refresh_march(warehouse, tmp_path / "issue", NEW_MARCH_TRIPS)
    incomplete_partition = (
        tmp_path / "old/lake/fact_trips/pickup_year=2024/pickup_month=1/misfiled=1"
    )
    for path in incomplete_partition.glob("*.parquet"):
        path.unlink()

    refresh_march(warehouse, tmp_path / "issue", NEW_MARCH_TRIPS)

    assert_same_models(
        warehouse, built(spark, tmp_path / "new", OTHER_FILE_TRIPS + NEW_MARCH_TRIPS)
    )


def test_end_to_end_run_writes_reports_and_is_idempotent(spark, tmp_path):
    source_dir = tmp_path / "source"
    lake_dir = tmp_path / "lake"
    write_table(zones_table(), source_dir / "taxi_zones.parquet")
    write_monthly_file(
        source_dir,
        YELLOW,
        "2024-03",
        [make_trip(), make_trip(seconds=-5), make_trip(extra=-1)],
    )
    write_monthly_file(
        source_dir, GREEN, "2024-05", [make_trip(pulocationid=5, tip_amount=5)]
    )

    warehouse = run_all(spark, str(source_dir), str(lake_dir))
    # A simulated corrupt file does not abort the run, but causes a nonzero exit status.
    (source_dir / "green_tripdata_2024-04.parquet").write_bytes(b"damaged")
    assert main(["run", "--source", str(source_dir), "--lake", str(lake_dir)]) == 1

    assert {path.stem for path in (lake_dir / "reports").glob("*.csv")} == set(
        STANDARD_REPORTS
    )
    with (lake_dir / "reports/revenue_tips_by_borough.csv").open(
        encoding="utf-8"
    ) as report:
        assert list(csv.reader(report)) == [
            [
                "YEAR_MONTH_KEY",
                "BOROUGH",
                "TOTAL_REVENUE",
                "TOTAL_TIPS",
                "TIP_PERCENTAGE",
            ],
            ["2024-03", "North", "33.00", "4.000", "20.0"],
            ["2024-03", "", "16.50", "5.000", "50.0"],
        ]
    failed_checks_df = warehouse.read("check_results").filter("status = 'error'")
    assert records(failed_checks_df.select("model", "check_name")) == [
        ("silver_yellow", "column_a_lte_column_b")
    ]


def test_cli_runs_pipeline_steps_individually(spark, tmp_path, capsys):
    source_dir = tmp_path / "source"
    zones_path = tmp_path / "zones.csv"
    zones_path.write_text('LocationID,Borough,Zone\n1,North,"Quay, Upper"\n')
    write_monthly_file(source_dir, YELLOW, "2024-03", [make_trip()])
    lake_args = f"--lake {tmp_path / 'lake'}"
    load_args = f"--source {source_dir} {lake_args} --first 2024-02 --last 2024-03"

    def run_cli(command: str) -> tuple[int, str]:
        return main(command.split()), capsys.readouterr().out

    assert "missing" in run_cli(f"backfill {load_args}")[1]
    assert "fact_trips" in run_cli(f"build {lake_args} --zones {zones_path}")[1]
    assert run_cli(f"check {lake_args}")[0] == 0

    write_monthly_file(
        source_dir, YELLOW, "2024-03", [make_trip(), make_trip(seconds=-5)]
    )
    assert "reloaded" in run_cli(f"resume {load_args}")[1]
    run_cli(f"refresh {lake_args} --service yellow --months 2024-03")
    assert run_cli(f"check {lake_args} --keep-failures")[0] == 1
    failures_df = spark.read.parquet(str(tmp_path / "lake/check_failures"))
    assert records(failures_df.select("check_name", "pickup_zone")) == [
        ("column_a_lte_column_b", "Quay, Upper")
    ]

    main(
        [
            "sql",
            *lake_args.split(),
            "SELECT pickup_zone, count(*) FROM silver_trips GROUP BY ALL",
        ]
    )
    assert '"Quay, Upper",2' in capsys.readouterr().out


def test_cli_builds_and_exports_data_ingested_by_watch(spark, tmp_path, capsys):
    source_dir = tmp_path / "source"
    zones_path = tmp_path / "zones.parquet"
    lake_dir = tmp_path / "lake"
    write_table(zones_table(), zones_path)
    write_monthly_file(source_dir, YELLOW, "2024-03", [make_trip()])
    for command in (
        f"watch --source {source_dir}",
        "coverage --first 2024-03 --last 2024-04",
        f"build --zones {zones_path}",
        f"export --reports {tmp_path}",
    ):
        assert main(f"{command} --lake {lake_dir}".split()) == 0
    assert "2024-03,2024-04" in capsys.readouterr().out
    assert (tmp_path / "peak_hours.csv").read_text().endswith("\nTue,12,1\n")


def test_backfill_loads_all_available_months_and_prints_untruncated_output(
    spark, tmp_path, capsys
):
    for month in ("1998-01", "2025-09"):
        write_monthly_file(tmp_path, YELLOW, month, [make_trip()])
    main(
        f"backfill --source {tmp_path} --lake {tmp_path / 'lake'} --service yellow".split()
    )
    statuses = [
        row["status"] for row in csv.DictReader(capsys.readouterr().out.splitlines())
    ]
    assert statuses == ["loaded", *["missing"] * 331, "loaded"]


def test_cli_reports_missing_table(spark, tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["check", "--lake", str(tmp_path)])
    assert "No table at" in capsys.readouterr().err


def test_cli_runs_named_queries(spark, tmp_path, capsys):
    main(["list"])
    assert "peak_hours" in capsys.readouterr().out
    input_dir = write_inputs(tmp_path, [make_trip()])
    output_dir = str(tmp_path / "result")
    main(["query", "peak_hours", "--input", input_dir, "--output", output_dir])
    assert records(spark.read.parquet(output_dir)) == [("Tue", 12, 1)]


def test_end_to_end_run_sorts_only_fact_table_on_write(spark, configure, tmp_path):
    configure("spark.sql.maxConcurrentOutputFileWriters", 0)
    source_dir = tmp_path / "source"
    trips = [make_trip()] * 77
    write_monthly_file(source_dir, YELLOW, "2024-03", trips)
    write_table(zones_table(), source_dir / "taxi_zones.parquet")
    with stages_run(spark) as stages:
        run_all(spark, str(source_dir), str(tmp_path / "lake"), services=[YELLOW])

    # A sort allocates at least one memory page; the zone lookups use far less.
    page_size = (
        spark._jvm.org.apache.spark.SparkEnv.get().memoryManager().pageSizeBytes()
    )
    write_stages = [stage for stage in stages if stage.outputRecords() == len(trips)]
    assert [stage.peakExecutionMemory() >= page_size for stage in write_stages] == [
        False,
        False,
        False,
        True,
    ]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"
    assert spark.conf.get("parquet.block.size", None) is None
