"""Check that jobs on persisted tables preserve existing data and tolerate failures and reruns."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from hailstar.bronze import queries as bronze
from hailstar.cli import main
from hailstar.dataset import Dataset
from hailstar.gold.history import FactHistory
from hailstar.gold.queries import fact_as_of_history
from hailstar.plans import queries as plans
from hailstar.plans.audit import map_rules_to_models, audit_models, offending_rows
from hailstar.plans.warehouse import Warehouse
from hailstar.reports.queries import reports_refresh_months
from hailstar.reports.standard import FACT_REPORTS, build_reports
from hailstar.silver.queries import rides_merge
from hailstar.silver.rides import RideTable
from hailstar.sources.literals import create_literal_df
from hailstar.sources.table import Table
from hailstar.statements import find_statements, standalone_sql
from tests.compare import assert_same_table, records, run_sql
from tests.costs import stages_run
from tests.rows import RULE_SCHEMA, parse_timestamp, data_files, make_trip, write_inputs
from tests.stops import InjectedFailure, inject_failure

ORIGINAL_TRIPS = [
    make_trip("2024-01-15"),
    make_trip(),
    make_trip(),
    make_trip("2024-03-06 23:00", 300, fare_amount=20),
]
OLDER_TRIPS = [make_trip(fare_amount=1, issued_at=parse_timestamp("2025-01-01"))]
NEWER_TRIPS = [
    make_trip(fare_amount=2, issued_at=parse_timestamp("2025-02-01 10:30:00.25"))
] * 2


def expected(name: str, input_dir: str):
    return run_sql(input_dir, standalone_sql(name, find_statements()))


@pytest.fixture
def lake(tmp_path) -> Path:
    return tmp_path / "lake"


@pytest.fixture
def deliver(spark, tmp_path_factory, lake):
    """Return a helper that runs a job on original and reissued trips, reusing the same lake."""

    def run_job(job, reissues: list[dict], yellow: list[dict] = ORIGINAL_TRIPS):
        input_dir = write_inputs(
            tmp_path_factory.mktemp("input"), yellow, reissues=reissues
        )
        return job(spark, input_dir, str(lake))

    return run_job


@pytest.fixture(scope="module")
def finished_build(spark, tmp_path_factory) -> Path:
    build_dir = tmp_path_factory.mktemp("built")
    plans.warehouse_build(
        spark,
        write_inputs(build_dir / "input", ORIGINAL_TRIPS),
        str(build_dir / "lake"),
    )
    return build_dir


@pytest.fixture
def warehouse(spark, finished_build, lake) -> Warehouse:
    return Warehouse(spark, str(shutil.copytree(finished_build / "lake", lake)))


def test_append_only_table_retains_every_load(deliver, lake):
    deliver(bronze.bronze_append_runs, OLDER_TRIPS)
    files_before = data_files(lake)
    months = deliver(bronze.bronze_append_runs, NEWER_TRIPS)
    assert sorted(records(months)) == [(2024, 1, 1, 1), (2024, 3, 6, 3)]
    assert files_before < data_files(lake)


def test_stale_reissue_does_not_overwrite_newer_version(deliver, lake):
    deliver(bronze.bronze_reload_months, NEWER_TRIPS)
    files_before = data_files(lake)
    result = deliver(bronze.bronze_reload_months, OLDER_TRIPS).select(
        "source_month", "fare_amount"
    )
    assert (
        sorted(records(result)) == [(1, 10), (3, 2), (3, 2)]
        and data_files(lake) == files_before
    )


def test_interrupted_initial_load_is_rerun(deliver, lake):
    with inject_failure(Table, "overwrite", after=True), pytest.raises(InjectedFailure):
        deliver(bronze.bronze_append_runs, OLDER_TRIPS)
    (lake / min(data_files(lake))).unlink()
    months = deliver(bronze.bronze_append_runs, OLDER_TRIPS)
    assert sorted(records(months)) == [(2024, 1, 1, 1), (2024, 3, 4, 2)]


def test_backfill_resume_is_idempotent(spark, small_tables, lake):
    def resume_and_get_actions() -> set[str]:
        report = bronze.backfill_resume(spark, small_tables, str(lake))
        return {row.action for row in report.collect()}

    assert {"loaded", "reloaded"} <= resume_and_get_actions()
    assert resume_and_get_actions() <= {"kept", "no_source"}


def test_refresh_preserves_unaffected_partitions_and_latest_reissue(
    deliver, warehouse, lake
):
    january_files = {path for path in data_files(lake) if "month=1/" in str(path)}
    deliver(plans.gold_refresh_months, NEWER_TRIPS)
    fact = deliver(plans.gold_refresh_months, OLDER_TRIPS)
    assert sorted(records(fact.select("fare_amount"))) == [(2,), (2,), (10,)]
    assert len(january_files) == 3 and january_files < data_files(lake)


@pytest.mark.parametrize("name", FACT_REPORTS)
def test_report_from_persisted_star_schema_matches_report_from_raw_tables(
    spark, finished_build, name
):
    star = map(
        Warehouse(spark, str(finished_build / "lake")).read, ("fact_trips", "dim_zones")
    )
    report = build_reports(*star, [name])[name]
    assert_same_table(report, expected(name, str(finished_build / "input")))
    assert not any(
        "/input/" in path or "/silver" in path for path in report.inputFiles()
    )


def test_reports_run_without_raw_input_and_reject_unknown_names(
    spark, warehouse, lake, capsys
):
    files_before = data_files(lake)
    reports = plans.stored_star_answers(spark, str(lake / "absent"), str(lake))
    assert (
        reports.select("report").distinct().count() == 7
        and data_files(lake) == files_before
    )
    main(["report", "peak_hours", "--lake", str(lake)])
    assert capsys.readouterr().out.splitlines()[1:] == [
        "Tue,12,2",
        "Mon,0,1",
        "Wed,23,1",
    ]
    with pytest.raises(ValueError, match="best_guess"):
        build_reports(
            warehouse.read("fact_trips"), warehouse.read("dim_zones"), ["best_guess"]
        )


def test_audit_persists_full_failing_rows_and_overwrites_previous_results(
    spark, warehouse
):
    lte_rule = "column_a_lte_column_b"
    expected_by_rule = {
        ("yellow_trips", "Fare_Amount", "max_less_than", "10"): (
            "silver_yellow",
            1,
            "error",
            1,
        ),
        ("yellow_trips", "VendorID", "unique", None): ("silver_yellow", 1, "error", 4),
        ("yellow_trips", "tip_amount", lte_rule, "EXTRA"): (
            "silver_yellow",
            4,
            "error",
            4,
        ),
        ("fact_trips", "source_year", "not_null", None): (
            "fact_trips",
            None,
            "missing_column",
            0,
        ),
        ("green_trips", "lpep_pickup_datetime", "not_null", None): (
            "silver_green",
            0,
            "pass",
            0,
        ),
        ("taxi_zones", "Zone", "unique", None): ("dim_zones", 1, "error", 2),
        ("dim_zones", "Zone", "unique", None): ("dim_zones", None, "missing_column", 0),
        ("fact_trips", "service_type_sk", "non_negative", None): (
            "fact_trips",
            None,
            "invalid",
            0,
        ),
        ("Taxi_Zones", "zone", "not_null", None): ("Taxi_Zones", None, "invalid", 0),
    }
    rules = create_literal_df(
        spark,
        [(n, *rule, None) for n, rule in enumerate(expected_by_rule)],
        RULE_SCHEMA,
    )
    results = sorted(records(audit_models(warehouse, map_rules_to_models(rules))))
    assert [row[1:] for row in results] == list(expected_by_rule.values())
    zone_violations = offending_rows(warehouse, "dim_zones")
    assert sorted(records(zone_violations.read())) == [
        (5, zone, "North", "Old Town") for zone in (2, 3)
    ]

    assert (
        audit_models(warehouse, rules.limit(0)).isEmpty()
        and zone_violations.read().isEmpty()
    )


def test_fact_history_retains_every_version_for_as_of_queries(
    spark, tmp_path, deliver, lake
):
    invalid_reissue = [
        make_trip("2024-01-15", extra=-1, issued_at=parse_timestamp("2025-03-09 02:30"))
    ]
    deliver(fact_as_of_history, OLDER_TRIPS)
    files_before = data_files(lake)
    with inject_failure(Table, "replace_partitions", after=True), pytest.raises(
        InjectedFailure
    ):
        deliver(fact_as_of_history, NEWER_TRIPS)
    versions = deliver(fact_as_of_history, OLDER_TRIPS + NEWER_TRIPS + invalid_reissue)

    assert files_before < data_files(lake)
    assert sorted(records(versions.drop("as_of"))) == [
        (0, "2024-01", 1, 16.5, None, None),
        (0, "2024-03", 3, 49.5, None, None),
        (1, "2024-01", 1, 16.5, 0, 0),
        (1, "2024-03", 1, 16.5, -2, -33),
        (2, "2024-01", 1, 16.5, 0, 0),
        (2, "2024-03", 2, 33, 1, 16.5),
        (3, "2024-01", 0, 0, -1, -16.5),
        (3, "2024-03", 2, 33, 0, 0),
    ]
    history = FactHistory(spark, str(lake / "fact_history"))
    for as_of, trips in {
        "2024-12-31": ORIGINAL_TRIPS,
        "2025-01-01": ORIGINAL_TRIPS[:1] + OLDER_TRIPS,
        "2025-03-09 02:30": NEWER_TRIPS,
    }.items():
        expected_fact = Dataset(spark, write_inputs(tmp_path / as_of[:10], trips)).fact
        assert_same_table(history.as_of(parse_timestamp(as_of)), expected_fact)


def test_merge_upserts_late_records_without_rewriting_other_partitions(
    spark, deliver, lake
):
    deliver(rides_merge, [])
    january_files = {path for path in data_files(lake) if "month=1/" in str(path)}
    late_trips = [
        make_trip(total_amount=total, file_year=2025, file_month=2)
        for total in (12, 11, -16.5)
    ]
    with inject_failure(Table, "replace_partitions"), pytest.raises(InjectedFailure):
        deliver(rides_merge, [], yellow=late_trips)
    rides = deliver(rides_merge, [], yellow=[*late_trips, make_trip("2025-01-01")])

    assert sorted(records(rides.select("first_file", "last_file", "total_amount"))) == [
        ("2024-01", "2024-01", 16.5),
        ("2024-03", "2024-03", 16.5),
        ("2024-03", "2025-02", 12),
        ("2025-01", "2025-01", 16.5),
    ]
    assert january_files and january_files < data_files(lake)
    assert len(RideTable(spark, str(lake / "rides")).read().columns) == 28 + 2


def test_small_late_batch_avoids_full_shuffle_and_unnecessary_rewrites(
    spark, deliver, lake, tmp_path
):
    initial_trips = [
        make_trip(day, seconds)
        for day in ("2024-01-15", "2024-03-05")
        for seconds in range(200)
    ]
    deliver(rides_merge, [], yellow=initial_trips)
    january_files = {path for path in data_files(lake) if "month=1/" in str(path)}
    file_period = {"file_year": 2025, "file_month": 2}
    late_trips = [
        make_trip("2024-01-16", **file_period),
        make_trip("2024-03-05", 7, total_amount=3, **file_period),
    ] * 2
    with stages_run(spark) as stages, inject_failure(
        Table, "append", after=True
    ), pytest.raises(InjectedFailure):
        deliver(rides_merge, [], yellow=late_trips)

    assert january_files < data_files(lake)
    assert max(stage.shuffleWriteRecords() for stage in stages) < 50
    expected_rides = expected(
        "rides_merge", write_inputs(tmp_path / "afresh", initial_trips + late_trips)
    )
    assert_same_table(RideTable(spark, str(lake / "rides")).charges(), expected_rides)
    assert_same_table(deliver(rides_merge, [], yellow=late_trips), expected_rides)


def test_report_refresh_applies_reissues_without_original_input(tmp_path, deliver):
    with inject_failure(Table, "replace_partitions", after=True), pytest.raises(
        InjectedFailure
    ):
        deliver(reports_refresh_months, NEWER_TRIPS)
    deliver(reports_refresh_months, NEWER_TRIPS, yellow=[])
    reports = deliver(reports_refresh_months, OLDER_TRIPS, yellow=[])
    reference_dir = write_inputs(tmp_path / "afresh", ORIGINAL_TRIPS[:1] + NEWER_TRIPS)
    assert_same_table(reports, expected("stored_star_answers", reference_dir))
