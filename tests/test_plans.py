"""Check that physical plans have the properties needed to scale to large inputs."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from hailstar.catalog import named_queries
from hailstar.dataset import Dataset
from hailstar.sources.table import Table
from tests.compare import assert_same_table, final_plan
from tests.rows import make_trip, write_inputs

QUERIES = named_queries()
SINGLE_SCAN_QUERIES = """top_routes_monthly top_zones_monthly revenue_tips_by_borough speed_by_borough_hour
    duration_percentiles trips_by_weekday_hour peak_hours monthly_growth revenue_rollup
    route_travel_times route_day_night_slowdown zone_net_flow peak_concurrent_trips
    hourly_occupied_time approx_distinct_routes approx_frequent_routes silver_check_suite
    silver_check_failures layer_reconciliation reversed_charges trip_code_labels""".split()


@pytest.fixture(autouse=True)
def whole_plans(configure):
    configure("spark.sql.maxMetadataStringLength", 10_000)
    configure("spark.sql.debug.maxToStringFields", 200)


def yellow_scans(plan: str) -> list[str]:
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "yellow_trips" in line
    ]


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_reports_scan_trips_once_without_python_udfs_or_cross_joins(
    spark, small_tables, name
):
    plan = final_plan(QUERIES[name](spark, small_tables))
    assert len(yellow_scans(plan)) == 1
    assert not re.search("Python|Arrow|CartesianProduct|NestedLoop", plan)


def test_tip_medians_and_totals_use_materialized_aggregates(spark, small_tables):
    assert not yellow_scans(
        final_plan(QUERIES["tips_by_slot_and_payment"](spark, small_tables))
    )


def test_fact_is_built_without_shuffle(spark, small_tables):
    plan = final_plan(Dataset(spark, small_tables).fact)
    assert plan.count("BroadcastHashJoin") == 2
    assert not re.search(r"\bExchange", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    [scan] = yellow_scans(final_plan(QUERIES["peak_hours"](spark, small_tables)))
    assert "LessThanOrEqual(fare_amount,150.0)" in scan
    assert "GreaterThanOrEqual(tpep_pickup_datetime,2015-01-01T00:00)" in scan
    assert not re.search("store_and_fwd_flag|payment_type|airport_fee|file_year", scan)


def test_approx_duration_percentiles_use_hash_aggregation(spark, small_tables):
    plan = final_plan(QUERIES["approx_duration_percentiles"](spark, small_tables))
    assert not re.search("ObjectHashAggregate|SortAggregate", plan)


def test_build_pushes_down_filters_and_sorts_only_fact_table(
    spark, tmp_path, monkeypatch
):
    plans, original_overwrite = {}, Table.overwrite

    def capture_plan(table: Table, df):
        plans[Path(table.path).name] = (
            df._jdf.queryExecution().executedPlan().toString()
        )
        return original_overwrite(table, df)

    monkeypatch.setattr(Table, "overwrite", capture_plan)
    QUERIES["warehouse_build"](spark, write_inputs(tmp_path, [make_trip()]))
    assert (
        "LessThanOrEqual(fare_amount,150.0)" in yellow_scans(plans["silver_yellow"])[0]
    )
    trip_tables = ("silver_yellow", "silver_green", "silver_trips", "fact_trips")
    assert [plans[name].count("rangepartitioning") for name in trip_tables] == [
        0,
        0,
        0,
        1,
    ]


def test_build_codegen_methods_stay_within_jit_size_limit(
    spark, configure, tmp_path, monkeypatch
):
    configure("spark.sql.codegen.maxFields", 100)
    configure("spark.sql.adaptive.enabled", "false")
    debug = getattr(spark._jvm, "org.apache.spark.sql.execution.debug.package")
    method_sizes = []
    original_overwrite = Table.overwrite

    def capture_method_sizes(table: Table, df):
        stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
        stage_max_sizes = (
            stages.apply(i)._3().maxMethodCodeSize() for i in range(stages.size())
        )
        limit = int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
        method_sizes.extend([size for size in stage_max_sizes if size <= limit])
        return original_overwrite(table, df)

    monkeypatch.setattr(Table, "overwrite", capture_method_sizes)
    QUERIES["warehouse_build"](spark, write_inputs(tmp_path, [make_trip()]))
    assert 0 < max(method_sizes) <= 8000


def test_shuffle_join_and_broadcast_join_produce_same_report(
    spark, configure, odd_tables
):
    broadcast_result = QUERIES["revenue_tips_by_borough"](spark, odd_tables).toArrow()
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    shuffle_result = QUERIES["revenue_tips_by_borough"](spark, odd_tables)
    assert "BroadcastHashJoin" not in final_plan(shuffle_result)
    assert_same_table(shuffle_result, broadcast_result)
