from __future__ import annotations

import math
from datetime import date, timedelta

import pytest

from hailstar.reports import demand, occupancy, queries, revenue, travel
from hailstar.reports.estimates import frequent_route_estimates
from hailstar.statements import find_statements, standalone_sql
from tests.compare import records, run_sql
from tests.rows import (
    NOON,
    UNLISTED_ZONE_ID,
    parse_timestamp,
    make_cleaned_trips,
    make_fact_and_zones,
    make_trip,
)

MANY_ZONES = [(zone, "North", f"Zone {zone}") for zone in range(1, 20)]


def route(origin: int, destination: int, trip_count: int = 1) -> list[dict]:
    return [make_trip(pulocationid=origin, dolocationid=destination)] * trip_count


def test_top_route_need_not_start_in_top_zone(spark):
    trips = route(1, 2, 3) + route(3, 4, 2) + route(3, 5, 2)
    star = make_fact_and_zones(spark, trips, zones=MANY_ZONES)
    assert records(demand.top_routes(*star, ranks=1)) == [
        ("DROPOFF", "2024-03", "Zone 2", 3, 1),
        ("PICKUP", "2024-03", "Zone 1", 3, 1),
    ]
    assert records(demand.top_zones(*star, ranks=1))[1][3:] == ("Zone 3", 4, 1)


def test_top_routes_include_ties_at_rank_cutoff(spark):
    trips = [
        row for zone in range(1, 14) for row in route(zone, 1, 3 if zone < 10 else 2)
    ]
    ranked = demand.top_routes(
        *make_fact_and_zones(spark, trips + route(14, 1), zones=MANY_ZONES)
    )
    assert [row[-1] for row in records(ranked.filter("type = 'PICKUP'"))] == [1] * 9 + [
        10
    ] * 4


def test_rankings_group_by_zone_name_and_durations_by_zone_key(spark):
    star = make_fact_and_zones(spark, route(2, 4) + route(3, 4))
    assert records(demand.top_routes(*star))[1] == (
        "PICKUP",
        "2024-03",
        "Old Town",
        2,
        1,
    )
    assert [row[0] for row in records(travel.zone_durations(*star))] == [2, 3]


def test_unmatched_locations_are_excluded_only_from_zone_based_reports(spark):
    fact, zones = make_fact_and_zones(spark, route(UNLISTED_ZONE_ID, 4))
    for build_report in (
        demand.top_routes,
        revenue.revenue_and_tips,
        travel.mean_speeds,
    ):
        assert build_report(fact, zones).isEmpty()
    assert records(demand.weekday_hour_grid(fact)) == [(2, "Tue", 12, 1)]


def test_peak_hour_ties_are_broken_by_earliest_weekday(spark):
    fact, _ = make_fact_and_zones(
        spark, [make_trip(NOON + timedelta(days=day)) for day in range(8)]
    )
    days = [day for day, _, _ in records(demand.peak_cells(fact))]
    assert days == ["Tue", "Mon", "Wed", "Thu", "Fri"]


def test_tip_percentage_is_ratio_of_sums_and_null_for_zero_fares(spark):
    trips = [
        make_trip(fare_amount=90, tip_amount=0),
        make_trip(),
        make_trip(pulocationid=5, fare_amount=0),
    ]
    report = revenue.revenue_and_tips(*make_fact_and_zones(spark, trips))
    assert records(report.select("borough", "tip_percentage")) == [
        ("North", 2.0),
        (None, None),
    ]


def test_revenue_growth_uses_calendar_month_offsets(spark):
    totals = {"2023-04-01": 10, "2024-01-01": 10, "2024-03-01": 20, "2024-04-01": 30}
    trips = [
        make_trip(day, total_amount=total, pulocationid=5)
        for day, total in totals.items()
    ]
    growth = sorted(records(revenue.revenue_growth(*make_fact_and_zones(spark, trips))))
    assert [row[3:] for row in growth] == [(None, None)] * 3 + [(50.0, 200.0)]


def test_days_are_anomalous_only_above_double_or_below_half_baseline(spark):
    counts = [2] * 56 + [5, 4, 1, 0, 2]
    trips = [
        make_trip(NOON + timedelta(days=day))
        for day, n in enumerate(counts)
        for _ in range(n)
    ]
    anomalies = demand.unusual_days(
        demand.daily_pickups(*make_fact_and_zones(spark, trips))
    )
    assert sorted(records(anomalies)) == [
        ("North", date(2024, 4, 30), 5, 2.0, "spike"),
        ("North", date(2024, 5, 3), 0, 2.0, "drop"),
    ]


def test_peak_concurrency_spans_midnight_and_adjacent_trips_do_not_overlap(spark):
    trips = [
        make_trip("2024-03-01 23:00", dropoff=parse_timestamp("2024-03-04 00:00")),
        make_trip("2024-03-03 08:00", dropoff=parse_timestamp("2024-03-03 09:00")),
        make_trip("2024-03-03 09:00", dropoff=parse_timestamp("2024-03-03 10:00")),
        make_trip("2024-03-06 10:00", seconds=0),
    ]
    assert sorted(
        records(occupancy.daily_peak_concurrency(make_cleaned_trips(spark, trips)))
    ) == [
        (date(2024, 3, 1), 1, parse_timestamp("2024-03-01 23:00")),
        (date(2024, 3, 2), 1, parse_timestamp("2024-03-02 00:00")),
        (date(2024, 3, 3), 2, parse_timestamp("2024-03-03 08:00")),
    ]


def test_occupancy_splits_trip_into_hourly_buckets(spark):
    trips = make_cleaned_trips(
        spark,
        [
            make_trip(
                "2024-03-10 01:30:00.9",
                dropoff=parse_timestamp("2024-03-10 04:00:00.5"),
            )
        ],
    )
    assert sorted(records(occupancy.hourly_occupancy(trips))) == [
        ("yellow", parse_timestamp(f"2024-03-10 0{hour}:00"), 1, seconds)
        for hour, seconds in ((1, 1800), (2, 3600), (3, 3600))
    ]


@pytest.fixture(params=["medium_tables", "odd_tables"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def query_with_duckdb(input_dir: str, model: str, query: str) -> list[tuple]:
    """Run a query against a model in DuckDB and return the rows."""
    statements = find_statements() | {
        "question": f"-- uses: {model}\nFROM {model} {query}"
    }
    return records(run_sql(input_dir, standalone_sql("question", statements)))


def test_approx_percentiles_are_within_rank_error(spark, folder):
    query = """SELECT pu_zone_sk, list_sort(list(trip_duration_seconds))
        WHERE pu_zone_sk IS NOT NULL AND trip_duration_seconds > 0 GROUP BY ALL"""
    durations = dict(query_with_duckdb(folder, "fact_trips", query))
    actual = records(queries.approx_duration_percentiles(spark, folder))
    assert {row[:2] for row in actual} == {
        (zone, len(values)) for zone, values in durations.items()
    }
    for zone, n, *estimates in actual:
        for p, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = max(math.floor((p - 0.005) * n), 1)
            high = min(math.ceil((p + 0.005) * n) + 1, n)
            assert durations[zone][low - 1] <= estimate <= durations[zone][high - 1]


def test_approx_distinct_route_counts_are_within_five_percent(spark, folder):
    expected = {}
    for period in ("%Y-%m", "%Y", "all"):
        query = f"""SELECT service_type, strftime(pickup_datetime_utc, '{period}'), count(*),
            count(DISTINCT (pu_location_id, do_location_id)) GROUP BY ALL"""
        expected |= {
            row[:3]: row[3] for row in query_with_duckdb(folder, "typed_trips", query)
        }
    actual = {
        row[:3]: row[3]
        for row in records(queries.approx_distinct_routes(spark, folder))
    }
    assert actual == pytest.approx(expected, rel=0.05, abs=2)


def assert_frequent_routes(
    actual: list[tuple], expected: list[tuple], share: float
) -> None:
    exact_counts, estimates = (
        {row[:2]: row[2] for row in rows} for rows in (expected, actual)
    )
    threshold = share * sum(exact_counts.values())
    assert {key for key, count in exact_counts.items() if count >= threshold} <= set(
        estimates
    )
    for key, estimate in estimates.items():
        assert (
            0.75 * threshold
            <= exact_counts[key]
            <= estimate
            <= exact_counts[key] + threshold / 4
        )


def test_approx_frequent_routes_have_no_false_negatives(spark, folder):
    query = "SELECT pu_location_id, do_location_id, count(*) GROUP BY ALL"
    actual = records(queries.approx_frequent_routes(spark, folder))
    assert_frequent_routes(
        actual, query_with_duckdb(folder, "typed_trips", query), 0.001
    )


def test_frequent_routes_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    origin = "CASE WHEN id < 2000 THEN 0 WHEN id < 3400 THEN 1 WHEN id < 70000 THEN 2 ELSE id END"
    trips = spark.range(200_000).selectExpr(
        f"{origin} AS pu_location_id", "1L AS do_location_id"
    )
    actual = records(frequent_route_estimates(trips, share=0.01))
    assert_frequent_routes(actual, records(trips.groupBy(trips.columns).count()), 0.01)


def test_sampled_revenue_is_within_six_standard_errors(spark, folder):
    query = """SELECT service_type, year(pickup_datetime_utc), count(*),
        sum(total_amount::DOUBLE), sum(total_amount::DOUBLE ** 2)
        WHERE total_amount IS NOT NULL GROUP BY ALL"""
    actual = {
        row[:2]: row[2:]
        for row in records(queries.sampled_revenue_estimate(spark, folder))
    }
    for service, year, trip_count, total, sum_squares in query_with_duckdb(
        folder, "typed_trips", query
    ):
        sample_size, estimate, _ = actual.pop((service, year), (0, 0, 0))
        assert abs(sample_size - trip_count / 10) <= 2 * math.sqrt(trip_count)
        assert abs(estimate - total) <= 18 * math.sqrt(sum_squares)
    assert not actual
