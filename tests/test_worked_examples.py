"""Edge case tests for the audits and reports, with hand-calculated expected values."""

from __future__ import annotations

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest

from hailstar.bronze.audit import audit_loads
from hailstar.catalog import named_queries
from hailstar.sources.literals import create_literal_df
from tests.compare import records
from tests.rows import (
    NOON,
    UNLISTED_ZONE_ID,
    ZONES,
    parse_timestamp,
    make_trip,
    write_inputs,
)

QUERIES = named_queries()
TRIP_KEY = ("yellow", 1, NOON, NOON + timedelta(minutes=10), 1, 4)
REFUND_TRIP = make_trip(fare_amount=-10, total_amount=-16.5)
HIGHER_TIP_TRIP = make_trip(tip_amount=5, total_amount=19.5)
NEXT_FILE_MONTH = {"file_month": 4}


@pytest.fixture
def ask(spark, tmp_path):
    """Run a named query on the given trips and return its rows, rounded and sorted nulls first."""

    def round_numeric(value: object) -> object:
        return round(float(value), 6) if isinstance(value, float | Decimal) else value

    def run_query(query_name: str, yellow_trips: list[dict], **kwargs) -> list[tuple]:
        rows = records(
            QUERIES[query_name](spark, write_inputs(tmp_path, yellow_trips, **kwargs))
        )
        rounded_rows = (tuple(map(round_numeric, row)) for row in rows)
        return sorted(
            rounded_rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


# Each case holds one trip's records and its expected gross, duplicate, refunded and net revenue.
PAYMENT_CASES = {
    "exact copy": ([make_trip(), make_trip()], [(33, 16.5, 0, 16.5)]),
    "higher tip": ([make_trip(), HIGHER_TIP_TRIP], [(36, 16.5, 0, 19.5)]),
    "later correction": (
        [HIGHER_TIP_TRIP, make_trip() | NEXT_FILE_MONTH],
        [(36, 19.5, 0, 16.5)],
    ),
    "refund": ([make_trip(), REFUND_TRIP], [(16.5, 0, 16.5, 0)]),
    "refunded copy": ([make_trip(), make_trip(), REFUND_TRIP], [(33, 16.5, 16.5, 0)]),
    "refund and new charge": (
        [make_trip(), REFUND_TRIP, make_trip(total_amount=14)],
        [(30.5, 0, 16.5, 14)],
    ),
    "refund and same charge": (
        [make_trip(), REFUND_TRIP, make_trip() | NEXT_FILE_MONTH],
        [(33, 0, 16.5, 16.5)],
    ),
    "refund of another amount": ([HIGHER_TIP_TRIP, REFUND_TRIP], [(19.5, 0, 0, 19.5)]),
    "refund without a charge": ([REFUND_TRIP], []),
}


@pytest.mark.parametrize("case", PAYMENT_CASES)
def test_net_revenue_counts_at_most_one_charge_per_trip(ask, case):
    trips, expected_revenue = PAYMENT_CASES[case]
    assert [row[2:] for row in ask("net_revenue_monthly", trips)] == expected_revenue


def test_cleaning_limit_impact_attributes_only_trips_with_a_single_violation(ask):
    trips = [
        make_trip(fare_amount=150),
        make_trip(fare_amount=151),
        make_trip(fare_amount=151, extra=None),
    ]
    assert ask("cleaning_limit_impact", trips) == [
        ("yellow", 2024, "extra", "null", 1, 0, 0),
        ("yellow", 2024, "fare_amount", "high", 2, 1, 16.5),
    ]


def test_each_reversal_cancels_at_most_one_charge(ask):
    totals = [16.5, 16.5, 16.5, -16.495, -16.5, -3, 0, math.nan]
    assert ask(
        "reversed_charges", [make_trip(total_amount=total) for total in totals]
    ) == [
        (*TRIP_KEY, 3, 0, 1, 0, 0),
        (*TRIP_KEY, 16.5, 3, 2, 2, 33),
    ]


def test_totals_are_compared_in_cents_and_null_charges_are_zero(ask):
    matching = [
        make_trip(total_amount=16.504),
        make_trip(tip_amount=None, total_amount=14.5),
    ]
    mismatched = [make_trip(total_amount=16.505), make_trip(airport_fee=1.25)]
    unchecked = [
        make_trip(total_amount=None),
        make_trip(extra=math.nan),
        make_trip(extra=1e16),
    ]
    assert ask("charge_total_mismatches", matching + mismatched + unchecked) == [
        ("yellow", 2024, 3, 1, 3, 2, 2, -1.24)
    ]


def test_fares_equal_to_iqr_bounds_are_not_outliers(ask):
    # The quartiles are 10 and 12, so the IQR outlier bounds are 7 and 15.
    trips = [
        make_trip(fare_amount=fare)
        for fare in (6.999, 7, 10, 11, 11, 11, 12, 15, 15.001)
    ]
    assert [row[-4:] for row in ask("route_fare_outliers", trips)] == [
        (6.999, 10, 12, "low"),
        (15.001, 10, 12, "high"),
    ]


def test_each_reissue_is_compared_with_previous_version(ask):
    nan_null_trip = make_trip(extra=math.nan, mta_tax=None)
    first_ts = parse_timestamp("2025-01-01")
    second_ts = parse_timestamp("2025-02-01")
    reissues = [
        row | {"issued_at": first_ts}
        for row in (nan_null_trip, make_trip(), HIGHER_TIP_TRIP)
    ]
    reissues += [
        row | {"issued_at": second_ts}
        for row in (HIGHER_TIP_TRIP, HIGHER_TIP_TRIP, make_trip() | NEXT_FILE_MONTH)
    ]
    assert ask(
        "reissue_changes", [nan_null_trip, make_trip(), make_trip()], reissues=reissues
    ) == [
        (2024, 3, first_ts, 3, 3, 2, 1, 1),
        (2024, 3, second_ts, 3, 2, 1, 2, 1),
        (2024, 4, second_ts, 0, 1, 0, 0, 1),
    ]


def test_trip_duplicates_and_versions_are_counted_across_files(ask):
    trips = [
        make_trip(),
        make_trip() | NEXT_FILE_MONTH,
        HIGHER_TIP_TRIP,
        REFUND_TRIP,
        make_trip(seconds=600.000001),
    ]
    assert ask("repeated_trip_keys", trips, green=[make_trip()]) == [
        (*TRIP_KEY, 3, 2, 16.5, 19.5)
    ]


def test_rejected_rows_are_counted_under_first_rejection_reason_only(ask):
    trips = [
        make_trip(extra=None, fare_amount=-1),
        make_trip(extra=-1, fare_amount=151),
        make_trip(fare_amount=math.nan, dropoff=parse_timestamp("2030-01-01")),
        make_trip(dropoff=parse_timestamp("2030-01-01")),
        make_trip(dolocationid=UNLISTED_ZONE_ID),
        make_trip(),
    ]
    assert ask("layer_reconciliation", trips) == [
        ("yellow", 2024, 3, 6, 1, 1, 1, 1, 2, 1)
    ]


def test_vendor_is_scored_on_valid_rows(ask):
    trips = [
        make_trip(store_and_fwd_flag="Y", trip_distance=0, seconds=0),
        make_trip(store_and_fwd_flag="y", trip_distance=0.0001, seconds=0.000001),
        *[make_trip(store_and_fwd_flag="Y", extra=-1)] * 2,
        make_trip(vendorid=None),
    ]
    assert ask("vendor_scorecard", trips) == [
        ("yellow", 2024, None, 1, 0, 0, 0, 0, 0),
        ("yellow", 2024, 1, 4, 2, 0.5, 1, 1, 1),
    ]


def test_lateness_is_measured_in_calendar_months(ask):
    pickups = ["2023-12-31 23:59", "2023-12-01", "2025-02-01", None]
    trips = [make_trip(pickup, file_year=2024, file_month=1) for pickup in pickups]
    assert [row[3:] for row in ask("misfiled_trips", trips)] == [
        (None, 1, 0.25),
        (-13, 1, 0.25),
        (1, 2, 0.5),
    ]


def test_rollup_distinguishes_null_borough_from_subtotal(ask):
    trips = [make_trip(pulocationid=zone_id) for zone_id in (1, 1, 5, UNLISTED_ZONE_ID)]
    assert ask("revenue_rollup", trips) == [
        ("all", None, None, None, None, 3, 49.5, 6),
        ("borough", 2024, 3, None, None, 1, 16.5, 2),
        ("borough", 2024, 3, "North", None, 2, 33, 4),
        ("month", 2024, 3, None, None, 3, 49.5, 6),
        ("year", 2024, None, None, None, 3, 49.5, 6),
        ("zone", 2024, 3, None, 5, 1, 16.5, 2),
        ("zone", 2024, 3, "North", 1, 2, 33, 4),
    ]


def test_routes_tied_on_revenue_have_same_rank_and_cumulative_share(ask):
    totals = {1: 50, 2: 20, 3: 20, 4: 10}
    trips = [
        make_trip(pulocationid=zone_id, total_amount=total)
        for zone_id, total in totals.items()
    ]
    assert ask(
        "route_revenue_concentration", [*trips, make_trip("2023-01-01", total_amount=0)]
    ) == [
        (2023, 1, 4, 0, 1, None),
        (2024, 1, 4, 50, 1, 0.5),
        (2024, 2, 4, 20, 2, 0.9),
        (2024, 3, 4, 20, 2, 0.9),
        (2024, 4, 4, 10, 4, 1),
    ]


def test_unknown_and_null_payment_codes_map_to_other(ask):
    trips = [make_trip(payment_type=code) for code in (0, 1, 1, 2, 5, 6, 9, None)]
    assert ask("payment_mix_monthly", trips) == [
        ("2024-03", "yellow", 1, 2, 1, 0, 0, 1, 1, 2, 8, 0.25)
    ]


def test_overall_and_median_tip_percentages_differ(ask):
    trips = [
        make_trip(payment_type=9, fare_amount=10, tip_amount=5),
        make_trip(payment_type=None, fare_amount=40, tip_amount=0),
        make_trip(payment_type=9, fare_amount=0),
    ]
    assert ask("tips_by_slot_and_payment", trips) == [
        ("yellow", "Tarde", "Other", 2, 1, 10, 25)
    ]


def test_borough_flows_are_directed_and_group_nulls_separately(ask):
    routes = [(1, 4), (2, 4), (1, 2), (1, 5), (5, 1), (1, UNLISTED_ZONE_ID)]
    trips = [
        make_trip(pulocationid=origin, dolocationid=destination)
        for origin, destination in routes
    ]
    assert ask("borough_flow_matrix", trips) == [
        (2024, None, "North", 1, 16.5, 1),
        (2024, "North", None, 1, 16.5, 0.25),
        (2024, "North", "North", 1, 16.5, 0.25),
        (2024, "North", "South", 2, 33, 0.5),
    ]


def test_dropoffs_are_counted_by_dropoff_hour_across_midnight(ask):
    trips = [
        make_trip("2024-03-05 23:55"),
        make_trip(pulocationid=4, dolocationid=4),
        make_trip(pulocationid=99),
    ]
    assert ask("zone_net_flow", trips) == [
        (1, 23, 1, 0, -1, -1),
        (4, 0, 0, 1, 1, 1),
        (4, 12, 1, 1, 0, 1),
    ]


def test_service_share_is_null_for_zone_years_without_matched_pickups(ask):
    yellow_trips = [make_trip()] * 3 + [
        make_trip("2023-01-01", pulocationid=UNLISTED_ZONE_ID)
    ]
    assert ask(
        "service_share_by_zone", yellow_trips, green=[make_trip()], zones=ZONES[:2]
    ) == [
        (1, 2023, "North", "Harbour", 0, 0, None),
        (1, 2024, "North", "Harbour", 3, 1, 0.25),
        (2, 2023, "North", "Old Town", 0, 0, None),
        (2, 2024, "North", "Old Town", 0, 0, None),
    ]


def test_travel_time_percentiles_interpolate_and_handle_single_trip(ask):
    trips = [
        *(make_trip(seconds=seconds) for seconds in (0, 100, 200)),
        make_trip("2024-03-05 17:00"),
    ]
    assert ask("route_travel_times", trips) == [
        (1, 4, "Noche", 1, 600, 600),
        (1, 4, "Tarde", 2, 150, 190),
    ]


def test_slowdown_compares_medians_on_routes_with_day_and_night_trips(ask):
    day_trips = [
        make_trip("2024-03-05 06:00", 600),
        make_trip("2024-03-05 21:59", 1200),
        make_trip(pulocationid=2),
    ]
    night_trips = [make_trip("2024-03-05 22:00", 400)]
    assert ask("route_day_night_slowdown", day_trips + night_trips) == [
        (1, 4, 2, 1, 9, 18, 2)
    ]


def test_codes_round_half_away_from_zero_and_labels_depend_on_service(ask):
    edge_case_trip = make_trip(
        vendorid=7, ratecodeid=1.5, payment_type=math.nan, trip_type=-0.5
    )
    assert ask(
        "trip_code_labels", [edge_case_trip], green=[edge_case_trip, edge_case_trip]
    ) == [
        ("green", "payment_type", None, "Other", 2),
        ("green", "rate_code", 2, "JFK", 2),
        ("green", "trip_type", -1, None, 2),
        ("green", "vendor", 7, "Other", 2),
        ("yellow", "payment_type", None, "Other", 1),
        ("yellow", "rate_code", 2, "JFK", 1),
        ("yellow", "vendor", 7, "Helix", 1),
    ]


def test_load_audit_counts_source_bytes_once_per_batch(spark):
    first_ts = parse_timestamp("2025-01-01")
    last_ts = parse_timestamp("2025-01-02")
    rows = [(2024, 3, "a", first_ts, 100)] * 3 + [
        (2024, 3, "A", first_ts, 100),
        (2024, 3, "a", last_ts, 7),
    ]
    lineage_schema = "run_id STRING, ingest_ts TIMESTAMP_NTZ, source_bytes BIGINT"
    bronze_df = create_literal_df(
        spark, rows, f"source_year INT, source_month INT, {lineage_schema}"
    )
    assert records(audit_loads(bronze_df)) == [(2024, 3, 5, 3, 207, first_ts, last_ts)]


def test_trip_is_counted_in_four_sliding_windows_by_dropoff_time(ask):
    # The dropoff times are 12:14:59 and 12:15:00.
    trips = [make_trip("2024-03-05 12:04:59", 600), make_trip("2024-03-05 11:45", 1800)]
    assert ask("stream_sliding_speed", trips) == [
        ("North", parse_timestamp("2024-03-05 11:15"), 1, 12),
        *(
            ("North", parse_timestamp(f"2024-03-05 {start}"), 2, 6)
            for start in ("11:30", "11:45", "12:00")
        ),
        ("North", parse_timestamp("2024-03-05 12:15"), 1, 4),
    ]


def test_moving_averages_include_zero_trip_days_and_require_full_window(ask):
    daily_rows = ask(
        "daily_demand_trend",
        [make_trip("2024-02-01")] * 14 + [make_trip("2024-02-29")] * 7,
    )
    metrics_by_date = {row[1]: row[2:] for row in daily_rows}
    assert len(daily_rows) == 29
    assert [metrics_by_date[date(2024, 2, day)] for day in (1, 6, 7, 8, 28, 29)] == [
        (14, None, None),
        (0, None, None),
        (0, 2, None),
        (0, 0, None),
        (0, 0, 0.5),
        (7, 1, 0.25),
    ]


def test_standard_error_is_computed_from_sampled_amounts(ask):
    [(*_, sample_size, estimate, standard_error)] = ask(
        "sampled_revenue_estimate", [make_trip(total_amount=4)] * 400
    )
    assert (estimate, standard_error) == pytest.approx(
        (40 * sample_size, math.sqrt(90 * 16 * sample_size))
    )
