from __future__ import annotations

import math
from decimal import Decimal

import pytest

from hailstar.functions import numbers
from hailstar.months import Month
from hailstar.services import GREEN, YELLOW, Limit, period_limits
from hailstar.silver.trips import clean_trips
from hailstar.silver.zones import DuplicateZoneError, with_zone_names
from tests.compare import records
from tests.rows import (
    UNLISTED_ZONE_ID,
    ZONES,
    parse_timestamp,
    make_cleaned_trips,
    feeds,
    staged_zones,
    make_trip,
)

UPPER_BOUNDS = {
    "fare_amount": (150, 500),
    "trip_distance": (100, 100),
    "passenger_count": (7, 10),
    "mta_tax": (50, 60),
    "tolls_amount": (10, 60),
    "improvement_surcharge": (10, 60),
}
BOTH, NEITHER = {"yellow", "green"}, set()


def accepting_services(spark, *trips: dict) -> list[set[str]]:
    """Return the services that accept each trip.

    ``payment_type`` is never validated, so it is reused as a row index.
    """
    indexed_trips = [row | {"payment_type": index} for index, row in enumerate(trips)]
    valid_rows = records(
        make_cleaned_trips(spark, indexed_trips, indexed_trips).select(
            "payment_type_id", "service_type"
        )
    )
    return [
        {service for row_id, service in valid_rows if row_id == index}
        for index in range(len(trips))
    ]


@pytest.mark.parametrize("column", UPPER_BOUNDS)
def test_upper_bounds_are_inclusive_and_service_specific(spark, column):
    yellow_max, green_max = UPPER_BOUNDS[column]
    values = [
        None,
        -0.001,
        0,
        yellow_max,
        yellow_max + 0.001,
        green_max,
        green_max + 0.001,
        math.nan,
    ]
    expected_above_yellow_max = {"green"} if green_max > yellow_max else NEITHER
    assert accepting_services(
        spark, *(make_trip(**{column: value}) for value in values)
    ) == [
        NEITHER,
        NEITHER,
        BOTH,
        BOTH,
        expected_above_yellow_max,
        expected_above_yellow_max or BOTH,
        NEITHER,
        NEITHER,
    ]


def test_uncapped_columns_reject_null_and_negative_values(spark):
    columns = "vendorid ratecodeid pulocationid dolocationid extra tip_amount total_amount".split()
    trips = [
        make_trip(**{column: value})
        for column in columns
        for value in (None, -1, 0, 10**9)
    ]
    assert accepting_services(spark, *trips) == [NEITHER, NEITHER, BOTH, BOTH] * len(
        columns
    )


def test_pickup_and_dropoff_must_be_within_study_period(spark):
    assert accepting_services(
        spark,
        make_trip("2014-12-31 23:59:59"),
        make_trip("2015-01-01 00:00:00"),
        make_trip("2015-01-01 00:00:00.000001"),
        make_trip(dropoff=parse_timestamp("2025-08-31 23:59:59.999999")),
        make_trip(dropoff=parse_timestamp("2025-09-01")),
        make_trip(pickup=None),
        make_trip(dropoff=None),
        make_trip(seconds=-60),
    ) == [NEITHER, {"yellow"}, BOTH, BOTH, NEITHER, NEITHER, NEITHER, BOTH]


def test_only_green_requires_congestion_surcharge_and_trip_type(spark):
    trips = (
        make_trip(congestion_surcharge=None),
        make_trip(congestion_surcharge=-2.5),
        make_trip(trip_type=None),
    )
    assert accepting_services(spark, *trips, make_trip(trip_type=-1)) == [
        {"yellow"}
    ] * 3 + [BOTH]


def test_numbers_round_half_away_from_zero_using_decimal_representation(spark):
    row = make_trip(
        total_amount=1.005, tip_amount=1.0005, passenger_count=2.5, payment_type=-1.5
    )
    columns = ["total_amount", "tip_amount", "passenger_count", "payment_type_id"]
    assert records(make_cleaned_trips(spark, [row]).select(columns)) == [
        (Decimal("1.01"), Decimal("1.001"), 3, -2)
    ]


@pytest.mark.parametrize("ansi", [True, False])
def test_uncastable_numbers_become_null_without_dropping_rows(spark, configure, ansi):
    configure("spark.sql.ansi.enabled", ansi)
    trips = [
        make_trip(tip_amount=value, ratecodeid=value)
        for value in (math.nan, math.inf, 1e20)
    ]
    columns = ["tip_amount", "rate_code_id", "rate_code_description"]
    assert (
        records(make_cleaned_trips(spark, trips).select(columns))
        == [(None, None, "Other")] * 3
    )


def test_codes_are_decoded_per_service(spark):
    row = make_trip(
        vendorid=7, ratecodeid=7, payment_type=None, trip_type=2, store_and_fwd_flag="y"
    )
    trips_df = make_cleaned_trips(spark, [row], [row])
    description_columns = [
        name for name in trips_df.columns if name.endswith("_description")
    ]
    assert records(trips_df.select(*description_columns, "stored_and_forwarded")) == [
        ("Helix", "Other", "Other", None, None),
        ("Other", "Other", "Other", "Dispatch", None),
    ]


def test_zone_join_keeps_trips_with_unmatched_locations(spark):
    trips_df = make_cleaned_trips(
        spark, [make_trip(pulocationid=UNLISTED_ZONE_ID, dolocationid=5)]
    )
    enriched_df = with_zone_names(trips_df, staged_zones(spark))
    assert records(enriched_df.select(enriched_df.columns[-4:])) == [
        (None, None, None, "Outskirts")
    ]


def test_zone_lookup_rejects_duplicate_ids(spark):
    with pytest.raises(DuplicateZoneError, match="location 4 2 times"):
        staged_zones(spark, [*ZONES, (4, "East", "Docks")])


def test_zone_lookup_allows_multiple_null_ids(spark):
    assert staged_zones(spark, [(None, "East", "Docks")] * 2).count() == 2


def test_limits_can_be_overridden(spark):
    march_limits = period_limits(Month(2024, 3), Month(2024, 3))
    service = YELLOW.with_limits(Limit("fare_amount", 0, 300), *march_limits)
    raw_df = feeds(spark, [make_trip(fare_amount=200), make_trip("2024-04-01")])[YELLOW]
    assert records(clean_trips(raw_df, service).select("fare_amount")) == [(200,)]
    assert service == YELLOW != GREEN


@pytest.mark.parametrize("scale", [2, 3])
def test_to_decimal_matches_try_cast(spark, scale):
    edge_cases = "double('NaN'), double('-inf'), -0D, 1e20D, NULL"
    amounts = (
        f"id / 100D, id / 1000D, id / 7D, id * 0.001D, id * 1000.001D, {edge_cases}"
    )
    df = spark.range(-20_000, 20_000).selectExpr(f"explode(array({amounts})) AS amount")
    expected = df.amount.try_cast(f"DECIMAL(18, {scale})")
    assert df.filter(
        ~numbers.to_decimal("amount", scale).eqNullSafe(expected)
    ).isEmpty()
