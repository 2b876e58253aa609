"""Synthetic input tables for edge-case tests.

They cover data skew (one route has a third of the trips), exact duplicates, ties, refunds,
late-arriving rows, DST transitions, values at and just past every limit, and nulls, NaN and very
large numbers in every column.
"""

from __future__ import annotations

import math
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa

from hailstar.services import GREEN
from tests.rows import (
    UNLISTED_ZONE_ID,
    ZONES,
    parse_timestamp,
    make_trip,
    trips_table,
    write_inputs,
    write_table,
)

EDGE_CASE_ZONES = [
    *ZONES,
    (7, "north", 'Quay, "Upper" '),
    (8, "South", ""),
    (9, "Ve\u0301lmara", "Two\nlines"),
    (10, "V\u00e9lmara", " Back\\slash"),
    (11, "Island", "Never served"),
]

_DAYS = [
    "2023-12-31",
    "2024-03-10",
    "2024-11-03",
    "2024-12-20",
    "2024-12-31",
    "2025-01-03",
]
_EDGE_CASE_TIMES = [
    None,
    "2015-01-01",
    "2025-09-01",
    "2025-08-31 12:00",
    "2001-01-01",
    "2077-07-07",
]
_EDGE_CASE_IDS = [None, -1, 0, 7, UNLISTED_ZONE_ID, 2**40]
_EDGE_CASE_NUMBERS = [
    None,
    math.nan,
    math.inf,
    1e20,
    1e15,
    3e9,
    -2.5,
    -0.0,
    0.004,
    1.005,
    2.5,
    0.0005,
]
_EDGE_CASE_NUMBERS += [
    limit + excess
    for limit in (7, 10, 50, 60, 100, 150, 500)
    for excess in (0.0, 0.001)
]
_CHARGE_COLUMNS = [
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "total_amount",
]
_DOUBLE_COLUMNS = [
    *_CHARGE_COLUMNS,
    "improvement_surcharge",
    "congestion_surcharge",
    "airport_fee",
    "ehail_fee",
]
_DOUBLE_COLUMNS += [
    "passenger_count",
    "trip_distance",
    "ratecodeid",
    "payment_type",
    "trip_type",
]


def _random_trip(rng: random.Random) -> dict:
    pickup = parse_timestamp(rng.choice(_DAYS)) + timedelta(
        minutes=5 * rng.randrange(288)
    )
    pickup += timedelta(milliseconds=rng.choice([0, 0, 0, 900]))
    seconds = rng.choice(
        [-60, 0, 0.2, 300, 600, 900, 900, 1800, 3600, rng.randrange(2000)]
    )
    origin, destination = (
        (1, 4) if rng.random() < 1 / 3 else rng.choices(range(1, 11), k=2)
    )
    fare = rng.choice([0, 5, 8, 8.5, 9, 10, 12, 52.25])
    tip = rng.choice([0, 0, 1.7, 2, 3.33])
    return make_trip(
        pickup,
        3 * 86400 if rng.random() < 0.005 else seconds,
        vendorid=rng.choice([1, 2, 2, 6, 7]),
        pulocationid=origin,
        dolocationid=destination,
        trip_distance=rng.randrange(900) / 100,
        ratecodeid=rng.choice([1, 1, 1, 2, 5, 99]),
        payment_type=rng.choice([0, 1, 1, 1, 2, 3, 4, 5, 6]),
        trip_type=rng.choice([1, 2, 3]),
        store_and_fwd_flag=rng.choice(["N", "N", "Y", "y", " N", "", None]),
        fare_amount=fare,
        tip_amount=tip,
        total_amount=round(fare + tip + rng.choice([4.5, 4.5, 2]), 2),
    )


def make_edge_case_trips(count: int, seed: int) -> list[dict]:
    rng, trips = random.Random(seed), []
    for _ in range(count):
        row, anomaly_selector = _random_trip(rng), rng.random()
        if anomaly_selector < 0.3:
            row[rng.choice(_DOUBLE_COLUMNS)] = rng.choice(_EDGE_CASE_NUMBERS)
        elif anomaly_selector < 0.36:
            row[rng.choice(["vendorid", "pulocationid", "dolocationid"])] = rng.choice(
                _EDGE_CASE_IDS
            )
        elif anomaly_selector < 0.39:
            timestamp = rng.choice(_EDGE_CASE_TIMES)
            row["pickup"] = row["dropoff"] = timestamp and parse_timestamp(timestamp)
        elif anomaly_selector < 0.45:
            file_date = parse_timestamp(rng.choice(_DAYS))
            row |= {"file_year": file_date.year, "file_month": file_date.month}
        trips.append(row)
        if rng.random() < 0.1:
            refund = {
                name: -row[name] for name in _CHARGE_COLUMNS if row[name] is not None
            }
            overrides = rng.choice(
                [{}, {}, refund, {"tip_amount": 9.0}, {"file_year": 2025}]
            )
            trips += [row | overrides] * rng.choice([1, 1, 2])
    return trips


def make_edge_case_reissues(yellow: list[dict]) -> list[dict]:
    def make_reissue(
        year: int, month: int, day_offset: int, trips: list[dict]
    ) -> list[dict]:
        issued_at = parse_timestamp("2025-10-01") + timedelta(days=day_offset)
        metadata = {"file_year": year, "file_month": month, "issued_at": issued_at}
        return [row | metadata for row in trips]

    december = [
        row for row in yellow if (row["file_year"], row["file_month"]) == (2024, 12)
    ]
    return [
        *make_reissue(2024, 12, 9, december[40:] + make_edge_case_trips(20, seed=3)),
        *make_reissue(2024, 12, 2, december[20:]),
        *make_reissue(2024, 3, 2, [make_trip("2024-03-10", fare_amount=-1.0)]),
        *make_reissue(2025, 10, 5, make_edge_case_trips(20, seed=4)),
    ]


def _make_green_bronze(green: list[dict]) -> pa.Table:
    """Build a bronze table with duplicate, partial, skipped, stale and orphaned loads."""
    rows = []

    def append_load(month: tuple[int, int], day_offset: int, trips: list[dict]) -> None:
        for index, row in enumerate(trips):
            batch = index % 3
            rows.append(
                row
                | {
                    "run_id": f"run-{month}-{day_offset}-{batch}",
                    "source_year": month[0],
                    "source_month": month[1],
                    "ingest_ts": parse_timestamp("2025-11-01")
                    + timedelta(days=day_offset, hours=batch),
                    "source_bytes": 1000 + batch,
                    "source_path": f"green-{month}",
                }
            )

    def get_source_trips(month: tuple[int, int]) -> list[dict]:
        return [row for row in green if (row["file_year"], row["file_month"]) == month]

    append_load((2023, 12), 0, get_source_trips((2023, 12)))
    for day_offset in (0, 1):
        append_load((2024, 3), day_offset, get_source_trips((2024, 3)))
    append_load((2024, 3), 2, get_source_trips((2024, 3))[:5])
    append_load((2024, 11), 0, [*get_source_trips((2024, 11))[1:], make_trip()])
    append_load((2022, 1), 0, [make_trip(), make_trip()])
    lineage = {
        "run_id": pa.string(),
        "source_year": pa.int32(),
        "source_month": pa.int32(),
        "ingest_ts": pa.timestamp("us"),
        "source_bytes": pa.int64(),
        "source_path": pa.string(),
    }
    return trips_table(GREEN, rows, *pa.schema(lineage)).drop_columns(
        ["file_year", "file_month"]
    )


def write_edge_case_tables(folder: Path) -> str:
    yellow = make_edge_case_trips(1500, seed=1)
    green = make_edge_case_trips(900, seed=2)
    write_table(_make_green_bronze(green), folder / "green_bronze.parquet")
    return write_inputs(
        folder, yellow, green, make_edge_case_reissues(yellow), EDGE_CASE_ZONES
    )
