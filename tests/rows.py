"""Helpers for building small input tables. All trips and zones are synthetic test data."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from hailstar.gold.dimensions import zone_dimension
from hailstar.gold.fact import build_fact
from hailstar.services import GREEN, YELLOW, Service
from hailstar.silver.trips import unify_trips
from hailstar.silver.zones import stage_zones
from hailstar.sources.inputs import trips_schema

NOON = datetime(2024, 3, 5, 12)
UNLISTED_ZONE_ID = 99

# Zones 2 and 3 share a borough and a name; zone 5 has a null borough and zone 6 a null name.
ZONES = [
    (1, "North", "Harbour"),
    (2, "North", "Old Town"),
    (3, "North", "Old Town"),
    (4, "South", "Airport"),
    (5, None, "Outskirts"),
    (6, "South", None),
]
ZONE_SCHEMA = pa.schema(
    {"locationid": pa.int64(), "borough": pa.string(), "zone": pa.string()}
)
RULE_SCHEMA = (
    "rule_id BIGINT, table_name STRING, column_name STRING, check_name STRING,"
    " argument STRING, severity STRING"
)
ISSUED_AT = pa.field("issued_at", pa.timestamp("us"))


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def make_trip(
    pickup: datetime | str | None = NOON, seconds: float = 600, **overrides: object
) -> dict:
    """Build a raw trip that is valid for both services, then apply ``overrides``.

    The file year and month default to those of the pickup.
    """
    pickup = parse_timestamp(pickup) if isinstance(pickup, str) else pickup
    base_time = pickup or NOON
    return {
        "vendorid": 1,
        "pickup": pickup,
        "dropoff": base_time + timedelta(seconds=seconds),
        "passenger_count": 1.0,
        "trip_distance": 2.0,
        "ratecodeid": 1.0,
        "store_and_fwd_flag": "N",
        "pulocationid": 1,
        "dolocationid": 4,
        "payment_type": 1.0,
        "fare_amount": 10.0,
        "extra": 0.5,
        "mta_tax": 0.5,
        "tip_amount": 2.0,
        "tolls_amount": 0.0,
        "improvement_surcharge": 1.0,
        "total_amount": 16.5,
        "congestion_surcharge": 2.5,
        "trip_type": 1.0,
        "file_year": base_time.year,
        "file_month": base_time.month,
        **overrides,
    }


def trips_table(
    service: Service, trips: Iterable[dict], *extra_fields: pa.Field
) -> pa.Table:
    schema = pa.schema([*to_arrow_schema(trips_schema(service)), *extra_fields])
    service_rows = [
        {
            **row,
            service.pickup_column: row["pickup"],
            service.dropoff_column: row["dropoff"],
        }
        for row in trips
    ]
    return pa.Table.from_pylist(service_rows, schema)


def zones_table(zones: Sequence[tuple] = ZONES) -> pa.Table:
    return pa.Table.from_pylist(
        [dict(zip(ZONE_SCHEMA.names, row)) for row in zones], ZONE_SCHEMA
    )


def write_table(table: pa.Table, path: Path) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, path)


def write_monthly_file(
    folder: Path, service: Service, month: str, trips: Iterable[dict]
) -> Path:
    path = folder / f"{service.name}_tripdata_{month}.parquet"
    write_table(trips_table(service, trips).select(service.schema.names), path)
    return path


def write_inputs(
    folder: Path,
    yellow: Iterable[dict] = (),
    green: Iterable[dict] = (),
    reissues: Iterable[dict] = (),
    zones: Sequence[tuple] = ZONES,
    delivery: int = 0,
) -> str:
    """Write the input tables to ``folder``. A new ``delivery`` number appends a batch of trips."""
    tables = {
        "yellow_trips": trips_table(YELLOW, yellow),
        "green_trips": trips_table(GREEN, green),
        "yellow_reissues": trips_table(YELLOW, reissues, ISSUED_AT),
    }
    for name, table in tables.items():
        write_table(table, folder / f"{name}.parquet" / f"part-{delivery}.parquet")
    write_table(zones_table(zones), folder / "taxi_zones.parquet")
    return str(folder)


def feeds(
    spark: SparkSession, yellow: Iterable[dict] = (), green: Iterable[dict] = ()
) -> dict[Service, DataFrame]:
    return {
        service: spark.createDataFrame(
            trips_table(service, trips), trips_schema(service)
        )
        for service, trips in ((YELLOW, yellow), (GREEN, green))
    }


def make_cleaned_trips(
    spark: SparkSession, yellow: Iterable[dict] = (), green: Iterable[dict] = ()
) -> DataFrame:
    return unify_trips(feeds(spark, yellow, green))


def staged_zones(spark: SparkSession, zones: Sequence[tuple] = ZONES) -> DataFrame:
    return stage_zones(spark.createDataFrame(zones_table(zones)))


def make_fact_and_zones(
    spark: SparkSession,
    yellow: Iterable[dict] = (),
    green: Iterable[dict] = (),
    zones: Sequence[tuple] = ZONES,
) -> tuple[DataFrame, DataFrame]:
    staged = staged_zones(spark, zones)
    return build_fact(make_cleaned_trips(spark, yellow, green), staged), zone_dimension(
        staged
    )


def corrupt_first_column(path: Path) -> None:
    """Zero the first column chunk to simulate corruption, keeping the footer and other columns."""
    size = pq.read_metadata(path).row_group(0).column(0).total_compressed_size
    path.write_bytes(b"PAR1" + bytes(size) + path.read_bytes()[4 + size :])
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)


def data_files(folder: Path) -> set[Path]:
    """Return the relative paths of the Parquet files under ``folder``.

    Spark gives every file it writes a unique name, so rewritten files appear as new paths.
    """
    return {path.relative_to(folder) for path in folder.rglob("*.parquet")}
