"""Configuration for each taxi service: file schemas, validation limits and vendor names.

Every job has a single code path, parameterized by ``Service``. To change a limit, derive a new
service with ``with_limits`` and pass it instead.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from hailstar.functions import labels
from hailstar.months import Month

# The analysis period: trips outside these months are rejected.
FIRST_MONTH = Month(2015, 1)
LAST_MONTH = Month(2025, 8)


@dataclass(frozen=True)
class Limit:
    """The valid range of a raw column. Null is always invalid, and NaN exceeds every bound."""

    column: str
    low: float | datetime | None = None
    high: float | datetime | None = None
    low_inclusive: bool = True
    high_inclusive: bool = True

    @property
    def is_time(self) -> bool:
        return isinstance(self.low, datetime) or isinstance(self.high, datetime)


@dataclass(frozen=True)
class Service:
    """Configuration for one feed of monthly trip files. Services are compared by name only."""

    name: str
    schema: StructType = field(compare=False, repr=False)
    pickup_column: str = field(compare=False, repr=False)
    dropoff_column: str = field(compare=False, repr=False)
    fee_column: str = field(compare=False, repr=False)
    limits: tuple[Limit, ...] = field(compare=False, repr=False)
    vendors: Mapping[int, str] = field(compare=False, repr=False)

    def with_limits(self, *limits: Limit) -> Service:
        """Return a copy with the given limits added, overriding any on the same column."""
        by_column = {limit.column: limit for limit in (*self.limits, *limits)}
        return replace(self, limits=tuple(by_column.values()))


def period_limits(
    first: Month, last: Month, include_start: bool = True
) -> tuple[Limit, ...]:
    """Return limits restricting pickup and dropoff times to the months ``first`` to ``last``."""
    return tuple(
        Limit(
            column, first.start, last.plus(1).start, include_start, high_inclusive=False
        )
        for column in ("pickup_datetime", "dropoff_datetime")
    )


def _file_schema(columns: str) -> StructType:
    """Build a schema with long IDs, NTZ timestamps, a string flag and doubles for the rest."""
    types = {
        "vendorid": LongType(),
        "pulocationid": LongType(),
        "dolocationid": LongType(),
        "tpep_pickup_datetime": TimestampNTZType(),
        "tpep_dropoff_datetime": TimestampNTZType(),
        "lpep_pickup_datetime": TimestampNTZType(),
        "lpep_dropoff_datetime": TimestampNTZType(),
        "store_and_fwd_flag": StringType(),
    }
    names = columns.split()
    return StructType(
        [StructField(name, types.get(name, DoubleType())) for name in names]
    )


_SHARED_LIMITS = (
    Limit("vendorid", 0),
    Limit("ratecodeid", 0),
    Limit("pulocationid", 0),
    Limit("dolocationid", 0),
    Limit("extra", 0),
    Limit("tip_amount", 0),
    Limit("total_amount", 0),
)

YELLOW = Service(
    name="yellow",
    schema=_file_schema(
        """vendorid tpep_pickup_datetime tpep_dropoff_datetime passenger_count trip_distance
        ratecodeid store_and_fwd_flag pulocationid dolocationid payment_type fare_amount extra
        mta_tax tip_amount tolls_amount improvement_surcharge total_amount congestion_surcharge
        airport_fee"""
    ),
    pickup_column="tpep_pickup_datetime",
    dropoff_column="tpep_dropoff_datetime",
    fee_column="airport_fee",
    limits=(
        *period_limits(FIRST_MONTH, LAST_MONTH),
        *_SHARED_LIMITS,
        Limit("fare_amount", 0, 150),
        Limit("trip_distance", 0, 100),
        Limit("passenger_count", 0, 7),
        Limit("mta_tax", 0, 50),
        Limit("tolls_amount", 0, 10),
        Limit("improvement_surcharge", 0, 10),
    ),
    vendors=labels.YELLOW_VENDORS,
)

GREEN = Service(
    name="green",
    schema=_file_schema(
        """vendorid lpep_pickup_datetime lpep_dropoff_datetime store_and_fwd_flag ratecodeid
        pulocationid dolocationid passenger_count trip_distance fare_amount extra mta_tax
        tip_amount tolls_amount ehail_fee improvement_surcharge total_amount payment_type
        trip_type congestion_surcharge"""
    ),
    pickup_column="lpep_pickup_datetime",
    dropoff_column="lpep_dropoff_datetime",
    fee_column="ehail_fee",
    limits=(
        *period_limits(FIRST_MONTH, LAST_MONTH, include_start=False),
        *_SHARED_LIMITS,
        Limit("fare_amount", 0, 500),
        Limit("trip_distance", 0, 100),
        Limit("passenger_count", 0, 10),
        Limit("mta_tax", 0, 60),
        Limit("tolls_amount", 0, 60),
        Limit("improvement_surcharge", 0, 60),
        Limit("congestion_surcharge", 0),
        Limit("trip_type"),
    ),
    vendors=labels.GREEN_VENDORS,
)

SERVICES = (YELLOW, GREEN)
