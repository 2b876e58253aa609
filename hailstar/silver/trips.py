"""Trip cleaning: validate, cast and decode each service's raw rows into a unified schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from hailstar.functions import labels, numbers
from hailstar.operators.combine import union_all
from hailstar.services import Service
from hailstar.silver import validity

Feeds = Mapping[Service, DataFrame]

TRIP_COLUMNS = (
    "vendor_id",
    "vendor_description",
    "rate_code_id",
    "rate_code_description",
    "payment_type_id",
    "payment_type_description",
    "pickup_datetime_utc",
    "dropoff_datetime_utc",
    "service_type",
    "trip_type",
    "trip_type_description",
    "stored_and_forwarded",
    "trip_distance",
    "fare_amount",
    "extra_charge",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "improvement_surcharge",
    "total_amount",
    "passenger_count",
    "congestion_surcharge",
    "pu_location_id",
    "do_location_id",
)

# Despite the _utc suffix, both timestamps keep the wall-clock values that the meter recorded.
SILVER_NAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "payment_type": "payment_type_id",
    "pickup_datetime": "pickup_datetime_utc",
    "dropoff_datetime": "dropoff_datetime_utc",
    "extra": "extra_charge",
    "pulocationid": "pu_location_id",
    "dolocationid": "do_location_id",
}
_INTEGERS = ("rate_code_id", "payment_type_id", "trip_type", "passenger_count")

# Decimal places of each measure.
DECIMAL_SCALES = {
    "trip_distance": 3,
    "fare_amount": 3,
    "extra_charge": 3,
    "mta_tax": 3,
    "tip_amount": 3,
    "tolls_amount": 3,
    "improvement_surcharge": 3,
    "congestion_surcharge": 3,
    "total_amount": 2,
}


def transform_and_union_feeds(
    feeds: Feeds, transform: Callable[[DataFrame, Service], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to each service's aligned raw rows and union the results."""
    return union_all(
        transform(validity.align_columns(raw, service), service)
        for service, raw in feeds.items()
    )


def vendor_name(code_col: str, service_col: str, services: Iterable[Service]) -> Column:
    """Look up the vendor name by service and vendor code. Unmapped codes return null."""
    return labels.lookup_label_by(
        service_col, code_col, {service.name: service.vendors for service in services}
    )


def standardize(
    aligned: DataFrame, services: Iterable[Service], keep: Sequence[str] = ()
) -> DataFrame:
    """Cast and decode aligned raw rows into ``TRIP_COLUMNS``, followed by the ``keep`` columns."""
    cast_exprs = {name: numbers.to_integer(name) for name in _INTEGERS}
    cast_exprs |= {
        name: numbers.to_decimal(name, scale) for name, scale in DECIMAL_SCALES.items()
    }
    vendor = vendor_name("vendor_id", "service_type", services)
    decode_exprs = {
        "vendor_description": coalesce(vendor, lit(labels.OTHER)),
        "rate_code_description": labels.rate_code("rate_code_id"),
        "payment_type_description": labels.payment_type("payment_type_id"),
        "trip_type_description": labels.trip_type("trip_type"),
        "stored_and_forwarded": expr(
            "CASE store_and_fwd_flag WHEN 'Y' THEN true WHEN 'N' THEN false END"
        ),
    }
    return (
        aligned.withColumnsRenamed(SILVER_NAMES)
        .withColumns(cast_exprs)
        .withColumns(decode_exprs)
        .selectExpr(*TRIP_COLUMNS, *keep)
    )


def unify_trips(feeds: Feeds, keep: Sequence[str] = ()) -> DataFrame:
    """Validate each service's trips against its limits, then union and standardize the valid ones.

    Duplicates are kept. Requires no shuffle and also supports streaming DataFrames.
    """
    required_cols = {*SILVER_NAMES, *TRIP_COLUMNS, "store_and_fwd_flag", *keep}
    required_cols -= set(SILVER_NAMES.values())

    def filter_valid(df: DataFrame, service: Service) -> DataFrame:
        return df.filter(validity.is_valid(service.limits)).drop(
            *set(df.columns) - required_cols
        )

    return standardize(transform_and_union_feeds(feeds, filter_valid), feeds, keep)


def clean_trips(
    raw: DataFrame, service: Service, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the valid, standardized trips from one service's raw rows."""
    return unify_trips({service: raw}, keep)
