"""Frequency counts of raw code values, to detect new codes that would be labelled 'Other'."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from hailstar.functions import labels, numbers
from hailstar.operators.combine import union_all
from hailstar.services import Service
from hailstar.silver.trips import Feeds


def _count_service_codes(raw: DataFrame, service: Service) -> DataFrame:
    codes = {
        "vendor": col("vendorid"),
        "rate_code": numbers.to_integer("ratecodeid", "BIGINT"),
        "payment_type": numbers.to_integer("payment_type", "BIGINT"),
    }
    if "trip_type" in service.schema.names:
        codes["trip_type"] = numbers.to_integer("trip_type", "BIGINT")
    code_kind = col("code_kind")
    label = (
        when(code_kind == "vendor", labels.decode("code", service.vendors))
        .when(code_kind == "rate_code", labels.rate_code("code"))
        .when(code_kind == "payment_type", labels.payment_type("code"))
        .otherwise(labels.trip_type("code"))
    )
    # Code combinations have low cardinality, so pre-aggregate to avoid unpivoting every trip.
    combinations = raw.groupBy(
        *(code.alias(name) for name, code in codes.items())
    ).count()
    return (
        combinations.unpivot("count", list(codes), "code_kind", "code")
        .groupBy("code_kind", "code")
        .agg(F.sum("count").alias("total_trips"))
        .withColumns({"service_type": lit(service.name), "label": label})
        .select("service_type", "code_kind", "code", "label", "total_trips")
    )


def count_codes(feeds: Feeds) -> DataFrame:
    """Count rows by service, code kind and code, with each code's label. Includes null codes."""
    return union_all(
        _count_service_codes(raw, service) for service, raw in feeds.items()
    )
