"""Key checks: duplicate trips and referential integrity of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.types import StringType

from hailstar.gold.dimensions import RELATIONSHIPS
from hailstar.gold.star import Star
from hailstar.operators.combine import union_all
from hailstar.silver.trips import TRIP_COLUMNS
from hailstar.sources.literals import create_literal_df

# Trips have no ID, so these columns serve as the natural key for detecting duplicates.
TRIP_KEY = (
    "service_type",
    "vendor_id",
    "pickup_datetime_utc",
    "dropoff_datetime_utc",
    "pu_location_id",
    "do_location_id",
)


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return duplicate keys in cleaned trips, with the number of distinct ``versions`` of each."""
    # Descriptions are derived from the codes, so exclude them from the shuffle.
    compare_cols = [name for name in TRIP_COLUMNS if not name.endswith("_description")]
    return (
        trips.groupBy(*compare_cols)
        .count()
        .groupBy(*TRIP_KEY)
        .agg(
            F.sum("count").alias("copies"),
            count("*").alias("versions"),
            F.min("total_amount").alias("min_total_amount"),
            F.max("total_amount").alias("max_total_amount"),
        )
        .filter("copies > 1")
    )


def _normalized_key_sql(df: DataFrame, relationship_id: int, key: str) -> str:
    """Build SQL that normalizes a key to the common ``(relationship, number, text)`` schema."""
    if isinstance(df.schema[key].dataType, StringType):
        return f"{relationship_id}, CAST(NULL AS BIGINT), {key}"
    return f"{relationship_id}, CAST({key} AS BIGINT), CAST(NULL AS STRING)"


def check_relationships(star: Star) -> DataFrame:
    """Check referential integrity for each foreign key of the fact table.

    Reports null, orphan and matched fact rows, plus duplicate and unused dimension keys.
    References to all keys are counted in a single scan, without joining the fact table.
    """
    alias_sql = "AS (relationship, number, text)"
    key_exprs = (
        _normalized_key_sql(star.fact, i, key) for i, key in enumerate(RELATIONSHIPS)
    )
    key_dfs = [
        star.fact.selectExpr(
            f"stack({len(RELATIONSHIPS)}, {', '.join(key_exprs)}) {alias_sql}",
            "1 AS uses",
            "0 AS listed",
        )
    ]
    for i, (name, key) in enumerate(RELATIONSHIPS.values()):
        dimension = star.dimensions[name]
        dim_key_sql = f"stack(1, {_normalized_key_sql(dimension, i, key)}) {alias_sql}"
        key_dfs.append(dimension.selectExpr(dim_key_sql, "0 AS uses", "1 AS listed"))

    counts = (
        union_all(key_dfs)
        .groupBy("relationship", "number", "text")
        .agg(F.sum("uses").alias("uses"), F.sum("listed").alias("listed"))
        .withColumn("is_null", expr("number IS NULL AND text IS NULL"))
        .groupBy("relationship")
        .agg(
            expr("sum(uses) FILTER (WHERE is_null) AS null_rows"),
            expr("sum(uses) FILTER (WHERE NOT is_null AND listed = 0) AS orphan_rows"),
            expr("sum(uses) FILTER (WHERE NOT is_null AND listed > 0) AS matched_rows"),
            expr("count_if(NOT is_null AND listed > 1) AS repeated_keys"),
            expr("count_if(NOT is_null AND uses = 0) AS unused_keys"),
        )
    )
    relationships = create_literal_df(
        star.fact.sparkSession,
        [(i, key, name) for i, (key, (name, _)) in enumerate(RELATIONSHIPS.items())],
        "relationship INT, fact_column STRING, dimension STRING",
    )
    return (
        relationships.join(counts, "relationship", "left")
        .drop("relationship")
        .fillna(0)
    )
