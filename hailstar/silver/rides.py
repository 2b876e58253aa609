"""A deduplicated ride table, with resent or corrected records upserted by ride key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, row_number, xxhash64

from hailstar.functions import clock
from hailstar.months import SOURCE_MONTH
from hailstar.operators.combine import as_lookup, union_all
from hailstar.operators.layout import SORTED_BYTES_PER_TASK, tasks_for, tasks_for_count
from hailstar.silver.zones import with_zone_names
from hailstar.sources import scratch
from hailstar.sources.table import Partition, Table, partition_filter
from hailstar.tuning import limit_codegen_method_size, unsorted_writes

RIDE_KEY = (
    "service_type",
    "vendor_id",
    "pickup_datetime_utc",
    "dropoff_datetime_utc",
    "pu_location_id",
    "do_location_id",
)
_PICKUP_MONTH = ("pickup_year", "pickup_month")

# A ride's current record is the first when sorted by these columns descending, nulls last.
_PRECEDENCE = ("last_file", "total_amount", "tip_amount", "fare_amount")

# Above this ratio of existing rides to incoming records, a month is merged by key hash lookup
# instead of a full shuffle.
_RIDES_PER_RECORD = 10


def _to_ride_records(records: DataFrame) -> DataFrame:
    """Convert silver rows to ride records, using the source month as both first and last file."""
    source_month = clock.month_number(*SOURCE_MONTH)
    return records.withColumns(
        {
            "first_file": source_month,
            "last_file": source_month,
            "pickup_year": F.year("pickup_datetime_utc"),
            "pickup_month": F.month("pickup_datetime_utc"),
        }
    ).drop(*SOURCE_MONTH)


def _deduplicate_rides(rides: DataFrame, num_partitions: int) -> DataFrame:
    """Return the current record for each ride, with its earliest ``first_file``.

    Only minima and maxima are used, so input order, batching and duplicates do not affect the
    result. A single shuffle, range-partitioned by pickup time, co-locates each ride's records and
    leaves each task with few monthly partitions to write.
    """
    key_cols = list(dict.fromkeys(["pickup_datetime_utc", *RIDE_KEY]))
    non_tiebreak_cols = {*RIDE_KEY, *_PICKUP_MONTH, *_PRECEDENCE, "first_file"}
    order_cols = (*_PRECEDENCE, *sorted(set(rides.columns) - non_tiebreak_cols))
    rank_window = Window.partitionBy(*key_cols).orderBy(
        *map(desc_nulls_last, order_cols)
    )
    full_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    window_exprs = {
        "place": row_number().over(rank_window),
        "first_file": F.min("first_file").over(full_window),
    }
    repartitioned = rides.repartitionByRange(num_partitions, *key_cols)
    return repartitioned.withColumns(window_exprs).filter("place = 1").drop("place")


def _count_rows_by_month(rides: DataFrame) -> dict[Partition, int]:
    counts = rides.groupBy(*_PICKUP_MONTH).count().collect()
    return {(year, month): row_count for year, month, row_count in counts}


class RideTable:
    """Each ride's current silver record and first and last file, partitioned by pickup month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = Table(spark, path, _PICKUP_MONTH)

    def start(self, records: DataFrame, zones: DataFrame | None = None) -> None:
        """Create the table from silver rows with source month columns, if it does not exist.

        If ``zones`` is given, ``records`` must not have zone names; they are joined after the
        shuffle.
        """

        def build_initial_rides() -> DataFrame:
            rides = _deduplicate_rides(
                _to_ride_records(records), tasks_for(records, SORTED_BYTES_PER_TASK)
            )
            enriched = rides if zones is None else with_zone_names(rides, zones)
            metadata_cols = ("first_file", "last_file", *_PICKUP_MONTH)
            return enriched.select(
                *enriched.drop(*metadata_cols).columns, *metadata_cols
            )

        with limit_codegen_method_size(self.table.spark), unsorted_writes(
            self.table.spark
        ):
            self.table.seed(build_initial_rides)

    def merge(self, records: DataFrame) -> None:
        """Upsert ``records``, touching only their pickup month partitions.

        A dense month (many incoming records) is merged in full. In a sparse month (a few
        late-arriving records), only rides with a matching key hash are merged, and the rest are
        copied without a shuffle. If none match, the new rides are appended; a retry after an
        interruption then treats them as existing rides.
        """
        table = self.table
        rides = _to_ride_records(records)
        spark = self.table.spark
        with limit_codegen_method_size(spark), unsorted_writes(
            spark
        ), scratch.workspace(spark):
            table.recover()
            incoming_counts = _count_rows_by_month(rides)
            existing_counts = _count_rows_by_month(table.read(incoming_counts))
            dense_months = {
                month
                for month in existing_counts
                if existing_counts[month] <= _RIDES_PER_RECORD * incoming_counts[month]
            }
            sparse_months = existing_counts.keys() - dense_months

            sparse_filter = partition_filter(_PICKUP_MONTH, sparse_months)
            ride_hash = xxhash64(*RIDE_KEY)
            late_hashes = as_lookup(
                rides.filter(sparse_filter).select(ride_hash.alias("late_hash"))
            )
            hash_match = ride_hash == col("late_hash")
            rewrite_months = dense_months | table.partitions_of(
                table.read(sparse_months).join(late_hashes, hash_match, "left_semi")
            )
            append_months = incoming_counts.keys() - rewrite_months

            def merge_partitions(existing: DataFrame) -> DataFrame:
                sparse_rides = existing.filter(sparse_filter)
                merge_inputs = [
                    existing.filter(~sparse_filter),
                    sparse_rides.join(late_hashes, hash_match, "left_semi"),
                    rides.filter(partition_filter(_PICKUP_MONTH, rewrite_months)),
                ]
                row_count = sum(map(incoming_counts.get, rewrite_months)) + sum(
                    map(existing_counts.get, dense_months)
                )
                merged = _deduplicate_rides(
                    union_all(merge_inputs), tasks_for_count(spark, row_count)
                )
                return sparse_rides.join(
                    late_hashes, hash_match, "left_anti"
                ).unionByName(merged)

            table.revise(rewrite_months, merge_partitions)
            if append_months:
                num_partitions = tasks_for_count(
                    spark, sum(map(incoming_counts.get, append_months))
                )
                table.append(
                    _deduplicate_rides(
                        rides.filter(partition_filter(_PICKUP_MONTH, append_months)),
                        num_partitions,
                    )
                )

    def merge_by_month(self, records: DataFrame) -> None:
        """Call ``merge`` for each source month in order, reading ``records`` only once."""
        spark = self.table.spark
        with limit_codegen_method_size(spark), unsorted_writes(
            spark
        ), scratch.workspace(spark):
            staging_table = Table(
                spark, scratch.new_scratch_path(spark, "records"), SOURCE_MONTH
            )
            staging_table.overwrite(staging_table.gather(records))
            for month in sorted(staging_table.partitions_of(staging_table.read())):
                self.merge(staging_table.read([month]))

    def read(self) -> DataFrame:
        labels = {name: clock.month_label(name) for name in ("first_file", "last_file")}
        return self.table.read().withColumns(labels).drop(*_PICKUP_MONTH)

    def charges(self) -> DataFrame:
        amount_cols = ("fare_amount", "tip_amount", "total_amount")
        return self.read().select(*RIDE_KEY, *amount_cols, "first_file", "last_file")
