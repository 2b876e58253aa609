"""Partitioning and clustering of the fact table for data skipping on date and zone filters."""

from __future__ import annotations

import time
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, format_string, lead

from hailstar.functions import clock, numbers
from hailstar.gold.fact import FACT_COLUMNS
from hailstar.gold.star import filter_known_pickup_zones
from hailstar.operators.layout import repartition_for_write
from hailstar.sources import scratch
from hailstar.sources.literals import create_literal_df
from hailstar.sources.table import ROWS_PER_FILE, Partition, Table
from hailstar.tuning import limit_codegen_method_size, small_reads

PICKUP_MONTH = ("pickup_year", "pickup_month")
CLUSTER_KEYS = ("pickup_date_sk", "pu_zone_sk")


def with_pickup_month(fact: DataFrame) -> DataFrame:
    return fact.withColumns(
        {
            "pickup_year": clock.year_from_key("pickup_date_sk"),
            "pickup_month": clock.month_from_key("pickup_date_sk"),
        }
    )


def pickup_filter(start_date: date, end_date: date, zone: int | None = None) -> Column:
    """Build a predicate for an inclusive pickup date range and an optional pickup ``zone``."""
    date_filter = col("pickup_date_sk").between(
        clock.to_date_key(start_date), clock.to_date_key(end_date)
    )
    return date_filter if zone is None else date_filter & (col("pu_zone_sk") == zone)


def _trip_and_revenue_aggs() -> list[Column]:
    return [
        count("*").alias("total_trips"),
        F.sum("total_amount").alias("total_revenue"),
    ]


class ClusteredFact:
    """A fact table partitioned by pickup month and sorted by pickup date and zone.

    Reads skip other months through partition pruning, and other dates and zones through Parquet
    row group and page min/max statistics. Partitioning by date and zone would create millions of
    directories. ``split_by`` adds partition columns below the month.
    """

    def __init__(
        self, spark: SparkSession, path: str, split_by: Sequence[str] = ()
    ) -> None:
        self.table = Table(
            spark, path, (*PICKUP_MONTH, *split_by), sort_by=CLUSTER_KEYS
        )

    def arrange(self, fact: DataFrame) -> DataFrame:
        """Repartition ``fact`` so that output files cover non-overlapping key ranges."""
        return repartition_for_write(
            with_pickup_month(fact), (*self.table.partition_by, *CLUSTER_KEYS)
        )

    def write(self, fact: DataFrame) -> ClusteredFact:
        with limit_codegen_method_size(self.table.spark), small_reads(self.table.spark):
            self.table.overwrite(self.arrange(fact))
        return self

    def append(self, fact: DataFrame) -> None:
        self.table.append(self.arrange(fact))

    def _file_ranges(self, within: Collection[Partition] | None) -> DataFrame:
        """Return each file's partition, trip count and min/max key; null zones sort last."""
        partition_cols = self.table.partition_by
        sort_key = expr("struct(pickup_date_sk AS day, pu_zone_sk IS NULL, pu_zone_sk)")
        return (
            self.table.read(within)
            .select(*partition_cols, *CLUSTER_KEYS, "_metadata.file_name")
            .groupBy(*partition_cols, "file_name", *CLUSTER_KEYS)
            .count()
            .groupBy(*partition_cols, "file_name")
            .agg(
                F.sum("count").alias("trips"),
                F.min(sort_key).alias("low"),
                F.max(sort_key).alias("high"),
            )
        )

    def fragmentation(self, within: Collection[Partition] | None = None) -> DataFrame:
        """Return trip counts, file counts and clustering overlap metrics per partition.

        ``overlapping`` counts the files whose key range overlaps another's, and ``overlap`` is
        the number of files spanning a typical day. A shared boundary key is not an overlap.
        """
        window = Window.partitionBy(*self.table.partition_by).orderBy("low", "high")
        prev_max_key = F.max("high").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        has_overlap = (col("low") < prev_max_key) | (
            lead("low").over(window) < col("high")
        )
        overlap_depth = numbers.ratio(
            "sum(high.day - low.day)", "max(high.day) - min(low.day)"
        )
        return (
            self._file_ranges(within)
            .withColumn("overlaps", has_overlap)
            .groupBy(*self.table.partition_by)
            .agg(
                F.sum("trips").alias("trips"),
                count("*").alias("files"),
                count_if("overlaps").alias("overlapping"),
                overlap_depth.alias("overlap"),
            )
        )

    def recluster(
        self,
        max_overlap: float = 2.0,
        spare_files: int = 16,
        within: Collection[Partition] | None = None,
    ) -> set[Partition]:
        """Rewrite partitions where appends have caused high overlap or too many small files."""
        self.table.recover()
        too_many_files = f"files > {spare_files} + 4 * trips / {ROWS_PER_FILE}"
        fragmented = self.fragmentation(within).filter(
            f"overlap > {max_overlap} OR {too_many_files}"
        )
        partitions = self.table.partitions_of(fragmented)
        self.table.revise(partitions, self.arrange)
        return partitions

    def remove_overlaps(self) -> DataFrame:
        """Rewrite only the partitions with overlapping files, and return a monthly report.

        Each row has the month's total and overlapping file counts before and after, plus its
        trips and revenue. Reruns never lose or duplicate trips, even after an interruption.
        """

        def aggregate_by_month(partition_stats: DataFrame, suffix: str) -> DataFrame:
            sums = (
                F.sum(name).alias(f"{name}_{suffix}")
                for name in ("files", "overlapping")
            )
            return partition_stats.groupBy(*PICKUP_MONTH).agg(*sums)

        self.table.recover()
        stats_before = scratch.materialize(self.fragmentation())
        self.table.revise(
            self.table.partitions_of(stats_before.filter("overlapping > 0")),
            self.arrange,
        )
        totals = self.table.read().groupBy(*PICKUP_MONTH).agg(*_trip_and_revenue_aggs())
        return (
            aggregate_by_month(stats_before, "before")
            .withColumn("rewritten", col("overlapping_before") > 0)
            .join(aggregate_by_month(self.fragmentation(), "after"), list(PICKUP_MONTH))
            .join(totals, list(PICKUP_MONTH))
            .select(
                format_string("%04d-%02d", *PICKUP_MONTH).alias("year_month_key"), "*"
            )
            .drop(*PICKUP_MONTH)
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(*FACT_COLUMNS)

    def read_range(
        self, start_date: date, end_date: date, zone: int | None = None
    ) -> DataFrame:
        """Read trips in an inclusive pickup date range, optionally filtered by pickup ``zone``."""
        month_filter = expr("pickup_year * 100 + pickup_month").between(
            clock.to_date_key(start_date) // 100, clock.to_date_key(end_date) // 100
        )
        trips = self.table.read().filter(
            month_filter & pickup_filter(start_date, end_date, zone)
        )
        return trips.selectExpr(*FACT_COLUMNS)


def find_busiest_zone(fact: DataFrame) -> int | None:
    """Return the known zone with the most pickups (lowest key on ties), or ``None`` if none."""
    counts = filter_known_pickup_zones(fact).groupBy("pu_zone_sk").count()
    top_row = counts.orderBy(desc("count"), "pu_zone_sk").head()
    return None if top_row is None else top_row.pu_zone_sk


def aggregate_daily_zone_totals(fact: DataFrame) -> DataFrame:
    """Aggregate trip count and revenue by pickup date and known pickup zone."""
    return (
        filter_known_pickup_zones(fact)
        .groupBy(*CLUSTER_KEYS)
        .agg(*_trip_and_revenue_aggs())
    )


def _measure_scan(df: DataFrame) -> tuple[int, int, int, int]:
    """Run a filtered read; return the files, bytes and rows scanned, and the rows matched."""
    execution = df._jdf.queryExecution()
    rows_matched = execution.toRdd().count()
    scan_metrics = execution.executedPlan().collectLeaves().head().metrics()
    files_scanned, bytes_scanned, rows_scanned = (
        scan_metrics.apply(name).value()
        for name in ("numFiles", "filesSize", "numOutputRows")
    )
    return files_scanned, bytes_scanned, rows_scanned, rows_matched


def _time_query(df: DataFrame) -> float:
    start_time = time.perf_counter()
    aggregate_daily_zone_totals(df).write.format("noop").mode("overwrite").save()
    return time.perf_counter() - start_time


def compare_layouts(
    unclustered: DataFrame,
    clustered: ClusteredFact,
    start_date: date,
    end_date: date,
    zone: int | None,
    num_runs: int = 2,
) -> DataFrame:
    """Benchmark a date and zone query on both fact table layouts, returning one row for each.

    ``files_scanned`` and ``bytes_scanned`` are measured after partition pruning, and
    ``rows_scanned`` after row group and page skipping. ``seconds`` is the fastest of
    ``num_runs`` runs.
    """
    layouts = {
        "unclustered": (
            unclustered,
            unclustered.filter(pickup_filter(start_date, end_date, zone)),
        ),
        "clustered": (
            clustered.read(),
            clustered.read_range(start_date, end_date, zone),
        ),
    }
    report = [
        (
            layout,
            len(full_df._jdf.inputFiles()),
            *_measure_scan(filtered_df.select(*CLUSTER_KEYS, "total_amount")),
            min(_time_query(filtered_df) for _ in range(num_runs)),
        )
        for layout, (full_df, filtered_df) in layouts.items()
    ]
    return create_literal_df(
        unclustered.sparkSession,
        report,
        "layout STRING, files_stored BIGINT, files_scanned BIGINT, bytes_scanned BIGINT,"
        " rows_scanned BIGINT, rows_matched BIGINT, seconds DOUBLE",
    )
