"""Streaming jobs that process whole monthly files: month-end close and file replacement."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when, year
from pyspark.sql.streaming import StreamingQuery

from hailstar.functions import clock, numbers
from hailstar.months import Month
from hailstar.operators.combine import sum_by_keys
from hailstar.services import Service
from hailstar.silver import validity
from hailstar.silver.trips import clean_trips, standardize
from hailstar.sources import files
from hailstar.sources.inputs import FILE_MONTH
from hailstar.sources.table import Table
from hailstar.streaming.job import StreamTarget, merge_into


def _standardize_with_validity(
    raw: DataFrame, service: Service, *extra_cols: str
) -> DataFrame:
    """Convert all raw rows to the silver schema, with a null ``valid_pickup`` for invalid rows.

    A file with only invalid rows still closes earlier months and supersedes earlier versions.
    """
    valid_pickup = when(validity.is_valid(service.limits), col("pickup_datetime"))
    aligned = validity.align_columns(raw, service).withColumn(
        "valid_pickup", valid_pickup
    )
    return standardize(
        aligned, [service], keep=["valid_pickup", *FILE_MONTH, *extra_cols]
    )


class ClosedMonthError(ValueError):
    """Raised when an out-of-order file contains trips that would change published totals."""


class MonthlyLedger:
    """Tracks a service's monthly totals and closes each pickup month after its grace period.

    Files must arrive in month order. Closing is driven only by file months, never by trip
    timestamps. ``ledger`` stores per-batch totals, ``published`` stores each closed month's totals
    (written once), and ``late_trips`` stores trips that arrived after the grace period. All three
    are partitioned by batch, so a replay overwrites its own partitions. A batch that would change a
    closed month is rejected before any write, so published totals are never partial.
    """

    def __init__(
        self, service: Service, target: StreamTarget, grace_months: int = 1
    ) -> None:
        self.service = service
        self.target = target
        self.grace_months = grace_months
        self.ledger = target.table(f"{service.name}_month_ledger", "batch_id")
        self.published = target.table(f"{service.name}_closed_months", "batch_id")
        self.late_trips = target.table(f"{service.name}_late_trips", "batch_id")

    def follow(self, raw: DataFrame) -> StreamingQuery:
        return self.target.start(
            raw, f"{self.service.name}_month_books", self._apply_batch
        )

    def read(self) -> DataFrame:
        """Return booked and late trip counts and revenue per pickup month, with a closed flag."""
        ledger = self.ledger.read()
        latest_file_month = ledger.select(F.max("newest_file")).scalar()
        return (
            ledger.filter("month IS NOT NULL")
            .groupBy(clock.month_label("month").alias("year_month_key"), "month")
            .agg(
                expr("sum(IF(late, 0, trips)) AS booked_trips"),
                numbers.sum_amounts("IF(late, 0, revenue)").alias("booked_revenue"),
                expr("sum(IF(late, trips, 0)) AS late_trips"),
                numbers.sum_amounts("IF(late, revenue, 0)").alias("late_revenue"),
            )
            .withColumn("closed", col("month") + self.grace_months < latest_file_month)
            .drop("month")
        )

    def _refuse_closed_months(self, booked_trips: DataFrame, batch_id: int) -> None:
        prior_batches = self.ledger.read().filter(f"batch_id < {batch_id}")
        cutoff_month = (
            clock.month_number_from_timestamp("pickup_datetime_utc") + self.grace_months
        )
        violations = booked_trips.filter(
            cutoff_month < prior_batches.select(F.max("newest_file")).scalar()
        )
        if (file_month := violations.select(*FILE_MONTH).head()) is not None:
            raise ClosedMonthError(
                f"The file of {Month(*file_month)} has trips of a closed month"
            )

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        def write_batch_partition(table: Table, df: DataFrame) -> None:
            table.replace_partitions(
                table.gather(df.withColumn("batch_id", lit(batch_id)))
            )

        file_month = clock.month_number(*FILE_MONTH)
        is_late = (
            file_month - clock.month_number_from_timestamp("pickup_datetime_utc")
            > self.grace_months
        )
        trips = clean_trips(batch, self.service, keep=FILE_MONTH)
        if batch_id > 0:
            self._refuse_closed_months(trips.filter(~is_late), batch_id)
        write_batch_partition(self.late_trips, trips.filter(is_late))
        write_batch_partition(
            self.ledger,
            _standardize_with_validity(batch, self.service)
            .groupBy(
                clock.month_number_from_timestamp("valid_pickup").alias("month"),
                is_late.alias("late"),
            )
            .agg(
                count("*").alias("trips"),
                F.sum("total_amount").alias("revenue"),
                F.max(file_month).alias("newest_file"),
            ),
        )
        months_to_publish = self.read().filter("closed")
        if batch_id > 0:
            already_published = self.published.read().filter(f"batch_id < {batch_id}")
            months_to_publish = months_to_publish.join(
                already_published, "year_month_key", "left_anti"
            )
        write_batch_partition(
            self.published,
            months_to_publish.select(
                "year_month_key", "booked_trips", "booked_revenue"
            ),
        )


class DailyTotals:
    """Tracks a service's trips and revenue per pickup day, using the latest version of each file.

    ``contributions`` stores the daily totals of each file's current version, so they can be
    retracted when a newer version arrives. A version may span batches; older versions are ignored.
    """

    _ISSUE_DAY = (*FILE_MONTH, "issued_at", "trip_date")

    def __init__(self, service: Service, target: StreamTarget) -> None:
        self.service = service
        self.target = target
        self.contributions = target.table(f"{service.name}_file_days", "file_year")
        self.totals = target.table(f"{service.name}_daily_totals", "year")

    def follow(self, originals: DataFrame, reissues: DataFrame) -> StreamingQuery:
        """Start streaming ``reissues``, seeding the totals from ``originals`` on the first run."""
        spark = self.target.spark
        seed_marker_path = files.join(self.contributions.path, "_seeded")
        if not files.exists(spark, seed_marker_path):
            initial_versions = originals.withColumn(
                "issued_at", lit(None).cast("timestamp_ntz")
            )
            self.contributions.overwrite(
                self.contributions.gather(self._by_day(initial_versions))
            )
            self._publish()
            files.write_json(spark, seed_marker_path, {})
        return self.target.start(
            reissues, f"{self.service.name}_daily_totals", self._apply_batch
        )

    def read(self) -> DataFrame:
        return self.totals.read().drop("year")

    def _by_day(self, raw: DataFrame) -> DataFrame:
        return (
            _standardize_with_validity(raw, self.service, "issued_at")
            .withColumn("trip_date", col("valid_pickup").cast("date"))
            .groupBy(*self._ISSUE_DAY)
            .agg(
                count("*").alias("total_trips"),
                F.sum("total_amount").alias("total_revenue"),
            )
        )

    def _keep_newest(self, contributions: DataFrame) -> DataFrame:
        latest_issued_at = F.max("issued_at").over(Window.partitionBy(*FILE_MONTH))
        current = contributions.withColumn("newest", latest_issued_at).filter(
            "issued_at <=> newest"
        )
        return sum_by_keys(self._ISSUE_DAY)(current.drop("newest"))

    def _apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        merge_into(self.contributions, batch_id, self._by_day(batch), self._keep_newest)
        self._publish()

    def _publish(self) -> None:
        contributions = self.contributions.read().filter("trip_date IS NOT NULL")
        totals = sum_by_keys(["trip_date"])(
            contributions.select("trip_date", "total_trips", "total_revenue")
        )
        existing_partitions = (
            self.totals.partitions_of(self.totals.read())
            if self.totals.exists()
            else ()
        )
        totals_with_year = totals.withColumn("year", year("trip_date"))
        self.totals.replace_partitions(
            self.totals.gather(totals_with_year), covering=existing_partitions
        )
