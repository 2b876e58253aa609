"""Versioned fact table for reproducing previously published figures."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lead, lit, sequence

from hailstar.functions import clock, numbers
from hailstar.gold.clustering import CLUSTER_KEYS
from hailstar.gold.fact import FACT_COLUMNS, build_fact
from hailstar.months import SOURCE_MONTH
from hailstar.services import Service
from hailstar.silver.trips import Feeds, unify_trips
from hailstar.sources import files, scratch
from hailstar.sources.literals import create_literal_df
from hailstar.sources.table import Partition, Table, partition_filter

_FILE_KEY = ("service_type_sk", *SOURCE_MONTH)
_REVISION_KEY = (*_FILE_KEY, "issue")

# Later revisions have timestamp labels, e.g. 20250301T120000.000000, which sort after this one.
_ORIGINAL_REVISION = "0-original"
_VERSION_LOG_SCHEMA = "version INT, as_of TIMESTAMP_NTZ"


class FactHistory:
    """A fact table with one immutable partition per revision (``issue``) of each monthly file.

    A snapshot is a set of partitions, so adding a revision copies no existing data. A commit log
    lists the fully written revisions, and only those are visible to readers.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.table = Table(spark, path, _REVISION_KEY, sort_by=CLUSTER_KEYS)
        self._log = files.join(path, "_issues.json")

    def start(self, bronze: Feeds, zones: DataFrame) -> None:
        """Initialize the history from the original files, unless it already exists."""
        label = lit(_ORIGINAL_REVISION)
        originals = {
            service: df.withColumn("issue", label) for service, df in bronze.items()
        }
        self.table.seed(lambda: self._fact(originals, zones))

    def add_issues(
        self, service: Service, revisions: DataFrame, zones: DataFrame
    ) -> None:
        """Write and commit new revisions, including those with no valid trips."""
        # Avoid ``date_format``, which would convert the value through the session time zone.
        compact_ts = "translate(CAST(issued_at AS STRING), ' -:', 'T')"
        label = f"rpad(IF(contains({compact_ts}, '.'), {compact_ts}, {compact_ts} || '.'), 22, '0')"
        labelled = revisions.withColumn("issue", expr(label))
        with_service = labelled.withColumn("service_type_sk", lit(service.name))
        committed = self._issues()
        if pending := self.table.partitions_of(with_service) - set(committed):
            trips = labelled.filter(
                partition_filter(
                    _REVISION_KEY[1:], {revision[1:] for revision in pending}
                )
            )
            self.table.replace_partitions(self._fact({service: trips}, zones))
            files.write_json_atomic(
                self.spark, self._log, sorted([*committed, *pending])
            )

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Read the fact table snapshot as of ``timestamp``, pruning all other partitions."""
        published = (
            revision
            for revision in self._issues()
            if _parse_revision_time(revision) <= timestamp
        )
        latest_by_file = {revision[:-1]: revision for revision in published}
        is_unrevised = (col("issue") == _ORIGINAL_REVISION) & ~partition_filter(
            _FILE_KEY, latest_by_file
        )
        in_snapshot = is_unrevised | partition_filter(
            _REVISION_KEY, latest_by_file.values()
        )
        return self.table.read().filter(in_snapshot).select(*FACT_COLUMNS)

    def restatements(self) -> DataFrame:
        """Return trips and revenue per pickup month and version, with version-to-version deltas.

        Version 0 is the original, and each distinct revision timestamp starts a new version. A
        revision's totals are added when it is published and subtracted when it is superseded, so
        each trip is read only once.
        """
        revisions = self._issues()
        timestamps = [None, *sorted(set(map(_parse_revision_time, revisions)))]
        version_by_time = {
            timestamp: version for version, timestamp in enumerate(timestamps)
        }
        originals = {(*revision[:-1], _ORIGINAL_REVISION, 0) for revision in revisions}
        validity_ranges = create_literal_df(
            self.spark,
            [
                *originals,
                *(
                    (*revision, version_by_time[_parse_revision_time(revision)])
                    for revision in revisions
                ),
            ],
            "service_type_sk STRING, source_year INT, source_month INT, issue STRING, enters INT",
        ).withColumn(
            "leaves",
            lead("enters").over(Window.partitionBy(*_FILE_KEY).orderBy("enters")),
        )
        deltas = scratch.materialize(
            self.table.read()
            .groupBy(
                *_REVISION_KEY,
                clock.month_number_from_key("pickup_date_sk").alias("month"),
            )
            .agg(count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
            .join(validity_ranges, list(_REVISION_KEY), "left")
            .filter(f"enters IS NOT NULL OR issue = '{_ORIGINAL_REVISION}'")
            .selectExpr(
                "month",
                """stack(2, coalesce(enters, 0), trips, revenue, leaves, -trips, -revenue)
                   AS (version, trips, revenue)""",
            )
            .filter("version IS NOT NULL")
        )
        all_versions = explode(sequence(lit(0), lit(len(timestamps) - 1)))
        month_version_grid = (
            deltas.select("month").distinct().withColumn("version", all_versions)
        )
        cumulative_window = "OVER (PARTITION BY month ORDER BY version)"
        return (
            deltas.unionByName(month_version_grid, allowMissingColumns=True)
            .groupBy("version", "month")
            .agg(
                expr("coalesce(sum(trips), 0) AS trips"),
                numbers.sum_amounts("revenue").alias("revenue"),
            )
            .join(
                create_literal_df(
                    self.spark, enumerate(timestamps), _VERSION_LOG_SCHEMA
                ),
                "version",
            )
            .select(
                "version",
                "as_of",
                clock.month_label("month").alias("year_month_key"),
                expr(f"sum(trips) {cumulative_window} AS total_trips"),
                expr(
                    f"CAST(sum(revenue) {cumulative_window} AS DECIMAL(28, 2)) AS total_revenue"
                ),
                expr("IF(version > 0, trips, NULL) AS trips_change"),
                expr("IF(version > 0, revenue, NULL) AS revenue_change"),
            )
        )

    def _issues(self) -> list[Partition]:
        """Return the committed revisions, sorted by source file and then by timestamp."""
        return [
            tuple(revision) for revision in files.read_json(self.spark, self._log) or ()
        ]

    def _fact(self, labelled_feeds: Feeds, zones: DataFrame) -> DataFrame:
        extra_cols = _REVISION_KEY[1:]
        return self.table.gather(
            build_fact(unify_trips(labelled_feeds, extra_cols), zones, extra_cols)
        )


def _parse_revision_time(issue: Partition) -> datetime:
    return datetime.fromisoformat(issue[-1])
