"""Streaming append jobs: bronze ingestion, fact table loading and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, substring_index, xxhash64
from pyspark.sql.streaming import StreamingQuery

from hailstar.bronze.backfill import ingest_new_files
from hailstar.bronze.store import BronzeStore
from hailstar.functions import clock
from hailstar.gold.clustering import PICKUP_MONTH, ClusteredFact, with_pickup_month
from hailstar.gold.fact import build_fact
from hailstar.operators.combine import as_lookup
from hailstar.services import Service
from hailstar.silver.trips import Feeds, unify_trips
from hailstar.sources import files, scratch
from hailstar.sources.inputs import MAX_BATCH_BYTES
from hailstar.sources.monthly_files import MonthlyFile, name_prefix
from hailstar.sources.table import Partition, Table
from hailstar.streaming.job import StreamTarget, reused
from hailstar.tuning import limit_codegen_method_size

_LISTING_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)


def ingest_files(
    service: Service,
    landing_dir: str,
    target: StreamTarget,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Ingest each of a service's files arriving in ``landing_dir`` into bronze, exactly once.

    The stream contains only file names. Rows are loaded with the backfill logic, so files with
    schema drift are converted, and corrupt files are logged and left for a later resume.
    """
    bronze = BronzeStore(target.spark, target.folder)
    file_names_df = (
        target.spark.readStream.schema(_LISTING_SCHEMA)
        .option("pathGlobFilter", f"{name_prefix(service)}*.parquet")
        .option("maxBytesPerTrigger", max_batch_bytes)
        .load(landing_dir, "binaryFile")
        .select(substring_index("path", "/", -1))
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed = (
            MonthlyFile.named(name, service, landing_dir)
            for (name,) in sorted(batch_df.collect())
        )
        ingest_new_files(bronze, service, [file for file in parsed if file])

    return target.start(file_names_df, f"bronze_{service.name}", process_batch)


def streamed_fact(target: StreamTarget) -> ClusteredFact:
    return ClusteredFact(target.spark, target.path("streamed_fact"))


def append_to_fact(
    feeds: Feeds, zones_df: DataFrame, target: StreamTarget, recluster_every: int = 50
) -> StreamingQuery:
    """Clean incoming trips, assign keys and append to the fact table, reclustering periodically.

    Each batch records its month partitions before writing and tags its rows with the batch ID. A
    replay deletes the previous attempt's rows from only those partitions, and reclustering
    considers only the partitions recorded since it last ran.
    """
    spark, fact = target.spark, streamed_fact(target)

    def get_marker_path(batch_id: int) -> str:
        return files.join(fact.table.path, "_batches", f"{batch_id}.json")

    def read_batch_months(*batch_ids: int) -> set[Partition]:
        months_per_batch = (
            files.read_json(spark, get_marker_path(batch_id)) or ()
            for batch_id in batch_ids
        )
        return {tuple(month) for months in months_per_batch for month in months}

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if (rollback_months := read_batch_months(batch_id)) and fact.table.exists():
            fact.table.recover()
            is_other_batch = col("batch_id") != batch_id
            fact.table.revise(
                rollback_months, lambda df: fact.arrange(df.filter(is_other_batch))
            )
        months = fact.table.partitions_of(with_pickup_month(batch_df))
        files.write_json(spark, get_marker_path(batch_id), sorted(months))
        fact.append(batch_df.withColumn("batch_id", lit(batch_id).cast("bigint")))
        if (batch_id + 1) % recluster_every == 0:
            fact.recluster(
                within=read_batch_months(
                    *range(batch_id + 1 - recluster_every, batch_id + 1)
                )
            )

    with limit_codegen_method_size(spark):
        return target.start(
            build_fact(unify_trips(feeds), zones_df), "streamed_fact", process_batch
        )


def _deduplicated_table(service: Service, target: StreamTarget) -> Table:
    path = target.path(f"distinct_{service.name}")
    return Table(target.spark, path, PICKUP_MONTH, sort_by=("pickup_date_sk",))


def _read_matching_days(table: Table, df: DataFrame) -> DataFrame:
    """Read stored records for the pickup dates in ``df``, skipping other dates' Parquet pages."""
    days = df.select(*PICKUP_MONTH, "pickup_date_sk").distinct().collect()
    months_df = table.read({day[:2] for day in days})
    return months_df.filter(
        col("pickup_date_sk").isin([day.pickup_date_sk for day in days])
    )


def deduplicate_stream(
    raw_df: DataFrame, service: Service, target: StreamTarget
) -> StreamingQuery:
    """Store the first occurrence of each record and drop duplicates, however late they arrive.

    Records are stored by pickup date with a record hash. Each batch reads only the hashes for its
    pickup dates, and full records only for dates with a hash match. When an interrupted batch is
    replayed, the rows it already wrote are dropped as duplicates.
    """
    table = _deduplicated_table(service, target)
    record = struct(*service.schema.names)
    index_columns = {
        "pickup_date_sk": coalesce(clock.date_key(service.pickup_column), lit(0)),
        "record_hash": xxhash64(record),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = with_pickup_month(batch_df.distinct().withColumns(index_columns))
        if not table.exists():
            table.append(table.gather(incoming_df))
            return
        with reused(incoming_df), scratch.workspace(target.spark):
            stored_index_df = _read_matching_days(table, incoming_df).select(
                *PICKUP_MONTH, *index_columns
            )
            matches_df = as_lookup(
                stored_index_df.join(incoming_df, list(index_columns), "left_semi")
            )
            candidates_df = _read_matching_days(table, matches_df).join(
                matches_df, list(index_columns), "left_semi"
            )
            seen_df = candidates_df.select(record.alias("seen"))
            table.append(
                table.gather(
                    incoming_df.join(seen_df, record == col("seen"), "left_anti")
                )
            )

    return target.start(
        raw_df.select(service.schema.names), f"distinct_{service.name}", process_batch
    )


def read_deduplicated(service: Service, target: StreamTarget) -> DataFrame:
    return _deduplicated_table(service, target).read().select(service.schema.names)
