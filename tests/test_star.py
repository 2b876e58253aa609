from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql.functions import spark_partition_id

from hailstar.dataset import Dataset
from hailstar.gold.clustering import (
    ClusteredFact,
    find_busiest_zone,
    pickup_filter,
    with_pickup_month,
)
from hailstar.gold.dimensions import (
    TRIP_DIMENSIONS,
    date_dimension,
    key_usage,
    vendor_dimension,
)
from hailstar.gold.queries import clustering_benefit_report
from hailstar.gold.star import Star
from hailstar.operators.layout import tasks_for
from hailstar.quality.keys import check_relationships
from tests.compare import assert_files_sorted, assert_same_table, records
from tests.rows import (
    NOON,
    UNLISTED_ZONE_ID,
    parse_timestamp,
    data_files,
    make_fact_and_zones,
    make_trip,
)


def test_durations_truncate_timestamps_to_seconds_and_ignore_dst(spark):
    fact, _ = make_fact_and_zones(
        spark,
        [
            make_trip("2024-03-05 00:00:00.9", seconds=0.2),
            make_trip("2024-03-10 02:30", dropoff=parse_timestamp("2024-03-10 03:10")),
            make_trip("2024-11-03 00:50", dropoff=parse_timestamp("2024-11-03 02:10")),
            make_trip(seconds=-90),
        ],
    )
    assert records(fact.select("pickup_time_sk", "trip_duration_seconds")) == [
        (0, 1),
        (2, 2400),
        (0, 4800),
        (12, -90),
    ]


def test_unmatched_location_has_null_zone_key(spark):
    fact, _ = make_fact_and_zones(
        spark, [make_trip(pulocationid=UNLISTED_ZONE_ID, passenger_count=3)]
    )
    columns = ["pu_zone_sk", "do_zone_sk", "service_type_sk", "passenger_count"]
    assert records(fact.select(columns)) == [(None, 4, "yellow", 3)]


def test_date_dimension_contains_only_pickup_and_dropoff_dates(spark):
    fact, _ = make_fact_and_zones(
        spark, [make_trip("2023-12-31 23:50", seconds=2 * 86400)]
    )
    assert records(date_dimension(fact)) == [
        (date(2023, 12, 31), 20231231, 2023, 12, "2023-12", 31, "Sun", 7),
        (date(2024, 1, 2), 20240102, 2024, 1, "2024-01", 2, "Tue", 2),
    ]


def test_conflicting_vendor_names_do_not_cause_join_fanout(spark):
    fact, zones = make_fact_and_zones(
        spark, [make_trip(vendorid=7)], [make_trip(vendorid=7)]
    )
    denormalized = Star.around(fact, zones).flatten()
    assert records(denormalized.select("vendor_description")) == [
        ("Helix",),
        ("Helix",),
    ]
    assert records(vendor_dimension(fact.filter("service_type_sk = 'green'"))) == [
        (7, "Other")
    ]


def test_dimensions_from_key_usage_match_dimensions_from_trip_keys(spark, odd_tables):
    keys = Dataset(spark, odd_tables).trip_keys
    for build_dimension in TRIP_DIMENSIONS.values():
        assert_same_table(build_dimension(key_usage(keys)), build_dimension(keys))


def test_relationship_checks_detect_orphans_and_duplicate_keys(spark):
    fact, zones = make_fact_and_zones(
        spark, [make_trip(), make_trip(), make_trip(pulocationid=2, vendorid=2)]
    )
    valid_dims = Star.around(fact, zones).dimensions
    invalid_dims = {
        "dim_vendor": valid_dims["dim_vendor"].filter("vendor_sk = 2"),
        "dim_zones": zones.union(zones.filter("zone_sk = 1")),
    }
    results = {
        row[0]: row[2:]
        for row in records(check_relationships(Star(fact, valid_dims | invalid_dims)))
    }
    assert results["vendor_sk"] == (0, 2, 1, 0, 0)
    assert results["pu_zone_sk"] == (0, 0, 3, 1, 4)
    assert results["trip_type_sk"] == (3, 0, 0, 0, 0)


def test_clustered_fact_is_sorted_and_prunes_month_partitions(spark, tmp_path):
    trips = [
        make_trip(NOON + timedelta(days=day * 37 % 90), pulocationid=1 + day % 4)
        for day in range(300)
    ]
    fact, _ = make_fact_and_zones(spark, trips)
    clustered = ClusteredFact(spark, str(tmp_path)).write(fact)
    assert_files_sorted(tmp_path)

    # Corrupt all other month partitions to verify that the read doesn't open them.
    for path in data_files(tmp_path):
        if "pickup_month=4" not in path.parts:
            (tmp_path / path).write_bytes(b"damaged")
    filter_args = date(2024, 4, 3), date(2024, 4, 30), 2
    assert_same_table(
        clustered.read_range(*filter_args), fact.filter(pickup_filter(*filter_args))
    )


def test_recluster_rewrites_only_fragmented_partitions(spark, tmp_path):
    march, _ = make_fact_and_zones(
        spark, [make_trip(NOON + timedelta(days=day)) for day in range(25)]
    )
    april, _ = make_fact_and_zones(
        spark, [make_trip("2024-04-01"), make_trip("2024-04-30")]
    )
    clustered = ClusteredFact(spark, str(tmp_path)).write(april)
    for _ in range(5):
        clustered.append(march)
    trips = clustered.read().toArrow()
    files_before = data_files(tmp_path / "pickup_year=2024")

    assert clustered.recluster(spare_files=100) == {(2024, 3)}

    assert_same_table(clustered.read(), trips)
    assert all(row.overlap <= 1 for row in clustered.fragmentation().collect())
    unchanged_files = files_before & data_files(tmp_path / "pickup_year=2024")
    assert {path.parts[0] for path in unchanged_files} == {"pickup_month=4"}
    assert clustered.recluster() == set()


def test_file_key_ranges_overlap_only_if_each_starts_before_the_other_ends(
    spark, tmp_path
):
    clustered = ClusteredFact(spark, str(tmp_path))
    ranges_by_month = {
        "03": [(1, 2), (2, 2), (2, 99)],
        "04": [(1, 99), (4, 4), (99, 99)],
    }
    for month, ranges in ranges_by_month.items():
        for zones in ranges:
            trips = [make_trip(f"2024-{month}-01", pulocationid=zone) for zone in zones]
            clustered.table.append(
                with_pickup_month(make_fact_and_zones(spark, trips)[0]).coalesce(1)
            )
    march_files = data_files(tmp_path / "pickup_year=2024/pickup_month=3")

    assert sorted(records(clustered.remove_overlaps().drop("files_after"))) == [
        ("2024-03", 3, 0, False, 0, 6, 99),
        ("2024-04", 3, 2, True, 0, 6, 99),
    ]
    assert data_files(tmp_path / "pickup_year=2024/pickup_month=3") == march_files
    assert clustered.remove_overlaps().filter("rewritten").isEmpty()


def test_task_count_scales_with_input_beyond_shuffle_partitions(spark):
    assert tasks_for(spark.range(2**40)) == 2**18


def test_large_fact_is_sorted_with_at_most_8_mb_of_stored_data_per_task(
    spark, tmp_path
):
    one_gb_fact = spark.range(2**27).selectExpr(
        "int(id) AS pickup_date_sk", "id AS pu_zone_sk"
    )
    sorted_fact = ClusteredFact(spark, str(tmp_path)).arrange(one_gb_fact)
    shuffle = sorted_fact._jdf.queryExecution().analyzed().child()
    assert shuffle.numPartitions() == 1024 // 8


def test_revised_partition_stays_sorted(spark, configure, tmp_path):
    configure("spark.sql.files.minPartitionNum", 1)
    fact, _ = make_fact_and_zones(
        spark, [make_trip(NOON + timedelta(hours=hour)) for hour in range(500)]
    )
    clustered = ClusteredFact(spark, str(tmp_path)).write(fact)
    clustered.table.revise([(2024, 3)], clustered.arrange)
    assert_files_sorted(tmp_path)


def test_skewed_clustering_key_is_spread_across_tasks(spark, tmp_path):
    fact, _ = make_fact_and_zones(spark, [make_trip()] * 400)
    sorted_fact = ClusteredFact(spark, str(tmp_path)).arrange(fact.repartition(8))
    assert (
        max(
            size
            for _, size in sorted_fact.groupBy(spark_partition_id()).count().collect()
        )
        < 200
    )


def test_small_fact_is_not_overpartitioned_when_shuffle_partitions_is_high(
    spark, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", 2000)
    fact, _ = make_fact_and_zones(
        spark, [make_trip(NOON + timedelta(days=day)) for day in range(500)]
    )
    sorted_fact = ClusteredFact(spark, str(tmp_path)).arrange(fact)
    assert sorted_fact.rdd.getNumPartitions() <= spark.sparkContext.defaultParallelism


def test_busiest_zone_ties_are_broken_by_lowest_key(spark):
    fact, _ = make_fact_and_zones(
        spark, [make_trip(pulocationid=zone) for zone in (4, 2, 99, 99)]
    )
    assert find_busiest_zone(fact) == 2
    assert find_busiest_zone(fact.limit(0)) is None


def test_clustering_scans_less_data_for_same_match_count(spark, small_tables):
    before, after = clustering_benefit_report(spark, small_tables).collect()
    assert (before.layout, after.layout) == ("unclustered", "clustered")
    assert before.rows_matched == after.rows_matched > 0
    assert after.rows_scanned < before.rows_scanned / 2
    assert after.bytes_scanned < before.bytes_scanned
    assert after.files_scanned < after.files_stored / 10
