"""Tests for salted joins, global ordering, connected components and training data sampling."""

from __future__ import annotations

import random
import zlib
from collections import Counter
from itertools import pairwise

from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from hailstar.llm import ordering, sampling
from hailstar.llm.components import connected_components
from hailstar.llm.skew import join_salted, with_group_aggregates
from hailstar.sources.literals import create_literal_df
from tests.compare import records
from tests.llm.corpus import documents, labels


def test_salted_join_keeps_all_rows_and_spreads_hot_key(
    spark, configure, as_on_a_cluster
):
    configure("spark.sql.shuffle.partitions", 16)
    df = spark.range(6000).selectExpr("id", "if(id % 2 = 0, 0, id) AS key")
    joined = join_salted(df, df.groupBy("key").count(), ["key"], "count", ["id"])
    actual = records(joined.select("id", "count", spark_partition_id()))
    assert sorted(row[:2] for row in actual) == [
        (n, 1 if n % 2 else 3000) for n in range(6000)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 1500


def test_group_aggregates_handle_hot_key_without_partition_skew(spark, as_on_a_cluster):
    df = spark.range(6000).selectExpr("id", "if(id % 4 = 1, id, 0) AS key")
    result = with_group_aggregates(df.union(df), ["key"], ["id"], last=F.max("id"))
    actual = records(result.select("id", "last", spark_partition_id()))
    assert sorted(row[:2] for row in actual) == [
        (n, n if n % 4 == 1 else 5999) for n in range(6000)
    ]
    assert max(Counter(row[2] for row in actual).values()) < 2000


def test_row_index_and_running_max_continue_across_blocks(
    spark, configure, as_on_a_cluster
):
    configure("spark.sql.shuffle.partitions", 20)
    df = ordering.with_row_index(
        spark.range(100).selectExpr("id * 37 % 100 AS value"), ["value"]
    )
    result = ordering.with_running_max(
        df, "mark", expr("if(value IN (3, 90), value, NULL)")
    )
    assert df.select("block").distinct().count() == 20 > len(df.inputFiles())
    assert sorted(records(result.select("value", "index", "mark"))) == [
        (n, n, 0 if n < 3 else 3 if n < 90 else 90) for n in range(100)
    ]


def test_connected_components_on_shuffled_chain_and_large_star(spark):
    chain = random.Random(1).sample(range(-6, 6), 12)
    star = [(500, leaf) for leaf in range(100, 400)]
    edges = create_literal_df(
        spark, [*pairwise(chain), *star, *star, (7, 7)], "a BIGINT, b BIGINT"
    )
    expected = dict.fromkeys(chain, -6) | dict.fromkeys([500, *range(100, 400)], 100)
    del expected[-6], expected[100]
    assert sorted(records(connected_components(edges))) == sorted(expected.items())


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [*range(-5, 20), None]
    docs = documents(spark, [(doc_id, "") for doc_id in ids])
    assert dict(records(docs.select("doc_id", sampling.in_fold(3, 1)))) == {
        doc_id: doc_id is not None and zlib.crc32(str(doc_id).encode()) % 3 == 1
        for doc_id in ids
    }


def test_sample_respects_limits_keeps_full_texts_and_ignores_partitioning(spark):
    rows = [(n, f"{n:03}" * 10) for n in range(300)]
    doc_labels = labels(
        spark, [*((n, int(n < 20)) for n in range(400)), (5, None), (None, 1)]
    )
    sample = sampling.sample_labelled_examples(
        documents(spark, rows, 5), doc_labels, 40, 10**6, balanced=True
    )
    assert len(sample) == 40 and sum(label for _, label in sample) >= 15
    assert all(
        text == text[:3] * 10 and label == (int(text[:3]) < 20)
        for text, label in sample
    )
    smaller_sample = sampling.sample_labelled_examples(
        documents(spark, rows * 2, 2), doc_labels, 40, 310, balanced=True
    )
    assert smaller_sample == sample[:10]
