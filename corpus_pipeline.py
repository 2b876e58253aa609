"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All stages
except the last filter ``documents`` without modifying rows. Null and empty texts are treated as
equal and clean, so one of them is retained. Duplicate rows are removed, rows with a null id get no
special handling, and empty input produces empty output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hailstar.llm import decontamination, exact_dedup, queries, simhash, toxicity
from hailstar.sources import scratch
from hailstar.sources.inputs import InputFolder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents below the toxicity threshold, using a model trained on the input labels."""
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.THRESHOLD
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs, queries.DEDUP_KEEP_POLICY)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the smallest id in each cluster."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain any item from the benchmark table."""
    return decontamination.drop_contaminated(
        docs, InputFolder(spark, sf_dir).table("benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence."""
    return queries.packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared scratch storage."""
    docs = InputFolder(spark, sf_dir).table("documents")
    for _, stage in STAGES:
        docs = scratch.materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir)
        )
    return docs
