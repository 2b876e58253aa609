"""Holdout fold assignment and size-bounded sampling of classifier training data."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    crc32,
    length,
    shiftrightunsigned,
    xxhash64,
)

from hailstar.llm.documents import text_bytes
from hailstar.operators.combine import as_lookup
from hailstar.sources import scratch


class Example(NamedTuple):
    text: bytes
    label: Any


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` falls in ``fold`` by CRC-32 of its string form; false for null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> list[Example]:
    """Sample up to ``max_rows`` full texts, totalling at most ``max_bytes``, with their labels.

    ``labels`` has columns ``(doc_id, label)``. Null ids and labels are skipped, and an id counts
    once per label. Sampling uses a hash of the id, so it doesn't depend on partitioning.
    ``balanced`` samples roughly the same number of rows per label, where enough are available.
    """
    valid_labels = (
        labels.select("doc_id", "label")
        .dropna()
        .distinct()
        .join(docs, "doc_id", "left_semi")
    )
    sample_key = shiftrightunsigned(xxhash64("doc_id"), 11).cast("double")
    if balanced:
        valid_labels = scratch.materialize(valid_labels)
        valid_labels = valid_labels.join(
            as_lookup(valid_labels.groupBy("label").count()), "label"
        )
        sample_key *= col("count")
    order_by = ["draw", "doc_id", "label"]
    sampled = (
        valid_labels.withColumn("draw", sample_key)
        .select(order_by)
        .orderBy(order_by)
        .limit(max_rows)
    )
    texts = scratch.materialize(
        docs.select("doc_id", text_bytes().alias("text"))
        .join(broadcast(sampled), "doc_id")
        .groupBy(order_by)
        .agg(F.min("text").alias("text"))
        .withColumn("size", length("text"))
    )

    remaining_bytes, excluded_ids = max_bytes, []
    for _, doc_id, _, size in sorted(texts.select(*order_by, "size").collect()):
        if size <= remaining_bytes:
            remaining_bytes -= size
        else:
            excluded_ids.append(doc_id)
    rows = (
        texts.filter(~col("doc_id").isin(excluded_ids))
        .select(*order_by, "text")
        .collect()
    )
    return [Example(bytes(row.text), row.label) for row in sorted(rows)]
