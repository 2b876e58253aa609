"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame operations.

Each partition starts with a sorted run of its rows' digests. In each round of a binomial tree,
groups of ``fan_in`` partitions exchange and merge runs, keeping the preferred id for each entry.
Each slice of the digest space has its own root, which avoids a single-task bottleneck: after the
first round, a task holds at most ``fan_in`` entries per text, regardless of the duplicate count.

The merge runs twice. The first pass uses digests only. The second pass verifies rows that share a
digest by including their texts, and merges only byte-identical entries at each level. The other
texts are shuffled only if the set of shared digests is too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from hailstar.llm import documents
from hailstar.llm.skew import join_salted
from hailstar.operators.combine import as_lookup
from hailstar.sources import scratch

BROADCAST_BYTES = 64 << 20
_KEEP_AGGREGATES = {"smallest": F.min, "largest": F.max}


def sha256(text: Column) -> Column:
    return unhex(sha2(text, 256))


def plan_merge_tree(num_runs: int, fan_in: int) -> tuple[int, int]:
    """Return the minimum number of merge rounds and the smallest radix that achieves it."""
    num_rounds = next(rounds for rounds in count(1) if fan_in**rounds >= num_runs)
    return num_rounds, next(
        radix for radix in count(1) if radix**num_rounds >= num_runs
    )


def _write_sorted_runs(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize each partition as a run sorted by digest. Return the runs and their count."""
    runs = rows.sortWithinPartitions("digest").withColumn(
        "holder", spark_partition_id()
    )
    materialized, metrics = scratch.materialize_with_metrics(runs, last=F.max("holder"))
    return materialized, (metrics["last"] or 0) + 1


def _merge_runs(
    rows: DataFrame, num_runs: int, group_cols: Sequence[str], keep: str, fan_in: int
) -> DataFrame:
    """Materialize one row per ``group_cols`` value, with its ``keep_id`` and ``group_size``."""
    num_rounds, radix = plan_merge_tree(num_runs, fan_in)
    # Spark uses sort-based aggregation for structs, so each merge streams its input.
    id_struct = when(col("doc_id").isNotNull(), struct("doc_id"))
    entries = rows.withColumns({"best": id_struct, "group_size": lit(1)})
    for width in (radix**level for level in range(1, num_rounds + 1)):
        target_partition = expr(
            f"holder - holder % {width} + pmod(hash(digest), {width})"
        )
        entries = (
            entries.withColumn("holder", target_partition)
            .repartitionById(radix**num_rounds, "holder")
            .groupBy("holder", *group_cols)
            .agg(
                _KEEP_AGGREGATES[keep]("best").alias("best"),
                F.sum("group_size").alias("group_size"),
                F.min("text_hash").alias("text_hash"),
            )
        )
    keep_id = col("best.doc_id").alias("keep_id")
    return scratch.materialize(
        entries.select(*group_cols, "text_hash", keep_id, "group_size")
    )


def _find_duplicate_groups(
    docs: DataFrame, keep: str, fan_in: int, digest: Callable[[Column], Column]
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return singleton groups, candidate rows that share a digest, and their verified groups."""
    if keep not in _KEEP_AGGREGATES or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    text = documents.text_or_empty()
    rows = docs.select(
        "doc_id",
        *documents.key_columns(),
        digest(text).alias("digest"),
        text.alias("text"),
    ).drop("doc_key")
    digests = _merge_runs(
        *_write_sorted_runs(rows.drop("text")), ["digest"], keep, fan_in
    )

    duplicate_digests = digests.filter("group_size > 1").select("digest", "group_size")
    digest_lookup = as_lookup(duplicate_digests, BROADCAST_BYTES)
    candidates, num_runs = _write_sorted_runs(
        join_salted(rows, digest_lookup, ["digest"], "group_size", ["doc_id"]).drop(
            "group_size"
        )
    )
    verified_groups = _merge_runs(
        candidates, num_runs, ["digest", "text"], keep, fan_in
    )
    return digests.filter("group_size = 1"), candidates, verified_groups


def find_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    fan_in: int = 8,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, digest)`` for every row of ``docs``.

    Rows with identical texts form a group, and ``keep`` selects its smallest or largest id.
    Null text is treated as empty. Duplicate rows are each counted and get the same result. A null
    id is kept only if its group has no other id. Digest collisions slow the job but never merge
    different texts. Empty input returns no rows.
    """
    singletons, candidates, verified_groups = _find_duplicate_groups(
        docs, keep, fan_in, digest
    )
    # If there are no collisions, join on the digest alone to avoid shuffling the texts again.
    collisions = verified_groups.groupBy("digest").count().filter("count > 1")
    join_keys = ["digest"] if collisions.isEmpty() else ["digest", "text"]
    members = join_salted(
        candidates.select("doc_id", *join_keys),
        verified_groups.select(*join_keys, "keep_id", "group_size"),
        join_keys,
        "group_size",
        ["doc_id"],
    )
    columns = (
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "digest",
    )
    singletons = singletons.withColumn("doc_id", col("keep_id"))
    return singletons.selectExpr(*columns).union(members.selectExpr(*columns))


def drop_exact_duplicates(
    docs: DataFrame, keep: str = "smallest", fan_in: int = 8
) -> DataFrame:
    """Return one full row per ``find_exact_duplicates`` group, even if that row is duplicated."""
    singletons, _, verified_groups = _find_duplicate_groups(docs, keep, fan_in, sha256)
    groups = singletons.unionByName(verified_groups.drop("text"))
    return documents.select_one_per_key(
        docs, groups.withColumn("doc_key", documents.id_key("keep_id"))
    )
