"""Near-duplicate detection using SimHash fingerprints and BK-tree search.

Fingerprints are deduplicated, then sharded by bit groups so that any two within the Hamming radius
share a shard. Each shard is indexed by BK-trees of bounded size.
Large shards are partitioned into cells, and only the trees of neighbouring cells are searched.
The trees are broadcast if their measured size is within the threshold, and shuffled otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    length,
    lit,
    nullif,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hailstar.llm import bk_tree, documents, ordering, tasks
from hailstar.llm.components import connected_components
from hailstar.llm.documents import KEY
from hailstar.llm.skew import join_salted, with_group_aggregates
from hailstar.operators.layout import tasks_for
from hailstar.sources import scratch

BITS = 64
HASH_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_BYTES_PER_TREE_ROW = 96
_PLACE = ["shard", "cell", "part"]
_RANK = "struct(parts, cell, part)"


def _to_signed(value: int) -> int:
    return value - (value >> (BITS - 1) << BITS)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed integer: the bits set in over half the XXH64 shingle hashes.

    The text is split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle
    counts as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    num_shingles = len(words) - width + 1
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, num_shingles, _SHINGLES_PER_BATCH):
        shifted_words = (
            words[i : i + _SHINGLES_PER_BATCH] for i in range(start, start + width)
        )
        hashes = map(
            xxh64_intdigest, map(b" ".join, zip(*shifted_words)), repeat(HASH_SEED)
        )
        bits = np.unpackbits(np.fromiter(hashes, "<u8").view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > num_shingles).view("<i8")[0])


def shard_masks(radius: int) -> list[int]:
    """Return bit masks such that fingerprints within ``radius`` bits match under at least one.

    Bits are assigned round-robin to ``radius + 2`` groups, so at least two groups must be equal.
    """
    num_groups = radius + 2
    groups = [
        sum(1 << bit for bit in range(i, BITS, num_groups)) for i in range(num_groups)
    ]
    return [_to_signed(left | right) for left, right in combinations(groups, 2)]


def _build(*row: Any) -> Iterator[tuple]:
    *group_key, fingerprints = row
    yield *group_key, bk_tree.build(
        sorted({value % (1 << BITS) for value in fingerprints})
    )


def _assign_cells(fingerprints: DataFrame, radius: int, tree_size: int) -> DataFrame:
    """Materialize each fingerprint's ``shard`` and ``cell`` assignments, skipping singleton shards.

    The bits outside the shard mask are assigned round-robin to ``width`` groups, enough for about
    one tree per cell. The group parities form the cell id. Each differing bit flips one parity, so
    the Hamming distance between two fingerprints is an upper bound on that between their cell ids.
    """
    masks = shard_masks(radius)
    shards = (
        xxhash64(
            lit(mask_index), col("fingerprint").bitwiseAND(lit(mask).cast("bigint"))
        )
        for mask_index, mask in enumerate(masks)
    )
    sharded_df = fingerprints.select(
        "fingerprint", posexplode(array(*shards)).alias("mask", "shard")
    )
    unmasked = (
        ", ".join(str(bit) for bit in range(BITS) if not mask >> bit & 1)
        for mask in masks
    )
    cell_sql = f"""aggregate(
        transform(
            array({", ".join(f"array({bits})" for bits in unmasked)})[mask],
            (bit, place) -> shiftleft(bigint(getbit(fingerprint, bit)), place % width)),
        0L, (cell, flip) -> cell ^ flip)"""
    return ordering.materialize_compacted(
        with_group_aggregates(sharded_df, ["shard"], ["fingerprint"], count=count("*"))
        .filter("count > 1")
        .withColumn("width", expr(f"int(greatest(ceil(log2(count / {tree_size})), 0))"))
        .selectExpr(
            "fingerprint", "shard", "width", f"if(width = 0, 0L, {cell_sql}) AS cell"
        )
    )


def build_shard_trees(
    fingerprints: DataFrame, radius: int, tree_size: int
) -> DataFrame:
    """Build one ``tree`` per cell, or one per ``part`` for cells larger than ``tree_size``."""
    cells = _assign_cells(fingerprints, radius, tree_size)
    parts = (
        with_group_aggregates(
            cells, ["shard", "cell"], ["fingerprint"], count=count("*")
        )
        .withColumn("parts", ceil(col("count") / tree_size))
        .withColumn("part", pmod(xxhash64("fingerprint"), "parts"))
        .groupBy(*_PLACE, "width", "parts")
        .agg(collect_list("fingerprint"))
    )
    schema = (
        "shard BIGINT, cell BIGINT, part BIGINT, width INT, parts BIGINT, tree BINARY"
    )
    return tasks.flat_map_rows(parts, _build, schema)


def route_tree_queries(trees: DataFrame, radius: int) -> DataFrame:
    """Route each tree's fingerprints, as ``queries``, to the trees of cells within ``radius``.

    ``visitor`` is the querying tree's rank. Routing uses only the part count of that tree's own
    cell, which is enough to reach every tree of equal or lower rank.
    """
    neighbour_cells_sql = f"""aggregate(
        slice(sequence(0, width), 1, width), array(cell),
        (found, bit) -> found || transform(
            filter(found, near -> bit_count(near ^ cell) < {radius}),
            near -> near ^ shiftleft(1L, bit)))"""
    return (
        trees.withColumn("visitor", expr(_RANK))
        .withColumn("cell", explode(expr(neighbour_cells_sql)))
        .withColumn("part", explode(expr("sequence(0L, parts - 1)")))
        .select(*_PLACE, "visitor", col("tree").alias("queries"))
    )


def _search_tree(
    queries: bytes, packed: bytes, radius: int
) -> Iterator[tuple[int, int]]:
    """Look up one tree's fingerprints in another, and yield a spanning forest of the matches."""
    tree, parents = bk_tree.BKTree(packed), {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = node = parents.get(parent, parent)
        return node

    for query in bk_tree.BKTree(queries).values:
        for match in tree.within(query, radius):
            query_root = find_root(_to_signed(query))
            match_root = find_root(_to_signed(match))
            if query_root != match_root:
                parents[max(query_root, match_root)] = min(query_root, match_root)
    return ((node, find_root(node)) for node in list(parents))


def link_fingerprints(
    fingerprints: DataFrame,
    radius: int,
    tree_size: int = 1024,
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Return edges ``(a, b)`` with the same connected components as all pairs within ``radius``.

    ``fingerprints`` must be materialized and distinct. ``tree_size`` is the approximate maximum
    number of values per tree. For each candidate pair of trees, the lower-ranked tree is searched
    for the values of the higher-ranked one.
    """
    trees, metrics = scratch.materialize_with_metrics(
        build_shard_trees(fingerprints, radius, tree_size),
        size=F.sum(length("tree") + _BYTES_PER_TREE_ROW),
    )
    can_broadcast = (metrics["size"] or 0) <= broadcast_bytes
    tree_pairs = (
        route_tree_queries(trees, radius)
        .repartition(tasks_for(trees), *_PLACE)
        .join(broadcast(trees) if can_broadcast else trees, _PLACE)
        .filter(f"visitor >= {_RANK}")
        .select("queries", "tree")
    )
    return tasks.flat_map_rows(
        tree_pairs, partial(_search_tree, radius=radius), "a BIGINT, b BIGINT", 8192
    )


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Materialize the per-row fingerprints and the cluster assignment of each distinct fingerprint.

    The second table has the component ``root``, the count of ``rows`` and the ``first`` row's key.
    """
    if shingle_words < 1 or not 0 <= max_distance <= BITS - 2:
        raise ValueError(
            f"shingle_words must be positive, and max_distance 0 to {BITS - 2}"
        )
    simhash_col = tasks.apply_text_udf(
        partial(fingerprint, shingle_words=shingle_words), "bigint"
    )
    doc_fingerprints = scratch.materialize(
        docs.select(
            "doc_id", *documents.key_columns(), simhash_col.alias("fingerprint")
        )
    )
    distinct_df = scratch.materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*KEY)).alias("first"), count("*").alias("rows")
        )
    )
    roots = connected_components(link_fingerprints(distinct_df, max_distance))
    clusters = scratch.materialize(
        distinct_df.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
    )
    return doc_fingerprints, clusters


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row of ``docs``.

    Rows are linked if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest id in the connected component. Null texts and texts with no
    words have fingerprint 0 and are linked normally, as are duplicate rows. A component's id is
    null only if all its rows have null ids. Empty input returns no rows.
    """
    doc_fingerprints, clusters = _cluster_fingerprints(
        docs, shingle_words, max_distance
    )
    component_id = nullif(col("first.doc_key"), lit(documents.NULL_ID_SENTINEL)).alias(
        "component_id"
    )
    components = with_group_aggregates(
        clusters, ["root"], ["fingerprint"], first=F.min("first")
    )
    labels = scratch.materialize(components.select("fingerprint", "rows", component_id))
    labelled_df = join_salted(doc_fingerprints, labels, ["fingerprint"], "rows", KEY)
    return labelled_df.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    Ties are broken by text hash, and duplicate rows are reduced to one.
    """
    _, clusters = _cluster_fingerprints(docs, shingle_words, max_distance)
    components = clusters.groupBy("root").agg(F.min("first").alias("first"))
    return documents.select_one_per_key(docs, components.select("first.*"))
