from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from hailstar.llm import bk_tree, simhash
from hailstar.sources import scratch
from hailstar.sources.literals import create_literal_df
from tests.compare import assert_same_records, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    split_words,
    with_colliding_columns,
    random_words,
)


def reference_simhash(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def classes(nodes: set[int], edges: list[tuple]) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def close_pairs(values: set[int], radius: int) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


@given(st.text(" \t\n\x0b\x1c\u00a0aAéÉ"))
def test_fingerprint_matches_reference_implementation(text):
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == reference_simhash(text)


@given(
    st.sets(st.integers(0, 1023), min_size=1), st.integers(0, 1023), st.integers(0, 4)
)
def test_bk_tree_radius_search_matches_brute_force(values, query, radius):
    matches = bk_tree.BKTree(bk_tree.build(values)).within(query, radius)
    assert sorted(matches) == sorted(
        v for v in values if (v ^ query).bit_count() <= radius
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_fingerprints_within_radius_share_a_shard(radius):
    masks = simhash.shard_masks(radius)
    for bits in combinations(range(64), radius):
        assert any(sum(1 << bit for bit in bits) & mask == 0 for mask in masks)


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_skewed_shards_preserve_connected_components(
    spark, as_on_a_cluster, broadcast_bytes
):
    rng = random.Random(5)
    values = {
        -77 ^ sum(1 << bit for bit in rng.sample(range(40), 3)) for _ in range(250)
    }
    fingerprints = create_literal_df(
        spark, [(value,) for value in values], "fingerprint BIGINT"
    )
    edges = records(simhash.link_fingerprints(fingerprints, 2, 8, broadcast_bytes))
    expected = classes(values, close_pairs(values, 2))
    assert classes(values, edges) == expected and 1 < len(set(expected.values())) < 100


def test_skewed_shard_avoids_all_pairs_tree_search(spark):
    free_bits = ~simhash.shard_masks(2)[0]
    fingerprints = (
        spark.range(40_000)
        .selectExpr(f"xxhash64(id) & {free_bits}L AS fingerprint")
        .distinct()
    )
    trees = scratch.materialize(
        simhash.build_shard_trees(scratch.materialize(fingerprints), 2, 64)
    )
    skewed_shard_trees = trees.filter("width = 10")
    assert skewed_shard_trees.count() >= 1000
    assert (
        simhash.route_tree_queries(skewed_shard_trees, 2).count()
        < 60 * skewed_shard_trees.count()
    )


def test_components_match_brute_force_and_dedup_keeps_one_row_each(spark):
    rows = [*EDGE_CASE_ROWS]
    for group in range(3):
        words = random_words(group, 700)
        for edit in range(8):
            words[edit * 50] = f"edit{edit}"
            rows.append((100 * group + 20 - edit, " ".join(words)))
    fingerprints = [reference_simhash(text) for _, text in rows]
    components = classes(set(fingerprints), close_pairs(set(fingerprints), 2))
    assert max(map(len, components.values())) > 2

    def smallest_id(members: frozenset) -> int | None:
        ids = [row[0] for row, value in zip(rows, fingerprints) if value in members]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    docs = with_colliding_columns(documents(spark, rows))
    assert_same_records(
        [
            (row[0], row[1] % 2**64, row[2])
            for row in records(simhash.find_near_duplicates(docs))
        ],
        [
            (row[0], value, smallest_id(components[value]))
            for row, value in zip(rows, fingerprints)
        ],
    )
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_records(
        records(deduplicated.select("doc_id")),
        [(smallest_id(members),) for members in set(components.values())],
    )


def test_empty_input_returns_no_rows(no_docs):
    assert simhash.find_near_duplicates(no_docs).isEmpty()
