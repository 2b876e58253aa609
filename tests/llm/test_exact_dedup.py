from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import length

from hailstar.llm import exact_dedup
from tests.compare import assert_same_records, final_plan, records
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_colliding_columns

ROWS = [
    *((n, "hot" if n % 3 == 0 else f"text {n % 170}") for n in range(600)),
    *EDGE_CASE_ROWS,
]


def brute_force(rows: list[tuple], choose) -> list[tuple]:
    result = []
    for doc_id, text in rows:
        group_ids = [
            other_id
            for other_id, other_text in rows
            if (other_text or "") == (text or "")
        ]
        keep_id = choose(
            (other_id for other_id in group_ids if other_id is not None), default=None
        )
        result.append((doc_id, keep_id, len(group_ids), doc_id == keep_id))
    return result


@pytest.mark.parametrize(
    ("keep", "choose", "fan_in"), [("smallest", min, 2), ("largest", max, 8)]
)
def test_duplicate_groups_match_brute_force(
    spark, as_on_a_cluster, keep, choose, fan_in
):
    docs = with_colliding_columns(documents(spark, ROWS, partitions=7))
    actual = exact_dedup.find_exact_duplicates(docs, keep, fan_in)
    assert_same_records(records(actual.drop("digest")), brute_force(ROWS, choose))
    assert not re.search("Python|Pandas|Arrow", final_plan(actual))


def test_duplicate_groups_match_brute_force_without_broadcast(
    spark, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "BROADCAST_BYTES", 0)
    actual = exact_dedup.find_exact_duplicates(documents(spark, ROWS, partitions=7))
    assert_same_records(records(actual.drop("digest")), brute_force(ROWS, min))


def test_digest_collisions_do_not_merge_different_texts(spark):
    actual = exact_dedup.find_exact_duplicates(
        documents(spark, ROWS), digest=lambda text: length(text) % 3
    )
    assert_same_records(records(actual.drop("digest")), brute_force(ROWS, min))


def test_dedup_is_case_and_whitespace_sensitive(spark):
    rows = list(enumerate(["a b", "A b", "a  b", "a b ", "a b"]))
    deduplicated = exact_dedup.drop_exact_duplicates(documents(spark, rows), "largest")
    assert sorted(records(deduplicated)) == rows[1:]


def test_dedup_keeps_one_complete_row_per_text(odd_docs):
    deduplicated = exact_dedup.drop_exact_duplicates(odd_docs, "largest")
    assert (
        deduplicated.columns == odd_docs.columns
        and deduplicated.exceptAll(odd_docs).isEmpty()
    )
    expected_ids = [902, 903, 904, 905, 906, 907, 907, None]
    assert_same_records(
        records(deduplicated.select("doc_id")), [(doc_id,) for doc_id in expected_ids]
    )


def test_empty_input_returns_no_rows(no_docs):
    assert exact_dedup.find_exact_duplicates(no_docs).isEmpty()


def test_merge_tree_minimises_depth_and_fan_in():
    shapes = {
        runs: exact_dedup.plan_merge_tree(runs, 8)
        for runs in (1, 8, 9, 64, 65, 800_000)
    }
    assert shapes == {
        1: (1, 1),
        8: (1, 8),
        9: (2, 3),
        64: (2, 8),
        65: (3, 5),
        800_000: (7, 7),
    }
