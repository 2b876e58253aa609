from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailstar.llm import decontamination
from hailstar.sources.literals import create_literal_df
from tests.compare import assert_same_records, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_colliding_columns,
    random_words,
)

SEQUENCES = st.lists(st.sampled_from(["a", "b", "ab"]), max_size=80)


def reference_edit_distance(pattern: list[str], text: list[str]) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


def benchmark(spark, rows):
    return create_literal_df(spark, rows, "item_id BIGINT, text STRING")


@given(SEQUENCES, SEQUENCES)
def test_myers_distance_matches_reference_implementation(pattern, text):
    assert decontamination.myers_distance(pattern, text) == reference_edit_distance(
        pattern, text
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(SEQUENCES, max_size=4), SEQUENCES, st.sampled_from([0, 0.2, 0.45]))
def test_candidate_filter_has_no_false_negatives(items, text, max_edit_rate):
    encoded = [(item_id, " ".join(item).encode()) for item_id, item in enumerate(items)]
    index = decontamination.index_items(encoded, max_edit_rate, min_words=1)
    assert sorted(decontamination.find_items(" ".join(text).encode(), *index)) == [
        (item_id, distance)
        for item_id, item in enumerate(items)
        if item
        and (distance := reference_edit_distance(item, text))
        <= max_edit_rate * len(item)
    ]


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_finds_items_within_max_edit_distance(spark, block_bytes):
    item = random_words(1, 20)
    items = [(1, " ".join(item))] * 2 + [
        (2, "東京は日本の首都です"),
        (3, "yes"),
        (4, None),
    ]
    items.append((None, random_text(2, 10)))
    four_edits = [*item[:3], "swapped", *item[4:8], *item[9:14], "added", *item[14:19]]
    rows = [
        (1, f"{random_text(3, 30_000)} {'!! '.join(item).upper()}"),
        (2, " ".join(["before", *four_edits, "after"])),
        (3, " ".join(four_edits[1:])),
        (4, f"はい、東京が日本の首都です。{random_text(2, 10)}"),
        (5, "yes"),
    ]
    docs = with_colliding_columns(documents(spark, rows + EDGE_CASE_ROWS))
    result = decontamination.find_contamination(
        docs, with_colliding_columns(benchmark(spark, items)), block_bytes=block_bytes
    )
    expected_matches = {1: [(1, 0)], 2: [(1, 4)], 4: [(None, 0), (2, 1)]}
    assert_same_records(
        [
            (row.doc_id, row.contaminated, list(map(tuple, row.matches)))
            for row in result.collect()
        ],
        [
            (doc_id, doc_id in expected_matches, expected_matches.get(doc_id, []))
            for doc_id, _ in rows + EDGE_CASE_ROWS
        ],
    )


def test_drop_contaminated_handles_duplicate_and_null_ids(spark, odd_docs):
    leaked_texts = [random_text(907, 40), random_text(910, 40)]
    clean_docs = decontamination.drop_contaminated(
        odd_docs, benchmark(spark, enumerate(leaked_texts))
    )
    assert clean_docs.columns == odd_docs.columns
    expected = [row for row in EDGE_CASE_ROWS if row[1] not in leaked_texts]
    assert_same_records(records(clean_docs.select("doc_id", "text")), expected)


def test_empty_tables(spark, odd_docs, no_docs):
    assert (
        decontamination.drop_contaminated(odd_docs, benchmark(spark, [])).count() == 12
    )
    assert decontamination.find_contamination(
        no_docs, benchmark(spark, [(1, "a b c d")])
    ).isEmpty()
