from __future__ import annotations

import random
import re
from itertools import pairwise
from os.path import commonprefix

import pytest

from hailstar.llm import suffix_array
from hailstar.llm.line_dedup import remove_repeated_lines
from hailstar.sources.literals import create_literal_df
from tests.compare import assert_same_records, final_plan, records
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text


def brute_force(rows: list[tuple], min_lines: int) -> list[tuple]:
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        removed_indices = set()
        for start in range(len(nonblank_indices) - min_lines + 1):
            run = tuple(
                lines[index] for index in nonblank_indices[start : start + min_lines]
            )
            if run in seen:
                removed_indices.update(nonblank_indices[start : start + min_lines])
            seen.add(run)
        for prev_index, next_index in pairwise(nonblank_indices):
            if {prev_index, next_index} <= removed_indices:
                removed_indices.update(range(prev_index, next_index))
        cleaned_text = "\n".join(
            line for index, line in enumerate(lines) if index not in removed_indices
        )
        result.append((doc_id, cleaned_text, len(lines), len(removed_indices)))
    return result


def test_suffix_array_and_lcp_match_brute_force(spark, as_on_a_cluster):
    rng = random.Random(3)
    texts = ["".join(rng.choices("aab", k=rng.randint(1, 16))) for _ in range(40)]
    texts += ["a" * 16, "a" * 13, "abab" * 4, texts[0], texts[0]]
    symbols = create_literal_df(
        spark,
        [
            (doc, 0, pos, symbol)
            for doc, text in enumerate(texts)
            for pos, symbol in enumerate(text)
        ],
        "doc_key BIGINT, text_hash BIGINT, position INT, symbol STRING",
    )
    actual = suffix_array.suffix_array(symbols).select(
        "index", "doc_key", "position", "lcp"
    )
    suffixes = sorted(
        (text[pos:], doc, pos)
        for doc, text in enumerate(texts)
        for pos in range(len(text))
    )
    assert sorted(records(actual)) == [
        (index, doc, pos, len(commonprefix([previous[0], suffix])))
        for index, (previous, (suffix, doc, pos)) in enumerate(
            pairwise([("",), *suffixes])
        )
    ]


@pytest.mark.parametrize(("min_lines", "broadcast_bytes"), [(1, 1 << 20), (3, 0)])
def test_removal_matches_brute_force(
    spark, as_on_a_cluster, min_lines, broadcast_bytes
):
    rng = random.Random(min_lines)
    rows = [
        (
            n,
            "\n".join(
                rng.choices(["a", "b", "c", "", " ", f"only {n}"], k=rng.randint(1, 8))
            ),
        )
        for n in range(60)
    ]
    cleaned = remove_repeated_lines(documents(spark, rows), min_lines, broadcast_bytes)
    assert_same_records(
        records(cleaned.drop("removed_runs")), brute_force(rows, min_lines)
    )


def test_keeps_first_occurrence_and_removes_duplicates_as_maximal_runs(spark):
    rows = [
        (2, "intro\nmenu\n\nlogin\nhelp\nbody\nmenu"),
        (2, "intro\nmenu\n\nlogin\nhelp\nbody\nmenu"),
        (1, "menu\nlogin\nhelp"),
        (None, "login\nhelp"),
        (3, "x\nx\nx\nx"),
    ]
    cleaned = remove_repeated_lines(documents(spark, rows), min_lines=2)
    assert_same_records(
        records(cleaned),
        [
            (1, "menu\nlogin\nhelp", 3, 0, []),
            *[(2, "intro\nbody\nmenu", 7, 4, [{"start": 1, "stop": 5}])] * 2,
            (3, "x", 4, 3, [{"start": 1, "stop": 4}]),
            (None, "", 2, 2, [{"start": 0, "stop": 2}]),
        ],
    )
    assert not re.search("Python|Pandas|Arrow", final_plan(cleaned))


def test_edge_case_rows_without_repeated_runs_are_unchanged(odd_docs):
    expected = [
        (*row, 0 if row[1] is None else row[1].count("\n") + 1, 0, [])
        for row in EDGE_CASE_ROWS
    ]
    assert_same_records(records(remove_repeated_lines(odd_docs, min_lines=2)), expected)


def test_default_removes_single_duplicate_line_and_preserves_other_rows(odd_docs):
    unchanged_rows = [
        row for row in EDGE_CASE_ROWS if row != (907, random_text(908, 40))
    ]
    expected = [
        (*row, 0 if row[1] is None else row[1].count("\n") + 1, 0, [])
        for row in unchanged_rows
    ]
    cleaned = remove_repeated_lines(odd_docs)
    assert_same_records(
        records(cleaned), [*expected, (907, "", 1, 1, [{"start": 0, "stop": 1}])]
    )
    assert not re.search("Python|Pandas|Arrow", final_plan(cleaned))


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_lines(no_docs).isEmpty()
