from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa
import pytest

from hailstar.llm.substring_dedup import remove_repeated_passages, super_kmers
from tests.compare import assert_same_records, final_plan, records
from tests.llm.corpus import EDGE_CASE_ROWS, documents, random_text, split_words


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    counts = Counter(ngram for _, text in rows for ngram in ngrams(split_words(text)))
    result = []
    for doc_id, text in rows:
        words = split_words(text)
        starts = [i for i, ngram in enumerate(ngrams(words)) if counts[ngram] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        result.append((doc_id, cleaned_text, len(words), len(removed_indices)))
    return result


@pytest.mark.parametrize(
    ("window", "minimiser_words", "bucket_size"),
    [(8, 3, 500), (8, 2, 5), (7, 4, 12), (1, 8, 50)],
)
def test_removal_matches_brute_force_across_bucket_sizes(
    spark, configure, as_on_a_cluster, window, minimiser_words, bucket_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(window)
    rows = [
        (
            n,
            " ".join(
                rng.choices(
                    ["a", "b", "B\n", f"w{n}"], [9, 9, 9, 1], k=rng.randint(0, 60)
                )
            ),
        )
        for n in range(50)
    ]
    rows += [(50, "loop " * 30), (51, "one two " * 20)]
    cleaned = remove_repeated_passages(
        documents(spark, rows), window, minimiser_words, bucket_size
    )
    assert_same_records(
        records(cleaned.drop("removed_spans")), brute_force(rows, window)
    )


def test_removes_all_occurrences_unless_passage_is_shorter_than_window(
    spark, as_on_a_cluster
):
    long_passage = random_text(1, 35)
    short_passage = random_text(2, 34)
    rows = [
        (1, f"a {long_passage} b {short_passage}"),
        (2, f"{short_passage}\tc\n\n{long_passage}"),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows))
    assert sorted(records(cleaned)) == [
        (1, f"a b {short_passage}", 71, 35, [{"start": 1, "stop": 36}]),
        (2, f"{short_passage} c", 70, 35, [{"start": 35, "stop": 70}]),
    ]
    assert "ReusedExchange" in final_plan(cleaned)


def test_super_kmers_group_multiple_windows():
    batch = pa.record_batch(
        {"doc_key": [1], "text_hash": [1], "text": [random_text(3, 50_000).encode()]}
    )
    *_, window_counts, _ = super_kmers(batch, window=35, phrase=8)
    assert window_counts.sum() == 50_000 - 34 and 13 < window_counts.mean() < 16


def test_edge_case_rows_match_brute_force(odd_docs):
    cleaned = remove_repeated_passages(odd_docs).drop("removed_spans")
    assert_same_records(records(cleaned), brute_force(EDGE_CASE_ROWS, 35))


def test_duplicate_rows_do_not_cause_join_fan_out(spark):
    docs = documents(spark, [(1, random_text(1, 100))] * 3000 + [(2, "")] * 3000)
    counts = remove_repeated_passages(docs).groupBy("doc_id", "n_removed").count()
    assert sorted(records(counts)) == [(1, 100, 3000), (2, 0, 3000)]


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).isEmpty()
