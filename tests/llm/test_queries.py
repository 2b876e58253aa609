"""Test the named corpus queries against the provided input tables."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from hailstar.llm import queries
from hailstar.llm.sampling import in_fold
from hailstar.sources.inputs import InputFolder
from hailstar.statements import find_statements
from tests.compare import assert_same_records, assert_same_table, records, run_sql
from tests.llm.corpus import documents


@pytest.mark.parametrize("query", [queries.exact_copies, queries.repeated_passages])
def test_query_matches_reference_sql(spark, medium_tables, query):
    expected = run_sql(medium_tables, find_statements()[query.__name__])
    assert_same_table(query(spark, medium_tables), expected)


@pytest.mark.parametrize(
    ("query", "table", "right", "least"),
    [
        (queries.toxicity_scores, "labels", "predicted = toxic", 0.93),
        (queries.quality_scores, "labels", "predicted = quality", 0.93),
        (queries.document_languages, "documents", "lang_pred = lang", 0.99),
    ],
)
def test_held_out_accuracy(spark, medium_tables, query, table, right, least):
    ground_truth = InputFolder(spark, medium_tables).table(table)
    held_out = (
        query(spark, medium_tables).filter("held_out").join(ground_truth, "doc_id")
    )
    assert held_out.selectExpr(f"avg(int({right}))").head()[0] >= least


def test_held_out_labels_have_no_effect_on_scores(spark, small_tables, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(Path(small_tables, "documents.parquet"))
    is_held_out = in_fold(*queries.TOXICITY_FOLD)
    flipped = when(is_held_out, 1 - col("toxic")).otherwise(col("toxic"))
    labels = (
        InputFolder(spark, small_tables).table("labels").withColumn("toxic", flipped)
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    assert_same_table(
        *(queries.toxicity_scores(spark, str(f)) for f in (tmp_path, small_tables))
    )


def test_detects_verbatim_benchmark_items_with_few_extra_matches(spark, medium_tables):
    verbatim_sql = (
        "SELECT doc_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
    )
    expected = set(records(run_sql(medium_tables, verbatim_sql)))
    leaks = queries.benchmark_leaks(spark, medium_tables).filter("contaminated")
    actual = set(records(leaks.select("doc_id")))
    assert expected and expected <= actual and len(actual) <= 1.2 * len(expected)


def test_removes_duplicate_line_when_adjacent_lines_are_unique(spark, tmp_path):
    # These documents are synthetic test data.
    rows = [
        (1, "first\nfooter"),
        (2, "second\nfooter\nthird"),
        (3, "alone"),
        (4, "alone"),
        (5, "again\nbetween\nagain"),
    ]
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_records(
        records(queries.repeated_lines(spark, str(tmp_path))),
        [
            (1, "first\nfooter", 2, 0, []),
            (2, "second\nthird", 3, 1, [{"start": 1, "stop": 2}]),
            (3, "alone", 1, 0, []),
            (4, "", 1, 1, [{"start": 0, "stop": 1}]),
            (5, "again\nbetween", 3, 1, [{"start": 2, "stop": 3}]),
        ],
    )
