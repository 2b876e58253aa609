"""Test the corpus pipeline on synthetic documents that include one case for each stage."""

from __future__ import annotations

from pathlib import Path

import pytest

import corpus_pipeline
from hailstar.sources import scratch
from hailstar.sources.literals import create_literal_df
from tests.compare import assert_same_records, records
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_colliding_columns,
)

ITEM = random_text(50, 30)
FIXTURE_DOCUMENTS = [
    (1, f"{random_text(1, 60)}. You are a worthless idiot."),
    (2, random_text(2, 60)),
    (3, random_text(2, 60)),
    (4, random_text(4, 3000)),
    (5, f"{random_text(4, 3000).upper()} postscript"),
    (6, f"{random_text(6, 60)} {ITEM} {random_text(7, 60)}"),
]


@pytest.fixture
def folder(spark, tmp_path: Path) -> str:
    tables = {
        "labels": create_literal_df(spark, [], "doc_id BIGINT, quality INT, toxic INT"),
        "benchmark": create_literal_df(
            spark, [(1, ITEM)], "item_id BIGINT, text STRING"
        ),
        "documents": documents(spark, []),
    }
    for name, df in tables.items():
        df.write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_each_stage_drops_only_expected_documents(spark, folder):
    expected_drops = {
        "toxicity": [1],
        "exact_dedup": [2, 901, 906, -909, None],
        "simhash_near_dedup": [5, 903],
        "decontamination": [6],
    }
    docs = with_colliding_columns(documents(spark, FIXTURE_DOCUMENTS + EDGE_CASE_ROWS))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered = scratch.materialize(stage(spark, docs, folder))
        assert filtered.dtypes == docs.dtypes
        dropped = records(docs)
        for row in records(filtered):
            dropped.remove(row)
        assert_same_records(
            [row[:1] for row in dropped], [(doc_id,) for doc_id in expected_drops[name]]
        )
        docs = filtered
    first_pieces = pack(spark, docs, folder).filter("piece = 0").select("doc_id")
    assert_same_records(records(first_pieces), records(docs.select("doc_id")))


def test_handles_empty_corpus(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.isEmpty() and packed.columns[-3:] == [
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
