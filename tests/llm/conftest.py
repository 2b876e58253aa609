from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from hailstar.llm import queries, tokens
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_colliding_columns


@pytest.fixture(autouse=True)
def few_partitions(request) -> None:
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")("spark.sql.shuffle.partitions", 4)


@pytest.fixture
def as_on_a_cluster(configure) -> None:
    """Disable automatic broadcast joins and AQE partition coalescing to simulate large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def odd_docs(spark: SparkSession) -> DataFrame:
    return with_colliding_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture
def no_docs(spark: SparkSession) -> DataFrame:
    return documents(spark, [])


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return tokens.tokenizer_path(queries.TOKENIZER)
