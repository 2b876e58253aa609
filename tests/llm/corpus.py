"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from hailstar.sources.literals import create_literal_df

# Column names that the operators use internally, plus two that need quoting.
COLLIDING_COLUMN_NAMES = (
    "doc_key text_hash row digest count rank index score label matches fingerprint position "
    "length lines runs holder salt piece kept a.b x`y"
).split()


def random_words(seed: int, count: int) -> list[str]:
    """Generate random words that are unique with high probability."""
    rng = random.Random(seed)
    return ["".join(rng.choices("bcdfgjmqvwxz", k=7)) for _ in range(count)]


def random_text(seed: int, count: int) -> str:
    return " ".join(random_words(seed, count))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    return create_literal_df(spark, rows, "doc_id BIGINT, text STRING").repartition(
        partitions
    )


def labels(
    spark: SparkSession, rows: Iterable[tuple], label_type: str = "INT"
) -> DataFrame:
    return create_literal_df(spark, rows, f"doc_id BIGINT, label {label_type}")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in COLLIDING_COLUMN_NAMES})


# Null and duplicate IDs; null, empty, blank, non-ASCII and very long text; duplicate text and rows.
EDGE_CASE_ROWS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n"),
    (904, "Ünï çödé 日本語 😀 a\x00b \u00a0 \u2028"),
    (905, "\n".join(random_text(seed, 400) for seed in range(1000, 1200))),
    (906, random_text(906, 50)),
    (906, random_text(906, 50)),
    (907, random_text(907, 40)),
    (907, random_text(908, 40)),
    (-909, random_text(908, 40)),
    (None, random_text(910, 40)),
    (None, None),
]
