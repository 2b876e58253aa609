"""Join keys for corpus rows, so results can be shuffled without the text and joined back later.

The composite key is the document id and a hash of the text. This distinguishes rows with a shared
or null id. Rows that match on both are treated as duplicates of the same document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, xxhash64

KEY = ["doc_key", "text_hash"]

# Replaces a null id in the join key and sorts after all real ids.
NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> list[Column]:
    return [
        id_key("doc_id").alias("doc_key"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def id_key(id_col: str) -> Column:
    return coalesce(col(id_col).cast("bigint"), lit(NULL_ID_SENTINEL))


def text_or_empty() -> Column:
    return coalesce(col("text"), lit(""))


def text_bytes() -> Column:
    """Return the text as UTF-8 bytes, treating null as empty.

    Unlike a string column, a binary column can pass malformed UTF-8 to Python.
    """
    return text_or_empty().cast("binary")


def _to_keyed_struct(docs: DataFrame) -> DataFrame:
    """Add the join key and nest the input columns in a struct to avoid name collisions."""
    return docs.select(*key_columns(), struct("*").alias("row"))


def left_join_by_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per key, onto ``docs``."""
    result_cols = [name for name in results.columns if name not in KEY]
    return (
        _to_keyed_struct(docs.drop(*result_cols))
        .join(results, KEY, "left")
        .select("row.*", *result_cols)
    )


def anti_join_by_key(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose key is not in ``excluded_keys``."""
    return _to_keyed_struct(docs).join(excluded_keys, KEY, "left_anti").select("row.*")


def select_one_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose key is in ``keys``, deduplicated by key."""
    return (
        _to_keyed_struct(docs)
        .join(keys, KEY, "left_semi")
        .dropDuplicates(KEY)
        .select("row.*")
    )
