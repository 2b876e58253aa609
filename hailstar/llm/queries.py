"""Queries that run the corpus operators with production settings on a folder of input tables.

The input schemas are ``(doc_id, text, lang, ...)`` for ``documents``, ``(doc_id, quality, toxic)``
for ``labels`` and ``(item_id, text)`` for ``benchmark``. Only some documents have labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from hailstar.llm import (
    decontamination,
    exact_dedup,
    language,
    line_dedup,
    packing,
    quality,
    simhash,
    substring_dedup,
    tokens,
    toxicity,
)
from hailstar.llm.sampling import in_fold
from hailstar.sources.inputs import InputFolder

THRESHOLD = 0.7
DEDUP_KEEP_POLICY = "largest"
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
MIN_RUN_LINES, WINDOW_WORDS = 1, 35
TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2

# Each pair is (number of folds, fold held out from training).
TOXICITY_FOLD = (3, 1)
QUALITY_FOLD = (4, 2)
LANGUAGE_FOLD = (4, 2)


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return InputFolder(spark, folder).table("documents")


def _training_labels(df: DataFrame, label_col: str, held_out: Column) -> DataFrame:
    return df.filter(~held_out).select("doc_id", col(label_col).alias("label"))


def _predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    """Fit the grammar-based toxicity model, learning insult terms from the training labels."""
    labels = InputFolder(spark, folder).table("labels")
    train_labels = _training_labels(labels, "toxic", in_fold(*TOXICITY_FOLD))
    return toxicity.fit(_read_documents(spark, folder), train_labels)


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return the sequence and offset of each piece, with a checksum in place of its token ids."""
    pieces = packing.tokenize_and_split(
        docs, tokens.tokenizer_path(TOKENIZER), SEQUENCE_TOKENS, END_ID
    )
    checksummed = pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids")
    return packing.pack(checksummed, SEQUENCE_TOKENS)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity and flag the rows held out from training."""
    scored = toxicity.score_toxicity(
        _read_documents(spark, folder), toxicity_model(spark, folder)
    )
    return _predictions(scored, in_fold(*TOXICITY_FOLD))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact duplicate group, marking the largest id as kept."""
    groups = exact_dedup.find_exact_duplicates(
        _read_documents(spark, folder), DEDUP_KEEP_POLICY
    )
    return groups.withColumn("text_sha256", lower(F.hex("digest"))).drop("digest")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove each document's runs of one or more lines that occur earlier in the corpus."""
    return line_dedup.remove_repeated_lines(
        _read_documents(spark, folder), MIN_RUN_LINES
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    matches = simhash.find_near_duplicates(
        _read_documents(spark, folder), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return matches.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return the position of each piece."""
    return packing_layout(_read_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality and flag the rows held out from training."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(*QUALITY_FOLD)
    labels = _training_labels(
        InputFolder(spark, folder).table("labels"), "quality", held_out
    )
    return _predictions(
        quality.score_quality(docs, quality.fit(docs, labels)), held_out
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag rows whose ``lang`` was held out from training."""
    docs = _read_documents(spark, folder)
    held_out = in_fold(*LANGUAGE_FOLD)
    model = language.fit(docs, _training_labels(docs, "lang", held_out))
    return language.identify_language(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find benchmark items in each document, allowing edits to up to 20% of an item's words."""
    benchmark = InputFolder(spark, folder).table("benchmark")
    results = decontamination.find_contamination(
        _read_documents(spark, folder), benchmark
    )
    return results.select("doc_id", "contaminated", "matches")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in repeated 35-word windows and hash the remaining text."""
    cleaned = substring_dedup.remove_repeated_passages(
        _read_documents(spark, folder), WINDOW_WORDS
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )
