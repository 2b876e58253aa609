"""Benchmark decontamination using approximate string matching with a pigeonhole filter.

An item that allows ``k`` edits is split into ``k + 1`` segments, so at least one must match
exactly. A single pass over a document finds all exact segment matches, and only the surrounding
text is verified with Myers' bit-parallel edit distance. Edits are word-level insertions,
deletions and substitutions.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections.abc import Hashable, Iterable, Iterator, Sequence
from itertools import pairwise

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sort_array,
    xxhash64,
)

from hailstar.llm import documents, tasks
from hailstar.llm.documents import KEY
from hailstar.operators.combine import union_all
from hailstar.sources import scratch

# Scripts written without spaces, in which each character counts as a word: Thai, kana, Han.
_UNSPACED_SCRIPT_RANGES = r"\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
_WORD = re.compile(rf"[^\W_{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]")


def tokenize_words(text: bytes) -> list[str]:
    """Split text into alphanumeric words after case folding and NFC normalization."""
    return _WORD.findall(
        unicodedata.normalize("NFC", tasks.decode_utf8(text).casefold())
    )


def myers_distance(pattern: Sequence[Hashable], text: Iterable[Hashable]) -> int:
    """Return the minimum edit distance from ``pattern`` to any span of ``text`` (Myers, 1999)."""
    symbol_masks: dict[Hashable, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << len(pattern) >> 1
    vert_pos, vert_neg = full_mask, 0
    min_distance = distance = len(pattern)
    for symbol in text:
        match_mask = symbol_masks.get(symbol, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        min_distance = min(min_distance, distance)
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        vert_pos = (horiz_neg << 1 | ~(horiz_pos << 1 | diag_zero)) & full_mask
    return min_distance


def index_items(items: Iterable[tuple], error_rate: float, min_words: int) -> tuple:
    """Build ``(item_id, words, max_edits)`` entries and an Aho-Corasick index of their segments."""
    entries, segment_postings = [], {}
    for item_id, text in items:
        words = tokenize_words(text)
        if len(words) >= min_words:
            max_edits = int(error_rate * len(words))
            bounds = [len(words) * i // (max_edits + 1) for i in range(max_edits + 2)]
            for start, stop in pairwise(bounds):
                segment = f" {' '.join(words[start:stop])} "
                segment_postings.setdefault(segment, []).append((len(entries), stop))
            entries.append((item_id, words, max_edits))
    automaton = ahocorasick.Automaton()
    for segment, postings in segment_postings.items():
        automaton.add_word(segment, postings)
    automaton.make_automaton()
    return entries, automaton


def _candidate_regions(
    starts: Iterable[int], length: int, max_edits: int
) -> Iterator[slice]:
    """Yield the ranges that could contain an item, merged so that no word is checked twice."""
    first, *remaining = sorted(starts)
    last = first
    for start in [*remaining, math.inf]:
        if start - max_edits > last + length + max_edits:
            yield slice(max(first - max_edits, 0), last + length + max_edits)
            first = start
        last = start


def find_items(
    text: bytes, entries: list, automaton: ahocorasick.Automaton
) -> list[tuple]:
    """Return ``(item_id, distance)`` for each item found in ``text`` within its edit limit."""
    if not entries:
        return []
    words = tokenize_words(text)
    normalized_text = f" {' '.join(words)} "
    starts_by_entry: dict[int, set[int]] = {}
    word_offset = char_offset = 0
    for end, postings in automaton.iter(normalized_text):
        word_offset += normalized_text.count(" ", char_offset, end)
        char_offset = end
        for entry_index, stop in postings:
            starts_by_entry.setdefault(entry_index, set()).add(word_offset - stop)
    matches = []
    for entry_index, starts in starts_by_entry.items():
        item_id, item_words, max_edits = entries[entry_index]
        regions = _candidate_regions(starts, len(item_words), max_edits)
        distance = min(myers_distance(item_words, words[region]) for region in regions)
        if distance <= max_edits:
            matches.append((item_id, distance))
    return matches


def _match_item_block(
    docs: DataFrame, items: DataFrame, error_rate: float, min_words: int
) -> DataFrame:
    """Materialize the matches for one block of benchmark items.

    The block is collected and broadcast, so the caller must bound its size.
    """
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        index_items(items.collect(), error_rate, min_words)
    )
    id_type = items.schema["item_id"].dataType.simpleString()
    matches_col = tasks.apply_text_udf(
        lambda text: find_items(text, *broadcast_index.value),
        f"array<struct<item_id: {id_type}, distance: int>>",
    )
    matches = scratch.materialize(
        docs.select(*documents.key_columns(), explode(matches_col).alias("match"))
    )
    broadcast_index.unpersist()
    return matches


def _find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.2,
    min_words: int = 4,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError(
            "error_rate must be from 0 to below 1, and min_words at least 1"
        )
    items, metrics = scratch.materialize_with_metrics(
        benchmark.select("item_id", documents.text_bytes().alias("text")).distinct(),
        size=F.sum(F.length("text") + 8),
    )
    num_blocks = max(1, math.ceil((metrics["size"] or 0) / block_bytes))
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    return union_all(
        _match_item_block(docs, items.filter(block_id == i), error_rate, min_words)
        for i in range(num_blocks)
    )


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Add ``matches``, a sorted array of ``(item_id, distance)``, and a ``contaminated`` flag.

    ``benchmark`` has columns ``(item_id, text)``. Matching ignores case, whitespace and
    punctuation. Supported options:

    - ``error_rate`` (0.2): an item of ``n`` words matches with up to ``error_rate * n`` edits.
    - ``min_words`` (4): shorter items, including null and empty ones, are not evidence of
      contamination and never match.
    - ``block_bytes`` (4 MiB): approximate size of the benchmark block broadcast for each pass over
      the documents. It doesn't affect the result.

    Null and empty documents are never flagged. All rows are preserved, including duplicates and
    rows with a null id. Duplicate items count once. An empty benchmark flags no rows.
    """
    grouped = _find_benchmark_matches(docs, benchmark, **options).groupBy(KEY)
    return (
        documents.left_join_by_key(
            docs, grouped.agg(sort_array(collect_set("match")).alias("matches"))
        )
        .withColumn("contaminated", col("matches").isNotNull())
        .withColumn("matches", coalesce("matches", array()))
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: float
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag and return the rest unchanged."""
    return documents.anti_join_by_key(
        docs, _find_benchmark_matches(docs, benchmark, **options)
    )
