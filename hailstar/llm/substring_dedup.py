"""Exact substring deduplication by partitioning word windows into super-k-mers.

A window's minimiser is its sub-phrase with the smallest hash, so equal windows have equal
minimisers. Consecutive windows that share one form a super-k-mer, which is shuffled as one packed
string to the minimiser's bucket. There its windows are unpacked, sorted and counted exactly.

Minimisers are counted first. A super-k-mer with a unique minimiser has no repeated windows, so it
is not sent to a bucket. Oversized buckets are split, and their partial counts summed afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    collect_set,
    lit,
    nullif,
    pmod,
    struct,
    when,
    xxhash64,
)

from hailstar.llm import documents, tasks
from hailstar.llm.documents import KEY
from hailstar.llm.skew import join_salted
from hailstar.llm.words import TokenizedBatch
from hailstar.sources import scratch

# A run is ``windows`` consecutive windows of a document, beginning at word offset ``start``.
_RUN_SCHEMA = "doc_key BIGINT, text_hash BIGINT, start INT, windows INT"


def super_kmers(texts: pa.RecordBatch, window: int, phrase: int) -> list:
    """Return the key, ``start``, number of ``windows`` and ``minimiser`` of each super-k-mer.

    Ties go to the leftmost phrase, so two equal windows are never in the same super-k-mer.
    """
    words = TokenizedBatch(texts["text"])
    phrase_hashes = words.phrase_hashes(phrase)
    # Sliding minimum hash over 1, 2, 4, ... phrases, with its position packed into the low bits.
    min_hashes = phrase_hashes >> 32 << 32 | np.arange(
        len(phrase_hashes), dtype=np.uint64
    )
    span, phrases_per_window = 1, window - phrase + 1
    while step := min(span, phrases_per_window - span):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        span = span + step

    doc_indices = np.repeat(np.arange(len(texts)), np.diff(words.firsts))
    window_starts = np.flatnonzero(
        np.arange(len(words)) + window <= words.firsts[doc_indices + 1]
    )
    minimiser_positions = min_hashes[window_starts].astype(np.int32)
    run_bounds = np.flatnonzero(np.diff(minimiser_positions, prepend=-1, append=-2))
    run_starts = window_starts[run_bounds[:-1]]
    return [
        *(texts[name].take(doc_indices[run_starts]) for name in KEY),
        run_starts - words.firsts[doc_indices[run_starts]],
        np.diff(run_bounds),
        phrase_hashes[minimiser_positions[run_bounds[:-1]]].view(np.int64),
    ]


def _bucket_super_kmers(
    texts: DataFrame, window: int, phrase: int, bucket_size: int
) -> DataFrame:
    """Assign buckets to the super-k-mers with a shared minimiser, and group them by document."""
    find_runs = partial(super_kmers, window=window, phrase=phrase)
    runs = scratch.materialize(
        tasks.map_slices(texts, find_runs, f"{_RUN_SCHEMA}, minimiser BIGINT")
    )
    minimiser_counts = scratch.materialize(
        runs.groupBy("minimiser").count().filter("count > 1")
    )
    num_parts = ceil(col("count") / bucket_size)
    bucket = F.hash("minimiser", pmod(xxhash64(*KEY, "start"), num_parts))
    route = struct(
        "start", "windows", bucket.alias("bucket"), (num_parts > 1).alias("split")
    )
    return (
        join_salted(runs, minimiser_counts, ["minimiser"], "count", [*KEY, "start"])
        .groupBy(KEY)
        .agg(collect_set(route).alias("routes"))
    )


def _to_global_word_offsets(
    words: TokenizedBatch, lists: pa.ListArray, starts: pa.Array
) -> np.ndarray:
    """Convert document-relative ``starts``, flattened from ``lists``, to batch-wide offsets."""
    return words.firsts[lists.value_parent_indices().to_numpy()] + starts.to_numpy()


def _pack(texts: pa.RecordBatch, window: int) -> list:
    words = TokenizedBatch(texts["text"])
    routes = texts["routes"]
    starts, num_windows, buckets, is_split = routes.flatten().flatten()
    global_starts = _to_global_word_offsets(words, routes, starts)
    keys = (texts[name].take(routes.value_parent_indices()) for name in KEY)
    packed = words.joined(
        global_starts, global_starts + num_windows.to_numpy() + window - 1
    )
    return [*keys, starts, num_windows, buckets, is_split, packed]


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no bucket spans two batches, unless it is already split."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        buckets, is_split = (
            batch[name].to_numpy(False) for name in ("bucket", "split")
        )
        is_pending = (buckets == buckets[-1]) & ~is_split
        yield batch.filter(~is_pending)
        pending = [batch.filter(is_pending)]
    yield from pending


def _find_repeated_windows(
    batch: pa.RecordBatch, window: int
) -> Iterator[pa.RecordBatch]:
    """Sort the windows in a batch of buckets, and yield the runs of repeated windows.

    Uniqueness can't be determined from one part of a split bucket. All its windows are reported as
    repeated, plus a row with each distinct window's digest and count for the final aggregation.
    """
    words = pc.split_pattern(batch["packed"], b" ")
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    num_windows = batch["windows"].to_numpy()
    row_ids = np.repeat(np.arange(len(batch)), num_windows)
    offsets = np.arange(len(row_ids)) - (np.cumsum(num_windows) - num_windows)[row_ids]
    starts = words.offsets.to_numpy()[row_ids] + offsets
    windows = sliding_window_view(word_ids, window)[starts].view(
        f"V{word_ids.itemsize * window}"
    )
    _, first_indices, group_ids, counts = np.unique(
        windows.ravel(), return_index=True, return_inverse=True, return_counts=True
    )

    def build_batch(
        idx: np.ndarray, run_lengths: np.ndarray, count: np.ndarray, digests: list
    ):
        return pa.record_batch(
            {
                **{name: batch[name].take(row_ids[idx]) for name in KEY},
                "start": pa.array(
                    batch["start"].to_numpy()[row_ids[idx]] + offsets[idx], pa.int32()
                ),
                "windows": pa.array(run_lengths, pa.int32()),
                "count": pa.array(count, pa.int64()),
                "digest": pa.array(digests, pa.binary()),
            }
        )

    is_split = batch["split"].to_numpy(False)[row_ids]
    is_repeated = (counts[group_ids] > 1) | is_split
    bounds = np.flatnonzero((offsets == 0) | np.diff(is_repeated, prepend=False))
    lengths = np.diff(bounds, append=len(row_ids))[is_repeated[bounds]]
    yield build_batch(
        bounds[is_repeated[bounds]],
        lengths,
        np.zeros_like(lengths),
        [None] * len(lengths),
    )

    def hash_window(i: int) -> bytes:
        run_words = batch["packed"][row_ids[i]].as_py().split()
        return sha256(b" ".join(run_words[offsets[i] : offsets[i] + window])).digest()

    unresolved = first_indices[is_split[first_indices]]
    digests = [hash_window(i) for i in unresolved]
    yield build_batch(
        unresolved, np.ones_like(unresolved), counts[group_ids[unresolved]], digests
    )


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, _align_batches_to_buckets(batches)):
        yield from _find_repeated_windows(batch, window)


def _collect_repeats_by_document(packed_df: DataFrame, window: int) -> DataFrame:
    """Collect each document's candidate repeated ``runs`` and the ``unique`` windows among them."""
    partial_results = (
        packed_df.repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            partial(_find_repeats_in_buckets, window=window),
            f"{_RUN_SCHEMA}, count BIGINT, digest BINARY",
        )
    )
    is_run = col("digest").isNull()
    merged_results = (
        partial_results.groupBy("digest", when(is_run, struct(*KEY, "start")))
        .agg(
            *(F.min(name).alias(name) for name in (*KEY, "start", "windows")),
            F.sum("count").alias("count"),
        )
        .filter(is_run | (col("count") == 1))
    )
    return merged_results.groupBy(KEY).agg(
        collect_list(when(is_run, struct("start", "windows"))).alias("runs"),
        collect_list(when(~is_run, col("start"))).alias("unique"),
    )


def _coverage_mask(starts: np.ndarray, stops: np.ndarray, size: int) -> np.ndarray:
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        stops, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def _remove_repeated_spans(texts: pa.RecordBatch, window: int) -> list:
    words = TokenizedBatch(texts["text"])
    runs = texts["runs"]
    unique_starts = texts["unique"]
    start, num_windows = runs.flatten().flatten()
    run_starts = _to_global_word_offsets(words, runs, start)
    is_repeated = _coverage_mask(
        run_starts, run_starts + num_windows.to_numpy(), len(words)
    )
    is_repeated[
        _to_global_word_offsets(words, unique_starts, unique_starts.flatten())
    ] = False
    window_starts = np.flatnonzero(is_repeated)
    is_removed = _coverage_mask(window_starts, window_starts + window, len(words))

    bounds = np.union1d(np.flatnonzero(np.diff(is_removed)) + 1, words.firsts)
    doc_indices = words.firsts.searchsorted(bounds[:-1], "right") - 1
    kept_segments, spans = ([[] for _ in range(len(texts))] for _ in range(2))
    segments = words.joined(bounds[:-1], bounds[1:])
    for doc_idx, start, stop, segment in zip(doc_indices, bounds, bounds[1:], segments):
        if is_removed[start]:
            spans[doc_idx].append(
                (start - words.firsts[doc_idx], stop - words.firsts[doc_idx])
            )
        else:
            kept_segments[doc_idx].append(segment)
    n_removed = [sum(stop - start for start, stop in doc_spans) for doc_spans in spans]
    return [
        texts["doc_id"],
        list(map(b" ".join, kept_segments)),
        np.diff(words.firsts),
        n_removed,
        spans,
    ]


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, minimiser_words: int = 8, bucket_size: int = 500
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once.

    Returns ``(doc_id, text, n_words, n_removed, removed_spans)`` for every row. ``text`` is the
    remaining words joined by spaces, and ``removed_spans`` holds the zero-based ``start`` and
    exclusive ``stop`` of each removed range of words.

    Words are split on ASCII whitespace and compared without normalisation. All occurrences are
    removed, including the first, those within a single document, and those in duplicate rows. Null
    texts have no words, texts shorter than a window keep all their words, and ids may be null.
    Empty input returns no rows. ``minimiser_words`` and ``bucket_size`` (measured in super-k-mers)
    affect only performance.
    """
    if min(window, minimiser_words, bucket_size) < 1:
        raise ValueError("window, minimiser_words and bucket_size must be positive")
    texts = docs.select(*documents.key_columns(), documents.text_bytes().alias("text"))
    routes = _bucket_super_kmers(
        texts, window, min(minimiser_words, window), bucket_size
    )
    # Both joins use the same columns of ``texts``, so Spark reuses a single shuffle.
    packed_df = tasks.map_slices(
        texts.join(routes, KEY),
        partial(_pack, window=window),
        f"{_RUN_SCHEMA}, bucket INT, split BOOLEAN, packed BINARY",
    )
    doc_id = nullif(col("doc_key"), lit(documents.NULL_ID_SENTINEL)).alias("doc_id")
    texts_with_repeats = texts.join(
        _collect_repeats_by_document(packed_df, window), KEY, "left"
    )
    return tasks.map_slices(
        texts_with_repeats.select(doc_id, "text", "runs", "unique"),
        partial(_remove_repeated_spans, window=window),
        "doc_id BIGINT, text BINARY, n_words BIGINT, n_removed BIGINT, "
        "removed_spans ARRAY<STRUCT<start: INT, stop: INT>>",
    ).withColumn("text", col("text").cast("string"))
