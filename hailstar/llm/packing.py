"""Best-fit packing of documents into training sequences, splitting only oversized documents.

Tokenization and slot assignment run on the executors. The driver plans which lengths share a
sequence and collects only the histogram of piece lengths, which has at most ``capacity`` rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, collect_list, sort_array, struct

from hailstar.llm import documents, ordering, tasks, tokens
from hailstar.llm.configurations import Configuration, plan_bins
from hailstar.llm.documents import KEY
from hailstar.sources import scratch


def _split_token_ids(
    token_ids: bytes, capacity: int
) -> Iterator[tuple[int, int, int, bytes]]:
    bytes_per_token = tokens.TOKEN_ID.itemsize
    num_tokens = len(token_ids) // bytes_per_token
    bounds = [0, *range((num_tokens - 1) % capacity + 1, num_tokens + 1, capacity)]
    for piece, (start, stop) in enumerate(pairwise(bounds)):
        yield piece, start, stop - start, token_ids[
            start * bytes_per_token : stop * bytes_per_token
        ]


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of at most ``capacity`` tokens.

    Each piece has its row's ``doc_id`` and key, a zero-based ``piece`` index, the ``start`` and
    ``length`` of its token range, and ``token_ids`` as little-endian unsigned 32-bit integers. Only
    a document's first piece can be shorter than ``capacity``.

    Null or empty text produces only ``end_id``. All rows are processed, including duplicates and
    rows with a null id.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    encoder = tokens.broadcast_encoder(
        docs.sparkSession, tokens.load_tokenizer(tokenizer_path)
    )
    eos_bytes = np.array([end_id], tokens.TOKEN_ID).tobytes()

    def tokenize_batch(batch: pa.RecordBatch) -> list:
        texts = [tasks.decode_utf8(text.as_py()) for text in batch["text"]]
        encoded = enumerate(ids + eos_bytes for ids in encoder().encode(texts))
        pieces = (
            (i, *piece)
            for i, ids in encoded
            for piece in _split_token_ids(ids, capacity)
        )
        row_indices, *columns = zip(*pieces)
        return [*batch.drop_columns("text").take(list(row_indices)).columns, *columns]

    return tasks.map_slices(
        docs.select(
            "doc_id", *documents.key_columns(), documents.text_bytes().alias("text")
        ),
        tokenize_batch,
        "doc_id BIGINT, doc_key BIGINT, text_hash BIGINT, "
        "piece INT, start BIGINT, length BIGINT, token_ids BINARY",
        size=8 << 20,
    )


def _build_slot_runs(plan: Mapping[Configuration, int]) -> np.ndarray:
    """Return the first piece index, first sequence id and offset of each run of identical slots.

    A run is the same slot across all sequences of one configuration. Runs are sorted by length so
    that they align with the pieces sorted by length.
    """
    runs, sequence_id = [], 0
    for lengths, count in sorted(plan.items()):
        offsets = accumulate(lengths, initial=0)
        runs += [
            (length, sequence_id, offset, count)
            for length, offset in zip(lengths, offsets)
        ]
        sequence_id += count
    _, sequence_ids, offsets, counts = np.array(sorted(runs), np.int64).reshape(-1, 4).T
    return np.stack([np.cumsum(counts) - counts, sequence_ids, offsets])


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack ``tokenize_and_split`` pieces, assigning each a ``sequence_id`` and an ``offset``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    assigned to slots in hash order to mix the corpus. Non-key columns are passed through. Empty
    input returns no rows.
    """
    materialized = scratch.materialize(pieces)
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    run_starts, first_sequence_ids, offsets = _build_slot_runs(
        plan_bins(histogram, capacity)
    )

    @arrow_udf("sequence_id BIGINT, offset BIGINT")
    def assign_slots(piece_indices: pa.Array) -> pa.Array:
        indices = piece_indices.to_numpy()
        run_ids = run_starts.searchsorted(indices, "right") - 1
        slots = [
            first_sequence_ids[run_ids] + indices - run_starts[run_ids],
            offsets[run_ids],
        ]
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])

    order_by = ["length", "mix", *KEY, "piece"]
    keyed_pieces = materialized.select(
        "length",
        F.hash(*KEY, "piece").alias("mix"),
        *KEY,
        "piece",
        struct("*").alias("row"),
    )
    packed_pieces = ordering.with_row_index(keyed_pieces, order_by).select(
        col("row").dropFields(*KEY, "sequence_id", "offset").alias("row"),
        assign_slots("index").alias("slot"),
    )
    return packed_pieces.select("row.*", "slot.*")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate ``pack`` output into ``token_ids``, ``doc_ids`` and ``offsets`` per sequence."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.token_ids, X'', (head, tail) -> head || tail) AS token_ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
