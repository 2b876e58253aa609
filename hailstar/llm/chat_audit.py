"""Round-trip formatted conversations to verify that no turn is lost and loss masks are correct."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha2, when
from pyspark.sql.pandas.types import to_arrow_schema

from hailstar.llm import chat, tasks
from hailstar.sources import scratch

_COLUMNS = (
    "conv_id",
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)
_COUNTS = ("n_turns", "loss_chars", "formatted_chars")
_DIGEST_SOURCE_COLUMNS = {"turns_sha256": "listing", "loss_sha256": "learned"}


def _parse_formatted_parts(
    formatted_df: DataFrame, tokenizer_path: str, markers: Sequence[str]
) -> DataFrame:
    """Parse each part's turns from its text and decode the tokens selected by its loss mask."""
    template, tokenizer = chat.load_template(tokenizer_path, markers)
    broadcast_tokenizer = formatted_df.sparkSession.sparkContext.broadcast(tokenizer)

    def parse_part(
        text: str, token_ids: pa.ListScalar, loss_mask: pa.ListScalar
    ) -> tuple:
        turns = template.parse(text)
        transcript = "".join(f"{role}\n{content}\n" for role, content in turns)
        arrays = (scalar.values.to_numpy(False) for scalar in (token_ids, loss_mask))
        loss_text = "".join(template.masked_texts(broadcast_tokenizer.value, *arrays))
        return len(turns), transcript, len(loss_text), loss_text, len(text)

    def parse_batch(batch: pa.RecordBatch) -> list:
        rows = map(
            parse_part,
            batch["text"].to_pylist(),
            batch["input_ids"],
            batch["loss_mask"],
        )
        return [batch["conv_id"], batch["part"], batch["whole"], *zip(*rows)]

    schema = (
        f"conv_id {formatted_df.schema['conv_id'].dataType.simpleString()}, part BIGINT, "
        "whole BOOLEAN, n_turns BIGINT, listing STRING, loss_chars BIGINT, learned STRING, "
        "formatted_chars BIGINT"
    )
    return tasks.map_slices(formatted_df, parse_batch, schema)


def _aggregate_parts(parts: DataFrame) -> DataFrame:
    """Compute counts and digests of split conversations by streaming their parts in order."""
    schema = parts.select(*_COLUMNS).schema
    arrow_schema = to_arrow_schema(schema)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            batch.slice(i, 1).to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        )
        for conv_id, conversation_parts in groupby(rows, itemgetter("conv_id")):
            counts = dict.fromkeys(_COUNTS, 0)
            digests = {name: sha256() for name in _DIGEST_SOURCE_COLUMNS}
            for part in conversation_parts:
                for name in counts:
                    counts[name] += part[name]
                for name, source_col in _DIGEST_SOURCE_COLUMNS.items():
                    digests[name].update(part[source_col].encode())
            hex_digests = {name: digest.hexdigest() for name, digest in digests.items()}
            row = {"conv_id": conv_id, **counts, **hex_digests}
            yield pa.RecordBatch.from_pylist([row], arrow_schema)

    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(aggregate_partition, schema)


def conversation_digests(
    formatted_df: DataFrame, tokenizer_path: str, markers: Sequence[str] = chat.MARKERS
) -> DataFrame:
    """Return counts and SHA-256 digests per conversation from ``chat.format_conversations``.

    ``n_turns`` and ``turns_sha256`` cover the turns parsed from the text, with each role and text
    terminated by a newline. ``loss_chars`` and ``loss_sha256`` cover the decoded tokens selected by
    the loss mask, or the empty string if there are none. ``formatted_chars`` is the text length.

    Unsplit conversations are hashed map-side; only the parts of split ones are shuffled. A null ID
    is treated like any other conversation ID. Extra columns are ignored, and empty input produces
    no rows.
    """
    projected_df = formatted_df.select(
        "conv_id", "part", "whole", "text", "input_ids", "loss_mask"
    )
    parts = _parse_formatted_parts(projected_df, tokenizer_path, markers)
    is_whole = col("whole")
    for digest_col, source_col in _DIGEST_SOURCE_COLUMNS.items():
        parts = parts.withColumns(
            {
                digest_col: when(is_whole, sha2(source_col, 256)),
                source_col: when(~is_whole, col(source_col)),
            }
        )
    parts = scratch.materialize(parts)
    return (
        parts.where(is_whole)
        .select(*_COLUMNS)
        .union(_aggregate_parts(parts.where(~is_whole)))
    )
