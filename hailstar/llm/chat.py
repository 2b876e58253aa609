"""Format conversations for fine-tuning, with a loss mask aligned by token offsets.

Each conversation is rendered in full and tokenized once. Turn spans and token offsets are both
sorted, so the tokens of each turn included in the loss are found by binary search.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    substring,
)
from tokenizers import Tokenizer

from hailstar.llm import tasks, tokens
from hailstar.operators.combine import as_lookup
from hailstar.operators.layout import tasks_for

Turns = Sequence[tuple[str, str]]

MARKERS = ("<turn>", "<text>", "</turn>")

_BYTES_PER_TURN = 32
_BOUND_BYTES = 64
_SLICE_BYTES = 4 << 20


class ChatTemplate:
    """Renders a turn as ``<turn>role<text>text</turn>``, or with three custom ``markers``.

    Roles and texts are escaped to prevent control token injection: backslashes are doubled, and
    each marker or ``reserved`` string gets a backslash after its first character.
    """

    def __init__(self, markers: Sequence[str] = MARKERS, reserved: Iterable[str] = ()):
        self.markers = tuple(markers)
        control_tokens = sorted({*markers, *reserved})
        if len(set(markers)) != 3 or any(
            len(token) < 2 or "\\" in token for token in control_tokens
        ):
            raise ValueError(
                "Needs three markers of two characters or more, without backslashes"
            )
        first_char_patterns = (
            f"{re.escape(token[0])}(?={re.escape(token[1:])})"
            for token in control_tokens
        )
        self._to_escape = re.compile("|".join([r"\\", *first_char_patterns]))
        self._turn = re.compile("(.*?)".join(map(re.escape, markers)), re.DOTALL)

    def escape(self, text: str) -> str:
        return self._to_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def unescape(text: str) -> str:
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def render(self, turns: Turns) -> tuple[str, list[tuple[int, int]]]:
        """Render ``(role, text)`` turns, returning the string and the span of each turn's text."""
        opening, separator, closing = self.markers
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header = f"{opening}{self.escape(role)}{separator}"
            body = self.escape(text)
            parts += [header, body, closing]
            spans.append((offset + len(header), offset + len(header) + len(body)))
            offset = spans[-1][1] + len(closing)
        return "".join(parts), spans

    def parse(self, rendered: str) -> list[tuple[str, str]]:
        """Parse a rendered conversation back into ``(role, text)`` turns."""
        turns = self._turn.findall(rendered)
        return [(self.unescape(role), self.unescape(text)) for role, text in turns]

    def encode(
        self,
        encoder: tokens.CachingEncoder,
        conversations: Sequence[Turns],
        loss_roles: Collection[str],
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Yield the rendered text, token IDs and loss mask of each conversation.

        The mask is true for tokens that overlap the text of a turn whose role is in ``loss_roles``.
        """
        rendered = [self.render(turns) for turns in conversations]
        encoded = encoder.encode_with_offsets([text for text, _ in rendered])
        for turns, (text, spans), (token_ids, token_starts, token_ends) in zip(
            conversations, rendered, encoded
        ):
            loss_mask = np.zeros(len(token_ids), bool)
            for (role, _), (start, end) in zip(turns, spans):
                if role in loss_roles and start < end:
                    loss_mask[
                        token_ends.searchsorted(
                            start, "right"
                        ) : token_starts.searchsorted(end)
                    ] = True
            yield text, token_ids.astype(np.int32), loss_mask

    def masked_texts(
        self, tokenizer: Tokenizer, token_ids: ArrayLike, loss_mask: ArrayLike
    ) -> list[str]:
        """Decode and unescape each contiguous run of tokens selected by the loss mask."""
        runs = np.split(token_ids, np.flatnonzero(np.diff(loss_mask, prepend=False)))[
            1::2
        ]
        return [self.unescape(tokenizer.decode(run.tolist(), False)) for run in runs]


def load_template(
    tokenizer_path: str, markers: Sequence[str] = MARKERS
) -> tuple[ChatTemplate, Tokenizer]:
    """Return a template that escapes all special tokens, along with its tokenizer.

    The markers are registered as special tokens, so no token crosses the boundary of a turn's text.
    """
    tokenizer = tokens.load_tokenizer(tokenizer_path)
    tokenizer.add_special_tokens(list(markers))
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        ChatTemplate(
            markers, (token.content for token in added_tokens if token.special)
        ),
        tokenizer,
    )


def _group_turns_by_conversation(turns: DataFrame) -> DataFrame:
    """Collect each conversation's sorted ``turns`` into a row. Only use on short conversations."""
    sortable_turn = struct(
        col("turn").isNull().alias("unnumbered"), "turn", "role", "text"
    )
    return turns.groupBy("conv_id").agg(
        sort_array(collect_list(sortable_turn)).alias("turns"),
        F.sum("size").alias("size"),
    )


def _range_partition_turns(turns: DataFrame) -> DataFrame:
    """Sort turns into balanced range partitions and add a monotonically increasing ``place``."""
    sort_cols = [asc_nulls_last(name) for name in ("conv_id", "turn", "role")]
    # Range boundaries are sampled, so keep them small by using only a text prefix as tiebreaker.
    return (
        turns.repartitionByRange(
            tasks_for(turns), *sort_cols, substring("text", 1, _BOUND_BYTES)
        )
        .sortWithinPartitions(*sort_cols, "text")
        .withColumn("place", monotonically_increasing_id())
    )


def format_conversations(
    conversations: DataFrame,
    tokenizer_path: str,
    loss_roles: Collection[str] = ("assistant",),
    part_bytes: int = 1 << 20,
    markers: Sequence[str] = MARKERS,
) -> DataFrame:
    """Render and tokenize ``(conv_id, turn, role, text)`` rows for fine-tuning.

    Returns ``(conv_id, part, whole, text, input_ids, loss_mask)``. The mask covers only the texts
    of ``loss_roles``. A conversation normally produces one row, with ``whole`` true and ``part`` 0.
    One larger than ``part_bytes`` is split at turn boundaries, regardless of turn numbering, so it
    doesn't have to fit in one task. Part numbers are increasing but not consecutive; concatenating
    the parts in that order reproduces the unsplit row exactly.

    Turns are sorted by number, nulls last, with ties broken by role and text. Duplicate rows are
    kept. Null roles and texts are treated as empty, and rows with a null ID form one conversation.
    Extra columns are ignored, and empty input produces no rows.
    """
    turns = conversations.select(
        "conv_id",
        "turn",
        *(
            coalesce(name, lit("")).cast("binary").alias(name)
            for name in ("role", "text")
        ),
    ).withColumn("size", length("role") + length("text") + _BYTES_PER_TURN)
    conversation_sizes = turns.groupBy(col("conv_id").alias("long_id")).agg(
        F.sum("size").alias("total")
    )
    long_conversations = as_lookup(conversation_sizes.filter(col("total") > part_bytes))
    join_condition = col("conv_id").eqNullSafe(col("long_id"))
    template, tokenizer = load_template(tokenizer_path, markers)
    get_encoder = tokens.broadcast_encoder(
        turns.sparkSession, tokenizer, special_tokens=True
    )

    def encode_parts(parts: list[list[dict]]) -> Iterator[tuple]:
        decoded_parts = [
            [
                (tasks.decode_utf8(turn["role"]), tasks.decode_utf8(turn["text"]))
                for turn in part
            ]
            for part in parts
        ]
        return zip(*template.encode(get_encoder(), decoded_parts, loss_roles))

    def format_whole(batch: pa.RecordBatch) -> list:
        parts = batch["turns"].to_pylist()
        return [
            batch["conv_id"],
            [0] * len(parts),
            [True] * len(parts),
            *encode_parts(parts),
        ]

    def format_parts(batch: pa.RecordBatch) -> list:
        parts = [
            list(group)
            for _, group in groupby(batch.to_pylist(), itemgetter("conv_id"))
        ]
        key_columns = (
            [part[0][name] for part in parts] for name in ("conv_id", "place")
        )
        return [*key_columns, [False] * len(parts), *encode_parts(parts)]

    schema = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, part BIGINT, "
        "whole BOOLEAN, text STRING, input_ids ARRAY<INT>, loss_mask ARRAY<BOOLEAN>"
    )
    map_slices = partial(tasks.map_slices, schema=schema, measure=itemgetter("size"))
    short_conversations = _group_turns_by_conversation(
        turns.join(long_conversations, join_condition, "left_anti")
    )
    long_conversation_turns = _range_partition_turns(
        turns.join(long_conversations, join_condition, "left_semi")
    )
    return map_slices(short_conversations, format_whole, size=_SLICE_BYTES).union(
        map_slices(long_conversation_turns, format_parts, size=part_bytes)
    )
