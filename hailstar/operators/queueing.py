"""Parallel FIFO matching over a single ordered event stream.

Offers are enqueued and expire in arrival order; a claim consumes the oldest active offer. Offers
are numbered, and ``gone`` counts those dequeued (claimed or expired). A claim increments it, and
every event clamps it between the cumulative expiry and offer counts. These shift-and-clamp steps
are closed under composition, so partitions can be summarized independently and the summaries
chained. This makes the replay a parallel prefix scan, regardless of how many events a queue has.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from hailstar.operators.layout import tasks_for
from hailstar.sources import scratch

OFFER, CLAIM, EXPIRY = 0, 1, 2

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _QueueState(NamedTuple):
    """Cumulative counts of offers enqueued, expired, and dequeued (claimed or expired)."""

    offered: int
    expired: int
    gone: int


def _compute_dequeue_bounds(
    kinds: np.ndarray, state: _QueueState
) -> tuple[np.ndarray, ...]:
    """Return each event's cumulative claim count and lower and upper bounds on dequeued offers."""
    claims = np.cumsum(kinds == CLAIM)
    lower = state.expired + np.cumsum(kinds == EXPIRY) - claims
    upper = state.offered + np.cumsum(kinds == OFFER) - claims
    stride = 1
    while stride < len(kinds):
        bounds = lower[stride:], upper[stride:]
        lower[stride:], upper[stride:] = lower[:-stride].clip(*bounds), upper[
            :-stride
        ].clip(*bounds)
        stride *= 2
    return claims, lower + claims, upper + claims


def _next_queue_state(
    kinds: np.ndarray, state: _QueueState, dequeued: int
) -> _QueueState:
    offered, expired = (
        int(np.count_nonzero(kinds == kind)) for kind in (OFFER, EXPIRY)
    )
    return _QueueState(state.offered + offered, state.expired + expired, int(dequeued))


def _summarize_partition(
    starts: Mapping[int, _QueueState], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield this partition's final dequeued count for both a full and an empty initial queue."""
    partition_id = TaskContext.get().partitionId()
    if partition_id not in starts:
        return
    state = starts[partition_id]
    end_bounds = np.array([state.expired, state.offered])
    for batch in batches:
        kinds = batch["kind"].to_numpy()
        claims, lower, upper = _compute_dequeue_bounds(kinds, state)
        end_bounds = (end_bounds + claims[-1]).clip(lower[-1], upper[-1])
        state = _next_queue_state(kinds, state, end_bounds[0])
    yield pa.record_batch(
        {"partition": [partition_id], "least": end_bounds[:1], "most": end_bounds[1:]}
    )


def _match_partition(
    starts: Mapping[int, _QueueState], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replay this partition and yield its matches. An offer dequeued before expiry was claimed."""
    state = starts.get(TaskContext.get().partitionId())
    for batch in batches:
        kinds = batch["kind"].to_numpy()
        claims, lower, upper = _compute_dequeue_bounds(kinds, state)
        dequeued = (state.gone + claims).clip(lower, upper)
        is_dequeue = np.diff(dequeued, prepend=state.gone) > 0
        is_claim = kinds == CLAIM
        is_expiry = kinds == EXPIRY
        is_matched = (is_claim & is_dequeue) | (is_expiry & ~is_dequeue)
        match_ids = np.where(is_claim, dequeued, state.expired + np.cumsum(is_expiry))
        output = pa.record_batch(
            {"item": batch["item"], "claims": is_claim, "ticket": match_ids}
        )
        yield output.filter(pa.array(is_matched))
        state = _next_queue_state(kinds, state, dequeued[-1])


def match_fifo(
    events: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Match claims to offers in FIFO order, giving each matched pair a unique ``ticket``.

    ``events`` has a bigint ``item`` and a ``kind``: an ``OFFER`` and a later ``EXPIRY`` for each
    offer, and a ``CLAIM`` for each claim. ``order_by`` must define a total order. Independent
    queues can be concatenated, since each ends empty. Returns ``(item, claims, ticket)``, where
    ``claims`` is true for the claim and false for the offer; unmatched items are omitted.
    Events are range-partitioned into ``num_partitions``, derived from the input size by default.
    """
    sorted_events = scratch.checkpoint_partitions(
        events.repartitionByRange(num_partitions or tasks_for(events), *order_by)
        .sortWithinPartitions(*order_by)
        .select("kind", "item")
    )
    # Both collect() calls below return only one row per partition.
    counts = sorted(
        sorted_events.groupBy(spark_partition_id())
        .agg(*(expr(f"count_if(kind = {kind})") for kind in (OFFER, CLAIM, EXPIRY)))
        .collect()
    )
    starts, offered, expired = {}, 0, 0
    for partition_id, offers, _, expiries in counts:
        starts[partition_id] = _QueueState(offered, expired, gone=expired)
        offered = offered + offers
        expired = expired + expiries

    summaries = sorted_events.mapInArrow(
        partial(_summarize_partition, dict(starts)),
        "partition BIGINT, least BIGINT, most BIGINT",
    )
    bounds = {
        partition_id: (lower, upper)
        for partition_id, lower, upper in summaries.collect()
    }
    dequeued = 0
    for partition_id, _, claims, _ in counts:
        starts[partition_id] = starts[partition_id]._replace(gone=dequeued)
        lower, upper = bounds[partition_id]
        dequeued = min(max(dequeued + claims, lower), upper)

    return sorted_events.mapInArrow(
        partial(_match_partition, starts), "item BIGINT, claims BOOLEAN, ticket BIGINT"
    )
