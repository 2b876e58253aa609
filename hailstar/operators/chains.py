"""Compute linked-list lengths by parallel list contraction."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr

from hailstar.operators.combine import union_all
from hailstar.operators.layout import tasks_for, tasks_for_count
from hailstar.sources import scratch
from hailstar.tuning import fixed_shuffle_partitions

_ITERATIONS_PER_PASS = 4
_IS_COMPLETE_CHAIN = "link_in IS NULL AND link_out IS NULL"


def _contract_segments(
    segments: DataFrame, labels: Sequence[str], seed: int
) -> DataFrame:
    """Select one of each segment's two links, and merge segments that selected the same link.

    Selecting the link with the lower hash contracts a third of all links, whatever the list's
    shape. Complete chains have no links and are aggregated by label and length.
    """
    prefer_link_in = (
        f"link_out IS NULL OR xxhash64(link_in, {seed}) < xxhash64(link_out, {seed})"
    )
    link = f"IF(link_in IS NOT NULL AND ({prefer_link_in}), link_in, link_out)"
    complete_chain_key = (
        f"IF({_IS_COMPLETE_CHAIN}, struct({', '.join(labels)}, length), NULL)"
    )
    return (
        segments.selectExpr("*", f"{link} AS link", f"{complete_chain_key} AS alike")
        .groupBy("link", "alike")
        .agg(
            *(expr(f"max({label}) AS {label}") for label in labels),
            expr("max(nullif(link_in, link)) AS other_in"),
            expr("max(nullif(link_out, link)) AS other_out"),
            expr("count_if(link_in = link) - count_if(link_out = link) AS loose_end"),
            expr("IF(link IS NULL, max(length), sum(length)) AS length"),
            expr("IF(link IS NULL, sum(chains), 1) AS chains"),
        )
        .selectExpr(
            *labels,
            "IF(loose_end > 0, link, other_in) AS link_in",
            "IF(loose_end < 0, link, other_out) AS link_out",
            "length",
            "chains",
        )
    )


def chain_lengths(
    items: DataFrame, labels: Sequence[str], num_tasks: int | None = None
) -> DataFrame:
    """Count the ``chains`` of each ``length``, grouped by the ``labels`` of their first item.

    An item's ``link_in`` equals its predecessor's ``link_out``; links are null at a chain's ends.
    The result may have several rows per label and length. Each iteration leaves about two thirds
    of the segments, so total work is linear in the item count regardless of chain length. The first
    pass uses ``num_tasks`` tasks; later passes are sized by the number of remaining segments.
    """
    segments = items.selectExpr(
        *(f"IF(link_in IS NULL, {label}, NULL) AS {label}" for label in labels),
        "link_in",
        "link_out",
        "1L AS length",
        "1L AS chains",
    )
    spark = items.sparkSession
    num_tasks = num_tasks or tasks_for(items)
    seeds, completed = count(), []
    while True:
        for _ in range(_ITERATIONS_PER_PASS):
            segments = _contract_segments(segments, labels, next(seeds))
        with fixed_shuffle_partitions(spark, num_tasks):
            segments, metrics = scratch.materialize_with_metrics(
                segments, open=count_if(~expr(_IS_COMPLETE_CHAIN))
            )
        completed.append(segments.filter(_IS_COMPLETE_CHAIN))
        if not metrics["open"]:
            return union_all(completed).select(*labels, "length", "chains")
        segments = segments.filter(~expr(_IS_COMPLETE_CHAIN))
        num_tasks = tasks_for_count(spark, metrics["open"])
