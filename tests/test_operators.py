from __future__ import annotations

import math
import random
from collections import Counter, deque
from datetime import timedelta
from decimal import Decimal

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hailstar.operators.chains import chain_lengths
from hailstar.operators.combine import as_lookup
from hailstar.operators.fingerprints import compute_fingerprints
from hailstar.operators.quantiles import exact_quantiles
from hailstar.operators.queueing import CLAIM, EXPIRY, OFFER, match_fifo
from hailstar.operators.spells import sessionize
from hailstar.sources.literals import create_literal_df
from tests.compare import assert_same_records, final_plan, records
from tests.rows import NOON

few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)
PROBABILITIES = {"least": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "most": 1}


def test_quantiles_interpolate_exactly(spark):
    df = create_literal_df(
        spark, [(None, value) for value in (1, 1, None, 2, 10)], "k STRING, v INT"
    )
    result_df = exact_quantiles(
        df, ["k"], "v", {"p50": 0.5, "p90": 0.9}, "DECIMAL(9, 2)"
    )
    assert records(result_df) == [(None, 4, Decimal("1.5"), Decimal("7.6"))]


@few_examples
@given(
    st.lists(
        st.lists(st.integers(-3, 3).map(float) | st.floats(-1e6, 1e6), min_size=1),
        min_size=10,
        max_size=30,
    )
)
def test_quantiles_match_numpy(spark, groups):
    large_group = np.random.default_rng(0).normal(600, 20, 3000).round(1).tolist()
    groups = [*groups, large_group]
    rows = [(key, value) for key, values in enumerate(groups) for value in values]
    df = create_literal_df(spark, rows, "k INT, v DOUBLE")
    actual = sorted(records(exact_quantiles(df, ["k"], "v", PROBABILITIES)))
    assert [row[:2] for row in actual] == [
        (key, len(values)) for key, values in enumerate(groups)
    ]
    for row, values in zip(actual, groups):
        assert row[2:] == pytest.approx(
            np.quantile(values, [*PROBABILITIES.values()]), abs=1e-8
        )


@few_examples
@given(st.lists(st.tuples(st.integers(0, 2), st.integers(0, 150)), min_size=20))
def test_sessionize_matches_sequential_reference(spark, events):
    events = [
        (key, NOON + timedelta(seconds=half_seconds / 2))
        for key, half_seconds in events
    ]
    expected = []
    for key, time in sorted(events):
        if (
            expected
            and expected[-1][0] == key
            and time - expected[-1][2] <= timedelta(seconds=3)
        ):
            expected[-1] = (key, expected[-1][1], time, expected[-1][3] + 1)
        else:
            expected.append((key, time, time, 1))
    events_df = create_literal_df(spark, events, "k INT, t TIMESTAMP_NTZ")
    assert_same_records(records(sessionize(events_df, ["k"], "t", 3)), expected)


def test_fingerprints_ignore_row_order_but_detect_content_changes(spark):
    groups = [
        [(None, math.nan, "a"), (0.0, 1.0, "b")],
        [(-0.0, 1.0, "b"), (None, math.nan, "a")],
        [(math.nan, None, "a"), (0.0, 1.0, "b")],
        [(None, math.nan, "a "), (0.0, 1.0, "b")],
        [(None, math.nan, "a"), (0.0, 1.0, "b")] * 3,
    ]
    rows = [(key, *row) for key, group in enumerate(groups) for row in group]
    df = create_literal_df(spark, rows, "k INT, a DOUBLE, b DOUBLE, c STRING")
    fingerprints = [
        str(row[2])
        for row in sorted(records(compute_fingerprints(df, ["k"], ["a", "b", "c"])))
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 4


@pytest.mark.parametrize(("limit", "broadcast"), [(10**6, True), (10**4, False)])
def test_lookup_is_broadcast_only_within_size_limit(spark, configure, limit, broadcast):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    lookup_df = spark.range(100).selectExpr("id", "repeat('x', 200) AS name")
    joined_df = spark.range(1000).join(as_lookup(lookup_df, limit), "id")
    assert ("BroadcastHashJoin" in final_plan(joined_df)) == broadcast
    assert joined_df.count() == 100


@pytest.mark.parametrize(("claim_share", "partitions"), [(0.2, 3), (0.5, 23), (0.8, 8)])
def test_parallel_fifo_matches_sequential_reference(
    spark, configure, monkeypatch, claim_share, partitions
):
    monkeypatch.setattr(
        "hailstar.operators.queueing.tasks_for", lambda num_events: partitions
    )
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    rng, events = random.Random(partitions), []
    for item in range(1500):
        time = rng.randrange(400)
        if rng.random() < claim_share:
            events.append((time, CLAIM, item))
        else:
            events += [(time, OFFER, item), (time + 6, EXPIRY, item)]

    queue, expected = deque(), set()
    for _, event_type, item in sorted(events):
        if event_type == OFFER:
            queue.append(item)
        elif event_type == CLAIM and queue:
            expected.add((item, queue.popleft()))
        elif event_type == EXPIRY and item in queue:
            queue.remove(item)

    events_df = create_literal_df(spark, events, "time INT, kind INT, item BIGINT")
    matches = records(match_fifo(events_df, ["time", "kind", "item"]))
    offers = {match_id: item for item, is_claim, match_id in matches if not is_claim}
    assert {
        (item, offers[match_id]) for item, is_claim, match_id in matches if is_claim
    } == expected
    assert len(matches) == 2 * len(expected)


def test_chains_of_any_length_are_counted_by_head_label(spark):
    chains = [("a", 1), ("a", 1), (None, 2), ("b", 3), ("b", 700)]
    nodes, next_link_id = [], 0
    for label, length in chains:
        links = [None, *range(next_link_id, next_link_id + length - 1), None]
        nodes += [
            (label if i == 0 else "z", links[i], links[i + 1]) for i in range(length)
        ]
        next_link_id += length
    nodes_df = create_literal_df(
        spark, nodes, "label STRING, link_in BIGINT, link_out BIGINT"
    )
    actual = Counter()
    for label, length, count in records(chain_lengths(nodes_df, ["label"])):
        actual[label, length] += count
    assert actual == Counter(chains)
