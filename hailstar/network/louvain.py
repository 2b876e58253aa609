"""Louvain community detection within blocks of zones, one bounded block per task."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

_RESTARTS = 4

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _run_local_moves(
    modularity_matrix: np.ndarray, labels: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move each node in turn to the community with the best modularity gain, until convergence."""
    off_diagonal = modularity_matrix - np.diag(modularity_matrix.diagonal())
    moved = True
    while moved:
        moved = False
        for node in rng.permutation(len(labels)):
            scores = np.bincount(labels, off_diagonal[node], len(labels))
            if scores.max() > scores[labels[node]] + 1e-12:
                labels[node], moved = scores.argmax(), True
    return np.unique(labels, return_inverse=True)[1]


def _louvain(modularity_matrix: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Run local moves, recurse on the aggregated community graph, then refine at node level."""
    labels = _run_local_moves(modularity_matrix, np.arange(len(modularity_matrix)), rng)
    if labels.max() + 1 == len(labels):
        return labels
    membership = np.eye(labels.max() + 1)[labels]
    return _run_local_moves(
        modularity_matrix,
        _louvain(membership.T @ modularity_matrix @ membership, rng)[labels],
        rng,
    )


def _detect_block_communities(edges: pa.Table) -> pa.Table:
    zones, first_edge_idx, src_idx = np.unique(
        edges["zone_sk"].to_numpy(), return_index=True, return_inverse=True
    )
    dst_idx = np.searchsorted(zones, edges["neighbour"].to_numpy())
    degree_shares = edges["zone_share"].to_numpy()[first_edge_idx]
    modularity_matrix = -np.outer(degree_shares, degree_shares)
    modularity_matrix[src_idx, dst_idx] += edges["edge_share"].to_numpy()
    trials = (
        _louvain(modularity_matrix, np.random.default_rng(seed))
        for seed in range(_RESTARTS)
    )
    labels = max(
        trials, key=lambda trial: modularity_matrix[trial[:, None] == trial].sum()
    )
    return pa.table({"zone_sk": zones, "community": zones[labels]})


def detect_communities(edges: DataFrame) -> DataFrame:
    """Assign each zone a ``community`` within its block using Louvain (Blondel et al. 2008).

    ``edges`` has ``block``, ``zone_sk`` and ``neighbour`` for both directions of every edge within
    a block, plus a self-loop per zone. ``edge_share`` and ``zone_share`` are the edge's weight and
    the zone's weighted degree, as fractions of the whole graph's total weighted degree.
    """
    return edges.groupBy("block").applyInArrow(
        _detect_block_communities, "zone_sk BIGINT, community BIGINT"
    )
