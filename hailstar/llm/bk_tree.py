"""Burkhard-Keller trees over 64-bit fingerprints, serialized to bytes for Spark to distribute."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

# A node's edge is its Hamming distance from its parent. Node 0 is the root.
_NODE_DTYPE = np.dtype([("value", "<u8"), ("parent", "<u4"), ("edge", "u1")])


def build(fingerprints: Iterable[int]) -> bytes:
    """Build a serialized BK-tree from one or more distinct unsigned fingerprints."""
    root, *remaining = fingerprints
    nodes, children = [(root, 0, 0)], {}
    for value in remaining:
        child = 0
        while child < len(nodes):
            parent = child
            edge = (value ^ nodes[parent][0]).bit_count()
            child = children.setdefault((parent, edge), len(nodes))
        nodes.append((value, parent, edge))
    return np.array(nodes, _NODE_DTYPE).tobytes()


class BKTree:
    def __init__(self, serialized: bytes):
        nodes = np.frombuffer(serialized, _NODE_DTYPE).tolist()
        self.values = [value for value, _, _ in nodes]
        self.children: list[dict[int, int]] = [{} for _ in nodes]
        for node, (_, parent, edge) in enumerate(nodes[1:], 1):
            self.children[parent][edge] = node

    def within(self, query: int, radius: int) -> Iterator[int]:
        """Yield the fingerprints within Hamming distance ``radius`` of ``query``.

        By the triangle inequality, a subtree can be pruned unless its edge is within ``radius`` of
        the parent's distance to the query.
        """
        stack = [0]
        while stack:
            node = stack.pop()
            distance = (query ^ self.values[node]).bit_count()
            if distance <= radius:
                yield self.values[node]
            for edge, child in self.children[node].items():
                if abs(edge - distance) <= radius:
                    stack.append(child)
