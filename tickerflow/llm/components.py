"""Union-find for links found inside one task, and component ids over all tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.graph import connected_components


class LocalUnion:
    """Union-find over ``0..size-1`` that takes links in whole arrays."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Join the sets of ``left[i]`` and ``right[i]`` for every ``i``."""
        while True:
            a, b = self.root[left], self.root[right]
            apart = a != b
            if not apart.any():
                return
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(self.root, np.maximum(a, b), np.minimum(a, b))
            while True:
                above = self.root[self.root]
                if (above == self.root).all():
                    break
                self.root = above

    def spanning(self) -> tuple[np.ndarray, np.ndarray]:
        """One link from every member that is not a root to its root."""
        members = np.flatnonzero(self.root != np.arange(len(self.root)))
        return members, self.root[members]


def component_ids(members: DataFrame, links: DataFrame) -> DataFrame:
    """``node, component_id``: the least id reachable from each node.

    ``members`` has columns ``id, node`` (several ids may share a node);
    ``links`` has ``src, dst`` nodes.  Ids are folded per node before any
    join, so a node with very many ids costs one row.
    """
    nodes = members.groupBy("node").agg(F.min("id").alias("least_id"))
    found = connected_components(links)
    grouped = nodes.join(found, "node", "left").select(
        "node", "least_id", F.coalesce("component", "node").alias("component"))
    least = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    return grouped.join(least, "component").select("node", "component_id")
