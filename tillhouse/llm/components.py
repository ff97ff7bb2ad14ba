"""Connected components of a graph whose nodes are numeric text ids."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.operators.graph import connected_components

BLOCK_LINKS = 1_000_000


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every node in the materialized ``edges`` that is connected to a smaller node id.

    Near duplicates produce many redundant edges, so each block of edges is first contracted to stars within its
    partition. This leaves fewer edges and shorter paths for the distributed algorithm.
    """

    def contract_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block = np.empty((2, 0), np.int64)
        for batch in batches:
            block = np.hstack((block, [column.to_numpy() for column in batch.columns]))
            if block.shape[1] >= BLOCK_LINKS:
                yield contract_to_stars(block)
                block = block[:, :0]
        yield contract_to_stars(block)

    num_partitions = max(1, math.ceil(edges.count() / BLOCK_LINKS))
    return connected_components(
        edges.coalesce(num_partitions).mapInArrow(
            contract_partition, "node long, root long"
        )
    )


def contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Map each node in the ``(2, n)`` array ``edges`` to the smallest node id in its connected component."""
    nodes, node_indices = np.unique(edges.ravel(), return_inverse=True)
    roots = np.arange(len(nodes))
    node_indices = node_indices.reshape(2, -1)
    while node_indices.size:
        np.minimum.at(roots, node_indices.max(axis=0), node_indices.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        node_indices = roots[node_indices]
        node_indices = node_indices[:, node_indices[0] != node_indices[1]]
    return pa.record_batch({"node": nodes, "root": nodes[roots]})
