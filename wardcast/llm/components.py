"""Connected components, using union-find within each task and iterative graph contraction across the cluster."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wardcast.functions.sql import summarize
from wardcast.sources.scratch import materialize

EDGE_SCHEMA = "a bigint, b bigint"

# Number of edges a task buffers in memory at a time. Does not affect the results.
EDGES_PER_BATCH = 1 << 19

# Reusing a node ordering collapses stars immediately, while new random orderings shrink long chains by a constant factor.
STEPS_PER_ORDERING = 3


def union_sets(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each node pair in place. ``root`` maps each node to its set's minimum, on entry and on exit."""
    while (is_disjoint := root[left] != root[right]).any():
        left = root[left[is_disjoint]]
        right = root[right[is_disjoint]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := root[root], root):
            root[:] = grandparent


def build_star_edges(nodes: np.ndarray, root: np.ndarray) -> pa.RecordBatch:
    """Return one edge between each non-root node and its ``root``."""
    is_non_root = nodes[root] != nodes
    return pa.record_batch({"a": nodes[root][is_non_root], "b": nodes[is_non_root]})


def _contract_to_stars(
    links_at_once: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace edges with star graphs of the same connectivity, buffering about ``links_at_once`` edges at a time."""
    for first_batch in batches:
        buffered, n_buffered = [first_batch], len(first_batch)
        while n_buffered < links_at_once and (batch := next(batches, None)) is not None:
            buffered.append(batch)
            n_buffered += len(batch)
        endpoints = np.concatenate(
            [batch[column].to_numpy() for column in ("a", "b") for batch in buffered]
        )
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        union_sets(root := np.arange(len(nodes)), *np.split(node_indices, 2))
        yield build_star_edges(nodes, root)


def _drop_self_loops(edges: DataFrame, left: str, right: str) -> DataFrame:
    return materialize(
        edges.where(f"{left} != {right}").selectExpr(
            f"bigint({left}) AS a", f"bigint({right}) AS b"
        )
    )


def connected_components(
    edges: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return ``node`` and ``component`` (a representative node) for every node with an edge to another node.

    ``edges`` has the integer columns ``a`` and ``b``. In each iteration, every task first contracts its partition
    of the edges into stars, without a shuffle. Each node is then relabelled with the minimum of itself and its
    neighbours under the current ordering, and self-loops are dropped (Bögeholz, Brand and Todor, 2020).
    The expected number of iterations is logarithmic. Neighbours are partially aggregated before the shuffle
    and Spark splits skewed joins, so no single task collects all neighbours of a high-degree node.
    """
    edges = _drop_self_loops(edges, "a", "b")
    label_maps = []
    while n_edges := edges.count():
        coalesced = edges.coalesce(math.ceil(n_edges / links_at_once))
        stars = materialize(
            coalesced.mapInArrow(
                partial(_contract_to_stars, links_at_once), EDGE_SCHEMA
            )
        )
        seed = len(label_maps) // STEPS_PER_ORDERING
        order_expr = f"xxhash64(neighbour, {seed})" if seed else "neighbour"
        neighbourhoods = stars.selectExpr(
            "stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)"
        )
        label_map = materialize(
            summarize(
                neighbourhoods,
                ["node"],
                f"min_by(neighbour, {order_expr}) AS component",
            )
        )
        relabelled_edges = stars.join(label_map.toDF("a", "new_a"), "a").join(
            label_map.toDF("b", "new_b"), "b"
        )
        edges = _drop_self_loops(relabelled_edges, "new_a", "new_b")
        label_maps.append(label_map)
    labels = label_maps.pop() if label_maps else edges.toDF("node", "component")
    for label_map in reversed(label_maps):
        joined = label_map.join(labels.toDF("component", "later"), "component", "left")
        labels = joined.selectExpr("node", "coalesce(later, component) AS component")
    return labels
