"""Connected components, computed in Spark for an edge DataFrame or in memory for a single task's edges."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import stored


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Given edges (``node``, ``other``), map each ``node`` to its ``root``, the minimum node in its component.

    Roots and isolated nodes are omitted. Each iteration reconnects a node's other smaller neighbours to its
    minimum neighbour and shortcuts every edge to its target's minimum neighbour, halving long paths. The
    edge count never grows, and adjacency lists are never collected, regardless of node degree.
    """
    edges = stored(
        _orient_edges(
            input_edges, F.col("node"), F.col("other"), F.lit(True)
        ).distinct()
    )
    while not edges.filter("moved").isEmpty():
        min_neighbours = stored(edges.groupBy("node").agg(F.min("root").alias("least")))
        joined = edges.join(min_neighbours, "node").join(
            min_neighbours.toDF("root", "beyond"), "root", "left"
        )
        is_min = F.col("root") == F.col("least")
        src = F.when(is_min, F.col("node")).otherwise(F.col("least"))
        edges = stored(
            _orient_edges(
                joined,
                src,
                F.coalesce("beyond", "root"),
                ~is_min | F.col("beyond").isNotNull(),
            )
        )
    return edges.select("node", "root").distinct()


def local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node index in each node's component, given the edges (``src``, ``dst``)."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots[roots], roots):
            roots = roots[roots]
    return roots


def _orient_edges(
    edges: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    return edges.filter(src != dst).select(*endpoints, changed.alias("moved"))
