"""Near-duplicate detection for embeddings by cosine similarity, prefiltered with randomised binary codes.

Each distinct vector is quantised to a code with correction factors, and only the codes are shuffled to its
nearest cells, where they give an unbiased similarity estimate and a confidence bound for each pair.
Full vectors are fetched only for pairs whose bound reaches the threshold. These are verified exactly, so there
are no false positives. An edge is missed only if its endpoints share no cell or the bound fails; both are rare.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.binary_codes import (
    CoarseQuantiser,
    Quantiser,
    rescale_rows,
    normalize_rows,
)
from tillhouse.llm.components import connected_components, local_roots
from tillhouse.llm.frames import broadcast_if_small, stored
from tillhouse.llm.tiling import TILE_PAIR_KEY, assign_tile_pairs
from tillhouse.sources.literals import create_local_dataframe

_LINK_SCHEMA = "node bigint, other bigint, links bigint"
_MAX_VALUES_PER_BATCH = 1 << 21


@dataclass(frozen=True)
class CosineSearchConfig:
    """Similarity search settings. Increasing ``probes`` or ``standard_errors`` improves recall at a higher cost."""

    threshold: float = 0.9
    # Number of cells each vector is indexed in.
    probes: int = 8
    standard_errors: float = 3.0
    # Maximum size (rows x dimensions) of the hash-based sample used to fit the cells and centre.
    sample_values: int = 1 << 22
    tile_vectors: int = 2048
    seed: int = 0


def near_duplicate_vectors(
    embeddings: DataFrame, search: CosineSearchConfig = CosineSearchConfig()
) -> DataFrame:
    """Return ``n_links``, ``component_id`` and a ``kept`` flag for each (``vec_id``, ``embedding``) row.

    Each connected component is identified by its minimum id, and rows with that id are kept. Vectors that
    are null, empty or zero, or contain a null or non-finite value, match nothing; vectors only match others
    of the same dimension. Duplicate rows match each other. A component's id is null only if all of its
    ids are null. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < search.threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda value: F.coalesce(F.abs(value) < float("inf"), F.lit(False))
    )
    node_id = F.when(
        is_finite & F.exists(vector, lambda value: value != 0), F.xxhash64(vector)
    )
    keyed = embeddings.select(
        F.col("vec_id").cast("bigint"), node_id.alias("node"), vector.alias("vector")
    )
    valid = keyed.filter(F.col("node").isNotNull())
    distinct = stored(
        valid.groupBy("node").agg(
            F.count("*").alias("copies"), F.first("vector").alias("vector")
        )
    )

    edges = create_local_dataframe(embeddings.sparkSession, [], _LINK_SCHEMA)
    for dimensions, count in (
        distinct.groupBy(F.size("vector")).count().filter("count > 1").collect()
    ):
        edges = edges.union(
            _find_links(
                distinct.filter(F.size("vector") == dimensions),
                dimensions,
                count,
                search,
            )
        )
    edges = stored(edges)

    degrees = (
        edges.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges), "node", "left")
    )
    nodes = distinct.join(degrees, "node", "left").select(
        "node",
        F.coalesce("root", "node").alias("root"),
        F.expr("copies - 1 + coalesce(links, 0)").alias("n_links"),
    )
    labelled = stored(
        keyed.drop("vector").join(
            broadcast_if_small(stored(nodes.filter("n_links > 0"))), "node", "left"
        )
    )
    min_ids = stored(
        labelled.dropna(subset="root")
        .groupBy("root")
        .agg(F.min("vec_id").alias("first"))
    )
    component_id = F.coalesce("first", "vec_id")
    return labelled.join(broadcast_if_small(min_ids), "root", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _find_links(
    vectors: DataFrame, dimensions: int, num_vectors: int, search: CosineSearchConfig
) -> DataFrame:
    """Return a compact edge list: each row connects ``node`` to ``other`` and adds ``links`` to the node's degree."""
    sample = (
        vectors.orderBy("node")
        .limit(max(search.sample_values // dimensions, 2))
        .select("vector")
        .toArrow()
    )
    unit_vectors = normalize_rows(_to_matrix(sample["vector"]))
    quantiser = Quantiser.fit(unit_vectors, search.seed)
    # Using about sqrt(n) cells balances the cost of cell assignment against the cost of searching the cells.
    coarse_quantiser = CoarseQuantiser.fit(
        unit_vectors,
        min(ceil(2 * sqrt(num_vectors)), ceil(len(unit_vectors) / 2)),
        search.threshold,
    )

    def encode_batches(batches):
        return (
            _encode(batch, quantiser, coarse_quantiser, search)
            for batch in batches
            if batch.num_rows
        )

    def select_candidates(tile_pair: pa.Table) -> pa.Table:
        return tile_pair.select(key_cols).take(
            np.union1d(*_candidate_pairs(tile_pair, quantiser, search))
        )

    def verify_candidates(tile_pair: pa.Table) -> pa.Table:
        return _exact_links(
            tile_pair, *_candidate_pairs(tile_pair, quantiser, search), search.threshold
        )

    encoded = stored(
        vectors.mapInArrow(
            encode_batches,
            f"{vectors.schema.toDDL()}, code binary, cells array<int>, clique int",
        )
    )
    members = encoded.select(
        "node",
        "code",
        "cells",
        "clique",
        F.explode("cells").alias("block"),
        F.lit(1).alias("size"),
    )
    tiled = assign_tile_pairs(members, search.tile_vectors)
    key_cols = [*TILE_PAIR_KEY, "tile", "node"]
    # Emit candidate nodes rather than candidate pairs, because a dense cluster has too many pairs.
    candidates = tiled.groupBy(*TILE_PAIR_KEY).applyInArrow(
        select_candidates, tiled.select(*key_cols).schema.toNullable()
    )
    verified_edges = (
        stored(candidates)
        .join(encoded, "node")
        .groupBy(*TILE_PAIR_KEY)
        .applyInArrow(verify_candidates, _LINK_SCHEMA)
    )

    # The vectors in a cell's core form a clique, so their edges are counted without pairwise comparison.
    core_nodes = encoded.filter(F.col("clique").isNotNull())
    totals = core_nodes.groupBy("clique").agg(
        F.min("node").alias("other"), F.sum("copies").alias("total")
    )
    clique_edges = core_nodes.join(F.broadcast(totals), "clique").select(
        "node", "other", F.col("total") - F.col("copies")
    )
    return verified_edges.union(clique_edges)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(len(list_array), -1)


def _encode(
    batch: pa.RecordBatch,
    quantiser: Quantiser,
    coarse_quantiser: CoarseQuantiser,
    search: CosineSearchConfig,
) -> pa.RecordBatch:
    unit_vectors = normalize_rows(_to_matrix(batch["vector"]))
    cells = coarse_quantiser.nearest(unit_vectors, search.probes)
    new_columns = {
        "code": pa.array([code.tobytes() for code in quantiser.encode(unit_vectors)]),
        "cells": pa.array(list(cells)),
        "clique": pa.array(
            cells[:, 0],
            mask=~coarse_quantiser.in_core(unit_vectors, cells[:, 0], search.threshold),
        ),
    }
    return pa.record_batch(dict(zip(batch.column_names, batch.columns)) | new_columns)


def _candidate_pairs(
    tile_pair: pa.Table, quantiser: Quantiser, search: CosineSearchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of pairs whose similarity upper bound reaches the threshold in both query directions."""
    block, left_tile, right_tile = (
        tile_pair[name][0].as_py() for name in TILE_PAIR_KEY
    )
    codes = np.frombuffer(b"".join(tile_pair["code"].to_pylist()), quantiser.layout)
    cells = _to_matrix(tile_pair["cells"])
    cliques = tile_pair["clique"].fill_null(-1).to_numpy()
    left_rows, right_rows = (
        np.flatnonzero(tile_pair["tile"].to_numpy() == tile)
        for tile in (left_tile, right_tile)
    )
    if not len(left_rows) or not len(right_rows):
        return left_rows[:0], right_rows[:0]

    def may_match(targets: np.ndarray, queries: np.ndarray) -> np.ndarray:
        return (
            quantiser.upper_bounds(
                codes[targets], codes[queries], search.standard_errors
            )
            >= search.threshold
        )

    def belongs_to_block(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        """Deduplicate pairs by assigning each to its lowest shared cell. Pairs within one clique are excluded."""
        shared = (cells[src][:, :, None] == cells[dst][:, None, :]).any(axis=2)
        same_clique = (cliques[src] == cliques[dst]) & (cliques[src] >= 0)
        return ~(shared & (cells[src] < block)).any(axis=1) & ~same_clique

    mask = may_match(left_rows, right_rows)
    left_idx, right_idx = np.nonzero(
        mask
        & (
            np.triu(mask.T, 1)
            if left_tile == right_tile
            else may_match(right_rows, left_rows).T
        )
    )
    return _filter_pairs(
        belongs_to_block,
        left_rows[left_idx],
        right_rows[right_idx],
        cells.shape[1] ** 2,
    )


def _exact_links(
    tile_pair: pa.Table, left_rows: np.ndarray, right_rows: np.ndarray, threshold: float
) -> pa.Table:
    nodes, copies = (tile_pair[name].to_numpy() for name in ("node", "copies"))
    vectors = rescale_rows(_to_matrix(tile_pair["vector"]))
    norms = np.linalg.norm(vectors, axis=1)

    def meets_threshold(src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        return (
            np.einsum("ij,ij->i", vectors[src], vectors[dst])
            / (norms[src] * norms[dst])
            >= threshold
        )

    left_rows, right_rows = _filter_pairs(
        meets_threshold, left_rows, right_rows, vectors.shape[1]
    )
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(
        degrees,
        np.concatenate([left_rows, right_rows]),
        copies[np.concatenate([right_rows, left_rows])],
    )
    roots = nodes[local_roots(len(nodes), left_rows, right_rows)]
    return pa.table({"node": nodes, "other": roots, "links": degrees}).filter(
        degrees > 0
    )


def _filter_pairs(
    predicate: Callable[[np.ndarray, np.ndarray], np.ndarray],
    left_rows: np.ndarray,
    right_rows: np.ndarray,
    values_per_pair: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Filter pairs in batches to bound memory, since the predicate allocates ``values_per_pair`` values for each."""
    mask = np.zeros(len(left_rows), bool)
    step = max(_MAX_VALUES_PER_BATCH // values_per_pair, 1)
    for start in range(0, len(left_rows), step):
        mask[start : start + step] = predicate(
            left_rows[start : start + step], right_rows[start : start + step]
        )
    return left_rows[mask], right_rows[mask]
