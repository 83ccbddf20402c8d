"""Exact Jaccard similarity self-join on word shingles, using T-occurrence search.

:mod:`~tillhouse.llm.shingles` assigns texts to blocks without missing any similar pair. Each task builds
the posting lists for one block, or for a pair of tiles from a large block, and uses DivideSkip to find
texts with the minimum overlap required by the threshold.

Texts are tokenized on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size
produces a single shingle. Null or blank texts produce no shingles and never match.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.components import connected_components
from tillhouse.llm.divide_skip import divide_skip
from tillhouse.llm.frames import (
    broadcast_if_small,
    document_key,
    pack_columns,
    row_hash,
    stored,
    unpack_columns,
)
from tillhouse.llm.shingles import ShingledCorpus
from tillhouse.llm.tiling import TILE_PAIR_KEY, assign_tile_pairs

SHINGLE_WORDS = 5
THRESHOLD = 0.75
TEXTS_PER_TILE = 128
# A text occupies one tile slot per this many shingles.
_SHINGLES_PER_SLOT = 2000
_EDGE_SCHEMA = pa.schema(
    [("node", pa.int64()), ("other", pa.int64()), ("similarity", pa.float64())]
)


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``class_size`` for each (``doc_id``, ``text``) row.

    ``component_id`` is the smallest id in the connected component, and is null only if all its ids are null.
    Rows with null or duplicate ids are treated as regular documents. Other columns are ignored, and empty
    input returns an empty result.
    """
    clusters = _assign_clusters(
        ShingledCorpus(docs, shingle_words), _to_fraction(threshold), tile_texts
    )
    return clusters.select(
        "doc.doc_id",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        "class_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Keep exactly one row per cluster, with all its columns: the smallest id, with ties broken by content hash."""
    clusters = _assign_clusters(
        ShingledCorpus(docs, shingle_words), _to_fraction(threshold), tile_texts
    ).filter("class_size > 1")
    doc_counts = clusters.groupBy(
        "doc", (F.col("doc") == F.col("first")).alias("stays")
    ).count()
    duplicate_keys = stored(doc_counts.filter("not stays or count > 1"))
    rows = pack_columns(docs, doc=document_key(), content=row_hash(docs))
    canonical_copies = rows.join(
        broadcast_if_small(duplicate_keys.filter("stays")), "doc", "left_semi"
    )
    deduplicated = canonical_copies.groupBy("doc").agg(
        F.min_by("row", "content").alias("row")
    )
    return unpack_columns(
        rows.join(broadcast_if_small(duplicate_keys), "doc", "left_anti")
    ).union(unpack_columns(deduplicated))


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    tile_texts: int = TEXTS_PER_TILE,
) -> DataFrame:
    """Return each similar pair of distinct texts once, as ``doc_id``, ``other_id`` and ``similarity``.

    Exact duplicates are represented by their smallest id. The number of pairs is quadratic in the size of a
    near-duplicate group, so prefer :func:`cluster_near_duplicates` when cluster membership is enough.
    """
    corpus = ShingledCorpus(docs, shingle_words)
    exact_threshold = _to_fraction(threshold)
    members = _get_block_members(corpus, exact_threshold)
    edges = _search(
        stored(assign_tile_pairs(members, tile_texts)),
        corpus.sets(members),
        exact_threshold,
        every_link=True,
    ).distinct()
    doc_keys = corpus.documents.groupBy("node").agg(F.min("doc").alias("doc"))
    doc_pairs = edges.join(doc_keys, "node").join(
        doc_keys.toDF("other", "partner"), "other"
    )
    return doc_pairs.select(
        F.least("doc", "partner")["doc_id"].alias("doc_id"),
        F.greatest("doc", "partner")["doc_id"].alias("other_id"),
        "similarity",
    )


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(1_000_000)


def _get_block_members(corpus: ShingledCorpus, threshold: Fraction) -> DataFrame:
    size = F.ceil(F.col("n_shingles") / _SHINGLES_PER_SLOT).alias("size")
    return corpus.blocks(threshold).select(
        "block", "node", size, F.lit(None).cast("bigint").alias("clique")
    )


def _assign_clusters(
    corpus: ShingledCorpus, threshold: Fraction, tile_texts: int
) -> DataFrame:
    """Return each row's ``doc`` and ``n_shingles``, with its cluster's ``first`` document and ``class_size``."""
    with_roots = corpus.documents.join(
        _find_component_roots(corpus, threshold, tile_texts), "node", "left"
    )
    with_roots = with_roots.filter("n_shingles > 0").select(
        "doc", "n_shingles", F.coalesce("root", "node").alias("root")
    )
    cluster_stats = with_roots.groupBy("root").agg(
        F.min("doc").alias("first"), F.count("*").alias("class_size")
    )
    clustered = with_roots.join(
        broadcast_if_small(stored(cluster_stats.filter("class_size > 1"))),
        "root",
        "left",
    )
    rows = clustered.unionByName(
        corpus.documents.filter("n_shingles = 0"), allowMissingColumns=True
    )
    return rows.withColumns(
        {
            "first": F.coalesce("first", "doc"),
            "class_size": F.coalesce("class_size", F.lit(1)),
        }
    )


def _find_component_roots(
    corpus: ShingledCorpus, threshold: Fraction, tile_texts: int
) -> DataFrame:
    """Find the similarity graph's connected components, skipping pairs already known to be connected.

    The first pass compares each multi-tile block against a sample of itself, which connects large groups of
    near-duplicates. The second pass compares all pairs still disconnected, so no edge between clusters is missed.
    """
    members = _get_block_members(corpus, threshold)
    shingle_sets = corpus.sets(members)
    first_pass = stored(assign_tile_pairs(members, tile_texts, first_tile_only=True))
    roots = connected_components(_search(first_pass, shingle_sets, threshold))
    pending = first_pass.filter("tiles > 1 and tile = right").join(
        roots, "node", "left"
    )
    clique_members = stored(
        pending.select("block", "node", "size", F.col("root").alias("clique"))
    )
    new_edges = stored(
        _search(
            stored(assign_tile_pairs(clique_members, tile_texts)),
            shingle_sets,
            threshold,
        ).select("node", "other")
    )
    return (
        roots if new_edges.isEmpty() else connected_components(new_edges.union(roots))
    )


def _search(
    assignments: DataFrame,
    shingle_sets: DataFrame,
    threshold: Fraction,
    every_link: bool = False,
) -> DataFrame:
    def search_tile_pair(tile_pair: pa.Table) -> pa.Table:
        edges = _find_similarity_edges(tile_pair, threshold, every_link)
        return pa.Table.from_pylist(
            [dict(zip(_EDGE_SCHEMA.names, edge)) for edge in edges], _EDGE_SCHEMA
        )

    # Tile pairs vary 100x in size. Range partitioning balances this skew; hash partitioning would not.
    grouped = (
        shingle_sets.join(broadcast_if_small(assignments, 128), "node")
        .repartitionByRange(*TILE_PAIR_KEY)
        .groupBy(*TILE_PAIR_KEY)
    )
    return grouped.applyInArrow(
        search_tile_pair, "node bigint, other bigint, similarity double"
    )


def _find_similarity_edges(
    tile_pair: pa.Table, threshold: Fraction, every_link: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield similarity edges by probing the inverted index with each text, shortest first, and then indexing it."""
    rows = sorted(
        tile_pair.to_pylist(), key=lambda row: (len(row["shingles"]), row["node"])
    )
    shingle_sets = [np.frombuffer(row["shingles"], np.int64) for row in rows]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    tiles = np.array([row["tile"] for row in rows])
    cluster_ids = np.array(
        [row["node"] if row["clique"] is None else row["clique"] for row in rows]
    )
    within_tile = rows[0]["left"] == rows[0]["right"]

    for query, posting_lists in enumerate(_init_posting_lists(shingle_sets)):
        size = len(shingle_sets[query])
        min_overlap = ceil(threshold * size)
        eligible = ((sizes >= min_overlap) & (within_tile | (tiles != tiles[query])))[
            :query
        ]
        candidates = np.flatnonzero(
            eligible & (cluster_ids[:query] != cluster_ids[query])
        ).tolist()
        for match, overlap in divide_skip(
            [postings for postings in posting_lists if postings] if candidates else [],
            min_overlap,
            candidates,
        ):
            union_size = size + len(shingle_sets[match]) - overlap
            if overlap * threshold.denominator >= union_size * threshold.numerator:
                yield rows[query]["node"], rows[match]["node"], overlap / union_size
                if not every_link:
                    cluster_ids[cluster_ids == cluster_ids[query]] = cluster_ids[match]
                    candidates[:] = np.flatnonzero(
                        eligible & (cluster_ids[:query] != cluster_ids[query])
                    ).tolist()
        for postings in posting_lists:
            postings.append(query)


def _init_posting_lists(shingle_sets: list[np.ndarray]) -> Iterator[list[list[int]]]:
    """Yield each set's posting lists for shingles found in multiple sets. Lists start empty and are shared across sets."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    list_indices = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[shingle_ids]
    posting_lists = [[] for _ in range(list_indices.max() + 1)]
    for indices in np.split(
        list_indices,
        np.cumsum([len(shingles) for shingles in shingle_sets[:-1]], dtype=int),
    ):
        yield [posting_lists[index] for index in indices[indices >= 0].tolist()]
