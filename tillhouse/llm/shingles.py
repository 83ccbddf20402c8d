"""Build shingle sets for a corpus and group candidate matches into blocks using prefix filtering.

Each set's shingles follow one global order, rarest first. Two sets with a Jaccard similarity of ``t``
share a shingle in their prefixes, the first ``1 - t`` of each. A shingle's block is the smallest tag of any
text containing it, and a text is assigned to the blocks of its prefix shingles. Similar texts therefore share
a block, near-duplicates fall into only one or two, and a text with enough unique shingles falls into none.

Shingles and texts (``node``) are identified by 64-bit hashes. To rank the shingles, a posting packs the
high bits of the shingle hash (``code``) and the low bits of the text hash (``tag``) into eight bytes. Code
or tag collisions assign texts to extra blocks, but the search within each block remains exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from fractions import Fraction
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    DOCUMENT_KEY_TYPE,
    broadcast_if_small,
    keyed_texts,
    stored,
)
from tillhouse.llm.hashing import TokenizedText, rolling_hashes, tokenize_rows
from tillhouse.llm.tasks import iter_chunks, map_rows

_TAG_BITS = 38
_TAG_MASK = (1 << _TAG_BITS) - 1
_POSTINGS_PER_BUCKET = 1_000_000
_COMMON_PROBES = 8
_COMMON_SHINGLES = 500_000
_COMMON_RANK = 1 << 40


class _CommonShingles(NamedTuple):
    """Ranks and blocks, sorted by code, for shingles whose posting list could overload a single task.

    The resulting links do not depend on the choice of ranks or blocks, so estimating them keeps results exact.
    """

    codes: np.ndarray
    ranks: np.ndarray
    blocks: np.ndarray

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of matching codes in the input and in this table."""
        table_indices = np.searchsorted(self.codes, codes)
        match_indices = np.flatnonzero(
            (table_indices < len(self.codes))
            & (np.append(self.codes, 0)[table_indices] == codes)
        )
        return match_indices, table_indices[match_indices]


class ShingledCorpus:
    """A corpus represented as shingle sets. ``documents`` holds each row's ``doc``, ``node`` and ``n_shingles``."""

    def __init__(self, docs: DataFrame, length: int):
        if length < 1:
            raise ValueError("a shingle needs at least one word")

        def compute_shingle_stats(rows):
            for doc, words in tokenize_rows(rows):
                shingles = _shingle_set(words, length)
                probes = (
                    shingles[[doc["version"] % len(shingles), 0]].tolist()
                    if len(shingles)
                    else (None, None)
                )
                yield doc, doc["version"], len(shingles), np.count_nonzero(
                    ~_run_start_mask(shingles >> _TAG_BITS)
                ), *probes

        texts_df = keyed_texts(docs)
        schema = f"doc {DOCUMENT_KEY_TYPE}, node bigint, n_shingles bigint, collisions bigint, probe bigint, least bigint"
        self.documents = stored(map_rows(texts_df, compute_shingle_stats, schema))
        self._texts = texts_df.select(F.col("doc.version").alias("node"), "text")
        self._length = length

    def blocks(self, threshold: Fraction) -> DataFrame:
        """Return (``block``, ``node``, ``n_shingles``) rows so that any two texts meeting ``threshold`` share a block."""
        code_counts_df = (
            self._shared_codes()
            .groupBy("tag", "rank", "block")
            .agg(F.sum("codes").alias("codes"))
        )
        suffix_window = Window.partitionBy("tag").orderBy(
            F.desc("rank"), F.desc("block")
        )
        suffix_counts_df = code_counts_df.withColumn(
            "from_here", F.sum("codes").over(suffix_window)
        )
        texts_df = self.documents.select("node", "n_shingles", "collisions").distinct()
        joined_df = suffix_counts_df.join(
            texts_df.withColumn("tag", F.col("node").bitwiseAND(_TAG_MASK)), "tag"
        )
        max_overlap = F.col("from_here") + F.col("collisions")
        prefix_df = joined_df.filter(
            max_overlap * threshold.denominator
            >= F.col("n_shingles") * threshold.numerator
        )
        return stored(prefix_df.select("block", "node", "n_shingles").distinct())

    def sets(self, nodes_df: DataFrame) -> DataFrame:
        """Return each distinct ``node`` of a materialized DataFrame, with its sorted hashes packed in ``shingles``."""
        length = self._length

        def pack_shingles(rows):
            return (
                (node, shingles.tobytes())
                for node, shingles in _distinct_shingle_sets(rows, length)
            )

        texts_df = self._texts.join(
            broadcast_if_small(nodes_df.select("node")), "node", "left_semi"
        )
        return stored(
            map_rows(
                texts_df, pack_shingles, "node bigint, shingles binary"
            ).dropDuplicates(["node"])
        )

    def _shared_codes(self) -> DataFrame:
        """Count each text's shared codes by rank (posting list length) and block.

        Postings are shuffled as one packed row per text batch and shingle bucket. To avoid skew, postings
        of common shingles are partitioned by text instead, which spreads their lists over all buckets.
        """
        sc = self._texts.sparkSession.sparkContext
        length = self._length
        n_postings = self.documents.agg(F.sum("n_shingles")).first()[0] or 0
        n_buckets = max(
            ceil(n_postings / _POSTINGS_PER_BUCKET), 4 * sc.defaultParallelism
        )
        common = self._common_shingles()

        def partition_postings(rows):
            for batch in iter_chunks(
                _distinct_shingle_sets(rows, length),
                _POSTINGS_PER_BUCKET,
                lambda row: len(row[1]) + 32,
            ):
                yield from _pack_postings_by_bucket(batch, n_buckets, common)

        def invert_bucket(table: pa.Table) -> pa.Table:
            return _invert_postings(
                np.frombuffer(b"".join(table["postings"].to_pylist()), np.int64), common
            )

        postings_df = map_rows(
            self._texts, partition_postings, "bucket int, postings binary"
        )
        return postings_df.groupBy("bucket").applyInArrow(
            invert_bucket, "tag bigint, rank bigint, block bigint, codes bigint"
        )

    def _common_shingles(self) -> _CommonShingles:
        """Estimate the common shingles by sampling one shingle per text.

        A common shingle's block is the most frequent minimum hash among the texts it was sampled from.
        """
        texts_df = (
            self.documents.filter("n_shingles > 0")
            .select("node", "probe", "least")
            .distinct()
        )
        counts_by_probe = texts_df.groupBy("probe", "least").count().groupBy("probe")
        probe_stats_df = counts_by_probe.agg(
            F.sum("count").alias("probes"), F.max_by("least", "count").alias("block")
        )
        top_probes_df = (
            probe_stats_df.filter(F.col("probes") >= _COMMON_PROBES)
            .orderBy(F.desc("probes"))
            .limit(_COMMON_SHINGLES)
        )
        shingles, probe_counts, blocks = (
            np.array(sorted(top_probes_df.collect()), np.int64).reshape(-1, 3).T
        )
        return _CommonShingles(
            shingles >> _TAG_BITS, probe_counts + _COMMON_RANK, blocks.copy()
        )


def _shingle_set(words: TokenizedText, length: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes. A text shorter than ``length`` has one, or none if it has no words."""
    hashes = np.sort(
        rolling_hashes(words.hashes, max(min(length, len(words.hashes)), 1)).view(
            np.int64
        )
    )
    return hashes[_run_start_mask(hashes)]


def _run_start_mask(values: np.ndarray) -> np.ndarray:
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def _distinct_shingle_sets(
    rows: Iterable[tuple[int, bytes]], length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield the node and shingle set of each distinct text in a partition."""

    def deduplicate_rows():
        seen = set()
        for node, text in rows:
            if node not in seen:
                seen.add(node)
                yield node, text

    return (
        (node, _shingle_set(words, length))
        for node, words in tokenize_rows(deduplicate_rows())
    )


def _pack_postings_by_bucket(
    shingle_sets: list[tuple[int, np.ndarray]], n_buckets: int, common: _CommonShingles
) -> Iterator[tuple[int, bytes]]:
    shingles = np.concatenate([hashes for _, hashes in shingle_sets])
    tags = np.repeat(
        np.array([node & _TAG_MASK for node, _ in shingle_sets]),
        [len(hashes) for _, hashes in shingle_sets],
    )
    postings = (shingles & ~_TAG_MASK) | tags
    bucket_ids = shingles % n_buckets
    common_indices, _ = common.find(shingles >> _TAG_BITS)
    bucket_ids[common_indices] = tags[common_indices] % n_buckets
    order = np.argsort(bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable")
    for indices in np.split(order, np.flatnonzero(_run_start_mask(bucket_ids[order])))[
        1:
    ]:
        yield int(bucket_ids[indices[0]]), postings[indices].tobytes()


def _invert_postings(postings: np.ndarray, common: _CommonShingles) -> pa.Table:
    postings = np.sort(postings)
    postings = postings[_run_start_mask(postings)]
    codes = postings >> _TAG_BITS
    tags = postings & _TAG_MASK
    run_starts = np.flatnonzero(_run_start_mask(codes))
    run_lengths = np.diff(run_starts, append=len(codes))
    ranks = run_lengths.copy()
    blocks = tags[run_starts]
    match_indices, table_indices = common.find(codes[run_starts])
    ranks[match_indices], blocks[match_indices] = (
        common.ranks[table_indices],
        common.blocks[table_indices],
    )
    ranks = np.repeat(ranks, run_lengths)
    blocks = np.repeat(blocks, run_lengths)
    shared = pa.table({"tag": tags, "rank": ranks, "block": blocks}).filter(ranks > 1)
    counts = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    return counts.rename_columns({"count_all": "codes"})
