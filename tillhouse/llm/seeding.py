"""Find the word k-mers (seeds) shared by multiple documents, and the first occurrence of each.

One Spark row per k-mer would be many times larger than the text. Instead, each block of documents emits its
distinct k-mers once, packed into one request row per hash bucket, and each bucket returns packed responses for
the shared ones. A bucket therefore receives a k-mer at most once per block, however frequent it is.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.hashing import mix64, rolling_hashes
from tillhouse.llm.tasks import map_rows

# Seeds that first occur in the same window of this many positions form a cell and are searched together.
SEEDS_PER_CELL = 32

_BUCKET_SEEDS = 1_000_000
_SEED_REQUEST_DTYPE = np.dtype(
    [
        ("seed", "u8"),
        ("index", "u4"),
        ("start", "i4"),
        ("places", "i4"),
        ("several", "?"),
    ]
)
_SEED_RESPONSE_DTYPE = np.dtype(
    [("seed", "u8"), ("doc", "i8"), ("start", "i4"), ("tiles", "i4")]
)
_RUNS_SCHEMA = "doc bigint, start int, length int, source bigint, at int, tiles int"


def find_first_occurrences(
    docs: DataFrame,
    n_words: int,
    seed_length: int,
    tile_capacity: int,
    slice_index: int,
    n_slices: int,
) -> DataFrame:
    """Return packed ``answers`` per ``block``: the first occurrence and tile count of each shared seed in a hash slice.

    ``docs`` must have ``block``, a ``doc`` ID numbered from the block ID, ``words`` and the position mask ``seeded``.
    """
    n_buckets = n_words // (n_slices * _BUCKET_SEEDS) + 1

    def build_requests(rows):
        for block, group in groupby(rows, itemgetter(0)):
            seeds, doc_ids, starts = _extract_seeds(*list(zip(*group))[1:], seed_length)
            in_slice = np.flatnonzero(seeds.astype("u4") % n_slices == slice_index)
            order = in_slice[np.argsort(seeds[in_slice])]
            run_starts, run_lengths = find_equal_runs(seeds[order])
            first = np.minimum.reduceat(order, run_starts)
            last = np.maximum.reduceat(order, run_starts)
            fields = (
                seeds[first],
                doc_ids[first] - block,
                starts[first],
                run_lengths,
                doc_ids[first] != doc_ids[last],
            )
            for bucket, payload in _pack_records_by_key(
                ((seeds[first] >> 32) * n_buckets) >> 32, fields, _SEED_REQUEST_DTYPE
            ):
                yield bucket, block, payload

    def build_responses(rows):
        for _, group in groupby(rows, itemgetter(0)):
            _, blocks, payloads = zip(*group)
            requests = np.frombuffer(b"".join(payloads), _SEED_REQUEST_DTYPE)
            blocks = np.repeat(
                blocks,
                [len(payload) // _SEED_REQUEST_DTYPE.itemsize for payload in payloads],
            )
            seeds = requests["seed"].copy()
            order = np.argsort(seeds)
            _, run_lengths = find_equal_runs(seeds[order])
            is_shared = requests["several"].copy()
            is_shared[order[np.repeat(run_lengths > 1, run_lengths)]] = True
            requests = requests[is_shared]
            blocks = blocks[is_shared]
            doc_ids = blocks + requests["index"]
            order = np.argsort(doc_ids)
            requests = requests[order]
            blocks = blocks[order]
            doc_ids = doc_ids[order]
            _, first, inverse = np.unique(
                requests["seed"], return_index=True, return_inverse=True
            )
            tile_counts = np.ceil(
                np.bincount(inverse, requests["places"]) / tile_capacity
            )
            fields = (
                requests["seed"],
                doc_ids[first][inverse],
                requests["start"][first][inverse],
                tile_counts[inverse],
            )
            yield from _pack_records_by_key(blocks, fields, _SEED_RESPONSE_DTYPE)

    requests_df = map_rows(
        docs.select("block", "doc", "words", "seeded"),
        build_requests,
        "bucket int, block bigint, seeds binary",
    )
    partitioned_df = requests_df.repartitionById(
        n_buckets, "bucket"
    ).sortWithinPartitions("bucket")
    return map_rows(partitioned_df, build_responses, "block bigint, answers binary")


def find_shared_runs(
    docs: DataFrame, responses_df: DataFrame, seed_length: int
) -> DataFrame:
    """Group consecutive shared seeds into runs.

    Each row describes ``length`` seeds from ``start`` in ``doc`` that first occur from position ``at`` in ``source``.
    A run stays within one cell of its source, and all its seeds have the same number of ``tiles``.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(_RUNS_SCHEMA))

    def build_runs(block: pa.Table, responses: pa.Table) -> pa.Table:
        if not responses.num_rows:
            return arrow_schema.empty_table()
        shared_seeds = np.frombuffer(
            b"".join(responses["answers"].to_pylist()), _SEED_RESPONSE_DTYPE
        )
        seeds, doc_ids, starts = _extract_seeds(
            *(block[name].to_pylist() for name in ("doc", "words", "seeded")),
            seed_length,
        )
        indices = (
            pc.index_in(seeds, pa.array(shared_seeds["seed"].copy()))
            .fill_null(-1)
            .to_numpy()
        )
        doc_ids = doc_ids[indices >= 0]
        starts = starts[indices >= 0]
        first = shared_seeds[indices[indices >= 0]]
        source_ids = first["doc"]
        source_starts = first["start"]
        offsets = np.arange(len(starts))
        run_starts, run_lengths = find_equal_runs(
            doc_ids,
            starts - offsets,
            source_ids,
            source_starts - offsets,
            source_starts // SEEDS_PER_CELL,
            first["tiles"],
        )
        runs = [
            doc_ids[run_starts],
            starts[run_starts],
            run_lengths,
            source_ids[run_starts],
            source_starts[run_starts],
            first["tiles"][run_starts],
        ]
        return pa.table(runs, schema=arrow_schema)

    docs_by_block = docs.select("block", "doc", "words", "seeded").groupBy("block")
    return docs_by_block.cogroup(responses_df.groupBy("block")).applyInArrow(
        build_runs, _RUNS_SCHEMA
    )


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive rows that are equal in all columns."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    run_starts = np.flatnonzero(is_run_start)
    return run_starts, np.diff(run_starts, append=len(is_run_start))


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the range index and value of every element in the given ranges."""
    range_indices = np.arange(len(sizes)).repeat(sizes)
    return range_indices, (starts + sizes - sizes.cumsum())[range_indices] + np.arange(
        len(range_indices)
    )


def _extract_seeds(
    doc_ids: Sequence[int],
    words: Sequence[bytes],
    seed_masks: Sequence[bytes],
    seed_length: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, document ID and start position of every seed."""
    sizes = np.array([len(mask) for mask in seed_masks])
    is_seed = np.frombuffer(b"".join(seed_masks), bool)
    seeds = mix64(
        rolling_hashes(np.frombuffer(b"".join(words), "u4").astype("u8"), seed_length)
    )
    starts = np.arange(len(is_seed)) - np.repeat(sizes.cumsum() - sizes, sizes)
    return (
        seeds[is_seed[: len(seeds)]],
        np.repeat(doc_ids, sizes)[is_seed],
        starts[is_seed],
    )


def _pack_records_by_key(
    keys: np.ndarray, fields: Sequence[np.ndarray], dtype: np.dtype
) -> Iterator[tuple[int, bytes]]:
    """Yield each distinct key with its records packed as bytes. ``keys`` must be sorted."""
    records = np.asarray(np.rec.fromarrays(fields, dtype))
    for start, size in zip(*find_equal_runs(keys)):
        yield int(keys[start]), records[start : start + size].tobytes()
