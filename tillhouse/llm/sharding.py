"""Deterministic global shuffling into shards, using a Feistel permutation of the row numbers.

The permutation is computed rather than stored. Given the seed and row count, a reader can map any
row to its shard and slot, or any slot back to its row, without a lookup table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.frames import pack_columns, row_hash, unpack_columns
from tillhouse.llm.hashing import mix64
from tillhouse.operators.numbering import number_rows

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed bijection of ``range(size)``.

    The Feistel network's domain is ``size`` rounded up to a power of four. Out-of-range values are
    re-encrypted until they are in range (cycle walking), which takes at most four iterations on average.
    """

    size: int
    seed: int = 0

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._encrypt)

    def backward(self, positions: np.ndarray) -> np.ndarray:
        return self._walk(positions, self._decrypt)

    @property
    def _half_bits(self) -> int:
        return max(((self.size - 1).bit_length() + 1) // 2, 1)

    def _round_keys(self) -> np.ndarray:
        return mix64(
            mix64(np.full(_FEISTEL_ROUNDS, self.seed % 2**64, np.uint64))
            + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64)
        )

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"values must lie in range({self.size})")
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = cipher(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)

    def _encrypt(self, values: np.ndarray) -> np.ndarray:
        bits = self._half_bits
        left, right = np.divmod(values, 1 << bits)
        for key in self._round_keys():
            left, right = right, left ^ (mix64(right ^ key) >> (64 - bits))
        return (left << bits) | right

    def _decrypt(self, values: np.ndarray) -> np.ndarray:
        bits = self._half_bits
        left, right = np.divmod(values, 1 << bits)
        for key in self._round_keys()[::-1]:
            left, right = right ^ (mix64(left ^ key) >> (64 - bits)), left
        return (left << bits) | right


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` (int, zero-based) and ``slot`` (bigint, contiguous from 0 in each shard) to the documents.

    Rows are numbered by ``doc_id`` (nulls first) and then by content, in sorted ranges. Row ``n`` maps to
    position ``FeistelPermutation(n_rows, seed).forward(n)``, which is ``slot * n_shards + shard``. Shard sizes
    therefore differ by at most one row, and the result is independent of input order and partitioning.

    Every row gets a unique slot, including duplicate and all-null rows. Existing ``shard`` and ``slot``
    columns are replaced; other columns pass through. Empty input produces an empty result.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    # Break ties by source partition ID so that a large group of identical rows can span several ranges.
    packed_df = pack_columns(
        docs,
        doc_id=F.col("doc_id"),
        content=row_hash(docs),
        origin=F.spark_partition_id(),
    )
    numbered_df = number_rows(packed_df, ["doc_id", "content", "origin"], "number")
    permutation = FeistelPermutation(numbered_df.count(), seed)

    @F.arrow_udf("bigint")
    def permute(indices: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(indices.to_numpy()))

    permuted_df = numbered_df.select(
        "row", permute(F.col("number") - 1).alias("position")
    )
    return unpack_columns(
        permuted_df,
        shard=(F.col("position") % n_shards).cast("int"),
        slot=F.expr(f"position div {n_shards:d}"),
    )


def write_shards(sharded_df: DataFrame, output_path: str) -> None:
    """Write one ``shard=N`` Parquet partition per shard. Reading its files in name order yields rows in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_path)
