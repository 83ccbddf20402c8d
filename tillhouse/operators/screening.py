"""Bloom filtering ahead of keyed joins and windows, so unaffected rows can skip the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import materialize

# At two longs per slot, the filter is at most 32 MB regardless of the number of keys.
_SLOT_BITS = 21
# The lowest three 6-bit fields of a hash each select one of a slot's 64 bits; the remaining bits select the slot.
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12), 18


class KeyBloomFilter:
    """A materialized, null-safe Bloom filter of keys. Key columns must have the same types in all DataFrames.

    There are no false negatives. The false positive rate grows as the filter fills, so candidates
    must be confirmed with an exact join or window.
    """

    def __init__(self, hashes_df: DataFrame, keys: Sequence[str]):
        slot, bitmask = _slot_and_bitmask(F.col("digest"))
        self._slots = materialize(
            hashes_df.groupBy(slot.alias("_slot")).agg(F.bit_or(bitmask).alias("_bits"))
        )
        slot, bitmask = _slot_and_bitmask(_hash_keys(keys))
        self._has_key = (slot == F.col("_slot")) & (
            F.col("_bits").bitwiseAND(bitmask) == bitmask
        )

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyBloomFilter:
        """Build a filter from all keys in ``df``."""
        return cls(df.select(_hash_keys(keys).alias("digest")), keys)

    @classmethod
    def of_repeats(cls, df: DataFrame, keys: Sequence[str]) -> KeyBloomFilter:
        """Build a filter from the duplicate keys in ``df``."""
        return cls(
            df.groupBy(_hash_keys(keys).alias("digest")).count().filter("count > 1"),
            keys,
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return df.join(F.broadcast(self._slots), self._has_key, "left_semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter, the complement of :meth:`candidates`."""
        return df.join(F.broadcast(self._slots), self._has_key, "left_anti")


def _hash_keys(keys: Sequence[str]) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 64 - _SLOT_BITS - _SLOT_SHIFT)


def _slot_and_bitmask(key_hash: Column) -> tuple[Column, Column]:
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in _BIT_SHIFTS
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    return F.shiftright(key_hash, _SLOT_SHIFT), reduce(Column.bitwiseOR, masks)
