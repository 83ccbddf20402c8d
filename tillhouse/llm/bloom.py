"""A Bloom filter built from native Spark functions, with a bounded broadcast size regardless of member count."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# At two longs per slot, the filter is at most 32 MB. The false positive rate is about 1% at ten million members.
NUM_SLOTS = 1 << 21
# The low 24 bits of a hash select four of the slot's 64 bits (six hash bits each); the rest select the slot.
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12, 18), 24


def with_membership(
    df: DataFrame,
    members_df: DataFrame,
    key_col: str,
    flag_col: str,
    slots: int = NUM_SLOTS,
) -> DataFrame:
    """Add ``flag_col``, marking rows whose ``key_col`` may occur in ``members_df``, without shuffling ``df``.

    Keys must be 64-bit hashes. There are no false negatives, false positives are rare, and null keys never match.
    """
    slot = F.shiftrightunsigned(key_col, _SLOT_SHIFT) % slots
    key_mask = reduce(
        Column.bitwiseOR,
        (
            _bit_mask(F.shiftright(key_col, shift).bitwiseAND(63))
            for shift in _BIT_SHIFTS
        ),
    )
    filter_df = members_df.groupBy(slot.alias("_slot")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    joined_df = df.join(F.broadcast(filter_df), slot == F.col("_slot"), "left")
    return joined_df.withColumn(
        flag_col,
        F.coalesce(F.col("_bits").bitwiseAND(key_mask) == key_mask, F.lit(False)),
    ).drop(*filter_df.columns)


def _bit_mask(bit_index: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index.cast("int"))
