"""Split the pairwise comparisons within a block into tasks of bounded size, regardless of block size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import stored

TILE_PAIR_KEY = ("block", "left", "right")


def assign_tile_pairs(
    members_df: DataFrame, capacity: int, first_tile_only: bool = False
) -> DataFrame:
    """Split each block into tiles of roughly ``capacity`` and replicate each member to its tile's pairs.

    The input has ``block``, ``node``, ``size`` and ``clique``. The output adds ``tile``, the block's number
    of ``tiles``, and the pair's ``left`` and ``right`` tile. A tile is paired with other tiles and with
    itself, so any two members of a block are compared exactly once.

    Members with the same non-null ``clique`` need no comparison. A clique larger than one tile gets dedicated
    tiles that are never paired within the clique, which keeps the work linear for large groups of near-duplicates.
    With ``first_tile_only``, tiles are paired only with the first tile, a random sample of the block.
    """
    tiled_df = members_df.join(
        stored(_plan_tile_layouts(members_df, capacity)), "block"
    )
    clique_range, default_range = (
        F.get(
            F.filter(
                "lots", lambda tile_range: tile_range["clique"].eqNullSafe(clique)
            ),
            0,
        )
        for clique in (F.col("clique"), None)
    )
    tile = F.col("lot.first") + F.pmod(F.xxhash64("node"), F.col("lot.tiles"))
    n_skipped = F.when(F.col("lot.clique").isNull(), 0).otherwise(F.col("lot.tiles"))
    tiled_df = (
        tiled_df.withColumn("lot", F.coalesce(clique_range, default_range))
        .withColumn("tile", tile)
        .drop("lots")
    )
    n_pairs = F.when(F.lit(first_tile_only) & (F.col("tile") > 0), 1).otherwise(
        F.col("tiles") - n_skipped
    )
    exploded_df = tiled_df.filter(n_pairs > 0).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), n_pairs - 1))
    )
    other_tile = F.col("turn") + F.when(
        F.col("turn") >= F.col("lot.first"), n_skipped
    ).otherwise(0)
    pair_cols = F.least("tile", other_tile).alias("left"), F.greatest(
        "tile", other_tile
    ).alias("right")
    return exploded_df.select(*members_df.columns, "tile", "tiles", *pair_cols)


def _plan_tile_layouts(members_df: DataFrame, capacity: int) -> DataFrame:
    """Allocate one tile range per large clique and one for the remaining members, skipping single-member blocks."""
    cliques_df = members_df.groupBy("block", "clique").agg(
        F.sum("size").alias("size"), F.count("*").alias("members")
    )
    tile_counts_df = cliques_df.groupBy(
        "block", F.when(F.col("size") > capacity, F.col("clique")).alias("clique")
    ).agg(
        F.least(F.ceil(F.sum("size") / capacity), F.sum("members")).alias("tiles"),
        F.sum("members").alias("members"),
    )
    first_tile = F.sum("tiles").over(
        Window.partitionBy("block").orderBy("clique")
    ) - F.col("tiles")
    ranges_by_block = tile_counts_df.withColumn("first", first_tile).groupBy("block")
    totals = [F.sum(name).alias(name) for name in ("tiles", "members")]
    tile_ranges = F.collect_list(F.struct("clique", "first", "tiles")).alias("lots")
    return (
        ranges_by_block.agg(tile_ranges, *totals).filter("members > 1").drop("members")
    )
