"""Mix data sources by target weight, with exact word budgets.

Each source's documents are ordered pseudorandomly by hash and assigned cumulative offsets. A source's
budget is then split into a number of full epochs plus a partial epoch that ends at a cutoff offset.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.frames import (
    broadcast_if_small,
    pack_columns,
    row_hash,
    stored,
    unpack_columns,
    unpack_with_text,
)
from tillhouse.operators.numbering import number_rows
from tillhouse.sources.literals import create_local_dataframe

Weights = Mapping[str | None, float] | Sequence[float]

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(
        F.regexp_count(text, F.lit(f"[^{_WHITESPACE_CHARS}]+")), F.lit(0)
    ).cast("bigint")


def plan_mix(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` to each document, all in the units of ``size``.

    ``weights`` is either a mapping from source to weight (unlisted sources get 0) or a sequence assigned
    round-robin to sources in code point order, nulls last. The budget, ``share`` times the total size, is
    allocated by weight. Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed to the other sources. Within a source, ``taken`` sums to the rounded target, and at most
    one document is partially sampled.

    A null ``source`` is treated as a separate source, and a null size as 0. Duplicate rows are counted
    individually. Other columns pass through unless they share a name with one of the four added columns.
    Empty input returns an empty result.
    """
    plan = _build_mix_plan(docs, size, weights, share, max_epochs, seed)
    return unpack_columns(
        plan,
        **{name: F.col(name) for name in ("size", "source_size", "target", "taken")},
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Apply :func:`plan_mix` by word count, emitting each document once per epoch in which it is sampled.

    The output has the input columns. The copy that exhausts a source's budget is truncated after the last
    word that fits. Documents without words contribute nothing to the mix and are dropped.
    """
    plan = _build_mix_plan(
        docs, word_count(F.col("text")), weights, share, max_epochs, seed
    ).filter("taken > 0")
    copies = plan.select(
        "row",
        "size",
        F.explode(F.sequence("taken", F.lit(1), -F.col("size"))).alias("room"),
    )
    words = F.regexp_extract_all(
        "row.text", F.lit(f"\\G[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+"), 0
    )
    truncated_text = F.array_join(F.slice(words, 1, F.col("room").cast("int")), "")
    return unpack_with_text(
        copies,
        F.when(F.col("room") < F.col("size"), truncated_text).otherwise(
            F.col("row.text")
        ),
    )


def _build_mix_plan(
    docs: DataFrame,
    size: Column,
    weights: Weights,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    size = F.coalesce(size.cast("bigint"), F.lit(0))
    with_offsets = _with_cumulative_offsets(
        pack_columns(
            docs,
            source=F.col("source").cast("string"),
            key=row_hash(docs, seed),
            size=size,
        )
    )
    sources = with_offsets.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.min("start").alias("source_start")
    )
    targets = _with_targets(
        stored(_with_weights(sources, weights)), share, max_epochs
    ).withColumnRenamed("source", "name")
    targets = broadcast_if_small(
        targets, F.coalesce(F.octet_length("name"), F.lit(0)) + 64
    )
    budget = "cast(round(target) as bigint)"
    full_epochs = F.expr(f"{budget} div greatest(source_size, 1)")
    remaining_budget = F.expr(f"{budget} % greatest(source_size, 1)") - (
        F.col("start") - F.col("source_start")
    )
    sampled_size = full_epochs * F.col("size") + F.greatest(
        F.lit(0), F.least("size", remaining_budget)
    )
    return with_offsets.join(
        targets, F.col("source").eqNullSafe(F.col("name"))
    ).withColumn("taken", sampled_size)


def _with_cumulative_offsets(df: DataFrame) -> DataFrame:
    """Add ``start``, the exclusive prefix sum of ``size`` ordered by (source, key).

    A large source spans many range partitions. Each partition computes a local prefix sum and adds the
    total of the preceding partitions.
    """

    @F.arrow_udf("bigint")
    def exclusive_prefix_sum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        total = 0
        for batch in batches:
            sizes = batch.to_numpy()
            yield pa.array(total + np.cumsum(sizes) - sizes)
            total += sizes.sum()

    # Salt with the input partition id so that a large group of identical rows can span several partitions.
    repartitioned = df.withColumn("origin", F.spark_partition_id()).repartitionByRange(
        "source", "key", "origin"
    )
    local_sums = stored(
        repartitioned.sortWithinPartitions("source", "key").withColumns(
            {
                "range": F.spark_partition_id(),
                "before": exclusive_prefix_sum.asNondeterministic()("size"),
            }
        )
    )
    totals = local_sums.groupBy("range").agg(F.sum("size").alias("total"))
    offsets = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - F.col("total")).alias("offset"),
    )
    # Safe to broadcast: one row per shuffle partition, regardless of input size.
    with_offsets = local_sums.join(F.broadcast(offsets), "range")
    return with_offsets.select(
        "row", "source", "size", (F.col("offset") + F.col("before")).alias("start")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = [
        float(weight)
        for weight in (weights.values() if isinstance(weights, Mapping) else weights)
    ]
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    if isinstance(weights, Mapping):
        weight_lookup = create_local_dataframe(
            sources.sparkSession,
            list(zip(weights, values)),
            "named string, weight double",
        )
        joined = sources.join(
            weight_lookup, F.col("source").eqNullSafe(F.col("named")), "left"
        )
        return joined.drop("named").fillna(0.0, "weight")
    ranked = number_rows(sources, [F.col("source").asc_nulls_last()], "rank")
    return ranked.withColumn(
        "weight", F.lit(values)[((F.col("rank") - 1) % len(values)).cast("int")]
    ).drop("rank")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the size per unit of weight until no more sources reach their cap."""
    total_budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    size_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = cap <= weight * size_per_weight
        n_capped, capped_size, uncapped_weight = sources.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn(
                "target", F.least(cap.cast("double"), weight * size_per_weight)
            )
        size_per_weight = max(
            size_per_weight, (total_budget - capped_size) / uncapped_weight
        )
        prev_n_capped = n_capped
