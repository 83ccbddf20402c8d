from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_extra_columns_preserved, random_text, table
from tillhouse.llm.sharding import FeistelPermutation, assign_shards, write_shards


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-3)
    indices = np.arange(size)
    assert sorted(permutation.forward(indices)) == list(indices)
    assert list(permutation.backward(permutation.forward(indices))) == list(indices)


def test_permutation_has_low_correlation_and_supports_int64_sizes():
    indices = np.arange(20_000)
    permuted, reseeded = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    assert all(
        abs(np.corrcoef(permuted, series)[0, 1]) < 0.03
        for series in (indices, reseeded, np.roll(permuted, 1))
    )
    large_permutation = FeistelPermutation(2**63 - 1)
    assert list(large_permutation.backward(large_permutation.forward(indices))) == list(
        indices
    )


def test_shard_assignment_is_deterministic_regardless_of_partitioning(spark, tmp_path):
    rows = [
        *((n, f"text {n}") for n in range(200)),
        *[(200, "again")] * 100,
        (None, None),
        (201, random_text(1, 50_000)),
    ]
    docs_df = table(spark, rows).withColumns(
        {"shard": F.lit("old"), "tags": F.create_map(F.lit(1), F.lit(2))}
    )
    sharded_df = assign_shards(docs_df, 7, seed=5)
    actual = sharded_df.collect()
    assert_extra_columns_preserved(actual)
    assert sorted(row.slot * 7 + row.shard for row in actual) == list(range(len(rows)))
    positions = FeistelPermutation(len(rows), 5).forward(np.arange(len(rows)))
    unique_rows = [row for row in actual if row.doc_id in range(200)]
    assert all(
        (row.slot, row.shard) == divmod(positions[row.doc_id + 1], 7)
        for row in unique_rows
    )

    repartitioned_rows = (
        assign_shards(docs_df.repartition(5), 7, seed=5)
        .select("doc_id", "shard", "slot")
        .collect()
    )
    assert Counter(map(tuple, repartitioned_rows)) == Counter(
        (row.doc_id, row.shard, row.slot) for row in actual
    )

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=3").glob("part-*"))
    assert [
        slot
        for file in files
        for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
    ] == list(range(43))
