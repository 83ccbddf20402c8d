from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F
from pytest import approx

from tests.llm.corpus import assert_extra_columns_preserved, random_text, split, table
from tillhouse.llm.mixing import mix_sources, plan_mix, word_count

DOC_SCHEMA = "doc_id bigint, text string, source string"
ROWS = [
    *((n, random_text(n, 1 + n % 40), "hot") for n in range(300)),
    *(
        (n, f" {random_text(n, 30)}\n", ["Z", "a", "é", None][n % 4])
        for n in range(300, 380)
    ),
    *[
        (400, "tiny source", "B"),
        (401, None, "blank"),
        (402, " ", "hot"),
        (None, "no id", "a"),
    ],
    *[(403, "the same row again", "a")] * 50,
]


def reference_source_targets(sizes: dict, weights: dict) -> dict:
    targets, remaining_budget = {}, sum(sizes.values())
    while True:
        total_weight = sum(
            weight for source, weight in weights.items() if source not in targets
        )
        shares = {
            source: remaining_budget * weight / total_weight
            for source, weight in weights.items()
            if source not in targets
        }
        capped_targets = {
            source: 3 * sizes[source]
            for source, share in shares.items()
            if share > 3 * sizes[source]
        }
        if not capped_targets:
            return targets | shares
        targets, remaining_budget = targets | capped_targets, remaining_budget - sum(
            capped_targets.values()
        )


def count_words_by_source(rows) -> Counter:
    word_counts = Counter()
    for _, text, source, *_ in rows:
        word_counts[source] += len(split(text))
    return word_counts


def test_plan_meets_each_source_word_budget_regardless_of_partitioning(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    docs = table(spark, ROWS, DOC_SCHEMA)
    size_col = word_count(F.col("text"))
    plan = plan_mix(docs, size_col, (5, 2, 1)).collect()
    sizes = count_words_by_source(ROWS)
    targets = reference_source_targets(
        sizes, dict(zip(["B", "Z", "a", "blank", "hot", "é", None], (5, 2, 1) * 3))
    )
    for source, target in targets.items():
        rows = [row for row in plan if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], approx(target))
            for row in rows
        )
        assert sum(row.taken for row in rows) == approx(target, abs=0.5)
        epochs = [row.taken / row.size for row in rows if row.size] or [0]
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(epoch % 1 > 0 for epoch in epochs) <= 1
        )
    assert len(plan) == len(ROWS)
    assert_extra_columns_preserved(plan)
    assert Counter(
        plan_mix(docs.repartition(5), size_col, (5, 2, 1)).collect()
    ) == Counter(plan)


def test_mix_matches_target_word_counts_and_preserves_schema(spark):
    docs = table(spark, ROWS, DOC_SCHEMA)
    weights = {"hot": 1, "a": 1, None: 2}
    mixed_df = mix_sources(docs, weights)
    assert mixed_df.dtypes == docs.dtypes
    rows = mixed_df.collect()
    sizes = count_words_by_source(ROWS)
    assert count_words_by_source(rows) == approx(
        reference_source_targets(sizes, weights), abs=0.5
    )
    original_texts = {doc_id: text for doc_id, text, _ in ROWS}
    assert all(original_texts[row.doc_id].startswith(row.text) for row in rows)
    assert sum(original_texts[row.doc_id] != row.text for row in rows) <= len(weights)
