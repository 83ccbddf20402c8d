"""Test the generic operators on small datasets with nulls, ties and duplicates."""

from __future__ import annotations

import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows, values
from tillhouse.operators import checks, dedup, gate, matching, series
from tillhouse.operators.expectations import (
    Action,
    Expectation,
    enforce,
    expectation_metrics,
)
from tillhouse.sources.literals import create_local_dataframe


@pytest.fixture
def amounts(spark):
    return create_local_dataframe(
        spark,
        [(1, 10, 1), (2, -5, 1), (3, None, 0), (4, 20, None)],
        "id int, amount int, units int",
    )


def test_validation_reports_all_failed_rules_and_rejects_nulls(amounts):
    validated_df = gate.validate_with_all_reasons(
        amounts, {"paid": F.col("amount") > 0, "shipped": F.col("units") > 0}
    )
    assert values(gate.approved(validated_df), "id") == [1]
    assert values(
        gate.get_rejected_rows(validated_df), "id", gate.REJECTION_REASON_COL
    ) == [(2, "paid"), (3, "paid; shipped"), (4, "shipped")]


def test_validation_reports_first_reason_or_fallback(amounts):
    validated_df = gate.validate_with_first_reason(
        amounts, F.col("amount") > 0, {"negative": F.col("amount") <= 0}, "unknown"
    )
    assert values(validated_df, "id", gate.REJECTION_REASON_COL) == [
        (1, None),
        (2, "negative"),
        (3, "unknown"),
        (4, None),
    ]


def test_expectations_drop_warn_and_count_every_row(amounts):
    expectations = [
        Expectation("paid", "amount > 0", Action.DROP),
        Expectation("shipped", "units > 0", Action.WARN),
    ]
    assert values(enforce(amounts, expectations), "id", "aviso") == [
        (1, False),
        (4, True),
    ]
    (counts,) = amounts.agg(expectation_metrics(expectations)).first()
    assert list(map(tuple, counts)) == [
        ("paid", "drop", 2, 2, 2),
        ("shipped", "warn", 2, 2, 2),
    ]


def test_fail_action_raises_with_expectation_name(amounts):
    expectations = [Expectation("paid", "amount > 0", Action.FAIL)]
    assert enforce(amounts.filter("id = 1"), expectations).count() == 1
    with pytest.raises(Exception, match="expectation paid failed"):
        enforce(amounts, expectations).count()


@pytest.mark.parametrize(
    ("choose", "pick"), [(dedup.latest_per_key, max), (dedup.first_per_key, min)]
)
def test_deduplication_matches_brute_force(spark, choose, pick):
    rng = random.Random(3)
    rows = [
        tuple(rng.choice([None, *range(size)]) for size in (30, 2, 3))
        for _ in range(400)
    ]
    expected = {
        pick(
            (row for row in rows if row[0] == key),
            key=lambda row: [(value is not None, value) for value in row],
        )
        for key, _, _ in rows
    }
    repartitioned_df = create_local_dataframe(
        spark, rows, "key int, version int, payload int"
    ).repartition(5)
    actual = choose(repartitioned_df, ["key"], ["version"]).collect()
    assert len(actual) == len(expected)
    assert set(map(tuple, actual)) == expected


def test_deduplication_counts_occurrences_and_versions(spark):
    rows = [("a", 1, 9), ("a", 1, 9), ("a", 2, None), ("a", 3, None), (None, 1, 5)]
    df = create_local_dataframe(spark, rows, "key string, load int, amount int")
    history_df = dedup.deduplicate_with_counts(df, ["key"], ["load"], ["amount"])
    assert values(history_df, *history_df.columns) == [
        (None, 1, 5, 1, 1),
        ("a", 3, None, 4, 2),
    ]


def test_semi_and_anti_joins_match_null_keys_but_lookups_do_not(spark):
    left_df = create_local_dataframe(spark, [(None,), (1,), (2,)], "key int")
    right_df = create_local_dataframe(
        spark, [(None, "x"), (1, None)], "key int, label string"
    )
    assert values(matching.null_safe_semi_join(left_df, right_df, ["key"]), "key") == [
        None,
        1,
    ]
    assert values(matching.anti_join_stored(left_df, right_df, ["key"]), "key") == [2]
    assert values(
        matching.join_lookup(left_df, right_df, ["key"], "hit"), "key", "hit"
    ) == [(None, False), (1, True), (2, False)]


def test_old_outlier_keys_do_not_widen_pruning_range(spark):
    stored_df = spark.range(1000)
    batch_df = stored_df.filter("id IN (3, 500) OR id >= 900")
    assert_same_rows(matching.prune_by_batch_keys(stored_df, batch_df, "id"), batch_df)
    assert values(
        matching.prune_by_batch_keys(stored_df, batch_df, "id", stragglers=1), "id"
    ) == [3, *range(500, 1000)]
    assert matching.prune_by_batch_keys(stored_df, stored_df.limit(0), "id").isEmpty()


def test_missing_days_are_zero_filled_and_lag_features_use_only_past_days(spark):
    sales = [
        ("a", date(2026, 6, 1), 4),
        ("a", date(2026, 6, 3), 2),
        ("b", date(2026, 6, 4), 9),
    ]
    df = create_local_dataframe(spark, sales, "key string, day date, units bigint")
    filled_df = series.fill_missing_days(
        df, ["key"], "day", "units", F.lit(date(2026, 6, 4))
    )
    features_df = series.with_lag_features(
        filled_df, ["key"], "day", "units", lags={"before": 1}, means={"mean": 2}
    )
    expected = [(date(2026, 6, 3), 2, 0, 2), (date(2026, 6, 4), 0, 2, 1)]
    assert values(features_df, "day", "units", "before", "mean") == expected


def test_uniqueness_check_counts_null_keys_separately(spark):
    df = create_local_dataframe(
        spark, [("a",), ("a",), ("A",), (None,), (None,)], "key string"
    )
    assert tuple(checks.check_key_uniqueness(df, "key").first()) == (
        "key",
        5,
        2,
        2,
        1,
        False,
    )
