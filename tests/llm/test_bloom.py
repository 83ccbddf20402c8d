from __future__ import annotations

from pyspark.sql import functions as F

from tillhouse.llm.bloom import with_membership


def test_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(105_000).withColumn("hash", F.xxhash64("id"))
    # Match the load factor of the default filter with ten million members.
    flagged_df = with_membership(
        df, df.filter("id < 5000"), "hash", "known", slots=1024
    )
    true_positives, false_positives = (
        flagged_df.filter("known")
        .selectExpr("count_if(id < 5000)", "count_if(id >= 5000)")
        .first()
    )
    assert true_positives == 5000 and false_positives < 1500
    assert flagged_df.count() == 105_000 and flagged_df.columns == [
        "id",
        "hash",
        "known",
    ]


def test_membership_is_false_for_null_hash_or_empty_filter(spark):
    df = spark.range(2).withColumn("hash", F.when(F.col("id") > 0, F.xxhash64("id")))
    for members_df, expected in ((df, [False, True]), (df.limit(0), [False, False])):
        assert [
            row.known
            for row in sorted(
                with_membership(df, members_df, "hash", "known").collect()
            )
        ] == expected
