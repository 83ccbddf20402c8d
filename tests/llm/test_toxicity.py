from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.llm.corpus import assert_extra_columns_preserved, table, words
from tillhouse.llm.toxicity import drop_toxic, train_toxicity

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Synthetic placeholders for real insults.
INSULTS = ["zorq", "vuxwit", "yurtszy", "quzzyx", "wörzty", "truvvox"]
VOCABULARY = words(1, 3000)


def document(doc_id: int) -> tuple[int, str]:
    """Generate a (doc_id, text) row. Every eighth document is toxic, with about one insult per 50 words."""
    rng = random.Random(doc_id)
    tokens = rng.choices(VOCABULARY, k=rng.randint(20, 300))
    for _ in range(1 + len(tokens) // 50 if doc_id % 8 == 0 else 0):
        tokens.insert(rng.randrange(len(tokens)), rng.choice(INSULTS).title() + "!")
    return doc_id, " ".join(tokens)


def test_classifies_unseen_documents_despite_noisy_labels_and_near_duplicates(spark):
    near_duplicates = [
        (1000 + 8 * n, f"{document(8)[1]} rareword n{n}") for n in range(40)
    ]
    train_rows = [
        *map(document, range(600)),
        *near_duplicates,
        (None, "x"),
        (601, None),
    ]
    labels = [(doc_id, int((doc_id or 0) % 8 == 0)) for doc_id, _ in train_rows] + [
        (1, None),
        (8, 1),
        (8, 0),
    ]
    model = train_toxicity(table(spark, train_rows), table(spark, labels, LABEL_SCHEMA))

    long_text = " ".join(document(8 * n + 1)[1] for n in range(300))
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        (5, "rareword"),
        (5, "rareword"),
        (None, VOCABULARY[0]),
    ]
    unseen_rows = list(map(document, range(2000, 2400)))
    docs_df = table(
        spark,
        [*unseen_rows, *clean_rows, (6, f"{long_text} {' '.join(INSULTS * 200)}")],
    )
    actual = drop_toxic(docs_df, model).collect()
    assert_extra_columns_preserved(actual)
    expected = clean_rows + [row for row in unseen_rows if row[0] % 8]
    assert sorted(row.doc_id or 0 for row in actual) == sorted(
        doc_id or 0 for doc_id, _ in expected
    )


def test_score_is_constant_without_training_examples_of_both_classes(spark):
    docs_df = table(spark, [document(8), document(9), (3, None)])
    for labels, expected in (
        ([], 0.0),
        ([(9, 0)], 0.0),
        ([(8, 1)], 1.0),
        ([(8, 1), (77, 0)], 0.5),
    ):
        score = train_toxicity(docs_df, table(spark, labels, LABEL_SCHEMA)).score()
        assert docs_df.select(F.round(score, 6)).distinct().collect() == [(expected,)]
