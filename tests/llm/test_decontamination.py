from __future__ import annotations

import re
from collections import Counter

import pytest

from tests.llm.corpus import (
    ascii_lower,
    assert_extra_columns_preserved,
    random_text,
    table,
    words,
)
from tillhouse.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = words(1, 25)
BENCHMARK = [
    (2, " ".join(QUESTION)),
    (10, " ".join(QUESTION[5:16])),
    *[
        (3, "Short, one!"),
        (3, "Short, one!"),
        (4, "Élan"),
        (5, None),
        (6, "?!"),
        (None, "no id"),
    ],
]
DOCS = [
    (
        1,
        f"{random_text(2, 20)} {'-'.join(QUESTION).replace('a', 'A')}. {random_text(3, 20)}",
    ),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join([*QUESTION[:10], "break", *QUESTION[15:]])),
    (4, f"{random_text(4, 50_000)} short one"),
    *[
        (5, None),
        (6, ""),
        (7, "élan short"),
        (8, "¡Élan Élan"),
        (8, "shorter one"),
        (None, "(No id) left"),
    ],
    *[(9, "SHORT_ONE short one.")] * 2,
]


def reference_contamination(text: str | None) -> tuple:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    tokens = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_tokens in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK
    ):
        n = min(len(item_tokens), 10)
        ngrams = {
            tuple(item_tokens[start : start + n])
            for start in range(len(item_tokens) - n + 1)
        } - {()}
        for start in range(len(tokens)):
            if tuple(tokens[start : start + n]) in ngrams:
                matched_positions.update(range(start, start + n))
                matched_item_ids.add(str(item_id))
    return (
        len(tokens),
        tuple(sorted(matched_positions)),
        tuple(sorted(matched_item_ids - {"None"})),
    )


@pytest.mark.parametrize("options", [{}, {"broadcast_bytes": 0}])
def test_contamination_matches_brute_force_ngram_search(spark, options):
    actual = find_contamination(
        table(spark, DOCS), table(spark, BENCHMARK, BENCHMARK_SCHEMA), **options
    ).collect()
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            tuple(n for span in row.spans for n in range(*span)),
            tuple(row.item_ids),
        )
        for row in actual
    ) == Counter((doc_id, *reference_contamination(text)) for doc_id, text in DOCS)


def test_drops_contaminated_documents_by_text_not_id(spark):
    clean_rows = drop_contaminated(
        table(spark, DOCS), table(spark, BENCHMARK, BENCHMARK_SCHEMA)
    ).collect()
    assert Counter(row[:2] for row in clean_rows) == Counter(
        row for row in DOCS if not reference_contamination(row[1])[1]
    )
    assert_extra_columns_preserved(clean_rows)
    assert drop_contaminated(
        table(spark, DOCS), table(spark, [], BENCHMARK_SCHEMA)
    ).count() == len(DOCS)


def test_removes_contaminated_spans_and_preserves_remaining_text(spark):
    texts = ["A SHORT one; The End", "short one", "(No id) left", " Clean. ", None]
    docs = table(
        spark,
        [(n, text, 99) for n, text in enumerate(texts)],
        "doc_id bigint, text string, n_chars bigint",
    )
    actual = (
        remove_contaminated_spans(docs, table(spark, BENCHMARK, BENCHMARK_SCHEMA))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:3] for row in actual] == [
        ("A The End", 9),
        ("", 0),
        ("(left", 5),
        (" Clean. ", 99),
        (None, 99),
    ]
