from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_random_words,
    random_text,
    table,
)
from tillhouse.llm.repeats import remove_repeats, find_repeat_groups
from tillhouse.llm.suffix_array import find_maximal_repeats


def reference_repeats(rows: list[tuple], length: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[start : start + length]
        for text in texts
        for start in range(len(text) - length + 1)
    )
    expected = Counter()
    for (doc_id, _), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        retained_bytes = bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )
        expected[
            doc_id,
            retained_bytes,
            sum(is_repeated for is_repeated, _ in groupby(repeat_mask)),
        ] += 1
    return expected


def removed(spark, rows: list[tuple], **options) -> Counter:
    actual = remove_repeats(table(spark, rows), **options).collect()
    assert_extra_columns_preserved(actual)
    return Counter((row.doc_id, bytes(row.kept), len(row.spans)) for row in actual)


def test_remove_repeats_matches_brute_force(spark):
    passage = random_text(1, 200).replace("é", "e")
    long_text = random_text(2, 20_000)
    texts = [
        *(
            None,
            "",
            "short",
            "short",
            "a" * 400,
            "b" * 401,
            "abc" * 700,
            long_text,
            replace_random_words(long_text, 1, 40),
        ),
        *(
            f"<{passage[:400]}>",
            f"[{passage[:400]}]",
            f"<{passage[500:899]}>",
            f"[{passage[500:899]}]",
        ),
        # These would only match if a window crossed a document boundary.
        *(passage[900:1150], passage[1150:1400], passage[900:1400]),
        f"{random_text(3, 90)} ~ {random_text(3, 90)}",
        *(
            f"{random_text(100 + seed, seed)} {random_text(4, 70)} {random_text(200 + seed, 30)}"
            for seed in range(25)
        ),
    ]
    rows = [
        *enumerate(texts),
        (None, random_text(5, 80)),
        (None, random_text(6, 80)),
        (3, random_text(7, 80)),
        (3, random_text(7, 80)),
    ]
    assert removed(spark, rows) == reference_repeats(rows, 400)


@pytest.mark.parametrize("length", [12, 70])
def test_splitting_skewed_buckets_preserves_results(spark, length):
    rng = random.Random(length)
    middle = "".join(rng.choices("ab", k=length - 4))
    rows = [
        (
            n,
            "".join(
                [*rng.choices("abc", k=n % 9), middle, *rng.choices("abc", k=n % 7)]
            ),
        )
        for n in range(150)
    ]
    rows += [(150 + n, f"{n}{middle[: n % 4 + 1] * 90}{n}") for n in range(20)]
    assert removed(
        spark, rows, min_bytes=length, bucket_segments=2
    ) == reference_repeats(rows, length)


def test_long_single_character_run_is_removed_as_one_span(spark):
    assert removed(spark, [(1, f"<{'a' * 10**6}>")]) == {(1, b"<>", 1): 1}


def test_repeat_group_lists_every_occurrence(spark):
    texts = [
        replace_random_words(random_text(1, 40), seed, seed % 3).encode()
        for seed in range(12)
    ] + [b"xy" * 40]
    groups = defaultdict(list)
    for row in find_repeat_groups(
        table(spark, enumerate(text.decode() for text in texts)), min_bytes=30
    ).collect():
        groups[
            row.repeat_id, texts[row.doc_id][row.start : row.start + row.length]
        ].append((row.doc_id, row.start))
    assert len(groups) == len({repeat_id for repeat_id, _ in groups}) > 10
    for (_, repeat), actual in groups.items():
        expected = [
            (n, pos)
            for n, text in enumerate(texts)
            for pos in range(len(text))
            if text.startswith(repeat, pos)
        ]
        assert sorted(actual) == expected and len(expected) > 1 and len(repeat) >= 30


def test_repeat_spanning_multiple_segments_forms_one_group(spark):
    passage = random_text(1, 900)
    texts = [f"a{passage}b", f"cc{passage}d{passage}", passage]
    actual = find_repeat_groups(table(spark, enumerate(texts))).collect()
    size = len(passage.encode())
    assert len({row.repeat_id for row in actual}) == 1
    assert sorted(row[1:] for row in actual) == [
        (size, 0, 1),
        (size, 1, 2),
        (size, 1, size + 3),
        (size, 2, 0),
    ]


@given(
    st.lists(
        st.tuples(
            st.integers(0, 1),
            st.integers(0, 3),
            st.text("ab\x00", min_size=1, max_size=9),
        ),
        min_size=1,
    )
)
@settings(deadline=None, database=None)
def test_find_maximal_repeats_matches_brute_force(rows):
    occurrences = defaultdict(list)
    for row_index, (bucket, column, text) in enumerate(rows):
        for start in range(len(text)):
            for end in range(start + 2, len(text) + 1):
                context = (
                    text[start - 1 : start] or row_index,
                    text[end : end + 1] or row_index,
                )
                occurrences[bucket, column + start, text[start:end]].append(
                    (row_index, *context)
                )
    expected = [
        (column, len(text), [row_index for row_index, _, _ in matches])
        for (_, column, text), matches in occurrences.items()
        if all(len(set(values)) > 1 for values in zip(*matches))
    ]
    buckets, columns, texts = zip(*rows)
    repeats = find_maximal_repeats(
        buckets, columns, [text.encode() for text in texts], 2
    )
    assert sorted(
        (column, length, sorted(matches.tolist()))
        for column, length, matches in repeats
    ) == sorted(expected)
