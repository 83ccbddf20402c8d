from __future__ import annotations

import random
from itertools import permutations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pytest import approx, mark

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_random_words,
    random_text,
    split,
    table,
    words,
)
from tests.test_volumes import collect_stage_metrics
from tillhouse.llm import anchoring, passages
from tillhouse.llm.chaining import Match, align_chain, build_chains, merge_matches
from tillhouse.llm.passages import PassageSearchConfig, find_passages, remove_passages
from tillhouse.llm.regions import Regions, surroundings
from tillhouse.llm.screening import candidate_seed_mask


def edit_distance(one: list, other: list) -> int:
    row = list(range(len(other) + 1))
    for number, word in enumerate(one, 1):
        previous, row = row, [number]
        for index, candidate in enumerate(other):
            row.append(
                min(
                    previous[index] + (word != candidate),
                    previous[index + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def has_passage(one: list, other: list) -> bool:
    """Whether any two ranges with equal first and last words make a passage, by one full table per beginning."""
    equal = np.equal.outer(one, other)
    steps = np.arange(len(other) + 1)
    for start, source_start in np.argwhere(equal[:-49]):
        row = shifts = steps[: len(steps) - source_start]
        for length, same in enumerate(equal[start:, source_start:], 1):
            if length >= 50 and (row[:-1][same] <= length // 5).any():
                return True
            row = np.append(length, np.minimum(row[:-1] + ~same, row[1:] + 1))
            row = np.minimum.accumulate(row - shifts) + shifts
            if row.min() > (len(one) - start) // 5:
                break
    return False


def search_tile_passages(texts: list[list[int]]) -> list[tuple]:
    """The passages of one tile that holds every seed made only of the word 1."""
    search, docs = PassageSearchConfig(), []
    for doc, text in enumerate(texts):
        starts = [
            start for start in range(len(text)) if text[start : start + 4] == [1] * 4
        ]
        places = [
            number
            for start in starts
            for number in (0, 1, start, 1, 1, int(start - 1 in starts))
        ]
        docs.append(
            {"doc": doc, "places": places, "words": np.array(text, "u4").tobytes()}
        )
    rows = [
        (False, 0, doc, origin, anchors.as_py(), around.as_py())
        for lot in surroundings(pa.RecordBatch.from_pylist(docs), search)
        for doc, _, _, origin, _, anchors, around in zip(*lot)
    ]
    return sorted(anchoring.search_tiles(rows, search))


def test_later_copies_are_cut_and_the_first_stays(spark):
    passage = random_text(1, 50)
    long = random_text(2, 40_000)
    rows = [
        (1, f"{random_text(10, 30)} {passage} {random_text(11, 30)}"),
        (2, f"Before\n{passage.replace('a', 'A')}  after."),
        (2, f"Before\n{passage.replace('a', 'A')}  after."),
        (None, passage),
        (3, f"{random_text(12, 60)} {' '.join(passage.split()[:49])}"),
        (4, f"{random_text(3, 60)} {random_text(3, 60)}"),
        *[(5, None), (6, ""), (7, long), (8, f"{long} end")],
    ]
    found = remove_passages(table(spark, rows)).orderBy("doc_id").collect()
    untouched = [text for _, text in rows[4:9]]
    assert [row.text for row in found] == [
        "",
        rows[0][1],
        *["Before\nafter."] * 2,
        *untouched,
        "end",
    ]
    assert [row.source_ids for row in found] == [
        [1],
        [],
        [1],
        [1],
        [],
        [],
        [],
        [],
        [],
        [7],
    ]
    assert (found[1].shared, found[1].removed, found[2].removed) == (
        [(30, 80)],
        [],
        [(1, 51)],
    )
    assert_extra_columns_preserved(found)


def test_edited_passages_are_aligned_as_a_whole(spark):
    parts = words(1, 300)
    versions = [
        " ".join(parts),
        replace_random_words(" ".join(parts), 1, 20),
        " ".join(parts[:100] + words(2, 15) + parts[100:200] + parts[204:]),
        " ".join(parts[150:] + parts[:150]),
    ]
    texts = [
        f"{random_text(10 + n, 70)} {version} {random_text(20 + n, 70)}"
        for n, version in enumerate(versions)
    ]
    found = (
        find_passages(table(spark, enumerate(texts)))
        .filter("source_id = 0")
        .orderBy("doc_id", "start")
        .collect()
    )
    assert [row.doc_id for row in found] == [1, 2, 3, 3]
    assert [row.end - row.start for row in found] == approx([300, 311, 150, 150], abs=8)
    for row in found:
        own = split(texts[row.doc_id])[row.start : row.end]
        source = split(texts[0])[row.source_start : row.source_end]
        assert edit_distance(own, source) <= row.edits <= 0.2 * len(own)


def test_nine_in_ten_edited_passages_are_found_and_nothing_else(spark):
    kinds = [(60, 1), (100, 5), (200, 20), (60, 6), (100, 10)]
    rows = []
    for number, (length, edits) in enumerate(kinds * 100):
        passage = random_text(number, length)
        for doc_id, version in enumerate(
            [passage, replace_random_words(passage, number, edits)], 2 * number
        ):
            rows.append(
                (
                    doc_id,
                    f"{random_text(10_000 + doc_id, 40)} {version} {random_text(20_000 + doc_id, 40)}",
                )
            )
    found = find_passages(table(spark, rows)).collect()
    assert all(row.doc_id % 2 and row.source_id == row.doc_id - 1 for row in found)
    for kind, (length, _) in enumerate(kinds):
        own = [row for row in found if row.doc_id // 2 % len(kinds) == kind]
        assert (
            len({row.doc_id for row in own if row.end - row.start >= 0.8 * length})
            >= 90
        )


def test_the_shortest_passages_are_found_up_to_the_last_edit_allowed(spark):
    rng, rows = random.Random(1), []
    patterns = [
        range(4, 44, 4),
        range(20, 30),
        *(rng.sample(range(1, 49), 10) for _ in range(40)),
        range(4, 48, 4),
    ]
    for number, places in enumerate(patterns):
        parts = words(number, 50)
        changed = [word + "x" * (place in places) for place, word in enumerate(parts)]
        for doc_id, version in enumerate([parts, changed], 2 * number):
            rows.append(
                (
                    doc_id,
                    " ".join(
                        [
                            *words(10_000 + doc_id, 20),
                            *version,
                            *words(20_000 + doc_id, 20),
                        ]
                    ),
                )
            )
    found = find_passages(table(spark, rows)).orderBy("doc_id").collect()
    assert found == [
        (2 * number + 1, 20, 70, 2 * number, 20, 70, 10)
        for number in range(len(patterns) - 1)
    ]


def test_no_exact_repeat_is_missed_among_frequent_lines(spark):
    rng = random.Random(1)
    lines = [random_text(seed, 14) for seed in range(4)]
    pairs = [(n, f"{line} {other}") for n, line in enumerate(lines) for other in lines]
    scraps = [
        f"{random_text(50 + n, 30)} {pair} {random_text(90 + n, 30)}"
        for n, pair in pairs
    ]
    texts = scraps + [" ".join(rng.choices(lines, k=6)) for _ in range(40)]
    found = {
        row.doc_id: row.removed
        for row in remove_passages(table(spark, enumerate(texts))).collect()
    }
    first, repeats = {}, 0
    for doc_id, parts in enumerate(map(split, texts)):
        for start in range(len(parts) - 49):
            if first.setdefault(tuple(parts[start : start + 50]), doc_id) != doc_id:
                assert any(
                    span.start <= start and start + 50 <= span.end
                    for span in found[doc_id]
                )
                repeats += 1
    assert repeats > 50


def test_an_edited_passage_is_found_behind_partial_quotes(spark):
    parts = words(1, 70)
    versions = [parts[:45], parts[25:], parts, [*parts[:35], "other", *parts[36:]]]
    texts = [
        " ".join([*words(10 + n, 30), *version, *words(20 + n, 30)])
        for n, version in enumerate(versions)
    ]
    assert find_passages(table(spark, enumerate(texts))).collect() == [
        (3, 30, 100, 2, 30, 100, 1)
    ]


def test_a_passage_is_shared_with_a_later_text_that_was_cut_for_another(spark):
    edits = [range(6, 54, 6), range(7, 55, 6), ()]
    texts = [
        " ".join(word + "x" * (n in places) for n, word in enumerate(words(1, 60)))
        for places in edits
    ]
    found = remove_passages(table(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [(row.shared, row.removed) for row in found] == [([(0, 60)], [])] * 2 + [
        ([(0, 60)], [(0, 60)])
    ]


@mark.parametrize("sizes", [{}, {"_TILE_PLACES": 8, "_SLICE_WORDS": 2000}])
def test_edited_passages_among_frequent_lines_equal_brute_force(
    spark, monkeypatch, sizes
):
    for name, size in sizes.items():
        monkeypatch.setattr(f"tillhouse.llm.passages.{name}", size)
    rng = random.Random(1)
    lines = [random_text(seed, 14) for seed in range(4)]
    pairs = [f"{line} {other}" for line in lines for other in lines]
    scraps = [
        f"{random_text(50 + n, 12)} {pair} {random_text(90 + n, 12)}"
        for n, pair in enumerate(pairs)
    ]
    texts = scraps + [
        replace_random_words(" ".join(rng.choices(lines, [5, 3, 1, 1], k=5)), n, n % 12)
        for n in range(40)
    ]
    docs = table(spark, enumerate(texts))
    parts = list(map(split, texts))
    links = [
        (n, m)
        for n, m in permutations(range(len(texts)), 2)
        if has_passage(parts[n], parts[m])
    ]
    found = remove_passages(docs).collect()
    assert 10 < len({n for n, m in links if m < n}) < 40
    assert {row.doc_id for row in found if row.removed} == {
        n for n, m in links if m < n
    }
    assert {row.doc_id for row in found if row.shared} == {n for n, _ in links}
    for row in find_passages(docs).collect():
        own = parts[row.doc_id][row.start : row.end]
        source = parts[row.source_id][row.source_start : row.source_end]
        assert (
            len(own) >= 50 and edit_distance(own, source) <= row.edits <= len(own) // 5
        )


def test_text_that_repeats_itself_is_aligned_once_and_cut_everywhere(spark):
    passage = random_text(1, 60)
    texts = [
        "buy now " * 5000,
        "Hey " + "buy now " * 9000 + "bye",
        passage,
        f"{passage} one {passage} two {passage}",
    ]
    docs = table(spark, enumerate(texts))
    assert [
        row.text for row in remove_passages(docs).orderBy("doc_id").collect()[1::2]
    ] == ["Hey bye", "one two "]
    assert find_passages(docs).count() < 10


def test_a_common_line_is_searched_without_a_shuffled_row_for_each_of_its_seeds(spark):
    line, count = random_text(1, 25), 300
    docs = table(
        spark,
        (
            (n, f"{random_text(1000 + n, 100)} {line} {random_text(2000 + n, 100)}")
            for n in range(count)
        ),
    )
    found = []
    stages = collect_stage_metrics(
        spark, lambda: found.extend(find_passages(docs).collect())
    )
    assert found == []
    assert max(stage.shuffled_rows for stage in stages) <= 5 * count
    assert sum(stage.shuffled_bytes for stage in stages) < 16_000 * count


def test_phrases_too_far_apart_to_make_a_passage_are_not_searched(spark, monkeypatch):
    phrases = [random_text(n, 5) for n in range(12)]
    searched = passages._searched
    places = []

    def counting(docs, wanted, search):
        places.append(wanted.count())
        return searched(docs, wanted, search)

    monkeypatch.setattr(passages, "_searched", counting)
    texts = [
        " ".join(
            f"{phrase} {random_text(100 * doc + n, 6)}"
            for n, phrase in enumerate(phrases)
        )
        for doc in (1, 2, 3)
    ]
    assert find_passages(table(spark, enumerate(texts))).collect() == []
    assert places == [0]


@mark.parametrize(
    "search",
    [
        PassageSearchConfig(),
        PassageSearchConfig(23, 0.9),
        PassageSearchConfig(12, 0.6),
        PassageSearchConfig(9, 1),
    ],
)
def test_screening_keeps_every_seed_of_a_passage_with_all_the_edits_allowed(search):
    rng = random.Random(1)
    for _ in range(500):
        length = rng.randint(search.min_words, search.reach)
        before = rng.randrange(9)
        after = rng.randrange(9)
        edits = int(search.most_edits(length))
        step = rng.choice([1, search.seed_words])
        intact = np.pad(
            np.ones(length - search.seed_words + 1, bool),
            (before, after + search.seed_words),
        )
        for place in rng.sample(range(before + step, before + length - 1, step), edits):
            is_deletion = rng.random() < 0.2
            intact[max(place - search.seed_words + 1, 0) : place + 1 - is_deletion] = (
                False
            )
        kept = candidate_seed_mask(
            intact, np.array([0]), np.array([before + length + after]), search
        )
        assert intact.any() and (kept == intact).all()


def test_runs_of_one_word_in_many_blocks_and_tiles_equal_brute_force(
    spark, monkeypatch
):
    sizes = {
        "passages._TILE_PLACES": 100,
        "passages._BLOCK_WORDS": 100,
        "seeding._BUCKET_SEEDS": 400,
    }
    for name, size in sizes.items():
        monkeypatch.setattr(f"tillhouse.llm.{name}", size)
    rng, vocabulary = random.Random(1), words(1, 6)
    parts = [
        [word for word in rng.sample(vocabulary, 3) for _ in range(rng.randint(12, 34))]
        for _ in range(12)
    ]
    links = [
        (n, m)
        for n, m in permutations(range(len(parts)), 2)
        if has_passage(parts[n], parts[m])
    ]
    found = remove_passages(table(spark, enumerate(map(" ".join, parts)))).collect()
    assert 0 < len({n for n, _ in links}) < len(parts)
    assert {row.doc_id for row in found if row.removed} == {
        n for n, m in links if m < n
    }
    assert {row.doc_id for row in found if row.shared} == {n for n, _ in links} | {
        m for n, m in links if m < n
    }


def test_pairs_listed_for_a_long_run_of_one_word_grow_in_proportion_to_its_documents(
    monkeypatch,
):
    in_turns = anchoring._SearchBatch._in_turns
    listed = []

    def counting(searches, own, others):
        listed[-1] += len(own)
        return in_turns(searches, own, others)

    monkeypatch.setattr(anchoring._SearchBatch, "_in_turns", counting)
    for count in (50, 200):
        listed.append(0)
        found = search_tile_passages(
            [[2 + doc] * 20 + [1] * 60 + [1000 + doc] * 20 for doc in range(count)]
        )
        assert {row[:3] for row in found} == {(doc, 20, 80) for doc in range(count)}
    assert listed[1] < 5 * listed[0]


@mark.parametrize("lot_pairs", [300, 500_000])
def test_listing_few_partners_at_a_time_finds_what_trying_all_pairs_finds(
    monkeypatch, lot_pairs
):
    def all_pairs(searches):
        regions = searches._holders
        is_new = ~regions.continues[:, None] | np.not_equal.outer(
            regions.preceding, regions.preceding
        )
        return searches._in_turns(
            *np.nonzero(
                is_new & np.not_equal.outer(regions.place_docs, regions.place_docs)
            )
        )

    for module in ("anchoring", "regions"):
        monkeypatch.setattr(f"tillhouse.llm.{module}.LOT_PAIRS", lot_pairs)
    # The words 1 and 257 agree in their lowest byte.
    rng = random.Random(1)
    vocabulary = [1, 1, 2, 3, 4, 5, 6, 257]
    texts = [
        [word for word in rng.sample(vocabulary, 4) for _ in range(rng.randint(2, 48))]
        for _ in range(40)
    ]
    found = search_tile_passages(texts)
    monkeypatch.setattr(anchoring._SearchBatch, "passages", all_pairs)
    monkeypatch.setattr(
        Regions,
        "have_enough_words",
        lambda *arguments: np.ones(len(arguments[-1]), bool),
    )
    assert len(found) > 20 and found == search_tile_passages(texts)


def test_a_source_may_be_as_short_as_the_matched_words():
    source = [1] * 4 + list(range(2, 38))
    assert search_tile_passages(
        [source, [*source[:20], *range(100, 110), *source[20:]]]
    ) == [(1, 0, 50, 0, 0, 40, 10)]


@given(
    st.lists(
        st.tuples(st.integers(0, 60), st.integers(0, 60), st.integers(1, 9)),
        min_size=1,
        max_size=25,
    )
)
@settings(deadline=None, database=None)
def test_the_best_chain_scores_like_the_quadratic_recurrence(seeds):
    def gap(one: Match, other: Match) -> float:
        gaps = (
            other.start - one.start - one.length,
            other.source_start - one.source_start - one.length,
        )
        return 0.2 * sum(gaps) if min(gaps) >= 0 else float("inf")

    matches, best = merge_matches(seeds), {}
    for match in matches:
        best[match] = match.length + max(
            [0, *(score - gap(earlier, match) for earlier, score in best.items())]
        )
    found = list(build_chains(matches, 0.2))
    assert sum(match.length for match in found[0]) - sum(
        map(gap, found[0], found[0][1:])
    ) == approx(max(best.values()))
    assert sorted(match for chain in found for match in chain) == matches


@given(
    st.lists(st.integers(0, 2), max_size=40), st.lists(st.integers(0, 2), max_size=40)
)
@settings(deadline=None, database=None)
def test_an_alignment_never_understates_its_edits(one, other):
    one, other = [*one, 7, 8, 9, *other], [*other, 7, 8, 9, *one]
    (found,) = align_chain(one, other, [(one.index(7), other.index(7))], 0.7, 5)
    own = one[found.start : found.end]
    assert (
        edit_distance(own, other[found.source_start : found.source_end])
        <= found.edits
        <= 0.3 * len(own)
    )
