from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    replace_random_words,
    random_text,
    reference_components,
    split,
    table,
    words,
)
from tillhouse.llm.components import connected_components, local_roots
from tillhouse.llm.divide_skip import divide_skip
from tillhouse.llm.hashing import tokenize_rows
from tillhouse.llm.jaccard import (
    drop_near_duplicates,
    cluster_near_duplicates,
    find_similar_pairs,
)
from tillhouse.llm.tiling import assign_tile_pairs
from tillhouse.sources.literals import create_local_dataframe


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = split(text)
    return {
        tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))
    } - {()}


def brute_force_similar_pairs(texts: list[str | None]) -> dict[tuple[int, int], float]:
    shingle_sets = [shingles(text) for text in texts]
    pairs = (
        (i, j)
        for i, j in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[i] & shingle_sets[j]
    )
    similarities = {
        (i, j): len(shingle_sets[i] & shingle_sets[j])
        / len(shingle_sets[i] | shingle_sets[j])
        for i, j in pairs
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.75
    }


def edge_case_texts() -> list[str | None]:
    tokens = words(1, 400)
    long_text = random_text(2, 30_000)
    return [
        *(None, None, "", " \t\n", "one", "ONE", "one two", "two one", "É", "é"),
        *("a b c d e", "A\tb\nc d  e ", "x " * 50, "x " * 9),
        # A Jaccard similarity of 30/40 is exactly at the threshold; 29/39 is just below it.
        *(" ".join(words(3, 44)[:count]) for count in (34, 44)),
        *(" ".join(words(4, 43)[:count]) for count in (33, 43)),
        *(" ".join(tokens[start : start + 100]) for start in range(0, 300, 10)),
        *(
            replace_random_words(random_text(5, 60), seed, seed % 3)
            for seed in range(60)
        ),
        *(
            replace_random_words(random_text(6, 24), seed, 1) + " " + random_text(7, 50)
            for seed in range(20)
        ),
        *(
            random_text(8, 40) + " " + random_text(100 + seed, seed)
            for seed in range(30)
        ),
        *(
            long_text,
            replace_random_words(long_text, 1, 200),
            random_text(9, 80),
            random_text(9, 80),
        ),
    ]


def test_clusters_match_brute_force(spark):
    texts = edge_case_texts()
    expected = reference_components(range(len(texts)), brute_force_similar_pairs(texts))
    actual = cluster_near_duplicates(
        table(spark, enumerate(texts)), tile_texts=6
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == expected
    assert {row.doc_id: row.n_shingles for row in actual} == dict(
        enumerate(len(shingles(text)) for text in texts)
    )
    assert all(
        row.class_size == Counter(expected.values())[row.component_id] for row in actual
    )


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = list(dict.fromkeys(edge_case_texts()))
    actual = find_similar_pairs(table(spark, enumerate(texts)), tile_texts=6).collect()
    assert sorted(((i, j), similarity) for i, j, similarity in actual) == sorted(
        brute_force_similar_pairs(texts).items()
    )


def test_many_near_duplicates_with_frequent_shingles_form_one_cluster(spark):
    texts = [f"{random_text(1, 20)} n{number}" for number in range(900)] + [
        f"{random_text(1, 20)} {random_text(2, 30)}"
    ]
    actual = cluster_near_duplicates(table(spark, enumerate(texts))).collect()
    assert Counter(row.component_id for row in actual) == {0: 900, 900: 1}


def test_deduplication_keeps_one_row_per_cluster(spark):
    text_a = random_text(1, 200)
    text_b = random_text(2, 200)
    rows = [
        (5, text_a),
        (5, text_a),
        (7, replace_random_words(text_a, 1, 1)),
        (None, text_a),
        (7, text_b),
    ]
    rows += [(None, "z"), (None, "z"), (8, None), (9, "")]
    docs = table(spark, rows)
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    deduplicated = deduplicated.collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        [(5, text_a), (7, text_b), (None, "z"), (8, None), (9, "")]
    )
    assert_extra_columns_preserved(deduplicated)


@given(
    st.lists(st.sets(st.integers(0, 12), min_size=1), max_size=40),
    st.integers(1, 25),
    st.sets(st.integers(0, 12)),
)
@settings(deadline=None, database=None)
def test_divide_skip_counts_match_full_scan(posting_lists, min_count, candidates):
    counts = Counter(entry for postings in posting_lists for entry in postings)
    expected = [
        (entry, counts[entry])
        for entry in sorted(candidates)
        if counts[entry] >= min_count
    ]
    assert (
        list(
            divide_skip(
                [sorted(postings) for postings in posting_lists],
                min_count,
                sorted(candidates),
            )
        )
        == expected
    )


@given(st.lists(st.text(" \n\x00\x1faAbÉé", max_size=40), max_size=6))
@settings(deadline=None, database=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes_per_text = [
        tokenized.hashes.tolist()
        for (tokenized,) in tokenize_rows((text.encode(),) for text in texts)
    ]
    pairs = {
        pair
        for text, hashes in zip(texts, hashes_per_text)
        for pair in zip(split(text), hashes, strict=True)
    }
    assert (
        len(pairs)
        == len({word for word, _ in pairs})
        == len({word_hash for _, word_hash in pairs})
    )


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    path = random.Random(1).sample(range(60), 60)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (70, 70),
        (80, 81),
        (81, 80),
    ]
    expected = reference_components(range(200), edges)
    actual = connected_components(
        create_local_dataframe(spark, edges, "node bigint, other bigint")
    ).collect()
    assert sorted(actual) == [
        (node, root) for node, root in expected.items() if node != root
    ]
    assert local_roots(200, *np.array(edges).T).tolist() == list(expected.values())


def test_tiling_compares_pairs_once_and_skips_pairs_within_large_clique(spark):
    rows = [
        (1, node, 1, 7 if node < 40 else 8 if node < 42 else None) for node in range(55)
    ] + [(2, 0, 1, None)]
    assignments = assign_tile_pairs(
        create_local_dataframe(
            spark, rows, "block int, node bigint, size int, clique int"
        ),
        5,
    ).collect()
    comparison_counts = Counter(
        frozenset((row_a.node, row_b.node))
        for row_a, row_b in combinations(assignments, 2)
        if (row_a.left, row_a.right)
        == (row_b.left, row_b.right)
        == tuple(sorted((row_a.tile, row_b.tile)))
    )
    assert comparison_counts == {
        frozenset(pair): 1 for pair in combinations(range(55), 2) if max(pair) >= 40
    }
