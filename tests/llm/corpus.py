"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.literals import create_local_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "node",
    "key",
    "start",
    "end",
    "count",
    "content",
    "range",
    "words",
    "_range",
    "a.b",
)
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(2, 11)))
        for _ in range(count)
    ]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(words(seed, num_words))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    tokens = text.split()
    for index, word in zip(
        random.Random(seed).sample(range(len(tokens)), num_edits),
        words(10**6 + seed, num_edits),
    ):
        tokens[index] = word
    return " ".join(tokens)


def ascii_lower(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal column names."""
    return (
        create_local_dataframe(spark, list(rows), schema)
        .repartition(3)
        .withColumns({name: F.lit(name) for name in CONFLICTING_COLUMNS})
    )


def assert_extra_columns_preserved(rows: Sequence) -> None:
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component using min-label propagation."""
    labels, edges = {node: node for node in nodes}, list(edges)
    while mismatched_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in mismatched_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return labels
