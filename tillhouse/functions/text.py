"""Normalize and categorize free text."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def case_when(
    cases: Iterable[tuple[Column, Column | str]], default: Column | str | None
) -> Column:
    """Build a CASE WHEN expression that returns the value of the first true condition, or ``default``."""
    (condition, value), *remaining_cases = cases
    result = F.when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(default)


def capitalized(text: Column) -> Column:
    """Trim the text and convert it to title case."""
    return F.initcap(F.lower(F.trim(text)))


def canonicalize(text: Column, canonical_names: Sequence[str]) -> Column:
    """Map text to its canonical name, ignoring case and surrounding spaces, or fall back to title case.

    Title casing alone would turn 'CENTRO-OESTE' into 'Centro-oeste'. Most values are already
    canonical and skip case conversion entirely.
    """
    normalized = F.lower(F.trim(text))
    cases = [(normalized == name.lower(), name) for name in canonical_names]
    return case_when([(text.isin(*canonical_names), text), *cases], capitalized(text))


def label_by_keyword(
    text: Column, keywords: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label with a keyword anywhere in the text, ignoring ASCII case."""
    patterns = {
        label: "(?i)" + "|".join(map(re.escape, words))
        for label, words in keywords.items()
    }
    return case_when(
        [(text.rlike(pattern), label) for label, pattern in patterns.items()], default
    )


def label_by_membership(
    value: Column, members_by_label: Mapping[str, Sequence[str]], default: str
) -> Column:
    """Return the first label whose members include the value."""
    return case_when(
        [(value.isin(*members), label) for label, members in members_by_label.items()],
        default,
    )
