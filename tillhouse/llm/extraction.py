"""Extract the main text of web pages by scoring the DOM tree.

Paragraphs are scored by length and comma count, and scores propagate to their ancestors with decaying
weights. Each element's score is discounted by its link density. The highest-scoring container is
selected, along with any siblings that appear to continue the same article.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.markup import (
    HEADING_TAGS,
    MIN_PARAGRAPH_CHARS,
    Element,
    Page,
    parse_page,
)
from tillhouse.llm.surroundings import (
    is_content,
    is_furniture,
    is_headline,
    is_main,
    remove_boilerplate,
)

_COMMAS = ",،、，"
# Text in any other block element counts as a paragraph of its nearest container ancestor.
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score bonus for a main element with a headline and body text, so a short article can outrank a long notice.
_CONTENT_HINT_SCORE = 25
_STANDALONE_PARAGRAPH_CHARS = 80
# A sibling needs 20% of the best score, with a floor of 10 points or half the best score, whichever is lower.
_SIBLING_SHARE, _SIBLING_POINTS = 0.2, 10


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Replace the ``html`` column with a ``text`` column extracted by :func:`main_text`.

    Rows are processed independently without a shuffle, so duplicates are preserved. Null HTML yields an
    empty string. Other columns pass through; an existing ``text`` column is overwritten.
    """

    @F.arrow_udf("string")
    def extract_text_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                main_text((html.as_py() or b"").decode(errors="replace"))
                for html in batch
            ],
            pa.string(),
        )

    return pages.withColumn(
        "text", extract_text_udf(F.col("html").cast("binary"))
    ).drop("html")


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, joined by blank lines, or an empty string if it has none."""
    page = remove_boilerplate(parse_page(html, is_furniture))
    if not page.blocks:
        return ""
    tree = _ScoredTree(page)
    selected = tree.article()
    for element in page.elements:
        if element.parent in selected and not tree.is_link_list(element):
            selected.add(element)
    return "\n\n".join(block.text for block in page.blocks if block.holder in selected)


class _ScoredTree:
    """Content scores, text lengths and link text lengths for a page's elements."""

    def __init__(self, page: Page):
        self._page = page
        self._chars = page.totals(lambda block: len(block.text))
        self._link_chars = page.totals(lambda block: block.link_chars)
        self._headline_chars = page.totals(
            lambda block: is_headline(block) * len(block.text)
        )
        self._paragraphs = page.totals(lambda block: block.holder.tag == "p")
        raw_scores, containers = Counter(), {None: None}
        for element in page.elements:
            containers[element] = (
                element
                if element.tag in _CONTAINER_TAGS
                else containers[element.parent]
            )
        for block in page.blocks:
            block_score = self._paragraph_points(block.text)
            ancestor = containers[block.holder]
            for weight in _ANCESTOR_WEIGHTS:
                if ancestor:
                    raw_scores[ancestor] += block_score * weight
                    ancestor = containers[ancestor.parent]
        self._titled = {
            containers[block.holder] for block in filter(is_headline, page.blocks)
        } - {page.elements[0]}
        self._scores = {
            element: self._score(element, raw_score)
            for element, raw_score in raw_scores.items()
        }

    def article(self) -> set[Element]:
        """Return the highest-scoring container and the siblings that continue it."""
        best = max(self._scores, key=self._scores.get)
        threshold = max(
            _SIBLING_SHARE * self._scores[best],
            min(_SIBLING_POINTS, self._scores[best] / 2),
        )
        if threshold <= 0:
            return set()
        # Walk up the tree: a section can outscore its enclosing article, and a wrapper hides its content's siblings.
        ancestor = best
        while ancestor and ancestor.tag != "article":
            ancestor = ancestor.parent
        has_article_tag, best = bool(ancestor), ancestor or best
        while best.parent and self._chars[best.parent] == self._chars[best]:
            best = best.parent
        siblings = [
            element
            for element in self._chars
            if element.parent is best.parent and element is not best
        ]
        titles = self._titles(siblings, best)
        if has_article_tag:
            siblings = [element for element in siblings if element.tag == best.tag]
        return {
            best,
            *titles,
            *(
                element
                for element in siblings
                if self._continues(element, best, threshold)
            ),
        }

    def is_link_list(self, element: Element) -> bool:
        """Return whether an element is mostly links. Paragraphs get a higher limit, as prose can be heavily linked."""
        if (
            element.holder is not element
            or element.tag in HEADING_TAGS
            or element.tag in ("li", "td", "th")
        ):
            return False
        return not self._is_title(element) and self._link_density(element) > (
            0.9 if element.tag == "p" else 0.5
        )

    def _titles(self, siblings: list[Element], best: Element) -> list[Element]:
        """Return headline-only siblings. If the article has its own headline, they are skipped as site titles."""
        titles = list(filter(self._is_title, siblings))
        if not titles or best in self._headline_chars:
            return []
        subtree = self._page.within([best])
        first_block = next(
            block for block in self._page.blocks if block.holder in subtree
        )
        return [
            title
            for title in titles
            if title.tag == "h1" or first_block.holder.tag not in HEADING_TAGS
        ]

    def _is_title(self, element: Element) -> bool:
        return self._headline_chars[element] == self._chars[element] > 0

    def _continues(self, sibling: Element, best: Element, threshold: float) -> bool:
        if self._link_density(sibling) > 0.33 or self._is_title(sibling):
            return False
        # Siblings of an element marked as content rarely continue it, unless the parent is also marked as content.
        is_standalone = not is_content(best.parent) and (
            is_content(best) or best.parent.parent is None
        )
        if sibling.tag not in _CONTAINER_TAGS:
            return (
                sibling.tag in HEADING_TAGS
                or self._chars[sibling] >= _STANDALONE_PARAGRAPH_CHARS
                or not is_standalone
            )
        css_class = best.attributes.get("class")
        shares_headline = (
            best.parent in self._titled and best not in self._headline_chars
        )
        if css_class == sibling.attributes.get("class") and (
            css_class or (shares_headline and sibling in self._paragraphs)
        ):
            return bool(css_class) or not is_standalone
        return self._scores.get(sibling, 0) >= threshold and (
            is_content(sibling) or not (is_standalone and is_content(best))
        )

    def _score(self, element: Element, raw_score: float) -> float:
        has_headline = element in self._titled
        if has_headline and is_main(element) and not self._is_title(element):
            raw_score += _CONTENT_HINT_SCORE
        boost = (3 if is_main(element) else 1.5 if is_content(element) else 1) * (
            1.5 if has_headline else 1
        )
        return raw_score * boost * (1 - self._link_density(element))

    def _link_density(self, element: Element) -> float:
        return min(self._link_chars[element] / max(self._chars[element], 1), 1)

    @staticmethod
    def _paragraph_points(text: str) -> float:
        if len(text) < MIN_PARAGRAPH_CHARS:
            return len(text) / 100
        return 1 + sum(map(text.count, _COMMAS)) + min(len(text) / 100, 3)
