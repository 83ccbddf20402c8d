"""A lenient, linear-time HTML parser that extracts the element tree and visible text blocks."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
MIN_PARAGRAPH_CHARS = 25
# Elements that start and end a block of text.
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements present in every page, even when their tags are omitted.
_IMPLIED_TAGS = frozenset(["html", "head", "body"])
# End-tag patterns for raw text elements, whose content is neither markup nor visible text.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Start tag -> (open elements it implicitly closes, ancestors that limit the rule's scope).
_IMPLICIT_CLOSE_RULES = {
    "a": ({"a"}, {"td", "th"}),
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
}
_TAG = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))|[!?][^>]*+>?|(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)>?)""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Numeric character references with more digits than any code point, which may exceed Python's int conversion limit.
_OVERLONG_REFERENCE = re.compile(r"&#0*+[0-9]{8,};?|&#0{99,}[0-9]*;?")


@dataclass(eq=False)
class Element:
    """An HTML element, listed after its ancestors in :attr:`Page.elements`."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    # The nearest block-level container: this element or one of its ancestors.
    holder: Element | None = None
    in_link: bool = False
    silent: bool = False


class Block(NamedTuple):
    """A run of text between block boundaries, with whitespace normalized."""

    holder: Element
    text: str
    link_chars: int

    @property
    def is_prose(self) -> bool:
        return (
            len(self.text) - self.link_chars >= MIN_PARAGRAPH_CHARS
            and self.holder.tag not in HEADING_TAGS
        )


class Page(NamedTuple):
    elements: list[Element]
    blocks: list[Block]

    def totals(self, metric: Callable[[Block], int]) -> Counter:
        """Sum ``metric`` over the blocks in each element's subtree, omitting elements with no nonzero values."""
        totals = Counter()
        for block in self.blocks:
            if value := metric(block):
                totals[block.holder] += value
        for element in reversed(self.elements[1:]):
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def within(self, elements: Iterable[Element]) -> set[Element]:
        """Return the given elements and their descendants."""
        if subtree_elements := set(elements):
            for element in self.elements:
                if element.parent in subtree_elements:
                    subtree_elements.add(element)
        return subtree_elements

    def around(self, elements: Iterable[Element]) -> set[Element]:
        """Return the ancestors of the given elements."""
        ancestors = set()
        for element in elements:
            while element.parent and element.parent not in ancestors:
                element = element.parent
                ancestors.add(element)
        return ancestors

    def without(self, elements: Iterable[Element]) -> Page:
        """Return a page with the same tree, excluding the text blocks inside the given elements."""
        excluded = self.within(elements)
        return Page(
            self.elements,
            [block for block in self.blocks if block.holder not in excluded],
        )


def parse_page(html: str, should_skip_text: Callable[[Element], bool]) -> Page:
    """Parse any string as HTML, ignoring text inside elements that match ``should_skip_text``."""
    builder = _PageBuilder(should_skip_text)
    for text, is_end_tag, tag, raw_attributes in _tokenize_html(html):
        if text:
            builder.add_text(text)
        if tag == "br":
            builder.break_line()
        elif tag and tag not in _IMPLIED_TAGS:
            if is_end_tag:
                builder.close(tag)
            else:
                builder.open(tag, raw_attributes)
    builder.end_block()
    return builder.page


def _tokenize_html(html: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield each tag with its preceding text. Comments, declarations and raw text elements get an empty tag name."""
    position = 1 if html.startswith("\ufeff") else 0
    while match := _TAG.search(html, position):
        text = html[position : match.start()]
        position = match.end()
        tag = (match[2] or "").lower()
        if tag in _RAW_TEXT_END_PATTERNS:
            if not match[1] and not match[3].endswith("/"):
                position = _RAW_TEXT_END_PATTERNS[tag].search(html, position).end()
            tag = ""
        yield text, bool(match[1]), tag, match[3]
    yield html[position:], False, "", ""


class _PageBuilder:
    """Builds a page from HTML tokens, implicitly closing unclosed elements."""

    def __init__(self, should_skip_text: Callable[[Element], bool]):
        root = Element("body", {}, None)
        root.holder = root
        self.page = Page([root], [])
        self._silences = should_skip_text
        self._stack = [root]
        self._depths: dict[str, list[int]] = {}
        self._pieces: list[str] = []
        self._link_chars = self._breaks = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.silent:
            return
        if "&" in text:
            text = unescape(_OVERLONG_REFERENCE.sub("\ufffd", text))
        self._pieces.append(text)
        if not text.isspace():
            self._breaks = 0
        if element.in_link:
            self._link_chars += len(" ".join(text.split()))

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in _IMPLICIT_CLOSE_RULES:
            close_depth, scope_depth = map(self._innermost, _IMPLICIT_CLOSE_RULES[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        if tag in _BLOCK_TAGS:
            self._close_from(self._innermost(["p"]))
            if self._stack[-1].holder.tag in HEADING_TAGS and (
                tag == "p" or tag in HEADING_TAGS
            ):
                self._close_from(self._innermost(HEADING_TAGS))
            self.end_block()
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in _BLOCK_TAGS and tag != "a"
        ):
            return
        parent = self._stack[-1]
        attributes = (
            {
                name.lower(): "".join(value)
                for name, *value in _ATTRIBUTE.findall(raw_attributes)
            }
            if raw_attributes
            else {}
        )
        element = Element(
            tag,
            attributes,
            parent,
            in_link=parent.in_link or (tag == "a" and "href" in attributes),
        )
        element.holder = element if tag in _BLOCK_TAGS else parent.holder
        element.silent = parent.silent or self._silences(element)
        self._depths.setdefault(tag, []).append(len(self._stack))
        self._stack.append(element)
        self.page.elements.append(element)

    def close(self, tag: str) -> None:
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else [tag])
        element = self._stack[depth]
        # An inline formatting end tag doesn't close block elements opened inside it.
        if (
            tag in _BLOCK_TAGS
            or tag == "a"
            or element.silent
            or element.holder is self._stack[-1].holder
        ):
            self._close_from(depth)

    def end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.page.blocks.append(
                    Block(self._stack[-1].holder, text, self._link_chars)
                )
            self._pieces.clear()
            self._link_chars = self._breaks = 0

    def break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block after two consecutive breaks."""
        self._pieces.append(" ")
        self._breaks += 1
        if self._breaks > 1:
            self.end_block()

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching one of ``tags``, or 0 if there is none."""
        return max(
            (depths[-1] for tag in tags if (depths := self._depths.get(tag))), default=0
        )

    def _close_from(self, depth: int) -> None:
        while 0 < depth < len(self._stack):
            if self._stack[-1].tag in _BLOCK_TAGS:
                self.end_block()
            self._depths[self._stack.pop().tag].pop()
