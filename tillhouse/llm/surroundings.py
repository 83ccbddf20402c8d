"""Detect boilerplate around a page's article from tags, roles, class names, ids, headings and repetition.

Reader comments and notices are also prose, so scores alone cannot distinguish them from the article.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

from tillhouse.llm.markup import HEADING_TAGS, Block, Element, Page

# Elements and ARIA roles that never contain the article.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer label menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu menubar navigation search toolbar".split()
)
# Keywords in class names and ids that indicate boilerplate or article content.
_ASIDE_WORDS = frozenset(
    "ad adbox ads adsbygoogle adslot adunit advert advertisement advertising adverts comment commentlist comments "
    "consent cookie cookies disqus gdpr newsletter popup promo recommended related replies reply respond sponsor "
    "sponsored".split()
)
_LAYOUT_WORDS = frozenset(
    "alert aside banner breadcrumb breadcrumbs copyright disclaimer discussion foot footer header legal login masthead "
    "menu modal nav navbar navigation notice pager pagination rail share sharing side sidebar signup social subscribe "
    "toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset(
    "article body content entry main post prose story text".split()
)
# Keywords that are unambiguous even as substrings, as in "cookiebar" or "leftsidebar".
_BOILERPLATE_SUBSTRING = re.compile(
    r"advert|breadcrumb|comment(?![ae])|cookie|footer|navbar|newsletter|sidebar"
)
# Class names that describe a page or a post, not the element: "has-sidebar", "tag-social", "comments-open".
_MODIFIER_CLASS = re.compile(
    r"(?<![^\s_-])(?:has|with|without|no|tag|category)[-_]\S*|(?<!\S)\S*[-_](?:open|closed|enabled|free)(?!\S)"
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_SUBHEADINGS = HEADING_TAGS - {"h1"}
# Headings of sections that follow an article, such as comments and related posts.
_APPENDIX_HEADING = re.compile(
    r"(?:\d+ |reader )?(?:comments?|replies)(?: \(\d+\))?|\d+ responses|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
_MAX_BYLINE_CHARS = 60
_SENTENCE_ENDS = tuple(".!?。")
_ENTRY_PARAGRAPHS = 3


def remove_boilerplate(page: Page) -> Page:
    """Return the page with only the blocks that may belong to its article."""
    page = _remove_named_boilerplate(page)
    for detector in (_find_appendices, _find_nested_articles, _find_listings):
        page = page.without(detector(page))
    return page


def is_main(element: Element) -> bool:
    return (
        element.tag in ("article", "main") or element.attributes.get("role") == "main"
    )


def is_content(element: Element) -> bool:
    return is_main(element) or bool(_get_class_and_id_words(element) & _CONTENT_WORDS)


def is_headline(block: Block) -> bool:
    return block.holder.tag == "h1"


def is_furniture(element: Element) -> bool:
    """Return whether the start tag alone identifies an element as boilerplate or hidden."""
    attributes = element.attributes
    if element.tag in _BOILERPLATE_TAGS or not attributes:
        return element.tag in _BOILERPLATE_TAGS
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
        or (
            element.holder is not element
            and element.holder.tag != "pre"
            and bool(_get_class_and_id_words(element) & _ASIDE_WORDS)
        )
    )


def _get_class_and_id_words(element: Element) -> set[str]:
    """Return the words in an element's class and id. Heading ids are ignored because they repeat the heading text."""
    if not element.attributes:
        return set()
    element_id = "" if element.tag in HEADING_TAGS else element.attributes.get("id", "")
    names = _MODIFIER_CLASS.sub(
        "", f"{element.attributes.get('class', '')} {element_id}"
    )
    return {
        *map(str.lower, _NAME_WORD.findall(names)),
        *_BOILERPLATE_SUBSTRING.findall(names.lower()),
    }


def _count_child_paragraphs(page: Page) -> Counter:
    """Count the prose paragraphs that are direct children of each element."""
    return Counter(
        block.holder.parent
        for block in page.blocks
        if block.holder.tag == "p" and block.is_prose
    )


def _remove_named_boilerplate(page: Page) -> Page:
    """Remove headers, forms and elements whose class, id or heading indicates boilerplate.

    Some layouts wrap the whole page in such elements. These wrappers are kept if they contain all main elements
    and headlined articles or, on a page with neither, if no prose would remain and they contain a content element.
    """
    paragraph_counts, boilerplate = _count_child_paragraphs(
        page
    ), _find_named_boilerplate(page, wrappers=set())
    articles = {
        block.holder.parent
        for block in filter(is_headline, page.blocks)
        if paragraph_counts[block.holder.parent] > 1
    }
    content_roots = articles.union(filter(is_main, page.elements))
    if content_roots and content_roots <= boilerplate:
        boilerplate = _find_named_boilerplate(
            page, page.around(content_roots).union(filter(is_content, articles))
        )
    elif not content_roots and all(
        block.holder in boilerplate for block in page.blocks if block.is_prose
    ):
        boilerplate = _find_named_boilerplate(
            page, page.around(filter(is_content, page.elements))
        )

    def is_article_header(element: Element) -> bool:
        """Return whether this is an article's header, which contains its title alongside bylines and buttons."""
        parent = element.parent
        is_header = element.tag == "header" or "header" in _get_class_and_id_words(
            element
        )
        return (
            is_header
            and parent not in boilerplate
            and bool(is_content(parent) or (parent.parent and paragraph_counts[parent]))
        )

    header_elements = page.within(filter(is_article_header, boilerplate))
    boilerplate -= {element for element in header_elements if element.tag == "h1"}
    return Page(
        page.elements,
        [block for block in page.blocks if block.holder not in boilerplate],
    )


def _find_named_boilerplate(page: Page, wrappers: set[Element]) -> set[Element]:
    first_blocks = _first_block_by_element(page.blocks)
    boilerplate = set()
    for element in page.elements[1:]:
        words = _get_class_and_id_words(element)
        first = first_blocks.get(element)
        if is_main(element):
            is_boilerplate = "comment" in words
        else:
            is_layout = element.tag in ("form", "header") or (
                words & _LAYOUT_WORDS and element.tag not in HEADING_TAGS
            )
            has_boilerplate_heading = (
                first
                and first.holder.parent is element
                and (_is_appendix_heading(first) or _is_advert_heading(first))
            )
            is_boilerplate = words & _ASIDE_WORDS or (
                (is_layout or has_boilerplate_heading) and element not in wrappers
            )
        if is_boilerplate or element.parent in boilerplate or element.silent:
            boilerplate.add(element)
    return boilerplate


def _first_block_by_element(blocks: list[Block]) -> dict[Element, Block]:
    """Map each element to the first of the given blocks that it contains."""
    first_blocks = {}
    for block in blocks:
        element = block.holder
        while element and element not in first_blocks:
            first_blocks[element], element = block, element.parent
    return first_blocks


def _is_appendix_heading(block: Block) -> bool:
    return block.holder.tag in _SUBHEADINGS and bool(
        _APPENDIX_HEADING.fullmatch(block.text)
    )


def _is_advert_heading(block: Block) -> bool:
    return block.holder.tag in _SUBHEADINGS and block.text.lower() == "advertisement"


def _find_appendices(page: Page) -> Iterator[Element]:
    """Yield headings like "3 comments" that follow prose, and their siblings up to the next equal or higher heading."""
    appendix_headings = {
        block.holder for block in filter(_is_appendix_heading, page.blocks)
    }
    if not appendix_headings:
        return
    prose_counts = page.totals(lambda block: block.is_prose)
    headline_counts = page.totals(is_headline)
    parents_with_prose = set()
    heading_tag_by_parent = {}
    for element in page.elements:
        if element in appendix_headings and element.parent in parents_with_prose:
            heading_tag_by_parent[element.parent] = element.tag
        elif element in headline_counts or (
            element.tag in HEADING_TAGS
            and element.tag <= heading_tag_by_parent.get(element.parent, "")
        ):
            heading_tag_by_parent.pop(element.parent, None)
        if element.parent in heading_tag_by_parent:
            yield element
        elif element in prose_counts:
            parents_with_prose.add(element.parent)


def _find_nested_articles(page: Page) -> list[Element]:
    """Return articles nested in an article that has its own prose, the HTML convention for comments."""
    articles = [element for element in page.elements if element.tag == "article"]
    if len(articles) < 2:
        return []
    article_elements = page.within(articles)
    headline_counts = page.totals(is_headline)
    nested = [
        article
        for article in articles
        if article.parent in article_elements and article not in headline_counts
    ]
    return (
        nested
        if any(
            block.is_prose and block.holder in article_elements
            for block in page.without(nested).blocks
        )
        else []
    )


def _find_listings(page: Page) -> list[Element]:
    """Find unlabelled comments and teasers: siblings sharing a tag and class, each with short prose and a byline or link.

    Entries are not flagged if they appear among an article's own paragraphs or are the page's only prose.
    """
    prose_counts = page.totals(lambda block: block.is_prose)
    headline_counts = page.totals(is_headline)
    paragraph_counts = _count_child_paragraphs(page)
    article_elements = page.within(
        element
        for element in page.elements[1:]
        if element.tag == "article" or element in paragraph_counts
    )
    boundary_lookups = (
        _first_block_by_element(page.blocks),
        _first_block_by_element(page.blocks[::-1]),
    )
    sibling_groups = defaultdict(list)
    for element, count in prose_counts.items():
        is_standalone = (
            element.parent not in article_elements
            and element not in headline_counts
            and element.tag not in ("td", "tr")
        )
        if (
            is_standalone
            and count <= _ENTRY_PARAGRAPHS
            and any(_is_byline(lookup[element]) for lookup in boundary_lookups)
        ):
            sibling_groups[
                element.parent, element.tag, element.attributes.get("class")
            ].append(element)

    listings = []
    for (parent, *_), entries in sibling_groups.items():
        if len(entries) > 1:
            parent_is_listing = (
                parent not in headline_counts
                and sum(map(prose_counts.get, entries)) == prose_counts[parent]
            )
            listings += [parent] if parent_is_listing else entries
    return listings if listings and _has_article_body(page.without(listings)) else []


def _is_byline(block: Block) -> bool:
    if 2 * block.link_chars > len(block.text):
        return True
    is_short = len(block.text) <= _MAX_BYLINE_CHARS and not block.text.endswith(
        _SENTENCE_ENDS
    )
    return is_short and block.holder.tag in ("article", "div", "p")


def _has_article_body(page: Page) -> bool:
    """Return whether any paragraph has a sibling headline or paragraph, which rules out isolated notices."""
    paragraph_counts = _count_child_paragraphs(page)
    headline_parents = (
        block.holder.parent for block in filter(is_headline, page.blocks)
    )
    return max(paragraph_counts.values(), default=0) > 1 or any(
        parent in paragraph_counts for parent in headline_parents
    )
