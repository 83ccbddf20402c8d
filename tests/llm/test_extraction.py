"""Tests for extracting the main text from HTML. All pages are synthetic."""

from __future__ import annotations

import subprocess
import sys

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from tests.llm.corpus import assert_extra_columns_preserved, random_text, table
from tillhouse.llm.extraction import extract_main_text, main_text

A, B, C = (
    f"{random_text(seed, 20)}, {random_text(seed + 10, 15)}." for seed in range(3)
)
NOISE = ", ".join(random_text(seed, 12) for seed in range(20, 30))
ARTICLE_HTML = f"<p>{A}</p><p>{B}</p><p>{C}</p>"
TITLED_ARTICLE_HTML = f"<h1>Title</h1>{ARTICLE_HTML}"
TAGS = "<p> </p> <div> </div> <h1> <h2>Comments</h2> <article> <header> <td> <li> <form> <a".split()
LINKS = "".join(f'<li><a href="/{n}">{random_text(n, 8)}</a>' for n in range(9))


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS}</nav><article>{ARTICLE_HTML}</article><footer>{NOISE}</footer>",
        f"<div><ul>{LINKS}</ul></div><div>{ARTICLE_HTML}</div><div>All rights reserved by the publisher.</div>",
        f'<div class="post">{ARTICLE_HTML}</div><div id="comments"><article><p>{NOISE}<p>{NOISE}</article></div>',
        f'<div class="cookie-banner"><p>{NOISE}</div><main>{ARTICLE_HTML}</main><div class="sideBar"><p>{NOISE}</div>',
        f'<article><p>{A}<div class="ad">{NOISE}</div><p>{B}<form><p>{NOISE}</form><p>{C}<ul>{LINKS}</ul></article>',
        f'<div class="has-sidebar"><article>{ARTICLE_HTML}</article><aside>{NOISE}</aside></div>',
        f'<div class="layout with-sidebar"><div class="content">{ARTICLE_HTML}</div><div class="sidebar">{NOISE}</div></div>',
        f'<form id="page"><div class="menu">{LINKS}</div><div id="content">{ARTICLE_HTML}</div></form>',
        f"<table><tr><td><ul>{LINKS}</ul><td>{A}<br><br>{B}<br>\n<BR/>{C}<tr><td>Legal notice</table>",
        f"<article><section><p>{A}<p>{B}</section><section><div><p>{C}</div></section></article>",
        f'<div><div class="part"><p>{A}<p>{B}</div><div class="promo">{NOISE}</div><div class="part">{C}</div></div>',
        f"<div><div>{A}</div><div>{B}</div><div>{C}</div></div><p>Powered by a made-up engine</p>",
        f'<script>"</p><p>{NOISE}"</script><!-- <p>{NOISE} --><p hidden>{NOISE}</p>{ARTICLE_HTML}<style>{NOISE}',
        f'<P title="a>b"><B>{A}<P>{B}</B><P>{C}<span style="display: none">{NOISE}</span><a href="cut',
    ],
)
def test_extracts_article_without_boilerplate(html):
    assert main_text(html) == f"{A}\n\n{B}\n\n{C}"


def test_preserves_all_block_types_in_article():
    html = (
        f"<article><header><h1>The\n title</h1></header><p>Hi.<h2>Part</h2><p>{A}<ul><li>one<li>two</ul>"
        "<blockquote>quo<i>ted</i> <a href=x>link</a></blockquote><pre> a\n  b</pre><table><tr><td>1<td>2</table>"
        "<p>&lt;b&gt; &amp;amp; caf&eacute; &#x1F600; 1 < 2<br>next</article>"
    )
    blocks = [
        "The title",
        "Hi.",
        "Part",
        A,
        "one",
        "two",
        "quoted link",
        "a b",
        "1",
        "2",
    ]
    assert main_text(html).split("\n\n") == [*blocks, "<b> &amp; café 😀 1 < 2 next"]


def test_finds_article_by_score_without_semantic_tags_or_class_names():
    cookie_notice = (
        "<div class=x1><p>We store small files on your device, as you may know.</div>"
    )
    comments = "".join(
        f"<div><a href=/u>reader</a><p>{random_text(seed, 12)}</div>"
        for seed in range(4)
    )
    html = f"{cookie_notice}<div class=x2>{LINKS}</div><div class=x3><h1>Title</h1>{ARTICLE_HTML}</div><div class=x4>{comments}</div>"
    assert main_text(html) == f"Title\n\n{A}\n\n{B}\n\n{C}"


@pytest.mark.parametrize(
    "html",
    [
        f"<article>{TITLED_ARTICLE_HTML}<section>{f'<article><p>{NOISE}</article>' * 3}</section></article>",
        f"<div class=post>{TITLED_ARTICLE_HTML}<h3>2 Comments</h3><div><p>{NOISE}</div><h4>Ann</h4><p>{NOISE}</div>",
        f"<div><div>{TITLED_ARTICLE_HTML}</div><h2>Comments</h2><p>{NOISE}</div>",
        f"<article>{TITLED_ARTICLE_HTML}<h3>Related posts</h3><ul>{LINKS}</ul></article>",
        f"<div class=x1>{TITLED_ARTICLE_HTML}</div><div class=x2>{f'<div><a href=/u>Ann</a><p>{NOISE}</div>' * 40}</div>",
        f"<main><div>{TITLED_ARTICLE_HTML}</div><div><h2>Your say</h2>{f'<div><p>{NOISE}<p>Ann, 3 May</div>' * 2}</div></main>",
        f"<div>{TITLED_ARTICLE_HTML}</div><div>{f'<article><h2><a href=/n>Next</a></h2><p>{NOISE}</article>' * 2}</div>",
        f"<div>{TITLED_ARTICLE_HTML}</div><div class=sidebar><article><p>{NOISE}</article></div>",
        f"<div>{TITLED_ARTICLE_HTML}<div id=commentsection>{NOISE}</div><div class=cookiebar>{NOISE}</div></div>",
    ],
)
def test_removes_comments_and_teasers_even_when_longer_than_article(html):
    assert main_text(html) == f"Title\n\n{A}\n\n{B}\n\n{C}"


@pytest.mark.parametrize(
    "html",
    [
        f"<form><ul>{LINKS}</ul><div>{TITLED_ARTICLE_HTML}</div></form>",
        f'<div class="post comments-open">{TITLED_ARTICLE_HTML}</div>',
        f'<div class="layout sidebar-right"><div>{TITLED_ARTICLE_HTML}</div></div><div>All rights reserved by the publisher.</div>',
        f'<div class="content sidebar-right">{TITLED_ARTICLE_HTML}</div>',
        f"<div class=post><div class=title><h1>Title</h1></div><div class=entry-content>{ARTICLE_HTML}</div></div>",
        f"<article><header><div><h1><a href=/self>Title</a></h1></div>By Ann</header><div>{ARTICLE_HTML}</div></article>",
        f"<header><h1>Site</h1></header><div><header><h1>Title</h1></header>{ARTICLE_HTML}</div>",
        f"<h1>Site</h1><article>{TITLED_ARTICLE_HTML}</article>",
        f"<div><h1>Title</h1><div><p>{A}<p>{B}</div><div class=ad>{NOISE}</div><div><p>{C}</div></div>",
    ],
)
def test_preserves_article_and_title_inside_wrapper_elements(html):
    assert main_text(html) == f"Title\n\n{A}\n\n{B}\n\n{C}"


def test_preserves_article_sections_that_resemble_boilerplate():
    items = "".join(
        f"<div class=item><h2><a href=/p>Pick</a></h2><p>{text}</div>"
        for text in (B, C)
    )
    assert main_text(f"<div><h1>Title</h1><p>{A}</p>{items}</div>").split("\n\n") == [
        "Title",
        A,
        "Pick",
        B,
        "Pick",
        C,
    ]
    assert main_text(f"<div>{items}</div>").split("\n\n") == ["Pick", B, "Pick", C]
    interrupted_article = f"<article><p>{A}<h2>Related stories</h2><ul>{LINKS}</ul><h2 id=related-work>Related work</h2><p>{B}"
    assert main_text(interrupted_article).split("\n\n") == [A, "Related work", B]


def test_handles_short_and_missing_articles():
    assert (
        main_text(f"<div>{NOISE}</div><article><h1>Hi</h1><p>Ok.</article>")
        == "Hi\n\nOk."
    )
    template = f'<nav>{LINKS}</nav><div class="ad">{NOISE}</div>%s<div class="sidebar"><h3>More</h3><p>{NOISE}</div>'
    assert main_text(template % "<article><h1>Hi</h1><p>Ok.</article>") == "Hi\n\nOk."
    assert (
        main_text(template % "<article></article>")
        == main_text(template % "")
        == main_text(f"<ul>{LINKS}</ul>")
        == ""
    )


@pytest.mark.parametrize(
    "piece",
    [
        "<div>",
        "<b><p>",
        "</i>",
        "<a href='",
        "<!--",
        "<",
        "&#1",
        "9",
        "<li><ul>",
        "<x y=",
    ],
)
def test_repeated_malformed_markup_takes_linear_time(piece):
    assert main_text(f"<p>{A}</p><p>&#{piece * 50_000}").startswith(A)


@pytest.mark.parametrize(
    "piece", ["<div><h1>x</h1>", "<article>", "<div><h2>Comments</h2>", "<div>Ann"]
)
def test_deeply_nested_articles_take_linear_time(piece):
    assert A in main_text(f"<p>{A}</p>" + f"{piece}<p>{A}</p>" * 20_000)


@given(st.lists(st.sampled_from([*"<>/=\"' &#;x", *TAGS, A])))
@settings(deadline=None, database=None)
def test_arbitrary_markup_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_pickled_extractor_runs_without_package_installed():
    script = "import pickle, sys; sys.modules['tillhouse'] = None; print(pickle.load(sys.stdin.buffer)('<p id=a>Hi'))"
    result = subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(main_text),
        capture_output=True,
    )
    assert result.stdout.strip() == b"Hi", result.stderr


def test_preserves_all_rows_and_extra_columns(spark):
    rows = [
        (1, ARTICLE_HTML),
        (1, ARTICLE_HTML),
        (None, None),
        (2, ""),
        (3, f"<p>{A}" * 5000),
    ]
    actual = (
        extract_main_text(table(spark, rows, "page_id bigint, html string"))
        .orderBy("page_id")
        .collect()
    )
    assert [row.text for row in actual] == [
        "",
        *[f"{A}\n\n{B}\n\n{C}"] * 2,
        "",
        "\n\n".join([A] * 5000),
    ]
    assert_extra_columns_preserved(actual)
