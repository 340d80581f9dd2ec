"""Tests for main text extraction across HTML layouts. All pages, reader comments and malformed markup are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbline.llm.html_extraction import extract_main_text, main_text
from tests.building import table

TITLE = "River ferry returns after repairs"
FIRST_PARAGRAPH = "The ferry, idle since March, crossed the river again on Monday. Its crew said the new engine ran well."
SECOND_PARAGRAPH = "Fares stay as they were, the council said; children, bicycles and dogs still travel free of charge."
THIRD_PARAGRAPH = "A second boat is planned for next year, although its funding, like its name, has yet to be agreed."
BODY = f"<p>{FIRST_PARAGRAPH}</p><h2>Fares</h2><p>{SECOND_PARAGRAPH}</p><ul><li>Adults</li><li>Groups</li></ul><p>Good.</p><p>{THIRD_PARAGRAPH}</p>"
EXPECTED_LINES = [
    TITLE,
    FIRST_PARAGRAPH,
    "Fares",
    SECOND_PARAGRAPH,
    "Adults",
    "Groups",
    "Good.",
    THIRD_PARAGRAPH,
]

MENU = "".join(
    f'<li><a href="/{n}">Section number {n}, with news</a></li>' for n in range(30)
)
COMMENT = "<p>I took it today, and honestly, it was slow, loud, cold, and late. Never again. Who pays for it all?</p>"
COOKIE_NOTICE = "We use cookies to measure visits. By going on, you agree."

LAYOUTS = {
    "semantic": f"""<header><h1>Daily</h1><nav><ul>{MENU}</ul></nav></header><main><article><header><h1>{TITLE}</h1>
        <p>By A. Writer</p></header>{BODY}<aside>{COOKIE_NOTICE}</aside><footer>Filed today.</footer>
        <section id="comments"><article>{COMMENT * 20}</article></section></article></main><footer>{COOKIE_NOTICE}</footer>""",
    "named boxes": f"""<div class="cookieBanner">{COOKIE_NOTICE}</div><div class="page has-sidebar"><div class="post tag-ads">
        <h1>{TITLE}</h1><div class="text">{BODY}<div class="ad-slot">Buy now, pay later!</div></div></div>
        <div id="sidebar">{COMMENT}</div><div class="commentlist">{COMMENT * 20}</div></div>""",
    "meaningless names": f"""<div class="xa"><ul>{MENU}</ul></div><div class="xb">{COOKIE_NOTICE}</div>
        <div class="xc"><div class="c3ad9f"><h1>{TITLE}</h1>{BODY}<ul>{MENU}</ul></div>
        <div class="xe"><p>About us, in brief.</p>{MENU}</div>
        <div class="xf">{f'<div class="xg"><b>reader</b>{COMMENT}</div>' * 4}</div></div>
        <div class="xh">© Daily.</div>""",
    "nameless boxes": f"""<div><ul>{MENU}</ul></div><div><h1>{TITLE}</h1>{BODY}</div>
        <div><p>{COOKIE_NOTICE}</p><p>Imprint</p></div>""",
    "headline apart": f"""<div class="a"><h1>{TITLE}</h1><span>Monday</span></div><div class="b">{BODY}</div>
        <div class="c">{COOKIE_NOTICE}</div>""",
    "table": f"""<table><tr><td><ul>{MENU}</ul><td><h1>{TITLE}</h1>{BODY}<td>Sunny, 20 degrees.
        <tr><td>{COOKIE_NOTICE}</table>""",
    "wrapped in a form": f"""<form><div class="menu">{MENU}</div><div class="main-and-sidebar"><div id="content">
        <h1>{TITLE}</h1>{BODY}</div></div><label>Search</label><button>Go</button></form>""",
    "unmarked comments": f"""<main><h1>{TITLE}</h1>{BODY}
        <div class="k">{f'<div class="m"><p>reader</p>{COMMENT}</div>' * 50}</div></main>""",
    "sections": f"""<div class="k"><h1>{TITLE}</h1><section><p>{FIRST_PARAGRAPH}</p><h2 class="sub-header">Fares</h2></section>
        <section><p>{SECOND_PARAGRAPH}</p><ul><li>Adults<li>Groups</ul></section><section><p>Good.<p>{THIRD_PARAGRAPH}</section></div>
        <div class="m">{COOKIE_NOTICE}</div>""",
    "main in a named wrapper": f"""<header><h1>Daily</h1></header><div class="content-sidebar-wrap">
        <main><h2>{TITLE}</h2>{BODY}</main><aside>{COMMENT}</aside></div>""",
    "article named like comments": f"""<div class="post comments-open"><h1>{TITLE}</h1>{BODY}</div>
        <div id="comments">{COMMENT * 20}</div>""",
    "the same with boxed comments": f"""<article class="comments-open"><h1>{TITLE}</h1>{BODY}</article>
        <div id="comments"><h2>Twenty replies.</h2>{f'<div class="comment">{COMMENT}</div>' * 20}</div>""",
    "menu left open": f"""<nav><ul>{MENU}</ul><article><h1>{TITLE}</h1>{BODY}</article><footer>{COOKIE_NOTICE}</footer>""",
    "header left open": f"""<header><p>{COOKIE_NOTICE}</p><main><h1>{TITLE}</h1>{BODY}</main><p>{COOKIE_NOTICE}</p>""",
    "custom elements": f"""<app-sidebar-layout><article><h1>{TITLE}</h1><amp-ad>Buy now, pay later!</amp-ad>{BODY}
        <cookie-banner>{COOKIE_NOTICE}</cookie-banner></article></app-sidebar-layout>""",
    "anchored headings": f"<article><h1>{TITLE}</h1>{BODY}</article>".replace(
        "<h2>Fares",
        '<h2 id="related-fares"><a href="#related-fares"><span id="legal">Fares</span></a>',
    ),
    "teasers": f"""<article><h1>{TITLE}</h1>{BODY}</article>
        <div>{f'<article><h3><a href="/">Other news</a></h3><p>{COOKIE_NOTICE}</p></article>' * 8}</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = f'<!DOCTYPE html><head><title>{TITLE} | Daily</title><style>p{{}}</style><script>a="</p>"</script></head>'
    assert (
        main_text(f"{head}<body>{LAYOUTS[layout]}</body>".encode()).split("\n")
        == EXPECTED_LINES
    )


@pytest.mark.parametrize("wrapper", ['div class="layout sidebar-right"', "form"])
def test_falls_back_to_wrapper_without_headline_only_for_article_content(wrapper):
    page = f'<{wrapper}><div>{BODY}</div><div class="sidebar">{COMMENT}</div></{wrapper.split()[0]}><footer>Daily'
    assert main_text(page.encode()).split("\n") == EXPECTED_LINES[1:]
    assert main_text(page.replace(BODY, f"<p>{COOKIE_NOTICE}</p>").encode()) == ""
    assert main_text(f"<p>{FIRST_PARAGRAPH}</p>{page}".encode()) == FIRST_PARAGRAPH


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a \n\t <b>b</b>c&nbsp;&amp;lt; &#233;&#x1F600; </p>", "a bc &lt; é😀"),
        (
            "<article><p><b>one<br>two<p>three <a href=/>and</a> four<li>five",
            "one\ntwo\nthree and four\nfive",
        ),
        (
            "<p>kept<!-- <p>no</p> --><span hidden>no</span><i style='display: none'>no</i> too",
            "kept too",
        ),
        ('<p>cut off <a href="/x', "cut off"),
        ("<p>1 < 2 <![odd]> &#" + "9" * 5_000 + ";", "1 < 2 \ufffd"),
        ("plain words", "plain words"),
        (
            f"<nav>{MENU}</nav><div class=ad>{FIRST_PARAGRAPH}</div><article><h1></h1><p></article><footer>{FIRST_PARAGRAPH}</footer>",
            "",
        ),
        (
            f"<div class=ad>{FIRST_PARAGRAPH}</div><article><h1>Ti</h1><p>Ti</article><footer>{FIRST_PARAGRAPH}</footer>",
            "Ti\nTi",
        ),
    ],
    ids=[
        "spaces",
        "unclosed",
        "hidden",
        "truncated",
        "odd markup",
        "no markup",
        "no article",
        "tiny article",
    ],
)
def test_extracts_exact_block_text(html, text):
    assert main_text(html.encode()) == text


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <h1> <li> <td> <tr> <a/> </b> <b> <form> <title> <![ <!-- < &#".split()
        )
        | st.text(max_size=5)
    )
)
def test_arbitrary_markup_yields_non_empty_normalized_lines(fragments):
    text = main_text("".join(fragments).encode())
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_edge_case_rows(spark):
    pages = [
        None,
        "",
        "<p>same",
        "<p>same",
        "<div>" * 20_000 + "deep",
        f"<p>{FIRST_PARAGRAPH}" * 10_000,
    ]
    pages_df = table(spark, list(enumerate(pages)), "n int, html string").selectExpr(
        "*", "NULL AS url", "7 AS text"
    )
    texts = [row.text for row in extract_main_text(pages_df).orderBy("n").collect()]
    assert texts == [
        "",
        "",
        "same",
        "same",
        "deep",
        "\n".join([FIRST_PARAGRAPH] * 10_000),
    ]
