"""Tests for main content extraction on synthetic page layouts and malformed HTML."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratewright.llm import html_text, queries
from ratewright.llm.html_text import extract_text
from ratewright.sources.tables import create_small_table
from tests.compare import assert_same_rows
from tests.llm.samples import make_prose

FIRST, SECOND, OTHER = (" ".join(make_prose(seed, 70).split()) for seed in (1, 2, 3))
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.</p><h2>More</h2><p>{SECOND}</p><p>End.</p>"
ARTICLE = f"Title {FIRST} Yes. More {SECOND} End."
MENU = "<ul>" + '<li><a href="/x">A page</a></li>' * 8 + "</ul>"

LAYOUTS = {
    "semantic": f"""<head><title>Site</title><style>p {{}}</style></head><header>Site</header>
        <nav>{MENU}</nav><article>{BODY}<footer>Share</footer></article><aside>{OTHER}</aside>
        <footer>&copy; Site</footer>""",
    "named boxes": f"""<div id="cookieNotice">{OTHER}</div><div class="post">{BODY}</div>
        <div class="comment-list"><p>{OTHER}</p><p>{OTHER}</p></div>""",
    "no hints": f"""<div>{MENU}</div><div><span>Sale</span> <b>now</b></div><div>{BODY}</div>
        <div>{MENU}</div><div>Imprint and <i>terms</i></div>""",
    "unnamed comments": f"""<div>{MENU}</div><div>{BODY}</div><div>
        {f'<div><p><a href="/u">A reader</a></p><p>{OTHER}</p></div>' * 3}</div>""",
    "flat": f"<body><div>{MENU}</div>{BODY}<div>Imprint</div></body>",
    "table": f"""<table><tr><td>{MENU}<td>{BODY}<tr><td>Imprint <a href="/t">terms</a></table>""",
    "wrapped": f'<body class="has-sidebar"><form><div class="with-sidebar">{BODY}</div></form>',
    "interrupted": f"""<main><article><header><h1>Title</h1><p>By someone</p></header>
        <section><p>{FIRST}<p>Yes.</section><div class="ad">{OTHER}</div>
        <section><h2>More</h2><script>write("<p>no</p>")</script><p>{SECOND}</p><p hidden>No</p>
        <p>End.<span class="share">Share</span></p></section><form>Your name<input></form></article>
        <section id="comments"><article><p>{OTHER}</p></article></section></main>""",
    "sections": f"""<div>{MENU}</div><div><h1>Title</h1><div><p>{FIRST}</p><p>Yes.</p></div>
        <div><h2>More</h2><p>{SECOND}</p><p>End.</p></div></div><div>Imprint</div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_text(LAYOUTS[layout]) == ARTICLE


TEASER = '<article><h2><a href="/next">Up next</a></h2><p>A short teaser.</p></article>'
TEASER_LAYOUTS = {
    "before": f"{TEASER}<div>{BODY}</div>",
    "after": f"<div>{BODY}</div>{TEASER}",
    "both in main": f"<main>{TEASER}<div>{BODY}</div>{TEASER}</main>",
    "only teasers in main": f"<div>{BODY}</div><main>{TEASER * 3}</main>",
    "with a headline": f"<article><h1>Up next</h1><p>A teaser.</p></article><div>{BODY}</div>",
    "one character": f"<main>x</main><div>{BODY}</div>",
}


@pytest.mark.parametrize("title", ["<h1>Title</h1>", "<h2>Title</h2>"])
@pytest.mark.parametrize("layout", TEASER_LAYOUTS)
def test_prefers_main_content_div_over_teaser_article(layout, title):
    assert (
        extract_text(TEASER_LAYOUTS[layout].replace("<h1>Title</h1>", title)) == ARTICLE
    )


def test_long_teaser_with_headline_does_not_exclude_main_content():
    teaser = f"<article><h1>Up next</h1><p>{OTHER}</p></article>"
    main_content = f"<div><p>{FIRST}</p><p>{SECOND}</p></div>"
    assert f"{FIRST} {SECOND}" in extract_text(teaser + main_content)


def test_region_selected_by_ratios_expands_to_enclosing_article():
    page = f"<article><div>{BODY}</div>{MENU}<div>A note.</div></article>{TEASER}"
    assert extract_text(page) == f"{ARTICLE} A note."


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p> a\n\t b&nbsp;&amp;&#233;&#x1F600;&lt;p&gt; </p>", "a b &é😀<p>"),
        (
            "<p>un<b>bro</b>ken<br>line<!-- no --><script>no</script>s</p>",
            "unbroken lines",
        ),
        (
            "<article><p><b>one<p>two</i></div><ul><li>three<li>four",
            "one two three four",
        ),
        ('<p>See <a href="/x">this</a> for details.', "See this for details."),
        ("<![bogus]><p>kept", "kept"),
        ("plain text", "plain text"),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<nav>{MENU}</nav>{MENU}<script>unclosed", ""),
    ],
    ids=range(8),
)
def test_parses_markup_like_a_browser(html, text):
    assert extract_text(html) == text


FRAGMENTS = (
    "<p> </p> <div> </div> <article> </article> <main> <header> <h1> <li> <td> <nav> <svg> </svg> "
    "<a/href=x> </a> <i/hidden> </i> <div/class=ad> <br> <![ <!-- & < word other</b>"
).split()


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40))
def test_malformed_html_does_not_raise(fragments):
    text = extract_text("".join(fragments))
    assert text == " ".join(text.split())


def test_smoothing_spreads_peak_and_clustering_selects_high_values():
    smoothed = html_text.smooth(np.array([0, 0, 0, 10, 0, 0, 0.0]))
    assert (
        smoothed.sum() == pytest.approx(10) and smoothed[2] == smoothed[4] > smoothed[1]
    )
    assert html_text.upper_cluster_mask(np.array([1, 90, 3, 80.0])).tolist() == [
        0,
        1,
        0,
        1,
    ]
    assert html_text.upper_cluster_mask(np.array([5, 5.0])).all()


def test_handles_edge_case_pages(spark, tmp_path):
    long_text = " ".join([FIRST] * 2000)
    cases = [
        (1, None, None, ""),
        (None, "u", "", ""),
        *[(2, "u", "<p>😀</p>", "😀")] * 2,
        (3, "u", f"<p>{FIRST}</p>" * 2000, long_text),
    ]
    schema = "page_id long, url string, html string, text string, n_chars string"
    pages = create_small_table(spark, [(*case[:3], "x", "y") for case in cases], schema)
    pages.coalesce(1).write.parquet(str(tmp_path / "pages.parquet"))
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(queries.page_texts(spark, str(tmp_path)), expected)
    assert html_text.extract_pages(pages.limit(0)).isEmpty()
