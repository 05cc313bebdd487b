"""Tests for main-text extraction. All pages and URLs here are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from taktline.llm.extraction import Page, extract_main_text
from taktline.llm.queries import page_articles, read_table
from tests.llm.corpus import SyntheticLanguage, table, with_conflicting_columns
from tests.support import rows_of

PAGES_DDL = "page_id bigint, url string, html string"
HTML_FRAGMENTS = '<div> </div> <p> </p> <a> <li> <ul> <nav> </b> <b\thidden> <h1> x < & <!-- ="'.split(
    " "
)
BODY_HTML = (
    "<p>The first paragraph of the story.</p><p>And then the second one follows it.</p>"
)
EXPECTED_TEXT = (
    "Title\n\nThe first paragraph of the story.\n\nAnd then the second one follows it."
)


@pytest.mark.parametrize(
    "page",
    [
        f"<nav>Home</nav><article><h1>Title</h1>{BODY_HTML}</article><footer>{'Small print. ' * 50}</footer>",
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1><p>By Ann</p></header><div>{BODY_HTML}</div>",
        f"<div class='page has-sidebar'><div id=story><h1>Title</h1>{BODY_HTML}</div><div id=leftSidebar>Buy</div>",
        f"<form><div class=menu><a href=/>Home</a></div><div><h1>Title</h1>{BODY_HTML}<button>Send</button></div></form>",
        f"<main><h1>Title</h1><div class=text>{BODY_HTML}</div><section id=comments><article>{BODY_HTML * 3}</article></section>",
        f"<div class=k1><h1>Title</h1>{BODY_HTML}</div><div class=k2>{'Some chatter. ' * 12}</div>",
        f"<div class=nav-open><main><h2>Title</h2>{BODY_HTML}</main><div>Small print.</div></div>",
        f"<table><tr><td><a href=/>Home</a> | <a href=/b>More</a><td><h1>Title</h1>{BODY_HTML}</table>",
        f"<article><h1>Title</h1><p class=ad>Buy<p>The first <span class=share>Share <span>it</span></span>paragraph"
        f" of the story.<div hidden>x</div><ul><li><a href=/>More</a></ul><p>And then<br>the second one follows it.",
        f"<H1 title='a > b'>Title</H1><!-- <p>no --><SCRIPT>x = '</p><p>no'</SCRIPT>{BODY_HTML}<style>p {{}}</style><p",
        "<h1>Title</h1>"
        + BODY_HTML.replace("<p>", "<div class=part><p>").replace(
            "</p>", "</div><aside>Buy</aside>"
        ),
    ],
)
def test_extracts_article_from_single_page(page):
    assert Page(page).main_text() == EXPECTED_TEXT


def test_decodes_entities_and_normalizes_whitespace():
    page = "<div>a &amp;lt; b &lt;i&gt;\n\t caf&eacute; &#233;&#xE9; un<b>broken</b> 1 < 2<br><br>next</div>"
    assert Page(page).main_text() == "a &lt; b <i> café éé unbroken 1 < 2\n\nnext"


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_arbitrary_markup_yields_normalized_blocks(fragments):
    page = Page("".join(fragments))
    assert all(
        block == " ".join(block.split()) for block in page.main_text().split("\n\n")
    )
    assert sum(is_selected for _, is_selected, *_ in page.ballots()) <= 1


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<a b", '<a b="', "<script>", "</b>", "<div class=a>x</div>", "&#1"],
)
def test_adversarial_pages_parse_in_linear_time(piece):
    assert isinstance(Page(piece * 50_000 + "1" * 5000).main_text(), str)


def test_host_vote_overrides_page_selection_and_removes_boilerplate(
    spark, like_a_cluster
):
    language = SyntheticLanguage()
    articles = [language.text(80) for _ in range(8)] + ["A short note.", ""]

    def render_page(page_id: int, article: str) -> str:
        noise = language.text(30 if page_id < 8 else 500)
        return f"""<div class="k1 item-{page_id + 10}"><p>{article}</p><div class="k3">We thank our readers.</div></div>
            <div class="k2"><p>{noise}</p></div>"""

    rows = [
        (n, f"https://ann@News.example.com:80/{n}", render_page(n, article))
        for n, article in enumerate(articles)
    ]
    rows.append((10, "http://news.example.com/other", "<main>Another layout.</main>"))
    rows.append(
        (
            11,
            "http://other.example.com/",
            "<div class='k1 item-11'>Hi</div><div class=k2>The long part.</div>",
        )
    )
    expected = [*articles, "Another layout.", "The long part."]
    assert rows_of(
        extract_main_text(table(spark, rows, PAGES_DDL)), "page_id", "text"
    ) == list(enumerate(expected))


def test_selects_content_container_per_host_layout(spark):
    language = SyntheticLanguage()
    articles = [language.text(80) for _ in range(10)]
    template = "<div class=k1>{}</div><div class=k2>{}</div>"
    pages = [
        text if n < 7 else template.format(text, language.text(20))
        for n, text in enumerate(articles)
    ]
    rows = [(n, "http://example.com/", page) for n, page in enumerate(pages)]
    assert rows_of(
        extract_main_text(table(spark, rows, PAGES_DDL)), "page_id", "text"
    ) == list(enumerate(articles))


def test_edge_case_rows_each_produce_one_output_row(spark):
    rows = [
        (None, None, "<p>é😀"),
        (1, "no url", None),
        (2, "//h/", ""),
        *[(3, "//h/", "<nav>Home</nav>")] * 2,
    ]
    assert rows_of(
        extract_main_text(with_conflicting_columns(table(spark, rows, PAGES_DDL)))
    ) == [
        (None, None, "é😀", 2),
        *((page_id, url, "", 0) for page_id, url, _ in rows[1:]),
    ]
    assert extract_main_text(table(spark, [], PAGES_DDL)).isEmpty()


def test_job_returns_article_text_blocks(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<[^>]+>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    pages = rows_of(read_table(spark, sample_dir, "pages"), "page_id", "html")
    assert rows_of(page_articles(spark, sample_dir), "page_id", "text") == [
        (n, extract_article(page)) for n, page in pages
    ]
