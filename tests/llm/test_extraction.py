"""Tests for main text extraction. All pages are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from searchtrail.llm.extraction import extract_main_text, main_text
from tests.builders import make_df
from tests.compare import assert_rows
from tests.llm.corpus import prose
from tests.llm.layouts import random_page

MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}/">Section {n}</a>' for n in range(8)) + "</ul>"
)
PARAGRAPHS = [prose(1, 70), "Short.", prose(2, 40), prose(3, 90)]
BODY = "".join(f"<p>{paragraph}</p>\n" for paragraph in PARAGRAPHS)
ARTICLE = " ".join(["Headline", *PARAGRAPHS])
NOISE = prose(4, 25)
COMMENTS = "".join(
    f'<div><a href="/u">Reader</a><p>{prose(n, 20)}</p></div>' for n in range(5, 9)
)


def render_page(layout):
    """Fill the layout's `headline`, `lead` and `rest` placeholders and put it between two menus."""
    lead, rest = BODY.split("\n", 1)
    content = layout.format(headline="<h1>Headline</h1>", lead=lead, rest=rest)
    return f"{MENU}<div>{content}</div>{MENU}"


@pytest.mark.parametrize(
    "html",
    [
        f"""<header><h1>Site</h1></header><nav>{MENU}</nav><div class="ad">{NOISE}</div>
            <article><header><h1>Headline</h1></header>{BODY}<aside>{NOISE}</aside>
            <section id="userComments"><p>{prose(9, 900)}</p></section></article>
            <footer>{NOISE}</footer>""",
        f"""<div>{MENU}</div><div>{NOISE}</div><div><div><h1>Headline</h1>{BODY}{MENU}</div>
            <div>{MENU}<p>{NOISE}</p></div></div><div>{COMMENTS}</div><div>{MENU}{NOISE}</div>""",
        f"""<div class="page has-sidebar"><form><div>{MENU}</div><div class="x1"><div class="x2">
            <h1>Headline</h1></div><div class="x3">{BODY}</div></div></form></div>""",
        f"""{MENU}<div><h1>Headline</h1><section><p>{PARAGRAPHS[0]}<p>Short.</section>
            <div class="promo">{NOISE}</div><section><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}""",
        f"""<table><tr><td>{MENU}<td><h1>Headline</h1>{"<br>".join(PARAGRAPHS)}
            <tr><td><a href=/>Home</a> Imprint</table>""",
        f"<title>Site</title><h1>Headline</h1>{BODY}<form><label>{NOISE}</label></form>",
        f"""<main><h1>Headline</h1>{BODY}<p hidden>{NOISE}<p style="display: none">{NOISE}</p>
            <div role="dialog">{NOISE}</div></main>""",
    ],
    ids=["declared", "undeclared", "wrapped", "sections", "table", "bare", "hidden"],
)
def test_extracts_article_across_layouts(html):
    assert main_text(html) == ARTICLE


@pytest.mark.parametrize(
    "layout",
    [
        "<article>{headline}{lead}</article><div>{rest}</div>",
        "<article>{headline}{lead}</article>{rest}",
        '<article class="part">{headline}{lead}</article><article class="part">{rest}</article>',
        "{headline}<article>{lead}{rest}</article>",
        "<article><div>{headline}{lead}{rest}</div><div><div>Print</div></div></article>",
    ],
    ids=["container", "paragraphs", "split", "headline", "thin"],
)
def test_text_density_overrides_article_tag_boundaries(layout):
    assert main_text(render_page(layout)) == ARTICLE


@pytest.mark.parametrize(
    "layout",
    [
        "<article><header>{headline}{lead}</header>{rest}</article>",
        "<article>{headline}<div>{lead}</div><div>{rest}</div></article>",
        "<article>{headline}" + PARAGRAPHS[0] + "<div>{rest}</div></article>",
        "<div>{rest}</div><article>{headline}{lead}{rest}</article>",
        "<article>{headline}{lead}{rest}</article><article><h1>Next</h1>{rest}</article>",
        "<article>{headline}{lead}{rest}</article><h1>Next</h1>{rest}",
        "<article>{headline}{lead}{rest}</article><footer>Imprint</footer>{lead}",
        """<article class="post">{headline}{lead}{rest}</article>
           <article class="post"><h2><a href="/next">The next story</a></h2>{lead}</article>""",
    ],
    ids=["header", "lead", "loose", "before", "next", "bare", "footer", "teaser"],
)
def test_article_tag_separates_content_from_unrelated_text(layout):
    assert main_text(render_page(layout)) == ARTICLE


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a<b>b</b> <i>c</i>\n\t d<br>e</p><p>f", "ab c d e f"),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute;&nbsp;1 < 2",
            "<b> &amp; ééé 1 < 2",
        ),
        ('<script>"</p><p>x"</script><STYLE>p{}</Style >a<!-- <p>b -->c', "ac"),
        ('<p title="a > b">see <a href=x>this</a>, too</i></div>', "see this, too"),
        ("<p>a<!-- never closed <p>b", "a"),
        (f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65;", "� A"),
        (f"<nav>{MENU}</nav><article></article><footer>{NOISE}</footer>", ""),
        (f"<div>{MENU}</div>", ""),
    ],
    ids=range(8),
)
def test_strips_markup_and_decodes_entities(html, text):
    assert main_text(html) == text


def test_extracts_articles_of_varying_length_without_semantic_markup():
    rng, exact_matches = random.Random(0), 0
    for seed in range(200):
        blocks = [
            prose(f"{seed} {n}", rng.randint(15, 120))
            for n in range(rng.randint(2, 15))
        ]
        body = "".join(f"<p>{block}</p>" for block in blocks)
        notice = (
            f"<div><p>{prose(seed, rng.randint(5, 25))}</p><a href=/>Accept</a></div>"
        )
        html = f"<div>{MENU}</div>{notice}<div>{body}</div><div>{COMMENTS}</div><div>{MENU}</div>"
        exact_matches += main_text(html) == " ".join(blocks)
    assert exact_matches >= 180


@pytest.mark.parametrize(
    ("naming", "least"), [("tags", 300), ("classes", 300), ("nothing", 285)]
)
def test_random_layouts_meet_exact_match_threshold(naming, least):
    pages = [random_page(seed, naming) for seed in range(1_000, 1_300)]
    assert sum(main_text(html) == article for html, article in pages) >= least


@given(
    st.lists(
        st.sampled_from([*"<>/=\"' a&#;", "<p>", "</p>", "<a>", "<li>", "<div", "<!--"])
    )
)
def test_malformed_html_yields_normalized_text(fragments):
    text = main_text("".join(fragments))
    assert text == " ".join(text.split())


def test_extract_main_text_handles_edge_cases(spark):
    long_text = prose(0, 100_000)
    pages = [
        None,
        "",
        "plain 😀",
        "plain 😀",
        "<div><b>" * 20_000 + "deep",
        f"<p>{long_text}",
    ]
    pages.append("<a " * 50_000)
    df = make_df(
        spark, [(None, html, 1) for html in pages], "url string, html string, text int"
    )
    expected = ["", "", "plain 😀", "plain 😀", "deep", long_text, ""]
    assert_rows(
        extract_main_text(df).drop("html"),
        [(None, text, len(text)) for text in expected],
    )
    assert extract_main_text(df.limit(0)).collect() == []
