"""Tests for main text extraction and boilerplate removal on synthetic web pages."""

import pytest

from churnforge.llm.html_tree import Page
from churnforge.llm.site_templates import extract_main_text, find_templates
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    replace_random_words,
    make_df,
    generate_prose,
    add_colliding_columns,
)

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_texts(spark, pages, **options) -> list[str]:
    pages_df = make_df(
        spark, [(page_id, *page) for page_id, page in enumerate(pages)], PAGES_SCHEMA
    )
    return [
        row.text
        for row in sorted(
            extract_main_text(pages_df, find_templates(pages_df), **options).collect()
        )
    ]


def make_non_semantic_page(page_id: int, site_id: int) -> str:
    """Build a page with one of five rotating ads and no semantic markup to identify the article."""
    return (
        f"<div class=a><div>Home</div><div>{generate_prose(site_id, 5)}</div></div><div class=b>{generate_prose(900 + page_id % 5, 25)}</div>"
        f"<div class=c{page_id}><p>{generate_prose(100 + page_id, 50)}<p>{generate_prose(200 + page_id, 30)}</div>"
        f"<div>{generate_prose(site_id, 40)}</div>"
    )


@pytest.mark.parametrize("limits", [None, "beyond_limits"])
def test_removes_per_host_boilerplate_by_frequency_alone(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    pages = [
        (
            f"https://Site{page_id % 2}.example/{page_id}",
            make_non_semantic_page(page_id, page_id % 2),
        )
        for page_id in range(40)
    ]
    expected = [
        f"{generate_prose(100 + page_id, 50)}\n{generate_prose(200 + page_id, 30)}"
        for page_id in range(40)
    ]
    *texts, other_host_text = extract_texts(
        spark,
        [*pages, ("http://other.example/", make_non_semantic_page(0, 0))],
        use_markup=False,
    )
    assert texts == expected
    assert other_host_text.startswith("Home\n") and other_host_text.endswith(
        generate_prose(0, 40)
    )


@pytest.mark.parametrize("limits", [None, "beyond_limits"])
def test_removes_rare_notice_but_keeps_equally_frequent_article_on_large_host(
    spark, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    articles = [[generate_prose(n, 40)] for n in range(3000)]
    articles += [
        [generate_prose(5000, 200), generate_prose(6000 + n, 10)] for n in range(25)
    ]
    notices = [
        "<div class=b>This section has moved.</div>" * (page_id < 25)
        for page_id in range(len(articles))
    ]
    markups = [
        f"{notice}<div class=c><p>{'<p>'.join(article)}</div>"
        for notice, article in zip(notices, articles)
    ]
    pages = [
        (f"http://a.example/{page_id}", markup)
        for page_id, markup in enumerate(markups)
    ]
    *texts, other_host_text = extract_texts(
        spark, [*pages, ("http://other.example/", markups[0])]
    )
    assert [text.split("\n") for text in texts] == articles
    assert other_host_text.startswith("This section has moved.")


def test_removes_article_blocks_only_if_present_on_nearly_every_page(spark):
    def make_paragraphs(page_id):
        return [
            generate_prose(page_id, 60),
            *["A much quoted line."] * (page_id % 3 > 0),
        ]

    pages = [
        (
            f"http://a.example/{n}",
            f"<article><p>{'<p>'.join(make_paragraphs(n))}<p>Sign up!</article>",
        )
        for n in range(30)
    ]
    assert extract_texts(spark, pages) == [
        "\n".join(make_paragraphs(page_id)) for page_id in range(30)
    ]


def test_duplicate_and_near_duplicate_articles_are_not_treated_as_templates(spark):
    article = generate_prose(1, 200)
    duplicates = [
        (f"http://a.example/{n}", f"<div class=ad>{n}</div><div><p>{article}</div>")
        for n in range(9)
    ]
    endings = [replace_random_words(generate_prose(2, 20), 1, n) for n in range(9)]
    near_duplicates = [
        ("http://b.example/", f"<article><p>{article}<p>{ending}</article>")
        for ending in endings
    ]
    assert extract_texts(spark, duplicates + near_duplicates) == [article] * 9 + [
        f"{article}\n{ending}" for ending in endings
    ]


SEMANTIC_MARKUP_CASES = {
    "<title>T</title><style>p{}</style><script>a='</p>'</script><!-- <p>x --><p>kept": "kept",
    "<header>h</header><nav>n</nav><p>kept<aside>a</aside><form><label>f</label></form><footer>f</footer>": "kept",
    "<div id=cookie-notice>c</div><p>kept</p><div class='x ad'>a</div><p hidden>h<div role=search>s</div>": "kept",
    "<div>x</div><article><header><h1>Title</h1><p>by</header><p>text</article><div>y</div>": "Title\ntext",
    "<header><h1>Site</h1></header><main><div class=post-header><h1>Title</h1></div><p>text</main>": "Title\ntext",
    "<ul><li><a href=/>never closed</ul><p>text": "text",
    "<main><article>text</article><section id=comments><article>a long reader's comment</article></section>": "text",
    "<form><div class=page-sidebar><h1>Title</h1><p>all of the text</div></form>": "Title\nall of the text",
    "<div class=a><h1><a href=/>T</a></h1><p>the long story</div><div class=b>hi</div><div class=a><p>ends": (
        "T\nthe long story\nends"
    ),
    "<ul><li><a href=/>Home</a> |<li><a href=/b>B</a></ul><p>see <a href=/c>this</a>": "see this",
    "<p>a<b>b</b> \n\t c <span class=ad>x<span>y</span></span>d<br>e": "ab c d\ne",
    "<p>a <svg><path d=1></path><text>t</text></svg> b": "a b",
    "<p>&lt;p&gt; &amp;amp; &#x1F600; &#233; &copy 1 < 2": "<p> &amp; 😀 é © 1 < 2",
    "<P TITLE='a>b'>one</DIV></p></p><table><tr><td>two<td>three<tr><td>four</table>": "one\ntwo\nthree\nfour",
    "<article><p>twice<p>twice<ul><li><a href=/>link</a></ul></article>": "twice\ntwice\nlink",
    "plain text <a href='never closed": "plain text",
    f"<p>&#{'9' * 5000};": "�",
    "<div>" * 20_000 + "deep": "deep",
    "": "",
    None: "",
}


def test_falls_back_to_markup_heuristics_without_templates(spark):
    assert extract_texts(
        spark, [(None, markup) for markup in SEMANTIC_MARKUP_CASES]
    ) == list(SEMANTIC_MARKUP_CASES.values())


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<a b='", '<a b="c', "<!--", "<script>", "</x>", "<p><b>x", "<a =  "],
)
def test_parses_malformed_html_in_linear_time(unit):
    assert len(Page(unit * 100_000).blocks) <= 100_000


def test_handles_duplicate_rows_long_pages_and_colliding_columns(spark):
    long_text = generate_prose(1, 150_000)
    pages = add_colliding_columns(
        make_df(
            spark, [(None, "http://a.example/", f"<p>{long_text}")] * 4, PAGES_SCHEMA
        ),
        "text",
    )
    rows = assert_colliding_columns_preserved(
        extract_main_text(pages, find_templates(pages))
    )
    assert [row["text"] for row in rows] == [long_text] * 4
