"""Tests for URL filter rules and alias resolution on synthetic URLs."""

from urllib.parse import urljoin

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from churnforge.llm import url_filter
from churnforge.llm.url_filter import (
    ALLOW,
    BLOCK,
    drop_blocked,
    classify_urls,
    extract_page_aliases,
    create_rule_table,
)
from churnforge.llm.urls import resolve_url
from churnforge.operators.joins import Lookup
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    assert_native_plan,
    make_df,
    add_colliding_columns,
)
from tests.support.compare import assert_same_rows, rows_of

ALIASES_SCHEMA = "url string, target string"
RULES = [
    (BLOCK, "Spam.example", None),
    (ALLOW, "good.example", "/"),
    (BLOCK, "good.example", "/"),
    (BLOCK, None, "/"),
]


@pytest.mark.parametrize("limits", [None, "beyond_limits"])
def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    hops = [f"http://hop{n}.example/" for n in range(6)]
    redirects = list(zip(hops, hops[1:]))
    redirects += [
        (
            "HTTPS://HOP5.example:443?utm_source=x#top",
            "http://www.spam.example/never-crawled",
        )
    ]
    redirects += [
        ("http://good.example/a", hops[2]),
        ("http://behind.example/", "http://good.example/a"),
    ]
    redirects += [
        ("http://a.example/", "http://b.example/"),
        ("http://b.example/", "http://a.example/"),
    ]
    redirects += [
        (None, hops[0]),
        ("no scheme", hops[0]),
        ("http://self.example/", "http://self.example/"),
    ]
    expected = {
        **dict.fromkeys([*hops, "http://behind.example/"], (None, BLOCK)),
        "http://spam.example": ("spam.example", BLOCK),
        "http://good.example/a": ("good.example/", ALLOW),
        **dict.fromkeys(
            [
                "http://hop0.example/?page=2",
                "http://nospam.example/",
                "http://a.example/",
            ],
            (None, ALLOW),
        ),
        **dict.fromkeys(
            [None, "no scheme", "http://self.example/", "http://" + "a." * 50_000],
            (None, ALLOW),
        ),
    }
    pages = make_df(spark, zip(expected), "url string")
    classified_df = classify_urls(
        pages,
        create_rule_table(spark, RULES),
        make_df(spark, redirects, ALIASES_SCHEMA),
    )
    assert_native_plan(classified_df)
    assert_same_rows(
        rows_of(classified_df.select("url", "rule", "verdict")),
        [(url, *outcome) for url, outcome in expected.items()],
    )


def test_applies_all_rules_of_skewed_domain_without_collecting_them_into_one_array(
    spark, monkeypatch
):
    lookups = []

    def record_lookup(table, on):
        lookups.append(Lookup(table, on))
        return lookups[-1]

    monkeypatch.setattr(url_filter, "Lookup", record_lookup)
    rules = [
        (BLOCK if n % 3 else ALLOW, "tube.example", f"/user/{n}")
        for n in range(2, 3000)
    ]
    rules += [
        (BLOCK, "tube.example", ""),
        (ALLOW, "example", "/"),
        (ALLOW, "kids.tube.example", "/user/2"),
    ]
    paths = [
        "",
        "/",
        "/user/",
        "/user/1",
        "/user/2/ü",
        "/user/27",
        "/user/2999",
        "/user/29999?x",
        "/user/400",
    ]
    hosts = ["tube.example", "kids.tube.example", "other.example", "tube.test"]
    urls = [None, *(f"http://{host}{path}" for host in hosts for path in paths)] * 2
    classified_df = classify_urls(
        make_df(spark, zip(urls), "url string"),
        create_rule_table(spark, rules),
        make_df(spark, [], ALIASES_SCHEMA),
    )
    assert_native_plan(classified_df)
    rule_matches = [(url, *brute_force.match_url_rule(url, rules)) for url in urls]
    assert_same_rows(
        rows_of(classified_df), [(*row[:4], row[4] or ALLOW) for row in rule_matches]
    )
    rule_arrays = [
        row.rules
        for lookup in lookups
        if "rules" in lookup.table.columns
        for row in lookup.table.collect()
    ]
    assert max(map(len, rule_arrays)) == 5


def test_extracts_aliases_from_canonical_links_and_meta_refresh(spark):
    target_by_html = {
        '<link rel="canonical" href="https://b.example/?a=1&amp;b=2">': "https://b.example/?a=1&b=2",
        "<LINK href=../up REL=canonical>": "http://a.example/up",
        "<meta http-equiv='Refresh' content='0; URL=//c.example/x'>": "http://c.example/x",
        '<link rel="stylesheet" href="canonical.css"><meta name="refresh" content="0;url=/no">': None,
        "<!-- <link rel=canonical href=/no> --><script>'<link rel=canonical href=/no>'</script>": None,
        "<link " * 100_000: None,
        None: None,
    }
    pages = make_df(
        spark,
        [("http://a.example/dir/page", html) for html in target_by_html],
        "url string, html string",
    )
    assert sorted(
        row.target for row in extract_page_aliases(pages).collect()
    ) == sorted(filter(None, target_by_html.values()))


def test_resolve_url_matches_urljoin(spark):
    bases = ["http://a.example", "https://a.example/b/c/d?q#f", "http://a.example/b/"]
    links = [
        "x",
        "/",
        "/x/",
        "./x?y=../z",
        "../../../x",
        "?n=1",
        "//other.example/p",
        "ftp://f.example/",
    ]
    pairs = make_df(
        spark,
        [(base, link) for base in bases for link in links],
        "base string, link string",
    )
    for base, link, resolved in rows_of(
        pairs.select("*", resolve_url(F.col("base"), F.col("link")))
    ):
        assert resolved == urljoin(base, link)


def test_handles_duplicate_rows_colliding_columns_and_empty_rules(spark):
    urls = ["http://spam.example/", "http://b.example/"] * 2
    pages = add_colliding_columns(
        make_df(spark, zip(urls), "url string"), "host", "rule"
    )
    rules = add_colliding_columns(create_rule_table(spark, RULES))
    aliases = add_colliding_columns(make_df(spark, [], ALIASES_SCHEMA))
    rows = assert_colliding_columns_preserved(classify_urls(pages, rules, aliases))
    verdicts = sorted((row["host"], row["verdict"]) for row in rows)
    assert verdicts == [("b.example", ALLOW)] * 2 + [("spam.example", BLOCK)] * 2
    assert_same_rows(
        rows_of(drop_blocked(pages, rules, aliases)),
        rows_of(pages.filter("url LIKE '%b.example/'")),
    )
    assert drop_blocked(pages, create_rule_table(spark, []), aliases).count() == 4


def test_unknown_verdict_raises_error(spark):
    pages = make_df(spark, [("http://a.example/",)], "url string")
    with pytest.raises(SparkRuntimeException, match="allow or block"):
        classify_urls(
            pages,
            create_rule_table(spark, [("deny", "example", "/")]),
            make_df(spark, [], ALIASES_SCHEMA),
        )
