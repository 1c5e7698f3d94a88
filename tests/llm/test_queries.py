"""Tests of the built-in corpus queries against SQL and brute-force references, on sample data and edge cases."""

import html
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame

from churnforge.llm import queries, queries_sql
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_prose,
    read_rows,
    read_texts,
    write_table,
)
from tests.support.compare import assert_same_rows, rows_of, run_sql

PAGES = "page_id bigint, url string, html string"
BENCHMARK = "item_id bigint, text string"
ALL_QUERIES = [
    queries.page_texts,
    queries.benchmark_hits,
    queries.url_verdicts,
    queries.source_mix,
    queries.quality_verdicts,
    queries.repeated_substrings,
    queries.personal_data,
    queries.shuffled_shards,
    queries.repeated_lines,
    queries.near_duplicate_groups,
]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory) -> str:
    directory = tmp_path_factory.mktemp("odd")
    long_text = generate_prose(1, 200_000)
    passage = generate_prose(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 50, 1),
        passage,
        passage.upper(),
        passage.replace(" ", "\n "),
    ]
    texts += [
        f"{generate_prose(10 + n, 40)}\n  {passage}\r\n{generate_prose(50 + n, n)}"
        for n in range(20)
    ]
    sources = [None, "", "b", "B", "é", "😀", "\uffff"]
    write_table(
        directory,
        "documents",
        [(n - 5, t, [None, "en"][n % 2], sources[n % 7]) for n, t in enumerate(texts)],
    )
    write_table(
        directory,
        "benchmark",
        enumerate([*EDGE_CASE_TEXTS, passage, long_text[-300:], "the of"]),
        BENCHMARK,
    )
    urls = [
        None,
        "",
        "no scheme",
        "://",
        "http://a.com",
        "HTTP://WWW.Example.COM/en/",
        "x://example.com/en?a=/en/",
    ]
    urls += [
        "http://badexample.com/en/",
        "http://a.net:80/es/",
        "a#b://net/fr/\n1?q",
        "http://É.net/fr/",
        "f://.com/",
    ]
    pages = [
        (n, url, [None, "", f"<article><p>{passage}"][n % 3])
        for n, url in enumerate(urls)
    ]
    return write_table(directory, "pages", pages, PAGES)


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_matches_references(
    result_df: DataFrame, data_dir: str, sql: str, brute_force_rows: list[tuple]
) -> None:
    rows, (columns, sql_rows) = rows_of(result_df), run_sql(data_dir, sql)
    assert result_df.columns == columns
    assert_same_rows(rows, sql_rows)
    assert_same_rows(rows, brute_force_rows)


def test_page_texts(spark, data_dir):
    def extract_article(markup: str | None) -> str:
        inner_html = (markup or "").partition("<article>")[2].partition("</article>")[0]
        blocks = (
            html.unescape(re.sub("<[^>]*>", "", block))
            for block in re.split("</?(?:p|h1|br)>", inner_html)
        )
        return "\n".join(" ".join(block.split()) for block in blocks if block.strip())

    pages = read_rows(data_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article(markup), len(extract_article(markup)))
        for page_id, url, markup in pages
    ]
    assert_same_rows(
        rows_of(queries.page_texts(spark, data_dir).drop("n_template_chars")), expected
    )


def test_benchmark_hits(spark, data_dir):
    expected = brute_force.find_benchmark_hits(
        read_texts(data_dir), read_rows(data_dir, "benchmark", "item_id", "text")
    )
    assert any(row[-1] for row in expected)
    assert_matches_references(
        queries.benchmark_hits(spark, data_dir),
        data_dir,
        queries_sql.BENCHMARK_HITS,
        expected,
    )


def test_url_verdicts(spark, data_dir):
    pages = read_rows(data_dir, "pages", "page_id", "url")
    rule_matches = [
        (page_id, *brute_force.match_url_rule(url, queries.URL_RULES))
        for page_id, url in pages
    ]
    assert_same_rows(
        rows_of(queries.url_verdicts(spark, data_dir)),
        [(*row[:4], row[4] or "allow") for row in rule_matches],
    )


def test_source_mix(spark, data_dir):
    texts = read_texts(data_dir)
    source_sizes = Counter()
    sampled_sizes = Counter()
    for text, source in read_rows(data_dir, "documents", "text", "source"):
        source_sizes[source] += len(brute_force.words(text))
    targets = brute_force.compute_mix_targets(source_sizes)
    rows = queries.source_mix(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row["size"], row.source_size) == (
            len(brute_force.words(texts[row.doc_id])),
            source_sizes[row.source],
        )
        assert row.target == pytest.approx(targets[row.source])
        assert 0 <= row.taken <= 3 * row["size"]
        sampled_sizes[row.source] += row.taken
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.5001)


def test_quality_metrics(spark, data_dir):
    rows = rows_of(queries.quality_verdicts(spark, data_dir))
    expected = [
        (doc_id, *brute_force.compute_base_quality(text))
        for doc_id, text in read_texts(data_dir).items()
    ]
    assert_same_rows([row[:7] for row in rows], expected)
    assert not any(
        base_failed and kept for *_, base_failed, kept in (row[:8] for row in rows)
    )


def test_quality_verdicts_match_held_out_labels(spark, medium_dir):
    verdicts = {
        row.doc_id: row for row in queries.quality_verdicts(spark, medium_dir).collect()
    }
    predictions_by_label = defaultdict(list)
    for doc_id, label in read_rows(medium_dir, "labels", "doc_id", "quality"):
        if not verdicts[doc_id].base_failed:
            predictions_by_label[label].append(verdicts[doc_id].kept)
    assert sum(predictions_by_label[1]) >= 0.99 * len(predictions_by_label[1])
    assert sum(predictions_by_label[0]) <= 0.1 * len(predictions_by_label[0])


def test_repeated_substrings(spark, data_dir):
    expected = brute_force.find_repeated_substrings(read_texts(data_dir))
    assert_matches_references(
        queries.repeated_substrings(spark, data_dir),
        data_dir,
        queries_sql.REPEATED_SUBSTRINGS,
        expected,
    )


def test_personal_data(spark, data_dir):
    texts = read_texts(data_dir)
    rows = rows_of(queries.personal_data(spark, data_dir))
    assert sorted(row[0] for row in rows) == sorted(texts)
    for doc_id, *counts, digest, serialized_spans in rows:
        spans = brute_force.find_validated_pii_spans(texts[doc_id])
        labels = [":".join(map(str, span)) for span in spans]
        assert counts == [
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        ]
        assert digest == brute_force.sha256(",".join(labels))
        assert [
            label for label in serialized_spans.split(",") if label in labels
        ] == labels


def test_shuffled_shards(spark, data_dir):
    rows = rows_of(queries.shuffled_shards(spark, data_dir))
    slots_by_shard = defaultdict(list)
    encoded = {
        doc_id: (text or "").encode() for doc_id, text in read_texts(data_dir).items()
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in encoded.items()
    ]
    assert_same_rows([(*row[:4], row[6]) for row in rows], expected)
    for *_, shard, slot, _ in rows:
        slots_by_shard[shard].append(slot)
    assert sorted(slots_by_shard) == list(range(8))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert (
        max(map(len, slots_by_shard.values())) - min(map(len, slots_by_shard.values()))
        <= 1
    )


def test_repeated_lines(spark, data_dir):
    expected = brute_force.find_repeated_lines(read_texts(data_dir))
    assert_matches_references(
        queries.repeated_lines(spark, data_dir),
        data_dir,
        queries_sql.REPEATED_LINES,
        expected,
    )


def test_near_duplicate_groups(spark, data_dir):
    expected = brute_force.find_near_duplicate_groups(read_texts(data_dir))
    groups_df = queries.near_duplicate_groups(spark, data_dir)
    assert_matches_references(
        groups_df, data_dir, queries_sql.NEAR_DUPLICATE_GROUPS, expected
    )


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    write_table(tmp_path, "documents", [])
    write_table(tmp_path, "benchmark", [], BENCHMARK)
    assert query(spark, write_table(tmp_path, "pages", [], PAGES)).collect() == []
