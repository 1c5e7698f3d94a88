import pytest

from churnforge.llm import decontamination
from churnforge.llm.decontamination import drop_contaminated, find_contamination
from churnforge.llm.staging import stage
from churnforge.runtime.limits import BROADCAST_BYTES_KEY
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_df,
    get_executed_plan,
    generate_prose,
    add_colliding_columns,
)
from tests.support.compare import assert_same_rows, rows_of
from tests.support.settings import session_settings

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "one two three four five six seven eight nine ten eleven"


def test_finds_and_removes_matches_ignoring_case_and_punctuation(spark):
    texts = [
        "Größe: ONE, two;three\nfour-five (six) seven eight nine TEN! Rest.",
        "one two three four five six seven eight nine",
        "ten eleven, a short item, a short item",
        None,
    ]
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, QUESTION),
        (None, "Short item"),
        (3, "?"),
        (4, None),
    ]
    result_df = find_contamination(
        make_df(spark, enumerate(texts)), make_df(spark, items, BENCHMARK_SCHEMA)
    )
    assert "Exchange" not in get_executed_plan(result_df)
    assert sorted(rows_of(result_df.drop("text"))) == [
        (0, 12, 10, [{"start": 1, "stop": 11}], ["10", "9"], "Größe: ! Rest."),
        (1, 9, 0, [], [], texts[1]),
        (
            2,
            8,
            4,
            [{"start": 3, "stop": 5}, {"start": 6, "stop": 8}],
            [],
            "ten eleven, a , a ",
        ),
        (3, 0, 0, [], [], None),
    ]


@pytest.mark.parametrize("limit", ["4000", "0"])
def test_join_fallback_matches_broadcast_results(spark, limit):
    items = [generate_prose(seed, 30) for seed in range(8)]
    texts = [
        f"{items[n]} {generate_prose(50 + n, 9)} {items[(3 * n) % 8]} {items[n - 1]}"
        for n in range(8)
    ]
    docs = make_df(
        spark,
        enumerate(
            [
                *texts,
                *EDGE_CASE_TEXTS,
                f"{generate_prose(99, 50_000)} {items[0].upper().replace(' ', ', ')}",
            ]
        ),
    )
    benchmark_df = make_df(
        spark,
        [
            *enumerate([*items, *EDGE_CASE_TEXTS, items[0]]),
            (None, generate_prose(50, 9)),
        ],
        BENCHMARK_SCHEMA,
    )
    broadcast_rows = rows_of(find_contamination(docs, benchmark_df))
    with session_settings(spark, {BROADCAST_BYTES_KEY: limit}):
        joined_df = find_contamination(docs, benchmark_df)
    assert "Join" in get_executed_plan(joined_df)
    assert_same_rows(rows_of(joined_df), broadcast_rows)


def test_large_benchmark_stages_few_false_positive_windows(spark, monkeypatch):
    staged_dfs = {}
    monkeypatch.setattr(
        decontamination,
        "stage",
        lambda df, label: staged_dfs.setdefault(label, stage(df, label)),
    )
    docs = make_df(
        spark, enumerate([generate_prose(100, 20_000), generate_prose(0, 60)])
    )
    benchmark_df = make_df(
        spark,
        [(seed, generate_prose(seed, 60)) for seed in range(20)],
        BENCHMARK_SCHEMA,
    )
    with session_settings(spark, {BROADCAST_BYTES_KEY: "4000"}):
        assert rows_of(drop_contaminated(docs, benchmark_df).select("doc_id")) == [(0,)]
    assert 51 <= staged_dfs["likely-windows"].count() < 200


@pytest.mark.parametrize("limits", [None, "beyond_limits"])
def test_handles_null_ids_duplicate_rows_and_colliding_columns(spark, request, limits):
    if limits:
        request.getfixturevalue(limits)
    docs = add_colliding_columns(
        make_df(spark, [(None, QUESTION), (1, "clean")] * 2), "n_hit"
    )
    benchmark_df = add_colliding_columns(
        make_df(spark, [(1, QUESTION)], BENCHMARK_SCHEMA)
    )
    rows = assert_colliding_columns_preserved(find_contamination(docs, benchmark_df))
    assert sorted(row["n_hit"] for row in rows) == [0, 0, 11, 11]
    assert_same_rows(
        rows_of(drop_contaminated(docs, benchmark_df)),
        rows_of(docs.filter("doc_id = 1")),
    )
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == 4
    assert drop_contaminated(docs.limit(0), benchmark_df).count() == 0
