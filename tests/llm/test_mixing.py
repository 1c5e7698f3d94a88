from collections import Counter

import pytest

from churnforge.llm.mixing import fixed_weights, mix_sources, plan_mix, cyclic_weights
from tests.llm.corpora import (
    DOCS_SCHEMA,
    assert_colliding_columns_preserved,
    make_df,
    generate_prose,
    add_colliding_columns,
)
from tests.support.compare import assert_same_rows, rows_of
from tests.support.settings import LOWEST_LIMITS, session_settings

DOCS_WITH_SOURCE_SCHEMA = f"{DOCS_SCHEMA}, source string"
# 7,000 words from the web, 2,000 from books, 100 from a rare (null) source and 900 from a source with no weight.
SOURCES = ["web"] * 350 + ["books"] * 100 + [None] * 5 + ["unwanted"] * 45
ROWS = [
    (n, generate_prose(n, 20).replace(". ", ".\n "), source)
    for n, source in enumerate(SOURCES)
]
WEIGHTS = fixed_weights({"web": 4, "books": 3, None: 3})


def test_each_source_is_resampled_to_its_exact_word_budget(spark):
    mixed_rows = mix_sources(
        make_df(spark, ROWS, DOCS_WITH_SOURCE_SCHEMA), WEIGHTS
    ).collect()
    word_counts = Counter()
    for row in mixed_rows:
        word_counts[row.source] += len(row.text.split())
        assert ROWS[row.doc_id][1].startswith(row.text)
    assert word_counts == {
        None: 300,
        "web": round(9700 * 4 / 7),
        "books": round(9700 * 3 / 7),
    }
    assert sum(row.text != ROWS[row.doc_id][1] for row in mixed_rows) == 2
    repeat_counts = Counter(row.doc_id for row in mixed_rows)
    epochs = {(SOURCES[doc_id], count) for doc_id, count in repeat_counts.items()}
    assert epochs == {("web", 1), ("books", 2), ("books", 3), (None, 3)}
    assert 120 < sum(doc_id < 175 for doc_id in repeat_counts) < 160


def test_mix_depends_on_seed_but_not_partitioning(spark):
    docs = make_df(spark, ROWS, DOCS_WITH_SOURCE_SCHEMA)
    planned_rows = rows_of(plan_mix(docs, WEIGHTS))
    with session_settings(spark, LOWEST_LIMITS):
        assert_same_rows(rows_of(plan_mix(docs.repartition(5), WEIGHTS)), planned_rows)
    assert set(rows_of(plan_mix(docs, WEIGHTS, seed=1))) != set(planned_rows)


def test_oversized_budget_is_capped_at_max_epochs(spark):
    plan_df = plan_mix(
        make_df(spark, ROWS, DOCS_WITH_SOURCE_SCHEMA),
        cyclic_weights(1, 2),
        share=10,
        max_epochs=2,
    )
    assert rows_of(plan_df.select("taken").distinct()) == [(40,)]


def test_truncates_duplicate_rows_equally_and_preserves_colliding_columns(spark):
    input_rows = [(None, generate_prose(1, 10), "a")] * 3 + [
        (1, None, "a"),
        (2, " ", "b"),
    ]
    docs = add_colliding_columns(
        make_df(spark, input_rows, DOCS_WITH_SOURCE_SCHEMA), "size"
    )
    rows = assert_colliding_columns_preserved(
        plan_mix(docs, cyclic_weights(1), share=0.55)
    )
    assert (
        sorted((row["size"], row["taken"]) for row in rows)
        == [(0, 0)] * 2 + [(10, 5)] * 3
    )
    mixed_df = mix_sources(docs, cyclic_weights(1))
    assert mixed_df.columns == docs.columns
    assert [row["size"] for row in assert_colliding_columns_preserved(mixed_df)] == [
        "mine"
    ] * 3


@pytest.mark.parametrize("weights", [(), (-1,), (float("nan"),)])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weight"):
        cyclic_weights(*weights)
