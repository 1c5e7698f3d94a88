import random

import pytest

from churnforge.llm import substring_dedup
from churnforge.llm.substring_dedup import (
    remove_repeated_substrings,
    find_repeated_passages,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    make_df,
    generate_prose,
    add_colliding_columns,
)
from tests.support.compare import assert_same_rows


def assert_matches_brute_force(spark, texts, k):
    deduplicated_rows = remove_repeated_substrings(
        make_df(spark, enumerate(texts)).repartition(3), k
    ).collect()
    rows = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            brute_force.sha256(" ".join(row.text.split())),
        )
        for row in deduplicated_rows
    ]
    assert_same_rows(
        rows, brute_force.find_repeated_substrings(dict(enumerate(texts)), k)
    )


@pytest.mark.parametrize("k", [1, 6, 13])
def test_handles_graph_with_many_branches_and_cycles(spark, k):
    rng = random.Random(k)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(80))) for _ in range(60)]
    assert_matches_brute_force(spark, [*texts, "x y z " * 30, "lonely"], k)


def test_frequent_passage_is_matched_across_buckets(spark):
    passage = generate_prose(0, 60).split()
    texts = [
        f"{generate_prose(n, n % 7)} {' '.join(passage[n % 30 :])} {generate_prose(1000 + n, 5)}"
        for n in range(1, 600)
    ]
    assert_matches_brute_force(spark, texts, 35)


def test_long_repeated_passage_is_compacted_into_one_path(spark):
    passage = generate_prose(0, 3000)
    docs = make_df(
        spark,
        [
            (1, f"a b {passage} c"),
            (2, f"d e f g h {passage}"),
            (3, generate_prose(0, 34)),
        ],
    )
    passages_df = find_repeated_passages(docs).select(
        "document.doc_id", "start", "stop", "source.doc_id", "shift"
    )
    assert passages_df.collect() == [(2, 5, 3005, 1, -3)]


def test_verification_rejects_edge_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_TAG_BYTES", 1)
    texts = [f"start{n} {generate_prose(0, 34)} end{n}" for n in range(200)]
    assert find_repeated_passages(make_df(spark, enumerate(texts))).isEmpty()


def test_preserves_surrounding_text_with_null_ids_duplicate_rows_and_colliding_columns(
    spark,
):
    rows = [
        (None, "é\n\na b\tc  end\n"),
        (None, "a  b c"),
        (1, "x y z"),
        (1, "x y z"),
        (1, "p q r"),
        (2, None),
    ]
    deduplicated_rows = assert_colliding_columns_preserved(
        remove_repeated_substrings(
            add_colliding_columns(make_df(spark, rows), "n_words"), k=3
        )
    )
    assert_same_rows(
        [
            (row["doc_id"], row["text"], row["n_words"], row["removed_spans"])
            for row in deduplicated_rows
        ],
        [
            (None, "é\n\n  end\n", 5, [{"start": 1, "stop": 4}]),
            (None, "", 3, [{"start": 0, "stop": 3}]),
            *[(1, "", 3, [{"start": 0, "stop": 3}])] * 2,
            (1, "p q r", 3, []),
            (2, None, 0, []),
        ],
    )
