import random
from dataclasses import replace
from fractions import Fraction

import pytest

from churnforge.llm.bottom_k import min_shared_values
from churnforge.llm.near_dedup import (
    NearDuplicateConfig,
    drop_near_duplicates,
    group_near_duplicates,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    replace_random_words,
    make_df,
    generate_prose,
    add_colliding_columns,
)
from tests.support.compare import assert_same_rows, rows_of

TRIGRAM_CONFIG = NearDuplicateConfig(shingle_words=3, threshold=0.85)


def assert_matches_brute_force(spark, texts, config) -> int:
    """Assert that the groups match the brute-force reference and return the number of groups."""
    random.Random(1).shuffle(texts)
    shingle_size = config.shingle_words
    threshold = str(config.threshold)
    expected = brute_force.find_near_duplicate_groups(
        dict(enumerate(texts)), shingle_size, threshold
    )
    assert_same_rows(
        rows_of(
            group_near_duplicates(make_df(spark, enumerate(texts)), config).drop("text")
        ),
        expected,
    )
    return sum(row[-1] for row in expected)


@pytest.mark.parametrize("similarity", [TRIGRAM_CONFIG, NearDuplicateConfig()])
def test_pairs_above_and_below_threshold_across_document_lengths(spark, similarity):
    texts = []
    for seed, length in enumerate([8, 30, 100, 115, 130, 150, 400, 3000] * 12):
        texts += [
            generate_prose(seed, length),
            replace_random_words(
                generate_prose(seed, length),
                round(length * (0.015 + seed / 5000)),
                seed,
            ),
        ]
    assert 100 < assert_matches_brute_force(spark, texts, similarity) < 180


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(num_shingles + 2))

    sizes = {
        "a": (17, 20),
        "b": (1700, 2000),
        "c": (1699, 2000),
        "d": (119, 140),
        "e": (118, 140),
    }
    assert (
        assert_matches_brute_force(
            spark,
            [make_text(prefix, n) for prefix in sizes for n in sizes[prefix]],
            TRIGRAM_CONFIG,
        )
        == 7
    )


def test_finds_all_matches_across_blocks_of_large_candidate_group(spark):
    base_text = generate_prose(0, 200)
    near_duplicates = [replace_random_words(base_text, 1, seed) for seed in range(60)]
    variants = [replace_random_words(base_text, 9, seed) for seed in range(100, 140)]
    variant_duplicates = [replace_random_words(text, 2, 999) for text in variants[:20]]
    shifted_texts = [
        " ".join(base_text.split()[offset:] + generate_prose(1, 96).split()[:offset])
        for offset in range(0, 96, 12)
    ]
    num_groups = assert_matches_brute_force(
        spark,
        near_duplicates + variants + variant_duplicates + shifted_texts,
        replace(TRIGRAM_CONFIG, block_members=5),
    )
    assert num_groups == 41


@pytest.mark.parametrize("limits", [None, "beyond_limits"])
def test_keeps_one_row_per_group_with_null_ids_duplicate_rows_and_colliding_columns(
    spark, request, limits
):
    if limits:
        request.getfixturevalue(limits)
    a, b, c = (generate_prose(seed, 100) for seed in range(3))
    rows = [
        (None, a),
        (5, a.upper()),
        (5, a.upper()),
        (7, a),
        (None, b),
        (None, b + " x"),
        (5, c),
        (1, None),
        (2, " "),
    ]
    docs = add_colliding_columns(make_df(spark, [*rows, (3, None)]), "kept")
    grouped_rows = assert_colliding_columns_preserved(group_near_duplicates(docs))
    assert_same_rows(
        [(row["doc_id"], row["component_id"], row["kept"]) for row in grouped_rows],
        [
            (None, 5, False),
            (7, 5, False),
            *[(doc_id, doc_id, True) for doc_id in (5, 5, 5, None, None, 1, 2, 3)],
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(
        [
            (row["doc_id"], (row["text"] or "")[:50])
            for row in assert_colliding_columns_preserved(deduplicated_df)
        ],
        [(5, a.upper()[:50]), (None, b[:50]), (5, c[:50]), (1, ""), (2, " "), (3, "")],
    )


def test_sketch_cutoff_allows_for_estimation_error_and_rejects_unsafe_config():
    assert 75 < min_shared_values(128, Fraction(85, 100)) < 85
    with pytest.raises(ValueError, match="could miss links"):
        NearDuplicateConfig(threshold=0.3, sketch_size=16)
