"""Tests for the helpers shared by the corpus operators."""

import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from churnforge.llm.components import connected_components
from churnforge.llm.prefix_sums import prefix_sums
from churnforge.llm.words import TokenizedTexts, text_slices
from tests.llm import brute_force
from tests.llm.corpora import make_df
from tests.support.compare import rows_of

TEXTS_STRATEGY = st.lists(st.text("ab \n\x00é", max_size=40), min_size=1, max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY, st.integers(1, 6))
def test_shingle_hashes_match_iff_tokens_match(texts, width):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    tokens = [
        tokenized.data[start:end].decode()
        for start, end in zip(tokenized.starts, tokenized.ends)
    ]
    assert tokens == [word for text in texts for word in brute_force.words(text)]
    start_indices, hashes = tokenized.shingles(width)
    shingles = [
        tuple(tokens[i:][: min(width, tokenized.counts[tokenized.owner[i]])])
        for i in start_indices
    ]
    sequences = filter(None, map(brute_force.words, texts))
    assert sorted(shingles) == sorted(
        s for seq in sequences for s in brute_force.windows(seq, min(width, len(seq)))
    )
    assert len(set(shingles)) == len(set(hashes)) == len(set(zip(shingles, hashes)))


def test_long_word_hash_depends_on_every_byte():
    variants = [b"x" * pos + b"y" + b"x" * (99 - pos) for pos in range(100)]
    assert (
        len(
            np.unique(
                TokenizedTexts([*variants, b"x" * 100, b"x" * 100 + b"\0"]).hashes()
            )
        )
        == 102
    )


def test_text_slices_cover_all_rows_in_order():
    texts = [None, "a" * 3_000_000, *map(str, range(5000))]
    slices = list(text_slices(pa.array(["skipped", *texts]).slice(1)))
    assert len(slices) > 2
    assert all(
        [(text or "").encode() for text in texts[row_slice]] == chunk
        for row_slice, chunk in slices
    )
    assert sum(len(chunk) for _, chunk in slices) == len(texts)


@pytest.mark.parametrize("shape", ["chain", "star", "random", "none"])
def test_connected_components_match_union_find(spark, shape):
    rng = random.Random(3)
    edges = {
        "chain": [(node, node + 1) for node in range(150)],
        "star": [(1000, leaf) for leaf in range(1000)],
        "random": [(rng.randrange(400), rng.randrange(400)) for _ in range(220)] * 2,
        "none": [],
    }[shape]
    roots = brute_force.find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = connected_components(
        make_df(spark, [*edges, (5, 5), (None, 7)], "a bigint, b bigint")
    )
    assert sorted(rows_of(components_df)) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.usefixtures("beyond_limits")
def test_prefix_sums_accumulate_per_group_across_range_partitions(spark):
    items_df = spark.range(900).selectExpr(
        "nullif(least(id % 9, 2), 1)", "xxhash64(id)", "id % 7"
    )
    rows = rows_of(prefix_sums(items_df.toDF("group", "key", "weight")))
    assert len(rows) == 900
    for group in (0, None, 2):
        _, weights, exclusive_sums = zip(
            *sorted(row[1:] for row in rows if row[0] == group)
        )
        assert list(exclusive_sums) == list(accumulate(weights[:-1], initial=0))
