"""Tests that large-table forest training optimizations save work without changing the trees, using synthetic rows."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from churnforge.ml import forest, models
from churnforge.ml.baselines import ClassBalance
from churnforge.ml.features import with_derived_features
from churnforge.ml.trees import PackedFeatureLayout
from churnforge.runtime import limits
from tests.support.newcomers import make_new_customers
from tests.support.settings import session_settings


@pytest.mark.parametrize("sizes", [[32] * 8 + [2] * 24, [255, 255, 1, 2]])
def test_histograms_are_exact_and_only_smaller_siblings_are_scanned(monkeypatch, sizes):
    rng, num_rows, sizes = np.random.default_rng(5), 300_001, np.array(sizes)
    hashes = rng.integers(2**64, size=num_rows, dtype=np.uint64)
    labels = rng.integers(2, size=num_rows, dtype=np.uint8)
    bins = np.stack(
        [rng.integers(num_bins, size=num_rows, dtype=np.uint8) for num_bins in sizes]
    )
    blocks = [
        [chunk.tobytes() for chunk in np.array_split(array, 7, axis=-1)]
        for array in (hashes, labels, bins)
    ]
    batches = [pa.record_batch(blocks, ["tickets", "labels", "bins"])]
    mid_bin, high_bin = sizes[0] // 2, sizes[1] - 5
    splits = np.array([[(0, mid_bin), (1, 3), (1, high_bin)]], np.int16)
    level = forest._TreeLevel(
        np.array([3], np.uint64), splits, np.zeros((1, 1, 4), np.int16), sizes.max()
    )
    sample_counts = forest._poisson_lookup_table()[
        hashes * np.uint64(3) >> np.uint64(48)
    ]

    def compute_expected_histograms(node_masks):
        weights = [
            sample_counts * (mask & (labels == label))
            for mask in node_masks
            for label in (0, 1)
        ]
        counts = [
            np.bincount(column, w, num_bins)
            for w in weights
            for column, num_bins in zip(bins, sizes)
        ]
        return np.concatenate(counts).astype(np.int32).tobytes()

    (roots,) = forest._compute_root_histograms(level, sizes, batches)
    assert roots["counts"][0].as_py() == compute_expected_histograms([True])

    shapes = []
    original_add = forest._add_combinations
    monkeypatch.setattr(
        forest,
        "_add_combinations",
        lambda *args: shapes.append(args[2].shape) or original_add(*args),
    )
    (siblings,) = forest._compute_smaller_child_histograms(
        np.array([[True, False]]), level, sizes, batches
    )
    smaller_masks = [
        (bins[0] <= mid_bin) & (bins[1] <= 3),
        (bins[0] > mid_bin) & (bins[1] > high_bin),
    ]
    assert siblings["counts"][0].as_py() == compute_expected_histograms(smaller_masks)
    assert sum(rows for _, rows in shapes) == np.count_nonzero(
        sample_counts[smaller_masks[0] | smaller_masks[1]]
    )
    assert all(num_bundles <= len(sizes) / 2 for num_bundles, _ in shapes)


@pytest.mark.parametrize(("size", "bins"), [(3000, 32), (3000, 255), (2, 32)])
def test_histogram_subtraction_produces_same_trees_as_counting_every_node(
    spark, monkeypatch, size, bins
):
    rng = np.random.default_rng(6)
    features = {
        "fine": rng.normal(size=size),
        "coarse": rng.integers(5, size=size),
        "flat": np.zeros(size),
    }
    features |= {f"flag_{i}": rng.random(size) < i / 10 for i in range(11)}
    churned = (
        features["fine"]
        + features["coarse"] / 2
        + features["flag_7"]
        + rng.normal(size=size)
        > 2.5
    )
    df = spark.createDataFrame(
        pd.DataFrame(
            {"customer_id": range(size), "churn": churned.astype(int), **features}
        )
    )
    estimator = RandomForestClassifier(
        numTrees=20, maxDepth=8, minInstancesPerNode=10, maxBins=bins, seed=7
    )
    balance = ClassBalance.of(df)

    with monkeypatch.context() as patch:
        patch.setattr(
            forest, "_split_level", lambda *_: pytest.fail("every node was counted")
        )
        roots = forest.fit_random_forest(df, balance, estimator)
    monkeypatch.setattr(forest, "_MAX_BUNDLES", 0)
    monkeypatch.setattr(
        forest,
        "_split_siblings",
        lambda *_: pytest.fail("a wide matrix was counted in all columns"),
    )
    assert forest.fit_random_forest(df, balance, estimator) == roots


def test_scalers_and_thresholds_share_one_pass_over_numeric_features(spark):
    customers = make_new_customers(spark, 500)
    reads = spark.sparkContext.accumulator(0)
    instrumented_df = customers.withColumn(
        "order_count", F.udf(lambda x: reads.add(1) or x, "double")("order_count")
    )
    with session_settings(spark, {limits.MLLIB_FOREST_ROWS_KEY: "0"}):
        models.train_models(
            instrumented_df, ClassBalance.of(customers), [models.FOREST]
        )
    # The second pass builds the binned row blocks.
    assert reads.value == 2 * 500


def test_shared_pass_matches_separate_passes(spark):
    amount = F.expr("if(customer_id % 7 = 0, NULL, sqrt(customer_id % 90))")
    customers = make_new_customers(spark, 500).withColumns(
        {"cashback_amount": amount, "coupon_used": F.expr("double(NULL)")}
    )
    preprocessor, value_counts = models._fit_preprocessor_with_value_counts(customers)
    assert preprocessor == models.fit_preprocessor(customers)
    scaled_columns = (
        scaler.scaled().alias(scaler.name) for scaler in preprocessor.scalers
    )
    scaled_df = with_derived_features(customers).select("churn", *scaled_columns)
    args = scaled_df, scaled_df.columns[1:], ClassBalance.of(customers), 32
    assert forest._compute_split_thresholds(
        *args, value_counts
    ) == forest._compute_split_thresholds(*args)


@pytest.mark.parametrize("batch_rows", [7, 50, 120])
def test_binned_blocks_are_independent_of_batch_size(monkeypatch, batch_rows):
    monkeypatch.setattr(forest, "_BLOCK_ROWS", 50)
    thresholds = [-1.0, 0.0, 2.5, np.nan]
    values = np.resize([-np.inf, -1, -0.0, 1, 2.5, 3, np.inf, np.nan], 120)
    table = pa.table({"ticket": range(120), "churn": [0, 1] * 60, "cell": values})
    blocks = forest._pack_binned_blocks(
        [thresholds], PackedFeatureLayout([False]), table.to_batches(batch_rows)
    )
    expected = np.split(np.searchsorted(thresholds, values).astype(np.uint8), [50, 100])
    assert [block["bins"][0].as_py() for block in blocks] == [
        chunk.tobytes() for chunk in expected
    ]
