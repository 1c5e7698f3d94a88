"""Tests for the large-table random forest against an exhaustive split search and MLlib, using synthetic customers."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import functions as F

from churnforge.ml import forest, trees
from churnforge.ml.baselines import ClassBalance
from churnforge.ml.experiment import Experiment
from churnforge.ml.models import FOREST
from churnforge.runtime import limits
from churnforge.schema import CUSTOMERS, TABLE_SCHEMAS
from tests.support import learning
from tests.support.compare import rows_of
from tests.support.settings import session_settings

ROWS = 1500
TREES = 3
DEPTH = 8
LEAF_ROWS = 10
BINS = 8
SEED = 7


@pytest.fixture(scope="module", autouse=True)
def large_route(spark):
    """Force the large-table code path and fail if MLlib is used to fit a forest."""
    with session_settings(
        spark, {limits.MLLIB_FOREST_ROWS_KEY: "0"}
    ), pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            RandomForestClassifier,
            "fit",
            lambda *_: pytest.fail("the forest was grown row by row"),
        )
        yield


@pytest.fixture(scope="module")
def customers(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame({name: rng.integers(3, size=ROWS) for name in CUSTOMERS.names})
    tenure = rng.integers(50, size=ROWS)
    churned = rng.random(ROWS) < np.where(tenure < 10, 0.9, 0.01)
    df = spark.createDataFrame(
        pdf.assign(customer_id=range(ROWS), tenure=tenure, churn=churned.astype(int))
    )
    return df.select(
        *(
            F.col(field.name).cast(field.dataType)
            for field in TABLE_SCHEMAS["customer_snapshot"]
        )
    )


@pytest.fixture(scope="module")
def experiment(customers):
    return Experiment.train(customers, [FOREST])


@pytest.fixture(scope="module")
def matrix():
    rng = np.random.default_rng(1)
    features = {
        "fine": rng.normal(size=ROWS),
        "coarse": rng.integers(5, size=ROWS) * 1.0,
        "flat": np.zeros(ROWS),
    }
    features |= {"marked": rng.random(ROWS) < 0.3, "noise": rng.random(ROWS)}
    churned = (
        features["fine"]
        + features["coarse"] / 2
        + features["marked"]
        + rng.normal(size=ROWS)
        > 2.5
    )
    return pd.DataFrame(
        {"customer_id": range(ROWS), "churn": churned.astype(int), **features}
    )


def train_forest(df):
    estimator = RandomForestClassifier(
        numTrees=TREES,
        maxDepth=DEPTH,
        minInstancesPerNode=LEAF_ROWS,
        maxBins=BINS,
        seed=SEED,
    )
    return forest.fit_random_forest(df, ClassBalance.of(df), estimator)


def test_splits_are_optimal_for_bootstrap_sample_and_independent_of_partitioning(
    spark, matrix, monkeypatch
):
    df = spark.createDataFrame(matrix)
    roots = train_forest(df)
    balance = ClassBalance.of(df)
    features = matrix.iloc[:, 2:].to_numpy(float)
    labels = matrix.churn.to_numpy()
    weights = learning.balanced_weights(matrix.churn).to_numpy()
    thresholds = forest._compute_split_thresholds(df, df.columns[2:], balance, BINS)
    assert thresholds[1:4] == [[0.5, 1.5, 2.5, 3.5], [], [0.5]]
    weighted_cdf = [
        weights[matrix.fine <= threshold].sum() / ROWS for threshold in thresholds[0]
    ]
    assert weighted_cdf == pytest.approx(np.arange(1, BINS) / BINS, abs=0.002)

    rng = np.random.default_rng(SEED)
    multipliers = rng.integers(2**64, size=TREES, dtype=np.uint64) | np.uint64(1)
    candidates = [
        rng.random((TREES, 5, 2**depth)).argsort(axis=1)[:, :3]
        for depth in range(DEPTH)
    ]
    hashes_df = df.selectExpr(f"xxhash64('resampling', {SEED}L, customer_id)")
    hashes = np.array(rows_of(hashes_df)).ravel().view(np.uint64)

    def weighted_gini(sample_counts):
        negative_weight, positive_weight = np.bincount(
            labels, sample_counts * weights, 2
        )
        return (
            2 * negative_weight * positive_weight / (negative_weight + positive_weight)
        )

    def check_subtree(node, tree, depth, node_index, counts):
        assert node.rows == counts.sum() >= LEAF_ROWS
        assert node.weighed == pytest.approx(np.bincount(labels, counts * weights, 2))
        if not node.children:
            return depth
        columns = candidates[depth][tree, :, node_index]
        left_samples = [
            counts * (features[:, column] <= cut)
            for column in columns
            for cut in thresholds[column]
        ]
        valid_samples = [
            sample
            for sample in left_samples
            if LEAF_ROWS <= sample.sum() <= counts.sum() - LEAF_ROWS
        ]
        left = counts * (features[:, node.column] <= node.threshold)
        assert weighted_gini(left) + weighted_gini(counts - left) == pytest.approx(
            min(weighted_gini(s) + weighted_gini(counts - s) for s in valid_samples)
        )
        children = zip(
            node.children, (node_index, node_index + 2**depth), (left, counts - left)
        )
        return max(
            check_subtree(child, tree, depth + 1, index, sample)
            for child, index, sample in children
        )

    bootstrap_counts = np.array(
        [
            forest._poisson_lookup_table()[hashes * m >> np.uint64(48)]
            for m in multipliers
        ],
        float,
    )
    assert bootstrap_counts.mean(axis=1) == pytest.approx(1, abs=0.1)
    assert np.cov(bootstrap_counts) == pytest.approx(np.eye(TREES), abs=0.15)
    assert (
        max(
            check_subtree(root, tree, 0, 0, bootstrap_counts[tree])
            for tree, root in enumerate(roots)
        )
        == DEPTH
    )

    monkeypatch.setattr(forest, "_BLOCK_ROWS", 70)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        assert train_forest(df.repartition(3)) == roots


def test_single_class_input_produces_trees_without_splits(spark, matrix):
    roots = train_forest(spark.createDataFrame(matrix.assign(churn=1)))
    assert [(root.children, root.prediction) for root in roots] == [((), 1.0)] * TREES


def test_batch_scoring_matches_mllib_exactly(experiment, customers, monkeypatch):
    model = experiment.models[FOREST]
    invalid_tenure = F.array(*map(F.lit, [None, float("nan"), float("inf"), -1e300]))[
        F.expr("int(customer_id % 4)")
    ]
    overrides = {
        "customer_id": F.col("customer_id") + ROWS,
        "tenure": invalid_tenure,
        "gender": F.lit("unseen"),
    }
    df = customers.union(customers.withColumns(overrides))
    mllib_scores = dict(
        replace(model, packed=None)
        .score(df)
        .select("customer_id", "churn_probability")
        .collect()
    )
    monkeypatch.setattr(
        RandomForestClassificationModel,
        "transform",
        lambda *_: pytest.fail("scored row by row"),
    )
    assert (
        dict(model.score(df).select("customer_id", "churn_probability").collect())
        == mllib_scores
    )

    assert model.classifier.getNumTrees == 100
    holdout = experiment.predictions(FOREST).where("split = 'test'").toPandas()
    assert learning.roc_auc(holdout.actual_churn, holdout.churn_probability) >= 0.90


@pytest.mark.parametrize(
    ("flags", "numbers", "bins"), [(24, 6, 32), (40, 2, 255), (6, 0, 2), (0, 6, 200)]
)
def test_histograms_are_exact_and_only_unpacked_columns_are_counted_per_row(
    monkeypatch, flags, numbers, bins
):
    rng = np.random.default_rng(2)
    size = 300_001
    num_features = flags + numbers
    hashes = rng.integers(2**64, size=size, dtype=np.uint64)
    labels = rng.integers(2, size=size, dtype=np.uint8)
    binned = np.stack(
        [
            rng.integers(num_bins, size=size, dtype=np.uint8)
            for num_bins in [2] * flags + [bins] * numbers
        ]
    )
    candidates = rng.random((1, num_features, 4)).argsort(axis=1)[:, :6]
    splits = np.array([[(0, 0), (1, 0), forest._NO_SPLIT]], np.int16)
    level = forest._TreeLevel(np.array([3], np.uint64), splits, candidates, bins)

    nodes = np.where(binned[0] > 0, 1, 2 * (binned[1] > 0))
    expected = np.zeros(level.shape[1:], np.int32)
    sample_counts = forest._poisson_lookup_table()[
        hashes * np.uint64(3) >> np.uint64(48)
    ]
    for histogram, columns in zip(expected, candidates[0]):
        np.add.at(
            histogram,
            (nodes, labels, binned[columns[nodes], np.arange(size)]),
            sample_counts,
        )

    rows_scanned, bincount = [], np.bincount
    monkeypatch.setattr(
        np,
        "bincount",
        lambda rows, *args: rows_scanned.append(len(rows)) or bincount(rows, *args),
    )
    blocks = [
        [chunk.tobytes() for chunk in np.array_split(array, 7, axis=-1)]
        for array in (hashes, labels, binned)
    ]
    (result,) = forest._count_sampled_rows(
        level, [pa.record_batch(blocks, ["tickets", "labels", "bins"])]
    )
    assert result["counts"][0].as_py() == expected.tobytes()
    assert (
        sum(rows_scanned)
        == (candidates[0] >= min(flags, 28)).sum(axis=0)[nodes[sample_counts > 0]].sum()
    )


def test_flag_bit_packing_round_trip_preserves_column_order(spark):
    rng = np.random.default_rng(3)
    layout = trees.PackedFeatureLayout([i % 30 != 7 for i in range(73)])
    columns = [
        rng.random(50) < 0.5 if is_flag else rng.normal(size=50)
        for is_flag in layout.is_flag
    ]
    df = spark.createDataFrame(pa.table(columns, [f"cell_{i}" for i in range(73)]))
    packed = df.select(layout.pack([F.col(name) for name in df.columns])).toArrow()
    assert packed.num_columns == 6
    assert np.array_equal(
        layout.unpack([column.to_numpy() for column in packed.columns]), columns
    )
