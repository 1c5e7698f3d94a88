"""Tests that bucketizing and packing features for Python UDFs preserves tree split decisions. All data is synthetic."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from churnforge.ml import trees

EDGE_CASE_NUMBERS = [
    -np.inf,
    -1e300,
    -5e-324,
    -0.0,
    0.0,
    5e-324,
    1.0,
    1e300,
    np.inf,
    np.nan,
]


def make_df_and_columns(spark, columns):
    df = spark.createDataFrame(
        pa.table(columns, [f"_number_{i}" for i in range(len(columns))])
    )
    return df, [F.col(name) for name in df.columns]


@pytest.mark.parametrize("most", [0, 31, 300])
def test_bucket_round_trip_preserves_threshold_comparisons(spark, most):
    rng = np.random.default_rng(5)
    splits = rng.normal(size=most)
    values = np.concatenate(
        [
            EDGE_CASE_NUMBERS,
            splits,
            np.nextafter(splits, np.inf),
            np.nextafter(splits, -np.inf),
        ]
    )
    thresholds = [[0.5], [], EDGE_CASE_NUMBERS, *[splits.tolist()] * 12]
    columns = [values > 0, *(rng.permutation(values) for _ in range(14))]
    layout = trees.BucketLayout.around(
        trees.PackedFeatureLayout([True] + [False] * 14), thresholds
    )
    bucketed_df, packed_columns = layout.pack(*make_df_and_columns(spark, columns))
    unpacked_columns = layout.unpack(
        [
            column.to_numpy()
            for column in bucketed_df.select(packed_columns).toArrow().columns
        ]
    )
    for original, unpacked, feature_thresholds in zip(
        columns, unpacked_columns, thresholds, strict=True
    ):
        assert np.array_equal(
            np.less_equal.outer(original, feature_thresholds),
            np.less_equal.outer(unpacked, feature_thresholds),
        )


def test_scoring_packs_fourteen_features_into_one_udf_argument(spark, monkeypatch):
    columns = list(np.random.default_rng(6).normal(size=(14, 50)))
    stump = trees.PackedForest(
        [(-1, np.inf), (13, 0.25)], np.array([[1]]), np.eye(2)[np.newaxis]
    )
    udf_inputs, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda *args: lambda *cols: udf_inputs.extend(cols) or arrow_udf(*args)(*cols),
    )
    scored_df, probability = trees.predict_forest_probability(
        stump,
        *make_df_and_columns(spark, columns),
        trees.PackedFeatureLayout([False] * 14),
    )
    assert [row[0] for row in scored_df.select(probability).collect()] == (
        columns[13] > 0.25
    ).tolist()
    assert len(udf_inputs) == 1
