"""Tests for the train/test split, feature preprocessing and baseline predictions."""

from dataclasses import replace

import pandas as pd
import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from churnforge.jobs import features as jobs
from churnforge.ml import evaluation, preprocessing, split
from churnforge.ml.baselines import ClassBalance
from churnforge.ml.features import feature_schema, update_features
from churnforge.ml.models import fit_preprocessor
from churnforge.ml.preprocessing import Preprocessor, Scaler
from churnforge.operators.checks import ChecksFailed, get_failed_checks
from churnforge.runtime.limits import DENSE_CATEGORIES_KEY
from churnforge.sources.runs import Run, require_current_run
from churnforge.sources.tables import load
from tests.support import learning
from tests.support.compare import assert_same_rows, rows_of
from tests.support.files import read_csv_output
from tests.support.settings import session_settings


def make_labelled_customers(spark, num_customers, num_churners):
    return spark.range(num_customers).selectExpr(
        "id AS customer_id", f"bigint(id < {num_churners}) AS churn"
    )


def get_holdout_ids(customers, **options):
    return {
        row.customer_id
        for row in split.get_test_rows(
            split.stratified_split(customers, **options)
        ).collect()
    }


def test_split_rounds_test_size_up_and_train_churners_half_up():
    for num_rows in range(2, 120):
        train_size = num_rows - -(-num_rows // 5)
        for churners in range(1, num_rows):
            train_churners = (2 * train_size * churners + num_rows) // (2 * num_rows)
            counts = split.allocate_test_counts({0: num_rows - churners, 1: churners})
            assert (counts[0] + counts[1], counts[1]) == (
                num_rows - train_size,
                churners - train_churners,
            )


@pytest.mark.parametrize(
    ("customers", "churners", "expected"),
    [
        (5630, 948, [("test", 1126, 190), ("train", 4504, 758)]),
        (2, 1, [("test", 1, 0), ("train", 1, 1)]),
        (
            5_000_003,
            700_001,
            [("test", 1_000_001, 140_000), ("train", 4_000_002, 560_001)],
        ),
    ],
)
def test_split_has_exact_counts(spark, customers, churners, expected):
    summary = split.summarize_split(
        split.stratified_split(make_labelled_customers(spark, customers, churners))
    )
    assert sorted(rows_of(summary.drop("churn_rate"))) == expected


def test_split_depends_on_seed_not_partitioning_or_id_order(spark):
    customers = make_labelled_customers(spark, 2000, 300)
    holdout_ids = get_holdout_ids(customers)
    reseeded_ids = get_holdout_ids(customers, seed=7)
    assert (
        get_holdout_ids(customers.orderBy(F.desc("customer_id")).repartition(5))
        == holdout_ids
    )
    assert len(reseeded_ids) == len(holdout_ids) == 400
    assert 40 < len(reseeded_ids & holdout_ids) < 120
    assert 160 < sum(customer_id >= 1000 for customer_id in holdout_ids) < 240


def test_split_rejects_duplicate_keys_and_null_labels(spark):
    with pytest.raises(ValueError, match="repeated key"):
        split.stratified_split(
            make_labelled_customers(spark, 50, 10).withColumn("customer_id", F.lit(1))
        )
    with pytest.raises(ValueError, match="without a label"):
        split.stratified_split(
            make_labelled_customers(spark, 50, 10).withColumn(
                "churn", F.nullif("churn", F.lit(1))
            )
        )


def test_preprocessor_matches_hand_computed_values(spark, output):
    schema = "spread double, constant double, void double, letter string, silent string"
    rows = [
        (number, 0.1, None, letter, None)
        for number, letter in zip([1.0, 2.0, 3.0, 10.0], "baba")
    ]
    train_df = spark.createDataFrame(rows, schema)
    preprocessor = Preprocessor.fit(train_df, train_df.columns)
    assert preprocessor.scalers == [
        Scaler("spread", 2.5, 4.0, pytest.approx(3.5355339)),
        Scaler("constant", 0.1, 0.1, 1.0),
        Scaler("void", 0.0, 0.0, 1.0),
    ]
    assert preprocessor.names[3:] == ["cat__letter_a", "cat__letter_b"]
    preprocessor.save(Run(spark, output))
    assert Preprocessor.load(Run(spark, output)) == preprocessor

    unseen_df = spark.createDataFrame(
        [(4.0, None, 2.0, "z", "z"), (4.0, 0.1, None, None, None)], schema
    )
    assert rows_of(preprocessor.matrix(unseen_df)) == [
        (0.0, 0.0, 2.0, 0.0, 0.0),
        (0.0, 0.0, 0.0, 1.0, 0.0),
    ]


def test_encodes_high_cardinality_feature(spark):
    codes = spark.range(1200).selectExpr("format_string('%04d', id) AS code")
    encoder = Preprocessor.fit(codes, ["code"])
    assert (
        get_failed_checks(
            preprocessing.check_feature_matrix(encoder.matrix(codes), encoder)
        )
        == {}
    )
    assert encoder.with_vector(
        codes.where("code = '0777'"), "row"
    ).first().row.toArray().nonzero()[0].tolist() == [777]


def test_vocabulary_join_matches_inline_category_encoding(
    spark, small_dir, awkward_dir
):
    train_df = load(spark, awkward_dir, "customer_snapshot")
    updates = update_features(load(spark, small_dir, "customer_updates"))

    def collect_outputs(encoder):
        vectors = encoder.with_vector(updates, "row").select(
            "update_id", vector_to_array("row")
        )
        dfs = (
            vectors,
            encoder.compact_matrix(updates, ["update_id"]),
            encoder.columns(spark),
            encoder.describe(spark),
        )
        return map(rows_of, dfs)

    with session_settings(spark, {DENSE_CATEGORIES_KEY: "0"}):
        join_encoder = fit_preprocessor(train_df)
    inline_encoder = replace(fit_preprocessor(train_df), scalers=join_encoder.scalers)
    assert join_encoder.vocabulary and not inline_encoder.vocabulary
    for actual, expected in zip(
        collect_outputs(join_encoder), collect_outputs(inline_encoder)
    ):
        assert_same_rows(actual, expected)


@pytest.mark.usefixtures("beyond_limits")
def test_encodes_vocabulary_too_large_to_broadcast(spark):
    codes = spark.range(300).selectExpr(
        "id", "format_string('%03d', id) AS code", "if(id < 9, 'a', 'b') AS letter"
    )
    encoder = Preprocessor.fit(codes.where("id < 200"), ["letter", "code"])
    expected = [
        (row_id, [int(row_id >= 9)] + [2 + row_id] * (row_id < 200))
        for row_id in range(300)
    ]
    assert sorted(rows_of(encoder.matrix(codes, ["id"]))) == expected


def test_sparse_matrix_is_written_with_column_names(spark, awkward_dir, output):
    with session_settings(spark, {DENSE_CATEGORIES_KEY: "0"}):
        compact = jobs.build_matrix(
            load(spark, awkward_dir, "customer_snapshot"), output
        )
    run = require_current_run(spark, output)
    names = dict(rows_of(run.read_table("matrix_columns")))
    sparse_rows = rows_of(
        run.read_table("matrix").select("customer_id", preprocessing.ACTIVE_COLUMNS)
    )
    decoded = [
        (customer_id, "|".join(map(names.get, indices)), len(names))
        for customer_id, indices in sparse_rows
    ]
    assert_same_rows(
        decoded,
        rows_of(compact.select("customer_id", "active_categories", "matrix_width")),
    )


def test_matrix_checks_detect_non_finite_values(spark):
    preprocessor = Preprocessor([Scaler("x", 0.0, 0.0, 1.0)], [])
    matrix = preprocessor.matrix(
        spark.createDataFrame([(1.0,), (float("inf"),), (float("nan"),)], "x double")
    )
    assert get_failed_checks(
        preprocessing.check_feature_matrix(matrix, preprocessor)
    ) == {"non_finite_cells": 2}


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
def test_matrix_matches_pandas_reference_fitted_on_train_split(
    spark, request, tables, output
):
    data_dir = request.getfixturevalue(tables)
    compact = jobs.build_matrix(
        load(spark, data_dir, "customer_snapshot"), output
    ).toPandas()
    compact = compact.set_index("customer_id").sort_index()
    customers = learning.read_snapshot(data_dir)
    expected = learning.matrix(customers, customers[compact.split == "train"])

    actual = (
        pd.read_parquet(require_current_run(spark, output).path("matrix"))
        .set_index("customer_id")
        .sort_index()
    )
    pd.testing.assert_frame_equal(
        actual.iloc[:, 2:].rename(columns=lambda name: name.removesuffix("#2")),
        expected,
    )
    pd.testing.assert_frame_equal(
        compact.filter(like="num__"), expected.filter(like="num__")
    )
    active_categories = expected.filter(like="cat__").apply(
        lambda row: "|".join(row.index[row == 1]), axis=1
    )
    assert compact.active_categories.tolist() == active_categories.tolist()
    assert set(compact.matrix_width) == {expected.shape[1]}


def test_saved_preprocessor_is_reusable_in_later_run(
    spark, awkward_dir, tmp_path, output
):
    preprocessor = jobs.learn_preprocessing(
        load(spark, awkward_dir, "customer_snapshot"), output
    )
    updates = load(spark, awkward_dir, "customer_updates")
    encoded = jobs.encode_updates(
        updates, require_current_run(spark, output), str(tmp_path / "later")
    )
    assert_same_rows(
        rows_of(encoded),
        rows_of(preprocessor.matrix(update_features(updates), ["update_id"])),
        tolerance=0,
    )


def test_feature_schema_excludes_id_and_label_from_matrix(spark, small_dir):
    schema_df = feature_schema(load(spark, small_dir, "customer_snapshot"))
    roles = {row.feature: tuple(row[1:6]) for row in schema_df.collect()}
    assert len(roles) == 22
    assert roles["customer_id"] == (0, "bigint", "identifier", "drop", None)
    assert roles["churn"] == (1, "bigint", "target", "separate", None)
    assert roles["tenure"] == (
        2,
        "double",
        "numeric_feature",
        "numeric_pipeline",
        "num",
    )
    assert roles["gender"] == (7, "string", "categorical_feature", "one_hot", "cat")
    assert roles["tenure_group"] == (
        20,
        "string",
        "derived_feature",
        "candidate",
        "cat",
    )
    assert roles["is_mobile_login"] == (
        21,
        "bigint",
        "derived_feature",
        "candidate",
        "num",
    )


def test_feature_preparation(spark, small_dir, output):
    snapshot = load(spark, small_dir, "customer_snapshot")
    report = {
        row.split: row for row in jobs.prepare_features(snapshot, output).collect()
    }
    labels = learning.read_snapshot(small_dir).churn
    test_counts = split.allocate_test_counts(labels.value_counts().to_dict())
    assert (report["test"].row_count, report["test"].churn_count) == (
        test_counts[0] + test_counts[1],
        test_counts[1],
    )
    assert report["train"].row_count + report["test"].row_count == len(labels)
    for row in report.values():
        assert row[4:] == (pytest.approx(1 - row.churn_rate), 0, 0, 36)

    run = require_current_run(spark, output)
    assert len(read_csv_output(run.path("feature_schema"))) == 22
    preview = read_csv_output(run.path("matrix_preview"))
    assert (len(preview), len(preview[0])) == (20, 36)
    assert read_csv_output(run.path("split_balance"))[0]["balanced"] == "true"
    metrics = {
        row["metric"]: float(row["value"])
        for row in read_csv_output(run.path("baseline_metrics"))
    }
    assert metrics == {
        "accuracy": report["test"].baseline_accuracy,
        "churn_recall": 0,
        "predicted_churn_count": 0,
    }


def test_feature_preparation_fails_on_invalid_ids_and_labels(
    spark, awkward_dir, output
):
    with pytest.raises(ChecksFailed) as exc_info:
        jobs.prepare_features(load(spark, awkward_dir, "raw_customers"), output)
    assert set(exc_info.value.failures) == {
        "missing_ids",
        "duplicate_ids",
        "bad_labels",
    }


def test_heuristic_baseline_predictions(spark):
    rows = [
        (1, 1.0, 1, 1),
        (2, 24.0, 0, 0),
        (3, 3.0, 0, 1),
        (4, 18.0, 1, 0),
        (5, 2.0, 1, 1),
        (6, None, 1, 0),
    ]
    customers = spark.createDataFrame(
        rows, "customer_id bigint, tenure double, complain bigint, churn bigint"
    )
    actual = evaluation.evaluate_heuristic(customers).toPandas()
    assert actual.predicted_churn.tolist() == [1, 0, 0, 0, 1, 0]
    assert (actual.prediction_correct.sum(), actual.churner_found.sum()) == (5, 2)


def test_majority_baseline_predicts_no_churn_on_tie():
    assert [ClassBalance(non_churners, 5).majority for non_churners in (4, 5, 6)] == [
        1,
        0,
        0,
    ]


def test_metrics_are_computed_from_confusion_matrix(spark):
    rows = [(820, 116, 27, 163, 1126), (936, 0, 190, 0, 1126)]
    counts = spark.createDataFrame(rows, ["tn", "fp", "fn", "tp", "total"])
    model_metrics, baseline_metrics = (
        row[5:] for row in evaluation.with_metrics(counts).collect()
    )
    assert model_metrics == pytest.approx((279, 0.873002, 0.584229, 0.857895), abs=1e-6)
    assert baseline_metrics == pytest.approx((0, 0.831261, 0, 0), abs=1e-6)
