"""Queries for feature preparation and churn model training, evaluation and scoring. Each trains the models it needs."""

from pyspark.sql import DataFrame, SparkSession

from churnforge.domain import CHURN, CUSTOMER_ID, SYNONYMS
from churnforge.jobs import modelling as jobs
from churnforge.jobs.features import build_matrix, learn_preprocessing, prepare_features
from churnforge.jobs.model_audit import audit_model_run
from churnforge.jobs.workflow import run_workflow
from churnforge.ml import evaluation, explain, features, models, split
from churnforge.ml.baselines import ClassBalance
from churnforge.ml.drift import feature_drift
from churnforge.ml.experiment import Experiment
from churnforge.ml.models import FOREST, LOGISTIC, TREE
from churnforge.operators.cleaning import replace_synonyms
from churnforge.runtime.scratch import new_scratch_path
from churnforge.sources.runs import Run, publish, require_current_run
from churnforge.sources.tables import load, table_path

_SNAPSHOT = "customer_snapshot"
_RAW = "raw_customers"


def _train_experiment(spark: SparkSession, data_dir: str, name: str) -> Experiment:
    return Experiment.train(load(spark, data_dir, _SNAPSHOT), [name])


def saved_forest(spark: SparkSession, data_dir: str) -> Run:
    """Train a random forest on the snapshot's training split, save it and return the published run."""
    experiment = _train_experiment(spark, data_dir, FOREST)
    with publish(spark, new_scratch_path(spark, "forest")) as run:
        experiment.save(FOREST, run)
    return run


def feature_preparation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run feature preparation and return size, churn and baseline metrics for the train and test splits."""
    return prepare_features(
        load(spark, data_dir, _SNAPSHOT), new_scratch_path(spark, "features")
    )


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to the train or test split, stratified by churn label."""
    return split.stratified_split(
        load(spark, data_dir, _SNAPSHOT).select(CUSTOMER_ID, CHURN)
    )


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the preprocessor on the full snapshot, save it and return the fitted parameters."""
    preprocessor = learn_preprocessing(
        load(spark, data_dir, _SNAPSHOT), new_scratch_path(spark, "preprocessing")
    )
    return preprocessor.describe(spark)


def model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature matrix for the train and test splits and return it in compact form."""
    return build_matrix(
        load(spark, data_dir, _SNAPSHOT), new_scratch_path(spark, "matrix")
    )


def encode_new_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the update feed as a compact feature matrix, using a preprocessor fitted on the snapshot."""
    preprocessor = models.fit_preprocessor(load(spark, data_dir, _SNAPSHOT))
    updates = features.update_features(load(spark, data_dir, "customer_updates"))
    return preprocessor.compact_matrix(updates, ["update_id"])


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced class weight for each customer in the snapshot."""
    labels = load(spark, data_dir, _SNAPSHOT).select(CUSTOMER_ID, CHURN)
    return ClassBalance.of(labels).weigh(labels)


def rule_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heuristic churn prediction for each customer."""
    return evaluation.evaluate_heuristic(load(spark, data_dir, _SNAPSHOT))


def rule_and_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the heuristic and the baseline fitted on the snapshot against the raw customer table."""
    return evaluation.evaluate_baselines(
        load(spark, data_dir, _SNAPSHOT), load(spark, data_dir, _RAW)
    )


def logistic_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability with logistic regression."""
    return _train_experiment(spark, data_dir, LOGISTIC).predictions(LOGISTIC)


def tree_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability with a decision tree."""
    return _train_experiment(spark, data_dir, TREE).predictions(TREE)


def forest_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's churn probability with a random forest."""
    return _train_experiment(spark, data_dir, FOREST).predictions(FOREST)


def model_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the models, publish the random forest and return the comparison."""
    return jobs.compare_models(
        load(spark, data_dir, _SNAPSHOT), new_scratch_path(spark, "model-comparison")
    )


def model_errors_by_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's false negatives and false positives by lifecycle stage."""
    return Experiment.train(load(spark, data_dir, _SNAPSHOT)).errors_by_stage()


def high_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test customers that the random forest predicts will churn, highest probability first."""
    return jobs.list_high_risk(
        load(spark, data_dir, _SNAPSHOT), new_scratch_path(spark, "high-risk")
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the feature matrix columns by random forest feature importance."""
    return jobs.rank_features(
        load(spark, data_dir, _SNAPSHOT), new_scratch_path(spark, "feature-importance")
    )


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients of a logistic regression fitted on the full snapshot."""
    snapshot = load(spark, data_dir, _SNAPSHOT)
    model = models.train_models(snapshot, ClassBalance.of(snapshot), [LOGISTIC])[
        LOGISTIC
    ]
    return explain.logistic_coefficients(model, snapshot)


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the random forest, and return its metadata and the round-trip verification result."""
    experiment = _train_experiment(spark, data_dir, FOREST)
    with publish(spark, new_scratch_path(spark, "forest")) as run:
        return experiment.save_verified(FOREST, run)


def score_raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each distinct row of the raw customer table with the saved random forest."""
    model_run = saved_forest(spark, data_dir)
    return jobs.score_customers(
        load(spark, data_dir, _RAW), model_run, new_scratch_path(spark, "scores")
    )


def model_output_audit_job(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Compare the models, then audit the published files. With `strict`, raise if any check fails."""
    snapshot = load(spark, data_dir, _SNAPSHOT)
    location = new_scratch_path(spark, "model-comparison")
    jobs.compare_models(snapshot, location)
    return audit_model_run(
        require_current_run(spark, location),
        snapshot.count(),
        new_scratch_path(spark, "audit"),
        strict,
    )


def retention_cutoff_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cumulative metrics for test customers ranked by risk, flagging whom to contact for recall above 0.8."""
    predictions = _train_experiment(spark, data_dir, FOREST).held_out_predictions(
        FOREST
    )
    return jobs.select_threshold(predictions, new_scratch_path(spark, "cutoff"))


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the snapshot and the raw customer table."""
    new_customers = replace_synonyms(load(spark, data_dir, _RAW).distinct(), SYNONYMS)
    feature_dfs = map(
        features.with_derived_features,
        (load(spark, data_dir, _SNAPSHOT), new_customers),
    )
    return feature_drift(*feature_dfs, features.FEATURES)


def churn_workflow_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow on the raw customer table and return churn and predicted risk by lifecycle stage."""
    return run_workflow(
        spark, table_path(data_dir, _RAW), new_scratch_path(spark, "workflow")
    )
