"""Jobs that build the feature matrix from customer data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.ml import evaluation
from churnforge.ml.baselines import BASELINE, ClassBalance
from churnforge.ml.features import (
    feature_schema,
    update_features,
    with_derived_features,
)
from churnforge.ml.models import fit_preprocessor
from churnforge.ml.preprocessing import Preprocessor, check_feature_matrix
from churnforge.ml.split import (
    SEED,
    SPLIT,
    get_test_rows,
    summarize_split,
    stratified_split,
    get_train_rows,
)
from churnforge.operators.aggregation import unpivot_measures
from churnforge.operators.checks import raise_on_failed_checks
from churnforge.reports.audit import validate_for_training
from churnforge.runtime.parallel import run_concurrently
from churnforge.runtime.scratch import checkpoint
from churnforge.sources.runs import Run, publish

_MATRIX_KEYS = (CUSTOMER_ID, CHURN, SPLIT)
_PREVIEW_ROWS = 20
_BASELINE_METRICS = {
    "accuracy": "baseline_accuracy",
    "churn_recall": "baseline_recall",
    "predicted_churn_count": "baseline_predicted",
}
# The split is considered balanced if the train and test churn rates differ by less than this.
_RATE_GAP_LIMIT = 0.01


def learn_preprocessing(train_df: DataFrame, output: str) -> Preprocessor:
    """Fit imputation, scaling and categorical encoding on all rows, and save the preprocessor for `encode_updates`."""
    preprocessor = fit_preprocessor(train_df)
    with publish(train_df.sparkSession, output) as run:
        preprocessor.save(run)
    return preprocessor


def encode_updates(updates: DataFrame, preprocessor_run: Run, output: str) -> DataFrame:
    """Encode incoming rows with the preprocessor saved by an earlier run, and write them to `matrix`."""
    preprocessor = Preprocessor.load(preprocessor_run)
    with publish(updates.sparkSession, output) as run:
        return _write_encoded(
            run, preprocessor, update_features(updates), ["update_id"]
        )


def _write_encoded(
    run: Run, preprocessor: Preprocessor, df: DataFrame, passthrough_cols: Sequence[str]
) -> DataFrame:
    """Write `matrix`. If it is sparse, also write `matrix_columns`, which maps indices to feature names."""
    if preprocessor.vocabulary:
        run.write_table("matrix_columns", preprocessor.columns(run.spark))
    return run.write_table("matrix", preprocessor.matrix(df, passthrough_cols))


def _write_matrix(run: Run, split_df: DataFrame) -> tuple[Preprocessor, DataFrame]:
    """Fit on the training set and write the matrix for all rows. Raise if it is incomplete or has non-finite values."""
    preprocessor = fit_preprocessor(get_train_rows(split_df))
    preprocessor.save(run)
    matrix = _write_encoded(
        run, preprocessor, with_derived_features(split_df), _MATRIX_KEYS
    )
    raise_on_failed_checks(
        check_feature_matrix(matrix, preprocessor, _MATRIX_KEYS), "the model matrix"
    )
    return preprocessor, matrix


def _with_matrix_width(df: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    return df.withColumn("matrix_width", F.lit(preprocessor.width).cast("bigint"))


def build_matrix(snapshot: DataFrame, output: str, seed: int = SEED) -> DataFrame:
    """Split the snapshot and write the full `matrix` with feature names. Return its compact form and `matrix_width`."""
    split_df = stratified_split(snapshot, seed=seed)
    with publish(snapshot.sparkSession, output) as run:
        preprocessor, _ = _write_matrix(run, split_df)
    return _with_matrix_width(
        preprocessor.compact_matrix(with_derived_features(split_df), _MATRIX_KEYS),
        preprocessor,
    )


def _split_report(split_df: DataFrame) -> DataFrame:
    """Return row counts, churn statistics and baseline metrics for the train and test sets."""
    majority_class = ClassBalance.of(get_train_rows(split_df)).majority
    confusion = evaluation.confusion_counts(
        evaluation.unpivot_predictions(split_df, {BASELINE: majority_class}, [SPLIT]),
        [SPLIT],
    )
    baseline = evaluation.with_metrics(confusion).select(SPLIT, *_BASELINE_METRICS)
    return checkpoint(summarize_split(split_df).join(F.broadcast(baseline), SPLIT))


def prepare_features(snapshot: DataFrame, output: str, seed: int = SEED) -> DataFrame:
    """Split the snapshot, fit preprocessing on train, build the matrix and evaluate the majority-class baseline."""
    spark = snapshot.sparkSession
    validate_for_training(snapshot)
    split_df = stratified_split(snapshot, seed=seed)
    with publish(spark, output) as run:
        (preprocessor, matrix), report = run_concurrently(
            spark,
            [lambda: _write_matrix(run, split_df), lambda: _split_report(split_df)],
        )
        gap = F.max("churn_rate") - F.min("churn_rate")
        run.write_reports(
            {
                "feature_schema": feature_schema(snapshot),
                "split_summary": report.select(
                    SPLIT, "row_count", "churn_count", "churn_rate"
                ),
                "split_balance": report.agg(
                    gap.alias("churn_rate_gap"),
                    (gap < _RATE_GAP_LIMIT).alias("balanced"),
                ),
                "matrix_preview": get_train_rows(matrix)
                .orderBy(CUSTOMER_ID)
                .limit(_PREVIEW_ROWS)
                .drop(*_MATRIX_KEYS),
                "baseline_metrics": unpivot_measures(
                    get_test_rows(report).select(*_BASELINE_METRICS)
                ),
            }
        )
    return _with_matrix_width(
        report.withColumnsRenamed(_BASELINE_METRICS), preprocessor
    )
