"""Model training and evaluation on a single train/test split."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.functions.values import null_as_false
from churnforge.ml import evaluation
from churnforge.ml.baselines import BASELINE, ClassBalance
from churnforge.ml.evaluation import OUTCOMES
from churnforge.ml.models import (
    MODEL_NAMES,
    ChurnModel,
    read_model_metadata,
    train_models,
)
from churnforge.ml.split import (
    SEED,
    SPLIT,
    stratified_split_with_counts,
    get_test_rows,
    get_train_rows,
)
from churnforge.operators.aggregation import Measure, summarize
from churnforge.operators.checks import ChecksFailed
from churnforge.operators.ordering import SORT_ORDER
from churnforge.operators.reshape import create_literal_df
from churnforge.runtime.parallel import repartition_small_scan
from churnforge.runtime.scratch import materialize
from churnforge.runtime.session import CODEGEN_LIMIT_SETTINGS, session_defaults
from churnforge.sources.runs import Run

_PROBABILITY_TOLERANCE = 1e-9
_SCORES = ("churn_probability", "predicted_churn")


@dataclass(frozen=True)
class Experiment:
    """Customers with their `split`, models fitted on the training set only, and the train and test set sizes."""

    customers: DataFrame
    models: dict[str, ChurnModel]
    train_balance: ClassBalance
    test_rows: int

    @classmethod
    def train(
        cls,
        customers: DataFrame,
        model_names: Sequence[str] = MODEL_NAMES,
        seed: int = SEED,
    ) -> "Experiment":
        split = stratified_split_with_counts(customers, seed=seed)
        balance = ClassBalance(split.train_sizes[0], split.train_sizes[1])
        models = train_models(get_train_rows(split.rows), balance, model_names, seed)
        return cls(split.rows, models, balance, split.test_sizes.total())

    def _score_test_rows(self, model_names: Iterable[str]) -> DataFrame:
        """Score the test set, adding a struct column of scores named after each model."""
        scored = repartition_small_scan(get_test_rows(self.customers))
        for name in model_names:
            scored = (
                self.models[name]
                .score(scored)
                .withColumn(name, F.struct(*_SCORES))
                .drop(*_SCORES)
            )
        return scored

    @cached_property
    def _scored_test_rows(self) -> DataFrame:
        """The test set scored by every model, materialized once and reused."""
        with session_defaults(self.customers.sparkSession, CODEGEN_LIMIT_SETTINGS):
            return materialize(self._score_test_rows(self.models), "scored-test-rows")

    def predictions(self, name: str) -> DataFrame:
        """Return a model's predictions for all customers, with their split."""
        return evaluation.format_predictions(
            self.models[name].score(repartition_small_scan(self.customers)), [SPLIT]
        )

    def held_out_predictions(self, name: str) -> DataFrame:
        """Return a model's materialized test set predictions."""
        return evaluation.format_predictions(
            self._scored_test_rows.select("*", f"{name}.*")
        )

    def _outcomes(self) -> DataFrame:
        """Return the test set predictions of the baseline and every model in long format."""
        labels_by_model = {BASELINE: self.train_balance.majority}
        labels_by_model |= {
            name: F.col(name)["predicted_churn"] for name in self.models
        }
        return evaluation.unpivot_predictions(
            domain.with_stage(self._scored_test_rows), labels_by_model, ["stage"]
        )

    def comparison(self) -> DataFrame:
        """Compute metrics for the baseline and every model on the same test set."""
        metrics = evaluation.with_metrics(
            evaluation.confusion_counts(self._outcomes(), ["model"])
        )
        return metrics.select(
            "model",
            F.array_position(F.lit([BASELINE, *self.models]), F.col("model")).alias(
                SORT_ORDER
            ),
            "accuracy",
            "precision",
            "churn_recall",
            "predicted_churn_count",
            *OUTCOMES,
            F.col("total").alias("test_rows"),
            F.expr("fn + tp AS test_churners"),
        )

    def errors_by_stage(self) -> DataFrame:
        """Compute confusion counts and metrics per model and lifecycle stage, including stages with no test rows."""
        stages = summarize(
            domain.with_stage(self.customers),
            ["stage"],
            [Measure("users", "*", "rows")],
        )
        model_stages = stages.withColumn(
            "model", F.explode(F.lit([BASELINE, *self.models]))
        )
        # Safe to broadcast: at most one row per model and stage.
        counts = F.broadcast(
            evaluation.confusion_counts(self._outcomes(), ["model", "stage"])
        )
        metrics = evaluation.with_metrics(
            model_stages.join(counts, ["model", "stage"], "left").fillna(0)
        )
        test_rows = F.col("total").alias("test_rows")
        return metrics.select(
            "model", "stage", "users", test_rows, *OUTCOMES, "precision", "churn_recall"
        )

    def save(self, name: str, run: Run) -> None:
        self.models[name].save(run, self.test_rows)

    def save_verified(self, name: str, run: Run) -> DataFrame:
        """Save and reload a model, raising `ChecksFailed` if its test set scores differ from the original's.

        Returns one row with the saved metadata and the comparison counts.
        """
        self.save(name, run)
        expected = F.col(name)
        abs_diff = F.abs(F.col("churn_probability") - expected["churn_probability"])
        scores_match = null_as_false(
            (abs_diff <= _PROBABILITY_TOLERANCE)
            & (F.col("predicted_churn") == expected["predicted_churn"])
        )
        # Reuse cached scores if present. Otherwise score with both copies in one pass, without materializing.
        is_cached = "_scored_test_rows" in vars(self)
        rescored = ChurnModel.load(run).score(
            self._scored_test_rows if is_cached else self._score_test_rows([name])
        )
        with session_defaults(run.spark, CODEGEN_LIMIT_SETTINGS):
            row_count, mismatch_count, at_risk_count = rescored.agg(
                F.count("*"), F.count_if(~scores_match), F.sum("predicted_churn")
            ).first()
        if mismatch_count:
            raise ChecksFailed("the saved model", {"mismatches": mismatch_count})

        metadata = read_model_metadata(run)
        metadata_values = (
            metadata["selected_model"],
            metadata["random_state"],
            metadata["test_rows"],
        )
        return create_literal_df(
            run.spark,
            [
                (
                    *metadata_values,
                    ",".join(metadata["feature_columns"]),
                    row_count,
                    mismatch_count,
                    at_risk_count,
                )
            ],
            "selected_model string, random_state bigint, test_rows bigint, feature_columns string, "
            "compared_rows bigint, mismatches bigint, predicted_churn_count bigint",
        )
