"""Training, scoring and persistence for the class-balanced churn classifiers."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    ProbabilisticClassificationModel,
    ProbabilisticClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.domain import CHURN, CUSTOMER_ID
from churnforge.functions.values import flag
from churnforge.ml.baselines import ClassBalance
from churnforge.ml.features import FEATURES, with_derived_features
from churnforge.ml.forest import count_values, fit_random_forest
from churnforge.ml.preprocessing import Preprocessor, get_numeric_features
from churnforge.ml.split import SEED
from churnforge.ml.trees import (
    MAX_DEPTH,
    PackedFeatureLayout,
    PackedForest,
    predict_forest_probability,
    write_mllib_forest,
)
from churnforge.operators.quantiles import Histogram
from churnforge.runtime import limits
from churnforge.runtime.parallel import run_concurrently
from churnforge.runtime.scratch import cached, checkpoint
from churnforge.sources.runs import Run

LOGISTIC = "logistic_regression"
TREE = "decision_tree"
FOREST = "random_forest"
_MODEL_CLASSES = {
    LOGISTIC: LogisticRegressionModel,
    TREE: DecisionTreeClassificationModel,
    FOREST: RandomForestClassificationModel,
}
MODEL_NAMES = tuple(_MODEL_CLASSES)

CHURN_THRESHOLD = 0.5

_ROWS_PER_TRAINING_TASK = 250_000
_MIN_TRAINING_TASKS = 8
# Similar customers take the same branches, so sorting them together makes tree training a third faster. The id
# is the tiebreaker that makes the order deterministic.
_TRAINING_ORDER = (
    "tenure",
    "complain",
    "prefered_order_cat",
    "day_since_last_order",
    CUSTOMER_ID,
)
# Declaring the label as binary saves MLlib a scan to infer the number of classes.
_BINARY_LABEL = {"ml_attr": {"type": "nominal", "num_vals": 2}}

MODEL_FOLDER = "model"
CLASSIFIER = "model/classifier"
METADATA = "model/metadata.json"


@dataclass(frozen=True)
class ChurnModel:
    """A classifier bundled with its preprocessor, so it can score customer rows directly."""

    name: str
    preprocessor: Preprocessor
    classifier: ProbabilisticClassificationModel
    seed: int = SEED
    packed: PackedForest | None = None

    def score(self, customers: DataFrame) -> DataFrame:
        """Add `churn_probability` and `predicted_churn`. Rows with nulls or unseen categories are still scored."""
        if self.packed:
            feature_cols = self.preprocessor.cells()
            layout = PackedFeatureLayout(
                [
                    index >= len(self.preprocessor.scalers)
                    for index in range(len(feature_cols))
                ]
            )
            scored_df, probability = predict_forest_probability(
                self.packed, with_derived_features(customers), feature_cols, layout
            )
        else:
            scored_df = self.classifier.transform(
                with_features(customers, self.preprocessor)
            )
            probability = vector_to_array("probability")[1]
        prediction = flag(F.col("churn_probability") > CHURN_THRESHOLD)
        result_df = scored_df.select(
            *customers.columns, probability.alias("churn_probability")
        )
        return result_df.withColumn("predicted_churn", prediction)

    def save(self, run: Run, test_rows: int) -> None:
        """Save the classifier, preprocessor and metadata to the run's `model` directory."""
        self.classifier.save(run.path(CLASSIFIER))
        self.preprocessor.save(run.within(MODEL_FOLDER))
        metadata = {
            "selected_model": self.name,
            "random_state": self.seed,
            "test_rows": test_rows,
        }
        run.write_document(METADATA, {**metadata, "feature_columns": FEATURES})

    @classmethod
    def load(cls, run: Run) -> "ChurnModel":
        metadata = read_model_metadata(run)
        name = metadata["selected_model"]
        seed = metadata["random_state"]
        return cls.of_stored(
            run.spark,
            run.path(CLASSIFIER),
            name,
            Preprocessor.load(run.within(MODEL_FOLDER)),
            seed,
        )

    @classmethod
    def of_stored(
        cls,
        spark: SparkSession,
        path: str,
        name: str,
        preprocessor: Preprocessor,
        seed: int,
    ) -> "ChurnModel":
        """Build a model from the classifier saved at `path` in MLlib format."""
        classifier = _MODEL_CLASSES[name].load(path)
        can_pack = (
            name == FOREST
            and not preprocessor.vocabulary
            and classifier.getMaxDepth() <= MAX_DEPTH
        )
        return cls(
            name,
            preprocessor,
            classifier,
            seed,
            PackedForest.read(spark, path) if can_pack else None,
        )


def read_model_metadata(run: Run) -> dict:
    return run.read_document(METADATA)


def with_features(customers: DataFrame, preprocessor: Preprocessor) -> DataFrame:
    """Add each customer's preprocessed feature vector as the `features` column."""
    return preprocessor.with_vector(with_derived_features(customers), "features")


def fit_preprocessor(train_df: DataFrame) -> Preprocessor:
    return Preprocessor.fit(with_derived_features(train_df), FEATURES)


def _fit_preprocessor_with_value_counts(
    train_df: DataFrame,
) -> tuple[Preprocessor, DataFrame]:
    """Return the fitted preprocessor and `count_values` for the scaled numeric features, scanning those only once."""
    customers = with_derived_features(train_df)
    numeric_cols = get_numeric_features(customers, FEATURES)
    feature_index = F.col("place")
    value_counts = checkpoint(count_values(customers, numeric_cols))
    frequencies_df = value_counts.select(
        F.lit(numeric_cols)[feature_index], "value", F.expr("stayers + churners")
    )
    preprocessor = Preprocessor.fit(
        customers, FEATURES, Histogram.of_frequencies(frequencies_df, numeric_cols)
    )
    scaled_values = F.array(
        *(replace(scaler, feature="value").scaled() for scaler in preprocessor.scalers)
    )
    return preprocessor, value_counts.withColumn("value", scaled_values[feature_index])


def validate_model_name(name: str) -> None:
    if name not in MODEL_NAMES:
        raise ValueError(
            f"the model must be one of {', '.join(MODEL_NAMES)}, not {name!r}"
        )


def train_models(
    train_df: DataFrame,
    balance: ClassBalance,
    model_names: Sequence[str] = MODEL_NAMES,
    seed: int = SEED,
) -> dict[str, ChurnModel]:
    """Train the named classifiers with a shared preprocessor. The same input yields the same trees on any cluster."""
    for name in model_names:
        validate_model_name(name)
    if balance.rows == 0:
        raise ValueError("there are no labelled customers to train on")

    spark = train_df.sparkSession
    has_large_forest = (
        FOREST in model_names and balance.rows > limits.get_max_mllib_forest_rows(spark)
    )
    preprocessor, value_counts = (
        _fit_preprocessor_with_value_counts(train_df)
        if has_large_forest
        else (fit_preprocessor(train_df), None)
    )
    estimators = {
        name: _build_estimator(name, balance.rows, seed) for name in model_names
    }
    models = {}
    # A sparse feature matrix is too wide to store with one byte per feature.
    if has_large_forest and not preprocessor.vocabulary:
        estimator = estimators.pop(FOREST)
        matrix = with_derived_features(train_df).select(
            CUSTOMER_ID, CHURN, *preprocessor.cells()
        )
        path = write_mllib_forest(
            spark,
            fit_random_forest(matrix, balance, estimator, value_counts),
            preprocessor.width,
            estimator,
        )
        models[FOREST] = ChurnModel.of_stored(spark, path, FOREST, preprocessor, seed)
    if estimators:
        classifiers = _fit_estimators(train_df, balance, preprocessor, estimators)
        models |= {
            name: ChurnModel(name, preprocessor, classifier, seed)
            for name, classifier in classifiers.items()
        }
    return {name: models[name] for name in model_names}


def _fit_estimators(
    train_df: DataFrame,
    balance: ClassBalance,
    preprocessor: Preprocessor,
    estimators: dict[str, ProbabilisticClassifier],
) -> dict[str, ProbabilisticClassificationModel]:
    """Fit the MLlib estimators on a shared, cached feature matrix.

    MLlib's sampling depends on partition and row position. Rows are therefore hash-partitioned by id, with a partition
    count derived only from the row count, and sorted within partitions. The same input then yields the same trees on
    any cluster, even after executor loss.

    Each estimator caches its own copy of the data and reads it on every iteration. For large datasets, estimators run
    sequentially and the matrix stays on disk, so only one copy occupies memory. For small ones, they run concurrently.
    """
    num_partitions = max(
        _MIN_TRAINING_TASKS, math.ceil(balance.rows / _ROWS_PER_TRAINING_TASK)
    )
    is_large = num_partitions > _MIN_TRAINING_TASKS
    partitioned_df = train_df.repartition(
        num_partitions, CUSTOMER_ID
    ).sortWithinPartitions(*_TRAINING_ORDER)
    label = F.col(CHURN).cast("double").alias("label", metadata=_BINARY_LABEL)
    features_df = with_features(balance.weigh(partitioned_df), preprocessor).select(
        label, "weight", "features"
    )
    # Spark compresses vectors only in a serialized cache. Using one leaves memory for the estimators' own copies.
    with cached(
        features_df,
        StorageLevel.DISK_ONLY if is_large else StorageLevel.MEMORY_AND_DISK,
    ) as matrix:
        matrix.count()
        fit_fns = [partial(estimator.fit, matrix) for estimator in estimators.values()]
        classifiers = (
            [fit() for fit in fit_fns]
            if is_large
            else run_concurrently(train_df.sparkSession, fit_fns)
        )
        return dict(zip(estimators, classifiers))


def _build_estimator(name: str, rows: int, seed: int) -> ProbabilisticClassifier:
    if name == LOGISTIC:
        # MLlib averages the loss over the sample weights, which sum to `rows`. This regParam is therefore equivalent
        # to adding an L2 penalty of 0.5 * ||w||^2, on unstandardized coefficients, to the summed loss.
        return LogisticRegression(
            weightCol="weight",
            maxIter=1000,
            tol=1e-4,
            regParam=1 / rows,
            standardization=False,
        )
    if name == TREE:
        return DecisionTreeClassifier(
            weightCol="weight",
            maxDepth=5,
            minInstancesPerNode=20,
            maxBins=128,
            seed=seed,
        )
    return RandomForestClassifier(
        weightCol="weight",
        numTrees=100,
        maxDepth=8,
        minInstancesPerNode=10,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )
