"""Feature drift between a model's training data and new customers."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnforge.functions.values import quoted, total
from churnforge.operators.ordering import with_running_totals
from churnforge.operators.reshape import create_literal_df
from churnforge.operators.selection import get_columns_by_type
from churnforge.runtime.scratch import checkpoint

_DATASETS = ("train", "new")


def feature_drift(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute `feature, train_null_share, new_null_share, unseen_rows, distance` in one pass over each dataset.

    A new value is unseen if it is a string absent from the training set or a number outside the training range.
    The distance is exact: Kolmogorov-Smirnov for numeric features and total variation for categorical features.
    It is null if either dataset has no non-null values.
    """
    counts = checkpoint(_value_counts(train_df, new_df, features))
    is_present = F.expr("number IS NOT NULL OR text IS NOT NULL")
    null_counts = {
        dataset: total(F.when(~is_present, F.col(dataset))) for dataset in _DATASETS
    }
    feature_stats = counts.groupBy("feature").agg(
        *(
            (F.sum(dataset) - null_counts[dataset]).alias(f"{dataset}_values")
            for dataset in _DATASETS
        ),
        *(
            F.try_divide(null_counts[dataset], F.sum(dataset)).alias(
                f"{dataset}_null_share"
            )
            for dataset in _DATASETS
        ),
        F.expr("min(if(train > 0, number, NULL)) AS lowest"),
        F.expr("max(if(train > 0, number, NULL)) AS highest"),
    )
    cumulative_counts = with_running_totals(
        counts,
        ["number", "text"],
        {f"{dataset}_so_far": dataset for dataset in _DATASETS},
        ["feature"],
    )
    diff_template = (
        "abs(try_divide(train{0}, train_values) - try_divide(new{0}, new_values))"
    )
    is_seen = "train > 0 OR coalesce(number BETWEEN lowest AND highest, false)"
    return (
        cumulative_counts.join(F.broadcast(feature_stats), "feature")
        .groupBy("feature", "train_null_share", "new_null_share")
        .agg(
            total(F.when(is_present & ~F.expr(is_seen), F.col("new"))).alias(
                "unseen_rows"
            ),
            F.coalesce(
                F.max(
                    F.when(
                        F.isnotnull("number"), F.expr(diff_template.format("_so_far"))
                    )
                ),
                F.sum(F.when(F.isnotnull("text"), F.expr(diff_template.format(""))))
                / 2,
            ).alias("distance"),
        )
    )


def _value_counts(
    train_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Count each `feature, number, text` value per dataset. Every feature gets a row, even if it has no values."""
    string_columns = get_columns_by_type(train_df, StringType)

    def build_feature_struct(name: str) -> Column:
        number, text = (
            ("NULL", quoted(name)) if name in string_columns else (quoted(name), "NULL")
        )
        values = map(F.expr, [f"double({number}) AS number", f"string({text}) AS text"])
        return F.struct(F.lit(name).alias("feature"), *values)

    unpivot_expr = F.inline(F.array(*map(build_feature_struct, features)))
    combined = train_df.select(unpivot_expr, F.lit("train").alias("side")).union(
        new_df.select(unpivot_expr, F.lit("new"))
    )
    placeholders = create_literal_df(
        train_df.sparkSession, zip(features), "feature string"
    )
    grouped = combined.unionByName(placeholders, allowMissingColumns=True).groupBy(
        "feature", "number", "text"
    )
    return grouped.agg(
        *(F.count_if(F.col("side") == dataset).alias(dataset) for dataset in _DATASETS)
    )
