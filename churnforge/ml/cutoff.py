"""Churn probability threshold selection for retention campaigns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.values import null_as_false, ratio_or_zero, total
from churnforge.operators.ordering import descending, with_running_totals
from churnforge.runtime.scratch import checkpoint

PROBABILITY = "churn_probability"


def precision_recall_table(predictions: DataFrame, recall_target: float) -> DataFrame:
    """Compute precision and recall using each distinct probability as an inclusive threshold.

    The metric columns are `contacted, tp, fp, fn, precision, churn_recall`. The cutoff, marked by `is_cutoff`, is the
    highest threshold whose recall exceeds the target, and rows at or above it are `selected`. There is no cutoff
    if there are no churners.
    """
    if not 0 <= recall_target < 1:
        raise ValueError(
            f"the recall target is at least 0 and below 1, not {recall_target}"
        )
    count_exprs = F.count("*").alias("customers"), F.count_if(
        F.col("actual_churn") == 1
    ).alias("churners")
    counts = checkpoint(predictions.groupBy(PROBABILITY).agg(*count_exprs))
    total_churners = F.lit(counts.agg(total("churners")).first()[0])
    contacted, tp = F.col("contacted"), F.col("tp")
    cumulative_counts = with_running_totals(
        counts, [descending(PROBABILITY)], {"contacted": "customers", "tp": "churners"}
    )
    metrics = checkpoint(
        cumulative_counts.select(
            PROBABILITY,
            contacted,
            tp,
            (contacted - tp).alias("fp"),
            (total_churners - tp).alias("fn"),
            ratio_or_zero(tp, contacted).alias("precision"),
            ratio_or_zero(tp, total_churners).alias("churn_recall"),
        )
    )
    cutoff = (
        metrics.filter(F.col("churn_recall") > recall_target)
        .agg(F.max(PROBABILITY))
        .first()[0]
    )
    probability = F.col(PROBABILITY)
    return metrics.withColumns(
        {
            "selected": null_as_false(probability >= cutoff),
            "is_cutoff": null_as_false(probability == cutoff),
        }
    )


def selected_customers(predictions: DataFrame, metrics: DataFrame) -> DataFrame:
    """Return predictions at or above the cutoff from `precision_recall_table`; empty if there is no cutoff."""
    cutoff = metrics.filter("is_cutoff").agg(F.max(PROBABILITY)).first()[0]
    return predictions.filter(F.col(PROBABILITY) >= cutoff)
