"""Mix data sources according to target weights, measured in words.

Each source gets a word budget, which is filled with full epochs first. For the remainder, the source's documents
are ordered pseudo-randomly by hash, and prefix sums of their sizes locate the word at which the budget is reached.
Only this cutoff, one row per source, is joined back to the documents.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.functions.values import column, total
from churnforge.llm.documents import document_key, with_struct_fields, word_count
from churnforge.llm.prefix_sums import prefix_sums
from churnforge.operators.joins import join_lookup
from churnforge.operators.ordering import number_report_rows
from churnforge.operators.reshape import create_literal_df
from churnforge.operators.selection import unique_column_name
from churnforge.runtime.scratch import checkpoint

# A transform that adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]


def fixed_weights(weights: Mapping[str | None, float]) -> Weights:
    """Return a transform that assigns the given weights by source name, and 0 to all other sources."""
    _validate_weights(list(weights.values()))

    def assign_weights(sources: DataFrame) -> DataFrame:
        weights_df = create_literal_df(
            sources.sparkSession, weights.items(), "source string, weight double"
        )
        return join_lookup(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )

    return assign_weights


def cyclic_weights(*weights: float) -> Weights:
    """Return a transform that assigns the weights round-robin to sources in code point order, nulls last."""
    _validate_weights(list(weights))

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_index = ((F.col("place") - 1) % len(weights)).cast("int")
        numbered = number_report_rows(sources, ["source"], name="place")
        return numbered.withColumn(
            "weight", F.lit([float(weight) for weight in weights])[weight_index]
        ).drop("place")

    return assign_weights


def _validate_weights(weights: list[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(
            "give at least one weight, and only finite ones that are not negative"
        )


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each document's `size`, its source's `source_size` and `target`, and its sampled word count (`taken`).

    The total budget, `share` times the corpus word count, is split across sources by weight. Each target is capped
    at `max_epochs` times the source size; the excess is redistributed by weight while any source with a positive
    weight is below its cap. The words sampled from a source sum to its rounded target, so one of its documents may
    be truncated. The result is deterministic for a given seed, regardless of input partitioning.

    A null source is treated as a separate source. Null and blank texts have size 0 and are never sampled. Rows with
    the same source, id and text are treated identically: if the cutoff falls on them, the remaining budget is split
    evenly between them, rounded down. Empty input produces empty output.
    """
    plan_col = unique_column_name("plan", docs)
    return with_struct_fields(
        _with_plan(docs, plan_col, weights, share, max_epochs, seed), F.col(plan_col)
    ).drop(plan_col)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the corpus planned by `plan_mix`, with the columns of `docs` and a row each time a document is sampled.

    The row that exhausts a source's budget has its text truncated after the last sampled word.
    """
    plan_col = unique_column_name("plan", docs)
    epoch_col = unique_column_name("epoch", docs)
    size = F.col(plan_col)["size"]
    sampled_words = F.col(plan_col)["taken"]
    epochs = F.when(
        sampled_words > 0, F.sequence(F.lit(0), F.ceil(sampled_words / size) - 1)
    )
    exploded = _with_plan(docs, plan_col, weights, share, max_epochs, seed).withColumn(
        epoch_col, F.explode(epochs)
    )
    remaining_words = sampled_words - F.col(epoch_col) * size
    text_prefix = F.array_join(
        F.slice(F.split("text", r"(?<=\S)(?=\s)"), 1, remaining_words.cast("int")), ""
    )
    truncated = exploded.withColumn(
        "text", F.when(remaining_words < size, text_prefix).otherwise(F.col("text"))
    )
    return truncated.select(*map(column, docs.columns))


def _with_plan(
    docs: DataFrame,
    plan_col: str,
    weights: Weights,
    share: float,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    """Add the `plan_mix` columns to `docs` as the struct column `plan_col`."""
    if share < 0 or max_epochs < 1:
        raise ValueError(
            "the share may not be negative, and at least one epoch must be allowed"
        )
    sort_key = F.xxhash64(F.lit(seed), document_key())
    sized_docs = docs.select(
        F.struct("*").alias("row"),
        "source",
        sort_key.alias("key"),
        word_count(F.col("text")).alias("size"),
    )
    sampling_units = sized_docs.groupBy(F.col("source").alias("group"), "key")
    sampling_units = checkpoint(
        sampling_units.agg(F.sum("size").alias("weight"), F.count("*").alias("copies"))
    )
    sources = sampling_units.groupBy(F.col("group").alias("source")).agg(
        F.sum("weight").alias("source_size")
    )
    cutoffs = _compute_epoch_cutoffs(
        sampling_units,
        _allocate_targets(checkpoint(weights(sources)), share, max_epochs),
    )
    partial_epoch_words = F.expr(
        "CASE WHEN key < cut_key THEN size WHEN key = cut_key THEN least(size, cut_words) ELSE 0 END"
    )
    plan = F.struct(
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + partial_epoch_words).alias("taken"),
    )
    return join_lookup(sized_docs, cutoffs, ["source"]).select(
        "row.*", plan.alias(plan_col)
    )


def _allocate_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's `target` by water-filling: raise the words per unit weight until no new source hits its cap."""
    max_words = F.col("source_size") * float(max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = (F.col("weight") > 0) & (
            F.col("weight") * words_per_weight >= max_words
        )
        total_words, capped_words, uncapped_weight = sources.agg(
            total("source_size"),
            total(F.when(is_capped, max_words)),
            total(F.when(~is_capped, F.col("weight"))),
        ).first()
        next_words_per_weight = (
            (share * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", F.least(max_words, F.col("weight") * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def _compute_epoch_cutoffs(sampling_units: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each source's full `epochs`, and the document key and word offset at which its partial epoch ends."""
    budgets = targets.selectExpr(
        "source",
        "source_size",
        "target",
        "bigint(round(target)) DIV greatest(source_size, 1) AS epochs",
        "bigint(round(target)) % greatest(source_size, 1) AS rest",
    )
    running_totals = join_lookup(
        prefix_sums(sampling_units),
        budgets.selectExpr("source AS group", "rest"),
        ["group"],
    )
    cutoffs = running_totals.filter(
        "before < rest AND rest <= before + weight"
    ).selectExpr(
        "group AS source", "key AS cut_key", "(rest - before) DIV copies AS cut_words"
    )
    return join_lookup(budgets, cutoffs, ["source"], "left")
