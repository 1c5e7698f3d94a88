"""Config-driven cleaning: deduplicate rows, impute nulls, standardize values, and log every change."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.labels import replace_values
from churnforge.functions.values import column, total
from churnforge.operators.duplicates import OCCURRENCE_COUNT
from churnforge.operators.quantiles import Histogram, column_medians
from churnforge.operators.reshape import aggregate_to_rows
from churnforge.runtime.scratch import materialize

Synonyms = Mapping[str, Mapping[str, str]]

_DEDUPLICATION_RULE = "keep one of the rows that are equal in every column"
_IMPUTATION_RULE = "fill gaps with the column's median"


@dataclass(frozen=True)
class CleaningConfig:
    """Cleaning steps, listed in the order they are applied. Medians are computed after deduplication."""

    drop_copies: bool = False
    median_columns: Sequence[str] = ()
    synonyms: Synonyms = field(default_factory=dict)
    label_columns: Sequence[str] = ()


def fill_nulls(df: DataFrame, fill_values: Mapping[str, object]) -> DataFrame:
    """Replace nulls in each given column with a constant or an expression."""
    return df.withColumns(
        {
            name: F.coalesce(column(name), F.lit(value))
            for name, value in fill_values.items()
        }
    )


def fill_with_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in each given column with its exact median. All-null columns stay null."""
    return fill_nulls(df, column_medians(df, columns))


def fill_with_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Impute nulls in each given column with its mean. The means are computed only if an imputed column is read."""
    means = df.agg(F.array(*(F.avg(column(name)) for name in columns))).scalar()
    return fill_nulls(df, {name: means[index] for index, name in enumerate(columns)})


def replace_synonyms(df: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Replace values that exactly match a synonym with the canonical value, skipping columns not in `df`."""
    return df.withColumns(
        {
            name: replace_values(column(name), mapping)
            for name, mapping in synonyms.items()
            if name in df.columns
        }
    )


def synonym_matches(synonyms: Synonyms) -> dict[str, Column]:
    """Return a predicate per column that is true where the value is one of that column's synonyms."""
    return {name: column(name).isin(*mapping) for name, mapping in synonyms.items()}


def repair(
    df: DataFrame, config: CleaningConfig, medians: Mapping[str, float] | None = None
) -> DataFrame:
    """Apply the cleaning steps that follow deduplication, skipping configured columns not in `df`.

    Pass precomputed `medians` to save a pass over the data.
    """
    if medians is None:
        medians = column_medians(
            df, [name for name in config.median_columns if name in df.columns]
        )
    imputed_df = fill_nulls(df, medians)
    label_casts = {
        name: column(name).cast("bigint")
        for name in config.label_columns
        if name in df.columns
    }
    return replace_synonyms(imputed_df, config.synonyms).withColumns(label_casts)


def clean(
    df: DataFrame, config: CleaningConfig, keep: Sequence[str] = ("*",)
) -> DataFrame:
    """Apply all cleaning steps. Deduplication compares entire rows, but only the `keep` columns are returned.

    The deduplicated rows are materialized because both the median computation and the result read them.
    """
    selected_df = (
        materialize(df.distinct().select(*keep), "distinct-rows")
        if config.drop_copies
        else df.select(*keep)
    )
    return repair(selected_df, config)


def build_cleaned_histogram(
    df: DataFrame, config: CleaningConfig, columns: Sequence[str]
) -> Histogram:
    """Build the post-cleaning histogram of the given numeric columns without building the cleaned table."""
    histogram = Histogram.of_columns(
        df.distinct() if config.drop_copies else df, columns
    )
    return histogram.filled(histogram.only(config.median_columns).medians())


def cleaning_log(occurrences_df: DataFrame, config: CleaningConfig) -> DataFrame:
    """Report the effect of each cleaning step, in one pass over the output of `duplicates.count_row_occurrences`.

    Columns: `step_number, action, column_name, rule, rows_before, rows_after, rows_affected`.
    """
    weight = F.lit(1) if config.drop_copies else F.col(OCCURRENCE_COUNT)
    input_count = total(OCCURRENCE_COUNT)
    output_count = total(weight)

    def build_entry(
        action: str,
        name: str | None,
        rule: str,
        affected: Column,
        before: Column = output_count,
    ) -> dict[str, object]:
        counts = {
            "rows_before": before,
            "rows_after": output_count,
            "rows_affected": affected,
        }
        return {"action": action, "column_name": name, "rule": rule, **counts}

    entries = []
    if config.drop_copies:
        entries.append(
            build_entry(
                "drop_duplicates",
                None,
                _DEDUPLICATION_RULE,
                input_count - output_count,
                before=input_count,
            )
        )
    for name in config.median_columns:
        entries.append(
            build_entry(
                "fill_median",
                name,
                _IMPUTATION_RULE,
                total(F.when(column(name).isNull(), weight)),
            )
        )
    for name, is_synonym in synonym_matches(config.synonyms).items():
        rule = "; ".join(
            f"{synonym} becomes {canonical}"
            for synonym, canonical in config.synonyms[name].items()
        )
        entries.append(
            build_entry("standardize", name, rule, total(F.when(is_synonym, weight)))
        )
    if config.label_columns:
        entries.append(
            build_entry(
                "cast_labels",
                None,
                f"store {' and '.join(config.label_columns)} as integers",
                F.expr("0L"),
            )
        )
    numbered_entries = (
        {"step_number": F.expr(f"{number}L"), **entry}
        for number, entry in enumerate(entries, 1)
    )
    return aggregate_to_rows(occurrences_df, numbered_entries)
