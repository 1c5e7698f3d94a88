"""Detection and removal of duplicate rows and keys. All comparisons are null-safe.

Counts are partially aggregated before the shuffle, so a heavily duplicated row or key does not cause skew.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.values import column, quoted, total
from churnforge.operators.joins import join_lookup

OCCURRENCE_COUNT = "_copies"

# A column conflicts within a group if it has multiple distinct values, or both null and non-null values.
_CONFLICT_TEMPLATE = "min({0}) <> max({0}) OR count({0}) NOT IN (0, count(*))"


def count_row_occurrences(df: DataFrame) -> DataFrame:
    """Return the distinct rows, with the count of each in the `OCCURRENCE_COUNT` column."""
    return df.groupBy(*map(column, df.columns)).agg(
        F.count("*").alias(OCCURRENCE_COUNT)
    )


def drop_resent(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, no matter how late a duplicate arrives.

    Streaming deduplication shuffles every row by key before dropping any. To limit skew, the reading tasks
    first deduplicate within each Arrow batch, which needs neither a shuffle nor state.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def duplicate_key_count(key: str) -> Column:
    """Return an aggregate that counts the rows beyond the first for each key, treating all nulls as one key."""
    return F.expr(
        f"count(*) - count(DISTINCT {quoted(key)}) - least(count_if({quoted(key)} IS NULL), 1)"
    )


def summarize_duplicates(occurrences_df: DataFrame, key: str) -> DataFrame:
    """Summarize `count_row_occurrences` output in one row: `row_count, duplicate_rows, duplicate_ids, id_is_unique`."""
    per_key_df = occurrences_df.groupBy(key).agg(
        F.sum(OCCURRENCE_COUNT).alias("rows"), F.count("*").alias("versions")
    )
    row_count = total("rows")
    return per_key_df.agg(
        row_count.alias("row_count"),
        (row_count - total("versions")).alias("duplicate_rows"),
        (row_count - F.count("*")).alias("duplicate_ids"),
        (row_count == F.count("*")).alias("id_is_unique"),
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys that appear in more than one row, with their `row_count`."""
    key_counts_df = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return key_counts_df.filter("row_count > 1")


def find_key_conflicts(df: DataFrame, key: str) -> DataFrame:
    """Extend `find_duplicate_keys` with each key's distinct row count (`versions`) and `differing_columns`.

    Duplicate keys are found first from the key column alone, so only their rows are compared in full.
    """
    conflict_exprs = [
        F.when(F.expr(_CONFLICT_TEMPLATE.format(quoted(name))), name)
        for name in df.columns
        if name != key
    ]
    versions_df = join_lookup(df, find_duplicate_keys(df, key), [key]).distinct()
    return versions_df.groupBy(key, "row_count").agg(
        F.count("*").alias("versions"),
        F.concat_ws(",", *conflict_exprs).alias("differing_columns"),
    )
