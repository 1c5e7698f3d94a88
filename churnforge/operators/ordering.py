"""Sorting, row numbering and top-N selection.

DataFrames are unordered, so every operator here takes an explicit ordering. A plain column name sorts ascending;
use `descending(name)` to reverse it. Nulls sort last in both directions, and strings sort by code point.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.values import column, total
from churnforge.operators.joins import join_lookup
from churnforge.operators.selection import resolve_column_names
from churnforge.runtime import limits
from churnforge.runtime.scratch import checkpoint

SortKeys = Sequence[str | Column]

SORT_ORDER = "sort_order"
_RANGE_ID = "_range"
_POSITION_IN_RANGE = "_place"
_BLOCK = "_block"

# Spark buffers a window partition of up to 4,096 rows in a plain array, and allocates a sorter for larger ones.
_BLOCK_ROWS = 2048


def descending(name: str) -> Column:
    return column(name).desc_nulls_last()


def _sort_keys(order: SortKeys) -> list[Column]:
    return [
        column(key).asc_nulls_last() if isinstance(key, str) else key for key in order
    ]


def groups_fit_one_task(materialized_df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether every group of a materialized DataFrame is within the per-task row limit."""
    max_rows = limits.get_max_task_rows(materialized_df.sparkSession)
    return (
        materialized_df.count() <= max_rows
        or materialized_df.groupBy(*keys)
        .count()
        .filter(F.col("count") > max_rows)
        .isEmpty()
    )


def _range_partition_and_sort(df: DataFrame, order: SortKeys) -> DataFrame:
    """Sort rows into range partitions of roughly equal size, adding `_RANGE_ID` and `_POSITION_IN_RANGE`.

    The input partition ID breaks ties, so heavily duplicated rows are spread over several ranges.
    The partition count is fixed because duplicates compress so well that AQE would coalesce those ranges again.
    Spark samples the data to choose range boundaries; the checkpoint ensures every consumer sees the same ones.
    """
    sort_keys = _sort_keys(order)
    num_partitions = limits.get_shuffle_partitions(df.sparkSession)
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(num_partitions, *sort_keys, "_origin")
    sorted_df = partitioned_df.drop("_origin").sortWithinPartitions(*sort_keys)
    return checkpoint(
        sorted_df.withColumns(
            {
                _RANGE_ID: F.spark_partition_id(),
                _POSITION_IN_RANGE: F.monotonically_increasing_id(),
            }
        )
    )


def number_rows(
    df: DataFrame, order: SortKeys, within: Sequence[str] = (), name: str = SORT_ORDER
) -> DataFrame:
    """Add 1-based row numbers to a DataFrame of any size, restarting for each `within` group.

    Each task numbers its own range partition, offset by the group's row count in the preceding ranges.
    """
    sorted_df = _range_partition_and_sort(df, [*within, *order])
    range_stats_df = sorted_df.groupBy(*within, _RANGE_ID).agg(
        F.count("*").alias("_rows"), F.min(_POSITION_IN_RANGE).alias("_first")
    )
    # A group has at most one row of stats per range, which bounds the size of this window.
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(_RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = (
        F.coalesce(F.sum("_rows").over(preceding_window), F.lit(0))
        - F.col("_first")
        + 1
    )
    offsets_df = range_stats_df.select(*within, _RANGE_ID, offset.alias("_shift"))
    # Without groups there is only one offset per range, so the offsets can be broadcast without a size check.
    joined_df = (
        join_lookup(sorted_df, offsets_df, [*within, _RANGE_ID])
        if within
        else sorted_df.join(F.broadcast(offsets_df), _RANGE_ID)
    )
    return joined_df.withColumn(name, F.col(_POSITION_IN_RANGE) + F.col("_shift")).drop(
        _RANGE_ID, _POSITION_IN_RANGE, "_shift"
    )


def with_running_totals(
    df: DataFrame, order: SortKeys, sums: Mapping[str, str], within: Sequence[str] = ()
) -> DataFrame:
    """Add inclusive running totals over groups of any size. `sums` maps each output column to its source column.

    The ordering should have no ties. Each task sums its own range partition and adds the group's totals from
    the preceding ranges.
    """
    sorted_df = _range_partition_and_sort(df, [*within, *order])
    range_totals_df = sorted_df.groupBy(*within, _RANGE_ID).agg(
        *(total(source_col).alias(name) for name, source_col in sums.items())
    )
    preceding_window = (
        Window.partitionBy(*within)
        .orderBy(_RANGE_ID)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.struct(
        *(F.zeroifnull(F.sum(name).over(preceding_window)).alias(name) for name in sums)
    )
    joined_df = join_lookup(
        sorted_df,
        range_totals_df.select(*within, _RANGE_ID, offset.alias("_shift")),
        [*within, _RANGE_ID],
    )
    running_window = (
        Window.partitionBy(*within, _RANGE_ID)
        .orderBy(_POSITION_IN_RANGE)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.col("_shift")[name]
        + F.zeroifnull(F.sum(source_col).over(running_window))
        for name, source_col in sums.items()
    }
    return joined_df.withColumns(totals).drop(_RANGE_ID, _POSITION_IN_RANGE, "_shift")


def with_offset_row(
    df: DataFrame, row_number_col: str, offset: int, columns: Sequence[str], name: str
) -> DataFrame:
    """Add a struct `name` with `columns` from the row at `row_number_col + offset`, or null if there is none.

    Equivalent to `lead` (or `lag` for a negative offset) over unique row numbers, such as those from `number_rows`.
    Rows are shuffled once, in small blocks of consecutive numbers, so no group has to go through a single task.
    A row near a block boundary is also replicated to the block that needs it as an offset row.
    """
    block_size = min(_BLOCK_ROWS, limits.get_max_task_rows(df.sparkSession))
    row_number = F.col(row_number_col)
    primary_block = F.floor(row_number / block_size)
    replica_block = F.floor((row_number - offset) / block_size)
    replicated_df = df.withColumn(
        _BLOCK, F.explode(F.array_distinct(F.array(primary_block, replica_block)))
    )
    offset_window = (
        Window.partitionBy(_BLOCK).orderBy(row_number_col).rangeBetween(offset, offset)
    )
    fields = [F.first(field).over(offset_window).alias(field) for field in columns]
    offset_row = F.when(
        F.first(row_number_col).over(offset_window).isNotNull(), F.struct(*fields)
    )
    return (
        replicated_df.withColumn(name, offset_row)
        .filter(primary_block.eqNullSafe(F.col(_BLOCK)))
        .drop(_BLOCK)
    )


def number_few_rows(
    df: DataFrame, order: SortKeys, within: Sequence[str] = (), name: str = SORT_ORDER
) -> DataFrame:
    """Like `number_rows`, but with one task per group. Use for inputs of bounded size, such as one row per column."""
    window = Window.partitionBy(*within).orderBy(*_sort_keys(order))
    return df.withColumn(name, F.row_number().over(window).cast("bigint"))


def number_report_rows(
    report_df: DataFrame,
    order: SortKeys,
    within: Sequence[str] = (),
    name: str = SORT_ORDER,
) -> DataFrame:
    """Add row numbers to an aggregation result, which is usually small but may be large.

    The report is checkpointed, and its group sizes determine whether `number_few_rows` or `number_rows` is used.
    """
    checkpointed_df = checkpoint(report_df)
    numbering_fn = (
        number_few_rows if groups_fit_one_task(checkpointed_df, within) else number_rows
    )
    return numbering_fn(checkpointed_df, order, within, name)


def get_top_n_rows(
    df: DataFrame,
    order: SortKeys,
    n: int,
    within: Sequence[str] = (),
    name: str = SORT_ORDER,
) -> DataFrame:
    """Return the top `n` rows, overall or per `within` group, with 1-based row numbers.

    Up to the window group limit threshold, Spark limits each input partition to `n` rows per group before the
    shuffle. A larger `n` falls back to range-partitioned numbering.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    numbering_fn = number_few_rows if n <= threshold else number_rows
    return numbering_fn(df, order, within, name).filter(F.col(name) <= n)


def slice_rows(
    df: DataFrame,
    order: SortKeys,
    start: int,
    stop: int,
    columns: Sequence[str | int] | None = None,
    include_stop: bool = False,
) -> DataFrame:
    """Return rows `start` to `stop` in sort order, with a 0-based `row_index` and the selected columns."""
    column_names = df.columns if columns is None else resolve_column_names(df, columns)
    head_df = get_top_n_rows(
        df, order, stop + 1 if include_stop else stop, name="row_index"
    )
    indexed_df = head_df.select(
        (F.col("row_index") - 1).alias("row_index"), *map(column, column_names)
    )
    return indexed_df.filter(F.col("row_index") >= start)


def get_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, as ordered by `version_columns`. Also supports streaming DataFrames.

    This uses an aggregation, so a key with many versions is partially aggregated before the shuffle.
    """
    non_key_columns = [name for name in df.columns if name not in key_columns]
    latest_df = df.groupBy(*key_columns).agg(
        F.max_by(F.struct(*non_key_columns), F.struct(*version_columns)).alias(
            "_latest"
        )
    )
    return latest_df.select(*key_columns, "_latest.*").select(*df.columns)
