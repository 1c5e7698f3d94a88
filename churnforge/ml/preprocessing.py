"""Transform customer columns into a numeric feature matrix, using parameters fitted on a training table.

String features may have any cardinality. With few categories, they are inlined in the query plan and produce a
dense matrix with one named column each. Otherwise they are joined from a vocabulary table and produce a sparse matrix.
"""

import math
from collections import Counter
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from churnforge.functions.values import column, non_finite_cells, quoted, total
from churnforge.operators.checks import Check, run_checks
from churnforge.operators.joins import Lookup
from churnforge.operators.ordering import number_rows
from churnforge.operators.profiling import frequencies
from churnforge.operators.quantiles import MEDIAN, Histogram
from churnforge.operators.reshape import create_literal_df
from churnforge.operators.selection import get_columns_by_type
from churnforge.runtime import limits
from churnforge.runtime.parallel import run_concurrently
from churnforge.runtime.scratch import checkpoint
from churnforge.sources.runs import Run

# Column of a sparse matrix that holds the indices of the active one-hot columns.
ACTIVE_COLUMNS = "active_columns"

_VOCABULARY_JOIN_KEYS = ("_feature", "_category")
_DOCUMENT = "preprocessor.json"
_VOCABULARY = "vocabulary"


@dataclass(frozen=True)
class Scaler:
    """Imputation and standardization parameters for a numeric feature."""

    feature: str
    fill: float
    center: float
    scale: float

    @classmethod
    def from_summary(cls, summary: Row) -> "Scaler":
        """Derive the post-imputation mean and population standard deviation from the pre-imputation moments."""
        if summary["min"] == summary["max"]:
            constant = summary["min"] or 0.0
            return cls(summary.column_name, constant, constant, 1.0)
        num_rows = summary.value_count + summary.null_count
        delta = summary.median - summary.mean
        center = summary.mean + delta * summary.null_count / num_rows
        sum_squares = (
            summary.squared_deviation
            + delta * delta * summary.value_count * summary.null_count / num_rows
        )
        return cls(
            summary.column_name,
            summary.median,
            center,
            math.sqrt(sum_squares / num_rows) or 1.0,
        )

    @property
    def name(self) -> str:
        return f"num__{self.feature}"

    def scaled(self) -> Column:
        fill, center, scale = (
            f"double('{value!r}')" for value in (self.fill, self.center, self.scale)
        )
        return F.expr(
            f"(coalesce({quoted(self.feature)}, {fill}) - {center}) / {scale}"
        )


@dataclass(frozen=True)
class OneHot:
    """Imputation and one-hot encoding parameters for a categorical feature. Unseen values encode as all zeros.

    `categories` is None when they are stored in the preprocessor's vocabulary instead.
    """

    feature: str
    fill: str | None
    categories: list[str] | None

    @property
    def prefix(self) -> str:
        return f"cat__{self.feature}_"

    def filled(self) -> Column:
        return F.coalesce(column(self.feature), F.lit(self.fill))


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessor. Numeric features come first, then each categorical feature's sorted categories.

    `vocabulary` maps each category to its `_position` in the matrix. It is None when the encoders hold the categories.
    """

    scalers: list[Scaler]
    encoders: list[OneHot]
    vocabulary: Lookup | None = None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        histogram: Histogram | None = None,
    ) -> "Preprocessor":
        """Fit exact numeric medians, means and standard deviations, and categorical modes and distinct values.

        Pass a precomputed `histogram` of the `get_numeric_features` columns to save a scan.
        """
        num_cols = get_numeric_features(train, features)
        cat_cols = [name for name in features if name not in num_cols]
        tasks = [
            partial(_fit_scalers, train, num_cols, histogram),
            partial(_fit_encoders, train, cat_cols, len(num_cols)),
        ]
        scalers, (encoders, vocabulary) = run_concurrently(train.sparkSession, tasks)
        return cls(scalers, encoders, vocabulary)

    def save(self, run: Run) -> None:
        params = {
            "scalers": list(map(asdict, self.scalers)),
            "encoders": list(map(asdict, self.encoders)),
        }
        run.write_document(_DOCUMENT, params)
        if self.vocabulary:
            run.write_table(_VOCABULARY, self.vocabulary.table)

    @classmethod
    def load(cls, run: Run) -> "Preprocessor":
        params = run.read_document(_DOCUMENT)
        encoders = [OneHot(**entry) for entry in params["encoders"]]
        is_dense = all(encoder.categories is not None for encoder in encoders)
        vocabulary = (
            None
            if is_dense
            else Lookup(run.read_table(_VOCABULARY), _VOCABULARY_JOIN_KEYS)
        )
        return cls(
            [Scaler(**entry) for entry in params["scalers"]], encoders, vocabulary
        )

    @property
    def names(self) -> list[str]:
        """The matrix column names known without a query: all of them, or only the numeric ones with a vocabulary."""
        one_hot_names = [
            encoder.prefix + value
            for encoder in self.encoders
            for value in encoder.categories or ()
        ]
        return [scaler.name for scaler in self.scalers] + one_hot_names

    @property
    def width(self) -> int:
        return len(self.names) + (self.vocabulary.row_count if self.vocabulary else 0)

    def columns(self, spark: SparkSession) -> DataFrame:
        """Return the zero-based `position` and the `name` of every matrix column."""
        named_df = create_literal_df(
            spark, enumerate(self.names), "position int, name string"
        )
        if not self.vocabulary:
            return named_df
        return named_df.union(
            self.vocabulary.table.selectExpr(
                "_position", "concat('cat__', _feature, '_', _category)"
            )
        )

    def _with_positions(self, df: DataFrame) -> DataFrame:
        """Add the `_positions` array: the active column index of each categorical feature, or null if it has none."""
        if not self.vocabulary:
            positions, offset = [], len(self.scalers) - 1
            for encoder in self.encoders:
                position = F.array_position(
                    F.lit(encoder.categories).cast("array<string>"), encoder.filled()
                )
                positions.append(F.nullifzero(position) + offset)
                offset += len(encoder.categories)
            return df.withColumn("_positions", F.array(*positions).cast("array<int>"))
        indexed_df = df.withColumn("_positions", F.array().cast("array<int>"))
        for encoder in self.encoders:
            keyed_df = indexed_df.withColumns(
                dict(
                    zip(
                        _VOCABULARY_JOIN_KEYS,
                        (F.lit(encoder.feature), encoder.filled()),
                    )
                )
            )
            joined_df = self._vocabulary_of(encoder).join(keyed_df, "left")
            indexed_df = joined_df.withColumn(
                "_positions", F.expr("array_append(_positions, _position)")
            ).drop("_position")
        return indexed_df.drop(*_VOCABULARY_JOIN_KEYS)

    def _vocabulary_of(self, encoder: OneHot) -> Lookup:
        """Filter a vocabulary too large to broadcast by feature, so only high-cardinality features cause a shuffle."""
        if self.vocabulary.is_small:
            return self.vocabulary
        return Lookup(
            self.vocabulary.table.filter(F.col("_feature") == encoder.feature),
            _VOCABULARY_JOIN_KEYS,
        )

    def _indicators(self) -> list[str]:
        """Build a SQL expression over `_positions` for each inlined category's one-hot column."""
        encoder_ids = [
            i for i, encoder in enumerate(self.encoders) for _ in encoder.categories
        ]
        return [
            f"double(_positions[{i}] <=> {position})"
            for position, i in enumerate(encoder_ids, len(self.scalers))
        ]

    def with_vector(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the features as an MLlib vector column."""
        if not self.vocabulary:
            return df.withColumn(
                output_col,
                array_to_vector(F.array(*(col.cast("double") for col in self.cells()))),
            )
        scaled = F.array(*(scaler.scaled() for scaler in self.scalers))
        active = F.array_compact("_positions")
        indices = F.concat(F.lit(list(range(len(self.scalers)))), active)
        vector = _sparse_vector(
            self.width,
            indices,
            F.concat(scaled, F.array_repeat(F.lit(1.0), F.size(active))),
        )
        return (
            self._with_positions(df).withColumn(output_col, vector).drop("_positions")
        )

    def cells(self) -> list[Column]:
        """Return the column expressions of a dense matrix, with the one-hot columns as booleans."""
        flags = [
            encoder.filled() == value
            for encoder in self.encoders
            for value in encoder.categories
        ]
        return [scaler.scaled() for scaler in self.scalers] + flags

    def matrix(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return `keep_cols` followed by the feature matrix: `names`, plus `ACTIVE_COLUMNS` if there is a vocabulary.

        Spark and Parquet treat names that differ only in case as duplicates, so the second gets the suffix `#2`.
        """
        name_counts, aliases = Counter(), []
        for name in self.names:
            name_counts[name.casefold()] += 1
            occurrence = name_counts[name.casefold()]
            aliases.append(name if occurrence == 1 else f"{name}#{occurrence}")
        indexed_df = self._with_positions(df)
        scaled = [scaler.scaled() for scaler in self.scalers]
        if self.vocabulary:
            return indexed_df.select(
                *keep_cols, *scaled, F.array_compact("_positions")
            ).toDF(*keep_cols, *aliases, ACTIVE_COLUMNS)
        return indexed_df.select(
            *keep_cols, *scaled, *map(F.expr, self._indicators())
        ).toDF(*keep_cols, *aliases)

    def compact_matrix(self, df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
        """Return the matrix with a fixed schema, where `active_categories` lists the active one-hot columns."""
        names = (
            F.when(
                F.col("_positions")[i].isNotNull(),
                F.concat(F.lit(encoder.prefix), encoder.filled()),
            )
            for i, encoder in enumerate(self.encoders)
        )
        scaled = (scaler.scaled().alias(scaler.name) for scaler in self.scalers)
        return self._with_positions(df).select(
            *keep_cols, *scaled, F.concat_ws("|", *names).alias("active_categories")
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the fitted parameters, one row per feature."""
        numeric_rows = [
            (s.feature, "num", s.fill, s.center, s.scale, None, None)
            for s in self.scalers
        ]
        categorical_rows = [
            (e.feature, "cat", None, None, None, e.fill, "|".join(e.categories or ()))
            for e in self.encoders
        ]
        params_df = create_literal_df(
            spark,
            numeric_rows + categorical_rows,
            "feature string, matrix_block string, fill_number double, center double, scale double, "
            "fill_text string, categories string",
        )
        if not self.vocabulary:
            return params_df
        category_list = F.array_join(
            F.sort_array(F.collect_list("_category")), "|"
        ).alias("listed")
        categories_df = self.vocabulary.table.groupBy(
            F.col("_feature").alias("feature")
        ).agg(category_list)
        joined_df = params_df.join(categories_df, "feature", "left")
        return joined_df.withColumn(
            "categories", F.coalesce("listed", "categories")
        ).drop("listed")


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector by parsing its serialized form from JSON, since Spark has no function to construct one."""
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    as_json = F.to_json(
        F.array(F.struct(*(col.alias(name) for name, col in fields.items())))
    )
    return F.from_json(as_json, ArrayType(VectorUDT()))[0]


def get_numeric_features(train: DataFrame, features: Sequence[str]) -> list[str]:
    """Return the features to scale: all those that are not string columns."""
    return [
        name for name in features if name not in get_columns_by_type(train, StringType)
    ]


def _fit_scalers(
    train: DataFrame, names: Sequence[str], histogram: Histogram | None
) -> list[Scaler]:
    if not names:
        return []
    histogram = histogram or Histogram.of_columns(train, names)
    summaries = {row.column_name: row for row in histogram.summary(MEDIAN).collect()}
    return [Scaler.from_summary(summaries[name]) for name in names]


def _fit_encoders(
    train: DataFrame, names: Sequence[str], first_position: int
) -> tuple[list[OneHot], Lookup | None]:
    if not names:
        return [], None
    # Pre-aggregating by value combination takes one lookup per row instead of one per cell.
    combinations_df = train.groupBy(*map(column, names)).agg(
        F.count("*").alias("_rows")
    )
    counts_df = frequencies(combinations_df, names, "_rows").filter("value IS NOT NULL")
    max_categories = limits.get_max_dense_categories(train.sparkSession)
    if len(rows := counts_df.take(max_categories + 1)) <= max_categories:
        counts = {
            name: dict(sorted(row[1:] for row in rows if row.column_name == name))
            for name in names
        }
        return [
            OneHot(name, max(freq, key=freq.get, default=None), list(freq))
            for name, freq in counts.items()
        ], None

    counts_df = checkpoint(counts_df)
    mode_expr = F.min_by("value", F.struct(-F.col("row_count"), "value"))
    modes = dict(counts_df.groupBy("column_name").agg(mode_expr).collect())
    categories_df = counts_df.drop("row_count").toDF(*_VOCABULARY_JOIN_KEYS)
    order_by = [F.array_position(F.lit(list(names)), F.col("_feature")), "_category"]
    position = (F.col("_position") + first_position - 1).cast("int")
    vocabulary_df = number_rows(categories_df, order_by, name="_position").withColumn(
        "_position", position
    )
    return [OneHot(name, modes.get(name), None) for name in names], Lookup(
        vocabulary_df, _VOCABULARY_JOIN_KEYS
    )


def check_feature_matrix(
    matrix_df: DataFrame, preprocessor: Preprocessor, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Check that `keep_cols` are followed by as many columns as the preprocessor names, with only finite values."""
    named_df = matrix_df.drop(ACTIVE_COLUMNS)
    # The matrix column names are derived from the data and must not be interpolated into SQL.
    aliases = [f"cell_{i}" for i in range(len(named_df.columns) - len(keep_cols))]
    width_check = Check(
        "matrix_width", len(aliases), lambda width: width == len(preprocessor.names)
    )
    return run_checks(
        named_df.toDF(*keep_cols, *aliases),
        [width_check, Check("non_finite_cells", total(non_finite_cells(aliases)))],
    )
