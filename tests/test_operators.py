"""Tests for the generic operators against NumPy and plain Python, on both small-data and distributed code paths."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnforge.operators import checks, cleaning, ordering, outliers, profiling
from churnforge.operators.aggregation import Cube, Measure, summarize
from churnforge.operators.duplicates import count_row_occurrences
from churnforge.operators.joins import find_skewed_keys, join_lookup
from churnforge.operators.ordering import descending
from churnforge.operators.quantiles import Histogram
from churnforge.operators.reshape import create_literal_df
from churnforge.operators.selection import count_matches, nan_to_null
from churnforge.runtime import limits
from tests.support.awkward_tables import EDGE_CASE_TEXTS
from tests.support.compare import assert_same_rows, rows_of
from tests.support.settings import LOWEST_LIMITS, session_settings


def get_max_partition_rows(df):
    """Return the row count of the largest partition."""
    return max(
        row_count
        for _, row_count in df.groupBy(F.spark_partition_id()).count().collect()
    )


@pytest.fixture(params=["within limits", "beyond limits"])
def either_route(request):
    if request.param == "beyond limits":
        request.getfixturevalue("beyond_limits")


@pytest.fixture(scope="module")
def skewed_rows():
    """Return skewed rows, a third of them identical, with null keys, a single-value group and an all-null group."""
    rng = random.Random(5)
    teams = rng.choices(["hot", "hot", "warm", None], k=600)
    rows = [(team, rng.choice([None, 1.0, rng.lognormvariate(0, 4)])) for team in teams]
    rows += [("hot", 2.0)] * 300 + [("single", -4.0), ("void", None)]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def skewed(spark, skewed_rows):
    return create_literal_df(
        spark, skewed_rows, "team string, amount double"
    ).repartition(6)


@pytest.mark.usefixtures("either_route")
def test_quantiles_and_moments_match_numpy(skewed, skewed_rows):
    quantiles = {"lowest": 0, "p10": 0.1, "median": 0.5, "p999": 0.999, "highest": 1}
    summary = {
        row.team: row
        for row in Histogram.of_groups(skewed, "amount", ["team"])
        .summary(quantiles)
        .collect()
    }
    assert summary.pop("void")[1:] == (0, 1, *[None] * 9)
    assert set(summary) == {"hot", "warm", "single", None}
    for team, row in summary.items():
        amounts = np.array(
            [
                amount
                for key, amount in skewed_rows
                if key == team and amount is not None
            ]
        )
        assert [row[name] for name in quantiles] == pytest.approx(
            np.quantile(amounts, list(quantiles.values()))
        )
        assert (row.value_count, row.mean) == (
            len(amounts),
            pytest.approx(amounts.mean()),
        )
        assert row.squared_deviation == pytest.approx(amounts.var() * len(amounts))


def test_quantiles_are_exact_for_floating_point_edge_cases(spark):
    rng = np.random.default_rng(9)
    near_powers = np.concatenate(
        [
            power + np.arange(-40, 40) * np.spacing(power / 2)
            for power in (8.0, -8.0, 2.0**29)
        ]
    )
    groups = {
        "dense": 1e9 + rng.random(3000),
        "adjacent": 1 + np.arange(3000) * np.spacing(1.0),
        "near powers of two": near_powers,
        "all magnitudes": rng.normal(size=3000) * 10.0 ** rng.integers(-100, 100, 3000),
        "around zero": np.arange(-500, 1500) * 5e-324,
    }
    rows = [
        (name, value) for name, values in groups.items() for value in values.tolist()
    ]
    with session_settings(spark, {limits.TASK_ROWS_KEY: "100"}):
        summary = Histogram.of_groups(
            create_literal_df(spark, rows, "name string, x double"), "x", ["name"]
        ).summary()
    for row in summary.collect():
        values = groups[row.name]
        expected = np.quantile(values, [0, 0.25, 0.5, 0.75, 1])
        assert [row["min"], row.q1, row.median, row.q3, row["max"]] == pytest.approx(
            expected, rel=5e-16, abs=1e-323
        )
        assert row.squared_deviation == pytest.approx(
            values.var() * len(values), rel=1e-6, abs=1e-20
        )


def test_quartiles_are_interpolated_and_iqr_bounds_are_inclusive(spark):
    rows = [(1.0, 0.0), (2.0, 3.0), (3.0, 4.0), (10.0, 5.0), (float("nan"), 8.0)]
    histogram = Histogram.of_columns(
        spark.createDataFrame(rows, "beyond double, upon double"), ["beyond", "upon"]
    )
    assert sorted(rows_of(outliers.build_outlier_report(histogram))) == [
        ("beyond", 1.75, 4.75, 3.0, -2.75, 9.25, 1),
        ("upon", 3.0, 5.0, 2.0, 0.0, 8.0, 0),
    ]


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("within", [[], ["team"]])
def test_row_numbers_match_sort_order(skewed, skewed_rows, within):
    counters, expected = Counter(), []
    for team, amount in sorted(
        skewed_rows,
        key=lambda row: (row[1] is None, -(row[1] or 0), row[0] is None, row[0]),
    ):
        group = team if within else "all"
        counters[group] += 1
        expected.append((team, amount, counters[group]))
    assert_same_rows(
        rows_of(ordering.number_rows(skewed, [descending("amount"), "team"], within)),
        expected,
    )


def test_duplicate_sort_keys_are_spread_across_range_partitions(spark):
    duplicates_df = spark.range(400_000, numPartitions=16).selectExpr(
        "if(id < 0, 'other', 'same') AS word"
    )
    assert (
        get_max_partition_rows(ordering.number_rows(duplicates_df, ["word"])) <= 100_000
    )


@pytest.mark.parametrize(
    ("start", "stop", "include_stop"),
    [(0, 4, True), (2, 5, False), (1500, 1503, False), (1999, 2500, True)],
)
def test_slice_rows_returns_requested_range(spark, start, stop, include_stop):
    df = spark.range(2000).selectExpr("-id AS minus", "'x' AS filler", "id")
    actual = ordering.slice_rows(df, ["id"], start, stop, ["id", 0], include_stop)
    assert sorted(rows_of(actual)) == [
        (n, n, -n) for n in range(start, min(stop + include_stop, 2000))
    ]


@pytest.mark.usefixtures("either_route")
@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_returns_all_matches(spark, skewed, skewed_rows, how):
    lookup = [("hot", "a"), ("hot", "b"), (None, "c"), ("absent", "d")]
    expected = [
        (team, amount, tag)
        for team, amount in skewed_rows
        for tag in [tag for key, tag in lookup if key == team]
        or [None] * (how == "left")
    ]
    joined = join_lookup(
        skewed,
        create_literal_df(spark, lookup, "team string, tag string"),
        ["team"],
        how,
    )
    assert_same_rows(rows_of(joined), expected)


@pytest.mark.usefixtures("beyond_limits")
def test_skewed_join_key_is_spread_across_partitions(spark):
    skewed_df = spark.range(400_000, numPartitions=16).selectExpr(
        "if(id < 0, 'cold', 'hot') AS team"
    )
    lookup_df = create_literal_df(spark, [("hot", 1)], "team string, tag int")
    assert (
        get_max_partition_rows(join_lookup(skewed_df, lookup_df, ["team"])) <= 200_000
    )


@pytest.mark.parametrize("keep_null_keys", [False, True])
def test_cube_rollup_matches_direct_aggregation(skewed, keep_null_keys):
    df = skewed.withColumn("large", F.col("amount") > 1)
    measures = [
        Measure(aggregate, "amount", aggregate)
        for aggregate in ("rows", "count", "sum", "mean")
    ]
    rolled_up = Cube.of(df, ["team", "large"], measures).summarize(
        ["team"], measures, keep_null_keys
    )
    assert_same_rows(
        rows_of(rolled_up), rows_of(summarize(df, ["team"], measures, keep_null_keys))
    )


def test_measures_are_validated(skewed):
    with pytest.raises(ValueError, match="unknown aggregate"):
        Measure("typical", "amount", "mode")
    with pytest.raises(ValueError, match="cannot be rolled up"):
        Cube.of(skewed, ["team"], []).summarize(
            [], [Measure("middle", "amount", "median")]
        )


def test_nan_becomes_null(spark):
    df = spark.createDataFrame(
        [(1.5, "NaN"), (float("nan"), None), (float("-inf"), "")], ["a.b", "text"]
    )
    assert rows_of(nan_to_null(df)) == [(1.5, "NaN"), (None, None), (float("-inf"), "")]


def test_count_matches_accepts_sql_strings_and_columns(skewed):
    counts = count_matches(
        skewed, {"text": "amount < 0", "column": F.col("team") == "nobody"}
    )
    assert rows_of(counts) == [("text", 1, 902), ("column", 0, 902)]


def test_profiling_handles_special_column_names_and_empty_tables(spark):
    df = spark.createDataFrame(
        [(1, None, "x", True), (1, 2.0, "X", None)], ["a.b", "value", "c`d", "ordinal"]
    )
    assert sorted(
        rows_of(profiling.quality_report(df).drop("data_type", "ordinal"))
    ) == [
        ("a.b", 0, 0.0, 1),
        ("c`d", 0, 0.0, 2),
        ("ordinal", 1, 50.0, 1),
        ("value", 1, 50.0, 1),
    ]
    assert (
        rows_of(
            profiling.quality_report(df.limit(0)).select("null_count", "distinct_count")
        )
        == [(0, 0)] * 4
    )
    assert rows_of(profiling.describe(df.limit(0), ["a.b"])) == [
        ("a.b", 0, *[None] * 7)
    ]


def test_cleaning_config_applies_to_arbitrary_schema(spark):
    rows = [(1.0, "n", 1.0)] * 3 + [(4.0, "north", 0.0), (None, "s", None)]
    df = spark.createDataFrame(rows, "depth double, side string, wet double")
    config = cleaning.CleaningConfig(True, ["depth"], {"side": {"n": "north"}}, ["wet"])
    assert_same_rows(
        rows_of(cleaning.clean(df, config)),
        [(1.0, "north", 1), (4.0, "north", 0), (2.5, "s", None)],
    )
    assert rows_of(
        cleaning.cleaning_log(count_row_occurrences(df), config).drop("rule")
    ) == [
        (1, "drop_duplicates", None, 5, 3, 2),
        (2, "fill_median", "depth", 3, 3, 1),
        (3, "standardize", "side", 3, 3, 1),
        (4, "cast_labels", None, 3, 3, 0),
    ]


def test_data_quality_error_lists_every_failed_check(skewed):
    negative_check = checks.Check("negative", F.count_if(F.col("amount") < 0))
    all_checks = [negative_check, checks.Check("fine", 0), checks.Check("width", 2)]
    with pytest.raises(
        checks.ChecksFailed,
        match=r"the teams failed these checks: negative \(1\), width \(2\)",
    ):
        checks.raise_on_failed_checks(
            checks.run_checks(skewed, all_checks), "the teams"
        )


def test_create_literal_df_preserves_values(spark):
    rows = [(text, 0.1 + 0.2, 2**62 + 1) for text in [*EDGE_CASE_TEXTS, None]]
    assert (
        rows_of(create_literal_df(spark, rows, "text string, number double, id bigint"))
        == rows
    )


def test_all_skewed_keys_are_split_regardless_of_key_count(spark):
    df = spark.range(1200 * 20 + 500).selectExpr(
        "if(id < 1200 * 20, id % 1200, id) AS key"
    )
    with session_settings(
        spark, {**LOWEST_LIMITS, "spark.sql.shuffle.partitions": "2000"}
    ):
        assert sorted(rows_of(find_skewed_keys(df, "key", "parts"))) == [
            (key, 4) for key in range(1200)
        ]


@pytest.mark.usefixtures("beyond_limits")
def test_running_totals_span_range_partitions_and_reset_per_group(spark):
    df = spark.range(400).selectExpr(
        "id", "nullif(id % 5 = 0, true) AS team", "nullif(id % 7, 3) AS points"
    )
    actual = rows_of(
        ordering.with_running_totals(
            df, [descending("id")], {"so_far": "points"}, ["team"]
        )
    )
    assert len(actual) == 400
    for row_id, team, _, running_total in actual:
        assert running_total == sum(
            row[2] or 0 for row in actual if row[1] == team and row[0] >= row_id
        )
