"""Tests for column expressions on boundary values and edge cases."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.functions import instants, labels, parsing, text, values
from tests.support.compare import rows_of
from tests.support.settings import session_settings

NAN, INFINITY = float("nan"), float("inf")


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on each input value."""

    def evaluate(expression, inputs, data_type, name="x"):
        df = spark.createDataFrame(
            [(value,) for value in inputs], f"{name} {data_type}"
        )
        return [result for (result,) in rows_of(df.select(expression(F.col(name))))]

    return evaluate


def test_lifecycle_stages(apply):
    tenures = [0.0, 6.0, 6.5, 12.0, 24.0, 25.0, -1.0, None]
    stages = apply(lambda _: domain.lifecycle_stage(), tenures, "double", "tenure")
    assert stages == [
        "新用户",
        "0-6个月",
        "7-12个月",
        "7-12个月",
        "13-24个月",
        "24个月以上",
        "24个月以上",
        None,
    ]


@pytest.mark.parametrize(("include_lowest", "lowest"), [(False, None), (True, "low")])
def test_bins_are_right_closed(apply, include_lowest, lowest):
    def assign_bin(x):
        return labels.bin_right_closed(x, [0, 10, 100], ["low", "high"], include_lowest)

    assert apply(assign_bin, [-1, 0, 10, 11, 100, 101, None], "int") == [
        None,
        lowest,
        "low",
        "high",
        "high",
        None,
        None,
    ]


@pytest.mark.usefixtures("spark")
@pytest.mark.parametrize("edges", [[0, 10], [0, 10, 10], [0, 20, 10]])
def test_binning_rejects_too_few_or_non_increasing_edges(edges):
    with pytest.raises(ValueError, match="edges must increase"):
        labels.bin_right_closed(F.col("x"), edges, ["low", "high"])


def test_floor_to_multiple_rounds_towards_negative_infinity(apply):
    floored = apply(
        lambda x: labels.floor_to_multiple(x, 10),
        [-0.5, -10.0, 0.0, 129.99, 130.0, 1e30],
        "double",
    )
    assert floored == [-10.0, -10.0, 0.0, 120.0, 130.0, 1e30]


def test_label_functions_require_exact_match(apply):
    inputs = ["Phone", "Mobile Phone", "phone", None]
    assert apply(
        lambda x: labels.replace_values(x, {"Phone": "P"}), inputs, "string"
    ) == ["P", *inputs[1:]]
    assert apply(lambda x: labels.map_labels(x, {"Phone": "P"}), inputs, "string") == [
        "P",
        None,
        None,
        None,
    ]
    assert apply(
        lambda x: labels.label_sort_key(x, ["phone", "Phone"]), inputs, "string"
    ) == [1, 2, 0, 2]


def test_missing_values(apply):
    numbers = [1.5, None, NAN, -INFINITY]
    assert apply(lambda _: values.non_finite_cells(["x", "x"]), numbers, "double") == [
        0,
        2,
        2,
        2,
    ]
    assert apply(lambda x: values.flag(x > 1), [2, 1, None], "int") == [1, 0, 0]
    assert apply(lambda x: values.row_sum([x, x, F.lit(1)]), [2, None], "int") == [5, 1]
    assert apply(lambda x: values.ratio_or_zero(F.lit(1), x), [4, 0, None], "int") == [
        0.25,
        0.0,
        0.0,
    ]


@pytest.mark.parametrize("spec", [".2f", ".0f", ".1%", ".2%", ",.2f"])
def test_number_formatting_matches_python(apply, spec):
    numbers = [
        0.125,
        0.375,
        2.675,
        0.5,
        1.5,
        2.5,
        0.0625,
        0.16838365896980462,
        -0.001,
        -3.5,
        1234567.891,
        0.0,
    ]
    assert apply(lambda x: text.format_with_spec(x, spec), numbers, "double") == [
        format(number, spec) for number in numbers
    ]


def test_format_template(apply):
    formatted = apply(
        lambda _: text.format_template("{x:,} or {x:d} or {x}!"), [5630, None], "int"
    )
    assert formatted == ["5,630 or 5630 or 5630!", None]
    with pytest.raises(ValueError, match="unsupported number format"):
        text.format_template("{x:>8}")


def test_blank_text(apply):
    texts = [
        None,
        "",
        " \t\n",
        "\N{IDEOGRAPHIC SPACE}\N{NO-BREAK SPACE}",
        "\N{ZERO WIDTH SPACE}",
        " a ",
    ]
    assert apply(text.is_blank, texts, "string") == [
        True,
        True,
        True,
        True,
        False,
        False,
    ]


def test_keyword_matching_ignores_case_and_ascii_spaces(apply):
    matches = apply(
        lambda x: text.contains_any(text.remove_spaces(x), ["Vip", "订单"]),
        ["v I P", "订 单", "订\t单"],
        "string",
    )
    assert matches == [True, True, False]


def test_numeric_parsing_accepts_only_plain_decimals(apply):
    # Synthetic input strings mapped to their expected (bigint, double) values.
    cases = {
        "12": (12, 12.0),
        " 3.0 ": (3, 3.0),
        "+7.": (7, 7.0),
        "-.0": (0, -0.0),
        "-.5": (None, -0.5),
        "9007199254740993.00": (2**53 + 1, 2.0**53),
        str(2**63): (None, 2.0**63),
        **dict.fromkeys(
            [
                "9" * 400,
                "1e3",
                "1,250",
                "1\n",
                "\t1",
                "１",
                "1d",
                "NaN",
                "inf",
                ".",
                "-",
                "",
            ],
            (None, None),
        ),
    }
    assert apply(parsing.parse_bigint, cases, "string") == [
        as_bigint for as_bigint, _ in cases.values()
    ]
    assert apply(parsing.parse_double, cases, "string") == [
        as_double for _, as_double in cases.values()
    ]


def test_utc_day_and_hour_ignore_session_time_zone(spark, apply):
    timestamps = [
        datetime(2024, 2, 29, 23, 45, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, 59, tzinfo=timezone.utc),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        days = apply(instants.utc_day, timestamps, "timestamp")
        hours = apply(
            lambda x: F.unix_seconds(instants.utc_hour(x)), timestamps, "timestamp"
        )
    assert days == [date(2024, 2, 29), date(1969, 12, 31)]
    assert hours == [ts.replace(minute=0).timestamp() for ts in timestamps]
