"""Tests for customer history edge cases and the number of rows processed, using synthetic customers."""

import re
from datetime import datetime

import pytest

from churnforge.domain import STAGES
from churnforge.operators.ordering import number_rows, with_offset_row
from churnforge.operators.reshape import create_literal_df
from churnforge.reports import history
from tests.support.compare import assert_same_rows, rows_of
from tests.support.newcomers import make_new_customers

STATE_SCHEMA = "customer_id bigint, tenure double, complain bigint, churn bigint"
NEW, EARLY = STAGES[:2]


def day_to_datetime(day):
    return day and datetime(2024, 1, day)


def assert_history(spark, snapshot_rows, update_rows, expected):
    """Assert that the customer history matches ``expected``. Timestamps are given as days of January 2024."""
    updates_df = create_literal_df(
        spark, update_rows, f"update_id bigint, day int, {STATE_SCHEMA}"
    )
    timestamped_df = updates_df.selectExpr(
        "*", "make_timestamp(2024, 1, day, 0, 0, 0) AS exported_at"
    )
    actual = history.customer_history(
        create_literal_df(spark, snapshot_rows, STATE_SCHEMA), timestamped_df
    )
    assert_same_rows(
        rows_of(actual),
        [
            (*row[:5], day_to_datetime(row[5]), day_to_datetime(row[6]), *row[7:])
            for row in expected
        ],
    )


@pytest.mark.usefixtures("beyond_limits")
def test_history_handles_nulls_ties_and_duplicate_ids_and_updates(spark):
    snapshot_rows = [
        (1, 0, 0, 0),
        (2, None, None, None),
        (3, 3, 0, 1),
        (3, 3, 0, 1),
        (4, 0, 0, 0),
        (6, 0, 0, 0),
    ]
    snapshot_rows += [(7, None, 0, 0), (7, None, 0, 0), (None, 0, 0, 0)]
    update_rows = [(day, day, 1, 0, 0, int(8 <= day < 20)) for day in range(1, 24)]
    update_rows += [
        (30, 2, 4, 0, 0, None),
        (31, None, 4, 0, 0, 1),
        (32, 2, None, 0, 0, 1),
        (33, 5, 5, 3, 1, 1),
    ]
    update_rows += [
        (35, 4, 6, 3, 0, 1),
        (35, 4, 6, 3, 0, 1),
        (34, 4, 6, 0, 1, 0),
        (36, 9, 7, None, 0, 0),
    ]
    expected = [
        (1, 1, NEW, 0, 0, None, 8, 8, False),
        (1, 2, NEW, 0, 1, 8, 20, 12, True),
        (1, 3, NEW, 0, 0, 20, None, 4, False),
        (2, 1, None, None, None, None, None, 1, False),
        (3, 1, EARLY, 0, 1, None, None, 2, False),
        (4, 1, NEW, 0, 0, None, None, 1, False),
        (5, 1, EARLY, 1, 1, 5, None, 1, False),
        (6, 1, NEW, 0, 0, None, 4, 1, False),
        (6, 2, EARLY, 0, 1, 4, None, 1, True),
        (7, 1, None, 0, 0, None, None, 3, False),
    ]
    assert_history(spark, snapshot_rows, update_rows, expected)


@pytest.mark.parametrize(
    ("stored", "updated", "expected"),
    [
        ([], [], []),
        ([(1, 0, 0, 1)], [], [(1, 1, NEW, 0, 1, None, None, 1, False)]),
        ([], [(9, 2, 1, 0, 0, 1)], [(1, 1, NEW, 0, 1, 2, None, 1, False)]),
    ],
)
def test_history_handles_empty_inputs(spark, stored, updated, expected):
    assert_history(spark, stored, updated, expected)


def test_customers_without_updates_are_not_range_partitioned(spark, monkeypatch):
    row_counts = []

    def number_rows_spy(df, *order_by, **kwargs):
        row_counts.append(df.count())
        return number_rows(df, *order_by, **kwargs)

    monkeypatch.setattr(history, "number_rows", number_rows_spy)
    assert (
        history.customer_history(
            make_new_customers(spark, 500),
            make_new_customers(spark, 10, "customer_updates"),
        ).count()
        == 500
    )
    assert max(row_counts) == 20


@pytest.mark.usefixtures("beyond_limits")
@pytest.mark.parametrize("step", [-7, -1, 0, 1, 2])
def test_offset_row_lookup_crosses_block_boundaries_but_not_gaps(spark, step):
    values = {index: index % 3 or None for index in range(-12, 30) if index % 9}
    rows = [*values.items(), (None, 1), (None, 2)]
    actual = with_offset_row(
        create_literal_df(spark, rows, "place bigint, value bigint"),
        "place",
        step,
        ["value"],
        "other",
    )
    offset_rows = {index - step: {"value": value} for index, value in values.items()}
    assert_same_rows(
        rows_of(actual),
        [(index, value, offset_rows.get(index)) for index, value in rows],
    )


def test_offset_row_lookup_uses_one_shuffle_and_no_join(spark, capsys):
    with_offset_row(
        spark.range(10_000_000).selectExpr("id", "-id AS value"),
        "id",
        -1,
        ["value"],
        "before",
    ).explain()
    assert re.findall("Exchange|Join", capsys.readouterr().out) == ["Exchange"]
