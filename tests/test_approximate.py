"""Tests that the approximate, sketch-based reports stay within their error bounds."""

import pandas as pd
import pytest

from churnforge.plans import catalogue, quality, segments


@pytest.fixture(params=["medium_dir", "awkward_dir", "hollow_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def table(data_dir, name):
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_near_quantile(estimate, values, p):
    assert (values < estimate).sum() <= (p + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (p - 0.001) * len(values) - 1
    assert values.min() <= estimate <= values.max()


def test_distinct_counts_per_column(spark, data_dir):
    tables = {
        name: table(data_dir, name) for name in ("raw_customers", "product_listings")
    }
    report = quality.approx_quality_report(spark, data_dir).collect()
    assert len(report) == 27
    for row in report:
        values = tables[row.table_name][row.column_name]
        assert row[2:] == (
            len(values),
            values.isna().sum(),
            approx_count(values.nunique()),
        )


def test_distinct_customers_per_category(spark, data_dir):
    updates = table(data_dir, "customer_updates")
    expected = {
        category: (
            len(group),
            approx_count(group.customer_id.nunique()),
            approx_count(group.customer_id[group.churn == 1].nunique()),
        )
        for category, group in updates.groupby(
            updates.prefered_order_cat.replace("Mobile", "Mobile Phone")
        )
    }
    assert {
        row.category: row[1:]
        for row in segments.approx_segment_users(spark, data_dir).collect()
    } == expected


def test_price_quartiles(spark, data_dir):
    groups = (
        table(data_dir, "product_listings")
        .dropna(subset="price")
        .groupby(["province", "category"])
        .price
    )
    report = catalogue.approx_price_quartiles(spark, data_dir).collect()
    assert len(report) == groups.ngroups
    for row in report:
        prices = groups.get_group((row.province, row.category))
        assert (row.price_count, row.avg_price) == (
            len(prices),
            pytest.approx(prices.mean()),
        )
        for estimate, p in zip((row.q1, row.median_price, row.q3), (0.25, 0.5, 0.75)):
            assert_near_quantile(estimate, prices, p)


def test_outlier_counts_are_exact_for_reported_iqr_fences(spark, data_dir):
    customers = table(data_dir, "raw_customers")
    report = quality.approx_outlier_report(spark, data_dir).collect()
    assert len(report) == 8
    for row in report:
        values = customers[row.column_name].dropna()
        if values.empty:
            assert row[1:] == (0, None, None, None, None, 0)
            continue
        assert_near_quantile(row.q1, values, 0.25)
        assert_near_quantile(row.q3, values, 0.75)
        iqr_margin = 1.5 * (row.q3 - row.q1)
        assert (row.value_count, row.lower_fence, row.upper_fence) == (
            len(values),
            row.q1 - iqr_margin,
            row.q3 + iqr_margin,
        )
        assert (
            row.outlier_count
            == (~values.between(row.lower_fence - 1e-9, row.upper_fence + 1e-9)).sum()
        )
