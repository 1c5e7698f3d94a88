"""Parity tests comparing each query that has reference SQL with DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from churnforge.plans import (
    catalogue,
    catalogue_sql,
    cleaning,
    cleaning_sql,
    dashboard,
    dashboard_sql,
    feeds,
    feeds_sql,
    modelling,
    modelling_sql,
    quality,
    quality_sql,
    segments,
    segments_sql,
)
from tests.support.compare import assert_matches_sql
from tests.support.settings import LOWEST_LIMITS, session_settings

_SQL_MODULES = {
    catalogue: catalogue_sql,
    cleaning: cleaning_sql,
    dashboard: dashboard_sql,
    feeds: feeds_sql,
    modelling: modelling_sql,
    quality: quality_sql,
    segments: segments_sql,
}
REFERENCE_SQL = {
    query: getattr(sql_module, name.upper())
    for module, sql_module in _SQL_MODULES.items()
    for name, query in vars(module).items()
    if callable(query)
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
}

# These queries round prices to cents, and Spark and DuckDB may round an exact half cent differently.
CENT_ROUNDED_QUERIES = {
    catalogue.catalogue_exploration_job,
    catalogue.price_describe,
    catalogue.province_price_summary,
}

# These queries select an execution strategy based on data size.
SIZE_DEPENDENT_QUERIES = [
    catalogue.catalogue_sorted_by_price,
    catalogue.price_describe,
    catalogue.province_price_summary,
    catalogue.subcategory_price_outliers,
    cleaning.iqr_outlier_report,
    cleaning.quarantined_customers,
    cleaning.snapshot_upsert,
    dashboard.category_api_responses,
    dashboard.dashboard_category_rows,
    modelling.fit_preprocessor,
    quality.numeric_profile,
    quality.raw_value_counts,
    quality.repeated_customer_ids,
    segments.all_cross_segments,
    segments.churn_by_category,
    segments.overall_metrics,
]


def check(spark, data_dir, query):
    assert_matches_sql(
        query(spark, data_dir),
        data_dir,
        REFERENCE_SQL[query],
        0.0100001 if query in CENT_ROUNDED_QUERIES else 1e-9,
    )


@pytest.fixture(scope="class")
def comparisons(request, spark):
    """Run the test class's selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.cls.tables)
    selected_queries = [
        item.callspec.params["query"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    settings = LOWEST_LIMITS if request.cls.beyond_limits else {}
    with session_settings(spark, settings), ThreadPoolExecutor(4) as pool:
        yield {
            query: pool.submit(check, spark, data_dir, query)
            for query in selected_queries
        }


class SqlParityBase:
    tables: str
    beyond_limits = False

    def test_matches_reference_sql(self, comparisons, query):
        comparisons[query].result()


@pytest.mark.parametrize("query", REFERENCE_SQL)
class TestGeneratedTables(SqlParityBase):
    tables = "medium_dir"


@pytest.mark.parametrize("query", REFERENCE_SQL)
class TestAwkwardTables(SqlParityBase):
    tables = "awkward_dir"


@pytest.mark.parametrize("query", REFERENCE_SQL)
class TestTablesWithoutValues(SqlParityBase):
    tables = "hollow_dir"


@pytest.mark.parametrize("query", SIZE_DEPENDENT_QUERIES)
class TestRoutesForLargeTables(SqlParityBase):
    tables = "awkward_dir"
    beyond_limits = True
