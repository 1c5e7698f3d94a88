"""Exploratory reports on the product catalogue."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge.operators import sketches
from churnforge.operators.aggregation import Measure, summarize
from churnforge.operators.ordering import (
    SORT_ORDER,
    descending,
    number_few_rows,
    number_report_rows,
    number_rows,
    slice_rows,
    get_top_n_rows,
)
from churnforge.operators.outliers import find_group_outliers
from churnforge.operators.profiling import describe, build_null_report
from churnforge.operators.selection import count_matches, filter_not_null

HOME_PROVINCE = "广东"
COMPARED_PROVINCES = ("广东", "江苏")
PREMIUM_PRICE = 1000

FILTERS = {
    "guangdong": "province = '广东'",
    "guangdong_premium": f"province = '广东' AND price >= {PREMIUM_PRICE}",
    "zhejiang_jiangsu": "province IN ('浙江', '江苏')",
    "guangdong_jiangsu": "province IN ('广东', '江苏')",
}

PREVIEW_COLUMNS = ("product_id", "category", "price")

_LISTINGS = Measure("listings", "*", "rows")
_PRICE_MEASURES = (
    _LISTINGS,
    Measure("products", "product_id", "count"),
    Measure("avg_price", "price", "mean"),
    Measure("median_price", "price", "median"),
)


def _round_prices(report: DataFrame, columns: Sequence[str]) -> DataFrame:
    return report.withColumns({name: F.bround(name, 2) for name in columns})


def build_overview(listings: DataFrame) -> DataFrame:
    """Profile the table's shape, data types and null counts, ranking columns by descending null count."""
    return number_few_rows(
        build_null_report(listings), [descending("null_count"), "ordinal"]
    )


def preview_listings(listings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the first `limit` listings ordered by product ID."""
    return slice_rows(listings, PREVIEW_COLUMNS, 0, limit, PREVIEW_COLUMNS)


def filter_counts(
    listings: DataFrame, filters: Mapping[str, str] = FILTERS
) -> DataFrame:
    """Return the count and share of listings that match each named SQL predicate."""
    counts = count_matches(listings, filters)
    return counts.selectExpr(
        "name AS filter_name",
        "matches AS listings",
        "try_divide(matches, row_count) AS share",
    )


def get_top_priced_listings(
    listings: DataFrame,
    province: str = HOME_PROVINCE,
    min_price: float = PREMIUM_PRICE,
    limit: int = 10,
) -> DataFrame:
    """Return a province's highest-priced premium listings.

    The input may still contain NaN prices, which allows both predicates to be pushed down to the scan.
    """
    premium = listings.filter(
        (F.col("province") == province)
        & (F.col("price") >= min_price)
        & ~F.isnan("price")
    )
    top = get_top_n_rows(
        premium,
        [descending("price"), "product_id", "category", "subcategory", "sales_text"],
        limit,
    )
    return top.select(
        SORT_ORDER,
        "product_id",
        "category",
        "subcategory",
        "price",
        "province",
        "sales_text",
    )


def rank_by_price(listings: DataFrame) -> DataFrame:
    """Rank all listings by descending price."""
    ranked = number_rows(
        listings.select(*PREVIEW_COLUMNS),
        [descending("price"), "product_id", "category"],
    )
    return ranked.select(SORT_ORDER, *PREVIEW_COLUMNS)


def price_statistics(listings: DataFrame) -> DataFrame:
    """Return one row with the count, mean, standard deviation, min, max and exact quartiles of all prices."""
    stat_cols = [
        "mean_price",
        "std_price",
        "min_price",
        "q1",
        "median_price",
        "q3",
        "max_price",
    ]
    return _round_prices(
        describe(listings, ["price"])
        .drop("column_name")
        .toDF("price_count", *stat_cols),
        stat_cols,
    )


def summarize_prices_by(listings: DataFrame, dimension: str) -> DataFrame:
    """Compute the listing count, non-null product ID count, and mean and exact median price by `dimension`."""
    return _round_prices(
        summarize(listings, [dimension], _PRICE_MEASURES), ["avg_price", "median_price"]
    )


def category_prices(listings: DataFrame) -> DataFrame:
    """Summarize prices by category, ranked by descending average price."""
    return number_report_rows(
        summarize_prices_by(listings, "category"), [descending("avg_price"), "category"]
    )


def filter_by_provinces(
    listings: DataFrame, provinces: Sequence[str] = COMPARED_PROVINCES
) -> DataFrame:
    return listings.filter(F.col("province").isin(*provinces))


def province_prices(
    listings: DataFrame, provinces: Sequence[str] = COMPARED_PROVINCES
) -> DataFrame:
    return summarize_prices_by(
        filter_by_provinces(listings, provinces), "province"
    ).drop("listings")


def get_top_categories(listings: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top categories by listing count in each province."""
    counts = summarize(listings, ["province", "category"], [_LISTINGS])
    top = get_top_n_rows(
        counts, [descending("listings"), "category"], limit, within=["province"]
    )
    return top.select("province", SORT_ORDER, "category", "listings")


def find_price_outliers(listings: DataFrame) -> DataFrame:
    """Return listings whose price is an outlier within their subcategory."""
    prices = listings.select("product_id", "category", "subcategory", "price")
    return find_group_outliers(prices, "price", ["category", "subcategory"])


def approximate_price_quartiles(
    listings: DataFrame, keys: Sequence[str] = ("province", "category")
) -> DataFrame:
    """Compute approximate price quartiles per group using sketches, along with the exact count and mean."""
    aggregates = {
        "price_count": sketches.exact_count(),
        "sum": sketches.exact_sum("price"),
        "at": sketches.approx_quartiles("price"),
    }
    return sketches.aggregate_two_phase(
        filter_not_null(listings, [*keys, "price"]), keys, aggregates
    ).selectExpr(
        *keys,
        "price_count",
        "sum / price_count AS avg_price",
        "at[0] AS q1",
        "at[1] AS median_price",
        "at[2] AS q3",
    )
