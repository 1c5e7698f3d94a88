"""Jobs that profile and export the product catalogue."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from churnforge.operators.ordering import SORT_ORDER
from churnforge.operators.selection import get_columns_by_type
from churnforge.reports import catalogue
from churnforge.runtime.parallel import repartition_small_scan
from churnforge.runtime.session import copy_to_new_session
from churnforge.schema import PRODUCTS
from churnforge.sources.runs import publish


def explore_catalogue(listings: DataFrame, output: str) -> DataFrame:
    """Profile the product sheet, filter it, and compare prices by category and province."""
    filtered_df = catalogue.filter_by_provinces(listings)
    with publish(listings.sparkSession, output) as run:
        reports = run.write_reports(
            {
                "category_prices": lambda: catalogue.category_prices(listings),
                "price_statistics": lambda: catalogue.price_statistics(listings),
                "province_prices": lambda: catalogue.province_prices(listings).orderBy(
                    "province"
                ),
                "province_top_categories": catalogue.get_top_categories(
                    filtered_df
                ).orderBy("province", SORT_ORDER),
                "overview": catalogue.build_overview(listings),
                "first_rows": catalogue.preview_listings(listings),
                "dearest_listings": catalogue.get_top_priced_listings(listings),
                "filter_counts": catalogue.filter_counts(listings),
            }
        )
    return reports["category_prices"]


def export_catalogue(listings: DataFrame, output: str) -> DataFrame:
    """Export the catalogue as CSV with its source headers, and verify the exported headers and row count.

    Spreadsheets do not distinguish empty strings from missing values, so empty strings are exported as null.
    """
    empty_to_null = {
        name: F.nullif(F.col(name), F.lit(""))
        for name in get_columns_by_type(listings, StringType)
    }
    # Count rows during the write. If observed before a shuffle, a retried task would count its rows twice.
    observation = Observation()
    export_df = copy_to_new_session(
        repartition_small_scan(listings).withColumns(empty_to_null)
    ).observe(observation, F.count("*").alias("rows"))
    with publish(listings.sparkSession, output) as run:
        written_df = run.write_csv("catalogue", export_df, PRODUCTS.header_of)
        run.verify_csv("catalogue", PRODUCTS.headers, observation.get["rows"])
    return written_df
