"""Queries on the product catalogue."""

from pyspark.sql import DataFrame, SparkSession

from churnforge.jobs import catalogue as jobs
from churnforge.reports import catalogue
from churnforge.runtime.scratch import new_scratch_path
from churnforge.sources.tables import load, load_raw_table

_LISTINGS = "product_listings"


def catalogue_exploration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the catalogue exploration job and return price statistics by category."""
    return jobs.explore_catalogue(
        load(spark, data_dir, _LISTINGS),
        new_scratch_path(spark, "catalogue-exploration"),
    )


def export_catalogue_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the catalogue as CSV and return the rows read back from the files."""
    return jobs.export_catalogue(
        load(spark, data_dir, _LISTINGS), new_scratch_path(spark, "catalogue-export")
    )


def catalogue_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's data type and null count, ranked by descending null count."""
    return catalogue.build_overview(load(spark, data_dir, _LISTINGS))


def catalogue_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five listings by product ID."""
    return catalogue.preview_listings(load(spark, data_dir, _LISTINGS))


def catalogue_filter_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listings that match each standard province and price filter."""
    return catalogue.filter_counts(load(spark, data_dir, _LISTINGS))


def top_priced_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-priced premium listings in the home province."""
    return catalogue.get_top_priced_listings(load_raw_table(spark, data_dir, _LISTINGS))


def catalogue_sorted_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all listings by descending price."""
    return catalogue.rank_by_price(load(spark, data_dir, _LISTINGS))


def price_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for all prices."""
    return catalogue.price_statistics(load(spark, data_dir, _LISTINGS))


def province_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product counts and price statistics for the two comparison provinces."""
    return catalogue.province_prices(load(spark, data_dir, _LISTINGS))


def top_categories_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each province's top three categories by listing count."""
    return catalogue.get_top_categories(load(spark, data_dir, _LISTINGS))


def subcategory_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose price is an outlier within their subcategory."""
    return catalogue.find_price_outliers(load(spark, data_dir, _LISTINGS))


def approx_price_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate price quartiles by province and category."""
    return catalogue.approximate_price_quartiles(load(spark, data_dir, _LISTINGS))
