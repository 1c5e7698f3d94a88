"""Queries on uploaded workbooks and CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.jobs import ingestion as jobs
from churnforge.operators.reshape import union_with_tag
from churnforge.runtime.scratch import new_scratch_path
from churnforge.schema import CUSTOMERS, LAYOUTS, PRODUCTS
from churnforge.sources.csv_uploads import decode_csv, infer_schemas
from churnforge.sources.tables import load
from churnforge.sources.uploads import FILE_COLUMNS, get_files_without_rows
from churnforge.sources.workbooks import decode_workbooks

_WORKBOOKS = "workbook_files"
_CSV_FILES = "csv_files"


def ingest_customer_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all customer workbooks and return typed rows with their source file and row number."""
    uploads_df = load(spark, data_dir, _WORKBOOKS)
    return jobs.ingest_workbooks(
        uploads_df, CUSTOMERS, new_scratch_path(spark, "customer-workbooks")
    )


def ingest_product_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all product workbooks and return typed rows with their source file and row number."""
    uploads_df = load(spark, data_dir, _WORKBOOKS)
    return jobs.ingest_workbooks(
        uploads_df, PRODUCTS, new_scratch_path(spark, "product-workbooks")
    )


def ingest_customer_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all customer CSV files and return typed rows with their source file and record number."""
    return jobs.ingest_csv(
        load(spark, data_dir, _CSV_FILES),
        CUSTOMERS,
        new_scratch_path(spark, "customer-csv"),
    )


def ingest_product_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all product CSV files and return typed rows with their source file and record number."""
    return jobs.ingest_csv(
        load(spark, data_dir, _CSV_FILES),
        PRODUCTS,
        new_scratch_path(spark, "product-csv"),
    )


def infer_csv_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file."""
    return infer_schemas(load(spark, data_dir, _CSV_FILES))


def workbooks_to_lifecycle_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn by lifecycle stage directly from the customer workbooks."""
    return jobs.report_workbook_lifecycle(
        load(spark, data_dir, _WORKBOOKS), new_scratch_path(spark, "workbook-lifecycle")
    )


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report CSV schema drift: missing columns, extra columns and text in numeric columns."""
    return jobs.report_csv_schemas(
        load(spark, data_dir, _CSV_FILES), new_scratch_path(spark, "csv-schemas")
    )


def refused_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return workbooks and CSV files that produce no rows, with a rejection reason for the uploader."""
    csv_files_df = load(spark, data_dir, _CSV_FILES)
    csv_records_df = decode_csv(csv_files_df, CUSTOMERS).union(
        decode_csv(csv_files_df, PRODUCTS)
    )
    unknown_kind_df = csv_files_df.filter(~F.col("kind").isin(*LAYOUTS)).select(
        *FILE_COLUMNS, F.lit("unknown_kind")
    )
    rejected_by_format = {
        "xlsx": get_files_without_rows(
            decode_workbooks(load(spark, data_dir, _WORKBOOKS))
        ),
        "csv": get_files_without_rows(csv_records_df).union(unknown_kind_df),
    }
    return union_with_tag(rejected_by_format, "file_format")
