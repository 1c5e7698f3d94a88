"""Jobs that ingest uploaded files into typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnforge import domain
from churnforge.operators.aggregation import ROW_COUNT, summarize
from churnforge.operators.cleaning import CleaningConfig, clean
from churnforge.reports import measures as m
from churnforge.runtime.scratch import cached
from churnforge.schema import CUSTOMERS, SheetLayout
from churnforge.sources import csv_uploads
from churnforge.sources.runs import publish
from churnforge.sources.uploads import (
    parse_accepted_rows,
    refused_files,
    refused_records,
)
from churnforge.sources.workbooks import decode_workbooks

_LIFECYCLE_CLEANING = CleaningConfig(
    drop_copies=True, median_columns=("tenure", "order_count")
)
_LIFECYCLE_MEASURES = (
    ROW_COUNT,
    m.DISTINCT_USERS,
    m.CHURNED,
    m.CHURN_RATE,
    m.AVG_ORDERS,
    m.AVG_CASHBACK,
)
_LIFECYCLE_COLUMNS = (
    domain.CUSTOMER_ID,
    domain.CHURN,
    "tenure",
    "order_count",
    "cashback_amount",
)


def _decode_workbook_uploads(uploads: DataFrame, layout: SheetLayout) -> DataFrame:
    return decode_workbooks(uploads.filter(F.col("kind") == layout.kind))


def _list_rejected_files(records: DataFrame) -> DataFrame:
    return refused_files(records).orderBy("file_name", "file_id")


def ingest_workbooks(uploads: DataFrame, layout: SheetLayout, output: str) -> DataFrame:
    """Ingest workbooks into the typed table `rows`, and list rejected files in `refused_files`."""
    with publish(uploads.sparkSession, output) as run, cached(
        _decode_workbook_uploads(uploads, layout)
    ) as records:
        run.write_csv("refused_files", _list_rejected_files(records))
        return run.write_table(
            "rows", parse_accepted_rows(records, layout, "sheet_row")
        )


def ingest_csv(uploads: DataFrame, layout: SheetLayout, output: str) -> DataFrame:
    """Ingest CSV files into the typed table `rows`, and write rejects to `refused_files` and `refused_records`."""
    with publish(uploads.sparkSession, output) as run, cached(
        csv_uploads.decode_csv(uploads, layout)
    ) as records:
        run.write_csv("refused_files", _list_rejected_files(records))
        run.write_json("refused_records", refused_records(records))
        return run.write_table(
            "rows", parse_accepted_rows(records, layout, "record_number")
        )


def report_csv_schemas(uploads: DataFrame, output: str) -> DataFrame:
    """Infer the schema of each CSV file, and return a report of any `drift` from the declared schema."""
    with publish(uploads.sparkSession, output) as run:
        inferred_schemas = run.write_table(
            "schemas", csv_uploads.infer_schemas(uploads)
        )
        return run.write_csv(
            "drift", csv_uploads.detect_schema_drift(uploads, inferred_schemas)
        )


def report_workbook_lifecycle(uploads: DataFrame, output: str) -> DataFrame:
    """Report churn by lifecycle stage directly from customer workbooks. Repeated uploads are deduplicated."""
    with publish(uploads.sparkSession, output) as run, cached(
        _decode_workbook_uploads(uploads, CUSTOMERS)
    ) as records:
        parsed_df = parse_accepted_rows(records, CUSTOMERS).select(*CUSTOMERS.names)
        customers = domain.with_stage(
            clean(parsed_df, _LIFECYCLE_CLEANING, keep=_LIFECYCLE_COLUMNS)
        )
        # The churn count is unknown for a stage with no labeled rows, so report null rather than zero.
        churned = F.when(F.isnotnull("churn_rate"), F.col("churned"))
        report = summarize(customers, ["stage"], _LIFECYCLE_MEASURES).withColumn(
            "churned", churned
        )
        reports = {
            "churn_by_lifecycle": report.orderBy(domain.stage_sort_key()),
            "refused_files": _list_rejected_files(records),
        }
        return run.write_reports(reports)["churn_by_lifecycle"]
