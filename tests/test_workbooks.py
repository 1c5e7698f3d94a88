"""Tests for reading uploaded workbooks. The corrupt files are synthetic."""

import contextlib
import random

import pandas as pd
import pytest

from churnforge.jobs import ingestion as jobs
from churnforge.plans import feeds, ingestion
from churnforge.schema import CUSTOMERS, LAYOUTS, PRODUCTS, TABLE_SCHEMAS
from churnforge.sources import inputs, uploads, xlsx
from churnforge.sources.runs import require_current_run
from churnforge.sources.workbooks import decode_workbooks
from tests.support.compare import assert_same_rows, rows_of
from tests.support.files import (
    RawCellXml,
    read_csv_output,
    read_sheet_cells,
    read_uploads,
    cast_cells,
    make_upload,
    make_workbook,
)
from tests.support.learning import stage_of

HEADER = PRODUCTS.headers
LISTING_ROW = [1, "家电", "冰箱", "title", 9.5, "广东", "500+"]


def expected_rows(data_dir, layout):
    return [
        (file["file_id"], row_number, *cast_cells(cells, layout))
        for file in read_uploads(data_dir, "workbook_files")
        if file["kind"] == layout.kind
        for row_number, cells in read_sheet_cells(file["content"], layout)[1].items()
    ]


def decode(spark, *files):
    return decode_workbooks(
        spark.createDataFrame(list(files), TABLE_SCHEMAS["workbook_files"])
    )


@pytest.mark.parametrize(
    ("query", "layout"),
    [
        (ingestion.ingest_customer_workbooks, CUSTOMERS),
        (ingestion.ingest_product_workbooks, PRODUCTS),
    ],
)
def test_ingested_rows_match_reference_reader(spark, medium_dir, query, layout):
    assert_same_rows(
        rows_of(query(spark, medium_dir)), expected_rows(medium_dir, layout)
    )


def test_ingestion_status_and_row_counts_match_reference_reader(spark, medium_dir):
    expected = []
    for file in read_uploads(medium_dir, "workbook_files"):
        status, rows = read_sheet_cells(file["content"], LAYOUTS[file["kind"]])
        expected.append((file["file_id"], file["kind"], status, len(rows)))
    assert_same_rows(rows_of(feeds.stream_workbook_intake(spark, medium_dir)), expected)


def test_lifecycle_report_matches_pandas_reference(spark, medium_dir):
    sheet_pdf = pd.DataFrame(
        [row[2:] for row in expected_rows(medium_dir, CUSTOMERS)],
        columns=CUSTOMERS.names,
    )
    sheet_pdf = sheet_pdf.drop_duplicates()
    sheet_pdf = sheet_pdf.fillna(sheet_pdf[["tenure", "order_count"]].median())
    expected = [
        (
            stage,
            len(stage_pdf),
            stage_pdf.customer_id.nunique(),
            int(stage_pdf.churn.sum()),
        )
        + tuple(stage_pdf[["churn", "order_count", "cashback_amount"]].mean().tolist())
        for stage, stage_pdf in sheet_pdf.groupby(sheet_pdf.tenure.map(stage_of))
    ]
    assert_same_rows(
        rows_of(ingestion.workbooks_to_lifecycle_report(spark, medium_dir)), expected
    )


def test_parses_all_cell_types(spark):
    rich_text = RawCellXml(
        't="inlineStr"><is><r><rPr><b/></rPr><t>bo</t></r><r><t>ld</t></r><rPh><t>guide</t></rPh></is>'
    )
    error, formula, style_only = (
        RawCellXml('t="e"><v>#REF!</v>'),
        RawCellXml('t="str"><f>A1</f><v>x</v>'),
        RawCellXml('s="1">'),
    )
    rows = [
        HEADER + ["extra"],
        [
            2**53 + 1,
            rich_text,
            formula,
            " a\nb ",
            RawCellXml("><v>1.5E-3</v>"),
            "NA",
            37,
        ],
        [True, error, "", "null", "1.5E-3", None, False],
        [style_only, None],
        [" 12.0 ", "N/A", " NA", "NaN", "1,250"],
        [1.5, None, None, None, " -3. "],
        [None] * 7 + ["only an extra cell"],
    ]
    parsed_df = uploads.parse_accepted_rows(
        decode(
            spark, make_upload(1, "products", make_workbook({"any": rows, "later": []}))
        ),
        PRODUCTS,
    )
    assert_same_rows(
        rows_of(parsed_df.drop("file_id")),
        [
            (2, 2**53 + 1, "bold", "x", " a\nb ", 0.0015, None, "37"),
            (3, 1, None, None, None, None, None, "0"),
            (5, 12, None, " NA", None, None, None, None),
            (6, None, None, None, None, -3.0, None, None),
            (7, None, None, None, None, None, None, None),
        ],
    )


def test_columns_are_resolved_by_header(spark):
    content = make_workbook(
        {"tab": [["note", *reversed(HEADER)], ["x", *reversed(LISTING_ROW)]]}
    )
    assert rows_of(
        uploads.parse_accepted_rows(
            decode(spark, make_upload(1, "products", content)), PRODUCTS
        )
    ) == [(1, 2, *LISTING_ROW)]


def test_invalid_files_are_rejected_with_reason_and_produce_no_rows(spark):
    valid_xlsx = make_workbook({"tab": [HEADER, LISTING_ROW, LISTING_ROW]})
    cases = {
        1: ("invoices", valid_xlsx, "unknown_kind"),
        2: ("products", None, "unreadable"),
        3: ("products", b"<html></html>", "unreadable"),
        4: ("products", valid_xlsx[: len(valid_xlsx) // 2], "unreadable"),
        5: (
            "products",
            make_workbook(
                {"tab": [HEADER, LISTING_ROW, LISTING_ROW]}, cut_sheets_at=-40
            ),
            "unreadable",
        ),
        6: ("customers", valid_xlsx, "no_sheet"),
        7: (
            "products",
            make_workbook({"tab": [HEADER[1:], LISTING_ROW[1:]]}),
            "missing_columns",
        ),
        8: (
            "products",
            make_workbook({"tab": [[], HEADER, LISTING_ROW]}),
            "missing_columns",
        ),
    }
    records_df = decode(
        spark,
        *(
            make_upload(file_id, kind, content)
            for file_id, (kind, content, _) in cases.items()
        ),
    )
    rejection_reasons = {
        row.file_id: row.reason for row in uploads.refused_files(records_df).collect()
    }
    assert rejection_reasons == {
        file_id: reason for file_id, (_, _, reason) in cases.items()
    }
    assert records_df.where("position > 0").isEmpty()


def test_reads_all_rows_of_sheet_spanning_multiple_batches(spark):
    content = make_workbook(
        {"tab": [HEADER, *([product_id] for product_id in range(10_000))]}
    )
    parsed_df = uploads.parse_accepted_rows(
        decode(spark, make_upload(1, "products", content)), PRODUCTS
    )
    assert sorted(rows_of(parsed_df.select("position", "product_id"))) == [
        (n + 2, n) for n in range(10_000)
    ]


def test_reads_workbook_directory_and_reports_rejected_files(spark, tmp_path, output):
    input_dir = tmp_path / "desks"
    (input_dir / "second").mkdir(parents=True)
    (input_dir / "a.xlsx").write_bytes(make_workbook({"tab": [HEADER, LISTING_ROW]}))
    (input_dir / "second" / "b.XLSX").write_bytes(
        make_workbook({"tab": [HEADER, LISTING_ROW]})
    )
    (input_dir / "notes.txt").write_text("not a workbook")
    assert (
        rows_of(inputs.read_sheet(spark, str(input_dir), PRODUCTS, "xlsx"))
        == [tuple(LISTING_ROW)] * 2
    )

    (input_dir / "broken.xlsx").write_bytes(b"PK")
    with pytest.raises(ValueError, match=r"broken\.xlsx is refused as unreadable"):
        inputs.read_sheet(spark, str(input_dir), PRODUCTS, "xlsx")
    files_df = uploads.read_folder(spark, str(input_dir), "products", "xlsx")
    assert jobs.ingest_workbooks(files_df, PRODUCTS, output).count() == 2
    [rejected_file] = read_csv_output(
        require_current_run(spark, output).path("refused_files")
    )
    assert rejected_file["file_name"].endswith("broken.xlsx")


def test_cells_without_reference_use_next_column():
    content = make_workbook(
        {"tab": [[None] * 24 + [RawCellXml("><v>1</v></c><c><v>2</v></c><c><v>3</v>")]]}
    )
    assert list(xlsx.read_sheet_rows(content, None)) == [
        (1, {"Y": ("1", True), "Z": ("2", True), "AA": ("3", True)})
    ]


def test_single_byte_corruption_raises_or_leaves_rows_unchanged():
    valid_xlsx = make_workbook({"tab": [HEADER, LISTING_ROW]})
    expected = list(xlsx.read_sheet_rows(valid_xlsx, None))
    rng = random.Random(2)
    for offset in range(len(valid_xlsx)):
        with contextlib.suppress(xlsx.CorruptWorkbookError):
            assert (
                list(
                    xlsx.read_sheet_rows(
                        valid_xlsx[:offset]
                        + rng.randbytes(1)
                        + valid_xlsx[offset + 1 :],
                        None,
                    )
                )
                == expected
            )
