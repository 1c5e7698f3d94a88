"""Tests for CSV upload ingestion and CSV export round trips. All malformed input is synthetic."""

import csv
import io
import random
import re
from pathlib import Path

import pytest

from churnforge.jobs import ingestion as jobs
from churnforge.plans import ingestion
from churnforge.schema import CUSTOMERS, LAYOUTS, PRODUCTS, TABLE_SCHEMAS
from churnforge.sources import exports, inputs, uploads
from churnforge.sources.csv_uploads import decode_csv, infer_schemas
from churnforge.sources.runs import require_current_run
from churnforge.sources.tables import load
from tests.support.awkward_tables import EDGE_CASE_TEXTS, write_table
from tests.support.compare import assert_same_rows, rows_of
from tests.support.files import (
    NULL_MARKERS,
    parse_csv_records,
    read_csv_output,
    read_json_output,
    read_sheet_cells,
    read_uploads,
    cast_cells,
    make_upload,
    make_workbook,
)
from tests.support.settings import session_settings

HEADER = ",".join(PRODUCTS.headers)


def make_uploads(spark, *contents):
    encoded = [
        content.encode() if isinstance(content, str) else content
        for content in contents
    ]
    files = [
        make_upload(file_id, "products", content)
        for file_id, content in enumerate(encoded)
    ]
    return spark.createDataFrame(files, TABLE_SCHEMAS["csv_files"])


def expected_rows(files, layout):
    rows = []
    for file in files:
        header, *records = parse_csv_records(file["content"]) or [[]]
        if file["kind"] == layout.kind and set(layout.headers) <= set(header):
            rows += [
                (
                    file["file_id"],
                    record_number,
                    *cast_cells(dict(zip(header, record)), layout),
                )
                for record_number, record in enumerate(records, 1)
                if len(record) == len(header)
            ]
    return rows


def infer_expected_type(values):
    non_null = [value.strip(" ") for value in values if value not in NULL_MARKERS]
    if not values or not all(
        re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", value)
        for value in non_null
    ):
        return "string"
    integers = [
        value
        for value in non_null
        if re.fullmatch(r"[+-]?\d+", value) and -(2**63) <= int(value) < 2**63
    ]
    return "bigint" if len(integers) == len(values) else "double"


@pytest.mark.parametrize(
    ("query", "layout"),
    [
        (ingestion.ingest_customer_csv, CUSTOMERS),
        (ingestion.ingest_product_csv, PRODUCTS),
    ],
)
def test_ingested_rows_match_python_csv_module(spark, medium_dir, query, layout):
    assert_same_rows(
        rows_of(query(spark, medium_dir)),
        expected_rows(read_uploads(medium_dir, "csv_files"), layout),
    )


def test_inferred_schemas_match_reference_implementation(spark, medium_dir):
    expected = []
    for file in read_uploads(medium_dir, "csv_files"):
        header, *records = parse_csv_records(file["content"]) or [[]]
        for ordinal, column_name in enumerate(header):
            values = [
                record[ordinal] for record in records if len(record) == len(header)
            ]
            null_count = sum(value in NULL_MARKERS for value in values)
            expected.append(
                (
                    file["file_id"],
                    ordinal,
                    column_name,
                    infer_expected_type(values),
                    len(values),
                    null_count,
                )
            )
    assert_same_rows(rows_of(ingestion.infer_csv_schemas(spark, medium_dir)), expected)


def test_fuzzed_quoting_matches_python_csv_module(spark):
    rng = random.Random(3)
    contents = []
    for _ in range(60):
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        line_ending = rng.choice(["\n", "\r\n"])
        rows = [
            rng.choices([*EDGE_CASE_TEXTS, "7", " 3.0 "], k=num_fields)
            for num_fields in rng.choices([0, 1, 7, 7, 7, 8], k=20)
        ]
        csv.writer(buffer, quoting=quoting, lineterminator=line_ending).writerows(
            [PRODUCTS.headers, *rows]
        )
        contents.append(rng.choice(["", exports.BYTE_ORDER_MARK]) + buffer.getvalue())
        fuzzed_text = "".join(
            rng.choices(['"', '""', ",", ",", ",", ",", "a", " ", "\n", "\r\n"], k=300)
        )
        contents.append(f"{HEADER}\n{fuzzed_text}")
    uploads_df = make_uploads(spark, *contents)
    actual_df = uploads.parse_accepted_rows(decode_csv(uploads_df, PRODUCTS), PRODUCTS)
    assert_same_rows(rows_of(actual_df), expected_rows(uploads_df.collect(), PRODUCTS))


def test_parses_million_character_field(spark):
    title = 'a,"\n' * 250_000
    escaped_title = title.replace('"', '""')
    records_df = decode_csv(
        make_uploads(spark, f'{HEADER}\n1,,,"{escaped_title}",,,'), PRODUCTS
    )
    assert uploads.parse_accepted_rows(records_df, PRODUCTS).first().title == title


def test_rejected_files_and_records_are_quarantined_with_reason(spark, output):
    mixed_csv = f"\n{HEADER}\r\n1,a\r\n\r\n2,a,b,c,1,d,e\r\n3,a,b,c,1,d,e,f"
    uploads_df = make_uploads(
        spark,
        None,
        b"",
        exports.BYTE_ORDER_MARK + "\n",
        HEADER.encode("gbk"),
        "商品id\n1",
        HEADER,
        mixed_csv,
    )
    assert rows_of(jobs.ingest_csv(uploads_df, PRODUCTS, output)) == [
        (6, 2, 2, "a", "b", "c", 1.0, "d", "e")
    ]

    run = require_current_run(spark, output)
    rejection_reasons = {
        int(file["file_id"]): file["reason"]
        for file in read_csv_output(run.path("refused_files"))
    }
    assert rejection_reasons == {
        0: "no_content",
        1: "empty",
        2: "empty",
        3: "not_utf8",
        4: "missing_columns",
    }
    rejected_records = read_json_output(run.path("refused_records"))
    assert [
        (row["record_number"], row["reason"], row["fields"][0])
        for row in rejected_records
    ] == [
        (1, "too_few_fields", "1"),
        (3, "too_many_fields", "3"),
    ]


def test_type_inference_scans_all_records(spark):
    text = (
        "whole,gap,huge,exponent,void,late\n"
        + " +1 ,1,1,1,,1\n" * 500
        + f"-2,NA,{2**63},1e-3,null,1 2\nshort\n"
    )
    actual_df = infer_schemas(make_uploads(spark, text, "lonely")).drop(
        "file_id", "ordinal"
    )
    assert_same_rows(
        rows_of(actual_df),
        [
            ("whole", "bigint", 501, 0),
            ("gap", "double", 501, 1),
            ("huge", "double", 501, 0),
            ("exponent", "double", 501, 0),
            ("void", "double", 501, 501),
            ("late", "string", 501, 0),
            ("lonely", "string", 0, 0),
        ],
    )


def test_export_round_trips_in_spark_and_python(spark, output):
    rows = [
        (text, 0.1 + i * 1e15, 2**62 + i, text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, None])
    ]
    df = spark.createDataFrame(
        rows, "first string, amount double, id bigint, last string"
    )
    exports.write_csv(df, output, {"first": "标题"})
    assert_same_rows(
        rows_of(exports.read_export(spark, output, df.schema)), rows, tolerance=0
    )
    for ordinal, name in enumerate(df.columns):
        single_column_df = exports.read_export(spark, output, df.schema).select(name)
        assert_same_rows(
            rows_of(single_column_df), [(row[ordinal],) for row in rows], tolerance=0
        )
    assert sorted(record["标题"] for record in read_csv_output(output)) == sorted(
        [*EDGE_CASE_TEXTS, ""]
    )


def test_read_sheet_accepts_source_headers_or_column_names(spark, small_dir, tmp_path):
    snapshot_df = load(spark, small_dir, "customer_snapshot")
    for name, headers in {"named": {}, "headed": CUSTOMERS.header_of}.items():
        exports.write_csv(
            snapshot_df.select(*reversed(snapshot_df.columns)),
            str(tmp_path / name),
            headers,
        )
        assert_same_rows(
            rows_of(inputs.read_sheet(spark, str(tmp_path / name), CUSTOMERS, "csv")),
            rows_of(snapshot_df),
        )


def test_read_csv_infers_types_for_folder(spark, tmp_path):
    (tmp_path / "a.csv").write_text("编号,amount,note\n1,2.5,x\n", encoding="utf-8-sig")
    actual_df = exports.read_csv(spark, str(tmp_path), infer_types=True)
    assert actual_df.dtypes == [
        ("编号", "int"),
        ("amount", "double"),
        ("note", "string"),
    ]


def test_reports_schema_drift(spark, output):
    renamed_header = HEADER.replace("省份", "地区")
    uploads_df = make_uploads(
        spark,
        f"{HEADER}\n,a,b,c,1,d,5",
        f"{renamed_header}\n1,a,b,c,待定,d,e",
        HEADER,
        None,
    )
    assert_same_rows(
        rows_of(jobs.report_csv_schemas(uploads_df, output).drop("file_name", "kind")),
        [
            (1, "省份", "string", None, "missing"),
            (1, "地区", None, "string", "extra"),
            (1, "商品价格", "double", "string", "not_a_number"),
        ],
    )


def test_rejects_exactly_the_uploads_with_no_valid_rows(spark, medium_dir):
    def has_valid_rows(file):
        header, *records = parse_csv_records(file["content"]) or [[]]
        return set(LAYOUTS[file["kind"]].headers) <= set(header) and len(header) in map(
            len, records
        )

    expected = [
        ("csv", file["file_id"])
        for file in read_uploads(medium_dir, "csv_files")
        if not has_valid_rows(file)
    ]
    expected += [
        ("xlsx", file["file_id"])
        for file in read_uploads(medium_dir, "workbook_files")
        if not read_sheet_cells(file["content"], LAYOUTS[file["kind"]])[1]
    ]
    assert_same_rows(
        rows_of(
            ingestion.refused_uploads(spark, medium_dir).select(
                "file_format", "file_id"
            )
        ),
        expected,
    )


def test_rejects_header_only_and_unknown_kind_uploads_in_both_formats(spark, tmp_path):
    for table, header_only in {
        "csv_files": HEADER.encode(),
        "workbook_files": make_workbook({"tab": [PRODUCTS.headers]}),
    }.items():
        write_table(
            tmp_path / f"{table}.parquet",
            table,
            [
                make_upload(1, "products", header_only),
                make_upload(2, "other", header_only),
            ],
        )
    assert_same_rows(
        rows_of(
            ingestion.refused_uploads(spark, str(tmp_path)).select(
                "file_format", "file_id", "reason"
            )
        ),
        [
            (extension, *rejection)
            for extension in ("csv", "xlsx")
            for rejection in [(1, "no_rows"), (2, "unknown_kind")]
        ],
    )


@pytest.mark.parametrize("extension", ["csv", "xlsx"])
def test_every_file_in_folder_is_loaded_or_rejected(spark, tmp_path, output, extension):
    job, valid_content = {
        "csv": (jobs.ingest_csv, f"{HEADER}\n1,a,b,c,1,d,e".encode()),
        "xlsx": (
            jobs.ingest_workbooks,
            make_workbook({"tab": [PRODUCTS.headers, [1]]}),
        ),
    }[extension]
    contents = {
        "a": valid_content,
        "in depth/ä 100%": valid_content,
        "_b": valid_content,
        ".c": valid_content,
        "_old/d": valid_content,
        "e": b"",
        "f": valid_content * 2,
    }
    for name, content in contents.items():
        file = tmp_path / "inbox" / f"{name}.{extension}"
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    input_dir = str(tmp_path / "inbox")
    with session_settings(spark, {uploads.MAX_FILE_BYTES_KEY: str(len(valid_content))}):
        assert (
            job(
                uploads.read_folder(spark, input_dir, "products", extension),
                PRODUCTS,
                output,
            ).count()
            == 2
        )
    rejected_files = read_csv_output(
        require_current_run(spark, output).path("refused_files")
    )
    assert sorted(
        (Path(file["file_name"]).stem, file["reason"]) for file in rejected_files
    ) == [
        *[(name, "hidden_name") for name in (".c", "_b", "d")],
        ("e", "empty"),
        ("f", "too_large"),
    ]
    with pytest.raises(ValueError, match=rf"\.{extension} is refused as"):
        inputs.read_sheet(spark, input_dir, PRODUCTS, extension)


def test_read_sheet_matches_ingestion_for_malformed_numbers_and_reordered_columns(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "a.csv").write_bytes(
        f'\n{HEADER}\n1,a,b,"c,\n""",12d,d,e\n\n2,a,b,,Infinity,NA,\n'.encode()
    )
    reordered_header = ",".join(["extra", *reversed(PRODUCTS.headers)])
    records = [reordered_header, 'x,e,d,"1,250",c,b,a,3', "x,e,d, 2.5 ,c,b,a,4.0"]
    (input_dir / "b[1].CSV").write_bytes("\r\n".join(records).encode("utf-8-sig"))
    sheet_rows = rows_of(inputs.read_sheet(spark, str(input_dir), PRODUCTS, "csv"))
    ingested_df = jobs.ingest_csv(
        uploads.read_folder(spark, str(input_dir), "products", "csv"), PRODUCTS, output
    )
    assert_same_rows(sheet_rows, rows_of(ingested_df.select(*PRODUCTS.names)))
    assert {row[0]: row[4] for row in sheet_rows} == {1: None, 2: None, 3: None, 4: 2.5}


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        (
            f"{HEADER}\n1,a,b,c,1,250,d,e",
            "has a record with too few or too many fields",
        ),
        (
            f"{HEADER},extra\n1,a,b,c,1,d,e",
            "has a record with too few or too many fields",
        ),
        ("商品id\n1", "lacks the columns"),
    ],
)
def test_malformed_csv_raises_error_with_file_name(spark, tmp_path, text, complaint):
    (tmp_path / "good.csv").write_bytes(f"{HEADER}\n1,a,b,c,1,d,e".encode())
    (tmp_path / "faulty.csv").write_bytes(text.encode())
    with pytest.raises(ValueError, match=rf"faulty\.csv {complaint}"):
        inputs.read_sheet(spark, str(tmp_path), PRODUCTS, "csv")
