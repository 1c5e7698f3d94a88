"""Decode a table of uploaded CSV files into records. See `sources.uploads` for both schemas.

Spark's CSV reader needs files on storage that share one header. Uploads are binary values in a table, each
with its own header, so they are parsed with Spark's string functions, without leaving the JVM.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.labels import first_match
from churnforge.functions.parsing import is_integer_text, is_null_token, is_number_text
from churnforge.runtime.parallel import repartition_small_scan
from churnforge.schema import LAYOUTS, SheetLayout
from churnforge.sources.exports import BYTE_ORDER_MARK
from churnforge.sources.uploads import FILE_COLUMNS, select_decoder_input

# A quote opens a quoted section only at the start of a field. All quantifiers are possessive, so matching takes
# linear time and constant stack space regardless of field length.
_QUOTED_FIELD_PATTERN = r'"((?:[^"]++|"")*+)"?+'
_RECORD_PATTERN = rf'(?:(?<![^,\n]){_QUOTED_FIELD_PATTERN}|[^"\r\n]++|"|\r(?!\n))++'
_FIELD_AFTER_COMMA_PATTERN = rf",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"


def _split_records(content: Column) -> Column:
    """Split file content into records, skipping blank lines. Return null if it is not valid UTF-8."""
    text = F.try_validate_utf8(content.cast("string"))
    return F.regexp_extract_all(
        F.ltrim(text, F.lit(BYTE_ORDER_MARK)), F.lit(_RECORD_PATTERN), 0
    )


def _parse_fields(record: Column) -> Column:
    """Split a record into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.regexp_extract(field, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
        )
        suffix = F.regexp_replace(field, rf"\A{_QUOTED_FIELD_PATTERN}", "")
        return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(
            field
        )

    quoted_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_FIELD_AFTER_COMMA_PATTERN), 1
    )
    return F.when(record.contains('"'), F.transform(quoted_fields, unquote)).otherwise(
        F.split(record, ",")
    )


def _with_header(uploads: DataFrame) -> DataFrame:
    """Add each file's raw `records`, plus its `header` and field count `width` (both null if it has no header)."""
    files = repartition_small_scan(select_decoder_input(uploads)).withColumn(
        "records", _split_records(F.col("content"))
    )
    return files.withColumn("header", _parse_fields(F.get("records", 0))).withColumn(
        "width", F.array_size("header")
    )


def _explode_records(files: DataFrame, *keep_cols: str) -> DataFrame:
    """Return one row per record with its `position` and `fields`. Position 0 is emitted even without a header."""
    records = files.select(
        *keep_cols, F.posexplode_outer("records").alias("position", "record")
    )
    position = F.coalesce("position", F.lit(0)).cast("bigint").alias("position")
    return records.select(
        *keep_cols, position, _parse_fields(F.col("record")).alias("fields")
    )


def decode_csv(uploads: DataFrame, layout: SheetLayout) -> DataFrame:
    """Decode the CSV uploads of `layout.kind` into records. Row positions start at 1 after the header.

    Files are rejected as `no_content`, `not_utf8`, `empty` or `missing_columns`, and individual rows as
    `too_few_fields` or `too_many_fields`. Rejections do not fail the job.
    """
    header, fields = F.col("header"), F.col("fields")
    field_indices = F.transform(
        F.lit(layout.headers),
        lambda title: F.array_position(header, title).cast("int") - 1,
    )
    file_rejection_reason = first_match(
        [
            (F.isnull("content"), "no_content"),
            (F.isnull("records"), "not_utf8"),
            (header.isNull(), "empty"),
            (F.array_contains("places", -1), "missing_columns"),
        ]
    )
    files = (
        _with_header(uploads.filter(F.col("kind") == layout.kind))
        .withColumn("places", field_indices)
        .withColumn("refusal", F.coalesce("refusal", file_rejection_reason))
        .withColumn("records", F.when(F.isnull("refusal"), F.col("records")))
    )

    width_diff = F.size(fields) - F.col("width")
    row_rejection_reason = first_match(
        [(width_diff < 0, "too_few_fields"), (width_diff > 0, "too_many_fields")]
    )
    cells = F.when(
        width_diff == 0, F.transform("places", lambda index: F.get(fields, index))
    ).otherwise(fields)
    return _explode_records(files, *FILE_COLUMNS, "places", "width", "refusal").select(
        *FILE_COLUMNS,
        "position",
        cells.alias("cells"),
        F.coalesce("refusal", row_rejection_reason).alias("refusal"),
    )


def infer_schemas(uploads: DataFrame) -> DataFrame:
    """Infer each file's schema as rows of `file_id, ordinal, header, inferred_type, record_count, null_count`.

    Inference uses every record whose field count matches the header. A column is bigint if all its values are
    integers and none is missing, double if all non-missing values are numeric, and string otherwise.
    """
    records = _explode_records(_with_header(uploads), "file_id", "width")
    valid_fields = F.when(F.size("fields") == F.col("width"), F.col("fields"))
    cells = records.select(
        "file_id", "position", F.posexplode(valid_fields).alias("ordinal", "value")
    )

    value = F.col("value")
    is_header = F.col("position") == 0
    cell_type = first_match(
        [
            (is_header, "header"),
            (is_null_token(value), "missing"),
            (is_integer_text(value), "integer"),
            (is_number_text(value), "number"),
        ],
        "text",
    )
    counts = cells.groupBy(
        "file_id",
        "ordinal",
        cell_type.alias("sort"),
        F.when(is_header, value).alias("header"),
    ).count()
    column_stats = counts.groupBy("file_id", "ordinal").agg(
        F.max("header").alias("header"),
        F.expr("sum(if(sort = 'header', 0, count)) AS record_count"),
        F.expr("sum(if(sort = 'missing', count, 0)) AS null_count"),
        F.expr("every(sort IN ('header', 'integer')) AS all_integers"),
        F.expr("some(sort = 'text') AS has_text"),
    )
    not_numeric = F.expr("record_count = 0 OR has_text")
    inferred_type = first_match(
        [(not_numeric, "string"), (F.col("all_integers"), "bigint")], "double"
    )
    schemas = column_stats.withColumns(
        {"ordinal": F.col("ordinal").cast("bigint"), "inferred_type": inferred_type}
    )
    return schemas.select(
        "file_id", "ordinal", "header", "inferred_type", "record_count", "null_count"
    )


def detect_schema_drift(uploads: DataFrame, inferred_schemas: DataFrame) -> DataFrame:
    """Return the differences between each file's `infer_schemas` result and the layout declared for its kind.

    `drift` is `missing`, `extra`, or `not_a_number` for a numeric column that contains text. Integer columns
    with any missing value are inferred as double, so differences between numeric types are not reported.
    """
    columns_by_kind = F.create_map(
        *(
            map_arg
            for kind, layout in LAYOUTS.items()
            for map_arg in (
                F.lit(kind),
                F.lit(
                    [
                        [col.header, col.data_type.simpleString()]
                        for col in layout.columns
                    ]
                ),
            )
        )
    )
    actual = (
        uploads.filter(F.col("kind").isin(*LAYOUTS))
        .select(*FILE_COLUMNS)
        .join(inferred_schemas, "file_id")
    )
    expected = actual.filter("ordinal = 0").select(
        *FILE_COLUMNS, F.explode(columns_by_kind[F.col("kind")]).alias("column")
    )
    drift = first_match(
        [
            (F.isnull("inferred_type"), "missing"),
            (F.isnull("declared_type"), "extra"),
            (
                F.expr(
                    "declared_type <> 'string' AND inferred_type = 'string' AND record_count > 0"
                ),
                "not_a_number",
            ),
        ]
    )
    return (
        expected.selectExpr(
            *FILE_COLUMNS, "column[0] AS header", "column[1] AS declared_type"
        )
        .join(actual, [*FILE_COLUMNS, "header"], "full")
        .select(
            *FILE_COLUMNS,
            "header",
            "declared_type",
            "inferred_type",
            drift.alias("drift"),
        )
        .filter("drift IS NOT NULL")
    )
