"""Load uploaded files into a table and split their decoded records into accepted and rejected sets.

An uploads table has one row per file: `file_id, file_name, kind, uploaded_at, content`. The workbook and
CSV decoders both convert it to records: `file_id, file_name, kind, position, cells, refusal`. Every file
has one file-level record at position 0. The remaining records are its data rows, with `cells` as strings
in the order of the file's layout. `refusal` holds the reason a file or row was rejected.
"""

from collections.abc import Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.functions.labels import first_match
from churnforge.functions.parsing import PARSERS
from churnforge.operators.reshape import create_literal_df
from churnforge.runtime import files
from churnforge.runtime.scratch import checkpoint
from churnforge.schema import SheetLayout

FILE_COLUMNS = ("file_id", "file_name", "kind")

# Spark's size limit for the binaryFile source: 2 GB, unless lowered to fit executor memory.
MAX_FILE_BYTES_KEY = "spark.sql.sources.binaryFile.maxLength"

_LISTING_SCHEMA = "path string, length bigint, modified_millis bigint"
_LISTING_CHUNK_SIZE = 50_000


def list_files_with_extension(
    spark: SparkSession, path: str, extension: str
) -> Iterator[files.StoredFile]:
    return (
        file
        for file in files.walk(spark, path)
        if file.path.lower().endswith(f".{extension.lower()}")
    )


def _read_binary_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    extension_glob = "".join(
        f"[{letter.lower()}{letter.upper()}]" for letter in extension
    )
    return spark.read.load(
        path,
        "binaryFile",
        recursiveFileLookup=True,
        pathGlobFilter=f"*.{extension_glob}",
    )


def find_skipped_files(spark: SparkSession, path: str, extension: str) -> DataFrame:
    """Return the files with this extension that Spark's readers skip, as `path, modificationTime, refusal`.

    The reason is `empty`, or `hidden_name` if the file or a parent directory starts with a dot or an underscore.
    """
    file_iter = list_files_with_extension(spark, path, extension)
    listing = create_literal_df(spark, [], _LISTING_SCHEMA)
    while chunk := list(islice(file_iter, _LISTING_CHUNK_SIZE)):
        listing = listing.union(
            checkpoint(create_literal_df(spark, chunk, _LISTING_SCHEMA))
        )
    return listing.join(
        _read_binary_files(spark, path, extension).select("path"), "path", "anti"
    ).select(
        "path",
        F.timestamp_millis("modified_millis").alias("modificationTime"),
        first_match([(F.col("length") == 0, "empty")], "hidden_name").alias("refusal"),
    )


def read_folder(spark: SparkSession, path: str, kind: str, extension: str) -> DataFrame:
    """Recursively read all files with this extension into an uploads table. `file_id` is a hash of the path.

    Unreadable files have null content and a `refusal`: `too_large`, or a reason from `find_skipped_files`.
    """
    files_df = _read_binary_files(spark, path, extension)
    within_limit = F.col("length") <= int(spark.conf.get(MAX_FILE_BYTES_KEY))
    oversized_df = files_df.filter(~within_limit).select(
        "path", "modificationTime", F.lit("too_large").alias("refusal")
    )
    rejected_df = oversized_df.union(find_skipped_files(spark, path, extension))
    return (
        files_df.filter(within_limit)
        .unionByName(rejected_df, allowMissingColumns=True)
        .select(
            F.xxhash64("path").alias("file_id"),
            F.col("path").alias("file_name"),
            F.lit(kind).alias("kind"),
            F.col("modificationTime").alias("uploaded_at"),
            "content",
            "refusal",
        )
    )


def select_decoder_input(uploads: DataFrame) -> DataFrame:
    """Select the decoder input columns: `FILE_COLUMNS`, `content` and any existing `refusal`."""
    rejection_reason = (
        F.col("refusal") if "refusal" in uploads.columns else F.lit(None).cast("string")
    )
    return uploads.select(*FILE_COLUMNS, "content", rejection_reason.alias("refusal"))


def parse_accepted_rows(
    records: DataFrame, layout: SheetLayout, position_col: str = "position"
) -> DataFrame:
    """Parse the accepted rows of `layout.kind` into `file_id`, their position and the layout's typed columns.

    Cells of the same type are parsed together as one array. With an expression per column, Spark would
    generate a method too large for the JVM to JIT-compile, which runs several times slower.
    """
    accepted_df = records.filter(
        (F.col("kind") == layout.kind) & F.expr("position > 0 AND refusal IS NULL")
    )
    parsed_arrays, expr_by_index = [], {}
    for data_type, parser in PARSERS.items():
        indices = [
            index
            for index, column in enumerate(layout.columns)
            if column.data_type == data_type
        ]
        array_name = f"{data_type.simpleString()}_cells"
        raw_cells = F.array(*(F.expr(f"cells[{index}]") for index in indices)).cast(
            "array<string>"
        )
        parsed_arrays.append(F.transform(raw_cells, parser).alias(array_name))
        expr_by_index |= {
            index: f"{array_name}[{array_index}]"
            for array_index, index in enumerate(indices)
        }
    exprs = [
        f"{expr_by_index[index]} AS {name}" for index, name in enumerate(layout.names)
    ]
    return accepted_df.select("file_id", "position", *parsed_arrays).selectExpr(
        "file_id", f"position AS {position_col}", *exprs
    )


def refused_files(records: DataFrame) -> DataFrame:
    """Return the rejected files, each with its `reason`."""
    return records.filter("position = 0 AND refusal IS NOT NULL").selectExpr(
        *FILE_COLUMNS, "refusal AS reason"
    )


def get_files_without_rows(records: DataFrame) -> DataFrame:
    """Return the files from `refused_files`, plus accepted files with no accepted rows (reason `no_rows`)."""
    file_reason = F.expr("max(if(position = 0, refusal, NULL))")
    no_rows = F.when(
        F.expr("count_if(position > 0 AND refusal IS NULL) = 0"), "no_rows"
    )
    return (
        records.groupBy(*FILE_COLUMNS)
        .agg(F.coalesce(file_reason, no_rows).alias("reason"))
        .dropna(subset="reason")
    )


def refused_records(records: DataFrame) -> DataFrame:
    """Return the rejected rows of accepted files, each with its `reason` and raw `fields`."""
    rejected_df = records.filter("position > 0 AND refusal IS NOT NULL")
    return rejected_df.selectExpr(
        *FILE_COLUMNS,
        "position AS record_number",
        "refusal AS reason",
        "cells AS fields",
    )
