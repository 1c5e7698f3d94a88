"""Document schema conventions and column helpers shared by the operators.

A document has an integer `doc_id` and a `text`; both are nullable, and duplicate rows are allowed. Other columns
pass through, except that an operator's output column replaces an input column of the same name.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.operators.selection import unique_column_name

DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

_MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def document_key() -> Column:
    """Return a key that identifies and orders documents even with duplicate ids: id (nulls last), then text hash."""
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_DOC_ID))
    return F.struct(
        doc_id.alias("doc_id"), F.xxhash64(text_or_empty()).alias("text_hash")
    )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace; return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z only. Pure ASCII text uses `lower`, which gives the same result and is much faster."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        translated
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, evaluating the struct only once."""
    struct_col = unique_column_name("fields", df)
    struct_df = df.withColumn(struct_col, struct)
    return struct_df.withColumns(
        {
            field: F.col(struct_col)[field]
            for field in struct_df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)
