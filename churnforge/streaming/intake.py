"""Streaming ingestion of uploaded workbooks."""

from pyspark.sql import DataFrame

from churnforge.schema import LAYOUTS
from churnforge.sources.uploads import FILE_COLUMNS, parse_accepted_rows
from churnforge.sources.workbooks import decode_workbooks
from churnforge.streaming.runner import Streams

REGISTER = "register"


def land_workbooks(uploads_df: DataFrame, streams: Streams) -> None:
    """Append each upload's typed rows to `customers` or `products`, and its load status to `register`.

    Decoding is by far the most expensive step, so it runs once and writes a staging table that feeds all three.
    """
    decoded_df = streams.relay("decoded", decode_workbooks(uploads_df))
    for table_name, layout in LAYOUTS.items():
        streams.append(table_name, parse_accepted_rows(decoded_df, layout, "sheet_row"))
    files_df = decoded_df.filter("position = 0")
    streams.append(
        REGISTER,
        files_df.selectExpr(
            *FILE_COLUMNS, "coalesce(refusal, 'loaded') AS status", "row_count"
        ),
    )
