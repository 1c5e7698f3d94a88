"""Tests for streaming state store access, using synthetic updates."""

from churnforge.operators.ordering import get_latest_per_key
from churnforge.reports.updates import VERSION_COLUMNS
from churnforge.streaming.runner import Streams, read_feed
from tests.support.newcomers import make_new_customers

UPDATES_TABLE = "customer_updates"


def test_state_is_written_without_per_key_lookups(spark, tmp_path, output):
    input_dir = str(tmp_path / "inbox")
    changed_rows = []
    make_new_customers(spark, 400, UPDATES_TABLE).write.parquet(input_dir)
    latest_df = get_latest_per_key(
        read_feed(spark, input_dir, UPDATES_TABLE), ["customer_id"], VERSION_COLUMNS
    )
    with Streams(spark, output) as streams:
        streams.on_change(
            "latest",
            latest_df,
            lambda batch_df, _: changed_rows.extend(batch_df.collect()),
        )
    assert sorted(row.customer_id for row in changed_rows) == list(range(400))
    (state_operator,) = streams.queries[0].recentProgress[0].stateOperators
    assert (
        state_operator.customMetrics["rocksdbPutCount"],
        state_operator.customMetrics["rocksdbGetCount"],
    ) == (400, 0)
