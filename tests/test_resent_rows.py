"""Tests for streaming deduplication and its shuffle volume, using synthetic updates."""

from churnforge.operators.duplicates import drop_resent
from churnforge.streaming.runner import Streams, read_feed
from tests.support.awkward_tables import write_table
from tests.support.compare import assert_same_rows, rows_of

UPDATES_TABLE = "customer_updates"
COLUMNS = ("update_id", "gender", "tenure")


def run_micro_batches(spark, base_dir, *batches):
    """Stream each list of rows as a micro-batch; return the deduplicated rows and the last batch's progress."""
    input_dir = base_dir / "inbox"
    input_dir.mkdir()
    for batch_id, rows in enumerate(batches):
        write_table(
            input_dir / f"{batch_id}.parquet",
            UPDATES_TABLE,
            [dict(zip(COLUMNS, row)) for row in rows],
        )
    stream_df = read_feed(spark, str(input_dir), UPDATES_TABLE, files_per_batch=1)
    with Streams(spark, str(base_dir / "output")) as streams:
        streams.append("distinct", drop_resent(stream_df, "update_id"))
    return (
        rows_of(spark.read.parquet(streams.path("distinct")).select(*COLUMNS)),
        streams.queries[0].lastProgress,
    )


def test_hot_key_duplicates_are_reduced_before_single_shuffle(spark, tmp_path):
    distinct_rows = [(update_id, "Female", 1.0) for update_id in range(100)]
    actual, progress = run_micro_batches(
        spark, tmp_path, distinct_rows + distinct_rows[:1] * 30_000
    )
    assert_same_rows(actual, distinct_rows)
    (state_operator,) = progress.stateOperators
    assert state_operator.numRowsUpdated == 100
    assert state_operator.customMetrics["numDroppedDuplicateRows"] < 10


def test_deduplicates_null_and_large_ids_across_batches_preserving_values(
    spark, tmp_path
):
    edge_cases = [
        (None, None, None),
        (2**62, "", float("inf")),
        (2**62 + 1, " 女\n🙂", -0.5),
        (0, None, 1e-300),
    ]
    actual, _ = run_micro_batches(
        spark, tmp_path, edge_cases * 2, [], edge_cases[:1] * 3, edge_cases[1:2]
    )
    assert_same_rows(actual, edge_cases, tolerance=0)
