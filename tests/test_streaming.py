"""Tests that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from churnforge import domain
from churnforge.ml.experiment import Experiment
from churnforge.ml.models import FOREST, LOGISTIC, TREE
from churnforge.operators.cleaning import replace_synonyms
from churnforge.plans import feeds, feeds_sql
from churnforge.schema import CUSTOMERS, PRODUCTS
from churnforge.sources.runs import publish
from churnforge.sources.tables import load, table_path
from churnforge.streaming import customers, intake, questions
from churnforge.streaming.live_table import LiveTable, read_live_table
from churnforge.streaming.runner import Streams, read_feed
from tests.support.awkward_tables import write_table
from tests.support.compare import assert_matches_sql, assert_same_rows, rows_of
from tests.support.files import list_datasets, make_upload, make_workbook
from tests.support.learning import roc_auc

UPDATES_TABLE = "customer_updates"

LIVE_REPORTS = [
    (customers.track_lifecycle, UPDATES_TABLE, feeds_sql.STREAM_LIFECYCLE_REPORT),
    (customers.monitor_quality, UPDATES_TABLE, feeds_sql.STREAM_QUALITY_MONITOR),
    (questions.count_intents, "assistant_questions", feeds_sql.STREAM_QUESTION_INTENTS),
]
parametrize_live_reports = pytest.mark.parametrize(
    ("job", "table", "sql"), LIVE_REPORTS, ids=["lifecycle", "quality", "intents"]
)


def write_feed_batches(spark, data_dir, table, base_dir):
    """Write a table in random order as two files, then a third; yield a streaming DataFrame after each step."""
    rows = pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
    random.Random(11).shuffle(rows)
    input_dir = base_dir / "inbox"
    input_dir.mkdir()
    for parts in ([0, 1], [2]):
        for part in parts:
            write_table(input_dir / f"{part}.parquet", table, rows[part::3])
        yield read_feed(spark, str(input_dir), table, files_per_batch=1)


@parametrize_live_reports
def test_live_report_recovers_from_crash_between_write_and_commit(
    spark, awkward_dir, tmp_path, output, monkeypatch, job, table, sql
):
    original_upsert = LiveTable.upsert

    def crash_after_second_batch(self, changes_df, batch_id):
        original_upsert(self, changes_df, batch_id)
        if batch_id == 1:
            raise OSError("made-up crash")

    stream_dfs = write_feed_batches(spark, awkward_dir, table, tmp_path)
    with monkeypatch.context() as patched:
        patched.setattr(LiveTable, "upsert", crash_after_second_batch)
        with pytest.raises(StreamingQueryException, match="made-up crash"), Streams(
            spark, output
        ) as streams:
            job(next(stream_dfs), streams)
    with Streams(spark, output) as streams:
        report = job(next(stream_dfs), streams)
    assert_matches_sql(report.read(), awkward_dir, sql)


def test_cleaning_reuses_initial_medians_after_restart(
    spark, awkward_dir, small_dir, tmp_path, output
):
    for stream_df, snapshot_dir in zip(
        write_feed_batches(spark, awkward_dir, UPDATES_TABLE, tmp_path),
        [awkward_dir, small_dir],
    ):
        with Streams(spark, output) as streams:
            customers.clean_updates(
                stream_df, load(spark, snapshot_dir, "customer_snapshot"), streams
            )
    cleaned_df = spark.read.parquet(streams.path(customers.CLEANED_UPDATES))
    assert_matches_sql(cleaned_df, awkward_dir, feeds_sql.STREAM_CLEAN_UPDATES)


def test_current_risk_matches_batch_score_of_latest_version(
    spark, small_dir, awkward_dir, tmp_path, output
):
    experiment = Experiment.train(load(spark, small_dir, "customer_snapshot"), [FOREST])
    with publish(spark, str(tmp_path / "model")) as model_run:
        experiment.save(FOREST, model_run)
    for stream_df in write_feed_batches(spark, awkward_dir, UPDATES_TABLE, tmp_path):
        with Streams(spark, output) as streams:
            risk_table = customers.track_risk(stream_df, model_run, streams)

    versions_df = load(spark, awkward_dir, UPDATES_TABLE).dropna(
        subset=["customer_id", "exported_at"]
    )
    scored_df = experiment.models[FOREST].score(
        replace_synonyms(versions_df, domain.SYNONYMS)
    )
    sorted_df = scored_df.orderBy("exported_at", "update_id").select(
        *risk_table.read().columns
    )
    assert_same_rows(
        rows_of(risk_table.read()), {row[0]: row for row in rows_of(sorted_df)}.values()
    )


def test_scoring_reuses_initial_model_after_restart(
    spark, small_dir, awkward_dir, tmp_path, output
):
    experiment = Experiment.train(
        load(spark, small_dir, "customer_snapshot"), [LOGISTIC, TREE]
    )
    model_runs = []
    for stream_df, model_name in zip(
        write_feed_batches(spark, awkward_dir, UPDATES_TABLE, tmp_path),
        experiment.models,
    ):
        with publish(spark, str(tmp_path / "model")) as latest_run:
            experiment.save(model_name, latest_run)
        model_runs.append(latest_run)
        with Streams(spark, output) as streams:
            restarted_table = customers.track_risk(stream_df, latest_run, streams)
    with Streams(spark, str(tmp_path / "unbroken")) as streams:
        uninterrupted_table = customers.track_risk(stream_df, model_runs[0], streams)
    assert_same_rows(
        rows_of(restarted_table.read()), rows_of(uninterrupted_table.read())
    )


def test_streaming_scores_meet_roc_auc_threshold(spark, medium_dir):
    labels_df = (
        load(spark, medium_dir, UPDATES_TABLE)
        .where("churn IN (0, 1)")
        .select("update_id", "churn")
        .distinct()
    )
    scored_pdf = (
        feeds.stream_score_updates(spark, medium_dir)
        .join(labels_df, "update_id")
        .toPandas()
    )
    assert roc_auc(scored_pdf.churn, scored_pdf.churn_probability) >= 0.86


def test_workbooks_are_ingested_exactly_once_across_restart(spark, tmp_path, output):
    product_xlsx = make_workbook({"tab": [PRODUCTS.headers, [1], [], [2]]})
    customer_xlsx = make_workbook(
        {"Notes": [], "E Comm": [CUSTOMERS.headers, [7, True]]}
    )
    batches = [
        [
            make_upload(1, "products", product_xlsx),
            make_upload(2, "customers", product_xlsx),
        ],
        [
            make_upload(3, "products", product_xlsx),
            make_upload(4, "customers", customer_xlsx),
            make_upload(5, "other", None),
        ],
    ]
    (tmp_path / "inbox").mkdir()
    for batch_id, files in enumerate(batches):
        write_table(tmp_path / "inbox" / f"{batch_id}.parquet", "workbook_files", files)
        with Streams(spark, output) as streams:
            intake.land_workbooks(
                read_feed(spark, str(tmp_path / "inbox"), "workbook_files"), streams
            )

    def read_ingested_rows(table, *columns):
        return sorted(
            rows_of(spark.read.parquet(streams.path(table)).select("file_id", *columns))
        )

    assert read_ingested_rows("register", "status", "row_count") == [
        (1, "loaded", 2),
        (2, "no_sheet", 0),
        (3, "loaded", 2),
        (4, "loaded", 1),
        (5, "unknown_kind", 0),
    ]
    assert read_ingested_rows("products", "sheet_row", "product_id") == [
        (1, 2, 1),
        (1, 4, 2),
        (3, 2, 1),
        (3, 4, 2),
    ]
    assert read_ingested_rows("customers", "sheet_row", "customer_id", "churn") == [
        (4, 2, 7, 1)
    ]


def test_processing_time_trigger_ingests_new_files_while_running(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    content = make_workbook({"tab": [PRODUCTS.headers, [5]]})
    write_table(
        tmp_path / "late.parquet",
        "workbook_files",
        [make_upload(1, "products", content)],
    )
    streams = Streams(spark, output, interval="100 milliseconds")
    try:
        intake.land_workbooks(
            read_feed(spark, str(input_dir), "workbook_files"), streams
        )
        (input_dir / "late.parquet").hardlink_to(tmp_path / "late.parquet")
        for query in streams.queries:
            query.processAllAvailable()
    finally:
        streams.stop()
    assert rows_of(
        spark.read.parquet(streams.path("products")).select("product_id")
    ) == [(5,)]


def test_starting_stream_preserves_session_conf(spark, awkward_dir, output):
    original_conf = spark.conf.getAll
    with Streams(spark, output) as streams:
        customers.monitor_quality(
            read_feed(spark, table_path(awkward_dir, UPDATES_TABLE), UPDATES_TABLE),
            streams,
        )
    assert spark.conf.getAll == original_conf
    assert (
        "RocksDB" in Path(streams.path("progress/daily_quality/offsets/0")).read_text()
    )


def test_live_table_keeps_latest_row_across_replays_and_compaction(spark, output):
    table = LiveTable(spark, output, ["name"], compact_share=4)
    expected = {}
    batches = [{"a": 0, None: 0}, {"a": 1, "b": 1}, {}, {None: 3}, {"b": 4, "c": 4}]
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            table.upsert(
                spark.createDataFrame(
                    list(changes.items()), "name string, version int"
                ),
                batch_id,
            )
        expected |= changes
        assert_same_rows(rows_of(table.read()), expected.items())
    assert len(list_datasets(output)) > 1


def test_small_batch_avoids_full_table_rewrite_and_scan(spark, output, capsys):
    base_df = spark.range(100_000).selectExpr(
        "id % 100 AS hour", "id", "xxhash64(id) AS value"
    )
    table = LiveTable(spark, output, ["hour", "id"])
    changes_df = base_df.where("id IN (3, 97)")
    for batch_id, batch_df in enumerate([base_df, *[changes_df] * 20]):
        table.upsert(batch_df, batch_id)
    assert len(list_datasets(output)) == 1
    affected_df = table.read_touched(changes_df)
    assert affected_df.count() == 2000
    affected_df.explain("formatted")
    pushed_filters = re.findall("PushedFilters: .*", capsys.readouterr().out)
    assert len(pushed_filters) == 3 and all(
        "In(hour" in filters for filters in pushed_filters
    )


def test_live_table_deletes_only_its_own_superseded_base_snapshots(spark, output):
    LiveTable(spark, output, ["id"]).replace(spark.range(1))
    [existing_base] = list_datasets(output)
    table = LiveTable(spark, output, ["id"])
    for row_count in range(2, 8):
        table.replace(spark.range(row_count))
    assert existing_base in list_datasets(output)
    assert len(list_datasets(output)) == 5
    assert read_live_table(spark, output).count() == 7
