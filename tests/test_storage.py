"""Tests for published runs, job inputs and the shared scratch directory."""

from types import SimpleNamespace

import pytest

from churnforge.runtime import scratch
from churnforge.schema import CUSTOMERS
from churnforge.sources import inputs
from churnforge.sources.runs import (
    get_current_run,
    publish,
    require_current_run,
    resolve_path,
)
from churnforge.sources.tables import table_path
from tests.support.compare import rows_of


def test_rerun_replaces_output_only_on_success(spark, output):
    assert get_current_run(spark, output) is None
    for row_count in (3, 2):
        with publish(spark, output) as run:
            run.write_table("numbers", spark.range(row_count))
    with pytest.raises(OSError, match="made-up crash"), publish(spark, output) as run:
        run.write_table("numbers", spark.range(9))
        raise OSError("made-up crash")
    assert sorted(
        rows_of(require_current_run(spark, output).read_table("numbers"))
    ) == [(0,), (1,)]
    assert (
        spark.read.parquet(resolve_path(spark, f"{output}/@current/numbers")).count()
        == 2
    )


def test_publish_preserves_existing_files_in_output_dir(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    with publish(spark, str(tmp_path)) as run:
        run.write_document("settings.json", {"名": [1.5, None]})
    assert (tmp_path / "notes.txt").read_text() == "mine"
    assert require_current_run(spark, str(tmp_path)).read_document("settings.json") == {
        "名": [1.5, None]
    }


def test_verify_csv_raises_on_header_or_row_count_mismatch(spark, output):
    with publish(spark, output) as run:
        run.write_csv("numbers", spark.range(3))
    run.verify_csv("numbers", ["id"], 3)
    for headers, row_count in ((["id"], 4), (["id", "more"], 3)):
        with pytest.raises(OSError, match="reads back as"):
            run.verify_csv("numbers", headers, row_count)


def test_invalid_input_raises_descriptive_error(spark, small_dir, output):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        inputs.read_sheet(spark, output, CUSTOMERS)
    with pytest.raises(FileNotFoundError, match="no complete run"):
        inputs.read_sheet(spark, f"{output}/@current/rows", CUSTOMERS)
    with pytest.raises(ValueError, match="lacks the columns customer_id, churn"):
        inputs.read_sheet(spark, table_path(small_dir, "product_listings"), CUSTOMERS)


def make_session_stub(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    assert (
        scratch.get_shared_folder(
            make_session_stub(master, {"spark.checkpoint.dir": "/shared/"})
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        scratch.get_shared_folder(make_session_stub(master, {}))
