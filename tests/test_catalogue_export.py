"""Tests for the single-pass catalogue export and its output validation. All listings are synthetic."""

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from churnforge.jobs.catalogue import export_catalogue
from churnforge.schema import PRODUCTS
from churnforge.sources import exports
from churnforge.sources.runs import get_current_run
from churnforge.sources.tables import load
from tests.support.awkward_tables import write_table
from tests.support.compare import assert_same_rows, rows_of

LISTING_ROW = (1, "家居", "NA", ' a "lamp",\nlit ', 9.5, "广东", "")
NULL_ROW = (None,) * len(PRODUCTS.names)


def make_listings(spark, data_dir, rows):
    write_table(
        data_dir / "product_listings.parquet",
        "product_listings",
        [dict(zip(PRODUCTS.names, row)) for row in rows],
    )
    return load(spark, str(data_dir), "product_listings")


def test_export_scans_source_once(spark, tmp_path, output):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def count_row(_):
        rows_read.add(1)
        return True

    assert (
        export_catalogue(
            make_listings(spark, tmp_path, [LISTING_ROW] * 50).filter(
                count_row("price")
            ),
            output,
        ).count()
        == 50
    )
    assert rows_read.value == 50


@pytest.mark.parametrize(
    "rows", [[], [NULL_ROW], [LISTING_ROW, NULL_ROW, LISTING_ROW, NULL_ROW]]
)
def test_export_round_trips_empty_table_null_rows_and_duplicates(
    spark, tmp_path, output, rows
):
    exported_df = export_catalogue(make_listings(spark, tmp_path, rows), output)
    assert_same_rows(
        rows_of(exported_df),
        [tuple(cell or None for cell in row) for row in rows],
        tolerance=0,
    )


def test_export_handles_statically_empty_relation(spark, tmp_path, output):
    assert (
        export_catalogue(
            make_listings(spark, tmp_path, [LISTING_ROW]).limit(0), output
        ).count()
        == 0
    )


def test_export_with_missing_row_is_not_published(spark, tmp_path, output, monkeypatch):
    write_csv = exports.write_csv
    monkeypatch.setattr(
        exports,
        "write_csv",
        lambda df, *args: write_csv(df.filter("product_id = 1"), *args),
    )
    with pytest.raises(OSError, match=r"reads back as \(1, .* instead of \(2, "):
        export_catalogue(
            make_listings(spark, tmp_path, [LISTING_ROW, NULL_ROW]), output
        )
    assert get_current_run(spark, output) is None


def test_model_scoring_works_after_export_in_same_session(spark, tmp_path, output):
    export_catalogue(make_listings(spark, tmp_path, [LISTING_ROW]), output)
    train_df = spark.range(2).select(
        F.col("id").alias("label"), array_to_vector(F.array("id")).alias("features")
    )
    scored_df = LogisticRegression(maxIter=2).fit(train_df).transform(train_df)
    assert_same_rows(
        rows_of(scored_df.select("label", "prediction")), [(0, 0.0), (1, 1.0)]
    )
