from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from churnforge.llm.sharding import shuffle_into_shards, write_shards
from tests.llm.corpora import (
    assert_colliding_columns_preserved,
    assert_native_plan,
    make_df,
    add_colliding_columns,
)
from tests.support.compare import assert_same_rows, rows_of
from tests.support.settings import session_settings


def get_ids_in_shard_order(sharded_df) -> list[int]:
    return [
        row[-1] for row in sorted(rows_of(sharded_df.select("shard", "slot", "id")))
    ]


def test_order_is_random_and_depends_only_on_seed(spark):
    df = spark.range(4000).union(spark.range(100))
    sharded_df = shuffle_into_shards(df, 8, bucket_bytes=10_000)
    assert_native_plan(sharded_df)
    order = get_ids_in_shard_order(sharded_df)
    assert sorted(order) == sorted([*range(4000), *range(100)])
    assert abs(np.corrcoef(order, range(4100))[0, 1]) < 0.06
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.06
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            get_ids_in_shard_order(
                shuffle_into_shards(df.repartition(5), 3, bucket_bytes=10_000)
            )
            == order
        )
    assert (
        get_ids_in_shard_order(shuffle_into_shards(df, 8, seed=1, bucket_bytes=10_000))
        != order
    )


def test_duplicate_rows_do_not_cause_partition_skew(spark):
    df = spark.range(64_000).selectExpr("if(id % 2 = 0, 0, id) AS id")
    assignments = rows_of(
        shuffle_into_shards(df, 8).select("id", F.spark_partition_id())
    )
    assert sum(value == 0 for value, _ in assignments) == 32_000
    assert (
        max(Counter(partition_id for _, partition_id in assignments).values())
        < 1.2 * 64_000 / 32
    )


@pytest.mark.parametrize("count", [0, 3, 1003])
def test_shard_files_are_written_in_slot_order(spark, output, count):
    assert write_shards(spark.range(count), output, 5).count() == count
    shard_sizes = []
    for shard in range(5):
        part_files = sorted(Path(output).glob(f"shard={shard}/part-*"))
        slots = [
            slot
            for part_file in part_files
            for slot in pq.ParquetFile(part_file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(len(slots)))
        shard_sizes.append(len(slots))
    assert sum(shard_sizes) == count and max(shard_sizes) - min(shard_sizes) <= 1


def test_handles_nulls_null_like_strings_maps_and_colliding_columns(spark):
    rows = [(None, None), (None, None), (None, "null"), (1, ""), (1, "x" * 2_000_000)]
    docs = add_colliding_columns(
        make_df(spark, rows).withColumn("tags", F.create_map(F.lit("a"), "doc_id")),
        "Shard",
        "slot",
    )
    sharded_rows = assert_colliding_columns_preserved(shuffle_into_shards(docs, 2))
    assert_same_rows([(row["doc_id"], row["text"]) for row in sharded_rows], rows)
    assert sorted((row["shard"], row["slot"]) for row in sharded_rows) == [
        (0, 0),
        (0, 1),
        (0, 2),
        (1, 0),
        (1, 1),
    ]
