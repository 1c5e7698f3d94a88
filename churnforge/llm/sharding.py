"""Shuffle a table of any size into shards balanced by row count, using only DataFrame functions.

This is a two-pass external shuffle. The first pass distributes records by a seeded hash into buckets that fit in
a task's memory. The second collects each bucket, shuffles it with Fisher-Yates and writes it. The concatenated
buckets form a uniform random permutation, and each shard is a contiguous range of it.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnforge.functions.values import total
from churnforge.runtime import limits

BUCKET_BYTES = 128 * 1024 * 1024

# Smaller buckets suit small executors, so prefer them unless they would create too many tasks.
_SMALL_BUCKET_BYTES = 16 * 1024 * 1024
_MIN_BUCKETS, _MAX_SMALL_BUCKETS = 32, 16_384
# Memory overhead of each record in a bucket, in addition to its values.
_RECORD_OVERHEAD_BYTES = 128
_COPIES_PER_BLOCK = 10_000


def shuffle_into_shards(
    df: DataFrame, num_shards: int, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Assign each row a zero-based `shard` and a consecutive, zero-based `slot` within that shard.

    Shard row counts differ by at most one. The order is deterministic for the same rows, seed and bucket size,
    regardless of input partitioning. Each bucket is one task and holds at most about `bucket_bytes`; the task needs
    several times that in memory.

    No specific columns are required, and all may be null. Duplicate rows are kept and distributed independently, at the
    cost of an extra shuffle. With fewer rows than shards, some shards are empty. Empty input produces empty output.
    """
    if num_shards < 1 or bucket_bytes < 1:
        raise ValueError("the number of shards and the bucket size must be positive")
    records = df.drop("shard", "slot").select(F.struct("*").alias("record"))
    record_str = F.col("record").cast("string")
    keyed = records.withColumn("key", F.xxhash64(F.lit(seed), record_str))
    size_bytes = F.sum(F.octet_length(record_str) + _RECORD_OVERHEAD_BYTES)
    key_stats = keyed.groupBy("key").agg(
        F.count("*").alias("copies"), size_bytes.alias("size")
    )
    key_count, row_count, total_bytes = key_stats.agg(
        F.count("*"), total("copies"), total("size")
    ).first()
    num_small_buckets = min(
        math.ceil(total_bytes / _SMALL_BUCKET_BYTES), _MAX_SMALL_BUCKETS
    )
    num_buckets = max(
        _MIN_BUCKETS, num_small_buckets, math.ceil(total_bytes / bucket_bytes)
    )

    uniquely_keyed = keyed if key_count == row_count else _salt_duplicate_keys(keyed)
    bucketed = uniquely_keyed.withColumn(
        "bucket", F.pmod("key", F.lit(num_buckets)).cast("int")
    )
    # There is only one offset per bucket (one per task), which bounds the size of the window and the broadcast.
    preceding_buckets = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset = F.coalesce(F.sum("count").over(preceding_buckets), F.lit(0)).alias(
        "offset"
    )
    offsets = bucketed.groupBy("bucket").count().select("bucket", offset)

    shuffled = _shuffle_buckets(bucketed, num_buckets, seed).join(
        F.broadcast(offsets), "bucket"
    )
    shard_expr = f"int((offset + place) * {num_shards} DIV {max(row_count, 1)})"
    shard_start_expr = (
        f"({shard_expr} * bigint({row_count}) + {num_shards - 1}) DIV {num_shards}"
    )
    return shuffled.selectExpr(
        "record.*",
        f"{shard_expr} AS shard",
        f"offset + place - {shard_start_expr} AS slot",
    )


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the output of `shuffle_into_shards` as Parquet to the new directory `path`, and read it back.

    Each shard is a `shard=<number>` partition directory. Reading its files in numeric order yields rows in slot order.
    """
    sharded = shuffle_into_shards(df, num_shards, seed, bucket_bytes)
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return df.sparkSession.read.schema(sharded.schema).parquet(path).to(sharded.schema)


def _salt_duplicate_keys(keyed: DataFrame) -> DataFrame:
    """Salt the keys of duplicate records so that their copies do not all hash to the same bucket.

    Copies are counted with a partial aggregate, then regenerated in blocks that are distributed across tasks.
    """
    record_counts = keyed.groupBy("key", "record").count()
    blocks = record_counts.withColumn(
        "block", F.expr(f"explode(sequence(0, count - 1, {_COPIES_PER_BLOCK}))")
    )
    # Nearly every record has a single block, so only the additional blocks are repartitioned.
    extra_blocks = blocks.filter("block > 0").repartition(
        limits.get_shuffle_partitions(keyed.sparkSession), "key", "block"
    )
    copy_index = F.expr(
        f"explode(sequence(block, least(block + {_COPIES_PER_BLOCK}, count) - 1))"
    )
    copies = (
        blocks.filter("block = 0").union(extra_blocks).withColumn("copy", copy_index)
    )
    return copies.select("record", F.xxhash64("key", "copy").alias("key"))


def _shuffle_buckets(bucketed: DataFrame, num_buckets: int, seed: int) -> DataFrame:
    """Shuffle each bucket and return every `record` with its `bucket` and its position in it, `place`.

    `shuffle` uses Fisher-Yates, seeded by `seed` and the partition id. Pinning each bucket to the partition with
    the same id and sorting by key first makes the result deterministic across runs and task retries.
    """
    grouped = bucketed.repartitionById(num_buckets, "bucket").groupBy("bucket")
    entries = grouped.agg(F.collect_list(F.struct("key", "record")).alias("entries"))
    sorted_records = F.expr(
        "array_sort(entries, (a, b) -> int(a.key > b.key) - int(a.key < b.key)).record"
    )
    shuffled = entries.select(
        "bucket", F.shuffle(sorted_records, seed).alias("records")
    )
    return shuffled.select(
        "bucket", F.posexplode_outer("records").alias("place", "record")
    )
