"""Size thresholds above which operators switch from a low-overhead strategy to a distributed one.

The thresholds never affect result values, except that the two random forest implementations draw different random
numbers. All are read from the session config.
"""

from pyspark.sql import SparkSession

TASK_ROWS_KEY = "spark.churnforge.taskRows"
BROADCAST_BYTES_KEY = "spark.churnforge.broadcastBytes"
DENSE_CATEGORIES_KEY = "spark.churnforge.listedCategories"
MLLIB_FOREST_ROWS_KEY = "spark.churnforge.smallForestRows"


def get_max_task_rows(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that an operator processes in a single task."""
    return int(spark.conf.get(TASK_ROWS_KEY, "200000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 1024 * 1024)))


def get_max_dense_categories(spark: SparkSession) -> int:
    """Return the maximum cardinality for inline, dense one-hot encoding. Above it, a sparse encoding is joined in."""
    return int(spark.conf.get(DENSE_CATEGORIES_KEY, "500"))


def get_max_mllib_forest_rows(spark: SparkSession) -> int:
    """Return the maximum training rows for an MLlib forest. Larger datasets use much cheaper block-wise counting."""
    return int(spark.conf.get(MLLIB_FOREST_ROWS_KEY, "200000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return Spark's shuffle partition count, the upper bound on useful splits ahead of a shuffle."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
