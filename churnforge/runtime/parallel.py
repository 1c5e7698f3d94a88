"""Helpers that increase parallelism when a single input or action would leave cores idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from churnforge.runtime.limits import get_shuffle_partitions

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan or a micro-batch across all cores before expensive per-row work.

    A batch scan with more partitions than cores is returned unchanged to avoid shuffling large inputs.
    """
    spark = df.sparkSession
    cores = spark.sparkContext.defaultParallelism
    if df.isStreaming:
        return df.repartition(max(cores, get_shuffle_partitions(spark)))
    return df if df.rdd.getNumPartitions() > cores else df.repartition(cores)
