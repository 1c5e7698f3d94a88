"""Temporarily override Spark session configuration in tests."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

from churnforge.runtime import limits

LOWEST_LIMITS = {
    limits.TASK_ROWS_KEY: "5",
    limits.BROADCAST_BYTES_KEY: "0",
    limits.DENSE_CATEGORIES_KEY: "0",
}


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
