"""Fault-tolerant storage for intermediate results that must survive executor loss.

All files are written to the shared directory configured in `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from churnforge.runtime import files
from churnforge.runtime.session import is_local

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="churnforge-")
        files.remove_temp_folder(spark, checkpoint_dir, at_exit=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/churnforge-{app_id}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a narrow or aggregated DataFrame whose consumers need all of its columns."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize a wide DataFrame as Parquet so that later reads benefit from column pruning.

    The files are deleted when the application exits.
    """
    path = new_scratch_path(df.sparkSession, prefix)
    df.write.parquet(path)
    files.remove_temp_folder(df.sparkSession, path, at_exit=True)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(
    df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK_DESER
) -> Iterator[DataFrame]:
    """Cache `df` for the duration of the context. Lost partitions are recomputed from its lineage."""
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
