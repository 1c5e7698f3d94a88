"""Read streaming feeds and run checkpointed queries that can stop and resume."""

import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from churnforge.operators.selection import nan_to_null
from churnforge.runtime import files
from churnforge.runtime.session import is_local, session_defaults
from churnforge.schema import TABLE_SCHEMAS
from churnforge.sources.inputs import resolve_input_path

_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # The key count is only used in progress reports, and tracking it costs a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_POLL_SECONDS = 1

# A query copies the session config on start, so concurrent starts must not modify it at the same time.
_START_LOCK = threading.Lock()


def read_feed(
    spark: SparkSession,
    location: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream, using the declared schema for `table_name`."""
    path = resolve_input_path(spark, location)
    if files.is_file(spark, path):
        # The file source requires a directory or glob, so build a glob that matches only this file.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return nan_to_null(reader.parquet(path))


@dataclass
class Streams:
    """Manage a job's streaming queries, storing their tables and checkpoints under one output location.

    Without an `interval`, queries process the available data and stop; with one, such as "1 minute", they keep
    running. Restarting at the same location resumes from the checkpoints. A `with` block awaits termination on exit.
    """

    spark: SparkSession
    output: str
    interval: str | None = None
    queries: list[StreamingQuery] = field(default_factory=list, init=False)

    def __enter__(self) -> "Streams":
        return self

    def __exit__(self, exc_type: type[BaseException] | None, *_: object) -> None:
        try:
            if exc_type is None:
                self.wait()
        finally:
            self.stop()

    def path(self, name: str) -> str:
        return f"{self.output}/{name}"

    def append(self, name: str, df: DataFrame) -> None:
        """Append a stream to the Parquet table `name` with exactly-once semantics."""
        self._start(
            name, df.writeStream.format("parquet").option("path", self.path(name))
        )

    def relay(self, name: str, df: DataFrame) -> DataFrame:
        """Append to a staging table and read it back as a stream, so downstream queries do not recompute `df`."""
        self.append(name, df)
        if self.interval is None:
            self.wait()
        return self.spark.readStream.schema(df.schema).parquet(self.path(name))

    def on_change(
        self,
        name: str,
        aggregated_df: DataFrame,
        process_batch: Callable[[DataFrame, int], None],
    ) -> None:
        """Call `process_batch` with each micro-batch's updated groups and ID. A restart may replay a batch."""
        self._start(
            name,
            aggregated_df.writeStream.outputMode("update").foreachBatch(process_batch),
        )

    def wait(self) -> None:
        """Block until all queries terminate, raising as soon as any of them fails."""
        active_queries = self.queries
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def _start(self, name: str, writer: DataStreamWriter) -> None:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.trigger(**trigger).option(
            "checkpointLocation", self.path(f"progress/{name}")
        )
        with _START_LOCK, session_defaults(
            self.spark, _get_state_store_defaults(self.spark)
        ):
            self.queries.append(writer.start())


def _get_state_store_defaults(spark: SparkSession) -> dict[str, str]:
    """Return the default Spark config to apply when starting a streaming query.

    Each shuffle partition has its own state store, and adaptive query execution cannot coalesce them.
    In local mode, Spark's default of 200 partitions would make state store overhead dominate processing time.
    """
    defaults = dict(_ROCKSDB_STATE_CONFIG)
    if is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    return defaults
