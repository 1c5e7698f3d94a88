"""Versioned output locations where a rerun atomically replaces the previous result.

Each job run writes to a new directory, `<location>/run-<number>-<token>`, and adds a completion marker last.
The current output is the latest complete run. Nothing is renamed, overwritten or deleted, so a job that
fails midway leaves the previous output readable, even on an object store.
"""

import json
import logging
import re
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from churnforge.runtime import files
from churnforge.runtime.parallel import run_concurrently
from churnforge.sources import exports

# Reports by name. Pass a callable for a report that is slow to build, so that it is also built concurrently.
Reports = Mapping[str, DataFrame | Callable[[], DataFrame]]

_log = logging.getLogger(__name__)

_RUN_NAME_PATTERN = re.compile(r"run-(?P<number>\d{8})-[0-9a-f]{8}")
_COMPLETE_MARKER = "_COMPLETE"
_CSV_SCHEMA_FILE = "_schema.json"
_CURRENT_ALIAS_PATTERN = re.compile(r"/@current(?=/|$)")


@dataclass(frozen=True)
class Run:
    """The output directory of a single run, containing named datasets."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def within(self, name: str) -> "Run":
        """Return a `Run` scoped to a subdirectory, for grouping related datasets."""
        return Run(self.spark, self.path(name))

    def has(self, name: str) -> bool:
        return files.exists(self.spark, self.path(name))

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so readers can never see a partial write."""
        files.write_text(self.spark, self.path(name), "")

    def is_complete(self) -> bool:
        return self.has(_COMPLETE_MARKER)

    def mark_complete(self) -> None:
        self.mark(_COMPLETE_MARKER)
        _log.info("published %s", self.folder)

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame backed by the written files."""
        df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read_table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write_csv(
        self, name: str, df: DataFrame, headers: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Write spreadsheet-compatible CSV with a schema sidecar and return a DataFrame backed by the written files."""
        exports.write_csv(df, self.path(name), headers)
        self.write_document(f"{name}/{_CSV_SCHEMA_FILE}", df.schema.jsonValue())
        return exports.read_export(self.spark, self.path(name), df.schema)

    def read_csv(self, name: str) -> DataFrame:
        schema = StructType.fromJson(self.read_document(f"{name}/{_CSV_SCHEMA_FILE}"))
        return exports.read_export(self.spark, self.path(name), schema)

    def verify_csv(self, name: str, headers: Sequence[str], row_count: int) -> None:
        """Read a CSV dataset without its schema sidecar and raise if the headers or row count do not match."""
        actual_df = exports.read_csv(self.spark, self.path(name))
        if (shape := (actual_df.count(), actual_df.columns)) != (
            row_count,
            list(headers),
        ):
            raise OSError(
                f"{self.path(name)} reads back as {shape} instead of {row_count, list(headers)}"
            )

    def write_reports(self, reports: Reports) -> dict[str, DataFrame]:
        """Write multiple reports concurrently with `write_csv`."""

        def write_report(name: str) -> DataFrame:
            report = reports[name]
            return self.write_csv(name, report() if callable(report) else report)

        return dict(
            zip(
                reports,
                run_concurrently(
                    self.spark, [partial(write_report, name) for name in reports]
                ),
            )
        )

    def write_json(self, name: str, df: DataFrame) -> DataFrame:
        """Write JSON Lines and return a DataFrame backed by the written files."""
        exports.write_json(df, self.path(name))
        return self.spark.read.json(self.path(name), df.schema)

    def write_document(self, name: str, content: object) -> None:
        """Write settings or fitted values as a single JSON file."""
        files.write_text(
            self.spark,
            self.path(name),
            json.dumps(content, ensure_ascii=False, indent=2),
        )

    def read_document(self, name: str) -> object:
        return json.loads(files.read_text(self.spark, self.path(name)))


def _list_run_names(spark: SparkSession, location: str) -> list[str]:
    return sorted(
        filter(_RUN_NAME_PATTERN.fullmatch, files.list_names(spark, location)),
        reverse=True,
    )


def list_runs(spark: SparkSession, location: str) -> Iterator[Run]:
    """Return all runs at a location, including incomplete ones, newest first."""
    return (
        Run(spark, f"{location}/{name}") for name in _list_run_names(spark, location)
    )


def get_current_run(spark: SparkSession, location: str) -> Run | None:
    return next((run for run in list_runs(spark, location) if run.is_complete()), None)


def require_current_run(spark: SparkSession, location: str) -> Run:
    run = get_current_run(spark, location)
    if run is None:
        raise FileNotFoundError(f"no complete run at {location}")
    return run


def begin_run(spark: SparkSession, location: str) -> Run:
    """Return a run with the next sequence number. A random token prevents collisions between concurrent runs."""
    run_names = _list_run_names(spark, location)
    run_number = (
        int(_RUN_NAME_PATTERN.fullmatch(run_names[0])["number"]) + 1 if run_names else 1
    )
    return Run(spark, f"{location}/run-{run_number:08d}-{uuid.uuid4().hex[:8]}")


@contextmanager
def publish(spark: SparkSession, location: str) -> Iterator[Run]:
    """Yield a new run and publish it as the current one only if the block exits without an exception."""
    run = begin_run(spark, location)
    yield run
    run.mark_complete()


def resolve_path(spark: SparkSession, path: str) -> str:
    """Replace each `<location>/@current` in a path with the directory of that location's current run."""
    resolved, *suffixes = _CURRENT_ALIAS_PATTERN.split(path)
    for suffix in suffixes:
        resolved = require_current_run(spark, resolved).folder + suffix
    return resolved
