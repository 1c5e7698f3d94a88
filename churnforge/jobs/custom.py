"""Job that runs user-defined reports."""

from collections.abc import Sequence
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnforge.operators.aggregation import unpivot_measures
from churnforge.operators.ordering import SORT_ORDER
from churnforge.operators.reshape import create_literal_df, union_with_tag
from churnforge.reports.custom import ReportDefinition
from churnforge.schema import TABLE_SCHEMAS
from churnforge.sources import inputs
from churnforge.sources.runs import publish
from churnforge.sources.tables import table_path

_MEASURES_SCHEMA = (
    "report string, name string, column string, aggregate string, quantile double"
)


def run_reports(
    spark: SparkSession,
    data_dir: str,
    definitions: Sequence[ReportDefinition],
    output: str,
) -> dict[str, DataFrame]:
    """Write each report to `reports/<name>` and the measure definitions to `measures`. Return the reports by name.

    All definitions are validated before anything is written.
    """
    if not definitions or len(
        {definition.name.lower() for definition in definitions}
    ) < len(definitions):
        raise ValueError("define at least one report, and give each a name of its own")
    table_names = {definition.table for definition in definitions}
    tables = {
        name: inputs.read_table(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])
        for name in table_names
    }
    for definition in definitions:
        definition.check(tables[definition.table])

    def build_report(definition: ReportDefinition) -> DataFrame:
        return definition.build(tables[definition.table]).orderBy(SORT_ORDER)

    measures = [
        (definition.name, *astuple(measure))
        for definition in definitions
        for measure in definition.measures
    ]
    with publish(spark, output) as run:
        run.write_csv("measures", create_literal_df(spark, measures, _MEASURES_SCHEMA))
        return run.within("reports").write_reports(
            {defn.name: partial(build_report, defn) for defn in definitions}
        )


def to_long_format(
    definitions: Sequence[ReportDefinition], reports: dict[str, DataFrame]
) -> DataFrame:
    """Unpivot and union numeric reports into `report`, `segment_<n>` per dimension, and `metric, value, sort_order`."""
    segments = [
        f"segment_{n + 1}"
        for n in range(max(len(definition.dimensions) for definition in definitions))
    ]
    long_reports = {}
    for definition in definitions:
        keys = [
            F.col(dimension).cast("string").alias(name)
            for dimension, name in zip(definition.dimensions, segments)
        ]
        wide_df = reports[definition.name].select(
            *keys, SORT_ORDER, *(measure.name for measure in definition.measures)
        )
        long_reports[definition.name] = unpivot_measures(
            wide_df, wide_df.columns[: len(keys) + 1]
        )
    return union_with_tag(long_reports, "report").select(
        "report", *segments, "metric", "value", SORT_ORDER
    )
