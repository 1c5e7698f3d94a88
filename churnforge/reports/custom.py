"""User-defined reports, each specified by a table, filter, dimensions, measures and sort order."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from churnforge.operators.aggregation import Measure, summarize
from churnforge.operators.ordering import SORT_ORDER, descending, number_report_rows
from churnforge.operators.selection import get_columns_by_type
from churnforge.reports import measures as m
from churnforge.schema import TABLE_SCHEMAS

_IDENTIFIER_PATTERN = re.compile(r"[^\W_]\w*")
_TYPE_AGNOSTIC_AGGREGATES = ("rows", "count", "distinct", "min", "max")


@dataclass(frozen=True)
class ReportDefinition:
    """A report that filters `table` with the SQL predicate `filter` and aggregates it by `dimensions`.

    `order` lists the measures or dimensions to sort by, with a leading minus for descending. It defaults to the
    first measure, descending. Ties are broken by the dimensions cast to strings.
    """

    name: str
    table: str
    measures: Sequence[Measure]
    filter: str = "true"
    dimensions: Sequence[str] = ()
    order: Sequence[str] = ()

    def __post_init__(self) -> None:
        columns = [*self.dimensions, *(measure.name for measure in self.measures)]
        if self.table not in TABLE_SCHEMAS:
            self._reject(f"there is no table {self.table!r}")
        if not self.measures:
            self._reject("it has no measure")
        if not all(map(_IDENTIFIER_PATTERN.fullmatch, [self.name, *columns])):
            self._reject(
                "names consist of letters, digits and underscores, and do not start with an underscore"
            )
        if len({name.lower() for name in [*columns, SORT_ORDER]}) <= len(columns):
            self._reject("two of its columns have the same name")
        if unknown_keys := [
            key for key in self.order if key.removeprefix("-") not in columns
        ]:
            self._reject(f"it cannot be ordered by {', '.join(unknown_keys)}")

    def _reject(self, reason: str) -> None:
        raise ValueError(f"the report {self.name!r} is rejected: {reason}")

    def check(self, df: DataFrame) -> None:
        """Raise `ValueError` if the definition is incompatible with the schema of `df`. Does not read any rows."""
        measure_cols = [
            measure.column for measure in self.measures if measure.aggregate != "rows"
        ]
        if missing_cols := sorted({*self.dimensions, *measure_cols} - set(df.columns)):
            self._reject(f"{self.table} has no column {', '.join(missing_cols)}")
        for measure in self.measures:
            if (
                measure.aggregate not in _TYPE_AGNOSTIC_AGGREGATES
                and measure.column not in get_columns_by_type(df, NumericType)
            ):
                self._reject(
                    f"{measure.column} is no number, so it has no {measure.aggregate}"
                )
        try:
            df.filter(self.filter)
        except AnalysisException as error:
            self._reject(
                f"its filter cannot be read: {str(error).strip().splitlines()[0]}"
            )

    def build(self, df: DataFrame) -> DataFrame:
        """Return one row per group with its dimensions, measures and `sort_order`."""
        sort_keys = self.order or [f"-{self.measures[0].name}"]
        order = [
            descending(key[1:]) if key.startswith("-") else key for key in sort_keys
        ]
        tiebreakers = [F.col(dimension).cast("string") for dimension in self.dimensions]
        return number_report_rows(
            summarize(df.filter(self.filter), self.dimensions, self.measures),
            [*order, *tiebreakers],
        )


def parse_definitions(document: object) -> list[ReportDefinition]:
    """Parse a JSON list of objects with `ReportDefinition` fields, where each measure has `Measure` fields."""
    try:
        return [
            ReportDefinition(
                **{
                    **entry,
                    "measures": [Measure(**measure) for measure in entry["measures"]],
                }
            )
            for entry in document
        ]
    except (KeyError, TypeError) as error:
        raise ValueError(f"the report definitions are malformed: {error}") from error


# Ad hoc reports that the business occasionally requests.
EXAMPLE_DEFINITIONS = (
    ReportDefinition(
        "premium_prices",
        "product_listings",
        [
            Measure("products", "product_id", "count"),
            Measure("avg_price", "price", "mean"),
            Measure("median_price", "price", "median"),
        ],
        filter="province IN ('浙江', '江苏') AND price >= 1000",
        dimensions=["province", "category"],
    ),
    ReportDefinition(
        "early_complainers",
        "customer_snapshot",
        [m.DISTINCT_USERS, m.CHURNED, m.CHURN_RATE],
        filter="tenure <= 3 AND complain = 1",
        dimensions=["city_tier"],
    ),
    ReportDefinition(
        "price_spread",
        "product_listings",
        [
            Measure("prices", "price", "count"),
            Measure("min_price", "price", "min"),
            Measure("max_price", "price", "max"),
            Measure("std_price", "price", "std"),
        ],
    ),
)
