"""Audit the outputs of a model comparison before they are used downstream.

All metrics are computed from the published files, read by header as an external consumer would. The audit does not
train models or modify these files. A missing or unreadable file fails only the checks that depend on it.
"""

import logging
import math
import operator
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.domain import CUSTOMER_ID
from churnforge.functions.parsing import parse_number
from churnforge.functions.values import count_true, null_as_false
from churnforge.ml.baselines import BASELINE
from churnforge.ml.evaluation import OUTCOMES, RECALL_GOAL
from churnforge.ml.models import (
    CLASSIFIER,
    METADATA,
    MODEL_NAMES,
    ChurnModel,
    read_model_metadata,
)
from churnforge.ml.split import SEED, TEST_FRACTION
from churnforge.operators.checks import raise_on_failed_checks
from churnforge.operators.duplicates import duplicate_key_count
from churnforge.operators.ordering import number_rows, with_offset_row
from churnforge.operators.reshape import create_literal_df
from churnforge.runtime.parallel import run_concurrently
from churnforge.sources import exports
from churnforge.sources.runs import Run, publish

_log = logging.getLogger(__name__)

_COMPARISON = "model_comparison"
_CONFUSION = "confusion_summary"
_PREDICTIONS = "predictions"
_RISK_LIST = "high_risk_customers"
_IMPORTANCES = "feature_importance"
_OUTPUTS = (
    _COMPARISON,
    _CONFUSION,
    _PREDICTIONS,
    _RISK_LIST,
    _IMPORTANCES,
    CLASSIFIER,
    METADATA,
)
# A real customer table produces at least this many features.
_MIN_IMPORTANCES = 30
# Exceptions that can be raised when a file is missing, corrupt or in an unexpected format.
_READ_ERRORS = (
    PySparkException,
    Py4JJavaError,
    ValueError,
    LookupError,
    TypeError,
    AttributeError,
)


@dataclass(frozen=True)
class _AuditCheck:
    """A check that compares an observed metric with a bound. By default, it expects zero violations."""

    name: str
    observe: Callable[[], float | None]
    passes: Callable[[float, float], bool] = operator.eq
    bound: float = 0

    def result(self) -> tuple[str, float | None, float, bool]:
        try:
            observed = self.observe()
        except _READ_ERRORS as error:
            _log.warning(
                "%s cannot be measured: %s",
                self.name,
                str(error).strip().partition("\n")[0],
            )
            observed = None
        return (
            self.name,
            observed,
            self.bound,
            observed is not None and self.passes(observed, self.bound),
        )


def audit_model_run(
    run: Run, customer_count: int, output: str, strict: bool = False, seed: int = SEED
) -> DataFrame:
    """Audit a model comparison on `customer_count` customers and write `audit`: `check_name, observed, bound, passed`.

    In strict mode, any failure raises an error listing all failed checks, and no report is written.
    """
    checks = _build_audit_checks(
        run, math.ceil(customer_count * Fraction(str(TEST_FRACTION))), seed
    )
    results = run_concurrently(run.spark, [check.result for check in checks])
    report = create_literal_df(
        run.spark,
        results,
        "check_name string, observed double, bound double, passed boolean",
    )
    if strict:
        raise_on_failed_checks(report, f"the model run {run.folder}")
    with publish(run.spark, output) as audit_run:
        return audit_run.write_csv("audit", report)


def _build_audit_checks(run: Run, test_rows: int, seed: int) -> list[_AuditCheck]:
    def make_metric(dataset: str, agg_expr: Column) -> Callable[[], float | None]:
        return (
            lambda: exports.read_csv(run.spark, run.path(dataset))
            .agg(agg_expr)
            .first()[0]
        )

    def count_violations(condition: Column) -> Column:
        return F.count_if(~null_as_false(condition))

    model = F.col("model")
    recall = _parse_numeric_column("churn_recall")
    expected_models = (BASELINE, *MODEL_NAMES)
    model_mismatches = count_violations(model.isin(*expected_models)) + count_true(
        F.count_if(model == name) == 0 for name in expected_models
    )
    best_recall = F.max(F.when(model.isin(*MODEL_NAMES), recall))
    return [
        _AuditCheck(
            "missing_outputs", lambda: sum(not run.has(name) for name in _OUTPUTS)
        ),
        _AuditCheck("model_names", make_metric(_COMPARISON, model_mismatches)),
        _AuditCheck(
            "confusion_totals",
            make_metric(
                _CONFUSION,
                count_violations(
                    sum(map(_parse_numeric_column, OUTCOMES)) == test_rows
                ),
            ),
        ),
        _AuditCheck(
            "repeated_ids", make_metric(_PREDICTIONS, duplicate_key_count(CUSTOMER_ID))
        ),
        _AuditCheck(
            "bad_probability",
            make_metric(
                _PREDICTIONS,
                count_violations(
                    _parse_numeric_column("churn_probability").between(0, 1)
                ),
            ),
        ),
        _AuditCheck(
            "list_not_positive",
            make_metric(
                _RISK_LIST,
                count_violations(_parse_numeric_column("predicted_churn") == 1),
            ),
        ),
        _AuditCheck(
            "list_out_of_order",
            partial(_count_order_violations, run, _RISK_LIST, "churn_probability"),
        ),
        _AuditCheck(
            "importance_out_of_order",
            partial(_count_order_violations, run, _IMPORTANCES, "importance"),
        ),
        _AuditCheck(
            "metadata_faults", partial(_count_metadata_errors, run, test_rows, seed)
        ),
        _AuditCheck("model_unloadable", partial(_is_unloadable, run)),
        _AuditCheck(
            "baseline_recall",
            make_metric(_COMPARISON, F.max(F.when(model == BASELINE, recall))),
        ),
        _AuditCheck(
            "best_recall",
            make_metric(_COMPARISON, best_recall),
            operator.gt,
            RECALL_GOAL,
        ),
        _AuditCheck(
            "prediction_rows",
            make_metric(_PREDICTIONS, F.count("*")),
            operator.eq,
            test_rows,
        ),
        _AuditCheck("list_rows", make_metric(_RISK_LIST, F.count("*")), operator.gt),
        _AuditCheck(
            "importance_rows",
            make_metric(_IMPORTANCES, F.count("*")),
            operator.ge,
            _MIN_IMPORTANCES,
        ),
    ]


def _parse_numeric_column(name: str) -> Column:
    return parse_number(F.col(name))


def _count_order_violations(run: Run, dataset: str, name: str) -> int:
    """Count rows where column `name` exceeds its value in the previous row, taking part files in numeric order."""
    records = exports.read_csv(run.spark, run.path(dataset)).select(
        F.regexp_extract("_metadata.file_name", "[0-9]+", 0)
        .try_cast("bigint")
        .alias("part"),
        "_metadata.file_name",
        # A multiline CSV file is read by a single task, so these IDs follow the record order within the file.
        F.monotonically_increasing_id().alias("record"),
        _parse_numeric_column(name).alias("value"),
    )
    numbered = number_rows(records, ["part", "file_name", "record"], name="place")
    return (
        with_offset_row(numbered, "place", -1, ["value"], "before")
        .filter("value > before.value")
        .count()
    )


def _count_metadata_errors(run: Run, test_rows: int, seed: int) -> int:
    metadata = read_model_metadata(run)
    allowed_values = {
        "selected_model": MODEL_NAMES,
        "random_state": [seed],
        "test_rows": [test_rows],
    }
    return sum(
        metadata.get(key) not in values for key, values in allowed_values.items()
    )


def _is_unloadable(run: Run) -> int:
    try:
        ChurnModel.load(run)
    except _READ_ERRORS:
        return 1
    return 0
