"""Named row-level validation rules. Each is a SQL predicate matching invalid rows; a null result is not a violation."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnforge.functions.labels import first_match
from churnforge.functions.values import any_of, count_true
from churnforge.operators.selection import count_matches

Rules = Mapping[str, str]


def violates_any_rule(rules: Rules) -> Column:
    return any_of(map(F.expr, rules.values()))


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule a row violates, or null if it violates none."""
    return first_match([(F.expr(rule), name) for name, rule in rules.items()])


def build_rule_report(df: DataFrame, rules: Rules) -> DataFrame:
    """Return one row per rule: `rule_name, violations, rows_checked`."""
    return count_matches(df, rules).toDF("rule_name", "violations", "rows_checked")


def find_rule_violations(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that violate any rule, with the rule names in `broken_rules` and their count in `rule_count`."""
    violation_exprs = {name: F.expr(rule) for name, rule in rules.items()}
    return df.filter(violates_any_rule(rules)).withColumns(
        {
            "broken_rules": F.concat_ws(
                ",",
                *(
                    F.when(condition, name)
                    for name, condition in violation_exprs.items()
                )
            ),
            "rule_count": count_true(violation_exprs.values()),
        }
    )
