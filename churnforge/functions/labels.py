"""Column expressions for binning numbers and mapping values to labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    cases: Sequence[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the value for the first true condition."""
    if not cases:
        return F.lit(otherwise)
    case_expr = F.when(*cases[0])
    for condition, value in cases[1:]:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(otherwise)


def map_labels(code: Column, labels: Mapping[object, object]) -> Column:
    """Map each code to its label, or null if it is unmapped."""
    return first_match([(code == key, label) for key, label in labels.items()])


def replace_values(value: Column, replacements: Mapping[object, object]) -> Column:
    """Replace exact matches and leave all other values unchanged."""
    return F.coalesce(map_labels(value, replacements), value)


def label_sort_key(label: Column, order: Sequence[object]) -> Column:
    """Return a sort key that follows `order`, with unknown labels last."""
    positions = {value: position for position, value in enumerate(order)}
    return F.coalesce(map_labels(label, positions), F.lit(len(order)))


def bin_right_closed(
    value: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    include_lowest: bool = False,
) -> Column:
    """Return the label of the (low, high] bin containing the value, or null if it is out of range."""
    if len(labels) != len(edges) - 1 or list(edges) != sorted(set(edges)):
        raise ValueError(
            "edges must increase strictly, with one label for each interval between them"
        )
    in_range = value >= edges[0] if include_lowest else value > edges[0]
    return F.when(
        in_range,
        first_match([(value <= high, label) for high, label in zip(edges[1:], labels)]),
    )


def floor_to_multiple(value: Column, step: float) -> Column:
    """Round down to a multiple of `step`. Works across the full range of a double."""
    remainder = value % step
    truncated = value - remainder
    return F.when(remainder < 0, truncated - step).otherwise(truncated)
