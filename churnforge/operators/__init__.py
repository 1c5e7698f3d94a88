"""Generic DataFrame operators that take their columns and rules as arguments.

Missing values must be null. The readers in `churnforge.sources` convert NaN to null; pass DataFrames
from other sources through `selection.nan_to_null` first.
"""
