"""Timestamp bucketing in UTC, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_HOUR_MICROS = 3_600_000_000
_DAY_MICROS = 24 * _HOUR_MICROS


def _truncate_to_period(instant: Column, period_micros: int) -> Column:
    micros = F.unix_micros(instant)
    return micros - F.pmod(micros, F.lit(period_micros))


def utc_hour(instant: Column) -> Column:
    return F.timestamp_micros(_truncate_to_period(instant, _HOUR_MICROS))


def utc_day(instant: Column) -> Column:
    return F.date_from_unix_date(
        (_truncate_to_period(instant, _DAY_MICROS) / _DAY_MICROS).cast("int")
    )


def hours_between(start: Column, end: Column) -> Column:
    """Return the elapsed time in fractional hours."""
    return (F.unix_micros(end) - F.unix_micros(start)) / _HOUR_MICROS
