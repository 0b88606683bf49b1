"""Observing-night arithmetic as Spark column expressions.

An observing night is named by the UTC date of the exposure time minus twelve
hours, so a night that starts in the evening keeps one name until noon the next
day. Everything here compiles to built-in expressions (no Python per row).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000
_OFFSET_RE = r"(Z|[+-]\d\d:?\d\d)$"


def utc_wall_clock(col: Column, dtype: T.DataType) -> Column:
    """Return the UTC wall-clock time of ``col`` as ``TIMESTAMP_NTZ``.

    Naive timestamps (``TIMESTAMP_NTZ``) and naive strings are taken to be UTC
    already. Zone-aware values (``TIMESTAMP`` or strings with an offset) are
    converted through epoch microseconds, so the session time zone never
    enters the result.
    """
    if isinstance(dtype, T.TimestampNTZType):
        return col
    if isinstance(dtype, T.StringType):
        aware = _ntz_from_epoch_micros(F.unix_micros(F.to_timestamp(col)))
        naive = F.to_timestamp_ntz(col)
        return F.when(F.trim(col).rlike(_OFFSET_RE), aware).otherwise(naive)
    if isinstance(dtype, T.DateType):
        return F.to_timestamp_ntz(F.date_format(col, "yyyy-MM-dd"))
    return _ntz_from_epoch_micros(F.unix_micros(col))


def _ntz_from_epoch_micros(micros: Column) -> Column:
    days = F.floor(micros / F.lit(_MICROS_PER_DAY))
    rest = micros - days * F.lit(_MICROS_PER_DAY)
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    seconds = (rest / F.lit(1_000_000)).cast("decimal(18,6)")
    return epoch + F.make_dt_interval(days.cast("int"), F.lit(0), F.lit(0), seconds)


def date_as_int(d: Column) -> Column:
    """``yyyyMMdd`` of a date as an integer."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def plain_night(ts: Column) -> Column:
    """Night of a UTC ``TIMESTAMP_NTZ``: date of the time minus twelve hours."""
    shifted = ts - F.expr("INTERVAL 12 HOURS")
    return date_as_int(F.to_date(shifted))


def is_exact_midnight(ts: Column) -> Column:
    return (F.hour(ts) == 0) & (F.minute(ts) == 0) & (F.date_part(F.lit("SECOND"), ts) == 0)


def night_of(ts: Column, exact: bool = True) -> Column:
    """Night of a UTC ``TIMESTAMP_NTZ``.

    With ``exact`` a time of exactly 00:00:00.000000 keeps its own date; the
    acquisition system files such exposures under that date.
    """
    plain = plain_night(ts)
    if not exact:
        return plain
    return F.when(is_exact_midnight(ts), date_as_int(F.to_date(ts))).otherwise(plain)


def assign_night_column(col: Column, dtype: T.DataType, exact: bool = True) -> Column:
    """Night of any timestamp-like column, converting to UTC first."""
    return night_of(utc_wall_clock(col, dtype), exact)


def nite_from_date(d: Column) -> Column:
    """Night from a calendar date column (the archive's ``caldat``)."""
    return date_as_int(d)
