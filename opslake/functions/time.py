"""Time helpers that give the same answer whatever the session time zone.

Source tables store instants either as TIMESTAMP or as TIMESTAMP_NTZ holding
UTC wall-clock time; both become epoch microseconds here, and calendar parts
are taken in UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"
MICROS_PER_DAY = 86_400_000_000


def instant_micros(df: DataFrame, name: str) -> Column:
    """Epoch microseconds of column ``name`` (a UTC instant, zone-aware or not)."""
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), F.col(name))
    return F.unix_micros(F.col(name))


def utc_date(micros: Column) -> Column:
    """UTC calendar date of an epoch-microsecond instant."""
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def epoch_micros(instant: dt.datetime) -> int:
    """Epoch microseconds of a Python datetime (naive means UTC)."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=dt.timezone.utc)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86400 + delta.seconds) * 1_000_000 + delta.microseconds


def instant_literal(df: DataFrame, name: str, instant: dt.datetime) -> Column:
    """``instant`` as a literal of the same type as column ``name``, so comparisons
    need no cast and push down to the Parquet scan."""
    if instant.tzinfo is not None:
        instant = instant.astimezone(dt.timezone.utc).replace(tzinfo=None)
    text = instant.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(df.schema[name].dataType, TimestampNTZType):
        return F.expr(f"TIMESTAMP_NTZ'{text}'")
    return F.expr(f"TIMESTAMP'{text}+00:00'")
