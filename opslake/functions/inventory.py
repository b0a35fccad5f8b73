"""Column helpers for object-store inventories: extension, root, month, size and age ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from opslake.functions.time import epoch_micros, utc_date

# Size ranges: inclusive lower bounds in bytes and their labels, smallest first.
SIZE_BOUNDS = [1024, 10 * 1024, 100 * 1024, 1024**2, 10 * 1024**2, 100 * 1024**2,
               1024**3, 10 * 1024**3, 100 * 1024**3]
SIZE_LABELS = ["<1KB", "1KB-10KB", "10KB-100KB", "100KB-1MB", "1MB-10MB", "10MB-100MB",
               "100MB-1GB", "1GB-10GB", "10GB-100GB", "100GB+"]
SIZE_COLUMNS = ["size_lt_1kb", "size_1kb_10kb", "size_10kb_100kb", "size_100kb_1mb", "size_1mb_10mb",
                "size_10mb_100mb", "size_100mb_1gb", "size_1gb_10gb", "size_10gb_100gb", "size_100gb_plus"]

# Age ranges: cuts lie this many calendar months before the as-of instant; labels youngest first.
AGE_CUT_MONTHS = [1, 2, 3, 6, 9, 12, 24, 36, 48, 60]
AGE_LABELS = ["<1 month", "1-2 month", "2-3 month", "3-6 month", "6-9 month", "9-12 month",
              "1-2 year", "2-3 year", "3-4 year", "4-5 year", ">5 year"]
AGE_COLUMNS = ["age_lt_1m", "age_1_2m", "age_2_3m", "age_3_6m", "age_6_9m", "age_9_12m",
               "age_1_2y", "age_2_3y", "age_3_4y", "age_4_5y", "age_gt_5y"]

GIB = 1024**3


def extension(key: Column) -> Column:
    """From the last ``.`` of the last path segment, dot included; ``''`` when there is none."""
    segment = F.substring_index(key, "/", -1)
    return F.when(F.instr(segment, ".") > 0, F.concat(F.lit("."), F.substring_index(segment, ".", -1))).otherwise(
        F.lit(""))


def root_folder(key: Column) -> Column:
    """Text before the first ``/``; a top-level object is its own root."""
    return F.substring_index(key, "/", 1)


def utc_month(micros: Column) -> Column:
    """First day of the UTC month of an epoch-microsecond instant."""
    return F.trunc(utc_date(micros), "month")


def size_range(size: Column) -> Column:
    expr = F.when(size.isNull(), F.lit(None).cast("string")).when(size < SIZE_BOUNDS[0], F.lit(SIZE_LABELS[0]))
    for bound, label in zip(SIZE_BOUNDS[1:], SIZE_LABELS[1:-1]):
        expr = expr.when(size < bound, F.lit(label))
    return expr.otherwise(F.lit(SIZE_LABELS[-1]))


def months_before(as_of: dt.datetime, months: int) -> dt.datetime:
    """Calendar cut ``months`` before ``as_of``: first of the month shifted back, plus
    the day offset, time of day kept (so 31 March minus one month is 3 March)."""
    total = as_of.year * 12 + (as_of.month - 1) - months
    first = as_of.replace(year=total // 12, month=total % 12 + 1, day=1)
    return first + dt.timedelta(days=as_of.day - 1)


def age_cuts(as_of: dt.datetime) -> list[int]:
    """Epoch microseconds of each cut, youngest first; computed once on the driver."""
    return [epoch_micros(months_before(as_of, m)) for m in AGE_CUT_MONTHS]


def age_range(micros: Column, as_of: dt.datetime) -> Column:
    """Age label at ``as_of`` of an epoch-microsecond instant (naive ``as_of`` means UTC).

    A time strictly before a cut is older; future times are ``<1 month``.
    """
    cuts = age_cuts(as_of)
    expr = F.when(micros.isNull(), F.lit(None).cast("string")).when(micros >= F.lit(cuts[0]), F.lit(AGE_LABELS[0]))
    for cut, label in zip(cuts[1:], AGE_LABELS[1:-1]):
        expr = expr.when(micros >= F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(AGE_LABELS[-1]))


def gib(total_bytes: Column) -> Column:
    """Bytes in GiB, four decimals, exact halves to even."""
    return F.bround(total_bytes.cast("double") / F.lit(float(GIB)), 4)
