"""Ordering helpers: top-k without a full sort, and distributed row positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.session import shared_dir


def top_n(df: DataFrame, measure: str, keys: Sequence[str], n: int = 10) -> DataFrame:
    """The ``n`` rows with the largest ``measure``; ties broken by ``keys`` ascending, NULL first.

    ``orderBy(...).limit(n)`` is planned as TakeOrderedAndProject: every task
    keeps only its best ``n`` rows, so nothing is fully sorted or shuffled.
    """
    order = [F.col(measure).desc()] + [F.col(k).asc_nulls_first() for k in keys]
    return df.orderBy(*order).limit(n)


def latest_by_key(df: DataFrame, keys: Sequence[str], seq: str) -> DataFrame:
    """The row with the highest ``seq`` per key: last write wins.

    ``max_by`` combines map-side, so a key written many times costs no skew.
    """
    rest = [c for c in df.columns if c not in keys]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.col(seq)).alias("_row"))
    return latest.select(*keys, *[F.col("_row")[c].alias(c) for c in rest]).select(*df.columns)


_PART_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  group: str | None = None) -> DataFrame:
    """Add the 1-based place of each row in ``order`` (restarted per ``group`` when given).

    A window without a partition key would pull every row into one task, so
    instead the rows are range-partitioned by the sort, numbered inside each
    partition, and shifted by the row counts of the earlier partitions.  The
    offsets table has one row per (group, partition) pair that occurs; as each
    partition holds one contiguous range of the sort, that is at most the
    number of partitions plus the number of groups, so it is broadcast.
    ``order`` must be total (include the key columns).
    """
    shared_dir(df.sparkSession)  # checkpoint() writes to the cluster's shared folder
    keys = [group] if group else []
    sort = [F.col(k).asc_nulls_first() for k in keys] + list(order)
    numbered = df.orderBy(*sort).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    numbered = numbered.withColumn("_part", F.shiftright("_mid", _PART_BITS)).withColumn(
        "_local", F.col("_mid") - F.shiftleft(F.col("_part"), _PART_BITS))
    counts = numbered.groupBy(*keys, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first"))
    earlier = Window.partitionBy(*keys).orderBy("_part") if keys else Window.orderBy("_part")
    offsets = counts.select(*keys, "_part", "_first", (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset"))
    placed = numbered.join(F.broadcast(offsets), [*keys, "_part"])
    position = F.col("_offset") + F.col("_local") - F.col("_first") + 1
    return placed.withColumn(name, position.cast("bigint")).drop("_mid", "_part", "_local", "_offset", "_first")
