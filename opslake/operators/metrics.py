"""Metric density: how many one-second periods of a lookback window hold data, per series.

A series is one listed metric with one of its dimensions.  Points are
filtered to the window at the scan, reduced to distinct (series, second)
pairs with a map-side combined aggregation, counted per series, and joined to
the series list so silent series report zero.  The three roll-up levels come
from one ``rollup`` over the per-series counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions.time import instant_literal, instant_micros

SERIES_KEYS = ["namespace", "metric", "dim_name", "dim_value"]
# Window and period used by the density reports, in seconds.
LOOKBACK_SECONDS = 7200
PERIOD_SECONDS = 1


def metric_series_list(listing: DataFrame) -> DataFrame:
    """Distinct (namespace, metric, dimension name, dimension value) series of the listing.

    Metrics without dimensions give none; each dimension of a metric is its own series.
    """
    return listing.select("namespace", "metric", F.inline("dimensions")).select(
        "namespace", "metric", F.col("name").alias("dim_name"), F.col("value").alias("dim_value")).distinct()


def _window(points: DataFrame, as_of: dt.datetime, lookback: int) -> DataFrame:
    start = as_of - dt.timedelta(seconds=lookback)
    return points.where((F.col("ts") >= instant_literal(points, "ts", start))
                        & (F.col("ts") < instant_literal(points, "ts", as_of)))


def series_point_counts(listing: DataFrame, points: DataFrame, as_of: dt.datetime,
                        lookback: int = LOOKBACK_SECONDS) -> DataFrame:
    """Each listed series with the number of its points in ``[as_of - lookback, as_of)``."""
    counts = _window(points, as_of, lookback).groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("points"))
    return metric_series_list(listing).join(counts, SERIES_KEYS, "left").select(
        *SERIES_KEYS, F.coalesce(F.col("points"), F.lit(0).cast("bigint")).alias("points"))


def density_by_dimension(listing: DataFrame, points: DataFrame, as_of: dt.datetime,
                         lookback: int = LOOKBACK_SECONDS, period: int = PERIOD_SECONDS) -> DataFrame:
    """Populated periods per series: distinct whole periods in the window holding a non-NULL value."""
    valued = _window(points, as_of, lookback).where(F.col("value").isNotNull())
    period_micros = period * 1_000_000
    slots = valued.select(*SERIES_KEYS, F.floor(instant_micros(valued, "ts") / F.lit(period_micros)).alias("_slot"))
    per_series = slots.distinct().groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("datapoints"))
    return metric_series_list(listing).join(per_series, SERIES_KEYS, "left").select(
        *SERIES_KEYS, F.coalesce(F.col("datapoints"), F.lit(0).cast("bigint")).alias("datapoints"))


def density_by_metric(by_dimension: DataFrame) -> DataFrame:
    return by_dimension.groupBy("namespace", "metric").agg(F.sum("datapoints").cast("bigint").alias("datapoints"))


def density_by_namespace(by_dimension: DataFrame) -> DataFrame:
    return by_dimension.groupBy("namespace").agg(F.sum("datapoints").cast("bigint").alias("datapoints"))


def density_long_form(by_dimension: DataFrame) -> DataFrame:
    """All three levels in one ``rollup``: level, namespace, metric, dim_name, dim_value, datapoints."""
    staged = by_dimension.select("namespace", "metric", F.struct("dim_name", "dim_value").alias("_dim"),
                                 "datapoints")
    agg = staged.rollup("namespace", "metric", "_dim").agg(
        F.sum("datapoints").cast("bigint").alias("datapoints"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, F.lit("dimension")).when(F.col("_gid") == 1, F.lit("metric")).when(
        F.col("_gid") == 3, F.lit("namespace"))
    return agg.select(level.alias("level"), "namespace", "metric", F.col("_dim.dim_name").alias("dim_name"),
                      F.col("_dim.dim_value").alias("dim_value"), "datapoints").where(F.col("level").isNotNull())


def unlisted_series_points(listing: DataFrame, points: DataFrame) -> DataFrame:
    """Points of series that no listed metric names, per series: the density reports ignore them.

    The series list is joined with an anti join, so listed series never move
    past their map-side de-duplication.
    """
    counts = points.groupBy(*SERIES_KEYS).agg(F.count(F.lit(1)).alias("points"))
    return counts.join(metric_series_list(listing), SERIES_KEYS, "left_anti")
