"""Metric density jobs over ``metric_listing`` and ``metric_points``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opslake.operators import metrics as ops
from opslake.sources.tables import read_table

# One consistent "now" for every series of a run (UTC).
DENSITY_AS_OF = dt.datetime(2026, 12, 1, 0, 0, tzinfo=dt.timezone.utc)


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_listing")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "metric_points")


def metric_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every listed single-dimension series with its number of points in the look-back window."""
    return ops.series_point_counts(_listing(spark, data_dir), _points(spark, data_dir), DENSITY_AS_OF)


def density_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populated one-second periods in the look-back window per series."""
    return ops.density_by_dimension(_listing(spark, data_dir), _points(spark, data_dir), DENSITY_AS_OF)


def density_by_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populated periods summed per namespace and metric."""
    return ops.density_by_metric(density_by_dimension(spark, data_dir))


def density_by_namespace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populated periods summed per namespace."""
    return ops.density_by_namespace(density_by_dimension(spark, data_dir))


def density_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density per dimension, metric and namespace in one long table."""
    return ops.density_long_form(density_by_dimension(spark, data_dir))


def metric_unlisted_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series with points but no listed metric, with their number of points."""
    return ops.unlisted_series_points(_listing(spark, data_dir), _points(spark, data_dir))
