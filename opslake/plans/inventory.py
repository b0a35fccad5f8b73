"""Object-store inventory jobs over ``object_inventory`` and ``bucket_list``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from opslake.operators import inventory as ops
from opslake.sources.tables import read_table

# Reports age objects relative to this instant (UTC), never the wall clock.
REPORT_AS_OF = dt.datetime(2026, 12, 1, 0, 0, tzinfo=dt.timezone.utc)
# Bucket choice used by the selection job: exact names; exclusion wins.
INCLUDE_BUCKETS = ["data-lake-raw", "tmp-uploads", "legal-hold", "backups-db"]
EXCLUDE_BUCKETS = ["tmp-uploads"]


def _attributed(spark: SparkSession, data_dir: str) -> DataFrame:
    objects = ops.stored_objects(read_table(spark, data_dir, "object_inventory"))
    return ops.object_attributes(objects, REPORT_AS_OF)


def _buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bucket_list")


def object_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extension, root folder, month, size range and age range of every stored object."""
    return _attributed(spark, data_dir)


def size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket (listed buckets included): files, total GB and one count per size range."""
    return ops.size_histogram(_attributed(spark, data_dir), _buckets(spark, data_dir))


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket (listed buckets included): files and one count per age range at the report instant."""
    return ops.age_histogram(_attributed(spark, data_dir), _buckets(spark, data_dir))


def root_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bucket and root folder: files, total GB and one count per size range."""
    return ops.root_size_histogram(_attributed(spark, data_dir))


def files_by_storage_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects per bucket and storage class."""
    return ops.files_by_storage_class(_attributed(spark, data_dir))


def files_by_extension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects per bucket and file extension."""
    return ops.files_by_extension(_attributed(spark, data_dir))


def files_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects per bucket and month of last modification."""
    return ops.files_by_month(_attributed(spark, data_dir))


def select_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buckets chosen by the include and exclude lists."""
    return ops.select_buckets(_buckets(spark, data_dir), INCLUDE_BUCKETS, EXCLUDE_BUCKETS)


def report_groups(spark: SparkSession, data_dir: str, include: tuple[str, ...] = (), exclude: tuple[str, ...] = ()) -> DataFrame:
    """Counts behind every inventory section, for the chosen buckets (default: all)."""
    chosen = lambda rows: ops.choose_buckets(rows, include, exclude)
    return ops.report_groups(chosen(_attributed(spark, data_dir)), chosen(_buckets(spark, data_dir)))


def inventory_long_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inventory section as long-form rows, computed in one aggregation."""
    return ops.inventory_long_form(report_groups(spark, data_dir))


def folder_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where storage goes: files, bytes and last change of every folder, subfolders included."""
    return ops.folder_usage(ops.stored_objects(read_table(spark, data_dir, "object_inventory")))
