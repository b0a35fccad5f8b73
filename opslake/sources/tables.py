"""Read the named Parquet tables a job consumes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table ``name`` from ``data_dir``; column pruning and filters push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_small_input(df: DataFrame, min_partitions: int | None = None, few: int = 32) -> DataFrame:
    """Round-robin an input of only a few splits over ``min_partitions`` tasks (default:
    the cluster's parallelism) before CPU-heavy per-row work such as log parsing.

    Only inputs arriving in fewer than ``few`` splits (and fewer than the
    target) are spread, so the extra shuffle moves at most a few splits' worth
    of data; a large input already arrives in many splits and passes through
    untouched.  Only the scan is planned to count the splits; no job runs.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    splits = df.rdd.getNumPartitions()
    if splits < min(few, wanted):
        return df.repartition(wanted)
    return df
