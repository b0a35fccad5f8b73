"""Log loading jobs: parse line tables into date-partitioned request tables.

A load is one pass and one write: every line is parsed once, and each output
row is routed by a ``dest`` partition value -- ``table`` for parsed requests
(partitioned further by year, month and day) and ``quarantine`` for rejected
lines (a line whose time is unreadable goes to both).  So under a load folder
``<root>/dest=table`` is the log table and ``<root>/dest=quarantine`` the
quarantine; nothing is cached and no line is parsed twice.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StringType, StructField, StructType

from opslake.operators import access_logs as ops
from opslake.plans.access_logs import cdn_lines, lb_lines
from opslake.session import fresh_dir
from opslake.sources.lines import empty_files, path_under, read_log_files

DATE_PARTITIONS = ["year", "month", "day"]


def _schema(columns: Sequence[str], ints: Sequence[str], longs: Sequence[str]) -> StructType:
    return StructType([StructField(c, IntegerType() if c in ints else LongType() if c in longs else StringType())
                       for c in columns])


LB_TABLE_SCHEMA = _schema(ops.LB_COLUMNS, ["year", "month", "day", "hour"], ["line_no"])
CDN_TABLE_SCHEMA = _schema(ops.CDN_COLUMNS, ["year", "month", "day", "hour"], ["line_no", "bytes"])
QUARANTINE_SCHEMA = _schema(ops.REJECT_COLUMNS, [], ["line_no"])


TABLE_DIR = "dest=table"
QUARANTINE_DIR = "dest=quarantine"


def load_lines(lines: DataFrame, classify: Callable[[DataFrame], DataFrame], columns: Sequence[str],
               root: str) -> str:
    """Append parsed rows to the log table and rejected lines to the quarantine under ``root``.

    Both are created when absent.  The table has no key, so loading the same
    lines twice appends them twice.  Rows of a day are brought together first, so
    a load adds few files per day; a day with very many rows is split again.
    Returns the id that marks this load's rows.
    """
    load_id = uuid.uuid4().hex
    classified = classify(lines)
    in_table = F.col("matched")
    in_quarantine = ~F.col("matched") | F.col("year").isNull()
    dest = F.filter(F.array(F.when(in_table, F.lit("table")), F.when(in_quarantine, F.lit("quarantine"))),
                    lambda d: d.isNotNull())
    reason = F.when(~F.col("matched"), F.lit("grammar")).otherwise(F.lit("timestamp"))
    routed = classified.select("*", reason.alias("_reason"), F.explode(dest).alias("dest"))
    for_table = F.col("dest") == F.lit("table")
    out = routed.select(
        *[F.when(for_table, F.col(c)).alias(c) if c not in ("file_name", "line_no") else F.col(c) for c in columns],
        F.when(~for_table, F.col("line")).alias("line"), F.when(~for_table, F.col("_reason")).alias("reason"),
        "dest", F.lit(load_id).alias("load_id"))
    places = ["dest", *DATE_PARTITIONS]
    out.hint("rebalance", *map(F.col, places)).write.mode("append").partitionBy(*places).parquet(root)
    return load_id


def load_receipts(spark: SparkSession, root: str, load_id: str) -> DataFrame:
    """What one load did with each file: its lines, those in the table, and those in the quarantine.

    Read from what was written, so the receipts show what readers of the tables will find.
    """
    written = spark.read.schema("file_name string, reason string, load_id string, dest string").parquet(root).where(
        F.col("load_id") == load_id)
    in_table = F.col("dest") == "table"
    # A line with an unreadable time is in both places.
    return written.groupBy("file_name").agg(
        F.count_if(in_table | (F.col("reason") == "grammar")).alias("lines"), F.count_if(in_table).alias("loaded"),
        F.count_if(~in_table).alias("rejected"))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rejected lines of the loads under ``root``: file_name, line_no, line, reason."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{root}/{QUARANTINE_DIR}").select(
        *QUARANTINE_SCHEMA.fieldNames())


def read_log_table(spark: SparkSession, target: str, schema: StructType) -> DataFrame:
    """The loaded log table, columns in their declared order and types."""
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def register_log_table(spark: SparkSession, target: str, schema: StructType, view: str) -> DataFrame:
    """Expose a loaded log table as a temporary view for ad-hoc SQL with ``spark.sql``."""
    table = read_log_table(spark, target, schema)
    table.createOrReplaceTempView(view)
    return table


def _load_folder(spark: SparkSession, folder: str, root: str, classify: Callable[[DataFrame], DataFrame],
                 columns: Sequence[str], suffix: str) -> DataFrame:
    lines = read_log_files(spark, folder, name_glob=f"*{suffix}")
    load_id = load_lines(lines.withColumn("file_name", path_under(folder, F.col("file_name"))), classify, columns, root)
    nothing = F.lit(0).cast("bigint")
    empty = empty_files(spark, folder, suffix).select("file_name", *[nothing.alias(c) for c in ("lines", "loaded", "rejected")])
    return load_receipts(spark, root, load_id).unionByName(empty)


def load_lb_log_files(spark: SparkSession, input_dir: str, root: str) -> DataFrame:
    """Load every load-balancer log file under ``input_dir``, at any depth, into ``root``; returns a receipt per file."""
    return _load_folder(spark, input_dir, root, ops.classify_lb_lines, ops.LB_COLUMNS, "")


def load_cdn_log_files(spark: SparkSession, input_dir: str, root: str) -> DataFrame:
    """Load every gzipped CDN log file under ``input_dir``, at any depth, into ``root``; returns a receipt per file."""
    return _load_folder(spark, input_dir, root, ops.classify_cdn_lines, ops.CDN_COLUMNS, ".gz")


def lb_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the load-balancer line table into a new partitioned table; returns what was written."""
    root = fresh_dir(spark, "lb_log_load")
    load_lines(lb_lines(spark, data_dir), ops.classify_lb_lines, ops.LB_COLUMNS, root)
    return read_log_table(spark, f"{root}/{TABLE_DIR}", LB_TABLE_SCHEMA)


def cdn_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CDN line table into a new partitioned table; returns what was written."""
    root = fresh_dir(spark, "cdn_log_load")
    load_lines(cdn_lines(spark, data_dir), ops.classify_cdn_lines, ops.CDN_COLUMNS, root)
    return read_log_table(spark, f"{root}/{TABLE_DIR}", CDN_TABLE_SCHEMA)


# ---------------------------------------------------------------------------
# Daily partition backfill.

# Range rebuilt by the load-balancer backfill job, both ends included.
BACKFILL_START = dt.date(2026, 11, 10)
BACKFILL_END = dt.date(2026, 11, 20)


def with_logdate(parsed: DataFrame) -> DataFrame:
    """Rows with a known date, plus ``logdate`` built from year, month and day."""
    dated = parsed.where(F.col("year").isNotNull())
    return dated.withColumn("logdate", F.make_date("year", "month", "day"))


def backfill_daily_partitions(source: DataFrame, target: str, start: dt.date, end: dt.date,
                              date_col: str = "logdate") -> DataFrame:
    """Rebuild every ``date_col`` partition of ``target`` from ``start`` to ``end`` (inclusive).

    Days with source rows are replaced by one dynamic-overwrite write; days
    without any are overwritten with an empty partition.  Partitions outside
    the range are untouched, and running again gives the same table.
    Returns the target's rows in the range.
    """
    spark = source.sparkSession
    days = source.where(F.col(date_col).between(F.lit(start), F.lit(end))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        (days.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(date_col)
         .parquet(target))
        # At most one row per day of the range comes back to the driver.
        present = {r[0] for r in days.select(date_col).distinct().collect()}
    finally:
        days.unpersist()
    data_schema = StructType([f for f in source.schema.fields if f.name != date_col])
    day = start
    while day <= end:
        if day not in present:
            empty = spark.createDataFrame([], data_schema)
            empty.write.mode("overwrite").parquet(f"{target}/{date_col}={day.isoformat()}")
        day += dt.timedelta(days=1)
    full_schema = StructType(data_schema.fields + [StructField(date_col, DateType())])
    table = spark.read.schema(full_schema).parquet(target)
    return table.where(F.col(date_col).between(F.lit(start), F.lit(end)))


def lb_daily_backfill(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Rebuild the daily partitions of the parsed load-balancer table for the backfill range."""
    source = with_logdate(ops.parse_lb_lines(lb_lines(spark, data_dir)))
    return backfill_daily_partitions(source, target or fresh_dir(spark, "lb_backfill"), BACKFILL_START,
                                     BACKFILL_END)
