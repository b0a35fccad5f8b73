"""Incremental, restart-safe processing of delivered line files.

A delivered file is a Parquet file of (file_name, line_no, line) rows; the
file source records in its checkpoint which files were processed, so a restart
resumes where it stopped.  Each micro-batch:

* drops repeated (file_name, line_no) rows inside the batch,
* drops lines already processed by *earlier* batches: a re-delivered file adds
  nothing, while the lines of a file that arrives in several parts are all kept,
* writes its output under its own ``batch_id`` partition with dynamic
  overwrite, so a batch replayed after a crash replaces its own rows instead
  of appending them twice.

Processed lines are remembered in an index of line ranges, at most a few rows
per ``BLOCK_LINES`` lines.  A batch reads the index only between its own first
and last file name, which Parquet's statistics turn into skipped row groups.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opslake.session import path_exists

LINE_FILE_SCHEMA = "file_name string, line_no bigint, line string"
INDEX_SCHEMA = "file_name string, block bigint, first_line bigint, last_line bigint, batch_id bigint"
# Ranges end at block borders, so a file of any size is indexed and looked up in parts.
BLOCK_LINES = 8192


def _block() -> Column:
    return F.floor(F.col("line_no") / BLOCK_LINES).alias("block")


def line_ranges(lines: DataFrame) -> DataFrame:
    """Unbroken ranges of distinct (file_name, line_no) rows: file_name, block, first_line, last_line."""
    numbered = lines.select("file_name", _block(), "line_no").withColumn(
        "run", F.col("line_no") - F.row_number().over(Window.partitionBy("file_name", "block").orderBy("line_no")))
    return numbered.groupBy("file_name", "block", "run").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")).drop("run")


def _without_seen(lines: DataFrame, index: str, batch_id: int) -> DataFrame:
    """Lines that no earlier batch processed.  A failing read of the index stops the job."""
    spark = lines.sparkSession
    if not path_exists(spark, index):
        return lines
    lowest, highest = lines.agg(F.min("file_name"), F.max("file_name")).first()
    seen = spark.read.schema(INDEX_SCHEMA).parquet(index).where(
        (F.col("batch_id") < batch_id) & F.col("file_name").between(lowest, highest)).drop("batch_id")
    inside = (F.col("line_no") >= F.col("first_line")) & (F.col("line_no") <= F.col("last_line"))
    placed = lines.withColumn("block", _block())
    same = (placed["file_name"] == seen["file_name"]) & (placed["block"] == seen["block"]) & inside
    return placed.join(seen, same, "left_anti").drop("block")


def write_batch_rows(rows: DataFrame, batch_id: int, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write one batch's rows under its ``batch_id``, replacing what an interrupted attempt left there."""
    (rows.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id", *partition_by).parquet(path))


def process_new_lines(spark: SparkSession, source_dir: str, index: str, checkpoint: str,
                      prepare: Callable[[DataFrame], DataFrame], write: Callable[[DataFrame, int], None],
                      name_glob: str | None = None, max_files_per_trigger: int | None = None,
                      every: str | None = None) -> StreamingQuery:
    """Start a stream that hands every delivered line on once.

    ``prepare`` turns a batch's new lines into one table that keeps their
    file_name and line_no; it is computed once.  ``write`` stores what it needs of
    that table, and must give the same result when a batch is repeated.  The stream
    stops after all files now present, or looks for new ones at the interval ``every``.
    """
    reader = spark.readStream.schema(LINE_FILE_SCHEMA)
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        fresh = _without_seen(batch.dropDuplicates(["file_name", "line_no"]), index, batch_id)
        prepared = prepare(fresh).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write(prepared, batch_id)
            # Written last: a batch counts as done for later batches only once its rows are in.
            write_batch_rows(line_ranges(prepared), batch_id, index)
        finally:
            prepared.unpersist()

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (reader.parquet(source_dir).writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def ingest_line_files(spark: SparkSession, source_dir: str, target: str, quarantine: str, checkpoint: str,
                      prepare: Callable[[DataFrame], DataFrame],
                      outputs: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
                      name_glob: str | None = None, max_files_per_trigger: int | None = None,
                      partition_by: tuple[str, ...] = ()) -> None:
    """Process every not yet processed file under ``source_dir`` and stop.

    ``outputs`` splits a batch's prepared lines into (rows for ``target``,
    rejected rows for ``quarantine``).  Rows are written under ``batch_id`` and
    then ``partition_by``.
    """

    def write(prepared: DataFrame, batch_id: int) -> None:
        rows, rejected = outputs(prepared)
        write_batch_rows(rows, batch_id, target, partition_by)
        write_batch_rows(rejected, batch_id, quarantine)

    process_new_lines(spark, source_dir, f"{target}_lines", checkpoint, prepare, write, name_glob,
                      max_files_per_trigger).awaitTermination()


def read_ingested(spark: SparkSession, target: str, columns: list[str]) -> DataFrame:
    """Everything ingested so far, without the bookkeeping ``batch_id``."""
    return spark.read.parquet(target).select(*columns)
