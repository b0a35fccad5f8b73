"""Incremental ingestion jobs: each delivered file is processed once, across restarts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opslake.operators import access_logs as ops
from opslake.operators import http_requests as req
from opslake.operators.traffic import error_counts
from opslake.session import fresh_dir, path_exists
from opslake.streaming.ingest import ingest_line_files, process_new_lines, read_ingested, write_batch_rows


def _lb_outputs(classified: DataFrame):
    return ops.parsed_rows(classified, ops.LB_COLUMNS), ops.rejected_rows(classified)


def _cdn_outputs(classified: DataFrame):
    return ops.parsed_rows(classified, ops.CDN_COLUMNS), ops.rejected_rows(classified)


def _capture_outputs(lines: DataFrame):
    return req.decode_requests(lines), req.rejected_captures(lines)


def _lines_as_they_are(lines: DataFrame) -> DataFrame:
    return lines


def ingest_lb_logs(spark: SparkSession, source_dir: str, out_dir: str, name_glob: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest new load-balancer line files under ``source_dir`` into ``out_dir``; returns all ingested rows."""
    ingest_line_files(spark, source_dir, f"{out_dir}/table", f"{out_dir}/quarantine", f"{out_dir}/checkpoint",
                      ops.classify_lb_lines, _lb_outputs, name_glob, max_files_per_trigger, ("year", "month", "day"))
    return read_ingested(spark, f"{out_dir}/table", ops.LB_COLUMNS)


def ingest_cdn_logs(spark: SparkSession, source_dir: str, out_dir: str, name_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest new CDN line files under ``source_dir`` into ``out_dir``; returns all ingested rows."""
    ingest_line_files(spark, source_dir, f"{out_dir}/table", f"{out_dir}/quarantine", f"{out_dir}/checkpoint",
                      ops.classify_cdn_lines, _cdn_outputs, name_glob, max_files_per_trigger, ("year", "month", "day"))
    return read_ingested(spark, f"{out_dir}/table", ops.CDN_COLUMNS)


def ingest_captures(spark: SparkSession, source_dir: str, out_dir: str, name_glob: str | None = None,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Decode new capture line files under ``source_dir`` into ``out_dir``; returns all decoded rows."""
    ingest_line_files(spark, source_dir, f"{out_dir}/table", f"{out_dir}/quarantine", f"{out_dir}/checkpoint",
                      _lines_as_they_are, _capture_outputs, name_glob, max_files_per_trigger)
    return read_ingested(spark, f"{out_dir}/table", req.DECODED_COLUMNS)


ERROR_COLUMNS = "hour timestamp, domain string, requests bigint, lb_errors bigint, backend_errors bigint"


def watch_error_rates(spark: SparkSession, source_dir: str, out_dir: str, name_glob: str | None = None,
                      max_files_per_trigger: int | None = None, every: str | None = None) -> StreamingQuery:
    """Count requests and server errors per hour and domain as line files arrive under ``source_dir``.

    Every batch adds its own counts of all hours it has lines of, so a late line
    counts however old it is.  ``read_error_rates`` adds the batches up, also
    while the stream runs.  Without ``every`` the stream ends with the files now present.
    """

    def count(lines: DataFrame, batch_id: int) -> None:
        write_batch_rows(error_counts(lines.where("matched")), batch_id, f"{out_dir}/counts")

    def parse(lines: DataFrame) -> DataFrame:
        return ops.classify_lb_lines(lines).select(
            "file_name", "line_no", "matched", "year", "month", "day", "hour", "domain", "lb_status", "backend_status")

    return process_new_lines(spark, source_dir, f"{out_dir}/lines", f"{out_dir}/checkpoint", parse, count, name_glob,
                             max_files_per_trigger, every)


def read_error_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests and server errors per hour and domain, over all batches counted so far."""
    path = f"{out_dir}/counts"
    counts = spark.read.schema(ERROR_COLUMNS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], ERROR_COLUMNS)
    return counts.groupBy("hour", "domain").agg(*[F.sum(c).alias(c) for c in ("requests", "lb_errors", "backend_errors")])


def _table_files(data_dir: str, name: str) -> str:
    """A pattern for the table's files, whether it is one file or a folder of parts (a stream accepts no plain file)."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def lb_log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the load-balancer line table into a new partitioned table."""
    return ingest_lb_logs(spark, _table_files(data_dir, "lb_log_lines"), fresh_dir(spark, "lb_ingest"))


def cdn_log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the CDN line table into a new partitioned table."""
    return ingest_cdn_logs(spark, _table_files(data_dir, "cdn_log_lines"), fresh_dir(spark, "cdn_ingest"))


def request_capture_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the capture line table into a new table of decoded requests."""
    return ingest_captures(spark, _table_files(data_dir, "request_captures"), fresh_dir(spark, "capture_ingest"))


def lb_error_rate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the load-balancer line table into server error counts per hour and domain."""
    out_dir = fresh_dir(spark, "lb_error_rates")
    watch_error_rates(spark, _table_files(data_dir, "lb_log_lines"), out_dir).awaitTermination()
    return read_error_rates(spark, out_dir)
