"""Captured-request and call-timing jobs over ``request_captures`` and ``call_traces``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.operators import http_requests as ops
from opslake.sources.tables import read_table, spread_small_input

# Defaults of the replay jobs: the marker a request must contain, the headers
# kept, and the host the plan replays against.
REPLAY_MARKER = "X-Replay-Marker: blue"
ALLOWED_HEADERS = ["Host", "Cookie", "X-Request-Id"]
REPLAY_TARGET = "replay.example.net:8080"


def capture_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request-capture line table, spread over the cluster for decoding."""
    return spread_small_input(
        read_table(spark, data_dir, "request_captures").select("file_name", "line_no", "line"))


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request URI and headers of every decodable capture line."""
    return ops.decode_requests(capture_lines(spark, data_dir))


def rejected_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture lines whose payload cannot be decoded, with the reason."""
    return ops.rejected_captures(capture_lines(spark, data_dir))


def filter_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded requests whose text carries the replay marker."""
    decoded = ops.decode_with_text(capture_lines(spark, data_dir))
    return ops.filter_requests(decoded, REPLAY_MARKER).select(*ops.DECODED_COLUMNS)


def select_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded requests with only the allow-listed headers."""
    return ops.select_headers(decode_requests(spark, data_dir), ALLOWED_HEADERS)


def replay_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """GET calls replaying the captured requests against the replay host."""
    return ops.replay_plan(decode_requests(spark, data_dir), REPLAY_TARGET)


def http_phase_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phase durations and offsets from the start of every timed call, in milliseconds."""
    return ops.http_phase_timings(read_table(spark, data_dir, "call_traces"))


def http_target_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and min/median/max total time per target, from the timed calls."""
    return ops.target_latency(read_table(spark, data_dir, "call_traces"))
