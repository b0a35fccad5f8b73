"""Captured HTTP requests: decode, filter, restrict headers and plan a replay; call timings.

Every step is a narrow, per-row projection over the capture lines, so the
work spreads over as many tasks as the input has splits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions import requests as R
from opslake.functions.time import instant_micros

DECODED_COLUMNS = ["file_name", "line_no", "uri", "headers"]


def decode_with_text(lines: DataFrame) -> DataFrame:
    """Decodable lines with their decoded ``text``, ``uri`` and ``headers``."""
    staged = lines.select("file_name", "line_no", R.payload(F.col("line")).alias("_payload"))
    ok = staged.where(R.payload_problem(F.col("_payload")).isNull())
    texts = ok.select("file_name", "line_no", R.decoded_text(F.col("_payload")).alias("text"))
    with_lines = texts.withColumn("_lines", R.text_lines(F.col("text")))
    return with_lines.select("file_name", "line_no", "text", R.request_uri(F.col("_lines")).alias("uri"),
                             R.request_headers(F.col("_lines")).alias("headers"))


def decode_requests(lines: DataFrame) -> DataFrame:
    """One row per decodable capture line: request URI and headers."""
    return decode_with_text(lines).select(*DECODED_COLUMNS)


def rejected_captures(lines: DataFrame) -> DataFrame:
    """Capture lines whose payload cannot be decoded, with the first reason that applies."""
    return lines.select("file_name", "line_no", "line",
                        R.payload_problem(R.payload(F.col("line"))).alias("reason")).where(
        F.col("reason").isNotNull())


def filter_requests(decoded: DataFrame, marker: str = "") -> DataFrame:
    """Keep requests whose whole decoded text contains ``marker`` (case-sensitive); empty keeps all."""
    if not marker:
        return decoded
    return decoded.where(F.col("text").contains(marker))


def select_headers(decoded: DataFrame, names: Sequence[str] = ()) -> DataFrame:
    """Keep only allow-listed header names (exact, case-sensitive); an empty list keeps all."""
    if not names:
        return decoded
    allowed = F.array(*[F.lit(n) for n in names])
    return decoded.withColumn("headers", F.map_filter("headers", lambda k, v: F.array_contains(allowed, k)))


def replay_plan(decoded: DataFrame, target: str) -> DataFrame:
    """Replayable GET calls against ``target`` (host[:port]); requests without a URI are dropped."""
    return decoded.where(F.col("uri") != F.lit("")).select(
        "file_name", "line_no", F.lit("GET").alias("method"),
        F.concat(F.lit("http://"), F.lit(target), F.col("uri")).alias("url"), "headers")


# ---------------------------------------------------------------------------
# Timed HTTP calls.

_INSTANTS = ["dns_start", "dns_done", "connect_start", "connect_done", "tls_start", "tls_done",
             "headers_sent", "request_sent", "first_byte", "returned"]


def http_phase_timings(traces: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Phase durations and offsets from the call start in whole milliseconds (truncated).

    The start is the DNS start, or the connect start when there was no lookup.
    A phase that did not happen lasts 0; an offset with no start or no instant is NULL.
    Columns of the call named in ``keep`` are added at the end.
    """
    calls = traces.dropDuplicates(["call_id"])
    us = {c: instant_micros(calls, c) for c in _INSTANTS}
    start = F.coalesce(us["dns_start"], us["connect_start"])

    def span(a, b):
        return F.coalesce(_truncated_ms(b - a), F.lit(0).cast("bigint"))

    def after(b):
        return _truncated_ms(b - start)

    return calls.select(
        "call_id",
        span(us["dns_start"], us["dns_done"]).alias("dns_ms"),
        "dns_shared",
        span(us["dns_start"], us["dns_done"]).alias("time_namelookup"),
        span(us["connect_start"], us["connect_done"]).alias("connect_ms"),
        after(us["connect_done"]).alias("time_connect"),
        span(us["tls_start"], us["tls_done"]).alias("tls_ms"),
        after(us["headers_sent"]).alias("headers_sent_after"),
        after(us["request_sent"]).alias("request_sent_after"),
        after(us["request_sent"]).alias("time_pretransfer"),
        after(us["first_byte"]).alias("first_byte_after"),
        after(us["first_byte"]).alias("time_starttransfer"),
        after(us["returned"]).alias("time_total"),
        "num_connects", *keep,
    )


def _truncated_ms(micros):
    """Microseconds to whole milliseconds, truncated toward zero (the remainder keeps the sign)."""
    return ((micros - micros % F.lit(1000)) / F.lit(1000)).cast("bigint")


def target_latency(traces: DataFrame) -> DataFrame:
    """Per call target: calls, and the minimum, median and maximum total time in milliseconds.

    The median is exact (interpolated between the two middle calls when their
    number is even); calls that never returned are counted but have no time.
    Percentiles keep one count per distinct millisecond value, so the state
    per target stays small however many calls it has.
    """
    return http_phase_timings(traces, keep=["target"]).groupBy("target").agg(
        F.count(F.lit(1)).alias("calls"), F.min("time_total").alias("min_total_ms"),
        F.percentile(F.col("time_total"), F.lit(0.5)).alias("median_total_ms"),
        F.max("time_total").alias("max_total_ms"))
