"""Counting streams: restarts, re-deliveries, late lines and the index of processed lines."""

import datetime as dt
import os
import time

import pytest

from opslake.plans import streams
from opslake.streaming.ingest import BLOCK_LINES, LINE_FILE_SCHEMA, line_ranges
from tests.test_traffic import START, log_line


def deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, LINE_FILE_SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def rates(spark, out):
    return sorted(map(tuple, streams.read_error_rates(spark, out).collect()))


def lines(first, last, hours=0, status="200"):
    return [("2026/log-1", i, log_line(START + dt.timedelta(hours=hours), status=status)) for i in range(first, last)]


@pytest.mark.parametrize("files_at_once", [None, 1])
def test_error_rates_count_each_line_once(spark, tmp_path, files_at_once):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    run = lambda: streams.watch_error_rates(spark, f"{source}/*", out, max_files_per_trigger=files_at_once).awaitTermination()
    deliver(spark, source, "a", lines(1, 11, status="502"))
    deliver(spark, source, "b", lines(6, 21))  # five lines come again
    run()
    first = rates(spark, out)
    assert [r[:3] for r in first] == [(START, "h.example.com", 20)]
    run()
    assert rates(spark, out) == first
    deliver(spark, source, "c", lines(1, 21) + lines(21, 24, hours=-700, status="500") + [("2026/log-0", 1, "junk")])  # late lines
    run()
    assert rates(spark, out) == [(START + dt.timedelta(hours=-700), "h.example.com", 3, 3, 3), *first]


def test_an_interrupted_batch_is_counted_once(spark, tmp_path, monkeypatch):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    deliver(spark, source, "a", lines(1, 11))
    monkeypatch.setattr("opslake.streaming.ingest.line_ranges", lambda rows: 1 / 0)  # fails after the counts are written
    with pytest.raises(Exception):
        streams.watch_error_rates(spark, f"{source}/*", out).awaitTermination()
    assert [r[2] for r in rates(spark, out)] == [10]
    monkeypatch.undo()
    deliver(spark, source, "b", lines(11, 16))
    streams.watch_error_rates(spark, f"{source}/*", out).awaitTermination()
    assert [r[2] for r in rates(spark, out)] == [15]


def test_rates_are_readable_while_the_stream_runs(spark, tmp_path):
    source, out = f"{tmp_path}/in", f"{tmp_path}/out"
    deliver(spark, source, "a", lines(1, 3))
    query = streams.watch_error_rates(spark, f"{source}/*", out, every="1 second")
    try:
        query.processAllAvailable()
        assert [r[2] for r in rates(spark, out)] == [2]
        deliver(spark, source, "b", lines(3, 9))
        until = time.time() + 60
        while [r[2] for r in rates(spark, out)] != [8] and time.time() < until:
            time.sleep(0.5)
        assert query.isActive and [r[2] for r in rates(spark, out)] == [8]
    finally:
        query.stop()


def test_the_index_holds_ranges(spark):
    numbers = [*range(1, BLOCK_LINES + 10), 9000, 9002, 9003]
    rows = spark.createDataFrame([("f", n) for n in reversed(numbers)] + [("g", 5)], "file_name string, line_no bigint")
    got = sorted((r.file_name, r.first_line, r.last_line) for r in line_ranges(rows).collect())
    assert got == [("f", 1, BLOCK_LINES - 1), ("f", BLOCK_LINES, BLOCK_LINES + 9), ("f", 9000, 9000), ("f", 9002, 9003), ("g", 5, 5)]
