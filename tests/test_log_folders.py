"""Folders of log files: written at paths from the data, read by line feeds only, loaded with a receipt per file."""

import gzip
import os

import pytest

from opslake.plans import loads
from tests.test_traffic import START, log_line

ROWS = "path string, position bigint, line string"


def test_receipts_count_every_line_of_every_file(spark, tmp_path):
    folder, good = tmp_path / "logs", log_line(START)
    (folder / "2026/11").mkdir(parents=True)
    (folder / "plain.log").write_bytes(f"{good}\r\n{good}\n\njunk\rjunk\n{log_line('2026-99')}".encode())
    (folder / "2026/11/empty.log").touch()
    with gzip.open(folder / "2026/11/packed.log.gz", "wb") as file:
        file.write(f"{good}\n\r\n".encode())
    want = [("2026/11/empty.log", 0, 0, 0), ("2026/11/packed.log.gz", 2, 1, 1), ("plain.log", 5, 3, 3)]
    for _ in range(2):  # a second load into the same tables has receipts of its own
        assert sorted(map(tuple, loads.load_lb_log_files(spark, str(folder), f"{tmp_path}/tables").collect())) == want
    rejected = loads.read_quarantine(spark, f"{tmp_path}/tables").where("file_name = 'plain.log'").distinct()
    assert sorted((r.line_no, r.reason) for r in rejected.collect()) == [(3, "grammar"), (4, "grammar"), (5, "timestamp")]
