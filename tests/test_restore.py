"""Restoring: earlier states of the wide-column table, and a damaged copy of a file tree."""

import datetime as dt
import random

from opslake.operators import audits, cells


def test_history_restores_the_table_after_any_mutation(spark):
    rng = random.Random(8)
    rows = []
    for seq in rng.sample(range(1000), 300):
        op = rng.choice(["put"] * 6 + ["delete_cell"] * 2 + ["delete_row"])
        cell = ("hot" if rng.random() < 0.8 else "r2", *((rng.choice("fg"), rng.choice(["a", "b", None])) if op != "delete_row" else (None, None)))
        rows.append((seq, *cell, f"v{seq}" if op == "put" else None, op, dt.datetime(2026, 1, 1) - dt.timedelta(seconds=seq)))
    schema = "seq bigint, row_key string, family string, qualifier string, value string, op string, ts timestamp"
    history = cells.cell_history(spark.createDataFrame(rows + rows[:20], schema)).persist()
    assert history.count() == sum(r[5] == "put" for r in rows)
    for upto in (-1, 400, 999):
        live = {}
        for seq, key, family, qualifier, value, op, _ in sorted(r for r in rows if r[0] <= upto):
            if op == "delete_row":
                live = {c: v for c, v in live.items() if c[0] != key}
            elif op == "put":
                live[key, family, qualifier] = (value, seq)
            else:
                live.pop((key, family, qualifier), None)
        assert {tuple(r)[:3]: tuple(r)[3:] for r in cells.cells_as_of(history, upto).collect()} == live
    ends = {r.seq: (r.ended_seq, r.ended_by, r.ended_ts) for r in history.collect()}
    known = {r[0]: (r[0], r[5], r[6]) for r in rows}
    assert all(end == known[end[0]] for end in ends.values() if end[0] is not None)


def test_repair_plan_turns_the_copy_into_its_source(spark):
    source = {"a": "1", "b": "2", "c": "2", "d": None, "e": "3", "f": "0", "g": "0", "same": "9"}
    copy = {"a": "x", "z2": "2", "y2": "2", "x2": "2", "e": "3", "dir": None, "w0": "0", "same": "9", "late": "1"}
    rows = [(side, path, 10, checksum) for side, tree in (("src", source), ("dst", copy)) for path, checksum in tree.items()]
    plan = audits.copy_repair_plan(spark.createDataFrame(rows, "cluster string, path string, size bigint, checksum string")).collect()
    assert sorted((r.path, r.action, r.from_path, r.bytes) for r in plan) == [
        ("a", "move", "late", 0), ("b", "move", "x2", 0), ("c", "move", "y2", 0), ("d", "copy", None, 10), ("dir", "delete", None, 0),
        ("f", "move", "w0", 0), ("g", "copy", None, 10), ("z2", "delete", None, 0)]
