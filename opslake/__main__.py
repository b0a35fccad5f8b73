"""Command line: run one job over a folder of tables.

    python -m opslake list
    python -m opslake run lb_report /data/tables --out /data/results/lb_report --master local[8]
    python -m opslake run request_replay_job /data/tables --set marker=blue --set headers=Host,Cookie

``run`` writes the job's result as Parquet to ``--out`` (or shows ``--show`` rows
when no output is given).  Jobs with their own files (reports, loads, plans)
write those under the session's shared folder, ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import sys
from collections.abc import Callable

from opslake.plans import access_logs, audits, cells, http_requests, inventory, jobs, keyvalue, loads, metrics, streams

MODULES = (access_logs, audits, cells, http_requests, inventory, keyvalue, loads, metrics, streams, jobs)


def _jobs() -> dict[str, Callable]:
    """Every public function of the job modules that takes (spark, data_dir) first, by name."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ == module.__name__ and name[0] != "_" and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


JOBS = _jobs()

# How a parameter is read from the command line, by the first word of its annotation.
READERS = {"str": str, "int": int, "float": float, "bool": lambda v: {"true": True, "false": False}[v.lower()],
           "dt": dt.date.fromisoformat, "tuple": lambda v: tuple(v.split(",")) if v else ()}


def job_parameters(job: Callable, settings: list[str]) -> dict:
    """``name=value`` settings as arguments of ``job``; unknown names and unreadable values fail."""
    known = dict(list(inspect.signature(job).parameters.items())[2:])
    values = {}
    for setting in settings:
        name, separator, value = setting.partition("=")
        if name not in known or not separator:
            raise SystemExit(f"{setting!r} is no setting of this job; it has: {', '.join(known) or 'none'}")
        kind = str(known[name].annotation).replace(".", " ").replace("[", " ").split()[0]
        try:
            values[name] = READERS[kind](value)
        except (KeyError, ValueError):
            raise SystemExit(f"{value!r} is no value for {name} ({known[name].annotation})") from None
    return values


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="opslake", description="Operations analytics jobs on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs, their settings and what they do")
    run = sub.add_parser("run", help="run one job over a folder of tables")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("data_dir", help="folder holding the job's Parquet tables")
    run.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a setting of the job; lists are comma-separated")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    run.add_argument("--master", default=None, help="Spark master, e.g. local[8]; default: the environment's")
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in sorted(JOBS.items()):
            settings = ", ".join(list(inspect.signature(job).parameters)[2:])
            summary = (inspect.getdoc(job) or "").split("\n")[0]
            print(f"{name}{f' [{settings}]' if settings else ''}: {summary}")
        return 0
    job = JOBS[args.job]
    values = job_parameters(job, args.set)
    from opslake.session import build_session
    spark = build_session(args.master)
    result = job(spark, args.data_dir, **values)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
