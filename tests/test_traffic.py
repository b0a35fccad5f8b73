"""Visits, latency percentiles, errors and folder totals against plain versions over small made-up rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from opslake.operators import access_logs as logs
from opslake.operators import inventory, traffic

START = dt.datetime(2026, 11, 3, 23, 0)


def log_line(at, ip="10.0.0.1", url="http://h.example.com/a?x=1", agent="curl/8", seconds="0.5", status="200"):
    # A made-up load-balancer log line.
    stamp = at if isinstance(at, str) else at.strftime("%Y-%m-%dT%H:%M:%S.%fZ")
    return (f'{stamp} lb {ip}:1234 10.9.9.9:80 0.1 {seconds} 0.1 {status} {status} 0 10 "GET {url} HTTP/1.1" "{agent}" TLS-X TLSv1.2')


def classified(spark, lines, parts=1):
    rows = [("f", i, line) for i, line in enumerate(lines)]
    return logs.classify_lb_lines(spark.createDataFrame(rows, "file_name string, line_no bigint, line string").repartition(parts))


def visits(frame):
    return sorted((r.source_ip, r.user_agent, r.started, r.ended, r.requests, r.entry_uri, r.exit_uri) for r in traffic.client_sessions(frame).collect())


def visits_by_hand(requests):
    """Visits of (time, ip, agent, page) requests, found by walking through each visitor's sorted requests."""
    found, by_visitor = [], defaultdict(list)
    for at, ip, agent, page in requests:
        by_visitor[ip, agent].append((at, page))
    for visitor, seen in by_visitor.items():
        seen.sort()
        runs = [[seen[0]]]
        for before, after in zip(seen, seen[1:]):
            if after[0] - before[0] > dt.timedelta(minutes=30):
                runs.append([])
            runs[-1].append(after)
        found += [(*visitor, run[0][0], run[-1][0], len(run), run[0][1], min(p for t, p in run if t == run[-1][0])) for run in runs]
    return sorted(found)


def test_a_visit_lasts_through_exactly_thirty_silent_minutes(spark):
    half_hour, moment = dt.timedelta(minutes=30), dt.timedelta(microseconds=1)
    times = [START, START + half_hour, START + 2 * half_hour, START + 3 * half_hour + moment]
    found = visits(classified(spark, [log_line(t) for t in times]))
    assert [(v[2], v[3], v[4]) for v in found] == [(times[0], times[2], 3), (times[3], times[3], 1)]


def test_visits_equal_a_walk_through_sorted_requests(spark):
    rng = random.Random(4)
    requests = []
    for _ in range(3000):  # nine tenths of them from one visitor
        visitor = ("10.0.0.1", "curl/8") if rng.random() < 0.9 else (f"10.0.0.{rng.randrange(9)}", rng.choice(["", "-", "Curl/8"]))
        at = START + dt.timedelta(minutes=rng.choice([0, 29, 30, 31, 60, 61, 1500]) + rng.choice([0, 0, 200, 4000]), seconds=rng.choice([0, 0, 1]))
        requests.append((at, *visitor, f"/{rng.choice('abc')}"))
    lines = [log_line(at, ip, f"http://h{page}?q=1", agent) for at, ip, agent, page in requests]
    assert visits(classified(spark, lines, 7)) == visits_by_hand(requests)


def test_visits_leave_out_bots_copies_and_unreadable_times(spark):
    lines = [log_line(START), log_line(START, agent="PingdomBot"), log_line("2026-11-03T25:00:00.0Z"), "junk"]
    frame = classified(spark, lines)
    assert [v[4] for v in visits(frame.unionAll(frame))] == [1]
    assert visits(frame.limit(0)) == []


@pytest.mark.parametrize("order", ["rising", "mixed"])
def test_percentiles_stay_within_their_ranks(spark, order):
    rng = random.Random(9)
    times = [round(rng.lognormvariate(0, 2), 6) for _ in range(40_000)]
    if order == "rising":
        times.sort()
    lines = [log_line(START, seconds=f"{t:.6f}") for t in times] + [log_line(START, seconds="-1")] * 50
    frame = classified(spark, lines, 60) if order == "mixed" else classified(spark, lines)
    row = traffic.latency_report(frame).first()
    times.sort()
    assert (row.requests, row.answered, row.max_s) == (40_050, 40_000, times[-1])
    for value, share in ((row.p50_s, 0.5), (row.p95_s, 0.95), (row.p99_s, 0.99)):
        ranks = [i + 1 for i, t in enumerate(times) if t == value]
        assert ranks and min(abs(r - share * len(times)) for r in ranks) <= 1 + len(times) / 1000


def test_latency_of_small_and_unanswered_groups(spark):
    lines = [log_line(START, url="http://h/a/b/c", seconds=s) for s in ("0.2", "0.1", "3")]
    lines += [log_line(START, url="http://h/none", seconds=s) for s in ("-1", "-", "", "1-2", "1.2.3")]
    got = {r.short_uri: tuple(r)[1:] for r in traffic.latency_report(classified(spark, lines)).collect()}
    assert got == {"/a/b": (3, 3, 0.2, 3.0, 3.0, 3.0), "/none": (5, 0, None, None, None, None)}


def test_errors_per_hour_and_domain(spark):
    lines = [log_line(START, status=s) for s in ("200", "499", "500", "599", "600", "-")]
    lines += [log_line(START + dt.timedelta(minutes=59), status="503"), log_line(START + dt.timedelta(hours=1)), log_line("x", status="500")]
    got = {tuple(r) for r in traffic.error_counts(classified(spark, lines).where("matched")).collect()}
    assert got == {(START, "h.example.com", 7, 3, 3), (START + dt.timedelta(hours=1), "h.example.com", 1, 0, 0)}


def test_visitors_within_a_week_and_a_month(spark):
    rng = random.Random(6)
    seen = {(rng.choice("ab"), f"10.0.0.{rng.randrange(12)}", rng.choice([0, 1, 6, 7, 8, 29, 30, 31, 60])) for _ in range(70)}
    lines = [log_line(START + dt.timedelta(days=d), ip, f"http://{host}/") for host, ip, d in seen] * 2
    within = lambda host, d, length: {ip for h, ip, at in seen if h == host and d - length < at <= d}
    want = {((START + dt.timedelta(days=d)).date(), host, len(within(host, d, 1)), len(within(host, d, 7)), len(within(host, d, 30)),
             len(within(host, d, 99) - within(host, d - 1, 99))) for host, _, d in seen}
    got = traffic.unique_visitors(logs.parsed_rows(classified(spark, lines), logs.LB_COLUMNS)).collect()
    assert set(map(tuple, got)) == want and len(got) == len(want)


def test_folder_totals_add_up_at_every_depth(spark):
    keys = ["top.txt", "a/one", "a/b//two", "a/b/three", "a/b/", "/lead", "A/one", "x/" * 300 + "deep"]
    day = lambda i: dt.datetime(2026, 1, 1) + dt.timedelta(days=i)
    objects = spark.createDataFrame([("s3", k, i + 1, day(i), None) for i, k in enumerate(keys + keys[:2])] + [("other", "a/one", 5, day(0), None)],
                                    "bucket string, key string, size bigint, last_modified timestamp, storage_class string")
    stored = inventory.stored_objects(objects)
    want = defaultdict(lambda: [0, 0, day(0)])
    for r in stored.collect():
        for end in [0] + [i + 1 for i, c in enumerate(r.key) if c == "/"]:
            total = want[r.bucket, r.key[:end], r.key[:end].count("/")]
            total[:] = total[0] + 1, total[1] + r.size, max(total[2], r.last_modified)
    got = {(r.bucket, r.folder, r.depth): [r.files, r.bytes, r.newest] for r in inventory.folder_usage(stored).collect()}
    assert got == want and len(got) == 308
