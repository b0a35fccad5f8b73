"""Jobs with side effects: file loads, sectioned CSVs, backfills, restartable streams, samples and plans."""

import datetime as dt
import glob
import gzip
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from opslake.operators import access_logs as logs
from opslake.operators import audits as audit_ops
from opslake.operators.ranking import with_position
from opslake.operators.reports import Section, csv_line
from opslake.plans import loads, streams
from opslake.plans.access_logs import lb_lines
from opslake.plans.reports import section_frame, write_sectioned_csv
from opslake.sources.lines import read_log_files
from tests.test_edge_cases import CDN_LINES, LB_LINES, _exports


def _read_text(folder):
    return "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(os.path.join(folder, "part-*"))))


def test_sectioned_csv_text(spark):
    out = tempfile.mkdtemp(prefix="opslake-csv-")
    counts = spark.createDataFrame([("foo", 1), ("bar", 2), ("curry", 1024)], "k string, v bigint")
    rows = with_position(counts.withColumn("section", F.lit(1)), [F.col("k")], group="section")
    lines = rows.select("section", "position", csv_line(F.col("k"), F.col("v")).alias("line"))
    write_sectioned_csv(lines, section_frame(spark, [Section(1, "my title", ("Key", "Value"))]), out + "/a")
    assert _read_text(out + "/a") == "my title\nKey,Value\nbar,2\ncurry,1024\nfoo,1\n\n"
    empty = lines.where("false")
    write_sectioned_csv(empty, section_frame(spark, [Section(1, "my title", ("Key", "Value"))]), out + "/b",
                        keep_empty=False)
    assert _read_text(out + "/b") == ""


def test_positions_are_global_and_per_group(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("g"), F.col("id")).repartition(7)
    placed = with_position(df, [F.col("id").desc()], group="g").collect()
    for g in range(3):
        ids = sorted((r.id for r in placed if r.g == g), reverse=True)
        got = {r.id: r.position for r in placed if r.g == g}
        assert [got[i] for i in ids] == list(range(1, len(ids) + 1))


def test_read_log_files_recursive_gzip(spark):
    root = tempfile.mkdtemp(prefix="opslake-logs-")
    os.makedirs(os.path.join(root, "2024", "01"))
    with open(os.path.join(root, "top.log"), "w") as f:
        f.write("\n".join(LB_LINES[:3]) + "\n")
    with gzip.open(os.path.join(root, "2024", "01", "nested.log.gz"), "wt") as f:
        f.write("\n".join(LB_LINES[3:]) + "\n")
    lines = read_log_files(spark, root)
    got = sorted((os.path.basename(r.file_name), r.line_no, r.line) for r in lines.collect())
    assert [(n, i) for n, i, _ in got] == [("nested.log.gz", i) for i in range(1, 5)] + [("top.log", i) for i in range(1, 4)]
    out = root + "/out"
    loads.load_lb_log_files(spark, root + "/2024", out)
    loads.load_lb_log_files(spark, root + "/2024", out)
    table = loads.read_log_table(spark, out + "/" + loads.TABLE_DIR, loads.LB_TABLE_SCHEMA)
    # No key: loading the same files twice appends them twice.
    assert table.count() == 2 * 3
    quarantine = loads.read_quarantine(spark, out).collect()
    assert sorted(r.reason for r in quarantine) == ["grammar", "grammar", "timestamp", "timestamp"]
    assert all(r.line for r in quarantine)
    assert table.where("year IS NULL").count() == 2


def test_cdn_files_need_gz(spark):
    root = tempfile.mkdtemp(prefix="opslake-cdn-")
    with gzip.open(os.path.join(root, "a.log.gz"), "wt") as f:
        f.write("\n".join(CDN_LINES) + "\n")
    with open(os.path.join(root, "ignored.log"), "w") as f:
        f.write(CDN_LINES[0] + "\n")
    loads.load_cdn_log_files(spark, root, root + "/out")
    assert loads.read_log_table(spark, root + "/out/" + loads.TABLE_DIR, loads.CDN_TABLE_SCHEMA).count() == 3


def _dated(spark, days):
    rows = [(f"f{d}", i, 2026, 11, d, 0) for d in days for i in range(2)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, year int, month int, day int, hour int")


def test_backfill_replaces_range_only(spark):
    target = tempfile.mkdtemp(prefix="opslake-bf-") + "/t"
    stale = loads.with_logdate(_dated(spark, [9, 10, 12, 21]))
    stale.write.partitionBy("logdate").parquet(target)
    source = loads.with_logdate(_dated(spark, [10, 11, 22]).withColumn("hour", F.lit(5)))
    for _ in range(2):
        result = loads.backfill_daily_partitions(source, target, dt.date(2026, 11, 10), dt.date(2026, 11, 20))
        assert sorted((r.day, r.hour) for r in result.collect()) == [(10, 5), (10, 5), (11, 5), (11, 5)]
    everything = spark.read.parquet(target)
    days = sorted({(r.logdate.day, r.hour) for r in everything.collect()})
    # Day 12 (in range, no source rows) is emptied; days 9 and 21 (outside) keep their stale rows.
    assert days == [(9, 0), (10, 5), (11, 5), (21, 0)]


def _deliver(spark, folder, name, rows):
    spark.createDataFrame(rows, "file_name string, line_no bigint, line string").coalesce(1).write.parquet(
        os.path.join(folder, name))


def test_stream_keeps_all_lines_of_a_file_that_arrives_in_parts(spark):
    base = tempfile.mkdtemp(prefix="opslake-stream-")
    landing, out = base + "/lb_log_lines.parquet", base + "/out"
    lines = [("a.log", i + 1, l) for i, l in enumerate(LB_LINES)]
    whole = logs.parse_lb_lines(spark.createDataFrame(lines, "file_name string, line_no bigint, line string"))
    for name, part in (("p1", lines[:3]), ("p2", lines[3:]), ("p3", lines[:3])):
        _deliver(spark, landing, name, part)
        got = streams.ingest_lb_logs(spark, landing + "/*", out, max_files_per_trigger=1)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, whole.collect()))


def test_stream_reads_a_table_stored_as_a_folder_of_parts(spark):
    base = tempfile.mkdtemp(prefix="opslake-stream-")
    lines = [("a.log", i + 1, l) for i, l in enumerate(LB_LINES)]
    table = spark.createDataFrame(lines, "file_name string, line_no bigint, line string")
    table.repartition(3).write.parquet(base + "/lb_log_lines.parquet")
    assert streams.lb_log_ingest_stream(spark, base).count() == logs.parse_lb_lines(table).count()


def test_stream_ingests_each_file_once_across_restarts(spark):
    base = tempfile.mkdtemp(prefix="opslake-stream-")
    landing, out = base + "/landing", base + "/out"
    file_a = [("a.log", i + 1, l) for i, l in enumerate(LB_LINES)]
    file_b = [("b.log", i + 1, l) for i, l in enumerate(LB_LINES[:2])]
    _deliver(spark, landing, "d1", file_a)
    first = streams.ingest_lb_logs(spark, landing + "/*", out, max_files_per_trigger=1)
    assert first.count() == 6
    _deliver(spark, landing, "d2", file_a)  # the same file delivered again
    _deliver(spark, landing, "d3", file_b)
    second = streams.ingest_lb_logs(spark, landing + "/*", out, max_files_per_trigger=1)
    third = streams.ingest_lb_logs(spark, landing + "/*", out)
    expected = logs.parse_lb_lines(spark.createDataFrame(file_a + file_b, "file_name string, line_no bigint, line string"))
    for got in (second, third):
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))
    quarantine = spark.read.parquet(out + "/quarantine")
    assert quarantine.count() == 2  # a.log's grammar and timestamp rejects, once


def test_team_plans(spark):
    docs = [
        ("team", '{"org":"o","name":"req","slug":"req","id":1}'),
        ("team", '{"org":"o","name":"Admins","slug":"admins","id":2}'),
        ("team", '{"org":"o","name":"other","slug":"other","id":3}'),
        ("repo", '{"owner":{"login":"o"},"name":"r1","private":true,"topics":["t","t","x"]}'),
        ("repo", '{"owner":{"login":"o"},"name":"r2","private":true,"topics":[]}'),
        ("repo", '{"owner":{"login":"o"},"name":"pub","private":false,"topics":["t"]}'),
        ("repo_team", '{"org":"o","repo":"r1","team_id":1,"permission":"pull"}'),
        ("repo_team", '{"org":"o","repo":"r1","team_id":3,"permission":"admin"}'),
        ("repo_team", '{"org":"o","repo":"r2","team_id":2,"permission":"admin"}'),
        ("repo_team", '{"org":"o","repo":"r2","team_id":99,"permission":"admin"}'),
    ]
    exports = _exports(spark, docs)
    missing = [(r.repo, r.team_id, r.permission) for r in audit_ops.missing_team_grants(exports, "o", "req").collect()]
    assert missing == [("r2", 1, "push")]  # the existing 'pull' on r1 is left alone
    downgrades = sorted((r.repo, r.team_id) for r in audit_ops.admin_downgrades(exports, "o", "Admins").collect())
    assert downgrades == [("r1", 3), ("r2", 99)]
    assert audit_ops.admin_downgrades(exports, "o", "").count() == 0
    topics = {r.repo: r.topics for r in audit_ops.add_topic_plan(exports, "o", "t", "new").collect()}
    assert topics == {"r1": ["t", "x", "new"]}
    with pytest.raises(audit_ops.UnknownTeamError):
        audit_ops.require_team(audit_ops.resolve_team(exports, "o", "nobody"), "o", "nobody")


def test_lb_lines_spread_keeps_rows(spark, sf001):
    assert lb_lines(spark, sf001).count() == spark.read.parquet(sf001 + "/lb_log_lines.parquet").count()


def test_line_numbers_across_splits(spark):
    root = tempfile.mkdtemp(prefix="opslake-split-")
    with open(os.path.join(root, "big.log"), "w") as f:
        for i in range(1, 20001):
            f.write(f"line {i:06d} " + "x" * 40 + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(128 * 1024))
    try:
        lines = read_log_files(spark, root)
        assert lines.rdd.getNumPartitions() > 1
        rows = lines.collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(rows) == 20000
    assert all(r.line == f"line {r.line_no:06d} " + "x" * 40 for r in rows)


def test_list_files_and_key_filters(spark):
    from opslake.operators import cells as cell_ops
    from opslake.operators.ranking import latest_by_key
    from opslake.sources.lines import list_files
    root = tempfile.mkdtemp(prefix="opslake-list-")
    os.makedirs(os.path.join(root, "a"))
    for name, body in (("a/one.txt", "abc"), ("two.bin", "hello")):
        with open(os.path.join(root, name), "w") as f:
            f.write(body)
    listing = {os.path.basename(r.path): r.size for r in list_files(spark, root).collect()}
    assert listing == {"one.txt": 3, "two.bin": 5}
    df = spark.createDataFrame([("k", 1, "old"), ("k", 3, "new"), ("j", 2, "only")], "key string, seq int, v string")
    assert {r.key: r.v for r in latest_by_key(df, ["key"], "seq").collect()} == {"k": "new", "j": "only"}
    cells = spark.createDataFrame([("r1", "f", "q", "v", 1), ("r2", "f", "q", "w", 2)],
                                  "row_key string, family string, qualifier string, value string, seq bigint")
    picked = cell_ops.scan_rows(cells, spark.createDataFrame([("r2",)], "row_key string")).collect()
    assert [(r.row_key, r.cells) for r in picked] == [("r2", {"f:q": "w"})]


def test_headed_csv_outputs(spark, sf001):
    from opslake.plans import jobs
    out = tempfile.mkdtemp(prefix="opslake-headed-")
    jobs.http_phase_report(spark, sf001, out)
    first = _read_text(out + "/timings.csv").split("\n")[0]
    assert first == ",".join(jobs.HTTP_PHASE_HEADER)
    jobs.metric_density_report(spark, sf001, out + "/m")
    assert _read_text(out + "/m/namespaces.csv").split("\n")[0] == "Namespace,Number of datapoints"


def test_headed_csv_has_one_header(spark):
    from opslake.plans.reports import write_headed_csv
    out = tempfile.mkdtemp(prefix="opslake-one-header-")
    df = spark.range(0, 2000).select(F.col("id"), (F.col("id") % 3).alias("g")).repartition(6)
    write_headed_csv(df, out + "/a", ["Id", "Group"], ["id"])
    lines = _read_text(out + "/a").splitlines()
    assert lines[0] == "Id,Group" and lines.count("Id,Group") == 1
    assert [int(x.split(",")[0]) for x in lines[1:]] == list(range(2000))
    write_headed_csv(df, out + "/b", ["Id"], ["id"], partition_by=["g"])
    for g in range(3):
        part = _read_text(f"{out}/b/g={g}").splitlines()
        assert part[0] == "Id" and part.count("Id") == 1 and len(part) == 1 + len([i for i in range(2000) if i % 3 == g])


def test_ad_hoc_sql_on_loaded_table(spark, sf001):
    out = tempfile.mkdtemp(prefix="opslake-adhoc-")
    loads.load_lines(lb_lines(spark, sf001), logs.classify_lb_lines, logs.LB_COLUMNS, out)
    loads.register_log_table(spark, out + "/" + loads.TABLE_DIR, loads.LB_TABLE_SCHEMA, "lb_requests")
    rejected = loads.read_quarantine(spark, out)
    assert rejected.exceptAll(logs.lb_rejected_lines(lb_lines(spark, sf001))).count() == 0
    assert logs.lb_rejected_lines(lb_lines(spark, sf001)).exceptAll(rejected).count() == 0
    per_day_ip = spark.sql("SELECT year, month, day, source_ip, count(*) AS n FROM lb_requests "
                           "GROUP BY year, month, day, source_ip ORDER BY n")
    from opslake.plans.access_logs import lb_day_ip
    assert sorted(map(tuple, per_day_ip.collect()), key=repr) == sorted(map(tuple, lb_day_ip(spark, sf001).collect()), key=repr)


def _sections(text):
    """Split a sectioned CSV into (title, header, rows) triples."""
    out = []
    for block in text.split("\n\n"):
        if block.strip("\n"):
            lines = block.strip("\n").split("\n")
            out.append((lines[0], lines[1], lines[2:]))
    return out


def test_lb_report_csv_layout(spark, sf001):
    from opslake.operators.reports import LB_SECTIONS
    from opslake.plans import jobs
    out = tempfile.mkdtemp(prefix="opslake-lbcsv-")
    table = jobs.lb_report(spark, sf001, out)
    sections = _sections(_read_text(out + "/report.csv"))
    assert [t for t, _, _ in sections] == [s.title for s in LB_SECTIONS]
    assert [h for _, h, _ in sections] == [",".join(s.header) for s in LB_SECTIONS]
    counts = {r.section: r.n for r in table.groupBy("section").count().withColumnRenamed("count", "n").collect()}
    assert [len(rows) for _, _, rows in sections] == [counts.get(s.number, 0) for s in LB_SECTIONS]
    assert all(counts.get(n, 0) <= 10 for n in range(4, 13))


def test_empty_sections_are_kept(spark):
    from opslake.operators.reports import LB_SECTIONS, lb_report
    from opslake.plans.reports import section_frame, write_sectioned_csv
    out = tempfile.mkdtemp(prefix="opslake-empty-")
    # Made-up lines: only bot traffic, so every section is empty.
    bots = [LB_LINES[1]]
    parsed = logs.parse_lb_lines(spark.createDataFrame([("f", 1, bots[0])], "file_name string, line_no bigint, line string"))
    report = lb_report(parsed)
    write_sectioned_csv(report.select("section", "position", "line"), section_frame(spark, LB_SECTIONS), out + "/r")
    sections = _sections(_read_text(out + "/r"))
    assert len(sections) == 13 and all(not rows for _, _, rows in sections)


def test_inventory_csv_order(spark, sf001):
    from opslake.plans import jobs
    out = tempfile.mkdtemp(prefix="opslake-invcsv-")
    jobs.inventory_report(spark, sf001, out)
    with open(out + "/report.csv") as file:
        titles = [t for t, _, rows in _sections(file.read())]
    assert titles[:2] == ["Repartition of file sizes by bucket name", "Repartition of file ages by buckets"]
    buckets = [t.split("for bucket ")[1].split(" by ")[0] for t in titles[2:]]
    assert buckets == sorted(buckets) and len(buckets) == 4 * len(set(buckets))


def test_command_line(spark, sf0001, capsys):
    from opslake.__main__ import JOBS, main
    assert main(["list"]) == 0
    assert "lb_report" in capsys.readouterr().out
    out = tempfile.mkdtemp(prefix="opslake-cli-") + "/r"
    assert main(["run", "lb_top_short_uris", sf0001, "--out", out]) == 0
    assert spark.read.parquet(out).columns == ["short_uri", "nbrcalls"]
    assert len(JOBS) >= 90
    settings = ["--set", "org=acme-data", "--set", "team=nobody"]
    with pytest.raises(Exception, match="nobody"):
        main(["run", "team_from_topic_job", sf0001, *settings])
    for wrong in ("organisation=x", "org", "ignore_case=perhaps"):
        with pytest.raises(SystemExit):
            main(["run", "lb_table_report" if "case" in wrong else "team_from_topic_job", sf0001, "--set", wrong])


def test_kv_statistics_files(spark, sf001):
    from opslake.plans import jobs
    out = tempfile.mkdtemp(prefix="opslake-kvcsv-")
    jobs.kv_version_statistics(spark, sf001, out)
    files = glob.glob(out + "/sets/*/*/generations.csv")
    assert files
    for name in files:
        with open(name) as file:
            head, *rows = file.read().splitlines()
        generations = [int(row.split(",")[0]) for row in rows]
        assert head == "Generation,Number of keys" and generations == sorted(generations)


def test_replay_job_options(spark, sf001):
    from opslake.plans import jobs
    out = tempfile.mkdtemp(prefix="opslake-replay-")
    everything = jobs.request_replay_job(spark, sf001, out + "/all")
    dated = jobs.request_replay_job(spark, sf001, out + "/day", file_date="2026-11-02")
    marked = jobs.request_replay_job(spark, sf001, out + "/marked", marker="X-Replay-Marker: blue",
                                     headers=("Host",))
    assert 0 < dated.count() < everything.count()
    assert all("2026-11-02" in r.file_name for r in dated.select("file_name").distinct().collect())
    assert 0 < marked.count() < everything.count()
    assert all(set(r.headers) <= {"Host"} for r in marked.collect())
    assert spark.read.parquet(out + "/all/quarantine").count() > 0


def test_parse_throughput_covers_every_line(spark, sf0001):
    from opslake.plans import access_logs, jobs
    row = jobs.lb_parse_throughput(spark, sf0001).first()
    assert row.lines == lb_lines(spark, sf0001).count() and row.seconds > 0
    assert row.requests == access_logs.lb_parse_lines(spark, sf0001).count() < row.lines
