"""End-to-end jobs with outputs: reports, snapshots and change plans.

Every job reads its tables once, writes its files under a fresh folder of
the cluster's shared folder (or a folder the caller names), and returns the
table it reports, so the result can be checked or queried further.
"""

from __future__ import annotations

import time

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from opslake.operators import access_logs as log_ops
from opslake.operators import audits as audit_ops
from opslake.operators import cells as cell_ops
from opslake.operators import http_requests as req_ops
from opslake.operators import inventory as inv_ops
from opslake.operators import keyvalue as kv_ops
from opslake.operators import metrics as metric_ops
from opslake.operators import reports as report_ops
from opslake.plans import access_logs, audits, cells, http_requests, inventory, keyvalue, loads, metrics
from opslake.plans.reports import section_frame, write_headed_csv, write_sectioned_csv
from opslake.session import fresh_dir
from opslake.sources.api_exports import read_status, write_loaded
from opslake.sources.tables import read_table
from opslake.sources.text_files import write_one_file, write_text_files


def _out(spark: SparkSession, name: str, out_dir: str | None) -> str:
    return out_dir or fresh_dir(spark, name)


# ---------------------------------------------------------------------------
# Traffic reports.


def lb_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The thirteen load-balancer sections as one positioned table and one sectioned CSV."""
    out = _out(spark, "lb_report", out_dir)
    report = report_ops.lb_report(access_logs.lb_parse_lines(spark, data_dir))
    write_sectioned_csv(report.select("section", "position", "line"),
                        section_frame(spark, report_ops.LB_SECTIONS), f"{out}/report.csv")
    return report.select("section", "position", "key_1", "key_2", "key_3", "nbrcalls")


def lb_parse_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, parsed requests, seconds and lines per second of one parse of all load-balancer lines.

    Every column is computed and nothing is written, so the figure is the parser's
    own.  Run it over the same table before and after a change of the log grammar.
    """
    lines = access_logs.lb_lines(spark, data_dir)
    parsed, seen = access_logs.lb_parse_lines(spark, data_dir), Observation()
    start = time.monotonic()
    parsed.observe(seen, F.count(F.lit(1)).alias("requests")).write.format("noop").mode("overwrite").save()
    seconds, total = time.monotonic() - start, lines.count()
    return spark.createDataFrame([(total, seen.get["requests"], seconds, total / seconds)],
                                 "lines bigint, requests bigint, seconds double, lines_per_second double")


def report_log_table(table: DataFrame, out: str, ignore_case: bool = True) -> DataFrame:
    """The thirteen sections over a loaded log table, whichever loads filled it; no log line is parsed.

    With ``ignore_case`` all text keys are lower-cased first, so hosts or agents
    that differ in case only are counted as one.
    """
    if ignore_case:
        table = table.withColumns({name: F.lower(name) for name, kind in table.dtypes if kind == "string"})
    report = report_ops.lb_report(table)
    write_sectioned_csv(report.select("section", "position", "line"),
                        section_frame(table.sparkSession, report_ops.LB_SECTIONS), f"{out}/report.csv")
    return report.select("section", "position", "key_1", "key_2", "key_3", "nbrcalls")


def lb_table_report(spark: SparkSession, data_dir: str, out_dir: str | None = None, ignore_case: bool = True) -> DataFrame:
    """Load the load-balancer lines into a new log table once, and report from that table."""
    out = _out(spark, "lb_table_report", out_dir)
    loads.load_lines(access_logs.lb_lines(spark, data_dir), log_ops.classify_lb_lines, log_ops.LB_COLUMNS, f"{out}/load")
    return report_log_table(loads.read_log_table(spark, f"{out}/load/{loads.TABLE_DIR}", loads.LB_TABLE_SCHEMA), out, ignore_case)


def cdn_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four CDN sections as one positioned table and one sectioned CSV."""
    out = _out(spark, "cdn_report", out_dir)
    report = report_ops.cdn_report(access_logs.cdn_parse_lines(spark, data_dir))
    write_sectioned_csv(report.select("section", "position", "line"),
                        section_frame(spark, report_ops.CDN_SECTIONS), f"{out}/report.csv")
    return report.select("section", "position", "key_1", "key_2", "total_bytes", "nbrcalls")


# ---------------------------------------------------------------------------
# Inventory report.


def _inventory_files(spark: SparkSession, groups: DataFrame, kind: str, out: str) -> DataFrame:
    """Write the counts as a table and the records as one CSV file; returns the table."""
    if kind not in inv_ops.REPORT_KINDS:
        raise ValueError(f"unknown kind of report {kind!r}; there are {', '.join(inv_ops.REPORT_KINDS)}")
    groups.write.parquet(f"{out}/groups")
    counted = spark.read.schema(groups.schema).parquet(f"{out}/groups")
    inv_ops.inventory_records(counted, kind).write.parquet(f"{out}/records")
    write_one_file(spark.read.parquet(f"{out}/records").withColumnRenamed("record", "line"), f"{out}/report.csv")
    return counted


def inventory_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every inventory section in long form; the full report is also written as one CSV file."""
    out = _out(spark, "inventory_report", out_dir)
    return inv_ops.inventory_long_form(_inventory_files(spark, inventory.report_groups(spark, data_dir), "full", out))


def inventory_report_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None, kind: str = "full",
                         include: tuple[str, ...] = (), exclude: tuple[str, ...] = ()) -> DataFrame:
    """The inventory report's CSV file, record by record.

    ``kind`` is ``summary`` (all buckets' sizes and ages), ``details`` (each
    bucket's tables) or ``full``; any other fails.  ``include`` and ``exclude``
    name the buckets to report on.
    """
    out = _out(spark, "inventory_csv", out_dir)
    _inventory_files(spark, inventory.report_groups(spark, data_dir, include, exclude), kind, out)
    return spark.read.parquet(f"{out}/records")


# Headers of the three density CSV files: per namespace, per metric, per dimension.
NAMESPACE_DENSITY_HEADER = ["Namespace", "Number of datapoints"]
METRIC_DENSITY_HEADER = ["Namespace", "Metric", "Number of datapoints"]
DIMENSION_DENSITY_HEADER = ["Namespace", "Metric", "Dimension Name", "Dimension Value", "Number of datapoints"]


def metric_density_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Density per dimension, metric and namespace in long form, and three headed CSVs."""
    out = _out(spark, "metric_density", out_dir)
    metric_ops.density_long_form(metrics.density_by_dimension(spark, data_dir)).write.parquet(f"{out}/long_form")
    long_form = spark.read.parquet(f"{out}/long_form")
    level = F.col("level")
    write_headed_csv(long_form.where(level == "namespace").select("namespace", "datapoints"),
                     f"{out}/namespaces.csv", NAMESPACE_DENSITY_HEADER, ["namespace"])
    write_headed_csv(long_form.where(level == "metric").select("namespace", "metric", "datapoints"),
                     f"{out}/metrics.csv", METRIC_DENSITY_HEADER, ["namespace", "metric"])
    dims = ["namespace", "metric", "dim_name", "dim_value"]
    write_headed_csv(long_form.where(level == "dimension").select(*dims, "datapoints"), f"{out}/dimensions.csv",
                     DIMENSION_DENSITY_HEADER, dims)
    return long_form


# ---------------------------------------------------------------------------
# Key-value statistics and expiry.


def kv_version_statistics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Generation and expiry-day counts per set in long form, and two headed CSVs per set."""
    out = _out(spark, "kv_statistics", out_dir)
    keyvalue.version_statistics(spark, data_dir).write.parquet(f"{out}/long_form")
    stats = spark.read.parquet(f"{out}/long_form")
    _statistics_files(stats, out)
    return stats


def _statistics_files(stats: DataFrame, out: str) -> DataFrame:
    """Write two CSV files per set under ``out``; returns their lines."""
    kv_ops.statistics_lines(stats).write.parquet(f"{out}/lines")
    lines = stats.sparkSession.read.parquet(f"{out}/lines")
    path = F.concat_ws("/", *[kv_ops.file_safe(F.col(c)) for c in kv_ops.SET_KEYS], F.concat("file", F.lit(".csv")))
    write_text_files(lines.select(path.alias("path"), F.col("line_no").alias("position"), "line"), f"{out}/sets")
    return lines


def kv_version_statistics_csv(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lines of every set's two statistics files, which are written under ``sets/<namespace>/<set>/``."""
    return _statistics_files(keyvalue.version_statistics(spark, data_dir), _out(spark, "kv_statistics_csv", out_dir))


def kv_expire_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the expired snapshot, the change plan and the totals; returns the new snapshot."""
    out = _out(spark, "kv_expire", out_dir)
    kv = keyvalue.records(spark, data_dir)
    kv_ops.expire_records(kv).write.mode("errorifexists").parquet(f"{out}/snapshot")
    kv_ops.expire_plan(kv).write.mode("errorifexists").parquet(f"{out}/plan")
    kv_ops.expiry_summary(kv).write.mode("errorifexists").parquet(f"{out}/summary")
    return spark.read.parquet(f"{out}/snapshot")


def kv_sample_generation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts per set and generation estimated from a repeatable ten-percent sample."""
    return keyvalue.sampled_generation_counts(spark, data_dir)


# ---------------------------------------------------------------------------
# Wide-column purge.


def cell_purge_job(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                   delete_suspects: bool = False) -> DataFrame:
    """Classify every live row key, write survivors, the purge plan and the totals."""
    out = _out(spark, "cell_purge", out_dir)
    live = cell_ops.live_cells(cells.mutations(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classes = cell_ops.classify_row_keys(live).persist(StorageLevel.MEMORY_AND_DISK)
        cell_ops.purge_survivors(live, delete_suspects).write.parquet(f"{out}/survivors")
        cell_ops.purge_plan(classes, delete_suspects).write.parquet(f"{out}/plan")
        cell_ops.purge_summary(classes).write.parquet(f"{out}/summary")
        classes.unpersist()
    finally:
        live.unpersist()
    return spark.read.parquet(f"{out}/survivors")


def cell_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every value that each wide-column cell has held, as a table from which any earlier state can be restored."""
    out = _out(spark, "cell_history", out_dir)
    cell_ops.cell_history(read_table(spark, data_dir, "cell_mutations")).write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


# ---------------------------------------------------------------------------
# Captured requests.


def request_replay_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, marker: str = "",
                       headers: tuple[str, ...] = (), target: str = http_requests.REPLAY_TARGET,
                       file_date: str | None = None) -> DataFrame:
    """Decode captures (optionally only files whose name holds ``file_date``), filter by
    marker, restrict headers and write the replay plan and the quarantine."""
    out = _out(spark, "replay", out_dir)
    lines = http_requests.capture_lines(spark, data_dir)
    if file_date:
        lines = lines.where(F.col("file_name").contains(file_date))
    decoded = req_ops.decode_with_text(lines)
    kept = req_ops.select_headers(req_ops.filter_requests(decoded, marker), headers)
    plan = req_ops.replay_plan(kept, target)
    plan.write.parquet(f"{out}/plan")
    req_ops.rejected_captures(lines).write.parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/plan")


# Header of the per-call timing CSV, one name per timing column in order.
HTTP_PHASE_HEADER = ["DNS step duration", "DNS connection shared", "time_namelookup", "Connect step duration",
                     "time_connect", "TLS step duration", "Headers sent after", "Full request sent after",
                     "time_pretransfer", "First byte received after", "time_starttransfer", "time_total",
                     "num_connects"]


def http_phase_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-call phase timings, also written as a headed CSV in call order."""
    out = _out(spark, "http_phases", out_dir)
    http_requests.http_phase_timings(spark, data_dir).write.parquet(f"{out}/table")
    timings = spark.read.parquet(f"{out}/table")
    # The call id orders the rows; the CSV holds the timing columns only.
    write_headed_csv(timings, f"{out}/timings.csv", HTTP_PHASE_HEADER, ["call_id"], columns=timings.columns[1:])
    return timings


# ---------------------------------------------------------------------------
# Audits with outputs.


def api_export_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load every exported document into typed tables, one per kind; returns each document's status.

    The first pass finds repeated documents by digests of their text.  The second
    parses each document once and writes it under its outcome and kind.  Read the
    tables with ``read_kind`` and the broken documents with ``read_invalid``.
    """
    out = _out(spark, "api_load", out_dir)
    docs = audits.exports(spark, data_dir)
    audit_ops.text_digests(docs).write.parquet(f"{out}/digests")
    # Written first, so that Spark knows how few they are when it joins them with the documents.
    audit_ops.repeated_documents(spark.read.parquet(f"{out}/digests")).write.parquet(f"{out}/repeats")
    write_loaded(docs, spark.read.schema("doc_id bigint").parquet(f"{out}/repeats"), f"{out}/documents")
    return read_status(spark, f"{out}/documents")


def unmonitored_instances_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Live instances without a monitoring client, written as a headed CSV."""
    out = _out(spark, "unmonitored", out_dir)
    audits.unmonitored_instances(spark, data_dir).write.parquet(f"{out}/table")
    report = spark.read.parquet(f"{out}/table")
    write_headed_csv(report, f"{out}/report.csv", order_by=["instance_id"])
    return report


def team_from_topic_job(spark: SparkSession, data_dir: str, out_dir: str | None = None, org: str = audits.TOPIC_ORG,
                        topic: str = audits.TOPIC, team: str = audits.TOPIC_TEAM, permission: str = audits.TOPIC_PERMISSION,
                        new_topic: str = audits.NEW_TOPIC) -> DataFrame:
    """Grant ``team`` on every private repository of ``org`` carrying ``topic``, and tag them with ``new_topic``.

    Fails when the team is unknown; writes the permission plan and the topic plan.
    """
    out = _out(spark, "team_from_topic", out_dir)
    docs = audits.exports(spark, data_dir)
    audit_ops.topic_grants(docs, org, topic, team, permission).write.parquet(f"{out}/permissions")
    audit_ops.add_topic_plan(docs, org, topic, new_topic).write.parquet(f"{out}/topics")
    return spark.read.parquet(f"{out}/permissions")


def repo_permission_sanitize(spark: SparkSession, data_dir: str, out_dir: str | None = None, org: str = audits.SANITIZE_ORG,
                             required_team: str = audits.REQUIRED_TEAM, admin_team: str = audits.ADMIN_TEAM) -> DataFrame:
    """Missing grants of ``required_team`` plus downgrades of admins outside ``admin_team``, as one plan of changes."""
    out = _out(spark, "sanitize", out_dir)
    docs = audits.exports(spark, data_dir)
    plan = audit_ops.permission_sanitize_plan(docs, org, required_team, admin_team)
    plan.write.parquet(f"{out}/plan")
    return spark.read.parquet(f"{out}/plan")


def zone_records_config(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flat DNS record sets, with one configuration entry per record set written as text."""
    out = _out(spark, "dns_config", out_dir)
    audits.zone_records(spark, data_dir).write.parquet(f"{out}/table")
    records = spark.read.parquet(f"{out}/table")
    entry = F.format_string(
        'resource "dns_record" "%s" { zone = "%s", owner_name = "%s", type = "%s", ttl = %s, rdata = [%s] }',
        "resource_name", "zone", "owner_name", "rrtype", F.coalesce(F.col("ttl").cast("string"), F.lit("null")),
        "rdata")
    records.select(entry.alias("value")).write.text(f"{out}/records.tf")
    return records

