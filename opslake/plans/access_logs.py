"""Access-log jobs over the raw line tables ``lb_log_lines`` and ``cdn_log_lines``.

Each report job parses the lines (one regex pass per line), drops nothing but
what its own filter says, and runs one partial+final aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.operators import access_logs as ops
from opslake.operators import traffic
from opslake.sources.tables import read_table, spread_small_input


def lb_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load-balancer line table (file, line number, text), spread over the cluster for parsing."""
    return spread_small_input(read_table(spark, data_dir, "lb_log_lines").select("file_name", "line_no", "line"))


def cdn_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CDN line table (file, line number, text), spread over the cluster for parsing."""
    return spread_small_input(read_table(spark, data_dir, "cdn_log_lines").select("file_name", "line_no", "line"))


def lb_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve request columns per matching load-balancer line, with its file and line number."""
    return ops.parse_lb_lines(lb_lines(spark, data_dir))


def lb_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines failing the grammar or carrying an unreadable time, with the reason."""
    return ops.lb_rejected_lines(lb_lines(spark, data_dir))


def cdn_parse_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date parts, bytes, version, rendition, status and agent per matching CDN line."""
    return ops.parse_cdn_lines(cdn_lines(spark, data_dir))


def cdn_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """CDN lines failing the grammar or carrying an unreadable time, with the reason."""
    return ops.cdn_rejected_lines(cdn_lines(spark, data_dir))


def _lb(spark: SparkSession, data_dir: str) -> DataFrame:
    return lb_parse_lines(spark, data_dir)


def _cdn(spark: SparkSession, data_dir: str) -> DataFrame:
    return cdn_parse_lines(spark, data_dir)


def lb_requests_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-bot requests per calendar day."""
    return ops.lb_requests_per_day(_lb(spark, data_dir))


def lb_method_scheme(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-bot requests per HTTP method and URL scheme."""
    return ops.lb_method_scheme(_lb(spark, data_dir))


def lb_response_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-bot requests per balancer and backend status pair."""
    return ops.lb_response_codes(_lb(spark, data_dir))


def lb_top_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten client addresses sending the most non-bot requests."""
    return ops.lb_top_source_ips(_lb(spark, data_dir))


def lb_top_user_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten full user agents with the most non-bot requests."""
    return ops.lb_top_user_agents(_lb(spark, data_dir))


def lb_top_short_agents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten product tokens (agent before its first space, then its first '(') with the most non-bot requests."""
    return ops.lb_top_short_agents(_lb(spark, data_dir))


def lb_top_root_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten root paths (first segment, doubled slashes collapsed once) with the most non-bot requests."""
    return ops.lb_top_root_uris(_lb(spark, data_dir))


def lb_top_short_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten short URI paths (first two segments) with the most non-bot requests."""
    return ops.lb_top_short_uris(_lb(spark, data_dir))


def lb_top_raw_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten paths without query with the most non-bot requests."""
    return ops.lb_top_raw_uris(_lb(spark, data_dir))


def lb_top_ip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten (client, balancer status, backend status) triples with the most non-bot requests."""
    return ops.lb_top_ip_codes(_lb(spark, data_dir))


def lb_top_short_uri_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten (short path, balancer status, backend status) triples with the most non-bot requests."""
    return ops.lb_top_short_uri_codes(_lb(spark, data_dir))


def lb_top_domain_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten (domain, balancer status, backend status) triples with the most non-bot requests."""
    return ops.lb_top_domain_codes(_lb(spark, data_dir))


def lb_ok_domain_uris(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (domain, full URI) the backend answered with 200, with its non-bot request count."""
    return ops.lb_ok_domain_uris(_lb(spark, data_dir))


def lb_day_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per day and client address, bots included, fewest first."""
    return ops.lb_day_ip(_lb(spark, data_dir))


def lb_by_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per path without query, bots included, fewest first."""
    return ops.lb_by_uri(_lb(spark, data_dir))


def lb_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per agent prefix (text before ' ('), bots included, fewest first."""
    return ops.lb_by_agent(_lb(spark, data_dir))


def lb_hourly_agent_uri(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-bot requests per hour, agent prefix and path without query."""
    return ops.lb_hourly_agent_uri(_lb(spark, data_dir))


def cdn_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and requests per day for successful non-bot video requests."""
    return ops.cdn_per_day(_cdn(spark, data_dir))


def cdn_per_day_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and requests per day and user agent for successful non-bot video requests."""
    return ops.cdn_per_day_agent(_cdn(spark, data_dir))


def cdn_bytes_by_bitrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and requests per rendition for successful non-bot video requests."""
    return ops.cdn_bytes_by_bitrate(_cdn(spark, data_dir))


def cdn_bytes_by_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and requests per user agent for successful non-bot video requests."""
    return ops.cdn_bytes_by_agent(_cdn(spark, data_dir))


def lb_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per load-balancer log file: its lines and how many times it was delivered."""
    return ops.file_deliveries(read_table(spark, data_dir, "lb_log_lines").select("file_name", "line_no"))


def cdn_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CDN log file: its lines and how many times it was delivered."""
    return ops.file_deliveries(read_table(spark, data_dir, "cdn_log_lines").select("file_name", "line_no"))


def capture_file_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request-capture file: its lines and how many times it was delivered."""
    return ops.file_deliveries(read_table(spark, data_dir, "request_captures").select("file_name", "line_no"))


def lb_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected load-balancer lines per file and reason, to find broken or truncated files."""
    return ops.reject_summary(ops.lb_rejected_lines(lb_lines(spark, data_dir)))


def lb_client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every visitor's visits: length, requests, entry page and exit page."""
    return traffic.client_sessions(ops.classify_lb_lines(lb_lines(spark, data_dir)))


def lb_latency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles of the backend's answer time for every short URI path."""
    return traffic.latency_report(ops.classify_lb_lines(lb_lines(spark, data_dir)))


def lb_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct visitors of every domain per day and over the last 7 and 30 days, and first-time visitors."""
    return traffic.unique_visitors(_lb(spark, data_dir))
