"""Access-log parsing and traffic reports for load-balancer and CDN logs.

Parsing is one regular-expression pass per line: the grammar is applied once
with ``regexp_replace``, which rewrites a matching line into its kept groups
joined by spaces (every kept group but the last is space-free), and leaves a
non-matching line unchanged.  The rewrite sits inside a one-element
``explode`` so Catalyst cannot copy the regex into a pushed-down filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions import access_logs as AL
from opslake.operators.ranking import top_n

# Load-balancer access-log line: 19 space-separated groups, anchored at both ends.
LB_LINE_GRAMMAR = (
    r'^([^ ]*) ([^ ]*) ([^ ]*):([0-9]*) ([^ ]*)[:\-]([0-9]*) ([-.0-9]*) ([-.0-9]*) ([-.0-9]*) '
    r'(|[-0-9]*) (-|[-0-9]*) ([-0-9]*) ([-0-9]*) "([^ ]*) ([^ ]*) (- |[^ ]*)" "([^"]*)" '
    r'([A-Z0-9-]+) ([A-Za-z0-9.-]*)$'
)
# Java's '$' also matches before a final line break; the grammar means end of text.
_LB_JAVA = LB_LINE_GRAMMAR[:-1] + r"\z"

# Syslog-wrapped CDN (HLS video) request line, matched as a prefix with
# leftmost backtracking semantics, so the last rendition token wins.
CDN_LINE_GRAMMAR = (
    r'^<\d+>([^ ]*)\s[^\s]+\ss3\/\/[\w|-]+\[\d+]:\s[-.0-9]*\s.*\[.*\]\s"\w+\s\/([\w|\d]+)\/.+'
    r'[_/](\d+x\d+|index|subtitles)+?.*\sHTTP/[\d.]+"\s(\d{3})?\s(\d+|"-*")\s".*"\s"(.*?)"'
)
# In Java: '.' may only stop at LF (UNIX_LINES), '\s' must not include the
# vertical tab, and the rest of the line after the prefix is consumed.
_CDN_JAVA = "(?d)" + CDN_LINE_GRAMMAR.replace(r"[^\s]", "[^\t\n\f\r ]").replace(r"\s", "[\t\n\f\r ]") + r"[\s\S]*\z"

LB_COLUMNS = ["file_name", "line_no", "year", "month", "day", "hour", "source_ip", "method", "domain",
              "scheme", "uri", "user_agent", "lb_status", "backend_status"]
CDN_COLUMNS = ["file_name", "line_no", "year", "month", "day", "hour", "bytes", "hls_version", "bitrate",
               "status", "user_agent"]
REJECT_COLUMNS = ["file_name", "line_no", "line", "reason"]


def _rewrite_once(lines: DataFrame, pattern: str, replacement: str) -> DataFrame:
    packed = F.regexp_replace(F.col("line"), pattern, replacement)
    return lines.select("file_name", "line_no", "line", F.explode(F.array(packed)).alias("_packed"))


def classify_lb_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``matched``, the twelve request columns, ``logged_at`` and ``backend_time``.

    The request columns are only meaningful where ``matched`` is true.
    ``logged_at`` is the log time with its fraction, NULL where it is unreadable;
    ``backend_time`` is the backend's answer time as logged, in seconds.  The
    work is staged in projections that each read the previous one's columns
    (the split line, then the URL pieces), so every regex and split runs once
    per row; Catalyst keeps such projections apart rather than repeat them.
    """
    staged = _rewrite_once(lines, _LB_JAVA, "$1 $3 $10 $11 $8 $14 $15 $17")
    fields = staged.select("file_name", "line_no", "line", (F.col("_packed") != F.col("line")).alias("matched"),
                           F.split(F.col("_packed"), " ", 8).alias("_g"))
    g = [F.get(F.col("_g"), i) for i in range(8)]
    with_url = fields.select("file_name", "line_no", "line", "matched", *[c.alias(f"_g{i}") for i, c in enumerate(g)],
                             AL.url_pieces(g[6]).alias("_url"))
    url = AL.url_fields(F.col("_g6"), F.col("_url"))
    time = AL.lb_time_parts(F.col("_g0"))
    split_up = with_url.select(
        "file_name", "line_no", "line", "matched",
        *[c.alias(n) for n, c in time.items()],
        F.col("_g1").alias("source_ip"), F.col("_g5").alias("method"),
        url["domain"].alias("domain"), url["scheme"].alias("scheme"),
        url["raw_path"].alias("_path"), url["query"].alias("_query"),
        AL.clip(F.col("_g7")).alias("user_agent"), F.col("_g2").alias("lb_status"),
        F.col("_g3").alias("backend_status"),
        F.when(time["year"].isNotNull(), F.col("_g0").try_cast("timestamp")).alias("logged_at"),
        F.col("_g4").alias("backend_time"),
    )
    return split_up.withColumn("uri", AL.clip(AL.request_uri(F.col("_path"), F.col("_query")))).select(
        "file_name", "line_no", "line", "matched", *LB_COLUMNS[2:], "logged_at", "backend_time")


def classify_cdn_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``matched`` and the parsed CDN columns (meaningful where it matched)."""
    staged = _rewrite_once(lines, _CDN_JAVA, "$2 $3 $4 $5 $1 $6")
    fields = staged.select("file_name", "line_no", "line", "_packed", F.split(F.col("_packed"), " ", 6).alias("_g"))

    def g(i: int) -> Column:
        return F.get(F.col("_g"), i)

    time = AL.cdn_time_parts(g(4))
    return fields.select(
        "file_name", "line_no", "line", (F.col("_packed") != F.col("line")).alias("matched"),
        *[c.alias(n) for n, c in time.items()],
        AL.int_or_zero(g(3)).alias("bytes"),
        g(0).alias("hls_version"), g(1).alias("bitrate"), g(2).alias("status"), g(5).alias("user_agent"),
    )


def parsed_rows(classified: DataFrame, columns: Sequence[str]) -> DataFrame:
    return classified.where("matched").select(*columns)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """Lines failing the grammar (reason ``grammar``) or with an unreadable time (``timestamp``)."""
    reason = F.when(~F.col("matched"), F.lit("grammar")).when(F.col("year").isNull(), F.lit("timestamp"))
    return classified.select("file_name", "line_no", "line", reason.alias("reason")).where(
        F.col("reason").isNotNull())


def parse_lb_lines(lines: DataFrame) -> DataFrame:
    """Parsed load-balancer requests; lines that do not match the grammar are dropped."""
    return parsed_rows(classify_lb_lines(lines), LB_COLUMNS)


def lb_rejected_lines(lines: DataFrame) -> DataFrame:
    return rejected_rows(classify_lb_lines(lines))


def parse_cdn_lines(lines: DataFrame) -> DataFrame:
    """Parsed CDN requests; lines whose prefix does not match the grammar are dropped."""
    return parsed_rows(classify_cdn_lines(lines), CDN_COLUMNS)


def cdn_rejected_lines(lines: DataFrame) -> DataFrame:
    return rejected_rows(classify_cdn_lines(lines))


# ---------------------------------------------------------------------------
# Load-balancer reports.  Each is a partial+final hash aggregate; hot keys are
# harmless because every task combines its own rows before the shuffle.


def human(df: DataFrame) -> DataFrame:
    """Drop monitoring-bot traffic."""
    return df.where(AL.not_bot(F.col("user_agent")))


def _count_by(df: DataFrame, keys: dict[str, Column]) -> DataFrame:
    return df.groupBy(*[c.alias(n) for n, c in keys.items()]).agg(F.count(F.lit(1)).alias("nbrcalls"))


def _desc_then_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(F.col("nbrcalls").desc(), *[F.col(k).asc_nulls_first() for k in keys])


def _asc_then_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.orderBy(F.col("nbrcalls").asc(), *[F.col(k).asc_nulls_first() for k in keys])


def lb_requests_per_day(lb: DataFrame) -> DataFrame:
    counts = _count_by(human(lb), {"year": F.col("year"), "month": F.col("month"), "day": F.col("day")})
    return counts.orderBy("year", "month", "day").select(
        AL.date_label(F.col("year"), F.col("month"), F.col("day")).alias("date"), "nbrcalls")


def lb_method_scheme(lb: DataFrame) -> DataFrame:
    keys = ["method", "scheme"]
    return _desc_then_keys(_count_by(human(lb), {k: F.col(k) for k in keys}), keys)


def lb_response_codes(lb: DataFrame) -> DataFrame:
    keys = ["lb_status", "backend_status"]
    return _desc_then_keys(_count_by(human(lb), {k: F.col(k) for k in keys}), keys)


def _top(lb: DataFrame, keys: dict[str, Column], n: int = 10) -> DataFrame:
    return top_n(_count_by(human(lb), keys), "nbrcalls", list(keys), n)


def lb_top_source_ips(lb: DataFrame, n: int = 10) -> DataFrame:
    return _top(lb, {"source_ip": F.col("source_ip")}, n)


def lb_top_user_agents(lb: DataFrame, n: int = 10) -> DataFrame:
    return _top(lb, {"user_agent": F.col("user_agent")}, n)


def lb_top_short_agents(lb: DataFrame, n: int = 10) -> DataFrame:
    return _top(lb, {"short_agent": AL.short_agent(F.col("user_agent"))}, n)


def lb_top_root_uris(lb: DataFrame, n: int = 10) -> DataFrame:
    return _top(lb, {"root_uri": AL.root_uri(F.col("uri"))}, n)


def lb_top_short_uris(lb: DataFrame, n: int = 10) -> DataFrame:
    return _top(lb, {"short_uri": AL.short_uri(F.col("uri"))}, n)


def lb_top_raw_uris(lb: DataFrame, n: int = 10) -> DataFrame:
    return _top(lb, {"raw_uri": AL.raw_uri(F.col("uri"))}, n)


def lb_top_ip_codes(lb: DataFrame, n: int = 10) -> DataFrame:
    return _top(lb, {"source_ip": F.col("source_ip"), "lb_status": F.col("lb_status"),
                     "backend_status": F.col("backend_status")}, n)


def lb_top_short_uri_codes(lb: DataFrame, n: int = 10) -> DataFrame:
    return _top(lb, {"short_uri": AL.short_uri(F.col("uri")), "lb_status": F.col("lb_status"),
                     "backend_status": F.col("backend_status")}, n)


def lb_top_domain_codes(lb: DataFrame, n: int = 10) -> DataFrame:
    return _top(lb, {"domain": F.col("domain"), "lb_status": F.col("lb_status"),
                     "backend_status": F.col("backend_status")}, n)


def lb_ok_domain_uris(lb: DataFrame) -> DataFrame:
    """Every (domain, uri) the backend answered with 200; unbounded, so never collected."""
    keys = ["domain", "uri"]
    ok = human(lb).where(F.col("backend_status") == F.lit("200"))
    return _desc_then_keys(_count_by(ok, {k: F.col(k) for k in keys}), keys)


def lb_day_ip(lb: DataFrame) -> DataFrame:
    keys = ["year", "month", "day", "source_ip"]
    return _asc_then_keys(_count_by(lb, {k: F.col(k) for k in keys}), keys)


def lb_by_uri(lb: DataFrame) -> DataFrame:
    return _asc_then_keys(_count_by(lb, {"raw_uri": AL.raw_uri(F.col("uri"))}), ["raw_uri"])


def lb_by_agent(lb: DataFrame) -> DataFrame:
    return _asc_then_keys(_count_by(lb, {"agent_prefix": AL.agent_prefix(F.col("user_agent"))}), ["agent_prefix"])


def lb_hourly_agent_uri(lb: DataFrame) -> DataFrame:
    keys = {"year": F.col("year"), "month": F.col("month"), "day": F.col("day"), "hour": F.col("hour"),
            "agent_prefix": AL.agent_prefix(F.col("user_agent")), "raw_uri": AL.raw_uri(F.col("uri"))}
    counts = _count_by(human(lb), keys)
    return counts.orderBy(
        *[F.col(k).asc_nulls_first() for k in ["year", "month", "day", "hour"]], F.col("nbrcalls").asc(),
        F.col("agent_prefix").asc_nulls_first(), F.col("raw_uri").asc_nulls_first())


# ---------------------------------------------------------------------------
# CDN reports: successful (status '200') human requests only.


def served(cdn: DataFrame) -> DataFrame:
    return human(cdn).where(F.col("status") == F.lit("200"))


def _bytes_by(df: DataFrame, keys: dict[str, Column]) -> DataFrame:
    return df.groupBy(*[c.alias(n) for n, c in keys.items()]).agg(
        F.sum("bytes").cast("bigint").alias("total_bytes"), F.count(F.lit(1)).alias("nbrcalls"))


def cdn_per_day(cdn: DataFrame) -> DataFrame:
    sums = _bytes_by(served(cdn), {"year": F.col("year"), "month": F.col("month"), "day": F.col("day")})
    return sums.orderBy("year", "month", "day").select(
        AL.date_label(F.col("year"), F.col("month"), F.col("day")).alias("date"), "total_bytes", "nbrcalls")


def cdn_per_day_agent(cdn: DataFrame) -> DataFrame:
    sums = _bytes_by(served(cdn), {"year": F.col("year"), "month": F.col("month"), "day": F.col("day"),
                                   "user_agent": F.col("user_agent")})
    return sums.orderBy("year", "month", "day", "total_bytes", F.col("user_agent").asc_nulls_first()).select(
        AL.date_label(F.col("year"), F.col("month"), F.col("day")).alias("date"), "user_agent",
        "total_bytes", "nbrcalls")


def cdn_bytes_by_bitrate(cdn: DataFrame) -> DataFrame:
    sums = _bytes_by(served(cdn), {"bitrate": F.col("bitrate")})
    return sums.orderBy(F.col("total_bytes").desc(), F.col("bitrate").asc_nulls_first())


def cdn_bytes_by_agent(cdn: DataFrame) -> DataFrame:
    sums = _bytes_by(served(cdn), {"user_agent": F.col("user_agent")})
    return sums.orderBy(F.col("total_bytes").desc(), F.col("user_agent").asc_nulls_first())


def file_deliveries(lines: DataFrame) -> DataFrame:
    """Per delivered log file: distinct lines and how many times the file was delivered.

    A re-delivered file repeats every (file_name, line_no) row, so the number of
    deliveries is the largest repeat count of any of its lines.  Two partial
    aggregations; a huge or often repeated file is combined map-side.
    """
    per_line = lines.groupBy("file_name", "line_no").agg(F.count(F.lit(1)).alias("_copies"))
    return per_line.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.max("_copies").alias("deliveries"))


def reject_summary(rejected: DataFrame) -> DataFrame:
    """Rejected lines per (file_name, reason), repeats counted."""
    return rejected.groupBy("file_name", "reason").agg(F.count(F.lit(1)).alias("lines"))
