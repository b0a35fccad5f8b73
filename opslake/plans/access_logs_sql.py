"""Expected-result SQL (DuckDB dialect) stating what the access-log jobs return.

Each constant reads the raw line tables registered as views under their own
names and computes a job's result directly from the grammars, without any of
the Spark-side tricks.  The test-suite runs them in DuckDB and compares.
"""

from opslake.operators.access_logs import CDN_LINE_GRAMMAR, LB_LINE_GRAMMAR


def _q(text: str) -> str:
    return text.replace("'", "''")


_LB_GROUPS = ", ".join(f"'g{i}'" for i in range(1, 20))
_URL = r"^(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(\?[^#]*)?(?:#[\s\S]*)?$"

def lb_parse_sql(source: str = "lb_log_lines") -> str:
    """Parsed load-balancer rows of ``source`` (a table or a parenthesised query)."""
    return f"""
WITH m AS (
  SELECT file_name, line_no, regexp_extract(line, '{_q(LB_LINE_GRAMMAR)}', [{_LB_GROUPS}]) AS g
  FROM {source} WHERE regexp_matches(line, '{_q(LB_LINE_GRAMMAR)}')
), u AS (
  SELECT *, regexp_extract(g.g15, '{_q(_URL)}', ['scheme', 'auth', 'path', 'query']) AS url,
    regexp_full_match(g.g1, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}\\.\\d{{1,6}}Z')
      AND try_strptime(substr(g.g1, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL AS ok_time
  FROM m
), h AS (
  SELECT *, split_part(url.auth, '@', -1) AS hostport,
    g.g15 = '-' AS dash, regexp_matches(url.path, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)') AS bad
  FROM u
)
SELECT file_name, line_no,
  CASE WHEN ok_time THEN CAST(substr(g.g1, 1, 4) AS INTEGER) END AS year,
  CASE WHEN ok_time THEN CAST(substr(g.g1, 6, 2) AS INTEGER) END AS month,
  CASE WHEN ok_time THEN CAST(substr(g.g1, 9, 2) AS INTEGER) END AS day,
  CASE WHEN ok_time THEN CAST(substr(g.g1, 12, 2) AS INTEGER) END AS hour,
  g.g3 AS source_ip, g.g14 AS method,
  CASE WHEN dash OR bad THEN ''
       WHEN starts_with(hostport, '[') THEN regexp_extract(hostport, '^\\[([^\\]]*)\\]', 1)
       ELSE regexp_replace(hostport, ':[0-9]*$', '') END AS domain,
  CASE WHEN dash OR bad THEN '' ELSE lower(url.scheme) END AS scheme,
  substr(CASE WHEN dash THEN '-' WHEN bad THEN ''
       ELSE (CASE WHEN url.path = '' THEN '/'
                  ELSE array_to_string(list_transform(string_split(url.path, ''),
                         lambda c: CASE WHEN ord(c) < 128 THEN c ELSE url_encode(c) END), '') END)
            || url.query END, 1, 511) AS uri,
  substr(g.g17, 1, 511) AS user_agent, g.g10 AS lb_status, g.g11 AS backend_status
FROM h
"""


LB_PARSE_LINES_SQL = lb_parse_sql()

LB_REJECTED_LINES_SQL = f"""
WITH p AS ({LB_PARSE_LINES_SQL}), k AS (SELECT DISTINCT file_name, line_no, year IS NULL AS no_time FROM p)
SELECT l.file_name, l.line_no, l.line,
  CASE WHEN NOT regexp_matches(l.line, '{_q(LB_LINE_GRAMMAR)}') THEN 'grammar' ELSE 'timestamp' END AS reason
FROM lb_log_lines l
WHERE NOT regexp_matches(l.line, '{_q(LB_LINE_GRAMMAR)}')
   OR EXISTS (SELECT 1 FROM k WHERE k.file_name = l.file_name AND k.line_no = l.line_no AND k.no_time)
"""

_HUMAN = "NOT (lower(user_agent) LIKE 'pingdom%' OR lower(user_agent) = 'zmeu')"


def _with_lb(body: str) -> str:
    return f"WITH lb AS ({LB_PARSE_LINES_SQL}) {body}"


def _top10(key_sql: dict[str, str]) -> str:
    sel = ", ".join(f"{v} AS {k}" for k, v in key_sql.items())
    keys = ", ".join(key_sql)
    order = ", ".join(f"{k} ASC NULLS FIRST" for k in key_sql)
    return _with_lb(f"SELECT {keys}, nbrcalls FROM (SELECT {sel}, CAST(count(*) AS BIGINT) AS nbrcalls "
                    f"FROM lb WHERE {_HUMAN} GROUP BY ALL) ORDER BY nbrcalls DESC, {order} LIMIT 10")


def _root(n: int) -> str:
    return f"array_to_string(string_split(split_part(replace(uri, '//', '/'), '?', 1), '/')[1:{n}], '/')"


LB_REQUESTS_PER_DAY_SQL = _with_lb(
    f"SELECT CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) || '-' || CAST(day AS VARCHAR) AS date, "
    f"CAST(count(*) AS BIGINT) AS nbrcalls FROM lb WHERE {_HUMAN} GROUP BY year, month, day")
LB_METHOD_SCHEME_SQL = _with_lb(
    f"SELECT method, scheme, CAST(count(*) AS BIGINT) AS nbrcalls FROM lb WHERE {_HUMAN} GROUP BY ALL")
LB_RESPONSE_CODES_SQL = _with_lb(
    f"SELECT lb_status, backend_status, CAST(count(*) AS BIGINT) AS nbrcalls FROM lb WHERE {_HUMAN} GROUP BY ALL")
LB_TOP_SOURCE_IPS_SQL = _top10({"source_ip": "source_ip"})
LB_TOP_USER_AGENTS_SQL = _top10({"user_agent": "user_agent"})
LB_TOP_SHORT_AGENTS_SQL = _top10({"short_agent": "split_part(split_part(user_agent, ' ', 1), '(', 1)"})
LB_TOP_ROOT_URIS_SQL = _top10({"root_uri": _root(2)})
LB_TOP_SHORT_URIS_SQL = _top10({"short_uri": _root(3)})
LB_TOP_RAW_URIS_SQL = _top10({"raw_uri": "split_part(uri, '?', 1)"})
LB_TOP_IP_CODES_SQL = _top10({"source_ip": "source_ip", "lb_status": "lb_status", "backend_status": "backend_status"})
LB_TOP_SHORT_URI_CODES_SQL = _top10({"short_uri": _root(3), "lb_status": "lb_status",
                                     "backend_status": "backend_status"})
LB_TOP_DOMAIN_CODES_SQL = _top10({"domain": "domain", "lb_status": "lb_status", "backend_status": "backend_status"})
LB_OK_DOMAIN_URIS_SQL = _with_lb(
    f"SELECT domain, uri, CAST(count(*) AS BIGINT) AS nbrcalls FROM lb "
    f"WHERE {_HUMAN} AND backend_status = '200' GROUP BY ALL")
LB_DAY_IP_SQL = _with_lb(
    "SELECT year, month, day, source_ip, CAST(count(*) AS BIGINT) AS nbrcalls FROM lb GROUP BY ALL")
LB_BY_URI_SQL = _with_lb(
    "SELECT split_part(uri, '?', 1) AS raw_uri, CAST(count(*) AS BIGINT) AS nbrcalls FROM lb GROUP BY ALL")
LB_BY_AGENT_SQL = _with_lb(
    "SELECT split_part(user_agent, ' (', 1) AS agent_prefix, CAST(count(*) AS BIGINT) AS nbrcalls FROM lb GROUP BY ALL")
LB_HOURLY_AGENT_URI_SQL = _with_lb(
    f"SELECT year, month, day, hour, split_part(user_agent, ' (', 1) AS agent_prefix, "
    f"split_part(uri, '?', 1) AS raw_uri, CAST(count(*) AS BIGINT) AS nbrcalls FROM lb WHERE {_HUMAN} GROUP BY ALL")

_CDN_GROUPS = ", ".join(f"'g{i}'" for i in range(1, 7))

def cdn_parse_sql(source: str = "cdn_log_lines") -> str:
    """Parsed CDN rows of ``source`` (a table or a parenthesised query)."""
    return f"""
WITH m AS (
  SELECT file_name, line_no, regexp_extract(line, '{_q(CDN_LINE_GRAMMAR)}', [{_CDN_GROUPS}]) AS g
  FROM {source} WHERE regexp_matches(line, '{_q(CDN_LINE_GRAMMAR)}')
), t AS (
  SELECT *, regexp_full_match(g.g1, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z')
      AND try_strptime(substr(g.g1, 1, 19), '%Y-%m-%dT%H:%M:%S') IS NOT NULL AS ok_time
  FROM m
)
SELECT file_name, line_no,
  CASE WHEN ok_time THEN CAST(substr(g.g1, 1, 4) AS INTEGER) END AS year,
  CASE WHEN ok_time THEN CAST(substr(g.g1, 6, 2) AS INTEGER) END AS month,
  CASE WHEN ok_time THEN CAST(substr(g.g1, 9, 2) AS INTEGER) END AS day,
  CASE WHEN ok_time THEN CAST(substr(g.g1, 12, 2) AS INTEGER) END AS hour,
  coalesce(TRY_CAST(g.g5 AS BIGINT), 0) AS bytes,
  g.g2 AS hls_version, g.g3 AS bitrate, g.g4 AS status, g.g6 AS user_agent
FROM t
"""


CDN_PARSE_LINES_SQL = cdn_parse_sql()

CDN_REJECTED_LINES_SQL = f"""
WITH p AS ({CDN_PARSE_LINES_SQL}), k AS (SELECT DISTINCT file_name, line_no, year IS NULL AS no_time FROM p)
SELECT l.file_name, l.line_no, l.line,
  CASE WHEN NOT regexp_matches(l.line, '{_q(CDN_LINE_GRAMMAR)}') THEN 'grammar' ELSE 'timestamp' END AS reason
FROM cdn_log_lines l
WHERE NOT regexp_matches(l.line, '{_q(CDN_LINE_GRAMMAR)}')
   OR EXISTS (SELECT 1 FROM k WHERE k.file_name = l.file_name AND k.line_no = l.line_no AND k.no_time)
"""


def _with_cdn(body: str) -> str:
    return f"WITH cdn AS ({CDN_PARSE_LINES_SQL}), ok AS (SELECT * FROM cdn WHERE status = '200' AND {_HUMAN}) {body}"


_SUMS = "CAST(sum(bytes) AS BIGINT) AS total_bytes, CAST(count(*) AS BIGINT) AS nbrcalls"
_DATE = "CAST(year AS VARCHAR) || '-' || CAST(month AS VARCHAR) || '-' || CAST(day AS VARCHAR)"
CDN_PER_DAY_SQL = _with_cdn(f"SELECT {_DATE} AS date, {_SUMS} FROM ok GROUP BY year, month, day")
CDN_PER_DAY_AGENT_SQL = _with_cdn(
    f"SELECT {_DATE} AS date, user_agent, {_SUMS} FROM ok GROUP BY year, month, day, user_agent")
CDN_BYTES_BY_BITRATE_SQL = _with_cdn(f"SELECT bitrate, {_SUMS} FROM ok GROUP BY bitrate")
CDN_BYTES_BY_AGENT_SQL = _with_cdn(f"SELECT user_agent, {_SUMS} FROM ok GROUP BY user_agent")

# Streams ingest each (file_name, line_no) once: repeated deliveries add nothing.
LB_LOG_INGEST_STREAM_SQL = lb_parse_sql("(SELECT DISTINCT file_name, line_no, line FROM lb_log_lines)")
CDN_LOG_INGEST_STREAM_SQL = cdn_parse_sql("(SELECT DISTINCT file_name, line_no, line FROM cdn_log_lines)")

LB_DAILY_BACKFILL_SQL = f"""
SELECT *, make_date(year, month, day) AS logdate FROM ({LB_PARSE_LINES_SQL})
WHERE year IS NOT NULL AND make_date(year, month, day) BETWEEN DATE '2026-11-10' AND DATE '2026-11-20'
"""


def _section(number: int, keys: list[str], body: str, order: str, limit: str = "") -> str:
    padded = keys + ["CAST(NULL AS VARCHAR)"] * (3 - len(keys))
    cols = ", ".join(f"CAST({k} AS VARCHAR) AS key_{i + 1}" for i, k in enumerate(padded))
    return (f"SELECT {number} AS section, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, "
            f"{cols}, nbrcalls FROM (SELECT * FROM ({body}) ORDER BY {order} {limit})")


def _top_section(number: int, sql: str, keys: list[str]) -> str:
    order = "nbrcalls DESC, " + ", ".join(f"{k} ASC NULLS FIRST" for k in keys)
    return _section(number, keys, sql, order)


LB_REPORT_SQL = " UNION ALL ".join([
    _section(1, ["date"], f"SELECT *, string_split(date, '-') AS p FROM ({LB_REQUESTS_PER_DAY_SQL})",
             "CAST(p[1] AS INTEGER) ASC NULLS FIRST, CAST(p[2] AS INTEGER) ASC NULLS FIRST, "
             "CAST(p[3] AS INTEGER) ASC NULLS FIRST"),
    _top_section(2, LB_METHOD_SCHEME_SQL, ["method", "scheme"]),
    _top_section(3, LB_RESPONSE_CODES_SQL, ["lb_status", "backend_status"]),
    _top_section(4, LB_TOP_SOURCE_IPS_SQL, ["source_ip"]),
    _top_section(5, LB_TOP_USER_AGENTS_SQL, ["user_agent"]),
    _top_section(6, LB_TOP_SHORT_AGENTS_SQL, ["short_agent"]),
    _top_section(7, LB_TOP_ROOT_URIS_SQL, ["root_uri"]),
    _top_section(8, LB_TOP_SHORT_URIS_SQL, ["short_uri"]),
    _top_section(9, LB_TOP_RAW_URIS_SQL, ["raw_uri"]),
    _top_section(10, LB_TOP_IP_CODES_SQL, ["source_ip", "lb_status", "backend_status"]),
    _top_section(11, LB_TOP_SHORT_URI_CODES_SQL, ["short_uri", "lb_status", "backend_status"]),
    _top_section(12, LB_TOP_DOMAIN_CODES_SQL, ["domain", "lb_status", "backend_status"]),
    _top_section(13, LB_OK_DOMAIN_URIS_SQL, ["domain", "uri"]),
])


def _cdn_section(number: int, keys: list[str], body: str, order: str) -> str:
    padded = keys + ["CAST(NULL AS VARCHAR)"] * (2 - len(keys))
    cols = ", ".join(f"CAST({k} AS VARCHAR) AS key_{i + 1}" for i, k in enumerate(padded))
    return (f"SELECT {number} AS section, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, "
            f"{cols}, total_bytes, nbrcalls FROM (SELECT *, string_split(coalesce(date, ''), '-') AS p "
            f"FROM ({body}))" if "date" in keys else
            f"SELECT {number} AS section, CAST(row_number() OVER (ORDER BY {order}) AS INTEGER) AS position, "
            f"{cols}, total_bytes, nbrcalls FROM ({body})")


_YMD = ("TRY_CAST(p[1] AS INTEGER) ASC NULLS FIRST, TRY_CAST(p[2] AS INTEGER) ASC NULLS FIRST, "
        "TRY_CAST(p[3] AS INTEGER) ASC NULLS FIRST")
CDN_REPORT_SQL = " UNION ALL ".join([
    _cdn_section(1, ["date"], CDN_PER_DAY_SQL, _YMD),
    _cdn_section(2, ["date", "user_agent"], CDN_PER_DAY_AGENT_SQL,
                 _YMD + ", total_bytes ASC, user_agent ASC NULLS FIRST"),
    _cdn_section(3, ["bitrate"], CDN_BYTES_BY_BITRATE_SQL, "total_bytes DESC, bitrate ASC NULLS FIRST"),
    _cdn_section(4, ["user_agent"], CDN_BYTES_BY_AGENT_SQL, "total_bytes DESC, user_agent ASC NULLS FIRST"),
])

LB_FILE_DELIVERIES_SQL = """
SELECT file_name, CAST(count(*) AS BIGINT) AS lines, CAST(max(copies) AS BIGINT) AS deliveries
FROM (SELECT file_name, line_no, count(*) AS copies FROM lb_log_lines GROUP BY ALL) GROUP BY file_name
"""

CDN_FILE_DELIVERIES_SQL = LB_FILE_DELIVERIES_SQL.replace("lb_log_lines", "cdn_log_lines")
CAPTURE_FILE_DELIVERIES_SQL = LB_FILE_DELIVERIES_SQL.replace("lb_log_lines", "request_captures")
LB_REJECT_SUMMARY_SQL = f"""
SELECT file_name, reason, CAST(count(*) AS BIGINT) AS lines FROM ({LB_REJECTED_LINES_SQL}) GROUP BY ALL
"""


# Lines that came several times count once in the following jobs.
_ONCE = lb_parse_sql("(SELECT DISTINCT file_name, line_no, line FROM lb_log_lines)")

LB_ERROR_RATE_STREAM_SQL = f"""
SELECT make_timestamp(year, month, day, hour, 0, 0) AS hour, domain, count(*) AS requests,
  count(*) FILTER (WHERE TRY_CAST(lb_status AS INTEGER) BETWEEN 500 AND 599) AS lb_errors,
  count(*) FILTER (WHERE TRY_CAST(backend_status AS INTEGER) BETWEEN 500 AND 599) AS backend_errors
FROM ({_ONCE}) WHERE year IS NOT NULL GROUP BY ALL
"""

LB_CLIENT_SESSIONS_SQL = f"""
WITH requests AS (
  SELECT p.source_ip, p.user_agent, split_part(p.uri, '?', 1) AS page,
    CAST(replace(replace(split_part(l.line, ' ', 1), 'T', ' '), 'Z', '') AS TIMESTAMP) AS ts
  FROM ({_ONCE}) p JOIN (SELECT DISTINCT file_name, line_no, line FROM lb_log_lines) l USING (file_name, line_no)
  WHERE p.year IS NOT NULL AND {_HUMAN}
), gaps AS (
  SELECT *, coalesce(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS opens FROM requests
  WINDOW w AS (PARTITION BY source_ip, user_agent ORDER BY ts)
), visits AS (
  SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY source_ip, user_agent ORDER BY ts) AS visit FROM gaps
), edges AS (
  SELECT *, min(ts) OVER v AS started, max(ts) OVER v AS ended FROM visits WINDOW v AS (PARTITION BY source_ip, user_agent, visit)
)
SELECT source_ip, user_agent, started, ended, count(*) AS requests, min(page) FILTER (WHERE ts = started) AS entry_uri,
  min(page) FILTER (WHERE ts = ended) AS exit_uri
FROM edges GROUP BY source_ip, user_agent, visit, started, ended
"""
