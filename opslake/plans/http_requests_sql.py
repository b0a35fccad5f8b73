"""Expected-result SQL (DuckDB dialect) for the captured-request and call-timing jobs."""

from opslake.plans.http_requests import ALLOWED_HEADERS, REPLAY_MARKER, REPLAY_TARGET

_DECODED = """
WITH p AS (SELECT file_name, line_no, split_part(line, ' ', -1) AS payload FROM request_captures),
v AS (SELECT *, payload <> '' AND length(payload) % 4 = 0
                AND regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}') AS valid FROM p),
ok AS (SELECT file_name, line_no, CASE WHEN valid THEN decode(from_base64(payload)) END AS text FROM v
       WHERE valid),
l AS (SELECT *, list_transform(string_split(text, chr(10)),
        lambda x: CASE WHEN ends_with(x, chr(13)) THEN x[1:-2] ELSE x END) AS lines FROM ok),
b AS (SELECT *, lines[2:] AS rest FROM l),
c AS (SELECT *, CASE WHEN list_position(rest, '') IS NOT NULL THEN rest[1:list_position(rest, '') - 1]
                     ELSE rest END AS block FROM b),
e AS (SELECT *, list_transform(list_filter(block, lambda x: contains(x, ': ')),
        lambda x: struct_pack(k := split_part(x, ': ', 1), v := x[strpos(x, ': ') + 2:])) AS pairs FROM c)
SELECT file_name, line_no, text,
  CASE WHEN starts_with(lines[1], 'GET ') THEN replace(coalesce(string_split(lines[1], ' ')[2], ''), '/?', '?')
       ELSE '' END AS uri,
  map_from_entries(list_filter(pairs, lambda x, i: NOT list_contains(list_transform(pairs[i + 1:], lambda y: y.k), x.k)))
    AS headers
FROM e
"""

DECODE_REQUESTS_SQL = f"SELECT file_name, line_no, uri, headers FROM ({_DECODED})"

REJECTED_CAPTURES_SQL = """
WITH p AS (SELECT file_name, line_no, line, split_part(line, ' ', -1) AS payload FROM request_captures)
SELECT file_name, line_no, line,
  CASE WHEN payload = '' THEN 'empty' WHEN length(payload) % 4 <> 0 THEN 'length'
       WHEN NOT regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}') THEN 'base64' END AS reason
FROM p WHERE payload = '' OR length(payload) % 4 <> 0 OR NOT regexp_full_match(payload, '[A-Za-z0-9+/]*={0,2}')
"""

FILTER_REQUESTS_SQL = (f"SELECT file_name, line_no, uri, headers FROM ({_DECODED}) "
                       f"WHERE contains(text, '{REPLAY_MARKER}')")

_ALLOWED = ", ".join(f"'{h}'" for h in ALLOWED_HEADERS)
SELECT_HEADERS_SQL = f"""
SELECT file_name, line_no, uri,
  map_from_entries(list_filter(map_entries(headers), lambda e: list_contains([{_ALLOWED}], e.key))) AS headers
FROM ({_DECODED})
"""

REPLAY_PLAN_SQL = f"""
SELECT file_name, line_no, 'GET' AS method, 'http://{REPLAY_TARGET}' || uri AS url, headers
FROM ({_DECODED}) WHERE uri <> ''
"""


def _span(a: str, b: str) -> str:
    return f"coalesce(CAST(trunc((epoch_us({b}) - epoch_us({a})) / 1000.0) AS BIGINT), 0)"


def _after(b: str) -> str:
    return f"CAST(trunc((epoch_us({b}) - epoch_us(coalesce(dns_start, connect_start))) / 1000.0) AS BIGINT)"


HTTP_PHASE_TIMINGS_SQL = f"""
SELECT call_id, {_span('dns_start', 'dns_done')} AS dns_ms, dns_shared,
  {_span('dns_start', 'dns_done')} AS time_namelookup, {_span('connect_start', 'connect_done')} AS connect_ms,
  {_after('connect_done')} AS time_connect, {_span('tls_start', 'tls_done')} AS tls_ms,
  {_after('headers_sent')} AS headers_sent_after, {_after('request_sent')} AS request_sent_after,
  {_after('request_sent')} AS time_pretransfer, {_after('first_byte')} AS first_byte_after,
  {_after('first_byte')} AS time_starttransfer, {_after('returned')} AS time_total, num_connects
FROM (SELECT DISTINCT ON (call_id) * FROM call_traces)
"""

# The capture stream decodes each (file_name, line_no) once: repeated deliveries add nothing.
REQUEST_CAPTURE_INGEST_STREAM_SQL = DECODE_REQUESTS_SQL.replace(
    "FROM request_captures", "FROM (SELECT DISTINCT file_name, line_no, line FROM request_captures)")

HTTP_TARGET_LATENCY_SQL = f"""
WITH t AS ({HTTP_PHASE_TIMINGS_SQL}), c AS (SELECT DISTINCT ON (call_id) call_id, target FROM call_traces)
SELECT target, CAST(count(*) AS BIGINT) AS calls, min(time_total) AS min_total_ms,
  quantile_cont(time_total, 0.5) AS median_total_ms, max(time_total) AS max_total_ms
FROM t JOIN c USING (call_id) GROUP BY target
"""
