"""Every access-log job agrees with its expected-result SQL on the whole sf0.01 tables and the odd tables."""

import pytest

from opslake.plans import access_logs as jobs
from opslake.plans import access_logs_sql as ref
from tests.oracle import assert_same_rows, duck

CASES = [
    ("lb_parse_lines", ref.LB_PARSE_LINES_SQL),
    ("lb_rejected_lines", ref.LB_REJECTED_LINES_SQL),
    ("lb_requests_per_day", ref.LB_REQUESTS_PER_DAY_SQL),
    ("lb_method_scheme", ref.LB_METHOD_SCHEME_SQL),
    ("lb_response_codes", ref.LB_RESPONSE_CODES_SQL),
    ("lb_top_source_ips", ref.LB_TOP_SOURCE_IPS_SQL),
    ("lb_top_user_agents", ref.LB_TOP_USER_AGENTS_SQL),
    ("lb_top_short_agents", ref.LB_TOP_SHORT_AGENTS_SQL),
    ("lb_top_root_uris", ref.LB_TOP_ROOT_URIS_SQL),
    ("lb_top_short_uris", ref.LB_TOP_SHORT_URIS_SQL),
    ("lb_top_raw_uris", ref.LB_TOP_RAW_URIS_SQL),
    ("lb_top_ip_codes", ref.LB_TOP_IP_CODES_SQL),
    ("lb_top_short_uri_codes", ref.LB_TOP_SHORT_URI_CODES_SQL),
    ("lb_top_domain_codes", ref.LB_TOP_DOMAIN_CODES_SQL),
    ("lb_ok_domain_uris", ref.LB_OK_DOMAIN_URIS_SQL),
    ("lb_day_ip", ref.LB_DAY_IP_SQL),
    ("lb_by_uri", ref.LB_BY_URI_SQL),
    ("lb_by_agent", ref.LB_BY_AGENT_SQL),
    ("lb_hourly_agent_uri", ref.LB_HOURLY_AGENT_URI_SQL),
    ("cdn_parse_lines", ref.CDN_PARSE_LINES_SQL),
    ("cdn_rejected_lines", ref.CDN_REJECTED_LINES_SQL),
    ("cdn_per_day", ref.CDN_PER_DAY_SQL),
    ("cdn_per_day_agent", ref.CDN_PER_DAY_AGENT_SQL),
    ("cdn_bytes_by_bitrate", ref.CDN_BYTES_BY_BITRATE_SQL),
    ("cdn_bytes_by_agent", ref.CDN_BYTES_BY_AGENT_SQL),
    ("lb_file_deliveries", ref.LB_FILE_DELIVERIES_SQL),
    ("cdn_file_deliveries", ref.CDN_FILE_DELIVERIES_SQL),
    ("capture_file_deliveries", ref.CAPTURE_FILE_DELIVERIES_SQL),
    ("lb_reject_summary", ref.LB_REJECT_SUMMARY_SQL),
    ("lb_client_sessions", ref.LB_CLIENT_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)
