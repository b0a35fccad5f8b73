"""Captured-request and timing jobs agree with their expected-result SQL on whole tables."""

import pytest

from opslake.plans import http_requests as jobs
from opslake.plans import http_requests_sql as ref
from tests.oracle import assert_same_rows, duck

CASES = [
    ("decode_requests", ref.DECODE_REQUESTS_SQL),
    ("rejected_captures", ref.REJECTED_CAPTURES_SQL),
    ("filter_requests", ref.FILTER_REQUESTS_SQL),
    ("select_headers", ref.SELECT_HEADERS_SQL),
    ("replay_plan", ref.REPLAY_PLAN_SQL),
    ("http_phase_timings", ref.HTTP_PHASE_TIMINGS_SQL),
    ("http_target_latency", ref.HTTP_TARGET_LATENCY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)
