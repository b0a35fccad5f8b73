"""Audit jobs agree with their expected-result SQL on whole tables."""

import pytest

from opslake.plans import audits as jobs
from opslake.plans import audits_sql as ref
from tests.oracle import assert_same_rows, duck

CASES = [
    ("export_status", ref.API_EXPORT_LOAD_SQL),
    ("live_instances", ref.LIVE_INSTANCES_SQL),
    ("normalize_clients", ref.NORMALIZE_CLIENTS_SQL),
    ("unmonitored_instances", ref.UNMONITORED_INSTANCES_SQL),
    ("instance_tag_cells", ref.INSTANCE_TAG_CELLS_SQL),
    ("open_security_groups", ref.OPEN_SECURITY_GROUPS_SQL),
    ("security_group_rules", ref.SECURITY_GROUP_RULES_SQL),
    ("access_key_owners", ref.ACCESS_KEY_OWNERS_SQL),
    ("resolve_team", ref.RESOLVE_TEAM_SQL),
    ("repos_with_topic", ref.REPOS_WITH_TOPIC_SQL),
    ("add_topic_plan", ref.ADD_TOPIC_PLAN_SQL),
    ("topic_grants", ref.TOPIC_GRANTS_SQL),
    ("missing_team_grants", ref.MISSING_TEAM_GRANTS_SQL),
    ("admin_downgrades", ref.ADMIN_DOWNGRADES_SQL),
    ("zone_records", ref.ZONE_RECORDS_SQL),
    ("dns_resource_name_collisions", ref.DNS_RESOURCE_NAME_COLLISIONS_SQL),
    ("verify_copy", ref.VERIFY_COPY_SQL),
]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, request, folder, name, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same_rows(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)
