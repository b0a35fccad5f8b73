"""Expected-result SQL (DuckDB dialect) for the audit jobs over exported API documents."""

from opslake.plans.audits import (ADMIN_TEAM, NEW_TOPIC, REQUIRED_TEAM, SANITIZE_ORG, TOPIC, TOPIC_ORG,
                                  TOPIC_PERMISSION, TOPIC_TEAM)

_OK = "json_valid(doc) AND starts_with(ltrim(doc), chr(123))"


def _latest(kind: str, cols: str, identity: str) -> str:
    valid = f"(SELECT doc_id, account, CASE WHEN {_OK} THEN doc END AS doc FROM api_exports WHERE kind = '{kind}')"
    return (f"(SELECT * FROM (SELECT doc_id, account, {cols} FROM {valid} WHERE doc IS NOT NULL) "
            f"QUALIFY row_number() OVER (PARTITION BY {identity} ORDER BY doc_id DESC) = 1)")


_INSTANCES = _latest(
    "instance", "doc->>'$.InstanceId' AS instance_id, doc->>'$.Placement.AvailabilityZone' AS zone, "
    "doc->>'$.State.Name' AS state, "
    "from_json(json_extract(doc, '$.Tags'), '[{\"Key\":\"VARCHAR\",\"Value\":\"VARCHAR\"}]') AS tags",
    "instance_id")
_CLIENTS = """(SELECT zone, client_id, arg_max(name, doc_id) AS name, arg_max_null(account_id, doc_id) AS account_id
FROM (SELECT doc_id, coalesce(doc->>'$.zone', 'unknown') AS zone,
             coalesce(doc->>'$.instance_id', doc->>'$.name') AS client_id, doc->>'$.name' AS name,
             doc->>'$.aws_account_id' AS account_id
      FROM api_exports WHERE kind = 'monitor_client' AND json_valid(doc) AND starts_with(ltrim(doc), chr(123)))
GROUP BY zone, client_id)"""

API_EXPORT_LOAD_SQL = f"""
SELECT doc_id, kind,
  CASE WHEN NOT ({_OK}) THEN 'invalid'
       WHEN EXISTS (SELECT 1 FROM api_exports b WHERE b.kind = a.kind AND b.doc = a.doc AND b.doc_id < a.doc_id)
         THEN 'duplicate' ELSE 'loaded' END AS status
FROM api_exports a
"""

LIVE_INSTANCES_SQL = f"""
SELECT instance_id, zone, state FROM {_INSTANCES} WHERE state IN ('pending', 'running', 'stopping', 'stopped')
"""

NORMALIZE_CLIENTS_SQL = f"SELECT * FROM {_CLIENTS}"

_TAGMAP = """(SELECT instance_id, zone, state, map_from_entries(list_transform(
    list_filter(ok, lambda t, i: NOT list_contains(list_transform(ok[i + 1:], lambda o: o.Key), t.Key)),
    lambda t: struct_pack(k := t.Key, v := t.Value))) AS m
  FROM (SELECT *, list_filter(coalesce(tags, []), lambda t: t.Key IS NOT NULL AND t.Value IS NOT NULL) AS ok
        FROM """ + _INSTANCES + "))"

UNMONITORED_INSTANCES_SQL = f"""
SELECT instance_id, zone,
  coalesce(CASE WHEN map_contains(m, 'hostname') THEN 'hostname: ' || m['hostname'] || ' (' || instance_id || ')' END,
           CASE WHEN map_contains(m, 'Name') THEN 'Name: ' || m['Name'] || ' (' || instance_id || ')' END,
           CASE WHEN map_contains(m, 'cluster') THEN 'cluster: ' || m['cluster'] || ' (' || instance_id || ')' END,
           'Instance ' || instance_id) AS label
FROM {_TAGMAP} i
WHERE state IN ('pending', 'running', 'stopping', 'stopped')
  AND NOT EXISTS (SELECT 1 FROM {_CLIENTS} c WHERE c.zone = i.zone AND c.client_id = i.instance_id)
"""

INSTANCE_TAG_CELLS_SQL = f"""
SELECT instance_id AS row_key, 'tags' AS family, e.key AS qualifier, e.value AS value
FROM (SELECT instance_id, unnest(map_entries(m)) AS e FROM {_TAGMAP})
"""

_GROUPS = _latest(
    "security_group", "doc->>'$.GroupId' AS group_id, doc->>'$.GroupName' AS group_name, doc->>'$.VpcId' AS vpc_id, "
    "from_json(json_extract(doc, '$.IpPermissions'), '[{\"IpProtocol\":\"VARCHAR\",\"ToPort\":\"BIGINT\","
    "\"IpRanges\":[{\"CidrIp\":\"VARCHAR\"}],\"Ipv6Ranges\":[{\"CidrIpv6\":\"VARCHAR\"}]}]') AS rules",
    "group_id")
_OPEN = ("list_bool_or(list_transform(coalesce(rules, []), lambda r: "
         "list_contains(list_transform(coalesce(r.IpRanges, []), lambda x: x.CidrIp), '0.0.0.0/0')))")

OPEN_SECURITY_GROUPS_SQL = f"SELECT group_id, group_name, vpc_id FROM {_GROUPS} WHERE coalesce({_OPEN}, false)"

SECURITY_GROUP_RULES_SQL = f"""
SELECT group_id, CAST(n AS INTEGER) AS rule_no, r.IpProtocol AS protocol, CAST(r.ToPort AS INTEGER) AS to_port,
  list_transform(coalesce(r.IpRanges, []), lambda x: x.CidrIp) AS ipv4,
  list_transform(coalesce(r.Ipv6Ranges, []), lambda x: x.CidrIpv6) AS ipv6,
  list_contains(list_transform(coalesce(r.IpRanges, []), lambda x: x.CidrIp), '0.0.0.0/0') AS is_open
FROM (SELECT group_id, unnest(rules) AS r, unnest(range(1, len(rules) + 1)) AS n
      FROM {_GROUPS} WHERE coalesce({_OPEN}, false))
"""

ACCESS_KEY_OWNERS_SQL = f"""
SELECT key_id, user_name, status, account
FROM {_latest('access_key', "doc->>'$.AccessKeyId' AS key_id, doc->>'$.UserName' AS user_name, doc->>'$.Status' AS status", 'key_id')} k
WHERE EXISTS (SELECT 1 FROM api_exports u WHERE u.kind = 'user' AND json_valid(u.doc) AND starts_with(ltrim(u.doc), chr(123))
              AND u.account = k.account AND u.doc->>'$.UserName' = k.user_name)
"""

_REPOS = _latest("repo", "doc->>'$.owner.login' AS org, doc->>'$.name' AS repo, "
                 "CAST(json_extract(doc, '$.private') AS BOOLEAN) AS private, "
                 "CAST(json_extract(doc, '$.topics') AS VARCHAR[]) AS topics", "org, repo")
_TEAMS = _latest("team", "doc->>'$.org' AS org, doc->>'$.name' AS team, CAST(doc->>'$.id' AS BIGINT) AS team_id",
                 "team_id")
_GRANTS = _latest("repo_team", "doc->>'$.org' AS org, doc->>'$.repo' AS repo, "
                  "CAST(doc->>'$.team_id' AS BIGINT) AS team_id, doc->>'$.permission' AS permission",
                  "org, repo, team_id")

RESOLVE_TEAM_SQL = f"SELECT org, team, team_id FROM {_TEAMS} WHERE org = '{TOPIC_ORG}' AND team = '{TOPIC_TEAM}'"

REPOS_WITH_TOPIC_SQL = f"""
SELECT org, repo FROM {_REPOS} WHERE org = '{TOPIC_ORG}' AND private AND list_contains(topics, '{TOPIC}')
"""

ADD_TOPIC_PLAN_SQL = f"""
SELECT org, repo, CASE WHEN list_contains(u, '{NEW_TOPIC}') THEN u ELSE list_append(u, '{NEW_TOPIC}') END AS topics
FROM (SELECT org, repo, list_filter(topics, lambda t, i: NOT list_contains(topics[1:i - 1], t)) AS u
      FROM {_REPOS} WHERE org = '{TOPIC_ORG}' AND private AND list_contains(topics, '{TOPIC}'))
"""

TOPIC_GRANTS_SQL = f"""
SELECT r.org, r.repo, t.team_id, '{TOPIC_PERMISSION}' AS permission
FROM {_REPOS} r JOIN {_TEAMS} t ON t.org = r.org AND t.team = '{TOPIC_TEAM}'
WHERE r.org = '{TOPIC_ORG}' AND r.private AND list_contains(r.topics, '{TOPIC}')
"""

MISSING_TEAM_GRANTS_SQL = f"""
SELECT r.org, r.repo, t.team_id, 'push' AS permission
FROM {_REPOS} r JOIN {_TEAMS} t ON t.org = r.org AND t.team = '{REQUIRED_TEAM}'
WHERE r.org = '{SANITIZE_ORG}' AND r.private
  AND NOT EXISTS (SELECT 1 FROM {_GRANTS} g WHERE g.org = r.org AND g.repo = r.repo AND g.team_id = t.team_id)
"""

ADMIN_DOWNGRADES_SQL = f"""
SELECT g.org, g.repo, g.team_id, 'push' AS permission
FROM {_GRANTS} g LEFT JOIN {_TEAMS} t ON t.team_id = g.team_id
WHERE g.permission = 'admin' AND (t.team IS NULL OR t.team <> '{ADMIN_TEAM}')
  AND EXISTS (SELECT 1 FROM {_REPOS} r WHERE r.org = g.org AND r.repo = g.repo AND r.private AND r.org = '{SANITIZE_ORG}')
"""

REPO_PERMISSION_SANITIZE_SQL = f"""
SELECT *, 'grant' AS action FROM ({MISSING_TEAM_GRANTS_SQL})
UNION ALL SELECT *, 'downgrade' FROM ({ADMIN_DOWNGRADES_SQL})
"""

ZONE_RECORDS_SQL = """
WITH z AS (SELECT DISTINCT doc->>'$.properties.name' AS zone FROM api_exports
           WHERE kind = 'zone' AND json_valid(doc) AND starts_with(ltrim(doc), chr(123))),
s AS (SELECT * FROM (SELECT doc_id, doc->>'$.zone' AS zone, doc->>'$.ownerName' AS owner_name,
                            split_part(doc->>'$.rrtype', ' ', 1) AS rrtype, CAST(doc->>'$.ttl' AS BIGINT) AS ttl,
                            CAST(json_extract(doc, '$.rdata') AS VARCHAR[]) AS rdata
                     FROM api_exports WHERE kind = 'rrset' AND json_valid(doc) AND starts_with(ltrim(doc), chr(123)))
      QUALIFY row_number() OVER (PARTITION BY zone, owner_name, rrtype ORDER BY doc_id DESC) = 1)
SELECT zone, owner_name, rrtype, ttl,
  array_to_string(list_transform(coalesce(rdata, []), lambda x: '"' || replace(x, '"', '\\"') || '"'), ', ') AS rdata,
  translate(owner_name || zone, '.*', '__') || rrtype AS resource_name
FROM s WHERE zone IN (SELECT zone FROM z)
"""

DNS_RESOURCE_NAME_COLLISIONS_SQL = f"""
SELECT resource_name, CAST(count(*) AS BIGINT) AS record_sets FROM ({ZONE_RECORDS_SQL}) GROUP BY ALL HAVING count(*) > 1
"""

VERIFY_COPY_SQL = """
WITH f AS (SELECT DISTINCT ON (cluster, path) cluster, path, checksum FROM file_listing),
s AS (SELECT path, checksum FROM f WHERE cluster = 'src'), d AS (SELECT path, checksum FROM f WHERE cluster = 'dst')
SELECT coalesce(s.path, d.path) AS path,
  CASE WHEN s.path IS NULL THEN 'extra' WHEN d.path IS NULL THEN 'missing'
       WHEN s.checksum IS NOT DISTINCT FROM d.checksum THEN 'match' ELSE 'differs' END AS status,
  s.checksum AS src_checksum, d.checksum AS dst_checksum
FROM s FULL OUTER JOIN d ON s.path = d.path
"""
