"""Inventory reconciliation and permission audits over exported API documents.

Remote changes are planned, not made: each audit returns rows saying what
should change.  Documents are reduced to their latest version per identity
with map-side combined ``max_by``; the joins are equi-joins on identities,
and small lookups (one team, a list of zones) are joined on their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.functions import audits as AU
from opslake.operators.joins import broadcast_if_small
from opslake.operators.ranking import with_position
from opslake.sources.api_exports import current_documents, parsed_json

LIVE_STATES = ["pending", "running", "stopping", "stopped"]
OPEN_CIDR = "0.0.0.0/0"
UNKNOWN_ZONE = "unknown"


class UnknownTeamError(LookupError):
    """The named team does not exist in the organisation."""


# ---------------------------------------------------------------------------
# Export loading.


def export_status(exports: DataFrame) -> DataFrame:
    """Per document: ``invalid`` (not one complete JSON object), ``duplicate`` (a lower
    doc_id of the same kind has exactly the same text) or ``loaded``."""
    # Documents are compared by their SHA-256, so only fixed-size digests are shuffled,
    # never the document text.  The first of each group is found by its own id, which is
    # unique, so a document exported many times never meets in one task.
    staged = exports.select("doc_id", "kind", F.sha2(F.col("doc"), 256).alias("_digest"),
                            parsed_json(F.col("doc")).isNotNull().alias("_ok"))
    firsts = staged.where("_ok").groupBy("kind", "_digest").agg(F.min("doc_id").alias("doc_id")).select(
        "doc_id", F.lit(True).alias("_first"))
    joined = staged.join(firsts, "doc_id", "left")
    status = (F.when(~F.col("_ok"), F.lit("invalid"))
              .when(F.col("_first").isNull(), F.lit("duplicate")).otherwise(F.lit("loaded")))
    return joined.select("doc_id", "kind", status.alias("status"))


def text_digests(exports: DataFrame) -> DataFrame:
    """doc_id, kind and the SHA-256 of each document's text."""
    return exports.select("doc_id", "kind", F.sha2(F.col("doc"), 256).alias("digest"))


def repeated_documents(digests: DataFrame) -> DataFrame:
    """Ids of documents whose kind and text a lower doc_id has already.

    The first of each group is found by its own id, so a document exported many
    times never meets in one task.
    """
    firsts = digests.groupBy("kind", "digest").agg(F.min("doc_id").alias("doc_id"))
    return digests.join(firsts, "doc_id", "left_anti").select("doc_id")


# ---------------------------------------------------------------------------
# Virtual machines and monitoring clients.


def instances(exports: DataFrame) -> DataFrame:
    return current_documents(exports, "instance")


def live_instances(exports: DataFrame) -> DataFrame:
    return instances(exports).where(F.col("state").isin(LIVE_STATES)).select("instance_id", "zone", "state")


def normalize_clients(exports: DataFrame) -> DataFrame:
    """Clients keyed by (zone, client_id): zone defaults to ``unknown``, the id is the
    instance id or else the name, and the latest registration wins."""
    docs = current_documents(exports, "monitor_client").select(
        "doc_id", F.coalesce(F.col("zone"), F.lit(UNKNOWN_ZONE)).alias("zone"),
        F.coalesce(F.col("instance_id"), F.col("name")).alias("client_id"), "name", "account_id")
    latest = docs.groupBy("zone", "client_id").agg(
        F.max_by(F.struct("name", "account_id"), F.col("doc_id")).alias("_c"))
    return latest.select("zone", "client_id", F.col("_c.name").alias("name"),
                         F.col("_c.account_id").alias("account_id"))


def unmonitored_instances(exports: DataFrame) -> DataFrame:
    """Live instances with no client of the same zone and id, labelled by their tags."""
    live = instances(exports).where(F.col("state").isin(LIVE_STATES))
    clients = normalize_clients(exports).select("zone", F.col("client_id").alias("instance_id"))
    missing = live.join(clients, ["zone", "instance_id"], "left_anti")
    return missing.select("instance_id", "zone",
                          AU.instance_label(AU.tags_to_map(F.col("tags")), F.col("instance_id")).alias("label"))


def instance_tag_cells(exports: DataFrame) -> DataFrame:
    """Each instance tag as a wide-column cell in family ``tags``."""
    return instances(exports).select(F.col("instance_id").alias("row_key"),
                                     F.explode(AU.tags_to_map(F.col("tags"))).alias("qualifier", "value")).select(
        "row_key", F.lit("tags").alias("family"), "qualifier", "value")


# ---------------------------------------------------------------------------
# Firewall groups and access keys.


def _ipv4(rule):
    return F.transform(F.coalesce(rule["IpRanges"], F.array().cast("array<struct<CidrIp:string>>")),
                       lambda r: r["CidrIp"])


def _is_open(rule, cidr: str):
    return F.coalesce(F.array_contains(_ipv4(rule), cidr), F.lit(False))  # a range may lack its address


def open_security_groups(exports: DataFrame, cidr: str = OPEN_CIDR) -> DataFrame:
    groups = current_documents(exports, "security_group")
    return groups.where(F.exists(F.coalesce(F.col("rules"), F.array()), lambda r: _is_open(r, cidr))).select(
        "group_id", "group_name", "vpc_id")


def security_group_rules(exports: DataFrame, cidr: str = OPEN_CIDR) -> DataFrame:
    """Every inbound rule of every open group (all rules listed), flagging the open ones."""
    groups = current_documents(exports, "security_group")
    open_groups = groups.where(F.exists(F.coalesce(F.col("rules"), F.array()), lambda r: _is_open(r, cidr)))
    rules = open_groups.select("group_id", F.posexplode("rules").alias("_pos", "rule"))
    ipv6_empty = F.array().cast("array<struct<CidrIpv6:string>>")
    return rules.select(
        "group_id", (F.col("_pos") + 1).cast("int").alias("rule_no"),
        F.col("rule.IpProtocol").alias("protocol"), F.col("rule.ToPort").try_cast("int").alias("to_port"),
        _ipv4(F.col("rule")).alias("ipv4"),
        F.transform(F.coalesce(F.col("rule.Ipv6Ranges"), ipv6_empty), lambda r: r["CidrIpv6"]).alias("ipv6"),
        _is_open(F.col("rule"), cidr).alias("is_open"))


def access_key_owners(exports: DataFrame, key_id: str | None = None) -> DataFrame:
    """Owner of every access key (or of ``key_id`` only) among the listed users of the same account."""
    keys = current_documents(exports, "access_key")
    if key_id is not None:
        keys = keys.where(F.col("key_id") == F.lit(key_id))
    users = current_documents(exports, "user").select("account", "user_name")
    return keys.join(users, ["account", "user_name"], "left_semi").select("key_id", "user_name", "status", "account")


# ---------------------------------------------------------------------------
# Source-control permissions.


def _repos(exports: DataFrame) -> DataFrame:
    return current_documents(exports, "repo")


def _teams(exports: DataFrame) -> DataFrame:
    return current_documents(exports, "team")


def private_repos(exports: DataFrame, org: str) -> DataFrame:
    return _repos(exports).where((F.col("org") == F.lit(org)) & F.coalesce(F.col("private"), F.lit(False)))


def resolve_team(exports: DataFrame, org: str, team: str) -> DataFrame:
    """The team's id within its organisation (exact names)."""
    return _teams(exports).where((F.col("org") == F.lit(org)) & (F.col("team") == F.lit(team))).select(
        "org", "team", "team_id")


def require_team(team: DataFrame, org: str, name: str) -> DataFrame:
    """Fail when the lookup found no team; the lookup is one tiny filtered row set."""
    if team.limit(1).count() == 0:
        raise UnknownTeamError(f"team {name!r} not found in organisation {org!r}")
    return team


def repos_with_topic(exports: DataFrame, org: str, topic: str) -> DataFrame:
    """Private repositories of ``org`` whose topics contain ``topic`` exactly."""
    return private_repos(exports, org).where(F.array_contains(F.col("topics"), topic)).select("org", "repo", "topics")


def add_topic_plan(exports: DataFrame, org: str, topic: str, new_topic: str) -> DataFrame:
    """New topic lists: repeats removed (first kept), ``new_topic`` appended once."""
    unique = F.array_distinct(F.coalesce(F.col("topics"), F.array().cast("array<string>")))
    topics = F.when(F.array_contains(unique, new_topic), unique).otherwise(
        F.concat(unique, F.array(F.lit(new_topic))))
    return repos_with_topic(exports, org, topic).select("org", "repo", topics.alias("topics"))


def topic_grants(exports: DataFrame, org: str, topic: str, team: str, permission: str) -> DataFrame:
    """The permission for the team on every repository carrying the topic; fails when the team is unknown."""
    # The team lookup is one (org, name): broadcast once counted, so the repositories of
    # one organisation never meet in a single task.
    found = require_team(resolve_team(exports, org, team), org, team)
    team_row = broadcast_if_small(found.select("org", "team_id"))
    return repos_with_topic(exports, org, topic).join(team_row, "org").select(
        "org", "repo", "team_id", F.lit(permission).alias("permission"))


def missing_team_grants(exports: DataFrame, org: str, team: str, permission: str = "push") -> DataFrame:
    """Private repositories where the team has no grant at all; an existing grant is left alone."""
    found = require_team(resolve_team(exports, org, team), org, team)
    team_row = broadcast_if_small(found.select("org", "team_id"))
    grants = current_documents(exports, "repo_team").select("org", "repo", "team_id")
    candidates = private_repos(exports, org).select("org", "repo").join(team_row, "org")
    return candidates.join(grants, ["org", "repo", "team_id"], "left_anti").select(
        "org", "repo", "team_id", F.lit(permission).alias("permission"))


def admin_downgrades(exports: DataFrame, org: str, admin_team: str, permission: str = "push") -> DataFrame:
    """Admin grants on private repositories held by any team other than ``admin_team``."""
    grants = current_documents(exports, "repo_team").where(F.col("permission") == F.lit("admin"))
    if not admin_team:
        return grants.limit(0).select("org", "repo", "team_id", F.lit(permission).alias("permission"))
    on_private = grants.join(private_repos(exports, org).select("org", "repo"), ["org", "repo"], "left_semi")
    # A few teams hold most grants: broadcast the (counted) team names so their
    # grants are not gathered by team id.
    names = broadcast_if_small(_teams(exports).select("team_id", F.col("team").alias("_team_name")))
    named = on_private.join(names, "team_id", "left")
    others = named.where(F.col("_team_name").isNull() | (F.col("_team_name") != F.lit(admin_team)))
    return others.select("org", "repo", "team_id", F.lit(permission).alias("permission"))


def permission_sanitize_plan(exports: DataFrame, org: str, required_team: str, admin_team: str) -> DataFrame:
    grants = missing_team_grants(exports, org, required_team).withColumn("action", F.lit("grant"))
    downgrades = admin_downgrades(exports, org, admin_team).withColumn("action", F.lit("downgrade"))
    return grants.unionByName(downgrades)


# ---------------------------------------------------------------------------
# DNS.


def zone_records(exports: DataFrame) -> DataFrame:
    """Flat record sets of every listed zone with resource name and quoted data."""
    zones = broadcast_if_small(current_documents(exports, "zone").select("zone").distinct())
    sets = current_documents(exports, "rrset").withColumn("rrtype", AU.dns_type(F.col("rrtype")))
    latest = sets.groupBy("zone", "owner_name", "rrtype").agg(
        F.max_by(F.struct("ttl", "rdata"), F.col("doc_id")).alias("_s"))
    listed = latest.join(zones, "zone", "left_semi")
    return listed.select(
        "zone", "owner_name", "rrtype", F.col("_s.ttl").alias("ttl"),
        AU.quoted_list(F.coalesce(F.col("_s.rdata"), F.array().cast("array<string>"))).alias("rdata"),
        AU.resource_name(F.col("owner_name"), F.col("zone"), F.col("rrtype")).alias("resource_name"))


def dns_resource_name_collisions(records: DataFrame) -> DataFrame:
    return records.groupBy("resource_name").agg(F.count(F.lit(1)).alias("record_sets")).where(
        F.col("record_sets") > 1)


# ---------------------------------------------------------------------------
# File trees.


def _compared(listing: DataFrame, source: str, copy: str) -> DataFrame:
    """Both sides of every path in one row: status, both checksums and the source's size."""
    of = lambda cluster, column: F.max(F.when(F.col("cluster") == cluster, F.col(column)))
    both = listing.where(F.col("cluster").isin(source, copy)).groupBy("path").agg(
        F.max((F.col("cluster") == source)).alias("_s"), F.max((F.col("cluster") == copy)).alias("_d"),
        of(source, "checksum").alias("src_checksum"), of(copy, "checksum").alias("dst_checksum"), of(source, "size").alias("size"))
    status = (F.when(~F.col("_s"), F.lit("extra")).when(~F.col("_d"), F.lit("missing"))
              .when(F.col("src_checksum").eqNullSafe(F.col("dst_checksum")), F.lit("match"))
              .otherwise(F.lit("differs")))
    return both.select("path", status.alias("status"), "src_checksum", "dst_checksum", "size")


def verify_copy(listing: DataFrame, source: str = "src", copy: str = "dst") -> DataFrame:
    """Per path on either side: ``match``, ``differs``, ``missing`` (source only) or ``extra`` (copy only)."""
    return _compared(listing.withColumn("size", F.lit(0)), source, copy).drop("size")


def copy_repair_plan(listing: DataFrame, source: str = "src", copy: str = "dst") -> DataFrame:
    """One action per path that turns the copy into the source: ``move``, ``copy`` or ``delete``.

    Content that lies at a wrong path of the copy is moved instead of transferred:
    among paths of equal checksum, the first wanted one takes the first spare one,
    and so on.  All paths are numbered in one distributed sort, and a path's place
    among those of its checksum is its distance from the first of them, as very
    many files may share a checksum, such as that of empty files.
    """
    wrong = _compared(listing, source, copy).where("status <> 'match'")
    spare = F.col("status") == "extra"
    sides = wrong.select("path", spare.alias("spare"), F.when(spare, F.col("dst_checksum")).otherwise(F.col("src_checksum")).alias("checksum"),
                         F.when(spare, 0).otherwise(F.col("size")).alias("size"))
    side = ["checksum", "spare"]
    numbered = with_position(sides.where("checksum is not null"), [F.col(c) for c in (*side, "path")], "number")
    first = numbered.groupBy(*side).agg(F.min("number").alias("first"))
    placed = numbered.join(first, side).select(*sides.columns, (F.col("number") - F.col("first")).alias("place")).unionAll(
        sides.where("checksum is null").withColumn("place", F.lit(None).cast("bigint")))
    wanted, spares = placed.where(~F.col("spare")), placed.where("spare").select(F.col("path").alias("from_path"), "checksum", "place")
    paired = wanted.join(spares, ["checksum", "place"], "full_outer")
    action = F.when(F.col("path").isNull(), "delete").when(F.col("from_path").isNull(), "copy").otherwise("move")
    return paired.select(F.coalesce("path", "from_path").alias("path"), action.alias("action"),
                         F.when(action == "move", F.col("from_path")).alias("from_path"),
                         F.when(action == "copy", F.col("size")).otherwise(0).cast("bigint").alias("bytes"))
