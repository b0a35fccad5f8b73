"""Reconciliation and permission-audit jobs over ``api_exports`` and ``file_listing``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.operators import audits as ops
from opslake.sources.tables import read_table

# Parameters of the source-control audits: organisation, topic, teams and permission.
TOPIC_ORG = "acme-data"
TOPIC = "team-data"
TOPIC_TEAM = "data-eng"
TOPIC_PERMISSION = "push"
NEW_TOPIC = "owned-by-data-eng"
SANITIZE_ORG = "acme-platform"
REQUIRED_TEAM = "platform-eng"
ADMIN_TEAM = "Admins"


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported API documents."""
    return read_table(spark, data_dir, "api_exports").select("doc_id", "kind", "account", "fetched_at", "doc")


def export_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity and duplication status of every exported document."""
    return ops.export_status(exports(spark, data_dir))


def live_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Virtual machines in a live state, by their latest document."""
    return ops.live_instances(exports(spark, data_dir))


def normalize_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitoring clients keyed by zone and id, the last registration winning."""
    return ops.normalize_clients(exports(spark, data_dir))


def unmonitored_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live virtual machines without a monitoring client of the same zone and id, labelled by their tags."""
    return ops.unmonitored_instances(exports(spark, data_dir))


def instance_tag_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every instance tag as a wide-column cell."""
    return ops.instance_tag_cells(exports(spark, data_dir))


def open_security_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Firewall groups with an inbound rule open to every IPv4 address."""
    return ops.open_security_groups(exports(spark, data_dir))


def security_group_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every inbound rule of every open firewall group, open ones flagged."""
    return ops.security_group_rules(exports(spark, data_dir))


def access_key_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Owner of every access key among the listed users."""
    return ops.access_key_owners(exports(spark, data_dir))


def resolve_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic team's id; fails when the organisation has no such team."""
    team = ops.resolve_team(exports(spark, data_dir), TOPIC_ORG, TOPIC_TEAM)
    return ops.require_team(team, TOPIC_ORG, TOPIC_TEAM)


def repos_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private repositories of the organisation carrying the topic."""
    return ops.repos_with_topic(exports(spark, data_dir), TOPIC_ORG, TOPIC).select("org", "repo")


def add_topic_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """New topic lists for those repositories, the new topic added once."""
    return ops.add_topic_plan(exports(spark, data_dir), TOPIC_ORG, TOPIC, NEW_TOPIC)


def topic_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The team permission planned on every repository carrying the topic."""
    return ops.topic_grants(exports(spark, data_dir), TOPIC_ORG, TOPIC, TOPIC_TEAM, TOPIC_PERMISSION)


def missing_team_grants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Private repositories where the required team has no grant; fails when the team is unknown."""
    docs = exports(spark, data_dir)
    ops.require_team(ops.resolve_team(docs, SANITIZE_ORG, REQUIRED_TEAM), SANITIZE_ORG, REQUIRED_TEAM)
    return ops.missing_team_grants(docs, SANITIZE_ORG, REQUIRED_TEAM)


def admin_downgrades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Admin grants held by teams other than the admin team, planned down to push."""
    return ops.admin_downgrades(exports(spark, data_dir), SANITIZE_ORG, ADMIN_TEAM)


def zone_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat DNS record sets of the listed zones with resource names and quoted data."""
    return ops.zone_records(exports(spark, data_dir))


def dns_resource_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resource names shared by several record sets."""
    return ops.dns_resource_name_collisions(zone_records(spark, data_dir))


def verify_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source tree against its copy by checksum, per path."""
    return ops.verify_copy(read_table(spark, data_dir, "file_listing"))


def copy_repair_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to copy again, move into place or delete so that the copied tree equals its source."""
    return ops.copy_repair_plan(read_table(spark, data_dir, "file_listing"))
