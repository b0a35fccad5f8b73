"""Exported API documents: validity, and typed per-kind views of the JSON.

Each document is parsed once into a VARIANT; typed columns are then pulled
out with ``try_variant_get`` by a fixed schema per kind, so nothing is inferred
and a field of an unexpected type reads as NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opslake.operators.ranking import latest_by_key

# Fixed schema per document kind: output column -> (JSON path, Spark type).
KIND_FIELDS: dict[str, dict[str, tuple[str, str]]] = {
    "instance": {
        "instance_id": ("$.InstanceId", "string"),
        "zone": ("$.Placement.AvailabilityZone", "string"),
        "state": ("$.State.Name", "string"),
        "tags": ("$.Tags", "array<struct<Key:string,Value:string>>"),
    },
    "monitor_client": {
        "name": ("$.name", "string"),
        "zone": ("$.zone", "string"),
        "instance_id": ("$.instance_id", "string"),
        "account_id": ("$.aws_account_id", "string"),
    },
    "security_group": {
        "group_id": ("$.GroupId", "string"),
        "group_name": ("$.GroupName", "string"),
        "vpc_id": ("$.VpcId", "string"),
        "rules": ("$.IpPermissions",
                  "array<struct<IpProtocol:string,FromPort:bigint,ToPort:bigint,"
                  "IpRanges:array<struct<CidrIp:string>>,Ipv6Ranges:array<struct<CidrIpv6:string>>>>"),
    },
    "user": {
        "user_name": ("$.UserName", "string"),
        "user_id": ("$.UserId", "string"),
        "create_date": ("$.CreateDate", "string"),
    },
    "access_key": {
        "user_name": ("$.UserName", "string"),
        "key_id": ("$.AccessKeyId", "string"),
        "status": ("$.Status", "string"),
    },
    "repo": {
        "org": ("$.owner.login", "string"),
        "repo": ("$.name", "string"),
        "private": ("$.private", "boolean"),
        "visibility": ("$.visibility", "string"),
        "topics": ("$.topics", "array<string>"),
    },
    "team": {
        "org": ("$.org", "string"),
        "team": ("$.name", "string"),
        "slug": ("$.slug", "string"),
        "team_id": ("$.id", "bigint"),
    },
    "repo_team": {
        "org": ("$.org", "string"),
        "repo": ("$.repo", "string"),
        "team_id": ("$.team_id", "bigint"),
        "permission": ("$.permission", "string"),
    },
    "zone": {
        "zone": ("$.properties.name", "string"),
    },
    "rrset": {
        "zone": ("$.zone", "string"),
        "owner_name": ("$.ownerName", "string"),
        "rrtype": ("$.rrtype", "string"),
        "ttl": ("$.ttl", "bigint"),
        "rdata": ("$.rdata", "array<string>"),
    },
}

# Identity of each kind: among documents with equal identity the highest doc_id counts.
KIND_IDENTITY: dict[str, list[str]] = {
    "instance": ["instance_id"],
    "security_group": ["group_id"],
    "access_key": ["key_id"],
    "repo": ["org", "repo"],
    "team": ["team_id"],
    "repo_team": ["org", "repo", "team_id"],
}


def parsed_json(doc: Column) -> Column:
    """The document as a VARIANT when it is one complete JSON object, else NULL.

    The parser stops after the first value and ignores what follows.  Inside an
    array and inside an object, anything left over breaks at least one of them.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), doc, F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"doc":'), doc, F.lit("}")))
    value = F.try_variant_get(named, "$.doc", "variant")
    return F.when(listed.isNotNull() & F.schema_of_variant(value).startswith("OBJECT"), value)


def with_parsed(exports: DataFrame) -> DataFrame:
    return exports.withColumn("_v", parsed_json(F.col("doc")))


def documents_of_kind(exports: DataFrame, kind: str) -> DataFrame:
    """Typed rows of every parsable document of ``kind``, with doc_id, account and fetched_at."""
    fields = KIND_FIELDS[kind]
    # The one-element explode keeps the parse in a single place: Catalyst would
    # otherwise copy it into the NULL filter and parse every document twice.
    docs = exports.where(F.col("kind") == F.lit(kind)).select(
        "doc_id", "account", "fetched_at", F.explode(F.array(parsed_json(F.col("doc")))).alias("_v")).where(
        F.col("_v").isNotNull())
    return docs.select("doc_id", "account", "fetched_at",
                       *[F.try_variant_get(F.col("_v"), path, dtype).alias(name)
                         for name, (path, dtype) in fields.items()])


def latest_by_identity(docs: DataFrame, keys: list[str]) -> DataFrame:
    """One row per identity: the document with the highest doc_id."""
    return latest_by_key(docs, keys, "doc_id")


def current_documents(exports: DataFrame, kind: str) -> DataFrame:
    """Typed documents of ``kind``, one per identity when the kind has one."""
    docs = documents_of_kind(exports, kind)
    keys = KIND_IDENTITY.get(kind)
    return latest_by_identity(docs, keys) if keys else docs


# ---------------------------------------------------------------------------
# Loaded exports: one table of typed documents, partitioned by outcome and kind.

ENVELOPE = "doc_id bigint, account string, fetched_at timestamp"


def write_loaded(exports: DataFrame, repeats: DataFrame, path: str) -> None:
    """Write every document once, typed, under its outcome (loaded, duplicate or invalid) and kind.

    ``repeats`` holds the doc_ids of repeated documents.  Each document is parsed
    once.  It fills the fields of its own kind; an invalid one keeps its text.
    """
    value = F.col("_v")
    places: dict[str, Column] = {}
    for kind, fields in KIND_FIELDS.items():
        for name, (place, dtype) in fields.items():
            field = F.try_variant_get(value, place, dtype)
            is_kind = F.col("kind") == F.lit(kind)
            places[name] = places[name].when(is_kind, field) if name in places else F.when(is_kind, field)
    outcome = F.when(value.isNull(), "invalid").when(F.col("_repeat").isNotNull(), "duplicate").otherwise("loaded")
    marked = exports.join(repeats.select("doc_id", F.lit(True).alias("_repeat")), "doc_id", "left")
    parsed = marked.select("*", F.explode(F.array(parsed_json(F.col("doc")))).alias("_v"))
    typed = parsed.select("doc_id", "account", "fetched_at", *[c.alias(name) for name, c in places.items()],
                          F.when(value.isNull(), F.col("doc")).alias("doc"), outcome.alias("outcome"), "kind")
    # Few files per outcome and kind; one with very many documents is split again.
    typed.hint("rebalance", F.col("outcome"), F.col("kind")).write.partitionBy("outcome", "kind").parquet(path)


def _read_loaded(spark: SparkSession, path: str, fields: str, outcome: str | None = None) -> DataFrame:
    schema = StructType.fromDDL(f"{fields}, outcome string, kind string")
    rows = spark.read.schema(schema).parquet(path)
    return rows.where(F.col("outcome") == outcome) if outcome else rows


def read_kind(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """The typed table of one kind among the loaded documents; reads no other kind's files."""
    fields = [f"{name} {dtype}" for name, (_, dtype) in KIND_FIELDS[kind].items()]
    return _read_loaded(spark, path, ", ".join([ENVELOPE, *fields]), "loaded").where(F.col("kind") == kind).drop("outcome", "kind")


def read_invalid(spark: SparkSession, path: str) -> DataFrame:
    """The quarantine: documents that are not one complete JSON object, with their text."""
    return _read_loaded(spark, path, f"{ENVELOPE}, doc string", "invalid").drop("outcome")


def read_status(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, kind and status (loaded, duplicate or invalid) of every document."""
    return _read_loaded(spark, path, "doc_id bigint").select("doc_id", "kind", F.col("outcome").alias("status"))
