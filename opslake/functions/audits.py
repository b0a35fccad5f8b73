"""Column helpers for infrastructure and DNS audits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag keys that name an instance in reports, in order of preference.
LABEL_TAG_KEYS = ["hostname", "Name", "cluster"]


def tags_to_map(tags: Column) -> Column:
    """Key/value tag list as a map: entries lacking Key or Value are skipped, the last
    value of a repeated key wins, and a missing list gives an empty map."""
    complete = F.filter(F.coalesce(tags, F.array().cast("array<struct<Key:string,Value:string>>")),
                        lambda t: t["Key"].isNotNull() & t["Value"].isNotNull())
    last = F.filter(complete, lambda t, i: ~F.exists(F.slice(complete, i + 2, F.size(complete) + 1),
                                                      lambda o: o["Key"] == t["Key"]))
    return F.map_from_entries(F.transform(last, lambda t: F.struct(t["Key"].alias("key"), t["Value"].alias("value"))))


def instance_label(tags: Column, instance_id: Column) -> Column:
    """``KEY: VALUE (id)`` for the first naming tag present, else ``Instance id``."""
    labelled = [F.when(F.map_contains_key(tags, k), F.concat(F.lit(f"{k}: "), F.element_at(tags, F.lit(k)),
                                                             F.lit(" ("), instance_id, F.lit(")")))
                for k in LABEL_TAG_KEYS]
    return F.coalesce(*labelled, F.concat(F.lit("Instance "), instance_id))


def dns_type(rrtype: Column) -> Column:
    """Record type word, e.g. ``TXT (16)`` gives ``TXT``."""
    return F.substring_index(rrtype, " ", 1)


def resource_name(owner: Column, zone: Column, rtype: Column) -> Column:
    """Owner then zone with every ``.`` and ``*`` made ``_``, then the record type."""
    return F.concat(F.translate(F.concat(owner, zone), ".*", "__"), rtype)


def quoted_list(items: Column) -> Column:
    """Each item with ``"`` escaped, wrapped in double quotes, joined by ``, ``."""
    return F.array_join(F.transform(items, lambda x: F.concat(F.lit('"'), F.replace(x, F.lit('"'), F.lit('\\"')),
                                                               F.lit('"'))), ", ")
