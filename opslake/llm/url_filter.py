"""Accept or reject page addresses: host rules first, a character model for the rest.

Addresses that a rule decides are the training samples.  A Markov model of the
accepted and one of the rejected addresses are compared by their log-likelihood
ratio per character, so long addresses are not judged by their length.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.frames import A_TO_Z_LOWER, A_TO_Z_UPPER
from opslake.llm.markov import MarkovRatio, symbols


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str


RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
         Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
# The share of rule-accepted addresses that the calibrated threshold may reject.
LOST_SHARE = 0.01


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path without query or fragment; both empty without ``://`` or for null."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda k: F.coalesce(F.regexp_extract(url, pattern, k), F.lit(""))
    return F.translate(part(1), A_TO_Z_UPPER, A_TO_Z_LOWER), part(2)


def matching_rule(host: Column, path: Column, rules: tuple[Rule, ...], field: str) -> Column:
    """``verdict`` or ``rule`` text of the longest rule that covers a host (or a subdomain of it) and path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: len(r.host) + len(r.path)):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(rule.verdict if field == "verdict" else rule.host + rule.path)).otherwise(found)
    return found


def judge_urls(pages: DataFrame, rules: tuple[Rule, ...] = RULES, lost_share: float = LOST_SHARE) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block) and the model's score for every page.

    The threshold is the score below which only ``lost_share`` of the accepted
    addresses lie, at most 0.  Null addresses have empty parts; with no rule
    matched anywhere the model knows nothing, scores 0 and allows.
    """
    host, path = url_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    judged = parts.select("*", matching_rule(F.col("host"), F.col("path"), rules, "rule").alias("rule"),
                          matching_rule(F.col("host"), F.col("path"), rules, "verdict").alias("ruled"))
    address = F.concat("host", "path")
    model = MarkovRatio.train(judged.where("ruled is not null").select(
        address.alias("text"), (F.col("ruled") == "allow").alias("first")))
    scored = judged.withColumn("codes", symbols(address)).withColumn("score", model.score(F.col("codes")))
    accepted = scored.where("ruled = 'allow'").agg(F.percentile_approx("score", lost_share, 10000)).first()[0]
    threshold = min(0.0, accepted or 0.0)
    by_model = F.when(F.col("score") >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("ruled", by_model).alias("verdict"), "score")
