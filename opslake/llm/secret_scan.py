"""Find credentials in texts: known shapes by pattern, others by how random their characters look.

A long run of letters and digits is flagged when a character Markov model of
random strings explains it better than one of ordinary identifiers.  Both are
trained on the corpus: values found by the patterns are the random samples,
all other long runs the ordinary ones.  Only DataFrame expressions are used.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.frames import exploded
from opslake.llm.markov import MarkovRatio, symbols

# kind: pattern, group that must have a minimal length, that length.
ASSIGN = r"""((?i)password|passwd|secret|token|api_?key)(?-i)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
PATTERNS = {
    "assign": (ASSIGN, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
# Runs long enough to hold a key.
RUN = r"[A-Za-z0-9+/_-]{20,}"
RANDOM_KIND = "random"
# Mean log-likelihood ratio per character from which a run counts as random.
RANDOM_RATIO = 0.5
REDACTED = "[secret]"

_SPANS = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _found(text: Column, pattern: str, group: int, least: int, rank: int, kind: str) -> Column:
    """Spans (code points, end exclusive) of all matches from left to right whose ``group`` has ``least`` characters.

    The text between the matches gives their places.
    """
    gaps, hits = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["hit"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), end.alias("end"),
                        x["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    matches = F.arrays_zip(F.slice(gaps, 1, F.size(hits)).alias("gap"), hits.alias("hit"), values.alias("value"))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    spans = F.filter(F.aggregate(matches, zero, step)["spans"], lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), spans).otherwise(F.array().cast(_SPANS))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_spans(docs: DataFrame, ratio: float = RANDOM_RATIO) -> DataFrame:
    """doc_id, text (null: empty), ``base`` spans by pattern and ``added`` spans by the character models."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = [_found(F.col("text"), *shape, rank, kind).alias(kind)
             for rank, (kind, shape) in enumerate(PATTERNS.items())]
    runs = _found(F.col("text"), RUN, 0, 1, len(PATTERNS), RANDOM_KIND).alias("runs")
    based = texts.select("*", *found, runs).select(
        "doc_id", "text", "runs", *PATTERNS, F.array_sort(F.concat(*PATTERNS)).alias("base"))
    outside = lambda run: ~F.exists("base", lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"]))
    free = based.withColumn("runs", F.when(F.size("base") == 0, F.col("runs")).otherwise(F.filter("runs", outside)))
    samples = free.select(exploded(F.concat(
        F.transform("base", lambda s: F.struct(s["value"].alias("text"), F.lit(True).alias("first"))),
        F.transform("runs", lambda s: F.struct(s["value"].alias("text"), F.lit(False).alias("first"))))).alias("s"))
    model = MarkovRatio.train(samples.select("s.*"))
    return free.withColumn("added", F.filter("runs", lambda s: model.score(symbols(s["value"])) >= ratio))


def secret_report(docs: DataFrame, ratio: float = RANDOM_RATIO) -> DataFrame:
    """Per document: spans of each kind counted, a checksum of the pattern spans, and all spans as text.

    Spans read ``kind:start:end`` and are listed by start.  A null or empty
    text has none; repeated rows are reported each.
    """
    spans = find_spans(docs, ratio)
    return spans.select(
        "doc_id", *[F.size(kind).cast("bigint").alias(f"n_{kind}") for kind in PATTERNS],
        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base", "added"))).alias("spans"),
        F.size("added").cast("bigint").alias("n_random"))


def redact_secrets(docs: DataFrame, ratio: float = RANDOM_RATIO) -> DataFrame:
    """The documents with every found span replaced by ``REDACTED``; all rows and columns stay.

    Overlapping spans are replaced as one.  A null text stays null.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text")]
    carried = docs.select(F.struct("doc_id", *rest, F.col("text").isNull().alias("_no_text")).alias("doc_id"), "text")
    cut = find_spans(carried, ratio).withColumn("all", F.array_sort(F.concat("base", "added")))

    def step(done: Column, s: Column) -> Column:
        piece = F.substring(F.col("text"), done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        fresh = s["start"] >= done["at"]
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"),
                        F.when(fresh, F.concat(done["out"], piece, F.lit(REDACTED))).otherwise(done["out"]).alias("out"))

    kept = F.aggregate("all", F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda done: F.concat(done["out"], F.substring(F.col("text"), done["at"] + 1, F.length("text"))))
    return cut.select(F.col("doc_id.*"), F.when(F.size("all") > 0, kept).when(~F.col("doc_id._no_text"), F.col("text")).alias("text")).select(*docs.columns)
