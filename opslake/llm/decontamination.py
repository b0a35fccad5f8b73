"""Find benchmark passages inside documents by winnowing.

Each window of ``WINDOW`` benchmark words is represented by the smallest hash
among its runs of ``GRAM`` words; neighbouring windows mostly share theirs, so
few fingerprints stand for a whole benchmark.  A document that shares a window
also holds that run, so joining its runs with the fingerprints finds every
shared span of ``WINDOW`` words or more.  The windows around each match are
then compared word by word, and the equal ones mark the hit words.  Only
DataFrame expressions are used.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.frames import ascii_lower, exploded, staged

WINDOW, GRAM = 10, 5
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Runs of digits, a to z and non-ASCII characters, A to Z lower-cased; none for null."""
    return F.array_remove(F.split(ascii_lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS), "")


def _starts(length: Column, span: int) -> Column:
    """1-based start positions of all runs of ``span`` in an array of ``length`` items."""
    return F.when(length >= span, F.sequence(F.lit(1), length - span + 1)).otherwise(F.array().cast("array<int>"))


def _grams(window: int) -> Column:
    gram = min(GRAM, window)
    return F.transform(_starts(F.size("words"), gram), lambda i: F.xxhash64(
        F.lit(window), *[F.element_at("words", (i + k).cast("int")) for k in range(gram)]))


def _with_grams(texts: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Add ``words``, and for each window length the hashes of its word runs as ``grams_<window>``."""
    return texts.withColumn("words", words(F.col("text"))).select("*", *[_grams(w).alias(f"grams_{w}") for w in windows])


def _passages(starts: Column, window: int) -> Column:
    """Window length, start and words of the windows that begin at ``starts``."""
    return F.transform(starts, lambda i: F.struct(
        F.lit(window).alias("window"), i.alias("at"), F.array_join(F.slice("words", i, window), " ").alias("passage")))


def _prints(window: int) -> Column:
    """The smallest gram of every window."""
    grams, span = f"grams_{window}", max(1, window - GRAM + 1)
    return F.transform(_starts(F.size(grams), span), lambda i: F.array_min(F.slice(grams, i, span)))


def _near_matches(window: int) -> Column:
    """The windows that hold a gram whose hash is in ``shared``."""
    grams, last = f"grams_{window}", F.size("words") - window + 1
    found = F.filter(_starts(F.size(grams), 1), lambda i: F.array_contains("shared", F.element_at(grams, i)))
    starts = F.array_distinct(F.flatten(F.transform(found, lambda i: F.sequence(
        F.least(last, F.greatest(F.lit(1), i - max(0, window - GRAM))), F.least(i, last)))))
    return _passages(F.when(last > 0, starts).otherwise(F.array().cast("array<int>")), window)


def benchmark_passages(benchmark: DataFrame) -> DataFrame:
    """Every distinct passage to look for: window length, words, fingerprint (its smallest gram), and its items.

    An item of fewer than ``WINDOW`` words is one passage; an item without words has none.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    lengths = items.select(F.least(F.size(words(F.col("text"))), F.lit(WINDOW))).distinct().collect()  # at most WINDOW + 1
    rows = []
    for window in sorted({n for (n,) in lengths if n} | {WINDOW}):
        fits = F.size("words") >= window if window == WINDOW else F.size("words") == window
        rows.append(_with_grams(items, [window]).where(fits).select("item", exploded(F.arrays_zip(
            _passages(_starts(F.size("words"), window), window).alias("p"), _prints(window).alias("print"))).alias("x"))
            .where("x is not null").select("item", "x.p.*", "x.print"))
    return staged(reduce(DataFrame.unionAll, rows).groupBy("window", "passage", "print").agg(
        F.sort_array(F.collect_set("item")).alias("items")), "benchmark-passages")


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words inside any benchmark passage, and the items whose passages occur.

    Returns doc_id, n_words, n_hit, items (ids as sorted strings) and
    contaminated.  Null and empty texts have no words; rows with equal ids are
    looked at as one document.  With an empty benchmark nothing is contaminated.
    """
    texts = docs.select("doc_id", "text")
    passages = benchmark_passages(benchmark)
    windows = [w for (w,) in passages.select("window").distinct().collect()] or [WINDOW]  # at most WINDOW lengths
    known = passages.select("print", F.lit(True).alias("known")).distinct()
    # One more value per text, made from its id, keeps a row for texts without any fingerprint.
    own = F.xxhash64(F.lit("id"), "doc_id")
    grams = _with_grams(texts, windows).select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"),
        exploded(F.concat(F.array(own), *[f"grams_{w}" for w in windows])).alias("print"))
    shared = staged(grams.join(known, "print", "left").where(F.col("known") | (F.col("print") == own)).groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.collect_set(F.when(F.col("known"), F.col("print"))).alias("shared")),
        "shared-fingerprints")
    # Few documents share a fingerprint with the benchmark; only they are read again, and compared word by word.
    # Their table is written by itself, so that its own size decides whether it is broadcast or the texts are shuffled.
    found = staged(shared.where(F.size("shared") > 0).select("doc_id", "shared"), "suspects")
    suspects = _with_grams(texts.join(found, "doc_id"), windows)
    hits = suspects.select("doc_id", exploded(F.concat(*map(_near_matches, windows))).alias("p")).where("p is not null").select("doc_id", "p.*").join(
        passages.drop("print"), ["window", "passage"]).groupBy("doc_id").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set(F.sequence("at", F.col("at") + F.col("window") - 1)))))
        .cast("bigint").alias("n_hit"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return shared.join(hits, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"), F.col("n_hit").isNotNull().alias("contaminated"))
