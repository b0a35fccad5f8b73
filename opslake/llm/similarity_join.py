"""Find near-duplicate documents: sets of five-word runs with a Jaccard similarity of at least 0.8.

Texts with equal sets are one class from the start, so copies are never
compared.  MinHash values, cut into bands, bring classes together that may
resemble each other; everything connected through shared bands is a family.  A
large family is cut into parts, and every two parts meet in a task of their own.

Pairs are first compared by a few MinHash values at a time.  After each step a
pair goes whose matches so far make it too improbable that it reaches the
threshold.  Only texts with a pair left are then sent and compared by their exact
similarity; a task returns one row per text instead of one per pair.  Linked
classes form groups.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.frames import ROWS_AT_ONCE, per_text, staged

RUN_WORDS, THRESHOLD = 5, 0.8
# A pair at the threshold meets in none of the bands with a probability of 0.00000005.
BANDS, BAND_VALUES = 32, 4
VALUES = BANDS * BAND_VALUES
# Word runs in a part of a family; a text counts as some more runs, so that parts of short texts stay small too.
PART_RUNS, TEXT_RUNS = 200_000, 150
# Runs held by at most so many texts are counted pair by pair, others by a product of matrices with so many columns.
FEW_HOLDERS, COLUMNS = 12, 2048
# MinHash values compared in a step, and the probability of reaching the threshold below which a pair is dropped.
STEP_VALUES, TOLERANCE = 16, 1e-6
CACHED_WORDS = 500_000
HASHED_AT_ONCE = 30_000

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 2**32, VALUES, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2**32, VALUES, dtype=np.uint32)
_PLACES = [np.uint64(pow(0x9E3779B97F4A7C15, k, 2**64)) for k in range(RUN_WORDS)]


class _WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def word_runs(text: str, hashes: _WordHashes) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``RUN_WORDS`` words; a shorter text is one run, an empty one none."""
    words = text.encode().lower().split()
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    span = min(RUN_WORDS, len(words))
    if not span:
        return codes
    runs = sum(codes[k:len(codes) - span + 1 + k] * _PLACES[k] for k in range(span))
    return np.unique(runs ^ (runs >> np.uint64(29)))


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """``VALUES`` MinHash values per non-empty set, some sets at a time so that they stay in the processor's cache."""
    out, at = np.empty((len(sets), VALUES), np.uint32), 0
    while at < len(sets):
        end, size = at + 1, len(sets[at])
        while end < len(sets) and size + len(sets[end]) <= HASHED_AT_ONCE:
            size += len(sets[end])
            end += 1
        runs = (np.concatenate(sets[at:end]) >> np.uint64(32)).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[at:end - 1])])
        for k in range(VALUES):
            out[at:end, k] = np.minimum.reduceat(runs * _FACTORS[k] + _SHIFTS[k], starts)
        at = end
    return out


def least_matches(compared: int) -> int:
    """Matches among so many MinHash values from which a pair may still reach the threshold.

    Before any value is compared, all similarities are equally likely.  With m
    matches the probability of reaching the threshold t is then that of at most m
    successes in ``compared`` + 1 trials of chance t.
    """
    trials, chance = compared + 1, 0.0
    for matches in range(trials):
        chance += comb(trials, matches) * THRESHOLD**matches * (1 - THRESHOLD)**(trials - matches)
        if chance >= TOLERANCE:
            return matches
    return compared


def promising_pairs(hashes: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (first < second) of the pairs that no step drops: between two parts, or within the only one."""
    pairs = np.zeros((len(hashes), len(hashes)), np.uint8)
    for k in range(STEP_VALUES):
        pairs += hashes[:, None, k] == hashes[None, :, k]
    allowed = part[:, None] != part[None, :] if part.min() != part.max() else True
    first, second = np.nonzero(np.triu((pairs >= least_matches(STEP_VALUES)) & allowed, 1))
    matches = pairs[first, second].astype(np.int64)
    for start in range(STEP_VALUES, VALUES, STEP_VALUES):
        for k in range(start, start + STEP_VALUES):
            matches += hashes[first, k] == hashes[second, k]
        kept = matches >= least_matches(start + STEP_VALUES)
        first, second, matches = first[kept], second[kept], matches[kept]
    return first, second


def similar_pairs(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places (first < second) of all pairs of sets that reach the threshold."""
    sizes = np.array([len(s) for s in sets])
    runs, holder = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
    order = np.argsort(runs, kind="stable")
    runs, holder = runs[order], holder[order]
    kind = np.cumsum(np.r_[False, runs[1:] != runs[:-1]])
    holders = np.bincount(kind)[kind]

    few = (holders > 1) & (holders <= FEW_HOLDERS)
    of, by = kind[few], holder[few]
    pairs = [by[:-d][same] * len(sets) + by[d:][same] for d in range(1, FEW_HOLDERS) for same in [of[d:] == of[:-d]]]
    common = np.bincount(np.concatenate(pairs), minlength=len(sets)**2).astype(np.float32).reshape(len(sets), -1)

    many = holders > FEW_HOLDERS
    column, by = np.unique(kind[many], return_inverse=True)[1], holder[many]
    for start in range(0, int(column.max(initial=-1)) + 1, COLUMNS):
        part = slice(*np.searchsorted(column, (start, start + COLUMNS)))
        held = np.zeros((len(sets), COLUMNS), np.float32)
        held[by[part], column[part] - start] = 1
        common += held @ held.T

    first, second = np.nonzero(np.triu(common, 1))
    n = common[first, second].astype(float)
    reached = n >= THRESHOLD * (sizes[first] + sizes[second] - n)
    return first[reached], second[reached]


def lowest_connected(size: int, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each of ``size`` places the lowest one that the pairs connect it to."""
    lowest = np.arange(size)
    while True:
        before = lowest.copy()
        np.minimum.at(lowest, second, before[first])
        np.minimum.at(lowest, first, before[second])
        lowest = lowest[lowest]
        if (lowest == before).all():
            return lowest


def _signed(docs: DataFrame) -> DataFrame:
    """doc_id, a digest of the text's set of word runs (null without words), its size, and its MinHash values."""

    def prepare():
        hashes = _WordHashes()

        def sign(texts):
            sets = [word_runs(t, hashes) for t in texts]
            full = [i for i, s in enumerate(sets) if len(s)]
            rows = dict(zip(full, min_hashes([sets[i] for i in full])))
            return [(xxhash.xxh3_128_digest(s.tobytes()), len(s), rows[i].tobytes()) if i in rows else (None, 0, None) for i, s in enumerate(sets)]

        return sign

    return per_text(docs, prepare, "digest binary, runs bigint, hashes binary")


def _buckets(classes: DataFrame) -> DataFrame:
    """id and one bucket per band."""
    width = 4 * BAND_VALUES
    return classes.select("id", F.posexplode(F.array(*[F.substring("hashes", 1 + width * b, width) for b in range(BANDS)]))
                          ).select("id", F.xxhash64("pos", "col").alias("bucket"))


def _families(classes: DataFrame) -> DataFrame:
    """id and group of all classes that share a band with another one, directly or through others."""
    buckets = staged(_buckets(classes), "bands")
    lowest = staged(buckets.groupBy("bucket").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1"), "buckets")
    # A class may share each band with another one.  Tying these to the lowest of them, and the class to
    # that one alone, connects the same ids with far fewer links, as resembling classes share most bands.
    met = buckets.join(lowest, "bucket").where("id <> first").groupBy("id").agg(F.collect_set("first").alias("met"))
    lowest_met = F.array_min("met").alias("first")
    return connected(met.select(lowest_met, F.explode(F.array_union("met", F.array("id"))).alias("second")).where("first <> second").distinct())


def _blocks(classes: DataFrame) -> DataFrame:
    """id, its part of the family, and each block (family, low and high part) in which it is compared."""
    members = staged(_families(classes).join(classes.select("id", "runs"), "id"), "families")
    parts = members.groupBy("group").agg(F.ceil(F.sum(F.col("runs") + TEXT_RUNS) / PART_RUNS).alias("parts"))
    placed = members.join(parts, "group").withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    return placed.select("id", "group", "part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("other")).select(
        "id", "part", "group", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))


BLOCK = ["group", "low", "high"]


def _per_block(members: DataFrame, column: str, prepare: Callable[[], Callable], schema: str) -> DataFrame:
    """Bring each block together in one task and run a function over its ids, their parts and the values of ``column``.

    ``prepare`` is called once per task and returns the function, which gets the
    block's key first and gives one array per column of ``schema``.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                yield from zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns))

    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = prepare()
        for key, block in groupby(rows(batches), lambda r: r[:3]):
            ids, part, values = zip(*(r[3:] for r in block))
            yield pa.RecordBatch.from_arrays(list(map(pa.array, function(key, np.array(ids), np.array(part), values))), names=names)

    placed = members.select(*BLOCK, "id", "part", column)
    return placed.repartition(*BLOCK).sortWithinPartitions(*BLOCK, "id").mapInArrow(run, schema)


def _promising(blocks: DataFrame, classes: DataFrame) -> DataFrame:
    """The blocks' members that still have a pair in their block after the MinHash comparison."""

    def prune(key, ids, part, hashes):
        signed = np.frombuffer(b"".join(hashes), np.uint32).reshape(len(ids), VALUES)
        left = np.unique(np.concatenate(promising_pairs(signed, part)))
        return *(np.full(len(left), k) for k in key), ids[left], part[left]

    return _per_block(blocks.join(classes.select("id", "hashes"), "id"), "hashes", lambda: prune,
                      "group bigint, low bigint, high bigint, id bigint, part bigint")


def linked_classes(classes: DataFrame, texts: DataFrame) -> DataFrame:
    """id, ``nearest`` (the smallest id connected to it) and number of links, for each block with links of the class.

    Links within a part count in the block of that part alone, others in the block of both parts.
    """

    def prepare():
        hashes = _WordHashes()

        def compare(key, ids, part, found):
            first, second = similar_pairs([word_runs(text or "", hashes) for text in found])
            wanted = (ids[first] != ids[second]) & ((key[1] == key[2]) | (part[first] != part[second]))
            first, second = first[wanted], second[wanted]
            links = np.bincount(np.r_[first, second], minlength=len(ids))
            linked = links > 0
            return ids[linked], ids[lowest_connected(len(ids), first, second)][linked], links[linked]

        return compare

    blocks = staged(_promising(staged(_blocks(classes), "blocks"), classes), "promising-blocks")
    return staged(_per_block(texts.join(blocks, "id"), "text", prepare, "id bigint, nearest bigint, links bigint"), "links")


def connected(links: DataFrame) -> DataFrame:
    """id and ``group``, the smallest id it is connected to, for every id in (first, second) links.

    Each round hands labels to neighbours and then follows labels to their own
    label, so even long chains take few rounds; each ends in a written table.
    """
    ends = staged(links.select("first", "second").unionAll(links.select("second", "first")).distinct(), "link-ends")
    labels = staged(ends.groupBy(F.col("first").alias("id")).agg(F.least(F.min("second"), F.col("first")).alias("group")), "groups")
    while True:
        offered = ends.join(labels.withColumnRenamed("id", "second"), "second").groupBy(F.col("first").alias("id")).agg(F.min("group").alias("offer"))
        nearer = staged(labels.join(offered, "id").select("id", F.least("group", "offer").alias("group"), F.col("group").alias("was")), "groups")
        jumps = nearer.select(F.col("id").alias("group"), F.col("group").alias("further"))
        after = staged(nearer.join(jumps, "group").select("id", F.least("group", "further").alias("group"), "was"), "groups")
        if after.where("group <> was").isEmpty():
            return after.select("id", "group")
        labels = after.select("id", "group")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """doc_id, class_id (the smallest doc_id of its group) and n_links for every document.

    A group holds the copies of a text and everything connected to it by links.
    ``n_links`` counts the copies of the document and all links between its text
    and other texts.  Texts without words, null included, and rows without an id
    stay alone.  Rows with equal ids count as one document.
    """
    signed = staged(_signed(docs.select(F.col("doc_id").cast("bigint"), "text")), "signed-documents")
    classes = staged(signed.where("digest is not null and doc_id is not null").groupBy("digest").agg(
        F.min("doc_id").alias("id"), F.count("*").alias("copies"), F.first("runs").alias("runs"), F.first("hashes").alias("hashes")), "text-classes")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), "text")
    links = linked_classes(classes, texts)
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected(links.where("id <> nearest").select(F.col("nearest").alias("first"), F.col("id").alias("second")))
    named = staged(classes.select("digest", "id", "copies").join(groups, "id", "left").join(counts, "id", "left").select(
        "digest", F.coalesce("group", "id").alias("class_id"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links")), "named-classes")
    return signed.select("doc_id", "digest").join(named, "digest", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"))
