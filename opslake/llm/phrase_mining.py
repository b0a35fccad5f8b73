"""Find collocations: phrases of two to five words that occur together far more often than by chance.

Counts are exact and cover every phrase.  Words become 64-bit ids and a phrase a
packed row of them.  Its first id is replaced by a sum over all ids, which can be
undone, and spreads phrases evenly.  The top bits of that sum, the quotient, name
a slot of a counting quotient filter; the filter keeps the rest in full, so it
loses nothing.  Every task builds sorted filters, and filters of the same slots
are merged.  A long phrase is only frequent if the shorter ones inside it are,
so rare words, and then rare pairs, are left out before they are shuffled.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opslake.llm.frames import ROWS_AT_ONCE, staged

LONGEST, LEAST_COUNT, LISTED = 5, 100, 2000
NO_LANGUAGE = "und"
# Bits that mark frequent words or pairs in every task.  A wrong mark costs traffic, never correctness.
MARKS = 1 << 26
# Distinct words, and phrases, gathered in a task before they are passed on; phrase occurrences in one merged filter.
WORDS_AT_ONCE, PHRASES_AT_ONCE, MERGED_AT_ONCE = 500_000, 3_000_000, 1 << 19
# Parts in which a language's phrases are ranked before the best of each part are ranked together.
RANKED_PARTS = 64

# A byte that no UTF-8 text holds stands for the marks and line breaks that end a piece.
BREAK = b"\xff"
_SEPARATE = bytes(255 if chr(c) in ".,;:!?\n\x0b\x0c\r" else c for c in range(256))
# Odd factors of a phrase's second to last word in its sum.
_FACTORS = [np.uint64(pow(0x9E3779B97F4A7C15, k, 2**64)) for k in range(LONGEST)]

_FILTER = pa.schema({"size": pa.int32(), "part": pa.int64(), "runs": pa.binary(), "rests": pa.binary(), "counts": pa.binary()})
_COUNTED = pa.schema({"key": pa.int64(), "ids": pa.list_(pa.int64()), "n": pa.int64()})


def _words(text: str) -> list[bytes]:
    """Lower-case (A to Z) words between spaces and tabs, with a ``BREAK`` wherever a piece ends."""
    return text.encode().lower().translate(_SEPARATE).replace(BREAK, b" " + BREAK + b" ").split()


def _texts(batches: Iterable[pa.RecordBatch]) -> Iterator[dict[str, list[bytes]]]:
    """Words of some texts at a time, by language; every text ends with a break."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            found: dict[str, list[bytes]] = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns)):
                found.setdefault(lang, []).extend(_words(text))
                found[lang].append(BREAK)
            yield found


def count_words(texts: DataFrame) -> DataFrame:
    """lang, word and its number of occurrences n."""

    def counted(seen: dict[str, Counter]) -> Iterator[pa.RecordBatch]:
        for lang, words in seen.items():
            words.pop(BREAK, None)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(words), pa.string()), pa.array(words.keys(), pa.binary()),
                                              pa.array(words.values(), pa.int64())], names=["lang", "word", "n"])
        seen.clear()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter] = {}
        for found in _texts(batches):
            for lang, words in found.items():
                seen.setdefault(lang, Counter()).update(words)
            if sum(map(len, seen.values())) > WORDS_AT_ONCE:
                yield from counted(seen)
        yield from counted(seen)

    return texts.mapInArrow(run, "lang string, word binary, n bigint").groupBy("lang", "word").agg(F.sum("n").alias("n"))


class _WordIds(dict):
    """Ids of a language's words; the same values as Spark's ``xxhash64(salt, lang, word)``."""

    def __init__(self, salt: str, lang: str):
        super().__init__({BREAK: 0})
        self.seed = xxhash.xxh64_intdigest(lang.encode(), xxhash.xxh64_intdigest(salt.encode(), 42))

    def __missing__(self, word: bytes) -> int:
        if len(self) > WORDS_AT_ONCE:
            self.clear()
            self[BREAK] = 0
        value = self[word] = xxhash.xxh64_intdigest(word, self.seed)
        return value


def with_ids(words: DataFrame) -> tuple[DataFrame, str]:
    """The words with an ``id`` that no two of them share, and the salt that gives such ids."""
    for salt in map(str, count()):
        named = words.withColumn("id", F.xxhash64(F.lit(salt), "lang", "word"))
        if named.groupBy("id").count().where("count > 1 or id = 0").isEmpty():
            return named, salt


def marks(keys: DataFrame) -> Broadcast:
    """A bit array of fixed size with the bits of all ``key`` values set."""
    bit = F.col("key").bitwiseAND(MARKS - 1)
    blocks = keys.select(F.shiftright(bit, 15).alias("block"), bit.bitwiseAND(32767).alias("bit")).groupBy("block").agg(
        F.bitmap_construct_agg("bit").alias("bits")).collect()  # at most MARKS / 32768 rows of 4 kB
    bits = np.zeros((MARKS >> 15, 4096), np.uint8)
    for block, held in blocks:
        bits[block] = np.frombuffer(held, np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def _marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & np.uint64(MARKS - 1)
    return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _sum_of(lanes: list[np.ndarray]) -> np.ndarray:
    """Sum over a phrase's word ids; with all ids but the first it gives back the first."""
    return sum((lane * factor for lane, factor in zip(lanes[1:], _FACTORS[1:])), start=lanes[0])


def _combined(lanes: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct phrases, sorted by their first lane, with their counts added up."""
    order = np.argsort(lanes[0])
    for _ in range(2):
        placed = [lane[order] for lane in lanes]
        other = [lane[1:] != lane[:-1] for lane in placed]
        fresh = np.logical_or.reduce(other)
        if not (fresh & ~other[0]).any():
            break
        order = np.lexsort(lanes[::-1])  # different phrases share a sum, so all lanes have to sort them
    starts = np.flatnonzero(np.r_[True, fresh]) if len(order) else order
    return [lane[starts] for lane in placed], np.add.reduceat(n[order], starts) if len(order) else n


def _top_bits(values: np.ndarray, bits: int) -> np.ndarray:
    return values >> np.uint64(64 - bits) if bits else np.zeros_like(values)


def pack_filter(lanes: list[np.ndarray], n: np.ndarray, part_bits: int) -> tuple[bytes, bytes, bytes]:
    """A counting quotient filter over sorted distinct phrases whose sums share ``part_bits`` top bits.

    Holds the length of each slot's run, the bytes of the sum that the slot
    doesn't tell with all further ids, and counts in the fewest bytes that do.
    """
    slot_bits = max(0, len(n).bit_length() - 3)
    slots = _top_bits(lanes[0] << np.uint64(part_bits), slot_bits)
    runs = np.bincount(slots.astype(np.int64), minlength=1 << slot_bits).astype(np.uint32)
    kept = 8 - (part_bits + slot_bits) // 8
    rests = np.concatenate([lane.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :8 if i else kept] for i, lane in enumerate(lanes)], axis=1)
    return runs.tobytes(), rests.tobytes(), n.astype(np.min_scalar_type(int(n.max()))).tobytes()


def unpack_filter(size: int, part: int, part_bits: int, runs: bytes, rests: bytes, counts: bytes) -> tuple[list[np.ndarray], np.ndarray]:
    run = np.frombuffer(runs, np.uint32)
    total, slot_bits = int(run.sum()), len(run).bit_length() - 1
    n = np.frombuffer(counts, f"u{len(counts) // total}").astype(np.int64)
    held = np.frombuffer(rests, np.uint8).reshape(total, -1)
    kept = held.shape[1] - 8 * (size - 1)
    first = np.zeros((total, 8), np.uint8)
    first[:, :kept] = held[:, :kept]
    quotient = np.repeat(np.arange(len(run), dtype=np.uint64), run) | np.uint64(part << slot_bits)
    known = part_bits + slot_bits
    lanes = [first.view("<u8").reshape(-1) | (quotient << np.uint64(64 - known) if known else np.uint64(0))]
    return lanes + [np.ascontiguousarray(held[:, at:at + 8]).view("<u8").reshape(-1) for at in range(kept, held.shape[1], 8)], n


def count_phrases(texts: DataFrame, sizes: range, frequent: Broadcast, salt: str, total: int, least: int) -> DataFrame:
    """Sum (``key``), ``ids`` and count n of all phrases of the given sizes that occur at least ``least`` times.

    ``frequent`` marks the words that pairs may hold, or the pairs that longer phrases may hold.
    """
    part_bits = max(6, (total // MERGED_AT_ONCE).bit_length())

    def phrases(ids: np.ndarray) -> Iterator[tuple[int, list[np.ndarray]]]:
        if sizes[0] == 2:
            held = (ids != 0) & _marked(frequent.value, ids)
        else:
            pair = [ids[:-1], ids[1:]]
            held = (pair[0] != 0) & (pair[1] != 0) & _marked(frequent.value, _sum_of(pair))
        for size in sizes:
            links = size if sizes[0] == 2 else size - 1
            starts = np.flatnonzero(np.logical_and.reduce([held[k:len(held) - links + 1 + k] for k in range(links)]))
            lanes = [ids[starts + k] for k in range(size)]
            yield size, [_sum_of(lanes), *lanes[1:]]

    def filters(held: dict[int, list]) -> Iterator[pa.RecordBatch]:
        for size, found in held.items():
            lanes, n = _combined([np.concatenate(lane) for lane in zip(*found)], np.ones(sum(len(f[0]) for f in found), np.int64))
            parts = _top_bits(lanes[0], part_bits)
            edges = np.flatnonzero(np.r_[True, parts[1:] != parts[:-1], True]) if len(parts) else []
            rows = [(size, int(parts[a]), *pack_filter([lane[a:b] for lane in lanes], n[a:b], part_bits)) for a, b in zip(edges, edges[1:])]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _FILTER.types)], schema=_FILTER)
        held.clear()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, _WordIds] = {}
        held: dict[int, list] = {}
        for found in _texts(batches):
            for lang, words in found.items():
                if lang not in known:
                    known[lang] = _WordIds(salt, lang)
                for size, lanes in phrases(np.fromiter(map(known[lang].__getitem__, words), np.uint64, len(words))):
                    held.setdefault(size, []).append(lanes)
            if sum(len(lanes[0]) for found in held.values() for lanes in found) > PHRASES_AT_ONCE:
                yield from filters(held)
        yield from filters(held)

    def merge(shards: pa.Table) -> pa.Table:
        rows = shards.select(_FILTER.names).to_pylist()
        found = [unpack_filter(part_bits=part_bits, **row) for row in rows]
        lanes, n = _combined([np.concatenate(lane) for lane in zip(*(f[0] for f in found))], np.concatenate([f[1] for f in found]))
        often = n >= least
        later = [lane[often] for lane in lanes[1:]]
        first = lanes[0][often] - _sum_of([np.uint64(0), *later])
        ids = np.column_stack([first, *later]).view(np.int64)
        return pa.Table.from_arrays([pa.array(lanes[0][often].view(np.int64)), pa.array(list(ids), _COUNTED.types[1]), pa.array(n[often])],
                                    schema=_COUNTED)

    shards = texts.mapInArrow(build, "size int, part bigint, runs binary, rests binary, counts binary")
    return shards.groupBy("size", "part").applyInArrow(merge, "key bigint, ids array<bigint>, n bigint")


def _scored(phrases: DataFrame, words: DataFrame) -> DataFrame:
    """The phrases with the cut into two parts that has the lowest score: the parts' counts l and r, and the score."""
    size = F.size("ids")
    known = phrases.select("ids", F.col("n").alias("f")).unionAll(words.select(F.array("id"), "n"))
    cut = phrases.join(words.select(F.col("id").alias("first"), "lang", "total"), F.get("ids", F.lit(0)) == F.col("first")).select(
        "lang", "total", "ids", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    both = cut.withColumn("left", F.slice("ids", 1, F.col("k"))).withColumn("right", F.slice("ids", F.col("k") + 1, size)).join(
        known.select(F.col("ids").alias("left"), F.col("f").alias("l")), "left").join(
        known.select(F.col("ids").alias("right"), F.col("f").alias("r")), "right")
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("CAST(1000 AS DECIMAL(38, 0)) * a * total div (CAST(l AS DECIMAL(38, 0)) * r)")
    return both.groupBy("lang", "total", "ids", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "total", "ids", "a", "cut.l", "cut.r", "cut.score")


def _absorbed(phrases: DataFrame) -> DataFrame:
    """Phrases inside a longer one that occurs as often; looking one word further is enough, as counts only fall."""
    size = F.size("ids")
    inner = phrases.where(size > 2).select(F.explode(F.array(F.slice("ids", 1, size - 1), F.slice("ids", 2, size - 1))).alias("ids"), "n")
    return inner.groupBy("ids").agg(F.max("n").alias("a"))


def mine_phrases(docs: DataFrame, least: int = LEAST_COUNT, listed: int = LISTED) -> DataFrame:
    """The ``listed`` best phrases of every language, among those that occur at least ``least`` times.

    Returns lang, rank, phrase, its count a, the counts l and r of the parts of
    its weakest cut, the language's words n, and score = 1000 a n / (l r), rounded
    down.  Phrases don't cross punctuation or line breaks.  Rows without a
    language form the language ``und``; null texts are empty; repeated rows count
    as often as they occur; columns other than text and lang are ignored.  Texts
    of any length count in full.  Without a frequent phrase the result is empty.
    """
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    words, salt = with_ids(staged(count_words(texts), "phrase-words"))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = staged(words.where(F.col("n") >= least).join(totals, "lang"), "frequent-words")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    count_up = partial(count_phrases, texts, salt=salt, total=total, least=least)
    pairs = staged(count_up(range(2, 3), marks(frequent.select(F.col("id").alias("key")))), "frequent-pairs")
    longer = count_up(range(3, LONGEST + 1), marks(pairs.select("key")))
    phrases = staged(pairs.unionAll(longer), "frequent-phrases")
    left = _scored(phrases, frequent).join(_absorbed(phrases), ["ids", "a"], "left_anti")
    spelled = left.select("*", F.posexplode("ids").alias("place", "id")).join(frequent.select("id", "word"), "id").groupBy(
        "lang", "total", "a", "l", "r", "score", "ids").agg(F.array_sort(F.collect_list(F.struct("place", F.col("word").cast("string").alias("word")))).alias("spelling"))
    named = spelled.withColumn("phrase", F.array_join("spelling.word", " ")).withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(RANKED_PARTS)))
    best = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    rank = lambda *keys: F.row_number().over(Window.partitionBy(*keys).orderBy(*best)).cast("bigint")
    finalists = named.withColumn("rank", rank("lang", "part")).where(F.col("rank") <= listed)
    return finalists.withColumn("rank", rank("lang")).where(F.col("rank") <= listed).select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
