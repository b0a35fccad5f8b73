"""Score texts with a language model held as a weighted backoff automaton.

After a word the automaton is in that word's state.  A state has an arc for
every word seen next at least ``PAIR_COUNT`` times, and a failure arc, with a
weight, to the state without context, which knows every word by its own
probability.  A text's score is the sum of the weights on its way.

Texts are kept in blocks of bounded size, in which words are numbers.  To learn
how often a word or a pair of words occurs in the whole corpus, each block sends
its distinct ones as packed, sorted hashes, cut into ranges; whoever adds up a
range answers each block in the order of its keys.  So a pair costs a few bytes
however many texts use it, frequent words need no special way, and no task holds
the vocabulary.  All words never seen in training share one "unknown word"
symbol, so probabilities are over the known words and that one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from opslake.llm.frames import ROWS_AT_ONCE, in_fold, staged

FOLDS, HELD_OUT = 10, 0
# A pair of words seen so often in training has an arc.
PAIR_COUNT = 2
# What each arc gives up to the failure arc.
DISCOUNT = 0.75
PSEUDO_COUNT = 0.1
# Tokens in a block, and keys in a range, about.
TOKENS_AT_ONCE = 2_000_000
END = b"\n"  # the token that ends a text; no word holds a line break

_LONG, _LONGS, _BYTES = pa.int64(), pa.list_(pa.int64()), pa.binary()
BLOCK = from_arrow_schema(pa.schema({
    "block": _LONG, "doc_id": _LONGS, "trained": pa.list_(pa.bool_()), "sizes": _LONGS, "hashes": _BYTES, "codes": _BYTES}))
SENT = from_arrow_schema(pa.schema({"pairs": pa.bool_(), "part": _LONG, "block": _LONG, "keys": _BYTES, "amounts": pa.list_(_BYTES)}))
ANSWER = from_arrow_schema(pa.schema({"pairs": pa.bool_(), "part": _LONG, "block": _LONG, "sums": pa.list_(_BYTES), "frequencies": _LONGS}))
WALKED = from_arrow_schema(pa.schema({
    "block": _LONG, "doc_id": _LONGS, "n_tokens": _LONGS, "n_known": _LONGS, "base_score": pa.list_(pa.float64()), "score": pa.list_(pa.float64()),
    "failed_texts": _BYTES, "failed_words": _BYTES, "keys": _BYTES, "amounts": pa.list_(_BYTES)}))
SCORED = from_arrow_schema(pa.schema({"doc_id": _LONG, "n_tokens": _LONG, "n_known": _LONG, "base_score": pa.float64(), "score": pa.float64()}))


def tokens(text: str | None) -> list[bytes]:
    """Words between ASCII white space, A to Z lower-cased, and the end."""
    return [*(text or "").encode().lower().split(), END]


def _rows(batches: Iterable[pa.RecordBatch], at_once: int) -> Iterator[list[dict]]:
    """Rows, a bounded number at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, at_once):
            yield batch.slice(at, at_once).to_pylist()


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers: their count, then the first bytes of all, the second bytes of all, and so on."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T)
    return len(values).to_bytes(4, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    n, size = int.from_bytes(data[:4], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[4:], n * size, "zstd", asbytes=True), np.uint8).reshape(size, n)
    return np.ascontiguousarray(planes.T).view(kind).reshape(n)


def index_texts(docs: DataFrame) -> DataFrame:
    """Blocks of texts: the hashes of a block's distinct words, and for every token the place of its word among them."""

    def index(batches):
        block, words, held, size = TaskContext.get().partitionId() << 33, {}, [], 0
        for rows in _rows(batches, ROWS_AT_ONCE):
            found = [tokens(r["text"]) for r in rows]
            codes = np.array([words.setdefault(w, len(words)) for each in found for w in each], np.int32)
            held.append(([r["doc_id"] for r in rows], [r["trained"] for r in rows], [len(each) for each in found], codes))
            size += len(codes)
            if size >= TOKENS_AT_ONCE:
                yield made(block, words, held)
                block, words, held, size = block + 1, {}, [], 0
        if held:
            yield made(block, words, held)

    def made(block, words, held):
        *lists, codes = zip(*held)
        hashes = np.array([xxhash.xxh64_intdigest(w) for w in words], np.uint64)
        values = [block, *([v for part in parts for v in part] for parts in lists), pack(hashes), pack(np.concatenate(codes))]
        return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    schema = to_arrow_schema(BLOCK)
    return docs.select(F.col("doc_id").cast("bigint"), (~in_fold("doc_id", FOLDS, HELD_OUT)).alias("trained"), "text").mapInArrow(index, BLOCK)


class Block:
    """The tokens of a block, with sorted keys for its words and for its pairs of neighbouring words."""

    def __init__(self, row: dict):
        self.sizes, self.codes, self.hashes = np.array(row["sizes"]), unpack(row["codes"], np.int32), unpack(row["hashes"], np.uint64)
        self.text = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.trained = np.array(row["trained"])[self.text]
        followed = np.ones(len(self.codes), bool)
        followed[np.cumsum(self.sizes) - 1] = False
        self.places = np.flatnonzero(followed)
        self.first, self.second = self.codes[self.places], self.codes[self.places + 1]
        self.order = np.argsort(self.hashes)
        self.pairs, self.pair = np.unique(self.hashes[self.first] << np.uint64(1) ^ self.hashes[self.second], return_inverse=True)

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """How often the training texts have each word and each pair, in the order of the keys."""
        return (np.bincount(self.codes, self.trained, len(self.hashes))[self.order],
                np.bincount(self.pair, self.trained[self.places], len(self.pairs)))


def _sent(block: int, pairs: bool, keys: np.ndarray, amounts: list[np.ndarray], parts: int) -> pa.RecordBatch:
    """A row for each range of the sorted keys, which are sent as differences."""
    edges = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64((2**64 - 1) // parts))
    rows = [{"pairs": pairs, "part": part, "block": block, "keys": pack(np.diff(keys[a:b], prepend=np.uint64(0))), "amounts": [pack(v[a:b]) for v in amounts]}
            for part, (a, b) in enumerate(zip([0, *edges], [*edges, len(keys)])) if a < b]
    return pa.RecordBatch.from_pylist(rows, schema=to_arrow_schema(SENT))


def send_counts(blocks: DataFrame, parts: int) -> DataFrame:
    def send(batches):
        for (row,) in _rows(batches, 1):
            block = Block(row)
            words, pairs = block.counts()
            yield _sent(row["block"], False, block.hashes[block.order], [words], parts)
            yield _sent(row["block"], True, block.pairs, [pairs], parts)

    return blocks.mapInArrow(send, SENT)


def add_up(sent: DataFrame) -> DataFrame:
    """For each row, the sums of its keys' amounts over all blocks.

    One row of each range also says how many distinct keys have a first sum of
    0, 1, 2, 3, 4, and more.
    """

    def add(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        keys = [np.cumsum(unpack(r["keys"], np.uint64), dtype=np.uint64) for r in rows]
        ends = np.cumsum([len(k) for k in keys])[:-1]
        _, place = np.unique(np.concatenate(keys), return_inverse=True)
        sums = [np.bincount(place, np.concatenate([unpack(v, np.float64) for v in amounts])) for amounts in zip(*(r["amounts"] for r in rows))]
        frequencies = np.bincount(np.minimum(sums[0], 5).astype(int), minlength=6)
        answers = zip(*(np.split(s[place], ends) for s in sums))
        return pa.Table.from_pylist([{"pairs": r["pairs"], "part": r["part"], "block": r["block"], "sums": [pack(s) for s in answer],
                                      "frequencies": None if i else frequencies} for i, (r, answer) in enumerate(zip(rows, answers))], schema=to_arrow_schema(ANSWER))

    return sent.groupBy("pairs", "part").applyInArrow(add, ANSWER)


def _answer(answers: list[dict], pairs: bool, column: int = 0) -> np.ndarray:
    """A block's sums, in the order of its keys."""
    found = sorted((r for r in answers if r["pairs"] == pairs), key=lambda r: r["part"])
    return np.concatenate([np.zeros(0), *(unpack(r["sums"][column], np.float64) for r in found)])


def discounts(frequencies: list[int]) -> list[float]:
    """What words counted once, twice, and more often give up for unseen ones (modified Kneser-Ney discounts).

    Estimated from how many words occur one to four times in training.
    """
    once, twice, thrice, four = (n + 1 for n in frequencies[1:5])
    share = once / (once + 2 * twice)
    found = (1 - 2 * share * twice / once, 2 - 3 * share * thrice / twice, 3 - 4 * share * four / thrice)
    return [min(max(d, 0.05), most) for d, most in zip(found, (0.95, 1.5, 2.0))]


def walk(blocks: DataFrame, counted: DataFrame, total: int, frequencies: list[int]) -> DataFrame:
    """Score texts up to the weights of the failure arcs that they take, which are listed.

    A failure arc's weight depends on all arcs of its state.  Each training
    token that passes an arc brings its share of that arc's probability, and of
    the next word's own one, so that the sums over all blocks are right.
    """
    given, distinct = discounts(frequencies), sum(frequencies[1:])
    # The words' discounts add up to the probability of the unknown word.
    unknown = max(PSEUDO_COUNT, given[0] * frequencies[1] + given[1] * frequencies[2] + given[2] * sum(frequencies[3:]))
    left_out = np.array([-unknown, *given])

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        (row,), answers = table.to_pylist(), answers.to_pylist()
        block = Block(row)
        n, add = np.zeros(len(block.hashes)), lambda where, values: np.bincount(where, values, len(block.sizes))
        n[block.order] = _answer(answers, False)
        seen = _answer(answers, True)[block.pair]
        single = (n - left_out[np.minimum(n, 3).astype(int)]) / max(1, total)
        plain = np.log10((n + PSEUDO_COUNT) / (total + PSEUDO_COUNT * (distinct + 1)))
        text, arc = block.text[block.places], seen >= PAIR_COUNT
        first, second, times = block.first[arc], block.second[arc], seen[arc]
        p = (times - DISCOUNT) / n[first]
        scores = add(block.text, np.log10(single)[block.codes]) + add(text[arc], np.log10(p) - np.log10(single)[second])
        share = block.trained[block.places][arc] / times
        amounts = [np.bincount(first, share * v, len(n)) for v in (p, single[second])]
        # A word seen once has no arcs, and its failure arc no weight.
        failed = ~arc & (n[block.first] >= PAIR_COUNT)
        wanted = amounts[0] > 0
        wanted[block.first[failed]] = True
        sent = block.order[wanted[block.order]]
        place = np.zeros(len(n), np.int32)
        place[sent] = np.arange(len(sent))
        return pa.Table.from_pylist([{
            "block": row["block"], "doc_id": row["doc_id"], "n_tokens": block.sizes, "n_known": add(block.text, n[block.codes] > 0).astype(np.int64),
            "base_score": add(block.text, plain[block.codes]), "score": scores, "failed_texts": pack(text[failed].astype(np.int32)),
            "failed_words": pack(place[block.first[failed]]), "keys": pack(block.hashes[sent]), "amounts": [pack(v[sent]) for v in amounts]}], schema=to_arrow_schema(WALKED))

    return blocks.groupBy("block").cogroup(counted.groupBy("block")).applyInArrow(score, WALKED)


def add_failures(walked: DataFrame, parts: int) -> DataFrame:
    """Complete the scores by the weights of the failure arcs taken; a row per text."""

    def send(batches):
        for (row,) in _rows(batches, 1):
            yield _sent(row["block"], False, unpack(row["keys"], np.uint64), [unpack(v, np.float64) for v in row["amounts"]], parts)

    def complete(table: pa.Table, answers: pa.Table) -> pa.Table:
        (row,), answers = table.to_pylist(), answers.to_pylist()
        rest, rest_single = (np.maximum(1 - _answer(answers, False, k), 1e-6) for k in (0, 1))
        failure = np.log10(rest / rest_single)[unpack(row["failed_words"], np.int32)]
        row["score"] = np.array(row["score"]) + np.bincount(unpack(row["failed_texts"], np.int32), failure, len(row["score"]))
        return pa.Table.from_arrays([pa.array(row[f.name], f.type) for f in to_arrow_schema(SCORED)], schema=to_arrow_schema(SCORED))

    sums = add_up(walked.select("block", "keys", "amounts").mapInArrow(send, SENT))
    return walked.drop("keys", "amounts").groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(complete, SCORED)


def score_texts(docs: DataFrame) -> DataFrame:
    """Score every text; the model learns from the documents outside the held-out fold.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (single words with a pseudo-count) and score, both
    log10 probabilities of the text.  A null text counts as empty: its end alone.
    """
    blocks = staged(index_texts(docs), "indexed-texts")
    sizes = blocks.select(F.explode(F.arrays_zip("trained", "sizes")).alias("t")).select("t.*")
    size, total = sizes.agg(F.coalesce(F.sum("sizes"), F.lit(0)), F.coalesce(F.sum(F.when(F.col("trained"), F.col("sizes"))), F.lit(0))).first()
    parts = size // TOKENS_AT_ONCE + 1
    counted = staged(add_up(send_counts(blocks, parts)), "counted-words")
    few = dict(counted.where("not pairs").select(F.posexplode("frequencies")).groupBy("pos").agg(F.sum("col")).collect())
    walked = staged(walk(blocks, counted, total, [few.get(k, 0) for k in range(6)]), "walked-texts")
    return add_failures(walked, parts).select(
        "doc_id", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"), "n_tokens", "n_known",
        F.lit(total).cast("bigint").alias("train_tokens"), "base_score", "score")
