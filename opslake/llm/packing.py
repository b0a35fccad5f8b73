"""Pack tokenised documents into fixed-length training sequences with little padding.

Lengths, not documents, are packed: a histogram of piece lengths is small
whatever the corpus size.  Lengths are placed longest first, each into the
shortest open pack that still has room, and equal packs are handled as one
pattern with a count.  The patterns are then joined back to the pieces by
their rank within each length.
"""

from __future__ import annotations

import base64
import os
import re
import struct
import zlib
from bisect import insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.frames import staged
from opslake.operators.ranking import with_position

SEQUENCE_LENGTH = 1024
END_ID = 0
SPECIAL_TEXT, SPECIAL_ID = "<|endoftext|>", 50256
# How the byte-level vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A space inside or at the end of a longer run of white space: there the text
# cannot be tokenised space by space.
SPACE_RUN = re.compile(r"\s (?:\s|\Z)")
CACHED_WORDS = 700_000

PIECES = "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint"


def little_endian(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class _Encoded(dict):
    """Token ids, as bytes, of each distinct space-separated word met so far."""

    def __init__(self, encode, before: str):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self[word] = self.encode(self.before + word)
        return ids


class ByteTokenizer:
    """Byte-pair encoding of whole texts to little-endian 32-bit ids.

    Words repeat, so each is encoded once and then looked up; a word keeps the
    space before it, as in the vocabulary, which gives the ids of the whole
    text except around runs of white space, and such texts are encoded whole.
    """

    def __init__(self, ranks_path: str):
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        coding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.encode = lambda text: little_endian(coding.encode_ordinary(text))
        self.first, self.later = _Encoded(self.encode, ""), _Encoded(self.encode, " ")

    def _part(self, text: str) -> bytes:
        if SPACE_RUN.search(text):
            return self.encode(text)
        first, *later = text.split(" ")
        return self.first[first] + b"".join(map(self.later.__getitem__, later))

    def ids(self, text: str) -> bytes:
        return little_endian([SPECIAL_ID]).join(map(self._part, text.split(SPECIAL_TEXT)))


def token_pieces(docs: DataFrame, ranks_path: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Tokenise each text, end it with ``END_ID`` and cut it into pieces of ``length`` ids and a last, shorter one.

    A null text counts as empty and gives one piece, the end id.  The ranks
    file is read on every worker (default: in the folder ``TOKENIZER_DIR``).
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = ByteTokenizer(ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
        end = little_endian([END_ID])
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = tokenizer.ids(text.as_py() or "") + end
                total = len(ids) // 4
                for start in range(0, total, length):
                    piece = ids[4 * start:4 * (start + length)]
                    rows.append((doc_id, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                             names=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(cut, PIECES)


def pack_lengths(histogram: dict[int, int], size: int = SEQUENCE_LENGTH) -> list[tuple[int, int, int, int, int, int]]:
    """Shortest-pack-first packing of a length histogram.

    Returns rows (length, first rank, last rank, first sequence, pieces of this
    length per sequence, offset of the first), ranks starting at 1 within each
    length.  At most two patterns appear per distinct length, so the result is
    bounded by the sequence size, not by the corpus.
    """
    open_packs: list[tuple[int, int, int, tuple]] = []  # (filled, tie-breaker, packs, ((length, times), ...)), shortest first
    done, made = [], 0

    def put(filled: int, packs: int, content: tuple) -> None:
        nonlocal made
        made += 1
        if filled < size:
            insort(open_packs, (filled, made, packs, content))
        else:
            done.append((packs, content))

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if open_packs and open_packs[0][0] + length <= size:
                filled, _, packs, content = open_packs.pop(0)
                # As many of this length as fit, unless too few are left to fill every pack.
                times = max(1, min((size - filled) // length, left // packs))
                used = min(packs, left)
                if used < packs:
                    put(filled, packs - used, content)
            else:
                filled, content = 0, ()
                times = min(size // length, left)
                used = left // times
            put(filled + times * length, used, (*content, (length, times)))
            left -= used * times
    rows, sequence, ranks = [], 0, dict.fromkeys(histogram, 1)
    for packs, content in done + [(packs, content) for _, _, packs, content in open_packs]:
        offset = 0
        for length, times in content:
            first = ranks[length]
            ranks[length] += packs * times
            rows.append((length, first, ranks[length] - 1, sequence, times, offset))
            offset += length * times
        sequence += packs
    return rows


def pack_documents(docs: DataFrame, ranks_path: str | None = None, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Place every token of every document in a sequence of at most ``length`` ids.

    One row per piece: its place in the document (``start``, ``length``,
    ``doc_tokens``), a checksum of its ids, and its place in the training set
    (``sequence_id``, ``offset``; gapless from 0).  An empty table packs to
    nothing; repeated rows are packed as often as they occur.
    """
    spark = docs.sparkSession
    pieces = staged(token_pieces(docs, ranks_path, length), "token-pieces")
    histogram = {n: count for n, count in pieces.groupBy("length").count().collect()}  # at most `length` rows
    slots = spark.createDataFrame(
        pack_lengths(histogram, length),
        "length bigint, first bigint, last bigint, sequence bigint, times bigint, place bigint")
    ranked = with_position(pieces, [F.col("doc_id"), F.col("start")], "rank", group="length")
    nth = F.col("rank") - F.col("first")
    return ranked.join(F.broadcast(slots), "length").where(F.col("rank").between(F.col("first"), F.col("last"))).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens",
        (F.col("sequence") + F.floor(nth / F.col("times"))).cast("bigint").alias("sequence_id"),
        (F.col("place") + nth % F.col("times") * F.col("length")).cast("bigint").alias("offset"))
