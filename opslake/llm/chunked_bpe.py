"""Encode texts to byte-pair ids and back, encoding passages that texts share only once.

A rolling hash over the last characters cuts every text into chunks.  The cuts
depend on the content alone, so a passage gives the same chunks wherever it
stands, and each worker encodes a chunk once for all texts that hold it.  A cut
before a space and a word changes no id.  Long runs without such a place are
cut anywhere; there the text around the cut is encoded again, in a window that
grows until it agrees with both chunks.
"""

from __future__ import annotations

import base64
import os
import re

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.frames import per_text

# One cut in so many places between words, and the characters that decide about it.
WORDS_PER_CHUNK, DECIDING = 32, 8
# A chunk that has grown so long without a place between words is cut anywhere.
LONGEST_CHUNK = 4096
# Characters kept in a worker's memory with their ids.
CACHED_CHARACTERS = 20_000_000
# Characters encoded again on the right of a cut at first.
REACH = 64
SPECIAL = "<|endoftext|>"
# No word's end depends on more characters after it than this.
LOOK_AHEAD = len(SPECIAL)
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Characters that the two tokenizer libraries may class differently: letters of newer Unicode versions.
NEW_LETTERS = re.compile("[\U00030000-\U0010FFFF]")


def _hashed(codes: np.ndarray, places: np.ndarray, one_in: int) -> np.ndarray:
    """Those places whose ``DECIDING`` characters before them hash to 0 among ``one_in`` values."""
    places = places[places >= DECIDING]
    value = np.zeros(len(places), np.uint32)
    for k in range(DECIDING, 0, -1):
        value = value * np.uint32(1664525) + codes[places - k]
    return places[(value * np.uint32(2654435769) >> np.uint32(16)) % np.uint32(one_in) == 0]


def cuts(text: str) -> tuple[list[int], set[int]]:
    """Ends of the chunks of a text, and those among them that may lie inside a word."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    # White space is 32 or lower, 133, 160, or lies between 5760 and 12288; other characters there are few.
    solid = (codes > 32) & (codes != 133) & (codes != 160) & ((codes < 5760) | (codes > 12288))
    between = np.flatnonzero((codes[:-1] == 32) & solid[1:])
    ends, inside = [], set()
    start = 0
    for end in [*_hashed(codes, between, WORDS_PER_CHUNK).tolist(), len(text)]:
        while end - start > LONGEST_CHUNK:
            # The last place between words in reach, or else a place chosen by its characters.
            near = between[np.searchsorted(between, start + LONGEST_CHUNK // 2):np.searchsorted(between, start + LONGEST_CHUNK)]
            anywhere = _hashed(codes, np.arange(start + LONGEST_CHUNK // 2, start + LONGEST_CHUNK), LONGEST_CHUNK // 8)
            start = int(near[0] if len(near) else anywhere[0] if len(anywhere) else start + LONGEST_CHUNK)
            ends.append(start)
            if not len(near):
                inside.add(start)
        if end > start:
            ends.append(end)
            start = end
    return ends, inside


class ChunkEncoder:
    """Byte-pair ids of texts, and texts of ids; the vocabulary files lie in ``folder``."""

    def __init__(self, folder: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.exact = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
        self.exact.no_truncation()
        self.exact.no_padding()
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        special = {SPECIAL: self.exact.token_to_id(SPECIAL)}
        # The same vocabulary in a library that is several times faster, but doesn't tell where words start.
        self.fast = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.spelling = {rank: token for token, rank in ranks.items()} | {special[SPECIAL]: SPECIAL.encode()}
        self.chunks: dict[str, np.ndarray] = {}
        self.held = 0

    def _fresh(self, text: str) -> np.ndarray:
        if NEW_LETTERS.search(text):
            ids = self.exact.encode(text, add_special_tokens=False).ids
        elif SPECIAL in text:
            ids = self.fast.encode(text, allowed_special="all")
        else:
            ids = self.fast.encode_ordinary(text)
        return np.array(ids, np.int32)

    def chunk(self, text: str) -> np.ndarray:
        ids = self.chunks.get(text)
        if ids is None:
            if self.held > CACHED_CHARACTERS:
                self.chunks.clear()
                self.held = 0
            ids = self.chunks[text] = self._fresh(text)
            self.held += len(text)
        return ids

    def _word_starts(self, text: str) -> dict[int, int]:
        """Place of every word in ``text``, with the number of ids before it."""
        found = self.exact.encode(text, add_special_tokens=False)
        words, places = found.word_ids, found.offsets
        return {places[i][0]: i for i in range(len(words)) if not i or words[i] != words[i - 1]}

    def _repaired(self, left: str, right: str, known: int) -> tuple[int, np.ndarray, int, int] | None:
        """How the ids of two neighbouring chunks join.

        ``known`` is a place in ``left`` where a word of the whole text starts.
        Returns how many ids of ``left`` stay, the ids in between, how many ids
        of ``right`` they replace, and the place in ``right`` from which its own
        ids hold.  None: the chunks don't agree with any window.
        """
        before, after = self._word_starts(left), self._word_starts(right)
        safe = [s for s in before if known <= s <= len(left) - LOOK_AHEAD]
        reach = REACH
        while safe:
            window = left[safe[-1]:] + right[:reach]
            cut = len(left) - safe[-1]
            for place, n in self._word_starts(window).items():
                if cut <= place <= len(window) - LOOK_AHEAD and place - cut in after:
                    return before[safe[-1]], self._fresh(window)[:n], after[place - cut], place - cut
            if reach >= len(right):
                break
            reach *= 4
        return None

    def encode(self, text: str) -> np.ndarray:
        ends, inside = cuts(text)
        pieces = [text[a:b] for a, b in zip([0, *ends], ends)]
        ids = [self.chunk(piece) for piece in pieces]
        if inside:
            known = skipped = 0
            for i, end in enumerate(ends[:-1]):
                if end not in inside:
                    known = skipped = 0
                    continue
                joined = self._repaired(pieces[i], pieces[i + 1], known)
                if joined is None:
                    return self._fresh(text)
                stay, between, replaced, known = joined
                ids[i] = np.concatenate([ids[i][:stay - skipped], between])
                ids[i + 1], skipped = ids[i + 1][replaced:], replaced
        return np.concatenate(ids) if ids else np.zeros(0, np.int32)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.spelling.__getitem__, ids.tolist())).decode(errors="replace")


_ENCODERS: dict[str, ChunkEncoder] = {}


def shared_encoder(folder: str | None = None) -> ChunkEncoder:
    """This process's encoder, kept from task to task with the chunks it knows (default folder: ``TOKENIZER_DIR``)."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    if folder not in _ENCODERS:
        _ENCODERS[folder] = ChunkEncoder(folder)
    return _ENCODERS[folder]


def encode_documents(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """doc_id, ``ids`` and ``decoded`` (the text that these ids give) for every row.

    A null text counts as empty and has no ids.  Repeated rows and rows without
    an id are encoded like any other; other columns are ignored.  Texts of any
    length are encoded whole.
    """

    def prepare():
        encoder = shared_encoder(folder)
        return lambda texts: [(ids, encoder.decode(ids)) for ids in map(encoder.encode, texts)]

    return per_text(docs, prepare, "ids array<int>, decoded string")


def token_digests(encoded: DataFrame) -> DataFrame:
    """Number of ids and checksums of the ids and of the decoded text."""
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
