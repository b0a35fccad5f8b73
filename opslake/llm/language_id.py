"""Identify the language of a text by compression.

One raw-content dictionary per language is filled with sample text.  A text
compresses best with the dictionary of its own language, since the dictionary
already holds its words; the smallest result names the language.
"""

from __future__ import annotations

from collections.abc import Iterable

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opslake.llm.frames import in_fold, per_text

UNDETERMINED = "und"
FOLDS, HELD_OUT = 3, 1
# Documents sampled per language, and bytes of text that a dictionary holds.
SAMPLED_DOCUMENTS = 400
DICTIONARY_BYTES = 64_000
LEVEL = 3
# Long texts are compressed in blocks, so that they keep relying on the dictionary.
BLOCK_BYTES = 4_000
# The least lead over the second-best language, as a share of its size, to trust a result.
NARROW = 0.01

_TO_SPACE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def letters_only(text: str) -> bytes:
    """Lower-case words, everything else in ASCII as single spaces: marks and layout don't tell languages apart."""
    return b" ".join(text.lower().encode().translate(_TO_SPACE).split())


def build_dictionary(texts: Iterable[str], size: int = DICTIONARY_BYTES) -> bytes:
    """Pieces of the sample texts up to ``size`` bytes, as many texts as possible."""
    cleaned = [t for t in map(letters_only, texts) if t]
    share = max(200, size // max(1, len(cleaned)))
    pieces = [t[(len(t) - share) // 2:][:share] if len(t) > share else t for t in cleaned]
    return b" ".join(pieces)[-size:]


class CompressionClassifier:
    def __init__(self, dictionaries: dict[str, bytes]):
        self.coders = []
        for name, content in sorted(dictionaries.items()):
            held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            held.precompute_compress(level=LEVEL)
            self.coders.append((name, zstandard.ZstdCompressor(dict_data=held, write_content_size=False)))

    def classify(self, text: str) -> tuple[str, float, bool]:
        """Language, its lead from 0 to 1, and whether the lead is wide enough to trust."""
        if not self.coders or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, False
        content = letters_only(text) or text.encode()
        blocks = [content[i:i + BLOCK_BYTES] for i in range(0, len(content), BLOCK_BYTES)]
        sizes = sorted((sum(len(coder.compress(b)) for b in blocks), name) for name, coder in self.coders)
        lead = 1 - sizes[0][0] / sizes[1][0] if len(sizes) > 1 else 1.0
        return sizes[0][1], lead, lead >= NARROW


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """One dictionary per language from about ``SAMPLED_DOCUMENTS`` training documents each."""
    known = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull() & F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold("doc_id", FOLDS, HELD_OUT))
    counts = {lang: n for lang, n in known.groupBy("lang").count().collect()}  # one row per language
    if not counts:
        return {}
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40))
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen = chosen | ((F.col("lang") == lang) & (place <= int(min(1.0, SAMPLED_DOCUMENTS / n) * (1 << 40))))
    texts: dict[str, list[tuple[int, str]]] = {}
    for doc_id, text, lang in known.where(chosen).collect():
        texts.setdefault(lang, []).append((doc_id, text))
    return {lang: build_dictionary(t for _, t in sorted(rows, key=lambda r: (r[0] is None, r[0]))) for lang, rows in texts.items()}


def identify_languages(docs: DataFrame, training: DataFrame | None = None) -> DataFrame:
    """doc_id, held_out, lang_pred, score and ``confident`` for every document.

    ``und`` stands for null texts and texts without a letter, and for all texts
    when no language could be learned.  ``confident`` is false where the two
    best languages are too close.
    """
    dictionaries = learn_dictionaries(docs if training is None else training)

    def prepare():
        classifier = CompressionClassifier(dictionaries)
        return lambda texts: map(classifier.classify, texts)

    found = per_text(docs, prepare, "lang_pred string, score double, confident boolean")
    return found.select("doc_id", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"), "lang_pred", "score", "confident")
