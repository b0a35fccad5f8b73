"""Score text quality with gradient-boosted trees over document statistics.

Statistics are cut into histogram bins; trees of fixed depth are grown on the
bins and kept as flat arrays, so a whole batch walks down all trees together.
"""

from __future__ import annotations

from operator import eq

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from opslake.llm.frames import in_fold, labelled_sample, per_text

FOLDS, HELD_OUT = 4, 2
ACCEPTED_SCORE = 0.7
# Labelled documents the trees are fitted on, at most.
SAMPLE_ROWS = 10_000
TREES, DEPTH, BINS, RATE, SMOOTHING = 80, 4, 32, 0.15, 5.0

_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" ", b"\n", b".,;:", b"!?",
           b"#*$%&|<>", b"\"'()[]{}=/\\_-+@~^`")
_GROUP_OF = np.full(256, len(_GROUPS))
for _number, _members in enumerate(_GROUPS):
    _GROUP_OF[list(_members)] = _number


def document_statistics(text: str, compressor: zstandard.ZstdCompressor) -> np.ndarray:
    """Shares of character groups, word shape and repetition, line repetition and compressibility."""
    content = text.encode()
    size = max(1, len(content))
    per_byte = np.bincount(np.frombuffer(content, np.uint8), minlength=256)
    groups = np.bincount(_GROUP_OF, weights=per_byte, minlength=len(_GROUPS) + 1) / size
    words, lines = content.split(), content.split(b"\n")
    n = max(1, len(words))
    shape = (np.log1p(len(words)), len(content) / n, len(set(words)) / n, sum(map(eq, words, words[1:])) / n,
             max(map(len, words), default=0), len(set(lines)) / len(lines), np.log1p(len(words) / len(lines)),
             len(compressor.compress(content)) / size)
    return np.array((*groups, *shape))


class BoostedTrees:
    """Complete binary trees in flat arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        """Fit the log-odds of ``y`` (0 or 1) with second-order boosting on binned columns."""
        rate = (y.sum() + 1) / (len(y) + 2)
        self.start = float(np.log(rate / (1 - rate)))
        self.column = np.zeros((TREES, 2**DEPTH - 1), int)
        self.cut = np.full((TREES, 2**DEPTH - 1), np.inf)
        self.value = np.zeros((TREES, 2**DEPTH))
        if not len(y):
            return
        edges = np.quantile(x, np.arange(1, BINS) / BINS, axis=0).T
        bins = np.stack([np.searchsorted(e, c, side="left") for e, c in zip(edges, x.T)], axis=1)
        columns, margin = x.shape[1], np.full(len(y), self.start)
        for tree in range(TREES):
            p = 1 / (1 + np.exp(-margin))
            slope, bend = y - p, p * (1 - p)
            node = np.zeros(len(y), int)
            for level in range(DEPTH):
                cells = (node[:, None] * columns + np.arange(columns)) * BINS + bins
                shape = (2**level, columns, BINS)
                sums = [np.bincount(cells.ravel(), np.repeat(w, columns), np.prod(shape)).reshape(shape).cumsum(2) for w in (slope, bend)]
                (g, h), (all_g, all_h) = sums, [s[:, :, -1:] for s in sums]
                gain = g**2 / (h + SMOOTHING) + (all_g - g)**2 / (all_h - h + SMOOTHING) - all_g**2 / (all_h + SMOOTHING)
                gain[:, :, -1] = 0
                best = gain.reshape(2**level, -1).argmax(1)
                column, cut = best // BINS, best % BINS
                places = 2**level - 1 + np.arange(2**level)
                self.column[tree, places] = column
                self.cut[tree, places] = np.where(cut < BINS - 1, edges[column, np.minimum(cut, BINS - 2)], np.inf)
                node = 2 * node + (bins[np.arange(len(y)), column[node]] > cut[node])
            g, h = (np.bincount(node, w, 2**DEPTH) for w in (slope, bend))
            self.value[tree] = RATE * g / (h + SMOOTHING)
            margin += self.value[tree, node]

    def score(self, x: np.ndarray) -> np.ndarray:
        margin = np.full(len(x), self.start)
        rows = np.arange(len(x))
        for column, cut, value in zip(self.column, self.cut, self.value):
            node = np.zeros(len(x), int)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (x[rows, column[node]] > cut[node])
            margin += value[node - (2**DEPTH - 1)]
        return 1 / (1 + np.exp(-margin))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score (0 to 1, higher is better) and predicted (1: keep) for every document.

    Null texts are scored as empty ones.  Without any label every text gets the
    same score of one half.
    """
    statistics = lambda texts: np.stack([document_statistics(t, zstandard.ZstdCompressor(level=1)) for t in texts])
    sample = labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT, SAMPLE_ROWS)
    trees = BoostedTrees(statistics([t for t, _ in sample]) if sample else np.zeros((0, 1)), np.array([v for _, v in sample], float))

    def prepare():
        return lambda texts: [(float(s), int(s >= ACCEPTED_SCORE)) for s in trees.score(statistics(texts))]

    scored = per_text(docs, prepare, "score double, predicted int")
    return scored.select("doc_id", in_fold("doc_id", FOLDS, HELD_OUT).alias("held_out"), "score", "predicted")
