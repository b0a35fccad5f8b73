"""Keep documents whose lines are mostly content.

A linear-chain conditional random field labels every line of a text as content
or boilerplate: each line votes by its looks, and neighbouring lines tend to
share a label.  Viterbi decoding finds the best labels for the whole text, and
the share of characters in content lines decides.  Plain counts of symbols and
repetition come along, and reject texts that are too short or repeat themselves.
"""

from __future__ import annotations

from collections import Counter
from operator import eq

import numpy as np
from pyspark.sql import DataFrame

from opslake.llm.frames import labelled_sample, per_text

FOLDS, HELD_OUT = 4, 2
# Labelled documents the field is fitted on, at most.
SAMPLE_ROWS = 3_000
CONTENT_SHARE = 0.5
# Labelled texts are fitted in stretches of at most so many lines, so a long one does not stretch the arrays of all.
STRETCH_LINES = 200
LEAST_WORDS, MOST_REPEATED_PERCENT, REPEAT_WINDOW = 10, 20, 5
STEPS, RATE, PENALTY = 80, 0.3, 1e-3

SYMBOLS = b"#*$%&|<>"
_UPPER, _DIGITS, _MARKS = bytes(range(65, 91)), b"0123456789", b"!?;=/\\_{}[]()+~^@"


def line_looks(line: bytes, words: list[bytes], repeated: bool) -> list[float]:
    """What a line votes with: shares of capitals, digits, symbols and marks, word shape, and repetition."""
    n, size = max(1, len(words)), max(1, len(line))
    share = lambda members: (len(line) - len(line.translate(None, members))) / size
    return [1.0, min(1.0, 2 * share(_UPPER)), min(1.0, 4 * share(_DIGITS)), min(1.0, 8 * share(SYMBOLS)), min(1.0, 8 * share(_MARKS)),
            1 - len(set(words)) / n, sum(map(eq, words, words[1:])) / n, min(1.0, size / n / 20), float(len(words) < 4), float(repeated)]


class LineField:
    """Two labels (0 boilerplate, 1 content): weights of the looks and of label changes."""

    def __init__(self, texts: list[tuple[np.ndarray, int]]):
        """Maximise the likelihood of the labels, every line carrying that of its text, by gradient ascent."""
        self.looks, self.change = np.zeros((10, 2)), np.zeros((2, 2))
        self.looks[0, 1] = 0.1  # with nothing learned, lines are content
        if not texts:
            return
        stretches = [(looks[k:k + STRETCH_LINES], y, len(looks)) for looks, y in texts for k in range(0, len(looks), STRETCH_LINES)]
        longest, count = max(len(x) for x, _, _ in stretches), len(texts)
        x, inside = np.zeros((len(stretches), longest, 10)), np.zeros((len(stretches), longest), bool)
        for i, (looks, _, _) in enumerate(stretches):
            x[i, :len(looks)], inside[i, :len(looks)] = looks, True
        label, lines = (np.array(c) for c in list(zip(*stretches))[1:])
        weight = 1 / lines[inside.nonzero()[0]]  # every text counts the same, however many lines it has
        truth = np.eye(2)[label]
        found = []
        for _ in range(STEPS):
            scores = x @ self.looks
            ahead, behind = scores.copy(), np.zeros_like(scores)
            for t in range(1, longest):
                step = np.logaddexp.reduce(ahead[:, t - 1, :, None] + self.change, axis=1) + scores[:, t]
                ahead[:, t] = np.where(inside[:, t, None], step, ahead[:, t - 1])
            for t in range(longest - 2, -1, -1):
                step = np.logaddexp.reduce(self.change + (scores[:, t + 1] + behind[:, t + 1])[:, None], axis=2)
                behind[:, t] = np.where(inside[:, t + 1, None], step, 0)
            whole = np.logaddexp.reduce(ahead[:, -1], axis=1)[:, None, None]
            chance = np.exp(ahead + behind - whole)
            miss = (truth[:, None] - chance)[inside] * weight[:, None]
            pairs = np.exp(ahead[:, :-1, :, None] + self.change + (scores + behind)[:, 1:, None] - whole[..., None])
            both = np.eye(4)[label * 3].reshape(-1, 1, 2, 2) - pairs
            share = inside[:, 1:, None, None] / lines[:, None, None, None]
            self.looks += RATE * (10 * x[inside].T @ miss / count - PENALTY * self.looks)
            self.change += RATE * ((both * share).sum((0, 1)) / count - PENALTY * self.change)
            found.append((self.looks.copy(), self.change.copy()))
        # The last weights may swing around the best ones, so the second half's mean counts.
        self.looks, self.change = (np.mean(c, axis=0) for c in zip(*found[STEPS // 2:]))

    def labels(self, looks: np.ndarray) -> list[int]:
        """The likeliest labels of a text's lines (Viterbi)."""
        (stay0, to1), (to0, stay1) = self.change.tolist()
        bad, good, back = 0.0, 0.0, []
        for vote0, vote1 in (looks @ self.looks).tolist():
            from0, from1 = bad + stay0 < good + to0, bad + to1 < good + stay1
            bad, good = max(bad + stay0, good + to0) + vote0, max(bad + to1, good + stay1) + vote1
            back.append((from0, from1))
        label, found = int(good >= bad), []
        for step in reversed(back):
            found.append(label)
            label = int(step[label])
        return found[::-1]


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words inside a run of ``window`` words that occurs at least twice in the text."""
    runs = list(zip(*(words[k:] for k in range(window))))
    counts = Counter(runs)
    if len(counts) == len(runs):
        return 0
    covered, end = 0, 0
    for start, run in enumerate(runs):
        if counts[run] > 1:
            covered += start + window - max(start, end)
            end = start + window
    return covered


def text_lines(text: str) -> tuple[np.ndarray, list[int], int, list[bytes]]:
    """Looks and sizes of the lines that have words, how many of these repeat an earlier line, and all words."""
    looks, sizes, seen, again, all_words = [], [], set(), 0, []
    for line in text.encode().split(b"\n"):
        if words := line.split():
            repeated = line in seen
            seen.add(line)
            again += repeated
            looks.append(line_looks(line, words, repeated))
            sizes.append(len(line))
            all_words += words
    return np.array(looks).reshape(-1, 10), sizes, again, all_words


def judge_text(text: str, field: LineField) -> tuple:
    looks, sizes, again, words = text_lines(text)
    content = text.encode()
    repeated = repeated_words(words)
    failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED_PERCENT * len(words)
    kept = sum(s for s, label in zip(sizes, field.labels(looks)) if label)
    share = kept / sum(sizes) if sizes else 0.0
    spaces = len(content) - len(content.translate(None, b" \t\n\x0b\x0c\r"))
    return (len(words), len(text) - spaces, len(content) - len(content.translate(None, SYMBOLS)), again, repeated, failed,
            not failed and share >= CONTENT_SHARE, share)


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Counts, base_failed, kept and the content share of every document.

    A null text has no words and is rejected.  Without quality labels every
    line counts as content, so only the counts reject.
    """
    sample = labelled_sample(docs, labels, "quality", FOLDS, HELD_OUT, SAMPLE_ROWS)
    lines = [(text_lines(text)[0], int(label > 0)) for text, label in sample]
    field = LineField([(looks, label) for looks, label in lines if len(looks)])

    def prepare():
        return lambda texts: [judge_text(t, field) for t in texts]

    return per_text(docs, prepare, "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, "
                                   "n_repeat_words bigint, base_failed boolean, kept boolean, content_share double")
