"""Score toxicity after undoing disguises such as ``1d10t``, ``i d i o t`` and ``iiidiot``.

A disguised word is read as a noisy copy of a plain one.  Every character may
stand for itself, for a look-alike letter, for a repeat or for a separator; a
Viterbi search over these readings under a character language model finds the
likeliest plain word.  The restored text is then scored by its words.

The character model counts the words of all documents outside the held-out
fold, if there is one; the weights of words, and the line that turns them into a
score, come from all labelled ones.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.frames import ROWS_AT_ONCE, in_fold, per_text, staged

FOLDS, HELD_OUT = 4, 2
TOXIC_SCORE = 0.3
CACHED_WORDS = 300_000
# Distinct keys counted in a task before they are passed on.
COUNTED_AT_ONCE = 500_000
# Words count as toxic from this weight on, and if more than this many toxic texts use them.
STRONG, FEW = 2, 2

# Letters that digits and marks often replace.
LOOK_ALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "|": "il", "+": "t"}
# Log costs of reading a character as a look-alike, as a repeat, or as nothing.
REPLACED, REPEATED, DROPPED = -0.7, -0.7, -8.0
# Log cost of reading a separator as the end of a word.
BROKEN = -2.0

# Words with look-alikes or separators between letters, look-alikes at either end, or a letter three times in a row.
DISGUISED = re.compile(
    r"[^\W\d_][013457-9@$!|+*._-]+[^\W\d_]|^[013457-9@$!|+]+[^\W\d_]|[^\W\d_][013457-9@]+$|([^\W\d_])\1\1")
PUNCTUATION = ".,;:!?*_-|+#%&$\"'()"
# At least three single characters set apart by spaces.
SPACED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?![^\W_])")
# Letters of scripts without look-alikes count as one, which keeps the character model small in any language.
OTHER_SCRIPTS = re.compile("[\u0530-\U0010ffff]")
_TO_SPACE = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


def plain_words(text: str) -> list[bytes]:
    return text.lower().encode().translate(_TO_SPACE).split()


def spaced_tokens(text: str) -> set[str]:
    """Distinct lower-case tokens between white space, with single letters set apart joined to one more token."""
    text = text.lower()
    tokens = set(text.split())
    if sum(len(t) == 1 for t in tokens) > 1:
        tokens.update(run.replace(" ", "-") for run in SPACED.findall(text))
    return tokens


def letter_runs(words: Counter) -> Counter:
    """Runs of three letters in the words, with two marks before each word and one after it."""
    runs = Counter()
    for word, n in words.items():
        padded = f"^^{OTHER_SCRIPTS.sub('\uffff', word.decode(errors='ignore'))}$"
        for i in range(len(padded) - 2):
            runs[padded[i:i + 3]] += n
    return runs


class Restorer:
    """Character model of plain words and the search for the likeliest reading of a disguised one."""

    def __init__(self, words: Counter):
        self.runs, self.seen = Counter(), Counter()
        self.known: dict[str, float] = {}
        self.learn(letter_runs(words))

    def learn(self, runs: dict[str, int]) -> None:
        for run, n in runs.items():
            for k in (0, 1, 2):
                self.runs[run[k:]] += n
                self.seen[run[k:-1]] += n

    def log_probability(self, context: str, letter: str) -> float:
        value = self.known.get(context + letter)
        if value is None:
            p, run = 1e-3, OTHER_SCRIPTS.sub("\uffff", context + letter)
            for k in (2, 1, 0):
                p = (self.runs[run[k:]] + 5 * p) / (self.seen[run[k:-1]] + 5)
            if len(self.known) >= CACHED_WORDS:
                self.known.clear()
            value = self.known[context + letter] = math.log(p)
        return value

    def words(self, token: str) -> list[bytes]:
        """The plain words in a token, and those of its likeliest reading if it looks disguised."""
        found = plain_words(token)
        token = token.rstrip(PUNCTUATION)
        if DISGUISED.search(token):
            found += self.restore(token).encode().split()
        return found

    def restore(self, token: str) -> str:
        """The likeliest reading, words set apart by spaces, in time proportional to the token's length."""
        paths: dict[str, tuple] = {"^^": (0.0, None)}  # last two letters: best score, and the reading as a chain of letters
        for c in token:
            after: dict[str, tuple] = {}

            def offer(context: str, score: float, read: tuple | None) -> None:
                if context not in after or score > after[context][0]:
                    after[context] = (score, read)

            letters = [(c, 0.0)] if c.isalpha() else [(x, REPLACED) for x in LOOK_ALIKES.get(c, "")]
            separates = c in " .*_-"
            for context, (score, read) in paths.items():
                for letter, cost in letters:
                    offer(context[1] + letter, score + cost + self.log_probability(context, letter), (read, letter))
                    if context[1] == letter:
                        offer(context, score + cost + REPEATED, read)
                if not c.isalpha():
                    offer(context, score + DROPPED * (not separates), read)
                if separates and context != "^^":
                    offer("^^", score + BROKEN + self.log_probability(context, "$"), (read, " "))
            paths = after
        read = max(((score + self.log_probability(context, "$"), read) for context, (score, read) in paths.items()), key=lambda end: end[0])[1]
        found = []
        while read:
            read, letter = read
            found.append(letter)
        return "".join(reversed(found))


def _forms(word: bytes) -> Iterable[bytes]:
    """A word and its beginnings, which inflected forms share."""
    return word + b"$", word[:4], word[:5], word[:6]


class WordForms(dict):
    """The forms of the words in each token met so far."""

    def __init__(self, restorer: Restorer):
        super().__init__()
        self.restorer = restorer

    def __missing__(self, token: str) -> tuple[bytes, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        forms = self[token] = tuple({f for w in self.restorer.words(token) for f in _forms(w)})
        return forms


class ToxicWords(dict):
    """Weights of each token met so far: how much likelier toxic texts use its words than clean ones do.

    There are three: by all labelled texts, by all but one toxic text with the
    word, and by all but one clean text with it.  A token without toxic words has none.
    """

    def __init__(self, restorer: Restorer, strong: dict[bytes, tuple[float, float, float]]):
        super().__init__()
        self.restorer, self.strong = restorer, strong

    def __missing__(self, token: str) -> tuple[float, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        found = [self.strong[f] for w in self.restorer.words(token) for f in _forms(w) if f in self.strong]
        weights = self[token] = tuple(map(max, zip(*found)))
        return weights

    def evidence(self, text: str) -> tuple[float, ...]:
        """By each of the three weights.  The strongest words decide; those typical of clean texts don't excuse them."""
        found = [weights for t in spaced_tokens(text) if (weights := self[t])]
        return tuple(sum(w * w for w in sorted((w for w in each if w > STRONG), reverse=True)[:3]) for each in zip(*found)) or (0.0, 0.0, 0.0)


def _fit_logistic(x: np.ndarray, y: np.ndarray, n: np.ndarray, penalty: float = 0.1) -> np.ndarray:
    """Newton's method for a small logistic regression with an intercept; each row stands for n equal ones."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + penalty * np.eye(len(w)), x.T @ (n * (y - p)) - penalty * w)
    return w


def _columns(batches: Iterable[pa.RecordBatch]) -> Iterator[list[list]]:
    """Columns as lists, of a bounded number of rows at a time."""
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield [c.to_pylist() for c in batch.slice(at, ROWS_AT_ONCE).columns]


def learn_letters(docs: DataFrame) -> Restorer:
    """The character model of the words in all given documents."""

    def count(batches):
        words, runs = Counter(), Counter()
        for (texts,) in _columns(batches):
            for text in texts:
                words.update(plain_words(text or ""))
            if len(words) > COUNTED_AT_ONCE:
                runs.update(letter_runs(words))
                words.clear()
        runs.update(letter_runs(words))
        yield pa.RecordBatch.from_arrays([pa.array(runs.keys(), pa.string()), pa.array(runs.values(), pa.int64())], names=["run", "n"])

    restorer = Restorer(Counter())
    restorer.learn(dict(docs.select("text").mapInArrow(count, "run string, n bigint").groupBy("run").agg(F.sum("n")).collect()))
    return restorer


def count_forms(labelled: DataFrame, restorer: Broadcast) -> DataFrame:
    """How many toxic and how many clean texts use each form of a word; the empty form stands for all texts."""

    def count(batches):
        forms, seen = WordForms(restorer.value), (Counter(), Counter())
        for texts, labels in _columns(batches):
            for text, label in zip(texts, labels):
                seen[label].update({b""}.union(*map(forms.__getitem__, spaced_tokens(text or ""))))
            if len(seen[0]) + len(seen[1]) > COUNTED_AT_ONCE:
                yield flush(seen)
        yield flush(seen)

    def flush(seen):
        clean, toxic = seen
        keys = list(clean.keys() | toxic.keys())
        made = pa.RecordBatch.from_arrays(
            [pa.array(keys, pa.binary()), *[pa.array([c[k] for k in keys], pa.int64()) for c in (toxic, clean)]], names=["form", "toxic", "clean"])
        clean.clear()
        toxic.clear()
        return made

    counted = labelled.select("text", "label").mapInArrow(count, "form binary, toxic bigint, clean bigint")
    return counted.groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def strong_forms(counts: DataFrame) -> dict[bytes, tuple[float, float, float]]:
    """The three weights of every form that is typical of toxic texts."""
    counts = staged(counts.where((F.col("toxic") > FEW) | (F.col("form") == F.lit(b""))), "toxic-words")
    all_toxic, all_clean = counts.where(F.col("form") == F.lit(b"")).select("toxic", "clean").first() or (0, 0)

    def weight(toxic: Column, clean: Column) -> Column:
        return F.log((toxic + 0.1) / (all_toxic + 1)) - F.log((F.greatest(clean, F.lit(0)) + 0.5) / (all_clean + 1))

    toxic, clean = F.col("toxic"), F.col("clean")
    weighed = counts.where((toxic > FEW) & (F.col("form") != F.lit(b""))).select(
        "form", weight(toxic, clean).alias("all"), weight(toxic - 1, clean).alias("but_toxic"), weight(toxic, clean - 1).alias("but_clean"))
    found = weighed.where(F.col("but_clean") > STRONG).toArrow()
    return dict(zip(found["form"].to_pylist(), zip(*(found[c].to_pylist() for c in ("all", "but_toxic", "but_clean")))))


def score_toxicity(docs: DataFrame, labels: DataFrame, fold: int | None = HELD_OUT) -> DataFrame:
    """doc_id, held_out, score (0 to 1) and predicted (1: toxic) for every document.

    Nothing is learned from documents of the held-out ``fold``; with None all are
    learned from.  Null texts are scored as empty ones.  Without labels no text is toxic.
    """
    context = docs.sparkSession.sparkContext
    held_out = F.lit(False) if fold is None else in_fold("doc_id", FOLDS, fold)
    # Labels may cover a few files only; a shuffled join spreads the labelled texts over all tasks.
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("label")).where(
        F.col("label").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out).hint("merge")
    train = docs.select("doc_id", "text").where(~held_out)
    restorer = context.broadcast(learn_letters(train))
    strong = context.broadcast(strong_forms(count_forms(train.join(known, "doc_id"), restorer)))

    def prepare():
        toxic = ToxicWords(restorer.value, strong.value)
        return lambda texts: map(toxic.evidence, texts)

    found = staged(per_text(docs, prepare, "evidence double, but_toxic double, but_clean double"), "toxic-evidence")
    # A text must not be its own evidence, so it is left out of the counts when the last step is fitted.
    own = F.when(F.col("label") == 1, F.col("but_toxic")).otherwise(F.col("but_clean"))
    fitted = found.join(known, "doc_id").groupBy(F.round(own, 1), "label").count().collect() or [(0.0, 0, 1)]
    start, slope = _fit_logistic(*np.array(sorted(fitted), float).T).tolist()
    score = 1 / (1 + F.exp(-start - slope * F.col("evidence")))
    return found.select("doc_id", held_out.alias("held_out"), score.alias("score"),
                        (score >= TOXIC_SCORE).cast("int").alias("predicted"))
