"""Character Markov models of two kinds of strings, compared by log-likelihood ratio.

Everything that touches rows is a DataFrame expression.  Characters are folded
to 32 symbols, so a model is a table of at most 32 cubed three-symbol counts
per kind, whatever the corpus size; it is smoothed once and then used as a
constant array inside the scoring expression.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.llm.frames import exploded

# Each lower-case letter, any capital, any digit, four joining marks, and anything else.
SYMBOLS = "abcdefghijklmnopqrstuvwxyzA0.-/ "
_FROM = "BCDEFGHIJKLMNOPQRSTUVWXYZ123456789_+="
_TO = "A" * 25 + "0" * 9 + "---"
SIZE = len(SYMBOLS)


def symbols(text: Column) -> Column:
    """The text as an array of symbol numbers, after two blanks that stand for its start."""
    folded = F.concat(F.lit("  "), F.regexp_replace(F.translate(text, _FROM, _TO), r"[^a-zA0./-]", " "))
    return F.transform(F.filter(F.split(folded, ""), lambda c: c != ""), lambda c: F.instr(F.lit(SYMBOLS), c) - 1)


def _triples(codes: Column) -> Column:
    """Number of each symbol with the two before it, as one integer per position."""
    places = F.when(F.size(codes) > 2, F.sequence(F.lit(3), F.size(codes))).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.element_at(codes, (i - 2).cast("int")) * SIZE * SIZE
                       + F.element_at(codes, (i - 1).cast("int")) * SIZE + F.element_at(codes, i.cast("int")))


def _smoothed(counts: dict[int, int]) -> Callable[[int], float]:
    """Log probability of the last symbol of a triple, backing off from two symbols of context to one and none.

    A longer context counts the more, the more often it was seen and the fewer
    symbols followed it (Witten-Bell smoothing).
    """
    levels = []  # per context length: counts of symbol runs, of their contexts, and of different next symbols
    for span in (SIZE, SIZE**2, SIZE**3):
        runs: Counter = Counter()
        for triple, n in counts.items():
            runs[triple % span] += n
        seen, kinds = Counter(), Counter()
        for run, n in runs.items():
            seen[run // SIZE] += n
            kinds[run // SIZE] += 1
        levels.append((span, runs, seen, kinds))

    def log_probability(triple: int) -> float:
        p = 1 / SIZE
        for span, runs, seen, kinds in levels:
            run = triple % span
            context = run // SIZE
            if seen[context]:
                p = (runs[run] + kinds[context] * p) / (seen[context] + kinds[context])
        return math.log(p)

    return log_probability


class MarkovRatio:
    """Mean log-likelihood ratio per character between a first and a second kind of string."""

    def __init__(self, log_ratios: Iterable[float]):
        self.table = ",".join(f"{x:.4f}" for x in log_ratios)

    @classmethod
    def train(cls, samples: DataFrame) -> MarkovRatio:
        """Learn from a DataFrame (text, first boolean): every row counts, null texts do not.

        With no sample of a kind its model is uniform.
        """
        triples = samples.where("text is not null and first is not null").select(symbols(F.col("text")).alias("codes"), "first").select(
            exploded(_triples(F.col("codes"))).alias("triple"), "first")
        counts: dict[bool, dict[int, int]] = {True: {}, False: {}}
        for triple, first, n in triples.where("triple is not null").groupBy("triple", "first").count().collect():  # at most 2 * SIZE**3 rows
            counts[first][triple] = n
        one, other = _smoothed(counts[True]), _smoothed(counts[False])
        return cls(one(t) - other(t) for t in range(SIZE**3))

    def score(self, codes: Column) -> Column:
        """The ratio for an array made by ``symbols``: above 0 means likelier of the first kind; 0 for an empty text."""
        ratios = F.split(F.lit(self.table), ",").cast("array<double>")  # folded to a constant when planned

        def mean(codes: Column) -> Column:
            total = F.aggregate(_triples(codes), F.lit(0.0), lambda acc, t: acc + F.element_at(ratios, t + 1))
            return total / F.greatest(F.size(codes) - 2, F.lit(1))

        # As a variable the array is made once; as an expression it would be made again for every position.
        return F.transform(F.array(codes), mean)[0]
