"""Helpers shared by the corpus operators: hold-out splits, bounded samples and staged tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from opslake.session import fresh_dir

# Texts handed to a Python function at a time, so that long texts don't add up.
ROWS_AT_ONCE = 500
A_TO_Z_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
A_TO_Z_LOWER = "abcdefghijklmnopqrstuvwxyz"


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether a row's key falls into one of ``folds`` fixed folds, by CRC-32 of the key as text (null key: no)."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == fold, F.lit(False))


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z only; accented and other letters stay as they are.

    ``lower`` is much faster than ``translate``, and the same for pure ASCII.
    """
    return F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, A_TO_Z_UPPER, A_TO_Z_LOWER)).otherwise(F.lower(text))


def exploded(items: Column) -> Column:
    """``explode`` for arrays that are costly to build.

    For a plain ``explode`` Spark infers the filter "the array is not empty" and
    pushes it below earlier projections, which computes the array twice and its
    inputs once per element.  The outer form has no such filter; it gives one
    null row for an empty array, to be dropped by the caller.
    """
    return F.explode_outer(items)


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    Work behind it is done once and survives lost executors, and the table's
    real size lets Spark decide whether a later join may broadcast it.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def per_text(docs: DataFrame, prepare: Callable[[], Callable[[list], Iterable[tuple]]], columns: str) -> DataFrame:
    """Run a Python function over batches of texts (null: empty) on the executors; adds ``columns`` to doc_id.

    ``prepare`` is called once per task and returns the function, which gives
    one tuple per text.
    """
    schema = StructType([docs.schema["doc_id"], *StructType.fromDDL(columns).fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function, target = prepare(), to_arrow_schema(schema)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                made = list(zip(*function([t or "" for t in part.column(1).to_pylist()])))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).cast(target[0].type), *[pa.array(c, f.type) for c, f in zip(made, list(target)[1:])]], schema=target)

    return docs.select("doc_id", "text").mapInArrow(run, schema)


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, folds: int, held: int, bound: int) -> list[tuple[str, int]]:
    """(text, label) of at most ``bound`` labelled documents outside the held-out fold, to fit a classifier on."""
    known = labels.select("doc_id", F.col(label).cast("int").alias("label")).where(
        F.col("label").isNotNull() & F.col("doc_id").isNotNull() & ~in_fold("doc_id", folds, held))
    picked = bounded_sample(known, "doc_id", bound)
    rows = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("doc_id", "text", "label").collect()
    return [(text or "", value) for _, text, value in sorted(rows, key=lambda r: r.doc_id)]


def bounded_sample(rows: DataFrame, key: str, bound: int) -> DataFrame:
    """At most ``bound`` rows, chosen by a hash of ``key``: the same rows in every run.

    The rows are counted first, so only about ``bound`` of them pass the hash
    filter and reach the final cut, however large the table is.
    """
    place = F.pmod(F.xxhash64(F.col(key)), F.lit(1 << 40))
    share = min(1.0, 1.05 * bound / max(1, rows.count()))
    return rows.where(place <= int(share * (1 << 40))).orderBy(place, key).limit(bound)
