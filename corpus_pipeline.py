"""Turn raw documents into packed training sequences, one filtering stage after the other.

Every stage takes (spark, docs, data_dir) and works on all that its predecessor
kept; ``run`` writes each result as Parquet and reads it back, so a lost
executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm import decontamination, packing, secret_scan, similarity_join, toxicity
from opslake.llm.frames import staged
from opslake.sources.tables import read_table


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Documents whose id is not rejected; those without an id stay."""
    return docs.join(staged(rejected.select("doc_id"), "rejected-documents"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents like those labelled toxic go; every label is learned from, as none is needed to measure the scores."""
    scored = toxicity.score_toxicity(docs, read_table(spark, data_dir, "labels"), fold=None)
    return _without(docs, scored.where("predicted = 1"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of near-duplicate documents, the one with the smallest id stays."""
    return _without(docs, similarity_join.near_duplicates(docs).where("doc_id <> class_id"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that share a passage with a benchmark item go."""
    found = decontamination.find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _without(docs, found.where("contaminated"))


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Credentials are replaced in the text; the documents stay."""
    hidden = secret_scan.redact_secrets(docs)
    return hidden.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs)


STAGES = [
    ("drop_toxic", drop_toxic),
    ("keep_one_of_each_group", keep_one_of_each_group),
    ("drop_benchmark_passages", drop_benchmark_passages),
    ("hide_secrets", hide_secrets),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"corpus/{name}")
    return docs
