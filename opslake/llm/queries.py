"""Each corpus operator over whole tables: functions of (spark, data_dir) that return a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm import (chunked_bpe, decontamination, language_id, line_labels, lm_scoring, packing, phrase_mining,
                         quality_trees, secret_scan, similarity_join, toxicity, url_filter)
from opslake.sources.tables import read_table


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a language model of the corpus."""
    return lm_scoring.score_texts(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good every document looks, by boosted trees fitted on the labelled ones."""
    return quality_trees.score_quality(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by compression."""
    return language_id.identify_languages(read_table(spark, data_dir, "documents"))


def scanned_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, by known shapes and by how random their characters are."""
    return secret_scan.secret_report(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document is, disguised words included."""
    return toxicity.score_toxicity(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of every document that lie inside a benchmark passage, with a checksum of the items concerned."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"),
                                               read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page address, by rule or else by a character model."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"))


def content_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of symbols and repetition per document, and whether its lines are mostly content."""
    return line_labels.judge_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return similarity_join.near_duplicates(read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in training sequences of 1024 ids."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"))


def mined_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best collocations of every language, with exact counts."""
    return phrase_mining.mine_phrases(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's token ids and of the text that they decode to."""
    return chunked_bpe.token_digests(chunked_bpe.encode_documents(read_table(spark, data_dir, "documents")))
