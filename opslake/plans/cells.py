"""Wide-column state and purge jobs over the ``cell_mutations`` log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from opslake.operators import cells as ops
from opslake.sources.tables import read_table


def mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide-column mutation log."""
    return read_table(spark, data_dir, "cell_mutations").select(
        "seq", "row_key", "family", "qualifier", "value", "op")


def apply_cell_mutations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live cells after puts, cell deletes and row deletes in sequence order."""
    return ops.live_cells(mutations(spark, data_dir))


def scan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every live row with its cells as a family:qualifier map."""
    return ops.scan_rows(ops.live_cells(mutations(spark, data_dir)))


def classify_row_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each live row key classed delete, suspect or keep by its date stamp."""
    return ops.classify_row_keys(ops.live_cells(mutations(spark, data_dir)))


def purge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows deleted and kept by the purge, with and without the suspects."""
    return ops.purge_summary(classify_row_keys(spark, data_dir))
