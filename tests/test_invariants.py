"""Invariants over whole tables: totals agree across views and results ignore partitioning."""

from pyspark.sql import functions as F

from opslake.functions import inventory as INV
from opslake.operators import access_logs as logs
from opslake.plans import access_logs, cells, inventory, metrics


def test_inventory_totals(spark, sf001):
    sizes = inventory.size_histogram(spark, sf001)
    assert sizes.where(sum(F.col(c) for c in INV.SIZE_COLUMNS) != F.col("files")).count() == 0
    ages = inventory.age_histogram(spark, sf001)
    assert ages.where(sum(F.col(c) for c in INV.AGE_COLUMNS) != F.col("files")).count() == 0
    roots = inventory.root_size_histogram(spark, sf001).groupBy("bucket").agg(F.sum("files").alias("r"))
    mismatched = sizes.join(roots, "bucket", "left").where(F.coalesce(F.col("r"), F.lit(0)) != F.col("files"))
    assert mismatched.count() == 0


def test_density_levels_agree(spark, sf001):
    totals = metrics.density_long_form(spark, sf001).groupBy("level").agg(F.sum("datapoints").alias("t")).collect()
    assert len({r.t for r in totals}) == 1 and len(totals) == 3


def test_purge_kept_plus_deleted_is_all(spark, sf001):
    summary = cells.purge_summary(spark, sf001).collect()
    live_rows = cells.classify_row_keys(spark, sf001).count()
    assert all(r.rows_deleted + r.rows_kept == live_rows for r in summary)


def test_parse_ignores_partitioning(spark, sf001):
    lines = access_logs.lb_lines(spark, sf001)
    one = logs.parse_lb_lines(lines.coalesce(1))
    many = logs.parse_lb_lines(lines.repartition(13))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_parsed_plus_grammar_rejects_is_input(spark, sf001):
    lines = access_logs.lb_lines(spark, sf001)
    grammar = logs.lb_rejected_lines(lines).where("reason = 'grammar'").count()
    assert logs.parse_lb_lines(lines).count() + grammar == lines.count()
