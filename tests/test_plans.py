"""Plan checks: no Python in the hot path, no cartesian products, top-k without a full sort,
one regex pass per log line, and filters and column pruning reaching the scans."""

import pytest

from opslake.plans import access_logs, cells, http_requests


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_without_full_sort(spark, sf001):
    text = plan_text(access_logs.lb_top_short_uris(spark, sf001))
    assert "TakeOrderedAndProject" in text


def test_one_regex_pass_per_line(spark, sf001):
    text = plan_text(access_logs.lb_parse_lines(spark, sf001))
    # The grammar's distinctive cipher group appears once: no copy was pushed into a filter.
    assert text.count("([A-Z0-9-]+)") == 1


def test_broadcast_only_after_a_count(spark):
    from opslake.operators.joins import broadcast_if_small
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        big = spark.range(0, 1000).withColumnRenamed("id", "k")
        small = spark.range(0, 10).withColumnRenamed("id", "k")
        assert "BroadcastHashJoin" in plan_text(big.join(broadcast_if_small(small), "k"))
        assert "BroadcastHashJoin" not in plan_text(big.join(broadcast_if_small(small, max_rows=5), "k"))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_spread_only_small_inputs(spark, sf001):
    from opslake.sources.tables import read_table, spread_small_input
    lines = read_table(spark, sf001, "lb_log_lines")
    assert spread_small_input(lines).rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert spread_small_input(lines, few=1).rdd.getNumPartitions() == lines.rdd.getNumPartitions()


def test_call_latency_reads_the_calls_once(spark, sf001):
    text = plan_text(http_requests.http_target_latency(spark, sf001))
    assert text.count("FileScan") == 1 and "Join" not in text
    # The start of a call and its end are needed, the other instants are not read.
    assert "tls_start" not in text and "first_byte" not in text
