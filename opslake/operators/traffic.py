"""Visits, latency and errors: analyses of load-balancer requests beyond plain counts.

Their input is the classified line table, which still has each request's exact
log time and the backend's answer time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.functions import access_logs as AL
from opslake.operators.access_logs import human

# A visit ends when its visitor stays silent for longer than this.
VISIT_GAP_MICROS = 30 * 60 * 1_000_000
VISITOR = ["source_ip", "user_agent"]

# Reported percentiles, and the accuracy of their summaries: a value's rank is off by at most 1/5000 of the group.
PERCENTILES = {"p50_s": 0.50, "p95_s": 0.95, "p99_s": 0.99}
RANK_ACCURACY = 5_000
ANSWER_TIME = r"\A(\d+\.?\d*|\.\d+)\z"


def client_sessions(classified: DataFrame) -> DataFrame:
    """One row per visit: its visitor, first and last request time, requests, entry and exit page.

    Re-delivered lines count once; bots and lines without a readable time are
    left out.  Two requests of a visitor in the same half hour always belong to
    one visit, so requests are first combined per visitor and half hour, on every
    task before the shuffle.  Only these stretches are put in order and split at
    the gaps: at most 48 a day, however busy the visitor is.
    """
    requests = human(classified.where("matched and logged_at is not null")).select(
        "file_name", "line_no", *VISITOR, F.unix_micros("logged_at").alias("at"), AL.raw_uri(F.col("uri")).alias("page"))
    once = requests.dropDuplicates(["file_name", "line_no"])
    at = F.col("at")
    stretches = once.groupBy(*VISITOR, F.floor(at / VISIT_GAP_MICROS).alias("half_hour")).agg(
        F.min(F.struct("at", "page")).alias("entry"), F.min(F.struct((-at).alias("back"), "page")).alias("exit"),
        F.count(F.lit(1)).alias("requests"))
    in_order = Window.partitionBy(*VISITOR).orderBy("half_hour")
    silence = F.col("entry.at") + F.lag("exit.back").over(in_order)
    visits = stretches.withColumn("opens", F.coalesce((silence > VISIT_GAP_MICROS).cast("int"), F.lit(1))).withColumn(
        "visit", F.sum("opens").over(in_order))
    return visits.groupBy(*VISITOR, "visit").agg(
        F.min("entry").alias("entry"), F.min("exit").alias("exit"), F.sum("requests").alias("requests")).select(
        *VISITOR, F.timestamp_micros("entry.at").alias("started"), F.timestamp_micros(-F.col("exit.back")).alias("ended"),
        "requests", F.col("entry.page").alias("entry_uri"), F.col("exit.page").alias("exit_uri"))


def latency_report(classified: DataFrame, accuracy: int = RANK_ACCURACY) -> DataFrame:
    """Per short URI path: requests, answered ones, percentiles of the backend's answer time, and the longest.

    Every task summarises its own answer times and the summaries are merged, so a
    path with most of the traffic is never sorted or gathered.  A percentile is one
    of the group's own times, at most 1 + n / ``accuracy`` ranks from its place.
    """
    seconds = F.when(F.col("backend_time").rlike(ANSWER_TIME), F.col("backend_time").cast("double"))
    timed = human(classified.where("matched")).select(AL.short_uri(F.col("uri")).alias("short_uri"), seconds.alias("seconds"))
    summary = timed.groupBy("short_uri").agg(
        F.count(F.lit(1)).alias("requests"), F.count("seconds").alias("answered"),
        F.percentile_approx("seconds", list(PERCENTILES.values()), accuracy).alias("at"), F.max("seconds").alias("max_s"))
    return summary.select("short_uri", "requests", "answered",
                          *[F.get("at", F.lit(i)).alias(name) for i, name in enumerate(PERCENTILES)], "max_s")


def error_counts(requests: DataFrame) -> DataFrame:
    """Requests and server errors per hour and domain; lines without a readable time are left out."""
    failed = lambda status: F.count_if(F.col(status).try_cast("int").between(500, 599))
    hour = F.make_timestamp("year", "month", "day", "hour", F.lit(0), F.lit(0), F.lit("UTC"))
    return requests.where("year is not null").groupBy(hour.alias("hour"), "domain").agg(
        F.count(F.lit(1)).alias("requests"), failed("lb_status").alias("lb_errors"), failed("backend_status").alias("backend_errors"))


def unique_visitors(parsed: DataFrame) -> DataFrame:
    """Distinct visitors per day and domain, within the last 7 and 30 days, and those seen for the first time.

    Each visitor's days are found once.  A day counts for the days after it until
    the visitor returns or the period ends, so a period's visitors are a running
    sum of comings and goings, and no visitor is counted again for every period.
    """
    day = F.make_date("year", "month", "day").alias("day")
    days = human(parsed.where("year is not null")).select("domain", *VISITOR, day).distinct()
    visitor = Window.partitionBy("domain", *VISITOR).orderBy("day")
    seen = days.withColumn("next", F.lead("day").over(visitor)).withColumn("before", F.lag("day").over(visitor))

    def entry(at: Column, new: Column | int = 0, **change: int) -> Column:
        values = {"visitors": 0, "in_7d": 0, "in_30d": 0} | change
        return F.struct(at.alias("day"), *[F.lit(v).alias(k) for k, v in values.items()], (F.lit(new) if isinstance(new, int) else new).alias("new_visitors"))

    leaves = lambda length: F.least(F.date_add("day", length), F.coalesce("next", F.date_add("day", length)))
    moves = F.array(entry(F.col("day"), F.col("before").isNull().cast("int"), visitors=1, in_7d=1, in_30d=1),
                    entry(leaves(7), in_7d=-1), entry(leaves(30), in_30d=-1))
    changes = seen.select("domain", F.inline(moves)).groupBy("domain", "day").agg(
        *[F.sum(c).alias(c) for c in ("visitors", "in_7d", "in_30d", "new_visitors")])
    until = Window.partitionBy("domain").orderBy("day")
    return changes.select("day", "domain", "visitors", F.sum("in_7d").over(until).alias("visitors_7d"),
                          F.sum("in_30d").over(until).alias("visitors_30d"), "new_visitors").where("visitors > 0")
