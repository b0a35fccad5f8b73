"""Sectioned reports: several result tables as one positioned table and one CSV.

Each section is computed from one shared grouping-sets aggregation, so the
input is scanned and shuffled once for all sections.  Row positions come from
:func:`with_position`, which never funnels a whole section into one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opslake.functions import access_logs as AL
from opslake.operators.ranking import with_position

# CSV text as a standard CSV writer produces it: quotes doubled, empty and NULL
# fields left empty, surrounding spaces kept.
CSV_OPTIONS = {"escape": '"', "emptyValue": "", "nullValue": "",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def csv_line(*cols: Column) -> Column:
    return F.to_csv(F.struct(*cols), CSV_OPTIONS)


@dataclass(frozen=True)
class Section:
    number: int
    title: str
    header: tuple[str, ...]


# Load-balancer report sections, in report order: title and CSV header.
LB_SECTIONS = [
    Section(1, "Requests per day", ("date", "nbrcalls")),
    Section(2, "Requests per method and scheme", ("method", "scheme", "nbrcalls")),
    Section(3, "Requests per HTTP response code", ("lb_status", "backend_status", "nbrcalls")),
    Section(4, "Top 10 source IP", ("source_ip", "nbrcalls")),
    Section(5, "Top 10 full user agent", ("user_agent", "nbrcalls")),
    Section(6, "Top 10 short user agent", ("short_agent", "nbrcalls")),
    Section(7, "Top 10 root uri path", ("root_uri", "nbrcalls")),
    Section(8, "Top 10 short uri path", ("short_uri", "nbrcalls")),
    Section(9, "Top 10 raw uri path", ("raw_uri", "nbrcalls")),
    Section(10, "Top 10 source IP and response code", ("source_ip", "lb_status", "backend_status", "nbrcalls")),
    Section(11, "Top 10 short uri path and response code", ("short_uri", "lb_status", "backend_status", "nbrcalls")),
    Section(12, "Top 10 domains used to call the uri and response code",
            ("domain", "lb_status", "backend_status", "nbrcalls")),
    Section(13, "Domains and uri that returned a 200 return code", ("domain", "uri", "nbrcalls")),
]

# CDN report sections, in report order.
CDN_SECTIONS = [
    Section(1, "Requests per day", ("date", "total_bytes", "nbrcalls")),
    Section(2, "Requests per day per user agent", ("date", "user_agent", "total_bytes", "nbrcalls")),
    Section(3, "Bytes by bitrate", ("bitrate", "total_bytes", "nbrcalls")),
    Section(4, "Bytes by user agent", ("user_agent", "total_bytes", "nbrcalls")),
]

_ORDER_SLOTS = 3
_KEY_SLOTS = 3


def _case(section: Column, choices: dict[int, Column]) -> Column:
    """Pick a per-section expression; sections not listed give NULL."""
    expr = None
    for number, value in choices.items():
        expr = F.when(section == number, value) if expr is None else expr.when(section == number, value)
    return expr


def _positioned(rows: DataFrame) -> DataFrame:
    """Place rows within their section by (_o1.._o3, key_1..key_3)."""
    order = ([F.col(f"_o{i + 1}").asc_nulls_first() for i in range(_ORDER_SLOTS)]
             + [F.col(f"key_{i + 1}").asc_nulls_first() for i in range(_KEY_SLOTS)])
    positioned = with_position(rows, order, "position", group="section")
    # Report positions are int; a section past 2^31 rows fails loudly rather than wrapping.
    return positioned.withColumn("position", F.col("position").cast("int")).drop(
        *[f"_o{i + 1}" for i in range(_ORDER_SLOTS)])


def _keep_top(rows: DataFrame, sections: Sequence[int], n: int) -> DataFrame:
    """Keep the best ``n`` rows of each listed section; other sections pass untouched.

    Only the listed sections go through the per-section window, and
    ``row_number() <= n`` is planned with a per-task group limit before the
    shuffle, so at most ``n`` rows per task and section move.  The unlimited
    sections never meet a window, so none of them lands in one task.
    """
    listed = F.col("section").isin(list(sections))
    order = ([F.col(f"_o{i + 1}").asc_nulls_first() for i in range(_ORDER_SLOTS)]
             + [F.col(f"key_{i + 1}").asc_nulls_first() for i in range(_KEY_SLOTS)])
    ranked = rows.where(listed).withColumn("_rank", F.row_number().over(Window.partitionBy("section").orderBy(*order)))
    return rows.where(~listed).unionByName(ranked.where(F.col("_rank") <= n).drop("_rank"))


def _lb_keys() -> dict[str, Column]:
    return {
        "year": F.col("year"), "month": F.col("month"), "day": F.col("day"),
        "method": F.col("method"), "scheme": F.col("scheme"),
        "lb_status": F.col("lb_status"), "backend_status": F.col("backend_status"),
        "source_ip": F.col("source_ip"), "user_agent": F.col("user_agent"),
        "short_agent": AL.short_agent(F.col("user_agent")), "root_uri": AL.root_uri(F.col("uri")),
        "short_uri": AL.short_uri(F.col("uri")), "raw_uri": AL.raw_uri(F.col("uri")),
        "domain": F.col("domain"), "uri": F.col("uri"),
    }


_LB_SETS = {
    1: ["year", "month", "day"], 2: ["method", "scheme"], 3: ["lb_status", "backend_status"],
    4: ["source_ip"], 5: ["user_agent"], 6: ["short_agent"], 7: ["root_uri"], 8: ["short_uri"],
    9: ["raw_uri"], 10: ["source_ip", "lb_status", "backend_status"],
    11: ["short_uri", "lb_status", "backend_status"], 12: ["domain", "lb_status", "backend_status"],
    13: ["domain", "uri"],
}


def _gid(dims: Sequence[str], grouped: Sequence[str]) -> int:
    return sum(1 << (len(dims) - 1 - i) for i, d in enumerate(dims) if d not in grouped)


def _section_of(dims: Sequence[str], sets: dict[int, list[str]]) -> Column:
    return _case(F.col("_gid"), {_gid(dims, cols): F.lit(number) for number, cols in sets.items()})


def lb_report(lb: DataFrame, top: int = 10) -> DataFrame:
    """All thirteen load-balancer sections as (section, position, key_1..3, nbrcalls, line).

    One grouping-sets aggregation computes every section; one projection turns
    each aggregate row into its section's row; the top-10 sections are cut
    with a per-section row limit; positions come from the distributed
    numbering, whose checkpoint materialises the result.
    """
    keys = _lb_keys()
    dims = list(keys)
    staged = lb.where(AL.not_bot(F.col("user_agent"))).select(
        *[c.alias(n) for n, c in keys.items()], (F.col("backend_status") == F.lit("200")).alias("_ok"))
    # Persisted: both the top-k part and the rest read this aggregate, and Catalyst
    # would otherwise push each part's section filter below it and rescan the input.
    agg = staged.groupingSets([[F.col(c) for c in cols] for cols in _LB_SETS.values()], *dims).agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(F.col("_ok")).alias("_ok200"),
        F.grouping_id().alias("_gid")).persist(StorageLevel.MEMORY_AND_DISK)
    with_section = agg.withColumn("section", _section_of(dims, _LB_SETS))
    sec = F.col("section")
    n = F.when(sec == 13, F.col("_ok200")).otherwise(F.col("_all"))
    date = AL.date_label(F.col("year"), F.col("month"), F.col("day"))
    key_cols = {number: ([date] if number == 1 else [F.col(c) for c in cols]) for number, cols in _LB_SETS.items()}
    rows = with_section.where((sec != 13) | (F.col("_ok200") > 0)).select(
        sec.alias("section"),
        F.when(sec == 1, F.col("year")).otherwise(-n).cast("bigint").alias("_o1"),
        F.when(sec == 1, F.col("month")).cast("bigint").alias("_o2"),
        F.when(sec == 1, F.col("day")).cast("bigint").alias("_o3"),
        *[_case(sec, {num: ks[i] for num, ks in key_cols.items() if len(ks) > i}).cast("string").alias(f"key_{i + 1}")
          for i in range(_KEY_SLOTS)],
        n.alias("nbrcalls"),
        _case(sec, {num: csv_line(*ks, n) for num, ks in key_cols.items()}).alias("line"))
    positioned = _positioned(_keep_top(rows, range(4, 13), top))
    agg.unpersist()
    return positioned


def cdn_report(cdn: DataFrame) -> DataFrame:
    """The four CDN sections as (section, position, key_1, key_2, total_bytes, nbrcalls, line)."""
    served = cdn.where(AL.not_bot(F.col("user_agent")) & (F.col("status") == F.lit("200")))
    dims = ["year", "month", "day", "user_agent", "bitrate"]
    sets = {1: ["year", "month", "day"], 2: ["year", "month", "day", "user_agent"], 3: ["bitrate"],
            4: ["user_agent"]}
    agg = served.groupingSets([[F.col(c) for c in cols] for cols in sets.values()], *dims).agg(
        F.sum("bytes").cast("bigint").alias("total_bytes"), F.count(F.lit(1)).alias("nbrcalls"),
        F.grouping_id().alias("_gid"))
    sec = F.col("section")
    date = AL.date_label(F.col("year"), F.col("month"), F.col("day"))
    tb, nc, ua = F.col("total_bytes"), F.col("nbrcalls"), F.col("user_agent")
    by_day = sec.isin(1, 2)
    rows = agg.withColumn("section", _section_of(dims, sets)).select(
        "section",
        F.when(by_day, F.col("year")).otherwise(-tb).cast("bigint").alias("_o1"),
        F.when(by_day, F.col("month")).cast("bigint").alias("_o2"),
        F.when(by_day, F.col("day")).cast("bigint").alias("_o3"),
        _case(sec, {1: date, 2: date, 3: F.col("bitrate"), 4: ua}).alias("key_1"),
        _case(sec, {2: ua}).alias("key_2"),
        tb.alias("total_bytes"), nc.alias("nbrcalls"),
        _case(sec, {1: csv_line(date, tb, nc), 2: csv_line(date, ua, tb, nc), 3: csv_line(F.col("bitrate"), tb, nc),
                    4: csv_line(ua, tb, nc)}).alias("line"))
    # Section 2 orders by total bytes within a day before the agent.
    order = ([F.col(f"_o{i + 1}").asc_nulls_first() for i in range(_ORDER_SLOTS)]
             + [F.when(sec == 2, tb).asc_nulls_first(), F.col("key_1").asc_nulls_first(),
                F.col("key_2").asc_nulls_first()])
    positioned = with_position(rows, order, "position", group="section")
    return positioned.withColumn("position", F.col("position").cast("int")).drop(
        *[f"_o{i + 1}" for i in range(_ORDER_SLOTS)])
