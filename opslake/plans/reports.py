"""Report jobs that write files: sectioned CSV reports and headed CSV tables.

A sectioned CSV is written as an ordered folder of part files: rows are
range-sorted by (section, part, position) and Spark numbers the part files in
that order, so the report is their concatenation.  No single task or the
driver ever holds the whole report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.operators.reports import Section, csv_line

_TITLE, _HEADER, _ROWS, _BLANK = 0, 1, 2, 3


def section_frame(spark: SparkSession, sections: Sequence[Section]) -> DataFrame:
    """Title, header and closing blank line of each section (a handful of rows)."""
    meta = [(s.number, s.title, list(s.header)) for s in sections]
    return spark.createDataFrame(meta, "section int, title string, header array<string>")


def write_sectioned_csv(rows: DataFrame, sections: DataFrame, path: str, keep_empty: bool = True) -> str:
    """Write ``rows`` (section, position, line) under titled sections as one ordered CSV.

    ``sections`` holds section, title and header; with ``keep_empty`` false a
    section without rows is omitted entirely.
    """
    if not keep_empty:
        sections = sections.join(rows.select("section").distinct(), "section", "left_semi")
    titles = sections.select("section", F.lit(_TITLE).alias("_part"), F.lit(0).alias("position"),
                             csv_line(F.col("title")).alias("line"))
    headers = sections.select("section", F.lit(_HEADER).alias("_part"), F.lit(0).alias("position"),
                              F.array_join("header", ",").alias("line"))
    blanks = sections.select("section", F.lit(_BLANK).alias("_part"), F.lit(0).alias("position"),
                             F.lit("").alias("line"))
    body = rows.select("section", F.lit(_ROWS).alias("_part"), "position", "line")
    every = titles.unionByName(headers).unionByName(body).unionByName(blanks)
    every.orderBy("section", "_part", "position").select("line").write.mode("overwrite").text(path)
    return path


def write_headed_csv(df: DataFrame, path: str, header: Sequence[str] | None = None,
                     order_by: Sequence[str] = (), partition_by: Sequence[str] = (),
                     columns: Sequence[str] | None = None) -> str:
    """A headed CSV as an ordered folder of part files: one header line, then the rows
    sorted by ``order_by``; with ``partition_by``, one such folder per partition value.
    ``columns`` are the CSV fields (default: every column but the partition ones).

    Spark's own CSV writer repeats the header in every part file, so the lines are
    built with ``to_csv`` and written as text instead.
    """
    parts = list(partition_by)
    values = list(columns) if columns else [c for c in df.columns if c not in parts]
    names = list(header) if header else values
    body = df.select(*parts, F.lit(1).alias("_kind"), *[F.col(c) for c in order_by],
                     csv_line(*[F.col(c) for c in values]).alias("value"))
    head_line = F.lit(",".join(names)).alias("value")
    if parts:
        heads = df.select(*parts).distinct().select(*parts, F.lit(0).alias("_kind"),
                                                    *[F.lit(None).alias(c) for c in order_by], head_line)
    else:
        heads = df.sparkSession.range(1).select(F.lit(0).alias("_kind"), *[F.lit(None).alias(c) for c in order_by],
                                                head_line)
    rows = heads.unionByName(body.select(*heads.columns))
    ordered = rows.orderBy(*[F.col(c).asc_nulls_first() for c in parts], "_kind",
                           *[F.col(c).asc_nulls_first() for c in order_by])
    writer = ordered.select(*parts, "value").write.mode("overwrite")
    if parts:
        writer = writer.partitionBy(*parts)
    writer.text(path)
    return path
