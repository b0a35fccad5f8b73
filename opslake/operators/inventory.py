"""Object-store inventory profiles: per-bucket size and age histograms and detail counts.

Inventories list each object once per export, but an object may be listed more
than once; every profile counts a (bucket, key) once.  The de-duplication is
the only full-row shuffle; all histograms after it aggregate map-side first, so
a bucket holding a third of all objects never lands in one task as raw rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opslake.functions import inventory as INV
from opslake.functions.time import instant_micros
from opslake.operators.ranking import with_position

ATTRIBUTE_COLUMNS = ["bucket", "key", "size", "last_modified", "storage_class", "extension", "root", "month",
                     "size_range", "age_range"]


def stored_objects(inventory: DataFrame) -> DataFrame:
    """Objects counted once per (bucket, key), folder markers (keys ending ``/``) dropped."""
    files = inventory.where(~F.col("key").endswith("/")).select(
        "bucket", "key", "size", "last_modified", "storage_class")
    return files.dropDuplicates(["bucket", "key"])


def object_attributes(objects: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Add extension, root folder, UTC month, size range and age range to every object."""
    micros = instant_micros(objects, "last_modified")
    return objects.select(
        "bucket", "key", "size", "last_modified", "storage_class",
        INV.extension(F.col("key")).alias("extension"),
        INV.root_folder(F.col("key")).alias("root"),
        INV.utc_month(micros).alias("month"),
        INV.size_range(F.col("size")).alias("size_range"),
        INV.age_range(micros, as_of).alias("age_range"),
    )


def choose_buckets(rows: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Rows of the buckets to report on: all when ``include`` is empty; ``exclude`` wins; exact names."""
    if include:
        rows = rows.where(F.col("bucket").isin(list(include)))
    if exclude:
        rows = rows.where(~F.col("bucket").isin(list(exclude)))
    return rows


def select_buckets(buckets: DataFrame, include: Sequence[str] = (), exclude: Sequence[str] = ()) -> DataFrame:
    """Names of the buckets to report on."""
    return choose_buckets(buckets, include, exclude).select("bucket")


def _size_counts() -> list[Column]:
    return [F.count_if(F.col("size_range") == F.lit(label)).alias(name)
            for label, name in zip(INV.SIZE_LABELS, INV.SIZE_COLUMNS)]


def _age_counts() -> list[Column]:
    return [F.count_if(F.col("age_range") == F.lit(label)).alias(name)
            for label, name in zip(INV.AGE_LABELS, INV.AGE_COLUMNS)]


def _with_listed_buckets(stats: DataFrame, buckets: DataFrame, zero_columns: Sequence[str]) -> DataFrame:
    """Every listed bucket gets a row (zeros when it holds nothing); unlisted buckets with objects stay.

    Both sides hold one row per bucket, so the full outer join is small.
    """
    joined = buckets.select("bucket").distinct().join(stats, "bucket", "full_outer")
    return joined.select("bucket", *[F.coalesce(F.col(c), F.lit(0).cast(stats.schema[c].dataType)).alias(c)
                                     for c in zero_columns])


def size_histogram(attributed: DataFrame, buckets: DataFrame) -> DataFrame:
    """Per bucket: file count, total GB and one count per size range."""
    stats = attributed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("_bytes"), *_size_counts())
    out = _with_listed_buckets(stats, buckets, ["files", "_bytes", *INV.SIZE_COLUMNS])
    return out.select("bucket", "files", INV.gib(F.col("_bytes")).alias("total_gb"), *INV.SIZE_COLUMNS)


def age_histogram(attributed: DataFrame, buckets: DataFrame) -> DataFrame:
    """Per bucket: file count and one count per age range."""
    stats = attributed.groupBy("bucket").agg(F.count(F.lit(1)).alias("files"), *_age_counts())
    return _with_listed_buckets(stats, buckets, ["files", *INV.AGE_COLUMNS])


def root_size_histogram(attributed: DataFrame) -> DataFrame:
    """Per bucket and root folder: file count, total GB and one count per size range."""
    stats = attributed.groupBy("bucket", "root").agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("_bytes"), *_size_counts())
    return stats.select("bucket", "root", "files", INV.gib(F.col("_bytes")).alias("total_gb"), *INV.SIZE_COLUMNS)


def files_by_storage_class(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("bucket", "storage_class").agg(F.count(F.lit(1)).alias("files")).orderBy(
        F.col("bucket").asc_nulls_first(), F.col("storage_class").asc_nulls_first())


def files_by_extension(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("bucket", "extension").agg(F.count(F.lit(1)).alias("files")).orderBy(
        F.col("bucket").asc_nulls_first(), F.col("extension").asc_nulls_first())


def files_by_month(attributed: DataFrame) -> DataFrame:
    return attributed.groupBy("bucket", "month").agg(F.count(F.lit(1)).alias("files")).orderBy(
        F.col("bucket").asc_nulls_first(), F.col("month").asc_nulls_first())


# Long-form report: one aggregation with grouping sets, so the attributed objects
# are scanned and shuffled once for every section.
REPORT_COLUMNS = ["section", "bucket", "root", "label", "files", "total_gb"]
_DIMS = ["bucket", "root", "storage_class", "extension", "month"]
_SETS = {"bucket": ["bucket"], "root": ["bucket", "root"], "storage_class": ["bucket", "storage_class"],
         "extension": ["bucket", "extension"], "month": ["bucket", "month"]}


def _gid(cols: Sequence[str]) -> int:
    return sum(1 << (len(_DIMS) - 1 - i) for i, c in enumerate(_DIMS) if c not in cols)


def _entry(section: str, root: Column, label: Column, files: Column, total_gb: Column) -> Column:
    return F.struct(F.lit(section).alias("section"), root.cast("string").alias("root"),
                    label.cast("string").alias("label"), files.cast("bigint").alias("files"),
                    total_gb.cast("double").alias("total_gb"))


def _range_entries(section: str, labels: Sequence[str], columns: Sequence[str], with_gb: bool,
                   root: Column) -> list[Column]:
    """One entry per range label (zeros kept) plus ``all`` with files and, for sizes, total GB."""
    none = F.lit(None)
    entries = [_entry(section, root, F.lit(lab), F.coalesce(F.col(c), F.lit(0)), none)
               for lab, c in zip(labels, columns)]
    total = INV.gib(F.coalesce(F.col("_bytes"), F.lit(0))) if with_gb else none
    entries.append(_entry(section, root, F.lit("all"), F.coalesce(F.col("files"), F.lit(0)), total))
    return entries


def report_groups(attributed: DataFrame, buckets: DataFrame) -> DataFrame:
    """Files, bytes and range counts per bucket, and per bucket and root, class, extension and month.

    One grouping-sets aggregation, so the objects are read and shuffled once for
    all sections of a report.  Listed buckets enter it as weightless marker
    rows instead of being joined afterwards: a join on the bucket would send
    every detail row of a bucket holding a third of all objects to one task.
    """
    real = attributed.select(*_DIMS, "size", "size_range", "age_range", F.lit(1).alias("_weight"))
    markers = buckets.select("bucket").distinct().select(
        "bucket", *[F.lit(None).cast(real.schema[c].dataType).alias(c) for c in _DIMS[1:]],
        F.lit(None).cast("bigint").alias("size"), F.lit(None).cast("string").alias("size_range"),
        F.lit(None).cast("string").alias("age_range"), F.lit(0).alias("_weight"))
    sets = [[F.col(c) for c in cols] for cols in _SETS.values()]
    agg = real.unionByName(markers).groupingSets(sets, *[F.col(c) for c in _DIMS]).agg(
        F.sum("_weight").cast("bigint").alias("files"), F.sum("size").alias("_bytes"), *_size_counts(),
        *_age_counts(), F.grouping_id().alias("_gid"))
    # Marker rows also fall into detail groups with NULL keys; a real group holds a file.
    return agg.where((F.col("_gid") == _gid(_SETS["bucket"])) | (F.col("files") > 0))


def inventory_long_form(groups: DataFrame) -> DataFrame:
    """All inventory sections as (section, bucket, root, label, files, total_gb) rows.

    ``size``, ``age`` and ``root_size`` have a row per range label plus an
    ``all`` row; listed buckets without objects appear, with zeros, only in
    ``size`` and ``age``.  ``storage_class``, ``extension`` and ``month`` have
    a row per group present.
    """
    per_bucket = _gid(_SETS["bucket"])
    no_root = F.lit(None).cast("string")
    no_gb = F.lit(None).cast("double")
    fan_out = (
        F.when(F.col("_gid") == per_bucket, F.array(
            *_range_entries("size", INV.SIZE_LABELS, INV.SIZE_COLUMNS, True, no_root),
            *_range_entries("age", INV.AGE_LABELS, INV.AGE_COLUMNS, False, no_root)))
        .when(F.col("_gid") == _gid(_SETS["root"]), F.array(
            *_range_entries("root_size", INV.SIZE_LABELS, INV.SIZE_COLUMNS, True, F.col("root"))))
        .when(F.col("_gid") == _gid(_SETS["storage_class"]), F.array(
            _entry("storage_class", no_root, F.col("storage_class"), F.col("files"), no_gb)))
        .when(F.col("_gid") == _gid(_SETS["extension"]), F.array(
            _entry("extension", no_root, F.col("extension"), F.col("files"), no_gb)))
        .otherwise(F.array(
            _entry("month", no_root, F.date_format(F.col("month"), "yyyy-MM-dd"), F.col("files"), no_gb))))
    return groups.select("bucket", F.inline(fan_out)).select(*REPORT_COLUMNS)


# The report as CSV: which of its tables each kind of report has.
SUMMARY, DETAILS = "summary", "details"
REPORT_KINDS = {SUMMARY: [SUMMARY], DETAILS: [DETAILS], "full": [SUMMARY, DETAILS]}
SIZE_HEADER = ["Total number of files", "Total size (GB)", *INV.SIZE_LABELS]
SUMMARY_TABLES = [("Repartition of file sizes by bucket name", ["bucket name", *SIZE_HEADER]),
                  ("Repartition of file ages by buckets", ["Bucket name", "Total number of files", *INV.AGE_LABELS])]
# Further tables of each bucket: grouping column, the word for it in the title, first header field.
COUNT_TABLES = [("storage_class", "storage class", "Storage class"), ("extension", "extension", "Extension"), ("month", "month", "Month")]


def csv_record(*fields: Column) -> Column:
    """Fields joined by commas; one with a comma, quote or line break, or with leading white space, is quoted."""
    def field(value: Column) -> Column:
        text = F.coalesce(value.cast("string"), F.lit(""))
        return F.when(text.rlike(r'(?U)[,"\r\n]|\A\s'), F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)

    return F.concat_ws(",", *map(field, fields))


def inventory_records(groups: DataFrame, kind: str = "full") -> DataFrame:
    """The report as CSV records with their position from 1: titled tables, each with a header and an empty record after it.

    The summaries of all buckets come first, then every bucket's details without
    empty tables.  All records are placed by one distributed sort, so neither a
    bucket with most of the details nor the whole report meets in one task.
    """
    if kind not in REPORT_KINDS:
        raise ValueError(f"unknown kind of report {kind!r}; there are {', '.join(REPORT_KINDS)}")
    bucket, files = F.col("bucket"), F.col("files").cast("string")
    sizes = [files, F.format_string("%.4f", INV.gib(F.coalesce("_bytes", F.lit(0)))), *map(F.col, INV.SIZE_COLUMNS)]
    title, header, row, end = range(4)

    def entry(owner: Column, table: int, part: int, key: Column, *fields: Column) -> Column:
        return F.struct(owner.alias("owner"), F.lit(table).alias("table"), F.lit(part).alias("part"), key.cast("string").alias("key"),
                        csv_record(*fields).alias("record"))

    def frame(owner: Column, table: int, name: Column, fields: list[Column]) -> list[Column]:
        none = F.lit(None)
        return [entry(owner, table, title, none, name), entry(owner, table, header, none, *fields), entry(owner, table, end, none, F.lit(""))]

    everywhere = F.lit(None).cast("string")  # sorts before all buckets
    spark, found = groups.sparkSession, []
    is_set = lambda name: F.col("_gid") == _gid(_SETS[name])
    if SUMMARY in REPORT_KINDS[kind]:
        found.append(groups.where(is_set("bucket")).select(F.inline(F.array(
            entry(everywhere, 0, row, bucket, bucket, *sizes), entry(everywhere, 1, row, bucket, bucket, files, *map(F.col, INV.AGE_COLUMNS))))))
        found.append(spark.range(1).select(F.inline(F.array(*[
            e for i, (name, fields) in enumerate(SUMMARY_TABLES) for e in frame(everywhere, i, F.lit(name), list(map(F.lit, fields)))]))))
    if DETAILS in REPORT_KINDS[kind]:
        by_root = F.concat(F.lit("root folder for bucket "), bucket)
        tables = {"root": (entry(bucket, 2, row, F.col("root"), F.col("root"), *sizes),
                           frame(bucket, 2, F.concat(F.lit("Repartition of file sizes by "), by_root), [by_root, *map(F.lit, SIZE_HEADER)]))}
        for i, (column, word, field) in enumerate(COUNT_TABLES, 3):
            name = F.concat(F.lit("Repartition of files for bucket "), bucket, F.lit(f" by {word}"))
            tables[column] = (entry(bucket, i, row, F.col(column), F.col(column), files), frame(bucket, i, name, [F.lit(field), F.lit("Number of files")]))
        pick = lambda at: F.coalesce(*[F.when(is_set(name), at(table)) for name, table in tables.items()])
        details = groups.where(~is_set("bucket"))
        found.append(details.select(F.inline(F.array(pick(lambda t: t[0])))))
        found.append(details.select("bucket", "_gid").distinct().select(F.inline(pick(lambda t: F.array(*t[1])))))
    records = reduce(DataFrame.unionAll, found)
    order = [F.col("owner").asc_nulls_first(), F.col("table"), F.col("part"), F.col("key").asc_nulls_first()]
    return with_position(records, order).select("position", "record")


def folder_usage(objects: DataFrame) -> DataFrame:
    """Files, bytes and last change of every folder at every depth, subfolders included.

    ``objects`` holds each stored object once.  They are first summed up in the
    folder they lie in, and each of these sums is then added to all folders above
    it.  Every step combines on its own task before the shuffle, so the top folder
    of a bucket with most objects receives a few partial sums only.
    """
    name = F.substring_index("key", "/", -1)
    folder = F.expr("left(key, length(key) - length(name))")
    own = objects.withColumn("name", name).groupBy("bucket", folder.alias("folder")).agg(
        F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"), F.max("last_modified").alias("newest"))
    above = F.inline(F.expr("""transform(sequence(0, length(folder) - length(replace(folder, '/'))), k -> named_struct(
        'depth', k, 'part_of', if(k = 0, '', concat(substring_index(folder, '/', k), '/'))))"""))
    return own.select("bucket", "files", "bytes", "newest", above).groupBy("bucket", F.col("part_of").alias("folder"), "depth").agg(
        F.sum("files").alias("files"), F.sum("bytes").alias("bytes"), F.max("newest").alias("newest"))
