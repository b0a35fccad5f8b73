"""Raw log files as a line table: ``file_name``, ``line_no`` and ``line``.

Plain and gzip-compressed text files are read by Spark's text source (the
codec follows the ``.gz`` suffix); every regular file under the folder is read
when ``recursive`` is set.  Spark skips names starting with ``_`` or ``.``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F

from opslake.session import fresh_dir


def _reader(spark: SparkSession, recursive: bool, name_glob: str | None) -> DataFrameReader:
    reader = spark.read.option("recursiveFileLookup", str(recursive).lower()).option("lineSep", "\n")
    return reader.option("pathGlobFilter", name_glob) if name_glob else reader


def read_log_files(spark: SparkSession, path: str | list[str], recursive: bool = True,
                   name_glob: str | None = None) -> DataFrame:
    """Lines of every file under ``path`` with the file's path and the 1-based line number.

    A line ends at LF, and one CR before it is dropped; a CR elsewhere belongs to
    the line.  A file may be split over several tasks.  Each split is numbered in
    read order, and shifted by the line counts of the file's earlier splits.  The
    counts are written first, one row per split, so Spark knows their size and
    sends them to the lines instead of shuffling all text.
    """
    raw = _reader(spark, recursive, name_glob).text(path)
    text = F.when(F.col("value").endswith("\r"), F.expr("left(value, length(value) - 1)")).otherwise(F.col("value"))
    staged = raw.select(F.col("_metadata.file_path").alias("file_name"),
                        F.col("_metadata.file_block_start").alias("_start"),
                        F.monotonically_increasing_id().alias("_read"), text.alias("line"))
    splits = staged.groupBy("file_name", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_read").alias("_first"))
    counted = fresh_dir(spark, "line-counts")
    splits.write.parquet(counted)
    earlier = Window.partitionBy("file_name").orderBy("_start")
    offsets = spark.read.schema(splits.schema).parquet(counted).select(
        "file_name", "_start", "_first", (F.sum("_n").over(earlier) - F.col("_n")).alias("_offset"))
    numbered = staged.join(offsets, ["file_name", "_start"])
    line_no = F.col("_offset") + F.col("_read") - F.col("_first") + 1
    return numbered.select("file_name", line_no.cast("bigint").alias("line_no"), "line")


def path_under(folder: str, path: Column) -> Column:
    """A read file's path relative to ``folder``, as the file system spells it."""
    plain = F.regexp_replace(path, r"\A[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    root = "/" + folder.split("://", 1)[-1].partition("/")[2] if "://" in folder else folder
    decoded = F.url_decode(F.replace(plain, F.lit("+"), F.lit("%2B")))
    return F.substring(decoded, len(root.rstrip("/")) + 2, 1 << 30)


def empty_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Paths, relative to ``folder``, of the files without content at any depth.

    Spark's readers leave them out, so the file system is asked for its names.
    """
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = place.getFileSystem(spark._jsc.hadoopConfiguration())
    root = store.makeQualified(place).toUri().getPath()
    found, files = [], store.listFiles(place, True)
    while files.hasNext():
        status = files.next()
        if not status.getLen():
            name = status.getPath().toUri().getPath()[len(root) + 1:]
            if name.endswith(suffix) and not any(part[0] in "._" for part in name.split("/")):
                found.append((name,))
    return spark.createDataFrame(found, "file_name string")


def list_files(spark: SparkSession, root: str, recursive: bool = True, name_glob: str | None = None) -> DataFrame:
    """A file listing as a table: path, size in bytes and modification time.

    Only file metadata is read (the content column is never selected, so it is
    pruned).  Spark skips names starting with ``_`` or ``.`` and omits empty
    files; an inventory export gives exact counts where that matters.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    if name_glob:
        reader = reader.option("pathGlobFilter", name_glob)
    return reader.load(root).select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))
