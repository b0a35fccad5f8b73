"""Wide-column table state from a mutation log, and the date-based row purge.

A cell is live when its latest put is newer (higher ``seq``) than every
delete of that cell and every delete of its row.  Everything is computed with
map-side combined max-aggregations -- replayed (repeated) mutations change
nothing -- and one join of cells to the per-row deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Join keys that the cells of one row are spread over.
ROW_PARTS = 32
CELL_KEYS = ["row_key", "family", "qualifier"]

# Row-key classes for the purge: keys whose date stamp falls in 2010-2015 are
# deleted; keys lacking a full ten-digit stamp are suspect.
PURGE_DELETE_PATTERN = r"yyyymmddhh=201[0-5]\d+$"
PURGE_VALID_PATTERN = r"yyyymmddhh=\d{10}$"


def _java_end(pattern: str) -> str:
    # '$' means end of the key; Java's '$' would also match before a final newline.
    return pattern[:-1] + r"\z" if pattern.endswith("$") else pattern


def live_cells(mutations: DataFrame) -> DataFrame:
    """Current cells: row_key, family, qualifier, value and the seq of the put that set it."""
    per_cell = mutations.where(F.col("op").isin("put", "delete_cell")).groupBy(*CELL_KEYS).agg(
        F.max(F.when(F.col("op") == "put", F.struct(F.col("seq"), F.col("value")))).alias("_put"),
        F.max(F.when(F.col("op") == "delete_cell", F.col("seq"))).alias("_cell_del"))
    row_deletes = mutations.where(F.col("op") == "delete_row").groupBy("row_key").agg(
        F.max("seq").alias("_row_del"))
    # The cells of one row may be very many: they are spread over ROW_PARTS keys by their
    # name, and the few row deletes are repeated for each.
    part = F.pmod(F.xxhash64("family", "qualifier"), F.lit(ROW_PARTS))
    repeated = row_deletes.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(ROW_PARTS - 1)).cast("array<bigint>")))
    cells = per_cell.where(F.col("_put").isNotNull()).withColumn("_part", part).join(repeated, ["row_key", "_part"], "left")
    newest_delete = F.greatest(F.col("_cell_del"), F.col("_row_del"))
    live = cells.where(newest_delete.isNull() | (F.col("_put.seq") > newest_delete))
    return live.select(*CELL_KEYS, F.col("_put.value").alias("value"), F.col("_put.seq").alias("seq"))


def cell_history(mutations: DataFrame) -> DataFrame:
    """Every value that each cell has held: the put that set it, and the mutation that ended it (NULL: none yet).

    A value ends at the next put or delete of its cell, or at the next delete of
    its row, in order of ``seq``.  The cells of a row are spread over ROW_PARTS
    keys by their name, with the row's deletes repeated for each, so a row with
    most of all mutations is followed in many tasks.
    """
    parts = F.when(F.col("op") == "delete_row", F.sequence(F.lit(0), F.lit(ROW_PARTS - 1)).cast("array<bigint>")).otherwise(
        F.array(F.pmod(F.xxhash64("family", "qualifier"), F.lit(ROW_PARTS))))
    spread = mutations.dropDuplicates(["seq"]).withColumn("_part", F.explode(parts))
    this = F.struct("seq", "ts", "op")
    later = Window.orderBy(F.col("seq").desc())
    row_end = F.last(F.when(F.col("op") == "delete_row", this), ignorenulls=True).over(
        later.partitionBy("row_key", "_part").rowsBetween(Window.unboundedPreceding, -1))
    followed = spread.withColumn("_row_end", row_end).withColumn("_cell_end", F.lag(this).over(
        later.partitionBy("_part", *CELL_KEYS, F.col("op") == "delete_row")))
    return followed.where(F.col("op") == "put").withColumn("_end", F.least("_row_end", "_cell_end")).select(
        *CELL_KEYS, "value", "seq", "ts", F.col("_end.seq").alias("ended_seq"), F.col("_end.ts").alias("ended_ts"), F.col("_end.op").alias("ended_by"))


def cells_as_of(history: DataFrame, seq: int) -> DataFrame:
    """The live cells as they stood after mutation ``seq``."""
    held = (F.col("seq") <= seq) & (F.col("ended_seq").isNull() | (F.col("ended_seq") > seq))
    return history.where(held).select(*CELL_KEYS, "value", "seq")


def scan_rows(cells: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per live row key (or per key of ``keys``) with a ``family:qualifier`` -> value map."""
    if keys is not None:
        cells = cells.join(keys.select("row_key"), "row_key", "left_semi")
    # A missing family or qualifier reads as empty text, so every name keeps its ':'.
    column = F.concat(F.coalesce(F.col("family"), F.lit("")), F.lit(":"), F.coalesce(F.col("qualifier"), F.lit("")))
    named = cells.select("row_key", column.alias("column"), "value", "seq")
    # Distinct cells can only share a column name if a family holds ':'; the newest wins then.
    unique = named.groupBy("row_key", "column").agg(F.max_by("value", "seq").alias("value"))
    return unique.groupBy("row_key").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("cells"))


def classify_row_keys(cells: DataFrame, delete_pattern: str = PURGE_DELETE_PATTERN,
                      valid_pattern: str = PURGE_VALID_PATTERN) -> DataFrame:
    """Class each live row key: ``delete`` if it matches ``delete_pattern`` (unanchored
    search); else ``suspect`` if ``valid_pattern`` is set and does not match; else ``keep``."""
    return cells.select("row_key").distinct().select("row_key", row_class(delete_pattern, valid_pattern).alias("class"))


def row_class(delete_pattern: str = PURGE_DELETE_PATTERN, valid_pattern: str = PURGE_VALID_PATTERN) -> Column:
    """The class of a row, which depends on its key alone."""
    klass = F.when(F.col("row_key").rlike(_java_end(delete_pattern)), F.lit("delete"))
    if valid_pattern:
        klass = klass.when(~F.col("row_key").rlike(_java_end(valid_pattern)), F.lit("suspect"))
    return klass.otherwise(F.lit("keep"))


def purge_summary(classes: DataFrame) -> DataFrame:
    """Rows deleted and kept, without and with deleting the suspects."""
    counts = classes.agg(
        F.count_if(F.col("class") == "delete").alias("d"), F.count_if(F.col("class") == "suspect").alias("s"),
        F.count(F.lit(1)).alias("n"))
    no = counts.select(F.lit(False).alias("delete_suspects"), F.col("d").alias("rows_deleted"),
                       (F.col("n") - F.col("d")).alias("rows_kept"))
    yes = counts.select(F.lit(True).alias("delete_suspects"), (F.col("d") + F.col("s")).alias("rows_deleted"),
                        (F.col("n") - F.col("d") - F.col("s")).alias("rows_kept"))
    return no.unionByName(yes)


def purge_survivors(cells: DataFrame, delete_suspects: bool = False) -> DataFrame:
    """Live cells of the rows the purge keeps."""
    gone = ["delete", "suspect"] if delete_suspects else ["delete"]
    return cells.where(~row_class().isin(gone)).select(*CELL_KEYS, "value")


def purge_plan(classes: DataFrame, delete_suspects: bool = False) -> DataFrame:
    gone = ["delete", "suspect"] if delete_suspects else ["delete"]
    return classes.where(F.col("class").isin(gone))


def rows_to_cells(df: DataFrame, key: str, family: str, attributes: dict) -> DataFrame:
    """Turn a row's attributes (name -> column) into string cells, dropping NULLs."""
    entries = F.array(*[F.struct(F.lit(name).alias("qualifier"), col.cast("string").alias("value"))
                        for name, col in attributes.items()])
    return df.select(F.col(key).cast("string").alias("row_key"), F.lit(family).alias("family"),
                     F.inline(entries)).where(F.col("value").isNotNull())
