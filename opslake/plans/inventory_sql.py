"""Expected-result SQL (DuckDB dialect) stating what the inventory jobs return."""

from opslake.functions.inventory import (AGE_COLUMNS, AGE_LABELS, SIZE_BOUNDS, SIZE_COLUMNS, SIZE_LABELS,
                                         age_cuts)
from opslake.plans.inventory import EXCLUDE_BUCKETS, INCLUDE_BUCKETS, REPORT_AS_OF

_SIZE_CASE = "CASE " + " ".join(
    f"WHEN size < {b} THEN '{lab}'" for b, lab in zip(SIZE_BOUNDS, SIZE_LABELS)) + f" ELSE '{SIZE_LABELS[-1]}' END"
_AGE_CASE = "CASE " + " ".join(
    f"WHEN epoch_us(last_modified) >= {c} THEN '{lab}'" for c, lab in zip(age_cuts(REPORT_AS_OF), AGE_LABELS)
) + f" ELSE '{AGE_LABELS[-1]}' END"

OBJECT_ATTRIBUTES_SQL = f"""
WITH o AS (SELECT DISTINCT ON (bucket, key) bucket, key, size, last_modified, storage_class
           FROM object_inventory WHERE NOT ends_with(key, '/'))
SELECT bucket, key, size, last_modified, storage_class,
  CASE WHEN contains(split_part(key, '/', -1), '.') THEN '.' || split_part(split_part(key, '/', -1), '.', -1)
       ELSE '' END AS extension,
  split_part(key, '/', 1) AS root,
  CAST(date_trunc('month', last_modified) AS DATE) AS month,
  {_SIZE_CASE} AS size_range, {_AGE_CASE} AS age_range
FROM o
"""

_SIZES = ", ".join(f"CAST(count(*) FILTER (WHERE size_range = '{lab}') AS BIGINT) AS {c}"
                   for lab, c in zip(SIZE_LABELS, SIZE_COLUMNS))
_AGES = ", ".join(f"CAST(count(*) FILTER (WHERE age_range = '{lab}') AS BIGINT) AS {c}"
                  for lab, c in zip(AGE_LABELS, AGE_COLUMNS))
_Z_SIZES = ", ".join(f"coalesce(s.{c}, 0) AS {c}" for c in SIZE_COLUMNS)
_Z_AGES = ", ".join(f"coalesce(s.{c}, 0) AS {c}" for c in AGE_COLUMNS)

SIZE_HISTOGRAM_SQL = f"""
WITH a AS ({OBJECT_ATTRIBUTES_SQL}),
s AS (SELECT bucket, CAST(count(*) AS BIGINT) AS files, sum(size) AS bytes, {_SIZES} FROM a GROUP BY bucket)
SELECT coalesce(b.bucket, s.bucket) AS bucket, coalesce(s.files, 0) AS files,
  round_even(coalesce(CAST(s.bytes AS DOUBLE), 0) / 1073741824.0, 4) AS total_gb, {_Z_SIZES}
FROM (SELECT DISTINCT bucket FROM bucket_list) b FULL OUTER JOIN s ON b.bucket = s.bucket
"""

AGE_HISTOGRAM_SQL = f"""
WITH a AS ({OBJECT_ATTRIBUTES_SQL}),
s AS (SELECT bucket, CAST(count(*) AS BIGINT) AS files, {_AGES} FROM a GROUP BY bucket)
SELECT coalesce(b.bucket, s.bucket) AS bucket, coalesce(s.files, 0) AS files, {_Z_AGES}
FROM (SELECT DISTINCT bucket FROM bucket_list) b FULL OUTER JOIN s ON b.bucket = s.bucket
"""

ROOT_SIZE_HISTOGRAM_SQL = f"""
WITH a AS ({OBJECT_ATTRIBUTES_SQL})
SELECT bucket, root, CAST(count(*) AS BIGINT) AS files,
  round_even(CAST(sum(size) AS DOUBLE) / 1073741824.0, 4) AS total_gb, {_SIZES}
FROM a GROUP BY bucket, root
"""

FILES_BY_STORAGE_CLASS_SQL = f"""
WITH a AS ({OBJECT_ATTRIBUTES_SQL})
SELECT bucket, storage_class, CAST(count(*) AS BIGINT) AS files FROM a GROUP BY ALL
"""
FILES_BY_EXTENSION_SQL = f"""
WITH a AS ({OBJECT_ATTRIBUTES_SQL})
SELECT bucket, extension, CAST(count(*) AS BIGINT) AS files FROM a GROUP BY ALL
"""
FILES_BY_MONTH_SQL = f"""
WITH a AS ({OBJECT_ATTRIBUTES_SQL})
SELECT bucket, month, CAST(count(*) AS BIGINT) AS files FROM a GROUP BY ALL
"""

_INCLUDE = ", ".join(f"'{b}'" for b in INCLUDE_BUCKETS)
_EXCLUDE = ", ".join(f"'{b}'" for b in EXCLUDE_BUCKETS)
SELECT_BUCKETS_SQL = f"SELECT bucket FROM bucket_list WHERE bucket IN ({_INCLUDE}) AND bucket NOT IN ({_EXCLUDE})"


def _long(source: str, section: str, labels, columns, gb: bool, root: str) -> str:
    rows = [f"SELECT '{section}' AS section, bucket, {root} AS root, '{lab}' AS label, {c} AS files, "
            f"CAST(NULL AS DOUBLE) AS total_gb FROM {source}" for lab, c in zip(labels, columns)]
    rows.append(f"SELECT '{section}', bucket, {root}, 'all', files, "
                f"{'total_gb' if gb else 'CAST(NULL AS DOUBLE)'} FROM {source}")
    return " UNION ALL ".join(rows)


INVENTORY_REPORT_SQL = f"""
WITH sh AS ({SIZE_HISTOGRAM_SQL}), ah AS ({AGE_HISTOGRAM_SQL}), rh AS ({ROOT_SIZE_HISTOGRAM_SQL}),
sc AS ({FILES_BY_STORAGE_CLASS_SQL}), ex AS ({FILES_BY_EXTENSION_SQL}), mo AS ({FILES_BY_MONTH_SQL})
{_long('sh', 'size', SIZE_LABELS, SIZE_COLUMNS, True, 'CAST(NULL AS VARCHAR)')}
UNION ALL {_long('ah', 'age', AGE_LABELS, AGE_COLUMNS, False, 'CAST(NULL AS VARCHAR)')}
UNION ALL {_long('rh', 'root_size', SIZE_LABELS, SIZE_COLUMNS, True, 'root')}
UNION ALL SELECT 'storage_class', bucket, NULL, storage_class, files, NULL FROM sc
UNION ALL SELECT 'extension', bucket, NULL, extension, files, NULL FROM ex
UNION ALL SELECT 'month', bucket, NULL, strftime(month, '%Y-%m-%d'), files, NULL FROM mo
"""

FOLDER_USAGE_SQL = """
WITH o AS (SELECT DISTINCT ON (bucket, key) bucket, key, size, last_modified FROM object_inventory WHERE NOT ends_with(key, '/')),
  part AS (SELECT *, string_split(key, '/') AS parts FROM o)
SELECT bucket, array_to_string(parts[1:depth], '/') || CASE WHEN depth > 0 THEN '/' ELSE '' END AS folder,
  CAST(depth AS INTEGER) AS depth, count(*) AS files, CAST(sum(size) AS BIGINT) AS bytes, max(last_modified) AS newest
FROM part, unnest(range(len(parts))) AS d(depth) GROUP BY ALL
"""
