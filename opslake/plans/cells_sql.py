"""Expected-result SQL (DuckDB dialect) for the wide-column state and purge jobs."""

LIVE_CELLS_SQL = """
WITH m AS (SELECT DISTINCT seq, row_key, family, qualifier, value, op FROM cell_mutations),
puts AS (SELECT row_key, family, qualifier, arg_max_null(value, seq) AS value, max(seq) AS seq
         FROM m WHERE op = 'put' GROUP BY ALL),
cd AS (SELECT row_key, family, qualifier, max(seq) AS s FROM m WHERE op = 'delete_cell' GROUP BY ALL),
rd AS (SELECT row_key, max(seq) AS s FROM m WHERE op = 'delete_row' GROUP BY ALL)
SELECT p.row_key, p.family, p.qualifier, p.value, p.seq
FROM puts p
LEFT JOIN cd ON cd.row_key = p.row_key AND cd.family IS NOT DISTINCT FROM p.family
  AND cd.qualifier IS NOT DISTINCT FROM p.qualifier
LEFT JOIN rd ON rd.row_key = p.row_key
WHERE p.seq > coalesce(cd.s, -9223372036854775807) AND p.seq > coalesce(rd.s, -9223372036854775807)
"""
SCAN_ROWS_SQL = f"""
WITH c AS ({LIVE_CELLS_SQL})
SELECT row_key, map_from_entries(list(struct_pack(k := coalesce(family, '') || ':' || coalesce(qualifier, ''), v := value))) AS cells
FROM c GROUP BY row_key
"""
CLASSIFY_ROW_KEYS_SQL = f"""
WITH c AS ({LIVE_CELLS_SQL}), k AS (SELECT DISTINCT row_key FROM c)
SELECT row_key, CASE WHEN regexp_matches(row_key, 'yyyymmddhh=201[0-5]\\d+$') THEN 'delete'
                     WHEN NOT regexp_matches(row_key, 'yyyymmddhh=\\d{{10}}$') THEN 'suspect'
                     ELSE 'keep' END AS class
FROM k
"""
PURGE_SUMMARY_SQL = f"""
WITH k AS ({CLASSIFY_ROW_KEYS_SQL})
SELECT false AS delete_suspects, CAST(count(*) FILTER (WHERE class = 'delete') AS BIGINT) AS rows_deleted,
  CAST(count(*) FILTER (WHERE class <> 'delete') AS BIGINT) AS rows_kept FROM k
UNION ALL
SELECT true, CAST(count(*) FILTER (WHERE class IN ('delete', 'suspect')) AS BIGINT),
  CAST(count(*) FILTER (WHERE class = 'keep') AS BIGINT) FROM k
"""
CELL_PURGE_JOB_SQL = f"""
WITH c AS ({LIVE_CELLS_SQL}), k AS ({CLASSIFY_ROW_KEYS_SQL})
SELECT c.row_key, c.family, c.qualifier, c.value FROM c JOIN k USING (row_key) WHERE k.class <> 'delete'
"""
