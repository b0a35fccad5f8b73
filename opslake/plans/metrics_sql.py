"""Expected-result SQL (DuckDB dialect) for the metric density jobs."""

from opslake.functions.time import epoch_micros
from opslake.plans.metrics import DENSITY_AS_OF

_END_US = epoch_micros(DENSITY_AS_OF)
_START_US = _END_US - 7200 * 1_000_000
_SERIES = """SELECT DISTINCT namespace, metric, d.name AS dim_name, d.value AS dim_value
FROM (SELECT namespace, metric, unnest(dimensions) AS d FROM metric_listing)"""

METRIC_SERIES_SQL = f"""
WITH s AS ({_SERIES}),
p AS (SELECT namespace, metric, dim_name, dim_value, count(*) AS n FROM metric_points
      WHERE epoch_us(ts) >= {_START_US} AND epoch_us(ts) < {_END_US} GROUP BY ALL)
SELECT s.namespace, s.metric, s.dim_name, s.dim_value, CAST(coalesce(p.n, 0) AS BIGINT) AS points
FROM s LEFT JOIN p USING (namespace, metric, dim_name, dim_value)
"""
DENSITY_BY_DIMENSION_SQL = f"""
WITH s AS ({_SERIES}),
p AS (SELECT namespace, metric, dim_name, dim_value, count(DISTINCT floor(epoch_us(ts) / 1000000)) AS n
      FROM metric_points
      WHERE epoch_us(ts) >= {_START_US} AND epoch_us(ts) < {_END_US} AND value IS NOT NULL GROUP BY ALL)
SELECT s.namespace, s.metric, s.dim_name, s.dim_value, CAST(coalesce(p.n, 0) AS BIGINT) AS datapoints
FROM s LEFT JOIN p USING (namespace, metric, dim_name, dim_value)
"""
DENSITY_BY_METRIC_SQL = f"""
WITH d AS ({DENSITY_BY_DIMENSION_SQL})
SELECT namespace, metric, CAST(sum(datapoints) AS BIGINT) AS datapoints FROM d GROUP BY ALL
"""
DENSITY_BY_NAMESPACE_SQL = f"""
WITH d AS ({DENSITY_BY_DIMENSION_SQL})
SELECT namespace, CAST(sum(datapoints) AS BIGINT) AS datapoints FROM d GROUP BY ALL
"""
METRIC_DENSITY_REPORT_SQL = f"""
WITH d AS ({DENSITY_BY_DIMENSION_SQL})
SELECT 'dimension' AS level, namespace, metric, dim_name, dim_value, datapoints FROM d
UNION ALL SELECT 'metric', namespace, metric, NULL, NULL, CAST(sum(datapoints) AS BIGINT) FROM d GROUP BY ALL
UNION ALL SELECT 'namespace', namespace, NULL, NULL, NULL, CAST(sum(datapoints) AS BIGINT) FROM d GROUP BY ALL
"""

METRIC_UNLISTED_SERIES_SQL = f"""
WITH s AS ({_SERIES})
SELECT namespace, metric, dim_name, dim_value, CAST(count(*) AS BIGINT) AS points
FROM metric_points p
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.namespace = p.namespace AND s.metric = p.metric
                  AND s.dim_name = p.dim_name AND s.dim_value = p.dim_value)
GROUP BY ALL
"""
