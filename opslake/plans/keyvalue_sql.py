"""Expected-result SQL (DuckDB dialect) for the key-value statistics and retention jobs."""

from opslake.functions.time import epoch_micros
from opslake.operators.keyvalue import EXPIRE_BELOW_SECONDS
from opslake.plans.keyvalue import STATS_AS_OF

_AS_OF_US = epoch_micros(STATS_AS_OF)
_DAY = f"CAST(make_timestamp({_AS_OF_US} + ttl_seconds * 1000000) AS DATE)"

KEYS_PER_GENERATION_SQL = """
SELECT namespace, set_name, generation, CAST(count(*) AS BIGINT) AS records FROM kv_records GROUP BY ALL
"""
KEYS_PER_EXPIRY_DAY_SQL = f"""
SELECT namespace, set_name, {_DAY} AS expiry_day, CAST(count(*) AS BIGINT) AS records FROM kv_records GROUP BY ALL
"""
KV_VERSION_STATISTICS_SQL = f"""
SELECT 'generation' AS stat, namespace, set_name, CAST(generation AS VARCHAR) AS label,
  CAST(count(*) AS BIGINT) AS records FROM kv_records GROUP BY ALL
UNION ALL
SELECT 'expiry_day', namespace, set_name, strftime({_DAY}, '%Y-%m-%d'), CAST(count(*) AS BIGINT)
FROM kv_records GROUP BY ALL
"""
EXPIRY_SUMMARY_SQL = f"""
SELECT namespace, set_name, CAST(count(*) AS BIGINT) AS processed,
  CAST(count(*) FILTER (WHERE ttl_seconds < {EXPIRE_BELOW_SECONDS}) AS BIGINT) AS expired
FROM kv_records GROUP BY ALL
"""
KV_EXPIRE_PLAN_SQL = f"""
SELECT digest, namespace, set_name, ttl_seconds AS old_ttl, CAST(1 AS BIGINT) AS new_ttl
FROM kv_records WHERE ttl_seconds < {EXPIRE_BELOW_SECONDS}
"""
KV_EXPIRE_JOB_SQL = f"""
SELECT digest, namespace, set_name, user_key, generation,
  CASE WHEN ttl_seconds < {EXPIRE_BELOW_SECONDS} THEN 1 ELSE ttl_seconds END AS ttl_seconds, last_update
FROM kv_records
"""
