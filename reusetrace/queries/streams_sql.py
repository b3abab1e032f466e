"""DuckDB SQL equivalents of the final tables produced by :mod:`reusetrace.queries.streams`."""

from reusetrace.queries.common_sql import LOG, RAW_TRACE, measured
from reusetrace.queries.files_sql import IMPORT_NUMBERED_TRACE

_IS_LATE = "received_at > accessed_at + INTERVAL 1 HOUR"

STREAM_RAW_TRACE_IRR = f"""
WITH {RAW_TRACE}, {measured('raw_trace')}
SELECT key AS trace_key, prev_t AS lo, t AS hi, irr FROM measured WHERE irr IS NOT NULL
"""

STREAM_IRR_REPAIR = f"""
WITH trace AS (SELECT t::HUGEINT AS t, trace_key AS key FROM ({IMPORT_NUMBERED_TRACE})),
{measured('trace')}
SELECT key AS trace_key, prev_t::BIGINT AS lo, t::BIGINT AS hi, irr
FROM measured WHERE irr IS NOT NULL
"""

STREAM_LOG_INGEST = f"""
WITH {LOG}
SELECT log_id, accessed_at, tenant_id, op_code, entry_key, size_bytes,
       accessed_at::DATE AS access_day, {_IS_LATE} AS is_late
FROM accesses
"""

STREAM_REUSE_PAIRS = f"""
WITH {LOG}
SELECT entry_key, log_id, lead(log_id) OVER visits AS next_log_id,
       epoch_us(lead(accessed_at) OVER visits) - epoch_us(accessed_at) AS gap_us
FROM log WINDOW visits AS (PARTITION BY key ORDER BY t) QUALIFY next_log_id IS NOT NULL
"""

STREAM_KEY_STATE = f"""
WITH {LOG}
SELECT entry_key, count(*) AS n_accesses, min(accessed_at) AS first_at, max(accessed_at) AS last_at,
       last(log_id ORDER BY t) AS last_log_id, last(size_bytes ORDER BY t) AS last_size_bytes
FROM log GROUP BY entry_key
"""

STREAM_HOURLY_WORKING_SET = f"""
WITH {LOG}
SELECT tenant_id, date_trunc('hour', accessed_at) AS hour_start, count(*) AS n_accesses,
       count(DISTINCT entry_key) AS n_keys
FROM accesses WHERE tenant_id IS NOT NULL AND NOT {_IS_LATE} GROUP BY ALL
"""

STREAM_KEY_BURSTS = f"""
WITH {LOG},
steps AS (
    SELECT *, coalesce(accessed_at > lag(accessed_at) OVER visits + INTERVAL 30 MINUTE, true)
                  AS starts
    FROM log WHERE NOT {_IS_LATE} WINDOW visits AS (PARTITION BY key ORDER BY t)
),
bursts AS (SELECT *, sum(starts::INT) OVER (PARTITION BY key ORDER BY t) AS burst FROM steps)
SELECT entry_key, min(accessed_at) AS first_at, max(accessed_at) AS last_at, count(*) AS n_accesses
FROM bursts GROUP BY entry_key, burst
"""
