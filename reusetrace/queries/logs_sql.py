"""DuckDB SQL equivalents of the queries in :mod:`reusetrace.queries.logs`."""

from reusetrace.queries.common_sql import LOG, measured, percentile_sql

_MEASURED_LOG = f"{LOG}, {measured('log')}"
_MEASURED_TENANTS = f"{LOG}, {measured('tenant_log')}"

SEQUENCE_LOG = f"""
WITH {LOG}
SELECT log_id, log.t, log.tenant_id, tenant_t, log.entry_key
FROM log LEFT JOIN tenant_log USING (log_id)
"""

TENANT_IRR = f"""
WITH {_MEASURED_TENANTS}
SELECT earlier.log_id, earlier.tenant_id, earlier.entry_key, earlier.tenant_t AS lo,
       later.tenant_t AS hi, irr
FROM measured later JOIN tenant_log earlier ON earlier.t = later.prev_t
"""

BYTE_WEIGHTED_IRR = f"""
WITH {LOG},
linked AS (
    SELECT *, lead(t) OVER visits AS next_t, lead(log_id) OVER visits AS next_log_id
    FROM log WINDOW visits AS (PARTITION BY key ORDER BY t)
),
between_keys AS (
    SELECT reuse.log_id, reuse.next_log_id, inside.key,
           arg_max(greatest(inside.size_bytes, 0), inside.t) AS size
    FROM linked reuse LEFT JOIN log inside ON inside.t > reuse.t AND inside.t < reuse.next_t
    WHERE reuse.next_t IS NOT NULL GROUP BY ALL
)
SELECT log_id, next_log_id, count(key) AS irr, coalesce(sum(size), 0)::BIGINT AS irr_bytes
FROM between_keys GROUP BY ALL
"""

TTL_HIT_CURVE = f"""
WITH {LOG},
waits AS (
    SELECT epoch_us(lead(accessed_at) OVER (PARTITION BY key ORDER BY t)) - epoch_us(accessed_at)
               AS wait_us
    FROM log
)
SELECT ttl_seconds, count(*) FILTER (wait_us <= ttl_seconds * 1000000) AS hits,
       hits / count(*) AS hit_ratio,
       sum(least(wait_us, ttl_seconds * 1000000)) / 1e6 AS entry_seconds
FROM (SELECT *, unnest([1, 10, 60, 300, 1800, 3600, 21600, 86400]::BIGINT[]) AS ttl_seconds
      FROM waits)
GROUP BY ttl_seconds
"""

READ_WRITE_REUSE = f"""
WITH {_MEASURED_LOG},
coded AS (SELECT *, translate(regexp_replace(op_code, '^ +| +$', '', 'g'), 'GSET', 'gset') AS code
          FROM measured),
named AS (SELECT *, CASE WHEN code IN ('get', 'set') THEN code ELSE 'other' END AS op FROM coded)
SELECT earlier.op AS earlier_op, later.op AS later_op, count(*) AS n_reuses,
       {percentile_sql('later.irr', 50)} AS median_irr, {percentile_sql('later.irr', 90)} AS p90_irr,
       avg(later.irr) AS mean_irr
FROM named later JOIN named earlier ON earlier.t = later.prev_t
GROUP BY earlier_op, later_op
"""

DAILY_IRR_DRIFT = f"""
WITH {_MEASURED_TENANTS},
days AS (
    SELECT tenant_id, accessed_at::DATE AS access_day, list(irr) AS irrs
    FROM measured WHERE irr IS NOT NULL GROUP BY ALL
)
SELECT today.tenant_id, today.access_day, len(today.irrs) AS n_reuses,
       list_max([abs(len([v FOR v IN today.irrs IF v <= x]) / len(today.irrs)
                     - len([v FOR v IN before.irrs IF v <= x]) / len(before.irrs))
                 FOR x IN list_distinct(today.irrs || before.irrs)]) AS drift
FROM days today
LEFT JOIN days before
  ON before.tenant_id = today.tenant_id AND before.access_day = today.access_day - 1
"""

SHARED_VS_PRIVATE_CACHE = f"""
WITH {_MEASURED_TENANTS},
members AS (SELECT * FROM cache_tenants WHERE quota_entries > 0),
pool AS (SELECT * FROM log SEMI JOIN members USING (tenant_id)), {measured('pool', 'pooled')}
SELECT *,
       (SELECT count(*) FROM pool WHERE tenant_id = member.tenant_id) AS n_accesses,
       (SELECT count(*) FROM measured WHERE tenant_id = member.tenant_id AND irr < quota_entries)
           AS private_hits,
       (SELECT count(*) FROM pooled
        WHERE tenant_id = member.tenant_id AND irr < (SELECT sum(quota_entries) FROM members))
           AS shared_hits
FROM members member
"""

BYTE_MISS_RATIO_CURVE = f"""
WITH {_MEASURED_LOG},
stacked AS (
    SELECT access.t, arg_max(greatest(inside.size_bytes, 0), inside.t) AS size
    FROM measured access JOIN log inside ON inside.t >= access.prev_t AND inside.t < access.t
    GROUP BY access.t, inside.key
),
needs AS (
    SELECT need::BIGINT AS cache_bytes, count(*) AS n, sum(greatest(size_bytes, 0)) AS bytes
    FROM log LEFT JOIN (SELECT t, sum(size) AS need FROM stacked GROUP BY t) USING (t) GROUP BY need
)
SELECT cache_bytes, (sum(n) OVER fitting)::BIGINT AS hits,
       (sum(n) OVER () - hits)::BIGINT AS misses, misses / sum(n) OVER () AS miss_ratio,
       (sum(bytes) OVER () - sum(bytes) OVER fitting)::BIGINT AS missed_bytes,
       missed_bytes / nullif(sum(bytes) OVER (), 0) AS byte_miss_ratio
FROM needs WINDOW fitting AS (ORDER BY cache_bytes NULLS LAST) QUALIFY cache_bytes IS NOT NULL
"""

WRITE_BACK_TRAFFIC = f"""
WITH {_MEASURED_LOG},
sinking AS (
    SELECT max(t) FILTER (lower(trim(op_code, ' ')) = 'set') OVER visits AS write_t,
           coalesce(lead(irr) OVER visits, count(DISTINCT key) OVER (ORDER BY t DESC) - 1) AS depth
    FROM measured WINDOW visits AS (PARTITION BY key ORDER BY t)
),
writes AS (
    SELECT depth, greatest(size_bytes, 0) AS size, t = max(t) OVER (PARTITION BY key) AS is_last
    FROM (SELECT write_t, max(depth) AS depth FROM sinking GROUP BY write_t) JOIN log ON t = write_t
)
SELECT cache_size, count(*) FILTER (depth < cache_size AND NOT is_last) AS absorbed_writes,
       count(*) FILTER (depth >= cache_size) AS write_backs,
       count(*) FILTER (depth < cache_size AND is_last) AS dirty_at_end,
       coalesce(sum(size) FILTER (depth >= cache_size), 0)::BIGINT AS written_bytes
FROM (SELECT 1 << range AS cache_size FROM range(21)) LEFT JOIN writes ON true GROUP BY cache_size
"""
