"""DuckDB reference queries for :mod:`reusetrace.queries.caches`."""

from reusetrace.queries.common_sql import (
    MEASURED_TRACE,
    SCANNED_TRACE,
    TRACE,
    WINDOW_NO,
    measured,
)

LRU_MISS_RATIO_CURVE = f"""
WITH {MEASURED_TRACE},
curve AS (
    SELECT irr + 1 AS cache_size, (sum(count(*)) OVER (ORDER BY irr NULLS LAST))::BIGINT AS hits,
           (sum(count(*)) OVER ())::BIGINT AS n
    FROM measured GROUP BY irr
)
SELECT cache_size, hits, n - hits AS misses, misses / n AS miss_ratio
FROM curve WHERE cache_size IS NOT NULL
"""

CACHE_SIZE_FOR_HIT_TARGETS = f"""
SELECT target_pct, min(cache_size) AS cache_size, min(hits) AS hits
FROM (SELECT unnest(range(5, 100, 5) || [99]) AS target_pct)
LEFT JOIN ({LRU_MISS_RATIO_CURVE}) ON 100 * hits >= target_pct * (hits + misses)
GROUP BY target_pct
"""

HIT_RATIO_TIMELINE = f"""
WITH {MEASURED_TRACE}
SELECT {WINDOW_NO} AS window_no, cache_size, count(*) AS n_accesses,
       count(*) FILTER (irr < cache_size) AS hits,
       count(*) FILTER (irr IS NULL) AS cold_misses,
       count(*) FILTER (irr >= cache_size) AS capacity_misses,
       hits / n_accesses AS hit_ratio
FROM (SELECT *, unnest([64, 1024, 16384]::BIGINT[]) AS cache_size FROM measured)
GROUP BY window_no, cache_size
"""

LOW_IRR_BLOCK_SET = f"""
WITH {MEASURED_TRACE},
lasts AS (SELECT * FROM measured QUALIFY t = max(t) OVER (PARTITION BY key)),
stack AS (
    SELECT key AS block_id, row_number() OVER (ORDER BY t DESC) - 1 AS recency, irr AS last_irr
    FROM lasts
)
SELECT *, last_irr IS NOT NULL AND 256 >= row_number()
              OVER (ORDER BY last_irr IS NULL, greatest(last_irr, recency), recency) AS is_low
FROM stack
"""

PAGE_SIZE_SWEEP = f"""
WITH {TRACE},
sized AS (SELECT *, unnest([1, 4, 16, 64]::BIGINT[]) AS page_blocks FROM trace),
paged AS (
    SELECT row_number() OVER (ORDER BY page_blocks, sized.t) AS t, page_blocks,
           [page_blocks, sized.key & -page_blocks] AS key
    FROM sized
), {measured('paged')}
SELECT page_blocks, cache_blocks, count(DISTINCT key) AS n_pages,
       count(*) FILTER (irr < cache_blocks / page_blocks) AS hits, hits / count(*) AS hit_ratio
FROM (SELECT *, unnest([256, 4096, 65536]::BIGINT[]) AS cache_blocks FROM measured)
GROUP BY page_blocks, cache_blocks
"""

SHARDED_CACHE_HITS = f"""
WITH {TRACE},
sized AS (SELECT *, unnest([1, 4, 16]::BIGINT[]) AS n_shards FROM trace),
dealt AS (
    SELECT n_shards, sized.key & (n_shards - 1) AS shard_no, [n_shards, sized.key] AS key,
           row_number() OVER (ORDER BY n_shards, shard_no, sized.t) AS t
    FROM sized
), {measured('dealt')}
SELECT n_shards, shard_no, count(*) AS n_accesses, count(DISTINCT key) AS n_blocks,
       count(*) FILTER (irr < 1024 / n_shards) AS hits, hits / n_accesses AS hit_ratio
FROM measured GROUP BY n_shards, shard_no
"""

CACHE_HIERARCHY_HITS = f"""
WITH {TRACE}, {measured('trace', 'level_1')},
misses_1 AS (SELECT t, key FROM level_1 WHERE irr IS NULL OR irr >= 64),
{measured('misses_1', 'level_2')},
misses_2 AS (SELECT t, key FROM level_2 WHERE irr IS NULL OR irr >= 256),
{measured('misses_2', 'level_3')},
misses_3 AS (SELECT t, key FROM level_3 WHERE irr IS NULL OR irr >= 1024),
{measured('misses_3', 'level_4')},
levels (cache_level, cache_size, n_accesses, hits) AS (
    SELECT 1::BIGINT, 64::BIGINT, count(*), count(*) FILTER (irr < 64) FROM level_1
    UNION ALL SELECT 2, 256, count(*), count(*) FILTER (irr < 256) FROM level_2
    UNION ALL SELECT 3, 1024, count(*), count(*) FILTER (irr < 1024) FROM level_3
    UNION ALL SELECT 4, 4096, count(*), count(*) FILTER (irr < 4096) FROM level_4
)
SELECT *, n_accesses - hits AS misses FROM levels
"""

SCAN_BYPASS_HITS = f"""
WITH {SCANNED_TRACE}, {measured('scanned')},
rest AS (SELECT * FROM scanned WHERE NOT in_scan), {measured('rest', 'bypassed')}
SELECT cache_size,
       (SELECT count(*) FROM measured WHERE in_scan) AS n_scan,
       (SELECT count(*) FROM measured WHERE NOT in_scan) AS n_other,
       (SELECT count(*) FROM measured WHERE in_scan AND irr < cache_size) AS scan_hits,
       (SELECT count(*) FROM measured WHERE NOT in_scan AND irr < cache_size) AS other_hits,
       (SELECT count(*) FROM bypassed WHERE irr < cache_size) AS bypass_hits
FROM (SELECT unnest([64, 256, 1024, 4096, 16384]::BIGINT[]) AS cache_size)
"""

CACHE_EVICTION_LOG = f"""
WITH {MEASURED_TRACE},
admitted AS (
    SELECT t, key, max(t) FILTER (irr IS NULL OR irr >= 1024) OVER visits AS admitted_t
    FROM measured WINDOW visits AS (PARTITION BY key ORDER BY t)
),
stays AS (
    SELECT key, admitted_t, max(t) AS last_t, count(*) - 1 AS hits,
           rank() OVER (ORDER BY admitted_t) AS came, rank() OVER (ORDER BY max(t)) AS went
    FROM admitted GROUP BY key, admitted_t
)
SELECT stay.key AS block_id, stay.admitted_t, stay.last_t, stay.hits,
       evictor.admitted_t AS evicted_t, evictor.key AS evicted_by
FROM stays stay LEFT JOIN stays evictor ON evictor.came = stay.went + 1024
"""
