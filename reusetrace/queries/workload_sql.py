"""DuckDB SQL equivalents of the queries in :mod:`reusetrace.queries.workload`."""

from reusetrace.queries.common_sql import (
    MEASURED_TRACE,
    SCANNED_TRACE,
    TRACE,
    WINDOW_NO,
    percentile_sql,
)

_COUNTS = "counts AS (SELECT key, count(*) AS n FROM trace GROUP BY key)"

TRACE_PROFILE = f"""
WITH {MEASURED_TRACE}, {_COUNTS}
SELECT count(*) AS n_accesses, count(DISTINCT key) AS n_blocks, count(irr) AS n_reuses,
       (SELECT count(*) FROM counts WHERE n = 1) AS n_single_blocks,
       count(*) FILTER (irr = 0) AS n_immediate, avg(irr) AS mean_irr,
       {percentile_sql('irr', 50)} AS median_irr, max(irr) AS max_irr
FROM measured
"""

ACCESS_REUSE_DISTANCES = f"""
WITH {MEASURED_TRACE}
SELECT t, key AS block_id, prev_t, pos - lag(pos) OVER visits - 1 AS gap, irr + 1 AS stack_distance,
       lead(t) OVER visits AS next_t, lead(irr) OVER visits AS next_irr
FROM measured WINDOW visits AS (PARTITION BY key ORDER BY t)
"""

IRR_HISTOGRAM = f"""
WITH {MEASURED_TRACE},
buckets AS (
    SELECT (1::BIGINT << bits) // 2 AS irr_from, (1::BIGINT << bits) - 1 AS irr_to
    FROM range(63) widths(bits)
),
filled AS (
    SELECT irr_from, irr_to, count(*) AS n_reuses, avg(t - prev_t) AS mean_span
    FROM measured JOIN buckets ON irr BETWEEN irr_from AND irr_to GROUP BY ALL
)
SELECT irr_from, irr_to, n_reuses, n_reuses / sum(n_reuses) OVER () AS reuse_share,
       sum(n_reuses) OVER (ORDER BY irr_from) / sum(n_reuses) OVER () AS cum_share, mean_span
FROM filled
"""

BLOCK_REUSE_PROFILE = f"""
WITH {MEASURED_TRACE}
SELECT key AS block_id, count(*) AS n_accesses, min(t) AS first_t, max(t) AS last_t,
       min(irr) AS min_irr, {percentile_sql('irr', 50)} AS median_irr, max(irr) AS max_irr,
       avg(irr) AS mean_irr
FROM measured GROUP BY key
"""

IRR_TRANSITION_MATRIX = f"""
WITH {MEASURED_TRACE},
bucketed AS (
    SELECT t, key, CASE WHEN irr IS NULL THEN -1 WHEN irr = 0 THEN 0
                        ELSE 1::BIGINT << floor(log2(irr))::INT END AS from_bucket
    FROM measured
),
moves AS (
    SELECT from_bucket, lead(from_bucket, 1, -1) OVER (PARTITION BY key ORDER BY t) AS to_bucket
    FROM bucketed
)
SELECT from_bucket, to_bucket, count(*) AS n_accesses,
       count(*) / sum(count(*)) OVER (PARTITION BY from_bucket) AS from_share
FROM moves GROUP BY from_bucket, to_bucket
"""

HOT_BLOCKS = f"""
WITH {TRACE}, {_COUNTS}
SELECT row_number() OVER ranking AS hot_rank, key AS block_id, n AS n_accesses,
       n / sum(n) OVER () AS access_share, sum(n) OVER ranking / sum(n) OVER () AS cum_share
FROM counts WINDOW ranking AS (ORDER BY n DESC, key) QUALIFY hot_rank <= 100
"""

ACCESS_FREQUENCY_SPECTRUM = f"""
WITH {TRACE}, {_COUNTS}
SELECT n AS frequency, count(*) AS n_blocks,
       count(*) / (SELECT count(*) FROM counts) AS block_share,
       sum(n) / (SELECT count(*) FROM trace) AS access_share
FROM counts GROUP BY n
"""

POPULARITY_POWER_LAW_FIT = f"""
WITH {TRACE}, {_COUNTS},
points AS (
    SELECT ln(n) AS y, ln(row_number() OVER (ORDER BY n DESC)) AS x,
           min(n) OVER () < max(n) OVER () AS varies
    FROM counts
)
SELECT count(*) AS n_blocks, -regr_slope(y, x) FILTER (varies) AS exponent,
       regr_intercept(y, x) FILTER (varies) AS intercept, regr_r2(y, x) FILTER (varies) AS r_squared
FROM points
"""

WORKING_SET_WINDOWS = f"""
WITH {TRACE},
held AS (SELECT {WINDOW_NO} AS window_no, key, count(*) AS n FROM trace GROUP BY ALL),
seen AS (SELECT *, lag(window_no) OVER (PARTITION BY key ORDER BY window_no) AS last_no FROM held),
windows AS (
    SELECT window_no, sum(n)::BIGINT AS n_accesses, count(*) AS n_blocks,
           count(*) FILTER (last_no IS NULL) AS n_new,
           count(*) FILTER (last_no = window_no - 1) AS n_kept
    FROM seen GROUP BY window_no
)
SELECT w.window_no, w.n_accesses, w.n_blocks, w.n_new,
       (sum(w.n_new) OVER (ORDER BY w.window_no))::BIGINT AS cum_blocks, w.n_kept,
       w.n_kept / (w.n_blocks + coalesce(earlier.n_blocks, 0) - w.n_kept) AS similarity
FROM windows w LEFT JOIN windows earlier ON earlier.window_no = w.window_no - 1
"""

SLIDING_WORKING_SET = f"""
WITH {TRACE}
SELECT t, count(DISTINCT key) OVER (ORDER BY t ROWS 999 PRECEDING) AS ws_short,
       count(DISTINCT key) OVER (ORDER BY t ROWS 19999 PRECEDING) AS ws_long
FROM trace
"""

FOOTPRINT_CURVE = f"""
WITH {TRACE},
lengths AS (SELECT 1::BIGINT << bits AS window_len FROM range(63) widths(bits)),
windows AS (
    SELECT window_len, pos, count(DISTINCT key)
               OVER (PARTITION BY window_len ORDER BY t ROWS (window_len - 1) PRECEDING) AS n_blocks
    FROM trace JOIN lengths ON window_len <= (SELECT count(*) FROM trace)
)
SELECT window_len, count(*) AS n_windows, avg(n_blocks) AS mean_blocks
FROM windows WHERE pos >= window_len - 1 GROUP BY window_len
"""

LIVE_RANGE_PEAKS = f"""
WITH {TRACE},
changes AS (
    SELECT t, (lead(t) OVER visits IS NOT NULL)::INT
              - (lag(t) OVER visits IS NOT NULL)::INT AS change
    FROM trace WINDOW visits AS (PARTITION BY key ORDER BY t)
),
counted AS (SELECT t, (sum(change) OVER (ORDER BY t))::BIGINT AS live FROM changes)
SELECT {WINDOW_NO} AS window_no, max(live) AS peak_live,
       first(t ORDER BY live DESC, t) AS peak_t, avg(live) AS mean_live
FROM counted GROUP BY window_no
"""

SEQUENTIAL_SCANS = f"""
WITH {SCANNED_TRACE},
dated AS (
    SELECT *, min(t) OVER (PARTITION BY key) < min(t) OVER (PARTITION BY run) AS known FROM scanned
),
scans AS (
    SELECT min(t) AS start_t, max(t) AS end_t, min(key) AS first_block, count(*) AS n_blocks,
           count(*) FILTER (known) AS n_reused
    FROM dated WHERE in_scan GROUP BY run
)
SELECT *, lag(start_t) OVER (PARTITION BY first_block ORDER BY start_t) AS prev_start_t FROM scans
"""

REPEATED_SEQUENCES = f"""
WITH {MEASURED_TRACE},
lags AS (SELECT t, irr, pos - lag(pos) OVER (PARTITION BY key ORDER BY t) AS lag FROM measured),
steps AS (SELECT *, lag IS DISTINCT FROM lag(lag) OVER (ORDER BY t) AS breaks FROM lags),
runs AS (SELECT *, sum(breaks::INT) OVER (ORDER BY t) AS run FROM steps)
SELECT min(t) AS start_t, max(t) AS end_t, count(*) AS n_accesses, lag AS loop_len,
       max(irr) + 1 AS cache_size
FROM runs WHERE lag IS NOT NULL GROUP BY run, lag HAVING count(*) >= 16
"""

PREFETCH_RULES = f"""
WITH {TRACE}, {_COUNTS},
pairs AS (
    SELECT earlier.key, later.key AS next_block, count(DISTINCT earlier.t) AS support
    FROM (SELECT *, unnest(range(pos + 1, pos + 5)) AS next_pos FROM trace) earlier
    JOIN trace later ON later.pos = next_pos AND later.key <> earlier.key
    GROUP BY ALL
)
SELECT key AS block_id,
       row_number() OVER (PARTITION BY key ORDER BY support DESC, next_block) AS rule_rank,
       next_block, support, support / n AS confidence
FROM pairs JOIN counts USING (key) WHERE support >= 3 AND confidence >= 0.5 QUALIFY rule_rank <= 3
"""

CO_ACCESS_GROUPS = f"""
WITH RECURSIVE {TRACE}, {_COUNTS},
steps AS (SELECT key AS a, lead(key) OVER (ORDER BY t) AS b FROM trace),
weights AS (
    SELECT a, b, count(*) AS weight
    FROM (SELECT a, b FROM steps UNION ALL SELECT b, a FROM steps) WHERE a <> b GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM weights JOIN counts of_a ON of_a.key = a JOIN counts of_b ON of_b.key = b
    WHERE weight >= 3 AND 2 * weight >= greatest(of_a.n, of_b.n)
),
reached AS (
    SELECT a AS block_id, a AS origin FROM links GROUP BY a HAVING a < min(b)
    UNION
    SELECT b, origin FROM reached JOIN links ON a = block_id AND b > origin
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT block_id, min(origin) AS group_id FROM reached GROUP BY block_id)
"""

RECURRING_WORKING_SETS = f"""
WITH {TRACE},
members AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY window_id) AS size
    FROM (SELECT DISTINCT window_id, lo, hi, key
          FROM trace_windows JOIN trace ON t BETWEEN lo AND hi)
)
SELECT a.window_id AS earlier_id, b.window_id AS later_id, count(*) AS n_shared,
       a.size + b.size - n_shared AS n_union, n_shared / n_union AS similarity
FROM members a JOIN members b ON a.key = b.key AND a.hi < b.lo
GROUP BY a.window_id, b.window_id, a.size, b.size HAVING 10 * n_shared >= 7 * n_union
"""
