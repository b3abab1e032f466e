"""DuckDB SQL equivalents of the queries in :mod:`reusetrace.queries.reuse`."""

from reusetrace.queries.common_sql import MEASURED_TRACE, TRACE, measured

_RANGES_CTE = f"""{TRACE},
ranges AS (
    SELECT key, t AS lo, lead(t) OVER (PARTITION BY key ORDER BY t) AS hi
    FROM trace QUALIFY hi IS NOT NULL
)"""

_NESTED_CTE = f"""{_RANGES_CTE},
nested AS (
    SELECT lo, hi, best.lo AS inner_lo, best.hi AS inner_hi
    FROM (
        SELECT a.lo, a.hi, min({{'shortness': b.lo - b.hi, 'lo': b.lo, 'hi': b.hi}}) AS best
        FROM ranges a JOIN ranges b ON a.lo < b.lo AND b.hi < a.hi
        GROUP BY ALL
    )
)"""

TRACE_IRR = f"""
WITH {MEASURED_TRACE}
SELECT key AS block_id, prev_t AS lo, t AS hi, irr FROM measured WHERE irr IS NOT NULL
"""

REUSE_RANGES = f"WITH {_RANGES_CTE} SELECT key AS block_id, lo, hi FROM ranges"

PAGED_ACCESS_LISTS = f"""
WITH {_RANGES_CTE},
entries AS (SELECT key, t >> 18 AS page, t FROM trace UNION SELECT key, lo >> 18, hi FROM ranges)
SELECT key AS block_id, page, string_agg(t || ' ', '' ORDER BY t) AS times FROM entries GROUP BY ALL
"""

EVENT_USER_IRR = f"""
WITH trace AS (
    SELECT row_number() OVER (ORDER BY event_id, user_id) - 1 AS t, user_id AS key
    FROM (SELECT DISTINCT event_id, user_id FROM events WHERE user_id IS NOT NULL)
), {measured('trace')}
SELECT key AS user_id, prev_t AS lo, t AS hi, irr FROM measured WHERE irr IS NOT NULL
"""

COMPOSITE_KEY_IRR = f"""
WITH trace AS (
    SELECT *, dense_rank() OVER (ORDER BY event_type, value) AS key,
           row_number() OVER (ORDER BY event_id, event_type NULLS FIRST, value NULLS FIRST) - 1 AS t
    FROM (SELECT DISTINCT event_id, event_type, value FROM events)
), {measured('trace')}
SELECT event_type, value, prev_t AS lo, t AS hi, irr FROM measured WHERE irr IS NOT NULL
"""

ORDER_CUSTOMER_IRR = f"""
WITH trace AS (
    SELECT row_number() OVER (ORDER BY o_orderdate, o_orderkey) - 1 AS t,
           o_custkey AS key, o_orderkey
    FROM orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
), {measured('trace')}
SELECT later.key AS o_custkey, earlier.o_orderkey, earlier.t AS lo, later.t AS hi, irr
FROM measured later JOIN trace earlier ON earlier.t = later.prev_t
"""

NUMBERING_GAPS = """
WITH gaps AS (
    SELECT 'lost' AS gap_kind, lag(t) OVER (ORDER BY t) + 1 AS first_t, t - 1 AS last_t
    FROM block_trace QUALIFY first_t <= last_t
    UNION ALL
    SELECT 'unreadable', min(t), max(t)
    FROM (SELECT t, t - row_number() OVER (ORDER BY t) AS run
          FROM block_trace WHERE block_id IS NULL)
    GROUP BY run
)
SELECT *, last_t - first_t + 1 AS n_lines FROM gaps
"""

LARGEST_NESTED_RANGE = f"WITH {_NESTED_CTE} SELECT * FROM nested"

NESTED_RANGE_CHAINS = f"""
WITH RECURSIVE {_NESTED_CTE},
chains AS (
    SELECT lo, hi, 0::BIGINT AS chain_depth, lo AS core_lo, hi AS core_hi
    FROM ranges ANTI JOIN nested USING (lo)
    UNION ALL
    SELECT nested.lo, nested.hi, chain_depth + 1, core_lo, core_hi
    FROM nested JOIN chains ON nested.inner_lo = chains.lo
)
SELECT * FROM chains
"""

RANGE_OVERLAP = f"""
WITH {_RANGES_CTE},
paired AS (
    SELECT lo, hi, lag(lo) OVER (ORDER BY hi) AS prev_lo, lag(hi) OVER (ORDER BY hi) AS prev_hi
    FROM ranges
)
SELECT *,
       CASE WHEN lo <= prev_lo THEN 'encloses' WHEN lo <= prev_hi THEN 'overlaps'
            ELSE 'disjoint' END AS relation,
       greatest(prev_hi - greatest(lo, prev_lo), 0) AS overlap_len,
       overlap_len / (prev_hi - prev_lo) AS overlap_ratio
FROM paired WHERE prev_lo IS NOT NULL
"""
