"""DuckDB SQL equivalents of the queries in :mod:`reusetrace.queries.ranges`."""

from reusetrace.queries.common_sql import MEASURED_TRACE, TRACE


def range_status_sql(table_name: str, id_column: str) -> str:
    """Build SQL for each range's endpoint blocks and whether it is valid for computing IRR."""
    return f"""
WITH {TRACE}
SELECT {id_column}, lo, hi, at_lo.key AS lo_block, at_hi.key AS hi_block,
       CASE WHEN lo IS NULL OR hi IS NULL THEN 'incomplete'
            WHEN lo > hi THEN 'inverted'
            WHEN lo_block IS NULL OR hi_block IS NULL THEN 'out_of_bounds'
            WHEN lo_block <> hi_block THEN 'key_mismatch'
            ELSE 'ok' END AS status
FROM {table_name} LEFT JOIN trace at_lo ON at_lo.t = lo LEFT JOIN trace at_hi ON at_hi.t = hi
"""


VALIDATE_RANGES = range_status_sql("range_requests", "request_id")

DISTINCT_RANGES = """
SELECT lo, min(hi) AS hi, count(*) AS n_requests FROM range_requests WHERE lo <= hi GROUP BY lo
"""

REQUESTED_RANGE_RELATIONS = f"""
WITH kept AS MATERIALIZED (
    SELECT lo, hi, lag(lo) OVER by_end AS prev_lo, lag(hi) OVER by_end AS prev_hi
    FROM ({DISTINCT_RANGES}) WINDOW by_end AS (ORDER BY hi, lo)
),
nested AS (
    SELECT a.lo, b.lo AS inner_lo, b.hi AS inner_hi
    FROM kept a JOIN kept b ON a.lo < b.lo AND b.lo < a.hi AND b.hi <= a.hi
    QUALIFY row_number() OVER (PARTITION BY a.lo ORDER BY b.lo::HUGEINT - b.hi, b.lo) = 1
)
SELECT lo, hi, inner_lo, inner_hi, prev_lo, prev_hi,
       CASE WHEN lo <= prev_lo THEN 'encloses' WHEN lo <= prev_hi THEN 'overlaps'
            WHEN lo > prev_hi THEN 'disjoint' END AS relation,
       CASE WHEN lo > prev_hi THEN 0 ELSE prev_hi - greatest(lo, prev_lo) END AS overlap_len,
       overlap_len / nullif(prev_hi::HUGEINT - prev_lo, 0) AS overlap_ratio
FROM kept LEFT JOIN nested USING (lo)
"""

RANGE_BOUNDS = f"""
WITH {TRACE},
spans AS (
    SELECT batch_id, count(*) AS n_ranges, min(lo) AS min_lo, max(hi) AS max_hi
    FROM range_requests WHERE lo <= hi GROUP BY batch_id
)
SELECT spans.*, count(t) AS n_accesses
FROM spans LEFT JOIN trace ON t BETWEEN min_lo AND max_hi
GROUP BY ALL
"""

RANGE_DISTINCT_BLOCKS = f"""
WITH {TRACE},
requests AS (
    SELECT request_id, lo, hi FROM range_requests
    WHERE lo <= hi AND lo >= (SELECT min(t) FROM trace) AND hi <= (SELECT max(t) FROM trace)
)
SELECT requests.*, count(t) AS n_accesses, count(DISTINCT key) AS n_distinct
FROM requests LEFT JOIN trace ON t BETWEEN lo AND hi
GROUP BY ALL
"""

REQUESTED_RANGE_IRR = f"""
WITH {TRACE},
shortest AS (
    SELECT lo_block AS block_id, lo, min(hi) AS hi
    FROM ({VALIDATE_RANGES}) WHERE status = 'ok' GROUP BY ALL
)
SELECT shortest.*, count(DISTINCT key) - 1 AS irr
FROM shortest JOIN trace ON t BETWEEN lo AND hi
GROUP BY ALL
"""

SLICE_TRACE = f"""
WITH {TRACE}, usable AS (SELECT lo, hi FROM trace_windows WHERE lo <= hi)
SELECT t, key AS block_id FROM trace
WHERE t BETWEEN (SELECT min(lo) FROM usable) AND (SELECT max(hi) FROM usable)
"""

RANGE_ACCESSES = f"""
WITH {TRACE}
SELECT window_id, lo, hi, t, key AS block_id FROM trace_windows JOIN trace ON t BETWEEN lo AND hi
"""

RANGE_BLOCK_COUNTS = f"""
SELECT window_id, lo, hi, block_id, count(*) AS n_accesses FROM ({RANGE_ACCESSES}) GROUP BY ALL
"""

RANGE_REPLAY_HITS = f"""
WITH {MEASURED_TRACE}
SELECT request_id, count(t) AS n_accesses, count(t) FILTER (prev_t >= lo AND irr < 256) AS hits,
       max(irr + 1) FILTER (prev_t >= lo) AS needed_size
FROM range_requests LEFT JOIN measured ON t BETWEEN lo AND hi
WHERE lo <= hi GROUP BY request_id
"""
