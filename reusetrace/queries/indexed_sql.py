"""DuckDB SQL equivalents of the queries in :mod:`reusetrace.queries.indexed`."""

from reusetrace.queries.common_sql import TOKENS, TRACE, parse_integer_sql
from reusetrace.queries.files_sql import RANGE_IRR_JOB
from reusetrace.queries.ranges_sql import range_status_sql

RANGE_INDEX_JOB = f"""
WITH {TRACE}
SELECT request_id, max(key) FILTER (t = lo) AS lo_block, max(key) FILTER (t = hi) AS hi_block,
       count(DISTINCT key) AS n_distinct,
       CASE WHEN lo_block = hi_block THEN n_distinct - 1 END AS irr
FROM range_requests LEFT JOIN trace ON t BETWEEN lo AND hi
WHERE lo <= hi GROUP BY request_id
"""

APPEND_RANGE_INDEX = RANGE_INDEX_JOB

INDEXED_RANGE_IRR_JOB = RANGE_IRR_JOB

RANGE_HEAVY_BLOCKS = f"""
WITH {TRACE}
SELECT request_id, key AS block_id, count(*) AS n_accesses,
       sum(count(*)) OVER (PARTITION BY request_id)::BIGINT AS n_total
FROM range_requests JOIN trace ON t BETWEEN lo AND hi
GROUP BY request_id, key QUALIFY 100 * n_accesses >= n_total
"""

APPEND_COUNT_INDEX = RANGE_HEAVY_BLOCKS

STORED_WINDOW_ENDS = range_status_sql("trace_windows", "window_id")

RAW_LINE_INDEX_JOB = rf"""
WITH pieces AS (
    SELECT segment_id, generate_subscripts(texts, 1) AS place, unnest(texts) AS piece
    FROM (SELECT *, regexp_extract_all(file_text, '[^\r\n]*(\r\n|\n|\r)|[^\r\n]+') AS texts
          FROM trace_segments)
),
lines AS MATERIALIZED (
    SELECT segment_id, row_number() OVER in_order - 1 AS t, strlen(piece) AS size,
           regexp_replace(piece, '[\r\n]+', '') AS line,
           dense_rank() OVER (ORDER BY segment_id) AS file_no,
           (sum(size) OVER in_order)::BIGINT AS bytes_so_far,
           (sum(size) OVER (PARTITION BY segment_id ORDER BY place) - size)::BIGINT AS start
    FROM pieces WINDOW in_order AS (ORDER BY segment_id, place)
),
ranges AS (
    SELECT line_id, {parse_integer_sql('fields[1]')} AS lo, {parse_integer_sql('fields[2]')} AS hi
    FROM (SELECT line_id, {TOKENS} AS fields FROM range_lines) WHERE len(fields) = 2
)
SELECT line_id, a.segment_id AS lo_segment, a.start AS lo_offset, a.line AS lo_line,
       b.segment_id AS hi_segment, b.start AS hi_offset, b.line AS hi_line,
       b.file_no - a.file_no + 1 AS n_files, b.bytes_so_far - a.bytes_so_far + a.size AS n_bytes
FROM ranges JOIN lines a ON a.t = lo JOIN lines b ON b.t = hi
WHERE lo <= hi
"""
