"""DuckDB reference queries for :mod:`reusetrace.queries.files`."""

from reusetrace.queries.common_sql import (
    KEY_PATTERN,
    LOG,
    MEASURED_TRACE,
    RAW_LINES,
    RAW_TRACE,
    TOKENS,
    parse_integer_sql,
    measured,
)

_IS_BLANK = f"coalesce(len({TOKENS}), 0) = 0"

_NUMBERED_CTE = f"""
numbered AS (
    SELECT line_id, line_text, {parse_integer_sql('fields[1]')} AS t, fields[2] AS key,
           CASE WHEN {_IS_BLANK} THEN 'blank'
                WHEN len(fields) <> 2 THEN 'field_count'
                WHEN t IS NULL THEN 'not_integer'
                WHEN NOT regexp_full_match(key, {KEY_PATTERN}) THEN 'bad_key' END AS reason
    FROM (SELECT *, string_split(line_text, ',') AS fields FROM numbered_lines)
)"""

_LISTS_CTE = f"""
lists AS (
    SELECT line_id, line_text, fields[1] AS key, [{parse_integer_sql('f')} FOR f IN fields[2:]] AS times,
           CASE WHEN {_IS_BLANK} THEN 'blank'
                WHEN len(fields) < 2 THEN 'field_count'
                WHEN list_count(times) < len(times) THEN 'not_integer' END AS reason
    FROM (SELECT *, {TOKENS} AS fields FROM list_lines)
),
listed AS (SELECT line_id, key, unnest(times) AS t FROM lists WHERE reason IS NULL)"""

_RANGES_CTE = f"""
range_records AS (
    SELECT line_id, line_text, [{parse_integer_sql('f')} FOR f IN {TOKENS}] AS numbers,
           CASE WHEN {_IS_BLANK} THEN 'blank'
                WHEN len(numbers) <> 2 THEN 'field_count'
                WHEN list_count(numbers) < 2 THEN 'not_integer' END AS reason
    FROM range_lines
),
ranges AS (SELECT numbers[1] AS lo, numbers[2] AS hi FROM range_records WHERE reason IS NULL)"""

NUMBER_RAW_TRACE = f"WITH {RAW_TRACE} SELECT t, key AS trace_key FROM raw_trace"

ACCESS_LISTS_JOB = f"""
WITH {RAW_TRACE}
SELECT key AS trace_key, string_agg(t || ' ', '' ORDER BY t) AS times FROM raw_trace GROUP BY key
"""

LIST_RANGES_JOB = f"""
WITH {_LISTS_CTE}
SELECT t AS lo, lead(t) OVER (PARTITION BY line_id ORDER BY t) AS hi
FROM listed QUALIFY hi IS NOT NULL
"""

SPLIT_LIST_RANGES_JOB = LIST_RANGES_JOB

STREAMED_LISTS_JOB = f"""
WITH {RAW_TRACE}
SELECT key AS trace_key, count(*) AS n_times, min(t) AS first_t, max(t) AS last_t
FROM raw_trace GROUP BY key
"""

SINGLE_FILE_IRR_JOB = f"""
WITH {MEASURED_TRACE}
SELECT row_number() OVER (ORDER BY prev_t) - 1 AS out_pos, prev_t AS lo, irr
FROM measured WHERE irr IS NOT NULL
"""

SCATTER_RANGES_JOB = f"""
WITH {_RANGES_CTE},
summed AS (
    SELECT lo, hi, 1 + (lo & 255) AS a1, a1 + ((lo >> 8) & 255) AS a2,
           a2 + ((lo >> 16) & 255) AS a3, a3 + ((lo >> 24) & 255) AS a4,
           (a1 + a2 + a3 + a4) * 65536 + a4 AS checksum
    FROM ranges
)
SELECT row_number() OVER (ORDER BY checksum, lo, hi) - 1 AS out_pos, checksum, lo, hi FROM summed
"""

_IRR_OF_RANGES = f"""
trace AS MATERIALIZED (SELECT t, {parse_integer_sql('line')} AS key FROM lines WHERE key IS NOT NULL),
shortest AS (
    SELECT lo, min(hi) FILTER (at_lo.key = at_hi.key AND lo <= hi) AS hi
    FROM ranges JOIN trace at_lo ON at_lo.t = lo JOIN trace at_hi ON at_hi.t = hi
    GROUP BY lo
)
SELECT lo, count(DISTINCT key) - 1 AS irr
FROM shortest JOIN trace ON t BETWEEN lo AND hi GROUP BY lo
"""

RANGE_IRR_JOB = f"WITH {_RANGES_CTE}, {RAW_LINES}, {_IRR_OF_RANGES}"

RAW_TRACE_IRR_JOB = f"""
WITH {RAW_TRACE}, {measured('raw_trace')}
SELECT prev_t AS lo, irr FROM measured WHERE irr IS NOT NULL
"""

CHAINED_JOBS_IRR = RAW_TRACE_IRR_JOB

NUMBERED_LISTS_JOB = f"""
WITH {_NUMBERED_CTE}
SELECT key AS trace_key, count(*) AS n_times, string_agg(t || ' ', '' ORDER BY t) AS times
FROM numbered WHERE reason IS NULL GROUP BY key
"""

IMPORT_NUMBERED_TRACE = f"""
WITH {_NUMBERED_CTE}
SELECT t, arg_min(key, line_id) AS trace_key, count(*) AS n_lines,
       count(DISTINCT key) > 1 AS conflicting
FROM numbered WHERE reason IS NULL GROUP BY t
"""

IMPORT_RANGE_RECORDS = f"""
WITH {_RANGES_CTE}
SELECT line_id, numbers[-3] AS tag, numbers[-2] AS lo, numbers[-1] AS hi
FROM range_records WHERE len(numbers) IN (2, 3) AND list_count(numbers) = len(numbers)
"""

MALFORMED_RECORD_REPORT = f"""
WITH {_NUMBERED_CTE}, {_LISTS_CTE}, {_RANGES_CTE}
SELECT * FROM (
    SELECT 'numbered' AS layout, line_id, reason, line_text FROM numbered
    UNION ALL SELECT 'list', line_id, reason, line_text FROM lists
    UNION ALL SELECT 'range', line_id, reason, line_text FROM range_records
) WHERE reason IS NOT NULL
"""

KEY_SPELLING_CONFLICTS = f"""
WITH {RAW_LINES},
spellings AS (
    SELECT line AS spelling, {parse_integer_sql('line')} AS key_value, count(*) AS n_lines, min(t) AS first_t
    FROM lines WHERE key_value IS NOT NULL GROUP BY ALL
)
SELECT * FROM spellings QUALIFY count(*) OVER (PARTITION BY key_value) > 1
"""

REBUILD_TRACE_FROM_LISTS = f"""
WITH {_LISTS_CTE}
SELECT t, CASE WHEN count(DISTINCT key) = 1 THEN min(key) END AS trace_key,
       count(DISTINCT key) AS n_keys
FROM listed GROUP BY t
"""

EXPORT_LOG_AS_TRACE = f"""
WITH {LOG}
SELECT t, dense_rank() OVER (ORDER BY first_t) - 1 AS key_no, entry_key
FROM (SELECT *, min(t) OVER (PARTITION BY entry_key) AS first_t FROM log)
"""

APPEND_TRACE_IRR = f"""
WITH {MEASURED_TRACE}
SELECT trace.t, trace.key AS block_id, later.t AS next_t, irr
FROM trace LEFT JOIN measured later ON later.prev_t = trace.t
"""

MERGE_ACCESS_LISTS = f"""
WITH {_LISTS_CTE}
SELECT key AS trace_key, count(*) AS n_times, string_agg(t || ' ', '' ORDER BY t) AS times
FROM (SELECT DISTINCT key, t FROM listed) GROUP BY key
"""
