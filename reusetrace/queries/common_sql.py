"""Shared SQL fragments for the reference queries, written for clarity rather than speed."""


def measured(source: str, name: str = "measured") -> str:
    """Build CTEs that add ``prev_t`` and ``irr`` to a ``(t, key)`` trace."""
    return f"""
{name}_links AS (SELECT *, lag(t) OVER (PARTITION BY key ORDER BY t) AS prev_t FROM {source}),
{name} AS MATERIALIZED (
    SELECT *, CASE WHEN prev_t IS NOT NULL THEN count(DISTINCT key) OVER reuse - 1 END AS irr
    FROM {name}_links WINDOW reuse AS (ORDER BY t RANGE coalesce(t - prev_t, 0) PRECEDING)
)"""


def parse_integer_sql(expr: str) -> str:
    """Build SQL that casts optionally signed ASCII digits to BIGINT.

    Malformed or out-of-range values become null.
    """
    return f"CASE WHEN regexp_full_match({expr}, '[+-]?[0-9]+') THEN try_cast({expr} AS BIGINT) END"


def percentile_sql(expr: str, percent: int) -> str:
    """Build a SQL aggregate for the ``ceil(percent * n / 100)``-th smallest non-null value."""
    return f"list({expr} ORDER BY {expr} NULLS LAST)[(count({expr}) * {percent} + 99) // 100]"


WHITE_SPACE = r" \t\n\x0B\f\r"
TOKENS = f"regexp_extract_all(line_text, '[^{WHITE_SPACE}]+')"
KEY_PATTERN = f"'[^,{WHITE_SPACE}]+'"

TRACE = """
trace AS (
    SELECT t, block_id AS key, row_number() OVER (ORDER BY t) - 1 AS pos
    FROM block_trace WHERE block_id IS NOT NULL
)"""

MEASURED_TRACE = f"{TRACE}, {measured('trace')}"

SCANNED_TRACE = f"""{TRACE},
steps AS (
    SELECT *, key::HUGEINT - lag(key) OVER (ORDER BY t) IS DISTINCT FROM 1 AS breaks FROM trace
),
runs AS (SELECT t, key, sum(breaks::INT) OVER (ORDER BY t) AS run FROM steps),
scanned AS (SELECT *, count(*) OVER (PARTITION BY run) >= 32 AS in_scan FROM runs)"""

WINDOW_NO = "(t - (t % 1000 + 1000) % 1000) // 1000"

LOG = """
accesses AS (SELECT DISTINCT * FROM cache_log WHERE accessed_at IS NOT NULL AND entry_key <> ''),
log AS (
    SELECT *, entry_key AS key, row_number() OVER (ORDER BY accessed_at, log_id) - 1 AS t
    FROM accesses
),
tenant_log AS (
    SELECT *, (tenant_id, entry_key) AS key,
           row_number() OVER (ORDER BY tenant_id, accessed_at, log_id) AS t,
           row_number() OVER (PARTITION BY tenant_id ORDER BY accessed_at, log_id) - 1 AS tenant_t
    FROM accesses WHERE tenant_id IS NOT NULL
)"""

RAW_LINES = r"""
segments AS (
    SELECT segment_id,
           regexp_split_to_array(regexp_replace(file_text, '(\r\n|\n|\r)\z', ''), '\r\n|\n|\r')
               AS texts
    FROM trace_segments WHERE file_text <> ''
),
placed AS (
    SELECT segment_id, generate_subscripts(texts, 1) AS place, unnest(texts) AS line FROM segments
),
lines AS (SELECT row_number() OVER (ORDER BY segment_id, place) - 1 AS t, line FROM placed)"""

RAW_TRACE = f"""{RAW_LINES},
raw_trace AS (SELECT t, line AS key FROM lines WHERE regexp_full_match(line, {KEY_PATTERN}))"""
