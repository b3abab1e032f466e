"""Column expressions for per-row processing of full texts in near-linear time."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARS = 48
WHITE_SPACE = " \t\n\v\f\r"

_WIDE, _WIDE_BYTES = "UTF-32", 4
# The decoder strips one leading byte order mark, so prepend one to keep each substring intact.
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def clean_text_column(column: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def row_key() -> Column:
    """Build a non-null join key from a document's id and a hash of its text."""
    return F.concat_ws(":", "doc_id", F.xxhash64(clean_text_column()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def select_with_barrier(
    df: DataFrame, *cols: Column | str, **computed: Column
) -> DataFrame:
    """Select columns, stopping the optimiser inlining computed ones into filters or lambdas."""
    fields = [value.alias(name) for name, value in computed.items()]
    return df.select(*cols, F.inline(F.array(F.struct(*fields))))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / F.greatest(denominator, F.lit(1))


def count_chars(text: Column, char_class: str) -> Column:
    """Count the characters in a text that match the regex class ``[char_class]``."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]++", ""))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's inclusive prefix scan (e.g. running sum or max) by recursive doubling."""

    def scan_step(acc: Column, step: Column) -> Column:
        def combine_with_previous(value: Column, index: Column) -> Column:
            previous = F.get(acc, index - step)
            return F.when(index >= step, combine(previous, value)).otherwise(value)

        return F.transform(acc, combine_with_previous)

    def scan(array: Column) -> Column:
        levels = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(array), F.lit(1))).cast("int")
        )
        steps = F.transform(levels, lambda level: F.pow(2, level).cast("int"))
        return F.aggregate(steps, array, scan_step)

    return let(values, scan)


def _slice_code_points(utf32: Column, start: Column, end: Column) -> Column:
    """Extract code points ``[start, end)`` from UTF-32 text without scanning from the beginning."""
    sliced = F.substring(utf32, start * _WIDE_BYTES + 1, (end - start) * _WIDE_BYTES)
    return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), sliced), _WIDE)


def find_all(text: Column, pattern: str) -> Column:
    """Return all leftmost non-overlapping matches. The pattern must not match the empty string.

    Each match is a ``struct(start, end, value, before, after)``, with offsets in code points (end
    exclusive) and up to ``CONTEXT_CHARS`` characters of context on each side.
    """

    def locate_matches(values: Column, gaps: Column, utf32: Column) -> Column:
        def build_match(end: Column, index: Column) -> Column:
            start = end - F.length(values[index])
            return F.struct(
                start.alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                _slice_code_points(
                    utf32, F.greatest(start - CONTEXT_CHARS, F.lit(0)), start
                ).alias("before"),
                _slice_code_points(utf32, end, end + CONTEXT_CHARS).alias("after"),
            )

        strides = F.transform(
            values, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        return F.transform(prefix_scan(strides, lambda a, b: a + b), build_match)

    def locate_if_matched(values: Column) -> Column:
        matches = let(
            F.split(text, pattern),
            lambda gaps: let(
                F.encode(text, _WIDE), lambda utf32: locate_matches(values, gaps, utf32)
            ),
        )
        return F.when(F.size(values) > 0, matches).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_if_matched)


def replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace spans of a text with ``marker``. Spans must be sorted by start and may overlap."""

    def rebuild(utf32: Column, ends: Column) -> Column:
        gap_starts = F.array_prepend(ends, 0)
        gap_ends = F.array_append(spans["start"], F.length(text))
        gaps = F.zip_with(
            gap_starts,
            gap_ends,
            lambda lo, hi: F.when(lo <= hi, _slice_code_points(utf32, lo, hi)),
        )
        return F.array_join(gaps, marker)

    utf32 = F.encode(F.make_valid_utf8(text), _WIDE)
    rebuilt = let(
        utf32, lambda encoded: rebuild(encoded, prefix_scan(spans["end"], F.greatest))
    )
    return F.when(F.size(spans) > 0, rebuilt).otherwise(text)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    parts = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(parts, ",")
