"""Exact integer arithmetic as column expressions."""

import json
from collections.abc import Iterable, Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

# An unrolled search over this many bounds still fits codegen. Larger searches use an equal-width
# bucket lookup followed by a few probes; only heavily skewed bounds need an interpreted loop.
_MAX_UNROLLED = 64
_MAX_PROBES = 8


def long_array(values: Iterable[int]) -> Column:
    """Build a constant ``array<bigint>``, sent to the JVM in one call regardless of length."""
    return F.from_json(
        F.lit(json.dumps([int(value) for value in values])), "array<bigint>"
    )


def interval_index(col_name: str, starts: Sequence[int]) -> Column:
    """Return the last index in ascending ``starts`` at or below the column value, or 0 if none."""
    if len(starts) <= _MAX_UNROLLED:
        # The cast stops ``groupBy`` from treating a bare literal as a column ordinal.
        return F.expr(_build_binary_search_sql(col_name, starts, 0, len(starts))).cast(
            "int"
        )
    value = F.col(col_name)
    bounds = long_array(starts)
    if (span := starts[-1] - starts[0]) < 1 << 62:
        width = span // len(starts) + 1
        lookup = (
            np.searchsorted(starts, starts[0] + np.arange(0, span + 1, width), "right")
            - 1
        )
        if (num_probes := np.diff(lookup, append=len(starts) - 1).max()) <= _MAX_PROBES:
            clamped = F.least(F.greatest(value, F.lit(starts[0])), F.lit(starts[-1]))
            bucket = div(clamped - starts[0], width).cast("int")
            base_index = F.get(long_array(lookup), bucket).cast("int")
            probes = [
                F.get(bounds, base_index + i) <= value for i in range(1, num_probes + 1)
            ]
            index = sum(
                (probe.eqNullSafe(True).cast("int") for probe in probes), base_index
            )
            return F.coalesce(F.when(value >= starts[0], index), F.lit(0))
    strides = [1 << bit for bit in reversed(range((len(starts) - 1).bit_length()))]

    def advance(index: Column, stride: Column) -> Column:
        return F.when(F.get(bounds, index + stride) <= value, index + stride).otherwise(
            index
        )

    # A non-nullable index stops joins from inferring a null filter that would repeat the search.
    return F.coalesce(F.aggregate(F.lit(strides), F.lit(0), advance), F.lit(0))


def _build_binary_search_sql(
    col_name: str, starts: Sequence[int], lo: int, hi: int
) -> str:
    mid = (lo + hi) // 2
    if mid == lo:
        return str(lo)
    left_sql = _build_binary_search_sql(col_name, starts, lo, mid)
    right_sql = _build_binary_search_sql(col_name, starts, mid, hi)
    return f"if({col_name} >= {starts[mid]}, {right_sql}, {left_sql})"


def div(value: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero. Exact over the full 64-bit range."""
    return F.call_function("div", value, F.lit(divisor))


def floor_div(value: Column, divisor: Column | int) -> Column:
    """Divide an integer by a positive divisor, rounding towards negative infinity."""
    return div(value, divisor) - (value % divisor < 0).cast("long")


def power_of_two_floor(value: Column) -> Column:
    """Round a non-negative value down to a power of two; 0 stays 0."""
    exponent = F.length(F.bin(value)) - 1
    return F.call_function("shiftleft", (value > 0).cast("long"), exponent)


def adler32(value: Column) -> Column:
    """Compute Adler-32 (RFC 1950) over the low four bytes of an integer, in little-endian order.

    Four bytes never reach the modulus, so both halves of the checksum are plain sums.
    """
    octets = [F.shiftright(value.cast("long"), 8 * i).bitwiseAND(255) for i in range(4)]
    low_half = 1 + sum(octets)
    high_half = 4 + sum((4 - i) * octet for i, octet in enumerate(octets))
    return high_half * 65536 + low_half
