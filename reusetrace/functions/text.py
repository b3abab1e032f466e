r"""Column expressions for the fields of text records.

Whitespace means the six ASCII characters that ``\s`` matches in Java: space, tab, LF, VT, FF, CR.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only whitespace."""
    return text.isNull() | ~text.rlike(r"\S")


def is_key(text: Column) -> Column:
    """Check whether text is a valid key in every format: non-empty, no commas or whitespace."""
    return text.rlike(r"\A[^\s,]+\z")


def tokens(text: Column) -> Column:
    """Split text on whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, r"\s+"), "")


def integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; null if invalid or out of range.

    A bare cast would also accept padding and control characters.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("long"))


def join_with_trailing_space(values: Column) -> Column:
    """Join the elements of a non-empty array with spaces and append a trailing space."""
    return F.concat(F.array_join(values.cast("array<string>"), " "), F.lit(" "))
