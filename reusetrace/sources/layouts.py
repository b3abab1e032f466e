"""Text layouts for traces, lists, ranges and results.

==========  ==========================  ====================================
layout      line format                 output sort order
==========  ==========================  ====================================
raw         ``key``                     ``t``
numbered    ``t,key``                   ``t``
lists       ``key<TAB>t t t `` (space)  ``key`` as UTF-8 bytes: 1, 10, 2
ranges      ``lo<TAB>hi``               ``lo``, ``hi``
scattered   ``checksum<TAB>lo hi``      ``checksum``, ``lo``, ``hi``
irr         ``lo<TAB>irr``              ``lo``
==========  ==========================  ====================================

Each validating ``parse_*`` function takes rows with a ``line_text`` and adds the layout's fields
and a rejection ``reason``, which is null for valid lines. Field values are undefined for invalid
lines.
"""

from collections.abc import Sequence
from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.functions.text import integer, is_blank, is_key, tokens
from reusetrace.sources.lines import write_lines


class Layout(NamedTuple):
    template: str
    order_by: tuple[str, ...]

    def then_by(self, *tiebreakers: str) -> "Layout":
        """Return a copy with extra sort columns, so that many tied rows can span several files."""
        return self._replace(order_by=(*self.order_by, *tiebreakers))

    def unsorted(self) -> "Layout":
        return self._replace(order_by=())


RAW = Layout("{key}", ("t",))
NUMBERED = Layout("{t},{key}", ("t",))
LISTS = Layout("{key}\t{times}", ("key",))
RANGES = Layout("{lo}\t{hi}", ("lo", "hi"))
SCATTERED = Layout("{checksum}\t{lo} {hi}", ("checksum", "lo", "hi"))
IRR = Layout("{lo}\t{irr}", ("lo",))


def format_line(layout: Layout) -> Column:
    """Format a row as a line in the given layout. A key that cannot round-trip fails the job."""
    key = F.col("key").cast("string")
    key_error = F.raise_error(
        F.format_string("key cannot be written as text: '%s'", key)
    )
    parts = []
    for literal, field, _, _ in Formatter().parse(layout.template):
        value = (
            F.when(is_key(key), key).otherwise(key_error)
            if field == "key"
            else F.col(field)
        )
        parts += [F.lit(literal), value.cast("string")]
    return F.concat(*parts)


def write_text(
    df: DataFrame, path: str, layout: Layout, *, single_file: bool = False
) -> None:
    """Write rows to a new directory in the layout's format and sort order, keeping duplicates."""
    order_by = [
        F.col(name).cast("string") if name == "key" else name
        for name in layout.order_by
    ]
    write_lines(df, format_line(layout), order_by, path, single_file=single_file)


def parse_trusted_fields(layout: Layout) -> list[Column]:
    """Extract fields from a ``line_text`` written by :func:`write_text`, skipping validation."""
    names = [field for _, field, _, _ in Formatter().parse(layout.template)]
    values = F.split("line_text", "[,\t ]", len(names))
    types = {"key": "string", "times": "string"}
    return [
        values[i].cast(types.get(name, "long")).alias(name)
        for i, name in enumerate(names)
    ]


def read_text_output(spark: SparkSession, path: str, layout: Layout) -> DataFrame:
    """Read a directory written by :func:`write_text`."""
    return spark.read.text(path).toDF("line_text").select(*parse_trusted_fields(layout))


def parse_raw(lines_df: DataFrame, *, integer_keys: bool = False) -> DataFrame:
    """Parse ``key`` as verbatim text, or as an integer with ``integer_keys``, so that 01 equals 1.

    ``line_text`` is set to null for valid lines to avoid storing the trace twice.
    """
    text = F.col("line_text")
    is_invalid = F.col("key").isNull()
    key = integer(text) if integer_keys else F.when(is_key(text), text)
    reason = F.when(is_blank(text), "blank").otherwise(
        "not_integer" if integer_keys else "bad_key"
    )
    return lines_df.withColumn("key", key).withColumns(
        {"reason": F.when(is_invalid, reason), "line_text": F.when(is_invalid, text)}
    )


def parse_numbered(lines_df: DataFrame) -> DataFrame:
    """Parse ``t`` and ``key`` without trimming whitespace."""
    fields = F.split("line_text", ",")
    record = F.struct(
        F.size(fields).alias("size"),
        integer(F.get(fields, 0)).alias("t"),
        F.get(fields, 1).alias("key"),
    )
    t, key = F.col("record.t"), F.col("record.key")
    reason = _rejection_reason(F.col("record.size") == 2, t.isNotNull()).when(
        ~is_key(key), "bad_key"
    )
    parsed_df = _evaluate_once(lines_df, "record", record)
    return parsed_df.withColumns({"t": t, "key": key, "reason": reason}).drop("record")


def parse_lists(lines_df: DataFrame) -> DataFrame:
    """Parse ``key`` and its ``times`` array, which must not be empty."""
    size = F.size("fields")
    parsed_df = _evaluate_once(lines_df, "fields", tokens(F.col("line_text")))
    parsed_df = _evaluate_once(
        parsed_df, "times", F.transform(F.slice("fields", 2, size), integer)
    )
    reason = _rejection_reason(
        size >= 2, F.forall("times", lambda time: time.isNotNull())
    )
    return parsed_df.withColumns({"key": F.get("fields", 0), "reason": reason}).drop(
        "fields"
    )


def parse_ranges(lines_df: DataFrame, field_counts: Sequence[int] = (2,)) -> DataFrame:
    """Parse ``tag``, ``lo`` and ``hi``. Only the three-field scattered layout has a tag."""
    size = F.size("numbers")
    parsed_df = _evaluate_once(
        lines_df, "numbers", F.transform(tokens(F.col("line_text")), integer)
    )
    reason = _rejection_reason(
        size.isin(*field_counts), F.forall("numbers", lambda x: x.isNotNull())
    )
    fields = {
        name: F.try_element_at("numbers", F.lit(index))
        for name, index in (("tag", -3), ("lo", -2), ("hi", -1))
    }
    return parsed_df.withColumns({**fields, "reason": reason}).drop("numbers")


def _rejection_reason(has_valid_field_count: Column, all_integers: Column) -> Column:
    return (
        F.when(is_blank(F.col("line_text")), "blank")
        .when(~has_valid_field_count, "field_count")
        .when(~all_integers, "not_integer")
    )


def _evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column through a generator, so Catalyst does not inline it into later filters."""
    return df.withColumn(name, F.explode(F.array(expr)))
