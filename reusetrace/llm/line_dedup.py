"""Deduplicate boilerplate lines across documents, such as banners, footers and disclaimers.

A line's *key* is the line with surrounding whitespace trimmed and A-Z lowercased, identified by the
first 128 bits of its SHA-256. Duplicate detection works only on these hashes and line numbers,
using :mod:`reusetrace.llm.line_runs`. No Python runs on the executors.
"""

import math
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.llm.columns import WHITE_SPACE, select_with_barrier, clean_text_column
from reusetrace.llm.line_runs import LineRuns
from reusetrace.plans.scratch import materialize, create_scratch_dir
from reusetrace.plans.skew import broadcast_or_salted_join

MIN_CHARS = 40
MIN_DOCS = 5

_HASH_BYTES = 16
_LINES_PER_BUCKET = 1 << 23
_MAX_BUCKETS = 1 << 16


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Return ``(doc_id, text_hash, line_no, hash)`` for each line.

    Lines whose key has fewer than ``min_chars`` code points are skipped.
    """
    lines = docs.select(
        "doc_id",
        _text_hash(),
        F.posexplode(F.split(clean_text_column(), "\n")).alias("line_no", "line"),
    )
    key = F.trim("line", F.lit(WHITE_SPACE))
    # ``lower`` is much faster, but would also change non-ASCII letters, so use it only on ASCII.
    lowered = F.when(
        F.length("line") == F.octet_length("line"), F.lower(key)
    ).otherwise(F.translate(key, ascii_uppercase, ascii_lowercase))
    digest = F.unhex(F.substring(F.sha2(lowered, 256), 1, 2 * _HASH_BYTES))
    return (
        lines.filter(F.length(key) >= min_chars).withColumn("hash", digest).drop("line")
    )


def find_repeated_lines(
    docs: DataFrame,
    runs: LineRuns | None = None,
    *,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = 4,
) -> DataFrame:
    """Find duplicate lines across documents and return ``doc_id, n_lines, dropped, text``.

    ``dropped`` holds the zero-based numbers of the removed lines and ``text`` the remaining text.

    A line is removed if its key has at least ``min_chars`` characters and occurs in at least
    ``min_docs`` documents; only the key's owner document keeps its copies. The full text is split
    on line feeds, and a null or empty text is one empty line. Rows with the same ID count as one
    document, but lines are removed based on each row's own text. Null IDs sort lowest. Other
    columns are not read, and empty input produces empty output.

    Args:
        runs: Runs that already contain the :func:`line_hashes` of ``docs`` and of any earlier
            batches. If omitted, new runs are built from ``docs`` in ``batches`` batches by
            descending ID, so each key is owned by the highest-ID document that contains it.
    """
    deduped = _remove_duplicate_lines(
        docs, F.col("doc_id"), runs, min_chars, min_docs, batches
    )
    return deduped.withColumnRenamed("doc", "doc_id")


def drop_repeated_lines(
    docs: DataFrame,
    runs: LineRuns | None = None,
    *,
    min_chars: int = MIN_CHARS,
    min_docs: int = MIN_DOCS,
    batches: int = 4,
) -> DataFrame:
    """Remove the lines flagged by :func:`find_repeated_lines`, preserving all rows and columns.

    Texts with no lines to remove, including null texts, are left unchanged.
    """
    deduped = _remove_duplicate_lines(
        docs, F.struct("*"), runs, min_chars, min_docs, batches
    )
    text = F.when(F.size("dropped") > 0, F.col("text")).otherwise(F.col("doc.text"))
    return deduped.select(F.col("doc").withField("text", text).alias("doc")).select(
        "doc.*"
    )


def _text_hash() -> Column:
    return F.xxhash64("doc_id", clean_text_column()).alias("text_hash")


def _remove_duplicate_lines(
    docs: DataFrame,
    passthrough: Column,
    runs: LineRuns | None,
    min_chars: int,
    min_docs: int,
    batches: int,
) -> DataFrame:
    lines = materialize(line_hashes(docs, min_chars))
    if runs:
        frequent_lines = runs.totals(min_docs, among=lines)
    else:
        frequent_lines = _runs_by_descending_id(lines, batches).totals(min_docs)
    join_key = F.struct("doc_id", "text_hash").alias("row")
    lines_to_drop = (
        broadcast_or_salted_join(lines, frequent_lines.drop("n_docs"), "hash")
        .filter(~F.col("doc_id").eqNullSafe(F.col("owner")))
        .groupBy(join_key)
        .agg(F.sort_array(F.collect_set("line_no")).alias("dropped"))
    )
    texts = docs.select(
        passthrough.alias("doc"),
        F.struct("doc_id", _text_hash()).alias("row"),
        clean_text_column().alias("text"),
    )
    split_docs = select_with_barrier(
        texts.join(lines_to_drop, "row", "left"),
        "doc",
        lines=F.split("text", "\n"),
        dropped=F.coalesce("dropped", F.array()),
    )
    keep_indices = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    text = F.array_join(
        F.transform(keep_indices, lambda idx: F.col("lines")[idx]), "\n"
    )
    n_lines = F.size("lines").cast("long")
    return split_docs.select(
        "doc", n_lines.alias("n_lines"), "dropped", text.alias("text")
    )


def _runs_by_descending_id(lines: DataFrame, batches: int) -> LineRuns:
    spark = lines.sparkSession
    doc_id = F.col("doc_id")
    percentiles = [i / batches for i in range(1, batches + 1)]
    n_lines, quantiles = lines.agg(
        F.count("*"), F.percentile_approx(doc_id, percentiles)
    ).first()
    n_buckets = min(math.ceil(n_lines / _LINES_PER_BUCKET), _MAX_BUCKETS)
    runs = LineRuns(
        spark,
        create_scratch_dir(spark),
        buckets=max(n_buckets, spark.sparkContext.defaultParallelism),
    )
    boundaries = sorted(set((quantiles or [])[:-1]), reverse=True)
    for batch_id, (upper, lower) in enumerate(pairwise([None, *boundaries, None])):
        batch_lines = (
            lines
            if upper is None
            else lines.filter(doc_id.isNull() | (doc_id <= upper))
        )
        runs.add(
            batch_lines if lower is None else batch_lines.filter(doc_id > lower),
            batch_id,
        )
    return runs
