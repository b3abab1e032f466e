"""Detect licences by the digest of their canonical text.

Two texts are the same licence if they differ only in case, punctuation, whitespace, list markers,
copyright lines and equivalent spellings. Each text is canonicalized and its SHA-256 is looked up
among those of known licences. Only exact matches count, since changing one word can change the
terms. Matching uses only column expressions and a single hash join.

A licence embedded in a longer text is a span of consecutive lines. Hashing every span would be
quadratic, so only spans with the same prefix and length as a known licence text are hashed.
"""

import json
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.llm import license_texts as texts
from reusetrace.llm.columns import (
    let,
    row_key,
    prefix_scan,
    select_with_barrier,
    clean_text_column,
)
from reusetrace.llm.frames import explode_by_count
from reusetrace.llm.license_digests import LONG_WORDINGS
from reusetrace.plans.scratch import materialize

PREFIX_BYTES = 24
MAX_WORDINGS = 1 << 16

_DECORATION = r"[^\p{L}\p{N}\n(©]*+"
# A copyright statement ends at the end of the line, or where the licence terms begin.
_TERMS_BEGIN = (
    r"\h(?:(?:this \p{L}++ is )?(?:licen[cs]ed|released|distributed|available) under"
    r"|permission (?:is|to)|spdx-)"
)
_COPYRIGHT_LINE = (
    rf"(?m)^{_DECORATION}(?:copyright\h*+(?:\(c\)|[©\d\[<{{])|©|\(c\)\h*+\d{{4}})"
    rf"(?:(?!{_TERMS_BEGIN}).)*+"
    rf"(?:\n{_DECORATION}all rights reserved\.?)?"
)
_LIST_MARKER = rf"^{_DECORATION}\(?(?:\d{{1,2}}[.)]|[a-z]\))(?=\h++\p{{L}})"


def known_licenses(spark: SparkSession) -> DataFrame:
    """Return the :func:`wording_digests` of common licences, standard headers and short notices."""
    wordings = [(texts.RESERVED_ID, texts.RESERVED_NOTICE)]
    for license_id, text in texts.FULL_TEXTS.items():
        names = [license_id, *texts.NAMES.get(license_id, [])]
        titles = product(["", "The"], names, ["License"], ["", f"({license_id})"])
        wordings += [
            (license_id, f"{' '.join(title)}\n{text}") for title in [(), *titles]
        ]
    for license_id, names in texts.NAMES.items():
        notices = product(*texts.NOTICE_PREFIXES, [license_id, *names], ["", "License"])
        wordings += [(license_id, " ".join(notice)) for notice in notices]
    for license_id in [*texts.NAMES, *texts.ADDITIONAL_SPDX_IDS]:
        wordings.append((license_id, f"SPDX-License-Identifier: {license_id}"))
    precomputed = _table(
        spark, LONG_WORDINGS, "license_id", "opening", "length", "digest"
    )
    return wording_digests(_table(spark, wordings, "license_id", "text")).union(
        precomputed.selectExpr("license_id", "binary(opening)", "int(length)", "digest")
    )


def _table(spark: SparkSession, rows: Sequence[tuple], *names: str) -> DataFrame:
    columns = [
        F.split(F.lit("\t".join(map(str, column))), "\t") for column in zip(*rows)
    ]
    return (
        spark.range(1, numPartitions=1)
        .select(F.inline(F.arrays_zip(*columns)))
        .toDF(*names)
    )


def wording_digests(licenses: DataFrame) -> DataFrame:
    """Return ``license_id, opening, length, digest`` for each canonicalized ``(license_id, text)``.

    Rows with a null ID, or with null or empty text, are ignored.
    """
    text_bytes = _to_bytes_without_newlines(F.col("canonical"))
    prefix = F.substring(text_bytes, 1, PREFIX_BYTES)
    return (
        _canonicalize(licenses.dropna(subset="license_id"), "license_id")
        .filter(F.length(text_bytes) > 0)
        .select("license_id", prefix, F.length(text_bytes), F.sha2(text_bytes, 256))
        .toDF("license_id", "opening", "length", "digest")
    )


def scan_licenses(docs: DataFrame, licenses: DataFrame) -> DataFrame:
    """Match documents against known licences, given as ``(license_id, text)`` or their digests.

    Returns ``doc_id, digest, license_id, licenses``. ``digest`` is the hash of the whole document,
    and ``license_id`` is the licence matching it, if any. Lines, paragraphs and line spans are also
    matched exactly to find embedded licences. The ``licenses`` column lists all matches, sorted.

    A null or empty text has the digest of the empty string and matches nothing. If several licences
    share the same text, all are listed and ``license_id`` is the first by name.

    Raises:
        ValueError: There are more than ``MAX_WORDINGS`` known licence texts.
    """
    wordings = materialize(
        wording_digests(licenses) if "text" in licenses.columns else licenses
    )
    if wordings.count() > MAX_WORDINGS:
        raise ValueError(f"at most {MAX_WORDINGS} wordings can be looked for at once")
    ids_by_digest = wordings.groupBy("digest").agg(
        F.collect_set("license_id").alias("ids")
    )
    lengths_by_prefix = (
        wordings.groupBy(F.hex("opening")).agg(F.collect_set("length")).collect()
    )

    canonical = _canonicalize(docs.withColumn("key", row_key()), "doc_id", "key")
    lines, paragraphs = (
        F.split("canonical", delimiter) for delimiter in ("\n", "\n\n++")
    )
    split_docs = select_with_barrier(
        canonical,
        "*",
        lines=lines,
        solid=_to_bytes_without_newlines(F.col("canonical")),
    )
    # Segments of at least PREFIX_BYTES are already covered by the line span search.
    short_segments = F.filter(
        F.transform(F.concat("lines", paragraphs), _to_bytes_without_newlines),
        lambda segment: F.length(segment).between(1, PREFIX_BYTES - 1),
    )
    span_hashes = _hash_line_runs(
        F.col("lines"), F.col("solid"), dict(lengths_by_prefix)
    )
    hashes = F.transform(
        F.array_prepend(short_segments, F.col("solid")), lambda x: F.sha2(x, 256)
    )
    candidates = split_docs.select(
        "doc_id",
        "key",
        F.posexplode(F.concat(hashes, span_hashes)).alias("place", "digest"),
    )
    joined = candidates.join(F.broadcast(ids_by_digest), "digest", "left")
    is_whole_doc = F.col("place") == 0
    matches = joined.filter(is_whole_doc | F.isnotnull("ids")).select(
        "doc_id",
        "key",
        "place",
        "digest",
        F.posexplode_outer("ids").alias("rank", "id"),
    )
    summary = matches.groupBy("doc_id", "key").agg(
        F.max(F.when(is_whole_doc, F.col("digest"))).alias("digest"),
        F.min(F.when(is_whole_doc, F.col("id"))).alias("license_id"),
        F.sort_array(F.collect_set("id")).alias("licenses"),
        F.count_if(is_whole_doc & (F.coalesce("rank", F.lit(0)) == 0)).alias("count"),
    )
    return explode_by_count(materialize(summary)).drop("key", "copy")


def _canonicalize(df: DataFrame, *keep_cols: str) -> DataFrame:
    """Normalize each text into a ``canonical`` column of only letters, digits and newlines."""
    lowered = F.regexp_replace(F.lower(clean_text_column()), "\r\n?", "\n")
    body = F.regexp_replace(lowered, f"{_COPYRIGHT_LINE}|{_LIST_MARKER}", "")
    padded = F.replace(
        F.replace(body, F.lit("&"), F.lit(" and ")), F.lit("\n"), F.lit(" \n ")
    )
    variants, replacements = map(list, zip(*texts.EQUIVALENT_WORDS.items()))
    spelling_map = F.map_from_arrays(F.lit(variants), F.lit(replacements))
    words = F.transform(
        F.split(padded, r"[^\p{L}\p{N}\n]++"),
        lambda word: F.when(word.isin(variants), spelling_map[word]).otherwise(word),
    )
    return select_with_barrier(df, *keep_cols, canonical=F.array_join(words, ""))


def _to_bytes_without_newlines(canonical: Column) -> Column:
    return F.replace(canonical, F.lit("\n")).cast("binary")


def _hash_line_runs(
    lines: Column, content: Column, lengths: dict[str, list[int]]
) -> Column:
    """Hash the line spans whose hex-encoded prefix and byte length appear in ``lengths``."""
    length_map = F.from_json(F.lit(json.dumps(lengths)), "map<string, array<int>>")

    def hash_spans(start: Column, offsets: Column) -> Column:
        def hash_for_prefix(prefix: Column) -> Column:
            sizes = F.filter(
                length_map[prefix], lambda n: F.array_contains(offsets, start + n)
            )
            hashes = F.transform(
                sizes, lambda n: F.sha2(F.substring(content, start + 1, n), 256)
            )
            return F.when(prefix.isin(list(lengths)), hashes).otherwise(F.array())

        return let(
            F.hex(F.substring(content, start + 1, PREFIX_BYTES)), hash_for_prefix
        )

    ends = prefix_scan(
        F.transform(lines, lambda line: F.octet_length(line)), lambda a, b: a + b
    )
    return let(
        F.array_distinct(F.array_prepend(ends, 0)),
        lambda offsets: F.flatten(
            F.transform(offsets, lambda start: hash_spans(start, offsets))
        ),
    )
