"""Filter low-quality documents with a learned, interpretable decision list over text statistics.

The statistics and rules are native column expressions, so applying them takes a single scan with
no shuffle and no Python UDFs.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.llm.columns import (
    count_chars,
    let,
    select_with_barrier,
    safe_ratio,
    clean_text_column,
)
from reusetrace.llm.decision_list import Rule, covers, learn_rules
from reusetrace.llm.frames import bounded_sample

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

_WORD_PATTERN = r"[^\x20\x09-\x0D]++"


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    min_support: int = 2,
    min_precision: float = 0.9,
) -> list[Rule]:
    """Learn ordered rules that match the documents rated 0 in ``labels(doc_id, quality)``.

    Labels with a null field or no matching document are ignored. If a document has several labels,
    the lowest is used. Returns no rules unless both classes are present, in which case only the
    base checks apply.

    Args:
        max_examples: Maximum number of labelled documents to train on, sampled by hash.
        min_support: Minimum number of low-quality examples that a rule must cover.
        min_precision: Minimum fraction of a rule's covered examples that must be low quality.
    """
    labels_by_doc = labels.select("doc_id", "quality").dropna().groupBy("doc_id")
    is_bad = (F.min("quality").cast("int") == 0).alias("is_bad")
    sampled_labels = bounded_sample(labels_by_doc.agg(is_bad), max_examples)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    features = _build_features()
    examples = _with_statistics(labelled, "doc_id", "is_bad").select(
        "doc_id", "is_bad", F.array(*features.values()).alias("values")
    )
    rows = (
        examples.distinct()
        .orderBy(F.xxhash64("doc_id", "values"))
        .limit(max_examples)
        .collect()
    )
    feature_matrix = np.array([row["values"] for row in rows]).reshape(
        len(rows), len(features)
    )
    return learn_rules(
        dict(zip(features, feature_matrix.T)),
        np.array([row["is_bad"] for row in rows], bool),
        min_support=min_support,
        min_precision=min_precision,
    )


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return ``doc_id``, text statistics, ``base_failed``, ``kept`` and ``rejected_by``.

    A text fails the base checks if it has fewer than ``MIN_WORDS`` words (including null or empty
    text), or if more than ``MAX_REPEAT_PERCENT`` of its words are in repeated n-grams. Otherwise,
    the first matching rule rejects it. ``rejected_by`` describes that check or rule, and is null
    for documents that are kept.
    """
    evaluated = _with_statistics(docs, "doc_id").withColumns(
        {
            "base_failed": _is_too_short() | _is_too_repetitive(),
            "rejected_by": build_rejection_expr(rules),
        }
    )
    return evaluated.withColumn("kept", F.isnull("rejected_by"))


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Drop the rows that ``apply_quality_rules`` rejects, preserving all input columns."""
    stats = _with_statistics(docs.select(F.struct("*").alias("doc"), "text"), "doc")
    return stats.filter(build_rejection_expr(rules).isNull()).select("doc.*")


def build_rejection_expr(rules: Sequence[Rule]) -> Column:
    """Compile the base checks and decision list into one CASE WHEN over the text statistics."""
    reason = F.when(_is_too_short(), "too few words").when(
        _is_too_repetitive(), "too repetitive"
    )
    features = _build_features()
    for rule in rules:
        reason = reason.when(covers(rule, features), " AND ".join(map(str, rule)))
    return reason


def _is_too_short() -> Column:
    return F.col("n_words") < MIN_WORDS


def _is_too_repetitive() -> Column:
    return 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")


def _build_features() -> dict[str, Column]:
    ratio_cols = {
        "mean_word_length": ("word_chars", "n_words"),
        "symbols_per_word": ("n_symbols", "n_words"),
        "punctuation_share": ("n_punctuation", "word_chars"),
        "capital_share": ("n_capitals", "word_chars"),
        "digit_share": ("n_digits", "word_chars"),
        "dup_line_share": ("n_dup_lines", "n_lines"),
        "repeat_word_share": ("n_repeat_words", "n_words"),
        "doubled_word_share": ("n_doubled_words", "n_words"),
        "words_per_line": ("n_words", "n_lines"),
    }
    ratios = {
        name: safe_ratio(F.col(num), F.col(denom))
        for name, (num, denom) in ratio_cols.items()
    }
    return {"n_words": F.col("n_words").cast("double"), **ratios}


def _with_statistics(docs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Compute statistics over each full text, splitting words on ASCII whitespace."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    df = select_with_barrier(
        select_with_barrier(docs, *passthrough_cols, text=clean_text_column()),
        *passthrough_cols,
        "text",
        words=F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )
    hashes = F.col("hashes")
    df = select_with_barrier(df, "*", hashes=_window_hashes(words))
    # This precheck has no lambdas, so it uses codegen. It lets most texts skip the repeat search.
    df = select_with_barrier(
        df, "*", may_repeat=F.size(F.array_distinct(hashes)) < F.size(hashes)
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": count_chars(text, "#*$%&|<>"),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": F.when(
            F.col("may_repeat"), _count_repeated_words(words, hashes)
        ).otherwise(0),
        "n_lines": F.size(lines),
        "n_doubled_words": F.size(
            F.filter(words, lambda word, i: word == F.get(words, i - 1))
        ),
        "n_punctuation": count_chars(text, r"\p{P}"),
        "n_capitals": count_chars(text, r"\p{Lu}"),
        "n_digits": count_chars(text, "0-9"),
    }
    return select_with_barrier(
        df,
        *passthrough_cols,
        **{name: count.cast("long") for name, count in counts.items()},
    )


def _window_hashes(words: Column) -> Column:
    """Hash each sliding window of words, or return null if there are fewer than two windows."""

    def hash_window(start: Column) -> Column:
        return F.xxhash64(*[words[start + offset] for offset in range(REPEAT_WINDOW)])

    last_start = F.size(words) - REPEAT_WINDOW
    return F.when(
        last_start > 0, F.transform(F.sequence(F.lit(0), last_start), hash_window)
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by any window that occurs more than once.

    Sorting the hashes finds candidate duplicates, so only those windows are compared as strings.
    """

    def find_duplicates(entries: Column, key) -> Column:
        def matches_neighbour(sorted_entries: Column):
            return lambda entry, i: (
                key(entry) == key(F.get(sorted_entries, i - 1))
            ) | (key(entry) == key(F.get(sorted_entries, i + 1)))

        return let(
            F.sort_array(entries), lambda arr: F.filter(arr, matches_neighbour(arr))
        )

    def extract_window(packed_hash: Column) -> Column:
        start = packed_hash.bitwiseAND(0x7FFFFFFF).cast("int")
        window = F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ")
        return F.struct(window.alias("window"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda start, i: F.least(start - F.get(starts, i - 1), window_size)
        )
        return F.aggregate(increments, F.lit(0), lambda total, count: total + count)

    window_size = F.lit(REPEAT_WINDOW)
    packed_hashes = F.transform(
        hashes, lambda h, start: F.shiftleft(h, 32).bitwiseOR(start)
    )
    candidates = F.transform(
        find_duplicates(packed_hashes, lambda h: F.shiftright(h, 32)), extract_window
    )
    repeat_starts = F.sort_array(
        find_duplicates(candidates, lambda c: c["window"])["start"]
    )
    return let(repeat_starts, count_covered_words)
