"""Detect PII by matching known formats, then bootstrapping from the contexts they appear in.

E-mail addresses, IP addresses, card numbers and phone numbers are matched by regex and used as
*seeds*. The words adjacent to an identifier are its *context patterns*, such as ``reach me at _``.
Patterns and distinct identifiers form a bipartite graph, over which confidence is propagated from
the seeds for a few iterations (Agichtein and Gravano, 2000; Pantel and Pennacchiotti, 2006).
Identifiers of unknown format are also reported if they occur in a trusted pattern. The
implementation uses only DataFrame operations.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.llm.columns import (
    count_chars,
    find_all,
    let,
    row_key,
    prefix_scan,
    select_with_barrier,
    clean_text_column,
)
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import MAX_BROADCAST_ROWS, salted_join

# Regexes for the known PII formats. The lookbehinds and possessive quantifiers do not affect the
# matches, but keep the search linear and avoid stack overflows on very long runs of characters.
PII_PATTERNS = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"

_KINDS = [*PII_PATTERNS, DISCOVERED_KIND]
# Matches identifier-like tokens: those with a digit, an underscore, an at sign or an inner dot.
_IDENTIFIER_PATTERN = (
    r"(?<![\p{L}\p{N}])(?=\p{L}*+(?:\p{N}|[._@][\p{L}\p{N}]|[/-]\p{L}*+\p{N}))"
    r"@?[\p{L}\p{N}]++(?:(?:[._@/+-]|(?<=\d)\x20(?=\d))[\p{L}\p{N}]++)*+"
)
_SEPARATOR_PATTERN = r"[^\p{L}\p{N}\n]{0,4}+"
# (side, regex) pairs. Each regex captures the context words on that side of the identifier.
_CONTEXT_TEMPLATES = [
    ("before", rf"(?<!\p{{L}})(\p{{L}}++){_SEPARATOR_PATTERN}\z"),
    (
        "before",
        rf"(?<!\p{{L}})(\p{{L}}++{_SEPARATOR_PATTERN}\p{{L}}++){_SEPARATOR_PATTERN}\z",
    ),
    ("after", rf"^{_SEPARATOR_PATTERN}(\p{{L}}++{_SEPARATOR_PATTERN}\p{{L}}++)"),
]


class PersonalData(NamedTuple):
    """Detection results: ``documents(doc_id, spans)`` and trusted ``patterns(pattern, confidence)``."""

    documents: DataFrame
    patterns: DataFrame


def find_personal_data(
    docs: DataFrame,
    *,
    iterations: int = 3,
    min_confidence: float = 0.5,
    min_support: float = 3,
    min_specificity: float = 0.2,
    decay: float = 0.9,
) -> PersonalData:
    """Find the PII ``spans`` in each document, as ``struct(kind, start, end)``.

    Offsets are in code points and ``end`` is exclusive. Matches of each format are leftmost and
    non-overlapping. Those that fail validation (IP: octets up to 255; card: 12 to 19 digits and a
    Luhn check; phone: 9 to 15 digits) are dropped without a retry. Discovered spans have the kind
    ``identifier``, can be any length and never overlap another span. Spans are sorted by start,
    with ties broken by ``PII_PATTERNS`` order. Null or empty text has no spans. Confidence is
    computed over distinct identifiers, so duplicate documents do not inflate it.

    Args:
        iterations: Number of scoring rounds. Identifiers found in one round support new patterns
            in the next.
        min_confidence: Minimum mean score of a trusted pattern's identifiers. Seeds score 1.
        min_support: Minimum sum of those scores.
        min_specificity: Minimum fraction of a pattern's occurrences in the whole corpus that are
            adjacent to an identifier. Filters out generic patterns like ``the _``.
        decay: Damping factor. A discovered identifier's score is ``decay`` times the probability
            that at least one of its patterns is correct.
    """
    doc_mentions = materialize(_extract_mentions(docs))
    mentions = doc_mentions.select("key", F.inline("mentions"))
    occurrences = mentions.withColumn("pattern", F.explode("patterns")).drop("patterns")
    is_seed = F.col("kind") != DISCOVERED_KIND
    seeds = (
        mentions.filter(is_seed)
        .select("instance", F.lit(1.0).alias("score"))
        .distinct()
    )

    graph = materialize(occurrences.groupBy("pattern", "instance").count())
    specific_patterns = _select_specific_patterns(
        graph, docs, min_support, min_specificity
    )
    edges = materialize(salted_join(graph.drop("count"), specific_patterns, "pattern"))

    def select_trusted_patterns(scores: DataFrame) -> DataFrame:
        by_pattern = salted_join(edges, scores, "instance", "left").groupBy("pattern")
        stats = by_pattern.agg(
            F.sum("score").alias("support"), F.count("*").alias("instances")
        )
        confidence = F.round(F.col("support") / F.col("instances"), 9)
        is_trusted = (confidence >= min_confidence) & (
            F.round("support", 9) >= min_support
        )
        trusted_patterns = stats.filter(is_trusted).select(
            "pattern", confidence.alias("confidence")
        )
        return materialize(trusted_patterns)

    trusted_patterns = select_trusted_patterns(seeds)
    for _ in range(0 if trusted_patterns.isEmpty() else iterations - 1):
        by_instance = salted_join(edges, trusted_patterns, "pattern").groupBy(
            "instance"
        )
        all_scores = seeds.union(
            by_instance.agg(decay * (1 - F.product(1 - F.col("confidence"))))
        )
        scores = all_scores.groupBy("instance").agg(F.max("score").alias("score"))
        trusted_patterns = select_trusted_patterns(scores)

    discovered = salted_join(
        occurrences.filter(~is_seed), trusted_patterns, "pattern"
    ).groupBy("key")
    discovered = discovered.agg(
        F.collect_set(F.struct("kind", "start", "end")).alias("found")
    )
    seed_spans = F.transform(
        F.filter("mentions", lambda m: m.kind != DISCOVERED_KIND), _mention_to_span
    )
    spans = _sort_spans(F.concat(seed_spans, F.coalesce("found", F.array())))
    documents = salted_join(
        doc_mentions.select("doc_id", "key", "mentions"), discovered, "key", "left"
    )
    return PersonalData(
        documents.select("doc_id", spans.alias("spans")), trusted_patterns
    )


def _mention_to_span(mention: Column) -> Column:
    return F.struct(*[mention[name].alias(name) for name in ("kind", "start", "end")])


def _sort_spans(spans: Column) -> Column:
    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span.start, F.array_position(F.lit(_KINDS), span.kind), span.alias("span")
        )

    return F.sort_array(F.transform(spans, add_sort_key))["span"]


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, key, mentions``: all seeds, plus identifiers that overlap no other match."""
    text = F.col("text")

    def find_matches(kind: str, pattern: str, is_valid, prefilter: Column) -> Column:
        valid_matches = F.filter(
            find_all(text, pattern), lambda match: is_valid(match.value)
        )
        tagged = F.transform(
            valid_matches, lambda match: match.withField("kind", F.lit(kind))
        )
        return F.when(prefilter, tagged).otherwise(F.array())

    all_matches = F.concat(
        find_matches("email", PII_PATTERNS["email"], F.isnotnull, text.contains("@")),
        find_matches("ip", PII_PATTERNS["ip"], _is_ip_address, F.col("has_digit")),
        find_matches("card", PII_PATTERNS["card"], _is_card_number, F.col("has_digit")),
        find_matches("phone", PII_PATTERNS["phone"], _is_phone, F.col("has_digit")),
        find_matches(DISCOVERED_KIND, _IDENTIFIER_PATTERN, F.isnotnull, F.lit(True)),
    )
    sorted_matches = F.col("ordered")
    max_ends = F.col("reach")

    def should_keep(match: Column, i: Column) -> Column:
        overlaps = (F.get(max_ends, i - 1) > match.start) | (
            F.get(sorted_matches, i + 1).start < match.end
        )
        return (match.kind != DISCOVERED_KIND) | ~overlaps.eqNullSafe(True)

    def build_mention(match: Column) -> Column:
        instance = F.xxhash64(F.lower(match.value))
        return (
            _mention_to_span(match)
            .withField("instance", instance)
            .withField("patterns", _extract_context_patterns(match))
        )

    df = select_with_barrier(docs, "doc_id", text=clean_text_column(), key=row_key())
    df = select_with_barrier(df, "*", has_digit=text.rlike("[0-9]"))
    df = select_with_barrier(df, "doc_id", "key", ordered=F.sort_array(all_matches))
    df = select_with_barrier(df, "*", reach=prefix_scan(sorted_matches.end, F.greatest))
    mentions = F.transform(F.filter(sorted_matches, should_keep), build_mention)
    return df.select("doc_id", "key", mentions.alias("mentions"))


def _is_ip_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.try_cast("int") <= 255)


def _is_phone(value: Column) -> Column:
    return count_chars(value, "0-9").between(9, 15)


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        weighted = F.transform(
            F.split(digits, ""), lambda digit, i: digit.cast("int") * (i % 2 + 1)
        )
        checksum = F.aggregate(
            weighted, F.lit(0), lambda acc, n: acc + n - 9 * (n > 9).cast("int")
        )
        return F.when(F.length(digits).between(12, 19), checksum % 10 == 0).otherwise(
            False
        )

    return let(F.reverse(F.regexp_replace(value, "[^0-9]", "")), passes_luhn)


def _extract_context_patterns(match: Column) -> Column:
    """Return a match's context patterns: lowercase words, with ``_`` in place of the match."""
    patterns = []
    for side, regex in _CONTEXT_TEMPLATES:
        words = F.regexp_replace(
            F.regexp_extract(F.lower(match[side]), regex, 1), r"\P{L}++", " "
        )
        patterns.append(F.format_string("%s _" if side == "before" else "_ %s", words))
    return F.array_except(F.array(*patterns), F.lit([" _", "_ "]))


def _select_specific_patterns(
    graph: DataFrame, docs: DataFrame, min_instances: float, min_specificity: float
) -> DataFrame:
    """Return the patterns that meet both the distinct-identifier and specificity thresholds."""
    stats = graph.groupBy("pattern").agg(
        F.count("*").alias("size"), F.sum("count").alias("uses")
    )
    # Hashing an array equals hashing its elements as separate arguments, as done for n-grams below.
    phrase_hash = F.xxhash64(F.array_remove(F.split("pattern", " "), "_")).alias(
        "phrase"
    )
    frequent_patterns = stats.filter(F.col("size") >= min_instances)
    candidates = materialize(frequent_patterns.select("pattern", "uses", phrase_hash))

    all_words = F.regexp_extract_all(F.lower(clean_text_column()), F.lit(r"\p{L}++"), 0)
    tokenized = select_with_barrier(docs, word=all_words).withColumn(
        "next", F.slice("word", 2, F.size("word"))
    )
    bigram_hash = F.when(F.isnotnull("next"), F.xxhash64("word", "next"))
    ngrams = tokenized.select(F.inline_outer(F.arrays_zip("word", "next"))).select(
        F.explode(F.array(F.xxhash64("word"), bigram_hash)).alias("phrase")
    )
    # Prefilter on a fixed number of hash buckets so that most n-grams skip the aggregation.
    bucket = F.pmod("phrase", MAX_BROADCAST_ROWS).alias("bucket")
    buckets = F.broadcast(candidates.select(bucket).distinct())
    filtered_ngrams = ngrams.select("phrase", bucket).join(buckets, "bucket", "semi")
    totals = candidates.join(filtered_ngrams.groupBy("phrase").count(), "phrase")
    is_specific = F.col("uses") >= min_specificity * F.col("count")
    return materialize(totals.filter(is_specific).select("pattern"))
