"""Detect credentials in text with high-recall regexes and a random forest to drop false positives.

The forest is trained on labelled findings and compiled to SQL, so scanning takes a single pass over
the text with no shuffle and no Python UDFs.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.llm.columns import (
    count_chars,
    find_all,
    let,
    replace_spans,
    prefix_scan,
    select_with_barrier,
    safe_ratio,
    clean_text_column,
)
from reusetrace.llm.forest import Forest, fit_forest, forest_sql
from reusetrace.llm.frames import bounded_sample
from reusetrace.llm.secret_words import (
    CREDENTIAL_WORDS,
    DICTIONARY,
    NON_SECRET_WORDS,
    ISSUER_PREFIXES,
    PASSWORD_WORDS,
)

_KEY_CHAR = "[A-Za-z0-9+/_-]"
_OPTIONAL_BLANKS = r"[ \t]*+"
# Consume alignment padding too, so that the preceding name stays within the context window.
_ASSIGNMENT_OPERATOR = rf"(?:(?<![ \t])[ \t]{{8,}}+)?+[=:][=>]?+{_OPTIONAL_BLANKS}"
_PASSWORD_NAME = "(?i:pass(?:word|wd|phrase)|pwd)"
_CREDENTIAL_NAME = rf"[\w.-]{{0,60}}?(?i:{'|'.join(CREDENTIAL_WORDS)})"
# An unquoted value ends at whitespace, a closing tag, the next parameter or trailing punctuation.
_UNQUOTED_VALUE_END = r"""</|[?&;,][\w.-]{1,60}+=|["'`,;)\]}]{1,8}+(?:[\s>]|\Z)|["'],"""

# (prefix regex, value regex) for each kind of candidate. Each kind is searched separately, so a
# harmless candidate cannot mask a secret nested inside it. Values can be any length.
CANDIDATE_PATTERNS = {
    "key block": (
        "",
        r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z0-9 ]++-----"
        r"|(?:\s*+[A-Za-z-]++: .*+)*+[A-Za-z0-9+/=\s\\]*+)",
    ),
    "quoted": (
        rf"""(?:{_ASSIGNMENT_OPERATOR}|\()["'`]""",
        "|".join(rf"(?<={quote})(?:[^{quote}\\\n]|\\.)++" for quote in "\"'`"),
    ),
    "bare": (
        rf"(?:{_ASSIGNMENT_OPERATOR}|{_PASSWORD_NAME}[ \t]++)",
        rf"""(?!//|["'`=:]|{_CREDENTIAL_NAME}{_OPTIONAL_BLANKS}[=:])(?:(?!{_UNQUOTED_VALUE_END})\S)++""",
    ),
    "in a URL": (r"://[^\s/:@]*+:", r"[^\s/]+(?=@)"),
    "element": (rf"<{_CREDENTIAL_NAME}(?:\s[^<>]*+)?>\s*+", r"[^<\n]*[^<\s](?=\s*+</)"),
    "long token": (
        "",
        rf"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{16}}|SG\.)"
        rf"(?!(?:[A-Z]?[a-z]++|[A-Z]++)(?!{_KEY_CHAR}|\.\w))"
        rf"{_KEY_CHAR}++(?:\.{_KEY_CHAR}{{8,}}+)*+(?:==?+(?![\w\"']))?",
    ),
}
# Skip the regex search for a kind if the text does not contain its substring.
_PREFILTER_SUBSTRINGS = {"key block": "-----BEGIN ", "in a URL": "://", "element": "</"}

_URL_USER_PREFIX = r"://[^\s/:@]*+:$"
# Matches a variable, template, function call or lookup in place of a literal value.
_CODE_PATTERN = r"""^(?:\$[{(]|\$[A-Z_]++$|\{\{|<.*>$|%\(?[a-z]|[A-Za-z_.]++[(\[]["']?[\w.:]*+["')\]]*+$)"""
_NAME_WORD = "[A-Z]?[a-z]++|[A-Z]+(?![a-z])"
_CHARACTER_RUN = "[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"
_ISSUER_PREFIX_PATTERN = "^(?:-----BEGIN|{})".format(
    "|".join(map(re.escape, ISSUER_PREFIXES))
)
_SAMPLE_PATH = r"(?i)(?<![a-z])(?:docs?|examples?|fixtures?|mocks?|samples?|specs?|tests?)(?![a-z])"
_SETTINGS_PATH = (
    r"(?i)config|credential|secret|settings|\.(?:env|ini|pem|properties|toml|ya?ml)$"
)


@dataclass(frozen=True)
class SecretModel:
    forest: Forest
    dictionary: Sequence[str]


def train_secret_model(
    findings: DataFrame,
    *,
    max_examples: int = 50_000,
    trees: int = 24,
    max_depth: int = 12,
    dictionary: Sequence[str] = DICTIONARY,
    seed: int = 0,
) -> SecretModel:
    """Train the random forest on findings ``(value, before, after, path, is_secret)``.

    ``before`` and ``after`` hold the text around the value. Findings with a null value or label are
    dropped, other nulls become empty strings, and duplicates are removed. Both classes must be
    present.

    Args:
        max_examples: Maximum number of findings to train on, sampled by content hash.
        dictionary: Lowercase words commonly found in identifiers and placeholders.
    """
    input_cols = "value", "before", "after", "path"
    labelled = findings.dropna(subset=["value", "is_secret"]).select(
        *[clean_text_column(name).alias(name) for name in input_cols],
        F.col("is_secret").cast("boolean"),
    )
    sampled = bounded_sample(labelled.distinct(), max_examples)
    feature_vector = _extract_features(F.struct(*input_cols), F.col("path"), dictionary)
    rows = sampled.select(feature_vector, "is_secret").collect()
    labels = np.array([label for _, label in rows], bool)
    if labels.all() or not labels.any():
        raise ValueError("the findings must include both secrets and false positives")
    features = np.array([values for values, _ in rows])
    forest = fit_forest(features, labels, trees=trees, max_depth=max_depth, seed=seed)
    return SecretModel(forest, dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    path: str | None = None,
    min_score: float = 0.5,
) -> DataFrame:
    """Return ``doc_id, n_candidates, secrets``, with each secret as ``struct(start, end, score)``.

    Offsets are in code points and ``end`` is exclusive. A candidate is classified as a secret if
    the forest's mean vote is at least ``min_score``, so ties count as secrets. Secrets nested
    inside another secret are omitted. Null or empty text has no candidates.

    Args:
        path: Optional name of the column holding each text's source path. It may contain nulls.
    """
    return _with_secrets(docs, F.col("doc_id"), model, path, min_score).toDF(
        "doc_id", "n_candidates", "secrets"
    )


def redact_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    path: str | None = None,
    min_score: float = 0.5,
    marker: str = "[SECRET]",
) -> DataFrame:
    """Replace each secret with ``marker``, preserving all rows, columns, other text and nulls."""
    scanned = _with_secrets(docs, F.struct("*"), model, path, min_score)
    redacted = replace_spans(F.col("doc.text"), F.col("secrets"), marker)
    return scanned.select(F.col("doc").withField("text", redacted).alias("doc")).select(
        "doc.*"
    )


def _with_secrets(
    docs: DataFrame,
    passthrough_col: Column,
    model: SecretModel,
    path: str | None,
    min_score: float,
) -> DataFrame:
    """Return ``doc, n_candidates, secrets``, where ``doc`` is ``passthrough_col``."""
    path_col = clean_text_column(path) if path else F.lit("")
    df = select_with_barrier(
        docs, passthrough_col.alias("doc"), text=clean_text_column(), path=path_col
    )
    df = select_with_barrier(df, "doc", "path", found=_candidates(F.col("text")))
    features = F.transform(
        "found", lambda c: _extract_features(c, F.col("path"), model.dictionary)
    )
    df = select_with_barrier(df, "doc", "found", described=features)
    scored_spans = F.zip_with(
        "found",
        F.expr(f"transform(described, x -> {forest_sql(model.forest, 'x')})"),
        lambda candidate, score: F.struct(candidate.start, candidate.end, score),
    ).cast("array<struct<start: int, end: int, score: double>>")
    return select_with_barrier(
        df,
        "doc",
        n_candidates=F.size("found").cast("long"),
        secrets=_drop_nested_spans(
            F.filter(scored_spans, lambda span: span.score >= min_score)
        ),
    )


def _candidates(text: Column) -> Column:
    """Return distinct :data:`CANDIDATE_PATTERNS` spans, sorted by start and then longest first."""

    def find_candidates(kind: str, prefix_pattern: str, value_pattern: str) -> Column:
        def strip_prefix(match: Column) -> Column:
            return let(
                F.regexp_extract(match.value, f"^{prefix_pattern}", 0),
                lambda prefix: build_candidate(match, prefix),
            )

        candidates = F.transform(
            find_all(text, f"{prefix_pattern}(?:{value_pattern})"), strip_prefix
        )
        if kind == "bare":
            candidates = F.filter(
                candidates, lambda c: ~c.before.rlike(_URL_USER_PREFIX)
            )
        return F.when(
            text.contains(_PREFILTER_SUBSTRINGS.get(kind, "")), candidates
        ).otherwise(F.array())

    def build_candidate(match: Column, prefix: Column) -> Column:
        before = F.concat(match.before, F.regexp_replace(prefix, r"\s++", " "))
        return F.struct(
            (match.start + F.length(prefix)).alias("start"),
            (-match.end).alias("shortness"),
            (-F.length(prefix)).alias("bareness"),
            match.end.alias("end"),
            F.substr(match.value, F.length(prefix) + 1).alias("value"),
            before.alias("before"),
            match.after.alias("after"),
        )

    def deduplicate(sorted_spans: Column) -> Column:
        def is_first_occurrence(span: Column, i: Column) -> Column:
            previous = F.get(sorted_spans, i - 1)
            return (
                (i == 0) | (previous.start != span.start) | (previous.end != span.end)
            )

        return F.filter(sorted_spans, is_first_occurrence)

    candidate_arrays = [
        find_candidates(kind, *patterns)
        for kind, patterns in CANDIDATE_PATTERNS.items()
    ]
    return let(F.sort_array(F.concat(*candidate_arrays)), deduplicate)


def _drop_nested_spans(spans: Column) -> Column:
    """Drop spans contained in another span. The input must be sorted as in :func:`_candidates`."""

    def keep_outermost(sorted_spans: Column, max_ends: Column) -> Column:
        return F.filter(
            sorted_spans, lambda span, i: (i == 0) | (F.get(max_ends, i - 1) < span.end)
        )

    return let(
        spans,
        lambda arr: let(
            prefix_scan(arr.end, F.greatest),
            lambda max_ends: keep_outermost(arr, max_ends),
        ),
    )


def _extract_features(
    candidate: Column, path: Column, dictionary: Sequence[str]
) -> Column:
    """Build a candidate's feature vector: length, characters, dictionary coverage, path, context."""
    value = candidate.value
    length = F.length(candidate.value)
    text_before = F.substring_index(candidate.before, "\n", -1)
    words_after = F.slice(
        _split_words(F.substring_index(candidate.after, "\n", 1)), 1, 3
    )

    def match_rate(pattern: str) -> Column:
        return safe_ratio(F.regexp_count(value, F.lit(pattern)), length)

    def contains_any(words: Column, keywords: Sequence[str]) -> Column:
        return F.arrays_overlap(words, F.lit(list(keywords)))

    dictionary_words = F.filter(
        _split_words(value), lambda word: word.isin(list(dictionary))
    )

    def build_vector(reversed_words_before: Column) -> Column:
        features = [
            length,
            match_rate(_CHARACTER_RUN),
            match_rate("(?i)[aeiou][b-df-hj-np-tv-z]"),
            match_rate(r"(.)(?=\1)"),
            safe_ratio(count_chars(value, "0-9"), length),
            safe_ratio(count_chars(value, "A-Z"), length),
            safe_ratio(count_chars(value, "./_-"), length),
            safe_ratio(count_chars(value, "a-z"), length),
            value.contains(" "),
            value.rlike(_CODE_PATTERN),
            value.rlike("^[0-9A-Fa-f]++$"),
            value.rlike(_ISSUER_PREFIX_PATTERN),
            safe_ratio(F.length(F.array_join(dictionary_words, "")), length),
            path.rlike(_SAMPLE_PATH),
            path.rlike(_SETTINGS_PATH),
            text_before.rlike(r"""[=:>(][ \t]*+["'`]?$"""),
            text_before.rlike(r"://[^\s/]++$") & candidate.after.startswith("@"),
            contains_any(F.slice(reversed_words_before, 1, 1), PASSWORD_WORDS),
            contains_any(F.slice(reversed_words_before, 1, 1), CREDENTIAL_WORDS),
            contains_any(F.slice(reversed_words_before, 1, 3), CREDENTIAL_WORDS),
            contains_any(F.slice(reversed_words_before, 1, 2), NON_SECRET_WORDS),
            contains_any(words_after, CREDENTIAL_WORDS),
        ]
        return F.array(*[feature.cast("double") for feature in features])

    return let(F.reverse(_split_words(text_before)), build_vector)


def _split_words(text: Column) -> Column:
    """Split text into lowercase words, including identifiers like ``apiKey`` and ``API_KEY``."""
    return F.transform(
        F.regexp_extract_all(text, F.lit(_NAME_WORD), 0), lambda w: F.lower(w)
    )
