import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from reusetrace.llm import queries
from reusetrace.llm.columns import format_spans, replace_spans
from reusetrace.llm.personal_data import find_personal_data
from reusetrace.sources.tables import read_table
from tests.llm.corpora import make_corpus_df, in_order, make_edge_case_rows
from tests.support import rows

# All addresses, numbers and handles in this file are synthetic test data.


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    checksum = sum(
        sum(divmod(digit << i % 2, 10))
        for i, digit in enumerate(extract_digits(value)[::-1])
    )
    return 12 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(REFERENCE_FORMATS.items())
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return ",".join(span for *_, span in sorted(matches))


def collect_spans(docs_df):
    annotated_df = find_personal_data(docs_df).documents
    known_format_spans = F.filter("spans", lambda span: span.kind != "identifier")
    return rows(annotated_df.select("doc_id", format_spans(known_format_spans)))


def test_format_spans_match_reference_on_random_text(spark):
    rng = random.Random(0)
    fragments = [
        *"..@@+ -_(aé\U0001f600",
        "1",
        "00",
        "255",
        "256",
        "1.2.",
        "a.b",
        "4242424242424242",
    ]
    docs = [(n, "".join(rng.choices(fragments, k=60))) for n in range(600)]
    docs += enumerate(
        ["a@b.c_d@e.f", "1.2.3.4@x.y", "+4242 4242 4242", f"{'0' * 30}1.2.3.4"], 600
    )
    expected = [(doc_id, reference_spans(text)) for doc_id, text in docs]
    assert all(
        any(kind in spans for _, spans in expected) for kind in REFERENCE_FORMATS
    )
    assert collect_spans(make_corpus_df(spark, docs)) == expected


def test_handles_edge_case_and_very_long_texts(spark):
    repeated_text = "write to a@b.example or 10.0.0.1, " * 3000
    long_docs = [(2, "1" * 200_000), (3, "1 " * 100_000), (4, "a" * 200_000 + " @")]
    long_docs.append((5, "+1" + "(" * 9999))
    expected = [(1, reference_spans(repeated_text))] + [
        (doc_id, "") for doc_id, _ in make_edge_case_rows() + long_docs
    ]
    assert collect_spans(
        make_corpus_df(spark, [*make_edge_case_rows(), (1, repeated_text), *long_docs])
    ) == in_order(expected)
    assert collect_spans(make_corpus_df(spark, [])) == []


def test_confidence_propagates_from_seeds_to_unseen_formats(spark):
    texts = [f"Please reach me at user{n}@mail.example." for n in range(6)]
    texts += [f"Please reach me at @handle_{n}." for n in range(4)]
    texts += [f"Chat name: @handle_{n}" for n in range(4)] + ["Chat name: quiet.fox77"]
    texts += [f"Invoice {n}-2031-{n}" for n in range(9)] + [
        f"Invoice 10.0.0.{n}" for n in range(3)
    ]
    texts += [f"{word} the 10.1.1.{n}" for n, word in enumerate("at by in of".split())]
    texts += ["Fly the B747-400", "the cat and the dog " * 20]
    texts += ["Ping 10.9.9.9"] * 30 + ["Ping X-1234"]
    docs_df = make_corpus_df(spark, enumerate(texts))

    def collect_identifiers(result):
        spans_df = result.documents.select("doc_id", F.inline("spans")).filter(
            "kind = 'identifier'"
        )
        return [texts[doc_id][start:end] for doc_id, _, start, end in rows(spans_df)]

    handles = [f"@handle_{n}" for n in range(4)]
    assert collect_identifiers(find_personal_data(docs_df, iterations=1)) == handles
    result = find_personal_data(docs_df)
    assert collect_identifiers(result) == [*handles, *handles, "quiet.fox77"]
    assert {row[0] for row in rows(result.patterns)} == {
        "at _",
        "me at _",
        "name _",
        "chat name _",
    }


def reference_confidences(mentions, iterations):
    """Return trusted pattern confidences for ``(cue, identifier)`` mentions, using emails as seeds."""
    instances = defaultdict(set)
    for cue, value in mentions:
        instances[f"{cue} _"].add(value)
    seeds = scores = {value: 1.0 for _, value in mentions if "@" in value}
    for _ in range(iterations):
        support = {
            cue: sum(scores.get(value, 0) for value in values)
            for cue, values in instances.items()
        }
        means = {
            cue: total / len(instances[cue])
            for cue, total in support.items()
            if total >= 3
        }
        trusted_patterns = {cue: mean for cue, mean in means.items() if mean >= 0.5}
        error_probs = {
            value: math.prod(
                1 - mean
                for cue, mean in trusted_patterns.items()
                if value in instances[cue]
            )
            for _, value in mentions
        }
        scores = {
            value: 0.9 * (1 - error_prob) for value, error_prob in error_probs.items()
        } | seeds
    return trusted_patterns


@pytest.mark.parametrize("iterations", [1, 2, 3])
def test_confidences_match_reference_and_short_identifiers_are_detected(
    spark, iterations
):
    rng, mentions = random.Random(3), []
    values = [f"u{n}@mail.example" for n in range(12)] + [f"k{n}" for n in range(40)]
    for i, cue in enumerate(
        "alpha beta gamma delta epsilon zeta eta theta iota".split()
    ):
        mentions += [
            (cue, value) for value in rng.sample(values[3 * i : 3 * i + 12], 10)
        ]
    texts = [" ".join(mention) for mention in mentions]
    result = find_personal_data(
        make_corpus_df(spark, enumerate(texts)), iterations=iterations
    )
    trusted_patterns = reference_confidences(mentions, iterations)
    assert len(trusted_patterns) > iterations
    assert dict(rows(result.patterns)) == pytest.approx(trusted_patterns)
    detected_df = result.documents.filter("get(spans, 0).kind = 'identifier'")
    expected_ids = [
        n
        for n, (cue, value) in enumerate(mentions)
        if f"{cue} _" in trusted_patterns and len(value) < 4
    ]
    assert (
        expected_ids and [row[0] for row in rows(detected_df, "doc_id")] == expected_ids
    )


def test_overlapping_spans_are_merged_when_masked(spark):
    docs_df = make_corpus_df(
        spark, [(1, "\U0001f600 1.2.3.4@x.example, 5.6.7.8")]
    ).select("doc_id", "text")
    joined_df = docs_df.join(find_personal_data(docs_df).documents, "doc_id")
    assert rows(
        joined_df.select(replace_spans(joined_df.text, joined_df.spans, "#"))
    ) == [("\U0001f600 #, #",)]


def test_query_matches_reference(spark, data_dir):
    input_dir, expected = str(data_dir / "sf0.01"), []
    for doc_id, text in rows(
        read_table(spark, input_dir, "documents"), "doc_id", "text"
    ):
        spans = reference_spans(text)
        digest = hashlib.sha256(spans.encode()).hexdigest()
        expected.append((doc_id, *map(spans.count, REFERENCE_FORMATS), digest))
    assert rows(queries.personal_data_spans(spark, input_dir).drop("spans")) == expected
