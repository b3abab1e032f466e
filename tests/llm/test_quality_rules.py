import random
import re
from collections import Counter

import numpy as np

from reusetrace.llm import queries
from reusetrace.llm.decision_list import Condition, covers, learn_rules
from reusetrace.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    learn_quality_rules,
)
from reusetrace.sources.tables import read_table
from tests.llm.corpora import make_corpus_df, in_order, make_edge_case_rows, prose
from tests.support import make_df, rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)
LABELS_SCHEMA = "doc_id long, quality int"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_statistics(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)}
    )
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 10 or 100 * n_repeat_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "<#> ", "\n", "\r\n", "\u00a0"]
    docs = make_edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=n))) for n in range(120)
    ]
    docs += [(200 + n, f"1 2 3 4 5 {prose(n, n)} 1 2 3 4 5") for n in (39, 40)] + [
        (300, "a " * 6)
    ]
    expected = in_order(
        (doc_id, *reference_statistics(text or "")) for doc_id, text in docs
    )
    assert (
        rows(apply_quality_rules(make_corpus_df(spark, docs), []), *BASE_COLUMNS)
        == expected
    )


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(0)

    def sample_dataset():
        features = dict(zip("abcd", rng.random((4, 3000))))
        return features, (features["a"] > 0.8) | (features["b"] > 0.6) & (
            features["c"] <= 0.3
        )

    features, true_labels = sample_dataset()
    noisy_labels = true_labels ^ (rng.random(3000) < 0.02)
    rules = learn_rules(features, noisy_labels, min_support=5, min_precision=0.9)
    features, true_labels = sample_dataset()
    assert (
        np.any([covers(rule, features) for rule in rules], axis=0) == true_labels
    ).mean() > 0.985
    assert len(rules) <= 5


def test_does_not_overfit_random_labels():
    rng = np.random.default_rng(1)
    features = dict(zip("abcdefgh", rng.random((8, 3000))))
    labels = rng.random(3000) < 0.1
    assert len(learn_rules(features, labels, min_support=2, min_precision=0.9)) <= 1


def test_rules_from_edge_case_labels_reject_unseen_low_quality_docs(spark):
    # Synthetic text, deliberately corrupted.
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    docs_df = make_corpus_df(
        spark,
        [(n, transforms[n % 4](prose(n, 20 + n))) for n in range(120)]
        + make_edge_case_rows()[:9],
    )
    labels = [(n, int(n % 4 < 2)) for n in range(60)] + [
        (2, 1),
        (0, None),
        (None, 0),
        (777, 0),
    ]
    filtered_df = drop_low_quality(
        docs_df, learn_quality_rules(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    )
    assert filtered_df.dtypes == docs_df.dtypes
    clean_ids = [n for n in range(120) if n % 4 < 2]
    assert [row[0] for row in rows(filtered_df)] == [
        *clean_ids,
        9003,
        9003,
        9004,
        9004,
        None,
    ]


def test_rejected_by_reports_first_matching_rule(spark):
    rules = [
        (Condition("n_words", ">", 30), Condition("n_words", "<=", 40)),
        (Condition("n_words", ">", 20),),
    ]
    verdicts_df = apply_quality_rules(
        make_corpus_df(spark, [(n, prose(n, n)) for n in (9, 20, 40, 41)]), rules
    )
    assert rows(verdicts_df, "doc_id", "kept", "rejected_by") == [
        (9, False, "too few words"),
        (20, True, None),
        (40, False, "n_words > 30 AND n_words <= 40"),
        (41, False, "n_words > 20"),
    ]


def test_learns_no_rules_without_both_classes(spark):
    docs_df = make_corpus_df(spark, [(n, prose(n, 30)) for n in range(5)])
    for labels in ([], [(n, 0) for n in range(5)], [(n, 1) for n in range(5)]):
        assert learn_quality_rules(docs_df, make_df(spark, labels, LABELS_SCHEMA)) == []
    assert apply_quality_rules(make_corpus_df(spark, []), []).isEmpty()


def test_held_out_accuracy(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    docs_df, labels_df = (
        read_table(spark, input_dir, name) for name in ("documents", "labels")
    )
    verdicts_df = apply_quality_rules(
        docs_df, learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    )
    held_out_df = verdicts_df.join(labels_df, "doc_id").filter(
        "doc_id % 2 = 1 AND NOT base_failed"
    )
    assert (
        np.mean(
            [kept == quality for kept, quality in rows(held_out_df, "kept", "quality")]
        )
        >= 0.99
    )


def test_query_matches_brute_force(spark, data_dir):
    input_dir = str(data_dir / "sf0.001")
    docs = rows(read_table(spark, input_dir, "documents"), "doc_id", "text")
    result = queries.quality_verdicts(spark, input_dir).toArrow()
    assert rows(result, *BASE_COLUMNS) == [
        (doc_id, *reference_statistics(text)) for doc_id, text in docs
    ]
    verdicts = set(rows(result, "base_failed", "kept"))
    assert verdicts == {(True, False), (False, False), (False, True)}
