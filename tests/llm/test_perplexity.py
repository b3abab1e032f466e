import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from reusetrace.llm import queries
from reusetrace.llm.kneser_ney import train_ngram_model
from reusetrace.llm.perplexity import (
    held_out_perplexity,
    score_perplexity,
    threshold_by_language,
)
from reusetrace.llm.tokens import read_tokenizer
from reusetrace.sources.tables import read_table
from tests.llm.corpora import make_corpus_df, in_order, make_edge_case_rows, prose
from tests.support import make_df, rows

TRUSTED_DOCS = [(n, prose(n, 300)) for n in range(20)] + [
    (3, prose(3, 300)),
    (20, None),
    (21, ""),
]
SCORED_SCHEMA = "doc_id long, lang string, n_tokens long, perplexity double"


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.tokenizer = Tokenizer.from_str(read_tokenizer())
        self.tokens = [*range(self.tokenizer.get_vocab_size()), "end"]
        self.counts = {}
        self.discounts = {}
        self.totals = defaultdict(lambda: np.zeros(2))
        ngram_counts = Counter(
            ngram for text in texts if text for ngram in self.ngrams(text)
        )
        for _ in range(order):
            n, discounts = Counter(ngram_counts.values()), [0]
            if all(n[c] for c in (1, 2, 3, 4)):
                y = n[1] / (n[1] + 2 * n[2])
                discounts = [c - (c + 1) * y * n[c + 1] / n[c] for c in (1, 2, 3)]
            discounts = discounts if min(discounts) > 0 else [0.5, 1, 1.5]
            for ngram, count in ngram_counts.items():
                self.counts[ngram], self.discounts[ngram] = (
                    count,
                    discounts[min(count, 3) - 1],
                )
                self.totals[ngram[:-1]] += count, self.discounts[ngram]
            ngram_counts = Counter(ngram[1:] for ngram in ngram_counts)

    def ngrams(self, text):
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        padded = ["start"] * (self.order - 1) + ids + ["end"]
        return [tuple(padded[i : i + self.order]) for i in range(len(ids) + 1)]

    def probability(self, ngram):
        if not ngram:
            return 1 / len(self.tokens)
        total, backoff_mass = self.totals.get(ngram[:-1], (1, 1))
        discounted_count = self.counts.get(ngram, 0) - self.discounts.get(ngram, 0)
        return (discounted_count + backoff_mass * self.probability(ngram[1:])) / total

    def score(self, text):
        log_probs = [
            math.log(self.probability(ngram)) for ngram in self.ngrams(text or "")
        ]
        return len(log_probs) - 1, math.exp(-np.mean(log_probs)) if text else None


def test_reference_model_probabilities_sum_to_one():
    reference = ReferenceKneserNeyModel([text for _, text in TRUSTED_DOCS], 3)
    for *context, _ in reference.ngrams(TRUSTED_DOCS[0][1])[:3]:
        total = sum(
            reference.probability((*context, token)) for token in reference.tokens
        )
        assert total == pytest.approx(1)


@pytest.mark.parametrize(("order", "copied"), [(1, 50), (3, 0), (4, 1000)])
def test_edge_case_scores_match_reference_model(spark, order, copied):
    reference = ReferenceKneserNeyModel([text for _, text in TRUSTED_DOCS], order)
    model = train_ngram_model(make_corpus_df(spark, TRUSTED_DOCS), order=order)
    docs = [(n, text, None if n is None else "xx") for n, text in make_edge_case_rows()]
    scored = score_perplexity(
        make_corpus_df(spark, docs, "lang string"),
        model,
        copied_ngrams=copied,
        shard_ngrams=1000,
    )
    expected = in_order((n, lang, *reference.score(text)) for n, text, lang in docs)
    assert rows(scored) == [
        (*row, score and pytest.approx(score, 1e-5)) for *row, score in expected
    ]


def test_replicating_frequent_ngrams_does_not_change_scores(spark):
    model = train_ngram_model(make_corpus_df(spark, TRUSTED_DOCS))
    docs = make_corpus_df(
        spark, [(n, prose(n, 100), "xx") for n in range(15, 25)], "lang string"
    )
    join_only_scores = score_perplexity(docs, model, copied_ngrams=0)
    assert rows(score_perplexity(docs, model)) == rows(join_only_scores)


def test_held_out_scoring_excludes_text_and_its_duplicates_from_training(spark):
    def get_fold(text):
        return xxhash.xxh64_intdigest((text or "").encode(), 42) % 2

    models = [
        ReferenceKneserNeyModel(
            [text for _, text in TRUSTED_DOCS if get_fold(text) != fold], 3
        )
        for fold in (0, 1)
    ]
    docs = make_corpus_df(spark, [(*row, "xx") for row in TRUSTED_DOCS], "lang string")
    expected = in_order(
        (n, "xx", *models[get_fold(text)].score(text)) for n, text in TRUSTED_DOCS
    )
    scored = rows(held_out_perplexity(docs, docs))
    assert scored == [
        (*row, score and pytest.approx(score, 1e-5)) for *row, score in expected
    ]


def test_fallback_discounts_warn_and_can_be_disabled(spark):
    tiny_corpus = make_corpus_df(spark, [(1, "too few words")])
    with pytest.warns(UserWarning, match="too little trusted text"):
        assert train_ngram_model(tiny_corpus, order=1).fallback_orders == (1,)
    with pytest.raises(ValueError, match="too little trusted text"):
        train_ngram_model(tiny_corpus, order=1, fallback_discounts=None)


def test_quantile_threshold_is_per_language_and_keeps_ties(spark):
    scores_by_lang = {
        "aa": [1, 2, 3, 4],
        "bb": [50, 50, 50, 900],
        None: [7, 8, None],
        "cc": [None],
    }
    scored = [
        (0, lang, 1, score)
        for lang, scores in scores_by_lang.items()
        for score in scores
    ]
    result = threshold_by_language(
        make_df(spark, scored, SCORED_SCHEMA), keep_share=0.5
    ).collect()
    retained = [(row.lang, row.perplexity) for row in result if row.kept]
    assert Counter(retained) == {
        ("aa", 1): 1,
        ("aa", 2): 1,
        ("bb", 50): 3,
        (None, 7): 1,
    }
    assert Counter(row.kept for row in result) == {True: 6, False: 6}
    thresholds = {row.lang: row.threshold for row in result}
    assert thresholds.pop("cc") is None
    assert thresholds == pytest.approx({"aa": 2, "bb": 50, None: 7}, rel=1e-4)


def test_median_threshold_rejects_only_outliers(spark):
    clean = [(n, lang, 1, 40 + n) for lang in ("aa", "bb") for n in range(40)]
    scored = make_df(
        spark, [*clean, (98, "bb", 1, 500), (99, "bb", 1, 900)], SCORED_SCHEMA
    )
    rejected = threshold_by_language(scored, median_factor=3).filter("NOT kept")
    assert rows(rejected, "doc_id", "lang") == [(98, "bb"), (99, "bb")]


def test_empty_tables(spark):
    empty_df = make_corpus_df(spark, [], "lang string")
    uniform_model = train_ngram_model(empty_df)
    assert threshold_by_language(score_perplexity(empty_df, uniform_model)).isEmpty()
    scored = score_perplexity(
        make_corpus_df(spark, [(1, "any text", "xx")], "lang string"), uniform_model
    )
    assert scored.first().perplexity == pytest.approx(50_258)


def test_query_rejects_junk_and_keeps_unseen_prose(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    docs, labels = (
        read_table(spark, dataset_dir, name) for name in ("documents", "labels")
    )
    unseen = queries.perplexity_verdicts(spark, dataset_dir).join(
        labels, "doc_id", "anti"
    )
    verdicts = rows(
        unseen.join(docs, "doc_id").selectExpr("text RLIKE '###|!!|[|]'", "kept")
    )
    assert np.mean([kept for is_junk, kept in verdicts if is_junk]) < 0.2
    assert np.mean([kept for is_junk, kept in verdicts if not is_junk]) > 0.98
