import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from reusetrace.llm import queries
from reusetrace.llm.language import LetterSpace, identify_languages, learn_languages
from tests.llm.corpora import (
    SYLLABLES,
    make_corpus_df,
    in_order,
    make_edge_case_rows,
    prose,
)
from tests.support import rows

# Synthetic languages. The first two use the same letters in a different order.
LANGUAGES = {
    "fore": SYLLABLES,
    "back": [syllable[::-1] for syllable in SYLLABLES],
    "east": "ка ло ми ну ре сто ва".split(),
}
EXAMPLES = [
    (n, prose(n, 80, syllables), lang)
    for n in range(8)
    for lang, syllables in LANGUAGES.items()
]
FEATURE_SPACE = LetterSpace(dimensions=1024)


@pytest.fixture(scope="module")
def profiles(spark):
    invalid_rows = [(1, None, "void"), (2, "123", "void"), (3, "unlabelled text", None)]
    return learn_languages(
        make_corpus_df(spark, EXAMPLES + invalid_rows, "lang string"),
        space=FEATURE_SPACE,
    )


def count_trigrams(text):
    letters = "".join(
        char if char.isalpha() else " " for char in f" {(text or '').lower()} "
    )
    letters = re.sub(" +", " ", letters)
    return Counter(letters[i : i + 3] for i in range(len(letters) - 2))


def reference_profile(counts):
    vector = np.zeros(FEATURE_SPACE.dimensions)
    for trigram, count in counts.items():
        signs = 1.0 - 2 * np.unpackbits(
            FEATURE_SPACE.letter_vectors([*map(ord, trigram)]), axis=1
        )
        vector += (
            round(count**0.5) * np.roll(signs[0], 16) * np.roll(signs[1], 8) * signs[2]
        )
    return vector / np.linalg.norm(vector)


def test_edge_case_scores_match_reference_cosine_similarity(spark, profiles):
    counts_by_lang = {lang: Counter() for lang in sorted(LANGUAGES)}
    for _, text, lang in EXAMPLES:
        counts_by_lang[lang].update(set(count_trigrams(text)))
    prototypes = np.array(
        [reference_profile(counts) for counts in counts_by_lang.values()]
    )

    def reference_predict(text):
        if not count_trigrams(text):
            return "und", 0.0
        cosines = prototypes @ reference_profile(count_trigrams(text))
        return list(counts_by_lang)[cosines.argmax()], max(round(cosines.max(), 9), 0.0)

    predictions = identify_languages(
        make_corpus_df(spark, make_edge_case_rows()), profiles
    )
    actual = [
        (doc_id, lang, round(score, 9)) for doc_id, lang, score in rows(predictions)
    ]
    assert Counter(actual) == Counter(
        (doc_id, *reference_predict(text)) for doc_id, text in make_edge_case_rows()
    )


def test_unseen_texts_are_classified_by_letter_order(spark, profiles):
    labels = list(enumerate(list(LANGUAGES) * 100))
    docs = make_corpus_df(
        spark, [(n, prose(100 + n, 25, LANGUAGES[lang])) for n, lang in labels]
    )
    assert rows(identify_languages(docs, profiles), "doc_id", "lang_pred") == labels


def test_ties_are_broken_alphabetically(spark):
    duplicates = make_corpus_df(
        spark, [(1, "same text", "zz"), (2, "same text", "aa")], "lang string"
    )
    assert rows(identify_languages(duplicates, learn_languages(duplicates))) == [
        (1, "aa", 1),
        (2, "aa", 1),
    ]
    with pytest.raises(ValueError, match="more than 1 languages"):
        learn_languages(duplicates, max_languages=1)


def test_empty_tables(spark, profiles):
    empty_df = make_corpus_df(spark, [], "lang string")
    assert identify_languages(empty_df, profiles).isEmpty()
    untrained = identify_languages(
        make_corpus_df(spark, [(1, "words")]), learn_languages(empty_df)
    )
    assert rows(untrained) == [(1, "und", 0.0)]


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    labels = dict(
        rows(pq.read_table(dataset_dir / "documents.parquet"), "doc_id", "lang")
    )
    result = rows(queries.document_languages(spark, str(dataset_dir)))
    held_out = in_order((n, zlib.crc32(str(n).encode()) % 3 == 1) for n in labels)
    assert [row[:2] for row in result] == held_out
    assert (
        np.mean(
            [lang == labels[n] for n, is_held_out, lang, _ in result if is_held_out]
        )
        >= 0.99
    )
