import random
import re

import pytest

from reusetrace.llm import queries, queries_sql
from reusetrace.llm.contamination import drop_contaminated, find_contamination
from tests.llm.corpora import make_corpus_df, in_order, make_edge_case_rows, prose
from tests.support import assert_same_table, make_df, rows, run_sql


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def reference_contamination(docs, items, window=13):
    ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, len(words) > 0)):
            ids_by_ngram.setdefault(tuple(words[start : start + window]), set()).add(
                item_id
            )
    for doc_id, text in docs:
        words = split_words(text)
        positions = set()
        ids = set()
        for length in set(map(len, ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if matched_ids := ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    positions.update(range(start, start + length))
                    ids |= matched_ids
        contaminated = bool(positions) and 20 * len(positions) >= len(words)
        yield doc_id, len(words), sorted(positions), sorted(
            map(str, ids - {None})
        ), contaminated


def benchmark(spark, items):
    return make_df(spark, items, "item_id long, text string")


def test_edge_case_documents_and_items_match_brute_force(spark):
    long_item = prose(20, 2500)
    items = [
        (2, prose(2, 40)),
        (10, prose(2, 20)),
        (10, prose(2, 20)),
        (3, long_item),
        (None, prose(3, 25)),
        (4, "ß 漢字\u00a0かな"),
        (5, "ONE"),
        (6, None),
        (7, "..."),
    ]
    halves = long_item.split()[:7], long_item.split()[7:14]
    docs = [
        *make_edge_case_rows(),
        (1, long_item.upper().replace(" ", " - ")),
        *[(2 + i, " ".join(half)) for i, half in enumerate(halves)],
        (4, " ".join(long_item.split()[1015:1040])),
    ]
    result = find_contamination(make_corpus_df(spark, docs), benchmark(spark, items))
    assert rows(result) == in_order(reference_contamination(docs, items))


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(13, 1 << 20), (6, 1 << 20), (9, 500)]
)
def test_finds_all_matches_with_small_vocabulary(spark, window, shard_bytes):
    rng = random.Random(window)

    def make_texts(count, min_words, max_words):
        lengths = [rng.randint(min_words, max_words) for _ in range(count)]
        return list(
            enumerate(" ".join(rng.choices("abc", (5, 4, 1), k=n)) for n in lengths)
        )

    docs = make_texts(60, 0, 900)
    items = make_texts(40, 4, 22)
    docs += docs[:2]
    result = find_contamination(
        make_corpus_df(spark, docs),
        benchmark(spark, items),
        window=window,
        shard_bytes=shard_bytes,
    )
    assert rows(result) == in_order(reference_contamination(docs, items, window))


def test_drops_documents_at_five_percent_threshold_and_preserves_columns(spark):
    item = prose(30, 13)
    docs = make_corpus_df(
        spark, [(n, item + " filler" * (n - 13)) for n in (260, 261)] + [(0, None)] * 2
    )
    clean_docs = drop_contaminated(docs, benchmark(spark, [(1, item)]))
    assert clean_docs.dtypes == docs.dtypes
    assert rows(clean_docs) == rows(docs.filter("doc_id != 260"))


def test_empty_tables(spark):
    assert find_contamination(
        make_corpus_df(spark, []), benchmark(spark, [(1, "a b")])
    ).isEmpty()
    result = find_contamination(
        make_corpus_df(spark, [(1, "a b")]), benchmark(spark, [])
    )
    assert rows(result) == [(1, 2, [], [], False)]


def test_invalid_utf8_bytes_count_as_a_word(spark):
    docs = spark.sql("SELECT 1L AS doc_id, string(X'6120FF20') AS text")
    result = find_contamination(docs, benchmark(spark, [(7, "a")]))
    assert rows(result) == [(1, 2, [0], ["7"], True)]


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.benchmark_contamination(spark, str(data_dir / "sf0.001")).toArrow()
    assert any(result["contaminated"].to_pylist())
    assert_same_table(
        result, run_sql(data_dir / "sf0.001", queries_sql.BENCHMARK_CONTAMINATION)
    )
