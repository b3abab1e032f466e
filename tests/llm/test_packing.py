import json
import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reusetrace.llm import queries
from reusetrace.llm.packing import (
    cut_pieces,
    fullest_combination,
    pack_pieces,
    pack_sequences,
)
from reusetrace.llm.tokens import Encoder, read_tokenizer
from tests.llm.corpora import make_corpus_df, in_order, make_edge_case_rows, prose
from tests.support import make_df, rows

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
EDGE_CASE_CHARS = [*" \n\t\r\x1c\x85\xa0\u1680\u180e\u2003\u2028\u3000.,!'a1é漢"]
EDGE_CASE_CHARS += ["'s", "<|endoftext|>", "the"]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer())


def sequence_sizes(packed):
    """Return the token count of each sequence, asserting that its pieces are contiguous."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in rows(packed, "sequence_id", "offset", "length"):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    return list(sizes.values())


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(EDGE_CASE_CHARS)).map("".join), min_size=1
    )
)
def test_cached_encoding_matches_tokenizer_ids(encoder, ids_of, texts):
    ids, bounds = encoder.encode(pa.array(texts))
    assert [part.tolist() for part in np.split(ids, bounds[1:-1])] == list(
        map(ids_of, texts)
    )


def test_rejects_tokenizer_with_normalizer(tmp_path):
    file = tmp_path / "lowercasing.json"
    definition = json.loads(read_tokenizer()) | {"normalizer": {"type": "Lowercase"}}
    file.write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="not a plain byte-level"):
        read_tokenizer(str(file))


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 6), min_size=1, max_size=4))
def test_fullest_combination_matches_brute_force(size_counts):
    choices = product(
        *[range(0, (count + 1) * size, size) for size, count in size_counts.items()]
    )
    selected = fullest_combination(dict(sorted(size_counts.items())), 40)
    assert all(count <= size_counts[size] for size, count in selected.items())
    assert sum(map(math.prod, selected.items())) == max(
        n for n in map(sum, choices) if n <= 40
    )


def test_edge_case_documents_are_split_and_packed_exactly_once(spark, ids_of):
    docs = make_edge_case_rows() + [
        (n, " a" * (n - 1)) for n in (2047, 2048, 2049, 4096)
    ]
    expected = []
    for doc_id, text in docs:
        ids = np.array([*ids_of(text), 0], "<u4")
        ends = range(len(ids), 0, -2048)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = pack_pieces(cut_pieces(make_corpus_df(spark, docs))).toArrow()
    assert rows(packed, *packed.column_names[:5]) == in_order(expected)
    assert max(sequence_sizes(packed)) == 2048


def test_packing_fills_bins_that_best_fit_decreasing_cannot(spark):
    pieces = make_df(
        spark,
        [(n, 0, 0, size, 0) for n, size in enumerate([4, 3, 3] * 60)],
        PIECES_SCHEMA,
    )
    assert sequence_sizes(pack_pieces(pieces, capacity=10)) == [10] * 60


def test_packing_prefers_fewer_bins_over_exactly_full_bins(spark):
    pieces = make_df(
        spark,
        [(n, 0, 0, size, 0) for n, size in enumerate([1100, 512] * 40)],
        PIECES_SCHEMA,
    )
    assert sequence_sizes(pack_pieces(pieces)) == [1612] * 40


def test_pools_balance_duplicate_rows_and_are_independent_of_partitioning(spark):
    rng = random.Random(0)
    piece_rows = [(n, 0, 0, rng.randint(1, 900), 0) for n in range(2000)] + [
        (7, 0, 0, 55, 1)
    ] * 1000
    pieces = make_df(spark, piece_rows, PIECES_SCHEMA)
    packed = pack_pieces(pieces, pool_pieces=600).toArrow()
    sizes = sequence_sizes(packed)
    assert (
        max(sizes) <= 2048
        and len(sizes) <= sum(row[3] for row in piece_rows) / 2048 + 5
    )
    assert max(Counter(n % 5 for n in packed["sequence_id"].to_pylist()).values()) < 700
    assert rows(packed) == rows(pack_pieces(pieces.repartition(7), pool_pieces=600))


def test_packed_sequences_round_trip_to_document_tokens(spark, ids_of):
    docs = [(n, prose(n, n)) for n in range(30)] + [(3, prose(3, 3)), (None, "no id")]
    unpacked = []
    for _, ids, doc_ids, offsets in rows(
        pack_sequences(make_corpus_df(spark, docs), capacity=128)
    ):
        assert len(ids) <= 128
        unpacked += zip(
            doc_ids, (part.tolist() for part in np.split(np.array(ids), offsets[1:]))
        )
    assert in_order(unpacked) == in_order((n, [*ids_of(text), 0]) for n, text in docs)


def test_empty_table(spark):
    assert pack_pieces(cut_pieces(make_corpus_df(spark, []))).isEmpty()


def test_query_is_within_one_sequence_of_the_lower_bound(spark, data_dir):
    sizes = sequence_sizes(queries.sequence_packing(spark, str(data_dir / "sf0.01")))
    assert max(sizes) <= 2048 and len(sizes) <= math.ceil(sum(sizes) / 2048) + 1
