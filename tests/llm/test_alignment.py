import hashlib
import os
import random
import re
from collections import Counter
from itertools import accumulate, pairwise, product
from pathlib import Path

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, pre_tokenizers

from reusetrace.llm import queries, sparse
from reusetrace.llm.alignment import align_tokens, link_statistics
from reusetrace.llm.sparse import Csr
from reusetrace.plans import skew
from reusetrace.sources.tables import read_table
from tests.llm.corpora import make_corpus_df, in_order, make_edge_case_rows, prose
from tests.support import rows

EDGE_CASE_TEXTS = [
    "one<|endoftext|>two <s> <unk></s> <0x41>",
    "a \N{LOWER ONE EIGHTH BLOCK} cannot be spelled",
    "  two  spaces   \n\n\ttabs\r\nand it's 1234567.89 ",
    "ﬁ \U0001f9ca\U0001f9ca 漢字 �",
    " ",
]


@pytest.fixture(scope="module")
def tokenize():
    """Return a function that runs both tokenizers, giving ``(id, start byte, end byte)`` tokens."""
    tokenizer_dir = Path(os.environ["TOKENIZER_DIR"])
    bpe = Tokenizer.from_file(str(tokenizer_dir / "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    sp = SentencePieceProcessor(model_file=str(tokenizer_dir / "piece_bpe_32k.model"))
    alphabet = sorted(pre_tokenizers.ByteLevel.alphabet())
    remapped = (code for code in range(256) if chr(code) not in alphabet)
    char_to_byte = {
        char: ord(char) if ord(char) < 256 else next(remapped) for char in alphabet
    }

    def piece_to_bytes(piece):
        match = re.fullmatch("<0x(..)>", piece)
        return bytes.fromhex(match[1]) if match else piece.replace("▁", " ").encode()

    def tokenize_with_both(text):
        prefixed = f" {text or ''}"
        a = bpe.encode(prefixed, add_special_tokens=False).ids
        b = sp.encode(text or "")
        token_bytes = (
            [bytes(map(char_to_byte.get, bpe.id_to_token(token_id))) for token_id in a],
            [piece_to_bytes(sp.id_to_piece(token_id)) for token_id in b],
        )
        if any(b"".join(side) != prefixed.encode() for side in token_bytes):
            return [], []
        offsets = [
            pairwise(accumulate(map(len, side), initial=0)) for side in token_bytes
        ]
        return [[(n, *span) for n, span in zip(*side)] for side in zip((a, b), offsets)]

    return tokenize_with_both


def find_shared_token_ends(a, b):
    index_by_end = {end: j for j, (_, _, end) in enumerate(b)}
    return [
        (i, index_by_end[end]) for i, (_, _, end) in enumerate(a) if end in index_by_end
    ]


def reference_groups(a, b):
    boundaries = pairwise([(-1, -1), *find_shared_token_ends(a, b)])
    return [(range(i + 1, k + 1), range(j + 1, m + 1)) for (i, j), (k, m) in boundaries]


def reference_results(docs, tokenize):
    tokens = [tokenize(text) for _, text in docs]
    links_by_doc = [
        [(a[i][0], b[j][0]) for i, j in find_shared_token_ends(a, b)] for a, b in tokens
    ]
    counts = Counter(pair for links in links_by_doc for pair in links)
    max_counts = Counter()
    for (_, b_id), count in counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    for (doc_id, _), (a, b), links in zip(docs, tokens, links_by_doc):
        groups = [
            "|".join(
                ",".join(str(side[i][0]) for i in span)
                for side, span in zip((a, b), group)
            )
            for group in reference_groups(a, b)
        ]
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""
        n_best = sum(counts[pair] == max_counts[pair[1]] for pair in links)
        yield doc_id, *map(len, (a, b, groups, links)), n_best, sum(
            map(counts.get, links)
        ), digest


def compressed(dense):
    indptr = np.append(0, np.cumsum((dense > 0).sum(axis=1)))
    return Csr(indptr, dense.nonzero()[1], dense[dense > 0], dense.shape[1])


@pytest.mark.parametrize("shape", [(0, 3, 2), (4, 0, 3), (1, 1, 1), (40, 30, 50)])
def test_sparse_matmul_and_transpose_match_dense(shape, monkeypatch):
    monkeypatch.setattr(sparse, "_BLOCK_ENTRIES", 7)
    rng = np.random.default_rng(0)
    left, right = (
        np.maximum(rng.integers(-25, 5, size), 0) for size in pairwise(shape)
    )
    result = compressed(left) @ compressed(right.T).transposed()
    for actual, expected in zip(result, compressed(left @ right)):
        np.testing.assert_array_equal(actual, expected)


@pytest.mark.parametrize("kind", ["overlap", "end", "group"])
def test_links_match_brute_force(spark, tokenize, kind):
    texts = [None, *EDGE_CASE_TEXTS, "", prose(0, 150), "x" * 301]
    aligned = (
        align_tokens(make_corpus_df(spark, enumerate(texts)), links=kind)
        .orderBy("doc_id")
        .collect()
    )
    assert len(aligned) == len(texts)
    for row, (a, b) in zip(aligned, map(tokenize, texts)):
        pairs = list(product(range(len(a)), range(len(b))))
        expected = {
            "overlap": [
                (i, j) for i, j in pairs if a[i][1] < b[j][2] and b[j][1] < a[i][2]
            ],
            "end": [(i, j) for i, j in pairs if a[i][2] == b[j][2]],
            "group": [
                pair for group in reference_groups(a, b) for pair in product(*group)
            ],
        }[kind]
        assert [row.a_ids, row.b_ids] == [
            [token[0] for token in side] for side in (a, b)
        ]
        assert list(zip(row.link_a, row.link_b)) == expected
        pair_counts = Counter(a[i][0] << 32 | b[j][0] for i, j in expected)
        assert dict(zip(row.pairs, row.pair_links)) == pair_counts


@pytest.mark.parametrize("broadcast_rows", [skew.MAX_BROADCAST_ROWS, 0])
def test_query_on_edge_case_rows(
    spark, tokenize, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = [*make_edge_case_rows(), *enumerate(EDGE_CASE_TEXTS)]
    make_corpus_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    expected = in_order(reference_results(docs, tokenize))
    assert rows(queries.token_alignment(spark, str(tmp_path))) == expected


def test_per_word_alignment_preserves_tokens_on_random_text(spark, tokenize, tmp_path):
    spaces = [
        " ",
        " ",
        "  ",
        " " * 17,
        *"\n\t\r\v\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    ]
    others = [
        "the",
        "A",
        "'s",
        "'",
        "42",
        "...",
        "<s>",
        "<|endoftext|>",
        *"é—漢\0\x7f\u0301\ufeff",
    ]
    rng = random.Random(0)
    docs = [
        (n, "".join(rng.choices(spaces + others, k=rng.randrange(12))))
        for n in range(3000)
    ]
    make_corpus_df(spark, docs).write.parquet(str(tmp_path / "documents.parquet"))
    expected = list(reference_results(docs, tokenize))
    assert rows(queries.token_alignment(spark, str(tmp_path))) == expected


def test_query_on_sample_documents(spark, tokenize, data_dir):
    path = str(data_dir / "sf0.001")
    docs = rows(read_table(spark, path, "documents"), "doc_id", "text")
    assert rows(queries.token_alignment(spark, path)) == list(
        reference_results(docs, tokenize)
    )


def test_handles_empty_input_and_rejects_unknown_link_kind(spark):
    statistics = link_statistics(align_tokens(make_corpus_df(spark, [])))
    assert statistics.documents.isEmpty() and statistics.counts.isEmpty()
    with pytest.raises(ValueError, match="unknown kind"):
        align_tokens(make_corpus_df(spark, []), links="start")
