"""Align two tokenizations of the same text for cross-tokenizer distillation.

Tokenizer A is a byte-level BPE from the ``tokenizers`` library and B is a SentencePiece model. B
prepends a space to the text, so A's input gets the same prefix and both cover the same bytes. Given
the token-byte incidence matrices ``A`` and ``B``, ``A @ B.T`` holds the byte overlap of each token
pair. A *group* ends where overlapping tokens end at the same byte, and the product of the two
token-group incidence matrices links all tokens within a group.

Neither tokenizer merges a word with the following space, so these matrices are block diagonal with
one block per word. Most words repeat, so each distinct word is aligned only once per batch slice.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from reusetrace.functions.arrays import prefix_sums
from reusetrace.llm.batches import (
    byte_strings,
    list_array,
    owners,
    text_bytes,
    text_slices,
)
from reusetrace.llm.columns import clean_text_column
from reusetrace.llm.sparse import Csr
from reusetrace.llm.tokens import (
    Encoder,
    find_fragment_starts,
    read_tokenizer,
    decode_vocabulary,
)
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import broadcast_or_salted_join

DEFAULT_PIECE_FILE = "piece_bpe_32k.model"

LinkKind = Literal["overlap", "end", "group"]

_ID_BITS = 32
_SCHEMA = (
    "doc_id bigint, a_ids array<int>, b_ids array<int>, n_groups bigint, groups string, "
    "link_a array<int>, link_b array<int>, pairs array<bigint>, pair_links array<int>"
)


class LinkStatistics(NamedTuple):
    """Scored documents, and ``(a_id, b_id, count, is_best)`` for each linked pair of token ids."""

    documents: DataFrame
    counts: DataFrame


class _Tokens(NamedTuple):
    """Token ids per word as a ragged array, with the decoded bytes of each token."""

    ids: np.ndarray
    bounds: np.ndarray
    spelled: pa.Array

    def spell(self, words: pa.Array) -> np.ndarray:
        """Return a mask of the words whose tokens decode back to exactly the original bytes."""
        decoded = pc.binary_join(list_array(self.spelled, self.bounds), b"")
        return pc.equal(decoded, words.cast(pa.binary())).to_numpy(zero_copy_only=False)

    def only_of(self, word_mask: np.ndarray) -> "_Tokens":
        sizes = np.diff(self.bounds)
        mask = np.repeat(word_mask, sizes)
        return _Tokens(
            self.ids[mask], prefix_sums(sizes * word_mask), self.spelled.filter(mask)
        )

    def edges(self) -> np.ndarray:
        return prefix_sums(pc.binary_length(self.spelled).to_numpy())


def align_tokens(
    docs: DataFrame,
    *,
    links: LinkKind = "overlap",
    bpe_path: str | None = None,
    piece_path: str | None = None,
) -> DataFrame:
    """Tokenize each text with both tokenizers and align the tokens, without a shuffle.

    Columns:
        doc_id, a_ids, b_ids: Document and token ids. Special tokens are encoded as plain text.
        n_groups, groups: Group count, and token ids per group as ``a1,a2|b1;a3|b2,b3``.
        link_a, link_b: Zero-based positions of the two tokens in each link, in ascending order.
        pairs, pair_links: Each linked id pair, as ``a_id << 32 | b_id``, and its count in this row.

    Null and empty texts produce no tokens, groups or links. The same applies to texts that either
    tokenizer cannot round-trip, such as those containing U+2581, which SentencePiece treats as a
    space. Texts are not truncated, duplicate rows are preserved, and extra columns are ignored.

    Args:
        links: Link tokens that share a byte (``overlap``), end at the same byte (``end``) or
            belong to the same group (``group``, whose link count is quadratic in group size).
        bpe_path, piece_path: Default to ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in
            ``$TOKENIZER_DIR``. The files are only needed on the submitting machine.
    """
    if links not in ("overlap", "end", "group"):
        raise ValueError(f"unknown kind of links: {links!r}")
    config = json.loads(read_tokenizer(bpe_path))
    config["added_tokens"] = [
        token for token in config["added_tokens"] if not token["special"]
    ]
    model = Path(
        piece_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_FILE)
    ).read_bytes()
    tokenizer_json = json.dumps(config)
    a_bytes = pa.array(decode_vocabulary(tokenizer_json))
    b_bytes = _get_piece_bytes(model)
    if pc.any(pc.match_substring_regex(b_bytes, "[^ ] ")).as_py():
        raise ValueError(
            "the pieces of the SentencePiece model must not reach across words"
        )

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer_json)
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                words, word_ids, bounds = _dictionary_encode_words(
                    batch["text"][row_slice]
                )
                ids, id_bounds = encoder.encode(words)
                a = _Tokens(ids.astype(np.int32), id_bounds, a_bytes.take(ids))
                stripped = pc.binary_replace_slice(words, 0, 1, b"").to_numpy(
                    zero_copy_only=False
                )
                encoded = processor.encode(stripped.tolist(), num_threads=1)
                ids = np.fromiter(chain.from_iterable(encoded), np.int32)
                sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
                b = _Tokens(ids, prefix_sums(sizes), b_bytes.take(ids))
                is_valid_word = a.spell(words) & b.spell(words)
                is_valid_text = np.logical_and.reduceat(
                    is_valid_word[word_ids], bounds[:-1]
                )
                columns = _assemble_text_columns(
                    _align_words(
                        a.only_of(is_valid_word), b.only_of(is_valid_word), links
                    ),
                    word_ids[np.repeat(is_valid_text, np.diff(bounds))],
                    prefix_sums(np.diff(bounds) * is_valid_text),
                )
                yield pa.record_batch({"doc_id": batch["doc_id"][row_slice], **columns})
        pa.default_memory_pool().release_unused()

    texts = docs.select(F.col("doc_id").cast("long"), clean_text_column().alias("text"))
    return texts.mapInArrow(align_batches, _SCHEMA)


def _get_piece_bytes(model: bytes) -> pa.Array:
    processor = SentencePieceProcessor(model_proto=model)

    def decode_piece(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        if processor.is_byte(piece_id):
            return bytes.fromhex(piece[3:-1])
        return piece.replace("\N{LOWER ONE EIGHTH BLOCK}", " ").encode()

    return pa.array(map(decode_piece, range(len(processor))), pa.binary())


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct space-prefixed words and a ragged array of word ids per text."""
    data, bounds = text_bytes(
        pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    starts = find_fragment_starts(data, bounds)
    is_word_start[starts] = data[starts] == ord(" ")
    # SentencePiece would treat a lone trailing space as an empty text.
    is_word_start[bounds[1:] - 1], is_word_start[bounds[:-1]] = False, True
    starts = np.flatnonzero(is_word_start)
    words = byte_strings(data, starts).dictionary_encode()
    return words.dictionary, words.indices.to_numpy(), starts.searchsorted(bounds)


def _align_words(a: _Tokens, b: _Tokens, links: LinkKind) -> dict[str, pa.Array]:
    """Return the token ids, groups and links for each word."""
    a_offsets, b_offsets = a.edges(), b.edges()
    shared_bytes = Csr.of_ranges(a_offsets) @ Csr.of_ranges(b_offsets).transposed()
    a_pos, b_pos = shared_bytes.rows, shared_bytes.columns
    has_same_end = a_offsets[1:][a_pos] == b_offsets[1:][b_pos]
    a_splits, b_splits = (
        np.append(0, positions[has_same_end] + 1) for positions in (a_pos, b_pos)
    )
    if links == "end":
        a_pos, b_pos = a_pos[has_same_end], b_pos[has_same_end]
    elif links == "group":
        shared_group = Csr.of_ranges(a_splits).transposed() @ Csr.of_ranges(b_splits)
        a_pos, b_pos = shared_group.rows, shared_group.columns

    group_strings = [
        pc.binary_join(list_array(pa.array(tokens.ids).cast(pa.string()), splits), ",")
        for tokens, splits in ((a, a_splits), (b, b_splits))
    ]
    group_bounds = a_splits.searchsorted(a.bounds)
    link_bounds = a_pos.searchsorted(a.bounds)
    groups = list_array(pc.binary_join_element_wise(*group_strings, "|"), group_bounds)
    word_ids = owners(link_bounds)
    pairs = pa.array(
        a.ids[a_pos].astype(np.int64) << _ID_BITS | b.ids[b_pos]
    ).dictionary_encode()
    return {
        "a_ids": list_array(a.ids, a.bounds),
        "b_ids": list_array(b.ids, b.bounds),
        "n_groups": pa.array(np.diff(group_bounds)),
        "groups": pc.binary_join(groups, ";"),
        "link_a": list_array(
            (a_pos - a.bounds[word_ids]).astype(np.int32), link_bounds
        ),
        "link_b": list_array(
            (b_pos - b.bounds[word_ids]).astype(np.int32), link_bounds
        ),
        "pairs": list_array(pairs, link_bounds),
    }


def _assemble_text_columns(
    word_columns: dict[str, pa.Array], word_ids: np.ndarray, bounds: np.ndarray
) -> dict:
    """Combine per-word alignment columns into per-text columns."""
    gathered = {name: column.take(word_ids) for name, column in word_columns.items()}
    link_starts = gathered["link_a"].offsets.to_numpy()
    link_bounds = link_starts[bounds]
    tokens = {}
    positions = {}
    for side in "ab":
        starts = gathered[f"{side}_ids"].offsets.to_numpy()
        tokens[f"{side}_ids"] = list_array(
            gathered[f"{side}_ids"].values, starts[bounds]
        )
        offsets = starts[:-1] - np.repeat(starts[bounds[:-1]], np.diff(bounds))
        shifted = gathered[f"link_{side}"].values.to_numpy() + np.repeat(
            offsets, np.diff(link_starts)
        )
        positions[f"link_{side}"] = list_array(shifted, link_bounds)
    pairs = gathered["pairs"].values
    doc_pair_keys = owners(link_bounds) << _ID_BITS | pairs.indices.to_numpy()
    doc_pair_keys, counts = np.unique(doc_pair_keys, return_counts=True)
    pair_bounds = doc_pair_keys.searchsorted(np.arange(len(bounds)) << _ID_BITS)
    return {
        **tokens,
        "n_groups": np.diff(prefix_sums(gathered["n_groups"].to_numpy())[bounds]),
        "groups": pc.binary_join(list_array(gathered["groups"], bounds), ";"),
        **positions,
        "pairs": list_array(
            pairs.dictionary.take(doc_pair_keys.astype(np.int32)), pair_bounds
        ),
        "pair_links": list_array(counts.astype(np.int32), pair_bounds),
    }


def link_statistics(aligned_df: DataFrame) -> LinkStatistics:
    """Count links per token id pair across a corpus and score each document by those counts.

    ``aligned_df`` must have the ``pairs`` and ``pair_links`` columns from :func:`align_tokens`. It
    is materialized once, so drop unneeded columns first. Those two columns are replaced by
    ``count_sum``, the sum of the corpus counts of a document's links, and ``n_best``, the number of
    its links with the highest count for their B id, including ties. Both are 0 for documents with
    no links. Duplicate rows all contribute to the counts.
    """
    docs = materialize(aligned_df.withColumn("_row", F.monotonically_increasing_id()))
    doc_pairs = docs.select("_row", F.inline(F.arrays_zip("pairs", "pair_links")))
    pair = F.col("pairs")
    n_links = F.col("pair_links")
    ids = {"a_id": F.shiftright(pair, _ID_BITS), "b_id": pair % (1 << _ID_BITS)}
    counts = materialize(
        doc_pairs.groupBy(pair)
        .agg(F.sum(n_links).alias("count"))
        .withColumns({name: value.cast("int") for name, value in ids.items()})
        .withColumn(
            "is_best", F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
        )
    )
    scores = {
        "n_best": n_links * F.col("is_best").cast("int"),
        "count_sum": n_links * F.col("count"),
    }
    totals = (
        broadcast_or_salted_join(doc_pairs, counts.drop(*ids), "pairs")
        .groupBy("_row")
        .agg(*[F.sum(score).alias(name) for name, score in scores.items()])
    )
    scored = docs.drop("pairs", "pair_links").join(totals, "_row", "left").drop("_row")
    return LinkStatistics(
        scored.fillna(0, list(scores)), counts.select(*ids, "count", "is_best")
    )
