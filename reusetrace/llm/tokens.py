"""Cached tokenization with a byte-level BPE file from the ``tokenizers`` library.

Such a tokenizer never merges across word boundaries. Texts are therefore split at those boundaries
into fragments, most of which repeat, and the library is called only on misses in the task's cache.
"""

import json
import os
import re
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from reusetrace.functions.arrays import prefix_sums
from reusetrace.llm.batches import byte_strings, index_ranges, text_bytes

DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

_MAX_CACHED_FRAGMENTS = 1 << 19
_MAX_CACHED_BYTES = 1 << 24
_FRAGMENTS_PER_CALL = 1 << 13
_FRAGMENTS_PER_RUN = 64
_MAX_RUN_LENGTH = 1 << 13

# The regex a byte-level tokenizer uses to split text into words.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_CAN_START_FRAGMENT = bytes(code in b" \t\n\r.,;:!?" for code in range(256))
_IS_ALNUM = np.array([bytes([code]).isalnum() for code in range(256)])
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xA0, 0xC2])


def read_tokenizer(path: str | None = None) -> str:
    """The definition in a tokenizer file, by default ``$TOKENIZER_DIR/byte_bpe_50k.json``.

    It travels with the tasks, so only the submitting machine needs the file.
    """
    file = (
        Path(path)
        if path
        else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    )
    definition = file.read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    splits_at_words = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    has_unsupported_options = any(
        config[step] for step in ("normalizer", "truncation", "padding")
    ) or any(
        token["lstrip"] or token["rstrip"] or re.search(r"[\s.,;:!?]", token["content"])
        for token in config["added_tokens"]
    )
    if has_unsupported_options or not splits_at_words:
        raise ValueError(f"not a plain byte-level tokenizer: {file}")
    return definition


def vocabulary_size(definition: str) -> int:
    return Tokenizer.from_str(definition).get_vocab_size()


def decode_vocabulary(definition: str) -> list[bytes]:
    """Return the raw bytes of each token id.

    The vocabulary stores printable bytes as themselves and the rest as code points from U+0100 up.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted(set(range(0x100)) - set(printable)), 0x100)
    )
    tokenizer = Tokenizer.from_str(definition)
    bytes_by_id = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1", "replace")
        for token, token_id in tokenizer.get_vocab().items()
    }
    for token_id, added_token in tokenizer.get_added_tokens_decoder().items():
        bytes_by_id[token_id] = added_token.content.encode()
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def find_fragment_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Find text starts, whitespace after non-whitespace, and punctuation after a word."""
    candidates = np.flatnonzero(
        np.frombuffer(data[2:].tobytes().translate(_CAN_START_FRAGMENT), bool)
    )
    current = data[candidates + 2]
    prev = data[candidates + 1]
    second_prev = data[candidates]
    follows_non_space = (prev > ord(" ")) & (
        (prev < 0x80) | ~_IS_UNICODE_SPACE_BYTE[second_prev]
    )
    is_start = np.zeros(len(data) + 1, bool)
    is_start[candidates + 2] = np.where(
        current <= ord(" "), follows_non_space, _IS_ALNUM[prev]
    )
    is_start[offsets] = True
    return np.flatnonzero(is_start[:-1])


class Encoder:
    """A caching encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``."""

    def __init__(self, definition: str):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._definition = definition
        self._tokenizer = None
        self._token_bytes = None
        self._known, self._known_bytes = {}, 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts as a ragged array of little-endian 32-bit token ids."""
        data, offsets = text_bytes(texts)
        starts = find_fragment_starts(data, offsets)
        fragments = byte_strings(data, starts).dictionary_encode()
        encoded = self._look_up(
            fragments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_counts = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        codes = fragments.indices.to_numpy()
        indices = index_ranges(prefix_sums(token_counts)[codes], token_counts[codes])
        ids = np.frombuffer(b"".join(encoded), "<u4")[indices]
        return ids, prefix_sums(token_counts[codes])[starts.searchsorted(offsets)]

    def _look_up(self, fragments: list[bytes]) -> list[bytes]:
        if (
            len(self._known) > _MAX_CACHED_FRAGMENTS
            or self._known_bytes > _MAX_CACHED_BYTES
        ):
            self._known, self._known_bytes = {}, 0
        encoded = list(map(self._known.get, fragments))
        cache_misses = [i for i, ids in enumerate(encoded) if ids is None]
        for batch_start in range(0, len(cache_misses), _FRAGMENTS_PER_CALL):
            indices = cache_misses[batch_start : batch_start + _FRAGMENTS_PER_CALL]
            uncached = [fragments[i] for i in indices]
            self._known_bytes += sum(map(len, uncached))
            for i, fragment, ids in zip(indices, uncached, self._tokenize(uncached)):
                encoded[i] = self._known[fragment] = ids
        return encoded

    def _tokenize(self, fragments: list[bytes]) -> list[bytes]:
        """Tokenize fragments in concatenated runs, because the library is slow on tiny inputs.

        Fragments are concatenated only where tokens cannot merge across the boundary.
        """
        if self._tokenizer is None:
            self._load()
        joined = b"".join(fragments)
        offsets = prefix_sums(list(map(len, fragments)))
        safe_boundaries = find_fragment_starts(
            np.frombuffer(joined, np.uint8), offsets[:1]
        )
        run_offsets = np.union1d(
            offsets[~np.isin(offsets, safe_boundaries)], offsets[::_FRAGMENTS_PER_RUN]
        ).tolist()
        runs = [joined[lo:hi].decode() for lo, hi in zip(run_offsets, run_offsets[1:])]
        ids = np.fromiter(chain.from_iterable(self._ids_of(runs)), "<u4")
        packed_offsets = (
            4 * prefix_sums(self._token_bytes[ids]).searchsorted(offsets)
        ).tolist()
        packed = ids.tobytes()
        return [packed[lo:hi] for lo, hi in zip(packed_offsets, packed_offsets[1:])]

    def _ids_of(self, runs: list[str]) -> Iterator[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(runs, add_special_tokens=False)
        return (encoding.ids for encoding in encodings)

    def _load(self) -> None:
        self._tokenizer = Tokenizer.from_str(self._definition)
        # Byte-level tokens are stored as one character per byte, added tokens as literal text.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for token_id, added_token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(added_token.content.encode())
        self._token_bytes = np.bincount(list(sizes), list(sizes.values())).astype(
            np.int64
        )


class RankEncoder(Encoder):
    """A faster :class:`Encoder` backed by ``tiktoken``, using token ids as merge ranks.

    The output is the same when ids are assigned in merge order, as they usually are. Special token
    strings are encoded as plain text.
    """

    def _ids_of(self, runs: list[str]) -> Iterator[list[int]]:
        # A very long word would take ``tiktoken`` quadratic time, or overflow its stack.
        if max(map(len, runs)) > _MAX_RUN_LENGTH:
            return super()._ids_of(runs)
        return map(self._by_rank.encode_ordinary, runs)

    def _load(self) -> None:
        super()._load()
        self._tokenizer.encode_special_tokens = True
        vocabulary = decode_vocabulary(self._definition)
        ranks = {token: token_id for token_id, token in enumerate(vocabulary) if token}
        self._by_rank = tiktoken.Encoding(
            "ranks",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
