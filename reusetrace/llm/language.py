"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter is assigned a random bipolar vector. An n-gram is encoded by *binding* (multiplying) its
letter vectors, each rotated by its distance from the end. A text or language is encoded by
*bundling* (summing) its n-grams. Texts are classified by cosine similarity to language prototypes.

Letter vectors are derived from the seed, so only the prototypes are sent to the executors.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.arrays import prefix_sums
from reusetrace.llm.batches import (
    list_array,
    owners,
    struct_array,
    make_text_udf,
    text_slices,
)
from reusetrace.llm.columns import clean_text_column

UNDETERMINED = "und"

_GRAM_LETTERS = 3
_LETTER_BITS = 18
_WORD_BOUNDARY = ord(" ")
_TEXTS_PER_BATCH = 128
_GRAMS_PER_BATCH = 1024


@dataclass(frozen=True)
class LetterSpace:
    """A seeded space of random letter vectors. ``dimensions`` must be a multiple of 8."""

    dimensions: int = 4096
    seed: int = 0

    def letter_vectors(self, letters: Sequence[int]) -> np.ndarray:
        """Return one bit-packed vector per code point. A set bit encodes -1, so XOR multiplies."""
        random_bytes = b"".join(
            hashlib.shake_128(f"{self.seed}:{letter}".encode()).digest(
                self.dimensions // 8
            )
            for letter in letters
        )
        return np.frombuffer(random_bytes, np.uint8).reshape(len(letters), -1)

    def bind(self, grams: np.ndarray) -> np.ndarray:
        """Encode each trigram as a bit-packed vector."""
        shifts = _LETTER_BITS * np.arange(_GRAM_LETTERS)[:, None]
        letters, inverse = np.unique(
            grams >> shifts & (1 << _LETTER_BITS) - 1, return_inverse=True
        )
        vectors = self.letter_vectors(letters)
        rotated = [
            np.roll(vectors, offset, axis=1)[idx] for offset, idx in enumerate(inverse)
        ]
        return np.bitwise_xor.reduce(rotated)

    def bundle(
        self,
        profile_idx: np.ndarray,
        grams: np.ndarray,
        counts: np.ndarray,
        n_profiles: int,
    ) -> np.ndarray:
        """Sum weighted trigram vectors per profile, given distinct ``(profile_idx, gram)`` pairs.

        Each trigram is weighted by the rounded square root of its count so that a few common words
        do not dominate. Integer weights also keep the sums exact regardless of summation order.
        """
        unique_grams, gram_idx = np.unique(grams, return_inverse=True)
        weights = np.rint(np.sqrt(counts))
        dtype = (
            np.float32
            if weights.max(initial=0) * _GRAMS_PER_BATCH < 1 << 24
            else np.float64
        )
        order = np.argsort(gram_idx)
        starts = np.arange(0, len(unique_grams), _GRAMS_PER_BATCH)
        negative_sums = np.zeros((n_profiles, self.dimensions))
        for start, idx in zip(
            starts, np.split(order, gram_idx[order].searchsorted(starts[1:]))
        ):
            bits = np.unpackbits(
                self.bind(unique_grams[start : start + _GRAMS_PER_BATCH]), axis=1
            )
            weight_matrix = np.zeros((n_profiles, len(bits)), dtype)
            weight_matrix[profile_idx[idx], gram_idx[idx] - start] = weights[idx]
            negative_sums += weight_matrix @ bits.astype(dtype)
        return (
            np.bincount(profile_idx, weights, n_profiles)[:, None] - 2 * negative_sums
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """Languages sorted by name, each with an L2-normalized prototype vector."""

    space: LetterSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray


def learn_languages(
    examples: DataFrame,
    *,
    space: LetterSpace = LetterSpace(),
    max_languages: int = 2048,
) -> LanguageProfiles:
    """Train one prototype per ``lang`` from all texts with that label.

    Trigrams are counted once per text, so a very long text cannot dominate its language. Rows with
    a null ``lang`` or no letters are ignored.

    Args:
        max_languages: Maximum number of prototypes to collect. More distinct labels raise an error.
    """

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in text_slices(batch["text"]):
                labels, tables = batch["lang"][rows], []
                for chunk, text_idx, grams, _ in _trigram_counts(batch["text"][rows]):
                    tables.append(
                        pa.table({"lang": labels[chunk].take(text_idx), "gram": grams})
                    )
                grouped = pa.concat_tables(tables).group_by(
                    ["lang", "gram"], use_threads=False
                )
                yield from grouped.aggregate([([], "count_all")]).to_batches()

    def bundle_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = batch["lang"].dictionary_encode()
            columns = (
                col.to_numpy()
                for col in (labels.indices, batch["gram"], batch["texts"])
            )
            sums = space.bundle(*columns, len(labels.dictionary))
            vectors = list_array(
                sums.ravel(), np.arange(len(sums) + 1) * space.dimensions
            )
            yield pa.record_batch({"lang": labels.dictionary, "vector": vectors})

    labelled = examples.select(
        F.col("lang").cast("string"), clean_text_column().alias("text")
    ).dropna()
    entries = F.sort_array(F.collect_list(F.struct("pos", "value")))
    prototypes = (
        labelled.mapInArrow(count_trigrams, "lang string, gram long, count_all long")
        .groupBy("lang", "gram")
        .agg(F.sum("count_all").alias("texts"))
        .mapInArrow(bundle_trigrams, "lang string, vector array<double>")
        .select("lang", F.posexplode("vector"))
        .groupBy("lang", "pos")
        .agg(F.sum("col").alias("value"))
        .groupBy("lang")
        .agg(entries["value"].alias("vector"))
        .limit(max_languages + 1)
        .toArrow()
        .sort_by("lang")
    )
    if len(prototypes) > max_languages:
        raise ValueError(f"the examples name more than {max_languages} languages")
    vectors = prototypes["vector"].combine_chunks().flatten().to_numpy()
    languages = tuple(prototypes["lang"].to_pylist())
    return LanguageProfiles(
        space, languages, _l2_normalize(vectors.reshape(-1, space.dimensions))
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Predict each document's language from its text alone, returning ``doc_id, lang_pred, score``.

    ``score`` is the highest cosine similarity, clipped at 0. Ties go to the first language by name.
    The result is ``und`` with a score of 0 if the text is null, has no letters, or no languages
    were learned.
    """
    labels = pa.array([*profiles.languages, UNDETERMINED], pa.string())

    def predict(texts: pa.Array) -> pa.StructArray:
        best_idx = np.full(len(texts), len(labels) - 1)
        score = np.zeros(len(texts))
        for chunk, text_idx, grams, counts in (
            _trigram_counts(texts) if profiles.languages else ()
        ):
            valid_rows, text_idx = np.unique(text_idx, return_inverse=True)
            vectors = _l2_normalize(
                profiles.space.bundle(text_idx, grams, counts, len(valid_rows))
            )
            similarities = (vectors @ profiles.prototypes.T).round(12)
            best_idx[chunk][valid_rows] = similarities.argmax(axis=1)
            score[chunk][valid_rows] = similarities.max(axis=1).clip(0, 1)
        return struct_array(lang_pred=labels.take(best_idx), score=score)

    prediction = make_text_udf(lambda: predict, "lang_pred string, score double")(
        clean_text_column()
    )
    return docs.select("doc_id", prediction.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def _trigram_counts(
    texts: pa.Array,
) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(slice, text indices within the slice, trigrams, counts)`` for each chunk of texts.

    Texts are lowercased, and consecutive non-letters are collapsed into a single word boundary.
    """
    gram_bits = _GRAM_LETTERS * _LETTER_BITS
    for start in range(0, len(texts), _TEXTS_PER_BATCH):
        chunk = slice(start, start + _TEXTS_PER_BATCH)
        padded = [f" {text.lower()} " for text in texts[chunk].to_pylist()]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4")
        char_map = np.full(codes.max() + 1, _WORD_BOUNDARY)
        unique_codes = np.flatnonzero(np.bincount(codes)).tolist()
        letters = [code for code in unique_codes if chr(code).isalpha()]
        char_map[letters] = letters
        offsets = prefix_sums([len(text) for text in padded])
        codes = char_map[codes]
        keep_mask = np.append(
            True, (codes[1:] != _WORD_BOUNDARY) | (codes[:-1] != _WORD_BOUNDARY)
        )
        keep_mask[offsets[:-1]] = True
        text_idx = owners(offsets)[keep_mask]
        codes = codes[keep_mask] & (1 << _LETTER_BITS) - 1
        keys = text_idx[2:] << gram_bits | codes[:-2] << 2 * _LETTER_BITS
        keys |= codes[1:-1] << _LETTER_BITS | codes[2:]
        keys, counts = np.unique(
            keys[text_idx[2:] == text_idx[:-2]], return_counts=True
        )
        yield chunk, keys >> gram_bits, keys & (1 << gram_bits) - 1, counts
