"""Benchmark decontamination using Wu-Manber multi-pattern search (Wu and Manber, 1994).

Matching operates on words: runs of letters, digits and non-ASCII characters, with A-Z lowercased.
The patterns are the *windows* (word n-grams) of the benchmark items. Search tables are shipped to
the executors so scanning needs no shuffle. A benchmark too large for one set of tables is
hash-partitioned into size-limited shards, and the corpus is scanned once per shard.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.llm.batches import (
    index_ranges,
    list_array,
    owners,
    slice_by_budget,
    split_words,
    struct_array,
    make_text_udf,
)
from reusetrace.llm.columns import row_key, select_with_barrier, clean_text_column
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import salted_join

SHARD_BYTES = 1 << 24

_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_HITS_SCHEMA = "n_words long, hit_words array<int>, item_ids array<string>"
_SEGMENT_WINDOWS = 1024
_LANE_WORDS = 256
_ITEMS_PER_BATCH = 1 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Check each document for n-gram overlap with a benchmark of ``(item_id, text)`` rows.

    Returns ``doc_id, n_words, hit_words, item_ids, contaminated``. A window is ``window``
    consecutive words of an item, or the whole item if it is shorter. ``hit_words`` holds the
    zero-based positions of document words covered by a matching window, and ``item_ids`` holds the
    matched items' ids as sorted distinct strings. A document is contaminated if it has at least one
    hit and hits cover at least ``min_percent`` percent of its words.

    Null and empty documents have no words and are not contaminated. Items with no words never
    match, items with a null id match but are omitted from ``item_ids``, and duplicate items count
    once.

    Args:
        shard_bytes: Maximum bytes of benchmark text to collect and ship to tasks at a time.
    """
    hits_df = _find_benchmark_hits(
        docs.select("doc_id", "text"), benchmark, window, shard_bytes
    )
    is_contaminated = _is_contaminated(min_percent).alias("contaminated")
    return hits_df.select(
        "doc.doc_id", "n_words", "hit_words", "item_ids", is_contaminated
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    min_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop the rows flagged by ``find_contamination``, preserving all input columns."""
    hits_df = _find_benchmark_hits(docs, benchmark, window, shard_bytes)
    return hits_df.filter(~_is_contaminated(min_percent)).select("doc.*")


def _is_contaminated(min_percent: int) -> Column:
    n_hits = F.size("hit_words").cast("long")
    return (n_hits > 0) & (100 * n_hits >= min_percent * F.col("n_words"))


def _find_benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int, shard_bytes: int
) -> DataFrame:
    """Return each input row as a ``doc`` struct, with its hits merged across benchmark shards."""

    def scan(shard: DataFrame) -> DataFrame:
        index = _BenchmarkIndex(shard.toArrow(), window)
        hits = make_text_udf(lambda: index.search, _HITS_SCHEMA)(
            clean_text_column()
        ).alias("hits")
        hits_df = docs.select(F.struct("*").alias("doc"), row_key().alias("key"), hits)
        return hits_df.select("doc", "key", "hits.*")

    *prior_shards, last_shard = _shards(
        _split_into_segments(benchmark, window), shard_bytes
    )
    array_cols = ("hit_words", "item_ids")
    merged_hits = None
    for shard in prior_shards:
        shard_hits = (
            scan(shard)
            .filter(F.size("hit_words") > 0)
            .select("key", *array_cols)
            .distinct()
        )
        combined_hits = (
            shard_hits if merged_hits is None else shard_hits.union(merged_hits)
        )
        aggs = [
            F.array_distinct(F.flatten(F.collect_list(name))).alias(name)
            for name in array_cols
        ]
        merged_hits = materialize(combined_hits.groupBy("key").agg(*aggs))
    if merged_hits is None:
        return scan(last_shard)
    prior_hits = merged_hits.select("key", F.struct(*array_cols).alias("known"))
    return salted_join(
        materialize(scan(last_shard)), prior_hits, "key", "left"
    ).withColumns(
        {
            name: F.sort_array(F.coalesce(F.array_union(name, f"known.{name}"), name))
            for name in array_cols
        }
    )


def _split_into_segments(benchmark: DataFrame, window: int) -> DataFrame:
    """Split items into overlapping segments of bounded length, preserving every window."""
    words = F.regexp_extract_all(clean_text_column(), F.lit(_WORD_PATTERN), 0)
    items = select_with_barrier(benchmark, F.col("item_id").cast("string"), words=words)
    last_start = F.greatest(F.size("words") - window + 1, F.lit(1))
    starts = F.explode(F.sequence(F.lit(1), last_start, F.lit(_SEGMENT_WINDOWS)))
    segment = F.slice("words", F.col("start"), _SEGMENT_WINDOWS + window - 1)
    return (
        items.filter(F.size("words") > 0)
        .withColumn("start", starts)
        .select("item_id", F.array_join(segment, " ").alias("text"))
        .distinct()
    )


def _shards(segments: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Hash-partition segments, adding shards until every multi-segment shard fits the limit."""
    segments = materialize(segments)
    size = F.sum(F.octet_length("text")).alias("size")
    n_shards = max(1, math.ceil((segments.agg(size).first()[0] or 0) / shard_bytes))
    while True:
        shard_id = F.pmod(F.xxhash64("item_id", "text"), n_shards)
        sizes = segments.groupBy(shard_id).agg(size, F.count("*").alias("segments"))
        if (
            n_shards == 1
            or sizes.filter(f"size > {shard_bytes} AND segments > 1").isEmpty()
        ):
            return [segments.filter(shard_id == i) for i in range(n_shards)]
        n_shards += math.ceil(n_shards / 8)


def _hash_runs(symbols: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` symbols at each start offset. The high bits are the best distributed."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = (hashes + symbols[starts + offset]) * _HASH_MULTIPLIER
    return hashes


class _ShiftTables:
    """Wu-Manber tables for windows of one length, identified by start offset in ``symbols``.

    ``shift`` maps the hash of the word block ending at a position to the distance to the next
    possible window end. When the shift is 0, the same hash identifies a bucket of candidate
    windows. Buckets are contiguous ranges of the sorted ``keys``, whose low bits hash the words
    before the block. This prefix hash prunes large buckets before any full comparison.
    """

    def __init__(
        self, symbols: np.ndarray, starts: np.ndarray, items: np.ndarray, length: int
    ):
        self.symbols, self.length = symbols, length
        self.block = min(3, (length + 1) // 2)
        self.bits = min(24, (4 * length * len(starts)).bit_length())

        max_shift = length - self.block + 1
        self.shift = np.full(1 << self.bits, max_shift, np.min_scalar_type(max_shift))
        for distance in reversed(range(max_shift)):
            self.shift[self._block_hash(symbols, starts + length - distance)] = distance

        keys = self._bucket_keys(symbols, starts)
        order = np.argsort(keys)
        keys, starts = keys[order], starts[order]
        # Deduplicate shared windows so each is compared once and maps to a range of ``items``.
        run_starts = np.flatnonzero(
            np.append(True, ~self._equal(symbols, starts[1:], starts[:-1]))
        )
        self.keys = keys[run_starts]
        self.starts = starts[run_starts].astype(np.int32)
        self.items = items[order]
        self.item_bounds = np.append(run_starts, len(keys)).astype(np.int32)

    def _block_hash(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _hash_runs(symbols, ends - self.block, self.block) >> (64 - self.bits)

    def _bucket_keys(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        suffix = self._block_hash(symbols, starts + self.length)
        prefix = _hash_runs(symbols, starts, self.length - self.block)
        return suffix << (64 - self.bits) | prefix >> self.bits

    def _equal(
        self, text: np.ndarray, positions: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        is_equal = np.ones(len(positions), bool)
        for offset in range(self.length):
            is_equal &= text[positions + offset] == self.symbols[starts + offset]
        return is_equal

    def _possible_starts(self, text: np.ndarray) -> np.ndarray:
        """Scan the text in vectorised lanes and return the starts of zero-shift candidates."""
        ends = np.arange(self.length, len(text) + 1, _LANE_WORDS)
        limits = np.minimum(ends + _LANE_WORDS, len(text) + 1)
        candidate_ends = [ends[:0]]
        while len(ends):
            shift = self.shift[self._block_hash(text, ends)]
            candidate_ends.append(ends[shift == 0])
            ends = ends + np.maximum(shift, 1)
            in_lane = ends < limits
            ends, limits = ends[in_lane], limits[in_lane]
        return np.concatenate(candidate_ends) - self.length

    def occurrences(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and window index of every match in a text."""
        positions = self._possible_starts(text)
        keys = self._bucket_keys(text, positions)
        key_starts = self.keys.searchsorted(keys)
        counts = self.keys.searchsorted(keys, "right") - key_starts
        positions = np.repeat(positions, counts)
        windows = index_ranges(key_starts, counts)
        is_match = self._equal(text, positions, self.starts[windows])
        return positions[is_match], windows[is_match]

    def item_cells(self, docs: np.ndarray, windows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of ``doc << 32 | item`` keys for the items matched in each document."""
        doc_window_keys = np.unique(docs << 32 | windows)
        docs = doc_window_keys >> 32
        windows = doc_window_keys & 0xFFFFFFFF
        item_starts = self.item_bounds[windows]
        counts = self.item_bounds[windows + 1] - item_starts
        for batch in slice_by_budget(counts, _ITEMS_PER_BATCH):
            items = self.items[index_ranges(item_starts[batch], counts[batch])]
            yield np.unique(
                (np.repeat(docs[batch], counts[batch]) << 32 | items)[items >= 0]
            )


class _BenchmarkIndex:
    """Search index for one benchmark shard: vocabulary, item ids and tables per window length."""

    def __init__(self, segments: pa.Table, window: int):
        words, bounds = split_words(segments["text"].combine_chunks(), _SEPARATORS)
        self.vocabulary = words.unique()
        self.item_ids = segments["item_id"].drop_null().unique().sort()
        items = pc.index_in(segments["item_id"], self.item_ids).fill_null(-1).to_numpy()
        symbols = self._symbols(words)
        sizes = np.diff(bounds)
        self.tables = []
        for length in np.unique(np.minimum(sizes, window)).tolist():
            counts = np.where(
                np.minimum(sizes, window) == length, sizes - length + 1, 0
            )
            starts = index_ranges(bounds[:-1], counts)
            self.tables.append(
                _ShiftTables(symbols, starts, np.repeat(items, counts), length)
            )

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Encode words as one-based vocabulary ids, using 0 for out-of-vocabulary words."""
        return (
            pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy() + 1
        ).astype(np.uint32)

    def search(self, texts: pa.Array) -> pa.StructArray:
        words, bounds = split_words(texts, _SEPARATORS)
        symbols = self._symbols(words)
        doc_indices = owners(bounds)
        is_hit = np.zeros(len(words), bool)
        doc_item_keys = [doc_indices[:0]]
        for table in self.tables:
            starts, windows = table.occurrences(symbols)
            in_same_doc = doc_indices[starts] == doc_indices[starts + table.length - 1]
            starts = starts[in_same_doc]
            windows = windows[in_same_doc]
            for offset in range(table.length):
                is_hit[starts + offset] = True
            doc_item_keys.extend(table.item_cells(doc_indices[starts], windows))
        hits = np.flatnonzero(is_hit)
        doc_item_keys = np.unique(np.concatenate(doc_item_keys))
        positions = (hits - bounds[doc_indices[hits]]).astype(np.int32)
        item_bounds = (doc_item_keys >> 32).searchsorted(np.arange(len(bounds)))
        return struct_array(
            n_words=np.diff(bounds),
            hit_words=list_array(positions, hits.searchsorted(bounds)),
            item_ids=list_array(
                self.item_ids.take(doc_item_keys & 0xFFFFFFFF), item_bounds
            ),
        )
