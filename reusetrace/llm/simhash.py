"""Near-duplicate detection with SimHash, a byte-position inverted index and a count filter.

Two 64-bit fingerprints within Hamming distance ``d`` have the same byte in at least ``8 - d`` of
their eight positions. So each ``(position, byte)`` gets a posting list, the lists shared by each
pair are counted, and the Hamming distance is computed only for pairs that reach that minimum.

A single byte has too few values to shard a large index. Shards are therefore keyed by a few
*leading* matching positions, and each task scans the posting lists of the later positions. An
oversized shard is split again by the next matching position, and is divided into tiles only if it
is still oversized when its members match in ``8 - d`` positions. A tile emits a spanning forest
instead of all pairs, so neither memory nor output is quadratic in the size of a duplicate group.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.arrays import prefix_sums
from reusetrace.functions.numeric import long_array
from reusetrace.llm.batches import (
    index_ranges,
    list_array,
    owners,
    slice_by_budget,
    split_words,
    make_text_udf,
)
from reusetrace.llm.columns import row_key, clean_text_column
from reusetrace.llm.frames import materialize_in_small_batches, anti_join_keys
from reusetrace.plans.graphs import connected_components
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import broadcast_if_small, salted_join

TILE_ROWS = 1 << 12

_FINGERPRINT_BYTES = 8
_SEED = 42
_WHITE_SPACE = b" \t\n\v\f\r"
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_SHINGLE_BATCH_SIZE = 1 << 19
_MEMBER_BATCH_SIZE = 1 << 17
_PAIR_BATCH_SIZE = 1 << 20


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Return the SimHash of a non-null text as a signed 64-bit integer.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, including duplicates, so a tie gives 0. A text shorter than a
    shingle is treated as a single shingle, and a text with no words has fingerprint 0.
    """
    return make_text_udf(
        lambda: partial(_compute_fingerprints, width=shingle_words), "long"
    )(text)


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words, offsets = split_words(texts, _WHITE_SPACE)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    docs = owners(prefix_sums(shingle_counts))
    starts = index_ranges(offsets[:-1], shingle_counts)
    bit_counts = np.zeros((len(texts), _FINGERPRINT_BYTES, 8))
    space = pa.scalar(b" ", words.type)
    for batch_start in range(0, len(docs), _SHINGLE_BATCH_SIZE):
        doc_idx = docs[batch_start : batch_start + _SHINGLE_BATCH_SIZE]
        widths = np.minimum(word_counts, width)[doc_idx]
        tokens = words.take(
            index_ranges(starts[batch_start : batch_start + len(doc_idx)], widths)
        )
        shingles = pc.binary_join(list_array(tokens, prefix_sums(widths)), space)
        digests = map(xxhash.xxh64_intdigest, np.asarray(shingles), repeat(_SEED))
        hashes = (
            np.fromiter(digests, "<u8", len(doc_idx))
            .view(np.uint8)
            .reshape(-1, _FINGERPRINT_BYTES)
        )
        for position, byte in enumerate(hashes.T):
            byte_counts = np.bincount(doc_idx << 8 | byte, minlength=len(texts) << 8)
            bit_counts[:, position] += byte_counts.reshape(-1, 256) @ _BITS_OF_BYTE
    bits = 2 * bit_counts > shingle_counts[:, None, None]
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def near_duplicate_groups(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id``, labelling each component by its smallest id.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and empty
    texts share fingerprint 0, which is matched like any other. Rows with a null id are matched too,
    and ``component_id`` is null only if every id in the group is null.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    return grouped.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, with all its columns.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary
    one is kept. Only the texts of these exact duplicates are shuffled.
    """
    grouped = _with_group_representatives(docs, shingle_words, max_distance)
    key_counts = grouped.groupBy(
        "key", F.expr("key = leader.key").alias("leads")
    ).count()
    to_drop = materialize(key_counts.filter("count > 1 OR NOT leads"))
    unique_docs = anti_join_keys(docs, to_drop.select("key"))
    duplicate_keys = to_drop.filter("leads").select("key")
    if duplicate_keys.isEmpty():
        return unique_docs
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("doc"))
    exact_duplicates = keyed_docs.join(
        broadcast_if_small(duplicate_keys), "key", "semi"
    )
    return unique_docs.union(exact_duplicates.dropDuplicates(["key"]).select("doc.*"))


def _with_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc_id, key, fingerprint`` and the group representative's id and key (``leader``)."""
    simhash = fingerprint(clean_text_column(), shingle_words).alias("fingerprint")
    rows = materialize_in_small_batches(
        docs.select("doc_id", row_key().alias("key"), simhash)
    )
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    distinct = materialize(
        rows.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    components = connected_components(link_fingerprints(distinct, max_distance))
    linked = materialize(
        distinct.join(components.toDF("fingerprint", "component"), "fingerprint")
    )
    component_reps = linked.groupBy("component").agg(F.min("first").alias("leader"))
    linked_reps = salted_join(linked, component_reps, "component").select(
        "fingerprint", "leader"
    )
    representatives = distinct.join(linked_reps, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "first").alias("leader")
    )
    return salted_join(rows, representatives, "fingerprint")


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    tile_rows: int = TILE_ROWS,
    lead: int | None = None,
) -> DataFrame:
    """Return edges ``a < b`` with the same connected components as all near-duplicate pairs.

    Args:
        fingerprints: The distinct fingerprints to link.
        tile_rows: The number of fingerprints compared in one tile.
        lead: The number of byte positions in the shard key. Defaults to two, or more if needed to
            fit an average shard in one tile. It does not affect connectivity.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}")
    if lead is None:
        lead = max(
            2, math.ceil(math.log(max(fingerprints.count(), 1) / tile_rows, 256))
        )
    lead = min(lead, _FINGERPRINT_BYTES - max_distance - 1)

    def generate_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tiles in batches:
            sizes = tiles["members"].value_lengths().to_numpy()
            for batch_slice in slice_by_budget(sizes, _MEMBER_BATCH_SIZE):
                yield _build_spanning_edges(tiles[batch_slice], max_distance)

    tiles = _build_tiles(fingerprints, lead, max_distance, tile_rows)
    return tiles.mapInArrow(generate_edges, "a long, b long").distinct()


def _build_tiles(
    fingerprints: DataFrame, lead: int, max_distance: int, tile_rows: int
) -> DataFrame:
    """Group fingerprints into tiles whose ``members`` match on the bytes selected by ``mask``."""

    def build_postings(df: DataFrame, masks: Column) -> DataFrame:
        return df.select("fingerprint", F.explode(masks).alias("mask")).withColumn(
            "shared", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )

    def find_oversized_shards(postings: DataFrame) -> DataFrame:
        sizes = postings.groupBy(*shard_key).count().filter(F.col("count") > tile_rows)
        n_blocks = F.ceil(2 * F.col("count") / tile_rows).alias("blocks")
        return broadcast_if_small(materialize(sizes.select(*shard_key, n_blocks)))

    # At most ``max_distance`` positions differ, so the first ``lead`` matches fall in this range.
    position_sets = combinations(range(max_distance + lead), lead)
    postings = build_postings(
        fingerprints,
        long_array(
            sum(255 << 8 * pos for pos in positions) for positions in position_sets
        ),
    )
    shard_key, final_postings = ["mask", "shared"], []
    oversized = find_oversized_shards(postings)
    for max_position in range(max_distance + lead, _FINGERPRINT_BYTES):
        if oversized.isEmpty():
            break
        final_postings.append(
            postings.join(oversized, shard_key, "anti").withColumn("tile", F.lit(None))
        )
        next_positions = f"sequence(length(bin(mask)) DIV 8, {max_position})"
        masks = F.expr(
            f"transform({next_positions}, at -> mask | shiftleft(255L, int(8 * at)))"
        )
        postings = build_postings(postings.join(oversized, shard_key, "semi"), masks)
        oversized = find_oversized_shards(postings)

    # Split each remaining oversized shard into half-tile blocks. Each pair of blocks forms a tile.
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks"))
    other_blocks = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), block)
    tile_ids = F.transform(
        other_blocks,
        lambda x: F.least(block, x) * F.col("blocks") + F.greatest(block, x),
    )
    tiled = postings.join(oversized, shard_key, "left").withColumn(
        "tile", F.explode_outer(tile_ids)
    )
    return (
        reduce(DataFrame.unionByName, final_postings, tiled.drop("blocks"))
        .repartition(*shard_key, "tile")
        .groupBy(*shard_key, "tile")
        .agg(F.sort_array(F.collect_list("fingerprint")).alias("members"))
        .filter(F.size("members") > 1)
        .select("members", "mask")
    )


def _build_spanning_edges(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Link each tile member to the smallest member of its connected component within the tile.

    Members are sorted, so a retried task produces identical edges.
    """
    hashes = tiles["members"].flatten().to_numpy()
    tile_ids = owners(prefix_sums(tiles["members"].value_lengths().to_numpy()))
    root = np.arange(len(hashes))
    # Leave at least one matching position to count, as its posting lists generate the candidates.
    masked_counts = np.cumsum(
        tiles["mask"].to_numpy()[:, None] >> 8 * np.arange(_FINGERPRINT_BYTES) & 1,
        axis=1,
    )
    lead = np.minimum(masked_counts[:, -1], _FINGERPRINT_BYTES - max_distance - 1)
    next_position = (masked_counts < lead[:, None]).sum(axis=1) + (lead > 0)
    for a, b, match_counts in _count_cooccurrences(
        hashes, tile_ids, next_position[tile_ids]
    ):
        is_candidate = (
            lead[tile_ids[a]] + match_counts >= _FINGERPRINT_BYTES - max_distance
        )
        a, b = a[is_candidate], b[is_candidate]
        within_distance = (
            np.bitwise_count((hashes[a] ^ hashes[b]).view(np.uint64)) <= max_distance
        )
        a, b = a[within_distance], b[within_distance]
        while (needs_merge := root[a] != root[b]).any():
            a, b = root[a[needs_merge]], root[b[needs_merge]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    edges = np.sort(np.stack([hashes, hashes[root]])[:, hashes != hashes[root]], axis=0)
    return pa.record_batch({"a": edges[0], "b": edges[1]})


def _count_cooccurrences(
    hashes: np.ndarray, tile_ids: np.ndarray, next_position: np.ndarray
) -> Iterator:
    """Yield bounded batches of ``(a, b, count)``: member pairs and their shared posting list count."""
    indices = np.arange(len(hashes))
    posting_lists = []
    for position in range(next_position.min(), _FINGERPRINT_BYTES):
        keys = tile_ids << 8 | hashes >> 8 * position & 255
        order = np.argsort(keys, kind="stable")
        starts, ends = np.empty_like(order), np.empty_like(order)
        starts[order], ends[order] = indices + 1, keys[order].searchsorted(
            keys[order], "right"
        )
        posting_lists.append(
            (order, starts, (ends - starts) * (position >= next_position))
        )
    for probes in slice_by_budget(
        sum(lengths for _, _, lengths in posting_lists), _PAIR_BATCH_SIZE
    ):
        packed_pairs = [
            np.repeat(indices[probes], lengths[probes]) << 32
            | order[index_ranges(starts[probes], lengths[probes])]
            for order, starts, lengths in posting_lists
        ]
        pairs, counts = np.unique(np.concatenate(packed_pairs), return_counts=True)
        yield pairs >> 32, pairs & 0xFFFFFFFF, counts
