"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999).

Bin packing shuffles only piece lengths, not token ids. Pieces are hash-partitioned into pools of
bounded size, so every pool has the corpus's length distribution, and each pool is packed by one
task. Partitioning adds at most about one sequence per pool.
"""

import math
import zlib
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.arrays import to_int64_array, prefix_sums, with_columns
from reusetrace.llm.batches import list_array, owners, struct_array, make_text_udf
from reusetrace.llm.columns import clean_text_column
from reusetrace.llm.frames import explode_by_count, materialize_in_small_batches
from reusetrace.llm.tokens import Encoder, read_tokenizer
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import salted_join

POOL_PIECES = 1 << 16

_PIECE_SCHEMA = "piece int, start long, length long, ids_crc32 long"
_PIECE_KEY_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


def cut_pieces(
    docs: DataFrame,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
    with_ids: bool = False,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32``, plus ``ids`` if ``with_ids`` is set.

    ``end_id`` is appended to every document, so a null or empty text yields one piece of length 1.
    Only documents longer than ``capacity`` are split: the first piece holds the remainder, and all
    later ones are full. The checksum is computed over the ids as little-endian 32-bit integers.
    """
    tokenizer_definition = read_tokenizer(tokenizer_path)

    def make_splitter():
        encoder = Encoder(tokenizer_definition)
        return lambda texts: _split_into_pieces(
            *encoder.encode(texts), capacity, end_id, with_ids
        )

    fields = f"{_PIECE_SCHEMA}, ids array<int>" if with_ids else _PIECE_SCHEMA
    pieces = make_text_udf(make_splitter, f"array<struct<{fields}>>")(
        clean_text_column()
    ).alias("pieces")
    return docs.select("doc_id", pieces).select("doc_id", F.inline_outer("pieces"))


def _split_into_pieces(
    ids: np.ndarray, doc_offsets: np.ndarray, capacity: int, end_id: int, with_ids: bool
) -> pa.ListArray:
    ids, doc_lengths = np.insert(ids, doc_offsets[1:], end_id), np.diff(doc_offsets) + 1
    piece_offsets = prefix_sums(-(-doc_lengths // capacity))
    doc_indices = owners(piece_offsets)
    piece_indices = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
    remainder = (doc_lengths[doc_indices] - 1) % capacity + 1
    lengths = np.where(piece_indices == 0, remainder, capacity)
    token_offsets = prefix_sums(lengths)
    fields = {
        "piece": piece_indices.astype(np.int32),
        "start": remainder + piece_indices * capacity - lengths,
        "length": lengths,
        "ids_crc32": np.array(
            [
                zlib.crc32(ids[lo:hi])
                for lo, hi in zip(token_offsets, token_offsets[1:])
            ],
            np.int64,
        ),
    }
    if with_ids:
        fields["ids"] = list_array(ids.astype(np.int32), token_offsets)
    return list_array(struct_array(**fields), piece_offsets)


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, pool_pieces: int = POOL_PIECES
) -> DataFrame:
    """Assign each piece from ``cut_pieces`` a ``sequence_id`` and an ``offset``, leaving no gaps.

    Duplicate rows are each packed. Ties in length are broken by the piece key columns, so the
    result is deterministic regardless of input partitioning.

    Args:
        pool_pieces: Average number of pieces packed per task.
    """
    piece_counts = materialize_in_small_batches(
        pieces.groupBy(*_PIECE_KEY_COLUMNS).count()
    )
    num_pools = max(
        1, math.ceil((piece_counts.agg(F.sum("count")).first()[0] or 0) / pool_pieces)
    )
    pool = (
        F.pmod(F.xxhash64(*_PIECE_KEY_COLUMNS, "copy"), num_pools)
        .cast("int")
        .alias("pool")
    )
    pooled = explode_by_count(piece_counts).select(*_PIECE_KEY_COLUMNS, pool)

    def pack_pool(table: pa.Table) -> pa.Table:
        table = table.sort_by(
            [(name, "ascending") for name in ("length", *_PIECE_KEY_COLUMNS)]
        )
        bin_ids, offsets = _place(to_int64_array(table, "length"), capacity)
        assignments = {
            "sequence_id": bin_ids * num_pools + to_int64_array(table, "pool"),
            "offset": offsets,
        }
        return with_columns(table.drop_columns("pool"), assignments)

    schema = pooled.drop("pool").schema.add("sequence_id", "long").add("offset", "long")
    return (
        pooled.repartitionById(num_pools, "pool")
        .groupBy("pool")
        .applyInArrow(pack_pool, schema)
    )


def _place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin id and offset of each piece. ``lengths`` must be sorted in ascending order.

    Filling bins exactly with short pieces can leave long ones poorly packed. Unless the result meets
    the lower bound, also try seeding every bin with the longest remaining piece (Fleszar and Hindi,
    2002), and return the packing with fewer bins.
    """
    if lengths[0] < 1 or lengths[-1] > capacity:
        raise ValueError(f"a piece must hold from 1 to {capacity} ids")
    unseeded = _fill_bins(lengths, capacity, fullest_combination)
    if unseeded[0].max() * capacity < lengths.sum():
        return unseeded
    seeded = _fill_bins(lengths, capacity, _best_fill_with_longest)
    return min(unseeded, seeded, key=lambda packing: packing[0].max())


def _best_fill_with_longest(stock: dict[int, int], capacity: int) -> dict[int, int]:
    longest = next(reversed(stock))
    remaining = {length: count - (length == longest) for length, count in stock.items()}
    combination = fullest_combination(remaining, capacity - longest)
    return combination | {longest: combination.get(longest, 0) + 1}


def _fill_bins(
    lengths: np.ndarray, capacity: int, choose_combination: Callable
) -> tuple[np.ndarray, ...]:
    """Fill bins with ``choose_combination`` until no pieces remain. Return bin ids and offsets."""
    values, first_indices, counts = np.unique(
        lengths, return_index=True, return_counts=True
    )
    stock = dict(zip(values.tolist(), counts.tolist()))
    next_index = dict(zip(values.tolist(), first_indices))
    bin_ids = np.empty_like(lengths)
    offsets = np.empty_like(lengths)
    next_bin_id = 0
    while stock:
        combination = choose_combination(stock, capacity)
        # A combination stays optimal while enough pieces remain, so reuse it for multiple bins.
        num_bins = min(
            stock[length] // per_bin for length, per_bin in combination.items()
        )
        used_capacity = 0
        for length, per_bin in combination.items():
            indices = np.arange(num_bins * per_bin)
            bin_ids[next_index[length] + indices] = next_bin_id + indices // per_bin
            offsets[next_index[length] + indices] = (
                used_capacity + indices % per_bin * length
            )
            used_capacity += per_bin * length
            next_index[length] += len(indices)
            stock[length] -= len(indices)
            if not stock[length]:
                del stock[length]
        next_bin_id += num_bins
    return bin_ids, offsets


def fullest_combination(stock: dict[int, int], capacity: int) -> dict[int, int]:
    """Return the ``{length: count}`` combination that minimizes the slack in one bin.

    ``stock`` maps lengths, in ascending order, to available counts. This solves subset sum with a
    bitset, where bit ``s`` is set if the lengths seen so far can sum to ``s``. Ties favor the longest
    pieces, which saves short ones to fill gaps in later bins.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in stock.items():
        history.append(reachable)
        remaining = min(count, capacity // length)
        step = 1
        while remaining:
            reachable |= (reachable << step * length) & capacity_mask
            remaining -= step
            step = min(2 * step, remaining)

    combination = {}
    target = reachable.bit_length() - 1
    for (length, count), reachable_by_shorter in zip(
        reversed(stock.items()), reversed(history)
    ):
        per_bin = min(count, target // length)
        while not reachable_by_shorter >> (target - per_bin * length) & 1:
            per_bin -= 1
        if per_bin:
            combination[length] = per_bin
            target -= per_bin * length
    return combination


def pack_sequences(
    docs: DataFrame,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and pack documents, returning ``sequence_id, ids`` and per-piece ``doc_ids, offsets``."""
    pieces = cut_pieces(
        docs,
        capacity=capacity,
        end_id=end_id,
        tokenizer_path=tokenizer_path,
        with_ids=True,
    )
    pieces = materialize_in_small_batches(pieces)
    join_key = F.to_json(F.array(*_PIECE_KEY_COLUMNS)).alias("identity")
    assignments = pack_pieces(pieces, capacity=capacity).select(
        join_key, "sequence_id", "offset"
    )
    piece_tokens = pieces.select(join_key, "doc_id", "ids").dropDuplicates(["identity"])
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        salted_join(materialize(assignments), piece_tokens, "identity")
        .groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            F.flatten("parts.ids").alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
