"""Score documents by perplexity under an n-gram model trained on a reference corpus.

The model grows with its corpus, so it stays in a table that is hash-sharded by n-gram. Each *block*
of documents sends every shard a request for the n-grams it needs, and gets back a weight sum per
document. The most frequent n-grams would be hot keys in that join, so a bounded number of them are
broadcast and looked up locally instead. Texts are never shuffled, and results do not depend on how
many n-grams are broadcast.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.arrays import to_int64_array, prefix_sums, with_columns
from reusetrace.llm.batches import list_array, owners, slice_by_budget, text_slices
from reusetrace.llm.columns import clean_text_column
from reusetrace.llm.frames import with_low_disk_session, materialize_in_small_batches
from reusetrace.llm.kneser_ney import UNITS_PER_NAT, NgramModel, train_ngram_model
from reusetrace.plans.scratch import materialize, create_scratch_dir, scratch_scope
from reusetrace.plans.skew import broadcast_if_small, salted_join

MAX_BROADCAST_NGRAMS = 1 << 21
NGRAMS_PER_SHARD = 1 << 18

_REQUESTS_PER_SHARD_ROW = 8
_LOOKUP_BATCH_SIZE = 1 << 19
_SHARD_PRIME = 1_000_000_007
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LEVELS_PER_NAT = 10_000


def score_perplexity(
    docs: DataFrame,
    model: NgramModel,
    *,
    copied_ngrams: int = MAX_BROADCAST_NGRAMS,
    shard_ngrams: int = NGRAMS_PER_SHARD,
    waves: int = 4,
) -> DataFrame:
    """Return ``doc_id, lang, n_tokens, perplexity``, scoring each text's tokens and its end marker.

    Null or empty texts have zero tokens and null perplexity. Identical texts get identical scores.

    Args:
        copied_ngrams: Maximum number of n-grams to collect and broadcast, at 16 bytes each.
        shard_ngrams: Average number of non-broadcast n-grams per shard.
        waves: Number of sequential passes used to join the shards. Only one is shuffled at a time.
    """
    texts = with_low_disk_session(
        docs.select("doc_id", "lang", clean_text_column().alias("text"))
    )
    common, rare, rare_count = _split_by_frequency(model.weights, copied_ngrams)
    num_shards = max(1, math.ceil(rare_count / shard_ngrams))
    scanned = materialize_in_small_batches(
        _score_and_build_requests(texts, model, common, num_shards)
    )
    responses = []
    for wave in range(min(waves, num_shards)):
        requests = scanned.filter(F.col("shard") % waves == wave)
        joined = _join_shards(
            requests, rare, num_shards, shard_ngrams * _REQUESTS_PER_SHARD_ROW
        )
        responses.append(materialize(joined))

    def add_shard_weights(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        doc_indices, sums = (
            block_responses[name].combine_chunks().flatten()
            for name in ("places", "sums")
        )
        totals = np.zeros(len(block), np.int64)
        np.add.at(totals, doc_indices.to_numpy(), sums.to_numpy())
        return with_columns(
            block,
            {
                "weight": to_int64_array(block, "weight")
                + totals[to_int64_array(block, "place")]
            },
        )

    partial_scores = scanned.filter(F.isnull("shard")).drop(
        "shard", "places", "sizes", "ngrams"
    )
    blocks = partial_scores.groupBy("block").cogroup(
        reduce(DataFrame.union, responses).groupBy("block")
    )
    cross_entropy = -F.col("weight") / UNITS_PER_NAT / (F.col("n_tokens") + 1)
    perplexity = F.when(F.col("n_tokens") > 0, F.exp(cross_entropy)).alias("perplexity")
    scored = blocks.applyInArrow(add_shard_weights, partial_scores.schema)
    return materialize(
        scored.select("doc_id", "lang", "n_tokens", perplexity), docs.sparkSession
    )


def held_out_perplexity(
    docs: DataFrame,
    reference_docs: DataFrame,
    *,
    folds: int = 2,
    train: Callable[[DataFrame], NgramModel] = train_ngram_model,
) -> DataFrame:
    """Run :func:`score_perplexity` out of fold, for a corpus that includes the reference texts.

    A model underestimates perplexity on its training data. To avoid leakage, texts are assigned to
    folds by hash, so duplicates share a fold, and each fold is scored by a model trained on the
    reference texts of the other folds.
    """
    if folds < 2:
        raise ValueError("there must be at least two folds")
    fold_col = F.pmod(F.xxhash64("text"), folds)
    output_dir = create_scratch_dir(docs.sparkSession)
    for fold in range(folds):
        with scratch_scope():
            model = train(reference_docs.filter(fold_col != fold))
            scored = score_perplexity(docs.filter(fold_col == fold), model, waves=2)
            scored.write.parquet(f"{output_dir}/{fold}")
    return docs.sparkSession.read.schema(scored.schema).parquet(f"{output_dir}/*")


def threshold_by_language(
    scored: DataFrame, keep_share: float = 0.9, *, median_factor: float | None = None
) -> DataFrame:
    """Add a per-language ``threshold`` and a ``kept`` flag to the output of ``score_perplexity``.

    The threshold is the ``keep_share`` quantile of the language's perplexities, rounded up by at
    most 0.01%, and is inclusive. A null ``lang`` forms its own group. Rows with null perplexity are
    not kept and are excluded from the quantile.

    Args:
        median_factor: Raise the threshold to at least this multiple of the language's median. The
            quantile alone rejects a fixed fraction even if a language has no low-quality text.
    """
    if not 0 < keep_share <= 1:
        raise ValueError("keep_share must be above 0 and at most 1")
    columns = "doc_id", "lang", "n_tokens", "perplexity"
    quantized = scored.select(
        *columns,
        F.to_json(F.array("lang")).alias("group"),
        F.ceil(F.log("perplexity") * _LEVELS_PER_NAT).alias("level"),
    )

    # Quantiles use a histogram of quantized log perplexity, whose size does not grow with the corpus.
    def quantile(fraction: float) -> Column:
        return F.expr(f"percentile_disc({fraction!r}) WITHIN GROUP (ORDER BY level)")

    cutoff = quantile(keep_share)
    if median_factor is not None:
        cutoff = F.greatest(
            cutoff, quantile(0.5) + math.ceil(math.log(median_factor) * _LEVELS_PER_NAT)
        )
    cutoffs = materialize(quantized.groupBy("group").agg(cutoff.alias("cut")))
    return salted_join(quantized, cutoffs, "group", "left").select(
        *columns,
        F.exp(F.col("cut") / _LEVELS_PER_NAT).alias("threshold"),
        (F.col("level") <= F.col("cut")).eqNullSafe(True).alias("kept"),
    )


def _split_by_frequency(
    weights: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame, int]:
    """Split n-grams by frequency, returning ``(common, rare, rare_count)``.

    ``common`` holds up to ``limit`` of the most frequent n-grams, excluding those seen only once.
    """
    bucket_col = F.floor(4 * F.log2("seen"))
    histogram = dict(weights.groupBy(bucket_col).count().collect())
    cutoff = max(histogram, default=0) + 1
    while (
        cutoff > 1
        and sum(count for bucket, count in histogram.items() if bucket >= cutoff - 1)
        <= limit
    ):
        cutoff -= 1
    rare_count = sum(count for bucket, count in histogram.items() if bucket < cutoff)
    return (
        weights.filter(bucket_col >= cutoff),
        weights.filter(bucket_col < cutoff),
        rare_count,
    )


def _score_and_build_requests(
    texts: DataFrame, model: NgramModel, common: DataFrame, num_shards: int
) -> DataFrame:
    """Emit each document's partial score from the broadcast table, and a request per block and shard.

    In a request, ``places`` holds document indices within the block, and ``sizes`` holds the number
    of entries in ``ngrams`` that belong to each of those documents.
    """
    codec = model.code
    per_token = model.per_token
    per_text = model.per_text
    common_ngrams, weights = map(
        np.asarray, common.select("ngram", "weight").toArrow().columns
    )
    # Suffixes of a common n-gram are also common, so pre-sum their weights to need only one lookup.
    table = _build_lookup_table(common_ngrams, weights)
    cumulative_weights = weights.copy()
    for length in range(1, codec.order):
        suffixes = common_ngrams & codec.mask(length)
        cumulative_weights += _look_up(table, suffixes)[0] * (suffixes != common_ngrams)
    broadcast_table = texts.sparkSession.sparkContext.broadcast(
        _build_lookup_table(common_ngrams, cumulative_weights)
    )
    encoder = codec.shared_encoder(texts.sparkSession)

    def scan_block(docs: pa.RecordBatch) -> pa.Table:
        ngrams, offsets = codec.ngrams(encoder.value, docs["text"])
        doc_indices = owners(offsets)
        totals = per_text + per_token * np.diff(offsets)
        missing_ngrams, shard_doc_keys = [], []
        for length in range(codec.order, 0, -1):
            ngrams = ngrams & codec.mask(length)
            local_weights, found = _look_up(broadcast_table.value, ngrams)
            np.add.at(totals, doc_indices, local_weights.astype(np.int64))
            ngrams = ngrams[~found]
            doc_indices = doc_indices[~found]
            missing_ngrams.append(ngrams)
            shard_doc_keys.append(
                ngrams % _SHARD_PRIME % num_shards << 32 | doc_indices
            )
        shard_doc_keys = np.concatenate(shard_doc_keys)
        missing_ngrams = np.concatenate(missing_ngrams)[
            np.argsort(shard_doc_keys, kind="stable")
        ]
        shard_doc_keys, sizes = np.unique(shard_doc_keys, return_counts=True)
        shard_ids, docs_per_shard = np.unique(shard_doc_keys >> 32, return_counts=True)
        partial_scores = {
            "place": np.arange(len(docs)),
            "n_tokens": np.diff(offsets) - 1,
            "weight": totals,
        }
        requests = {
            "shard": shard_ids,
            "places": list_array(
                (shard_doc_keys & 0xFFFFFFFF).astype(np.int32),
                prefix_sums(docs_per_shard),
            ),
            "sizes": list_array(sizes.astype(np.int32), prefix_sums(docs_per_shard)),
            "ngrams": list_array(
                missing_ngrams, prefix_sums(sizes)[prefix_sums(docs_per_shard)]
            ),
        }
        parts = with_columns(docs.drop_columns("text"), partial_scores), pa.table(
            requests
        )
        block = pa.concat_tables(parts, promote_options="default")
        # A single task writes all rows of a block, so a random block id is safe under task retries.
        return block.append_column("block", pa.repeat(uuid.uuid4().bytes, len(block)))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_slices(batch["text"]):
                yield from scan_block(batch[chunk]).to_batches()

    schema = (
        f"{texts.drop('text').schema.toNullable().toDDL()}, place long, n_tokens long, weight long, "
        "shard long, places array<int>, sizes array<int>, ngrams array<long>, block binary"
    )
    return texts.mapInArrow(scan_partition, schema)


def _join_shards(
    requests: DataFrame, rare: DataFrame, num_shards: int, lookups_per_task: int
) -> DataFrame:
    """Return ``block, places, sums`` per request, replicating each shard in proportion to its load."""
    num_lookups = F.sum(F.aggregate("sizes", F.lit(0), lambda acc, size: acc + size))
    num_replicas = F.ceil(num_lookups / lookups_per_task).alias("copies")
    replica_counts = broadcast_if_small(
        materialize(requests.groupBy("shard").agg(num_replicas))
    )
    salted_requests = requests.join(replica_counts, "shard").selectExpr(
        "shard",
        "pmod(hash(block), copies) AS copy",
        "block",
        "places",
        "sizes",
        "ngrams",
    )
    replicated_shards = (
        rare.withColumn("shard", F.pmod("ngram", _SHARD_PRIME) % num_shards)
        .join(replica_counts, "shard")
        .selectExpr(
            "shard", "explode(sequence(0, copies - 1)) AS copy", "ngram", "weight"
        )
    )

    def sum_requested_weights(shard_requests: pa.Table, shard: pa.Table) -> pa.Table:
        table = _build_lookup_table(
            to_int64_array(shard, "ngram"), shard["weight"].to_numpy()
        )
        sums = [np.zeros(0, np.int64)]
        sizes, ngrams = (
            shard_requests[name].combine_chunks() for name in ("sizes", "ngrams")
        )
        for chunk in slice_by_budget(
            ngrams.value_lengths().to_numpy(), _LOOKUP_BATCH_SIZE
        ):
            weights, _ = _look_up(table, ngrams[chunk].flatten().to_numpy())
            starts = prefix_sums(sizes[chunk].flatten().to_numpy())[:-1]
            sums.append(np.add.reduceat(weights, starts, dtype=np.int64))
        request_sums = list_array(
            np.concatenate(sums), prefix_sums(sizes.value_lengths().to_numpy())
        )
        return shard_requests.select(["block", "places"]).append_column(
            "sums", request_sums
        )

    groups = salted_requests.groupBy("shard", "copy").cogroup(
        replicated_shards.groupBy("shard", "copy")
    )
    return groups.applyInArrow(
        sum_requested_weights, "block binary, places array<int>, sums array<long>"
    )


def _hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Apply a collision-free multiplicative hash with evenly distributed high bits."""
    return ngrams.view(np.uint64) * _HASH_MULTIPLIER


def _build_lookup_table(ngrams: np.ndarray, weights: np.ndarray) -> tuple:
    """Build a weight table sorted by hash, with a trailing sentinel and an offset per hash prefix."""
    hashes = np.append(_hash_ngrams(ngrams), ~np.uint64(0))
    order = np.argsort(hashes)
    shift = 64 - len(hashes).bit_length()
    bucket_offsets = prefix_sums(np.bincount((hashes >> shift).view(np.int64))).astype(
        np.int32
    )
    return hashes[order], np.append(weights, np.int32(0))[order], bucket_offsets, shift


def _look_up(table: tuple, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight of each n-gram (0 if missing) and a mask of the n-grams that were found."""
    hashes, weights, bucket_offsets, shift = table
    query_hashes = _hash_ngrams(ngrams)
    positions = bucket_offsets[(query_hashes >> shift).view(np.int64)].astype(np.int64)
    probed_hashes = hashes[positions]
    pending = np.flatnonzero(probed_hashes < query_hashes)
    while len(pending):
        positions[pending] += 1
        probed_hashes[pending] = hashes[positions[pending]]
        pending = pending[probed_hashes[pending] < query_hashes[pending]]
    found = probed_hashes == query_hashes
    return weights[positions] * found, found
