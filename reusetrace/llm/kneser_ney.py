"""An interpolated modified Kneser-Ney n-gram model (Chen and Goodman, 1999), stored as a table.

With ``c`` the count of an n-gram, ``D(c)`` its discount and ``h'`` a context without its first
token::

    P(w | h)   = (c(h w) - D(c(h w))) / c(h *) + backoff(h) * P(w | h')
    backoff(h) = the sum of D(c(h w)) over all w, divided by c(h *)

For lower orders, ``c`` is the continuation count: the number of distinct tokens that precede the
n-gram. Unigrams back off to the uniform distribution.

Tokens are subwords from a fixed tokenizer. As a result, no writing system has out-of-vocabulary
tokens, an n-gram packs losslessly into one integer, and the rows per context are bounded by the
vocabulary size, which avoids hot keys in every join here.

The model is stored in additive form. An n-gram's *weight* is the log of the factor by which its own
count raises its probability, plus its log backoff as the context of the next token. A text's log
probability is then the per-token and per-text constants plus the weights of its n-grams, of all
orders, found in the table. Weights are fixed-point integers, so sums are order-independent.
"""

import math
import warnings
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.llm.batches import text_slices
from reusetrace.llm.columns import clean_text_column
from reusetrace.llm.frames import with_low_disk_session, materialize_in_small_batches
from reusetrace.llm.tokens import Encoder, RankEncoder, read_tokenizer, vocabulary_size
from reusetrace.plans.scratch import materialize
from reusetrace.plans.sessions import rebind_to_session

UNITS_PER_NAT = 1 << 22

# Discounts for counts of 1, 2 and 3+, used when the corpus is too small to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


@dataclass(frozen=True)
class NgramCode:
    """Packs an n-gram into one integer as nonzero token IDs, with the last in the lowest bits."""

    tokenizer: str
    vocabulary: int
    order: int

    @property
    def start(self) -> int:
        return self.vocabulary + 2

    @property
    def bits(self) -> int:
        return self.start.bit_length()

    def mask(self, length: int) -> int:
        """Return the bitmask that selects the last ``length`` tokens."""
        return -1 if length == self.order else (1 << self.bits * length) - 1

    def shared_encoder(self, spark: SparkSession) -> Broadcast:
        """Broadcast an encoder so each worker reuses it and its word cache throughout a stage."""
        return spark.sparkContext.broadcast(RankEncoder(self.tokenizer))

    def ngrams(
        self, encoder: Encoder, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest-order n-gram at each token and each end of text, as a ragged array."""
        ids, offsets = encoder.encode(texts)
        tokens = np.insert(ids, offsets[1:], self.vocabulary).astype(np.int64) + 1
        offsets = offsets + np.arange(len(offsets))
        ngrams = tokens.copy()
        for lag in range(1, self.order):
            tokens = np.roll(tokens, 1)
            tokens[offsets[:-1]] = self.start
            ngrams |= tokens << self.bits * lag
        return ngrams, offsets


@dataclass(frozen=True)
class NgramModel:
    """The ``(ngram, seen, weight)`` table and the constant per-token and per-text weights.

    ``fallback_orders`` lists the orders that use fallback discounts instead of estimated ones.
    """

    code: NgramCode
    weights: DataFrame
    per_token: int
    per_text: int
    fallback_orders: tuple[int, ...]


def train_ngram_model(
    trusted: DataFrame,
    *,
    order: int = 3,
    tokenizer_path: str | None = None,
    fallback_discounts: tuple[float, float, float] | None = FALLBACK_DISCOUNTS,
) -> NgramModel:
    """Train the model on all n-grams in the ``text`` column, without pruning.

    Null and empty texts are skipped, and texts are not deduplicated. If there is no text, the model
    is the uniform distribution.

    Args:
        fallback_discounts: Used, with a warning, for any order with too little data to estimate
            positive discounts. If None, a ``ValueError`` is raised instead.
    """
    tokenizer = read_tokenizer(tokenizer_path)
    code = NgramCode(tokenizer, vocabulary_size(tokenizer), order)
    if not 1 <= order <= 64 // code.bits:
        raise ValueError(
            f"with this vocabulary the order must be from 1 to {64 // code.bits}"
        )

    counts = [
        materialize_in_small_batches(
            _count_ngrams(with_low_disk_session(trusted), code)
        )
    ]
    for length in range(order - 1, 0, -1):
        by_suffix = counts[0].groupBy(
            F.col("ngram").bitwiseAND(code.mask(length)).alias("ngram")
        )
        continuation_aggs = F.count("*").alias("count"), F.sum("seen").alias("seen")
        counts.insert(0, materialize(by_suffix.agg(*continuation_aggs)))
    estimates = [_estimate_discounts(order_df) for order_df in counts]
    fallback_orders = tuple(
        length for length, estimate in enumerate(estimates, 1) if estimate is None
    )
    if fallback_orders:
        message = f"too little trusted text to estimate the discounts of orders {fallback_orders}"
        if fallback_discounts is None:
            raise ValueError(message)
        warnings.warn(f"{message}; using {fallback_discounts}", stacklevel=2)
    discounts = [estimate or fallback_discounts for estimate in estimates]
    contexts = [
        materialize(_aggregate_contexts(*pair, code)) for pair in zip(counts, discounts)
    ]

    tables = []
    for context_len in range(order):
        context = F.shiftrightunsigned("ngram", code.bits)
        order_df = (
            counts[context_len]
            .withColumn("context", context)
            .join(contexts[context_len], "context")
        )
        if tables:
            lower_order_df = tables[-1].selectExpr(
                "ngram AS suffix", "probability AS shorter"
            )
            suffix = F.col("ngram").bitwiseAND(code.mask(context_len))
            order_df = order_df.withColumn("suffix", suffix).join(
                lower_order_df, "suffix"
            )
        else:
            order_df = order_df.withColumn("shorter", F.lit(1 / (code.vocabulary + 1)))
        next_contexts = contexts[context_len + 1] if context_len + 1 < order else None
        tables.append(
            materialize(
                _compute_order_weights(order_df, discounts[context_len], next_contexts)
            )
        )

    # The empty context applies to every token; contexts of only start tokens apply once per text.
    start_keys = [
        sum(code.start << code.bits * lag for lag in range(n)) for n in range(order)
    ]
    start_rows = [
        table.filter(F.col("context") == key).first()
        for table, key in zip(contexts, start_keys)
    ]
    log_backoffs = [math.log(row["backoff"]) if row else 0.0 for row in start_rows]
    weights = reduce(
        DataFrame.union, [table.select("ngram", "seen", "weight") for table in tables]
    )
    return NgramModel(
        code,
        rebind_to_session(trusted.sparkSession, weights),
        per_token=round(
            (log_backoffs[0] - math.log(code.vocabulary + 1)) * UNITS_PER_NAT
        ),
        per_text=round(sum(log_backoffs[1:]) * UNITS_PER_NAT),
        fallback_orders=fallback_orders,
    )


def _count_ngrams(trusted: DataFrame, code: NgramCode) -> DataFrame:
    encoder = code.shared_encoder(trusted.sparkSession)

    def count_partition_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                ngrams, _ = code.ngrams(encoder.value, batch["text"][row_slice])
                unique_ngrams, counts = np.unique(ngrams, return_counts=True)
                yield pa.record_batch({"ngram": unique_ngrams, "count": counts})

    texts = trusted.filter(F.col("text") != "").select(
        clean_text_column().alias("text")
    )
    counts = texts.mapInArrow(count_partition_ngrams, "ngram long, count long").groupBy(
        "ngram"
    )
    return counts.agg(F.sum("count").alias("count")).withColumn("seen", F.col("count"))


def _estimate_discounts(counts: DataFrame) -> tuple[float, ...] | None:
    """Estimate one order's discounts (D1, D2, D3+) from counts of counts; None if not estimable."""
    n = dict(counts.filter("count <= 4").groupBy("count").agg(F.count("*")).collect())
    if len(n) < 4:
        return None
    ratio = n[1] / (n[1] + 2 * n[2])
    estimates = tuple(c - (c + 1) * ratio * n[c + 1] / n[c] for c in (1, 2, 3))
    return estimates if min(estimates) > 0 else None


def _discount_class() -> Column:
    return F.least("count", F.lit(3)).cast("int") - 1


def _aggregate_contexts(
    counts: DataFrame, discounts: tuple[float, ...], code: NgramCode
) -> DataFrame:
    """Aggregate the n-gram counts of one order into ``(context, total, backoff)`` rows."""
    discount_mass = sum(
        d * F.count_if(_discount_class() == i) for i, d in enumerate(discounts)
    )
    return counts.groupBy(
        F.shiftrightunsigned("ngram", code.bits).alias("context")
    ).agg(
        F.sum("count").alias("total"), (discount_mass / F.sum("count")).alias("backoff")
    )


def _compute_order_weights(
    order_df: DataFrame, discounts: tuple[float, ...], next_contexts: DataFrame | None
) -> DataFrame:
    """Compute the weights of one order, plus its probabilities if a higher order needs them."""
    discounted_prob = (
        F.col("count") - F.lit(list(discounts))[_discount_class()]
    ) / F.col("total")
    backoff_prob = F.col("backoff") * F.col("shorter")
    weight = F.log1p(discounted_prob / backoff_prob)
    output_cols = ["ngram", "seen"]
    if next_contexts is not None:
        next_backoffs = next_contexts.selectExpr(
            "context AS ngram", "ln(backoff) AS onward"
        )
        order_df = order_df.join(next_backoffs, "ngram", "left")
        weight += F.coalesce("onward", F.lit(0.0))
        output_cols.append((discounted_prob + backoff_prob).alias("probability"))
    return order_df.select(
        *output_cols, F.rint(weight * UNITS_PER_NAT).cast("int").alias("weight")
    )
