"""Train a reuse model on the start of a trace and predict reuse for the remaining accesses.

Each access has a few low-cardinality categorical features that depend only on that access and
earlier ones. The training split, whatever its size, is aggregated to one count per combination of
features and label, and a logistic regression is fitted to these weighted rows. Each distinct
feature combination is scored once. A ``RuntimeWarning`` is emitted if the fit does not converge
within ``max_iterations``.
"""

import warnings
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.arrays import to_int64_array, prefix_sums
from reusetrace.functions.numeric import long_array
from reusetrace.operators.irr import reuse_distances
from reusetrace.plans.margins import SliceHistogram
from reusetrace.plans.ordered import with_lags
from reusetrace.plans.scratch import materialize

# Feature cardinalities (at most 65, 33, 33, 4 and 4) bound the training and broadcast table sizes.
FEATURES = ["irr_scale", "earlier_irr_scale", "pace", "sequential_share", "near_share"]

# Lookback lengths: trace accesses for the rolling shares, and accesses to the same key for pace.
_CONTEXT_ACCESSES = 16
_PACE_VISITS = 4
_NEAR_IRR = 256
_PRIOR_ROWS = 10
_FIT_PARTITIONS = 4
_FIT_TOLERANCE = 1e-3


def admission_scores(
    trace: DataFrame,
    cache_size: int,
    train_percent: int = 70,
    max_iterations: int = 200,
) -> DataFrame:
    """Return ``(t, key, reused_soon, score)`` for accesses after the training split.

    ``score`` is the predicted probability that the key is reused with an irr below ``cache_size``.
    """
    accesses, split_t = _build_access_features(trace, train_percent)
    reused_soon = F.coalesce(F.col("next_irr") < cache_size, F.lit(False))
    is_positive = reused_soon & (F.col("next_t") < split_t)
    training = accesses.filter(F.col("t") < split_t).withColumn(
        "label", is_positive.cast("long")
    )

    def reuse_probability_expr(labels: Column, probabilities: Column) -> Column:
        return F.coalesce(F.map_from_arrays(labels, probabilities)[1], F.lit(0.0))

    scored = _predict(
        training,
        accesses.filter(F.col("t") >= split_t),
        reuse_probability_expr,
        max_iterations,
    )
    return scored.select(
        "t", "key", reused_soon.alias("reused_soon"), F.col("prediction").alias("score")
    )


def next_irr_predictions(
    trace: DataFrame, train_percent: int = 70, max_iterations: int = 200
) -> DataFrame:
    """Return ``(lo, key, irr, predicted_irr)`` for reuses that start after the training split.

    The next irr is often bimodal, so a mean would fall between the modes. The model instead
    predicts a distribution over half-octave irr buckets and reports its median.
    """
    accesses, split_t = _build_access_features(trace, train_percent)
    irr_bucket = F.round(2 * F.log2(F.col("next_irr") + 1)).cast("long")
    training = accesses.filter(F.col("next_t") < split_t).withColumn(
        "label", irr_bucket
    )

    def median_irr_expr(labels: Column, probabilities: Column) -> Column:
        def accumulate(acc: Column, probability: Column) -> Column:
            cdf, n_below_median = acc[0] + probability, acc[1]
            return F.array(cdf, n_below_median + (cdf < 0.5).cast("double"))

        median_index = F.aggregate(probabilities, F.lit([0.0, 0.0]), accumulate)[
            1
        ].cast("int")
        return F.pow(2.0, labels[median_index] / 2) - 1

    holdout = accesses.filter((F.col("t") >= split_t) & F.col("next_t").isNotNull())
    return _predict(training, holdout, median_irr_expr, max_iterations).selectExpr(
        "t AS lo", "key", "next_irr AS irr", "prediction AS predicted_irr"
    )


def _build_access_features(
    trace: DataFrame, train_percent: int
) -> tuple[DataFrame, int | None]:
    """Return the accesses with their features and next reuse, and the training cutoff ``t``."""
    slices = SliceHistogram(trace)
    chunks = slices.chunks
    # Replicate each access to the chunk of its key's previous access for the next-reuse lookup.
    crosses_chunks = F.col("prev_t").isNotNull() & (
        chunks.index("prev_t") != chunks.index("t")
    )
    routing_times = F.when(crosses_chunks, F.array("t", "prev_t")).otherwise(
        F.array("t")
    )
    distances = materialize(reuse_distances(trace.select("t", "key"), chunks))
    lag_specs = {"earlier_irr": ("irr", 1), "paced_t": ("t", _PACE_VISITS)}
    pace = F.try_subtract("t", "paced_t").alias("pace")
    accesses = with_lags(distances, chunks, lag_specs, by=["key"]).select(
        F.explode(routing_times).alias("t"),
        F.col("t").alias("own_t"),
        *["key", "prev_t", "irr", "earlier_irr", pace],
    )
    feature_fields = ", ".join(f"{name} int" for name in FEATURES)
    schema = f"t long, key long, next_t long, next_irr long, {feature_fields}"
    features = chunks.apply(
        slices.with_margins(accesses, before=_CONTEXT_ACCESSES),
        _extract_chunk_features,
        schema,
    )
    return materialize(features), slices.time_at(train_percent * chunks.rows // 100)


def _extract_chunk_features(rows: pa.Table) -> pa.Table:
    """Compute features for a chunk's accesses, dropping replicated and margin rows.

    Distances are bucketed on a log scale; null distances map to -1.
    """
    accesses = rows.filter(pc.equal(rows["t"], rows["own_t"])).sort_by("t")
    next_idx = pc.index_in(accesses["t"], rows["prev_t"])
    key = to_int64_array(accesses, "key")
    irr = accesses["irr"].fill_null(-1).to_numpy()
    indices = np.arange(len(key))

    def bucketize_log2(column: str) -> np.ndarray:
        return np.frexp(accesses[column].fill_null(-1).to_numpy() + 1.0)[1] - 1

    def bucketize_rolling_share(flags: np.ndarray) -> np.ndarray:
        totals = prefix_sums(flags)
        count = totals[1:] - totals[np.maximum(indices + 1 - _CONTEXT_ACCESSES, 0)]
        return np.rint(3 * count / _CONTEXT_ACCESSES).astype(np.int32)

    features = {
        "irr_scale": bucketize_log2("irr"),
        "earlier_irr_scale": bucketize_log2("earlier_irr") // 2,
        "pace": bucketize_log2("pace") // 2,
        "sequential_share": bucketize_rolling_share(
            np.abs(np.diff(key, prepend=key[:1])) == 1
        ),
        "near_share": bucketize_rolling_share((irr >= 0) & (irr < _NEAR_IRR)),
    }
    next_reuse = {
        "next_t": rows["own_t"].take(next_idx),
        "next_irr": rows["irr"].take(next_idx),
    }
    feature_table = pa.table({"t": accesses["t"], "key": key, **next_reuse, **features})
    return feature_table.filter(~accesses["is_margin"].to_numpy())


def _predict(
    training: DataFrame,
    accesses: DataFrame,
    summarize: Callable[[Column, Column], Column],
    max_iterations: int,
) -> DataFrame:
    """Fit a model on ``training`` and add a ``prediction`` column to ``accesses``.

    ``summarize`` derives the prediction from the sorted training labels and their probabilities.
    """
    counts = materialize(training.groupBy(*FEATURES, "label").count())
    label_counts = dict(counts.groupBy("label").agg(F.sum("count")).collect())
    labels = long_array(sorted(label_counts) or [0])
    if len(label_counts) < 2:
        return accesses.withColumn("prediction", summarize(labels, F.array(F.lit(1.0))))

    hasher = FeatureHasher(
        numFeatures=1024,
        inputCols=FEATURES,
        categoricalCols=FEATURES,
        outputCol="features",
    )
    # Fix the partitioning and sort order to make training deterministic.
    examples = counts.repartition(_FIT_PARTITIONS, *FEATURES).sortWithinPartitions(
        *counts.columns
    )
    examples = examples.withColumn(
        "label", F.array_position(labels, F.col("label")) - 1
    )
    model = LogisticRegression(
        weightCol="count",
        regParam=_PRIOR_ROWS / sum(label_counts.values()),
        standardization=False,
        maxIter=max_iterations,
        tol=_FIT_TOLERANCE,
    ).fit(hasher.transform(examples))
    if model.summary.totalIterations >= max_iterations:
        warnings.warn(
            f"no convergence in {max_iterations} iterations", RuntimeWarning, 3
        )
    predictions = (
        model.transform(hasher.transform(accesses.select(*FEATURES).distinct()))
        .select(*FEATURES, vector_to_array("probability").alias("chances"))
        .select(*FEATURES, summarize(labels, F.col("chances")).alias("prediction"))
    )
    return accesses.join(F.broadcast(predictions), FEATURES)
