"""Classify and cluster trace windows by workload type."""

import warnings

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reusetrace.functions.numeric import floor_div
from reusetrace.operators.irr import reuse_distances
from reusetrace.operators.ranges import range_key_counts
from reusetrace.plans.chunks import repartition_by_row_count
from reusetrace.plans.scratch import materialize

# Keys that differ only in this many low-order bits belong to the same extent.
_EXTENT_BITS = 4


def extract_window_features(windows: DataFrame, trace: DataFrame) -> DataFrame:
    """Return ``(window_id, n_accesses, features)`` per non-empty window. Keys must be integers.

    Features use only accesses within the window and capture key repetition, spatial locality and
    position in the address space.
    """
    n = F.col("n_accesses")
    log_address = F.log1p(F.abs(F.col("key").cast("double")))
    sums = {
        "n_accesses": n,
        "n_keys": F.lit(1),
        "n_singles": (n == 1).cast("long"),
        "address": log_address,
        "address_squared": log_address * log_address,
    }
    counts = materialize(
        range_key_counts(windows.select("window_id", "lo", "hi"), trace)
    )
    with_extent = counts.withColumn("extent", F.shiftright("key", _EXTENT_BITS))
    extents = (
        repartition_by_row_count(with_extent, counts.count(), "window_id", "extent")
        .groupBy("window_id", "extent")
        .agg(
            F.max(n).alias("n_top"),
            *[F.sum(expr).alias(name) for name, expr in sums.items()],
        )
    )
    totals = extents.groupBy("window_id").agg(
        F.count("*").alias("n_extents"),
        F.max("n_top").alias("n_top"),
        *[F.sum(name).alias(name) for name in sums],
    )
    features = (
        "n_keys / n_accesses",
        "n_singles / n_keys",
        "n_top / n_accesses",
        "n_extents / n_keys",
        "address / n_keys",
        "address_squared / n_keys - pow(address / n_keys, 2)",
    )
    rounded = F.array(*[F.round(F.expr(feature), 6) for feature in features])
    return totals.select(
        "window_id", "n_accesses", array_to_vector(rounded).alias("features")
    )


def classify_windows(windows: DataFrame, trace: DataFrame) -> DataFrame:
    """Return ``(window_id, n_accesses, held_out, predicted_label)`` per non-empty window.

    Trains a random forest on the windows that have a ``pattern_label`` and are not ``held_out``.
    """
    training_label = F.when(~F.col("held_out"), F.col("pattern_label")).alias("pattern")
    window_labels = windows.select("window_id", "held_out", training_label)
    features = materialize(
        extract_window_features(windows, trace).join(window_labels, "window_id")
    )
    training = features.filter(F.col("pattern").isNotNull())
    if training.isEmpty():
        predictions = features.withColumn("predicted_label", F.col("pattern"))
    else:
        forest = RandomForestClassifier(numTrees=25, maxDepth=6, seed=0)
        pipeline = Pipeline(
            stages=[StringIndexer(inputCol="pattern", outputCol="label"), forest]
        )
        # Fix the partitioning and sort order to make bootstrap sampling reproducible.
        n_partitions = windows.sparkSession.sparkContext.defaultParallelism
        examples = training.repartition(n_partitions, "window_id").sortWithinPartitions(
            "window_id"
        )
        indexer, model = pipeline.fit(examples).stages
        label_decoder = IndexToString(
            inputCol="prediction",
            outputCol="predicted_label",
            labels=indexer.labelsArray[0],
        )
        predictions = label_decoder.transform(model.transform(features))
    return predictions.select("window_id", "n_accesses", "held_out", "predicted_label")


def cluster_windows(
    trace: DataFrame,
    window: int,
    kinds: int,
    *,
    attempts: int = 5,
    max_iterations: int = 100,
) -> DataFrame:
    """Return irr shares and a k-means ``cluster_id`` per tumbling window of ``window`` time units.

    A fit that leaves a cluster empty or does not converge is retried with another seed. If all
    ``attempts`` fail, the last model is used and a ``RuntimeWarning`` is emitted.
    """
    irr = F.col("irr")
    buckets = {
        "cold_share": irr.isNull(),
        "near_share": irr < 16,
        "mid_share": irr.between(16, 255),
        "far_share": irr > 255,
    }
    shares = [
        (F.count_if(cond) / F.count("*")).alias(name) for name, cond in buckets.items()
    ]
    window_no = floor_div(F.col("t"), window).alias("window_no")
    distributions = materialize(reuse_distances(trace).groupBy(window_no).agg(*shares))
    n_clusters = len(distributions.select(*buckets).distinct().take(kinds))
    if n_clusters < 2:
        return distributions.withColumn("cluster_id", F.lit(0).cast("long"))

    features = distributions.withColumn("features", array_to_vector(F.array(*buckets)))
    for seed in range(attempts):
        kmeans = KMeans(
            k=n_clusters, seed=seed, initSteps=2 + seed, maxIter=max_iterations
        )
        model = kmeans.fit(features)
        n_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        if n_non_empty == n_clusters and model.summary.numIter < max_iterations:
            break
    else:
        warnings.warn(f"no stable clusters in {attempts} attempts", RuntimeWarning, 2)
    cluster_id = F.col("prediction").cast("long").alias("cluster_id")
    return model.transform(features).select(*distributions.columns, cluster_id)
