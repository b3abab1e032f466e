"""Machine learning queries on the block trace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.analytics import phases, prediction, window_kinds
from reusetrace.queries.blocks import rename_key_columns
from reusetrace.sources.tables import read_block_trace, read_table


def learn_cache_admission(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each access in the last 30% of the trace for admission to a 256-block cache.

    The score is the predicted probability that caching the block leads to a hit.
    """
    trace = read_block_trace(spark, sf_dir)
    return rename_key_columns(prediction.admission_scores(trace, cache_size=256))


def predict_next_irr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the block's next IRR for each access in the last 30% of the trace."""
    return rename_key_columns(
        prediction.next_irr_predictions(read_block_trace(spark, sf_dir))
    )


def classify_window_pattern(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each marked window's access pattern, holding out every fifth ID from training."""
    windows = read_table(spark, sf_dir, "trace_windows")
    windows_with_holdout = windows.withColumn("held_out", F.col("window_id") % 5 == 0)
    return window_kinds.classify_windows(
        windows_with_holdout, read_block_trace(spark, sf_dir)
    )


def cluster_trace_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group windows of 500 time steps into four clusters by IRR distribution."""
    return window_kinds.cluster_windows(
        read_block_trace(spark, sf_dir), window=500, kinds=4
    )


def detect_trace_phases(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment the full trace into phases of stable access behaviour."""
    return phases.detect_phases(read_block_trace(spark, sf_dir))
