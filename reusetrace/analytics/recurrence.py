"""Find recurring working sets with an exact similarity join on each window's key set.

Uses prefix filtering (Chaudhuri et al., ICDE 2006): with keys in a global order, rarest first, two
similar sets must share a key within a short prefix of each. Only those candidate pairs are
compared. Hot keys sort last, so they generate few candidates except among sets that consist mostly
of hot keys.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reusetrace.operators.ranges import range_key_counts
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import broadcast_or_salted_join, salted_join

# Sets are compared in hash buckets of about this many keys to limit row size.
PIECE_KEYS = 1 << 12
_PARTNERS_PER_KEY = 256


def recurring_working_sets(
    windows: DataFrame, trace: DataFrame, min_similarity: float | Fraction = 0.7
) -> DataFrame:
    """Find pairs of ``(window_id, lo, hi)`` windows with similar key sets.

    Returns ``(earlier_id, later_id, n_shared, n_union, similarity)`` for every non-overlapping pair
    whose exact Jaccard similarity is at least ``min_similarity``. Empty windows are excluded.
    """
    threshold = Fraction(str(min_similarity))
    if not 0 < threshold <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")

    def meets_threshold(n_shared: Column, n_union: Column) -> Column:
        return (
            n_shared.cast("decimal(20)") * threshold.denominator
            >= n_union * threshold.numerator
        )

    window_keys = materialize(
        range_key_counts(windows.select("window_id", "lo", "hi"), trace)
    )
    windows_per_key = materialize(
        window_keys.groupBy("key").agg(F.count("*").alias("holders"))
    )
    by_frequency = Window.partitionBy("window_id").orderBy(
        F.desc("holders"), F.desc("key")
    )
    ranked = broadcast_or_salted_join(window_keys, windows_per_key, "key").withColumns(
        {
            "size": F.count("*").over(Window.partitionBy("window_id")),
            "left": F.count("*").over(
                by_frequency.rowsBetween(Window.unboundedPreceding, 0)
            ),
        }
    )
    # The overlap of two sets is bounded by the number of keys from their first shared key onward.
    in_prefix = meets_threshold(F.col("left"), F.col("size")) & (F.col("holders") > 1)
    window_struct = F.struct("window_id", "lo", "hi", "size", "left")
    prefixes = materialize(
        ranked.filter(in_prefix).select("key", window_struct.alias("a"))
    )
    prefix_matches = salted_join(
        prefixes, prefixes.toDF("key", "b"), "key", fan_out=_PARTNERS_PER_KEY
    )
    max_overlap = F.least("a.left", "b.left")
    size_sum = F.col("a.size") + F.col("b.size")
    candidates = materialize(
        prefix_matches.filter(
            (F.col("a.hi") < F.col("b.lo"))
            & meets_threshold(max_overlap, size_sum - max_overlap)
        )
        .select("a.window_id", "b.window_id", size_sum)
        .toDF("earlier_id", "later_id", "sizes")
        .distinct()
    )

    max_set_size = prefixes.agg(F.max("a.size")).first()[0] or 1
    bucket = F.pmod(F.hash("key"), math.ceil(max_set_size / PIECE_KEYS)).alias("piece")
    buckets = materialize(
        window_keys.groupBy("window_id", bucket).agg(F.array_agg("key").alias("keys"))
    )
    earlier_buckets = salted_join(
        candidates, buckets.toDF("earlier_id", "piece", "keys"), "earlier_id"
    )
    n_shared = F.sum(F.size(F.array_intersect("keys", "later_keys"))).alias("n_shared")
    return (
        earlier_buckets.join(
            buckets.toDF("later_id", "piece", "later_keys"), ["later_id", "piece"]
        )
        .groupBy(*candidates.columns)
        .agg(n_shared)
        .selectExpr("earlier_id", "later_id", "n_shared", "sizes - n_shared AS n_union")
        .filter(meets_threshold(F.col("n_shared"), F.col("n_union")))
        .withColumn("similarity", F.col("n_shared") / F.col("n_union"))
    )
