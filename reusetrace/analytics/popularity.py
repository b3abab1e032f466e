"""Key popularity and access skew in a trace."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reusetrace.plans.skew import explode_series


def key_counts(trace: DataFrame) -> DataFrame:
    """Return the access count per key as ``(key, n_accesses)``."""
    return trace.groupBy("key").agg(F.count("*").alias("n_accesses"))


def hot_keys(trace: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` most accessed keys with their individual and cumulative access shares."""
    order = F.desc("n_accesses"), F.asc("key")
    total = trace.agg(F.count("*")).scalar()
    return (
        key_counts(trace)
        .orderBy(*order)
        .limit(top)
        .select(
            F.row_number().over(Window.orderBy(*order)).cast("long").alias("hot_rank"),
            "key",
            "n_accesses",
            (F.col("n_accesses") / total).alias("access_share"),
            (F.sum("n_accesses").over(Window.orderBy(*order)) / total).alias(
                "cum_share"
            ),
        )
    )


def _count_keys_by_frequency(trace: DataFrame) -> DataFrame:
    """Return ``(frequency, n_keys)``, with fewer than ``sqrt(2 n)`` rows for ``n`` accesses."""
    frequency = F.col("n_accesses").alias("frequency")
    return key_counts(trace).groupBy(frequency).agg(F.count("*").alias("n_keys"))


def frequency_spectrum(trace: DataFrame) -> DataFrame:
    """Return the key count, key share and access share for each access frequency."""
    numerators = {
        "key_share": F.col("n_keys"),
        "access_share": F.col("frequency") * F.col("n_keys"),
    }
    return _count_keys_by_frequency(trace).withColumns(
        {
            name: expr / F.sum(expr).over(Window.partitionBy())
            for name, expr in numerators.items()
        }
    )


def power_law_fit(trace: DataFrame) -> DataFrame:
    """Fit ``ln(accesses) = intercept - exponent * ln(rank)`` by least squares, one point per key.

    Keys with the same frequency have consecutive ranks, so the points can be generated without
    sorting the keys.
    """
    last_rank = F.sum("n_keys").over(Window.orderBy(F.desc("frequency")))
    rank_ranges = _count_keys_by_frequency(trace).withColumn("last", last_rank)
    points = explode_series(
        rank_ranges, F.col("last") - F.col("n_keys") + 1, F.col("last"), "rank"
    )
    y, x = F.log("frequency"), F.log("rank")
    has_variance = F.min("frequency") < F.max("frequency")
    return points.agg(
        F.count("*").alias("n_keys"),
        F.when(has_variance, -F.regr_slope(y, x)).alias("exponent"),
        F.when(has_variance, F.regr_intercept(y, x)).alias("intercept"),
        F.when(has_variance, F.regr_r2(y, x)).alias("r_squared"),
    )
