"""Aggregate expressions shared by the cache analyses."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def aggregate_per_setting(
    name: str, settings: Iterable[int], **measures: Callable[[int], Column]
) -> Column:
    """Build an array with one struct of measures per setting, to be exploded with ``inline``.

    This computes all settings in a single aggregation, without duplicating rows per setting.
    """
    return F.array(
        *[
            F.struct(
                F.lit(setting).cast("long").alias(name),
                *[measure(setting).alias(alias) for alias, measure in measures.items()],
            )
            for setting in settings
        ]
    )


def lru_hits(cache_size: Column | int) -> Column:
    """Count LRU cache hits: accesses whose ``irr`` is less than ``cache_size``."""
    return F.count_if(F.col("irr") < cache_size)


def count_first_accesses() -> Column:
    """Count accesses with a null ``irr``; there is one per distinct key."""
    return F.count_if(F.col("irr").isNull())
