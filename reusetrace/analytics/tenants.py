"""Capacity planning for tenants ``(tenant_id, tenant_name, quota_entries)`` that share a cache."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from reusetrace.functions.aggregates import lru_hits
from reusetrace.functions.numeric import div
from reusetrace.operators.irr import reuse_distances
from reusetrace.operators.log import (
    LOG_ORDER,
    extract_accesses,
    build_tenant_traces,
    filter_known_tenants,
)
from reusetrace.plans.ordered import with_running_totals
from reusetrace.plans.skew import salted_join


def shared_vs_private(log: DataFrame, tenants: DataFrame) -> DataFrame:
    """For each tenant with a quota, compare hits in a private cache and in a pool of all quotas."""
    tenants_with_quota = tenants.filter("quota_entries > 0")
    quotas = tenants_with_quota.select("tenant_id", "quota_entries")
    pool_size = quotas.agg(F.sum(F.col("quota_entries").cast("double"))).scalar()
    requests = log.select(*LOG_ORDER, "entry_key", "tenant_id")
    accesses = extract_accesses(
        salted_join(requests, quotas, "tenant_id"), *quotas.columns
    )
    # Model the shared pool as an extra trace with a null tenant_id to compute both in one pass.
    replicated = accesses.withColumn("member", F.col("tenant_id")).withColumn(
        "tenant_id", F.explode(F.array("member", F.lit(None)))
    )
    rows, chunks = build_tenant_traces(replicated)
    private_size = F.when(F.col("tenant_id").isNotNull(), F.col("quota_entries")).alias(
        "private"
    )
    hits = (
        reuse_distances(rows.select("t", "key", "member", private_size), chunks)
        .withColumn("shared", F.when(F.col("private").isNull(), pool_size))
        .groupBy(F.col("member").alias("tenant_id"))
        .agg(
            F.count("private").alias("n_accesses"),
            lru_hits(F.col("private")).alias("private_hits"),
            lru_hits(F.col("shared")).alias("shared_hits"),
        )
    )
    return tenants_with_quota.join(hits, "tenant_id", "left").fillna(
        0, hits.columns[1:]
    )


def budget_split(
    log: DataFrame, tenants: DataFrame, budget: int, step: int
) -> DataFrame:
    """Allocate ``budget`` across tenants in multiples of ``step`` to maximize total hits.

    Returns ``(tenant_id, n_entries, hits)``. Hit curves are not concave, so this is a knapsack
    problem and a greedy algorithm can miss the optimum. With ``k`` steps, at most ``k`` tenants
    receive an allocation, so only the top ``k`` tenants per size are candidates. At most ``k * k``
    rows are collected to the driver, regardless of the tenant count. Ties are broken by allocating
    less to tenants with smaller ids.
    """
    n_steps = budget // step
    rows, chunks = build_tenant_traces(
        extract_accesses(filter_known_tenants(log), "tenant_id")
    )
    rank_window = Window.partitionBy("size").orderBy(
        F.desc("hits"), F.desc("tenant_id")
    )
    candidates = (
        reuse_distances(rows.select("t", "key", "tenant_id"), chunks)
        .filter(F.col("irr") < n_steps * step)
        .groupBy("tenant_id", (div(F.col("irr"), step) + 1).alias("size"))
        .count()
        .join(tenants, "tenant_id", "semi")
        .withColumn(
            "hits", F.sum("count").over(Window.partitionBy("tenant_id").orderBy("size"))
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= n_steps)
    )
    selected = _solve_knapsack(candidates.collect(), n_steps)
    allocation_table = pa.table(
        {
            "tenant_id": pa.array([row.tenant_id for row in selected], pa.int64()),
            "n_entries": pa.array([row.size * step for row in selected], pa.int64()),
            "hits": pa.array([row.hits for row in selected], pa.int64()),
        }
    )
    allocations = log.sparkSession.createDataFrame(allocation_table)
    return tenants.select("tenant_id").join(allocations, "tenant_id", "left").fillna(0)


def _solve_knapsack(candidates: list[Row], capacity: int) -> tuple[Row, ...]:
    """Select the ``(tenant_id, size, hits)`` candidates that maximize hits within ``capacity``.

    At most one candidate is selected per tenant (multiple-choice knapsack).
    """
    by_tenant = defaultdict(list)
    for candidate in sorted(candidates, key=lambda row: row.size):
        by_tenant[candidate.tenant_id].append(candidate)
    best = [(0, ())] * (capacity + 1)
    for tenant_id in sorted(by_tenant, reverse=True):
        prev_best = list(best)
        for candidate in by_tenant[tenant_id]:
            for budget in range(candidate.size, capacity + 1):
                hits, selected = prev_best[budget - candidate.size]
                if hits + candidate.hits > best[budget][0]:
                    best[budget] = hits + candidate.hits, (candidate, *selected)
    return best[capacity][1]


def daily_irr_drift(log: DataFrame) -> DataFrame:
    """Return day-over-day irr drift as ``(tenant_id, access_day, n_reuses, drift)``.

    ``drift`` is the Kolmogorov-Smirnov distance between a tenant's irr distributions on
    ``access_day`` and the previous day.
    """
    rows, chunks = build_tenant_traces(
        extract_accesses(filter_known_tenants(log), "tenant_id")
    )
    day = F.col("accessed_at").cast("date").alias("day")
    # Count each reuse twice: for its own day and as the baseline for the next day.
    counts = (
        reuse_distances(rows.select("t", "key", "tenant_id", day), chunks)
        .filter(F.col("irr").isNotNull())
        .withColumn("age", F.explode(F.array(F.lit(0), F.lit(1))))
        .groupBy("tenant_id", F.date_add("day", "age").alias("access_day"), "irr")
        .agg(F.count_if(F.col("age") == 0).alias("n"), F.sum("age").alias("n_before"))
    )
    group_cols = ["tenant_id", "access_day"]
    totals = {"today": F.col("n"), "before": F.col("n_before")}

    def cdf_expr(name: str) -> Column:
        return F.try_divide(name, f"{name}_overall")

    drift = F.max(F.abs(cdf_expr("today") - cdf_expr("before")))
    return (
        with_running_totals(counts, chunks, totals, time="irr", by=group_cols)
        .groupBy(*group_cols)
        .agg(F.sum("n").alias("n_reuses"), drift.alias("drift"))
        .filter("n_reuses > 0")
    )
