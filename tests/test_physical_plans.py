"""Tests for the physical plan properties that determine query scalability."""

import re

import pytest
from pyspark.sql import functions as F

import reusetrace as rt
from reusetrace.operators.reuse import concat_pages
from reusetrace.plans.chunks import CHUNK
from reusetrace.queries.catalog import QUERIES
from tests.support import rows


def get_final_plan(df) -> str:
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("\n+- == Initial Plan ==")[0]


@pytest.fixture
def plan_of(spark, data_dir):
    return lambda name: get_final_plan(QUERIES[name](spark, str(data_dir / "sf0.001")))


@pytest.mark.parametrize(
    "name",
    [
        "trace_irr",
        "reuse_ranges",
        "largest_nested_range",
        "range_distinct_blocks",
        "approx_trace_irr",
        "page_size_sweep",
    ],
)
def test_trace_is_scanned_and_shuffled_once_without_joins(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"FileScan parquet \[t#", plan)) == 1
    assert "Join" not in plan and "SinglePartition" not in plan
    assert not re.search(
        rf"hashpartitioning\([^)]*{CHUNK}#", plan.replace("next_chunk", "")
    )


def test_access_lists_are_grouped_and_sorted_in_one_shuffle(spark):
    pages = spark.range(60).selectExpr(
        "string(id % 20) AS key", "id AS page", "array(id) AS times"
    )
    lists = concat_pages(pages, ordered=True)
    assert get_final_plan(lists).count("Exchange") == 1
    assert lists.collect() == sorted(
        (str(n), 3, f"{n} {n + 20} {n + 40} ") for n in range(20)
    )


def test_range_join_is_planned_as_equi_join(plan_of):
    plan = plan_of("range_block_counts")
    assert "Join" in plan and "NestedLoop" not in plan and "Cartesian" not in plan


@pytest.mark.parametrize(
    "name", ["slice_trace", "range_distinct_blocks", "requested_range_irr"]
)
def test_range_bounds_are_pushed_down_to_scan(plan_of, name):
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(t,", plan_of(name))


@pytest.mark.parametrize("operator", [rt.trace_irr, rt.reuse_ranges])
def test_hot_key_is_distributed_across_partitions(spark, operator):
    trace = spark.range(40_000).selectExpr(
        "id AS t", "if(id % 2 = 0, -1, id % 999) AS key"
    )
    hot_key_df = (
        operator(trace)
        .select("key", F.spark_partition_id().alias("task"))
        .filter("key = -1")
    )
    partition_sizes = [size for _, size in rows(hot_key_df.groupBy("task").count())]
    assert sum(partition_sizes) == 19_999 and max(partition_sizes) <= 20_000 / 4
