"""Tests for the distributed execution patterns, using inputs split into many chunks."""

import random
from collections import Counter
from itertools import accumulate, pairwise
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reusetrace.plans.chunks import CHUNK, Chunks, chunk_rows
from reusetrace.plans.graphs import connected_components, resolve_roots
from reusetrace.plans.margins import SliceHistogram
from reusetrace.plans.ordered import (
    find_runs,
    ordered_chunk_window,
    number_rows,
    renumber,
    with_adjacent,
    with_running_totals,
)
from reusetrace.plans.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    create_scratch_dir,
    scratch_scope,
)
from reusetrace.plans.sessions import rebind_to_session, clone_session
from reusetrace.plans.skew import Shards, explode_series, salted_join
from reusetrace.sources.files import exists
from tests.odd_tables import LONG_MAX, LONG_MIN
from tests.support import make_df, rows, settings, make_trace_df

pytestmark = pytest.mark.usefixtures("small_chunks")

DENSE_TIMES = list(range(-100, 200))
GAPPED_TIMES = [*range(150), *range(400, 550)]
CLUSTERED_TIMES = [LONG_MIN, *range(149), *range(10**12, 10**12 + 149), LONG_MAX]
parametrize_times = pytest.mark.parametrize(
    "times",
    [DENSE_TIMES, GAPPED_TIMES, CLUSTERED_TIMES],
    ids=["dense", "hollow", "clumped"],
)
KEYS = random.Random(0).choices([0, 0, 0, 1, 2, 3, 4, 5], k=299) + [9]


@parametrize_times
def test_chunk_size_is_bounded_for_any_time_distribution(spark, times):
    trace = make_trace_df(spark, KEYS, times)
    sizes = Chunks.of(trace).sizes(trace)
    assert sum(sizes) == 300 and max(sizes) <= 2 * 32


def test_number_rows_uses_global_order_across_partitions(spark):
    pairs = [(key, -i) for i, key in enumerate(KEYS)]
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        numbered, chunks = number_rows(
            make_df(spark, pairs, "a long, b long"), ["a", "b"]
        )
    assert rows(numbered) == [(*pair, t) for t, pair in enumerate(sorted(pairs))]
    assert (chunks.first, chunks.last, chunks.rows) == (0, 299, 300)


@parametrize_times
def test_renumber_closes_gaps(spark, times):
    numbered = renumber(make_trace_df(spark, KEYS, times))
    assert rows(numbered.rows, "t", "source_t") == list(enumerate(times))


@parametrize_times
def test_running_totals_overall_and_per_group(spark, times):
    trace = make_trace_df(spark, KEYS, times)
    chunks = Chunks.of(trace)
    overall = with_running_totals(trace, chunks, {"sum": F.col("key")})
    assert rows(overall, "t", "sum") == list(zip(times, accumulate(KEYS)))
    grouped = with_running_totals(trace, chunks, {"n": F.lit(1)}, by=["key"])
    expected = [
        (times[i], KEYS[: i + 1].count(key), KEYS.count(key))
        for i, key in enumerate(KEYS)
    ]
    assert rows(grouped, "t", "n", "n_overall") == expected


@parametrize_times
def test_adjacent_rows_are_found_across_chunks(spark, times):
    trace = make_trace_df(spark, KEYS, times)
    chunks = Chunks.of(trace)
    lagged = with_adjacent(trace, chunks, "prev", "key")
    assert rows(lagged, "t", "prev_key") == list(zip(times, [None, *KEYS]))
    times_per_key = [[t for t, key in zip(times, KEYS) if key == k] for k in set(KEYS)]
    expected = sorted(
        pair for key_times in times_per_key for pair in pairwise([*key_times, None])
    )
    assert (
        rows(with_adjacent(trace, chunks, "next", by=["key"]), "t", "next_t")
        == expected
    )


@parametrize_times
def test_runs_may_span_many_chunks(spark, times):
    keys = [
        5,
        5,
        *range(200),
        None,
        *range(200, 203),
        0,
        *range(89),
        88,
        LONG_MAX,
        LONG_MIN,
        0,
    ]
    trace = make_trace_df(spark, keys, times)
    runs = find_runs(trace, Chunks.of(trace), "key", step=1, min_length=3)
    expected = [(2, 200), (203, 3), (207, 89)]
    assert rows(runs, "start_t", "end_t", "length") == [
        (times[start], times[start + length - 1], length) for start, length in expected
    ]


@parametrize_times
def test_margins_span_multiple_chunks(spark, times):
    trace = make_trace_df(spark, KEYS, times)
    histogram = SliceHistogram(trace)
    offset_cols = {
        "back": F.lag("t", 70).over(ordered_chunk_window()),
        "on": F.lead("t").over(ordered_chunk_window()),
    }
    result = (
        histogram.with_margins(trace, before=70, after=1)
        .withColumns(offset_cols)
        .filter("NOT is_margin")
    )
    assert rows(result, "t", "back", "on") == list(
        zip(times, [None] * 70 + times, times[1:] + [None])
    )
    actual_times = [histogram.time_at(position) for position in (0, 150, 299, 300)]
    assert actual_times == [times[0], times[150], times[299], None]


def test_salted_join_distributes_hot_key_and_preserves_rows(spark):
    keys = [7, 7, None, 8] * 150 + list(range(100))
    lookup = make_df(spark, [(key, -key) for key in range(50)], "key long, value long")
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        joined = salted_join(make_trace_df(spark, keys), lookup, "key", "left")
        result = rows(joined.select("t", "key", "value", F.spark_partition_id()))
    expected = [
        (t, key, -key if key in range(50) else None) for t, key in enumerate(keys)
    ]
    assert [row[:3] for row in result] == expected
    assert (
        max(Counter(partition for _, key, _, partition in result if key == 7).values())
        < 150
    )


def test_shard_size_is_bounded_when_requests_skew_to_one_chunk(spark):
    chunks = Chunks.dense(spark, 300)
    requests = make_df(spark, [(5, i) for i in range(400)], "t long, request long")
    routed = Shards(requests, chunks, ["t"]).route(chunks.label(requests), "request")
    shard_sizes = Counter(rows(routed, CHUNK))
    assert shard_sizes.total() == 400 and max(shard_sizes.values()) <= 2 * 32


def test_explode_series_spans_multiple_strides(spark):
    bounds = make_df(spark, [(-3, 9000), (5, 5), (6, 5)], "a long, b long")
    series = explode_series(bounds, F.col("a"), F.col("b"), "n")
    assert rows(series, "a", "n") == [(-3, n) for n in range(-3, 9001)] + [(5, 5)]


def test_resolve_roots_follows_paths_across_chunks(spark):
    path = random.Random(1).sample(range(200), 200)
    parents = {
        **dict(zip(path, [None, *path])),
        **dict.fromkeys(range(200, 300), path[50]),
    }
    nodes = [(node, -node, parent) for node, parent in parents.items()]
    forest = make_df(spark, nodes, "node long, label long, parent long")
    depths = {
        **dict.fromkeys(range(200, 300), 51),
        **{node: i for i, node in enumerate(path)},
    }
    expected = [(node, -node, depths[node], path[0], -path[0]) for node in range(300)]
    assert rows(resolve_roots(forest, Chunks.dense(spark, 300))) == expected


def test_connected_components_on_long_paths_with_random_node_ids(spark):
    nodes = random.Random(2).sample(range(-500, 500), 260)
    paths = [nodes[:200], nodes[200:258] + nodes[200:201], nodes[258:]]
    edges = [sorted(edge) for path in paths for edge in pairwise(path)]
    result = rows(connected_components(make_df(spark, edges, "a long, b long")))
    components = {
        frozenset(node for node, label in result if label == component)
        for _, component in result
    }
    assert len(result) == 260 and components == set(map(frozenset, paths))


def test_scratch_scope_removes_only_its_own_directories(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        scoped_dir = create_scratch_dir(spark)
        assert exists(spark, scoped_dir)
    assert not exists(spark, scoped_dir) and outer_df.count() == 3


def make_stub_session(spark, master, conf):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf=conf, sparkContext=context, _jvm=spark._jvm, _jsc=spark._jsc
    )


def test_scratch_dir_uses_configured_checkpoint_dir(spark, tmp_path):
    cluster_session = make_stub_session(
        spark, "yarn", {CHECKPOINT_DIR_KEY: str(tmp_path)}
    )
    assert Path(create_scratch_dir(cluster_session)).parent == tmp_path


def test_scratch_dir_requires_checkpoint_dir_on_cluster(spark):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        create_scratch_dir(make_stub_session(spark, "yarn", {}))


def test_rebind_to_cloned_session_isolates_config_and_preserves_cache(
    spark, small_chunks
):
    cached_df = spark.range(10).cache()
    session = clone_session(spark, {"spark.sql.shuffle.partitions": 3})
    rebound_df = rebind_to_session(session, cached_df)
    assert rebound_df.sparkSession is session and rows(rebound_df) == rows(cached_df)
    assert (
        chunk_rows(session) == 32
        and spark.conf.get("spark.sql.shuffle.partitions") == "8"
    )
    assert cached_df.storageLevel.useMemory
    cached_df.unpersist()
