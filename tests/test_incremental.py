"""Tests for incremental tables under repeated, overlapping and interrupted runs."""

import random

import pytest

from reusetrace.jobs.incremental import AccessIndex, IrrTable
from reusetrace.sources import batch_tables
from reusetrace.sources.batch_tables import BatchTable, UpsertTable
from tests.support import (
    make_df,
    reference_irr,
    rows,
    count_shuffled_rows,
    snapshot_mtimes,
    make_trace_df,
)


def test_batch_append_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    assert rows(table.read()) == []
    table.append(0, spark.range(1))
    table.append(0, spark.range(5))
    table.append(1, spark.range(10, 12))
    (tmp_path / "batch=1/since=1/attempt=0/_SUCCESS").unlink()
    assert rows(table.read()) == [(0, 0)] and table.next_batch() == 1
    table.append(1, spark.range(10, 11))
    assert rows(table.read()) == [(0, 0), (10, 1)]


def test_upserts_across_compactions_and_skipped_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(batch_tables, "MERGE_AT", 3)
    table = UpsertTable(spark, str(tmp_path), "k bigint, v bigint", ["k"])
    expected = {}
    for batch_id in (0, 1, 4, 5, 6, 7, 8, 13):
        changes = {batch_id: batch_id, 99: batch_id, batch_id % 2: None}
        table.upsert(make_df(spark, changes.items(), "k long, v long"), batch_id)
        assert dict(rows(table.current(before=batch_id))) == expected
        expected |= changes
        assert rows(table.current()) == sorted(expected.items())
    assert [(c.since, c.batch) for c in table.live_commits()] == [
        (13, 13),
        (6, 8),
        (0, 5),
    ]


def test_irr_table_is_unaffected_by_batch_boundaries_replays_and_restarts(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(batch_tables, "MERGE_AT", 2)
    keys = random.Random(0).choices([0, 0, 0, *range(40)], k=300)
    trace = make_trace_df(spark, keys)
    table = IrrTable(spark, str(tmp_path))
    table.append(trace.filter("t < 100"))
    initial_mtimes = snapshot_mtimes(tmp_path)
    table.append(trace.filter("t < 100"))
    table.append(trace.filter("false"))
    assert snapshot_mtimes(tmp_path) == initial_mtimes

    table.append(trace.filter("t BETWEEN 100 AND 250"))
    (tmp_path / "batch=1/since=1/attempt=0/_SUCCESS").unlink()
    assert table.read().count() == 100
    table.append(trace.filter("t = 100"))
    IrrTable(spark, str(tmp_path)).append(trace.filter("t >= 90"))

    reuses = {lo: (hi, irr) for lo, hi, irr in reference_irr(keys)}
    assert rows(table.read()) == [
        (t, k, *reuses.get(t, (None, None))) for t, k in enumerate(keys)
    ]
    assert initial_mtimes.items() <= snapshot_mtimes(tmp_path).items()


def test_append_writes_only_new_and_updated_rows(spark, tmp_path):
    table = IrrTable(spark, str(tmp_path))
    table.append(make_trace_df(spark, list(range(50))))
    table.append(make_trace_df(spark, [7], [50]))
    written_df = spark.read.parquet(f"{tmp_path}/batch=1")
    assert rows(written_df, "t", "next_t", "irr") == [(7, 50, 42), (50, None, None)]


def test_rejects_out_of_order_batch(spark, tmp_path):
    table = IrrTable(spark, str(tmp_path))
    table.append(make_trace_df(spark, [1, 1], [0, 9]))
    with pytest.raises(ValueError, match="t=5 is new"):
        table.append(make_trace_df(spark, [2, 2], [5, 12]))


def test_merging_lists_is_a_set_union(spark, tmp_path):
    def make_batch(*records):
        return make_df(spark, records, "line_id long, line_text string")

    index = AccessIndex(spark, str(tmp_path))
    first_batch = make_batch((1, "a 5 1 1 9000000"), (2, "b 5"), (3, "c"))
    for batch_df in (first_batch, make_batch((4, "a 03 5"), (5, "d -1")), first_batch):
        index.merge(batch_df)
    assert rows(index.read()) == [
        ("a", 4, "1 3 5 9000000 "),
        ("b", 1, "5 "),
        ("d", 1, "-1 "),
    ]
    assert rows(index.quarantine.current()) == [("field_count", 3, "c")]
    written_df = spark.read.parquet(f"{tmp_path}/pages").filter("batch > 0")
    assert rows(written_df, "batch", "key", "times") == [
        (1, "a", [1, 3, 5]),
        (1, "d", [-1]),
    ]


def test_small_append_to_large_table_has_bounded_shuffle(spark, tmp_path):
    keys = [*range(40_000), 39_999, 7, 20_000, -1, 7, *[8, 20_000, 6, -1, 30_000]]
    table = IrrTable(spark, str(tmp_path))
    trace = make_trace_df(spark, keys)
    table.append(trace.filter("t < 40000"))
    table.append(trace.filter("t BETWEEN 40000 AND 40004"))
    assert (
        0
        < count_shuffled_rows(spark, lambda: table.append(trace.filter("t > 40004")))
        < 2000
    )
    assert rows(table.read().dropna(), "t", "next_t", "irr") == reference_irr(keys)
