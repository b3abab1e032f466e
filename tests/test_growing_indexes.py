"""Tests for incremental index updates: correctness, immutability of existing data, and restarts."""

from itertools import pairwise

import pytest

import reusetrace as rt
from reusetrace.cli import main
from reusetrace.jobs import indexed
from reusetrace.plans.chunks import CHUNK_ROWS_SETTING
from reusetrace.sources.quarantine import RejectedRecordError
from tests.support import (
    read_part_files,
    make_df,
    rows,
    count_shuffled_rows,
    settings,
    snapshot_mtimes,
    make_trace_df,
)
from tests.test_indexes import (
    RANGES_SCHEMA,
    make_accesses_and_ranges,
    assert_bounded_shuffle_per_range,
    reference_range_results,
    reference_key_counts,
    make_skewed_trace,
    corrupt_other_blocks,
)


def test_incremental_range_index_matches_brute_force(spark, small_chunks, tmp_path):
    (accesses, ranges), path = make_accesses_and_ranges(1, 720), tmp_path / "index"
    accesses |= {10**12 + 7**power: power % 3 for power in range(8)}
    ranges += [(0, 10**12), (10**9, 10**12 + 49), (300, 10**12 + 343)]
    records, versions = list(accesses.items()), []
    for start, end in pairwise([0, 150, 151, 500, 720, 728]):
        segment_df = make_df(spark, records[start:end], "t long, key long")
        versions.append(rt.RangeIndex.catch_up(segment_df, str(path)))
    ranges_df = make_df(spark, ranges, RANGES_SCHEMA)
    assert rows(versions[3].answer(ranges_df)) == reference_range_results(
        dict(records[:720]), ranges
    )
    # Links from the first three appended segments have been compacted into the fourth.
    assert (
        sum(
            corrupt_other_blocks(path / f"stretch-{segment}/links")
            for segment in (1, 2, 3)
        )
        > 0
    )
    assert rows(versions[4].answer(ranges_df)) == reference_range_results(
        accesses, ranges
    )
    assert rows(versions[4].read()) == records


def test_incremental_key_counts_match_brute_force(spark, tmp_path):
    accesses, ranges = make_accesses_and_ranges(1, 4300)
    records = list(accesses.items())
    ranges_df = make_df(spark, ranges, RANGES_SCHEMA)
    with settings(spark, {CHUNK_ROWS_SETTING: 500}):
        # Segments end inside a node, on a node boundary, and past the widest node.
        for start, end in pairwise([0, 650, 660, 1024, 4300]):
            segment_df = make_df(spark, records[start:end], "t long, key long")
            index = rt.KeyCountIndex.catch_up(segment_df, str(tmp_path / "index"))
        for share in (0, 0.02):
            assert rows(index.key_counts(ranges_df, share)) == reference_key_counts(
                accesses, ranges, share
            )


def test_incremental_key_counts_have_bounded_shuffle_per_access_and_range(
    spark, tmp_path
):
    path = str(tmp_path / "index")
    index = rt.KeyCountIndex.build(make_skewed_trace(spark, end=10_000), path)
    segment_df = make_skewed_trace(spark, first=10_000)
    # Allow two shuffled rows per new access and two per key in the single node they complete.
    assert (
        count_shuffled_rows(spark, lambda: index.extend(segment_df))
        < 2 * 10_000 + 2 * 20_000
    )
    assert_bounded_shuffle_per_range(spark, rt.KeyCountIndex(spark, path))


def test_extend_reads_no_stored_accesses_and_shuffles_only_appended_keys(
    spark, tmp_path
):
    def make_accesses(start, end):
        return spark.range(start, end).selectExpr(
            "id AS t", "struct(id % 50000 * -1D AS x) AS key"
        )

    index = rt.RangeIndex.build(make_accesses(0, 50_000), str(tmp_path / "index"))
    backup = {
        file: file.read_bytes() for file in tmp_path.glob("index/accesses/*/part-*")
    }
    corrupt_other_blocks(tmp_path / "index/accesses")
    mtimes_before = snapshot_mtimes(tmp_path)
    assert (
        count_shuffled_rows(spark, lambda: index.extend(make_accesses(50_000, 50_010)))
        < 300
    )
    assert mtimes_before.items() <= snapshot_mtimes(tmp_path).items()

    for file, data in backup.items():
        file.write_bytes(data)
    extended = rt.RangeIndex(spark, str(tmp_path / "index"))
    results = extended.answer(make_df(spark, [(0, 50_000), (7, 50_003)], RANGES_SCHEMA))
    assert rows(results, "lo", "n_distinct", "irr") == [
        (0, 50_000, 49_999),
        (7, 49_997, None),
    ]
    with pytest.raises(TypeError, match="extended as one"):
        rt.TraceStore.catch_up(make_accesses(60_000, 60_001), str(tmp_path / "index"))


def test_segment_append_is_idempotent_and_visible_only_after_commit(spark, tmp_path):
    path = str(tmp_path / "store")
    segment_df = make_trace_df(spark, [1, 2, 1], [-5, -4, 0])
    empty_store = rt.TraceStore.build(segment_df.limit(0), path)
    empty_store.extend(segment_df)
    with pytest.raises(FileExistsError):
        empty_store.extend(segment_df)
    (tmp_path / "store/stretch-1/_SUCCESS").unlink()
    assert rt.TraceStore(spark, path).read().isEmpty()

    store = rt.TraceStore.catch_up(segment_df, path).extend(
        make_trace_df(spark, [2, 1, 3], [-4, 0, 9])
    )
    mtimes_before = snapshot_mtimes(tmp_path)
    assert rows(store.extend(segment_df).read()) == [(-5, 1), (-4, 2), (0, 1), (9, 3)]
    with pytest.raises(ValueError, match="t=4 is new"):
        store.extend(make_trace_df(spark, [1, 1], [4, 10]))
    with pytest.raises(TypeError, match="bigint, not string"):
        store.extend(make_trace_df(spark, ["a"], [10]))
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_incremental_line_index_matches_full_rebuild(spark, tmp_path):
    raw = tmp_path / "raw"
    path = str(tmp_path / "index")
    raw.mkdir()
    for batch in [
        {"f-8": "a\r\nbb\r", "f-9": ""},
        {"f-9": "\nccc\n" * 9, "f-10": "é\nd"},
    ]:
        for name, text in batch.items():
            (raw / name).write_bytes(text.encode())
        extended = rt.LineIndex.catch_up(spark, str(raw), path)
    rebuilt = rt.LineIndex.build(spark, str(raw), f"{tmp_path}/whole", block_bytes=8)
    times = spark.range(-1, 30).toDF("t")
    assert rows(extended.lines_at(times)) == rows(rebuilt.lines_at(times))
    assert rows(extended.read_lines(1, 20)) == list(
        enumerate(["bb", *["", "ccc"] * 9, "é"], 1)
    )
    assert extended.extend(str(raw)) is extended
    (raw / "f-1").write_text("late\n")
    with pytest.raises(FileExistsError, match="other files"):
        extended.extend(str(raw))


def test_indexes_rotated_files_after_restart_and_queries_without_them(spark, tmp_path):
    raw = tmp_path / "raw"
    index = str(tmp_path / "index")
    out = str(tmp_path / "out")
    raw.mkdir()
    (raw / "trace-1").write_text("1\n2\n3\n2\n")
    assert main(["index-trace", str(raw), index]) == 0
    (raw / "trace-2").write_text("01\n1\n4\n3\nnot a key\n")
    with pytest.raises(RejectedRecordError, match="t=8"):
        indexed.index_raw_trace(spark, str(raw), index, strict=True)
    for _ in range(2):
        indexed.index_raw_trace(spark, str(raw), index)
    assert rows(spark.read.parquet(f"{index}.quarantine/*"), "t") == [(8,)]

    for file in raw.iterdir():
        file.write_text("changed")
    (tmp_path / "ranges").write_text("0 5\n0 4\n0 1\n2 7\n4 5\n1 3\n7 2\n3 8\n6 6\n")
    assert main(["indexed-irr", str(tmp_path / "ranges"), index, out]) == 0
    assert read_part_files(out) == "0\t2\n1\t1\n2\t3\n4\t0\n6\t0\n"
    reasons = rows(spark.read.parquet(f"{out}.quarantine/ranges"), "lo", "reason")
    assert reasons == [(0, "key_mismatch"), (3, "out_of_bounds"), (7, "inverted")]
