"""Tests for persisted indexes: correctness, partition pruning and handling of incomplete writes."""

import gzip
import random
import re
from collections import Counter
from fractions import Fraction
from pathlib import Path

import pytest

import reusetrace as rt
from reusetrace.indexes import storage
from reusetrace.jobs import indexed, text_files
from reusetrace.plans.chunks import CHUNK_ROWS_SETTING
from reusetrace.sources.quarantine import RejectedRecordError
from reusetrace.sources.staging import stage_segment_files
from tests.odd_tables import BOM, LONG_MAX, LONG_MIN
from tests.support import (
    read_part_files,
    make_df,
    rows,
    count_shuffled_rows,
    settings,
    make_trace_df,
)

RANGES_SCHEMA = "lo long, hi long"


def make_accesses_and_ranges(step: int, count: int = 1500):
    """Generate hot, warm and rare key accesses with time gaps, and varied ranges with duplicates."""
    rng = random.Random(step)
    times = sorted(step * t for t in rng.sample(range(-100, count), count))
    accesses = {t: rng.randrange(rng.choice([1, 30, 30, 1000])) for t in times}
    ranges = [tuple(sorted(rng.choices(times, k=2))) for _ in range(120)]
    ranges += [(t + 1, t + rng.randrange(1, 70 * step)) for t in rng.sample(times, 60)]
    ranges += [(t, times[700]) for t in times[640:701]]
    return accesses, [*ranges, *ranges[:3], (LONG_MIN, LONG_MAX), (LONG_MAX, LONG_MAX)]


def reference_range_results(accesses: dict, ranges: list) -> list[tuple]:
    results = []
    for lo, hi in sorted(ranges):
        keys = [key for t, key in accesses.items() if lo <= t <= hi]
        end_keys = accesses.get(lo), accesses.get(hi)
        irr = (
            len(set(keys)) - 1
            if end_keys[0] is not None and end_keys[0] == end_keys[1]
            else None
        )
        results.append((lo, hi, *end_keys, len(keys), len(set(keys)), irr))
    return results


def reference_key_counts(accesses: dict, ranges: list, share: float) -> list[tuple]:
    counts = [
        Counter(key for t, key in accesses.items() if lo <= t <= hi)
        for lo, hi in ranges
    ]
    return sorted(
        (*bounds, key, n, key_counts.total())
        for bounds, key_counts in zip(ranges, counts)
        for key, n in key_counts.items()
        if Fraction(n, key_counts.total()) >= Fraction(str(share))
    )


def corrupt_other_blocks(table_path: Path, keep_blocks=()) -> int:
    """Corrupt the part files of all blocks not in ``keep_blocks`` and return the file count."""
    keep_dirs = {f"block={block}" for block in keep_blocks}
    files = [
        file
        for file in table_path.glob("block=*/part-*")
        if file.parent.name not in keep_dirs
    ]
    return len([file.write_bytes(b"spoiled for the test") for file in files])


@pytest.mark.parametrize(
    "step, most", [(1, 1 << 18), (1000, 5)], ids=["dense", "sparse"]
)
def test_range_index_matches_brute_force(
    spark, small_chunks, tmp_path, monkeypatch, step, most
):
    for limit_name in ("MAX_LISTED", "MAX_TASKS"):
        monkeypatch.setattr(storage, limit_name, most)
    accesses, ranges = make_accesses_and_ranges(step)
    rt.RangeIndex.build(
        make_df(spark, accesses.items(), "t long, key long"), str(tmp_path / "index")
    )
    index = rt.RangeIndex(spark, str(tmp_path / "index"))
    assert rows(
        index.answer(make_df(spark, ranges, RANGES_SCHEMA))
    ) == reference_range_results(accesses, ranges)


def test_range_index_reads_only_endpoint_chunks_and_required_totals(
    spark, small_chunks, tmp_path
):
    keys = [f"k{t * t % 101}" for t in range(512)]
    index = rt.RangeIndex.build(make_trace_df(spark, keys), str(tmp_path / "index"))
    assert corrupt_other_blocks(tmp_path / "index/accesses", [1, 14]) == 14
    assert corrupt_other_blocks(tmp_path / "index/totals", [14, 12, 8]) == 13
    [result] = index.answer(make_df(spark, [(50, 454)], RANGES_SCHEMA)).collect()
    assert result[2:] == (keys[50], keys[50], 405, 51, 50)


def test_trace_store_reads_only_requested_blocks(spark, small_chunks, tmp_path):
    trace = make_trace_df(spark, [t % 10 for t in range(512)])
    store = rt.TraceStore.build(trace, str(tmp_path / "store"))
    assert rows(store.read()) == rows(trace)
    assert corrupt_other_blocks(tmp_path / "store/accesses", [0, 1, 15]) == 13
    ranges_df = make_df(
        spark, [(3, 503), (3, 504), (500, 1), (None, 3), (40, 10**9)], RANGES_SCHEMA
    )
    assert rows(store.validate_ranges(ranges_df)) == rows(
        rt.validate_ranges(ranges_df, trace)
    )
    assert rows(store.read(30, 33)) == [(30, 0), (31, 1), (32, 2), (33, 3)]
    with pytest.raises(Exception, match="block=7"):
        store.endpoint_keys(make_df(spark, [(3, 230)], RANGES_SCHEMA)).collect()


def test_incomplete_index_is_not_opened_and_complete_index_is_not_overwritten(
    spark, tmp_path
):
    trace = make_trace_df(spark, [1, 2, 1])
    path = tmp_path / "index"
    rt.TraceStore.build(trace, str(path))
    with pytest.raises(FileExistsError):
        rt.TraceStore.build(trace, str(path))
    with pytest.raises(FileNotFoundError, match="no complete RangeIndex"):
        rt.RangeIndex(spark, str(path))
    (path / "_SUCCESS").unlink()
    with pytest.raises(FileNotFoundError, match="no complete TraceStore"):
        rt.TraceStore(spark, str(path))
    rt.RangeIndex.build(trace, str(path))

    ranges_df = make_df(spark, [(0, 2), (2, 0), (1, None)], RANGES_SCHEMA)
    out = f"{tmp_path}/out"
    with pytest.raises(RejectedRecordError, match="inverted|incomplete"):
        indexed.answer_ranges(ranges_df, str(path), out, strict=True)
    assert rows(indexed.answer_ranges(ranges_df, str(path), out)) == [
        (0, 2, 1, 1, 3, 2, 1)
    ]
    reasons = rows(spark.read.parquet(f"{out}.quarantine/*"), "reason")
    assert reasons == [("incomplete",), ("inverted",)]


@pytest.mark.parametrize(
    "step, chunk_rows, shares", [(1, 100, [0, 0.1]), (1000, 5000, [0.02, 1])]
)
def test_key_counts_match_brute_force(spark, tmp_path, step, chunk_rows, shares):
    accesses, ranges = make_accesses_and_ranges(step, 4500 if step > 1 else 1500)
    ranges_df = make_df(spark, [*ranges, (5, 4), (None, 4)], RANGES_SCHEMA)
    with settings(spark, {CHUNK_ROWS_SETTING: chunk_rows}):
        trace = make_df(spark, accesses.items(), "t long, key long")
        index = rt.KeyCountIndex.build(trace, str(tmp_path / "index"))
        for share in shares:
            assert rows(index.key_counts(ranges_df, share)) == reference_key_counts(
                accesses, ranges, share
            )


def test_heavy_hitter_shuffle_size_is_independent_of_range_length(spark, tmp_path):
    trace = spark.range(120_000).selectExpr(
        "id AS t", "if(id % 10 < 3, id % 10, id) AS key"
    )
    index = rt.KeyCountIndex.build(trace, str(tmp_path / "index"))
    ranges_df = spark.range(50).selectExpr("37 * id AS lo", "37 * id + 99999 AS hi")
    results = []
    n_shuffled = count_shuffled_rows(
        spark, lambda: results.extend(rows(index.key_counts(ranges_df, 0.1)))
    )
    assert [row[2:] for row in results] == [
        (key, 10_000, 100_000) for key in range(3)
    ] * 50
    # Allow for the access times of both endpoint chunks, plus a few rows per node and result.
    assert n_shuffled < 60_000 + 100 * len(results)


def assert_bounded_shuffle_per_range(spark, index) -> None:
    """Check results and shuffle size for 2,000 overlapping ranges of :func:`make_skewed_trace`."""
    ranges_df = spark.range(2000).selectExpr("9 * id AS lo", "9 * id + 1499 AS hi")
    results = []
    n_shuffled = count_shuffled_rows(
        spark, lambda: results.extend(rows(index.key_counts(ranges_df, 0.01)))
    )
    assert results == [(9 * n, 9 * n + 1499, -1, 150, 1500) for n in range(2000)]
    assert n_shuffled < 20_000 + 20 * len(results)


def make_skewed_trace(spark, first: int = 0, end: int = 20_000):
    return spark.range(first, end).selectExpr(
        "id AS t", "if(id % 10 = 0, -1, id) AS key"
    )


def test_rare_keys_are_not_shuffled_per_range(spark, tmp_path):
    index = rt.KeyCountIndex.build(make_skewed_trace(spark), str(tmp_path / "index"))
    assert_bounded_shuffle_per_range(spark, index)


def test_struct_keys_are_counted_across_multiple_tree_levels(spark, tmp_path):
    accesses, ranges = make_accesses_and_ranges(1)
    trace = make_df(spark, accesses.items(), "t long, key long")
    with settings(spark, {CHUNK_ROWS_SETTING: 11}):
        struct_trace = trace.selectExpr("t", "struct(double(key) AS x) AS key")
        index = rt.KeyCountIndex.build(struct_trace, str(tmp_path / "index"))
        counts = index.key_counts(make_df(spark, ranges, RANGES_SCHEMA), 0.02)
        results = rows(
            counts.selectExpr("lo", "hi", "bigint(key.x) AS x", "n_accesses", "n_total")
        )
    assert index.chunks.count > 2 * 64
    assert results == reference_key_counts(accesses, ranges, 0.02)


@pytest.fixture
def raw_files(tmp_path) -> dict[str, bytes]:
    """Raw files in trace order, with mixed line endings, blank and long lines, empty files and BOMs."""
    rng = random.Random(0)
    files = {"trace-1": f"{BOM}a\n{BOM}b", "trace-2": "", "trace-3": "\r"}
    for file_no in (9, 10, 11):
        lines = rng.choices(["", "7", "é🧊", "x" * 150, "12345"], [2, 9, 3, 1, 9], k=60)
        text = "".join(line + rng.choice(["\n", "\r\n", "\r"]) for line in lines)
        files[f"trace-{file_no} ü.txt"] = text + "end" * (file_no % 2)
    (tmp_path / "raw").mkdir()
    for name, text in files.items():
        (tmp_path / "raw" / name).write_bytes(text.encode())
    return {name: text.encode() for name, text in files.items()}


@pytest.mark.parametrize("block_bytes", [1, 64])
def test_line_offsets_match_regex_split(spark, tmp_path, raw_files, block_bytes):
    lines = [
        (name, line.start(), line[0].rstrip(b"\r\n").decode(), len(line[0]))
        for name, data in raw_files.items()
        for line in re.finditer(rb"[^\r\n]*(?:\r\n|\n|\r)|[^\r\n]+", data)
    ]
    paths = (f"{tmp_path}/raw", f"{tmp_path}/index")
    rng = random.Random(0)
    index = rt.LineIndex.build(spark, *paths, block_bytes=block_bytes, keep_marks=True)
    ranges = [(lo, rng.randrange(lo, len(lines))) for lo in range(len(lines))]
    ranges_df = make_df(spark, [*ranges, (3, 2), (0, len(lines))], RANGES_SCHEMA)
    located = rows(index.locate(ranges_df, quarantine=f"{tmp_path}/bad"))
    reasons = rows(spark.read.parquet(f"{tmp_path}/bad"), "reason")
    assert reasons == [("inverted",), ("out_of_bounds",)]
    assert [row[:2] for row in located] == ranges
    for lo, hi, *endpoints, n_files, n_bytes in located:
        endpoints[0], endpoints[3] = Path(endpoints[0]).name, Path(endpoints[3]).name
        assert endpoints == [*lines[lo][:3], *lines[hi][:3]]
        assert n_files == len({line[0] for line in lines[lo : hi + 1]})
        assert n_bytes == sum(line[3] for line in lines[lo : hi + 1])


def test_slice_matches_full_read_and_opens_only_required_files(
    spark, tmp_path, raw_files
):
    raw_dir = tmp_path / "raw"
    quarantine_path = f"{tmp_path}/bad"
    all_rows = rows(rt.read_trace(spark, str(raw_dir), quarantine=quarantine_path).rows)
    index = rt.LineIndex.build(
        spark, str(raw_dir), f"{tmp_path}/index", block_bytes=100
    )
    assert rows(index.read_trace(-5, 10**6, quarantine=quarantine_path)) == all_rows
    assert b"xxxx" not in b"".join(
        part.read_bytes() for part in tmp_path.glob("index/**/part-*")
    )

    for name in raw_files.keys() - {"trace-10 ü.txt"}:
        (raw_dir / name).write_text("changed")
    indexed.write_trace_slice(
        spark, f"{tmp_path}/index", f"{tmp_path}/out", lo=70, hi=110
    )
    expected = [f"{t},{key}\n" for t, key in all_rows if 70 <= t <= 110]
    assert read_part_files(tmp_path / "out") == "".join(expected)
    with pytest.raises(Exception, match="has changed"):
        index.read_lines(0, 70).collect()


def test_indexed_range_irr_stops_at_last_required_line(spark, tmp_path):
    (tmp_path / "trace").write_text("not a key\n1\n2\n01\nnor this\n")
    (tmp_path / "ranges").write_text("1 3\n")
    for out in ("first", "second"):
        paths = (f"{tmp_path}/{name}" for name in ("ranges", out, "trace"))
        text_files.write_range_irr(
            spark, *paths, index_path=f"{tmp_path}/index", strict=True
        )
        assert read_part_files(tmp_path / out) == "1\t1\n"
    paths = (f"{tmp_path}/{name}" for name in ("ranges", "third", "ranges"))
    with pytest.raises(FileExistsError, match="other files"):
        text_files.write_range_irr(spark, *paths, index_path=f"{tmp_path}/index")


def test_staging_preserves_bytes_and_line_index_rejects_compressed_files(
    spark, tmp_path
):
    texts = {LONG_MIN: "a\r", -10: "", -9: f"{BOM}é", 10: "\n\r\n", LONG_MAX: "z\n"}
    segments = make_df(spark, texts.items(), "segment_id long, file_text string")
    stage_segment_files(segments, f"{tmp_path}/raw")
    staged = sorted(
        (tmp_path / "raw").iterdir(), key=lambda file: int(file.stem.split("-")[1])
    )
    assert [file.read_bytes().decode() for file in staged] == list(texts.values())
    (tmp_path / "raw/more.gz").write_bytes(gzip.compress(b"1\n"))
    with pytest.raises(ValueError, match="compressed"):
        rt.LineIndex.build(spark, f"{tmp_path}/raw", f"{tmp_path}/index")
