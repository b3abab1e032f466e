"""Tests for reading and writing lines and files split across tasks. Malformed lines are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import reusetrace as rt
from reusetrace.jobs.incremental import AccessIndex
from reusetrace.operators import reuse
from reusetrace.plans.scratch import materialize
from reusetrace.sources import files, joining, layouts
from reusetrace.sources.long_lists import write_list_pages
from reusetrace.sources.quarantine import RejectedRecordError
from tests.odd_tables import BOM
from tests.support import read_part_files, make_df, rows, settings, make_trace_df


@pytest.fixture(autouse=True)
def many_parts(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture
def joined(monkeypatch) -> list:
    """Record the groups of part files that are concatenated."""
    groups, original_join = [], joining._join
    monkeypatch.setattr(
        joining, "_join", lambda *args: [groups.extend(args[-1]), original_join(*args)]
    )
    return groups


@pytest.mark.parametrize("single_file", [False, True])
def test_long_line_is_written_by_multiple_tasks(
    spark, tmp_path, monkeypatch, joined, single_file
):
    monkeypatch.setattr(reuse, "PAGE_BITS", 3)
    keys = random.Random(0).choices(
        ["hot", "1", "10", "2", "é"], [90, 1, 1, 1, 1], k=600
    )
    pages = materialize(reuse.build_list_pages(make_trace_df(spark, keys)))
    write_list_pages(pages, f"{tmp_path}/out", single_file=single_file)
    assert read_part_files(tmp_path / "out") == "".join(
        f"{key}\t{''.join(f'{t} ' for t, accessed_key in enumerate(keys) if accessed_key == key)}\n"
        for key in sorted(set(keys), key=str.encode)
    )
    parts = list(tmp_path.glob("out/part-*"))
    assert all(part.read_bytes().endswith(b"\n") for part in parts)
    assert max(map(len, joined)) >= 4 and (len(parts) == 1 or not single_file)


def test_exports_merged_list_exceeding_row_size_limit(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(reuse, "PAGE_BITS", 3)
    monkeypatch.setattr(reuse, "MAX_LIST_BYTES", 100)
    index = AccessIndex(spark, f"{tmp_path}/index")
    for run in range(2):
        lines = [f"hot\t{' '.join(map(str, range(run, 200, 2)))}", f"a\t{300 - run} "]
        index.merge(make_df(spark, enumerate(lines), "line_id long, line_text string"))
    with pytest.raises(reuse.ListTooLongError):
        index.read()
    index.export(f"{tmp_path}/out")
    assert (
        read_part_files(tmp_path / "out")
        == f"a\t299 300 \nhot\t{' '.join(map(str, range(200)))} \n"
    )


@pytest.mark.parametrize("span_bytes", [1, 50])
def test_long_line_is_read_by_multiple_tasks(spark, tmp_path, span_bytes):
    rng = random.Random(0)
    separators = [" ", "  ", "\t"]
    times = "".join(
        f"{rng.randrange(-9, 200)}{rng.choice(separators)}" for _ in range(300)
    )
    lines = [
        f"{BOM}hot\t{times}",
        "",
        f"{' ' * 120}{'k' * 120} 3 1 2",
        f"bad {times}x {times}",
    ]
    lines += ["lone", f"12 {times[:200]}", " " * 130, "é 1 5"]
    for name, line_ending in (("a", "\r\n"), ("b", "\r")):
        (tmp_path / f"lists-{name}").write_bytes(line_ending.join(lines).encode())
    path = f"{tmp_path}/lists-*"
    full_lists = rt.read_access_lists(spark, path, quarantine=f"{tmp_path}/bad-lines")
    pieces = rt.read_list_pieces(
        spark, path, span_bytes=span_bytes, quarantine=f"{tmp_path}/bad"
    )
    expected = rows(rt.ranges_from_lists(full_lists), "lo", "hi")
    assert rows(rt.ranges_from_pieces(pieces), "lo", "hi") == expected
    assert rows(reuse.explode_access_lists(pieces)) == rows(
        reuse.explode_access_lists(full_lists)
    )
    assert pieces.agg(F.max(F.size("times"))).first()[0] <= span_bytes
    assert (
        pieces.filter("key = 'hot'").select(F.spark_partition_id()).distinct().count()
        > 1
    )
    for name in ("bad", "bad-lines"):
        reasons = set(rows(spark.read.parquet(f"{tmp_path}/{name}"), "reason"))
        assert reasons == {("blank",), ("field_count",), ("not_integer",)}


def test_strict_read_rejects_invalid_token_in_middle_of_long_line(spark, tmp_path):
    (tmp_path / "lists").write_text(f"7\t{'1 ' * 100}x {'2 ' * 100}\n")
    with pytest.raises(RejectedRecordError, match="not_integer"):
        rt.read_list_pieces(spark, f"{tmp_path}/lists", span_bytes=101)


@pytest.mark.parametrize("can_concat", [False, True])
def test_single_file_output_is_sorted_across_partitions(
    spark, tmp_path, monkeypatch, joined, can_concat
):
    original_locate = files.locate
    if can_concat:
        # The raw local file system (no checksums) supports concat, as HDFS does.
        raw_fs = original_locate(spark, str(tmp_path))[0].getRawFileSystem()
        monkeypatch.setattr(
            files, "locate", lambda *args: (raw_fs, original_locate(*args)[1])
        )
    trace = make_trace_df(spark, [f"{BOM}{t}" for t in range(400)]).repartition(3)
    rt.write_text(trace, f"{tmp_path}/out", layouts.RAW, single_file=True)
    [file], [parts] = tmp_path.glob("out/part-*"), joined
    assert file.read_text() == BOM + "".join(f"{BOM}{t}\n" for t in range(400))
    assert max(size for _, size in parts) < file.stat().st_size / 4
    rt.write_text(trace.limit(0), f"{tmp_path}/none", layouts.RAW, single_file=True)
    assert [part.read_text() for part in tmp_path.glob("none/part-*")] == [""]


def test_sequential_copy_fallback_concatenates_parts_in_order(tmp_path):
    parts = [str(tmp_path / name) for name in "abc"]
    for part in parts:
        Path(part).write_text(part[-1] * 2)
    targets = [f"{tmp_path}/{name}" for name in "xxy"]
    copy_batch = pa.record_batch(
        {"target": targets, "offset": [0, 2, 0], "part": parts}
    )
    list(joining._copy_parts_sequentially([copy_batch]))
    assert [(tmp_path / name).read_text() for name in "xy"] == ["aabb", "cc"]
