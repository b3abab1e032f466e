"""Tests for file jobs: exact bytes, ordering, bad lines and restarts. Bad lines are synthetic."""

import gzip
import random

import pytest

import reusetrace as rt
from reusetrace.jobs import log_export, records, text_files
from reusetrace.operators import reuse
from reusetrace.sources import layouts
from reusetrace.sources.quarantine import RejectedRecordError
from reusetrace.sources.tables import read_table
from tests.odd_tables import BOM
from tests.support import (
    read_part_files,
    make_df,
    reference_irr,
    rows,
    settings,
    snapshot_mtimes,
    make_trace_df,
)

RAW = "1\n2\n3\n2\n1\n1\n4\n3\n"
NUMBERED = "0,1\n1,2\n2,3\n3,2\n4,1\n5,1\n6,4\n7,3\n"
LISTS = "1\t0 4 5 \n2\t1 3 \n3\t2 7 \n4\t6 \n"
RANGES = "0\t4\n1\t3\n2\t7\n4\t5\n"
SCATTERED = "262145\t0 4\n524290\t1 3\n786435\t2 7\n1310725\t4 5\n"
IRR = "0\t2\n1\t1\n2\t3\n4\t0\n"


@pytest.fixture
def file(tmp_path):
    def write(text: str, name: str = "input.txt") -> str:
        (tmp_path / name).write_bytes(text.encode())
        return str(tmp_path / name)

    return write


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


@pytest.fixture
def many_files(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        yield


SINGLE_INPUT_JOBS = [
    (text_files.materialize_trace, RAW, NUMBERED, "a b"),
    (text_files.write_access_lists, RAW, LISTS, "1,2"),
    (text_files.write_list_ranges, LISTS, RANGES, "7 1 x"),
    (text_files.write_scattered_ranges, RANGES, SCATTERED, "262145 0 4"),
]
parametrize_jobs = pytest.mark.parametrize(
    "job, given, expected, bad_line",
    SINGLE_INPUT_JOBS,
    ids=["number", "lists", "ranges", "scatter"],
)


@parametrize_jobs
def test_single_file_has_exact_bytes(
    spark, file, out, many_files, job, given, expected, bad_line
):
    job(spark, file(given + bad_line), str(out), single_file=True)
    assert [part.read_text() for part in out.glob("part-*")] == [expected]
    quarantined = spark.read.parquet(f"{out}*.quarantine/*")
    assert rows(quarantined, "line_text") == [(bad_line,)]
    with pytest.raises(FileExistsError):
        job(spark, file(given), str(out))


@parametrize_jobs
def test_strict_mode_reports_bad_line_and_writes_nothing(
    spark, file, out, job, given, expected, bad_line
):
    with pytest.raises(RejectedRecordError, match=repr(bad_line)):
        job(spark, file(given + bad_line), str(out), strict=True)
    job(spark, file(given), str(out), strict=True)
    assert read_part_files(out) == expected


@pytest.mark.parametrize("ranges, scattered", [(RANGES, False), (SCATTERED, True)])
def test_range_irr_reads_either_layout(spark, file, out, many_files, ranges, scattered):
    paths = file(ranges), str(out), file(RAW, "trace.txt")
    text_files.write_range_irr(
        spark, *paths, scattered=scattered, strict=True, single_file=True
    )
    assert [part.read_text() for part in out.glob("part-*")] == [IRR]
    with pytest.raises(FileExistsError):
        text_files.write_range_irr(spark, *paths)


def test_range_irr_compares_keys_numerically_and_quarantines_all_rejects(
    spark, file, out
):
    paths = (
        file("0 3\n0 1\n3 0\n2 2\n0\n"),
        str(out),
        file("1\n2\nx\n01\n", "trace.txt"),
    )
    with pytest.raises(RejectedRecordError, match="t=2, line_text='x'"):
        text_files.write_range_irr(spark, *paths, strict=True)
    text_files.write_range_irr(spark, *paths)
    assert read_part_files(out) == "0\t1\n"
    reasons = {
        kind: [
            row[0]
            for row in rows(spark.read.parquet(f"{out}.quarantine/{kind}"), "reason")
        ]
        for kind in ("trace_lines", "range_lines", "ranges")
    }
    assert reasons == {
        "trace_lines": ["not_integer"],
        "range_lines": ["field_count"],
        "ranges": ["inverted", "key_mismatch", "out_of_bounds"],
    }


def test_lines_are_numbered_across_splits_and_files(spark, tmp_path):
    rng = random.Random(0)
    all_lines = [f"k{i}" if i % 50 else "" for i in range(3000)]
    for file_index, name in enumerate(["trace-2", "trace-10.gz", "trace-100"]):
        lines = all_lines[1000 * file_index : 1000 * (file_index + 1)]
        endings = [
            rng.choice(["\n", "\r\n", "\r"]) if line else "\r\n" for line in lines
        ]
        data = "".join(line + ending for line, ending in zip(lines, endings)).encode()
        (tmp_path / name).write_bytes(
            gzip.compress(data) if name.endswith("gz") else data
        )
    split_conf = {
        "spark.sql.files.maxPartitionBytes": 500,
        "spark.sql.files.maxPartitionNum": 5,
    }
    with settings(spark, split_conf):
        trace = rt.read_trace(
            spark, f"{tmp_path}/trace-*", quarantine=f"{tmp_path}/bad"
        )
    assert rows(trace.rows) == [(t, text) for t, text in enumerate(all_lines) if text]
    blanks = [(t, "blank") for t in range(0, 3000, 50)]
    assert rows(spark.read.parquet(f"{tmp_path}/bad"), "t", "reason") == blanks


def test_access_lists_are_sorted_by_key_bytes_across_files(
    spark, file, out, many_files
):
    keys = ["2", "10", "1", "\N{FULLWIDTH TILDE}", "🧊", "é", "Z", "a"]
    text_files.write_access_lists(spark, file("\n".join(keys)), str(out))
    assert len(list(out.glob("part-*"))) > 1
    lines = [f"{key}\t{keys.index(key)} \n" for key in sorted(keys, key=str.encode)]
    assert read_part_files(out) == "".join(lines)


def test_ranges_are_sorted_numerically_and_keep_duplicates(
    spark, file, out, many_files
):
    text_files.write_list_ranges(
        spark, file("7 10 2 9 -1\n" * 40 + "8 100 100\n9 5\n"), str(out)
    )
    assert len(list(out.glob("part-*"))) > 4
    assert (
        read_part_files(out)
        == "-1\t2\n" * 40 + "2\t9\n" * 40 + "9\t10\n" * 40 + "100\t100\n"
    )


def test_access_list_pages_overlap_by_one_access(spark):
    trace = make_trace_df(spark, ["a", "a", "b", "a", "a"], [1, 2, 3, 10**9, 10**9 + 1])
    assert rows(rt.paged_access_lists(trace), "key", "times") == [
        ("a", "1 2 1000000000 "),
        ("a", "1000000000 1000000001 "),
        ("b", "3 "),
    ]
    assert rows(rt.access_lists(trace)) == [
        ("a", "1 2 1000000000 1000000001 "),
        ("b", "3 "),
    ]


def test_numbered_trace_round_trip(spark, out):
    trace = make_trace_df(spark, ["07", '"q"', "🧊"], [-1, 5, 2**40])
    rt.write_text(trace, str(out), layouts.NUMBERED)
    assert rows(rt.read_numbered_trace(spark, str(out))) == rows(trace)


def test_key_with_leading_bom_round_trips(spark, out, many_files):
    trace = make_trace_df(spark, [f"{BOM}a"] * 20)
    rt.write_text(trace, str(out), layouts.RAW)
    assert rows(rt.read_trace(spark, str(out)).rows) == rows(trace)


def test_write_text_rejects_key_containing_delimiter(spark, out):
    with pytest.raises(Exception, match="key cannot be written as text: 'a,b'"):
        rt.write_text(make_trace_df(spark, ["a,b"]), str(out), layouts.NUMBERED)


def test_complete_output_is_reused_and_partial_output_is_recomputed(spark, file, out):
    expected = rows(text_files.materialize_trace(spark, file(RAW), str(out)))
    original_mtimes = snapshot_mtimes(out)
    assert (
        rows(text_files.materialize_trace(spark, file("9\n"), str(out), reuse=True))
        == expected
    )
    assert snapshot_mtimes(out) == original_mtimes
    (out / "_SUCCESS").unlink()
    with pytest.warns(UserWarning, match="retry-1"):
        recomputed = text_files.materialize_trace(
            spark, file("9\n"), str(out), reuse=True
        )
    assert (
        rows(recomputed) == rows(rt.read_numbered_trace(spark, str(out))) == [(0, "9")]
    )
    assert read_part_files(out) == NUMBERED


def test_interrupted_run_leaves_output_path_available_for_retry(
    spark, file, out, monkeypatch
):
    def fail_mid_write(trace, *args, **kwargs):
        rt.write_text(trace.limit(2), *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(text_files, "write_text", fail_mid_write)
        text_files.materialize_trace(spark, file(RAW), str(out))
    assert not out.exists()
    text_files.materialize_trace(spark, file(RAW), str(out), single_file=True)
    assert read_part_files(out) == NUMBERED


@pytest.mark.parametrize("most", [1 << 18, 50], ids=["listed", "too_many_to_list"])
def test_lines_are_numbered_across_hundreds_of_files(
    spark, tmp_path, many_files, monkeypatch, most
):
    monkeypatch.setattr("reusetrace.sources.lines.MAX_LISTED", most)
    keys = []
    for file_index in range(400):
        file_keys = [f"{file_index}.{line}" for line in range(file_index % 4)]
        (tmp_path / f"trace-{file_index}.txt").write_text("\n".join(file_keys))
        keys += file_keys
    trace = rt.read_trace(spark, str(tmp_path)).rows
    assert rows(trace) == list(enumerate(keys))
    assert len(trace._jdf.queryExecution().optimizedPlan().toString()) < 1500


def test_chained_jobs_compare_text_keys_consistently(spark, file, tmp_path):
    keys = ["7", "word", "07", "+7", "7", "07", "word", "+7"]
    trace_path = file("\n".join(keys))
    lists_dir, ranges_dir, irr_dir = (
        f"{tmp_path}/{name}" for name in ("lists", "ranges", "irr")
    )
    text_files.write_access_lists(spark, trace_path, lists_dir)
    text_files.write_list_ranges(spark, lists_dir, ranges_dir)
    text_files.write_range_irr(
        spark, ranges_dir, irr_dir, trace_path, text_keys=True, strict=True
    )
    assert read_part_files(irr_dir) == "".join(
        f"{lo}\t{n}\n" for lo, _, n in reference_irr(keys)
    )


def test_lists_from_numbered_lines_keep_duplicates(spark, file, out):
    numbered_path = file("+5,a\n02,a\n5,a\n5,10\n1,2\n6, a\n")
    with pytest.raises(RejectedRecordError, match="6, a"):
        text_files.write_numbered_lists(spark, numbered_path, str(out), strict=True)
    text_files.write_numbered_lists(spark, numbered_path, str(out))
    assert read_part_files(out) == "10\t5 \n2\t1 \na\t2 5 5 \n"
    with pytest.raises(FileExistsError):
        text_files.write_numbered_lists(spark, numbered_path, str(out))


def test_oversized_list_is_rejected_as_row_but_written_to_file(
    spark, file, out, monkeypatch
):
    monkeypatch.setattr(reuse, "MAX_LIST_BYTES", 5)
    with pytest.raises(reuse.ListTooLongError, match="key '1' take 6 bytes"):
        rt.access_lists(make_trace_df(spark, RAW.split()))
    text_files.write_access_lists(spark, file(RAW), str(out))
    assert (
        read_part_files(out) == LISTS
        and spark.read.parquet(f"{out}.pages").count() == 4
    )


def test_access_lists_can_reuse_the_numbered_trace(spark, file, out, tmp_path):
    numbered_dir = f"{tmp_path}/numbered"
    text_files.materialize_trace(spark, file(RAW), numbered_dir)
    text_files.write_access_lists(
        spark, "unread", str(out), numbered_path=numbered_dir, reuse=True
    )
    assert read_part_files(out) == LISTS


def test_restarted_pipeline_reruns_only_incomplete_stages(spark, file, out, many_files):
    keys = [str(key) for key in random.Random(1).choices(range(30), k=200)]
    expected = "".join(f"{lo}\t{irr}\n" for lo, _, irr in reference_irr(keys))
    trace_path = file("\n".join(keys))
    first_output = text_files.write_raw_trace_irr(spark, trace_path, str(out))
    assert read_part_files(first_output) == expected
    assert rows(spark.read.parquet(f"{out}/ranges")) == [
        row[:2] for row in reference_irr(keys)
    ]

    trace_mtimes = snapshot_mtimes(out / "trace")
    for stage in ("ranges", "irr"):
        (out / stage / "_SUCCESS").unlink()
        next((out / stage).glob("part-*")).write_text("cut off")
    retry_output = text_files.write_raw_trace_irr(spark, trace_path, str(out))
    assert (
        retry_output == f"{out}/irr.retry-1"
        and read_part_files(retry_output) == expected
    )
    assert snapshot_mtimes(out / "trace") == trace_mtimes

    all_mtimes = snapshot_mtimes(out)
    assert text_files.write_raw_trace_irr(spark, trace_path, str(out)) == retry_output
    with pytest.raises(FileExistsError, match="other options"):
        text_files.write_raw_trace_irr(spark, trace_path, str(out), strict=True)
    with pytest.raises(FileExistsError, match="another input"):
        text_files.write_raw_trace_irr(spark, file(RAW), str(out))
    assert snapshot_mtimes(out) == all_mtimes


@pytest.mark.parametrize(
    "job, good, bad",
    [(records.import_trace, "+5,a", "5,"), (records.import_ranges, "1 2", "1 x")],
)
def test_imports_quarantine_or_reject_bad_records(spark, out, job, good, bad):
    lines = make_df(spark, enumerate([good, bad]), "line_id long, line_text string")
    with pytest.raises(RejectedRecordError, match=f"line_id=1, line_text='{bad}'"):
        job(lines, str(out), strict=True)
    assert job(lines, str(out)).count() == 1
    assert rows(spark.read.parquet(f"{out}.quarantine/*"), "line_id", "line_text") == [
        (1, bad)
    ]


def test_export_log_writes_raw_trace_in_access_order(spark, odd_dir, out, many_files):
    log = read_table(spark, str(odd_dir), "cache_log")
    log_export.export_log(log, str(out))
    accesses = rows(log.distinct(), "accessed_at", "log_id", "entry_key")
    key_ids = {}
    encoded_keys = [
        key_ids.setdefault(key, len(key_ids)) for ts, _, key in accesses if ts and key
    ]
    assert read_part_files(out / "trace") == "".join(
        f"{key_id}\n" for key_id in encoded_keys
    )
    assert (
        dict(rows(spark.read.parquet(f"{out}/dictionary"), "entry_key", "key_no"))
        == key_ids
    )
    with pytest.raises(FileExistsError):
        log_export.export_log(log, str(out))
