"""Tests for streaming jobs under crashes, replays and edge cases at batch boundaries."""

import os
import random
import time
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reusetrace.queries import streams_sql
from reusetrace.streaming.bursts import KeyBursts
from reusetrace.streaming.feed import FileSource, set_default_state_store
from reusetrace.streaming.hourly import HourlyWorkingSet
from reusetrace.streaming.ingest import LogIngest
from reusetrace.streaming.irr_repair import IrrRepair
from reusetrace.streaming.key_state import KeyState
from reusetrace.streaming.raw_trace import RawTraceIrr
from reusetrace.streaming.reuse_pairs import ReusePairs
from tests.odd_tables import make_edge_case_log, write_table
from tests.support import (
    assert_same_table,
    reference_irr,
    rows,
    count_shuffled_rows,
    run_sql,
    settings,
)

NOON = datetime(2025, 3, 3, 12)


@pytest.fixture
def inbox(tmp_path) -> Path:
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def write_input_batch(input_dir: Path, log_rows: list[tuple]) -> FileSource:
    write_table(
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet", "cache_log", log_rows
    )
    return FileSource(str(input_dir))


def access(
    log_id: int, access_minute: int, received_minute: int, key: str | None = "k"
) -> tuple:
    times = [
        NOON + timedelta(minutes=offset) for offset in (access_minute, received_minute)
    ]
    return log_id, *times, 1, "get", key, 1


def simulate_crash_before_commit(state_dir: Path, batch_id: int) -> None:
    """Delete a batch's checkpoint commit files to simulate a crash during a run's last batch."""
    for commits_dir in state_dir.glob("checkpoint/**/commits"):
        (commits_dir / str(batch_id)).unlink()
        (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    "job_type, sql",
    [
        (LogIngest, streams_sql.STREAM_LOG_INGEST),
        (ReusePairs, streams_sql.STREAM_REUSE_PAIRS),
        (KeyState, streams_sql.STREAM_KEY_STATE),
        (HourlyWorkingSet, streams_sql.STREAM_HOURLY_WORKING_SET),
        (KeyBursts, streams_sql.STREAM_KEY_BURSTS),
    ],
    ids=["ingest", "pairs", "key_state", "hourly", "bursts"],
)
def test_replay_after_crash_is_idempotent(spark, tmp_path, inbox, job_type, sql):
    log = make_edge_case_log(random.Random(5), 300)
    random.Random(6).shuffle(log)
    state_dir = tmp_path / "state"
    batch_size = len(log) // 3 + 1
    for batch_id in range(3):
        source = write_input_batch(
            inbox, log[batch_id * batch_size : (batch_id + 1) * batch_size]
        )
        with settings(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}):
            job_type(spark, str(state_dir)).run(source)
        # The first run crashes after its writes complete; the second crashes mid-write.
        if batch_id < 2:
            simulate_crash_before_commit(state_dir, batch_id)
        if batch_id == 1:
            for marker in state_dir.glob("*/batch=1/*/_SUCCESS"):
                marker.unlink()

    write_table(tmp_path / "cache_log.parquet", "cache_log", log)
    expected = run_sql(tmp_path, sql)
    actual = job_type(spark, str(state_dir)).read().select(*expected.column_names)
    assert_same_table(actual.toArrow(), expected)


def test_ingest_partitions_by_day_and_records_quarantine_reasons(
    spark, tmp_path, inbox
):
    job = LogIngest(spark, f"{tmp_path}/state")
    null_time_row = (3, None, NOON, 1, "get", "k", 1)
    job.run(
        write_input_batch(
            inbox,
            [access(1, 0, 0), access(2, 0, 0, ""), null_time_row, access(4, 720, 781)],
        )
    )
    partitions = sorted(
        path.name for path in tmp_path.glob("state/accesses/access_day=*")
    )
    assert partitions == ["access_day=2025-03-03", "access_day=2025-03-04"]
    assert rows(job.read(), "log_id", "is_late") == [(1, False), (4, True)]
    assert rows(job.read_quarantine(), "log_id", "reason") == [
        (2, "no_key"),
        (3, "no_time"),
    ]


def test_late_access_rewrites_only_affected_pair(spark, tmp_path, inbox):
    job = ReusePairs(spark, f"{tmp_path}/state")
    job.run(write_input_batch(inbox, [access(n, n, n) for n in (10, 20, 30, 40)]))
    job.run(write_input_batch(inbox, [access(25, 25, 9000), access(40, 40, 40)]))
    assert rows(job.read(), "log_id", "next_log_id") == [
        (10, 20),
        (20, 25),
        (25, 30),
        (30, 40),
    ]
    assert rows(spark.read.parquet(f"{tmp_path}/state/pairs/batch=1"), "log_id") == [
        (20,),
        (25,),
    ]


def test_reuse_pairs_span_weeks_missing_from_batch(spark, tmp_path, inbox):
    job = ReusePairs(spark, f"{tmp_path}/state")
    for weeks in ([0, 1, 5], [9], [3, 5]):
        job.run(
            write_input_batch(
                inbox, [access(week, week * 7 * 24 * 60, 0) for week in weeks]
            )
        )
    assert rows(job.read(), "log_id", "next_log_id") == [(0, 1), (1, 3), (3, 5), (5, 9)]


def test_out_of_order_access_merges_stored_bursts(spark, tmp_path, inbox):
    job = KeyBursts(spark, f"{tmp_path}/state")
    job.run(write_input_batch(inbox, [access(1, 0, 0), access(2, 60, 60)]))
    assert rows(job.read(), "n_accesses") == [(1,), (1,)]
    job.run(write_input_batch(inbox, [access(3, 30, 90)]))
    assert rows(job.read()) == [("k", NOON, NOON + timedelta(hours=1), 3)]


def test_pre_epoch_record_is_not_treated_as_late(spark, tmp_path, inbox):
    job = KeyBursts(spark, f"{tmp_path}/state")
    pre_epoch = datetime(1969, 12, 31, 23, 59)
    job.run(write_input_batch(inbox, [(1, pre_epoch, pre_epoch, 1, "get", "k", 1)]))
    assert rows(job.read()) == [("k", pre_epoch, pre_epoch, 1)]


@pytest.mark.parametrize("job_type", [HourlyWorkingSet, KeyBursts])
def test_file_delayed_by_five_hours_is_counted_once(spark, tmp_path, inbox, job_type):
    job = job_type(spark, f"{tmp_path}/state")
    for minutes in ([0], [300], [301], [0, 1]):
        job.run(
            write_input_batch(
                inbox, [access(minute, minute, minute) for minute in minutes]
            )
        )
    assert sum(count for (count,) in rows(job.read(), "n_accesses")) == 4


@pytest.mark.parametrize("job_type", [HourlyWorkingSet, KeyBursts, ReusePairs])
def test_small_batch_does_not_shuffle_full_history(spark, tmp_path, inbox, job_type):
    job = job_type(spark, f"{tmp_path}/state")
    log = [
        access(n, n, n, "hot" if n % 3 == 0 else f"k{n % 2000}") for n in range(6005)
    ]
    job.run(write_input_batch(inbox, log[:6000]))
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: job.run(write_input_batch(inbox, log[6000:]))
        )
        < 300
    )


def test_default_state_store_is_rocksdb(spark, tmp_path, inbox):
    session = spark.newSession()
    set_default_state_store(session)
    KeyState(session, f"{tmp_path}/state").run(
        write_input_batch(inbox, [access(1, 0, 0)])
    )
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "state/checkpoint/offsets/0").read_text()
    )


def test_accesses_past_allowed_lateness_go_to_side_output(spark, tmp_path, inbox):
    job = HourlyWorkingSet(spark, f"{tmp_path}/state")
    job.run(
        write_input_batch(
            inbox, [access(1, 59, 119), access(2, 59, 120), access(2, 59, 120)]
        )
    )
    assert rows(job.read()) == [(1, NOON, 1, 1)]
    assert rows(job.too_late.read(), "log_id") == [(2,)]


def test_raw_trace_emits_completed_reuses_incrementally(spark, tmp_path, inbox):
    state_dir = tmp_path / "state"
    source = FileSource(str(inbox))
    job = RawTraceIrr(spark, str(state_dir))
    (inbox / "trace-9").write_text("1\n2\n\n3\n2")
    job.run(source)
    assert rows(job.read()) == [("2", 1, 4, 1)]

    simulate_crash_before_commit(state_dir, 0)
    (state_dir / "progress/batch=0/since=0/attempt=0/_SUCCESS").unlink()
    (inbox / "trace-10").write_text("a b\n1\n")
    job.run(source)
    assert rows(job.read()) == [("1", 0, 6, 2), ("2", 1, 4, 1)]
    assert rows(job.quarantine.read(), "t", "reason") == [(2, "blank"), (5, "bad_key")]

    (inbox / "trace-8").write_text("1\n")
    with pytest.raises(StreamingQueryException, match="trace-8 arrived after"):
        job.run(source)


@pytest.mark.parametrize(
    "job_type",
    [HourlyWorkingSet, KeyBursts, KeyState, LogIngest, RawTraceIrr, ReusePairs],
)
def test_backfill_file_with_old_mtime_is_processed(spark, inbox, tmp_path, job_type):
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        job = job_type(spark, f"{tmp_path}/state")
        results = []
        for batch_id, age_days in enumerate([0, 30]):
            if job_type is RawTraceIrr:
                (inbox / f"{batch_id}.txt").write_text("k\n")
            else:
                write_input_batch(inbox, [access(batch_id, batch_id, batch_id)])
            mtime = time.time() - age_days * 86_400
            os.utime(next(inbox.glob(f"{batch_id}.*")), (mtime, mtime))
            job.run(FileSource(str(inbox)))
            results.append(rows(job.read()))
    assert results[0] != results[1]


def test_irr_is_repaired_after_each_out_of_order_batch(spark, inbox, tmp_path):
    rng = random.Random(0)
    state_dir = tmp_path / "state"
    lines = [
        (n, rng.randrange(90), rng.randrange(rng.choice([3, 40]))) for n in range(150)
    ]
    rng.shuffle(lines)
    # The last batch overwrites a key's only subsequent access and includes a duplicate line.
    batches = [
        lines[:70],
        [*lines[70:], (900, 95, "z"), (901, 97, "z")],
        [(-1, 97, "y"), lines[0]],
    ]
    for batch_id, batch in enumerate(batches):
        records = [(line_id, f"{t:+03},{key}") for line_id, t, key in batch] + [
            (999, "t,key")
        ]
        write_table(inbox / f"{batch_id}.parquet", "numbered_lines", records)
        if batch_id == 2:
            simulate_crash_before_commit(state_dir, 1)
        job = IrrRepair(spark, str(state_dir))
        job.run(FileSource(str(inbox)))
        received_lines = sorted(sum(batches[: batch_id + 1], []), reverse=True)
        times, keys = zip(*sorted({t: key for _, t, key in received_lines}.items()))
        assert rows(job.read(), "lo", "hi", "irr") == reference_irr(keys, times)
    rewritten = spark.read.parquet(f"{state_dir}/irr/batch=2")
    assert rows(rewritten, "t", "next_t") == [(95, None), (97, None)]
    assert job.quarantine.read().count() == 3
