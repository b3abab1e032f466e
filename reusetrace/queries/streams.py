"""Queries that run the streaming jobs by replaying tables from a data directory."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.functions.clock import micros
from reusetrace.plans.scratch import create_scratch_dir
from reusetrace.plans.sessions import clone_session
from reusetrace.sources.staging import choose_file_count, stage_segments, split_by_range
from reusetrace.sources.tables import read_table
from reusetrace.streaming.bursts import KeyBursts
from reusetrace.streaming.feed import FileSource, StreamJob, set_default_state_store
from reusetrace.streaming.hourly import HourlyWorkingSet
from reusetrace.streaming.ingest import LogIngest
from reusetrace.streaming.irr_repair import IrrRepair
from reusetrace.streaming.key_state import KeyState
from reusetrace.streaming.raw_trace import RawTraceIrr
from reusetrace.streaming.reuse_pairs import ReusePairs

REPLAY_BATCHES = 3
_PARTITIONS = "spark.sql.shuffle.partitions"


def stream_raw_trace_irr(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream rotated raw trace files and write each reuse's IRR once its closing access arrives."""
    segments = read_table(spark, sf_dir, "trace_segments")
    reuses = _replay_in_batches(
        RawTraceIrr, segments, F.col("segment_id"), stage_segments
    )
    return reuses.withColumnRenamed("key", "trace_key")


def stream_irr_repair(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain exact IRR for streamed numbered lines despite duplicate or arbitrarily late data."""
    records = read_table(spark, sf_dir, "numbered_lines")
    reuses = _replay_in_batches(
        IrrRepair, records, F.col("line_id"), _write_parquet_batch
    )
    return reuses.withColumnRenamed("key", "trace_key")


def stream_log_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest each valid access from the log stream exactly once."""
    ingested_df = _replay_log(spark, sf_dir, LogIngest)
    return ingested_df.select(
        *ingested_df.drop("received_at", "is_late").columns, "is_late"
    )


def stream_reuse_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain reuse pairs from the log stream, correcting for arbitrarily late accesses."""
    return _replay_log(spark, sf_dir, ReusePairs)


def stream_key_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each key's access count and latest access from the log stream."""
    return _replay_log(spark, sf_dir, KeyState)


def stream_hourly_working_set(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Maintain each tenant's hourly working set from the log stream."""
    return _replay_log(spark, sf_dir, HourlyWorkingSet)


def stream_key_bursts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize each key's accesses into bursts using a 30-minute inactivity gap."""
    return _replay_log(spark, sf_dir, KeyBursts)


def _replay_log(
    spark: SparkSession, sf_dir: str, job_type: type[StreamJob]
) -> DataFrame:
    log = read_table(spark, sf_dir, "cache_log")
    arrival_col = micros(F.col("received_at"))
    return _replay_in_batches(job_type, log, arrival_col, _write_parquet_batch)


def _write_parquet_batch(part: DataFrame, path: str) -> None:
    part.write.parquet(path)


def _replay_in_batches(
    job_type: type[StreamJob],
    df: DataFrame,
    arrival_col: Column,
    write_batch: Callable[[DataFrame, str], None],
) -> DataFrame:
    """Stage a table in batches, resuming the job from its checkpoint to process each one."""
    spark = df.sparkSession
    input_dir = create_scratch_dir(spark)
    state_dir = create_scratch_dir(spark)
    job = job_type(_create_replay_session(spark, choose_file_count(df)), state_dir)
    for batch_index, batch_df in enumerate(
        split_by_range(df, arrival_col, REPLAY_BATCHES) or [df]
    ):
        write_batch(batch_df, f"{input_dir}/{batch_index}")
        job.run(FileSource(f"{input_dir}/*"))
    return job_type(spark, state_dir).read()


def _create_replay_session(spark: SparkSession, n_files: int) -> SparkSession:
    """Clone the session, capping shuffle partitions at the number the replay can use.

    Spark does not coalesce state partitions, and even empty ones write files in every batch.
    """
    max_partitions = max(n_files, spark.sparkContext.defaultParallelism)
    session = clone_session(
        spark, {_PARTITIONS: min(int(spark.conf.get(_PARTITIONS)), max_partitions)}
    )
    set_default_state_store(session)
    return session
