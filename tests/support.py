"""Shared test helpers: DataFrame builders, assertions and brute-force reference implementations."""

from collections.abc import Callable, Iterable, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reusetrace.plans.chunks import CHUNK_ROWS_SETTING


def make_df(spark: SparkSession, values: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in values]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def make_trace_df(
    spark: SparkSession, keys: Sequence, times: Sequence[int] | None = None
) -> DataFrame:
    key_type = "string" if keys and isinstance(keys[0], str) else "long"
    return make_df(
        spark, zip(times or range(len(keys)), keys), f"t long, key {key_type}"
    )


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by non-float values so rounding cannot affect the order."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    records = zip(*[table[name].to_pylist() for name in columns or table.column_names])
    return sorted(
        records,
        key=lambda row: [(v is None, v) for v in row if not isinstance(v, float)],
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(rows(actual), rows(expected)):
        assert actual_row == tuple(
            pytest.approx(v, 1e-9, nan_ok=True) if isinstance(v, float) else v
            for v in expected_row
        )


def run_sql(input_dir: Path, sql: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in a directory."""
    with duckdb.connect() as connection:
        for path in input_dir.glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def reference_irr(keys: Sequence, times: Sequence[int] | None = None) -> list[tuple]:
    """Compute ``(lo, hi, irr)`` for each key reuse by brute force."""
    times = times or range(len(keys))
    last_index = {}
    reuses = []
    for i, key in enumerate(keys):
        if key in last_index:
            reuses.append(
                (
                    times[last_index[key]],
                    times[i],
                    len(set(keys[last_index[key] + 1 : i])),
                )
            )
        last_index[key] = i
    return sorted(reuses)


def read_part_files(directory: Path | str) -> str:
    """Read and concatenate a directory's text part files in filename order."""
    return b"".join(
        part.read_bytes() for part in sorted(Path(directory).glob("part-*"))
    ).decode()


def snapshot_mtimes(directory: Path) -> dict:
    """Map each file under a directory to its modification time."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run an action and return the total shuffle records written by its Spark jobs."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    tracked_stage_ids = filter(
        spark.sparkContext.statusTracker().getStageInfo, stage_ids
    )
    return sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_stage_ids
    )


def measure_max_task_shuffle_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Return the maximum shuffle records read by a task, using 5,000-row chunks and one shuffle partition."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_stage_id = jvm_context.dagScheduler().nextStageId()
    with settings(spark, {CHUNK_ROWS_SETTING: 5000, "spark.sql.shuffle.partitions": 1}):
        action()
    jvm_context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, jvm_context.dagScheduler().nextStageId())
    task_lists = [
        jvm_context.statusStore().taskList(stage_id, 0, 1000) for stage_id in stage_ids
    ]
    task_metrics = [
        tasks.apply(i).taskMetrics()
        for tasks in task_lists
        for i in range(tasks.size())
    ]
    return max(
        metrics.get().shuffleReadMetrics().recordsRead()
        for metrics in task_metrics
        if metrics.nonEmpty()
    )


@contextmanager
def settings(spark: SparkSession, values: dict):
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
