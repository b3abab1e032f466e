"""Materialize intermediate tables in the cluster's shared checkpoint directory.

Materializing truncates lineage, survives executor loss and gives Spark accurate sizes for join
planning. Each scratch directory has a unique random name, and only those created here are deleted.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from reusetrace.sources.files import locate

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scoped_dirs: ContextVar[list | None] = ContextVar("scratch_folders", default=None)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_dir(spark: SparkSession) -> str:
    """Create an empty directory, deleted when the scratch scope (or, if none, the application) exits."""
    scratch_dir = (
        f"{_get_checkpoint_dir(spark).rstrip('/')}/reusetrace-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = locate(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    scope = _scoped_dirs.get()
    if scope is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scope.append((fs, hadoop_path))
    return scratch_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch directories created in the block or decorated function when it exits."""
    created_dirs = []
    token = _scoped_dirs.set(created_dirs)
    try:
        yield
    finally:
        _scoped_dirs.reset(token)
        for fs, hadoop_path in created_dirs:
            fs.delete(hadoop_path, True)


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to a scratch table and read it back in ``spark`` (default: its own session)."""
    spark = spark or df.sparkSession
    path = f"{create_scratch_dir(spark)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
