"""Random-access byte reads inside tasks, which Spark's built-in sources do not support.

Tasks open files through PyArrow, so the files must be uncompressed and stored on a mounted file
system, HDFS, S3, Google Cloud Storage or Azure.
"""

import math
import re

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.plans.chunks import MAX_TASKS

LF, CR = b"\n\r"
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_TASK_BYTES = 1 << 27
_COMPRESSED = r"\.(bz2|deflate|gz|lz4|snappy|zst)$"
_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_connections: dict[str, tuple[fs.FileSystem, str]] = {}


def resolve_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop-style URI."""
    scheme, host, path = re.fullmatch(
        r"(?:(\w+):(?://([^/]*))?)?(.*)", uri, re.S
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), path
    base_uri = f"{_SCHEMES.get(scheme, scheme)}://{host or ''}/"
    if base_uri not in _connections:
        _connections[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _connections[base_uri]
    return filesystem, root.rstrip("/") + path


def open_with_size_check(uri: str, expected_size: int) -> pa.NativeFile:
    """Open a file for random access, failing if its size changed since offsets were computed."""
    filesystem, path = resolve_file_system(uri)
    file = filesystem.open_input_file(path)
    if file.size() != expected_size:
        file.close()
        raise OSError(f"{uri} has changed: it had {expected_size} bytes")
    return file


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return ``(file, file_size, modified)`` for the non-empty files currently in a directory."""
    files_df = spark.read.format("binaryFile").load(path).filter("length > 0")
    return files_df.selectExpr(
        "path AS file", "length AS file_size", "modificationTime AS modified"
    )


def split_into_byte_spans(files_df: DataFrame, span_bytes: int) -> DataFrame:
    """Split files into ``(file, file_size, start, end)`` spans, distributed evenly across tasks."""
    spark = files_df.sparkSession
    sizes_df = files_df.select("file", "file_size")
    compressed_expr = F.max(F.when(F.col("file").rlike(_COMPRESSED), F.col("file")))
    total_bytes, compressed_file = sizes_df.agg(
        F.sum("file_size"), compressed_expr
    ).first()
    if compressed_file:
        raise ValueError(
            f"a compressed file cannot be read at an offset: {compressed_file}"
        )
    n_tasks = max(
        spark.sparkContext.defaultParallelism,
        math.ceil((total_bytes or 0) / _TASK_BYTES),
    )
    return (
        sizes_df.selectExpr(
            "*", f"explode(sequence(0L, file_size - 1, {span_bytes}L)) AS start"
        )
        .selectExpr("*", f"least(start + {span_bytes}, file_size) AS end")
        .repartition(min(n_tasks, MAX_TASKS), "file", "start")
    )


def find_line_starts(data: bytes) -> np.ndarray:
    """Return the offsets of the bytes that follow a line ending (LF, CRLF or CR)."""
    values = np.frombuffer(data, np.uint8)
    previous, current = values[:-1], values[1:]
    return np.flatnonzero((previous == LF) | (previous == CR) & (current != LF)) + 1


def split_lines(data: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return the lines without line endings, and their start offsets followed by ``len(data)``."""
    values = np.frombuffer(data, np.uint8)
    line_offsets = np.concatenate([[0], find_line_starts(data), [len(data)]])
    ends = line_offsets[1:]
    for ending in (LF, CR):
        ends = ends - ((ends > line_offsets[:-1]) & (values[ends - 1] == ending))
    value_offsets = np.append(np.column_stack([line_offsets[:-1], ends]), len(data))
    buffers = [None, pa.py_buffer(value_offsets), pa.py_buffer(data)]
    lines_and_endings = pa.Array.from_buffers(pa.large_binary(), 2 * len(ends), buffers)
    return (
        lines_and_endings.take(2 * np.arange(len(ends))).cast(pa.binary()),
        line_offsets,
    )
