"""Concatenate part files that were written in parallel, without sorting or parsing them again.

File systems with native concat, such as HDFS, only relink blocks. On mounted file systems, tasks
copy parts to their offsets in parallel. Object stores support neither, so a single task streams
each output file.
"""

import os
import shutil
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import SparkSession

from reusetrace.sources import files
from reusetrace.sources.raw_bytes import LF, resolve_file_system

_CAN_CONCAT = "fs.capability.paths.concat"
_BUFFER_BYTES = 1 << 22


def write_concatenated(
    spark: SparkSession, path: str, write: Callable[[str], None], *, single_file: bool
) -> None:
    """Write part files with ``write(directory)`` and concatenate them in name order.

    With ``single_file``, all parts are concatenated; otherwise, only those that a line spans. The
    work happens in this run's staging directory, which is renamed to ``path`` on completion.
    ``path`` must not already exist.
    """

    def write_and_concat(draft: str) -> None:
        write(draft)
        filesystem, _ = files.locate(spark, draft)
        groups, extend_group = [], False
        for part in files.glob(spark, f"{draft}/part-*"):
            hadoop_path = files.locate(spark, part)[1]
            if size := filesystem.getFileStatus(hadoop_path).getLen():
                groups += [] if extend_group else [[]]
                groups[-1].append((part, size))
                extend_group = (
                    single_file or _read_last_byte(filesystem, hadoop_path, size) != LF
                )
            else:
                filesystem.delete(hadoop_path, False)
        if not groups:
            filesystem.createNewFile(files.locate(spark, f"{draft}/part-00000.txt")[1])
        _join(spark, draft, [group for group in groups if len(group) > 1])

    files.require_path_absent(spark, path)
    files.write_once(spark, path, write_and_concat)


def _read_last_byte(filesystem, hadoop_path, size: int) -> int:
    with closing(filesystem.open(hadoop_path)) as stream:
        stream.seek(size - 1)
        return stream.read()


def _join(
    spark: SparkSession, draft: str, groups: Sequence[Sequence[tuple[str, int]]]
) -> None:
    """Replace each group of ``(part, size)`` with one concatenated file, preserving name order."""
    filesystem, hadoop_path = files.locate(spark, draft)
    can_concat = filesystem.hasPathCapability(hadoop_path, _CAN_CONCAT)
    copy_ops = []
    for group in groups:
        parts, sizes = zip(*group)
        target = f"{parts[0].removesuffix('.txt')}-joined.txt"
        if can_concat:
            sources = spark.sparkContext._gateway.new_array(
                spark._jvm.org.apache.hadoop.fs.Path, len(parts)
            )
            sources[:] = [files.locate(spark, part)[1] for part in parts]
            filesystem.createNewFile(files.locate(spark, target)[1])
            filesystem.concat(files.locate(spark, target)[1], sources)
        else:
            copy_ops += zip([target] * len(parts), accumulate(sizes, initial=0), parts)
    if copy_ops:
        columns = dict(zip(("target", "offset", "part"), zip(*copy_ops)))
        ops_df = spark.createDataFrame(pa.table(columns))
        if filesystem.getUri().getScheme() == "file":
            n_tasks = min(len(copy_ops), spark.sparkContext.defaultParallelism)
            copy_df = ops_df.repartition(n_tasks, "part").mapInArrow(
                _copy_parts_at_offsets, ops_df.schema
            )
        else:
            sorted_df = ops_df.repartition(len(groups), "target").sortWithinPartitions(
                *ops_df.columns
            )
            copy_df = sorted_df.mapInArrow(_copy_parts_sequentially, ops_df.schema)
        copy_df.write.format("noop").mode("append").save()
    for part, _ in (entry for group in groups for entry in group):
        filesystem.delete(files.locate(spark, part)[1], False)


def _copy_parts_at_offsets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for target, offset, part in zip(*batch.to_pydict().values()):
            target_fd = os.open(
                resolve_file_system(target)[1], os.O_WRONLY | os.O_CREAT, 0o666
            )
            with open(target_fd, "wb") as sink, open(
                resolve_file_system(part)[1], "rb"
            ) as source:
                sink.seek(offset)
                shutil.copyfileobj(source, sink, _BUFFER_BYTES)
        yield batch


def _copy_parts_sequentially(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    copy_ops = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for target, target_ops in groupby(copy_ops, lambda row: row[0]):
        filesystem, path = resolve_file_system(target)
        with filesystem.open_output_stream(path, None) as sink:
            for *_, part in target_ops:
                with filesystem.open_input_stream(
                    resolve_file_system(part)[1], None
                ) as source:
                    shutil.copyfileobj(source, sink, _BUFFER_BYTES)
    yield from ()
