"""A data source that writes bytes verbatim, without the line endings Spark's text sink adds.

Rows are ``(name, data)``. Within a task, consecutive rows with the same name are streamed to that
file, so a file, or even a single line, can be far larger than any row or the available memory.
"""

import uuid
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.datasource import (
    DataSource,
    DataSourceArrowWriter,
    WriterCommitMessage,
)
from pyspark.sql.types import StructType

from reusetrace.sources import files
from reusetrace.sources.raw_bytes import resolve_file_system

_BUFFER_BYTES = 1 << 20


class ExactBytesDataSource(DataSource):
    """Byte sink. Once registered, use ``df.write.format("exact_bytes").mode("append").save(path)``."""

    @classmethod
    def name(cls) -> str:
        return "exact_bytes"

    def writer(self, schema: StructType, overwrite: bool) -> "ExactBytesWriter":
        if overwrite:
            raise ValueError("exact_bytes overwrites nothing")
        return ExactBytesWriter(self.options["path"])


class ExactBytesWriter(DataSourceArrowWriter):
    """Writes each file to a temporary path and then renames it, so task retries are idempotent."""

    def __init__(self, folder: str):
        self.folder = folder

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        filesystem, output_dir = resolve_file_system(self.folder)
        rows = (row for batch in iterator for row in zip(*batch.to_pydict().values()))
        for file_name, file_rows in groupby(rows, lambda row: row[0]):
            temp_path = f"{output_dir}/.{uuid.uuid4().hex}"
            with filesystem.open_output_stream(
                temp_path, None, _BUFFER_BYTES
            ) as stream:
                for _, data in file_rows:
                    stream.write(data)
            filesystem.move(temp_path, f"{output_dir}/{file_name}")
        return WriterCommitMessage()


def write_bytes(df: DataFrame, folder: str) -> None:
    """Write ``(name, data)`` rows to a new directory. Rows sharing a name must be consecutive."""
    spark = df.sparkSession
    files.require_path_absent(spark, folder)
    filesystem, hadoop_path = files.locate(spark, folder)
    filesystem.mkdirs(hadoop_path)
    spark.dataSource.register(ExactBytesDataSource)
    # Spark resolves Python data sources via the thread's active session, which new threads lack.
    spark._jsparkSession.setActiveSession(spark._jsparkSession)
    writer = df.selectExpr("name", "binary(data)").write.format(
        ExactBytesDataSource.name()
    )
    writer.mode("append").save(filesystem.makeQualified(hadoop_path).toString())
