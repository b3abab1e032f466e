"""File and directory utilities for any file system that Spark supports.

These helpers never overwrite or delete a path. Output is written to a sibling staging directory and
renamed on completion, so an interrupted run never leaves partial output at the final path.
"""

import re
import uuid
from collections.abc import Callable
from contextlib import closing
from itertools import count

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

SUCCESS_MARKER = "_SUCCESS"


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = locate(spark, path)
    return filesystem.exists(hadoop_path)


def file_order(name: str) -> tuple:
    """Return a natural sort key, so that ``part-9`` sorts before ``part-10``."""
    parts = re.split(r"([0-9]+)", name)
    return [int(part) if index % 2 else part for index, part in enumerate(parts)], name


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern, in natural sort order."""
    filesystem, hadoop_path = locate(spark, pattern)
    statuses = filesystem.globStatus(hadoop_path) or []
    return sorted((status.getPath().toString() for status in statuses), key=file_order)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if exists(spark, path):
        raise FileExistsError(f"output path already exists: {path}")


def write_success_marker(spark: SparkSession, folder: str) -> None:
    """Create the success marker, even if the cluster's output committer is configured not to."""
    filesystem, marker_path = locate(spark, f"{folder}/{SUCCESS_MARKER}")
    filesystem.createNewFile(marker_path)


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file without running a Spark job."""
    filesystem, hadoop_path = locate(spark, path)
    with closing(filesystem.create(hadoop_path, False)) as stream:
        stream.write(text.encode())


def read_small_file(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = locate(spark, path)
    with closing(filesystem.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def get_sibling_path(path: str, suffix: str) -> str:
    """Return the sibling path ``<path>.<suffix>``."""
    return f"{path.rstrip('/')}.{suffix}"


def _list_attempt_paths(spark: SparkSession, path: str) -> tuple[list[str], str]:
    """Return the existing attempts (``path``, ``path.retry-1``, ...) and the next unused path."""
    attempts, candidate = [], path
    for retry in count(1):
        if not exists(spark, candidate):
            return attempts, candidate
        attempts.append(candidate)
        candidate = get_sibling_path(path, f"retry-{retry}")


def get_next_attempt_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` if it does not exist, otherwise the first unused ``path.retry-N``."""
    return _list_attempt_paths(spark, path)[1]


def find_completed_attempt(spark: SparkSession, path: str) -> str | None:
    """Return the latest attempt directory for ``path`` that has a success marker, if any."""
    attempts, _ = _list_attempt_paths(spark, path)
    return next(
        (p for p in attempts[::-1] if exists(spark, f"{p}/{SUCCESS_MARKER}")), None
    )


def resolve_read_path(spark: SparkSession, path: str) -> str:
    """Return the completed attempt for ``path``, or ``path`` itself for files with no marker."""
    completed_path = find_completed_attempt(spark, path)
    if completed_path is None and exists(spark, f"{path}/_temporary"):
        raise FileNotFoundError(f"the writing of {path} has not been finished")
    return completed_path or path


def write_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> str:
    """Return the completed directory for ``path``, calling ``write(staging_dir)`` if none exists.

    The result is ``path`` itself, or ``path.retry-N`` if ``path`` holds an incomplete write.
    """
    output_dir = find_completed_attempt(spark, path)
    if output_dir is None:
        staging_dir = get_sibling_path(path, f"partial-{uuid.uuid4().hex[:8]}")
        write(staging_dir)
        output_dir = get_next_attempt_path(spark, path)
        filesystem, source_path = locate(spark, staging_dir)
        if not filesystem.rename(source_path, locate(spark, output_dir)[1]):
            raise OSError(
                f"the complete store {staging_dir} could not be published as {output_dir}"
            )
        write_success_marker(spark, output_dir)
    return output_dir


def hash_file_listing(spark: SparkSession, path: str, salt: str = "") -> str:
    """Hash file paths, sizes and modification times without opening the files."""
    metadata_hash = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.agg(F.hex(F.xxhash64(metadata_hash, F.lit(salt)))).first()[0]


def init_work_folder(
    spark: SparkSession, work_path: str, input_path: str, **options
) -> None:
    """Record a fingerprint of the input file metadata and the options in the work directory.

    Raises:
        FileExistsError: The directory holds completed stages for different input or options.
    """
    fingerprint = hash_file_listing(spark, input_path, repr(sorted(options.items())))
    claim_markers = glob(spark, f"{work_path}/_claim-*")
    if not claim_markers or not claim_markers[-1].endswith(f"-{fingerprint}"):
        if glob(spark, f"{work_path}/*/{SUCCESS_MARKER}"):
            raise FileExistsError(
                f"{work_path} holds the work of another input or other options"
            )
        filesystem, marker = locate(
            spark, f"{work_path}/_claim-{len(claim_markers)}-{fingerprint}"
        )
        filesystem.createNewFile(marker)
