"""A sparse index for random access to the lines of raw trace files.

Files are split into *blocks* of whole lines. The index stores one row per block, with its file,
byte range and first line number, but no line contents. Line numbers match those assigned by
:func:`~reusetrace.sources.readers.read_trace`: consecutive across files in name order.
Files that arrive later are appended as a new part, without opening already indexed files.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.functions.arrays import to_int64_array
from reusetrace.indexes.storage import Axis, ChunkTable, Index
from reusetrace.operators.ranges import endpoint_keys, validate_bounds
from reusetrace.plans.chunks import CHUNK, Chunks, cogroup
from reusetrace.plans.ordered import number_rows, with_adjacent, with_running_totals
from reusetrace.plans.scratch import materialize
from reusetrace.sources.files import find_completed_attempt
from reusetrace.sources.layouts import parse_raw
from reusetrace.sources.lines import file_sort_key
from reusetrace.sources.quarantine import quarantine_invalid_rows
from reusetrace.sources.raw_bytes import (
    BYTE_ORDER_MARK,
    split_into_byte_spans,
    list_files,
    open_with_size_check,
    split_lines,
    find_line_starts,
)

BLOCK_BYTES = 1 << 18

_BLOCKS_PER_SPAN = 32
_BLOCKS_SCHEMA = (
    "file string, file_size long, opens_file boolean, start long, n_lines long"
)
_LINES_SCHEMA = "t long, file string, file_no long, offset long, position long, size long, line binary"


class _IndexState(NamedTuple):
    """Read options and indexing progress. ``digest`` hashes the file names, sizes and mtimes."""

    block_bytes: int
    keep_marks: bool
    digest: int | None = None
    last_file: str | None = None
    n_files: int = 0
    n_bytes: int = 0
    n_lines: int = 0
    n_chunks: int = 0

    def lacks(self, file: Column) -> Column:
        return file_sort_key(file) > file_sort_key(F.lit(self.last_file or ""))


class LineIndex(Index):
    """A line number index over raw files. Reads fail if a file's size changed after indexing."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.chunks, self._progress = Axis.of(self._parts), _IndexState(
            **self._manifest["progress"]
        )
        self.n_lines = self.chunks.rows
        self._blocks = self._table("blocks")

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        trace_path: str,
        path: str,
        *,
        block_bytes: int = BLOCK_BYTES,
        keep_marks: bool = False,
    ) -> "LineIndex":
        """Index raw files in one scan and open the result. ``path`` must hold no completed index.

        Args:
            block_bytes: Approximate number of bytes read to fetch one line.
            keep_marks: Treat a byte order mark at the start of a file as part of its first line.
        """
        initial_state = _IndexState(block_bytes, keep_marks)
        return cls._publish(
            spark,
            path,
            partial(_add_files, list_files(spark, trace_path), initial_state),
        )

    @classmethod
    def catch_up(cls, spark: SparkSession, trace_path: str, path: str) -> "LineIndex":
        """Return an index of all current files, building or extending it as needed."""
        if find_completed_attempt(spark, path):
            return cls(spark, path).extend(trace_path)
        return cls.build(spark, trace_path, path)

    def extend(self, trace_path: str) -> "LineIndex":
        """Append any files whose names sort after the indexed ones and return the updated index.

        Raises:
            FileExistsError: An indexed file was changed or deleted, or a new one sorts among them.
        """
        listing = list_files(self.spark, trace_path)
        is_indexed = ~self._progress.lacks(F.col("file"))
        full_digest, indexed_digest = listing.agg(
            _digest(F.lit(True)), _digest(is_indexed)
        ).first()
        if indexed_digest != self._progress.digest:
            raise FileExistsError(f"{self._path} holds the index of other files")
        if full_digest == indexed_digest:
            return self
        return self._append(partial(_add_files, listing, self._progress))

    def read_lines(self, lo: int, hi: int) -> DataFrame:
        """Return ``(t, line_text)`` for lines ``lo`` through ``hi``, reading only their blocks."""
        lo, hi = max(lo, 0), min(hi, self.n_lines - 1)
        # A block is listed in every chunk it overlaps. Deduplicate to the first requested chunk.
        blocks = (
            self._blocks.between(*self.chunks.span(self.spark, lo, hi))
            .filter(f"last_t >= {lo} AND first_t <= {hi}")
            .withColumn("first_asked", F.greatest("first_t", F.lit(lo)))
            .filter(self.chunks.index("first_asked") == F.col(CHUNK))
        )

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in (block for batch in batches for block in batch.to_pylist()):
                line_numbers = np.arange(block["first_t"], block["last_t"] + 1)
                yield pa.record_batch(
                    {"t": line_numbers, "line": _read_block_lines(block)[0]}
                )

        lines = self.chunks.route(blocks).mapInArrow(read_blocks, "t long, line binary")
        return lines.filter(F.col("t").between(lo, hi)).selectExpr(
            "t", "string(line) AS line_text"
        )

    def read_trace(
        self,
        lo: int,
        hi: int,
        *,
        integer_keys: bool = False,
        quarantine: str | None = None,
    ) -> DataFrame:
        """Read ``(t, key)`` from ``lo`` to ``hi``. Invalid lines raise unless ``quarantine`` is set."""
        parsed = parse_raw(self.read_lines(lo, hi), integer_keys=integer_keys)
        return quarantine_invalid_rows(
            parsed, "t", "line_text", quarantine=quarantine
        ).select("t", "key")

    def lines_at(self, times: DataFrame) -> DataFrame:
        """Return ``t, file, file_no, offset, position, size, line_text`` per distinct valid ``t``.

        ``offset`` is the line's byte offset within its file and ``position`` its offset across all
        files. ``size`` includes the line terminator. ``file_no`` numbers files with lines from 1.
        """
        valid_times = times.select("t").filter(F.col("t").between(0, self.n_lines - 1))
        requests = self.chunks.label(valid_times.distinct())
        blocks = self._blocks.of_chunks(self.chunks.label(valid_times))
        lines = cogroup(
            self.chunks.route(blocks),
            self.chunks.route(requests),
            _read_requested_lines,
            _LINES_SCHEMA,
        )
        return lines.withColumn("line_text", F.col("line").cast("string")).drop("line")

    def locate(self, ranges: DataFrame, *, quarantine: str | None = None) -> DataFrame:
        """Add each endpoint's ``file``, ``offset`` and ``line``, plus ``n_files`` and ``n_bytes``.

        Incomplete, inverted or out-of-bounds ranges are written to ``quarantine`` with the
        rejection reason. If ``quarantine`` is not set, they raise an error.
        """
        valid_ranges = quarantine_invalid_rows(
            validate_bounds(ranges, self.chunks), *ranges.columns, quarantine=quarantine
        )
        lines = self.lines_at(
            valid_ranges.select(F.explode(F.array("lo", "hi")).alias("t"))
        )
        located = endpoint_keys(
            valid_ranges, lines.select("t", F.struct("*").alias("key"))
        )
        field_aliases = {
            "file": "file",
            "offset": "offset",
            "line": "line_text",
        }.items()
        return located.selectExpr(
            "* EXCEPT (lo_key, hi_key)",
            *[
                f"{bound}_key.{field} AS {bound}_{alias}"
                for bound in ("lo", "hi")
                for alias, field in field_aliases
            ],
            "hi_key.file_no - lo_key.file_no + 1 AS n_files",
            "hi_key.position + hi_key.size - lo_key.position AS n_bytes",
        )


def _digest(is_included: Column) -> Column:
    return F.bit_xor(F.when(is_included, F.xxhash64("file", "file_size", "modified")))


def _add_files(listing: DataFrame, before: _IndexState, folder: str) -> dict:
    """Write the blocks of the listed files that are not indexed yet, and return the manifest."""
    file = F.col("file")
    is_first_block = F.col("opens_file").cast("long")
    digest, last_file = listing.agg(
        _digest(F.lit(True)), F.max(file_sort_key(file)).file
    ).first()
    find_blocks = partial(
        _find_blocks, block_bytes=before.block_bytes, keep_marks=before.keep_marks
    )
    spans = split_into_byte_spans(
        listing.filter(before.lacks(file)), _BLOCKS_PER_SPAN * before.block_bytes
    )
    new_blocks = materialize(spans.mapInArrow(find_blocks, _BLOCKS_SCHEMA))
    metrics = {
        "n_files": is_first_block,
        "n_bytes": is_first_block * F.col("file_size"),
        "n_lines": F.col("n_lines"),
    }
    deltas = (
        new_blocks.agg(*[F.sum(metric).alias(name) for name, metric in metrics.items()])
        .fillna(0)
        .first()
    )
    totals = {name: getattr(before, name) + deltas[name] for name in metrics}

    chunks = Chunks.dense(listing.sparkSession, deltas.n_lines, first=before.n_lines)
    chunk_bounds = (
        chunks.index(bound) + before.n_chunks for bound in ("first_t", "last_t")
    )
    blocks = chunks.route(
        _number_blocks(new_blocks, before).withColumn(
            CHUNK, F.explode(F.sequence(*chunk_bounds))
        )
    )
    new_state = before._replace(
        digest=digest,
        last_file=last_file,
        n_chunks=before.n_chunks + chunks.count,
        **totals,
    )
    return {
        "progress": new_state._asdict(),
        "chunks": chunks.to_json(),
        "blocks": ChunkTable.write(
            blocks, f"{folder}/blocks", chunks.count, ["first_t"]
        ),
    }


def _find_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int, keep_marks: bool
) -> Iterator[pa.RecordBatch]:
    """Group lines that start in the same ``block_bytes`` interval of a file into one block."""
    for batch in batches:
        for file_path, file_size, start, end in zip(*batch.to_pydict().values()):
            with open_with_size_check(file_path, file_size) as file:
                read_offset = max(start - 1, 0)
                data = file.read_at(end - read_offset, read_offset)
            line_starts = find_line_starts(data) + read_offset
            first_line_start = -1
            if start == 0:
                first_line_start = len(BYTE_ORDER_MARK) * (
                    not keep_marks and data.startswith(BYTE_ORDER_MARK)
                )
                line_starts = (
                    np.append(first_line_start, line_starts)
                    if first_line_start < file_size
                    else line_starts
                )
            block_ids = line_starts // block_bytes
            _, first_indices, n_lines = np.unique(
                block_ids, return_index=True, return_counts=True
            )
            file_metadata = {"file": file_path, "file_size": file_size}
            yield pa.record_batch(
                {
                    name: pa.repeat(value, len(first_indices))
                    for name, value in file_metadata.items()
                }
                | {
                    "opens_file": line_starts[first_indices] == first_line_start,
                    "start": line_starts[first_indices],
                    "n_lines": n_lines,
                }
            )


def _number_blocks(blocks: DataFrame, before: _IndexState) -> DataFrame:
    """Add each block's ``end`` offset and line range, and its file's number and byte position."""
    with_sort_key = blocks.withColumn("name", file_sort_key(F.col("file")))
    ordered, chunks = number_rows(with_sort_key, ["name", "start"])
    is_first_block = F.col("opens_file").cast("long")
    increments = {
        "lines": F.col("n_lines"),
        "file_no": is_first_block,
        "bytes": is_first_block * F.col("file_size"),
    }
    running_totals = with_running_totals(ordered.drop("name"), chunks, increments)
    return with_adjacent(
        running_totals, chunks, "next", "start", "opens_file"
    ).selectExpr(
        "file",
        "file_size",
        f"{before.n_files} + file_no AS file_no",
        f"{before.n_bytes} + bytes - file_size AS file_position",
        "start",
        "if(NOT next_opens_file, next_start, file_size) AS end",
        f"{before.n_lines} + lines - n_lines AS first_t",
        f"{before.n_lines} + lines - 1 AS last_t",
    )


def _read_block_lines(block: dict) -> tuple[pa.Array, np.ndarray]:
    with open_with_size_check(block["file"], block["file_size"]) as file:
        lines, offsets = split_lines(
            file.read_at(block["end"] - block["start"], block["start"])
        )
    if len(lines) != block["last_t"] - block["first_t"] + 1:
        raise OSError(f"{block['file']} has changed: its lines are not where they were")
    return lines, offsets + block["start"]


def _read_requested_lines(blocks: pa.Table, asked: pa.Table) -> pa.Table:
    times = np.sort(to_int64_array(asked, "t"))
    tables = []
    for block in blocks.to_pylist():
        block_times = times[
            slice(*times.searchsorted([block["first_t"], block["last_t"] + 1]))
        ]
        if len(block_times):
            (lines, offsets), line_indices = (
                _read_block_lines(block),
                block_times - block["first_t"],
            )
            columns = {
                "t": block_times,
                "file": pa.repeat(block["file"], len(block_times)),
                "file_no": pa.repeat(block["file_no"], len(block_times)),
                "offset": offsets[line_indices],
                "position": offsets[line_indices] + block["file_position"],
                "size": np.diff(offsets)[line_indices],
                "line": lines.take(line_indices),
            }
            tables.append(pa.table(columns))
    return pa.concat_tables(tables) if tables else pa.table({})
