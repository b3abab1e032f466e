"""What all indexes share: Parquet tables that are read a few chunks at a time, and manifests.

An index is a row of *parts*, each for one stretch of the trace. The first is the index's folder and
the later ones lie inside it. A part never changes, so an index can grow while it is being read.
"""

import json
import math
from collections.abc import Callable, Container, Sequence
from itertools import accumulate
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reusetrace.plans.chunks import CHUNK, MAX_LISTED, MAX_TASKS, Chunks, task_count
from reusetrace.plans.scratch import scratch_scope
from reusetrace.sources import files

_FOLDER = "block"
_MANIFEST = "_manifest.json"


class Part(NamedTuple):
    folder: str
    manifest: dict


class Axis:
    """The chunks of successive stretches of time, numbered on from one stretch to the next."""

    def __init__(self, stretches: Sequence[Chunks]):
        self.stretches = stretches
        *self.bases, self.count = accumulate(
            (each.count for each in stretches), initial=0
        )
        filled = [each for each in stretches if each.rows] or stretches
        self.first = filled[0].first
        self.last = filled[-1].last
        self.rows = sum(each.rows for each in stretches)

    @classmethod
    def of(cls, parts: Sequence[Part], *later: Chunks) -> "Axis":
        return cls(
            [*(Chunks.from_json(part.manifest["chunks"]) for part in parts), *later]
        )

    def index(self, time: str) -> Column:
        """The chunk of the time in a column. A time between two stretches goes to the earlier."""

        def among(first: int, end: int) -> Column:
            middle = (first + end) // 2
            if middle == first:
                return self.stretches[first].index(time) + self.bases[first]
            is_later = F.col(time) >= self.stretches[middle].first
            return F.when(is_later, among(middle, end)).otherwise(among(first, middle))

        return among(0, len(self.stretches))

    def label(self, frame: DataFrame) -> DataFrame:
        """Add the ``CHUNK`` of each row's ``t``."""
        return frame.withColumn(CHUNK, self.index("t"))

    def route(self, frame: DataFrame) -> DataFrame:
        """Send each row to the task of its ``CHUNK``."""
        return frame.repartitionById(task_count(frame.sparkSession, self.count), CHUNK)

    def span(self, spark: SparkSession, lo: int, hi: int) -> tuple[int, int]:
        """The chunks of two times."""
        ends = spark.sql(f"VALUES (bigint({lo}), bigint({hi})) AS ends(lo, hi)")
        return tuple(ends.select(self.index("lo"), self.index("hi")).first())


class _TableSegment(NamedTuple):
    path: str
    schema: dict
    per_folder: int
    folders: list[int]


class ChunkTable:
    """A table partitioned by its ``CHUNK``, or by runs of chunks where these are very many.

    Each of some parts holds a piece of it. Partitions are pruned before the scan is planned, so the
    others are not even listed.
    """

    def __init__(self, spark: SparkSession, parts: Sequence[Part], name: str):
        self._spark = spark
        self._pieces = [
            _TableSegment(f"{part.folder}/{name}", **part.manifest[name])
            for part in parts
        ]
        self.schema = StructType.fromJson(self._pieces[0].schema)

    @staticmethod
    def write(
        rows: DataFrame, path: str, n_chunks: int, order_by: Sequence[str]
    ) -> dict:
        """Store a spread frame, and return the fields that describe the table, for a manifest."""
        per_folder = math.ceil(n_chunks / MAX_TASKS)
        foldered = rows.withColumn(_FOLDER, F.expr(f"int({CHUNK} DIV {per_folder})"))
        ordered = foldered.sortWithinPartitions(_FOLDER, CHUNK, *order_by)
        ordered.write.partitionBy(_FOLDER).parquet(path)
        written = files.glob(rows.sparkSession, f"{path}/{_FOLDER}=*")
        folders = [int(folder.rpartition("=")[2]) for folder in written]
        return {
            "schema": rows.schema.jsonValue(),
            "per_folder": per_folder,
            "folders": folders,
        }

    def between(self, first: int, last: int) -> DataFrame:
        """The rows of some consecutive chunks."""
        rows = self._read(lambda size: range(first // size, last // size + 1))
        return rows.filter(F.col(CHUNK).between(first, last))

    def of_numbers(self, numbers: Sequence[int]) -> DataFrame:
        """The rows of some listed chunks."""
        rows = self._read(lambda size: {number // size for number in numbers})
        return rows.filter(f"{CHUNK} IN ({', '.join(map(str, numbers)) or 'NULL'})")

    def of_chunks(self, asked: DataFrame) -> DataFrame:
        """The rows of the chunks that a frame's ``CHUNK`` names."""
        wanted = asked.select(CHUNK).distinct()
        numbers = [row[0] for row in wanted.limit(MAX_LISTED + 1).collect()]
        if len(numbers) <= MAX_LISTED:
            return self.of_numbers(numbers)

        def folders_of(size: int) -> set[int]:
            return set(wanted.selectExpr(f"collect_set({CHUNK} DIV {size})").first()[0])

        return (
            self._read(folders_of)
            .join(wanted, CHUNK, "semi")
            .select(*self.schema.names)
        )

    def _read(self, folders_of: Callable[[int], Container[int]]) -> DataFrame:
        """The rows of the folders that are wanted, given how many chunks a folder holds."""
        wanted = {
            size: folders_of(size)
            for size in {piece.per_folder for piece in self._pieces}
        }
        paths = [
            f"{piece.path}/{_FOLDER}={number}"
            for piece in self._pieces
            for number in piece.folders
            if number in wanted[piece.per_folder]
        ]
        return self._spark.read.schema(self.schema).parquet(*paths)


class Index:
    """The parts that were complete when it was opened. One writer at a time may add a part.

    A part gets its name and its success marker only when all of it is written.

    Raises:
        FileNotFoundError: There is no complete index of this kind at the path.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = path
        self._parts = []
        while part := _load_committed_part(spark, self._next_path()):
            self._parts.append(part)
        self._manifest = self._parts[-1].manifest if self._parts else {}
        if type(self).__name__ not in self._manifest.get("kinds", []):
            raise FileNotFoundError(
                f"there is no complete {type(self).__name__} at {path}"
            )

    @classmethod
    def _publish(
        cls, spark: SparkSession, path: str, write: Callable[[str], dict]
    ) -> Self:
        """Open the index that ``write(folder)`` makes, given that it returns the manifest."""
        cls._write_part(spark, path, write)
        return cls(spark, path)

    def _append(self, write: Callable[[str], dict]) -> Self:
        """Open this index with one more part, which is made as in :meth:`_publish`."""
        if (kind := self._manifest["kinds"][0]) != type(self).__name__:
            raise TypeError(f"{self._path} holds a {kind} and must be extended as one")
        self._write_part(self.spark, self._next_path(), write)
        return type(self)(self.spark, self._path)

    @classmethod
    def _write_part(
        cls, spark: SparkSession, path: str, write: Callable[[str], dict]
    ) -> None:
        if files.find_completed_attempt(spark, path):
            raise FileExistsError(f"output path already exists: {path}")
        kinds = [kind.__name__ for kind in cls.__mro__ if issubclass(kind, Index)]

        @scratch_scope()
        def write_all(folder: str) -> None:
            manifest = json.dumps({**write(folder), "kinds": kinds})
            files.write_small_file(spark, f"{folder}/{_MANIFEST}", manifest)

        files.write_once(spark, path, write_all)

    def _next_path(self) -> str:
        return (
            f"{self._parts[0].folder}/stretch-{len(self._parts)}"
            if self._parts
            else self._path
        )

    def _table(self, name: str) -> ChunkTable:
        return ChunkTable(self.spark, self._parts, name)


def _load_committed_part(spark: SparkSession, path: str) -> Part | None:
    folder = files.find_completed_attempt(spark, path)
    if folder is None or not files.exists(spark, f"{folder}/{_MANIFEST}"):
        return None
    return Part(
        folder, json.loads(files.read_small_file(spark, f"{folder}/{_MANIFEST}"))
    )
