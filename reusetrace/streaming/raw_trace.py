"""Compute exact IRR from a directory of rotated raw trace files as each reuse completes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.jobs.incremental import IrrTable
from reusetrace.sources.batch_tables import BatchTable
from reusetrace.sources.files import file_order
from reusetrace.sources.layouts import parse_raw
from reusetrace.sources.lines import number_lines, with_line_ids, with_source_metadata
from reusetrace.sources.quarantine import filter_valid, filter_rejected
from reusetrace.streaming.feed import FileSource, StreamJob


class RawTraceIrr(StreamJob):
    """Append each reuse interval of a raw trace, with its IRR, in the batch that completes it.

    Files must arrive in name order. IRR depends on all other keys, so per-key streaming state does
    not apply. The table of open rows serves as the state instead, and keys never expire.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._table = IrrTable(spark, f"{path}/irr", key_type="string")
        self._progress = BatchTable(
            spark, f"{path}/progress", "n_lines bigint, last_file string"
        )
        self.quarantine = BatchTable(
            spark, f"{path}/quarantine", "reason string, t bigint, line_text string"
        )

    def run(self, source: FileSource) -> None:
        stream = with_source_metadata(source.reader(self.spark).text(source.path))
        source.run_batches(stream.writeStream, self.checkpoint, self._apply)

    def read(self) -> DataFrame:
        """Return the completed reuse intervals as ``(key, lo, hi, irr)``."""
        completed = self._table.read().filter(F.col("next_t").isNotNull())
        return completed.selectExpr("key", "t AS lo", "next_t AS hi", "irr")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        previous = self._progress.read(self._progress.latest(batch_id)).first()
        n_lines, last_file = (
            (previous.n_lines, previous.last_file) if previous else (0, "")
        )
        lines = number_lines(parse_raw(with_line_ids(batch_df)), start=n_lines)
        files = [last_file, *lines.outer_files]
        if files != sorted(files, key=file_order):
            raise ValueError(
                f"{files[1]} arrived after {last_file}, which follows it in the trace"
            )
        self.quarantine.append(batch_id, filter_rejected(lines.rows, "t", "line_text"))
        self._table.apply(filter_valid(lines.rows), batch_id)
        total_lines = F.lit(n_lines + lines.count).cast("long")
        progress = {"n_lines": total_lines, "last_file": F.lit(files[-1])}
        self._progress.append(
            batch_id, self.spark.range(1, numPartitions=1).withColumns(progress)
        )
