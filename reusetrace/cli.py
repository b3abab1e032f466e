"""Reuse analytics for access traces."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from reusetrace.indexes.key_counts import KeyCountIndex
from reusetrace.indexes.line_index import LineIndex
from reusetrace.indexes.range_index import RangeIndex
from reusetrace.jobs import indexed, log_export, records, synthesis, text_files
from reusetrace.jobs.incremental import AccessIndex, IrrTable
from reusetrace.operators.reuse import ListTooLongError
from reusetrace.operators.trace import as_trace
from reusetrace.queries.catalog import QUERIES
from reusetrace.sources.files import require_path_absent
from reusetrace.sources.quarantine import RejectedRecordError
from reusetrace.sources.tables import SCHEMAS
from reusetrace.streaming.bursts import KeyBursts
from reusetrace.streaming.feed import FileSource, set_default_state_store
from reusetrace.streaming.hourly import HourlyWorkingSet
from reusetrace.streaming.ingest import LogIngest
from reusetrace.streaming.irr_repair import IrrRepair
from reusetrace.streaming.key_state import KeyState
from reusetrace.streaming.raw_trace import RawTraceIrr
from reusetrace.streaming.reuse_pairs import ReusePairs

STREAMS = {
    "raw-trace-irr": RawTraceIrr,
    "irr-repair": IrrRepair,
    "log-ingest": LogIngest,
    "reuse-pairs": ReusePairs,
    "key-state": KeyState,
    "hourly-working-set": HourlyWorkingSet,
    "key-bursts": KeyBursts,
}


def import_trace(
    spark: SparkSession, records_path: str, output_path: str, *, strict: bool = False
) -> None:
    """Load a table of 't,key' records into a trace table with one key per time."""
    records.import_trace(
        _read(spark, records_path, "numbered_lines"), output_path, strict=strict
    )


def import_ranges(
    spark: SparkSession, records_path: str, output_path: str, *, strict: bool = False
) -> None:
    """Load a table of plain or scattered range records into a typed table."""
    records.import_ranges(
        _read(spark, records_path, "range_lines"), output_path, strict=strict
    )


def export_log(spark: SparkSession, log_path: str, output_path: str) -> None:
    """Export a request log as raw trace files of integer keys, with a dictionary."""
    log_export.export_log(_read(spark, log_path, "cache_log"), output_path)


def append_irr(spark: SparkSession, increment_path: str, table_path: str) -> None:
    """Append the next increment of a block trace to a stored IRR table."""
    IrrTable(spark, table_path).append(_read_trace(spark, increment_path))


def merge_lists(spark: SparkSession, records_path: str, index_path: str) -> None:
    """Merge a table of access list records into a stored index."""
    AccessIndex(spark, index_path).merge(_read(spark, records_path, "list_lines"))


def export_lists(
    spark: SparkSession, index_path: str, output_path: str, *, single_file: bool = False
) -> None:
    """Export the index built by merge-lists as access lists, with no line length limit."""
    AccessIndex(spark, index_path).export(output_path, single_file=single_file)


def index_ranges(spark: SparkSession, trace_path: str, index_path: str) -> None:
    """Build or extend a block trace index for distinct-count and IRR range queries."""
    RangeIndex.catch_up(_read_trace(spark, trace_path), index_path)


def answer_ranges(
    spark: SparkSession,
    requests_path: str,
    index_path: str,
    output_path: str,
    *,
    strict: bool = False,
) -> None:
    """Answer a table of range requests from the index that index-ranges made."""
    requests_df = _read(spark, requests_path, "range_requests")
    indexed.answer_ranges(requests_df, index_path, output_path, strict=strict)


def index_counts(spark: SparkSession, trace_path: str, index_path: str) -> None:
    """Build or extend a block trace index for key-count range queries."""
    KeyCountIndex.catch_up(_read_trace(spark, trace_path), index_path)


def count_ranges(
    spark: SparkSession,
    requests_path: str,
    index_path: str,
    output_path: str,
    *,
    min_share: float | None = None,
    strict: bool = False,
) -> None:
    """Get key counts for range requests from the index, optionally filtered by --min-share."""
    requests_df = _read(spark, requests_path, "range_requests")
    indexed.count_range_keys(
        requests_df, index_path, output_path, min_share=min_share or 0, strict=strict
    )


def index_lines(spark: SparkSession, trace_path: str, index_path: str) -> None:
    """Index raw trace files by line number, or add new files to an existing index."""
    LineIndex.catch_up(spark, trace_path, index_path)


def locate_lines(
    spark: SparkSession,
    records_path: str,
    index_path: str,
    output_path: str,
    *,
    strict: bool = False,
) -> None:
    """Locate each range from a table of range records in raw files, using the line index."""
    ranges_df = _read(spark, records_path, "range_lines")
    indexed.locate_line_ranges(ranges_df, index_path, output_path, strict=strict)


def profile_trace(spark: SparkSession, trace_path: str, profile_path: str) -> None:
    """Write a compact IRR profile of a block trace, without any block IDs."""
    synthesis.write_profile(_read_trace(spark, trace_path), profile_path)


def run_stream(
    spark: SparkSession,
    stream: str,
    source_path: str,
    state_path: str,
    *,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> None:
    """Run or resume a streaming job until it has caught up, or indefinitely with --poll-seconds."""
    set_default_state_store(spark)
    STREAMS[stream](spark, state_path).run(
        FileSource(source_path, files_per_batch, poll_seconds)
    )


def run_query(
    spark: SparkSession, query: str, tables_path: str, output_path: str
) -> None:
    """Run a built-in query on a directory of tables and write the result as Parquet."""
    require_path_absent(spark, output_path)
    QUERIES[query](spark, tables_path).write.parquet(output_path)


COMMANDS = {
    "number-trace": text_files.materialize_trace,
    "access-lists": text_files.write_access_lists,
    "numbered-lists": text_files.write_numbered_lists,
    "list-ranges": text_files.write_list_ranges,
    "scatter-ranges": text_files.write_scattered_ranges,
    "range-irr": text_files.write_range_irr,
    "trace-irr": text_files.write_raw_trace_irr,
    "import-trace": import_trace,
    "import-ranges": import_ranges,
    "export-log": export_log,
    "append-irr": append_irr,
    "merge-lists": merge_lists,
    "export-lists": export_lists,
    "index-ranges": index_ranges,
    "answer-ranges": answer_ranges,
    "index-counts": index_counts,
    "count-ranges": count_ranges,
    "index-lines": index_lines,
    "locate-lines": locate_lines,
    "slice-lines": indexed.write_trace_slice,
    "index-trace": indexed.index_raw_trace,
    "indexed-irr": indexed.write_indexed_range_irr,
    "profile": profile_trace,
    "synthesize": synthesis.write_synthetic_trace,
    "stream": run_stream,
    "query": run_query,
}
_CHOICES = {"stream": STREAMS, "query": QUERIES}
_OPTION_TYPES = {int | None: int, float | None: float}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in the session that ``spark-submit`` configured, or in a local one."""
    parser = argparse.ArgumentParser(prog="reusetrace", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, command in COMMANDS.items():
        _add_command_arguments(
            subparsers.add_parser(name, help=_get_docstring_summary(command)), command
        )
    arguments = vars(parser.parse_args(argv))
    name = arguments.pop("command")
    spark = SparkSession.builder.appName(f"reusetrace {name}").getOrCreate()
    try:
        result = COMMANDS[name](spark, **arguments)
    except (
        FileExistsError,
        FileNotFoundError,
        ListTooLongError,
        RejectedRecordError,
    ) as error:
        print(f"reusetrace: {error}", file=sys.stderr)
        return 1
    if isinstance(result, str):
        print(result)
    return 0


def _add_command_arguments(parser: argparse.ArgumentParser, command: Callable) -> None:
    """Add CLI arguments from a command's signature; keyword-only parameters become options."""
    parser.description = inspect.getdoc(command)
    parser.formatter_class = argparse.RawDescriptionHelpFormatter
    for name, parameter in list(inspect.signature(command).parameters.items())[1:]:
        option = f"--{name.replace('_', '-')}"
        if name in _CHOICES:
            parser.add_argument(name, choices=_CHOICES[name], metavar=name)
            parser.epilog = "\n".join(
                f"{k:28} {_get_docstring_summary(v)}" for k, v in _CHOICES[name].items()
            )
        elif parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(name)
        elif parameter.default is False:
            parser.add_argument(option, action="store_true")
        else:
            parser.add_argument(
                option, type=_OPTION_TYPES.get(parameter.annotation, str)
            )


def _get_docstring_summary(obj: Callable) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _read(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(path)


def _read_trace(spark: SparkSession, path: str) -> DataFrame:
    return as_trace(_read(spark, path, "block_trace"), "t", "block_id")
