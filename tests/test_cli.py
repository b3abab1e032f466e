"""Tests for the CLI, run in the shared test SparkSession."""

import pytest

from reusetrace.cli import COMMANDS, main
from reusetrace.queries.catalog import QUERIES
from reusetrace.streaming.key_state import KeyState
from tests.support import read_part_files

pytestmark = pytest.mark.usefixtures("spark")


def run(*args) -> int:
    return main([str(arg) for arg in args])


def test_chained_file_jobs_match_end_to_end_job(tmp_path, capsys):
    trace, lists, ranges, scattered, irr = (tmp_path / name for name in "tlrsi")
    trace.write_text("1\n2\n3\n2\n1\n1\n4\n3\n")
    assert run("access-lists", trace, lists) == 0
    assert run("list-ranges", lists, ranges, "--strict") == 0
    assert run("scatter-ranges", ranges, scattered, "--single-file") == 0
    assert run("range-irr", scattered, irr, trace, "--scattered") == 0
    assert run("trace-irr", trace, tmp_path / "work") == 0
    output_path = capsys.readouterr().out.strip()
    assert (
        read_part_files(irr)
        == read_part_files(output_path)
        == "0\t2\n1\t1\n2\t3\n4\t0\n"
    )


@pytest.mark.parametrize(
    "command, table",
    [
        ("import-trace", "numbered_lines"),
        ("import-ranges", "range_lines"),
        ("export-log", "cache_log"),
        ("append-irr", "block_trace"),
        ("merge-lists", "list_lines"),
    ],
)
def test_table_commands_write_their_output(odd_dir, tmp_path, command, table):
    assert run(command, odd_dir / f"{table}.parquet", tmp_path / "out") == 0
    assert list(tmp_path.glob("out/**/part-*"))


def test_builds_and_queries_indexes(spark, odd_dir, tmp_path):
    trace = odd_dir / "block_trace.parquet"
    requests = odd_dir / "range_requests.parquet"
    (tmp_path / "raw").write_text("a\nb\nc\nd\n")
    cases = [
        ("index-ranges", trace, "answer-ranges", [requests]),
        ("index-counts", trace, "count-ranges", [requests, "--min-share", 0.5]),
        ("index-lines", tmp_path / "raw", "slice-lines", ["--lo", 1, "--hi", 2]),
        ("merge-lists", odd_dir / "list_lines.parquet", "export-lists", []),
        ("profile", trace, "synthesize", []),
    ]
    for build_cmd, source, query_cmd, query_args in cases:
        assert run(build_cmd, source, tmp_path / build_cmd) == 0
        assert (
            run(query_cmd, *query_args, tmp_path / build_cmd, tmp_path / query_cmd) == 0
        )
        assert list(tmp_path.glob(f"{query_cmd}/part-*"))
    assert read_part_files(tmp_path / "slice-lines") == "1,b\n2,c\n"


def test_streams_and_queries_run_by_name(spark, odd_dir, tmp_path):
    source = odd_dir / "cache_log*"
    assert (
        run("stream", "key-state", source, tmp_path / "state", "--files-per-batch", 1)
        == 0
    )
    assert KeyState(spark, f"{tmp_path}/state").read().count() > 0
    assert run("query", "hot_blocks", odd_dir, tmp_path / "out") == 0
    assert spark.read.parquet(f"{tmp_path}/out").count() == 100


def test_existing_output_prints_one_line_error_and_exits_nonzero(tmp_path, capsys):
    assert run("list-ranges", "unread", tmp_path) == 1
    assert (
        capsys.readouterr().err
        == f"reusetrace: output path already exists: {tmp_path}\n"
    )


@pytest.mark.parametrize("arguments, names", [([], COMMANDS), (["query"], QUERIES)])
def test_help_lists_all_commands_and_queries(capsys, arguments, names):
    with pytest.raises(SystemExit):
        run(*arguments, "--help")
    assert set(names) <= set(capsys.readouterr().out.split())
