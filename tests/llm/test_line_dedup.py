import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reusetrace.llm import queries, queries_sql
from reusetrace.llm.line_dedup import (
    drop_repeated_lines,
    find_repeated_lines,
    line_hashes,
)
from reusetrace.llm.line_runs import LineRuns
from reusetrace.plans import skew
from tests.llm.corpora import make_corpus_df, in_order, make_edge_case_rows, prose
from tests.support import (
    assert_same_table,
    rows,
    count_shuffled_rows,
    run_sql,
    snapshot_mtimes,
)

BANNER = "This made-up site would like to tell you about its cookies."


def reference_dedup(docs, min_chars=40, min_docs=5):
    """Deduplicate lines in memory, yielding ``(doc_id, n_lines, dropped, text)`` per document."""

    def normalize(line):
        return re.sub(
            "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r")
        )

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in docs:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)

    def should_drop(doc_id, line):
        ids = doc_ids_by_line[normalize(line)]
        return (
            len(normalize(line)) >= min_chars
            and len(ids) >= min_docs
            and doc_id != max(ids - {None})
        )

    for doc_id, text in docs:
        lines = (text or "").split("\n")
        dropped = [
            index for index, line in enumerate(lines) if should_drop(doc_id, line)
        ]
        retained_lines = [line for line in lines if not should_drop(doc_id, line)]
        yield doc_id, len(lines), dropped, "\n".join(retained_lines)


def make_docs_with_duplicate_lines():
    rng = random.Random(0)
    shared = [prose(seed, 12) for seed in range(60)]
    edge_cases = [
        "é" * 39,
        "é" * 40,
        "É" * 40,
        "\U0001f9ca" * 39,
        f" {BANNER}",
        "",
        "\r",
    ]
    docs = []
    for doc_id in [None, 2**63 - 2, *range(-30, 60)]:
        lines = [
            *rng.choices(shared, k=3),
            *rng.choices(edge_cases, k=2),
            prose(len(docs) + 99, 12),
        ]
        lines += [rng.choice([BANNER, f" {BANNER.upper()}\t\r"])] * rng.randint(0, 2)
        docs.append((doc_id, "\n".join(rng.sample(lines, len(lines)))))
    return [
        *docs,
        *docs[5:8] * 5,
        (7, BANNER),
        (8, f"{BANNER}\n" * 5000),
        *make_edge_case_rows(),
    ]


@pytest.mark.parametrize(
    "batches, broadcast_rows", [(1, skew.MAX_BROADCAST_ROWS), (4, 0)]
)
def test_dedup_matches_reference_regardless_of_batch_count(
    spark, small_chunks, monkeypatch, batches, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    docs = make_docs_with_duplicate_lines()
    result = find_repeated_lines(make_corpus_df(spark, docs), batches=batches)
    assert rows(result) == in_order(reference_dedup(docs))


def test_drop_repeated_lines_preserves_schema_and_unaffected_texts(spark):
    docs = make_corpus_df(
        spark, [(1, f"a\n{BANNER}\nb"), (2, f"{BANNER}\n{BANNER}"), (3, None)]
    )
    deduped = drop_repeated_lines(docs, min_docs=2, batches=2)
    assert deduped.dtypes == docs.dtypes
    assert rows(deduped, "doc_id", "text") == [
        (1, "a\nb"),
        (2, f"{BANNER}\n{BANNER}"),
        (3, None),
    ]
    assert find_repeated_lines(make_corpus_df(spark, [])).isEmpty()


def test_stored_runs_are_leveled_sorted_and_resumable(spark, tmp_path):
    def make_batch(batch_id):
        return make_corpus_df(
            spark, [(batch_id, f"{BANNER}\n{prose(batch_id // 2, 12)}")]
        )

    (tmp_path / "run-0-0-level-0-buckets-2" / "_temporary").mkdir(parents=True)
    assert LineRuns(spark, str(tmp_path)).totals().isEmpty()
    for batch_id in range(5):
        runs = LineRuns(spark, str(tmp_path), buckets=2 + batch_id, fan_out=2)
        runs.add(line_hashes(make_batch(batch_id)), batch_id)
    assert [run[:4] for run in runs.live_runs()] == [(0, 3, 2, 2), (4, 4, 0, 2)]
    assert rows(runs.totals(), "owner", "n_docs") == [(0, 2), (0, 5), (2, 2), (4, 1)]
    for file in Path(runs.live_runs()[0].folder.removeprefix("file:")).glob("part-*"):
        hashes = pq.read_table(file)["hash"].to_pylist()
        assert hashes == sorted(hashes)

    mtimes_before = snapshot_mtimes(tmp_path)
    runs.add(line_hashes(make_batch(3)), 3)
    assert snapshot_mtimes(tmp_path) == mtimes_before
    assert rows(drop_repeated_lines(make_batch(4), runs, min_docs=2), "text") == [
        (prose(2, 12),)
    ]
    assert not spark.catalog.listTables()

    entries = runs.entries_for(line_hashes(make_batch(5)))
    plan = entries._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"SortMergeJoin .* LeftAnti", plan)) == 2
    assert (plan.count("Bucketed: true"), plan.count("- Sort ")) == (2, 1)
    assert "Python" not in plan and "InArrow" not in plan


def test_compaction_and_aggregation_do_not_shuffle_stored_runs(spark, tmp_path):
    def make_hashes(doc_id, start, end):
        return spark.range(start, end).selectExpr(
            "unhex(md5(string(id))) hash", f"{doc_id} doc_id"
        )

    runs = LineRuns(spark, str(tmp_path), buckets=3)
    totals = []
    runs.add(make_hashes(0, 0, 3000), 0)
    runs.add(make_hashes(1, 2000, 5000), 1)

    def collect_totals(min_docs, lookup_hashes=None):
        totals[:] = rows(runs.totals(min_docs, lookup_hashes), "owner", "n_docs")

    assert (
        count_shuffled_rows(spark, lambda: collect_totals(2)) == 0
        and totals == [(0, 2)] * 1000
    )
    assert (
        count_shuffled_rows(
            spark, lambda: collect_totals(1, make_hashes(9, 2999, 3001))
        )
        < 20
    )
    assert totals == [(0, 2), (1, 1)]

    assert (
        count_shuffled_rows(spark, lambda: runs.add(make_hashes(2, 4999, 5001), 2)) < 20
    )
    [compacted] = runs.live_runs()
    parts = list(Path(compacted.folder.removeprefix("file:")).glob("part-*"))
    hashes_per_file = [pq.read_table(part)["hash"].to_pylist() for part in parts]
    assert len(parts) == 3 and all(
        hashes == sorted(hashes) for hashes in hashes_per_file
    )
    collect_totals(1)
    assert Counter(totals) == {
        (0, 1): 2000,
        (0, 2): 1000,
        (1, 1): 1999,
        (1, 2): 1,
        (2, 1): 1,
    }


def test_query_matches_reference_sql(spark, data_dir):
    dataset_dir = data_dir / "sf0.01"
    result = queries.repeated_lines(spark, str(dataset_dir)).toArrow()
    assert_same_table(result, run_sql(dataset_dir, queries_sql.REPEATED_LINES))
    assert sum(result["n_dropped"].to_pylist()) > 0
