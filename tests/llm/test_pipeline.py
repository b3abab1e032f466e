import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reusetrace.llm import queries
from reusetrace.plans.scratch import materialize
from tests.llm.corpora import make_corpus_df, make_edge_case_rows, prose
from tests.support import make_df, rows, snapshot_mtimes

# Fake credential used only for testing.
TOKEN = "9f2c41d07be85a36c1e0f47d92ab6358e7d10c4b"


def write_tables(spark, output_dir, docs, labels=(), benchmark_items=()):
    tables = {
        "documents": make_corpus_df(spark, docs).withColumns(
            {
                "source": F.lit(None).cast("string"),
                "n_chars": F.length("text").cast("long"),
            }
        ),
        "labels": make_df(spark, labels, "doc_id long, quality int"),
        "benchmark": make_df(spark, benchmark_items, "item_id long, text string"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return spark.read.parquet(f"{output_dir}/documents.parquet")


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    clean_docs = [(n, prose(100 + n, 60 + 9 * n)) for n in range(20)]
    # Synthetic texts, deliberately corrupted or duplicated.
    low_quality_docs = [
        (n, prose(100 + n, 60).replace(" ", "### ")) for n in range(20, 28)
    ]
    target_docs = [
        (30, clean_docs[3][1]),
        (31, clean_docs[4][1].replace(" ", "  ").lower()),
        (32, f"{prose(200, 50)} {prose(201, 20)}"),
        (33, f'{prose(202, 50)} token = "{TOKEN}"'),
    ]
    labels = [(n, int(n < 20)) for n in range(10, 25)]
    benchmark_items = [(1, prose(201, 20))]
    docs_df = write_tables(
        spark,
        tmp_path,
        clean_docs + low_quality_docs + target_docs + make_edge_case_rows(),
        labels,
        benchmark_items,
    )

    outputs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], str(tmp_path))))
    assert all(output.dtypes == docs_df.dtypes for output in outputs[:-1])
    ids_by_stage = [{row[0] for row in rows(output, "doc_id")} for output in outputs]
    too_short_ids = {-(1 << 63), 9000, 9001, 9002, 9006, (1 << 63) - 1}
    dropped_ids = [
        before - after for before, after in zip(ids_by_stage, ids_by_stage[1:])
    ]
    assert dropped_ids == [
        too_short_ids | set(range(20, 28)),
        {30, 31},
        {32},
        set(),
        set(),
    ]
    redacted_text = target_docs[3][1].replace(TOKEN, "[SECRET]")
    before, after = (
        set(rows(output, "doc_id", "text", "n_chars")) for output in outputs[3:5]
    )
    assert after - before == {(33, redacted_text, len(redacted_text))}
    assert rows(corpus_pipeline.run(spark, str(tmp_path))) == rows(outputs[-1])


def test_downstream_stages_preserve_unfiltered_edge_case_rows(spark, tmp_path):
    docs_df = write_tables(spark, tmp_path, make_edge_case_rows())
    for stage in (corpus_pipeline.decontaminate, corpus_pipeline.remove_secrets):
        assert rows(stage(spark, docs_df, str(tmp_path))) == rows(docs_df)


def test_all_stages_handle_edge_case_rows_with_minimal_schema(spark, tmp_path):
    docs_df = write_tables(spark, tmp_path, make_edge_case_rows()).select(
        "doc_id", "text"
    )
    results = [
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    ]
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])
    blank_doc_ids = [
        rows(result.where("doc_id IN (9000, 9001)"), "doc_id") for result in results
    ]
    assert blank_doc_ids == [[], [(9000,)], *[[(9000,), (9001,)]] * 3]


def test_pipeline_handles_empty_tables_and_resumes_without_rewriting(spark, tmp_path):
    write_tables(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work")).isEmpty()
    mtimes_before = snapshot_mtimes(tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work")).isEmpty()
    assert snapshot_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.secret_findings])
def test_compiled_model_plan_has_no_python_udf_or_shuffle(
    spark, data_dir, capsys, query
):
    query(spark, str(data_dir / "sf0.001")).where("doc_id > 5").explain()
    assert not re.search("Python|Pandas|Arrow|RDD|Exchange", capsys.readouterr().out)
