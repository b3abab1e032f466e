"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the table directory. Cheap filters run first to reduce the input to expensive stages.

Stages require only ``doc_id`` and ``text``. All but the last pass extra columns through, regardless
of their names. Texts are never truncated, and an empty input produces an empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.llm.contamination import drop_contaminated
from reusetrace.llm.packing import cut_pieces, pack_pieces
from reusetrace.llm.quality_rules import drop_low_quality, learn_quality_rules
from reusetrace.llm.secret_scan import redact_secrets, train_secret_model
from reusetrace.llm.simhash import drop_near_duplicates
from reusetrace.llm.starter_findings import generate_starter_findings
from reusetrace.plans.scratch import create_scratch_dir, scratch_scope
from reusetrace.sources.files import init_work_folder, write_once
from reusetrace.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base checks or a rule learned from the labelled documents.

    Null and empty texts fail the minimum word count. Duplicate rows are kept or dropped together.
    """
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates.

    Null and empty texts form one group. Null ids sort last, ties on id are broken by a hash of the
    text, and exact duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark.

    Null and empty texts have no overlap and are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a marker, keeping all rows. Null and empty texts are unchanged.

    The optional ``source`` column gives the model each text's origin. The optional ``n_chars``
    column is recomputed for redacted texts.
    """
    source = F.col("source") if "source" in docs.columns else F.lit("")
    wrapped = docs.select(F.struct("*").alias("doc"), "text", source.alias("source"))
    updated_doc = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        updated_doc = updated_doc.withField("n_chars", n_chars)
    doc = F.when(F.col("text") != F.col("doc.text"), updated_doc).otherwise(
        F.col("doc")
    )
    model = train_secret_model(generate_starter_findings(spark))
    return redact_secrets(wrapped, model, path="source").select(F.inline(F.array(doc)))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2,048 tokens.

    Null and empty texts yield only an end token, long texts are split, and duplicates are kept.
    """
    return pack_pieces(cut_pieces(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", remove_secrets),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_path: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output as Parquet for the next stage to read.

    If ``work_path`` is set, outputs are kept there and an interrupted run resumes after its last
    completed stage. Otherwise, intermediate outputs are deleted when the run ends.
    """
    docs, final_dir = read_table(
        spark, sf_dir, "documents"
    ), work_path or create_scratch_dir(spark)
    if work_path:
        init_work_folder(
            spark, work_path, f"{sf_dir}/{{documents,labels,benchmark}}.parquet"
        )
    with scratch_scope():
        output_dirs = [work_path or create_scratch_dir(spark)] * (len(STAGES) - 1) + [
            final_dir
        ]
        for (name, stage), output_dir in zip(STAGES, output_dirs):
            write_stage = scratch_scope()(
                lambda path: stage(spark, docs, sf_dir).write.parquet(path)
            )
            docs = spark.read.parquet(
                write_once(spark, f"{output_dir}/{name}", write_stage)
            )
    return docs
