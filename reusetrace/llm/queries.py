"""Queries that run the corpus operators with production settings on full tables in a data folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.llm.alignment import align_tokens, link_statistics
from reusetrace.llm.columns import format_spans
from reusetrace.llm.contamination import find_contamination
from reusetrace.llm.language import identify_languages, learn_languages
from reusetrace.llm.licenses import known_licenses, scan_licenses
from reusetrace.llm.line_dedup import find_repeated_lines
from reusetrace.llm.main_text import extract_main_text
from reusetrace.llm.packing import cut_pieces, pack_pieces
from reusetrace.llm.perplexity import held_out_perplexity, threshold_by_language
from reusetrace.llm.personal_data import (
    DISCOVERED_KIND,
    PII_PATTERNS,
    find_personal_data,
)
from reusetrace.llm.quality_rules import apply_quality_rules, learn_quality_rules
from reusetrace.llm.secret_scan import scan_secrets, train_secret_model
from reusetrace.llm.simhash import near_duplicate_groups
from reusetrace.llm.starter_findings import generate_starter_findings
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import broadcast_if_small
from reusetrace.sources.tables import read_table


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's 13-gram overlap with the benchmark and summarise the matched items."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language using profiles learned from a two-thirds training split."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = identify_languages(docs, learn_languages(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def sequence_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Chunk the documents and assign each chunk a position in a 2,048-token training sequence."""
    return pack_pieces(cut_pieces(read_table(spark, sf_dir, "documents")))


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and learned rules."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = apply_quality_rules(docs, learn_quality_rules(docs, labels))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the candidate credentials in each document and locate those classified as secrets."""
    model = train_secret_model(generate_starter_findings(spark))
    scanned = scan_secrets(read_table(spark, sf_dir, "documents"), model, path="source")
    spans = F.transform("secrets", lambda span: span.withField("kind", F.lit("secret")))
    return scanned.select(
        "doc_id",
        "n_candidates",
        F.size("secrets").cast("long").alias("n_secrets"),
        format_spans(spans).alias("spans"),
        F.array_max("secrets.score").alias("max_score"),
    )


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Match known licences against each whole document and against its paragraphs or lines."""
    scanned = scan_licenses(
        read_table(spark, sf_dir, "documents"), known_licenses(spark)
    )
    return scanned.withColumn("licenses", F.array_join("licenses", ","))


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts per known format, along with all detected spans."""

    def count_spans(kind: str):
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    known_format_spans = F.filter("spans", lambda span: span.kind != DISCOVERED_KIND)
    return find_personal_data(read_table(spark, sf_dir, "documents")).documents.select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in PII_PATTERNS],
        F.sha2(format_spans(known_format_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def perplexity_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's held-out perplexity and flag outliers.

    The trigram model is trained on other documents labelled high quality and not marked toxic. A
    document is rejected if its perplexity is in the top decile for its language and also exceeds
    three times that language's median.
    """
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    is_good = (F.min("quality") == 1) & ~F.max("toxic").eqNullSafe(1)
    good_ids = (
        labels.groupBy("doc_id")
        .agg(is_good.alias("is_good"))
        .filter("is_good")
        .select("doc_id")
    )
    training_docs = docs.join(
        broadcast_if_small(materialize(good_ids)), "doc_id", "semi"
    )
    return threshold_by_language(
        held_out_perplexity(docs, training_docs), median_factor=3
    )


def token_alignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Align two tokenizations of each document and measure how common its end-aligned pairs are."""
    groups = F.col("groups")
    size_cols = {"n_a": "a_ids", "n_b": "b_ids", "n_links": "link_a"}
    aligned = align_tokens(read_table(spark, sf_dir, "documents"), links="end").select(
        "doc_id",
        *[
            F.size(array_col).cast("long").alias(name)
            for name, array_col in size_cols.items()
        ],
        "n_groups",
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"),
        "pairs",
        "pair_links",
    )
    return link_statistics(aligned).documents.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents and summarise the remaining text."""
    return find_repeated_lines(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_lines",
        F.size("dropped").cast("long").alias("n_dropped"),
        F.sha2("text", 256).alias("kept_sha256"),
    )
