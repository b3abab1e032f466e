import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reusetrace.llm.columns import row_key
from reusetrace.llm.frames import (
    bounded_sample,
    explode_by_count,
    with_low_disk_session,
    materialize_in_small_batches,
    anti_join_keys,
)
from tests.support import make_df, rows


def test_bounded_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    sample = bounded_sample(spark.range(50_000, numPartitions=7), 300).collect()
    assert len(set(sample)) == 300
    assert (
        bounded_sample(spark.range(50_000, numPartitions=2), 10**6).take(300) == sample
    )


def test_explode_by_count_repeats_and_numbers_rows(spark):
    counts = make_df(spark, [("a", 1), (None, 3)], "name string, count long")
    assert rows(explode_by_count(counts)) == [("a", 1), (None, 1), (None, 2), (None, 3)]


def test_low_disk_session_does_not_modify_caller_session(spark):
    codec_key = "spark.sql.parquet.compression.codec"
    original_codec = spark.conf.get(codec_key)
    assert (
        with_low_disk_session(spark.range(1)).sparkSession.conf.get(codec_key)
        != original_codec
    )
    assert spark.conf.get(codec_key) == original_codec


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_bytes(texts: pa.Array) -> pa.Array:
        return pa.repeat(texts.nbytes, len(texts))

    texts = spark.range(400, numPartitions=1).selectExpr(
        "rpad(id, 100000, 'x') AS text"
    )
    max_batch_bytes = texts.agg(F.max(F.arrow_udf(get_batch_bytes, "long")("text")))
    assert materialize_in_small_batches(max_batch_bytes).first()[0] < 8 << 20


@pytest.mark.parametrize("from_files", [True, False])
def test_anti_join_removes_keys_in_multiple_batches(spark, tmp_path, from_files):
    docs = spark.range(0, 40, 1, 8).selectExpr(
        "id AS doc_id", "string(id) AS text", "0 AS key"
    )
    if from_files:
        docs.write.parquet(str(tmp_path / "docs"))
        docs = spark.read.parquet(str(tmp_path / "docs"))
    keys = docs.filter("doc_id % 2 = 1").select(row_key().alias("key"))
    assert rows(anti_join_keys(docs, keys, wave_keys=15)) == rows(
        docs.filter("doc_id % 2 = 0")
    )
