"""Export a request log as a raw trace of integer keys, the input format of the file-based jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.operators.log import build_log_trace
from reusetrace.plans.ordered import renumber
from reusetrace.plans.scratch import materialize, scratch_scope
from reusetrace.plans.skew import salted_join
from reusetrace.sources.files import require_path_absent
from reusetrace.sources.lines import number_lines, read_lines, write_lines


@scratch_scope()
def export_log(log: DataFrame, output_path: str) -> None:
    """Write ``<output>/trace``, one key ID per line, and the lookup table ``<output>/dictionary``.

    Keys are dictionary-encoded with IDs starting at 0, in order of first access.
    """
    spark = log.sparkSession
    require_path_absent(spark, output_path)
    trace, chunks = build_log_trace(log)
    accesses = trace.select("t", F.col("key").alias("entry_key"))
    first_accesses = materialize(
        accesses.groupBy("entry_key").agg(F.min("t").alias("t"))
    )
    dictionary = renumber(first_accesses, chunks).rows.select(
        F.col("t").alias("key_no"), "entry_key"
    )
    dictionary.write.parquet(f"{output_path}/dictionary")
    encoded = salted_join(accesses, _read_dictionary(spark, output_path), "entry_key")
    write_lines(encoded, F.col("key_no").cast("string"), ["t"], f"{output_path}/trace")


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported trace as ``(t, key_no, entry_key)``, restoring its original keys."""
    lines = number_lines(read_lines(spark, f"{path}/trace")).rows
    trace = lines.select("t", F.col("line_text").cast("long").alias("key_no"))
    decoded = salted_join(trace, _read_dictionary(spark, path), "key_no", "left")
    return decoded.select("t", "key_no", "entry_key")


def _read_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("key_no bigint, entry_key string").parquet(
        f"{path}/dictionary"
    )
