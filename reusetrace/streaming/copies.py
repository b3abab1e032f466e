"""Deduplicate a request log against stored IDs, no matter how late the duplicates arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.functions.clock import DAY_US, micros
from reusetrace.functions.numeric import floor_div
from reusetrace.plans.scratch import materialize
from reusetrace.sources.batch_tables import UpsertTable


class IdDeduplicator:
    """Deduplicate rows across batches by tracking the IDs already processed.

    Duplicates have the same ``received_at``, so a batch only checks IDs received within its own
    time range. Unlike a watermark, this bounds the work per batch without dropping late rows.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        schema = "log_id bigint, received_us bigint, received_day bigint"
        self._table = UpsertTable(spark, path, schema, ["log_id"], ["received_day"])

    def first_copies(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the distinct rows not seen in earlier batches. Idempotent on batch replay."""
        recv_us = F.col("received_us")
        distinct_df = batch_df.distinct().withColumn(
            "received_us", micros(F.col("received_at"))
        )
        df = materialize(distinct_df, self._spark)
        min_us, max_us = df.agg(F.min(recv_us), F.max(recv_us)).first()
        if min_us is not None:
            in_days = F.col("received_day").between(min_us // DAY_US, max_us // DAY_US)
            seen = self._table.versions(batch_id).filter(
                in_days & recv_us.between(min_us, max_us)
            )
            df = materialize(df.join(seen, "log_id", "anti"))
            self._table.upsert(
                df.withColumn("received_day", floor_div(recv_us, DAY_US)), batch_id
            )
        return df.select(*batch_df.columns)
