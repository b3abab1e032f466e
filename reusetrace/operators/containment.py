"""Sums and maxima over the reuses fully contained in each of many ranges.

A contained reuse starts in the range's first chunk, or else ends in its last chunk, or else lies in
the chunks between. The first two cases are computed within a single chunk and the third from totals
per chunk pair, which avoids a range join against the reuses.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from reusetrace.functions.arrays import to_int64_array
from reusetrace.functions.dominance import fold_contained
from reusetrace.operators.ranges import pack_request
from reusetrace.plans.chunks import CHUNK, Chunks, cogroup
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import Shards, apply_to_distinct_rows, salted_join
from reusetrace.plans.tree import ChunkTree, Aggregator, aggregate_between


def aggregate_contained_reuses(
    ranges: DataFrame,
    reuses: DataFrame,
    chunks: Chunks,
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    """Add to each range the aggregates of non-negative columns over the reuses it contains.

    A range with no reuses gets 0. ``reuses`` is read several times, so it should be materialized.
    """
    return apply_to_distinct_rows(
        ranges,
        lambda df: _aggregate_per_request(materialize(df), reuses, chunks, aggregators),
    )


def _aggregate_per_request(
    ranges: DataFrame,
    reuses: DataFrame,
    chunks: Chunks,
    aggregators: Mapping[str, Aggregator],
) -> DataFrame:
    start_chunk, end_chunk = F.col("x"), F.col("y")
    chunk_cols = {"x": chunks.index("lo"), "y": chunks.index("hi")}
    spans = reuses.withColumns(chunk_cols)
    requests = ranges.select("lo", "hi", pack_request(ranges)).withColumns(chunk_cols)
    fields = [
        requests.schema["request"],
        *[StructField(name, LongType()) for name in aggregators],
    ]

    def aggregate_shard(local_reuses: pa.Table, local_requests: pa.Table) -> pa.Table:
        bounds = [
            to_int64_array(table, endpoint)
            for table in (local_reuses, local_requests)
            for endpoint in ("lo", "hi")
        ]
        results = {
            name: fold_contained(
                *bounds, to_int64_array(local_reuses, name), aggregator.of_arrays
            )
            for name, aggregator in aggregators.items()
        }
        return pa.table({"request": local_requests["request"], **results})

    def aggregate_boundary_chunk(
        endpoint: str, chunk: Column, inner_lo: Column, outer_lo: Column
    ) -> DataFrame:
        shards = Shards(ranges, chunks, [endpoint], skip_unasked=True)
        local_reuses = spans.select(
            chunk.alias(CHUNK), inner_lo.alias("lo"), "hi", *aggregators
        )
        local_requests = requests.select(
            chunk.alias(CHUNK), outer_lo.alias("lo"), "hi", "request"
        )
        schema = StructType(fields).toNullable()
        return cogroup(
            shards.route(local_reuses),
            shards.route(local_requests, "request"),
            aggregate_shard,
            schema,
        )

    first_chunk_aggs = aggregate_boundary_chunk(
        "lo", start_chunk, F.col("lo"), F.col("lo")
    )
    last_chunk_aggs = aggregate_boundary_chunk(
        "hi", end_chunk, start_chunk, start_chunk + 1
    )
    join_key = (start_chunk.cast("long") * chunks.count + end_chunk).alias("pair")
    totals = aggregate_between(
        ChunkTree.of(ranges.sparkSession, chunks), spans, requests, aggregators
    )
    interior_aggs = salted_join(
        requests.select(join_key, "request"),
        totals.select(join_key, *aggregators),
        "pair",
    )
    return (
        first_chunk_aggs.union(last_chunk_aggs)
        .unionByName(interior_aggs.drop("pair"))
        .groupBy("request")
        .agg(
            *[
                aggregator.of_rows(name).alias(name)
                for name, aggregator in aggregators.items()
            ]
        )
        .select("request.*", *aggregators)
    )
