"""Generate a shareable trace that has no real keys but approximates the original miss ratio curve.

The IRR distribution determines the miss count of an LRU cache of any size. A *profile* therefore
stores the number of first accesses and the IRR quantiles for each tenth of a trace.

Repeatedly accessing the key at LRU stack depth ``d`` loops over the ``d + 1`` most recently used
keys, and every access in that loop has IRR ``d``. The synthetic trace contains one such loop per
quantile. A loop only rotates the top of the LRU stack, so the key at any time has a closed form
and each task can generate its partition independently.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reusetrace.functions.arrays import prefix_sums
from reusetrace.functions.numeric import div
from reusetrace.operators.irr import reuse_distances
from reusetrace.plans.chunks import Chunks, task_count
from reusetrace.plans.ordered import renumber, with_running_totals
from reusetrace.plans.scratch import materialize, scratch_scope
from reusetrace.sources import layouts
from reusetrace.sources.files import require_path_absent

PERIODS = 10
# Bounds the error in a period's miss count to 1 / 128 of its accesses, plus 0.5.
QUANTILES = 64

_PROFILE_SCHEMA = "period bigint, run bigint, irr bigint, n_accesses bigint"


def irr_profile(trace: DataFrame) -> DataFrame:
    """Return at most 650 ``(period, run, irr, n_accesses)`` rows, regardless of trace length.

    Run 0 of each period counts its first accesses and has a null IRR. Reuses are sorted by IRR and
    split into equal-sized runs, each represented by its exact median.
    """
    numbered, chunks = renumber(trace.select("t", "key"))
    period = div(F.col("t") * PERIODS, max(chunks.rows, 1)).alias("period")
    distances = reuse_distances(numbered.drop("source_t"), chunks)
    histogram = materialize(distances.groupBy(period, "irr").count())
    reuses = histogram.filter("irr IS NOT NULL")
    ranked = with_running_totals(
        reuses,
        Chunks.of(reuses, "irr"),
        {"end": F.col("count")},
        time="irr",
        by=["period"],
    )
    total = F.col("end_overall")
    end = F.col("end")
    run = F.col("run")
    start = end - F.col("count")
    run_start = div((run - 1) * total, QUANTILES)
    run_end = div(run * total, QUANTILES)
    candidate_runs = F.sequence(
        div(start * QUANTILES, total), div(end * QUANTILES, total) + 1
    )
    runs = (
        ranked.withColumn("run", F.explode(candidate_runs))
        .filter(run.between(1, QUANTILES) & (run_start < run_end))
        .filter(div(run_start + run_end, 2).between(start, end - 1))
        .select("period", run, "irr", (run_end - run_start).alias("n_accesses"))
    )
    return runs.union(
        histogram.filter("irr IS NULL").selectExpr("period", "0", "irr", "count")
    )


@scratch_scope()
def write_profile(trace: DataFrame, profile_path: str) -> None:
    """Write the :func:`irr_profile` of a trace. The path must not already exist."""
    require_path_absent(trace.sparkSession, profile_path)
    irr_profile(trace).write.parquet(profile_path)


def synthesize(profile: DataFrame) -> DataFrame:
    """Generate a deterministic ``(t, key)`` trace from a profile, numbering both columns from 0.

    Raises:
        ValueError: The profile has too many rows, or an IRR is out of range for the number of keys
            accessed so far.
    """
    spark = profile.sparkSession
    max_rows = PERIODS * (QUANTILES + 1)
    runs = (
        profile.orderBy("period", "run").select("irr", "n_accesses").take(max_rows + 1)
    )
    if len(runs) > max_rows:
        raise ValueError(f"a profile has at most {max_rows} rows")
    loops = list(_generate_loop_keys(runs))
    key_ranges = [key_range for loop in loops for key_range in loop]
    run_starts = prefix_sums([run.n_accesses for run in runs])
    loop_starts = prefix_sums([sum(map(len, loop)) for loop in loops])
    range_offsets = prefix_sums([len(key_range) for key_range in key_ranges])
    first_keys = np.array([key_range.start for key_range in key_ranges])

    @F.arrow_udf("long")
    def key_at(times: pa.Array) -> pa.Array:
        t = times.to_numpy()
        run_idx = run_starts.searchsorted(t, "right") - 1
        offset = (
            loop_starts[run_idx]
            + (t - run_starts[run_idx]) % np.diff(loop_starts)[run_idx]
        )
        range_idx = range_offsets.searchsorted(offset, "right") - 1
        return pa.array(first_keys[range_idx] + offset - range_offsets[range_idx])

    length = int(run_starts[-1])
    times = spark.range(
        length, numPartitions=task_count(spark, Chunks.dense(spark, length).count)
    )
    return times.select(F.col("id").alias("t"), key_at("id").alias("key"))


def write_synthetic_trace(
    spark: SparkSession, profile_path: str, output_path: str
) -> None:
    """Write a synthetic raw trace from a stored profile. The original trace is not required."""
    require_path_absent(spark, output_path)
    trace = synthesize(spark.read.schema(_PROFILE_SCHEMA).parquet(profile_path))
    layouts.write_text(trace, output_path, layouts.RAW.unsorted())


def _generate_loop_keys(
    runs: Sequence[tuple[int | None, int]],
) -> Iterator[list[range]]:
    """Yield the key ranges of each run's first loop iteration, least recently used first."""
    lru_stack, n_keys = [], 0
    for irr, length in runs:
        if irr is None:
            lru_stack.append(range(n_keys, n_keys + length))
            n_keys += length
            yield lru_stack[-1:]
            continue
        if not 0 <= irr < n_keys:
            raise ValueError(f"an irr of {irr} is impossible with {n_keys} keys")
        older_keys, loop_keys = _split_key_ranges(lru_stack, n_keys - irr - 1)
        yield _split_key_ranges(loop_keys, length)[0]
        rotated_keys, remaining_keys = _split_key_ranges(loop_keys, length % (irr + 1))
        lru_stack = older_keys + remaining_keys + rotated_keys


def _split_key_ranges(
    key_ranges: list[range], count: int
) -> tuple[list[range], list[range]]:
    """Split ``key_ranges`` into the first ``count`` keys and the remainder."""
    for i, key_range in enumerate(key_ranges):
        if count < len(key_range):
            head = [key_range[:count]] if count else []
            return key_ranges[:i] + head, [key_range[count:], *key_ranges[i + 1 :]]
        count -= len(key_range)
    return key_ranges, []
