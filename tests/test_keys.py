"""Tests for IRR and distinct counts with keys of every groupable type."""

import random

import pytest
from pyspark.sql import functions as F

import reusetrace as rt
from reusetrace.functions.keys import with_encoded_key
from reusetrace.operators.sketch import estimate_irr
from tests.support import reference_irr, rows, make_trace_df

# SQL key expressions by type. Two keys are equal if and only if they share an inner list.
KEYS = {
    "double": [
        ["0D", "-0D"],
        ["double('nan')", "-double('nan')"],
        ["0.3D"],
        ["0.1D + 0.2D"],
    ],
    "struct": [
        ["('a', 'bc', 0F)", "('a', 'bc', -0F)"],
        ["('ab', 'c', 0F)"],
        ["('a2:bc', '', 0F)"],
        ["(NULL, NULL, NULL)"],
        ["('-', NULL, NULL)"],
        ["(NULL, '', NULL)"],
    ],
    "array": [
        ["array(array(X'01'), array())"],
        ["array(array(), array(X'01'))"],
        ["array(array(X'01'), NULL)"],
        ["array(array(X'01', NULL))"],
        ["array(array(X'01', X''))"],
        ["array()"],
    ],
    "map": [
        ["map(1, 'a', 2, NULL)", "map(2, NULL, 1, 'a')"],
        ["map(1, 'a')"],
        ["map(2, 'a')"],
    ],
    # Two distinct instants with the same local time at the end of daylight saving time.
    "timestamp": [["timestamp_seconds(1762061400)"], ["timestamp_seconds(1762065000)"]],
    "decimal": [["1.0", "1.00"], ["10.0"], ["0.01"]],
}


def make_traces_for_key_type(spark, key_type):
    """Return a trace with keys of the given type and the equivalent list of integer key IDs."""
    key_exprs = [
        (key_id, sql) for key_id, group in enumerate(KEYS[key_type]) for sql in group
    ]
    indices = random.Random(0).choices(range(len(key_exprs)), k=120)
    cases = " ".join(f"WHEN {i} THEN {sql}" for i, (_, sql) in enumerate(key_exprs))
    trace = make_trace_df(spark, indices).withColumn(
        "key", F.expr(f"CASE key {cases} END")
    )
    return trace, [key_exprs[i][0] for i in indices]


@pytest.mark.parametrize("kind", KEYS)
def test_irr_matches_brute_force(spark, kind):
    trace, key_ids = make_traces_for_key_type(spark, kind)
    reuses = rt.trace_irr(trace)
    assert reuses.dtypes[0] == trace.dtypes[1]
    assert rows(reuses.drop("key")) == reference_irr(key_ids)


def test_counts_estimates_and_indexes_support_struct_keys(spark, tmp_path):
    trace, key_ids = make_traces_for_key_type(spark, "struct")
    ranges_df = spark.range(0, 120, 7).selectExpr("id AS lo", "id + id % 40 AS hi")
    expected = [(lo, len(set(key_ids[lo : hi + 1]))) for lo, hi in rows(ranges_df)]
    assert rows(rt.range_distinct(ranges_df, trace), "lo", "n_distinct") == expected
    assert rows(estimate_irr(trace).drop("key")) == reference_irr(key_ids)
    index = rt.RangeIndex.build(trace, f"{tmp_path}/ranges")
    assert rows(index.answer(ranges_df).select("lo", "n_distinct")) == expected
    counts = rt.KeyCountIndex.build(trace, f"{tmp_path}/counts").key_counts(ranges_df)
    assert rows(counts.groupBy("lo").count()) == expected


def test_rejects_collated_strings_in_keys(spark):
    with pytest.raises(TypeError, match="cannot hold"):
        with_encoded_key(
            spark.range(1).selectExpr("array('a' COLLATE UTF8_LCASE) AS key")
        )
