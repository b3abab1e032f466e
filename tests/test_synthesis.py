"""Test that synthetic traces reproduce the cache miss behavior of their source traces."""

import random
from collections import defaultdict

import numpy as np
import pytest

from reusetrace.jobs import synthesis
from reusetrace.queries import files
from reusetrace.sources.tables import read_block_trace
from tests.support import read_part_files, make_df, reference_irr, rows, make_trace_df


def distances_by_decile(keys) -> dict:
    irr = {hi: distance for _, hi, distance in reference_irr(keys)}
    deciles = defaultdict(list)
    for position in range(len(keys)):
        deciles[10 * position // len(keys)].append(irr.get(position, np.inf))
    return {decile: np.sort(distances) for decile, distances in deciles.items()}


def assert_similar_misses(synthetic_keys, source_keys):
    assert len(synthetic_keys) == len(source_keys)
    actual = distances_by_decile(synthetic_keys)
    cache_sizes = np.arange(1, len(source_keys) + 1)
    for decile, expected in distances_by_decile(source_keys).items():
        assert np.isinf(actual[decile]).sum() == np.isinf(expected).sum()
        hits = [
            distances.searchsorted(cache_sizes)
            for distances in (actual[decile], expected)
        ]
        assert np.abs(hits[0] - hits[1]).max() <= 0.02 * len(expected)


def test_synthetic_trace_matches_sample_misses_per_decile(spark, data_dir):
    sample_dir = str(data_dir / "sf0.001")
    times, keys = zip(*rows(files.synthesize_trace(spark, sample_dir)))
    assert times == tuple(range(len(times)))
    assert_similar_misses(
        keys, [key for _, key in rows(read_block_trace(spark, sample_dir))]
    )


@pytest.mark.parametrize("length", [3, 777])
def test_synthesis_is_independent_of_key_names_and_time_values(spark, tmp_path, length):
    keys = random.Random(0).choices(
        range(200), [1 / (rank + 1) for rank in range(200)], k=length
    )
    renamed = make_trace_df(
        spark, [f"k{key * 7 % 200}" for key in keys], range(0, 9 * length, 9)
    )
    synthesis.write_profile(make_trace_df(spark, keys), f"{tmp_path}/profile")
    assert rows(spark.read.parquet(f"{tmp_path}/profile")) == rows(
        synthesis.irr_profile(renamed)
    )
    synthesis.write_synthetic_trace(spark, f"{tmp_path}/profile", f"{tmp_path}/out")
    assert_similar_misses(read_part_files(tmp_path / "out").split(), keys)
    with pytest.raises(FileExistsError):
        synthesis.write_synthetic_trace(spark, f"{tmp_path}/profile", f"{tmp_path}/out")


def test_synthesize_rejects_infeasible_profile(spark):
    profile = make_df(spark, [(0, 0, None, 2), (0, 1, 2, 5)], synthesis._PROFILE_SCHEMA)
    with pytest.raises(ValueError, match="impossible with 2 keys"):
        synthesis.synthesize(profile)
