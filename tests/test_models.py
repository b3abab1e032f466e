"""Tests for model quality on held-out data and for data leakage."""

import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

import reusetrace as rt
from reusetrace.analytics import phases, prediction, window_kinds
from reusetrace.plans.chunks import CHUNK_ROWS_SETTING
from reusetrace.queries import models
from reusetrace.sources.tables import read_block_trace, read_table
from tests.odd_tables import make_mixed_keys
from tests.support import (
    make_df,
    measure_max_task_shuffle_rows,
    reference_irr,
    rows,
    settings,
    make_trace_df,
)


@pytest.fixture(scope="module")
def folder(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def accesses(spark, folder):
    """Return the sample trace ordered by time, with each access joined to its next reuse."""
    trace = read_block_trace(spark, folder)
    reuses = rt.trace_irr(trace).selectExpr("lo AS t", "hi", "irr")
    return trace.join(reuses, "t", "left").orderBy("t").toArrow().to_pandas()


def in_order(df, column):
    return df.toArrow().sort_by(column).to_pandas()


def test_admission_scores_exceed_auc_threshold_on_held_out_data(
    spark, folder, accesses
):
    held_out = accesses[7 * len(accesses) // 10 :]
    scored = in_order(models.learn_cache_admission(spark, folder), "t")
    assert scored.t.tolist() == held_out.t.tolist()
    assert scored.reused_soon.tolist() == (held_out.irr < 256).tolist()
    assert scored.score.between(0, 1).all()
    positive_ranks = scored.score.rank()[scored.reused_soon]
    n_negative = (~scored.reused_soon).sum()
    assert (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / n_negative > 0.85


def test_predicted_irr_beats_training_median_baseline(spark, folder, accesses):
    held_out = accesses[7 * len(accesses) // 10 :]
    median = accesses.irr[accesses.hi < held_out.t.min()].median()
    predicted = in_order(models.predict_next_irr(spark, folder), "lo")
    assert np.array_equal(predicted[["lo", "irr"]], held_out.dropna()[["t", "irr"]])
    assert (predicted.predicted_irr >= 0).all()

    def mean_abs_log_error(estimate):
        return np.abs(np.log2(1 + estimate) - np.log2(1 + predicted.irr)).mean()

    assert mean_abs_log_error(predicted.predicted_irr) < 0.7 * mean_abs_log_error(
        median
    )


def test_admission_scores_are_independent_of_future_accesses(spark):
    keys = make_mixed_keys(random.Random(0), 40)
    changed_at = len(keys) * 3 // 4
    modified_keys = keys[:changed_at] + keys[changed_at - 9 : -9]
    original, modified = (
        in_order(prediction.admission_scores(make_trace_df(spark, trace_keys), 16), "t")
        for trace_keys in (keys, modified_keys)
    )
    before_change = original.t < changed_at
    assert (
        original.score[before_change].tolist() == modified.score[before_change].tolist()
    )
    assert (
        original.score[~before_change].tolist()
        != modified.score[~before_change].tolist()
    )


def test_predictions_default_to_zero_without_training_data(spark):
    trace = make_trace_df(spark, [1, 2, 3, 4, 5, 6, 7, 8, 9, 8])
    assert rows(prediction.next_irr_predictions(trace)) == [(7, 8, 1, 0.0)]
    assert rows(prediction.admission_scores(make_trace_df(spark, [1]), 4)) == [
        (0, 1, False, 0.0)
    ]


def test_classifies_held_out_windows_without_label_leakage(spark, folder):
    windows = read_table(spark, folder, "trace_windows")
    labels = dict(rows(windows, "window_id", "pattern_label"))
    result = rows(models.classify_window_pattern(spark, folder))
    is_correct = [
        label == labels[i] for i, _, held_out, label in result if held_out and labels[i]
    ]
    assert len(is_correct) >= 50 and np.mean(is_correct) > 0.85

    held_out = F.col("window_id") % 5 == 0
    masked_label = F.when(held_out, "nonsense").otherwise(F.col("pattern_label"))
    masked_df = windows.withColumns(
        {"held_out": held_out, "pattern_label": masked_label}
    )
    assert (
        rows(window_kinds.classify_windows(masked_df, read_block_trace(spark, folder)))
        == result
    )


@pytest.mark.parametrize("label", [None, "loop"])
def test_classifies_with_zero_or_one_training_label(spark, label):
    window_rows = [
        (1, 0, 1, label, False),
        (2, 1, 9, "scan", True),
        (3, 7, 9, "random", False),
    ]
    schema = "window_id long, lo long, hi long, pattern_label string, held_out boolean"
    result = window_kinds.classify_windows(
        make_df(spark, window_rows, schema), make_trace_df(spark, [5, 5, 6])
    )
    assert rows(result) == [(1, 2, False, label), (2, 2, True, label)]


def test_clusters_converge_with_low_within_cluster_variance(spark, folder):
    result = in_order(models.cluster_trace_windows(spark, folder), "window_no")
    points = result.filter(like="_share").to_numpy()
    labels = result.cluster_id.to_numpy()
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [points[labels == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        distances[np.arange(len(labels)), labels].mean()
        <= 0.45 * points.var(axis=0).sum()
    )


@pytest.mark.parametrize("loops", [[1], [1, 20, 30], [1, 2, 20, 30]])
def test_up_to_k_distinct_windows_form_separate_clusters(spark, loops):
    keys = [100 * size + offset % size for size in loops for offset in range(60)]
    result = rows(
        window_kinds.cluster_windows(make_trace_df(spark, keys), window=60, kinds=4)
    )
    assert sorted(row[-1] for row in result) == list(range(len(loops)))
    for (_, cold, near, mid, far, _), size in zip(result, loops):
        reuse_ratio = (60 - size) / 60
        assert (cold, near, mid, far) == (
            size / 60,
            reuse_ratio * (size < 16),
            reuse_ratio * (size > 16),
            0,
        )


def test_detects_synthetic_phases_regardless_of_chunk_boundaries(spark):
    rng = random.Random(0)
    expected_phases = {
        "first_scan": list(range(1000, 1700)),
        "hot": rng.choices(range(0, 200, 10), k=3000),
        "rescan": list(range(1000, 1333)),
        "loop": list(range(500, 508)) * 50,
        "cold": rng.sample(range(10**6, 10**9), 555),
    }
    keys = [key for phase in expected_phases.values() for key in phase]
    trace = make_trace_df(spark, keys)
    detected = rows(phases.detect_phases(trace))
    with settings(spark, {CHUNK_ROWS_SETTING: 100}):
        assert rows(phases.detect_phases(trace)) == detected

    phase_ids, starts, ends, sizes, behaviours, *_ = zip(*detected)
    assert behaviours == tuple(expected_phases) and phase_ids == tuple(range(5))
    assert list(sizes) == pytest.approx(
        [len(phase) for phase in expected_phases.values()], abs=20
    )
    assert sum(sizes) == len(keys)
    assert [(lo, hi - 1) for lo, hi in pairwise([*starts, len(keys)])] == list(
        zip(starts, ends)
    )


def test_stationary_workload_is_detected_as_single_phase(spark):
    rng = random.Random(1)
    keys = [
        rng.choice([rng.randrange(10**9), 10 * rng.randrange(5)]) for _ in range(9000)
    ]
    detected = phases.detect_phases(make_trace_df(spark, keys))
    assert rows(detected, "n_accesses", "hot_share") == [
        (9000, len(reference_irr(keys)) / 9000)
    ]


def test_access_features_capture_long_reuse_distances(spark):
    trace = spark.range(60_000).selectExpr("id AS t", "id % 10000 AS key")
    features_df, _ = prediction._build_access_features(trace, 70)
    tail_df = features_df.where("t >= 40000").select(
        "irr_scale", "earlier_irr_scale", "pace"
    )
    assert rows(tail_df.distinct()) == [(13, 6, 7)]


def test_warns_when_training_does_not_converge(spark, folder):
    trace = read_block_trace(spark, folder)
    with pytest.warns(RuntimeWarning, match="no convergence"):
        prediction.admission_scores(trace, 256, max_iterations=2)
    with pytest.warns(RuntimeWarning, match="stable clusters"):
        window_kinds.cluster_windows(trace, 100, 4, attempts=1, max_iterations=1)


def test_window_feature_extraction_avoids_shuffle_skew(spark):
    trace = spark.range(40_000).selectExpr("id AS t", "16 * id AS key")
    feature_rows = []
    windows = spark.range(400).selectExpr(
        "id AS window_id", "100 * id lo", "100 * id + 99 hi"
    )

    def collect_features():
        feature_rows.extend(
            window_kinds.extract_window_features(windows, trace).collect()
        )

    assert measure_max_task_shuffle_rows(spark, collect_features) < 8000
    actual = sorted(
        (row.window_id, row.n_accesses, *row.features[:4]) for row in feature_rows
    )
    assert actual == [(window_id, 100, 1, 1, 0.01, 1) for window_id in range(400)]
