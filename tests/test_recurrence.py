"""Test the working set similarity join against a brute-force comparison of all pairs."""

import random
from itertools import product

import pytest

from reusetrace.analytics import recurrence
from tests.odd_tables import make_mixed_keys
from tests.support import make_df, rows, make_trace_df


@pytest.mark.parametrize("similarity", [0.25, 1])
def test_pairs_match_brute_force_with_small_chunks(
    spark, small_chunks, monkeypatch, similarity
):
    monkeypatch.setattr(recurrence, "PIECE_KEYS", 8)
    rng = random.Random(0)
    keys = make_mixed_keys(rng, 12)
    starts = rng.choices(range(len(keys)), k=120)
    windows = [
        (n, lo, lo + rng.choice([0, 1, 9, 40, 90])) for n, lo in enumerate(starts)
    ]
    expected = []
    for (a, a_lo, a_hi), (b, b_lo, b_hi) in product(windows, windows):
        a_keys = set(keys[a_lo : a_hi + 1])
        b_keys = set(keys[b_lo : b_hi + 1])
        n_shared = len(a_keys & b_keys)
        n_union = len(a_keys | b_keys)
        if a_hi < b_lo and n_shared >= similarity * n_union:
            expected.append((a, b, n_shared, n_union, n_shared / n_union))
    windows_df = make_df(spark, windows, "window_id long, lo long, hi long")
    result = recurrence.recurring_working_sets(
        windows_df, make_trace_df(spark, keys), similarity
    )
    assert expected and rows(result) == expected
