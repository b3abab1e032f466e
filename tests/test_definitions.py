"""Compare exact analytics, run with small chunks, against pure-Python reference implementations."""

import math
import random
from bisect import bisect_right
from collections import Counter, OrderedDict, defaultdict, namedtuple
from datetime import timedelta
from itertools import groupby, pairwise
from statistics import fmean

import numpy as np
import pytest

from reusetrace.analytics import (
    lru,
    patterns,
    policies,
    popularity,
    request_log,
    tenants,
    working_set,
)
from reusetrace.jobs.range_requests import answer_replay
from reusetrace.plans.chunks import CHUNK_ROWS_SETTING
from reusetrace.queries import estimates, workload
from reusetrace.sources.quarantine import RejectedRecordError
from reusetrace.sources.tables import SCHEMAS, read_block_trace
from tests.odd_tables import make_edge_case_log
from tests.support import make_df, reference_irr, rows, settings, make_trace_df

Access = namedtuple("Access", "log_id at received tenant op key size")


def make_keys() -> list[int]:
    rng, keys = random.Random(3), []
    for _ in range(9):
        start = rng.choice([-20, 100, 130])
        keys += range(start, start + rng.randint(3, 40))
        keys += rng.sample(range(500, 530), rng.randint(1, 5)) * rng.randint(2, 6)
        keys += rng.choices(range(-8, 8), k=25)
    return keys


KEYS = make_keys()
TIMES = sorted(random.Random(4).sample(range(-100, 700), len(KEYS)))
LOG = make_edge_case_log(random.Random(5), 500)
ACCESSES = sorted(
    (access for access in map(Access._make, set(LOG)) if access.at and access.key),
    key=lambda access: (access.at, access.log_id),
)


@pytest.fixture(autouse=True)
def chunks_in_groups(spark):
    with settings(spark, {CHUNK_ROWS_SETTING: 48}):
        yield


@pytest.fixture
def trace(spark):
    return make_trace_df(spark, KEYS, TIMES)


@pytest.fixture
def log(spark):
    return make_df(spark, LOG, SCHEMAS["cache_log"])


def assert_rows(actual_df, expected):
    expected.sort(key=lambda row: [(v is None, v) for v in row if type(v) is not float])
    assert expected
    assert rows(actual_df) == [
        tuple(pytest.approx(v) if type(v) is float else v for v in row)
        for row in expected
    ]


def reference_distances(keys) -> list[float]:
    """Return the IRR of each access, or infinity for the first access to a key."""
    irr_by_position = {hi: irr for _, hi, irr in reference_irr(keys)}
    return [irr_by_position.get(pos, math.inf) for pos in range(len(keys))]


def hits(keys, cache_size) -> int:
    return sum(irr < cache_size for irr in reference_distances(keys))


def group_by_key(pairs) -> dict[object, list]:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def find_consecutive_runs(labels) -> list[list[int]]:
    return [list(run) for _, run in groupby(range(len(labels)), labels.__getitem__)]


def normalize_operation(access: Access) -> str:
    op = (access.op or "").strip(" ").lower()
    return op if op in ("get", "set") else "other"


def get_access_size(access: Access) -> int:
    return max(access.size or 0, 0)


def test_footprint_curve(trace):
    expected = []
    for length in (1 << exponent for exponent in range(len(KEYS).bit_length())):
        sizes = [len(set(KEYS[i : i + length])) for i in range(len(KEYS) - length + 1)]
        expected.append((length, len(sizes), fmean(sizes)))
    assert_rows(working_set.footprint_curve(trace), expected)


def test_live_range_peaks(trace):
    reuses = reference_irr(KEYS, TIMES)
    live = {t: sum(lo <= t < hi for lo, hi, _ in reuses) for t in TIMES}
    expected = [
        (
            window,
            max(map(live.get, times)),
            max(times, key=live.get),
            fmean(map(live.get, times)),
        )
        for window, times in group_by_key((t // 70, t) for t in TIMES).items()
    ]
    assert_rows(working_set.live_range_peaks(trace, 70), expected)


def test_working_set_windows(trace):
    windows = group_by_key((t // 70, key) for t, key in zip(TIMES, KEYS))
    seen = set()
    expected = []
    for window, keys in windows.items():
        current = set(keys)
        previous = set(windows.get(window - 1, ()))
        new = current - seen
        seen = seen | current
        overlap = len(current & previous)
        jaccard = overlap / len(current | previous)
        expected.append(
            (window, len(keys), len(current), len(new), len(seen), overlap, jaccard)
        )
    assert_rows(working_set.window_working_sets(trace, 70), expected)


def test_sliding_working_set_on_trace_longer_than_largest_window(spark, data_dir):
    input_dir = str(data_dir / "sf0.01")
    times, keys = zip(*rows(read_block_trace(spark, input_dir)))
    with settings(spark, {CHUNK_ROWS_SETTING: 3000}):
        actual = rows(workload.sliding_working_set(spark, input_dir))
    assert len(actual) == len(keys) > 40_000
    for end in [*range(1, len(keys), 499), 20_000, 20_001]:
        sizes = [
            len(set(keys[max(end - window, 0) : end])) for window in (1000, 20_000)
        ]
        assert actual[end - 1] == (times[end - 1], *sizes)


def test_sequential_scans(trace):
    last_scan, expected = {}, []
    for run in find_consecutive_runs([key - pos for pos, key in enumerate(KEYS)]):
        if len(run) >= 8:
            first, start = KEYS[run[0]], TIMES[run[0]]
            reused = sum(KEYS[pos] in KEYS[: run[0]] for pos in run)
            expected.append(
                (start, TIMES[run[-1]], first, len(run), reused, last_scan.get(first))
            )
            last_scan[first] = start
    assert_rows(patterns.sequential_scans(trace, 8), expected)


def test_repeated_sequences(trace):
    lags = {hi: hi - lo for lo, hi, _ in reference_irr(KEYS)}
    irr = reference_distances(KEYS)
    expected = [
        (
            TIMES[run[0]],
            TIMES[run[-1]],
            len(run),
            lags[run[0]],
            max(irr[i] for i in run) + 1,
        )
        for run in find_consecutive_runs(list(map(lags.get, range(len(KEYS)))))
        if len(run) >= 5 and run[0] in lags
    ]
    assert_rows(patterns.repeated_sequences(trace, 5), expected)


def test_prefetch_rules(trace):
    expected = []
    for key, positions in group_by_key(zip(KEYS, range(len(KEYS)))).items():
        support = Counter(
            k for i in positions for k in set(KEYS[i + 1 : i + 5]) - {key}
        )
        ranked = sorted(
            (-n, k) for k, n in support.items() if n >= max(3, len(positions) / 2)
        )
        for rank, (n, successor) in enumerate(ranked[:3], 1):
            expected.append((key, rank, successor, -n, -n / len(positions)))
    rules = patterns.prefetch_rules(
        trace, lookahead=4, min_support=3, min_confidence=0.5, top=3
    )
    assert_rows(rules, expected)


def test_co_access_groups(trace):
    counts, groups = Counter(KEYS), {}
    for pair, weight in Counter(map(frozenset, pairwise(KEYS))).items():
        if len(pair) == 2 and weight >= max(3, max(map(counts.get, pair)) / 2):
            merged = pair.union(*[groups.get(key, ()) for key in pair])
            groups.update(dict.fromkeys(merged, merged))
    expected = [(key, min(group), len(group)) for key, group in groups.items()]
    assert_rows(patterns.co_access_groups(trace, 3), expected)


def test_page_size_sweep(trace):
    expected = []
    for page_size in (1, 4, 16):
        pages = [key // page_size for key in KEYS]
        for cache_size in (16, 64):
            n_hits = hits(pages, cache_size / page_size)
            expected.append(
                (page_size, cache_size, len(set(pages)), n_hits, n_hits / len(pages))
            )
    assert_rows(lru.page_size_sweep(trace, [1, 4, 16], [16, 64]), expected)


def test_sharded_hits(trace):
    expected = []
    for (shards, shard), keys in group_by_key(
        ((n, k % n), k) for n in (1, 4) for k in KEYS
    ).items():
        n_hits = hits(keys, 32 / shards)
        expected.append(
            (shards, shard, len(keys), len(set(keys)), n_hits, n_hits / len(keys))
        )
    assert_rows(lru.sharded_hits(trace, 32, [1, 4]), expected)


def test_low_irr_keys(trace):
    recency = {key: depth for depth, key in enumerate(dict.fromkeys(reversed(KEYS)))}
    irr = {
        key: dist
        for key, dist in zip(KEYS, reference_distances(KEYS))
        if dist < math.inf
    }
    lir_keys = sorted(irr, key=lambda key: (max(irr[key], recency[key]), recency[key]))[
        :20
    ]
    expected = [
        (key, depth, irr.get(key), key in lir_keys) for key, depth in recency.items()
    ]
    assert_rows(lru.low_irr_keys(trace, 20), expected)


def test_power_law_fit(trace):
    y = np.log(sorted(Counter(KEYS).values(), reverse=True))
    x = np.log(np.arange(len(y)) + 1)
    slope, intercept = np.polyfit(x, y, 1).tolist()
    expected = len(y), -slope, intercept, float(np.corrcoef(x, y)[0, 1] ** 2)
    assert_rows(popularity.power_law_fit(trace), [expected])


def test_cache_residencies(trace):
    cache, residencies = OrderedDict(), []
    for t, key in zip(TIMES, KEYS):
        if key not in cache and len(cache) == 12:
            evicted_key, residency = cache.popitem(last=False)
            residencies.append((evicted_key, *residency, t, key))
        admitted_at, _, n_hits = cache.pop(key, (t, t, -1))
        cache[key] = admitted_at, t, n_hits + 1
    residencies += [(key, *residency, None, None) for key, residency in cache.items()]
    assert_rows(lru.cache_residencies(trace, 12), residencies)


def test_replayed_ranges(spark, trace, tmp_path):
    rng, expected = random.Random(0), []
    ranges = [sorted(rng.choices(range(-90, 720), k=2)) for _ in range(200)] + [
        (5, 5),
        (3, 99),
    ] * 2
    for lo, hi in ranges:
        keys = [key for t, key in zip(TIMES, KEYS) if lo <= t <= hi]
        required_size = max((irr + 1 for *_, irr in reference_irr(keys)), default=None)
        expected.append((lo, hi, len(keys), hits(keys, 10), required_size))
    requests = make_df(spark, [*ranges, (9, 3), (None, 4)], "lo long, hi long")
    assert_rows(
        answer_replay(requests, trace, 10, quarantine=f"{tmp_path}/bad"), expected
    )
    assert rows(spark.read.parquet(f"{tmp_path}/bad"), "reason") == [
        ("incomplete",),
        ("inverted",),
    ]
    with pytest.raises(RejectedRecordError):
        answer_replay(requests, trace, 10)


@pytest.mark.parametrize("tolerance", [0.005, 0.1], ids=["one_stretch", "several"])
def test_optimal_hits(trace, tolerance):
    for size, n, lru_hits, actual in rows(
        policies.optimal_hits(trace, [1, 4, 12], tolerance)
    ):
        cache, opt_hits = set(), 0
        for pos, key in enumerate(KEYS):
            opt_hits += key in cache
            if key not in cache and len(cache) == size:
                cache.remove(max(cache, key=(KEYS[pos:] + list(cache)).index))
            cache.add(key)
        assert (n, lru_hits) == (len(KEYS), hits(KEYS, size))
        assert (
            max(lru_hits, opt_hits - size * ((n - 1) * tolerance // 12))
            <= actual
            <= opt_hits
        )


def test_low_irr_policy_on_trace_much_longer_than_warmup(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    keys = read_block_trace(spark, input_dir).toArrow().sort_by("t")["key"].to_pylist()
    with settings(spark, {CHUNK_ROWS_SETTING: 70_000}):
        estimated = rows(estimates.low_irr_policy_hits(spark, input_dir))
    for size, n, estimated_hits in estimated:
        lir_keys, hir_queue, last_access, exact_hits = OrderedDict(), [], {}, 0
        queue_size = math.ceil(size / 100)
        for t, key in enumerate(keys):
            exact_hits += key in lir_keys or key in hir_queue
            if lir_keys.pop(key, False) or len(lir_keys) < size - queue_size:
                lir_keys[key] = True
            else:
                hir_key = key
                if last_access.get(key, -1) > last_access[next(iter(lir_keys))]:
                    hir_key, lir_keys[key] = lir_keys.popitem(last=False)
                hir_queue = [*(k for k in hir_queue if k != key), hir_key][-queue_size:]
            last_access[key] = t
        assert n == len(keys) and abs(estimated_hits - exact_hits) <= 0.002 * n


def test_ttl_hit_curve(log):
    gaps = []
    for times in group_by_key((access.key, access.at) for access in ACCESSES).values():
        gaps += [
            (later - earlier).total_seconds() for earlier, later in pairwise(times)
        ]
        gaps.append(math.inf)
    expected = []
    for ttl in (1, 600, 86_400):
        n_hits = sum(gap <= ttl for gap in gaps)
        expected.append(
            (ttl, n_hits, n_hits / len(gaps), float(sum(min(gap, ttl) for gap in gaps)))
        )
    assert_rows(request_log.ttl_hit_curve(log, [1, 600, 86_400]), expected)


def test_read_write_reuse(log):
    reuses = reference_irr([access.key for access in ACCESSES])
    irr_by_ops = group_by_key(
        ((normalize_operation(ACCESSES[lo]), normalize_operation(ACCESSES[hi])), n)
        for lo, hi, n in reuses
    )
    expected = []
    for ops, irr in irr_by_ops.items():
        ranks = [math.ceil(decile * len(irr) / 10) for decile in (5, 9)]
        expected.append(
            (*ops, len(irr), *[sorted(irr)[rank - 1] for rank in ranks], fmean(irr))
        )
    assert_rows(request_log.read_write_reuse(log), expected)


def test_byte_miss_ratio_curve(log):
    stack, byte_distances = {}, []
    for access in ACCESSES:
        sizes = (
            list(stack.values())[list(stack).index(access.key) :]
            if access.key in stack
            else None
        )
        byte_distances.append(
            (math.inf if sizes is None else sum(sizes), get_access_size(access))
        )
        stack.pop(access.key, None)
        stack[access.key] = get_access_size(access)
    n = len(byte_distances)
    total = sum(size for _, size in byte_distances)
    expected = []
    for capacity in {distance for distance, _ in byte_distances} - {math.inf}:
        missed_sizes = [
            size for distance, size in byte_distances if distance > capacity
        ]
        misses = len(missed_sizes)
        miss_bytes = sum(missed_sizes)
        expected.append(
            (capacity, n - misses, misses, misses / n, miss_bytes, miss_bytes / total)
        )
    assert_rows(request_log.byte_miss_ratio_curve(log), expected)


def test_write_back_traffic(log):
    expected = []
    for size in (1, 2, 5, 16, 1000):
        dirty_bytes = OrderedDict()
        n_coalesced = 0
        write_backs = []
        for access in ACCESSES:
            if access.key not in dirty_bytes and len(dirty_bytes) == size:
                write_backs += dirty_bytes.popitem(last=False)[1]
            dirty_bytes[access.key] = dirty_bytes.pop(access.key, [])
            if normalize_operation(access) == "set":
                n_coalesced += len(dirty_bytes[access.key])
                dirty_bytes[access.key] = [get_access_size(access)]
        n_dirty = sum(map(len, dirty_bytes.values()))
        expected.append(
            (size, n_coalesced, len(write_backs), n_dirty, sum(write_backs))
        )
    assert_rows(request_log.write_back_traffic(log, [1, 2, 5, 16, 1000]), expected)


def test_daily_irr_drift(log):
    accesses_by_tenant = group_by_key(
        (a.tenant, a) for a in ACCESSES if a.tenant is not None
    )
    daily_irr = group_by_key(
        ((tenant, accesses[hi].at.date()), irr)
        for tenant, accesses in accesses_by_tenant.items()
        for _, hi, irr in reference_irr([access.key for access in accesses])
    )

    def ecdf(values, x):
        return bisect_right(sorted(values), x) / len(values)

    expected = []
    for (tenant, day), irr in daily_irr.items():
        prev_irr = daily_irr.get((tenant, day - timedelta(1)))
        drift = prev_irr and max(
            abs(ecdf(irr, x) - ecdf(prev_irr, x)) for x in irr + prev_irr
        )
        expected.append((tenant, day, len(irr), drift))
    assert_rows(tenants.daily_irr_drift(log), expected)


def test_shared_vs_private_caches(spark, log):
    first, second, *others = sorted({access.tenant for access in ACCESSES} - {None})
    quotas = {first: 2, second: 5, -1: 1}
    shared_accesses = [access for access in ACCESSES if access.tenant in quotas]
    shared_irr = reference_distances([access.key for access in shared_accesses])
    irr_by_tenant = group_by_key(
        zip([access.tenant for access in shared_accesses], shared_irr)
    )
    expected = []
    for tenant, quota in quotas.items():
        keys = [access.key for access in shared_accesses if access.tenant == tenant]
        shared_hits = sum(irr < 8 for irr in irr_by_tenant.get(tenant, []))
        expected.append(
            (tenant, None, quota, len(keys), hits(keys, quota), shared_hits)
        )
    tenant_rows = [
        (tenant, None, quotas.get(tenant, 0)) for tenant in [*quotas, *others]
    ]
    tenants_df = make_df(spark, tenant_rows, SCHEMAS["cache_tenants"])
    assert_rows(tenants.shared_vs_private(log, tenants_df), expected)
