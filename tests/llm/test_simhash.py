import random
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from reusetrace.llm import queries
from reusetrace.llm.simhash import (
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpora import make_corpus_df, in_order, make_edge_case_rows, prose
from tests.support import make_df, rows, count_shuffled_rows

ALL_BITS = (1 << 64) - 1


def signed(value):
    return value - (value >> 63 << 64)


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, len(words) > 0))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_pairs_within_distance(fingerprints, max_distance):
    pairs = combinations(fingerprints, 2)
    return [
        (a, b) for a, b in pairs if ((a ^ b) & ALL_BITS).bit_count() <= max_distance
    ]


def reference_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def reference_groups(docs):
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in docs]
    distinct_fingerprints = {fp for _, fp in doc_fingerprints}
    components = reference_components(
        distinct_fingerprints, find_pairs_within_distance(distinct_fingerprints, 4)
    )
    for doc_id, fingerprint in doc_fingerprints:
        member_ids = [
            other_id
            for other_id, fp in doc_fingerprints
            if fp in components[fingerprint] and other_id is not None
        ]
        yield doc_id, fingerprint, min(member_ids, default=None)


def make_near_duplicates():
    return [
        (10 * n + i, f"{prose(50 + n, 900)} edit {i}")
        for n in range(5)
        for i in range(6)
    ]


@pytest.mark.parametrize(
    ("distance", "lead", "tile_rows"),
    [(4, None, 4096), (4, 3, 16), (4, 1, 16), (7, None, 64)],
)
def test_connected_components_match_brute_force(spark, distance, lead, tile_rows):
    rng, fingerprints = random.Random(1), {0, ALL_BITS}
    for byte_indices in combinations(range(8), 4):
        base = rng.getrandbits(64)
        fingerprints |= {
            base,
            base
            ^ sum(
                1 << 8 * byte_index + rng.randrange(8) for byte_index in byte_indices
            ),
        }
    for _ in range(200):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 8)))
        fingerprints.add(rng.choice(sorted(fingerprints)) ^ flip_mask)
    fingerprints = [
        signed(fp)
        for fp in fingerprints | {rng.getrandbits(20) << 44 for _ in range(150)}
    ]
    fingerprints_df = make_df(spark, zip(fingerprints), "fingerprint long")
    edges = rows(
        link_fingerprints(fingerprints_df, distance, tile_rows=tile_rows, lead=lead)
    )
    assert reference_components(fingerprints, edges) == reference_components(
        fingerprints, find_pairs_within_distance(fingerprints, distance)
    )


def test_edge_count_is_bounded_for_dense_cluster(spark):
    fingerprints = [
        sum(1 << bit for bit in bits) for bits in combinations(range(64), 2)
    ]
    edges = rows(
        link_fingerprints(
            make_df(spark, zip(map(signed, fingerprints)), "fingerprint long"), 4
        )
    )
    assert len(edges) < 15 * len(fingerprints)


def test_shuffle_scales_linearly_for_skewed_shard(spark):
    def measure_shuffle_rows(n_rows):
        skewed_df = spark.range(n_rows).selectExpr(
            "xxhash64(id) | 65535 AS fingerprint"
        )
        return count_shuffled_rows(
            spark, lambda: link_fingerprints(skewed_df, 4, tile_rows=64).count()
        )

    assert measure_shuffle_rows(4000) < 2.1 * measure_shuffle_rows(2000)


def test_edge_case_documents_match_brute_force(spark, small_chunks):
    docs = (
        make_edge_case_rows()
        + make_near_duplicates()
        + [(100 + n, "The SAME  text") for n in range(30)]
    )
    expected = in_order(
        (doc_id, signed(fp), group_id)
        for doc_id, fp, group_id in reference_groups(docs)
    )
    assert len({row[1] for row in expected if row[2] == 0}) > 1
    assert rows(near_duplicate_groups(make_corpus_df(spark, docs))) == expected


def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_corpus_df(
        spark,
        make_edge_case_rows()
        + [(1, "a b c d e"), (1, "A b c d e"), (None, "a  b c d e")],
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert [row[0] for row in rows(deduplicated_df)] == [
        -(1 << 63),
        1,
        9000,
        9003,
        9004,
        9004,
        9005,
        9006,
        (1 << 63) - 1,
        None,
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(make_corpus_df(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    docs = rows(
        pq.read_table(data_dir / "sf0.01" / "documents.parquet"), "doc_id", "text"
    )
    expected = [
        (doc_id, f"{fp:016x}", group_id)
        for doc_id, fp, group_id in reference_groups(docs)
    ]
    assert rows(queries.simhash_groups(spark, str(data_dir / "sf0.01"))) == expected
