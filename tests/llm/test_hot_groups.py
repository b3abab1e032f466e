"""End-to-end tests on a skewed corpus: one third exact duplicates, one third near-duplicates."""

import pytest
from pyspark.sql import functions as F

from reusetrace import llm
from reusetrace.plans.chunks import CHUNK_ROWS_SETTING
from tests.llm.corpora import make_corpus_df, prose
from tests.support import rows, count_shuffled_rows, settings

THIRD = 1500


@pytest.fixture(scope="module")
def docs(spark):
    # The email address is fictitious.
    duplicate_text = (
        f"{prose(1, 60)} write to nobody@mail.example\nReleased under the MIT License."
    )
    base_text = prose(2, 600)
    texts = [duplicate_text] * THIRD + [f"{base_text} {n}" for n in range(THIRD)]
    return make_corpus_df(
        spark, enumerate(texts + [prose(100 + n, 30) for n in range(THIRD)])
    )


def test_duplicate_grouping_avoids_pairwise_shuffle_and_partition_skew(spark, docs):
    group_counts = []

    def collect_group_counts():
        groups = llm.near_duplicate_groups(docs)
        with_partition_id = groups.select(
            "component_id", F.spark_partition_id().alias("task")
        )
        group_counts.extend(
            rows(with_partition_id.groupBy("component_id", "task").count())
        )

    large_scale_conf = {
        CHUNK_ROWS_SETTING: 4096,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, large_scale_conf):
        assert count_shuffled_rows(spark, collect_group_counts) < 30 * 3 * THIRD
    assert {row[0] for row in group_counts} == {0, THIRD, *range(2 * THIRD, 3 * THIRD)}
    rows_per_task = [count for component, _, count in group_counts if component == 0]
    assert sum(rows_per_task) == THIRD and max(rows_per_task) < THIRD / 2


def test_pii_and_licenses_are_detected_in_every_duplicate(spark, docs):
    assert (
        llm.find_personal_data(docs).documents.filter("size(spans) = 1").count()
        == THIRD
    )
    scanned = llm.scan_licenses(docs, llm.known_licenses(spark))
    assert scanned.filter("licenses = array('MIT')").count() == THIRD
