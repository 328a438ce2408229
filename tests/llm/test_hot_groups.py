"""Test that joining deduplication results back to a large duplicate group is split across tasks."""

import re

import pytest

from picmill.llm.embedding_dedup import dedup_embeddings
from picmill.llm.line_dedup import dedup_lines
from picmill.llm.near_dedup import find_near_duplicates
from picmill.llm.substring_dedup import dedup_substrings
from picmill.runtime import session_settings
from tests.llm import support
from tests.support.compare import capture_executed_plans

# Disable broadcast joins and lower the AQE thresholds so that tiny partitions trigger skew handling.
SKEW_JOIN_CONF = support.MULTI_PARTITION_CONF | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64",
}


@pytest.mark.parametrize(
    ("operator", "hot_key", "is_original"),
    [
        (find_near_duplicates, "digest", "kept"),
        (dedup_embeddings, "print_1", "kept"),
        (dedup_lines, "print_1", "n_removed = 0"),
        (dedup_substrings, "anchor", "n_removed = 0"),
    ],
)
def test_large_duplicate_group_uses_skew_join(spark, operator, hot_key, is_original):
    # Each text is a single line and a single 100-byte window, so all its duplicates share one join key.
    df = spark.range(0, 600, numPartitions=3).selectExpr(
        "id AS doc_id",
        "left(sha2(string(least(id, 2)), 512), 100) AS text",
        "id AS vec_id",
        "0 AS label",
        "array(cos(least(id, 2)), sin(least(id, 2))) AS embedding",
    )

    def check_originals():
        assert sorted(
            row["doc_id"] for row in operator(df).filter(is_original).collect()
        ) == [0, 1, 2]

    with session_settings(spark, SKEW_JOIN_CONF):
        plans = "\n".join(capture_executed_plans(spark, check_originals))
    assert hot_key in re.findall(
        r"Join\(skew=true\).*\nLeft keys \[\d+\]: \[(\w+)#", plans
    )
