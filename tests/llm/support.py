"""Test helpers for small corpora. All texts are synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import functions as F

from picmill.runtime import session_settings

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "!!! ???",
    "12 345",
    "a",
    "É é ß 中文 😀\x00x",
    "Tab\there\r\n",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "result",
    "_result",
    "text_hash",
    "found_doc_id",
    "digest",
    "earlier",
    "gone",
    "lines",
    "line",
    "shared",
    "firsts",
    "row",
    "rare",
    "word",
    "bits",
    "verdict",
    "count",
    "dropped_id",
    "start",
    "a.b",
)

# Prevent Spark from coalescing small test data into one partition or broadcasting it.
MULTI_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


def multi_partition_settings(spark):
    return session_settings(spark, MULTI_PARTITION_CONF)


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def generate_text(seed, num_words, alphabet="abcdefghij", max_word_length=6):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, max_word_length)))
        for _ in range(num_words)
    )


def corpus(spark, texts):
    """Create a documents DataFrame from ``(id, text)`` pairs or plain texts, whose index is their ID."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def collect_sorted_by_id(df, id_col="doc_id"):
    """Collect rows as dicts sorted by ID, nulls first."""
    return sorted(
        df.toArrow().to_pylist(), key=lambda row: (row[id_col] is not None, row[id_col])
    )


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
