"""Build a training sequence plan from raw documents: filter, deduplicate, decontaminate and pack.

Each stage takes the session, the previous stage's output and the dataset directory that holds the
auxiliary tables. Every stage except the last preserves its input columns. Null or empty text passes
all filters and is dropped only during packing, because it has no tokens. Null or duplicate ids are
handled as documented by each stage's operator, and empty input produces empty output.
"""

import argparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill.functions.values import quoted
from picmill.llm import queries
from picmill.llm.decontamination import decontaminate
from picmill.llm.line_dedup import dedup_lines
from picmill.llm.near_dedup import drop_near_duplicates
from picmill.llm.packing import pack_sequences
from picmill.llm.token_counts import count_tokens
from picmill.llm.toxicity import score_toxicity
from picmill.runtime import build_session, make_scratch_path
from picmill.sources.tables import save_table


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Select id and text, nesting all non-text columns in a struct so stages cannot overwrite them."""
    metadata_cols = (quoted(name) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", F.struct(*metadata_cols).alias("others"))


def _unpack_metadata(
    df: DataFrame, docs: DataFrame, is_edited: Column | None = None
) -> DataFrame:
    """Restore the columns of ``docs``. Edited rows get a new length, or are dropped if no words remain."""
    columns = {name: F.col("others").getField(name) for name in docs.columns} | {
        "text": F.col("text")
    }
    if is_edited is not None:
        df = df.filter(~is_edited | F.col("text").rlike(r"[\p{L}\p{N}]"))
        if "n_chars" in columns:
            length = F.length("text").cast(docs.schema["n_chars"].dataType)
            columns["n_chars"] = F.when(is_edited, length).otherwise(columns["n_chars"])
    return df.select(*(column.alias(name) for name, column in columns.items()))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the dataset's labelled documents."""
    scored_df = score_toxicity(
        _pack_metadata(docs), queries.toxicity_model(spark, sf_dir)
    )
    return _unpack_metadata(scored_df.filter("predicted = 0"), docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line and drop documents left without words."""
    return _unpack_metadata(
        dedup_lines(_pack_metadata(docs), max_edits=1), docs, F.col("n_removed") > 0
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match the benchmark and drop documents left without words."""
    cleaned_df = decontaminate(
        _pack_metadata(docs), queries.table(spark, sf_dir, "benchmark"), window=10
    )
    return _unpack_metadata(
        cleaned_df.withColumn("text", F.col("clean_text")), docs, F.col("n_hit") > 0
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Count tokens and plan the training sequences, returning one row per document chunk."""
    return pack_sequences(
        count_tokens(docs.select("doc_id", "text"), queries.load_tokenizer())
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", drop_near_copies),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``, each writing a Parquet table that the next one reads.

    Tables are named after their stage and written to ``output_dir``, which defaults to a new shared
    scratch directory.
    """
    output_dir = output_dir or make_scratch_path(spark, "corpus")
    docs = queries.table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir), f"{output_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="folder for the table of each stage")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.dataset, args.output)


if __name__ == "__main__":
    main()
