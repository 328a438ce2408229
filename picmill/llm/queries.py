"""Queries that run the corpus operators on a dataset directory with production parameters."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill.llm.decontamination import decontaminate
from picmill.llm.embedding_dedup import dedup_embeddings
from picmill.llm.language_id import identify_language, train_language_model
from picmill.llm.lattice import SubwordModel
from picmill.llm.line_dedup import dedup_lines
from picmill.llm.lm_scoring import score_likelihood
from picmill.llm.near_dedup import find_near_duplicates
from picmill.llm.packing import pack_sequences
from picmill.llm.substring_dedup import dedup_substrings
from picmill.llm.token_counts import Tokenizer, count_tokens
from picmill.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from picmill.queries.dataset import location

TOKENIZER_FILE = "byte_bpe_50k.json"
VOCABULARY_FILE = "piece_bpe_32k.model"
TOKEN_LIMIT = 512


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``embeddings``, ``benchmark`` or ``labels`` table."""
    return spark.read.parquet(location(sf_dir, name))


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return table(spark, sf_dir, "documents").select("doc_id", "text")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Flag rows in the given holdout fold. Rows with a null ID are never held out."""
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def _tokenizer_path(filename: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the byte-level BPE tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.from_file(_tokenizer_path(TOKENIZER_FILE, tokenizer_dir))


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity model on four fifths of the labels, holding out the rest for evaluation."""
    train_labels = table(spark, sf_dir, "labels").filter(~_in_fold(0, 5))
    return train_toxicity_model(_read_documents(spark, sf_dir), train_labels)


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Link same-label vectors with cosine similarity >= 0.93; return link counts and connected components."""
    deduped = dedup_embeddings(table(spark, sf_dir, "embeddings"), threshold=0.93)
    return deduped.select("vec_id", "n_links", "component_id", "kept")


EMBEDDING_DUPLICATES_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS v FROM embeddings
    WHERE len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
      AND len(list_filter(embedding, lambda x: x != 0)) > 0
), links AS MATERIALIZED (
    SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b
    ON a.label = b.label AND a.vec_id != b.vec_id AND len(a.v) = len(b.v)
    WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.93 END
), reach(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT r.vec_id, l.other FROM reach r JOIN links l ON l.vec_id = r.other
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reach.vec_id) AS n_links,
       min(other) AS component_id, min(other) = vec_id AS kept
FROM reach GROUP BY vec_id
"""


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matching items."""
    contamination = decontaminate(
        _read_documents(spark, sf_dir), table(spark, sf_dir, "benchmark"), window=10
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT doc_id, NULL AS item_id, text FROM documents
    UNION ALL SELECT NULL, item_id::VARCHAR, text FROM benchmark
), words AS MATERIALIZED (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS w
    FROM texts
), windows AS MATERIALIZED (
    SELECT item_id, least(len(w), 10) AS n,
           unnest(list_transform(range(1, greatest(len(w) - 8, 2)),
                                 lambda i: array_to_string(w[i:i + 9], ' '))) AS phrase
    FROM words WHERE doc_id IS NULL AND len(w) > 0
), phrases AS (
    SELECT doc_id, n, unnest(range(1, len(w) - n + 2)) AS start,
           unnest(list_transform(range(1, len(w) - n + 2),
                                 lambda i: array_to_string(w[i:i + n - 1], ' '))) AS phrase
    FROM words, (SELECT DISTINCT n FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + n)) AS word
          FROM phrases JOIN windows USING (n, phrase))
    GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, hits.n_hit IS NOT NULL AS contaminated
FROM words LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents."""
    docs = table(spark, sf_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_language(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out))
    )
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the toxicity of each document."""
    scored = score_toxicity(
        _read_documents(spark, sf_dir), toxicity_model(spark, sf_dir)
    )
    return scored.select("doc_id", _in_fold(0, 5), "score", "predicted", "log_ratio")


def document_likelihoods(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log10 probability with a model trained on six sevenths of the documents."""
    vocabulary = SubwordModel.from_sentencepiece(
        _tokenizer_path(VOCABULARY_FILE, tokenizer_dir)
    )
    held_out = _in_fold(2, 7)
    scored = score_likelihood(_read_documents(spark, sf_dir), vocabulary, ~held_out)
    count_columns = ("n_tokens", "n_known", "train_tokens")
    return scored.select(
        "doc_id", held_out, *count_columns, "base_score", "score", "vocabulary_score"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    return dedup_lines(_read_documents(spark, sf_dir), max_edits=1).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def repeated_substrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping first occurrences, and return per-document statistics."""
    deduped = dedup_substrings(_read_documents(spark, sf_dir), min_bytes=100)
    num_spans = F.size("spans").cast("long")
    digest = F.sha2("kept", 256)
    return deduped.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        num_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag token counts above ``TOKEN_LIMIT``."""
    counts = count_tokens(_read_documents(spark, sf_dir), load_tokenizer(tokenizer_dir))
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts.select(
        "doc_id", "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components by Jaccard similarity >= 0.85 on five-word shingles."""
    return find_near_duplicates(
        _read_documents(spark, sf_dir), threshold=0.85, shingle_words=5
    )


NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS MATERIALIZED (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest(list_transform(range(1, greatest(len(w) - 3, 2)),
                                                  lambda i: array_to_string(w[i:i + 4], ' '))) AS shingle
    FROM words WHERE len(w) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(*) AS n FROM shingles GROUP BY doc_id
), shared AS (
    SELECT a.doc_id, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.shingle = b.shingle AND a.doc_id != b.doc_id GROUP BY ALL
), links AS MATERIALIZED (
    SELECT s.doc_id, s.other FROM shared s
    JOIN sizes a ON a.doc_id = s.doc_id JOIN sizes b ON b.doc_id = s.other
    WHERE 100 * s.n >= 85 * (a.n + b.n - s.n)
), reach(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT r.doc_id, l.other FROM reach r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, coalesce(min(n), 0) AS n_shingles, min(other) AS component_id, min(other) = doc_id AS kept
FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id
"""


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 512 to 4,096 tokens and return their token placements."""
    return pack_sequences(
        count_tokens(_read_documents(spark, sf_dir), load_tokenizer(tokenizer_dir))
    )
