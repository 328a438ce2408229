"""Sentiment scoring of each image's OCR text, on a scale from -1 to 1.

Scores come from a pretrained model or a lexicon and depend only on the text itself.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picmill.functions.text import has_text
from picmill.models.base import Model, call_with_error_isolation, loaded
from picmill.operators.skew import salted_lookup_join
from picmill.runtime import ship_package

# English negation words, which flip the polarity of the next token.
NEGATIONS = (
    "ain't aren't can't didn't doesn't don't isn't never no not wasn't won't".split()
)

MAX_VALENCE = 5
_NEUTRAL_BAND = 0.05


def _tokenize(text_col: str) -> Column:
    return F.regexp_extract_all(
        F.lower(text_col), F.lit(r"[\p{L}\p{M}\p{N}']+|\p{So}"), 0
    )


def get_image_texts(records: DataFrame) -> DataFrame:
    """Return the longest whole-image OCR text for each image as ``text``."""
    text = F.coalesce("ocr_global_text", F.lit(""))
    return records.groupBy("path").agg(
        F.min("subreddit").alias("subreddit"),
        F.max(F.struct(F.length(text), text.alias("text")))["text"].alias("text"),
    )


def _compute_polarities(lexicon: DataFrame) -> DataFrame:
    """Return ``word`` and ``polarity`` for single-token lexicon entries, averaging duplicates."""
    entries = (
        lexicon.select(_tokenize("word").alias("terms"), "valence")
        .dropna()
        .filter("size(terms) = 1")
    )
    polarity = (F.avg("valence") / MAX_VALENCE).alias("polarity")
    return entries.groupBy(F.get("terms", 0).alias("word")).agg(polarity)


def _with_tone(scored_df: DataFrame) -> DataFrame:
    sentiment = F.col("sentiment")
    tone = F.when(sentiment > _NEUTRAL_BAND, "positive").when(
        sentiment < -_NEUTRAL_BAND, "negative"
    )
    return scored_df.withColumn("tone", tone.when(sentiment.isNotNull(), "neutral"))


def lexicon_sentiment(images: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute each image's ``sentiment`` and ``tone`` by looking up all its words in a lexicon.

    ``lexicon`` maps each ``word`` to a ``valence`` from -5 to 5. Matching ignores case and
    punctuation. Images without text are neutral.
    """
    tokenized = images.select("path", "subreddit", _tokenize("text").alias("terms"))
    is_negated = F.get("terms", F.col("place") - 1).isin(NEGATIONS)
    words = tokenized.select(
        "*", F.posexplode_outer("terms").alias("place", "word")
    ).select(
        "path", "subreddit", "word", F.when(is_negated, -1).otherwise(1).alias("sign")
    )
    total_polarity = F.zeroifnull(F.sum(F.col("sign") * F.col("polarity")))
    return _with_tone(
        salted_lookup_join(
            words, _compute_polarities(lexicon), "word", scatter_by=["path"]
        )
        .groupBy("path", "subreddit")
        .agg(
            F.count("word").alias("words"),
            F.count("polarity").alias("scored_words"),
            F.tanh(total_polarity).alias("sentiment"),
        )
    )


def model_sentiment(images: DataFrame, scorer: Model) -> DataFrame:
    """Compute each image's ``sentiment`` and ``tone`` with a model.

    The sentiment is 0 for images without text and null if the model fails.
    """

    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            results = call_with_error_isolation(loaded(scorer), texts.to_pylist())
            yield pa.array(
                [None if r.error else float(r.value or 0) for r in results],
                pa.float64(),
            )

    ship_package(images.sparkSession)
    score_udf = F.arrow_udf(score_texts, "double").asNondeterministic()
    sentiment = score_udf(F.when(has_text("text"), F.col("text")))
    return _with_tone(images.select("path", "subreddit", sentiment.alias("sentiment")))
