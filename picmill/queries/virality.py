"""Queries that analyse and predict image virality."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from picmill.learning.prediction import fit_boosted, fit_logistic
from picmill.operators import sentiment, virality
from picmill.plans import virality as jobs
from picmill.plans.final_tables import image_table_job
from picmill.queries.communities import IMAGE_LABELS_SQL
from picmill.queries.dataset import DIMENSION, feature_records, load_post_visits, table
from picmill.queries.shared_sql import WORD_PATTERN
from picmill.runtime import make_scratch_path

# Images posted at or after this timestamp are held out from training.
CUTOFF = datetime(2024, 3, 11, tzinfo=UTC)


def _load_records_and_posts(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    return feature_records(spark, sf_dir), load_post_visits(spark, sf_dir)


def image_feature_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the modelling table with one row per image and read it back."""
    return image_table_job(
        *_load_records_and_posts(spark, sf_dir), make_scratch_path(spark, "images")
    ).table


IMAGE_FEATURES_SQL = f"""
    SELECT i.*, score, posted_at, score >= 1000 AS viral
    FROM (SELECT path, min(subreddit) AS subreddit, min(filename) AS filename,
                 count(*) FILTER (detection_id >= 0) AS objects,
                 count(*) FILTER (label = 'person') AS persons, count(dominant_emotion) AS faces,
                 count(*) FILTER (dominant_emotion = 'happiness') AS happy_faces,
                 avg(h_mean) FILTER (isfinite(h_mean)) AS hue,
                 avg(s_mean) FILTER (isfinite(s_mean)) AS saturation,
                 avg(v_mean) FILTER (isfinite(v_mean)) AS brightness,
                 coalesce(max(len(regexp_extract_all(ocr_global_text, {WORD_PATTERN}))), 0)::INTEGER
                     AS text_words
          FROM feature_records GROUP BY path) i
    LEFT JOIN (SELECT filename, max(score) AS score, min(created_at) AS posted_at
               FROM post_metadata GROUP BY filename) p ON i.filename = p.filename
"""


def feature_virality_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Correlate each colour, object, face and text length feature with virality."""
    return virality.feature_correlations(
        virality.build_image_features(*_load_records_and_posts(spark, sf_dir))
    )


FEATURE_CORRELATIONS_SQL = f"WITH images AS ({IMAGE_FEATURES_SQL})" + " UNION ALL ".join(
    f"""
    SELECT '{name}' AS feature, count(*) AS images, avg({name}) FILTER (viral) AS viral_mean,
           avg({name}) FILTER (NOT viral) AS other_mean,
           CASE WHEN min({name}) < max({name}) AND min(viral) < max(viral)
                THEN corr({name}, viral::INTEGER) END AS correlation
    FROM images WHERE viral IS NOT NULL AND {name} IS NOT NULL
    """ for name in virality.FEATURES
)


def label_virality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the fraction of images that go viral for each object label."""
    return virality.label_virality(*_load_records_and_posts(spark, sf_dir))


LABEL_VIRALITY_SQL = f"""
    WITH scored AS (FROM ({IMAGE_FEATURES_SQL}) WHERE score IS NOT NULL)
    SELECT label, count(*) AS images, count(*) FILTER (viral) AS viral_images,
           avg(viral::INTEGER) AS viral_share, median(score::DOUBLE) AS median_score,
           avg(viral::INTEGER) / nullif((SELECT avg(viral::INTEGER) FROM scored), 0) AS lift
    FROM scored JOIN ({IMAGE_LABELS_SQL}) USING (path) GROUP BY label
"""


def posting_hour_virality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate post scores and virality by UTC posting hour."""
    return virality.posting_hour_virality(load_post_visits(spark, sf_dir))


POSTING_HOUR_VIRALITY_SQL = """
    SELECT hour(make_timestamp(epoch_us(created_at)))::INTEGER AS utc_hour, count(*) AS posts,
           count(*) FILTER (score >= 1000) AS viral_posts, viral_posts / posts AS viral_share,
           median(score::DOUBLE) AS median_score
    FROM (FROM post_metadata
          QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY scraped_at DESC) = 1)
    WHERE created_at IS NOT NULL AND score IS NOT NULL GROUP BY utc_hour
"""


def virality_logistic_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a logistic regression model, then predict virality on the holdout set."""
    model_path = make_scratch_path(spark, "logistic-model")
    return jobs.train_job(
        *_load_records_and_posts(spark, sf_dir), model_path, CUTOFF, fit_logistic
    ).table


def virality_boosted_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train and save a boosted tree model, then predict virality on the holdout set."""
    model_path = make_scratch_path(spark, "boosted-model")
    return jobs.train_job(
        *_load_records_and_posts(spark, sf_dir), model_path, CUTOFF, fit_boosted
    ).table


def virality_feature_comparison(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return holdout predictions from the visual, text and combined feature sets."""
    return jobs.compare_feature_sets_job(
        *_load_records_and_posts(spark, sf_dir), CUTOFF, DIMENSION
    ).table


def ocr_text_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score the sentiment of each image's OCR text using the dataset's lexicon."""
    image_texts_df = sentiment.get_image_texts(feature_records(spark, sf_dir))
    return sentiment.lexicon_sentiment(
        image_texts_df, table(spark, sf_dir, "sentiment_lexicon")
    )
