"""Queries that compare image content across subreddits."""

from pyspark.sql import DataFrame, SparkSession

from picmill.operators import communities
from picmill.queries.dataset import feature_records
from picmill.queries.shared_sql import NON_WHITESPACE_PATTERN
from picmill.schema import EMOTIONS


def subreddit_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate detections per image, confidence, colour, text and failure rates by subreddit."""
    return communities.subreddit_profiles(feature_records(spark, sf_dir))


SUBREDDIT_PROFILES_SQL = f"""
    SELECT subreddit, count(DISTINCT path) AS images,
           count(*) FILTER (detection_id >= 0) AS detections,
           detections / images AS detections_per_image,
           avg(conf) FILTER (detection_id >= 0 AND isfinite(conf)) AS mean_conf,
           avg(s_mean) FILTER (detection_id >= 0 AND isfinite(s_mean)) AS saturation,
           avg(v_mean) FILTER (detection_id >= 0 AND isfinite(v_mean)) AS brightness,
           count(DISTINCT path) FILTER (regexp_matches(ocr_global_text, {NON_WHITESPACE_PATTERN})) / images
               AS text_image_share,
           count(DISTINCT path) FILTER (error IS NOT NULL) / images AS failed_image_share
    FROM feature_records GROUP BY subreddit
"""


def top_labels_per_subreddit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequently detected labels in each subreddit."""
    return communities.top_labels_per_subreddit(feature_records(spark, sf_dir))


TOP_LABELS_PER_SUBREDDIT_SQL = """
    SELECT subreddit, label,
           (row_number() OVER (PARTITION BY subreddit ORDER BY detections DESC, label))::INTEGER
               AS label_rank,
           detections, images, detections / sum(detections) OVER (PARTITION BY subreddit) AS share
    FROM (SELECT subreddit, label, count(*) AS detections, count(DISTINCT path) AS images
          FROM feature_records WHERE detection_id >= 0 AND label IS NOT NULL GROUP BY ALL)
    QUALIFY label_rank <= 10
"""


def label_cooccurrence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the image count and lift for each pair of labels that co-occur in an image."""
    return communities.label_cooccurrence(feature_records(spark, sf_dir))


IMAGE_LABELS_SQL = """
    SELECT DISTINCT path, label FROM feature_records WHERE detection_id >= 0 AND label IS NOT NULL
"""
LABEL_COOCCURRENCE_SQL = f"""
    WITH shown AS (SELECT *, count(*) OVER (PARTITION BY label) AS total FROM ({IMAGE_LABELS_SQL}))
    SELECT a.label AS label_a, b.label AS label_b, count(*) AS images,
           count(*) * (SELECT count(DISTINCT path) FROM shown) / (min(a.total) * min(b.total)) AS lift
    FROM shown a JOIN shown b ON a.path = b.path AND a.label < b.label
    GROUP BY a.label, b.label
"""


def emotion_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of dominant facial emotions in each subreddit."""
    return communities.emotion_distribution(feature_records(spark, sf_dir))


EMOTION_MIX_SQL = f"""
    SELECT subreddit, dominant_emotion, count(*) AS faces,
           count(*) / sum(count(*)) OVER (PARTITION BY subreddit) AS share,
           avg(score) FILTER (isfinite(score)) AS mean_score
    FROM (SELECT *, CASE dominant_emotion
                    {" ".join(f"WHEN '{name}' THEN emotions.{name}" for name in EMOTIONS)} END AS score
          FROM feature_records WHERE dominant_emotion IS NOT NULL)
    GROUP BY subreddit, dominant_emotion
"""
