"""Build the modelling table and analyse virality by image feature and posting time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picmill.functions.text import word_count
from picmill.functions.values import finite, utc_hour
from picmill.operators.communities import collect_distinct_labels
from picmill.operators.medians import aggregate_with_median
from picmill.operators.posts import get_latest_visits
from picmill.operators.records import is_detection
from picmill.operators.skew import salted_lookup_join
from picmill.runtime import checkpoint

VIRAL_SCORE = 1000
VISUAL_FEATURES = (
    "objects",
    "persons",
    "faces",
    "happy_faces",
    "hue",
    "saturation",
    "brightness",
)
FEATURES = (*VISUAL_FEATURES, "text_words")


def build_image_features(
    records: DataFrame, posts: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Return one row per image with its ``FEATURES``, any ``extra_aggs`` and its post metrics.

    Posts are joined on file name. ``score`` is their maximum score, ``posted_at`` is their earliest
    posting time, and ``viral`` indicates whether the score is at least ``VIRAL_SCORE``.
    """
    images = records.groupBy("path").agg(
        F.min("subreddit").alias("subreddit"),
        F.min("filename").alias("filename"),
        F.count_if(is_detection()).alias("objects"),
        F.count_if(F.col("label") == "person").alias("persons"),
        F.count("dominant_emotion").alias("faces"),
        F.count_if(F.col("dominant_emotion") == "happiness").alias("happy_faces"),
        F.avg(finite("h_mean")).alias("hue"),
        F.avg(finite("s_mean")).alias("saturation"),
        F.avg(finite("v_mean")).alias("brightness"),
        F.max(word_count("ocr_global_text")).alias("text_words"),
        *extra_aggs,
    )
    post_metrics = posts.groupBy("filename").agg(
        F.max("score").alias("score"), F.min("created_at").alias("posted_at")
    )
    return salted_lookup_join(
        images, post_metrics, "filename", "left", ["path"], keys_from=records
    ).select(
        *images.columns,
        "score",
        "posted_at",
        (F.col("score") >= VIRAL_SCORE).alias("viral"),
    )


def feature_correlations(image_features: DataFrame) -> DataFrame:
    """Return each feature's viral and non-viral means and its correlation with virality.

    ``image_features`` is the output of ``build_image_features``.
    """
    is_viral, value = F.col("viral"), F.col("value")
    target = is_viral.cast("double")
    feature_values = image_features.unpivot(
        ["viral"], list(FEATURES), "feature", "value"
    ).dropna()
    # Placeholder rows keep every feature in the output, even if all its values are null.
    placeholders = image_features.sparkSession.range(1, numPartitions=1).select(
        F.lit(None), F.explode(F.lit(list(FEATURES))), F.lit(None)
    )
    both_vary = (F.min(value) < F.max(value)) & (F.min(is_viral) < F.max(is_viral))
    correlation = F.try_divide(
        F.covar_pop(value, target), F.stddev_pop(value) * F.stddev_pop(target)
    )
    return (
        feature_values.union(placeholders)
        .groupBy("feature")
        .agg(
            F.count(value).alias("images"),
            F.avg(F.when(is_viral, value)).alias("viral_mean"),
            F.avg(F.when(~is_viral, value)).alias("other_mean"),
            F.when(both_vary, correlation).alias("correlation"),
        )
    )


def _aggregate_virality(scored_df: DataFrame, key: str, count_col: str) -> DataFrame:
    """Return the row count, viral count, viral share and median score for each ``key``."""
    viral_count = F.sum(
        F.when(F.col("score") >= VIRAL_SCORE, F.col("weight")).otherwise(0)
    )
    return aggregate_with_median(
        scored_df,
        [key],
        "score",
        F.sum("weight").alias(count_col),
        viral_count.alias(f"viral_{count_col}"),
        (viral_count / F.sum("weight")).alias("viral_share"),
    ).withColumnRenamed("median", "median_score")


def label_virality(records: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each object label's share of viral images and its ``lift`` over all scored images."""
    images = build_image_features(
        records, posts, collect_distinct_labels().alias("labels")
    )
    # Append a null label to every image to compute the overall share in the same pass.
    labels = F.explode(F.array_append("labels", F.lit(None).cast("string"))).alias(
        "label"
    )
    scored_df = images.filter(F.isnotnull("score")).select(labels, "score")
    label_stats = checkpoint(_aggregate_virality(scored_df, "label", "images"))
    overall_share = label_stats.filter(F.isnull("label")).select("viral_share").scalar()
    return label_stats.filter(F.isnotnull("label")).withColumn(
        "lift", F.try_divide("viral_share", overall_share)
    )


def posting_hour_virality(visits: DataFrame) -> DataFrame:
    """Aggregate virality by UTC posting hour, using each post's score at its latest visit."""
    posts = get_latest_visits(
        visits.select("post_id", "scraped_at", "created_at", "score")
    )
    scored_df = posts.select(utc_hour("created_at").alias("utc_hour"), "score").dropna()
    return _aggregate_virality(scored_df, "utc_hour", "posts")
