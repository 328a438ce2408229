"""Aggregate statistics on image content by subreddit."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from picmill.functions.emotions import get_emotion_score
from picmill.functions.text import has_text
from picmill.functions.values import finite, fraction_where
from picmill.operators.records import is_detection, filter_detections
from picmill.runtime import checkpoint


def subreddit_profiles(records: DataFrame) -> DataFrame:
    """Summarise detections, confidence, colour, text coverage and failure rate per subreddit."""
    source_cols = {"mean_conf": "conf", "saturation": "s_mean", "brightness": "v_mean"}
    metrics = {
        name: F.when(is_detection(), finite(source))
        for name, source in source_cols.items()
    }
    image_stats = records.groupBy("subreddit", "path").agg(
        F.count_if(is_detection()).alias("detections"),
        F.bool_or(has_text("ocr_global_text")).alias("has_text"),
        F.bool_or(F.isnotnull("error")).alias("failed"),
        *(F.sum(value).alias(f"{name}_sum") for name, value in metrics.items()),
        *(F.count(value).alias(f"{name}_count") for name, value in metrics.items()),
    )
    return image_stats.groupBy("subreddit").agg(
        F.count("*").alias("images"),
        F.sum("detections").alias("detections"),
        F.avg("detections").alias("detections_per_image"),
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in source_cols
        ),
        fraction_where(F.col("has_text")).alias("text_image_share"),
        fraction_where(F.col("failed")).alias("failed_image_share"),
    )


def top_labels_per_subreddit(records: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` detected labels per subreddit. Counts are aggregated before ranking."""
    label_counts = (
        filter_detections(records)
        .filter(F.isnotnull("label"))
        .groupBy("subreddit", "label")
        .agg(F.count("*").alias("detections"), F.count_distinct("path").alias("images"))
    )
    window = Window.partitionBy("subreddit")
    return label_counts.select(
        "subreddit",
        "label",
        F.row_number()
        .over(window.orderBy(F.desc("detections"), "label"))
        .alias("label_rank"),
        "detections",
        "images",
        (F.col("detections") / F.sum("detections").over(window)).alias("share"),
    ).filter(F.col("label_rank") <= n)


def collect_distinct_labels() -> Column:
    """Aggregate an image's detection labels into a sorted array, at most one per object class."""
    return F.sort_array(F.collect_set(F.when(is_detection(), F.col("label"))))


def label_cooccurrence(records: DataFrame) -> DataFrame:
    """Return the image count and ``lift`` for each pair of co-occurring labels.

    Images are pre-aggregated by label set. Pairs are generated once per distinct set, so their
    number depends on the object classes rather than on the number of records per image.
    """
    label_sets = checkpoint(
        records.groupBy("path")
        .agg(collect_distinct_labels().alias("labels"))
        .filter(F.size("labels") > 0)
        .groupBy("labels")
        .agg(F.count("*").alias("images"))
    )
    image_count = F.sum("images").alias("images")
    exploded = label_sets.select("*", F.posexplode("labels").alias("place", "label_a"))
    later_labels = F.slice("labels", F.col("place") + 2, F.size("labels"))
    pairs = (
        exploded.withColumn("label_b", F.explode(later_labels))
        .groupBy("label_a", "label_b")
        .agg(image_count)
    )
    label_counts = exploded.groupBy("label_a").agg(image_count)
    labelled_count = label_sets.agg(image_count).scalar().cast("double")
    lift = (
        F.col("images")
        * labelled_count
        / (F.col("with_a").cast("double") * F.col("with_b"))
    )
    return (
        pairs.join(label_counts.toDF("label_a", "with_a"), "label_a")
        .join(label_counts.toDF("label_b", "with_b"), "label_b")
        .select("label_a", "label_b", "images", lift.alias("lift"))
    )


def emotion_distribution(records: DataFrame) -> DataFrame:
    """Return the face count, share and mean score of each dominant emotion per subreddit."""
    score = finite(get_emotion_score(F.col("emotions"), F.col("dominant_emotion")))
    counts = (
        records.filter(F.isnotnull("dominant_emotion"))
        .groupBy("subreddit", "dominant_emotion")
        .agg(F.count("*").alias("faces"), F.avg(score).alias("mean_score"))
    )
    share = F.col("faces") / F.sum("faces").over(Window.partitionBy("subreddit"))
    return counts.select(
        "subreddit", "dominant_emotion", "faces", share.alias("share"), "mean_score"
    )
