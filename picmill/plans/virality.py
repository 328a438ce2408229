"""Jobs that train on earlier posts and are judged on later ones, as a deployed model would be."""

import functools
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

from pyspark import inheritable_thread_target
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from picmill.learning import prediction
from picmill.learning.points import with_image_vectors
from picmill.operators.virality import FEATURES, VISUAL_FEATURES, build_image_features
from picmill.plans.result import JobResult, finish_job
from picmill.runtime import checkpoint

# The features of each compared set, and whether it also has the text vector.
FEATURE_SETS = {
    "visual": (VISUAL_FEATURES, False),
    "text": (("text_words",), True),
    "both": (FEATURES, True),
}


def split_by_time(images: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """The images with a known outcome that were posted before ``cutoff``, and the later ones."""
    known = checkpoint(images.dropna(subset=["viral", "posted_at"]))
    is_earlier = F.col("posted_at") < cutoff
    return known.filter(is_earlier), known.filter(~is_earlier)


def train_job(
    records: DataFrame,
    posts: DataFrame,
    output: str,
    cutoff: datetime,
    fit: Callable[[DataFrame, Row], prediction.ViralityModel],
) -> JobResult:
    """Fit a model, save it at ``output`` and return its predictions for the held-out images."""
    training, held_out = split_by_time(build_image_features(records, posts), cutoff)
    summary = prediction.summarise_training(training)
    model = fit(training, summary)
    model.save(records.sparkSession, output)
    scored = model.score(held_out).select("path", "viral", "probability")
    area = prediction.compute_roc_auc(
        scored.withColumn("model", F.lit(output)), "model"
    ).get(output)
    facts = {
        "training_images": summary.images,
        "held_out_roc_area": area,
        "weights": model.weights(),
    }
    return finish_job("virality model", scored, **facts)


def compare_feature_sets_job(
    records: DataFrame, posts: DataFrame, cutoff: datetime, dimension: int
) -> JobResult:
    """Predict the held-out images by a logistic regression on each of the ``FEATURE_SETS``."""
    vector = F.coalesce("vector", F.array_repeat(F.lit(0).cast("float"), dimension))
    images = with_image_vectors(
        build_image_features(records, posts), records, dimension, "left"
    )
    training, held_out = (
        part.withColumn("text", array_to_vector(vector))
        for part in split_by_time(images, cutoff)
    )
    summary = prediction.summarise_training(training)

    @inheritable_thread_target(records.sparkSession)
    def predict(name: str) -> DataFrame:
        model = prediction.fit_logistic(training, summary, *FEATURE_SETS[name])
        return model.score(held_out).select(
            F.lit(name).alias("feature_set"), "path", "viral", "probability"
        )

    # A fit is a chain of short jobs with pauses between them, so the three run side by side.
    with ThreadPoolExecutor(len(FEATURE_SETS)) as pool:
        predictions = list(pool.map(predict, FEATURE_SETS))
    scored = checkpoint(functools.reduce(DataFrame.union, predictions))
    areas = prediction.compute_roc_auc(scored, "feature_set")
    return finish_job(
        "feature sets", scored, training_images=summary.images, held_out_roc_areas=areas
    )
