"""Classifiers that predict whether an image goes viral from the output of ``build_image_features``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from picmill import storage
from picmill.functions.values import utc_hour
from picmill.operators.skew import salted_lookup_join
from picmill.operators.virality import FEATURES
from picmill.runtime import checkpoint
from picmill.schema import DOUBLE, STRING, struct
from picmill.sources.tables import read_table, validate_overwrite_target, write_table

# Linear model inputs, keyed by source feature. Counts are long-tailed, so they are log-transformed.
_LINEAR_TERMS = {
    "objects": {"objects": "log1p(objects)"},
    "persons": {"persons": "log1p(persons)"},
    "faces": {"faces": "log1p(faces)"},
    "happy_faces": {"happy_faces": "log1p(happy_faces)"},
    "hue": {"hue": "hue"},
    "saturation": {"saturation": "saturation"},
    "brightness": {"brightness": "brightness"},
    "text_words": {"text_words": "log1p(text_words)", "has_text": "sign(text_words)"},
}
_COMMUNITY_RATE_SCHEMA = struct(subreddit=STRING, community_rate=DOUBLE)
_MIN_COMMUNITY_IMAGES = 20


@dataclass(frozen=True)
class ViralityModel:
    """A fitted pipeline and, if it uses them, the per-community viral rates."""

    pipeline: PipelineModel
    communities: DataFrame | None = None

    def score(self, images: DataFrame) -> DataFrame:
        """Add the ``probability`` of going viral. Null features and unseen communities are supported."""
        inputs = (
            images
            if self.communities is None
            else _with_context_features(images, self.communities)
        )
        scored = self.pipeline.transform(inputs)
        probabilities = (
            vector_to_array("chances")
            if "features" in scored.columns
            else F.col("chances")
        )
        return scored.select(*images.columns, probabilities[1].alias("probability"))

    def weights(self) -> dict[str, float]:
        """Return each input's standardised coefficient, or its feature importance for tree models."""
        if len(self.pipeline.stages) == 1:
            return {}
        *_, assembler, classifier = self.pipeline.stages
        is_linear = hasattr(classifier, "coefficients")
        values = classifier.coefficients if is_linear else classifier.featureImportances
        names = (
            name.removeprefix("input_")
            for name in assembler.getInputCols()
            if name != "text"
        )
        return dict(zip(names, values.toArray().tolist()))

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model for later use with ``load``, overwriting any existing model."""
        validate_overwrite_target(spark, f"{location}/pipeline")
        self.pipeline.write().overwrite().save(f"{location}/pipeline")
        if self.communities is not None:
            write_table(self.communities, f"{location}/communities")

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "ViralityModel":
        """Load a model written by ``save``."""
        rates_path = f"{location}/communities"
        communities = (
            read_table(spark, rates_path, _COMMUNITY_RATE_SCHEMA)
            if storage.exists(spark, rates_path)
            else None
        )
        return cls(PipelineModel.load(f"{location}/pipeline"), communities)


def summarise_training(training: DataFrame) -> Row:
    """Compute the ``images`` count, the viral ``rate``, and each term's mean and standard deviation."""
    terms = {
        name: F.expr(term)
        for group in _LINEAR_TERMS.values()
        for name, term in group.items()
    }
    return training.agg(
        F.count("*").alias("images"),
        F.coalesce(F.avg(F.col("viral").cast("int")), F.lit(0.5)).alias("rate"),
        *(
            F.struct(F.avg(term), F.stddev_pop(term)).alias(name)
            for name, term in terms.items()
        ),
    ).first()


def _constant_model(summary: Row) -> ViralityModel | None:
    """Return a model that always predicts the viral rate, or None if there are two classes to train on."""
    if summary.images and 0 < summary.rate < 1:
        return None
    probabilities = f"array(double({1 - summary.rate}), double({summary.rate}))"
    constant = SQLTransformer(
        statement=f"SELECT *, {probabilities} AS chances FROM __THIS__"
    )
    return ViralityModel(PipelineModel([constant]))


def _fit(
    training: DataFrame, inputs: dict[str, str], vector_cols: Sequence[str], classifier
) -> PipelineModel:
    columns = ", ".join(f"{term} AS input_{name}" for name, term in inputs.items())
    stages = [
        SQLTransformer(statement=f"SELECT *, {columns} FROM __THIS__"),
        VectorAssembler(
            inputCols=[*(f"input_{n}" for n in inputs), *vector_cols],
            outputCol="features",
        ),
    ]
    label = F.col("viral").cast("double").alias("label")
    fitted = classifier.fit(
        PipelineModel(stages).transform(training).select("features", label)
    )
    return PipelineModel([*stages, fitted.setProbabilityCol("chances")])


def fit_logistic(
    training: DataFrame,
    summary: Row,
    features: Sequence[str] = FEATURES,
    with_text: bool = False,
) -> ViralityModel:
    """Fit a logistic regression on ``features``, plus the ML vector column ``text`` if ``with_text``.

    Features are standardised, and nulls are imputed with the mean. The text vector keeps its unit
    norm, so the shared L2 penalty regularises its many small values far more than the few features.
    """
    if constant := _constant_model(summary):
        return constant
    inputs = {}
    for name, term in (
        item for feature in features for item in _LINEAR_TERMS[feature].items()
    ):
        mean, stddev = summary[name]
        inputs[name] = (
            f"coalesce(({term} - {mean or 0.0:.17e}) / {stddev or 1.0:.17e}, 0)"
        )
    classifier = LogisticRegression(
        regParam=2 / summary.images, standardization=False, maxIter=50, tol=1e-3
    )
    return ViralityModel(_fit(training, inputs, ["text"] * with_text, classifier))


def _with_context_features(images: DataFrame, communities: DataFrame) -> DataFrame:
    with_rates = salted_lookup_join(
        images, communities, "subreddit", scatter_by=["path"]
    )
    return with_rates.withColumn("utc_hour", utc_hour("posted_at"))


def fit_boosted(
    training: DataFrame, summary: Row, trees: int = 12, seed: int = 42
) -> ViralityModel:
    """Fit gradient-boosted trees on the features, the community and the UTC posting hour.

    Communities are target-encoded as their training viral rate, smoothed toward the global rate, so
    any cardinality is supported. Small and unseen communities fall back to the global rate.
    """
    if constant := _constant_model(summary):
        return constant
    smoothed = (F.count_if("viral") + _MIN_COMMUNITY_IMAGES * summary.rate) / (
        F.count("*") + _MIN_COMMUNITY_IMAGES
    )
    rate = F.when(F.count("*") >= _MIN_COMMUNITY_IMAGES, smoothed).alias(
        "community_rate"
    )
    communities = checkpoint(training.groupBy("subreddit").agg(rate).dropna())
    inputs = {name: f"coalesce({name}, -1)" for name in (*FEATURES, "utc_hour")}
    for color in ("hue", "saturation", "brightness"):
        inputs[color] = f"coalesce({color}, {summary[color][0] or 0.0:.17e})"
    inputs["subreddit"] = f"coalesce(community_rate, {summary.rate:.17e})"
    classifier = GBTClassifier(
        maxIter=trees,
        maxDepth=3,
        stepSize=0.25,
        minInstancesPerNode=min(30, 1 + summary.images // 20),
        seed=seed,
    )
    enriched = checkpoint(_with_context_features(training, communities))
    return ViralityModel(_fit(enriched, inputs, [], classifier), communities)


def compute_roc_auc(scored: DataFrame, group_col: str) -> dict[str, float | None]:
    """Compute the ROC AUC of ``probability`` against ``viral`` for each value of ``group_col``.

    The AUC is exact: the fraction of positive-negative pairs in which the positive has the higher
    probability, with ties counting half. It is null unless both classes are present. Each task ranks
    one range partition of the distinct probabilities, and cross-partition pairs are counted from the
    partition totals.
    """
    positives = F.col("hits").cast("double")
    negatives = F.col("misses")
    counts = scored.groupBy(group_col, "probability").agg(
        F.count_if("viral").alias("hits"), F.count_if(~F.col("viral")).alias("misses")
    )
    partitioned = counts.repartitionByRange(group_col, "probability").withColumn(
        "slice", F.spark_partition_id()
    )
    local_rank = (
        F.sum(negatives).over(
            Window.partitionBy(group_col, "slice").orderBy("probability")
        )
        - negatives / 2
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("hits", "misses", "wins"))
    totals = (
        partitioned.withColumn("wins", positives * local_rank)
        .groupBy(group_col, "slice")
        .agg(*sum_exprs)
    )
    rank_offset = (
        F.sum(negatives).over(Window.partitionBy(group_col).orderBy("slice"))
        - negatives
    )
    totals = totals.withColumn("wins", F.col("wins") + positives * rank_offset)
    return dict(
        totals.groupBy(group_col)
        .agg(F.try_divide(F.sum("wins"), F.sum(positives) * F.sum(negatives)))
        .collect()
    )
