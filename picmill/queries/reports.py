"""Data quality reports for the feature table."""

from pyspark.sql import DataFrame, SparkSession

from picmill.operators import reports
from picmill.queries.dataset import feature_records
from picmill.queries.shared_sql import NON_WHITESPACE_PATTERN, NONZERO_EMBEDDING


def results_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row with image, record and error counts, plus text and embedding coverage."""
    return reports.results_report(feature_records(spark, sf_dir))


RESULTS_REPORT_SQL = f"""
    SELECT count(DISTINCT path) AS images, count(*) AS records, count(error) AS error_records,
           count(yolo_error) AS detector_error_records,
           avg(if(regexp_matches(ocr_text, {NON_WHITESPACE_PATTERN}), 1, 0)) AS crop_text_share,
           avg(if({NONZERO_EMBEDDING}, 1, 0)) AS embedding_share
    FROM feature_records
"""


def status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records by processing status."""
    return reports.status_counts(feature_records(spark, sf_dir))


STATUS_COUNTS_SQL = (
    "SELECT status, count(*) AS records FROM feature_records GROUP BY ALL"
)


def distinct_statuses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distinct non-null processing statuses."""
    return reports.distinct_values(feature_records(spark, sf_dir), "status")


DISTINCT_STATUSES_SQL = (
    "SELECT DISTINCT status FROM feature_records WHERE status IS NOT NULL"
)


def error_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per job or detector error, with its message and record key."""
    return reports.error_rows(feature_records(spark, sf_dir))


ERROR_ROWS_SQL = """
    SELECT path, detection_id, 'error' AS source_column, filename, status, error AS message
    FROM feature_records WHERE error IS NOT NULL
    UNION ALL
    SELECT path, detection_id, 'yolo_error', filename, status, yolo_error
    FROM feature_records WHERE yolo_error IS NOT NULL
"""


def error_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count records with job errors and records with detector errors, per subreddit."""
    return reports.error_counts(feature_records(spark, sf_dir), ["subreddit"])


ERROR_COUNTS_SQL = """
    SELECT subreddit, count(error) AS error_records, count(yolo_error) AS detector_error_records
    FROM feature_records GROUP BY ALL
"""


def top_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 15 most frequent object labels."""
    return reports.top_labels(feature_records(spark, sf_dir))


TOP_LABELS_SQL = """
    SELECT label, records, (row_number() OVER (ORDER BY records DESC, label))::INTEGER AS label_rank
    FROM (SELECT coalesce(label, '<<NA>>') AS label, count(*) AS records
          FROM feature_records GROUP BY 1)
    QUALIFY label_rank <= 15
"""


def confidence_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the count, mean, exact median and range of detection confidence scores."""
    return reports.confidence_stats(feature_records(spark, sf_dir))


CONFIDENCE_STATS_SQL = """
    SELECT count(*) AS scores, avg(conf) AS mean_conf, median(conf) AS median_conf,
           min(conf) AS min_conf, max(conf) AS max_conf
    FROM feature_records WHERE NOT isnan(conf)
"""


def approx_confidence_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate quantiles of detection confidence for each label."""
    return reports.confidence_quantiles(feature_records(spark, sf_dir))


def approx_distinct_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute approximate distinct counts of images and texts, per subreddit and overall."""
    return reports.approximate_distinct_counts(feature_records(spark, sf_dir))


def ocr_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many records have crop text and how many have full-image text."""
    return reports.ocr_coverage(feature_records(spark, sf_dir))


OCR_COVERAGE_SQL = f"""
    SELECT count(*) AS records,
           count(*) FILTER (regexp_matches(ocr_text, {NON_WHITESPACE_PATTERN})) AS with_crop_text,
           with_crop_text / nullif(records, 0) AS crop_text_share,
           count(*) FILTER (regexp_matches(ocr_global_text, {NON_WHITESPACE_PATTERN})) AS with_global_text,
           with_global_text / nullif(records, 0) AS global_text_share
    FROM feature_records
"""


def embedding_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether the stored embeddings have inconsistent dimensions or are all zero."""
    return reports.embedding_health(feature_records(spark, sf_dir))


EMBEDDING_HEALTH_SQL = f"""
    SELECT count(*) AS records,
           coalesce(list_sort(list(DISTINCT len(embedding)::INTEGER) FILTER (embedding IS NOT NULL)),
                    []) AS lengths,
           count(*) FILTER ({NONZERO_EMBEDDING}) AS nonzero,
           nonzero / nullif(records, 0) AS nonzero_share, nonzero = 0 AS all_zero
    FROM feature_records
"""
