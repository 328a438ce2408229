"""The result type returned by jobs."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

log = logging.getLogger("picmill")


@dataclass(frozen=True)
class JobResult:
    """A job's output ``table`` as written, its logged metrics (``facts``) and additional ``reports``.

    Reports are DataFrames because they can grow with the data, like a list of skipped files.
    """

    table: DataFrame
    facts: Mapping[str, Any]
    reports: Mapping[str, DataFrame]


def finish_job(
    job_name: str,
    table: DataFrame,
    reports: Mapping[str, DataFrame] | None = None,
    **metrics: Any,
) -> JobResult:
    """Log the metrics of a completed job and return its ``JobResult``."""
    log.info(
        "%s: %s",
        job_name,
        ", ".join(f"{name}={value}" for name, value in metrics.items()),
    )
    return JobResult(table, metrics, reports or {})
