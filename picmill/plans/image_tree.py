"""Jobs that write image files to the image tree. Spark plans the target paths, and tasks write the files."""

import contextlib
import errno
import hashlib
import time
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from picmill import storage
from picmill.functions import paths
from picmill.operators.catalog import plan_flat_layout, images_per_subreddit
from picmill.operators.records import get_latest_rows
from picmill.operators.skew import salted_lookup_join
from picmill.plans.result import JobResult, finish_job
from picmill.runtime import checkpoint, map_batches
from picmill.schema import BOOLEAN, LONG, STRING, struct
from picmill.sources.archives import (
    expand_archives,
    fetch_splits,
    iter_members,
    read_archives,
)
from picmill.sources.fetch import fetch_files
from picmill.sources.files import list_files_recursive, get_root_path
from picmill.sources.tables import read_table

# Error codes for an invalid path. Any other error is a storage failure, and Spark retries the task.
_INVALID_PATH_ERRNOS = (
    errno.EEXIST,
    errno.EILSEQ,
    errno.EINVAL,
    errno.EISDIR,
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
)
_WRITE_RESULT_SCHEMA = pa.schema(
    {"target": pa.string(), "subreddit": pa.string(), "problem": pa.string()}
)
_JOURNAL_SCHEMA = struct(subreddit=STRING, noted_at=LONG, is_done=BOOLEAN)


def _stored_path() -> Column:
    """Build the output path, adding a hash suffix on collision and escaping subreddits such as '..'."""
    folder = F.regexp_replace("subreddit", r"\A(\.\.?)\z", "_$1")
    extension = F.substring_index("path", ".", -1)
    unique_name = F.concat(
        paths.file_stem("path"), F.lit("__"), F.md5("path"), F.lit("."), extension
    )
    name = F.when(F.col("outcome") == "collision", unique_name).otherwise(
        paths.file_name("path")
    )
    return F.concat(folder, F.lit("/"), name)


def flatten_layout_job(
    spark: SparkSession,
    source: str,
    target: str,
    corrections: Mapping[str, str] | None = None,
    root: str | None = None,
) -> JobResult:
    """Copy images from a nested tree into one folder per subreddit, leaving the source unchanged.

    ``corrections`` maps misspelled subreddit names to correct ones. Files with colliding target
    paths all get a suffix derived from their source path, as shown in ``stored_path``.
    """
    storage.validate_no_path_overlap(spark, [source], [target])
    folder = storage.qualify_path(spark, target)

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                if file["content"] is None:
                    raise FileNotFoundError(
                        f"{file['path']} has gone since it was listed."
                    )
                storage.write_file(f"{folder}/{file['stored_path']}", [file["content"]])
            yield batch.select(["path"])

    files = list_files_recursive(spark, source).select("path")
    layout = plan_flat_layout(
        files, get_root_path(spark, source, root), corrections or {}
    )
    plan = checkpoint(layout.withColumn("stored_path", _stored_path()))
    map_batches(
        fetch_files(source, plan.select("path", "stored_path").dropna()),
        copy_files,
        "path string",
    ).count()
    reports = {"skipped files": plan.filter("outcome = 'skipped'").select("path")}
    outcome_counts = dict(plan.groupBy("outcome").count().collect())
    return finish_job("flat layout", plan, reports, **outcome_counts)


def plan_ingest(
    files: DataFrame, existing_subreddits: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Select which archived ``files`` to write, given the ``existing_subreddits``.

    Returns one file per ``target``, and the skipped inner zips. Only a subreddit's first inner zip
    is ingested, and none if the subreddit already exists. Loose images are always included. Files
    with the same target are deduplicated, keeping the last by archive name, entry and member.
    """
    entry_key = F.struct("archive_name", "entry")
    inner_zip_files = files.filter(~F.col("is_loose"))
    subreddits = (
        inner_zip_files.groupBy("subreddit")
        .agg(F.min(entry_key).alias("first_delivery"))
        .join(
            existing_subreddits.withColumn("is_present", F.lit(True)),
            "subreddit",
            "left",
        )
    )
    is_eligible = F.col("is_loose") | (entry_key == F.col("first_delivery"))
    should_ingest = F.col("is_loose") | (is_eligible & F.isnull("is_present"))
    joined = salted_lookup_join(
        files, subreddits, "subreddit", scatter_by=["archive_name", "member"]
    )

    file_info = F.struct(
        "archive_name",
        "entry",
        "member",
        "subreddit",
        "size_bytes",
        "content_md5",
        "split_start",
    )
    # A file written by an earlier run may be skipped now; keep_md5 prevents it from being overwritten.
    planned_files = (
        joined.filter(is_eligible)
        .groupBy(F.concat("subreddit", F.lit("/"), "member").alias("target"))
        .agg(
            F.max(F.when(should_ingest, file_info)).alias("file"),
            F.max(file_info)["content_md5"].alias("keep_md5"),
        )
        .filter(paths.is_safe_relative_path("target") & F.isnotnull("file"))
        .select("target", "file.*", "keep_md5")
    )
    return (
        planned_files,
        joined.filter(~should_ingest)
        .select("subreddit", "archive_name", "entry")
        .distinct(),
    )


def _write_planned_file(
    location: str, file: dict, chunks: Iterator[bytes]
) -> dict | None:
    """Write a planned file and return its row, or None if up to date; an invalid path sets ``problem``."""
    try:
        # Read errors can be ignored because the same problem will surface on write.
        with contextlib.suppress(OSError), storage.open_file(location) as existing:
            if hashlib.file_digest(existing, "md5").hexdigest() in (
                file["content_md5"],
                file["keep_md5"],
            ):
                return None
        storage.write_file(location, chunks)
    except (OSError, pa.ArrowInvalid) as error:
        if isinstance(error, OSError) and error.errno not in _INVALID_PATH_ERRNOS:
            raise
        return file | {"problem": str(error)}
    return file


def _write_planned(archives: str, plan: DataFrame, folder: str) -> DataFrame:
    """Stream the planned files into ``folder`` and return a row for each that was not up to date.

    The plan is sent to the tasks that read the archives, to avoid shuffling image content.
    """

    def write_split(split: dict) -> list[dict]:
        planned_files = {
            (file["entry"], file["member"]): file for file in split["files"]
        }

        def write_member(
            entry: str, member: str, chunks: Iterator[bytes]
        ) -> dict | None:
            file = planned_files.get((entry, member))
            return file and _write_planned_file(
                f"{folder}/{file['target']}", file, chunks
            )

        return [
            member.content
            for member in iter_members(split, write_member)
            if member.content
        ]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            yield pa.RecordBatch.from_pylist(write_split(split), _WRITE_RESULT_SCHEMA)

    file_info = F.struct(
        "entry", "member", "target", "subreddit", "content_md5", "keep_md5"
    )
    files_by_split = plan.groupBy("archive_name", "split_start").agg(
        F.collect_list(file_info).alias("files")
    )
    schema = struct(**dict.fromkeys(_WRITE_RESULT_SCHEMA.names, STRING))
    return checkpoint(
        map_batches(fetch_splits(archives, files_by_split), write_batches, schema)
    )


def _append_to_journal(subreddits: DataFrame, journal: str, is_done: bool) -> None:
    entries = subreddits.withColumns(
        {"noted_at": F.lit(time.time_ns()), "is_done": F.lit(is_done)}
    )
    entries.write.parquet(journal, mode="append")


def _find_complete_subreddits(existing_files: DataFrame, journal: str) -> DataFrame:
    """Return subreddits whose folder directly contains a file, excluding partially extracted ones."""
    direct_files = existing_files.filter(F.col("target").rlike(r"\A[^/]*+/[^/]*+\z"))
    subreddits = direct_files.select(
        paths.top_level_folder(F.col("target")).alias("subreddit")
    ).distinct()
    if not storage.exists(existing_files.sparkSession, journal):
        return subreddits
    entries = read_table(existing_files.sparkSession, journal, _JOURNAL_SCHEMA)
    incomplete = get_latest_rows(entries, ["subreddit"], "noted_at").filter(
        ~F.col("is_done")
    )
    return subreddits.join(incomplete, "subreddit", "anti")


def ingest_archives_job(
    spark: SparkSession,
    archives: str,
    tree: str,
    packed: str | None = None,
    root: str | None = None,
    journal: str | None = None,
) -> JobResult:
    """Extract archives into the directory ``tree``, skipping subreddits that already exist.

    ``packed`` is a table of additional files in the same tree, with paths under ``root``; the
    result's ``target_path`` uses that root too. The ``journal``, by default next to the tree, tracks
    in-progress subreddits, so that after an interruption the next run resumes them instead of
    skipping them. Paths that the file system rejects are reported, and retried on the next run.
    """
    folder = storage.qualify_path(spark, tree)
    journal = journal or f"{folder}.journal"
    storage.validate_no_path_overlap(spark, [archives, packed], [tree, journal])
    root = (get_root_path(spark, packed, root) if packed else root or folder).rstrip(
        "/"
    )
    existing_files = list_files_recursive(spark, tree).select(
        paths.relative_to("path", folder).alias("target")
    )
    if packed:
        existing_files = existing_files.union(
            list_files_recursive(spark, packed).select(paths.relative_to("path", root))
        )
    existing_subreddits = checkpoint(_find_complete_subreddits(existing_files, journal))

    expansion = expand_archives(read_archives(spark, archives), max_content_bytes=0)
    plan, skipped = plan_ingest(expansion.files, existing_subreddits)
    plan = checkpoint(plan)
    new_subreddits = plan.select("subreddit").subtract(existing_subreddits)
    _append_to_journal(new_subreddits, journal, is_done=False)
    write_results = _write_planned(archives, plan, folder)
    failed_writes = write_results.filter(F.isnotnull("problem"))
    _append_to_journal(
        new_subreddits.subtract(failed_writes.select("subreddit")),
        journal,
        is_done=True,
    )
    plan = plan.join(failed_writes, "target", "anti")
    written_count = write_results.filter(F.isnull("problem")).count()

    target_path = F.concat(F.lit(f"{root}/"), "target")
    all_files = (
        existing_files.union(plan.select("target"))
        .distinct()
        .select(target_path.alias("path"))
    )
    reports = {
        "skipped subreddits": skipped,
        "unreadable archives": expansion.unreadable,
        "unwritable files": failed_writes,
        "images per subreddit": images_per_subreddit(all_files, root),
    }
    detail_columns = ("subreddit", "archive_name", "entry", "size_bytes", "content_md5")
    table = plan.select(target_path.alias("target_path"), *detail_columns)
    return finish_job("ingest", table, reports, files_written=written_count)
