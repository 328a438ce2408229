"""Column expressions for image paths. Paths are treated as plain text and never URL-decoded."""

import functools
import operator
import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from picmill.functions.text import strip
from picmill.functions.values import bind, column

IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")

# Suffixes added to subreddit folder names by duplicate downloads and by a filtering step.
_COPY_SUFFIXES = (" (1)", " (2)", " (3)")
_FILTERED_SUFFIX = "_fil"


def has_image_extension(path: Column | str, any_case: bool = False) -> Column:
    """Return whether the path ends in .jpg, .jpeg or .png."""
    path_col = column(path)
    if any_case:
        return path_col.rlike(rf"(?i)({'|'.join(map(re.escape, IMAGE_EXTENSIONS))})\z")
    return functools.reduce(
        operator.or_, (path_col.endswith(ext) for ext in IMAGE_EXTENSIONS)
    )


def has_segment_starting_with(path: Column | str, characters: str) -> Column:
    """Return whether any path segment starts with one of ``characters``."""
    prefixed_path = F.concat(F.lit("/"), path)
    return functools.reduce(
        operator.or_, (prefixed_path.contains(f"/{char}") for char in characters)
    )


def extract_subreddit(path: Column | str, anchor: str = "images") -> Column:
    """Extract the first folder directly under a folder named ``anchor``; '' if there is none."""
    return F.regexp_extract(path, rf"/\Q{anchor}\E/([^/]+)/", 1)


def file_name(path: Column | str) -> Column:
    """Return the last path segment."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name without its last extension."""
    return F.regexp_replace(file_name(path), r"\.[^.]*\z", "")


def local_path(path: Column | str) -> Column:
    """Remove ``file://`` and ``file:`` for tools that expect a plain path."""
    return F.replace(F.replace(path, F.lit("file://")), F.lit("file:"))


def relative_to(path: Column | str, root: str) -> Column:
    """Return the path relative to ``root``, or null if it is not under ``root``."""
    prefix = root.rstrip("/") + "/"
    return F.when(
        column(path).startswith(prefix), F.substr(path, F.lit(len(prefix) + 1))
    )


def top_level_folder(relative_path: Column) -> Column:
    """Return the top-level folder of a relative path, or null for a bare file name."""
    return F.when(relative_path.contains("/"), F.substring_index(relative_path, "/", 1))


def is_safe_relative_path(relative_path: Column | str) -> Column:
    """Return whether a relative path is safe to write: it has no empty, '.' or '..' segment."""
    return ~column(relative_path).rlike(r"(\A|/)\.{0,2}(/|\z)")


def crop_name(path: Column | str, detection_id: Column | str, root: str) -> Column:
    """Build a crop's logical name. Names collide for images with the same stem and parent folder name."""
    plain_path = local_path(path)
    parent = F.nullif(
        F.regexp_extract(plain_path, r"(?:\A|/)([^/]*+)/[^/]*+\z", 1), F.lit("")
    )
    return F.concat(
        F.lit(root.rstrip("/") + "/"),
        F.coalesce(parent, F.lit("unknown")),
        F.lit("/"),
        file_stem(plain_path),
        F.lit("__det_"),
        column(detection_id).cast("string"),
        F.lit(".jpg"),
    )


def clean_folder_name(name: Column, corrections: Mapping[str, str]) -> Column:
    """Remove copy and filter suffixes from a subreddit folder name and correct known misspellings."""
    for suffix in _COPY_SUFFIXES:
        name = F.replace(name, F.lit(suffix))
    name = F.regexp_replace(strip(name), rf"{_FILTERED_SUFFIX}\z", "")
    if not corrections:
        return name
    correction_map = F.create_map(
        *(F.lit(text) for pair in corrections.items() for text in pair)
    )
    return bind(
        name,
        lambda cleaned: F.coalesce(F.try_element_at(correction_map, cleaned), cleaned),
    )
