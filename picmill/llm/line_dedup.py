"""Deduplicates lines within a bounded edit distance using a deletion-neighbourhood join.

Uses only built-in DataFrame operations; no Python runs on the executors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from picmill.llm.frames import (
    DOC_KEY,
    join_results,
    select_keyed_texts,
    prefilter_by_keys,
    unique_column_name,
)
from picmill.runtime import checkpoint

_LINE_KEY = (*DOC_KEY, "line_no")
_FINGERPRINT_COLUMNS = ["print_1", "print_2"]
# Lines never contain a line feed, so it is safe as both a deletion marker and a key separator.
_GAP_MARKER = "\n"
_NUM_BLOCKS = 16
# Each variant splits a line using its length or its length plus one, then deletes the first or second half.
_HALF_VARIANTS = [(extra_width, half) for extra_width in (0, 1) for half in (0, 1)]


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 12) -> DataFrame:
    """Remove from ``text`` each line that is within ``max_edits`` of an earlier line in the corpus.

    Adds ``n_lines`` and ``n_removed``. Lines are split on line feeds and ordered by ``doc_id``, then
    by position. Edits are character insertions, deletions and substitutions. Matching uses the
    original input, so a removed line can still cause later lines to be removed. Blank lines are
    always kept, and lines shorter than ``min_chars`` characters require an exact match.

    Exact duplicates are collapsed first. Each distinct line emits its hashed deletion variants as
    join keys, is joined to the earliest line for each key, and is verified by edit distance. Variants
    mark the deletion position, so all lines sharing a key are within the bound and no all-pairs
    comparison is needed. For one edit, whole blocks are deleted before single characters to prune
    variants that cannot match. For more edits, all variants are emitted, about
    (2 * length) ** max_edits per line.

    A null text stays null and has no lines; a text with all lines removed becomes empty. Rows with
    a null id are excluded from matching and left unchanged. Rows with the same id and text get the
    same result, and different texts with the same id are ordered by hash. Lines are never truncated.
    Other columns pass through, and empty input produces an empty result.
    """
    if max_edits < 0 or min_chars < 2:
        raise ValueError("max_edits must be at least 0, and min_chars at least 2.")
    corpus = select_keyed_texts(docs)
    fingerprints = [
        F.xxhash64(F.lit(name), "line").alias(name) for name in _FINGERPRINT_COLUMNS
    ]
    half_keys = F.when(
        F.col("length") >= min_chars, _half_deletion_keys(max_edits)
    ).alias("halves")
    lines = checkpoint(
        _explode_lines(corpus).select(*_LINE_KEY, *fingerprints, half_keys)
    )
    earliest = F.min(F.struct(*_LINE_KEY, "halves")).alias("first")
    distinct = checkpoint(
        lines.groupBy(_FINGERPRINT_COLUMNS).agg(earliest, F.count("*").alias("copies"))
    )

    first_line_key = F.struct(*(F.col("first")[name].alias(name) for name in _LINE_KEY))
    duplicates = distinct.filter("copies > 1").select(
        *_FINGERPRINT_COLUMNS, first_line_key.alias("first")
    )
    removals = (
        lines.join(duplicates, _FINGERPRINT_COLUMNS)
        .filter(F.struct(*_LINE_KEY) > F.col("first"))
        .select(*_LINE_KEY)
    )
    if max_edits:
        unique_lines = distinct.select("first.*").filter(F.isnotnull("halves"))
        cores = (
            _extract_candidate_cores(corpus, unique_lines)
            if max_edits == 1
            else _whole(corpus, unique_lines)
        )
        removals = removals.union(_find_near_duplicate_lines(cores, max_edits))
    return _remove_lines(
        docs, removals.groupBy(*DOC_KEY).agg(F.collect_set("line_no").alias("line_nos"))
    )


def _explode_lines(corpus: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with ``_LINE_KEY``, ``line`` and ``length``."""
    lines = corpus.select(
        *DOC_KEY, F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    )
    return lines.filter(F.ltrim("line", F.lit(" \t\r\f\v")) != "").withColumn(
        "length", F.length("line")
    )


def _delete_block(
    core: Column, width: Column, block_index: Column, num_blocks: int
) -> dict[str, Column]:
    """Split a string of ``width`` or ``width - 1`` characters into blocks and delete one.

    The prefix is measured from the start and the suffix from the end, so two strings one edit apart
    have the same ``rest`` when the block containing the edit is deleted.
    """
    prefix_len = F.floor(width.cast("long") * block_index / num_blocks).cast("int")
    suffix_len = width - F.floor(
        width.cast("long") * (block_index + 1) / num_blocks
    ).cast("int")
    return {
        "rest": F.concat_ws(
            _GAP_MARKER,
            width.cast("string"),
            F.left(core, prefix_len),
            F.right(core, suffix_len),
        ),
        "core": F.substring(
            core, prefix_len + 1, F.length(core) - prefix_len - suffix_len
        ),
        "width": width - prefix_len - suffix_len,
    }


def _half_deletion_keys(max_edits: int) -> Column:
    """Hash the remainder of a line for each of ``_HALF_VARIANTS``; empty unless ``max_edits`` is 1."""
    deletions = (
        _delete_block(F.col("line"), F.col("length") + extra, F.lit(half), 2)
        for extra, half in _HALF_VARIANTS
    )
    return F.array(
        *(F.xxhash64(deletion["rest"]) for deletion in deletions if max_edits == 1)
    ).cast("array<long>")


def _filter_shared_keys(df: DataFrame, key: str, is_full_width: Column) -> DataFrame:
    """Keep rows whose key occurs more than once, including in at least one full-width row."""
    keys = df.groupBy(key).agg(
        ((F.count("*") > 1) & F.bool_or(is_full_width)).alias("is_shared")
    )
    return df.join(checkpoint(keys.filter("is_shared").select(key)), key, "left_semi")


def _fetch_lines(corpus: DataFrame, line_keys: DataFrame) -> DataFrame:
    return _explode_lines(prefilter_by_keys(corpus, line_keys)).join(
        line_keys, list(_LINE_KEY)
    )


def _whole(corpus: DataFrame, unique_lines: DataFrame) -> DataFrame:
    """Return each full line as a ``core`` with an empty ``context``."""
    lines = _fetch_lines(corpus, unique_lines)
    return checkpoint(
        lines.select(
            *_LINE_KEY, F.lit("").alias("context"), F.col("line").alias("core")
        )
    )


def _extract_candidate_cores(corpus: DataFrame, unique_lines: DataFrame) -> DataFrame:
    """Find lines that match another line outside a short ``core``; ``context`` hashes the matching text."""
    half_keys = unique_lines.select(
        *_LINE_KEY, F.posexplode("halves").alias("choice", "key")
    )
    candidates = checkpoint(
        _filter_shared_keys(half_keys, "key", F.col("choice") < 2).drop("key")
    )
    extra_width, half = (
        F.lit(list(values))[F.col("choice")] for values in zip(*_HALF_VARIANTS)
    )

    def apply_deletion(
        df: DataFrame, context: Column, deletion: dict[str, Column]
    ) -> DataFrame:
        digest = F.md5(F.concat(context, deletion["rest"])).alias("context")
        return df.select(
            *_LINE_KEY,
            digest,
            deletion["core"].alias("core"),
            deletion["width"].alias("width")
        )

    half_deletion = _delete_block(F.col("line"), F.col("length") + extra_width, half, 2)
    cores = checkpoint(
        apply_deletion(_fetch_lines(corpus, candidates), F.lit(""), half_deletion)
    )
    while not cores.filter(F.col("width") > _NUM_BLOCKS).isEmpty():
        exploded = cores.withColumn("block", F.explode(F.lit(list(range(_NUM_BLOCKS)))))
        block_deletion = _delete_block(
            F.col("core"), F.col("width"), F.col("block"), _NUM_BLOCKS
        )
        refined_cores = apply_deletion(
            exploded, F.col("context"), block_deletion
        ).filter("width > 0")
        cores = checkpoint(
            _filter_shared_keys(
                refined_cores, "context", F.length("core") == F.col("width")
            )
        )
    return cores


def _find_near_duplicate_lines(cores: DataFrame, max_edits: int) -> DataFrame:
    """Return the keys of lines that share a deletion variant with an earlier line within ``max_edits``."""
    variants = cores.withColumns(
        {"place": F.struct(*_LINE_KEY), "variant": F.col("core")}
    )
    for _ in range(max_edits):
        # Odd steps delete a character; even steps insert a gap marker to match a longer line's deletion.
        steps = variants.withColumn(
            "step", F.explode(F.sequence(F.lit(0), 2 * F.length("variant")))
        )
        position = F.shiftright("step", 1) + 1
        num_deleted = F.col("step") % 2
        variants = steps.withColumn(
            "variant", F.overlay("variant", F.lit(_GAP_MARKER), position, num_deleted)
        )
    line = F.struct("place", "context", "core")
    keys = variants.select(
        F.xxhash64("context", "variant").alias("key"), line.alias("line")
    )
    first_lines = keys.groupBy("key").agg(
        F.min("line").alias("first"), F.count("*").alias("lines")
    )
    pairs = keys.join(checkpoint(first_lines.filter("lines > 1")), "key")
    is_within_max_edits = F.levenshtein("line.core", "first.core", max_edits) >= 0
    candidates = pairs.filter(
        "line.place > first.place AND line.context = first.context"
    )
    return candidates.filter(is_within_max_edits).select("line.place.*")


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    """Rewrite the texts without the lines that ``removals`` lists for each ``DOC_KEY``."""
    removed_col = unique_column_name(docs, "gone")
    lines_col = unique_column_name(docs, "lines")
    joined = join_results(docs, checkpoint(removals), removed_col).withColumn(
        lines_col, F.split("text", "\n")
    )
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines_col) - 1), removed_col
    )
    rewritten = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.get(lines_col, line_no)), "\n"
    )
    output_columns = {
        "text": F.when(F.isnull(removed_col), F.col("text")).otherwise(rewritten),
        "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)).cast("long"),
        "n_removed": F.coalesce(F.array_size(removed_col), F.lit(0)).cast("long"),
    }
    return joined.withColumns(output_columns).drop(removed_col, lines_col)
