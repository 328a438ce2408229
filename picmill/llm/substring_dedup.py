"""Exact substring deduplication with suffix arrays, keeping the first occurrence in the corpus.

A suffix array only finds duplicates within a shard, so identical windows must first be co-located:

1. A window's anchor is its minimizer, the substring with the smallest hash. Identical windows have
   identical anchors.
2. If an anchor occurs once, its windows are unique. Every other anchor is assigned an owner, one small
   corpus segment that contains it, and all passages around the anchor are shuffled to that owner's shard.
3. A suffix array per shard identifies the first occurrence of each window; the rest are duplicates.

Skewed anchors that are too frequent for one shard are split further, into one group per distinct window.
"""

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from picmill.llm.frames import (
    DOC_KEY,
    Columns,
    annotate,
    join_results,
    select_keyed_texts,
    map_groups,
    map_text_batches,
    unique_column_name,
)
from picmill.llm.suffix_array import suffix_array
from picmill.llm.texts import (
    SPANS_TYPE,
    Spans,
    TextBatch,
    gram_hashes,
    sizes_to_offsets,
    concat_ranges,
    run_starts,
)
from picmill.runtime import checkpoint, get_shuffle_partitions

_RUN_KEY = (*DOC_KEY, "start")
_RUN_SCHEMA = "doc_id long, text_hash long, start int, end int"
_OWNER_BYTES = 2048
_STEP_BITS = 16


def dedup_substrings(
    docs: DataFrame, min_bytes: int = 100, max_anchor_uses: int = 64
) -> DataFrame:
    """Remove every byte covered by a ``min_bytes``-long substring that also starts earlier in the corpus.

    Texts are compared as UTF-8 bytes in ``doc_id`` order. Matches are evaluated against the original
    input and may overlap, but never cross document boundaries. Adds ``n_bytes``, ``n_removed``,
    ``spans`` (the maximal removed ranges) and ``kept`` (the remaining bytes; a removal may split a
    multibyte character). The result is exact: hashes are only used for partitioning, and matches are
    confirmed by comparing bytes. ``max_anchor_uses`` bounds the shard size.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. Rows with a null
    ID are excluded from matching and left unchanged. Rows with the same ID and text get the same result,
    and different texts with the same ID are ordered by hash. Texts are searched in full regardless of
    length. Other columns pass through, and empty input produces an empty result.
    """
    if not 0 < min_bytes <= 2**_STEP_BITS:
        raise ValueError(f"min_bytes must be from 1 to {2**_STEP_BITS}.")
    candidate_runs_col = unique_column_name(docs, "shared")
    first_runs_col = unique_column_name(docs, "firsts")
    # Both consumers of this join reuse the same shuffle of the texts.
    with_candidates = join_results(
        docs,
        checkpoint(
            _find_candidate_runs(select_keyed_texts(docs), min_bytes, max_anchor_uses)
        ),
        candidate_runs_col,
    )

    runs = with_candidates.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        "text",
        F.col(candidate_runs_col).alias("runs"),
    )
    extract_passages = functools.partial(_extract_passages, min_bytes=min_bytes)
    passages = _earliest(
        map_text_batches(
            runs, extract_passages, f"{_RUN_SCHEMA}, owner long, bytes binary"
        ),
        "owner",
        "bytes",
    )
    find_first_runs = functools.partial(_find_first_occurrences, min_bytes=min_bytes)
    sharded_runs = map_groups(
        passages.filter(F.isnotnull("owner")),
        ["owner"],
        find_first_runs,
        _RUN_SCHEMA,
        _RUN_KEY,
    )
    skewed_runs = _find_skewed_first_occurrences(
        passages.filter(F.isnull("owner")), min_bytes
    )
    runs_agg = F.collect_list(F.struct("start", "end")).alias("runs")
    first_runs = sharded_runs.union(skewed_runs).groupBy(*DOC_KEY).agg(runs_agg)

    remove_duplicates = functools.partial(_remove_duplicate_spans, min_bytes=min_bytes)
    schema = f"n_bytes long, n_removed long, spans {SPANS_TYPE}, kept binary"
    result = annotate(
        join_results(with_candidates, first_runs, first_runs_col),
        remove_duplicates,
        schema,
        ["text", candidate_runs_col, first_runs_col],
    )
    deduped_bytes = F.coalesce("kept", F.col("text").cast("binary"), F.lit(b""))
    return result.withColumn("kept", deduped_bytes).drop(
        candidate_runs_col, first_runs_col
    )


def _find_anchor_runs(batch: pa.RecordBatch, min_bytes: int) -> Columns:
    """Find runs of window starts that share an anchor, with the anchor's count per run in ``uses``."""
    texts = TextBatch.of(batch["text"])
    anchor_bytes = (min_bytes + 1) // 2
    step = 2**_STEP_BITS
    grams_per_window = min_bytes - anchor_bytes + 1
    boundaries = np.concatenate([texts.offsets, texts.offsets - min_bytes + 1])
    run_chunks = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(texts.data) - min_bytes + 1, step):
        hashes = gram_hashes(
            texts.data[offset : offset + step + min_bytes - 1], anchor_bytes
        )
        # Pack the position into the low bits so the sliding minimum also yields the argmin.
        minima = (hashes & ~np.uint64(2 * step - 1)) | np.arange(
            len(hashes), dtype=np.uint64
        )
        width = 1
        while shift := min(width, grams_per_window - width):
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        is_run_start = run_starts(minima)
        is_run_start[
            boundaries[(boundaries >= offset) & (boundaries < offset + len(minima))]
            - offset
        ] = True
        starts = np.flatnonzero(is_run_start)
        anchors = hashes[minima[starts] % np.uint64(2 * step)].view(np.int64)
        run_chunks.append(
            np.stack(
                [starts + offset, np.append(starts[1:], len(minima)) + offset, anchors]
            )
        )

    runs = np.concatenate(run_chunks, axis=1)
    rows = np.searchsorted(texts.offsets, runs[0], "right") - 1
    in_bounds = runs[0] + min_bytes <= texts.offsets[rows + 1]
    (starts, ends, anchors), rows = runs[:, in_bounds], rows[in_bounds]
    # Periodic text repeats the same anchor, so merge up to 256 consecutive occurrences into one run.
    run_offsets = np.flatnonzero(run_starts(rows, anchors, np.arange(len(rows)) // 256))
    anchor_counts, rows = np.diff(run_offsets, append=len(rows)), rows[run_offsets]
    return {name: batch[name].take(rows) for name in DOC_KEY} | {
        "start": starts[run_offsets] - texts.offsets[rows],
        "end": ends[run_offsets + anchor_counts - 1] - texts.offsets[rows],
        "anchor": anchors[run_offsets],
        "uses": anchor_counts,
    }


def _find_candidate_runs(
    corpus: DataFrame, min_bytes: int, max_anchor_uses: int
) -> DataFrame:
    """Find runs of candidate duplicate windows per ``DOC_KEY``; skewed anchors get a null ``owner``."""
    find_runs = functools.partial(_find_anchor_runs, min_bytes=min_bytes)
    # Computing the runs twice is cheaper than materializing them.
    runs = map_text_batches(corpus, find_runs, f"{_RUN_SCHEMA}, anchor long, uses int")
    segment_id = F.shiftleft(F.xxhash64(*DOC_KEY), 20) + F.floor(
        F.col("start") / _OWNER_BYTES
    )
    anchors = runs.groupBy("anchor").agg(
        F.sum("uses").alias("uses"), F.min(segment_id).alias("owner")
    )
    owner = F.when(F.col("uses") <= max_anchor_uses, F.col("owner")).alias("owner")
    anchor_owners = checkpoint(anchors.filter("uses > 1").select("anchor", owner))
    candidates = (
        runs.drop("uses")
        .join(anchor_owners, "anchor")
        .drop("anchor")
        .repartition(*DOC_KEY)
    )

    # Merge adjacent runs with the same owner into one passage. Skewed runs stay short so that their
    # copies are identical; they only merge when duplicate input rows make them overlap.
    window_spec = Window.partitionBy(*DOC_KEY, "owner").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_passage = F.col("start") + F.isnull("owner").cast("int") > prev_max_end
    with_passage_ids = candidates.withColumn("is_apart", is_new_passage).withColumn(
        "passage",
        F.count_if("is_apart").over(
            window_spec.rowsBetween(Window.unboundedPreceding, 0)
        ),
    )
    run = F.struct(
        F.min("start").alias("start"), F.max("end").alias("end"), "owner"
    ).alias("run")
    merged = with_passage_ids.groupBy(*DOC_KEY, "owner", "passage").agg(run)
    return merged.groupBy(*DOC_KEY).agg(F.collect_list("run").alias("runs"))


def _extract_passages(batch: pa.RecordBatch, min_bytes: int) -> Columns:
    """Extract the bytes covered by each run's windows."""
    texts = TextBatch.of(batch["text"])
    runs = Spans.of(batch["runs"])
    sizes = runs.ends - runs.starts + min_bytes - 1
    passages = TextBatch(
        texts.data[concat_ranges(texts.offsets[runs.rows] + runs.starts, sizes)],
        sizes_to_offsets(sizes),
    )
    return {name: batch[name].take(runs.rows) for name in DOC_KEY} | {
        "start": runs.starts,
        "end": runs.ends,
        "owner": batch["runs"].flatten().field("owner"),
        "bytes": passages.to_arrow(),
    }


def _earliest(rows: DataFrame, *columns: str) -> DataFrame:
    """Return the minimum ``_RUN_KEY`` for each distinct combination of ``columns``."""
    return (
        rows.groupBy(*columns)
        .agg(F.min(F.struct(*_RUN_KEY)).alias("place"))
        .select(*columns, "place.*")
    )


def _find_first_occurrences(shard: pa.Table, min_bytes: int) -> Columns:
    """Find runs of first-occurrence windows in a shard whose passages are sorted in corpus order."""
    passages = TextBatch.of(shard["bytes"])
    ends = np.repeat(passages.offsets[1:], np.diff(passages.offsets))
    order = suffix_array(passages.data)
    order = order[order + min_bytes <= ends[order]]
    # Identical windows are adjacent in the suffix array; their minimum position is the first occurrence.
    windows = np.ndarray(
        len(ends) - min_bytes + 1, f"S{min_bytes}", passages.data, strides=(1,)
    )
    first_positions = np.sort(
        np.minimum.reduceat(order, np.flatnonzero(run_starts(windows[order])))
    )
    run_offsets = np.flatnonzero(
        run_starts(
            first_positions - np.arange(len(first_positions)), ends[first_positions]
        )
    )
    rows = np.searchsorted(passages.offsets, first_positions[run_offsets], "right") - 1
    starts = (
        shard["start"].to_numpy()[rows]
        + first_positions[run_offsets]
        - passages.offsets[rows]
    )
    doc_keys = {name: shard[name].to_numpy()[rows] for name in DOC_KEY}
    return doc_keys | {
        "start": starts,
        "end": starts + np.diff(run_offsets, append=len(first_positions)),
    }


def _find_skewed_first_occurrences(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Like ``_find_first_occurrences``, but for skewed anchors: group identical windows instead of sorting."""
    # Set the partition count explicitly: AQE would size tasks by the passages, but the exploded windows
    # are many times larger. Passages are distinct, so they distribute evenly regardless of anchor skew.
    repartitioned = passages.repartition(
        get_shuffle_partitions(passages.sparkSession), "bytes"
    )
    exploded = repartitioned.withColumn(
        "shift", F.explode(F.sequence(F.lit(0), F.length("bytes") - min_bytes))
    )
    window = F.substring("bytes", F.col("shift") + 1, min_bytes)
    # Periodic text repeats a few windows many times. A window that also starts within the lookback cannot
    # be a first occurrence, so filter it early; otherwise the aggregation would buffer every copy in its sort.
    lookback = F.least("shift", F.lit(min_bytes))
    lookback_bytes = F.substring(
        "bytes", F.col("shift") - lookback + 1, lookback + min_bytes - 1
    )
    candidates = exploded.filter(~F.contains(lookback_bytes, window))
    windows = candidates.withColumns(
        {"bytes": window, "start": F.col("start") + F.col("shift")}
    )
    return _earliest(windows, "bytes").select(
        *_RUN_KEY, (F.col("start") + 1).alias("end")
    )


def _remove_duplicate_spans(
    column: pa.Array, shared: pa.ListArray, firsts: pa.ListArray, min_bytes: int
) -> Columns:
    texts = TextBatch.of(column)
    duplicates = Spans.of(shared).minus(Spans.of(firsts))
    spans = Spans(
        duplicates.rows, duplicates.starts, duplicates.ends + min_bytes - 1
    ).merged()
    return {
        "n_bytes": np.diff(texts.offsets),
        "n_removed": np.bincount(spans.rows, spans.ends - spans.starts, len(texts)),
        "spans": spans.to_arrow(len(texts)),
        "kept": texts.without(spans),
    }
