"""Packs documents into training sequences of several allowed lengths using best-fit decreasing."""

import bisect
import functools
import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from picmill.llm.frames import Columns, map_groups, map_text_batches
from picmill.llm.texts import TextBatch
from picmill.llm.token_counts import Tokenizer
from picmill.runtime import checkpoint

# Cost of each sequence length: its token count plus a fixed overhead per batch row.
DEFAULT_COSTS = {length: length + 32.0 for length in (512, 1024, 2048, 4096)}

_CHUNK_COLUMNS = ("doc_id", "token_start", "n_tokens")
_PLAN_SCHEMA = "doc_id long, token_start long, n_tokens long, sequence_id long, capacity int, position int"


def pack_sequences(
    doc_lengths: DataFrame,
    costs: Mapping[int, float] = DEFAULT_COSTS,
    pieces_per_task: int = 20_000,
) -> DataFrame:
    """Build a packing plan from ``doc_id`` and ``n_tokens``; ``costs`` maps each allowed length to its cost.

    Only documents that exceed the maximum length are split, into full-length chunks and a remainder.
    The result has one row per chunk: ``n_tokens`` tokens of ``doc_id``, starting at ``token_start``,
    are placed at ``position`` in ``sequence_id``, whose length is ``capacity``. Every token is
    assigned exactly once.

    Chunks are hash-partitioned into groups of about ``pieces_per_task``, and each group is packed by
    ``best_fit_decreasing``. Ties are broken by lowest id, so the plan does not depend on input
    partitioning or task retries.

    Rows with a null id or without a positive length are skipped. Rows that share an id are treated
    as one document with their maximum length. Other columns are ignored, and empty input produces
    an empty plan.
    """
    if not costs or min(costs) < 1 or min(costs.values()) <= 0:
        raise ValueError("Packing needs positive sequence lengths with positive costs.")
    max_length = max(costs)
    valid_docs = doc_lengths.select(
        *(F.col(name).cast("long") for name in ("doc_id", "n_tokens"))
    )
    valid_docs = valid_docs.filter("doc_id IS NOT NULL AND n_tokens > 0")
    totals = valid_docs.groupBy("doc_id").agg(F.max("n_tokens").alias("total"))
    chunk_starts = totals.selectExpr(
        "*", f"explode(sequence(0L, total - 1, {max_length}L)) AS token_start"
    )
    chunk_size = F.least(F.col("total") - F.col("token_start"), F.lit(max_length))
    chunks = checkpoint(
        chunk_starts.withColumn("n_tokens", chunk_size).select(*_CHUNK_COLUMNS)
    )
    num_groups = max(math.ceil(chunks.count() / pieces_per_task), 1)
    grouped = chunks.withColumn(
        "group", F.pmod(F.xxhash64("doc_id", "token_start"), num_groups)
    )
    return map_groups(
        grouped,
        ["group"],
        functools.partial(_pack_group, costs=dict(costs)),
        _PLAN_SCHEMA,
        _CHUNK_COLUMNS,
    )


def best_fit_decreasing(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack items into bins and return each item's bin, its offset in that bin, and each bin's capacity.

    Items are placed, largest first, in the open bin with the least free space that fits them,
    regardless of its capacity. If none fits, a bin is opened with the length that has the lowest cost
    per token, counting only the remaining tokens it could hold. Finally, each bin is resized to the
    cheapest length that holds its contents.
    """
    bins = [0] * len(sizes)
    positions = [0] * len(sizes)
    loads = []
    free_spaces, bins_by_free_space = [], {}
    remaining_tokens = sum(sizes)
    lengths = sorted(costs)
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        size = sizes[item]
        best_fit_index = bisect.bisect_left(free_spaces, size)
        if best_fit_index < len(free_spaces):
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index], bins_by_free_space[free_space]
        else:
            candidate_lengths = (length for length in lengths if length >= size)
            free_space = min(
                candidate_lengths,
                key=lambda length: costs[length] / min(length, remaining_tokens),
            )
            bin_id = len(loads)
            loads.append(0)
        bins[item], positions[item] = bin_id, loads[bin_id]
        loads[bin_id] += size
        remaining_tokens -= size
        if free_space - size not in bins_by_free_space:
            bisect.insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    capacities = [
        min((length for length in lengths if length >= load), key=costs.get)
        for load in loads
    ]
    return bins, positions, capacities


def _pack_group(pieces: pa.Table, costs: dict[int, float]) -> Columns:
    bins, positions, capacities = map(
        np.array, best_fit_decreasing(pieces["n_tokens"].to_pylist(), costs)
    )
    return {name: pieces[name].to_numpy() for name in _CHUNK_COLUMNS} | {
        "sequence_id": (pieces["group"][0].as_py() << 32) + bins,
        "capacity": capacities[bins],
        "position": positions,
    }


def materialize_sequences(
    plan: DataFrame, docs: DataFrame, tokenizer: Tokenizer, pad_id: int = 0
) -> DataFrame:
    """Build the planned sequences, with ``sequence_id``, ``doc_ids``, ``lengths`` and padded ``tokens``.

    ``docs`` and ``tokenizer`` must be the ones used to compute the plan's token counts, and ``docs``
    must have one row per id.
    """
    chunk = F.struct("token_start", "n_tokens", "sequence_id", "capacity", "position")
    doc_chunks = plan.groupBy("doc_id").agg(F.collect_list(chunk).alias("pieces"))
    slice_batch = functools.partial(
        _slice_tokens, docs.sparkSession.sparkContext.broadcast(tokenizer)
    )
    chunks = map_text_batches(
        docs.select("doc_id", "text").join(doc_chunks, "doc_id"),
        slice_batch,
        f"{_PLAN_SCHEMA}, ids array<int>",
    )
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("position", "doc_id", "n_tokens", "ids"))
    )
    padding = F.array_repeat(
        F.lit(pad_id), (F.col("capacity") - F.sum("n_tokens")).cast("int")
    )
    return chunks.groupBy("sequence_id", "capacity").agg(
        sorted_chunks["doc_id"].alias("doc_ids"),
        sorted_chunks["n_tokens"].alias("lengths"),
        F.concat(F.flatten(sorted_chunks["ids"]), padding).alias("tokens"),
    )


def _slice_tokens(shared: Broadcast, batch: pa.RecordBatch) -> Columns:
    encoded = shared.value.encode(TextBatch.of(batch["text"]).strings())
    rows = np.repeat(np.arange(len(batch)), batch["pieces"].value_lengths())
    chunks = pa.RecordBatch.from_struct_array(batch["pieces"].flatten())
    spans = zip(rows, chunks["token_start"].to_pylist(), chunks["n_tokens"].to_pylist())
    token_ids = pa.array(
        [encoded[row][start : start + size] for row, start, size in spans],
        pa.list_(pa.int32()),
    )
    return dict(zip(chunks.schema.names, chunks.columns)) | {
        "doc_id": batch["doc_id"].take(rows),
        "ids": token_ids,
    }
