"""Linear-time suffix array construction by Lyndon grouping, without recursion or renaming.

Implements Baier, "Linear-time Suffix Sorting" (CPM 2016). A group's ID is its start index in the
suffix array, so groups can be compared by ID.
"""

import numpy as np

from picmill.llm.texts import run_starts


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order; a suffix sorts before its extensions."""
    if not len(symbols):
        return np.zeros(0, np.int64)
    group_ids, prev_ptrs = _lyndon_groups(symbols)
    return np.array(_emit_groups(group_ids, prev_ptrs), np.int64)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Group suffixes by their longest Lyndon prefix, and find each one's previous smaller suffix.

    Suffixes are initially grouped by first symbol, and groups are processed in descending order. The
    prefix of a processed suffix extends that of its previous smaller suffix, which therefore moves to
    a new group immediately after its old one. A pointer of -1 means that no earlier suffix is smaller.
    """
    length = len(symbols)
    order = np.argsort(symbols, kind="stable")
    group_starts = np.flatnonzero(run_starts(symbols[order]))
    group_ids = group_starts[
        np.searchsorted(symbols[order[group_starts]], symbols)
    ].tolist()
    # Members are ordered by position. Moved suffixes leave stale entries, which group_sizes excludes.
    members = [None] * length
    group_sizes = [0] * length
    for group_id, suffixes in zip(
        group_starts.tolist(), np.split(order, group_starts[1:])
    ):
        members[group_id], group_sizes[group_id] = suffixes.tolist(), len(suffixes)
    # Unprocessed suffixes form a doubly linked list; a trailing sentinel absorbs writes past either end.
    prev_ptrs = list(range(-1, length))
    next_ptrs = list(range(1, length + 2))
    group_ids.append(-1)

    for group_id in range(length - 1, -1, -1):
        suffixes = members.pop()
        if suffixes is None:
            continue
        extended = {}
        repeat_offset = 0
        for suffix in suffixes:
            if group_ids[suffix] != group_id:
                continue
            next_suffix = next_ptrs[suffix]
            prev_smaller = prev_ptrs[next_suffix] = prev_ptrs[suffix]
            if group_ids[next_suffix] == group_id:
                repeat_offset += length
                continue
            if prev_smaller >= 0:
                next_ptrs[prev_smaller] = next_suffix
                # The key sorts by the prefix's repeat count after prev_smaller, then by that suffix's group.
                extended.setdefault(repeat_offset + group_ids[prev_smaller], []).append(
                    prev_smaller
                )
            repeat_offset = 0
        for key in sorted(extended, reverse=True) if len(extended) > 1 else extended:
            moved_suffixes = extended[key]
            old_group = key % length
            num_remaining = group_sizes[old_group] = group_sizes[old_group] - len(
                moved_suffixes
            )
            new_group = old_group + num_remaining
            members[new_group], group_sizes[new_group] = moved_suffixes, len(
                moved_suffixes
            )
            if num_remaining:
                for suffix in moved_suffixes:
                    group_ids[suffix] = new_group
    return group_ids, prev_ptrs


def _emit_groups(group_ids: list[int], prev_ptrs: list[int]) -> list[int]:
    """Build the suffix array by ordering each group by the suffixes following its Lyndon prefix.

    Prefixes that end just before a sorted suffix are found by following the previous-smaller pointers.
    """
    length = len(group_ids) - 1
    order = [length] * (length + 1)
    next_slot = list(range(1, length + 1))
    for sorted_suffix in order:
        suffix = sorted_suffix - 1
        while (group_id := group_ids[suffix]) >= 0:
            order[next_slot[group_id]] = suffix
            next_slot[group_id] += 1
            group_ids[suffix] = -1
            suffix = prev_ptrs[suffix]
    return order[1:]
