"""Non-recursive suffix array construction that groups suffixes by their longest Lyndon prefix (Baier, 2016).

Phase 1 groups suffixes by their first byte and processes the groups in descending order. Each
member points to its previous smaller suffix and extends that suffix's Lyndon prefix, which moves
that suffix to a new group directly above its old one. Phase 2 scans the array from left to right
and follows those pointers to induce the final order within each group.

Both phases are sequential within a text, so the work is vectorized across texts: each NumPy step
processes one group, or one suffix, per text.
"""

from __future__ import annotations

import numpy as np

from tellerlake.llm.arrays import ranges


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts `offsets[i]:offsets[i + 1]`, as positions in `data`."""
    lengths = np.diff(offsets)
    # Delimit each text with sentinels, which sort before any byte.
    sentinels = offsets + np.arange(len(offsets))
    symbols = np.insert(data.astype(np.uint16) + 1, offsets, 0)
    group_ids, prev_smaller = _lyndon_groups(symbols, sentinels)
    order = _induce_suffix_order(symbols, sentinels, group_ids, prev_smaller)
    without_sentinels = np.delete(order, np.append(0, sentinels[:-1] + 1))
    return without_sentinels - np.repeat(np.arange(1, len(offsets)), lengths)


def _lyndon_groups(
    symbols: np.ndarray, sentinels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's group id (the group's first suffix array slot) and its previous smaller suffix."""
    n = len(symbols)
    group_ids, group_sizes, list_offsets, list_lengths, group_by_end, prev_smaller = (
        np.zeros((6, n + 1), np.int32)
    )
    # Each group's member list is written once, in position order. Stale entries are skipped, not removed.
    member_lists, write_offset = np.empty(2 * n, np.int32), 0

    def create_groups(
        members: np.ndarray, is_run_start: np.ndarray, slots: np.ndarray
    ) -> None:
        nonlocal write_offset
        run_starts, counts = _get_run_starts_and_lengths(is_run_start)
        new_ids = slots[run_starts]
        group_ids[members] = np.repeat(new_ids, counts)
        group_sizes[new_ids] = list_lengths[new_ids] = counts
        group_by_end[new_ids + counts] = new_ids
        list_offsets[new_ids] = write_offset + run_starts
        member_lists[write_offset : write_offset + len(members)] = members
        write_offset += len(members)

    initial_keys = (
        np.repeat(np.arange(len(sentinels)) << 9, np.diff(sentinels, prepend=-1))
        | symbols
    )
    by_first_byte = np.argsort(initial_keys, kind="stable")
    create_groups(
        by_first_byte, _mark_run_starts(initial_keys[by_first_byte]), np.arange(n)
    )

    # Unprocessed positions form a doubly linked list, so finding the previous smaller suffix is O(1).
    left, right = np.arange(-1, n, dtype=np.int32), np.arange(1, n + 2, dtype=np.int32)
    cursor, lower_bound = sentinels[1:] + 1, sentinels[:-1] + 2
    while (is_active := cursor > lower_bound).any():
        cursor, lower_bound = (
            group_by_end[cursor[is_active]].astype(np.intp),
            lower_bound[is_active],
        )
        counts = list_lengths[cursor]
        members = member_lists[ranges(list_offsets[cursor], counts)].astype(np.intp)
        members = members[group_ids[members] == np.repeat(cursor, counts)]

        # Adjacent members in the linked list repeat the same Lyndon word and share a previous smaller suffix.
        predecessors = left[members]
        run_starts, repeats = _get_run_starts_and_lengths(
            np.concatenate(([True], predecessors[1:] != members[:-1]))
        )
        parents, successors = (
            predecessors[run_starts].astype(np.intp),
            right[members[run_starts + repeats - 1]],
        )
        prev_smaller[members] = np.repeat(parents, repeats)
        right[parents], left[successors] = successors, parents

        # Parents followed by more repeats move to higher groups.
        is_byte = symbols[parents] > 0
        parents = parents[is_byte]
        if len(parents):
            keys = group_ids[parents].astype(np.int64) << 32 | repeats[is_byte]
            sort_order = np.argsort(keys, kind="stable")
            keys = keys[sort_order]
            run_starts, moved_counts = _get_run_starts_and_lengths(
                _mark_run_starts(keys >> 32)
            )
            old_ids = keys[run_starts] >> 32
            remaining = group_sizes[old_ids] = group_sizes[old_ids] - moved_counts
            group_by_end[(old_ids + remaining)[remaining > 0]] = old_ids[remaining > 0]
            create_groups(
                parents[sort_order],
                _mark_run_starts(keys),
                ranges(old_ids + remaining, moved_counts),
            )
    return group_ids, prev_smaller


def _induce_suffix_order(
    symbols: np.ndarray,
    sentinels: np.ndarray,
    group_ids: np.ndarray,
    prev_smaller: np.ndarray,
) -> np.ndarray:
    """Return the position in each slot, placing each suffix when the suffix after its Lyndon prefix is scanned."""
    order = np.zeros(len(symbols) + 1, np.int32)
    next_slot = np.arange(len(symbols), dtype=np.int32)
    is_pending = symbols > 0
    order[sentinels[:-1] + 1] = sentinels[1:]

    # Each byte takes two steps, one to place it and one to scan it. The longest texts sort first and finish last.
    steps = 2 * (np.diff(sentinels) - 1)
    text_order = np.argsort(-steps)
    cursor = sentinels[text_order] + 1
    candidate = sentinels[text_order + 1] - 1
    for n_active in np.searchsorted(
        -steps[text_order], -np.arange(steps.max(initial=0))
    ).tolist():
        cursor = cursor[:n_active]
        candidate = candidate[:n_active]
        should_place = is_pending[candidate]
        placed = candidate[should_place]
        placed_groups = group_ids[placed].astype(np.intp)
        slots = next_slot[placed_groups]
        order[slots], next_slot[placed_groups], is_pending[placed] = (
            placed,
            slots + 1,
            False,
        )
        cursor += ~should_place
        candidate = np.where(
            should_place, prev_smaller[candidate], order[cursor] - 1
        ).astype(np.intp)
    return order[:-1]


def _mark_run_starts(values: np.ndarray) -> np.ndarray:
    return np.concatenate(([True], values[1:] != values[:-1]))


def _get_run_starts_and_lengths(
    is_run_start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run."""
    bounds = np.concatenate((is_run_start, [True])).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]
