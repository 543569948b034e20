"""Suffix arrays by grouping Lyndon prefixes (Baier, "Linear-time Suffix Sorting", CPM 2016).

The first phase processes suffix groups in descending order and appends each group's prefix to that
of its members' previous smaller suffixes, until all suffixes in a group share their longest Lyndon
prefix. The second phase processes the groups in ascending order and induces the order within each
from those already sorted. The algorithm needs no recursion or symbol renaming.

Groups within a text must be processed sequentially, so the work is vectorised across texts instead:
each step handles one group per text.
"""

from typing import NamedTuple

import numpy as np

from tillwise.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    find_runs,
)


class _Step(NamedTuple):
    """The groups completed in one step of the first phase, one per text.

    Each member consists of its Lyndon prefix, ``repeats`` more copies and the suffix at ``tails``.
    """

    members: np.ndarray
    repeats: np.ndarray
    tails: np.ndarray
    slots: np.ndarray


class _Groups:
    """An ordered partition of suffixes. A group's id is its first slot in the suffix array."""

    def __init__(self, keys: np.ndarray):
        size = len(keys)
        self.of = np.empty(size, np.int64)
        self.below = np.empty(size + 1, np.int64)
        self._end = np.empty(size, np.int64)
        # Member lists are written once, when a group is created. Stale entries are skipped on read.
        self._roster = np.empty(2 * size, np.int64)
        self._roster_start = np.empty(size, np.int64)
        self._roster_length = np.empty(size, np.int64)
        self._listed = 0
        order = np.argsort(keys, kind="stable")
        self._found(order, keys[order], np.arange(size))

    def members(self, group_ids: np.ndarray) -> np.ndarray:
        """Return the suffixes currently in the given groups, ordered by group and position."""
        lengths = self._roster_length[group_ids]
        initial_members = self._roster[
            concat_ranges(self._roster_start[group_ids], lengths)
        ]
        return initial_members[
            self.of[initial_members] == np.repeat(group_ids, lengths)
        ]

    def promote(self, suffixes: np.ndarray, extension_counts: np.ndarray) -> None:
        """Move suffixes to new groups just above their current ones, ordered by extension count."""
        keys = self.of[suffixes] * len(self.of) + extension_counts
        order = np.argsort(keys, kind="stable")
        suffixes = suffixes[order]
        old_group_ids = self.of[suffixes]
        run_starts, moved_counts = find_runs(old_group_ids[1:] != old_group_ids[:-1])
        source_groups = old_group_ids[run_starts]
        ends = self._end[source_groups] - moved_counts
        self._end[source_groups] = ends
        is_nonempty = ends > source_groups
        self.below[ends[is_nonempty]] = source_groups[is_nonempty]
        self._found(suffixes, keys[order], concat_ranges(ends, moved_counts))

    def _found(self, suffixes: np.ndarray, keys: np.ndarray, slots: np.ndarray) -> None:
        run_starts, sizes = find_runs(keys[1:] != keys[:-1])
        group_ids = slots[run_starts]
        self.of[suffixes] = np.repeat(group_ids, sizes)
        self._end[group_ids] = group_ids + sizes
        self.below[group_ids + sizes] = group_ids
        self._roster_start[group_ids] = self._listed + run_starts
        self._roster_length[group_ids] = sizes
        self._roster[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def suffix_arrays(codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Build a suffix array for each of the concatenated byte strings, as indices into ``codes``.

    The result has the same layout as the input, and suffixes never cross text boundaries.
    """
    if not len(codes):
        return np.empty(0, np.int64)
    # Prepend a sentinel smaller than any byte to each text. It also terminates the previous text.
    symbols = np.insert(codes.astype(np.int64) + 1, lengths_to_offsets(lengths)[:-1], 0)
    offsets = lengths_to_offsets(lengths + 1)
    groups = _Groups(parent_indices(lengths + 1) * 257 + symbols)
    steps = _group_by_lyndon_prefix(groups, offsets)
    ranks = (
        np.delete(_compute_suffix_ranks(steps, groups.of), offsets)
        - parent_indices(lengths)
        - 1
    )
    suffixes = np.empty(len(codes), np.int64)
    suffixes[ranks] = np.arange(len(codes))
    return suffixes


def _group_by_lyndon_prefix(groups: _Groups, offsets: np.ndarray) -> list[_Step]:
    # Unprocessed suffixes form a doubly linked list. Processed ones are all larger than the current
    # group, so the predecessor of a run of its members is their previous smaller suffix.
    prev_links = np.arange(-1, offsets[-1])
    next_links = np.arange(1, offsets[-1] + 2)
    sentinels, ends = offsets[:-1], offsets[1:]
    steps = []
    while (is_active := ends > sentinels + 1).any():
        sentinels = sentinels[is_active]
        ends = ends[is_active]
        current_groups = groups.below[ends]
        members = groups.members(current_groups)
        predecessors = prev_links[members]
        run_starts, run_lengths = find_runs(predecessors[1:] != members[:-1])
        last_indices = run_starts + run_lengths - 1
        previous_smaller = predecessors[run_starts]
        tails = next_links[members[last_indices]]
        next_links[previous_smaller], prev_links[tails] = tails, previous_smaller
        groups.promote(previous_smaller, run_lengths)
        repeats = np.repeat(last_indices, run_lengths) - np.arange(len(members))
        slots = concat_ranges(current_groups, ends - current_groups)
        steps.append(_Step(members, repeats, np.repeat(tails, run_lengths), slots))
        ends = current_groups
    return steps


def _compute_suffix_ranks(steps: list[_Step], group_ids: np.ndarray) -> np.ndarray:
    """Return the rank of every suffix. Tails are in lower groups, so they are always ranked first."""
    ranks = np.zeros(len(group_ids) + 1, np.int64)
    for members, repeats, tails, slots in reversed(steps):
        keys = (group_ids[members] + repeats) * len(ranks) + ranks[tails]
        ranks[members[np.argsort(keys, kind="stable")]] = slots
    return ranks
