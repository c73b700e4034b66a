"""Non-recursive suffix array construction by grouping (GSACA).

Implements Baier's algorithm ("Linear-time Suffix Sorting - A New Approach for Suffix Array
Construction", 2016). Phase 1 groups the suffixes by Lyndon prefix, the part of a suffix before the
next smaller suffix begins. Phase 2 induces the order within each group from the lower groups.

The groups of one text must be processed sequentially, so the algorithm is vectorized across texts:
each step processes the next group of every text in a few array operations.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from reviewlake.llm.arrays import find_equal_runs, concat_ranges, find_runs


class _Step(NamedTuple):
    """One finalized group per text.

    Each member's suffix consists of `repeats` copies of its Lyndon prefix followed by the suffix
    at `rest`, which belongs to a lower group.
    """

    members: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build the suffix array of each text `data[offsets[k]:offsets[k + 1]]`, in the same layout.

    Entries are positions in `data`.
    """
    if not len(data):
        return np.empty(0, np.int64)
    lengths = np.diff(offsets)
    text_ids = np.arange(len(lengths)).repeat(lengths + 1)
    # Terminate each text with a sentinel, 0, which sorts before all its bytes.
    symbols = np.insert(data.astype(np.int16) + 1, offsets[1:], 0)
    groups = _SuffixGroups(symbols, text_ids)
    steps = list(groups.finish_from_the_top())
    rank = _ranks(groups.group_of, reversed(steps))
    order = np.empty_like(rank)
    order[rank] = np.arange(len(rank))
    return (order - text_ids)[symbols[order] > 0]


class _SuffixGroups:
    """Suffixes grouped by the prefix known so far.

    A group is a range of suffix array slots, identified by its first slot. Its member list is
    written once, in text order, on creation; members that move to another group are skipped later.
    """

    def __init__(self, symbols: np.ndarray, text_ids: np.ndarray):
        size = len(symbols)
        self._is_sentinel = symbols == 0
        self.group_of = np.empty(size, np.int64)
        self._end, self._listed_at, self._listed = np.empty((3, size), np.int64)
        self._ending_at = np.empty(size + 1, np.int64)
        self._lists = np.empty(2 * size, np.int64)
        self._lists_used = 0
        # Doubly linked list of unprocessed suffixes in text order, all in the top group or below.
        self._before = np.arange(-1, size - 1)
        self._after = np.arange(1, size + 1)

        first_symbols = text_ids * 257 + symbols
        order = _stable_argsort(first_symbols)
        starts, sizes = find_equal_runs(first_symbols[order])
        self._make(order, starts, starts, sizes)

    def finish_from_the_top(self) -> Iterator[_Step]:
        """Process each text's groups in descending order; a group is final once it is reached."""
        upper_bounds = self._is_sentinel.nonzero()[0] + 1
        lower_bounds = np.concatenate(([0], upper_bounds[:-1])) + 1
        while (is_active := upper_bounds > lower_bounds).any():
            upper_bounds = self._ending_at[upper_bounds[is_active]]
            lower_bounds = lower_bounds[is_active]
            yield self._finish(upper_bounds)

    def _finish(self, groups: np.ndarray) -> _Step:
        """Append the groups' prefixes to those of their members' previous smaller suffixes."""
        list_sizes = self._listed[groups]
        members = self._lists[concat_ranges(self._listed_at[groups], list_sizes)]
        members = members[self.group_of[members] == groups.repeat(list_sizes)]
        # Members adjacent in the linked list share the same previous smaller suffix.
        predecessors = self._before[members]
        starts, counts = find_runs(predecessors[1:] != members[:-1])
        ends = starts + counts
        previous_smaller = predecessors[starts]
        rest = self._after[members[ends - 1]]
        self._after[previous_smaller], self._before[rest] = rest, previous_smaller
        has_previous = ~self._is_sentinel[previous_smaller]
        if has_previous.any():
            self._lift(previous_smaller[has_previous], counts[has_previous])
        return _Step(
            members, ends.repeat(counts) - np.arange(len(members)), rest.repeat(counts)
        )

    def _lift(self, suffixes: np.ndarray, append_counts: np.ndarray) -> None:
        """Move suffixes into new groups at the top of their old ones, by appended prefix count."""
        old_groups = self.group_of[suffixes]
        keys = old_groups * (append_counts.max() + 1) + append_counts
        order = keys.argsort(kind="stable")
        starts, sizes = find_equal_runs(keys[order])
        old_groups = old_groups[order[starts]]
        first_indices, new_counts = find_equal_runs(old_groups)
        split_groups = old_groups[first_indices]
        last_indices = first_indices + new_counts - 1
        shifts = self._end[split_groups] - starts[last_indices] - sizes[last_indices]
        new_groups = shifts.repeat(new_counts) + starts
        shrunk_ends = new_groups[first_indices]
        is_nonempty = shrunk_ends > split_groups
        self._end[split_groups] = shrunk_ends
        self._ending_at[shrunk_ends[is_nonempty]] = split_groups[is_nonempty]
        self._make(suffixes[order], new_groups, starts, sizes)

    def _make(
        self,
        members: np.ndarray,
        groups: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        ends, offset = groups + sizes, self._lists_used
        self.group_of[members] = groups.repeat(sizes)
        self._end[groups], self._ending_at[ends] = ends, groups
        self._listed_at[groups], self._listed[groups] = offset + starts, sizes
        self._lists[offset : offset + len(members)] = members
        self._lists_used += len(members)


def _ranks(group_ids: np.ndarray, ascending_steps: Iterator[_Step]) -> np.ndarray:
    """Rank the suffixes. Members of a group differ only in `repeats` and the rank of `rest`."""
    rank = group_ids.copy()
    for members, repeats, rest in ascending_steps:
        groups = group_ids[members]
        starts, sizes = find_equal_runs(groups)
        # `repeats` never exceeds the group size, so the sort keys of two groups cannot overlap.
        order = ((groups + repeats) * len(rank) + rank[rest]).argsort()
        rank[members[order]] = concat_ranges(groups[starts], sizes)
    return rank


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Compute a stable argsort by sorting the keys with their indices packed into the low bits."""
    index_bits = len(keys).bit_length()
    return np.sort(keys << index_bits | np.arange(len(keys))) & ((1 << index_bits) - 1)
