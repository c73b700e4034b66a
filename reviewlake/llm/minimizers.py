"""Compute a minimizer for each sliding window of a text, based only on the window's bytes.

The minimizer, or anchor, is the smallest k-mer hash in the window (Roberts et al., "Reducing
storage requirements for biological sequence comparison", 2004). Equal windows have equal
minimizers, and dozens of adjacent windows share one, so they can be shuffled as one super-k-mer.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from reviewlake.llm.arrays import find_equal_runs, find_runs

WINDOWS_PER_BATCH = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_POSITION_MASK = np.uint64((1 << 24) - 1)


class SuperKmers(NamedTuple):
    """Runs of `windows` consecutive windows from byte `start` of text `row`, sharing an `anchor`.

    All windows in a super-k-mer share the same occurrence of the minimizer, so no two are equal.
    """

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def find_super_kmers(
    data: np.ndarray, offsets: np.ndarray, width: int, start: int, end: int
) -> SuperKmers:
    """Group the windows that start in `data[start:end]` and fit within one text into super-k-mers.

    `data` holds the concatenated texts and must extend a full window past every such start.
    """
    batches = [
        _find_minimizer_changes(
            data[pos : min(pos + WINDOWS_PER_BATCH, end) + width - 1], width, pos
        )
        for pos in range(start, end, WINDOWS_PER_BATCH)
    ]
    changes, minimizers = map(np.concatenate, zip(*batches))
    boundaries = np.concatenate((offsets, offsets - width + 1))
    splits = np.sort(
        np.concatenate((changes, boundaries[(boundaries > start) & (boundaries < end)]))
    )
    window_counts = np.diff(splits, append=end)
    rows = offsets.searchsorted(splits, "right") - 1
    is_valid = (window_counts > 0) & (splits + width <= offsets[rows + 1])
    splits, rows = splits[is_valid], rows[is_valid]
    minimizers = minimizers[changes.searchsorted(splits, "right") - 1]
    return SuperKmers(
        rows, splits - offsets[rows], window_counts[is_valid], minimizers.view(np.int64)
    )


def split_local_repeats(
    super_kmers: SuperKmers, data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[SuperKmers, SuperKmers]:
    """Split super-k-mers into non-repeats and local repeats.

    A local repeat equals the previous super-k-mer with the same minimizer in the same text, so
    periodic text has one per period. Adjacent repeats are merged, which invalidates their `anchor`.
    """
    sort_order = super_kmers.anchor.argsort(kind="stable")
    previous = sort_order[:-1]
    current = sort_order[1:]
    for field in (super_kmers.anchor, super_kmers.row, super_kmers.windows):
        is_equal = field[previous] == field[current]
        previous = previous[is_equal]
        current = current[is_equal]
    # The first and last windows of a super-k-mer cover all its bytes.
    windows = sliding_window_view(data, width)
    starts = offsets[super_kmers.row] + super_kmers.start
    is_repeat = np.zeros(len(starts), bool)
    is_repeat[current] = True
    for positions in (starts, starts + super_kmers.windows - 1):
        for i in range(0, len(current), WINDOWS_PER_BATCH):
            a = previous[i : i + WINDOWS_PER_BATCH]
            b = current[i : i + WINDOWS_PER_BATCH]
            is_repeat[b] &= (windows[positions[a]] == windows[positions[b]]).all(axis=1)
    run_starts, _ = find_runs(~(is_repeat[1:] & is_repeat[:-1]))
    merged = SuperKmers(*(field[run_starts] for field in super_kmers))
    merged = merged._replace(windows=np.add.reduceat(super_kmers.windows, run_starts))
    masks = ~is_repeat[run_starts], is_repeat[run_starts]
    return tuple(SuperKmers(*(field[mask] for field in merged)) for mask in masks)


def _find_minimizer_changes(
    data: np.ndarray, width: int, base_offset: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the leftmost minimizer changes, and the new hash at each."""
    # K-mers of about a third of a window rarely recur by chance and still give long super-k-mers.
    hashes, kmer_size = data.astype(np.uint64), 1
    while 2 * kmer_size <= width // 3:
        mixed = hashes[:-kmer_size] * _MULTIPLIER
        mixed ^= mixed >> 29
        mixed += hashes[kmer_size:]
        hashes, kmer_size = mixed, 2 * kmer_size
    hashes *= _MULTIPLIER
    minima = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    kmers_per_window, span = width - kmer_size + 1, 1
    while span < kmers_per_window:
        step = min(span, kmers_per_window - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    changes, _ = find_equal_runs(minima)
    return base_offset + changes, hashes[minima[changes] & _POSITION_MASK]
