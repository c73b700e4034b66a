"""Bit-sliced Hamming distance search that compares 64-bit fingerprints 64 at a time."""

from collections.abc import Iterator

import numpy as np

from reviewlake.llm.arrays import concat_ranges, split_by_weight

BITS = 64
LANES = 64
BLOCKS_PER_BATCH = 1 << 15
PLANES_PER_CHECK = 8
_ALL_LANES = np.uint64((1 << LANES) - 1)


def find_close_pairs(
    fingerprints: np.ndarray, offsets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield index pairs i < j of fingerprints within Hamming distance `radius`, in bounded batches.

    Only fingerprints in the same bucket are compared; `offsets` holds the bucket boundaries.
    """
    planes = to_bit_planes(fingerprints)
    indices = np.arange(len(fingerprints))
    bucket_ends = offsets[1:].repeat(np.diff(offsets))
    first_blocks = (indices + 1) // LANES
    block_counts = np.where(
        indices + 1 < bucket_ends, (bucket_ends - 1) // LANES - first_blocks + 1, 0
    )
    for batch in split_by_weight(block_counts, BLOCKS_PER_BATCH):
        probes = indices[batch].repeat(block_counts[batch])
        blocks = concat_ranges(first_blocks[batch], block_counts[batch])
        skipped_low = np.maximum(probes + 1 - blocks * LANES, 0).astype(np.uint64)
        skipped_high = np.maximum((blocks + 1) * LANES - bucket_ends[probes], 0).astype(
            np.uint64
        )
        lane_mask = (_ALL_LANES << skipped_low) & (_ALL_LANES >> skipped_high)
        matched, lanes = _filter_lanes_by_distance(
            planes, fingerprints[probes], blocks, lane_mask, radius
        )
        match_idx, lane = _unpack_bits(lanes).nonzero()
        yield probes[matched[match_idx]], blocks[matched[match_idx]] * LANES + lane


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose to bit planes, where bit l of `planes[b, k]` is bit b of fingerprint 64 * k + l."""
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    planes = np.packbits(_unpack_bits(padded).T, axis=1, bitorder="little")
    return np.ascontiguousarray(planes).view("<u8")


def _filter_lanes_by_distance(
    planes: np.ndarray,
    probes: np.ndarray,
    blocks: np.ndarray,
    lane_mask: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of probes with a match within `radius`, and their matching lane masks.

    Each probe is compared with the lanes of its block that are set in `lane_mask`. A block's 64
    distance counters are also bit-sliced, one word per counter bit. They are biased so that a
    distance above the radius overflows, which clears the lane. Blocks with no active lanes are
    pruned early.
    """
    counter_width = max(radius.bit_length(), 1)
    bias = (1 << counter_width) - 1 - radius
    counter_bits = [
        np.full(len(probes), _ALL_LANES * (bias >> i & 1)) for i in range(counter_width)
    ]
    indices = np.arange(len(probes))
    for first_plane in range(0, BITS, PLANES_PER_CHECK):
        for plane in range(first_plane, first_plane + PLANES_PER_CHECK, 2):
            a, b = (planes[i][blocks] ^ -(probes >> i & 1) for i in (plane, plane + 1))
            # A carry-save adder adds both planes to the lowest counter bit with a single carry.
            partial_sum = a ^ b
            counter_bits[0], carry = counter_bits[0] ^ partial_sum, (a & b) | (
                counter_bits[0] & partial_sum
            )
            for i in range(1, counter_width):
                counter_bits[i], carry = (
                    counter_bits[i] ^ carry,
                    counter_bits[i] & carry,
                )
            lane_mask = lane_mask & ~carry
        active = lane_mask.nonzero()[0]
        indices, probes, blocks, lane_mask = (
            indices[active],
            probes[active],
            blocks[active],
            lane_mask[active],
        )
        counter_bits = [counter_bit[active] for counter_bit in counter_bits]
    return indices, lane_mask


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )
