"""Find 64-bit fingerprints within a given Hamming distance using bit-sliced comparison.

Fingerprints are transposed in blocks of 64: plane ``b`` of a block is one machine word that holds bit ``b`` of all its
fingerprints, one per lane. Distance counters use the same layout, so one bitwise operation updates 64 of them.
"""

from collections.abc import Iterator

import numpy as np

from siftframe.llm.batches import counts_to_offsets, concat_ranges

BITS = LANES = 64
ALL_LANES_MASK = np.uint64(2**LANES - 1)

# Number of planes between early-exit checks, which prune blocks whose lanes have all exceeded the radius.
PLANES_PER_CHECK = 8

# Number of fingerprint-to-block comparisons per vectorized batch.
COMPARISONS_PER_BATCH = 1 << 14


def find_spanning_edges(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one ``(index, root)`` edge per fingerprint, preserving the components formed by close pairs."""
    roots = np.arange(len(fingerprints))
    for left, right in find_close_pairs(fingerprints, bucket_ends, radius):
        while (needs_union := roots[left] != roots[right]).any():
            left = roots[left[needs_union]]
            right = roots[right[needs_union]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots = grandparents
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return non_roots, roots[non_roots]


def find_close_pairs(
    fingerprints: np.ndarray, bucket_ends: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of index pairs ``i < j < bucket_ends[i]`` with Hamming distance at most ``radius``."""
    planes = to_bit_planes(fingerprints)
    queries = np.flatnonzero(bucket_ends > np.arange(len(fingerprints)) + 1)
    first_blocks = (queries + 1) // LANES
    n_blocks = (bucket_ends[queries] - 1) // LANES - first_blocks + 1
    batch_starts = (
        np.flatnonzero(
            np.diff(counts_to_offsets(n_blocks)[:-1] // COMPARISONS_PER_BATCH)
        )
        + 1
    )
    for batch in np.split(np.arange(len(queries)), batch_starts):
        query = np.repeat(queries[batch], n_blocks[batch])
        block = concat_ranges(first_blocks[batch], n_blocks[batch])
        skip_low = np.maximum(query + 1 - block * LANES, 0).astype(np.uint64)
        skip_high = np.maximum((block + 1) * LANES - bucket_ends[query], 0).astype(
            np.uint64
        )
        match_masks = _lanes_within_radius(
            planes,
            fingerprints[query],
            block,
            (ALL_LANES_MASK << skip_low) & (ALL_LANES_MASK >> skip_high),
            radius,
        )
        hits = np.flatnonzero(match_masks)
        hit_idx, lane_idx = np.nonzero(_unpack_bits(match_masks[hits]))
        yield query[hits][hit_idx], block[hits][hit_idx] * LANES + lane_idx


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes indexed by ``[bit, block]``.

    Each word holds that bit of every fingerprint in the block, with the first fingerprint in the least significant bit.
    """
    padded = np.pad(fingerprints, (0, -len(fingerprints) % LANES))
    return np.ascontiguousarray(
        np.packbits(_unpack_bits(padded), axis=0, bitorder="little").T
    ).view("<u8")


def _lanes_within_radius(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> np.ndarray:
    """For each query and block, narrow the lane mask to lanes that differ from the query in at most ``radius`` bits.

    Each lane has a binary counter, one word per digit, initialized to overflow when the radius is exceeded. A
    carry-save adder adds two planes of differences to the lowest digit, and only its carry propagates to higher digits.
    """
    n_digits = max(radius.bit_length(), 1)
    initial_count = 2**n_digits - 1 - radius
    digits = np.array(
        [
            np.full(len(lane_masks), ALL_LANES_MASK * np.uint64(initial_count >> i & 1))
            for i in range(n_digits)
        ]
    )
    result = np.zeros_like(lane_masks)
    active_indices = np.arange(len(lane_masks))
    for bit in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[i][blocks] ^ (-(queries >> i & 1)).view(np.uint64)
            for i in (bit, bit + 1)
        )
        partial_sum = diff_a ^ diff_b
        carry = (diff_a & diff_b) | (digits[0] & partial_sum)
        digits[0] ^= partial_sum
        for digit in digits[1:]:
            digit ^= carry
            carry &= ~digit
        lane_masks = lane_masks & ~carry
        if (bit + 2) % PLANES_PER_CHECK == 0:
            remaining = np.flatnonzero(lane_masks)
            if not len(remaining):
                return result
            active_indices, queries, blocks, lane_masks = (
                active_indices[remaining],
                queries[remaining],
                blocks[remaining],
                lane_masks[remaining],
            )
            digits = digits.take(remaining, axis=1)
    result[active_indices] = lane_masks
    return result


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)
