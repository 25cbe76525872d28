"""Fuzzy hash keys for 64-bit fingerprints: any two within a small Hamming distance are guaranteed to share a key.

The binary Golay code is perfect: each 23-bit segment lies within three bits of exactly one of its 4,096 codewords. A
segment maps to the indices of the one or six codewords that it and its 23 neighbours decode to. Two segments that
differ in at most two bits have a neighbour in common, and therefore share an index.

A 12-bit index gives far too few buckets, so a key also includes bits that must match exactly. If the fingerprint is
split into two more blocks than the maximum number of bit errors, two blocks are error-free and two others have at most
two errors in total. A *layout* selects such an exact pair and fuzzy pair, and the layouts cover every error pattern.
"""

from collections import Counter
from functools import cache
from itertools import combinations, combinations_with_replacement
from typing import NamedTuple

import numpy as np

SEGMENT_BITS, INDEX_BITS = 23, 12
MAX_DISTANCE = 6

# The generator polynomial of the (23, 12) Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b1100_0111_0101
_CHECK_BITS = SEGMENT_BITS - INDEX_BITS


class KeyLayout(NamedTuple):
    """A key's two exact-match blocks and the two blocks that form its Golay segment. A block is a range of bits."""

    exact: tuple[range, range]
    fuzzy: tuple[range, range]

    def tolerates(self, errors: tuple[range, ...]) -> bool:
        """Return whether two fingerprints must share a key if they differ in one bit per block listed in ``errors``."""
        return (
            not any(block in errors for block in self.exact)
            and sum(map(errors.count, self.fuzzy)) <= 2
        )


def find_nearby_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the codewords near each segment as parallel arrays of positions in ``segments`` and codeword indices."""
    corrections = _build_correction_table()[_compute_syndromes(segments)]
    positions, slots = np.nonzero(corrections >= 0)
    return (
        positions,
        (segments[positions] >> _CHECK_BITS) ^ corrections[positions, slots],
    )


def build_fuzzy_keys(
    fingerprints: np.ndarray, layouts: tuple[KeyLayout, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return keys and their signed 64-bit fingerprints. At distance 3, a fingerprint has about 53 keys of 38 bits."""

    def extract_bits(block: range) -> np.ndarray:
        return (fingerprints >> block.start) & ((1 << len(block)) - 1)

    def concat_blocks(upper: range, lower: range) -> np.ndarray:
        return extract_bits(upper) << len(lower) | extract_bits(lower)

    keys, key_fingerprints = [], []
    for layout_id, (exact, fuzzy) in enumerate(layouts):
        positions, codeword_indices = find_nearby_codewords(
            concat_blocks(*fuzzy) % (1 << SEGMENT_BITS)
        )
        keys.append(
            (layout_id << 32 | concat_blocks(*exact)[positions]) << INDEX_BITS
            | codeword_indices
        )
        key_fingerprints.append(fingerprints[positions])
    return np.concatenate(keys), np.concatenate(key_fingerprints)


@cache
def covering_layouts(max_distance: int) -> tuple[KeyLayout, ...]:
    """Select layouts by greedy set cover so that at least one tolerates each pattern of ``max_distance`` bit errors."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The bit distance must be between 0 and {MAX_DISTANCE}.")
    num_blocks = max(max_distance, 3) + 2
    blocks = [
        range(64 * i // num_blocks, 64 * (i + 1) // num_blocks)
        for i in range(num_blocks)
    ]
    layouts = [
        KeyLayout(exact, fuzzy)
        for exact in combinations(blocks, 2)
        for fuzzy in combinations([block for block in blocks if block not in exact], 2)
    ]
    selected, uncovered = [], set(combinations_with_replacement(blocks, max_distance))
    coverage = {layout: set(filter(layout.tolerates, uncovered)) for layout in layouts}
    while uncovered:
        selected.append(
            max(coverage, key=lambda layout: len(coverage[layout] & uncovered))
        )
        uncovered -= coverage[selected[-1]]
    return tuple(selected)


def _compute_syndromes(segments: np.ndarray) -> np.ndarray:
    """Return each segment's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        segments = segments ^ (segments >> (shift + _CHECK_BITS) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return segments


@cache
def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the index-bit XOR masks of all codewords within Hamming distance 4, padded with -1."""
    bit_flips = (
        bits
        for weight in range(5)
        for bits in combinations(range(SEGMENT_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_flips])
    table = np.full((1 << _CHECK_BITS, 6), -1)
    next_slot = Counter()
    for error, syndrome in zip(
        errors.tolist(), _compute_syndromes(errors).tolist(), strict=True
    ):
        table[syndrome, next_slot[syndrome]] = error >> _CHECK_BITS
        next_slot[syndrome] += 1
    return table
