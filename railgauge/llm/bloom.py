"""A log-frequency Bloom filter: approximate counts at a few bits per key (Talbot and Osborne 2007).

A count ``c`` is quantized to the level ``1 + floor(log2 c)``, and the key is inserted once for each level up to
that. A lookup probes successive levels until the first miss. It never underestimates the level, and overestimates
it by ``d`` with a probability of about ``0.008 ** d``.

The filter is split-block: an entry sets one bit in each of a block's eight words, so a probe reads one cache line.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np

from railgauge.llm.arrays import ODD_MULTIPLIER, mix64, concat_ranges

BITS_PER_ENTRY = 11

_BLOCK_WORDS = 8
_BLOCK_BYTES = 4 * _BLOCK_WORDS


def _block_ids_and_masks(
    keys: np.ndarray, levels: np.ndarray, n_blocks: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and per-word bit masks for each (key, level) pair."""
    hashes = mix64(keys + levels.astype(np.uint64) * ODD_MULTIPLIER)
    masks = np.uint32(1) << (mix64(hashes).view(np.uint8) & 31)
    return (hashes >> np.uint64(32)).view(np.int64) * n_blocks >> 32, masks.reshape(
        -1, _BLOCK_WORDS
    )


def quantize_counts(counts: np.ndarray) -> np.ndarray:
    return np.frexp(counts)[1]


def build_bloom_filter(keys: np.ndarray, counts: np.ndarray) -> bytes:
    """Build a filter from distinct 64-bit keys with counts of at least one, sized to the number of entries."""
    levels = quantize_counts(counts)
    blocks = np.zeros(
        (levels.sum() * BITS_PER_ENTRY // (8 * _BLOCK_BYTES) + 2, _BLOCK_WORDS),
        np.uint32,
    )
    block_ids, masks = _block_ids_and_masks(
        np.repeat(keys, levels),
        concat_ranges(np.ones_like(levels), levels),
        len(blocks),
    )
    for words, word_masks in zip(blocks.view(np.uint64).T, masks.view(np.uint64).T):
        np.bitwise_or.at(words, block_ids, word_masks)
    return blocks.tobytes()


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range, or 0 for level 0."""
    midpoints = np.append(0, (3 * 2.0 ** np.arange(64) - 1) / 2)
    return midpoints[levels]


@dataclass(frozen=True)
class PackedBloomFilters:
    """Bloom filters stored contiguously. Filter ``i`` is ``data[offsets[i]:offsets[i + 1]]`` and may be empty."""

    offsets: np.ndarray
    data: np.ndarray

    def levels(self, keys: np.ndarray, filter_ids: np.ndarray) -> np.ndarray:
        """Look up each key's level in the filter given by ``filter_ids``, using repeated membership probes."""
        blocks = self.data.view(np.uint32).reshape(-1, _BLOCK_WORDS)
        offsets = self.offsets // _BLOCK_BYTES
        starts = offsets[filter_ids]
        sizes = np.diff(offsets)[filter_ids]
        levels = np.zeros(len(keys), np.uint8)
        active_idx = np.flatnonzero(sizes)
        for level in range(1, 64):
            block_ids, masks = _block_ids_and_masks(
                keys[active_idx], np.array([level]), sizes[active_idx]
            )
            unset_bits = (
                masks & ~blocks.take(starts[active_idx] + block_ids, axis=0)
            ).view(np.uint64)
            active_idx = active_idx[reduce(np.bitwise_or, unset_bits.T) == 0]
            if not len(active_idx):
                break
            levels[active_idx] = level
        return levels
