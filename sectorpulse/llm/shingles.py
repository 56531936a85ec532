"""Word shingling and sketches for near-duplicate text detection.

Words are split on ASCII whitespace, and only A to Z are lowercased.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from xxhash import xxh3_64_intdigest

_BLOCK_SHINGLES = 2048
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class JaccardSimilarity:
    """Jaccard similarity over shingles of length ``words``. Two texts are similar at or above ``threshold``."""

    words: int
    threshold: Fraction

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the distinct shingles. A text shorter than the shingle size has one; a text with no words has none."""
        words = text.lower().split()
        return set(
            zip(
                *(words[start:] for start in range(min(self.words, len(words)))),
                strict=False
            )
        )

    def hashes(self, text: bytes) -> np.ndarray:
        """Return the distinct shingles as sorted 64-bit hashes."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        width = min(self.words, len(word_hashes))
        hashes = np.sort(
            _combine_hashes(
                [
                    word_hashes[start : len(word_hashes) - width + 1 + start]
                    for start in range(width)
                ]
            )
        )
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def holds(self, left: set, right: set) -> bool:
        """Return whether two sets meet the similarity threshold, using exact arithmetic."""
        intersection_size = len(left & right)
        return intersection_size > 0 and intersection_size >= self.threshold * (
            len(left) + len(right) - intersection_size
        )


@dataclass(frozen=True)
class TensoredBands:
    """Tensored LSH bands: two collections of ``size`` half keys, each built from a few MinHash values.

    A full key pairs one half from each collection, which gives ``size`` squared hash tables for the cost of computing
    ``2 * size`` half keys (Andoni and Indyk, 2006).
    """

    size: int
    multipliers: np.ndarray

    @classmethod
    def catching(
        cls, threshold: float, miss_rate: float, hashes_per_half: int, seed: int
    ) -> "TensoredBands":
        """Build the smallest collections with a false negative rate of at most ``miss_rate`` at ``threshold``."""
        half_miss_prob = 1 - threshold**hashes_per_half
        size = (
            math.ceil(math.log(miss_rate / 2) / math.log(half_miss_prob))
            if half_miss_prob
            else 1
        )
        multipliers = np.random.default_rng(seed).integers(
            2**32, size=(2 * size * hashes_per_half, 1), dtype=np.uint32
        )
        return cls(size, multipliers | 1)

    def halves(self, hashes: np.ndarray) -> np.ndarray:
        """Return the half keys of a non-empty set: the first collection followed by the second."""
        values = (hashes >> 32).astype(np.uint32) | 1
        starts = range(0, len(values), _BLOCK_SHINGLES)
        minhashes = np.min(
            [
                (self.multipliers * values[start : start + _BLOCK_SHINGLES]).min(axis=1)
                for start in starts
            ],
            axis=0,
        )
        return _combine_hashes(
            [
                np.arange(2 * self.size, dtype=np.uint64),
                *minhashes.reshape(-1, 2 * self.size),
            ]
        ).view(np.int64)


def parity_word_count(shingle_count: int) -> int:
    """Return the parity bitmap size in 64-bit words: a power of two, with at least two bits per shingle."""
    return 1 << (max(shingle_count - 1, 0) // 32).bit_length()


def build_parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the sets' symmetric difference, so the
    bitmaps can prune candidate pairs without false negatives (Sandes et al., 2020).
    """
    num_bits = 64 * parity_word_count(len(hashes))
    return np.packbits(
        np.bincount((hashes & (num_bits - 1)).astype(np.intp), minlength=num_bits) & 1
    ).tobytes()


def fold_bitmap(bitmap: bytes, num_words: int) -> np.ndarray:
    """XOR-fold a bitmap into the same set's bitmap of ``num_words`` words. Return zeros if it is already smaller."""
    bitmap_words = np.frombuffer(bitmap, np.uint64)
    return np.bitwise_xor.reduce(
        bitmap_words[: len(bitmap_words) // num_words * num_words].reshape(
            -1, num_words
        )
    )


def _combine_hashes(parts: list[np.ndarray]) -> np.ndarray:
    hashes = np.ones(len(parts[0]), np.uint64)
    for part in parts:
        hashes = (hashes + part) * _ODD_MULTIPLIER
        hashes ^= hashes >> 32
    return hashes
