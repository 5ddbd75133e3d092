"""Word shingle sets and the two sketches of them that near-duplicate search shuffles.

MinHash half keys generate candidate pairs. The parity bitmap (Sandes et al., "Bitmap filter",
2020) then prunes most candidates with no false negatives: each bit is the parity of the number of
shingles that hash to it, so the Hamming distance between two bitmaps is a lower bound on the size
of the sets' symmetric difference.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import xxhash

BITS_PER_SHINGLE = 4

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_BATCH = 2048


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near duplicates if their sets of `shingle_words`-word shingles have a Jaccard
    similarity of at least `min_percent`. Each set gets two collections of `half_keys` keys, each
    built from `key_hashes` minhashes. Every pair of one key from each collection is the bucket key
    of one hash table (Andoni and Indyk 2006, Christiani 2019). The defaults yield 196 tables of six
    hashes from 84 minhashes instead of 1,176.
    """

    shingle_words: int = 5
    min_percent: int = 80
    half_keys: int = 14
    key_hashes: int = 3
    seed: int = 0

    def recall(self, jaccard: float) -> float:
        """Return the probability that two sets share a bucket, i.e. a key in each collection."""
        return (1 - (1 - jaccard**self.key_hashes) ** self.half_keys) ** 2

    def shingles(self, text: bytes) -> np.ndarray:
        """Return sorted, distinct 64-bit shingle hashes. Text shorter than a shingle yields one."""
        word_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            hashes = _mix_hashes(hashes ^ word_hashes[offset : offset + len(hashes)])
        hashes.sort()
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])

    def halves(self, shingles: np.ndarray) -> np.ndarray:
        """Return the half keys of a non-empty set: the first collection, then the second."""
        batch_minima = [
            (self._multipliers * shingles[start : start + _SHINGLES_PER_BATCH]).min(
                axis=1
            )
            for start in range(0, len(shingles), _SHINGLES_PER_BATCH)
        ]
        minhashes = _mix_hashes(np.minimum.reduce(batch_minima)).reshape(
            -1, self.key_hashes
        )
        return minhashes.sum(axis=1).astype(np.int32)

    def allows[T](self, diff_size: T, total_size: T) -> T:
        """Check the threshold, given two sets' symmetric difference size and summed sizes."""
        return diff_size * (100 + self.min_percent) <= total_size * (
            100 - self.min_percent
        )

    @cached_property
    def _multipliers(self) -> np.ndarray:
        shape = (2 * self.half_keys * self.key_hashes, 1)
        return (
            np.random.default_rng(self.seed).integers(
                2**64, size=shape, dtype=np.uint64
            )
            | 1
        )


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a parity bitmap of power-of-two length, so it can be XOR-folded to a shorter one."""
    n_bits = max(64, 1 << (BITS_PER_SHINGLE * len(shingles) - 1).bit_length())
    counts = np.bincount(shingles.view(np.int64) & (n_bits - 1), minlength=n_bits)
    return np.packbits(counts.astype(np.uint8) & 1).tobytes()


def folded(bitmap: bytes, length: int) -> np.ndarray:
    """XOR-fold a bitmap into the same set's `length`-byte bitmap, returned as 64-bit words."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, length // 8)
    )


def least_difference(one: bytes, other: bytes) -> int:
    """Return a lower bound on two sets' symmetric difference size from their parity bitmaps."""
    length = min(len(one), len(other))
    return int(np.bitwise_count(folded(one, length) ^ folded(other, length)).sum())


def difference(one: bytes, other: bytes) -> int:
    """Return the exact size of the symmetric difference of two full shingle sets."""
    merged = np.sort(np.frombuffer(one + other, np.uint64))
    return len(merged) - 2 * int(np.count_nonzero(merged[1:] == merged[:-1]))


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = hashes * _HASH_MULTIPLIER
    return hashes ^ (hashes >> 29)
