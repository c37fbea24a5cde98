"""Task-local text comparison: shingle sets, MinHash LSH bands, odd sketches and exact verification.

Odd sketches are from Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using
odd sketches" (2014). Each MinHash sample flips one bit of a bitmap. Samples shared by two texts
cancel out in the XOR of their bitmaps, so all of its bits encode the few samples that differ.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import xxhash

from caretables.llm.batches import counts_to_offsets, expand_ranges
from caretables.llm.words import TokenizedTexts, mix64


class ShingleSets:
    """The distinct shingles of each text, stored as sorted 64-bit hashes.

    Texts are split on ASCII whitespace and only A-Z is lowercased. A text shorter than ``shingle_words``
    produces a single shingle of all its words; a text with no words produces none.
    """

    def __init__(self, texts: Sequence[bytes], shingle_words: int):
        words = TokenizedTexts([text.lower() for text in texts])
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        hashes = words.sequence_hashes(
            expand_ranges(words.bounds[:-1], counts), np.repeat(widths, counts)
        )
        offsets = counts_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_new = np.ones(len(hashes) + 1, bool)
        is_new[1:-1] = hashes[1:] != hashes[:-1]
        is_new[offsets] = True
        unique_indices = np.flatnonzero(is_new)
        self.hashes = hashes[unique_indices[:-1]]
        self.bounds = np.searchsorted(unique_indices, offsets)
        self.sizes = np.diff(self.bounds)

    def digests(self) -> list[bytes]:
        """Return a 128-bit digest of each shingle set."""
        return [
            xxhash.xxh3_128_digest(self.hashes[start:end])
            for start, end in pairwise(self.bounds.tolist())
        ]


@dataclass(frozen=True)
class MinHashSimilarity:
    """Match texts whose shingle sets have a Jaccard similarity of at least ``percent`` / 100.

    Bands and sketches are each tuned for a false negative rate of at most ``miss_rate`` at that
    threshold, and a much lower rate for more similar pairs. Increasing ``samples`` reduces the number
    of false positives that reach the exact comparison.
    """

    shingle_words: int = 5
    percent: int = 80
    samples: int = 256
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.samples < 32
            or self.samples % 32
        ):
            raise ValueError(
                "shingle_words must be positive, percent from 1 to 100, and samples a multiple of 32"
            )
        if self.band_miss_rate(1) > self.miss_rate:
            raise ValueError(
                f"{self.samples} samples are too few for a miss rate of {self.miss_rate}"
            )

    def band_miss_rate(self, width: int) -> float:
        """Return the probability that a pair at the threshold matches in no band of ``width`` samples."""
        return (1 - (self.percent / 100) ** width) ** (self.samples // width)

    @cached_property
    def band_width(self) -> int:
        """The largest (most selective) band width that satisfies ``miss_rate``."""
        return max(
            width
            for width in range(1, self.samples + 1)
            if self.band_miss_rate(width) <= self.miss_rate
        )

    @property
    def sketch_bits(self) -> int:
        """The odd sketch size in bits, two per sample."""
        return 2 * self.samples

    @cached_property
    def max_sketch_distance(self) -> int:
        """The sketch Hamming distance that a pair at the threshold exceeds with probability at most ``miss_rate``.

        Each sample differs with probability 1 - Jaccard similarity, in which case it flips two random bits.
        """
        set_bit_fraction = np.arange(self.sketch_bits + 1) / self.sketch_bits

        def flip_bit(probs: np.ndarray) -> np.ndarray:
            return np.roll(probs * (1 - set_bit_fraction), 1) + np.roll(
                probs * set_bit_fraction, -1
            )

        probs = (set_bit_fraction == 0).astype(float)
        for _ in range(self.samples):
            probs += (1 - self.percent / 100) * (flip_bit(flip_bit(probs)) - probs)
        return int(np.count_nonzero(np.cumsum(probs[::-1]) > self.miss_rate)) - 1

    def minima(self, shingle_sets: ShingleSets) -> np.ndarray:
        """Compute MinHash signatures, one row per set. The signature of an empty set is meaningless."""
        non_empty = shingle_sets.sizes > 0
        starts = shingle_sets.bounds[:-1][non_empty]
        values = shingle_sets.hashes.astype(np.uint32) | 1
        permuted = np.empty_like(values)
        signatures = np.zeros((len(non_empty), self.samples), np.uint64)
        if len(starts):
            factors = self._factors().astype(np.uint32)
            min_hashes = [
                np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
                for factor in factors
            ]
            signatures[non_empty] = np.transpose(min_hashes)
        return mix64(signatures + self._factors())

    def bands(self, signatures: np.ndarray) -> np.ndarray:
        """Return the LSH bucket for each band of each signature."""
        num_bands = self.samples // self.band_width
        return (
            signatures[:, : num_bands * self.band_width]
            .reshape(-1, num_bands, self.band_width)
            .sum(axis=2)
        )

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Build one bitmap per signature, setting each bit that an odd number of samples hash to."""
        bit_indices = (signatures % self.sketch_bits).astype(np.int64) + np.arange(
            len(signatures)
        )[:, None] * self.sketch_bits
        hits = np.bincount(
            bit_indices.ravel(), minlength=len(signatures) * self.sketch_bits
        )
        return (
            np.packbits(hits.astype(np.uint8) & 1)
            .view(np.uint64)
            .reshape(len(signatures), -1)
        )

    def plausible(
        self,
        sizes: np.ndarray,
        sketches: np.ndarray,
        left: np.ndarray,
        right: np.ndarray,
    ) -> np.ndarray:
        """Return a ``left`` by ``right`` mask of the pairs that pass the set size and odd sketch filters."""
        distances = np.zeros((len(left), len(right)), np.uint16)
        for bits in sketches.T:
            distances += np.bitwise_count(bits[left, None] ^ bits[right])
        smaller = np.minimum.outer(sizes[left], sizes[right])
        larger = np.maximum.outer(sizes[left], sizes[right])
        return (distances <= self.max_sketch_distance) & (
            100 * smaller >= self.percent * larger
        )

    def connect(
        self,
        shingle_sets: ShingleSets,
        bands: np.ndarray,
        sketches: np.ndarray,
        labels: np.ndarray,
    ) -> np.ndarray:
        """Return the minimum label in each set's connected component, linking sets that are similar or share a label.

        A pair is compared exactly only if it shares a bucket, passes ``plausible`` and is not yet connected,
        so a group of near-duplicates takes about one comparison per member.
        """
        all_indices = np.arange(len(labels))
        labels = labels.copy()
        is_candidate = np.triu(
            self.plausible(shingle_sets.sizes, sketches, all_indices, all_indices), 1
        )
        distinct_hashes, shingle_ids = np.unique(
            shingle_sets.hashes, return_inverse=True
        )
        for i in np.flatnonzero(is_candidate.any(axis=1)):
            candidates = np.flatnonzero(is_candidate[i] & (labels != labels[i]))
            candidates = candidates[(bands[candidates] == bands[i]).any(axis=1)]
            if not len(candidates):
                continue
            has_shingle = np.zeros(len(distinct_hashes), bool)
            has_shingle[
                shingle_ids[shingle_sets.bounds[i] : shingle_sets.bounds[i + 1]]
            ] = True
            sizes = shingle_sets.sizes[candidates]
            overlaps = np.add.reduceat(
                has_shingle[
                    shingle_ids[expand_ranges(shingle_sets.bounds[candidates], sizes)]
                ],
                counts_to_offsets(sizes)[:-1],
            )
            matches = candidates[
                100 * overlaps
                >= self.percent * (shingle_sets.sizes[i] + sizes - overlaps)
            ]
            merged_labels = np.append(labels[matches], labels[i])
            labels[np.isin(labels, merged_labels)] = merged_labels.min()
        return labels

    def _factors(self) -> np.ndarray:
        """Return one multiplier per sample. Each is odd, so wrapping multiplication by it is a permutation."""
        return mix64(np.arange(1, self.samples + 1, dtype=np.uint64)) | 1
