"""Vectorised tokenization of text batches into word offsets and 64-bit hashes, avoiding per-word Python objects."""

from collections.abc import Sequence
from functools import cached_property

import numpy as np
import xxhash

from caretables.llm.batches import counts_to_offsets

# Translation tables that map word bytes to 1 and delimiters to 0.
NOT_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
NOT_ASCII_PUNCTUATION = bytes(
    bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256)
)

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


class TokenizedTexts:
    """The words of a batch of UTF-8 texts, indexed across the batch. Text ``i`` starts at word ``bounds[i]``."""

    def __init__(self, texts: Sequence[bytes], word_byte_table: bytes = NOT_WHITESPACE):
        self._data = b" ".join([b"", *texts, b" " * 8])
        self._text_starts = (
            counts_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
        )
        is_word_byte = np.frombuffer(self._data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.lengths = boundaries[1::2] - boundaries[::2]
        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes if given."""
        lengths = (
            np.minimum(self.lengths, prefix_bytes) if prefix_bytes else self.lengths
        )
        hashes = mix64(
            self._eight_bytes(self.starts, lengths)
            + lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            blocks = self._eight_bytes(
                self.starts[pending] + offset, lengths[pending] - offset
            )
            hashes[pending] = mix64(hashes[pending] ^ blocks)
            pending = pending[lengths[pending] > offset + 8]
        for i in pending:
            hashes[i] = xxhash.xxh3_64_intdigest(
                self._data[self.starts[i] : self.starts[i] + lengths[i]]
            )
        return hashes

    def sequence_hashes(
        self, first_indices: np.ndarray, counts: np.ndarray | int
    ) -> np.ndarray:
        """Return a rolling hash of the ``counts`` words from each of ``first_indices``, in time independent of ``counts``."""
        num_words = len(self.starts)
        prefix_sums = np.zeros(num_words + 1, np.uint64)
        np.cumsum(
            self.hashes() * np.cumprod(np.full(num_words, _HASH_MULTIPLIER, np.uint64)),
            out=prefix_sums[1:],
        )
        inverse_powers = np.cumprod(
            np.full(num_words, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
        )
        return mix64(
            (prefix_sums[first_indices + counts] - prefix_sums[first_indices])
            * inverse_powers[first_indices]
        )

    def spans(
        self, first_indices: np.ndarray, counts: np.ndarray | int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of word sequences, in code points from the start of their text."""
        last_indices = first_indices + counts - 1
        byte_offsets = (
            self._text_starts[self.owners[first_indices]],
            self.starts[first_indices],
            self.starts[last_indices] + self.lengths[last_indices],
        )
        continuation_offsets = np.flatnonzero(
            np.frombuffer(self._data, np.uint8) & 0xC0 == 0x80
        )
        text_starts, starts, ends = (
            offsets - np.searchsorted(continuation_offsets, offsets)
            for offsets in byte_offsets
        )
        return starts - text_starts, ends - text_starts

    def _eight_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Read up to eight bytes from each start offset as a little-endian integer."""
        strided_view = np.ndarray(len(self._data) - 7, "<u8", self._data, strides=1)
        return strided_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
