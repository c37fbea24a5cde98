"""Encode texts as token ids, using a tokenizer in the JSON format of the ``tokenizers`` library."""

import string
from collections.abc import Iterable, Sequence
from itertools import chain
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from caretables.llm.batches import counts_to_offsets, iter_slices_by_size

TOKEN_ID_DTYPE = np.dtype("<u4")

# Number of plain words whose token ids a task caches before resetting the cache (about 40 MB).
REMEMBERED_WORDS = 1_000_000
_WORDS_PER_BATCH = 256

# ASCII and Latin-1 letters. None of them combines with an adjacent letter during normalisation.
_LETTERS = string.ascii_letters + "".join(
    letter for letter in map(chr, range(0xC0, 0x100)) if letter.isalpha()
)
_PUNCTUATION = ".,;:!?"

# Detects tokenizers that are sensitive to case or whitespace, or that merge letters with punctuation.
_PROBE_TEXT = (
    f" One word,  two\tWords.\n\nIt's {_LETTERS}?! 3.5 x-ray: (é) ΟΔΟΣ 漢字; end \r\n"
)


class TextEncoder:
    """Encodes each text as one binary value of packed ``TOKEN_ID_DTYPE`` ids, without adding special tokens.

    If the tokenizer ignores case and whitespace, ``by_word`` mode is enabled: each distinct word is encoded
    only once, and plain words (ASCII and Latin-1 letters) go directly to the tokenizer's model. This produces
    the same ids many times faster. Other tokenizers encode the full texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._spelling = {letter: self._spell(letter) for letter in _LETTERS.lower()}
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], pa.binary())
        self.by_word = self._encode_by_word(
            pa.array([_PROBE_TEXT])
        ) == self._encode_whole(pa.array([_PROBE_TEXT]))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode non-null texts as token ids. Larger batches benefit more from word deduplication."""
        ids = (
            self._encode_by_word(texts.cast(pa.string()))
            if self.by_word
            else self._encode_whole(texts)
        )
        # Arrow would otherwise retain the memory of freed hash tables, and workers are reused across tasks.
        pa.default_memory_pool().release_unused()
        return ids

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        chunks = [_pack_ids([], [])]
        for text_slice in iter_slices_by_size(texts):
            encodings = self._tokenizer.encode_batch_fast(
                texts[text_slice].to_pylist(), add_special_tokens=False
            )
            chunks.append(
                _pack_ids(
                    chain.from_iterable(encoding.ids for encoding in encodings),
                    encodings,
                )
            )
        return pa.concat_arrays(chunks)

    def _encode_by_word(self, texts: pa.Array) -> pa.Array:
        """Encode the letters of plain words via the cache, and trailing punctuation and other words via the full tokenizer."""
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten().dictionary_encode()
        is_plain = pc.match_substring_regex(
            words.dictionary, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$"
        )
        letters = pc.utf8_lower(
            pc.ascii_rtrim(pc.if_else(is_plain, words.dictionary, ""), _PUNCTUATION)
        )
        remainders = pc.if_else(
            is_plain, pc.utf8_ltrim(words.dictionary, _LETTERS), words.dictionary
        ).dictionary_encode()
        remainder_ids = self._encode_whole(remainders.dictionary).take(
            remainders.indices
        )
        word_ids = pc.binary_join_element_wise(
            self._encode_plain(letters), remainder_ids, b""
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, word_ids.take(words.indices)),
            b"",
        )

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        num_cached = (
            len(self._known_words) if len(self._known_words) < REMEMBERED_WORDS else 0
        )
        indexed_words = pa.concat_arrays(
            [self._known_words[:num_cached], words]
        ).dictionary_encode()
        new_words = indexed_words.dictionary[num_cached:]
        for letter, replacement in self._spelling.items():
            new_words = (
                new_words
                if replacement == letter
                else pc.replace_substring(new_words, letter, replacement)
            )

        chunks = [self._known_ids[:num_cached]]
        model_inputs = new_words.to_numpy(zero_copy_only=False)
        for start in range(0, len(model_inputs), _WORDS_PER_BATCH):
            tokens = list(
                map(
                    self._tokenizer.model.tokenize,
                    model_inputs[start : start + _WORDS_PER_BATCH],
                )
            )
            chunks.append(
                _pack_ids(map(attrgetter("id"), chain.from_iterable(tokens)), tokens)
            )
        self._known_words, self._known_ids = indexed_words.dictionary, pa.concat_arrays(
            chunks
        )
        return self._known_ids.take(indexed_words.indices[num_cached:])

    def _spell(self, letter: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to a letter."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = letter if normalizer is None else normalizer.normalize_str(letter)
        return (
            normalized
            if pre_tokenizer is None
            else "".join(
                piece for piece, _ in pre_tokenizer.pre_tokenize_str(normalized)
            )
        )


def _pack_ids(ids: Iterable[int], sequences: Sequence[Sequence]) -> pa.Array:
    """Pack flattened token ids into one binary value per sequence, using the sequence lengths as boundaries."""
    offsets = (
        counts_to_offsets(np.fromiter(map(len, sequences), np.int64)).astype(np.int32)
        * TOKEN_ID_DTYPE.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.fromiter(ids, TOKEN_ID_DTYPE)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(sequences), buffers)
