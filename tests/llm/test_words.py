"""Check vectorised tokenization and shingling against plain Python string operations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from caretables.llm import batches
from caretables.llm.minhash import ShingleSets
from caretables.llm.words import TokenizedTexts
from tests.llm.corpus import shingles

FRAGMENT_STRATEGY = st.sampled_from(
    [" ", "\n", "\x0b", "\xa0", "\0", "a", "B", "b", "É", "😀", "abcdefgh", "z" * 47]
)
TEXTS_STRATEGY = st.lists(
    st.lists(FRAGMENT_STRATEGY, max_size=25).map("".join), min_size=1, max_size=5
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_word_spans_match_regex_and_hashes_map_one_to_one(texts):
    tokenized = TokenizedTexts([text.encode() for text in texts])
    matches = [
        match for text in texts for match in re.finditer(r"[^\x20\x09-\x0D]+", text)
    ]
    assert list(zip(*tokenized.spans(np.arange(len(matches)), 1))) == [
        match.span() for match in matches
    ]
    words = [match[0] for match in matches]
    hashes = tokenized.hashes().tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


@given(TEXTS_STRATEGY, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_shingle_set_sizes_and_intersections_match_python_sets(texts, shingle_size):
    actual = ShingleSets([text.encode() for text in texts], shingle_size)
    expected = [shingles(text, shingle_size) for text in texts]
    hash_sets = [
        set(hashes.tolist()) for hashes in np.split(actual.hashes, actual.bounds[1:-1])
    ]
    assert actual.sizes.tolist() == list(map(len, expected))
    assert [len(hash_set & hash_sets[0]) for hash_set in hash_sets] == [
        len(shingle_set & expected[0]) for shingle_set in expected
    ]


def test_rebatching_does_not_split_groups():
    stream = [
        pa.record_batch({"group": pa.array(values, pa.int64())})
        for values in ([1, 2, 2], [], [2], [2, 3, 4])
    ]
    assert [
        batch["group"].to_pylist()
        for batch in batches.rebatch_by_group(stream, "group")
    ] == [[1], [2] * 4, [3], [4]]
    assert [
        len(batch) for batch in batches.rebatch_by_group(stream, "group", min_bytes=16)
    ] == [5, 2]
