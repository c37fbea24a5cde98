"""Check token IDs against the reference tokenizer, bin packing against a linear search, and sequence round trips."""

import math
import os
import zlib
from dataclasses import replace
from itertools import groupby
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from caretables.llm import queries, tokens
from caretables.llm.packing import BestFitPacker, build_training_sequences
from tests.comparing import sort_rows, to_dicts, run_sql, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text

FRAGMENTS = [
    *" \n\t\x0b\x1c\x85\xa0.,!?'-_7ßÿÉİΣ漢😀́",
    "'s",
    "'LL",
    "the",
    "Word",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
]


def expected_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    """Return (doc_id, start, ids) for each chunk, encoding the full texts with the reference tokenizer."""
    tokenizer = Tokenizer.from_file(queries.build_word_packing_config().tokenizer_file)
    encodings = tokenizer.encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    encoded = [
        (doc_id, [*encoding.ids, 1]) for (doc_id, _), encoding in zip(rows, encodings)
    ]
    return [
        (doc_id, start, ids[start : start + capacity])
        for doc_id, ids in encoded
        for start in range(0, len(ids), capacity)
    ]


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k", True), ("byte_bpe_50k", False)]
)
def test_token_ids_match_reference_tokenizer(monkeypatch, name, by_word):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 25)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], f"{name}.json").read_text(
        encoding="utf-8"
    )
    rng = Random(1)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = tokens.TextEncoder(tokenizer_json)
    assert encoder.by_word == by_word
    for batch_size in [0, 1, 1, *[500] * 20]:
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 8)))
            for _ in range(batch_size)
        ]
        encoded = encoder.encode(pa.array(["skipped", *texts])[1:]).to_pylist()
        expected = tokenizer.encode_batch(texts, add_special_tokens=False)
        assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
            encoding.ids for encoding in expected
        ]


@pytest.mark.parametrize("limit", [1, 3, 50])
def test_bitset_best_fit_matches_linear_search(limit):
    rng, packer, fill_by_bin, open_fills = (
        Random(limit),
        BestFitPacker(20, limit),
        {},
        [],
    )
    for length in rng.choices(range(1, 21), k=2000):
        offset = max((fill for fill in open_fills if fill + length <= 20), default=0)
        if offset or (len(open_fills) == limit and length < 20):
            open_fills.remove(offset or max(open_fills))
        open_fills += [offset + length] * (offset + length < 20)
        bin_id, actual_offset = packer.place(length)
        assert actual_offset == offset == fill_by_bin.get(bin_id, 0)
        fill_by_bin[bin_id] = offset + length


def test_packing_round_trip_preserves_all_chunks(spark):
    rng = Random(2)
    texts = [
        "a " * 62,
        "a " * 63,
        "a " * 64,
        random_text(rng, 20_000),
        *(random_text(rng, size) for size in range(60)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    config = replace(
        queries.build_word_packing_config(),
        capacity=64,
        open_bins=4,
        lane_sequences=300,
    )
    unpacked = []
    for sequence in to_dicts(
        build_training_sequences(make_documents_df(spark, rows), config)
    ):
        ids = np.frombuffer(sequence["ids"], "<u4")
        assert len(ids) == sum(sequence["lengths"]) <= 64
        unpacked += zip(
            sequence["doc_ids"],
            (chunk.tolist() for chunk in np.split(ids, np.cumsum(sequence["lengths"]))),
        )
    assert sort_rows(unpacked) == sort_rows(
        (doc_id, ids) for doc_id, _, ids in expected_chunks(rows, 64)
    )


def test_empty_table(spark):
    assert (
        to_sorted_tuples(
            build_training_sequences(
                make_documents_df(spark, []), queries.build_word_packing_config()
            )
        )
        == []
    )


def test_query_packs_all_chunks_contiguously_with_near_optimal_sequence_count(
    spark, tables
):
    packed = to_sorted_tuples(queries.packed_pieces(spark, tables))
    rows = [
        tuple(row.values())
        for row in to_dicts(run_sql(tables, "SELECT doc_id, text FROM documents"))
    ]
    assert [chunk[:5] for chunk in packed] == sort_rows(
        (doc_id, start // 4096, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in expected_chunks(rows, 4096)
    )
    placements = sorted(
        (sequence_id, offset, length) for *_, length, _, sequence_id, offset in packed
    )
    sequences = [
        np.array(list(group))[:, 1:].T
        for _, group in groupby(placements, key=lambda placement: placement[0])
    ]
    for offsets, lengths in sequences:
        assert (offsets == lengths.cumsum() - lengths).all() and lengths.sum() <= 4096
    assert (
        len(sequences)
        <= math.ceil(sum(placement[2] for placement in placements) / 4096) + 1
    )
