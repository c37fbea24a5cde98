"""Pack tokenized documents into training sequences using bounded-space best fit (Csirik and Johnson, 2001).

Pieces are hash-partitioned into *lanes* of a fixed expected size. Each lane is packed as a stream, so memory
use is independent of the data. The trade-off is that the last few sequences of a lane may be underfilled.
"""

import math
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from caretables.llm.batches import iter_equal_runs, split_text_batches
from caretables.llm.tokens import TOKEN_ID_DTYPE, TextEncoder
from caretables.sources.scratch import stage_df

_ID_BYTES = TOKEN_ID_DTYPE.itemsize
_TOKENIZE_BATCH_BYTES = 4_500_000
_PIECE_SCHEMA = (
    "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"
)

# A sequence ID stores the index within its lane in this many low bits, and the lane in the high bits.
_LANE_SHIFT = 32


@dataclass(frozen=True)
class PackingConfig:
    """Settings for tokenization and sequence packing.

    Each document is tokenized with ``tokenizer_file``, which only the submitting process reads, and
    terminated with ``end_id``. A sequence holds up to ``capacity`` tokens. Each lane produces about
    ``lane_sequences`` sequences and keeps at most ``open_bins`` open at a time.
    """

    tokenizer_file: str
    end_id: int
    capacity: int = 4096
    open_bins: int = 1024
    lane_sequences: int = 8192

    def __post_init__(self) -> None:
        if min(self.capacity, self.open_bins, self.lane_sequences) < 1:
            raise ValueError("capacity, open_bins and lane_sequences must be positive")


class BestFitPacker:
    """Online best-fit bin packer. At ``max_open_bins``, opening a new bin permanently closes the fullest one.

    Bit ``n`` of a bitmask is set if an open bin has exactly ``n`` free slots. The best fit for an item is
    therefore the lowest set bit at or above its length, and the fullest bin is the lowest set bit overall.
    """

    def __init__(self, capacity: int, max_open_bins: int):
        self._capacity = capacity
        self._limit = max_open_bins
        self._free_bits = self._open = self._opened = 0
        self._bins_by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin ID and the item's offset within it."""
        fit_mask = self._free_bits >> length << length
        if fit_mask:
            bin_id, free_slots = self._take_fullest(fit_mask)
        else:
            if self._open == self._limit and length < self._capacity:
                self._take_fullest(self._free_bits)
            bin_id, free_slots = self._opened, self._capacity
            self._opened += 1
        if free_slots > length:
            self._bins_by_free[free_slots - length].append(bin_id)
            self._free_bits |= 1 << (free_slots - length)
            self._open += 1
        return bin_id, self._capacity - free_slots

    def _take_fullest(self, free_bits: int) -> tuple[int, int]:
        free_slots = (free_bits & -free_bits).bit_length() - 1
        bin_id = self._bins_by_free[free_slots].pop()
        if not self._bins_by_free[free_slots]:
            self._free_bits ^= 1 << free_slots
        self._open -= 1
        return bin_id, free_slots


def tokenize_and_split(docs: DataFrame, packing: PackingConfig) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), splitting any over capacity into full-length pieces and a remainder.

    Returns ``doc_id``, the zero-based ``piece`` index, ``start`` and ``length`` in tokens, the token ``ids``
    as little-endian 32-bit integers, and their ``ids_crc32``. Null or blank text produces only the end token.
    Each row is treated as a document, even with a null or duplicate ID. Other columns are ignored. Empty
    input produces empty output.
    """
    tokenizer_json = Path(packing.tokenizer_file).read_text(encoding="utf-8")
    tokenize_batches = partial(
        _tokenize_and_split_batches,
        tokenizer_json,
        packing,
        to_arrow_schema(StructType.fromDDL(_PIECE_SCHEMA)),
    )
    text = F.coalesce(F.make_valid_utf8("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long"), text.alias("text")).mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, packing: PackingConfig) -> DataFrame:
    """Assign each ``tokenize_and_split`` row a ``sequence_id`` and an ``offset``, packing contiguously from 0.

    Drop ``ids`` first if only the layout is needed. Each lane processes its pieces in batches just large
    enough to fill its open bins, longest first within each batch. Results are deterministic.
    """
    staged, _ = stage_df(pieces)
    estimated_sequences = (
        staged.agg(F.sum("length")).first()[0] or 0
    ) / packing.capacity
    num_lanes = max(1, math.ceil(estimated_sequences / packing.lane_sequences))
    batches_per_lane = max(
        1, math.ceil(estimated_sequences / num_lanes / packing.open_bins)
    )
    key_columns = ["doc_id", "piece", "ids_crc32"]
    partitioned = staged.withColumn(
        "lane", F.pmod(F.xxhash64(*key_columns), F.lit(num_lanes))
    ).repartition(num_lanes, "lane")
    sorted_pieces = partitioned.sortWithinPartitions(
        "lane",
        F.pmod(F.hash(*key_columns), F.lit(batches_per_lane)),
        F.desc("length"),
        *key_columns,
    )
    return sorted_pieces.mapInArrow(
        partial(_pack_lanes, packing),
        f"{staged.schema.toDDL()}, sequence_id long, offset long",
    )


def build_training_sequences(docs: DataFrame, packing: PackingConfig) -> DataFrame:
    """Return one row per ``sequence_id`` with its token ``ids``, plus per-piece ``doc_ids`` and ``lengths`` for masking."""
    packed = pack_pieces(tokenize_and_split(docs, packing), packing)
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids",
                F.lit(b""),
                lambda acc, piece_ids: F.concat(acc, piece_ids),
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
        )
    )


def _tokenize_and_split_batches(
    tokenizer_json: str,
    packing: PackingConfig,
    schema: pa.Schema,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    encoder = None
    end_token = packing.end_id.to_bytes(_ID_BYTES, "little")
    max_piece_bytes = packing.capacity * _ID_BYTES
    for batch in split_text_batches(batches, _TOKENIZE_BATCH_BYTES):
        encoder = encoder or TextEncoder(tokenizer_json)
        rows = []
        for doc_id, token_ids in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            encoded_doc = token_ids.as_py() + end_token
            for piece_index, start in enumerate(
                range(0, len(encoded_doc), max_piece_bytes)
            ):
                ids = encoded_doc[start : start + max_piece_bytes]
                rows.append(
                    (
                        doc_id,
                        piece_index,
                        start // _ID_BYTES,
                        len(ids) // _ID_BYTES,
                        zlib.crc32(ids),
                        ids,
                    )
                )
        yield pa.record_batch(list(zip(*rows)), schema=schema)


def _pack_lanes(
    packing: PackingConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    current_lane, packer = None, None
    for batch in batches:
        lanes = batch["lane"].to_numpy()
        lengths = batch["length"].to_pylist()
        placements = []
        for run in iter_equal_runs(lanes):
            if lanes[run.start] != current_lane:
                current_lane = lanes[run.start]
                packer = BestFitPacker(packing.capacity, packing.open_bins)
            placements += map(packer.place, lengths[run])
        bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        with_sequence_ids = batch.drop_columns("lane").append_column(
            "sequence_id", (lanes << _LANE_SHIFT) + bin_ids
        )
        yield with_sequence_ids.append_column("offset", offsets)
