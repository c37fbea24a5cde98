"""Substring deduplication: remove text that already occurs in an earlier document.

Paragraphs are clustered by MinHash banding and exact Jaccard similarity, which also catches edited
copies. Paragraph similarity misses passages pasted into the middle of another paragraph or spanning
several short ones. ``find_repeated_passages`` detects those by exact match.
"""

from collections.abc import Iterable, Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.llm.batches import split_text_batches
from caretables.llm.clustering import cluster_texts
from caretables.llm.frames import (
    WHITESPACE,
    broadcast_if_small,
    build_row_key,
    encode_utf8,
)
from caretables.llm.minhash import MinHashSimilarity
from caretables.llm.passages import later_occurrences, find_repeated_passages
from caretables.llm.spans import merge_spans, get_text_outside_spans
from caretables.llm.words import TokenizedTexts
from caretables.operators.stack import union_by_name
from caretables.sources.scratch import stage_df

MIN_WORDS = 50

# 16 bands of 4 samples give 99.98% recall for pairs at the threshold, and higher recall for more similar pairs.
PARAGRAPH_SIMILARITY = MinHashSimilarity(
    shingle_words=5, percent=80, samples=64, miss_rate=3e-4
)


def remove_duplicate_passages(
    docs_df: DataFrame,
    min_words: int = MIN_WORDS,
    similarity: MinHashSimilarity = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Remove text from each document (``doc_id``, ``text``) that also occurs in a document with a smaller id.

    Two kinds of duplicates are removed, each at least ``min_words`` words long: paragraphs (lines) in a
    near-duplicate cluster, and passages that repeat word for word regardless of the whitespace between
    words. A passage is removed from its first word through its last. The document with the smallest id
    keeps all its occurrences.

    Returns one row per input row: ``doc_id``, the remaining ``text``, and the sorted, disjoint ``spans``
    removed from the original. Null, empty and short texts are unchanged. Rows with the same id are not
    compared with each other, and null ids sort last. Other columns are ignored; empty input produces
    empty output.
    """
    if min_words < 2:
        raise ValueError("a repeat has at least two words")
    texts_df = docs_df.select(
        build_row_key(docs_df).alias("key"), F.make_valid_utf8("text").alias("text")
    )
    paragraphs_df = _find_near_duplicate_paragraphs(texts_df, min_words, similarity)
    passages_df = find_repeated_passages(
        texts_df.withColumn("text", encode_utf8()), min_words
    )
    repeats_df, counts = stage_df(union_by_name([paragraphs_df, passages_df]))
    doc_repeats_df = repeats_df.groupBy("key").agg(
        F.collect_list(F.struct("line", "start", "end")).alias("repeats")
    )
    joined_df = texts_df.join(
        broadcast_if_small(doc_repeats_df, counts["rows"]), "key", "left"
    )
    schema = "doc_id long, text string, spans array<struct<start: int, end: int>>"
    return joined_df.select(
        F.col("key.doc_id").cast("long").alias("doc_id"), "text", "repeats"
    ).mapInArrow(_remove_repeats_from_batches, schema)


def _find_near_duplicate_paragraphs(
    texts_df: DataFrame, min_words: int, similarity: MinHashSimilarity
) -> DataFrame:
    """Return the 0-based ``line`` numbers of the near-duplicate paragraphs to remove."""
    lines_df = texts_df.select(
        "key", F.posexplode(F.split("text", "\n")).alias("line", "text")
    )
    paragraphs_df = lines_df.filter(
        F.col("text").rlike(rf"\A(?:[{WHITESPACE}]*+[^{WHITESPACE}]++){{{min_words}}}")
    )
    keyed_df = paragraphs_df.select(
        F.struct("key", "line").alias("key"), encode_utf8().alias("text")
    )
    return later_occurrences(
        cluster_texts(keyed_df, similarity).select(
            "key.*", F.col("cluster").alias("content")
        )
    )


def _remove_repeats_from_batches(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    for batch in split_text_batches(batches):
        texts, spans = zip(
            *map(
                _remove_repeats_from_text,
                batch["text"].to_pylist(),
                batch["repeats"].to_pylist(),
            )
        )
        columns = {
            "text": pa.array(texts, pa.string()),
            "spans": pa.array(spans, spans_type),
        }
        yield pa.record_batch({"doc_id": batch["doc_id"]} | columns)


def _remove_repeats_from_text(
    text: str | None, repeats: list[dict] | None
) -> tuple[str | None, list[tuple[int, int]]]:
    if not repeats:
        return text, []
    line_starts = [0, *accumulate(len(line) + 1 for line in text.split("\n"))]
    line_numbers = [repeat["line"] for repeat in repeats if repeat["line"] is not None]
    char_spans = [
        (line_starts[line], line_starts[line + 1] - 1) for line in line_numbers
    ]
    if word_spans := [
        (repeat["start"], repeat["end"]) for repeat in repeats if repeat["line"] is None
    ]:
        starts, ends = np.transpose(word_spans)
        char_spans += zip(
            *(
                offsets.tolist()
                for offsets in TokenizedTexts([text.encode()]).spans(
                    starts, ends - starts
                )
            )
        )
    merged_spans = merge_spans(char_spans)
    return "".join(get_text_outside_spans(text, merged_spans)), merged_spans
