"""Exact detection of verbatim duplicate passages, without exploding to one row per word.

A *window* is any ``min_words`` consecutive words. Duplicate windows are found in two steps.

1. Each window selects an *anchor*: its minimum-hash n-gram of three quarters its length (winnowing: Schleimer,
   Wilkerson and Aiken, 2003). Identical windows select identical anchors, and adjacent windows usually share one.
   Each anchor is aligned with its first occurrence, and overlapping anchors with the same alignment are merged
   into a *match*. Every window contained in a match is a known duplicate.
2. Only windows that cross a match boundary remain unresolved. They are hashed individually, on both sides of
   the match, and compared first within each batch of texts, then across batches. For each window, only the
   earliest document in a batch goes on to the cross-batch comparison, however many others contain it.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretables.llm.batches import expand_ranges, split_text_batches
from caretables.llm.frames import broadcast_if_small, with_min_member_of_shared_keys
from caretables.llm.words import TokenizedTexts
from caretables.sources.scratch import stage_df


def find_repeated_passages(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Find the word spans covered by windows that also occur in a document with a smaller id.

    Expects ``key`` and binary ``text``. Returns ``key``, ``start`` and ``end`` (0-based word offsets, end exclusive).
    """
    matches_df, _ = stage_df(_find_anchor_matches(texts_df, min_words))
    interior_spans_df = matches_df.filter(
        (F.col("end") - F.col("start") >= min_words)
        & (_build_doc_sort_key("key") > _build_doc_sort_key("source"))
    )
    boundary_df = _find_boundary_windows(texts_df, matches_df, min_words)
    duplicates_df = (
        boundary_df.filter("settled")
        .drop("content")
        .unionByName(later_occurrences(boundary_df.filter("NOT settled")))
    )
    boundary_spans_df = duplicates_df.selectExpr(
        "key", "start", f"start + run + {min_words} AS end"
    )
    return _merge_overlaps(
        interior_spans_df.select("key", "start", "end").unionByName(boundary_spans_df)
    )


def later_occurrences(parts: DataFrame) -> DataFrame:
    """Return the document parts whose ``content`` also occurs in a document (``key``) with a smaller id."""
    with_owner_df = parts.withColumn("owner", _build_doc_sort_key("key"))
    return (
        with_min_member_of_shared_keys(with_owner_df, "content", "owner")
        .filter("owner > first")
        .drop("content", "owner", "first")
    )


def _build_doc_sort_key(key: str) -> Column:
    """Build a sort key that orders documents by id, nulls last."""
    return F.coalesce(f"{key}.doc_id", F.lit(2**63 - 1))


def _get_anchor_length(min_words: int) -> int:
    return min_words - min_words // 4


def _find_anchor_matches(texts_df: DataFrame, min_words: int) -> DataFrame:
    """Find word spans (``start``, ``end``) that also occur in an earlier ``source``, offset by ``shift`` words."""
    anchors_df, _ = stage_df(
        texts_df.mapInArrow(
            partial(_extract_anchors, min_words),
            f"{_build_hash_schema(texts_df)}, run int",
        )
    )
    positions_df = anchors_df.select(
        F.struct(F.isnull("key.doc_id"), "key", "start", "run").alias("place"),
        "content",
    )
    duplicates_df = with_min_member_of_shared_keys(
        positions_df, "content", "place"
    ).filter("place > first")
    aligned_df = duplicates_df.selectExpr(
        "place.key",
        "place.run",
        "first.key AS source",
        "first.run AS source_run",
        "first.start - place.start AS shift",
        "place.start",
        f"place.start + {_get_anchor_length(min_words)} AS end",
    )
    return _merge_overlaps(aligned_df)


def _find_boundary_windows(
    texts_df: DataFrame, matches_df: DataFrame, min_words: int
) -> DataFrame:
    """Find windows that select an anchor in a match but are not fully contained in that match.

    Alignment is arbitrary within a run of one repeated anchor, so every window in such a run must be checked.
    """

    def build_boundary_ranges(key: str, run_col: str, shift: Column | int) -> DataFrame:
        start = F.col("start") + shift
        end = F.col("end") + shift
        left_range = start - min_words + _get_anchor_length(min_words), start
        resolved_end = F.when(F.expr("run + source_run > 0"), start).otherwise(
            end - min_words + 1
        )
        right_range = (
            resolved_end,
            end - _get_anchor_length(min_words) + F.col(run_col) + 1,
        )
        return matches_df.select(
            F.col(key).alias("key"), F.array(*left_range, *right_range).alias("ranges")
        )

    ranges_df, counts = stage_df(
        build_boundary_ranges("key", "run", 0)
        .union(build_boundary_ranges("source", "source_run", F.col("shift")))
        .distinct()
    )
    doc_ranges_df = ranges_df.groupBy("key").agg(
        F.flatten(F.collect_list("ranges")).alias("ranges")
    )
    joined_df = texts_df.join(
        broadcast_if_small(doc_ranges_df, counts["rows"]), "key"
    ).withColumn("owner", _build_doc_sort_key("key"))
    schema = f"{_build_hash_schema(texts_df)}, run int, settled boolean"
    return stage_df(
        joined_df.mapInArrow(partial(_hash_windows_in_ranges, min_words), schema)
    )[0]


def _merge_overlaps(spans: DataFrame) -> DataFrame:
    """Merge spans that match on all other columns. Document length bounds each partition, so a plain Window is safe."""
    group_cols = spans.drop("start", "end").columns
    preceding_window = (
        Window.partitionBy(*group_cols)
        .orderBy("start")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    starts_new_span = F.col("start") > F.coalesce(
        F.max("end").over(preceding_window), F.lit(-1)
    )
    flagged_df = spans.distinct().withColumn(
        "opening", F.when(starts_new_span, F.col("start"))
    )
    filled_df = flagged_df.withColumn(
        "opening", F.coalesce("opening", F.max("opening").over(preceding_window))
    )
    return filled_df.groupBy(*group_cols, F.col("opening").alias("start")).agg(
        F.max("end").alias("end")
    )


def _extract_anchors(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """One row for neighbouring stretches that name the same words.

    Where a text repeats a few words over and over, those recur at once; the last of them starts ``run`` words later.
    """
    anchor_length = _get_anchor_length(min_words)
    for batch in split_text_batches(batches):
        words = TokenizedTexts(batch["text"].to_pylist())
        window_starts = expand_ranges(
            words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        if len(window_starts):
            hashes = words.sequence_hashes(
                np.arange(words.bounds[-1] - anchor_length + 1), anchor_length
            )
            anchor_starts = (
                window_starts
                + sliding_window_view(hashes, min_words - anchor_length + 1).argmin(
                    axis=1
                )[window_starts]
            )
            is_run_start = (np.diff(window_starts, prepend=-2) > 1) | (
                hashes[anchor_starts] != np.roll(hashes[anchor_starts], 1)
            )
            first_starts = anchor_starts[is_run_start]
            last_starts = anchor_starts[np.roll(is_run_start, -1)]
            hash_batch = _build_hash_batch(
                batch["key"], words, first_starts, hashes[first_starts]
            )
            yield hash_batch.append_column(
                "run", (last_starts - first_starts).astype(np.int32)
            )


def _hash_windows_in_ranges(
    min_words: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per window that starts within its text's ``ranges``, a flat list of start/end pairs.

    A window that also occurs under a smaller ``owner`` in the same batch is a confirmed duplicate and is flagged
    ``settled``. Adjacent confirmed duplicates collapse into one row; the last starts ``run`` words after the first.
    """
    for batch in split_text_batches(batches):
        words = TokenizedTexts(batch["text"].to_pylist())
        text_indices = np.repeat(
            np.arange(len(batch)), batch["ranges"].value_lengths().to_numpy()
        )
        clipped_offsets = (
            batch["ranges"]
            .flatten()
            .to_numpy()
            .clip(0, words.counts[text_indices] - min_words + 1)
        )
        starts, ends = (clipped_offsets + words.bounds[text_indices]).reshape(-1, 2).T
        window_starts = np.unique(expand_ranges(starts, ends - starts))
        hashes = words.sequence_hashes(window_starts, min_words)
        ranks = pc.rank(batch["owner"], tiebreaker="dense").to_numpy()
        is_duplicate = _has_lower_rank_duplicate(
            hashes, ranks[words.owners[window_starts]]
        )
        is_run_start = (np.diff(window_starts, prepend=-2) > 1) | ~(
            is_duplicate & np.roll(is_duplicate, 1)
        )
        runs = (
            window_starts[np.roll(is_run_start, -1)] - window_starts[is_run_start]
        ).astype(np.int32)
        hash_batch = _build_hash_batch(
            batch["key"], words, window_starts[is_run_start], hashes[is_run_start]
        )
        yield hash_batch.append_column("run", runs).append_column(
            "settled", is_duplicate[is_run_start]
        )


def _has_lower_rank_duplicate(hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that also occur with a lower rank."""
    _, first_indices, group_ids = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    min_ranks = ranks[first_indices]
    np.minimum.at(min_ranks, group_ids, ranks)
    return ranks > min_ranks[group_ids]


def _build_hash_batch(
    keys: pa.Array, words: TokenizedTexts, word_offsets: np.ndarray, hashes: np.ndarray
) -> pa.RecordBatch:
    text_indices = words.owners[word_offsets]
    starts = (word_offsets - words.bounds[text_indices]).astype(np.int32)
    return pa.record_batch(
        {
            "key": keys.take(text_indices),
            "start": starts,
            "content": hashes.view(np.int64),
        }
    )


def _build_hash_schema(texts_df: DataFrame) -> str:
    return (
        f"key {texts_df.schema['key'].dataType.simpleString()}, start int, content long"
    )
