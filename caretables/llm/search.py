"""Exact top-k search by inner product, with block-at-a-time pruning (Mallia, Suel and Tonellotto, 2024).

The corpus is hash-partitioned into segments and the queries into groups, both of bounded size. Each
(group, segment) pair is a tile, searched within one task. The task orders the segment so that similar vectors
are adjacent and splits it into blocks. A term is one sign of one dimension, and each block stores its maximum
per term. A query's weights times those maxima give an upper bound on its score in the block. Each query scores
blocks in descending order of upper bound and stops when the next bound is below its k-th best score.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretables.llm.batches import iter_equal_runs, rebatch_by_group
from caretables.llm.frames import get_shuffle_partitions
from caretables.sources.scratch import stage_df

_LONG = np.iinfo(np.int64)

# Tiles processed per task, and the number of hits buffered before they are merged into the top k.
_TILES_PER_TASK = 16
_PENDING_HITS = 1 << 19


@dataclass(frozen=True)
class SearchLayout:
    """Search partition sizes: expected vectors per segment and queries per group, and maximum vectors per block."""

    segment_vectors: int = 16_384
    group_queries: int = 2048
    block_vectors: int = 64


def quantise(vector: Column | str, scale: int) -> Column:
    """Multiply each component by ``scale`` and floor it to a long. Null and non-finite components become null."""

    def quantise_component(component: Column) -> Column:
        return F.when(
            F.abs(component) < float("inf"), F.floor(component.cast("double") * scale)
        )

    return F.transform(vector, quantise_component)


def search_top_k(
    queries_df: DataFrame,
    corpus_df: DataFrame,
    k: int,
    layout: SearchLayout = SearchLayout(),
) -> DataFrame:
    """Return the ``k`` corpus rows with the largest inner product for each query, or all rows if there are fewer.

    Both inputs have a ``vec_id`` and an integer ``vector``. A query never matches its own id. Returns
    ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``; ties go to the smaller id.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate
    rows count once, and queries with the same id share one ranking. Scores that overflow a long are
    clamped to its range. Other columns are ignored; if either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive")
    (valid_queries_df, query_counts), (valid_corpus_df, corpus_counts) = stage_df(
        _filter_valid_vectors(queries_df)
    ), stage_df(_filter_valid_vectors(corpus_df))
    num_groups = max(1, math.ceil(query_counts["rows"] / layout.group_queries))
    num_segments = max(1, math.ceil(corpus_counts["rows"] / layout.segment_vectors))

    group, segment = (
        F.pmod(F.xxhash64("vec_id", "vector"), F.lit(num_buckets))
        for num_buckets in (num_groups, num_segments)
    )
    query_tiles = F.sequence(group * num_segments, (group + 1) * num_segments - 1)
    corpus_tiles = F.sequence(
        segment,
        F.lit(num_groups * num_segments - 1).cast("long"),
        F.lit(num_segments).cast("long"),
    )
    combined_df = valid_queries_df.withColumns(
        {"is_query": F.lit(True), "tile": F.explode(query_tiles)}
    ).union(
        valid_corpus_df.withColumns(
            {"is_query": F.lit(False), "tile": F.explode(corpus_tiles)}
        )
    )
    num_partitions = get_shuffle_partitions(
        combined_df.sparkSession, at_least=num_groups * num_segments // _TILES_PER_TASK
    )
    tiles_df = combined_df.repartition(num_partitions, "tile").sortWithinPartitions(
        "tile"
    )
    hits_df = tiles_df.mapInArrow(
        partial(_search_tiles, k, layout), "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits_df.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


class BlockIndex:
    """Block-max index that groups a segment's similar vectors. ``scored`` counts the (query, block) pairs scored."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_vectors: int):
        block_rows = list(
            _bisect(vectors.astype(float), np.arange(len(ids)), block_vectors)
        )
        self._ids = [ids[rows] for rows in block_rows]
        self._forward = [vectors[rows].T for rows in block_rows]
        self._maxima = np.array(
            [
                np.concatenate([block.max(axis=1), -block.min(axis=1)])
                for block in self._forward
            ]
        )
        self.scored = 0

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> "BestHits":
        """Find the top ``k`` hits. Queries advance in lockstep, each in its own block order, with doubling step size."""
        upper_bounds = _to_int64(
            np.maximum(np.hstack([queries, -queries]), 0) @ self._maxima.T
        )
        block_order = np.argsort(upper_bounds, axis=1)[:, ::-1]
        top_hits, offset = BestHits(len(queries), k), 0
        while offset < len(self._forward):
            step_blocks = block_order[:, offset : 2 * offset + 1]
            query_indices, step_indices = np.nonzero(
                np.take_along_axis(upper_bounds, step_blocks, axis=1)
                >= top_hits.kth_score[:, None]
            )
            if not len(query_indices):
                break
            by_block = np.argsort(
                step_blocks[query_indices, step_indices], kind="stable"
            )
            query_indices, block_indices = (
                query_indices[by_block],
                step_blocks[query_indices, step_indices][by_block],
            )
            for run in iter_equal_runs(block_indices):
                active_queries = query_indices[run]
                ids = self._ids[block_indices[run.start]]
                scores = _to_int64(
                    queries[active_queries] @ self._forward[block_indices[run.start]]
                )
                top_hits.offer(
                    active_queries, ids, scores, query_ids[active_queries, None] != ids
                )
            top_hits.settle()
            self.scored, offset = self.scored + len(query_indices), 2 * offset + 1
        return top_hits


class BestHits:
    """Running top ``k`` hits per query, stored as parallel arrays ``queries`` (indices), ``ids`` and ``scores``."""

    def __init__(self, query_count: int, k: int):
        self.queries = self.ids = self.scores = np.zeros(0, np.int64)
        self.kth_score = np.full(query_count, _LONG.min)
        self._kth_id = np.full(query_count, _LONG.max)
        self._k = k
        self._pending = []
        self._pending_hits = 0

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        allowed_mask: np.ndarray,
    ) -> None:
        """Buffer the hits from one block that beat their query's current k-th hit."""
        threshold = self.kth_score[query_indices, None]
        rows, columns = np.nonzero(
            allowed_mask
            & (
                (scores > threshold)
                | (scores == threshold) & (ids <= self._kth_id[query_indices, None])
            )
        )
        self._pending.append((query_indices[rows], ids[columns], scores[rows, columns]))
        self._pending_hits += len(rows)
        if self._pending_hits > _PENDING_HITS:
            self.settle()

    def settle(self) -> None:
        """Merge the buffered hits into each query's top k."""
        query_indices, ids, scores = map(
            np.concatenate, zip((self.queries, self.ids, self.scores), *self._pending)
        )
        order = np.lexsort((ids, ~scores, query_indices))
        ranks = np.arange(len(order)) - np.searchsorted(
            query_indices[order], query_indices[order]
        )
        top_rows = order[ranks < self._k]
        kth_rows = order[ranks == self._k - 1]
        self.queries, self.ids, self.scores = (
            query_indices[top_rows],
            ids[top_rows],
            scores[top_rows],
        )
        (
            self.kth_score[query_indices[kth_rows]],
            self._kth_id[query_indices[kth_rows]],
        ) = (scores[kth_rows], ids[kth_rows])
        self._pending, self._pending_hits = [], 0


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed_df.filter(
        "vec_id IS NOT NULL AND NOT exists(vector, x -> x IS NULL)"
    ).distinct()


def _search_tiles(
    k: int, layout: SearchLayout, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tile in rebatch_by_group(batches, "tile"):
        is_query = tile["is_query"].to_numpy(zero_copy_only=False)
        if is_query.any() and not is_query.all():
            ids = tile["vec_id"].to_numpy()
            vectors = _to_exact_matrix(tile["vector"])
            index = BlockIndex(ids[~is_query], vectors[~is_query], layout.block_vectors)
            top_hits = index.search(ids[is_query], vectors[is_query], k)
            yield pa.record_batch(
                {
                    "query_id": ids[is_query][top_hits.queries],
                    "vec_id": top_hits.ids,
                    "score": top_hits.scores,
                }
            )


def _to_exact_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack the vectors as matrix rows, using the fastest dtype that keeps all inner products exact."""
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    score_bound = max(int(matrix.max()), -int(matrix.min())) ** 2 * matrix.shape[1]
    return matrix.astype(
        float
        if score_bound < 2**53
        else np.int64 if score_bound <= _LONG.max else object
    )


def _to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        scores.clip(_LONG.min, _LONG.max) if scores.dtype == object else scores
    ).astype(np.int64)


def _bisect(
    vectors: np.ndarray, rows: np.ndarray, max_size: int
) -> Iterator[np.ndarray]:
    """Recursively split the rows in half along their highest-variance dimension."""
    if len(rows) <= max_size:
        yield rows
        return
    sorted_rows = rows[
        np.argsort(vectors[rows, vectors[rows].var(axis=0).argmax()], kind="stable")
    ]
    yield from _bisect(vectors, sorted_rows[: len(rows) // 2], max_size)
    yield from _bisect(vectors, sorted_rows[len(rows) // 2 :], max_size)
