"""Exact nearest neighbour search over sparse vectors using a block-max inverted index (Ding and Suel, 2011)."""

from dataclasses import dataclass

import numpy as np

from caretables.llm.batches import counts_to_offsets, expand_ranges


@dataclass(frozen=True)
class SparseRows:
    """Sparse vectors with positive weights in CSR format. Row ``i`` starts at ``bounds[i]`` and is sorted by term."""

    bounds: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def owners(self) -> np.ndarray:
        """Return the row index of each entry."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the terms and weights of one vector."""
        entries = slice(self.bounds[index], self.bounds[index + 1])
        return self.terms[entries], self.weights[entries]


class BlockMaxIndex:
    """Inverted index whose posting lists are split into blocks by vector id, each storing its maximum weight."""

    def __init__(self, vectors: SparseRows, term_count: int, block_size: int = 32):
        term_order = np.argsort(vectors.terms, kind="stable")
        self._vectors = vectors.owners()[term_order]
        self._weights = vectors.weights[term_order]
        block_count = len(vectors) // block_size + 1
        term_block_keys, self._sizes = np.unique(
            vectors.terms[term_order] * block_count + self._vectors // block_size,
            return_counts=True,
        )
        self._starts = counts_to_offsets(self._sizes)[:-1]
        self._blocks = term_block_keys % block_count
        self._maxima = np.maximum.reduceat(self._weights, self._starts)
        self._term_bounds = np.searchsorted(
            term_block_keys, np.arange(term_count + 1) * block_count
        )

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and inner products of the top ``k`` vectors that share a query term; ties go to lower ids.

        Blocks are scored in descending order of upper bound, doubling the batch size each iteration, until
        all remaining bounds are below the k-th best score.
        """
        block_counts = self._term_bounds[terms + 1] - self._term_bounds[terms]
        term_blocks = expand_ranges(self._term_bounds[terms], block_counts)
        query_weights = np.repeat(weights, block_counts)
        block_ids = self._blocks[term_blocks]
        upper_bounds = np.bincount(block_ids, query_weights * self._maxima[term_blocks])
        pending_blocks = np.argsort(-upper_bounds)[: np.count_nonzero(upper_bounds)]
        top_ids = np.zeros(0, np.int64)
        top_scores = np.zeros(0)
        batch_size = k
        while len(pending_blocks):
            in_batch = np.zeros(len(upper_bounds), bool)
            in_batch[pending_blocks[:batch_size]] = True
            vector_ids, scores = self._score(
                term_blocks[in_batch[block_ids]], query_weights[in_batch[block_ids]]
            )
            top_ids = np.append(top_ids, vector_ids)
            top_scores = np.append(top_scores, scores)
            top_k = np.lexsort((top_ids, -top_scores))[:k]
            top_ids = top_ids[top_k]
            top_scores = top_scores[top_k]
            pending_blocks = pending_blocks[batch_size:]
            batch_size = 2 * batch_size
            if len(top_ids) == k:
                pending_blocks = pending_blocks[
                    upper_bounds[pending_blocks] >= top_scores[-1]
                ]
        return top_ids, top_scores

    def _score(
        self, term_blocks: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        postings = expand_ranges(self._starts[term_blocks], self._sizes[term_blocks])
        vector_ids, inverse = np.unique(self._vectors[postings], return_inverse=True)
        return vector_ids, np.bincount(
            inverse,
            np.repeat(query_weights, self._sizes[term_blocks])
            * self._weights[postings],
        )
