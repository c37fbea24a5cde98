"""Toxicity scoring with k-nearest neighbours and TF-IDF cosine similarity.

A few words can make a long text toxic, and a vector over all its words would dilute that signal. The
vocabulary is therefore limited to terms that are significantly more common in toxic examples than in
non-toxic ones. A term is a lowercased word or a short byte prefix, used as a language-agnostic stem.
Neighbour votes are weighted by squared cosine similarity and calibrated to a probability with Platt scaling.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretables.llm.batches import (
    counts_to_offsets,
    iter_slices_by_size,
    split_text_batches,
)
from caretables.llm.block_max import BlockMaxIndex, SparseRows
from caretables.llm.words import NOT_ASCII_PUNCTUATION, TokenizedTexts
from caretables.sources.scratch import stage_df

THRESHOLD = 0.3

_STEM_BYTES = (4, 5, 6)

# Weight of a constant non-toxic vote, so that a few distant neighbours cannot determine the result.
_VOTE_SMOOTHING = 1.0

# Weight of a pseudo-term, unique to each text, that represents its out-of-vocabulary words. Without it, a text
# with one incidental term would be as similar to the toxic examples as a text that is full of insults.
_NORM_SMOOTHING = 12.0

# Terms are prefiltered on these hash bits, which rules out nearly all of them before the full lookup.
_PREFILTER_MASK = (1 << 18) - 1


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits for the model, which every task loads in full, and the number of voting ``neighbours``.

    Labelled documents are downsampled to at most ``max_examples`` by a hash of their ids. The vocabulary
    has at most ``max_terms`` terms, and a term qualifies only if at least ``min_toxic_share`` of the
    examples containing it are toxic. Document frequencies are computed over the whole corpus.
    """

    max_examples: int = 50_000
    max_terms: int = 4096
    min_toxic_share: float = 0.75
    neighbours: int = 15


class Vocabulary:
    """Sorted hashes of the terms used as features. A term's index is its position in the sorted array."""

    def __init__(self, hashes: np.ndarray):
        self._hashes = np.sort(hashes)
        self._screen = np.zeros(_PREFILTER_MASK + 1, bool)
        self._screen[hashes & _PREFILTER_MASK] = True

    def __len__(self) -> int:
        return len(self._hashes)

    def count(self, texts: pa.Array) -> SparseRows:
        """Return the term frequencies of each text as a sparse document-term matrix."""
        flat_indices = [np.zeros(0, np.int64)]
        for text_slice in iter_slices_by_size(texts):
            text_indices, hashes = _extract_terms(texts[text_slice])
            candidates = np.flatnonzero(self._screen[hashes & _PREFILTER_MASK])
            term_indices = np.searchsorted(self._hashes[:-1], hashes[candidates])
            in_vocab = self._hashes[term_indices] == hashes[candidates]
            flat_indices.append(
                (text_indices[candidates[in_vocab]] + text_slice.start) * len(self)
                + term_indices[in_vocab]
            )
        flat_indices, counts = np.unique(
            np.concatenate(flat_indices), return_counts=True
        )
        return SparseRows(
            np.searchsorted(flat_indices, np.arange(len(texts) + 1) * len(self)),
            flat_indices % len(self),
            counts,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Indexed training examples and the calibration ``curve`` (intercept, slope) that maps a vote to toxicity log-odds."""

    vocabulary: Vocabulary
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    example_labels: np.ndarray
    neighbours: int
    curve: tuple[float, float] = (0.0, 0.0)

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the text's ``score`` (0 to 1) and the supporting ``evidence``.

        The evidence lists the nearest examples (``doc_id``, ``cosine``, ``toxic``). The score depends only on the text.
        """

        @F.arrow_udf(
            "score double, evidence array<struct<doc_id: long, cosine: double, toxic: boolean>>"
        )
        def score_batch(texts: pa.Array) -> pa.Array:
            neighbours = self.nearest(texts)
            columns = [
                self.example_ids[neighbours.terms],
                neighbours.weights,
                self.example_labels[neighbours.terms],
            ]
            evidence = pa.StructArray.from_arrays(
                columns, ["doc_id", "cosine", "toxic"]
            )
            scores = _logistic(self.curve[0] + self.curve[1] * self.votes(neighbours))
            evidence_lists = pa.ListArray.from_arrays(
                neighbours.bounds.astype(np.int32), evidence
            )
            return pa.StructArray.from_arrays(
                [scores, evidence_lists], ["score", "evidence"]
            )

        return score_batch(F.make_valid_utf8(text))

    def nearest(
        self, texts: pa.Array, query_ids: np.ndarray | None = None
    ) -> SparseRows:
        """Return the indices and cosine similarities of each text's nearest examples.

        If ``query_ids`` is given, the example with the same id as the text is excluded.
        """
        vectors = _compute_tfidf_vectors(self.vocabulary.count(texts), self.idf)
        counts = np.zeros(len(texts), np.int64)
        indices = [np.zeros(0, np.int64)]
        similarities = [np.zeros(0)]
        for row in np.flatnonzero(np.diff(vectors.bounds)):
            top_indices, top_scores = self.index.nearest(
                *vectors.row(row), self.neighbours + (query_ids is not None)
            )
            if query_ids is not None:
                non_self = np.flatnonzero(
                    self.example_ids[top_indices] != query_ids[row]
                )[: self.neighbours]
                top_indices = top_indices[non_self]
                top_scores = top_scores[non_self]
            counts[row] = len(top_indices)
            indices.append(top_indices)
            similarities.append(top_scores)
        return SparseRows(
            counts_to_offsets(counts),
            np.concatenate(indices),
            np.concatenate(similarities),
        )

    def votes(self, neighbours: SparseRows) -> np.ndarray:
        """Return the smoothed, weighted fraction of toxic neighbours for each text."""
        text_indices = neighbours.owners()
        weights = neighbours.weights**2
        toxic_weights = np.bincount(
            text_indices,
            weights * self.example_labels[neighbours.terms],
            len(neighbours),
        )
        return toxic_weights / (
            np.bincount(text_indices, weights, len(neighbours)) + _VOTE_SMOOTHING
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents (``doc_id``, ``text``) labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Null ids and labels are ignored. Identical texts are deduplicated into one example, labelled by majority
    vote. If an id has several texts, only the lexicographically greatest is used. If there are no toxic
    examples, every text scores close to 0.
    """
    examples, counts = stage_df(
        _build_training_examples(docs, labels, config.max_examples),
        toxic=F.col("toxic"),
    )
    vocabulary = _select_terms(examples, counts["toxic"], counts["rows"], config)
    idf = _compute_idf(docs, vocabulary)

    schema = "doc_id long, toxic boolean, terms array<long>, counts array<long>"
    term_counts = examples.mapInArrow(partial(_count_example_terms, vocabulary), schema)
    table = (
        stage_df(term_counts)[0].orderBy("terms", "counts", "doc_id", "toxic").toArrow()
    )
    entries = (pc.list_flatten(table[name]).to_numpy() for name in ("terms", "counts"))
    vectors = _compute_tfidf_vectors(
        SparseRows(
            counts_to_offsets(pc.list_value_length(table["terms"]).to_numpy()), *entries
        ),
        idf,
    )
    index = BlockMaxIndex(vectors, len(vocabulary))
    ids = table["doc_id"].to_numpy()
    is_toxic = table["toxic"].to_numpy()
    model = ToxicityModel(vocabulary, idf, index, ids, is_toxic, config.neighbours)

    calibration_data = examples.mapInArrow(
        partial(_compute_leave_one_out_votes, model), "vote double, toxic boolean"
    ).toArrow()
    calibration_data = calibration_data.sort_by(
        [("vote", "ascending"), ("toxic", "ascending")]
    )
    return replace(
        model,
        curve=_fit_platt_scaling(
            calibration_data["vote"].to_numpy(), calibration_data["toxic"].to_numpy()
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the ``score`` of the full text and the ``evidence`` for each input row.

    Texts with no vocabulary terms, including null and empty texts, get no evidence and the model's lowest
    score. Identical texts get identical scores. Other columns are ignored, and empty input yields empty output.
    """
    return docs.select("doc_id", model.assess("text").alias("assessed")).select(
        "doc_id", "assessed.*"
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.filter(model.assess("text")["score"] < threshold)


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("toxic").alias("share"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    texts = docs.select("doc_id", F.make_valid_utf8("text").alias("text")).join(
        F.broadcast(stage_df(sampled)[0]), "doc_id"
    )
    deduplicated = texts.groupBy("doc_id", "share").agg(F.max("text").alias("text"))
    return deduplicated.groupBy("text").agg(
        F.min("doc_id").cast("long").alias("doc_id"),
        (F.avg("share") > 0.5).alias("toxic"),
    )


def _select_terms(
    examples: DataFrame, num_toxic: int, num_examples: int, config: TrainingConfig
) -> Vocabulary:
    """Select the terms associated with toxic examples, using a G-test corrected for multiple comparisons."""
    if num_toxic in (0, num_examples):
        return Vocabulary(np.zeros(0, np.int64))
    partial_counts = examples.mapInArrow(
        _count_document_frequencies, "term long, toxic long, total long"
    )
    doc_freqs = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    )
    candidates, counts = stage_df(
        doc_freqs.filter(f"toxic > 1 AND toxic / total > {num_toxic / num_examples}")
    )

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            F.when(count > 0, count * F.log(count / trials)).otherwise(0)
            for count in (successes, trials - successes)
        )

    split_log_likelihood = log_likelihood(F.col("toxic"), F.col("total"))
    split_log_likelihood += log_likelihood(
        num_toxic - F.col("toxic"), num_examples - F.col("total")
    )
    scored = candidates.withColumn(
        "gain",
        split_log_likelihood - log_likelihood(F.lit(num_toxic), F.lit(num_examples)),
    )
    significant = scored.filter(
        f"gain > {math.log(counts['rows'] + 1)} AND toxic >= total * {config.min_toxic_share}"
    )
    top_terms = significant.orderBy(F.desc("gain"), "term").limit(config.max_terms)
    return Vocabulary(top_terms.select("term").toArrow()["term"].to_numpy())


def _compute_idf(docs: DataFrame, vocabulary: Vocabulary) -> np.ndarray:
    """Compute smoothed IDF from per-task document frequencies. An extra term index holds the total document count."""

    def count_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in batches:
            counts += np.bincount(
                vocabulary.count(batch["text"]).terms, minlength=len(counts)
            )
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(counts), "documents": counts[counts > 0]}
        )

    partial_counts = docs.select(F.make_valid_utf8("text").alias("text")).mapInArrow(
        count_documents, "term long, documents long"
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    for term, total in partial_counts.groupBy("term").sum("documents").collect():
        doc_freqs[term] = total
    return 1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1]))


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every word, and of every stem that is shorter than its word."""
    cleaned = pc.replace_substring_regex(
        texts.fill_null(""), r"[^\x00-\x7f\pL\pM\pN]", " "
    )
    words = TokenizedTexts(
        pc.utf8_lower(cleaned).cast(pa.large_binary()).to_pylist(),
        NOT_ASCII_PUNCTUATION,
    )
    text_indices = [words.owners]
    hashes = [words.hashes()]
    for stem_bytes in _STEM_BYTES:
        is_longer = words.lengths > stem_bytes
        text_indices.append(words.owners[is_longer])
        hashes.append(words.hashes(stem_bytes)[is_longer])
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _count_document_frequencies(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and total document frequencies for each small batch of examples."""
    for batch in split_text_batches(batches):
        text_indices, hashes = _extract_terms(batch["text"])
        terms, term_indices = np.unique(hashes, return_inverse=True)
        flat_indices = np.sort(term_indices * len(batch) + text_indices)
        term_indices, text_indices = np.divmod(
            flat_indices[np.diff(flat_indices, prepend=-1) > 0], len(batch)
        )
        toxic_term_indices = term_indices[
            batch["toxic"].to_numpy(zero_copy_only=False)[text_indices]
        ]
        toxic_counts, total_counts = (
            np.bincount(indices, minlength=len(terms))
            for indices in (toxic_term_indices, term_indices)
        )
        yield pa.record_batch(
            {"term": terms, "toxic": toxic_counts, "total": total_counts}
        )


def _count_example_terms(
    vocabulary: Vocabulary, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = vocabulary.count(batch["text"])
        terms, counts = (
            pa.ListArray.from_arrays(rows.bounds.astype(np.int32), x)
            for x in (rows.terms, rows.weights)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "toxic": batch["toxic"],
                "terms": terms,
                "counts": counts,
            }
        )


def _compute_leave_one_out_votes(
    model: ToxicityModel, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes = model.votes(model.nearest(batch["text"], batch["doc_id"].to_numpy()))
        yield pa.record_batch({"vote": votes, "toxic": batch["toxic"]})


def _compute_tfidf_vectors(counts: SparseRows, idf: np.ndarray) -> SparseRows:
    text_indices = counts.owners()
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    return replace(
        counts,
        weights=weights
        / np.sqrt(np.bincount(text_indices, weights**2) + _NORM_SMOOTHING**2)[
            text_indices
        ],
    )


def _fit_platt_scaling(votes: np.ndarray, is_toxic: np.ndarray) -> tuple[float, float]:
    """Fit a logistic regression to Laplace-smoothed labels with Newton's method, and return (intercept, slope)."""
    if not is_toxic.any():
        return -20.0, 0.0
    targets = np.where(
        is_toxic, 1 - 1 / (is_toxic.sum() + 2), 1 / ((~is_toxic).sum() + 2)
    )
    inputs = np.column_stack([np.ones(len(votes)), votes])
    coefficients = np.zeros(2)
    for _ in range(100):
        probabilities = _logistic(inputs @ coefficients)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - probabilities))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), max(float(coefficients[1]), 0.0)


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
