"""Near-duplicate detection: MinHash LSH candidate generation, odd sketch filtering and exact Jaccard verification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.llm.clustering import cluster_texts
from caretables.llm.frames import apply_dedup_decisions, build_row_key, encode_utf8
from caretables.llm.minhash import MinHashSimilarity
from caretables.operators.lookup import join_dimension


def find_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of similar pairs.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in the
    component, nulls last), and ``kept`` (whether the row is that document).

    Texts are compared in full, without truncation. A text that is null or has no words has no shingles
    and matches nothing. Duplicate rows get the same result. Other columns are ignored. Empty input
    produces empty output.
    """
    return _compute_dedup_decisions(docs, similarity).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashSimilarity = MinHashSimilarity()
) -> DataFrame:
    """Keep one row per ``find_near_duplicates`` group, preserving all columns."""
    return apply_dedup_decisions(
        docs,
        _compute_dedup_decisions(docs, similarity)
        .groupBy("key", "kept")
        .agg(F.count("*").alias("rows")),
    )


def _compute_dedup_decisions(
    docs: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    clustered = cluster_texts(
        docs.select(build_row_key(docs).alias("key"), encode_utf8().alias("text")),
        similarity,
    )
    representatives = clustered.groupBy("cluster").agg(
        F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"].alias("keeper")
    )
    return join_dimension(clustered, representatives, ["cluster"], "inner").selectExpr(
        "key",
        "size AS n_shingles",
        "keeper.doc_id AS component_id",
        "key = keeper AS kept",
    )
