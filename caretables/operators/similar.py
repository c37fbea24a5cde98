"""An exact edit-distance self-join that avoids all-pairs comparison within a block."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretables.operators.lookup import join_dimension
from caretables.operators.tiled import tiled_join
from caretables.sources.scratch import checkpoint_df

# Longer strings have too many deletion variants, so they use segment signatures instead.
_MAX_LENGTH_FOR_DELETIONS = 64


def find_similar_pairs(
    df: DataFrame,
    id_column: str,
    blocking_keys: Sequence[str],
    text_column: str,
    max_edits: int,
) -> DataFrame:
    """Find all row pairs in the same block whose strings are within Levenshtein distance ``max_edits``.

    Returns the blocking keys, ``id_a`` < ``id_b`` and ``distance``. Only distinct strings that share a
    signature are compared; the original rows are joined back only for matching pairs.
    """
    records = checkpoint_df(
        df.select(id_column, F.struct(*blocking_keys), text_column).toDF(
            "id", "block", "text"
        )
    )
    text_counts = records.groupBy("block", "text").count()
    exact_matches = text_counts.filter("count > 1").selectExpr(
        "block", "text", "text AS partner", "0 AS distance"
    )
    matches = _find_similar_text_pairs(text_counts, max_edits).unionByName(
        exact_matches
    )

    left_records = checkpoint_df(records.join(matches, ["block", "text"]))
    right_records = records.toDF("other", "block", "partner")
    pairs = tiled_join(left_records, right_records, ["block", "partner"]).filter(
        "distance > 0 OR id < other"
    )
    return pairs.selectExpr(
        "block.*", "least(id, other) AS id_a", "greatest(id, other) AS id_b", "distance"
    )


def _find_similar_text_pairs(distinct_texts: DataFrame, max_edits: int) -> DataFrame:
    """Find the unique pairs of different strings in each block that are at most ``max_edits`` apart."""
    multi_text_blocks = (
        distinct_texts.groupBy("block").count().filter("count > 1").select("block")
    )
    signature = F.explode(_signatures(F.col("text"), max_edits)).alias("signature")
    text_signatures = checkpoint_df(
        join_dimension(
            distinct_texts, multi_text_blocks, ["block"], "left_semi"
        ).select("block", "text", signature)
    )
    candidates = tiled_join(
        text_signatures,
        text_signatures.withColumnRenamed("text", "partner"),
        ["block", "signature"],
    )
    distinct_pairs = candidates.filter("text < partner").drop("signature").distinct()
    return distinct_pairs.withColumn(
        "distance", F.levenshtein("text", "partner", max_edits)
    ).filter("distance >= 0")


def _signatures(text: Column, max_edits: int) -> Column:
    """Generate hashes such that any two strings at most ``max_edits`` apart share at least one."""
    length = F.length(text)
    empty_array = F.array().cast("array<bigint>")
    deletion_hashes = F.when(
        length <= _MAX_LENGTH_FOR_DELETIONS, _deletion_signatures(text, max_edits)
    ).otherwise(empty_array)
    segment_hashes = F.when(
        length > _MAX_LENGTH_FOR_DELETIONS - max_edits,
        _segment_signatures(text, max_edits),
    ).otherwise(empty_array)
    return F.concat(deletion_hashes, segment_hashes)


def _deletion_signatures(text: Column, max_edits: int) -> Column:
    """Hash all variants with up to ``max_edits`` characters deleted. Similar strings share at least one variant."""

    def generate_deletions(variant: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(variant) + 1),
            lambda position: F.overlay(variant, F.lit(""), position, 1),
        )

    variants = F.array(text)
    for _ in range(max_edits):
        variants = F.array_distinct(
            F.flatten(F.transform(variants, generate_deletions))
        )
    return F.transform(variants, lambda variant: F.xxhash64(variant))


def _segment_signatures(text: Column, max_edits: int) -> Column:
    """Hash the segments that a string could share with a similar string.

    If the shorter string is split into ``max_edits`` + 1 segments, at least one appears unchanged in
    the other, shifted by at most ``max_edits`` positions.
    """

    def hash_segments(shorter_length: Column) -> Column:
        segment_length = F.floor(shorter_length / (max_edits + 1)).cast("int")

        def hash_segment_shifts(segment_index: Column) -> Column:
            start_positions = F.sequence(
                F.greatest(segment_index * segment_length + 1 - max_edits, F.lit(1)),
                segment_index * segment_length + 1 + max_edits,
            )
            return F.transform(
                start_positions,
                lambda position: F.xxhash64(
                    shorter_length, segment_index, text.substr(position, segment_length)
                ),
            )

        return F.flatten(
            F.transform(F.sequence(F.lit(0), F.lit(max_edits)), hash_segment_shifts)
        )

    return F.array_distinct(
        F.flatten(
            F.transform(
                F.sequence(F.length(text) - max_edits, F.length(text)), hash_segments
            )
        )
    )
