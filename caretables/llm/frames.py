"""DataFrame helpers for computing decisions on narrow rows and joining them back to the documents."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caretables.sources.scratch import stage_df

# Space, tab, line feed, vertical tab, form feed and carriage return, for use inside a regex character class.
WHITESPACE = r"\x20\x09-\x0D"

# Broadcast limit for rows with a few fixed-width columns: tens of megabytes as a hash table.
BROADCAST_ROWS = 500_000

# Skew detection: a key is hot if it is among the most frequent in a sample and meets the minimum count there.
_MAX_HOT_KEYS = 100_000
_HOT_KEY_MIN_OCCURRENCES = 3
_HOT_KEY_SAMPLE_FRACTION = 0.01


def build_row_key(docs: DataFrame, *columns: str) -> Column:
    """Build a key from ``doc_id`` and content hashes that distinguishes documents even with null or duplicate IDs.

    Struct equality treats null fields as equal, so an equi-join on this key drops no rows.
    """
    hashes = [
        F.xxhash64(docs[name]).alias(f"{name}_hash") for name in ("text", *columns)
    ]
    return F.struct(docs["doc_id"].alias("doc_id"), *hashes)


def encode_utf8(text: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as an empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def broadcast_if_small(rows: DataFrame, count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its row ``count`` is at most ``BROADCAST_ROWS``."""
    return F.broadcast(rows) if count <= BROADCAST_ROWS else rows


def materialize_for_join(rows: DataFrame) -> DataFrame:
    """Stage and count a narrow DataFrame, then apply ``broadcast_if_small``."""
    staged, counts = stage_df(rows)
    return broadcast_if_small(staged, counts["rows"])


def with_min_member_of_shared_keys(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Return rows whose ``key`` has multiple distinct members, adding the minimum member as ``first``.

    Rows with hot keys are aggregated map-side and never shuffled; all others are shuffled once. Sampling
    only selects the path each key takes and does not affect the result. ``rows`` should be materialized.
    """
    sampled_counts = (
        rows.select(key).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    hot_keys = (
        sampled_counts.filter(F.col("count") >= _HOT_KEY_MIN_OCCURRENCES)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    aggregates = {"first": F.min(member), "last": F.max(member)}
    hot_groups = rows.join(F.broadcast(hot_keys), key, "left_semi").groupBy(key)
    hot_key_stats, _ = stage_df(
        hot_groups.agg(*[agg.alias(name) for name, agg in aggregates.items()])
    )

    window_columns = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggregates.items()
    }
    non_hot_rows = rows.join(F.broadcast(hot_key_stats), key, "left_anti").withColumns(
        window_columns
    )
    return (
        non_hot_rows.unionByName(rows.join(F.broadcast(hot_key_stats), key))
        .filter("first < last")
        .drop("last")
    )


def apply_dedup_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Return the documents marked ``kept`` in ``decisions``, which has one row per ``key`` with its count in ``rows``.

    Rows with the same ID and text are deduplicated to a single row.
    """
    duplicate_keys, counts = stage_df(
        decisions.filter("NOT kept OR rows > 1").select("key", "kept"),
        repeated=F.col("kept"),
    )
    unique_docs = docs.join(
        broadcast_if_small(duplicate_keys, counts["rows"]),
        build_row_key(docs) == duplicate_keys["key"],
        "left_anti",
    )
    if not counts["repeated"]:
        return unique_docs
    keyed_docs = docs.select(
        build_row_key(docs).alias("key"), F.struct("*").alias("row")
    )
    duplicate_docs = keyed_docs.join(
        broadcast_if_small(duplicate_keys.filter("kept"), counts["repeated"]),
        "key",
        "left_semi",
    )
    return unique_docs.union(
        duplicate_docs.groupBy("key")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_column``, then drop that column."""
    filtered = rows.filter(F.col(count_column) > 0)
    return filtered.withColumn(
        count_column, F.explode(F.sequence(F.lit(1), count_column))
    ).drop(count_column)


def get_shuffle_partitions(spark: SparkSession, at_least: int = 1) -> int:
    """Return an explicit ``repartition`` count, so that AQE does not coalesce small but compute-heavy partitions."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), at_least)


def create_integer_table(
    spark: SparkSession, rows: Iterable[Sequence[int]], column_names: Sequence[str]
) -> DataFrame:
    """Create a DataFrame of up to a few thousand integer rows from one plan literal, avoiding Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows), separators=(",", ":"))), "array<array<bigint>>"
    )
    exploded = spark.range(0, 1, 1, 1).select(F.explode(parsed).alias("row"))
    return exploded.select(
        *[F.col("row")[index].alias(name) for index, name in enumerate(column_names)]
    )
