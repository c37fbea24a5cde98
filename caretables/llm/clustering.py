"""Cluster similar texts without enumerating all pairs in an LSH bucket.

1. Sketch every text and collapse texts with identical shingle sets into a single *node*.
2. Group nodes by their *hub*, the minimum node ID across their MinHash buckets. Large hubs are
   hash-partitioned into bounded-size *tiles* twice, with independent salts. Each tile is clustered locally,
   and the overlap between the two partitionings connects the tiles of a large group with linear work.
3. For buckets that still span several clusters, compare the odd sketches of nodes outside the largest
   cluster against all other nodes, in bounded-size blocks (*squares*). Only nodes with a candidate
   match have their texts shuffled to an additional tile.

Every pair that shares a bucket is therefore already connected, pruned by its sketches, or compared exactly.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretables.llm.batches import (
    counts_to_offsets,
    split_text_batches,
    to_list_array,
    to_matrix,
    rebatch_by_group,
)
from caretables.llm.frames import (
    broadcast_if_small,
    materialize_for_join,
    get_shuffle_partitions,
    with_min_member_of_shared_keys,
)
from caretables.llm.minhash import ShingleSets, MinHashSimilarity
from caretables.operators.graph import connected_components
from caretables.operators.lookup import join_dimension
from caretables.sources.scratch import stage_df

# Target nodes per tile. Tiles that would exceed SHINGLES_PER_TILE get fewer nodes, down to MIN_NODES_PER_TILE.
TILE_NODES = 512
SHINGLES_PER_TILE = 1 << 19
MIN_NODES_PER_TILE = 8

# Number of nodes along each side of a sketch comparison block.
SQUARE_SIDE = 1024

# Small tiles are batched together until they reach this many bytes.
_TILE_BATCH_BYTES = 1 << 17


def cluster_texts(texts_df: DataFrame, similarity: MinHashSimilarity) -> DataFrame:
    """Return ``key``, shingle set ``size`` and ``cluster`` for each row of ``texts_df`` (``key``, binary ``text``).

    Rows share a cluster ID if they are transitively connected by similar texts. A text with no words
    forms a singleton cluster. Rows with the same key must have the same text. ``texts_df`` is read twice.
    """
    key_type = texts_df.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, size long, digest binary, bands array<long>, sketch array<long>"
    sketched = texts_df.select("key", "text").mapInArrow(
        partial(_compute_sketches, similarity), schema
    )
    sketches, _ = stage_df(sketched.withColumn("item", F.monotonically_increasing_id()))

    digest_groups = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(F.min("item").alias("first"), F.count("*").alias("n"))
    )
    representatives = materialize_for_join(digest_groups.filter("n > 1").drop("n"))
    with_node_ids = sketches.join(representatives, "digest", "left").withColumn(
        "node", F.coalesce("first", "item")
    )

    nodes, _ = stage_df(
        with_node_ids.filter("size > 0 AND node = item").select("node", "size", "bands")
    )
    bucket_entries = nodes.select("node", "size", F.explode("bands").alias("bucket"))
    bucket_members, counts = stage_df(
        with_min_member_of_shared_keys(bucket_entries, "bucket", "node")
    )
    if not counts["rows"]:
        return with_node_ids.select("key", "size", F.col("node").alias("cluster"))
    clusters = _cluster_candidates(
        _fetch_candidates(_assign_tiles(bucket_members), sketches, texts_df),
        bucket_members,
        similarity,
    )
    labelled = with_node_ids.join(materialize_for_join(clusters), "node", "left")
    return stage_df(
        labelled.select("key", "size", F.coalesce("cluster", "node").alias("cluster"))
    )[0]


def _compute_sketches(
    similarity: MinHashSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        shingle_sets = ShingleSets(batch["text"].to_pylist(), similarity.shingle_words)
        signatures = similarity.minima(shingle_sets)
        yield pa.record_batch(
            {
                "key": batch["key"],
                "size": shingle_sets.sizes,
                "digest": shingle_sets.digests(),
                "bands": to_list_array(similarity.bands(signatures)),
                "sketch": to_list_array(similarity.odd_sketches(signatures)),
            }
        )


def _assign_tiles(bucket_members: DataFrame) -> DataFrame:
    """Assign each node a ``home`` and a ``second`` tile, which are the same unless its hub needs several tiles."""
    nodes = bucket_members.groupBy("node", "size").agg(F.min("first").alias("hub"))
    tile_fraction = F.greatest(
        F.least(F.col("size") / SHINGLES_PER_TILE, F.lit(1 / MIN_NODES_PER_TILE)),
        F.lit(1 / TILE_NODES),
    )
    hubs = nodes.groupBy("hub").agg(F.ceil(F.sum(tile_fraction)).alias("tiles"))
    tile_columns = [
        F.xxhash64("hub", _assign_node_partition(F.col("tiles"), name)).alias(name)
        for name in ("home", "second")
    ]
    return join_dimension(nodes, hubs, ["hub"], "inner").select("node", *tile_columns)


def _fetch_candidates(
    tile_assignments: DataFrame, sketches: DataFrame, texts_df: DataFrame
) -> DataFrame:
    """Stage the candidate nodes with their sketches and texts. Later steps need no other texts."""
    candidates, counts = stage_df(
        tile_assignments.join(
            sketches.withColumnRenamed("item", "node").drop("digest"), "node"
        )
    )
    candidate_texts = texts_df.select("key", "text").join(
        broadcast_if_small(candidates.select("key"), counts["rows"]), "key", "left_semi"
    )
    return stage_df(
        candidates.join(candidate_texts.dropDuplicates(["key"]), "key").drop("key")
    )[0]


def _cluster_candidates(
    candidates: DataFrame, bucket_members: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Return the ``cluster`` of every ``node`` that shares a bucket with another node."""
    singletons = candidates.withColumn("cluster", F.col("node"))
    tile_members = singletons.withColumn(
        "tile", F.explode(F.array_distinct(F.array("home", "second")))
    )
    merges = _compute_cluster_merges(tile_members, similarity)
    clusters, counts = stage_df(
        _relabel(singletons.select("node", "home", "cluster"), merges)
    )
    clusters = broadcast_if_small(clusters, counts["rows"])

    clustered_members = bucket_members.select("bucket", "node").join(clusters, "node")
    unresolved_buckets, counts = stage_df(_find_unresolved_buckets(clustered_members))
    if not counts["rows"]:
        return clusters.drop("home")
    unresolved_members = clustered_members.join(
        broadcast_if_small(unresolved_buckets, counts["rows"]), "bucket"
    )
    extra_tiles = _plan_cross_tile_comparisons(
        unresolved_members.join(candidates.select("node", "size", "sketch"), "node"),
        similarity,
    )
    return _relabel(
        clusters.drop("home"),
        _compute_cluster_merges(extra_tiles.join(candidates, "node"), similarity),
    )


def _find_unresolved_buckets(clustered_members: DataFrame) -> DataFrame:
    """Return buckets spanning multiple clusters and home tiles, with the dimensions of their comparison block grid."""
    cluster_stats = clustered_members.groupBy("bucket", "cluster").agg(
        F.count("*").alias("n"), F.min("home").alias("low"), F.max("home").alias("high")
    )
    buckets = cluster_stats.groupBy("bucket").agg(
        F.max(F.struct("n", "cluster"))["cluster"].alias("largest"),
        F.ceil((F.sum("n") - F.max("n")) / SQUARE_SIDE).alias("rows"),
        F.ceil(F.sum("n") / SQUARE_SIDE).alias("columns"),
        (F.min("low") < F.max("high")).alias("scattered"),
    )
    return buckets.filter("rows > 0 AND scattered").drop("scattered")


def _plan_cross_tile_comparisons(
    unresolved_members: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Assign nodes to additional tiles, one for each pair of home tiles with a candidate match between them."""
    row = _assign_node_partition(F.col("rows"), "row")
    column = _assign_node_partition(F.col("columns"), "column")

    def assign_block(row: Column, column: Column, is_probe: bool) -> Column:
        return F.struct(
            F.xxhash64("bucket", row, column).alias("square"),
            F.lit(is_probe).alias("outsider"),
        )

    column_blocks = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1),
        lambda i: assign_block(i, column, False),
    )
    row_blocks = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1), lambda i: assign_block(row, i, True)
    )
    assignments = F.when(F.col("cluster") == F.col("largest"), column_blocks).otherwise(
        F.concat(column_blocks, row_blocks)
    )
    blocks = _repartition_and_sort(
        unresolved_members.select(
            "node", "cluster", "home", "size", "sketch", F.inline(assignments)
        ),
        "square",
    )
    matches = blocks.mapInArrow(
        partial(_screen, similarity),
        "node long, cluster long, home long, others array<long>",
    )
    other_tiles = F.explode(F.array_distinct(F.flatten(F.collect_set("others")))).alias(
        "other"
    )
    tile = F.xxhash64(F.least("home", "other"), F.greatest("home", "other"))
    return (
        matches.groupBy("node", "cluster", "home")
        .agg(other_tiles)
        .select("node", "cluster", tile.alias("tile"))
    )


def _screen(
    similarity: MinHashSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each node in a comparison block, yield the home tiles of its candidate matches in other clusters."""
    for block in rebatch_by_group(batches, "square"):
        clusters, home_tiles, sizes = (
            block[name].to_numpy() for name in ("cluster", "home", "size")
        )
        is_probe = block["outsider"].to_numpy(zero_copy_only=False)
        left = np.flatnonzero(is_probe)
        right = np.flatnonzero(~is_probe)
        needs_comparison = (clusters[left, None] != clusters[right]) & (
            home_tiles[left, None] != home_tiles[right]
        )
        rows, columns = np.nonzero(
            needs_comparison
            & similarity.plausible(sizes, to_matrix(block["sketch"]), left, right)
        )
        if len(rows):
            distinct_tiles, tile_indices = np.unique(home_tiles, return_inverse=True)
            has_match = np.zeros((len(block), len(distinct_tiles)), bool)
            has_match[left[rows], tile_indices[right[columns]]] = has_match[
                right[columns], tile_indices[left[rows]]
            ] = True
            node_indices = np.flatnonzero(has_match.any(axis=1))
            offsets = counts_to_offsets(has_match[node_indices].sum(axis=1)).astype(
                np.int32
            )
            other_tiles = pa.ListArray.from_arrays(
                offsets, distinct_tiles[np.nonzero(has_match)[1]]
            )
            yield block.select(["node", "cluster", "home"]).take(
                node_indices
            ).append_column("others", other_tiles)


def _compute_cluster_merges(
    tile_members: DataFrame, similarity: MinHashSimilarity
) -> DataFrame:
    """Connect nodes within each ``tile``, then across tiles, and return the ``merged`` label of each changed cluster.

    Most clusters receive a single label, so only labels that share a cluster go through the
    ``connected_components`` iterations.
    """
    tiles = _repartition_and_sort(
        tile_members.select("tile", "cluster", "bands", "sketch", "text"), "tile"
    )
    tile_labels, _ = stage_df(
        tiles.mapInArrow(
            partial(_connect_tile_clusters, similarity), "cluster long, label long"
        )
    )
    min_labels, _ = stage_df(
        tile_labels.groupBy("cluster").agg(F.min("label").alias("node"))
    )
    edges = tile_labels.join(min_labels, "cluster").select(
        "node", F.col("label").alias("neighbour")
    )
    joined = min_labels.join(
        materialize_for_join(connected_components(edges)), "node", "left"
    )
    return joined.select("cluster", F.coalesce("component", "node").alias("merged"))


def _connect_tile_clusters(
    similarity: MinHashSimilarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the shared ``label`` of clusters that are connected within a tile."""
    for tile in rebatch_by_group(batches, "tile", _TILE_BATCH_BYTES):
        shingle_sets = ShingleSets(tile["text"].to_pylist(), similarity.shingle_words)
        clusters = tile["cluster"].to_numpy()
        labels = similarity.connect(
            shingle_sets, to_matrix(tile["bands"]), to_matrix(tile["sketch"]), clusters
        )
        first_indices = np.unique(clusters, return_index=True)[1]
        merged_indices = first_indices[
            np.isin(labels[first_indices], labels[labels != clusters])
        ]
        yield pa.record_batch(
            {"cluster": clusters[merged_indices], "label": labels[merged_indices]}
        )


def _relabel(nodes: DataFrame, merges: DataFrame) -> DataFrame:
    return (
        join_dimension(nodes, merges, ["cluster"])
        .withColumn("cluster", F.coalesce("merged", "cluster"))
        .drop("merged")
    )


def _assign_node_partition(parts: Column, salt: str) -> Column:
    """Assign a node to one of ``parts`` partitions using a salted hash."""
    return F.pmod(F.xxhash64("node", F.lit(salt)), parts)


def _repartition_and_sort(rows: DataFrame, column: str) -> DataFrame:
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), column
    ).sortWithinPartitions(column)
