"""Many-to-many joins that distribute output pairs across tasks even if a key is hot on both sides.

Adaptive query execution (AQE) sizes tasks by input bytes, so a single task can get a few thousand rows
that produce millions of pairs. These joins count the pairs first and set the partition count accordingly.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.sources.scratch import stage_df

# Target number of rows from each side of the join in one tile of a key.
TILE_ROWS = 256

PAIRS_PER_TASK = 4_000_000


def tiled_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys``. Both inputs are read more than once, so they should be cached or materialised.

    Hot keys are salted on both sides to form a grid of tiles: each left record is replicated across one
    grid row, and each right record across one grid column.
    """
    key_counts = left.groupBy(*keys).agg(F.count("*").alias("_lines"))
    key_counts = key_counts.join(
        right.groupBy(*keys).agg(F.count("*").alias("_columns")), list(keys)
    )
    pair_count = F.col("_lines").cast("double") * F.col("_columns")
    total_pairs, max_pairs_per_key = key_counts.agg(
        F.sum(pair_count), F.max(pair_count)
    ).first()
    if not total_pairs or total_pairs <= TILE_ROWS**2:
        return left.join(right, list(keys))
    if max_pairs_per_key > TILE_ROWS**2:
        tile_counts = {
            name: F.ceil(F.col(name) / TILE_ROWS) for name in ("_lines", "_columns")
        }
        grid_sizes, _ = stage_df(
            key_counts.filter(pair_count > TILE_ROWS**2).withColumns(tile_counts)
        )
        left = _assign_tiles(left, grid_sizes, keys, "_lines", "_columns")
        right = _assign_tiles(right, grid_sizes, keys, "_columns", "_lines")
        keys = [*keys, "_lines", "_columns"]
    return (
        repartition_by_pair_count(left, keys, total_pairs)
        .join(repartition_by_pair_count(right, keys, total_pairs), list(keys))
        .drop("_lines", "_columns")
    )


def repartition_by_pair_count(
    rows: DataFrame, keys: Sequence[str], expected_pairs: float
) -> DataFrame:
    """Repartition by ``keys`` for ``expected_pairs`` output pairs. The explicit count prevents AQE coalescing."""
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = max(
        math.ceil(expected_pairs / PAIRS_PER_TASK),
        min(shuffle_partitions, math.ceil(expected_pairs / TILE_ROWS**2)),
        1,
    )
    return rows.repartition(num_partitions, *keys)


def _assign_tiles(
    rows: DataFrame,
    grid_sizes: DataFrame,
    keys: Sequence[str],
    salt_column: str,
    replica_column: str,
) -> DataFrame:
    with_grid_size = rows.join(grid_sizes, list(keys), "left").fillna(
        1, [salt_column, replica_column]
    )
    salted = with_grid_size.withColumn(
        salt_column, F.pmod(F.xxhash64(*rows.columns), salt_column)
    )
    return salted.withColumn(
        replica_column, F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1))
    )
