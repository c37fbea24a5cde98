"""Co-occurrence counts for item pairs across baskets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.operators.lookup import join_dimension
from caretables.operators.tiled import repartition_by_pair_count
from caretables.sources.scratch import checkpoint_df

# Target number of items per tile when splitting a basket for pair generation.
_TILE_ITEMS = 256


def find_cooccurring_pairs(basket_items: DataFrame) -> DataFrame:
    """Find item pairs that occur in at least two baskets, given ``basket`` and ``item`` columns.

    Returns ``item_a`` < ``item_b``, the number of baskets containing ``both``, the per-item counts
    (``baskets_a``, ``baskets_b``) and the total number of ``baskets``. Three optimisations keep the
    cost close to the output size:

    * Items that occur in only one basket cannot form a qualifying pair and are filtered out.
    * Every qualifying pair also occurs outside the largest basket, so no pairs are generated for
      that basket. It only adds 1 to the counts of pairs generated from the others.
    * Other large baskets are split into tiles, which separate tasks pre-aggregate before the shuffle.
    """
    deduplicated = checkpoint_df(basket_items.distinct())
    basket_sizes = deduplicated.groupBy("basket").count()
    pairs_excluding_largest = F.sum(F.pow("count", 2)) - F.max(F.pow("count", 2))
    basket_count, largest_basket, expected_pairs = basket_sizes.agg(
        F.count("*"), F.max_by("basket", "count"), pairs_excluding_largest
    ).first()
    in_largest_basket = F.col("basket") == F.lit(largest_basket)
    item_stats = deduplicated.groupBy("item").agg(
        F.count("*").alias("baskets"), F.bool_or(in_largest_basket).alias("widest")
    )
    item_stats = item_stats.filter("baskets > 1")

    tile_counts = basket_sizes.filter("count > 1").select(
        "basket", F.ceil(F.col("count") / _TILE_ITEMS).alias("tiles")
    )
    candidates = join_dimension(
        join_dimension(
            deduplicated.filter(~in_largest_basket), item_stats, ["item"], "left_semi"
        ),
        tile_counts,
        ["basket"],
        "inner",
    )
    pair_counts = (
        generate_tiled_pairs(candidates, expected_pairs or 0)
        .groupBy("item_a", "item_b")
        .count()
    )
    for side in "ab":
        pair_counts = join_dimension(
            pair_counts,
            item_stats.toDF(f"item_{side}", f"baskets_{side}", f"widest_{side}"),
            [f"item_{side}"],
        )
    cooccurrence_count = F.col("count") + (F.col("widest_a") & F.col("widest_b")).cast(
        "int"
    )
    return pair_counts.select(
        "item_a",
        "item_b",
        cooccurrence_count.alias("both"),
        "baskets_a",
        "baskets_b",
        F.lit(basket_count).cast("long").alias("baskets"),
    ).filter(F.col("both") > 1)


def generate_tiled_pairs(basket_items: DataFrame, expected_pairs: float) -> DataFrame:
    """Generate the item pairs within each basket. The ``tiles`` column holds the basket's tile count."""
    tile = F.pmod(F.xxhash64("item"), "tiles").alias("tile")
    items_by_tile = basket_items.groupBy("basket", "tiles", tile).agg(
        F.collect_list("item").alias("items")
    )
    left_tiles = items_by_tile.withColumn(
        "partner", F.explode(F.expr("sequence(0, tiles - 1)"))
    )
    right_tiles = left_tiles.selectExpr(
        "basket", "partner AS tile", "tile AS partner", "items AS others"
    )
    join_keys = ["basket", "tile", "partner"]
    tile_pairs = repartition_by_pair_count(left_tiles, join_keys, expected_pairs).join(
        repartition_by_pair_count(right_tiles, join_keys, expected_pairs), join_keys
    )
    item_pairs = tile_pairs.selectExpr("explode(items) AS item_a", "others").selectExpr(
        "item_a", "explode(others) AS item_b"
    )
    return item_pairs.filter("item_a < item_b")
