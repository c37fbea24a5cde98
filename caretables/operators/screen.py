"""Bloom filters for pre-filtering rows by key without a shuffle.

The filter has a bounded size, so it can be broadcast regardless of the number of keys. It has no false
negatives but allows false positives, so an exact join or grouping must follow. Adding keys only raises
the false positive rate, which is about 1% at two million keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of rows in a filter. Each holds a slot index and a 64-bit mask.
SLOTS = 1 << 19


def build_key_filter(rows: DataFrame, key: Column | str) -> DataFrame:
    """Build a Bloom filter from the keys in ``rows``. Null is treated as a regular key."""
    return rows.groupBy(_slot(key).alias("_slot")).agg(
        F.bit_or(_bits(key)).alias("_bits")
    )


def with_key_filter_flag(
    rows: DataFrame, bloom_filter: DataFrame, key: Column | str, name: str
) -> DataFrame:
    """Add a boolean column ``name`` indicating whether each row passes a filter from ``build_key_filter``.

    ``key`` must have the same type as the filter's keys. Equal keys always get the same result.
    """
    might_contain = F.col("_bits").bitwiseAND(_bits(key)).eqNullSafe(_bits(key))
    probed = rows.join(F.broadcast(bloom_filter), _slot(key) == F.col("_slot"), "left")
    return probed.withColumn(name, might_contain).drop("_slot", "_bits")


def apply_key_filter(
    rows: DataFrame,
    bloom_filter: DataFrame,
    key: Column | str,
    also: Column | bool = False,
) -> DataFrame:
    """Keep rows that pass a filter from ``build_key_filter`` or satisfy the ``also`` condition."""
    return (
        with_key_filter_flag(rows, bloom_filter, key, "_passes")
        .filter(F.col("_passes") | also)
        .drop("_passes")
    )


def _slot(key: Column | str) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 18), F.lit(SLOTS))


def _bits(key: Column | str) -> Column:
    def build_bit_mask(shift: int) -> Column:
        bit_index = F.shiftright(F.xxhash64(key), shift).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)

    return build_bit_mask(0).bitwiseOR(build_bit_mask(6)).bitwiseOR(build_bit_mask(12))
