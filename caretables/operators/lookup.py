"""Many-to-one joins that stay parallel when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(
    df: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a dimension with one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts the dimension if it is small at runtime, and otherwise
    splits a hot key across tasks. Skew handling requires both join inputs to come directly from a
    shuffle, which is not the case next to an aggregate or window on the same keys. A null-safe join
    has its own shuffle keys, so it always meets this requirement.
    """
    key_aliases = {key: f"_matched_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(dimension.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
