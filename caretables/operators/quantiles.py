"""Exact percentiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretables.operators.ordered import SlicedWindow, sum_after, sum_before


def exact_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
    *aggregates: Column
) -> DataFrame:
    """Compute nearest-rank percentiles per key: the smallest value whose cumulative share reaches each percentage.

    ``histogram`` has one row per key and distinct value, with its frequency in ``count``. Any additional
    ``aggregates`` over it are computed in the same aggregation.
    """
    ranked = SlicedWindow(keys, [value_column]).scan(
        histogram, _below=sum_before("count"), _above=sum_after("count")
    )
    cumulative_count = F.col("_below") + F.col("count")
    total_count = cumulative_count + F.col("_above")
    percentile_columns = [
        F.min(
            F.when(cumulative_count * 100 >= total_count * percent, F.col(value_column))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return ranked.groupBy(*keys).agg(*percentile_columns, *aggregates)
