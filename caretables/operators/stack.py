"""Helpers for unioning DataFrames by column name."""

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Label = TypeVar("Label")


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(dfs: Mapping[Label, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames with ``union_by_name``, prepending each one's mapping key as a string column."""
    return union_by_name(
        df.select(F.lit(str(label)).alias(label_column), "*")
        for label, df in dfs.items()
    )


def map_and_union(
    dfs: Mapping[Label, DataFrame],
    label_column: str,
    transform: Callable[[DataFrame, Label], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each DataFrame and its label, then combine the results with ``union_with_label``."""
    return union_with_label(
        {label: transform(df, label) for label, df in dfs.items()}, label_column
    )
