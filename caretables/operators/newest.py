"""Deduplication that keeps the last row per key in sort order. Nulls sort first, so non-nulls take precedence.

All variants reduce each input partition before the shuffle, so a heavily duplicated key shuffles one
row per partition rather than its whole group.
"""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.functions.names import quote_identifiers

# Maximum number of days pivoted into a single row per key for the shuffle.
MAX_PIVOT_DAYS = 32


def keep_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key. Columns unused downstream are pruned before the shuffle."""
    row_number_sql = f"row_number() OVER (PARTITION BY {quote_identifiers(keys)} ORDER BY {quote_identifiers(order_by, ' DESC')}) AS _place"
    return df.selectExpr("*", row_number_sql).filter("_place = 1").drop("_place")


def keep_latest_with_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], count_column: str
) -> DataFrame:
    """Return the latest row per key, with the key's row count in ``count_column``."""
    value_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    latest = df.groupBy(*keys).agg(
        F.expr(f"max(struct({quote_identifiers(value_columns)})) AS _row"),
        F.count("*").alias(count_column),
    )
    return latest.selectExpr(
        *[
            f"_row.`{name}`" if name in value_columns else f"`{name}`"
            for name in [*df.columns, count_column]
        ]
    )


def keep_latest_per_day(
    df: DataFrame,
    key: str,
    day_column: str,
    days: Collection[date | str],
    order_by: Sequence[str],
    count_column: str,
) -> DataFrame:
    """Deduplicate per key and day, as in ``keep_latest_with_count``. Every row must belong to one of ``days``.

    For up to ``MAX_PIVOT_DAYS`` days, rows are grouped by key alone, so joins and windows on it reuse the shuffle.
    """
    if not 1 < len(days) <= MAX_PIVOT_DAYS:
        return keep_latest_with_count(
            df, [key] if len(days) == 1 else [key, day_column], order_by, count_column
        )
    value_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name != key
    ]
    day_filters = [f"FILTER (WHERE _day = DATE '{day}')" for day in sorted(days)]
    daily_aggregates_sql = ", ".join(
        f"struct(max(_row) {day_filter} AS _row, count(*) {day_filter} AS `{count_column}`)"
        for day_filter in day_filters
    )
    packed = df.selectExpr(
        f"`{key}`",
        f"`{day_column}` AS _day",
        f"struct({quote_identifiers(value_columns)}) AS _row",
    )
    grouped = packed.groupBy(key).agg(F.expr(f"array({daily_aggregates_sql}) AS _days"))
    latest = grouped.selectExpr(f"`{key}`", "inline_outer(_days)").filter(
        F.col(count_column) > 0
    )
    return latest.selectExpr(
        *[
            f"_row.`{name}`" if name in value_columns else f"`{name}`"
            for name in [*df.columns, count_column]
        ]
    )
