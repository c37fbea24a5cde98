"""SCD Type 2 history: one row per version, valid from its start (inclusive) to its end (exclusive).

Incoming rows carry their effective timestamp in ``scd_start_date``. A key has at most one incoming
row per load, so window partition sizes are bounded by the number of loads applied at once.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caretables.operators.lookup import join_dimension

VERSION_COLUMNS = ("scd_start_date", "scd_end_date", "scd_is_current", "scd_version")

ACTION_NEW = "new"
ACTION_CHANGED = "changed"
ACTION_EXPIRED = "expired"
ACTION_KEPT = "kept"


def is_valid_at(timestamp: datetime | Column) -> Column:
    """Return a predicate matching the versions that are valid at ``timestamp``."""
    end_date = F.col("scd_end_date")
    return (F.col("scd_start_date") <= timestamp) & (
        end_date.isNull() | (end_date > timestamp)
    )


def number_versions(
    changes: DataFrame, key: str, order_by: Sequence[str], after: Column | int = 0
) -> DataFrame:
    """Convert each key's changes into consecutive versions numbered from ``after`` + 1; the last is current.

    ``order_by`` must sort a key's changes by start date without ties.
    """
    window = Window.partitionBy(key).orderBy(*order_by)
    end_date = F.lead("scd_start_date").over(window)
    return changes.withColumns(
        {
            "scd_end_date": end_date,
            "scd_is_current": end_date.isNull(),
            "scd_version": F.row_number().over(window) + after,
        }
    )


def build_single_versions(changes: DataFrame) -> DataFrame:
    """Build the ``number_versions`` result without a shuffle, for keys that have exactly one change."""
    end_date = F.lit(None).cast(changes.schema["scd_start_date"].dataType)
    return changes.withColumns(
        {
            "scd_end_date": end_date,
            "scd_is_current": F.lit(True),
            "scd_version": F.lit(1),
        }
    )


def build_next_versions(
    history: DataFrame,
    incoming: DataFrame,
    key: str,
    hash_column: str,
    order_by: Sequence[str],
    reactivate: bool = False,
    columns: Sequence[str] | None = None,
    **history_aggregates: Column,
) -> DataFrame:
    """Build the versions to append to a history, each with an ``action`` of new or changed.

    A key's first incoming row creates a version if the key is new or any of its current rows has a
    different hash; later rows do so if they differ from the preceding row. An existing key with no
    current row is permanently closed and is skipped, unless ``reactivate`` is set, in which case the
    incoming row is compared with its latest version. Only a few narrow history columns are read. If
    ``history`` is already pruned to those, pass the full list of version columns in ``columns``.

    ``history_aggregates`` are computed over each key's existing rows. They are added as columns that
    are populated for the key's first appended version and null for all others.
    """
    current_hash_sql = f"IF(scd_is_current, `{hash_column}`, NULL)"
    fallback_hash_sql = (
        f"max_by(`{hash_column}`, scd_version)" if reactivate else "NULL"
    )
    history_summary = history.groupBy(key).agg(
        F.expr("max(scd_version) AS _top"),
        F.expr(f"coalesce(min({current_hash_sql}), {fallback_hash_sql}) AS _low"),
        F.expr(f"coalesce(max({current_hash_sql}), {fallback_hash_sql}) AS _high"),
        *[aggregate.alias(name) for name, aggregate in history_aggregates.items()],
    )
    previous_hash = F.lag(hash_column).over(Window.partitionBy(key).orderBy(*order_by))
    has_changed_sql = f"coalesce(`{hash_column}` <> _previous, `{hash_column}` <> _low OR `{hash_column}` <> _high, true)"
    joined = incoming.join(history_summary, key, "left").withColumn(
        "_previous", previous_hash
    )
    changes = joined.filter(f"(_top IS NULL OR _low IS NOT NULL) AND {has_changed_sql}")
    return number_versions(
        changes, key, order_by, after=F.expr("coalesce(_top, 0)")
    ).selectExpr(
        *[f"`{name}`" for name in columns or history.columns],
        f"IF(_top IS NULL AND scd_version = 1, '{ACTION_NEW}', '{ACTION_CHANGED}') AS action",
        *[
            f"IF(scd_version = _top + 1, {name}, NULL) AS {name}"
            for name in history_aggregates
        ],
    )


def expire(history: DataFrame, successors: DataFrame, key: str) -> DataFrame:
    """Close each key's current rows at its single successor's start date. Adds an ``action`` of expired or kept."""
    should_expire_sql = "scd_is_current AND _closed_at IS NOT NULL"
    end_dates = successors.selectExpr(f"`{key}`", "scd_start_date AS _closed_at")
    updated_history = join_dimension(history, end_dates, [key]).withColumns(
        {
            "scd_end_date": F.expr(
                f"IF({should_expire_sql}, _closed_at, scd_end_date)"
            ),
            "scd_is_current": F.expr("scd_is_current AND _closed_at IS NULL"),
            "action": F.expr(
                f"IF({should_expire_sql}, '{ACTION_EXPIRED}', '{ACTION_KEPT}')"
            ),
        }
    )
    return updated_history.drop("_closed_at")
