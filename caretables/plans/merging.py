"""Merge batches into stored tables, shuffling only narrow target columns unless the batch is large.

A merge first compares the batch with a few narrow columns of the target to detect changes. Each change is a
row to add, with ``stored_days`` listing the date partitions that contain the rows it supersedes (null if there
are none). The superseded rows are logically deleted and the new rows appended in a single commit.
Very small or frequently amended partitions are rewritten instead.
"""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from caretables.operators.history import (
    ACTION_KEPT,
    ACTION_NEW,
    expire,
    build_next_versions,
    number_versions,
    build_single_versions,
)
from caretables.operators.lookup import join_dimension
from caretables.operators.screen import (
    build_key_filter,
    apply_key_filter,
    with_key_filter_flag,
)
from caretables.operators.stack import union_by_name
from caretables.operators.upsert import INSERTED, update, upsert
from caretables.sources.scratch import stage_df
from caretables.sources.table import PLACE, Day, Table

# Maximum measured size, in bytes, at which a merge's changed keys are broadcast.
BROADCAST_BYTES = 64 * 2**20

# Size of a broadcast row, excluding its key string.
_ROW_OVERHEAD_BYTES = 64


@dataclass(frozen=True)
class HistoryMergeStats:
    """Row counts for one history merge: first versions added, later versions added and the resulting total."""

    new: int
    changed: int
    total_rows: int

    def __str__(self) -> str:
        return f"new={self.new} changed={self.changed} total_rows={self.total_rows}"


def merge_rows(
    table: Table, source_df: DataFrame, key: str, fingerprint: str
) -> DataFrame:
    """Upsert into a date-partitioned table, creating it if needed. Return the stored rows with their merge action."""
    if table.exists:
        target_df = table.read()
        fingerprints_df = target_df.select(
            key, F.col(fingerprint).alias("_stored"), table.day_column
        )
        matched_df = join_dimension(
            fingerprints_df, source_df.select(key, fingerprint), [key], "inner"
        )
        days = get_partition_days(
            matched_df.filter(~F.col("_stored").eqNullSafe(F.col(fingerprint))), table
        )
        merged_df = upsert(table.read(days), source_df, key, fingerprint, target_df)
    else:
        days = set()
        merged_df = source_df.withColumn("action", F.lit(INSERTED))
    table.replace_days(table.clustered(_with_action_metadata(merged_df)), days)
    written_df, untouched_df = _split_by_last_write(table)
    return written_df.unionByName(update(untouched_df, source_df, key, fingerprint))


def merge_versions(
    table: Table,
    source_df: DataFrame,
    key: str,
    fingerprint: str,
    order_by: Sequence[str] = ("scd_start_date",),
    progress: dict | None = None,
    revive: bool = False,
    screen: bool = False,
) -> HistoryMergeStats:
    """Expire changed rows in a date-partitioned SCD Type 2 table and insert their new versions in one commit.

    ``screen`` enables key prefiltering, which avoids shuffling new keys that occur only once and target rows
    whose keys are not in the batch. ``source_df`` is then read several times and should be materialized. The
    history is scanned once for its keys, and the narrow matching rows are reused for comparison and logical deletion.
    """
    if not table.exists:
        count_observation = Observation()
        if screen:
            duplicates_df, unique_df = _split_by_key_filter(
                source_df, _build_duplicate_key_filter(source_df, key), key
            )
            versions_df = union_by_name(
                [
                    number_versions(duplicates_df, key, order_by),
                    build_single_versions(unique_df),
                ]
            )
        else:
            versions_df = number_versions(source_df, key, order_by)
        versions_df = table.clustered(
            versions_df,
            get_partition_days(source_df, table) if table.day_column else None,
        )
        draft = table.draft(
            versions_df.observe(
                count_observation, F.expr("count_if(scd_version = 1) AS new")
            )
        )
        table.commit(draft, progress={**(progress or {}), "rows": draft.rows})
        return HistoryMergeStats(
            count_observation.get["new"],
            draft.rows - count_observation.get["new"],
            draft.rows,
        )

    current_days = F.expr(f"collect_set(IF(scd_is_current, {table.day_column}, NULL))")
    history_df = table.read()
    locations_df = None
    stats_observation = Observation()
    columns = history_df.columns
    if screen:
        narrow_df = table.read_placed().select(
            key, fingerprint, table.day_column, "scd_is_current", "scd_version", *PLACE
        )
        locations_df, _ = stage_df(
            apply_key_filter(narrow_df, build_key_filter(source_df, key), key)
        )
        duplicate_filter = _build_duplicate_key_filter(
            source_df.select(key).union(locations_df.select(key)), key
        )
        history_df, (source_df, unique_df) = apply_key_filter(
            locations_df, duplicate_filter, key
        ), _split_by_key_filter(source_df, duplicate_filter, key)
    versions_df = build_next_versions(
        history_df,
        source_df,
        key,
        fingerprint,
        order_by,
        revive,
        columns,
        stored_days=current_days,
    )
    changes_df, counts = stage_df(
        versions_df.observe(stats_observation, *change_stats_exprs(key, table)),
        new=F.col("action") == ACTION_NEW,
    )
    change_stats = stats_observation.get
    if screen:
        insert_count, insert_days = unique_df.select(
            F.count("*"), F.collect_set(_partition_day_string(table))
        ).first()
        if insert_count:
            changes_df = union_by_name(
                [
                    changes_df,
                    build_single_versions(unique_df).select(
                        *columns, F.lit(ACTION_NEW).alias("action")
                    ),
                ]
            )
            counts = {name: count + insert_count for name, count in counts.items()}
            change_stats["new_days"] += insert_days
    total_rows = counts["rows"] + count_history_rows(table)
    progress = {**(progress or {}), "rows": total_rows}
    apply_changes(
        table,
        changes_df,
        key,
        partial(expire, key=key),
        ["scd_start_date"],
        progress,
        change_stats,
        locations_df,
    )
    return HistoryMergeStats(counts["new"], counts["rows"] - counts["new"], total_rows)


def count_history_rows(table: Table) -> int:
    """Return a history table's row count. The table is scanned only if another writer produced it."""
    return table.progress["rows"] if "rows" in table.progress else table.read().count()


def read_history_with_actions(table: Table) -> DataFrame:
    """Read all rows with their merge action after running ``merge_versions`` on an existing table."""
    return union_by_name(_split_by_last_write(table)).fillna(ACTION_KEPT, ["action"])


def replace_keys(
    table: Table,
    changes_df: DataFrame,
    key: str,
    progress: dict | None = None,
    reach: Mapping | None = None,
) -> None:
    """Upsert the changes, replacing all existing rows with a matching key."""
    apply_changes(table, changes_df, key, None, progress=progress, reach=reach)


def apply_changes(
    table: Table,
    changes_df: DataFrame,
    key: str,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame] | None,
    extra_cols: Sequence[str] = (),
    progress: dict | None = None,
    reach: Mapping | None = None,
    locations_df: DataFrame | None = None,
) -> None:
    """Insert the changes and update the superseded rows in ``stored_days``, or delete them if ``update_fn`` is None.

    ``update_fn`` receives existing rows, plus the key and fixed-width ``extra_cols`` of the changes that
    supersede any; it must leave rows with other keys unchanged. Those columns are broadcast if their measured
    size is small enough. Otherwise the existing rows in the affected partitions are shuffled for the join.

    ``reach`` holds precomputed ``change_stats_exprs`` metrics, if any. For ``locations_df``, see ``update_by_key``.
    """
    output_df = changes_df.drop("stored_days")
    if not table.exists:
        table.overwrite(
            table.clustered(
                output_df,
                get_partition_days(output_df, table) if table.day_column else None,
            ),
            progress,
        )
        return
    old_days, new_days, key_bytes = _reach(changes_df, key, table, reach)
    updates_df = changes_df.filter("stored_days IS NOT NULL").select(key, *extra_cols)
    updates_df = F.broadcast(updates_df) if key_bytes <= BROADCAST_BYTES else updates_df
    output_df = table.clustered(output_df, new_days)
    if table.is_worth_amending(old_days):
        update_by_key(
            table,
            old_days,
            updates_df,
            key,
            update_fn,
            [output_df],
            progress,
            locations_df,
        )
        return
    if key_bytes:
        target_df = table.read(old_days)
        rewritten_df = (
            update_fn(target_df, updates_df)
            if update_fn
            else join_dimension(target_df, updates_df, [key], "left_anti")
        )
        output_df = union_by_name(
            [
                (
                    rewritten_df
                    if key_bytes <= BROADCAST_BYTES
                    else table.clustered(rewritten_df)
                ),
                output_df,
            ]
        )
    table.replace_days(_with_action_metadata(output_df), old_days, progress)


def update_by_key(
    table: Table,
    days: Collection[Day],
    updates_df: DataFrame,
    key: str,
    update_fn: Callable[[DataFrame, DataFrame], DataFrame] | None,
    added: Sequence[DataFrame] = (),
    progress: dict | None = None,
    locations_df: DataFrame | None = None,
) -> None:
    """Amend a table: apply ``update_fn`` to the rows in ``days`` matching ``updates_df``, or delete them if it is None.

    ``locations_df`` has the key, day and ``PLACE`` columns for at least those rows, avoiding a scan to locate them.
    """

    def filter_superseded(df: DataFrame) -> DataFrame:
        return join_dimension(df, updates_df.select(key), [key], "left_semi")

    updated_dfs = (
        [table.clustered(update_fn(filter_superseded(table.read(days)), updates_df))]
        if update_fn
        else []
    )
    candidates_df = (
        table.read_placed(days)
        if locations_df is None
        else locations_df.filter(_is_in_partitions(table, days))
    )
    table.amend(
        _with_action_metadata(union_by_name([*updated_dfs, *added])),
        filter_superseded(candidates_df),
        days,
        progress,
    )


def change_stats_exprs(
    key: str, table: Table, is_change: Column | bool = True
) -> list[Column]:
    """Return the aggregates ``apply_changes`` uses for planning. Observe them while writing changes to save a scan."""
    stored_days, new_day = (
        F.when(F.lit(is_change), value)
        for value in (F.col("stored_days"), _partition_day_string(table))
    )
    return [
        F.flatten(F.collect_set(stored_days)).cast("array<string>").alias("old_days"),
        F.collect_set(new_day).alias("new_days"),
        F.sum(
            F.when(F.isnotnull(stored_days), F.octet_length(key) + _ROW_OVERHEAD_BYTES)
        ).alias("key_bytes"),
    ]


def broadcast_if_small(rows: DataFrame, key: str) -> DataFrame:
    """Add a broadcast hint if the measured size is at most ``BROADCAST_BYTES``.

    ``rows`` should be materialized and contain only the key and fixed-width columns.
    """
    size_bytes = rows.select(
        F.sum(F.coalesce(F.octet_length(key), F.lit(0)) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return F.broadcast(rows) if (size_bytes or 0) <= BROADCAST_BYTES else rows


def get_partition_days(rows: DataFrame, table: Table) -> set[Day]:
    """Return the distinct values of the table's partition column in ``rows``."""
    return {day for (day,) in rows.select(table.day_column).distinct().collect()}


def _build_duplicate_key_filter(rows: DataFrame, key: str) -> DataFrame:
    """Build and stage a key filter for keys that occur more than once."""
    return stage_df(
        build_key_filter(
            rows.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1"), key
        )
    )[0]


def _split_by_key_filter(
    rows: DataFrame, key_filter: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split the rows into those that pass the key filter and those that do not."""
    flagged_df = with_key_filter_flag(rows, key_filter, key, "_passes")
    return flagged_df.filter("_passes").drop("_passes"), flagged_df.filter(
        "NOT _passes"
    ).drop("_passes")


def _reach(
    changes_df: DataFrame, key: str, table: Table, stats: Mapping | None
) -> tuple[set[Day], set[str], int]:
    """Return the partitions to rewrite, the partitions receiving rows and the byte size of the superseding keys.

    Collected day lists omit nulls, so the null-date partition is rewritten whenever any row is superseded.
    """
    stats = stats or changes_df.select(*change_stats_exprs(key, table)).first().asDict()
    old_days = map(date.fromisoformat, stats["old_days"])
    key_bytes = stats["key_bytes"] or 0
    return {*old_days, None} if key_bytes else set(), set(stats["new_days"]), key_bytes


def _partition_day_string(table: Table) -> Column:
    """Cast the partition date to a string. Observed dates go through the JVM calendar, which lacks some early dates."""
    return F.expr(f"CAST({table.day_column or 'NULL'} AS STRING)")


def _is_in_partitions(table: Table, days: Collection[Day]) -> Column:
    return F.coalesce(
        _partition_day_string(table).isin([str(day) for day in days]),
        F.lit(None in days),
    )


def _with_action_metadata(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("action", "_action")


def _split_by_last_write(table: Table) -> tuple[DataFrame, DataFrame]:
    """Return the rows from the latest write with their recorded action, and the rows it left untouched."""
    written_df = table.read(
        versions=[table.version], notes=["_action"]
    ).withColumnRenamed("_action", "action")
    return written_df, table.read(versions=range(table.version))
