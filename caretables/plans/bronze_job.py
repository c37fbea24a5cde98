"""Bronze job: incrementally merge raw date partitions that were added or replaced since the last load.

A load has two steps. Each commits its output together with a checkpoint, so it is safe to interrupt at any point:

1. Parse the pending partitions and deduplicate them to one row per id and day. Append these rows to the
   journal with that day's merge action, including the payload only for changed rows.
2. Merge the last change for each id into the bronze table and update the index.

A multi-day backlog therefore needs one pass and one rewrite, and produces the same table as one run
per day. The index has one narrow row per id. It tracks the id's latest extraction, which the table
cannot (rows with unchanged content are not updated), so a load scans neither the journal nor older raw partitions.

The exception is when replacing a partition removes an id's latest record. That id falls back to its
latest record in the other partitions, or keeps its existing row if there is none.
"""

from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from caretables.layers import bronze
from caretables.operators.newest import keep_latest_per_day
from caretables.operators.screen import build_key_filter, apply_key_filter
from caretables.operators.stack import union_by_name, union_with_label
from caretables.operators.upsert import INSERTED, UPDATED
from caretables.plans.merging import change_stats_exprs, replace_keys
from caretables.plans.raw_job import with_load_day
from caretables.plans.runlog import (
    SKIPPED,
    Event,
    LayerResult,
    log_events,
    run_layer,
    run_concurrently,
)
from caretables.resources import RESOURCES, Resource
from caretables.session import shuffles_sized_for
from caretables.sources.lake import Lake
from caretables.sources.scratch import cached, stage_df
from caretables.sources.table import PLACE, Day, Table, WriteConflictError

LAYER = "bronze"

_QUARANTINE_COLUMNS = (
    "raw_json",
    "bundle_id",
    "page_number",
    "extraction_timestamp",
    "api_url_or_params",
    "load_date",
)

_COUNT_EXPRS = (
    "sum(copies) AS records",
    f"count_if(action = '{INSERTED}') AS inserted",
    f"count_if(action = '{UPDATED}') AS updated",
)


def run(
    lake: Lake, end_date: date = date.max, resources: Sequence[Resource] = RESOURCES
) -> LayerResult:
    """Load each resource's raw partitions up to and including ``end_date``, as if each new day had its own run.

    Logs one event per day with the cumulative count of accepted records, including duplicates.
    """
    return run_layer(
        lake,
        LAYER,
        {
            resource.name: partial(_load, lake, resource, end_date)
            for resource in resources
        },
    )


def run_all_landed(
    lake: Lake, run_day: date, resources: Sequence[Resource] = RESOURCES
) -> LayerResult:
    """Merge all new or replaced partitions, regardless of date, in a single run on ``run_day``."""
    return run_layer(
        lake,
        LAYER,
        {res.name: partial(_load, lake, res, date.max, run_day) for res in resources},
    )


def get_loaded_days(journal: Table, after_load: int = 0) -> set[date]:
    """Return the dates of loaded raw partitions, optionally only those read by loads after ``after_load``."""
    checkpoints = journal.progress.get("raw_days", {})
    return {
        date.fromisoformat(day)
        for day, checkpoint in checkpoints.items()
        if checkpoint["load"] > after_load
    }


def get_last_run_day(table: Table) -> date:
    """Return the date of the latest run that wrote to a journal or history table."""
    return date.fromisoformat(table.progress.get("run_day", "1970-01-01"))


def get_changed_days(journal: Table, after_load: int) -> set[date]:
    """Return the dates of bronze partitions that may have received rows from loads after ``after_load``."""
    revisited = journal.progress.get("revisited_days", {})
    fallback_days = {
        date.fromisoformat(day)
        for day, load_number in revisited.items()
        if load_number > after_load
    }
    return get_loaded_days(journal, after_load) | fallback_days


def read_journal_entries(journal: Table, first_load: int, last_load: int) -> DataFrame:
    """Read the journal entries for a range of loads, even if a later write moved them to other files."""
    recent_df = journal.read(versions=range(first_load, journal.version + 1))
    return recent_df.filter(F.col("load_number").between(first_load, last_load))


def filter_by_ids(rows: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows matching a materialized set of ids. Few other rows are shuffled, regardless of the id count."""
    keys_df = ids_df.select(bronze.KEY_COLUMN)
    return apply_key_filter(
        rows, build_key_filter(keys_df, bronze.KEY_COLUMN), bronze.KEY_COLUMN
    ).join(keys_df, bronze.KEY_COLUMN, "left_semi")


def in_sync_progress_marker(table: Table) -> dict:
    """Return the progress marker for a bronze write that is consistent with the journal and index."""
    return {"known_version": table.version + 1}


def build_load_report(
    lake: Lake, resources: Sequence[Resource] = RESOURCES
) -> DataFrame:
    """Return merge statistics per resource and load date.

    ``source_records`` is the cumulative count of accepted records; a reloaded day is counted once.
    """
    journal_df = union_with_label(
        {resource: lake.bronze_journal(resource).read() for resource in resources},
        "resource",
    )
    cumulative_window = Window.partitionBy("resource").orderBy("load_date")
    total_rows = F.sum("inserted").over(cumulative_window)
    return _aggregate_daily_counts(journal_df, "resource").select(
        "resource",
        "load_date",
        F.sum("records").over(cumulative_window).alias("source_records"),
        "inserted",
        "updated",
        (total_rows - F.col("inserted") - F.col("updated")).alias("unchanged"),
        total_rows.alias("total_rows"),
    )


def quarantine(
    lake: Lake,
    raw_dfs: Mapping[Resource, DataFrame],
    days: Collection[Day] | None = None,
) -> int:
    """Quarantine invalid raw rows with their rejection reason, overwriting the partitions for the same days."""
    rejected_df = bronze.validate_raw_records(
        union_with_label(raw_dfs, "resource")
    ).filter("reason IS NOT NULL")
    table = lake.quarantine()
    output_df = with_load_day(
        rejected_df.select("resource", "reason", *_QUARANTINE_COLUMNS)
    )
    return table.replace_days(table.clustered(output_df), days)


def _load(
    lake: Lake, resource: Resource, end_date: date, run_day: date | None = None
) -> Event:
    raw = lake.raw(resource)
    journal = lake.bronze_journal(resource)
    table = lake.bronze(resource)
    if not raw.exists:
        return Event(resource.name, LAYER, None, SKIPPED, "no raw folder")
    if table.version != table.progress.get(
        "known_version", table.progress.get("journal", 0)
    ):
        raise WriteConflictError(
            f"{table.path} has rows that its journal does not know; import them as raw records"
        )
    index = lake.bronze_index(resource)
    _apply_journal(lake, resource, journal, index)
    pending = _get_pending_days(raw, journal, end_date)
    if journal.exists and not pending:
        return Event(
            resource.name, LAYER, journal.progress["records"], message="nothing new"
        )

    # A late-arriving partition takes effect with the next run; it is not backdated.
    last_run_day = get_last_run_day(journal)
    run_days = (
        [run_day]
        if run_day
        else sorted(day for day in pending if day > last_run_day) or [last_run_day]
    )
    with shuffles_sized_for(lake.spark, sum(part.size for part in raw.parts(pending))):
        message, change_stats, affected_df = _append_to_journal(
            lake, resource, journal, index, pending, run_days
        )
        _apply_journal(lake, resource, journal, index, change_stats, affected_df)
    if len(run_days) == 1:
        return Event(resource.name, LAYER, journal.progress["records"], message=message)
    *earlier_events, last_event = _build_daily_events(journal, resource, run_days)
    log_events(lake, earlier_events)
    return last_event


def _apply_journal(
    lake: Lake,
    resource: Resource,
    journal: Table,
    index: Table,
    reach: Mapping | None = None,
    affected_df: DataFrame | None = None,
) -> None:
    """Apply any outstanding journal loads to the bronze table and to the index.

    If only the load just appended is outstanding, ``reach`` and ``affected_df`` are the change statistics
    and affected index rows returned by ``_append_to_journal``.
    """
    table = lake.bronze(resource)

    def merge_into_bronze(entries_df: DataFrame, load_number: int) -> None:
        changes_df = entries_df.filter("is_last_change").selectExpr(
            *bronze.columns(resource), "stored_days"
        )
        replace_keys(
            table,
            changes_df,
            bronze.KEY_COLUMN,
            {"journal": load_number} | in_sync_progress_marker(table),
            reach,
        )

    def update_index(entries_df: DataFrame, load_number: int) -> None:
        batch_days = get_loaded_days(journal, load_number - 1) - get_loaded_days(
            journal, load_number
        )
        if index.is_worth_amending():
            stale_df = (
                _get_affected_index_rows(index, entries_df, batch_days)
                if affected_df is None
                else affected_df
            )
            existing_df = _invalidate_reloaded_records(
                stale_df.drop(*PLACE), batch_days
            )
            index.amend(
                _build_index_rows(entries_df, existing_df),
                stale_df,
                progress={"journal": load_number},
            )
        else:
            existing_df = (
                _invalidate_reloaded_records(index.read(), batch_days)
                if index.exists
                else None
            )
            index.overwrite(
                _build_index_rows(entries_df, existing_df), {"journal": load_number}
            )

    def replay_journal(target: Table) -> None:
        for load in range(target.progress.get("journal", 0) + 1, journal.version + 1):
            (merge_into_bronze if target is table else update_index)(
                read_journal_entries(journal, load, load), load
            )

    run_concurrently(
        lake,
        replay_journal,
        [t for t in (table, index) if t.progress.get("journal", 0) < journal.version],
    )


def _get_affected_index_rows(
    index: Table, batch_df: DataFrame, batch_days: Collection[date]
) -> DataFrame:
    """Return the index rows a batch may change, with their locations. They are staged if an amendment will reuse them."""
    is_reloaded = F.col("newest.load_date").isin(*batch_days)
    df = apply_key_filter(
        index.read_placed(),
        build_key_filter(batch_df, bronze.KEY_COLUMN),
        bronze.KEY_COLUMN,
        also=is_reloaded,
    )
    return stage_df(df)[0] if index.is_worth_amending() else df


def _build_index_rows(
    entries_df: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Merge one load's journal entries with the existing index rows, if any."""
    updates_df = entries_df.groupBy(bronze.KEY_COLUMN).agg(
        F.max(bronze.build_recency_key()).alias("newest"),
        F.max(F.when(F.col("is_last_change"), F.col(bronze.HASH_COLUMN))).alias(
            "stored_hash"
        ),
        F.max(F.when(F.col("is_last_change"), F.col("load_date"))).alias("stored_day"),
    )
    if existing_df is None:
        return updates_df
    joined_df = updates_df.alias("now").join(
        existing_df.alias("before"), bronze.KEY_COLUMN, "full"
    )
    stored_exprs = [
        f"coalesce(now.{name}, before.{name}) AS {name}"
        for name in ("stored_hash", "stored_day")
    ]
    return joined_df.selectExpr(
        bronze.KEY_COLUMN,
        "greatest(now.newest, before.newest) AS newest",
        *stored_exprs,
    )


def _invalidate_reloaded_records(
    index_df: DataFrame, batch_days: Collection[date]
) -> DataFrame:
    """Set ``newest`` to null where it refers to an earlier version of a reloaded partition."""
    return index_df.withColumn(
        "newest", F.when(~F.col("newest.load_date").isin(*batch_days), F.col("newest"))
    )


def _get_pending_days(raw: Table, journal: Table, end_date: date) -> dict[date, int]:
    """Return the date and version of each raw partition whose current version is not yet in the journal."""
    loaded = {
        day: checkpoint["raw_version"]
        for day, checkpoint in journal.progress.get("raw_days", {}).items()
    }
    eligible = {
        day: version
        for day, version in raw.day_versions().items()
        if day is not None and day <= end_date
    }
    return {
        day: version
        for day, version in eligible.items()
        if loaded.get(day.isoformat()) != version
    }


def _append_to_journal(
    lake: Lake,
    resource: Resource,
    journal: Table,
    index: Table,
    pending: Mapping[date, int],
    run_days: Sequence[date],
) -> tuple[str, Mapping, DataFrame | None]:
    """Append the pending partitions to the journal and return a summary message.

    Also returns the ``change_stats_exprs`` metrics and the affected index rows (``None`` if the full index was joined).
    """
    records_df = bronze.flatten(lake.raw(resource).read(pending), resource)
    batch_df, fallback_days = (
        keep_latest_per_day(
            records_df,
            bronze.KEY_COLUMN,
            "load_date",
            pending,
            bronze.DEDUP_ORDER,
            "copies",
        ),
        set(),
    )
    index_df = index.read() if index.exists else None
    affected_df = None
    observation = Observation()
    load_number = journal.version + 1
    stats_exprs = change_stats_exprs(
        bronze.KEY_COLUMN, lake.bronze(resource), F.col("is_last_change")
    )
    with ExitStack() as stack:
        if not get_loaded_days(journal).isdisjoint(pending):
            batch_df, _ = stage_df(batch_df)
            affected_df = _get_affected_index_rows(index, batch_df, pending)
            batch_df, fallback_days = _with_fallback_records(
                batch_df, lake, resource, pending
            )
        elif not index.is_tiny() and index.size > sum(
            part.size for part in lake.raw(resource).parts(pending)
        ):
            # Cache the parsed batch so its ids can prefilter the larger index before the shuffle.
            affected_df = _get_affected_index_rows(
                index, stack.enter_context(cached(records_df)), pending
            )

        run_day = F.least(
            F.greatest("load_date", F.lit(run_days[0])), F.lit(run_days[-1])
        )
        dated_df = batch_df.withColumns(
            {"run_day": run_day, "load_number": F.lit(load_number)}
        )
        entries_df = _build_journal_entries(
            dated_df,
            index_df if affected_df is None else affected_df.drop(*PLACE),
            pending,
            resource,
        )
        draft = journal.draft(
            entries_df.observe(observation, *map(F.expr, _COUNT_EXPRS), *stats_exprs)
        )
    metrics = observation.get
    checkpoints = {
        day.isoformat(): {"raw_version": version, "load": load_number}
        for day, version in pending.items()
    }
    progress = {
        "raw_days": journal.progress.get("raw_days", {}) | checkpoints,
        "revisited_days": journal.progress.get("revisited_days", {})
        | {day.isoformat(): load_number for day in fallback_days},
        "run_day": max(run_days[-1], get_last_run_day(journal)).isoformat(),
        "records": _count_records_excluding_days(journal, pending)
        + (metrics["records"] or 0),
    }
    journal.commit(draft, progress=progress)
    return (
        _format_event_message(run_days[-1], metrics) if pending else "nothing new",
        metrics,
        affected_df,
    )


def _with_fallback_records(
    batch_df: DataFrame, lake: Lake, resource: Resource, batch_days: Collection[date]
) -> tuple[DataFrame, set[date]]:
    """Add the latest record from other partitions for ids that lost their latest one. Also return the days scanned."""
    latest_df = batch_df.groupBy(bronze.KEY_COLUMN).agg(
        F.max(bronze.build_recency_key()).alias("offered")
    )
    affected_df = (
        lake.bronze_index(resource)
        .read()
        .filter(F.col("newest.load_date").isin(*batch_days))
    )
    regressed_df = affected_df.join(latest_df, bronze.KEY_COLUMN, "left").filter(
        "offered IS NULL OR offered < newest"
    )
    ids_df, counts = stage_df(regressed_df.select(bronze.KEY_COLUMN))
    if not counts["rows"]:
        return batch_df, set()
    entries_df = filter_by_ids(lake.bronze_journal(resource).read(), ids_df)
    fallback_days = {
        day for (day,) in entries_df.select("load_date").distinct().collect()
    } - set(batch_days)
    fallback_df = filter_by_ids(
        bronze.flatten(lake.raw(resource).read(fallback_days), resource), ids_df
    )
    return (
        union_by_name([batch_df, bronze.get_latest_records(fallback_df)]),
        fallback_days,
    )


def _build_journal_entries(
    batch_df: DataFrame,
    index_df: DataFrame | None,
    batch_days: Collection[date],
    resource: Resource,
) -> DataFrame:
    if index_df is not None:
        existing_df = _invalidate_reloaded_records(index_df, batch_days)
    else:
        existing_df = _build_index_rows(
            batch_df.withColumn("is_last_change", F.lit(False)).limit(0), None
        )
    actions_df = bronze.with_merge_actions(
        batch_df.join(existing_df, bronze.KEY_COLUMN, "left"), resumed=True
    )
    payload_cols = {
        name: F.expr(f"IF({bronze.IS_CHANGE}, {name}, NULL)")
        for name in (*resource.field_names, "raw_json")
    }
    last_change = F.max(
        F.when(F.expr(bronze.IS_CHANGE), bronze.build_recency_key())
    ).over(Window.partitionBy(bronze.KEY_COLUMN))
    metadata_cols = {
        "stored_days": F.expr("IF(stored_day IS NULL, NULL, array(stored_day))"),
        "is_last_change": bronze.build_recency_key() == last_change,
    }
    return actions_df.withColumns(payload_cols | metadata_cols).drop(
        "newest", "stored_hash", "stored_day"
    )


def _build_daily_events(
    journal: Table, resource: Resource, run_days: Sequence[date]
) -> list[Event]:
    """Build one event per run day covered by the latest load, reading only that load's entries."""
    counts_df = (
        read_journal_entries(journal, journal.version, journal.version)
        .groupBy("run_day")
        .agg(*map(F.expr, _COUNT_EXPRS))
    )
    counts = {row.run_day: row for row in counts_df.collect()}

    def build_event(day: date) -> Event:
        total = journal.progress["records"] - sum(
            row.records or 0 for row in counts.values() if row.run_day > day
        )
        return Event(
            resource.name,
            LAYER,
            total,
            message=_format_event_message(day, counts.get(day, Counter())),
        )

    return [build_event(day) for day in run_days]


def _format_event_message(day: date, counts: Mapping[str, int]) -> str:
    return f"day={day} inserted={counts['inserted']} updated={counts['updated']}"


def _count_records_excluding_days(journal: Table, days: Collection[date]) -> int:
    """Count the accepted records outside ``days``. The journal is scanned only if a day is being reloaded."""
    if get_loaded_days(journal).isdisjoint(days):
        return journal.progress.get("records", 0)
    counts_df = _aggregate_daily_counts(
        journal.read().filter(~F.col("load_date").isin(*days))
    )
    return counts_df.agg(F.sum("records")).first()[0] or 0


def _aggregate_daily_counts(entries_df: DataFrame, *group_cols: str) -> DataFrame:
    per_load_df = entries_df.groupBy(*group_cols, "load_date", "load_number").agg(
        *map(F.expr, _COUNT_EXPRS)
    )
    return per_load_df.groupBy(*group_cols, "load_date").agg(
        F.max_by("records", F.when(F.isnotnull("records"), F.col("load_number"))).alias(
            "records"
        ),
        F.sum("inserted").alias("inserted"),
        F.sum("updated").alias("updated"),
    )
