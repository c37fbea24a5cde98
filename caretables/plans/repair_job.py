"""Repair a stored SCD Type 2 history so that every id has a contiguous version chain and one current row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caretables.layers.bronze import HASH_COLUMN, KEY_COLUMN
from caretables.operators.newest import keep_latest
from caretables.operators.ordered import SlicedWindow, min_after, sum_before
from caretables.plans.merging import get_partition_days
from caretables.plans.runlog import ERROR, SUCCESS, Event, log_events
from caretables.quality import checks
from caretables.resources import Resource
from caretables.sources.lake import Lake
from caretables.sources.scratch import stage_df

LAYER = "repair"

_SCD_CHAIN_COLUMNS = ("scd_version", "scd_end_date", "scd_is_current")


def repair_version_chain(history: DataFrame) -> DataFrame:
    """Deduplicate by id and start date, recompute the SCD columns in start order, and add ``stored_version`` and ``repaired``.

    Duplicates are resolved by highest version, then hash, then end date. Missing versions are not
    reconstructed, and a valid history is left unchanged.
    """
    order_columns = dict.fromkeys(
        ["scd_version", HASH_COLUMN, "is_open", "scd_end_date", *history.columns]
    )
    flagged_df = history.withColumn("is_open", F.isnull("scd_end_date"))
    deduplicated_df = keep_latest(
        flagged_df, [KEY_COLUMN, "scd_start_date"], list(order_columns)
    )
    windowed_df = SlicedWindow([KEY_COLUMN], ["scd_start_date"]).scan(
        deduplicated_df.withColumn("stored", F.struct(*_SCD_CHAIN_COLUMNS)),
        earlier=sum_before(F.lit(1)),
        end=min_after("scd_start_date"),
    )
    rebuilt_df = windowed_df.withColumns(
        dict(
            zip(
                _SCD_CHAIN_COLUMNS,
                map(F.expr, ("int(earlier + 1)", "end", "end IS NULL")),
            )
        )
    )
    is_repaired = (F.struct(*_SCD_CHAIN_COLUMNS) != F.col("stored")).alias("repaired")
    return rebuilt_df.select(
        *history.columns,
        F.col("stored.scd_version").alias("stored_version"),
        is_repaired,
    )


def run(lake: Lake, resource: Resource) -> DataFrame:
    """Repair and validate the stored history, and return the output of ``repair_version_chain``.

    The originals of dropped or modified rows are first written to the resource's quarantine table, and only
    the daily partitions that contain them are rewritten.
    """
    table = lake.silver(resource)
    quarantine = lake.silver_quarantine(resource)
    stored_df = table.read()
    repaired_df, counts = stage_df(
        repair_version_chain(stored_df), altered=F.col("repaired")
    )
    invalid_df, invalid_counts = stage_df(
        stored_df.exceptAll(
            repaired_df.filter("NOT repaired").select(*stored_df.columns)
        )
    )
    if invalid_counts["rows"]:
        if quarantine.progress.get("history_version") != table.version:
            quarantine.append(invalid_df, {"history_version": table.version})
        days = get_partition_days(invalid_df, table)
        replacement_df = repaired_df.filter(
            F.coalesce(F.col("load_date").isin(days - {None}), F.lit(None in days))
        )
        table.replace_days(
            table.clustered(replacement_df.select(*stored_df.columns)),
            days,
            {"rows": counts["rows"]},
        )

    report = checks.build_report(
        [
            checks.run_checks(
                "SILVER", resource.name, lambda: checks.silver_metrics(table.read())
            )
        ]
    )
    message = f"dropped={invalid_counts['rows'] - counts['altered']} altered={counts['altered']}"
    log_events(
        lake,
        [
            Event(
                resource.name,
                LAYER,
                counts["rows"],
                ERROR if report.failed else SUCCESS,
                message,
            )
        ],
    )
    return repaired_df
