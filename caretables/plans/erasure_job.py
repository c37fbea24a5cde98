"""Erasure job: delete patients who requested erasure, along with their facts and history, from every layer.

A row is deleted if its own record belongs to such a patient, as are all rows of a fact whose current
version does. Those facts are looked up in silver, so silver is erased last and an interrupted job can
simply be rerun. Landed pages and streaming tables are not rewritten; a warning is logged for them.
"""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from caretables.functions.documents import with_json_fields
from caretables.functions.text import extract_reference_id
from caretables.layers import silver
from caretables.layers.bronze import KEY_COLUMN
from caretables.layers.gold import GOLD_TABLES
from caretables.plans import bronze_job, gold_job
from caretables.plans.merging import broadcast_if_small
from caretables.plans.runlog import WARNING, Event, log_events, run_concurrently
from caretables.resources import PATIENT, PATIENT_LINK, RESOURCES, Resource
from caretables.sources.files import Folder
from caretables.sources.lake import Lake
from caretables.sources.scratch import stage_df
from caretables.sources.table import Day, Draft, Table

LAYER = "erasure"

_COUNT_EXPRS = {
    "rows": "count(*)",
    "erased": "count_if(is_erased)",
    "unreadable": "count_if(NOT is_object)",
}


@dataclass(frozen=True)
class ErasureResult:
    """Erasure counts for one table. ``unreadable`` counts unparseable raw rows, which match no patient."""

    layer: str
    subject: str
    rows_before: int
    rows_removed: int
    unreadable: int = 0

    @property
    def rows_after(self) -> int:
        """The number of rows remaining after erasure."""
        return self.rows_before - self.rows_removed

    def as_event(self) -> Event:
        """Return a log event with the counts. Erased content is never logged."""
        message = f"layer={self.layer} rows_after={self.rows_after} unreadable={self.unreadable}"
        return Event(self.subject, LAYER, self.rows_removed, message=message)


def get_patients_to_erase(notices_df: DataFrame) -> DataFrame:
    """Return the ``fhir_id`` of every patient with a notice whose reason is ``erasure``."""
    return notices_df.filter(
        (F.col("resource_type") == PATIENT.name) & (F.col("reason") == "erasure")
    ).select(KEY_COLUMN)


def run(lake: Lake, patients: DataFrame, as_of: date) -> list[ErasureResult]:
    """Erase the patients with the given ``fhir_id`` values and republish gold, computing ages at ``as_of``.

    Older copies of the tables still contain the erased rows. Copies written through this ``lake``
    instance are deleted. For all others a warning is logged, and the ``unused`` command lists them.
    """
    ids_df, _ = stage_df(
        patients.select(F.col(KEY_COLUMN).alias("erased_patient")).dropna().distinct()
    )
    gold_counts = {
        table.name: lake.gold(table.name).read().count() for table in GOLD_TABLES
    }
    erasers = run_concurrently(
        lake,
        partial(_Eraser, lake, broadcast_if_small(ids_df, "erased_patient")),
        RESOURCES,
    )
    for eraser in erasers:
        eraser.erase(lake.quarantine())
    results = [
        result
        for group in run_concurrently(lake, _Eraser.erase_layers, erasers)
        for result in group
    ]
    for event in gold_job.run(lake, as_of).require_success().events:
        rows_before = gold_counts[event.resource]
        results.append(
            ErasureResult(
                gold_job.LAYER,
                event.resource,
                rows_before,
                rows_before - event.records_count,
            )
        )

    events = [result.as_event() for result in results]
    if remaining_count := sum(
        len(table.remove_own_unused_folders()) for table in lake.stored_tables()
    ):
        events.append(
            Event(
                "unused folders",
                LAYER,
                remaining_count,
                WARNING,
                "may hold erased rows and must be deleted",
            )
        )
    for name in sorted(
        {"pages", "live"}.intersection(Folder(lake.spark, lake.root).names(""))
    ):
        events.append(
            Event(
                name, LAYER, None, WARNING, "not rewritten, and may hold erased records"
            )
        )
    log_events(lake, events)
    return results


class _Eraser:
    """Deletes the erased patients' rows for one resource from the lake's tables."""

    def __init__(self, lake: Lake, patients: DataFrame, resource: Resource):
        self._lake = lake
        self._patients = patients
        self._resource = resource
        self._is_theirs = _patient_id_expr(resource) == F.col("erased_patient")
        matched_df = silver.get_current_versions(lake.silver(resource).read()).join(
            patients, self._is_theirs, "left_semi"
        )
        id_days_df = matched_df.groupBy(F.col(KEY_COLUMN).alias("erased_id")).agg(
            F.max("load_date").alias("day")
        )
        observation = Observation()
        ids_df, _ = stage_df(
            id_days_df.observe(
                observation, F.expr("collect_set(string(day)) AS days")
            ).drop("day")
        )
        self._ids = broadcast_if_small(ids_df, "erased_id")
        self._current_days = set(map(date.fromisoformat, observation.get["days"]))

    def erase_layers(self) -> list[ErasureResult]:
        """Erase rows from the resource's raw, bronze and silver tables and their auxiliary tables."""
        lake = self._lake
        resource = self._resource
        days = self._current_days
        # A current version has rows in its date partition in each layer, and in the unpartitioned journal and index.
        for get_table in (lake.bronze_journal, lake.bronze_index):
            self.erase(get_table(resource), expected=[None] if days else [])
        for get_table in (lake.closures, lake.silver_quarantine):
            self.erase(get_table(resource))
        bronze = lake.bronze(resource)
        return [
            ErasureResult(
                "raw", resource.name, *self.erase(lake.raw(resource), expected=days)
            ),
            ErasureResult(
                "bronze",
                resource.name,
                *self.erase(
                    bronze, bronze_job.in_sync_progress_marker(bronze), expected=days
                ),
            ),
            ErasureResult(
                "silver",
                resource.name,
                *self.erase(lake.silver(resource), expected=days),
            ),
        ]

    def erase(
        self, table: Table, progress: dict | None = None, expected: Collection[Day] = ()
    ) -> tuple[int, int, int]:
        """Rewrite the partitions containing rows to erase. Return the total, erased and unreadable row counts.

        Partitions ``expected`` to contain such rows are read only once, for the rewrite. The rest are scanned first.
        """
        if not table.exists:
            return 0, 0, 0
        # Logically deleted rows are not checked but remain in their data files, so rewrite those files too.
        amended_days = {part.day for part in table.parts() if part.amendments}
        days = amended_days | {part.day for part in table.parts(expected)}
        counts_by_day = self._search(table, table.day_versions().keys() - days)
        days |= {day for day, counts in counts_by_day.items() if counts["erased"]}
        all_counts, changed_days = [
            counts for day, counts in counts_by_day.items() if day not in days
        ], set()
        if days:
            draft, metrics = self._draft_remaining(table, days)
            all_counts.append(metrics)
            changed_days = amended_days | {
                day for day in days if str(day or "") in metrics["erased_days"]
            }
        total, erased, unreadable = (
            sum(counts[name] for counts in all_counts) for name in _COUNT_EXPRS
        )
        if changed_days:
            count_progress = (
                {"rows": total - erased} if "rows" in table.progress else {}
            )
            pruned_draft = replace(
                draft, parts=[part for part in draft.parts if part.day in changed_days]
            )
            table.commit(
                pruned_draft,
                table.parts(changed_days),
                count_progress | (progress or {}),
            )
        return total, erased, unreadable

    def _search(self, table: Table, days: Collection[Day]) -> dict[Day, dict]:
        """Return the total, erased and unreadable row counts for each of the given partitions."""
        if not days:
            return {}
        counts_df = (
            self._judged(table.read(days))
            .groupBy(table.day_column or F.lit(None))
            .agg(*_count_columns())
        )
        return {row[0]: row.asDict() for row in counts_df.collect()}

    def _draft_remaining(
        self, table: Table, days: Collection[Day]
    ) -> tuple[Draft, dict]:
        """Write the retained rows of these partitions to a draft and return it with the observed metrics.

        ``erased_days`` contains date strings, with an empty string for undated rows.
        """
        df, observation = table.read(days), Observation()
        day_expr = F.expr(f"coalesce(string({table.day_column or 'NULL'}), '')")
        erased_days = F.collect_set(F.when(F.col("is_erased"), day_expr)).alias(
            "erased_days"
        )
        flagged_df = self._judged(df).observe(
            observation, *_count_columns(), erased_days
        )
        return (
            table.draft(flagged_df.filter("NOT is_erased").select(*df.columns)),
            observation.get,
        )

    def _judged(self, df: DataFrame) -> DataFrame:
        """Add the ``is_erased`` and ``is_object`` flags to raw records, flattened rows or id-only rows."""
        if KEY_COLUMN not in df.columns:
            link_paths = {
                field.name: field.path
                for field in self._resource.fields
                if field.name == PATIENT_LINK.field
            }
            df = with_json_fields(df, "raw_json", {KEY_COLUMN: "id", **link_paths})
        defaults = {
            "is_object": True,
            PATIENT_LINK.field: "",
            "resource": self._resource.name,
        }
        filled_df = df.withColumns(
            {
                name: F.lit(value)
                for name, value in defaults.items()
                if name not in df.columns
            }
        )
        with_patients_df = filled_df.join(self._patients, self._is_theirs, "left")
        with_ids_df = with_patients_df.join(
            self._ids, F.col(KEY_COLUMN) == F.col("erased_id"), "left"
        )
        is_erased = F.isnotnull(F.coalesce("erased_patient", "erased_id")) & (
            F.col("resource") == self._resource.name
        )
        return with_ids_df.withColumn("is_erased", is_erased)


def _count_columns() -> list[Column]:
    return [F.expr(expr).alias(name) for name, expr in _COUNT_EXPRS.items()]


def _patient_id_expr(resource: Resource) -> Column:
    """Return an expression for a flattened row's patient id, ignoring any version suffix in the reference."""
    if resource == PATIENT:
        return F.col(KEY_COLUMN)
    return F.nullif(
        F.substring_index(
            extract_reference_id(PATIENT_LINK.field, PATIENT.name), "/_history/", 1
        ),
        F.lit(""),
    )
