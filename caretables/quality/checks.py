"""Pass/fail data quality checks for every layer. Each table's checks are computed in a single scan."""

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import astuple, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretables.layers.gold import GOLD_TABLES
from caretables.plans.runlog import ERROR, run_concurrently
from caretables.resources import RESOURCES
from caretables.sources.lake import Lake
from caretables.sources.local import create_local_df
from caretables.sources.table import Table

Metrics = Mapping[str, int]

# Metrics that must be positive, and metrics that are informational only. All others count violations.
_MUST_BE_POSITIVE = ("day_folders", "has_rows", "current_rows")
_INFORMATIONAL_METRICS = ("history_rows",)

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CheckResult:
    """Result of a single check and the metric value it was based on."""

    layer: str
    subject: str
    check_name: str
    metric: int | None
    passed: bool


@dataclass(frozen=True)
class QualityReport:
    """Results of a set of checks."""

    checks: list[CheckResult]

    @property
    def failed(self) -> list[CheckResult]:
        """The checks that did not pass."""
        return [check for check in self.checks if not check.passed]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per check."""
        schema = "layer string, subject string, check_name string, metric long, passed boolean"
        return create_local_df(spark, map(astuple, self.checks), schema)

    def __str__(self) -> str:
        total, failed = len(self.checks), len(self.failed)
        details = [
            f"  {check.layer} {check.subject} {check.check_name}: {check.metric}"
            for check in self.failed
        ]
        return "\n".join(
            [
                f"checks: {total - failed} passed, {failed} failed, {total} in all",
                *details,
            ]
        )


def check_lake(
    lake: Lake, errors_since: datetime | None = None, log: DataFrame | None = None
) -> QualityReport:
    """Check the raw partitions, every table and the run log (``log`` if given, otherwise the lake's).

    If ``errors_since`` is set, errors logged before that timestamp are ignored.
    """
    layers = (
        ("RAW", RESOURCES, lambda resource: raw_metrics(lake.raw(resource))),
        (
            "BRONZE",
            RESOURCES,
            lambda resource: bronze_metrics(lake.bronze(resource).read()),
        ),
        (
            "SILVER",
            RESOURCES,
            lambda resource: silver_metrics(lake.silver(resource).read()),
        ),
        (
            "GOLD",
            [table.name for table in GOLD_TABLES],
            lambda name: {"has_rows": lake.gold(name).read().count()},
        ),
        (
            "META",
            ["run_log"],
            lambda _: log_metrics(
                lake.log().read() if log is None else log, errors_since
            ),
        ),
    )
    targets = [
        (layer, str(subject), partial(get_metrics, subject))
        for layer, subjects, get_metrics in layers
        for subject in subjects
    ]
    return build_report(
        run_concurrently(lake, lambda target: run_checks(*target), targets)
    )


def run_checks(
    layer: str, subject: str, get_metrics: Callable[[], Metrics]
) -> list[CheckResult]:
    """Evaluate one table's metrics. If they cannot be computed, return a single failed ``readable`` check."""
    try:
        metrics = get_metrics()
    except Exception as error:
        logger.warning("%s %s cannot be read: %s", layer, subject, error)
        return [CheckResult(layer, subject, "readable", None, False)]
    return [
        CheckResult(
            layer,
            subject,
            name,
            metric,
            name in _INFORMATIONAL_METRICS
            or (metric > 0) == (name in _MUST_BE_POSITIVE),
        )
        for name, metric in metrics.items()
    ]


def build_report(table_results: Iterable[list[CheckResult]]) -> QualityReport:
    """Combine per-table check results into a report, and log the totals and every failure."""
    report = QualityReport([check for results in table_results for check in results])
    logger.log(logging.WARNING if report.failed else logging.INFO, "%s", report)
    return report


def summarize(checks: DataFrame) -> DataFrame:
    """Count passed, failed and total checks and list the failures, per layer and overall (null layer)."""
    failure_label = F.when(
        ~F.col("passed"), F.concat_ws(" ", "subject", "check_name", "metric")
    )
    return checks.rollup("layer").agg(
        F.count_if("passed").alias("passed"),
        F.count_if(~F.col("passed")).alias("failed"),
        F.count("*").alias("total"),
        F.sort_array(F.collect_list(failure_label)).alias("failed_checks"),
    )


def raw_metrics(raw_table: Table) -> Metrics:
    """Count the load day partitions. They are also opened, so that a missing directory raises an error."""
    days = raw_table.day_versions().keys() - {None}
    if days:
        raw_table.read(days)
    return {"day_folders": len(days)}


def bronze_metrics(df: DataFrame) -> Metrics:
    """Count rows, null ids, null hashes, null extraction timestamps and duplicate ids within a load day."""
    daily_id_counts = df.groupBy("fhir_id", "load_date").agg(
        F.count("*").alias("size"),
        F.count_if(F.isnull("row_hash")).alias("unhashed"),
        F.count_if(F.isnull("extraction_timestamp")).alias("undated"),
    )
    return _sum_metrics(
        daily_id_counts,
        has_rows=F.col("size"),
        null_ids=F.when(F.isnull("fhir_id"), F.col("size")),
        null_hashes=F.col("unhashed"),
        null_timestamps=F.col("undated"),
        dupes_per_day=F.col("size") - 1,
    )


def silver_metrics(df: DataFrame) -> Metrics:
    """Count total, current and closed rows, ids with multiple current rows, and versions below 1."""
    id_counts = df.groupBy("fhir_id").agg(
        F.count("*").alias("size"),
        F.count_if("scd_is_current").alias("open"),
        F.count_if(F.col("scd_version") < 1).alias("misnumbered"),
    )
    return _sum_metrics(
        id_counts,
        has_rows=F.col("size"),
        current_rows=F.col("open"),
        history_rows=F.col("size") - F.col("open"),
        multi_current=F.when(F.col("open") > 1, 1),
        bad_versions=F.col("misnumbered"),
    )


def log_metrics(events: DataFrame, errors_since: datetime | None = None) -> Metrics:
    """Count all events and error events, ignoring errors before ``errors_since`` if it is set."""
    is_error = F.col("status") == ERROR
    if errors_since is not None:
        is_error &= F.col("log_ts") >= errors_since
    return _sum_metrics(events, has_rows=F.lit(1), error_events=F.when(is_error, 1))


def _sum_metrics(df: DataFrame, **metric_exprs: Column) -> Metrics:
    totals = df.agg(
        *[F.sum(expr).alias(name) for name, expr in metric_exprs.items()]
    ).first()
    return {name: totals[name] or 0 for name in metric_exprs}
