"""Data quality checks, audits and run log queries."""

from pyspark.sql import DataFrame, SparkSession

from caretables.plans import bronze_job, gold_job, silver_job
from caretables.quality import checks, feeds, runs, tables
from caretables.queries.dataset import RUN_DAY, Dataset
from caretables.resources import (
    CONDITION,
    ENCOUNTER,
    FACT_RESOURCES,
    OBSERVATION,
    PATIENT,
)
from caretables.sources.lake import Lake


def qa_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build every layer and run all quality checks. Log checks use the dataset's run log."""
    dataset = Dataset(spark, sf_dir)
    lake = dataset.raw_lake()
    bronze_job.run(lake).require_success()
    silver_job.catch_up(lake).require_success()
    gold_job.run(lake, RUN_DAY).require_success()
    return checks.check_lake(lake, log=dataset.run_log()).to_frame(spark)


def qa_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count passed, failed and total checks per layer and overall, and list the failed checks."""
    return checks.summarize(qa_validation(spark, sf_dir))


def qa_stored_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the bronze and silver checks on existing tables from prior loads, before any merge."""
    dataset = Dataset(spark, sf_dir)
    check_targets = (
        (
            "BRONZE",
            ENCOUNTER.name,
            lambda: checks.bronze_metrics(dataset.table("prior_bronze_encounter")),
        ),
        (
            "SILVER",
            PATIENT.name,
            lambda: checks.silver_metrics(dataset.table("prior_silver_patient")),
        ),
    )
    results = [
        checks.run_checks(layer, subject, metrics_fn)
        for layer, subject, metrics_fn in check_targets
    ]
    return checks.build_report(results).to_frame(spark)


def run_log_append(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append ingestion events, which have one extra column, to the stored run log and return the full log."""
    dataset = Dataset(spark, sf_dir)
    log_table = Lake.temporary(spark).log()
    log_table.append(dataset.run_log())
    log_table.append(runs.ingestion_events(dataset.raw_tables()))
    return log_table.read()


def run_log_recent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the 20 most recent run log events."""
    return runs.recent_events(Dataset(spark, sf_dir).run_log())


def run_log_daily_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize events by day, layer and resource, and flag volume anomalies."""
    return runs.daily_health(Dataset(spark, sf_dir).run_log())


def run_log_outages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find periods of consecutive load failures and their time to recovery."""
    return runs.find_outages(Dataset(spark, sf_dir).run_log())


def layer_reconciliation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile daily raw row counts with rejected, duplicate and new rows and the resulting versions."""
    return feeds.reconciliation(Dataset(spark, sf_dir).labelled_raw())


def stale_current_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find IDs whose current record has an older server version than a previously extracted record."""
    return feeds.stale_records(Dataset(spark, sf_dir).labelled_raw())


def missed_server_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find IDs with server versions that were never extracted and are therefore missing from the history."""
    return feeds.missed_versions(Dataset(spark, sf_dir).labelled_raw())


def misfiled_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find IDs loaded as patients or facts whose record has a different resource type."""
    return feeds.misfiled_records(Dataset(spark, sf_dir).labelled_raw())


def typed_field_losses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count values that become null or are padded during type casting."""
    return feeds.typing_losses(Dataset(spark, sf_dir).raw_tables())


def json_schema_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every observed JSON path and type, and when it was first and last seen."""
    return feeds.schema_drift(Dataset(spark, sf_dir).labelled_raw())


def history_integrity_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report integrity violations per patient in the existing history table."""
    return tables.history_integrity(
        Dataset(spark, sf_dir).table("prior_silver_patient")
    )


def metadata_only_versions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count versions caused only by changes in server metadata or JSON key order."""
    return tables.revision_causes(Dataset(spark, sf_dir).histories())


def ingestion_lag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure the latency from server update to extraction and count late arrivals."""
    return tables.ingestion_latency(Dataset(spark, sf_dir).histories())


def reference_integrity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check referential integrity from facts to patients and encounters, counting references by outcome."""
    return tables.link_integrity(Dataset(spark, sf_dir).contents())


def repairable_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find facts whose patient or encounter reference fails to resolve only because it is version-specific."""
    return tables.find_repairable_links(Dataset(spark, sf_dir).contents())


def implausible_fact_times(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find facts dated before the patient's birth or in the future, and encounters with an invalid end time."""
    return tables.find_implausible_times(Dataset(spark, sf_dir).contents(), RUN_DAY)


def late_arriving_patients(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find patients whose record was loaded after their facts or was never loaded."""
    dataset = Dataset(spark, sf_dir)
    return tables.find_late_arriving_patients(
        dataset.history(PATIENT), dataset.histories(FACT_RESOURCES)
    )


def code_name_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find codes with multiple display names and report the preferred name."""
    return tables.find_code_name_conflicts(
        Dataset(spark, sf_dir).contents([OBSERVATION, CONDITION])
    )
