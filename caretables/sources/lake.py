"""Data lake layout: the location of each table under a common storage root."""

from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from caretables.resources import Resource
from caretables.sources.event_log import EventLog
from caretables.sources.files import Folder
from caretables.sources.scratch import create_scratch_folder
from caretables.sources.table import Table

_NON_TABLE_DIRS = ("checkpoints", "run_log")


@dataclass(frozen=True)
class Lake:
    """A catalog of the tables under ``root``. Each accessor opens a table at its latest committed snapshot.

    ``concurrency`` is the number of tables that a job processes in parallel.
    """

    spark: SparkSession
    root: str
    concurrency: int = 6
    _own_writes: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    @classmethod
    def temporary(cls, spark: SparkSession) -> "Lake":
        """Create an empty lake on shared storage that is deleted when the application exits."""
        return cls(spark, create_scratch_folder(spark, "lake"))

    def table(
        self,
        name: str,
        partition_column: str | None = None,
        file_format: str = "parquet",
    ) -> Table:
        """Open a table by its path relative to the root."""
        return Table(
            self.spark,
            f"{self.root}/{name}",
            partition_column,
            file_format,
            self._own_writes,
        )

    def pages(self) -> Table:
        """Open the landing table of unmodified server responses."""
        return self.table("pages", "load_day")

    def raw(self, resource: Resource) -> Table:
        """Open the raw table, stored as gzipped JSON Lines and partitioned by load date."""
        return self.table(f"raw/{resource.folder}", "load_day", "json")

    def bronze(self, resource: Resource) -> Table:
        """Open the bronze table: the latest flattened record per id."""
        return self.table(f"bronze/{resource.folder}", "load_date")

    def bronze_journal(self, resource: Resource) -> Table:
        """Open the bronze change feed: incoming records and their merge outcomes, per id and load date."""
        return self.table(f"bronze/{resource.folder}_journal")

    def bronze_index(self, resource: Resource) -> Table:
        """Open the narrow per-id index: the recency of the latest record, and the hash and date of the bronze row."""
        return self.table(f"bronze/{resource.folder}_index")

    def silver(self, resource: Resource) -> Table:
        """Open the silver table: the cleansed version history of each id."""
        return self.table(f"silver/{resource.folder}", "load_date")

    def closures(self, resource: Resource) -> Table:
        """Open the table of closure reasons for silver versions that were not closed by a successor."""
        return self.table(f"silver/{resource.folder}_closures")

    def silver_quarantine(self, resource: Resource) -> Table:
        """Open the table of original silver rows that a repair dropped or modified."""
        return self.table(f"silver/{resource.folder}_quarantine")

    def notices(self) -> Table:
        """Open the table of resource deletion notices from the servers."""
        return self.table("deletion_notices", "load_date")

    def gold(self, name: str) -> Table:
        """Open a gold reporting table."""
        return self.table(f"gold/{name}")

    def quarantine(self) -> Table:
        """Open the table of raw records rejected by the bronze load."""
        return self.table("quarantine", "load_day")

    def stored_tables(self) -> list[Table]:
        """List all tables written by batch or streaming jobs. The returned tables are for maintenance only."""

        def find_tables(prefix: str) -> list[Table]:
            names = root_dir.names(prefix)
            if "data" in names:
                return [self.table(prefix.strip("/"))]
            return [
                table
                for name in names
                if name not in _NON_TABLE_DIRS
                for table in find_tables(f"{prefix}/{name}")
            ]

        root_dir = Folder(self.spark, self.root)
        return find_tables("")

    def log(self) -> EventLog:
        """Open the event log shared by all runs."""
        return EventLog(self.spark, f"{self.root}/run_log")
