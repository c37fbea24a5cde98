"""File system operations that Spark's readers and writers do not provide.

They use the Hadoop FileSystem API, so they work with any location that Spark can write to.
"""

import uuid

from pyspark.sql import SparkSession

# Common write options. Dictionary encoding is disabled for high-cardinality columns, where it is wasted work.
WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary#raw_json": "false",
    "parquet.enable.dictionary#bundle_json": "false",
    "parquet.enable.dictionary#row_hash": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

# Gzipped text is not splittable, so limit the number of records per file.
TEXT_WRITE_OPTIONS = WRITE_OPTIONS | {
    "compression": "gzip",
    "maxRecordsPerFile": "100000",
}

# Excludes the hidden files that Spark's readers skip.
_VISIBLE_FILES_GLOB = "[^._]*"


class MissingTableError(LookupError):
    """Raised when a job requires a table that has never been written."""


class Folder:
    """A directory on shared storage. Paths passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._path_class = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self, subdir: str) -> list[str]:
        """List the non-hidden entries of a subdirectory in ascending order. Empty if it does not exist."""
        return [entry.getPath().getName() for entry in self._entries(subdir)]

    def last_name(self, subdir: str) -> str | None:
        """Return the last entry of ``names``, or None, without fetching the others from the JVM."""
        return next(
            (entry.getPath().getName() for entry in reversed(self._entries(subdir))),
            None,
        )

    def size(self, subdir: str) -> int:
        """Return the total size in bytes of all files under a subdirectory."""
        return self._system.getContentSummary(self._locate(subdir)).getLength()

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._system.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> bool:
        """Atomically create a small file. Return False if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return self.reveal(temp_name, name)

    def reveal(self, temp_name: str, final_name: str) -> bool:
        """Commit a staged file or directory by renaming it. Return False if the target already exists."""
        target_path = self._locate(final_name)
        self._system.mkdirs(target_path.getParent())
        return not self._system.exists(target_path) and self._system.rename(
            self._locate(temp_name), target_path
        )

    def remove(self, subdir: str) -> bool:
        """Recursively delete a subdirectory. Return False on failure."""
        return self._system.delete(self._locate(subdir), True)

    def temporary_subfolder(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._locate(name))
        self._system.deleteOnExit(self._locate(name))
        return f"{self.path}/{name}"

    def _entries(self, subdir: str):
        return (
            self._system.globStatus(self._locate(f"{subdir}/{_VISIBLE_FILES_GLOB}"))
            or []
        )

    def _locate(self, name: str):
        return self._path_class(f"{self.path}/{name}")
