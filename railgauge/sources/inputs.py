"""Read input tables using their declared schemas."""

from dataclasses import dataclass, field
from typing import Protocol

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from railgauge.sources.schemas import SCHEMAS, get_schema, verify_schema
from railgauge.sources.tables import select_files_sql


class TableSource(Protocol):
    """Interface for reading raw tables by name from an input folder or a warehouse."""

    def read(self, table: str) -> DataFrame:
        """Return the table's current rows."""

    def live_sql(self, table: str) -> str:
        """Return SQL that selects the table's rows as of query execution time."""


@dataclass(frozen=True)
class InputFolder:
    """A folder with one Parquet file or directory, ``<table>.parquet``, for each table."""

    spark: SparkSession
    folder: str
    _verified: set[str] = field(
        default_factory=set, init=False, repr=False, compare=False
    )

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        self.verify(table)
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def live_sql(self, table: str) -> str:
        self.verify(table)
        return select_files_sql(self.path(table), get_schema(table))

    def verify(self, table: str) -> None:
        """Raise on a missing or mistyped column, which Spark would otherwise fill with nulls.

        Reads a single Parquet footer, once per table.
        """
        if table in self._verified:
            return
        try:
            actual_schema = self.spark.read.parquet(self.path(table)).schema
        except AnalysisException as error:
            if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
                # No files have arrived yet, so there is no schema to validate.
                return
            raise
        verify_schema(table, actual_schema)
        self._verified.add(table)

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's files as a stream, in arrival order."""
        self.verify(table)
        # By default Spark ignores files over a week older than the newest one, which could skip late-arriving copies.
        reader = self.spark.readStream.schema(SCHEMAS[table]).option(
            "maxFileAge", "36500d"
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # A plain path must be a directory, while a glob can also match a single file.
        return reader.parquet(f"{self.folder}/{{{table}.parquet}}")

    def fingerprint(self, *tables: str) -> str:
        """Return a hash of the tables' file metadata for change detection. File contents are not read."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        files_df = reader.load([self.path(table) for table in tables])
        digest = files_df.agg(
            F.hex(bit_xor(xxhash64("path", "length", "modificationTime")))
        ).first()[0]
        return digest or "empty"
