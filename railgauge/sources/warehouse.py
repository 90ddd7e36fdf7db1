"""Table layout of a warehouse directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id

from railgauge.runtime import run_concurrently
from railgauge.sources.folders import Folder
from railgauge.sources.inputs import InputFolder
from railgauge.sources.schemas import get_schema
from railgauge.sources.tables import AppendTable, SnapshotTable

RAW_TABLES = ("monthly_ridership", "fiscal_ridership", "stations", "travel_times")
INITIAL_LOAD_ID = "initial"

# Date partition column for each raw table that is loaded many times a day and queried by date.
_PARTITION_DATE_COLUMNS = {"travel_times": "captured_date"}


class Warehouse:
    """Raw tables, marts and auxiliary tables under one root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)

    def raw(self, table: str) -> AppendTable:
        """Return a raw table, which stores unmodified source data with its declared schema."""
        return AppendTable(
            self.root / "raw" / table,
            get_schema(table),
            _PARTITION_DATE_COLUMNS.get(table),
        )

    def mart(self, table: str) -> SnapshotTable:
        """Return a mart, a derived table that jobs rebuild or update."""
        return SnapshotTable(self.root / "marts" / table)

    def mart_names(self) -> list[str]:
        """Return the names of all published marts."""
        return [
            name
            for name in (self.root / "marts").suffixes()
            if self.mart(name).exists()
        ]

    def rollup(self, table: str) -> SnapshotTable:
        """Return a table of incremental aggregates, used to rebuild a mart without rescanning the raw table."""
        return SnapshotTable(self.root / "rollups" / table)

    def quarantine(self, table: str, date_column: str | None = None) -> AppendTable:
        """Return a quarantine table, which retains rejected input for inspection."""
        return AppendTable(self.root / "quarantine" / table, dated_by=date_column)

    def side_table(self, table: str, date_column: str | None = None) -> AppendTable:
        """Return a table for auxiliary load output that no model reads."""
        return AppendTable(self.root / "side" / table, dated_by=date_column)

    def read(self, table: str) -> DataFrame:
        """Read a raw table."""
        return self.raw(table).read()

    def live_sql(self, table: str) -> str:
        """Return SQL for a raw table that sees every committed load, including later loads from any writer."""
        return self.raw(table).live_sql()

    def needs_starting_data(self, table: str) -> bool:
        """Return whether a raw table has no loads yet. Raise if it has loads but was never seeded."""
        load_ids = self.raw(table).load_ids()
        if load_ids and INITIAL_LOAD_ID not in load_ids:
            raise RuntimeError(
                f"{table} already has loads, whose ids its starting data could repeat"
            )
        return not load_ids

    def seed(self, inputs: InputFolder, *tables: str) -> None:
        """Seed raw tables with unmodified copies of their inputs, skipping tables that are already seeded."""

        def seed_table(table: str) -> None:
            if self.needs_starting_data(table):
                self.raw(table).append(inputs.read(table), INITIAL_LOAD_ID)

        run_concurrently(self.spark, *(partial(seed_table, table) for table in tables))

    def load(
        self,
        table: str,
        df: DataFrame,
        load_id: str,
        metadata: dict | None = None,
        follows: Sequence[str] | None = None,
    ) -> int:
        """Append ``df`` to a raw table as a single load and return the row count.

        Missing columns are filled with nulls. If there is no ``id`` column, each row gets a positive surrogate key
        greater than all existing ids. The keys have gaps because consecutive numbering would require a shuffle. They
        are generated in the write tasks, so they stay unique across task retries. See :meth:`AppendTable.append` for
        the remaining parameters.
        """
        raw_table = self.raw(table)
        follows = raw_table.load_ids() if follows is None else follows
        if "id" not in df.columns:
            df = df.withColumn(
                "id",
                monotonically_increasing_id() + (max(raw_table.highest_id(), 0) + 1),
            )
        input_columns = df.columns
        schema_columns = [
            (
                field.name
                if field.name in input_columns
                else lit(None).cast(field.dataType).alias(field.name)
            )
            for field in raw_table.schema
        ]
        lineage_columns = [
            name for name in input_columns if name not in raw_table.schema.names
        ]
        return raw_table.append(
            df.select(*schema_columns, *lineage_columns),
            load_id,
            notes=metadata,
            follows=follows,
        )
