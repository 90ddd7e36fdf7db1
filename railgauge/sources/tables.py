"""Parquet tables with atomic writes, so readers never see partial results.

An :class:`AppendTable` is stored as ``load=<id>@<n>`` subdirectories and a :class:`SnapshotTable` as
``version=<n>`` subdirectories. Each subdirectory contains plain Parquet files and a small JSON summary.

Loads of a date-partitioned table are partitioned by ``period``, so reads for a given day use partition pruning.
"""

import re
import uuid
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    greatest,
    lit,
    struct,
    substring,
    to_date,
)
from pyspark.sql.types import StructType

from railgauge.sources.folders import Folder

PERIOD_COLUMN = "period"
# Partition a load by day unless that creates more than MAX_SMALL_FILES files averaging under SMALL_FILE_ROWS rows.
MAX_SMALL_FILES = 200
SMALL_FILE_ROWS = 50_000

_SUMMARY_FILE = "_summary.json"
_LOAD_PREFIX = "load="
_ANY_PERIOD = "any"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteConflict(OSError):
    """Raised when another job concurrently added a load. Nothing was published, so the job is safe to retry."""


def write_rows(
    folder: Folder,
    rows: DataFrame,
    partition_by: Sequence[str] = (),
    notes: dict | None = None,
    **figures: Column,
) -> dict:
    """Write ``rows`` and a JSON summary to a new folder.

    Returns the summary, which includes the row count and any additional metrics passed as ``figures``.
    """
    observation = Observation()
    metric_exprs = (
        metric.alias(name) for name, metric in {"rows": count("*"), **figures}.items()
    )
    rows.observe(observation, *metric_exprs).write.partitionBy(*partition_by).parquet(
        folder.path
    )
    summary = {
        **observation.get,
        "notes": notes or {},
        "schema": rows.schema.jsonValue(),
    }
    folder.write_json(_SUMMARY_FILE, summary)
    return summary


def _write_empty_table(
    folder: Folder, rows: DataFrame, partition_by: Sequence[str]
) -> None:
    """Write an empty Parquet file so that views can resolve the table and its schema.

    Spark itself writes no files for an empty partitioned table.
    """
    partition_dir = folder / "/".join(
        f"{name}={_NULL_PARTITION}" for name in partition_by
    )
    rows.drop(*partition_by).limit(0).write.parquet(partition_dir.path)


def _files(file_format: str, path: str) -> str:
    return f"{file_format}.`{path.replace('`', '``')}`"


def select_files_sql(path: str, schema: StructType) -> str:
    """Build SQL that selects the given columns from the Parquet files under ``path``, listing them on every run."""
    columns = (
        f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return f"SELECT {', '.join(columns)} FROM {_files('parquet', path)}"


def read_rows(folder: Folder) -> DataFrame:
    """Read the output of :func:`write_rows`, preserving the schema and column order even if it is empty."""
    return _read_parquet(folder, _read_stored_schema(folder))


def _read_stored_schema(folder: Folder) -> StructType:
    return StructType.fromJson(folder.read_json(_SUMMARY_FILE)["schema"])


def _read_parquet(folder: Folder, schema: StructType, **options: bool) -> DataFrame:
    return (
        folder.spark.read.schema(schema)
        .parquet(folder.path, **options)
        .select(*schema.names)
    )


def repartition_by_period(
    rows: DataFrame, dated_by: str, n_rows: int, n_days: int
) -> DataFrame:
    """Repartition roughly ``n_rows`` rows spanning ``n_days`` days by day, or by month for a sparse backfill.

    Each period is written as one file, or as several evenly sized files if it is large.
    """
    is_sparse_backfill = n_days > MAX_SMALL_FILES and n_rows < n_days * SMALL_FILE_ROWS
    period = substring(
        to_date(dated_by).cast("string"),
        1,
        len("yyyy-mm" if is_sparse_backfill else "yyyy-mm-dd"),
    )
    return (
        rows.withColumn(PERIOD_COLUMN, period)
        .hint("rebalance", PERIOD_COLUMN)
        .sortWithinPartitions(PERIOD_COLUMN, dated_by)
    )


class Load(NamedTuple):
    """A published load. Legacy loads from version 0.1 have no sequence number (0 here) and no period partitions."""

    number: int
    load_id: str
    folder: Folder

    def summary(self) -> dict:
        return self.folder.read_json(_SUMMARY_FILE)


@dataclass(frozen=True)
class AppendTable:
    """An append-only table written in atomic loads. If no schema is declared, the latest load's schema is used.

    Setting ``dated_by`` to a date or timestamp column makes the table date-partitioned.
    """

    folder: Folder
    schema: StructType | None = None
    dated_by: str | None = None

    def loads(self) -> list[Load]:
        """Return the published loads, oldest first."""
        parsed_names = (
            (name, *name.partition("@")) for name in self.folder.suffixes(_LOAD_PREFIX)
        )
        return sorted(
            Load(int(seq or 0), load_id, self.folder / f"{_LOAD_PREFIX}{name}")
            for name, load_id, _, seq in parsed_names
        )

    def load_ids(self) -> list[str]:
        return [load.load_id for load in self.loads()]

    def _load(self, load_id: str) -> Load:
        return {load.load_id: load for load in self.loads()}[load_id]

    def append(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        partition_by: Sequence[str] = (),
        notes: dict | None = None,
        follows: Sequence[str] | None = None,
    ) -> int:
        """Atomically append ``rows`` as one load and return its row count.

        An existing load id is not written again, which makes retries idempotent. Columns outside the declared
        schema are also stored; they record lineage and are available through :meth:`read_load`. For a
        date-partitioned table, rows that did not go through :func:`repartition_by_period` are written to a single
        catch-all partition without a shuffle.

        If the rows were derived from this table, pass its :meth:`load_ids` at read time as ``follows``. Any load
        published since then raises :class:`WriteConflict`, because the two loads could have overlapping ids or rows.
        """
        load_id = load_id or new_load_id()
        existing_loads = self.loads()
        if not re.fullmatch(r"[\w.-]+", load_id, re.ASCII):
            raise ValueError(
                f"A load id may hold letters, digits, '_', '.' and '-' only: {load_id!r}"
            )
        existing_ids = [load.load_id for load in existing_loads]
        if load_id in existing_ids:
            return self.load_size(load_id)
        if self.dated_by:
            rows = (
                rows
                if PERIOD_COLUMN in rows.columns
                else rows.withColumn(PERIOD_COLUMN, lit(_ANY_PERIOD))
            )
            partition_by = [PERIOD_COLUMN]
        metrics = (
            {"highest_id": greatest(F.max("id"), lit(_get_max_id(existing_loads)))}
            if "id" in rows.columns
            else {}
        )
        with self.folder.publishing(
            f"{_LOAD_PREFIX}{load_id}@{existing_loads[-1].number + 1 if existing_loads else 1}"
        ) as staging_dir:
            row_count = write_rows(staging_dir, rows, partition_by, notes, **metrics)[
                "rows"
            ]
            if self.dated_by and not (row_count or existing_loads):
                _write_empty_table(staging_dir, rows, partition_by)
            if self.load_ids() != (existing_ids if follows is None else list(follows)):
                raise WriteConflict(
                    f"Another job has loaded into {self.folder.path} meanwhile"
                )
        return row_count

    def load_size(self, load_id: str) -> int:
        return self._load(load_id).summary()["rows"]

    def load_notes(self, load_id: str) -> dict:
        return self._load(load_id).summary()["notes"]

    def row_count(self) -> int:
        return sum(load.summary()["rows"] for load in self.loads())

    def highest_id(self) -> int:
        """Return the maximum ``id``, or 0 if the table is empty.

        Each load stores the running maximum, so only the latest load's summary is read.
        """
        return _get_max_id(self.loads()) or 0

    def read_load(self, load_id: str) -> DataFrame:
        """Read a single load, including columns outside the declared schema."""
        return self._without_period(read_rows(self._load(load_id).folder))

    def read(self) -> DataFrame:
        """Read all published loads."""
        schema = self.schema
        if schema is None:
            if not (loads := self.loads()):
                raise FileNotFoundError(
                    f"Nothing has been loaded into {self.folder.path}"
                )
            schema = _read_stored_schema(loads[-1].folder)
        return self._without_period(
            _read_parquet(self.folder, schema, recursiveFileLookup=bool(self.dated_by))
        )

    def read_exactly(self, loads: Sequence[Load]) -> DataFrame:
        """Read the declared columns of ``loads``. No other loads are listed, including any published concurrently."""
        reader = self.folder.spark.read.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*(load.folder.path for load in loads))

    def live_sql(self) -> str:
        """Return SQL that selects the declared columns from all loads published by any writer as of query time."""
        return f"{select_files_sql(self.folder.path, self.schema)} WITH (recursiveFileLookup = true)"

    def read_loads(
        self, id_prefix: str, schema: StructType, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the given columns from a date-partitioned table's loads whose id starts with ``id_prefix``.

        Optionally filters to ``days``. Spark prunes the other loads and periods, so their files are not opened.
        """
        loads = [load for load in self.loads() if load.load_id.startswith(id_prefix)]
        spark, path = self.folder.spark, self.folder.path
        df = spark.read.schema(schema).parquet(
            *(load.folder.path for load in loads if not load.number)
        )
        if any(load.number for load in loads):
            reader = spark.read.schema(
                StructType(list(schema)).add(PERIOD_COLUMN, "string")
            ).option("basePath", path)
            partitioned_df = reader.parquet(f"{path}/{_LOAD_PREFIX}{id_prefix}*@*")
            if days is not None:
                periods = {
                    _ANY_PERIOD,
                    *map(str, days),
                    *(str(day)[: len("yyyy-mm")] for day in days),
                }
                partitioned_df = partitioned_df.filter(
                    f"{PERIOD_COLUMN} IN ({', '.join(map(repr, sorted(periods)))})"
                )
            df = df.union(partitioned_df.select(*schema.names))
        if days is None:
            return df
        date_literals = ", ".join(f"DATE '{day}'" for day in days)
        return df.filter(f"to_date({self.dated_by}) IN ({date_literals or 'NULL'})")

    def _without_period(self, rows: DataFrame) -> DataFrame:
        return rows.drop(PERIOD_COLUMN) if self.dated_by else rows


def _get_max_id(loads: Sequence[Load]) -> int | None:
    loads_to_check = loads[-1:] if loads and loads[-1].number else loads
    return max(
        (
            max_id
            for load in loads_to_check
            if (max_id := load.summary().get("highest_id")) is not None
        ),
        default=None,
    )


def new_load_id(prefix: str = "run") -> str:
    return f"{prefix}-{uuid.uuid4().hex}"


@dataclass(frozen=True)
class SnapshotTable:
    """A versioned table that is fully replaced on each write. Old versions are retained for in-flight readers."""

    folder: Folder

    def exists(self) -> bool:
        return self.folder.latest_version() is not None

    def _current(self) -> Folder:
        version_dir = self.folder.latest_version()
        if version_dir is None:
            raise FileNotFoundError(
                f"No table has been published at {self.folder.path}"
            )
        return version_dir

    def read(self) -> DataFrame:
        return read_rows(self._current())

    def live_sql(self, schema: StructType | None = None) -> str:
        """Return SQL that selects the latest version as of query time. Files of other versions are not read."""
        select_sql = select_files_sql(
            self.folder.path, schema or _read_stored_schema(self._current())
        )
        return f"{select_sql} WHERE version = (SELECT max(version) FROM {_files('binaryFile', self.folder.path)})"

    def row_count(self) -> int:
        return self._current().read_json(_SUMMARY_FILE)["rows"]

    def notes(self) -> dict:
        """Return the metadata stored with the current version, or an empty dict if no version exists."""
        version_dir = self.folder.latest_version()
        return version_dir.read_json(_SUMMARY_FILE)["notes"] if version_dir else {}

    def replace(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        notes: dict | None = None,
        verify: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Publish ``rows`` and ``notes`` as a new version and return the row count.

        ``verify`` is called on the staged rows before publishing; if it raises, the previous version stays current.
        """
        with self.folder.publishing_version() as staging_dir:
            row_count = write_rows(staging_dir, rows, partition_by, notes)["rows"]
            if partition_by and not row_count:
                _write_empty_table(staging_dir, rows, partition_by)
            if verify:
                verify(read_rows(staging_dir))
        return row_count

    def upsert(
        self, changes_df: DataFrame, keys: Sequence[str], notes: dict | None = None
    ) -> int:
        """Update rows that match ``changes_df`` on ``keys`` (null-safe) and insert the unmatched changes."""
        if not self.exists():
            return self.replace(changes_df, notes=notes)

        def to_keyed_struct(rows: DataFrame, alias: str) -> DataFrame:
            return rows.select(
                struct(*keys).alias("key"), struct(*changes_df.columns).alias(alias)
            )

        # A single full outer join scans the changes only once, which matters when they come from a stateful stream.
        joined_df = to_keyed_struct(self.read(), "stored").join(
            to_keyed_struct(changes_df, "changed"), "key", "full"
        )
        return self.replace(
            joined_df.select(coalesce("changed", "stored").alias("row")).select(
                "row.*"
            ),
            notes=notes,
        )
