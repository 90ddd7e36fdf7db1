"""Helpers for running streaming queries with the ``availableNow`` trigger."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from railgauge.sources.folders import Folder
from railgauge.sources.tables import SnapshotTable


def run_available_now(writer: DataStreamWriter, target: Folder) -> None:
    """Process the files that have arrived since the last run, then stop.

    The checkpoint is stored inside the target table's directory, so the two cannot get out of sync.
    """
    query = (
        writer.option("checkpointLocation", (target / "_checkpoint").path)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_foreach_batch(
    stream_df: DataFrame,
    target: Folder,
    process_batch: Callable[[DataFrame, int], object],
) -> None:
    """Call ``process_batch`` on each micro-batch. It must be idempotent: Spark replays the last batch after a crash."""
    run_available_now(stream_df.writeStream.foreachBatch(process_batch), target)


def upsert_stream_aggregation(
    aggregated_df: DataFrame, table: SnapshotTable, keys: Sequence[str]
) -> DataFrame:
    """Upsert the groups updated by each micro-batch into ``table`` and return the table's contents.

    No watermark is set, so late data is never dropped. The state store holds one entry per group.
    """
    writer = aggregated_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: table.upsert(updates_df, keys)
    )
    run_available_now(writer, table.folder)
    return read_or_empty(table, aggregated_df)


def read_or_empty(table: SnapshotTable, template_df: DataFrame) -> DataFrame:
    """Read the table, or return an empty DataFrame with the schema of ``template_df`` if it does not exist yet."""
    return (
        table.read()
        if table.exists()
        else template_df.sparkSession.createDataFrame([], template_df.schema)
    )
