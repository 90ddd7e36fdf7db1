"""Streaming job for fetched ridership pages."""

from pyspark.sql import DataFrame

from railgauge.operators import pages
from railgauge.plans.ingest import quarantine_pages
from railgauge.runtime import checkpoint, run_concurrently, repartition_if_small
from railgauge.sources.inputs import InputFolder
from railgauge.sources.warehouse import Warehouse
from railgauge.streaming.runner import run_foreach_batch, read_or_empty


def _extract_figure_candidates(parsed_df: DataFrame) -> DataFrame:
    return pages.to_figure_candidates(pages.page_figures(parsed_df))


def stream_page_figures(
    inputs: InputFolder, warehouse: Warehouse, files_per_batch: int | None = None
) -> DataFrame:
    """Update the ``page_figures`` mart with the latest published figure for each line and month.

    Each table version records its batch id, so a replayed micro-batch is not counted twice.
    """
    table = warehouse.mart("page_figures")

    def merge_figures(parsed_df: DataFrame, batch_id: int) -> None:
        if table.notes().get("batch_id") != batch_id:
            candidates_df = (
                _extract_figure_candidates(parsed_df).unionByName(table.read())
                if table.exists()
                else _extract_figure_candidates(parsed_df)
            )
            table.replace(
                pages.get_latest_figures(candidates_df), notes={"batch_id": batch_id}
            )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = checkpoint(pages.parse_pages(repartition_if_small(batch_df)))
        run_concurrently(
            warehouse.spark,
            lambda: merge_figures(parsed_df, batch_id),
            lambda: quarantine_pages(parsed_df, warehouse),
        )

    pages_df = inputs.stream("ridership_pages", files_per_batch)
    run_foreach_batch(pages_df, table.folder, process_batch)
    return read_or_empty(
        table,
        pages.get_latest_figures(
            _extract_figure_candidates(pages.parse_pages(pages_df))
        ),
    )
