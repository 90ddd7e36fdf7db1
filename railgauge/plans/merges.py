"""Merge and upsert jobs for stored tables. Readers see the previous version until the new one is committed."""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    every,
    isnotnull,
    isnull,
    lit,
    unix_date,
    when,
)

from railgauge.functions.dates import month_start, timestamp_ntz_literal
from railgauge.operators import corrections, ridership
from railgauge.operators.calendar import merge_holidays
from railgauge.plans.ingest import validate_backfill
from railgauge.plans.star import get_or_create_dim_date
from railgauge.runtime import checkpoint, run_concurrently
from railgauge.sources.inputs import TableSource
from railgauge.sources.tables import SnapshotTable
from railgauge.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def merge_calendar_holidays(inputs: TableSource, warehouse: Warehouse) -> DataFrame:
    """Populate the holiday flag and name in the stored date dimension from the holiday list."""
    table = warehouse.mart("dim_date")
    table.replace(
        merge_holidays(
            get_or_create_dim_date(warehouse), inputs.read("public_holidays")
        )
    )
    return table.read()


def upsert_ridership_corrections(
    inputs: TableSource, source: TableSource, warehouse: Warehouse, load_time: datetime
) -> DataFrame:
    """Upsert the manual corrections from ``inputs`` into ``current_ridership``, keyed by line and month.

    On the first run, the table is initialized from the raw monthly table in ``source``.
    """
    table = warehouse.mart("current_ridership")

    def get_or_create_current_figures() -> DataFrame:
        if not table.exists():
            table.replace(
                corrections.get_current_figures(source.read("monthly_ridership"), "id")
            )
        return table.read().select(*corrections.FIGURE_COLUMNS)

    current_df, (accepted_df, rejected_count) = run_concurrently(
        warehouse.spark,
        get_or_create_current_figures,
        lambda: validate_backfill(inputs, warehouse, load_time),
    )
    row_count = table.replace(
        corrections.apply_corrections(
            current_df, corrections.get_current_figures(accepted_df, "row_id")
        )
    )
    log.info(
        "current_ridership has %d rows; %d corrections were invalid",
        row_count,
        rejected_count,
    )
    return table.read()


def update_line_comparison(
    source: TableSource, warehouse: Warehouse, loaded_before: datetime | None = None
) -> DataFrame:
    """Incrementally update the line comparison mart and return it with each row's ``change_type``.

    Only new raw rows are aggregated and added to the stored sums per line and month. Shares, ranks and growth are
    then recomputed from the earliest month with a new row onwards, because a row affects its own month and later
    growth but no earlier month. Rows loaded at or after ``loaded_before`` are deferred to a later run.
    """
    ridership_df = ridership.stack_ridership(
        source.read("monthly_ridership"), source.read("fiscal_ridership")
    )
    sums_table = warehouse.mart("line_month_sums")
    mart = warehouse.mart("line_comparison")
    was_in_sync = mart.notes() == sums_table.notes()
    is_affected = _merge_new_rows(ridership_df, sums_table, loaded_before)

    if not mart.exists():
        mart.replace(
            ridership.compare_lines(sums_table.read()), notes=sums_table.notes()
        )
        return mart.read().withColumn("change_type", lit("inserted"))
    if mart.notes() == sums_table.notes():
        return mart.read().withColumn("change_type", lit("unchanged"))

    if not was_in_sync:
        # After a rebuild or an interrupted run, the mart can differ from the sums in any month.
        is_affected = lit(True)
    existing_df = mart.read()
    updated_df = ridership.compare_lines(sums_table.read(), only_months=is_affected)
    after_df = ridership.drop_derived_columns(updated_df)
    before_df = ridership.drop_derived_columns(existing_df.filter(is_affected))
    diff_df = ridership.with_derived_columns(
        checkpoint(
            corrections.with_change_type(after_df, before_df, ridership.LINE_MONTH_KEY)
        )
    )
    # As in the diff above, a row with a null line name never matches an existing row.
    unaffected_df = existing_df.filter(~is_affected).selectExpr(
        "*", "IF(line_name IS NULL, 'inserted', 'unchanged') AS change_type"
    )
    merged_df = unaffected_df.unionByName(diff_df)
    mart.replace(merged_df.drop("change_type"), notes=sums_table.notes())
    return merged_df


def _merge_new_rows(
    ridership_df: DataFrame, sums_table: SnapshotTable, loaded_before: datetime | None
) -> Column:
    """Merge rows loaded after the stored watermark into ``sums_table`` and advance the watermark.

    Returns a predicate on ``report_month`` that is true from the first month whose sums may have changed.
    """
    previous_state = sums_table.notes()
    watermark = (
        datetime.fromisoformat(previous_state["loaded_until"])
        if previous_state
        else datetime.min
    )
    loaded_at = coalesce("extracted_at", timestamp_ntz_literal(datetime.min))
    is_old = loaded_at <= timestamp_ntz_literal(watermark)
    if loaded_before is not None:
        ridership_df = ridership_df.filter(
            is_old | (loaded_at < timestamp_ntz_literal(loaded_before))
        )

    # A null date sorts before every month of its line, so a new undated row leaves no lower bound.
    all_new_rows_dated = every(is_old | isnotnull("period_date"))
    first_new_month = when(
        all_new_rows_dated, F.min(when(~is_old, month_start("period_date")))
    )
    old_count, total_count, max_extracted_at, first_unix_day = ridership_df.agg(
        count_if(is_old), count("*"), F.max("extracted_at"), unix_date(first_new_month)
    ).first()
    new_state = {
        "loaded_until": (max_extracted_at or datetime.min).isoformat(),
        "raw_rows": total_count,
    }
    if new_state == previous_state:
        return lit(False)
    if old_count != previous_state.get("raw_rows"):
        # Rebuild on the first run, or if late rows arrived with a load time that is null or not after the watermark.
        sums_table.replace(ridership.line_month_sums(ridership_df), notes=new_state)
        return lit(True)

    existing_df = sums_table.read()
    is_affected = _month_filter_from(first_unix_day)
    new_df = ridership_df.filter(col("extracted_at") > timestamp_ntz_literal(watermark))
    updated_df = ridership.line_month_sums(
        new_df, add_to=existing_df.filter(is_affected)
    )
    sums_table.replace(
        existing_df.filter(~is_affected).unionByName(updated_df), notes=new_state
    )
    return is_affected


def _month_filter_from(unix_day: int | None) -> Column:
    """Return a predicate for ``report_month`` being null or on or after ``unix_day``; always true if that is None."""
    if unix_day is None:
        return lit(True)
    return isnull("report_month") | (
        col("report_month") >= date_from_unix_date(lit(unix_day))
    )
