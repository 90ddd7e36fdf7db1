"""Combine ridership across operators and build the line comparison from it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    first,
    isnotnull,
    lag,
    lit,
    month,
    try_divide,
    when,
    year,
)

from railgauge.functions.arithmetic import (
    AMOUNT_SUM_TYPE,
    percent_change_of_means,
    round_float_noise,
    sum_of_amounts,
)
from railgauge.functions.dates import month_start
from railgauge.functions.names import REPORT_TOTAL, operator_of_line
from railgauge.operators.ordering import (
    build_row_number_sql,
    rank_within,
    without_ranks,
)
from railgauge.operators.staging import (
    STAGED_FISCAL_RIDERSHIP_SQL,
    STAGED_MONTHLY_RIDERSHIP_SQL,
)

LINE_MONTH_KEY = ("report_month", "line_name")
REPORTS_PER_YEAR = 12

_TOTAL_COLUMNS = ("total_passengers", "total_revenue_thb")
_OPERATOR_SQL = f"{operator_of_line('line_name')} AS operator"

COMPARISON_COLUMNS = (
    *LINE_MONTH_KEY,
    "operator",
    "avg_daily_passengers",
    *_TOTAL_COLUMNS,
    "prev_year_daily_passengers",
    "yoy_growth_pct",
    "market_share_pct",
    "ridership_rank",
    "year",
    "month",
)
_DERIVED_COLUMN_EXPRS = {
    "operator": operator_of_line("line_name"),
    "year": "year(report_month)",
    "month": "month(report_month)",
}

STACKED_RIDERSHIP_SQL = f"""
    SELECT *, {_OPERATOR_SQL} FROM (
        SELECT id, line_name, daily_avg_passengers, revenue_thb, data_source, extracted_at,
               report_month AS period_date, monthly_total_passengers AS total_passengers, 'monthly' AS grain
        FROM ({STAGED_MONTHLY_RIDERSHIP_SQL})
        UNION ALL
        SELECT id, line_name, daily_avg_passengers, revenue_thb, data_source, extracted_at,
               period_start, total_passengers, IF(quarter IS NULL, 'annual', 'quarterly')
        FROM ({STAGED_FISCAL_RIDERSHIP_SQL})
        WHERE line_name != '{REPORT_TOTAL}')"""

# The unioned rows, numbered from 1 by date and line. The row numbering scales with the size of the feeds but
# requires a shuffle, so consumers that do not need ``ridership_id`` read STACKED_RIDERSHIP_SQL instead.
COMBINED_RIDERSHIP_SQL = f"""
    SELECT ridership_id, period_date, line_name, operator, daily_avg_passengers, total_passengers, revenue_thb,
           data_source, grain
    FROM ({build_row_number_sql(STACKED_RIDERSHIP_SQL, ["period_date", "line_name", "data_source", "id"], "ridership_id")})"""


def stack_ridership(monthly: DataFrame, fiscal: DataFrame) -> DataFrame:
    """Stage both raw feeds and union them into a common schema.

    Report totals are excluded to avoid double counting. Fiscal rows are dated at the start of their fiscal
    year, regardless of quarter.
    """
    return monthly.sparkSession.sql(
        STACKED_RIDERSHIP_SQL, monthly_ridership=monthly, fiscal_ridership=fiscal
    )


def line_month_sums(
    ridership: DataFrame, *extra_aggs: Column, add_to: DataFrame | None = None
) -> DataFrame:
    """Compute exact sums and counts for each line and month. Results of separate batches can be merged later.

    ``add_to`` holds a previous batch's sums to merge in the same shuffle. It cannot be used with ``extra_aggs``.
    """
    group_keys = (month_start("period_date").alias("report_month"), "line_name")
    if add_to is not None:
        if extra_aggs:
            raise ValueError("Further aggregates cannot be added to earlier sums")
        reports = ridership.select(
            *group_keys,
            col("daily_avg_passengers").alias("daily_sum"),
            isnotnull("daily_avg_passengers").cast("long").alias("daily_count"),
            "total_passengers",
            col("revenue_thb").alias("total_revenue_thb"),
        )
        return add_line_month_sums(add_to, reports)
    return ridership.groupBy(*group_keys).agg(
        sum_of_amounts(col("daily_avg_passengers")).alias("daily_sum"),
        count("daily_avg_passengers").alias("daily_count"),
        sum_of_amounts(col("total_passengers")).alias("total_passengers"),
        sum_of_amounts(col("revenue_thb")).alias("total_revenue_thb"),
        *extra_aggs,
    )


def monthly_line_stats(ridership: DataFrame) -> DataFrame:
    """Compute the unrounded daily mean, totals and overall report count for each line and month."""
    return line_month_sums(ridership, count("*").alias("report_count")).select(
        *LINE_MONTH_KEY,
        expr(_OPERATOR_SQL),
        "report_count",
        try_divide("daily_sum", "daily_count")
        .cast("double")
        .alias("avg_daily_passengers"),
        "total_passengers",
        "total_revenue_thb",
    )


def add_line_month_sums(previous_sums: DataFrame, new_sums: DataFrame) -> DataFrame:
    """Merge the :func:`line_month_sums` of two batches. Either may have multiple rows per line and month."""
    combined = previous_sums.unionByName(new_sums)
    return combined.groupBy(*LINE_MONTH_KEY).agg(
        F.sum("daily_sum").cast(AMOUNT_SUM_TYPE).alias("daily_sum"),
        F.sum("daily_count").alias("daily_count"),
        F.sum("total_passengers").cast(AMOUNT_SUM_TYPE).alias("total_passengers"),
        F.sum("total_revenue_thb").cast(AMOUNT_SUM_TYPE).alias("total_revenue_thb"),
    )


def compare_lines(
    sums: DataFrame,
    by_calendar: bool = False,
    with_ranks: bool = True,
    only_months: Column | None = None,
) -> DataFrame:
    """Compute year-over-year growth, market share and rank per line and month from :func:`line_month_sums`.

    Growth uses a lag of twelve reports, which equals a year only for lines that report every month; with
    ``by_calendar`` it uses twelve calendar months instead. Lines with a null daily mean rank first.
    ``only_months`` is a filter on ``report_month``; excluded months are used only as the baseline for growth.
    """
    month_filter = lit(True) if only_months is None else only_months
    # Growth does not use the totals, so null them for excluded months to reduce the shuffle size.
    sums = sums.withColumns(
        {name: when(month_filter, col(name)) for name in _TOTAL_COLUMNS}
    )
    daily_sum = col("daily_sum")
    daily_count = col("daily_count")
    daily_mean = col("daily_mean")

    # The input has one row per line and month, so window partitions stay small regardless of report volume.
    line_window = Window.partitionBy("line_name")
    if by_calendar:
        calendar_window = line_window.orderBy(
            year("report_month") * 12 + month("report_month")
        )
        prev_year_cols = [
            first(metric).over(calendar_window.rangeBetween(-12, -12))
            for metric in (daily_sum, daily_count)
        ]
    else:
        prev_year_cols = [
            lag(metric, REPORTS_PER_YEAR).over(line_window.orderBy("report_month"))
            for metric in (daily_sum, daily_count)
        ]
    filtered_sums = sums.withColumns(
        dict(zip(("earlier_sum", "earlier_count"), prev_year_cols))
    ).filter(month_filter)

    # Keep shuffled rows narrow: the shuffle by line carries the sums, the shuffle by month the derived metrics.
    means = filtered_sums.select(
        *LINE_MONTH_KEY,
        *_TOTAL_COLUMNS,
        _round_to_long(try_divide("earlier_sum", "earlier_count")).alias(
            "prev_year_daily_passengers"
        ),
        percent_change_of_means(
            daily_sum, daily_count, col("earlier_sum"), col("earlier_count")
        ).alias("yoy_growth_pct"),
        try_divide(daily_sum, daily_count).alias("daily_mean"),
    )
    rank_fn = rank_within if with_ranks else without_ranks
    ranked = rank_fn(means, ["report_month"], {"ridership_rank": "daily_mean"})

    # Safe to broadcast: one row per calendar month, regardless of the number of lines.
    market_totals = broadcast(
        ranked.groupBy("report_month").agg(
            F.sum(daily_mean).cast("double").alias("market")
        )
    )
    market_share = round_float_noise(
        try_divide(daily_mean.cast("double") * 100, "market")
    )
    metrics = ranked.join(market_totals, "report_month", "left").select(
        *LINE_MONTH_KEY,
        _round_to_long(daily_mean).alias("avg_daily_passengers"),
        *_TOTAL_COLUMNS,
        "prev_year_daily_passengers",
        "yoy_growth_pct",
        F.round(market_share, 2).cast("double").alias("market_share_pct"),
        "ridership_rank",
    )
    return with_derived_columns(metrics)


def drop_derived_columns(comparison: DataFrame) -> DataFrame:
    """Drop ``operator``, ``year`` and ``month``, which can be derived from the key and need not be shuffled."""
    return comparison.drop(*_DERIVED_COLUMN_EXPRS)


def with_derived_columns(metrics: DataFrame) -> DataFrame:
    """Add the columns removed by :func:`drop_derived_columns`. Columns not in ``COMPARISON_COLUMNS`` come last."""
    enriched = metrics.withColumns(
        {name: expr(sql_expr) for name, sql_expr in _DERIVED_COLUMN_EXPRS.items()}
    )
    return enriched.select(
        *COMPARISON_COLUMNS, *metrics.drop(*COMPARISON_COLUMNS).columns
    )


def _round_to_long(mean: Column) -> Column:
    return F.round(mean).cast("long")


def line_comparison(
    monthly: DataFrame, fiscal: DataFrame, with_ranks: bool = True
) -> DataFrame:
    """Build the line comparison from the two raw feeds. The result is unsorted."""
    return compare_lines(
        line_month_sums(stack_ridership(monthly, fiscal)), with_ranks=with_ranks
    )


def newest_month_first(comparison: DataFrame) -> DataFrame:
    """Sort the line comparison by month descending, then by rank and line name."""
    return with_derived_columns(
        drop_derived_columns(comparison).orderBy(
            desc("report_month"), "ridership_rank", "line_name"
        )
    )
