"""Ridership time series: operator totals, recovery, growth and correlation with revenue.

Input is first aggregated to one row per line and month. Window partitions are therefore bounded by the
number of calendar months, regardless of how many duplicate reports a line has.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bround,
    col,
    count,
    expr,
    first,
    isnotnull,
    lag,
    struct,
    try_divide,
    when,
    year,
)

from railgauge.functions.arithmetic import (
    COMPARISON_TOLERANCE,
    percent_change_of_means,
    positive_or_null,
    round_float_noise,
)
from railgauge.functions.dates import date_literal, month_start
from railgauge.functions.names import MONTHLY_LINE_KEYWORDS, canonical_line

BASE_YEAR = 2019
SLUMP_START = date(2020, 3, 1)
SLUMP_END = date(2021, 9, 1)
VERY_STRONG_CORRELATION = 0.9


def _high_precision_mean(column: Column | str) -> Column:
    """Return an aggregate expression for the mean with twelve decimal places; ``avg`` keeps only six."""
    return try_divide(F.sum(column), count(column))


def monthly_series(monthly_ridership: DataFrame) -> DataFrame:
    """Average positive daily passengers and revenue per line and month, dropping months without passengers."""
    daily, revenue = (
        positive_or_null(col(name)) for name in ("daily_avg_passengers", "revenue_thb")
    )
    line_name = expr(canonical_line("line_name", MONTHLY_LINE_KEYWORDS)).alias(
        "line_name"
    )
    return (
        monthly_ridership.groupBy(
            line_name, month_start("report_month").alias("report_month")
        )
        .agg(
            F.sum(daily).alias("daily_sum"),
            count(daily).alias("daily_count"),
            _high_precision_mean(daily).cast("double").alias("daily"),
            _high_precision_mean(revenue).cast("double").alias("revenue"),
        )
        .filter("daily_count > 0")
    )


def operator_totals(ridership: DataFrame) -> DataFrame:
    """Sum ridership and revenue per operator and month or fiscal year, averaging a line's duplicate reports first."""
    group_keys = ("operator", "grain", "period_month")
    return (
        ridership.filter("grain IN ('monthly', 'annual')")
        .withColumn("period_month", month_start("period_date"))
        .groupBy(*group_keys, "line_name")
        .agg(
            _high_precision_mean("daily_avg_passengers").alias("daily"),
            _high_precision_mean("revenue_thb").alias("revenue"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum("daily").cast("double").alias("daily_passengers"),
            F.sum("revenue").cast("double").alias("revenue_thb"),
            count("daily").alias("line_count"),
        )
    )


def _with_recovery(
    yearly_means: DataFrame, partition_keys: Sequence[str], base_year: int
) -> DataFrame:
    """Add ``recovery_pct``: ``mean_daily`` as a percentage of its base-year value within each partition."""
    mean = col("mean_daily")
    baseline = F.max(when(col("year") == base_year, mean)).over(
        Window.partitionBy(*partition_keys)
    )
    return yearly_means.withColumn(
        "recovery_pct",
        bround(round_float_noise(try_divide(mean * 100, baseline)), 1).cast("double"),
    )


def recovery_index(series: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Compute each line's yearly mean ridership as a percentage of the base year; null without base-year data."""
    yearly_means = series.groupBy("line_name", year("report_month").alias("year")).agg(
        count("*").alias("month_count"), avg("daily").alias("mean_daily")
    )
    return _with_recovery(yearly_means, ["line_name"], base_year)


def compare_operators(totals: DataFrame, base_year: int = BASE_YEAR) -> DataFrame:
    """Pivot :func:`operator_totals` to compare BTSC and BEM in the years where both have data.

    BTSC reports by fiscal year, which is mapped to the calendar year in which it ends.
    """
    yearly_means = (
        totals.filter(
            "(operator = 'BTSC' AND grain = 'annual') OR (operator = 'BEM' AND grain = 'monthly')"
        )
        .filter("daily_passengers IS NOT NULL")
        .groupBy("operator", expr("year(period_month) + int(grain = 'annual') AS year"))
        .agg(avg("daily_passengers").alias("mean_daily"))
        .withColumn("operators", count("*").over(Window.partitionBy("year")))
        .filter("operators = 2")
    )
    pivot_exprs = [
        expr(
            f"max({source_column}) FILTER (WHERE operator = '{operator}') AS {operator.lower()}_{suffix}"
        )
        for source_column, suffix in (
            ("mean_daily", "daily"),
            ("recovery_pct", "recovery_pct"),
        )
        for operator in ("BTSC", "BEM")
    ]
    return (
        _with_recovery(yearly_means, ["operator"], base_year)
        .groupBy("year")
        .agg(*pivot_exprs)
    )


def ridership_slump(
    series: DataFrame,
    base_year: int = BASE_YEAR,
    start: date = SLUMP_START,
    end: date = SLUMP_END,
) -> DataFrame:
    """Find each line's trough between ``start`` and ``end`` and the first month it regains its base-year mean."""
    month = col("report_month")
    daily = col("daily")
    line_window = Window.partitionBy("line_name")
    in_slump = month.between(date_literal(start), date_literal(end))
    with_trough = series.withColumns(
        {
            "baseline_daily": avg(when(year(month) == base_year, daily)).over(
                line_window
            ),
            "trough": F.min(when(in_slump, struct(daily, month))).over(line_window),
        }
    )
    is_recovered = (month > col("trough.report_month")) & (
        daily >= col("baseline_daily") * (1 - COMPARISON_TOLERANCE)
    )
    return (
        with_trough.filter("baseline_daily IS NOT NULL AND trough IS NOT NULL")
        .groupBy("line_name", "baseline_daily", "trough")
        .agg(F.min(when(is_recovered, month)).alias("recovered_month"))
        .selectExpr(
            "line_name",
            "baseline_daily",
            "trough.report_month AS trough_month",
            "trough.daily AS trough_daily",
            "100 * (1 - trough.daily / baseline_daily) AS drop_pct",
            "recovered_month",
        )
    )


def calendar_growth(series: DataFrame) -> DataFrame:
    """Compute growth since the previous reported month and year-over-year growth per line and month."""
    month_window = Window.partitionBy("line_name").orderBy("month_number")
    metrics = struct("report_month", "daily", "daily_sum", "daily_count")

    def compute_growth_pct(prior_column: str) -> Column:
        input_columns = (
            "daily_sum",
            "daily_count",
            f"{prior_column}.daily_sum",
            f"{prior_column}.daily_count",
        )
        return percent_change_of_means(*map(col, input_columns))

    return (
        series.withColumn(
            "month_number", year("report_month") * 12 + F.month("report_month")
        )
        .withColumns(
            {
                "previous": lag(metrics).over(month_window),
                "year_ago": first(metrics).over(month_window.rangeBetween(-12, -12)),
            }
        )
        .select(
            "line_name",
            "report_month",
            col("daily").alias("daily_passengers"),
            col("previous.report_month").alias("previous_month"),
            col("previous.daily").alias("previous_daily"),
            compute_growth_pct("previous").alias("previous_growth_pct"),
            col("year_ago.daily").alias("year_ago_daily"),
            compute_growth_pct("year_ago").alias("yoy_growth_pct"),
        )
    )


def revenue_correlation(series: DataFrame) -> DataFrame:
    """Compute the Pearson correlation between ridership and revenue per line; null if either is constant."""
    # corr() fails on a constant column in ANSI mode, so derive r from the covariance and standard deviations.
    pearson_r = expr("""IF(min(daily) < max(daily) AND min(revenue) < max(revenue),
              greatest(-1, least(1, try_divide(covar_pop(daily, revenue), stddev_pop(daily) * stddev_pop(revenue)))),
              NULL)""")
    strength = when(col("pearson_r") > VERY_STRONG_CORRELATION, "very strong")
    return (
        series.filter("revenue IS NOT NULL")
        .groupBy("line_name")
        .agg(count("*").alias("month_count"), pearson_r.alias("pearson_r"))
        .withColumn("strength", strength.when(isnotnull("pearson_r"), "strong"))
    )


def revenue_trend(series: DataFrame) -> DataFrame:
    """Fit a linear regression of revenue (millions) on ridership (thousands) per line, with fitted endpoints."""
    return (
        series.filter("revenue IS NOT NULL")
        .selectExpr("line_name", "daily / 1000 AS x", "revenue / 1000000 AS y")
        .groupBy("line_name")
        .agg(
            count("*").alias("month_count"),
            expr("IF(min(x) < max(x), regr_slope(y, x), NULL) AS slope"),
            expr("IF(min(x) < max(x), regr_intercept(y, x), NULL) AS intercept"),
            F.min("x").alias("min_x"),
            F.max("x").alias("max_x"),
        )
        .selectExpr(
            "*",
            "intercept + slope * min_x AS fitted_at_min",
            "intercept + slope * max_x AS fitted_at_max",
        )
    )
