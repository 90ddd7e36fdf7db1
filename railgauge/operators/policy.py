"""Measure a policy's impact by comparing each line's monthly ridership before and after it took effect."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    greatest,
    least,
    percentile,
    var_samp,
    when,
)

from railgauge.functions.arithmetic import COMPARISON_TOLERANCE, student_t_two_tailed
from railgauge.functions.dates import date_literal

# The comparison starts after the pandemic slump; the flat fare began in October 2023.
STUDY_START = date(2022, 1, 1)
POLICY_START = date(2023, 10, 1)
SIGNIFICANCE_LEVEL = 0.05
LARGE_EFFECT = 0.8
MEDIUM_EFFECT = 0.5
WHISKER_IQR_MULTIPLIER = 1.5


def label_policy_period(
    series: DataFrame,
    study_start: date = STUDY_START,
    policy_start: date = POLICY_START,
) -> DataFrame:
    """Filter to months from ``study_start`` onward and set ``policy_period`` to 'before' or 'after'."""
    month = col("report_month")
    period = when(month < date_literal(policy_start), "before").otherwise("after")
    return series.filter(month >= date_literal(study_start)).withColumn(
        "policy_period", period
    )


def _moment_aggregates(period: str) -> list[Column]:
    daily = when(col("policy_period") == period, col("daily"))
    # Force the variance of a constant sample to exactly 0, regardless of floating-point error.
    variance = var_samp(daily) * (F.min(daily) < F.max(daily)).cast("int")
    return [
        count(daily).alias(f"{period}_count"),
        avg(daily).alias(f"{period}_mean"),
        variance.alias(f"{period}_variance"),
    ]


def _compute_welch_statistics(labelled_series: DataFrame) -> DataFrame:
    moments = labelled_series.groupBy("line_name").agg(
        *_moment_aggregates("before"), *_moment_aggregates("after")
    )
    return moments.selectExpr(
        "*",
        "after_mean - before_mean AS difference",
        "try_divide(before_variance, before_count) AS before_error",
        "try_divide(after_variance, after_count) AS after_error",
    ).selectExpr(
        "*",
        "try_divide(difference, sqrt(before_error + after_error)) AS t_statistic",
        """try_divide(
            pow(before_error + after_error, 2),
            try_divide(pow(before_error, 2), before_count - 1) + try_divide(pow(after_error, 2), after_count - 1)
        ) AS degrees_of_freedom""",
        "try_divide(difference, sqrt((before_variance + after_variance) / 2)) AS cohens_d",
    )


def compute_policy_impact(
    labelled_series: DataFrame, alpha: float = SIGNIFICANCE_LEVEL
) -> DataFrame:
    """Run Welch's t-test for a ridership increase and compute Cohen's d for each line.

    The one-tailed p-value uses the upper tail, so a decrease is never reported as significant. Test results
    are null if either period has fewer than two months or both have zero variance.
    """
    welch_stats = _compute_welch_statistics(labelled_series)
    t_stat = col("t_statistic")
    p_two_tailed = col("p_two_tailed")
    abs_cohens_d = F.abs("cohens_d")
    p_one_tailed = when(t_stat >= 0, p_two_tailed / 2).otherwise(1 - p_two_tailed / 2)
    effect_size = (
        when(abs_cohens_d > LARGE_EFFECT, "large")
        .when(abs_cohens_d > MEDIUM_EFFECT, "medium")
        .when(abs_cohens_d >= 0, "small")
    )
    p_value = when(
        t_stat.isNotNull(), student_t_two_tailed(t_stat, col("degrees_of_freedom"))
    )
    return welch_stats.withColumn("p_two_tailed", p_value).select(
        "line_name",
        "before_count",
        "after_count",
        "before_mean",
        "after_mean",
        "difference",
        "t_statistic",
        "degrees_of_freedom",
        p_one_tailed.alias("p_one_tailed"),
        "p_two_tailed",
        (p_one_tailed < alpha).alias("is_significant"),
        "cohens_d",
        effect_size.alias("effect_size"),
    )


def box_plot_summary(labelled_series: DataFrame) -> DataFrame:
    """Compute box plot statistics (quartiles, whiskers and outlier count) for each line and period."""
    group_cols = ("line_name", "policy_period")
    quartiles = percentile("daily", [0.25, 0.5, 0.75]).over(
        Window.partitionBy(*group_cols)
    )
    daily = col("daily")
    q1 = col("q1")
    q3 = col("q3")
    fence_offset = (q3 - q1) * WHISKER_IQR_MULTIPLIER + q3 * COMPARISON_TOLERANCE
    inlier = when(daily.between(q1 - fence_offset, q3 + fence_offset), daily)
    return (
        labelled_series.withColumn("quartiles", quartiles)
        .selectExpr(
            *group_cols,
            "daily",
            "quartiles[0] AS q1",
            "quartiles[1] AS median",
            "quartiles[2] AS q3",
        )
        .groupBy(*group_cols)
        .agg(
            count("*").alias("month_count"),
            *(F.min(name).alias(name) for name in ("q1", "median", "q3")),
            F.min(least(inlier, q1)).alias("whisker_low"),
            F.max(greatest(inlier, q3)).alias("whisker_high"),
            count_if(inlier.isNull()).alias("outlier_count"),
        )
    )
