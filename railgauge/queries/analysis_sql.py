"""DuckDB reference queries for the ridership analyses, run against views named after the input tables."""

from railgauge.queries.warehouse_sql import (
    MONTHLY_LINE_NAME,
    RIDERSHIP_COMBINED,
    to_cents,
    round_half_away,
)


def _round_half_even(value: str) -> str:
    return f"round_even(round(10 * ({value}), 9), 0) / 10"


MONTHLY_SERIES = f"""
SELECT {MONTHLY_LINE_NAME} AS line_name, date_trunc('month', report_month)::DATE AS report_month,
       sum({to_cents("daily_avg_passengers")}) FILTER (daily_avg_passengers > 0) AS s,
       count(*) FILTER (daily_avg_passengers > 0) AS n, s::DOUBLE / (100 * n) AS daily,
       (sum({to_cents("revenue_thb")}) FILTER (revenue_thb > 0))::DOUBLE
           / (100 * count(*) FILTER (revenue_thb > 0)) AS revenue
FROM monthly_ridership GROUP BY 1, 2 HAVING n > 0
"""

OPERATOR_TOTALS = f"""
SELECT operator, grain, period_month, fsum(daily) AS daily_passengers, fsum(revenue) AS revenue_thb,
       count(daily) AS line_count
FROM (
    SELECT operator, grain, date_trunc('month', period_date)::DATE AS period_month, line_name,
           avg(daily_avg_passengers) AS daily, avg(revenue_thb) AS revenue
    FROM ({RIDERSHIP_COMBINED}) WHERE grain <> 'quarterly' GROUP BY ALL
) GROUP BY ALL
"""

COMPARE_OPERATORS = f"""
WITH totals AS (FROM ({OPERATOR_TOTALS}) WHERE daily_passengers IS NOT NULL), years AS (
    FROM (SELECT (year(period_month) + 1)::INT AS year, daily_passengers AS btsc_daily FROM totals
          WHERE operator = 'BTSC' AND grain = 'annual')
    JOIN (SELECT year(period_month)::INT AS year, avg(daily_passengers) AS bem_daily FROM totals
          WHERE operator = 'BEM' AND grain = 'monthly' GROUP BY 1) USING (year)
)
SELECT years.*, {_round_half_even("100 * years.btsc_daily / base.btsc_daily")} AS btsc_recovery_pct,
       {_round_half_even("100 * years.bem_daily / base.bem_daily")} AS bem_recovery_pct
FROM years LEFT JOIN years base ON base.year = 2019
"""

RECOVERY_INDEX = f"""
WITH years AS (
    SELECT line_name, year(report_month)::INT AS year, count(*) AS month_count, avg(daily) AS mean_daily
    FROM ({MONTHLY_SERIES}) GROUP BY ALL
)
SELECT years.*, {_round_half_even("100 * years.mean_daily / base.mean_daily")} AS recovery_pct
FROM years LEFT JOIN years base ON base.line_name = years.line_name AND base.year = 2019
"""

RIDERSHIP_SLUMP = f"""
WITH series AS ({MONTHLY_SERIES}), baselines AS (
    SELECT line_name, avg(daily) AS baseline_daily FROM series WHERE year(report_month) = 2019 GROUP BY 1
), troughs AS (
    SELECT DISTINCT ON (line_name) line_name, report_month AS trough_month, daily AS trough_daily
    FROM series WHERE report_month BETWEEN '2020-03-01' AND '2021-09-01' ORDER BY daily, report_month
)
SELECT *, 100 * (1 - trough_daily / baseline_daily) AS drop_pct,
       (SELECT min(report_month) FROM series WHERE series.line_name = troughs.line_name
            AND report_month > trough_month AND round(daily - baseline_daily, 7) >= 0) AS recovered_month
FROM baselines JOIN troughs USING (line_name)
"""

CALENDAR_GROWTH = f"""
WITH series AS ({MONTHLY_SERIES})
SELECT a.line_name, a.report_month, a.daily AS daily_passengers,
       b.report_month AS previous_month, b.daily AS previous_daily,
       {round_half_away("100 * (a.s * b.n - b.s * a.n)", "b.s * a.n", 2)} AS previous_growth_pct,
       c.daily AS year_ago_daily, {round_half_away("100 * (a.s * c.n - c.s * a.n)", "c.s * a.n", 2)} AS yoy_growth_pct
FROM series a
ASOF LEFT JOIN series b ON a.line_name = b.line_name AND a.report_month > b.report_month
LEFT JOIN series c ON a.line_name = c.line_name AND a.report_month = c.report_month + INTERVAL 1 YEAR
"""

REVENUE_CORRELATION = f"""
SELECT line_name, count(*) AS month_count,
       if(count(DISTINCT daily) > 1 AND count(DISTINCT revenue) > 1, corr(daily, revenue), NULL) AS pearson_r,
       CASE WHEN pearson_r > 0.9 THEN 'very strong' WHEN pearson_r <= 0.9 THEN 'strong' END AS strength
FROM ({MONTHLY_SERIES}) WHERE revenue IS NOT NULL GROUP BY 1
"""

REVENUE_TREND = f"""
SELECT line_name, count(*) AS month_count, if(count(DISTINCT x) > 1, regr_slope(y, x), NULL) AS slope,
       avg(y) - slope * avg(x) AS intercept, min(x) AS min_x, max(x) AS max_x,
       intercept + slope * min_x AS fitted_at_min, intercept + slope * max_x AS fitted_at_max
FROM (SELECT line_name, daily / 1e3 AS x, revenue / 1e6 AS y FROM ({MONTHLY_SERIES}))
WHERE y IS NOT NULL GROUP BY 1
"""

POLICY_PERIODS = f"""
SELECT *, if(report_month < '2023-10-01', 'before', 'after') AS policy_period
FROM ({MONTHLY_SERIES}) WHERE report_month >= '2022-01-01'
"""

# DuckDB has no t-distribution function, so p-values are omitted.
WELCH_STATISTICS = f"""
WITH sides AS (
    SELECT line_name, policy_period, count(*) AS n, avg(daily) AS mean,
           var_samp(daily) * (count(DISTINCT daily) > 1)::INT AS variance, variance / count(*) AS error
    FROM ({POLICY_PERIODS}) GROUP BY 1, 2
)
SELECT line_name, ifnull(b.n, 0) AS before_count, ifnull(a.n, 0) AS after_count,
       b.mean AS before_mean, a.mean AS after_mean, a.mean - b.mean AS difference,
       difference / sqrt(nullif(a.error + b.error, 0)) AS t_statistic,
       nullif(a.error + b.error, 0) ** 2 / (a.error ** 2 / (a.n - 1) + b.error ** 2 / (b.n - 1))
           AS degrees_of_freedom,
       difference / sqrt(nullif(a.variance + b.variance, 0) / 2) AS cohens_d,
       CASE WHEN abs(cohens_d) > 0.8 THEN 'large' WHEN abs(cohens_d) > 0.5 THEN 'medium'
            WHEN cohens_d IS NOT NULL THEN 'small' END AS effect_size
FROM (FROM sides WHERE policy_period = 'before') b
FULL JOIN (FROM sides WHERE policy_period = 'after') a USING (line_name)
"""

POLICY_BOX_SUMMARY = f"""
WITH boxes AS (
    SELECT line_name, policy_period, count(*) AS month_count, quantile_cont(daily, 0.25) AS q1,
           quantile_cont(daily, 0.5) AS median, quantile_cont(daily, 0.75) AS q3, list(daily) AS months
    FROM ({POLICY_PERIODS}) GROUP BY 1, 2
), fenced AS (
    SELECT *, list_filter(months, lambda v: round(greatest(q1 - v, v - q3) - 1.5 * (q3 - q1), 7) <= 0) AS inside
    FROM boxes
)
SELECT * EXCLUDE (months, inside), least(list_min(inside), q1) AS whisker_low,
       greatest(list_max(inside), q3) AS whisker_high, month_count - len(inside) AS outlier_count
FROM fenced
"""

STANDARDIZE_STATIONS = """
SELECT site_id, {} FROM station_demand WHERE daily_est IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
""".format(
    ", ".join(
        f"ifnull(({column} - avg({column}) OVER ()) / nullif(stddev_pop({column}) OVER (), 0), 0) AS z_{column}"
        for column in ("daily_est", "latitude", "longitude")
    )
)
