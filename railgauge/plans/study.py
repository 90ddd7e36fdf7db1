"""Run the end-to-end ridership analysis."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from railgauge.models import forecast, station_clusters
from railgauge.operators import policy, series
from railgauge.operators.ridership import stack_ridership
from railgauge.runtime import checkpoint, run_concurrently
from railgauge.sources.inputs import TableSource
from railgauge.sources.warehouse import Warehouse

RECOVERY_YEAR = 2024


def run_ridership_study(
    inputs: TableSource, source: TableSource, output: Warehouse
) -> DataFrame:
    """Write each analysis to a mart in ``output`` and return summary metrics per line.

    Ridership is read from the raw tables in ``source`` and stop demand from ``inputs``. The summary is computed
    from the persisted marts, so it is always consistent with them.
    """
    raw_monthly = source.read("monthly_ridership")
    monthly_series = checkpoint(series.monthly_series(raw_monthly))
    totals = series.operator_totals(
        stack_ridership(raw_monthly, source.read("fiscal_ridership"))
    )
    labeled_series = policy.label_policy_period(monthly_series)
    tables = {
        "compare_operators": series.compare_operators(totals),
        "recovery_index": series.recovery_index(monthly_series),
        "revenue_correlation": series.revenue_correlation(monthly_series),
        "revenue_trend": series.revenue_trend(monthly_series),
        "forecast_ridership": forecast.forecast_ridership(monthly_series),
        "policy_impact_test": policy.compute_policy_impact(labeled_series),
        "policy_box_summary": policy.box_plot_summary(labeled_series),
    }
    run_concurrently(
        output.spark,
        partial(_write_marts, output, tables),
        partial(store_clusters, inputs, output),
    )
    findings_mart = output.mart("ridership_findings")
    findings_mart.replace(_summarize_findings(output))
    return findings_mart.read()


def _write_marts(output: Warehouse, tables: dict[str, DataFrame]) -> None:
    run_concurrently(
        output.spark,
        *(partial(output.mart(name).replace, df) for name, df in tables.items()),
    )


def store_clusters(
    inputs: TableSource, output: Warehouse, with_elbow: bool = True
) -> DataFrame:
    """Write the cluster assignments, the cluster profile and optionally the elbow curve; return the profile."""
    num_clusters = station_clusters.CLUSTER_COUNT
    stops = station_clusters.standardize(inputs.read("station_demand"))
    fits_by_k = station_clusters.fit_clusters(
        stops, station_clusters.ELBOW_SIZES if with_elbow else [num_clusters]
    )
    assignments, profile = station_clusters.cluster_stops(
        stops, fits_by_k.get(num_clusters)
    )
    tables = {
        "cluster_stations": station_clusters.build_map_markers(assignments),
        "cluster_profile": profile,
    }
    if with_elbow:
        tables["elbow_curve"] = station_clusters.elbow_curve(stops, fits_by_k)
    _write_marts(output, tables)
    return output.mart("cluster_profile").read()


def _summarize_findings(output: Warehouse) -> DataFrame:
    def read_mart(name: str) -> DataFrame:
        return output.mart(name).read()

    recovery_pct = F.max(when(col("year") == RECOVERY_YEAR, col("recovery_pct")))
    findings = (
        read_mart("recovery_index")
        .groupBy("line_name")
        .agg(
            F.sum("month_count").alias("month_count"),
            recovery_pct.alias(f"recovery_{RECOVERY_YEAR}_pct"),
        )
    )
    for metrics_df in (
        read_mart("revenue_correlation").select("line_name", "pearson_r"),
        read_mart("policy_impact_test").selectExpr(
            "line_name",
            "difference AS policy_difference",
            "p_one_tailed AS policy_p_value",
            "cohens_d",
        ),
        forecast.summarize_forecast(read_mart("forecast_ridership")).selectExpr(
            "line_name", "growth_pct AS forecast_growth_pct"
        ),
    ):
        findings = findings.join(metrics_df, "line_name", "left")
    return findings
