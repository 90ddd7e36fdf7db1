"""Per-line ridership forecasts using a piecewise linear trend and yearly seasonality.

The model follows Taylor and Letham, "Forecasting at Scale" (2018). Spark aggregates the reports to one value
per line and month and distributes the lines across the cluster, so each fit has only a few dozen observations.
"""

from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    element_at,
    expr,
    inline_outer,
    size,
    sort_array,
    struct,
    transform,
    unix_date,
)

from railgauge.runtime import checkpoint, repartition_if_small

MIN_HISTORY = 2
MIN_BACKTEST_HISTORY = 24

_DAYS_PER_YEAR = 365.25
_CHANGEPOINT_RANGE = 0.8
_REWEIGHTINGS = 12
# For Gaussian noise, this factor converts the median absolute residual to a standard deviation. Residuals beyond
# the Huber threshold, in standard deviations, are down-weighted.
_MAD_TO_STDDEV = 1.4826
_HUBER_THRESHOLD = 1.345
# The following values are relative to the line's median ridership.
_TREND_PRIOR_SCALE = 5.0
_SEASON_PRIOR_SCALE = 0.1
_INITIAL_NOISE_SCALE = 0.1
_MIN_NOISE_SCALE = 0.01
_MIN_SLOPE_CHANGE = 1e-4


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for the forecast horizon, prediction interval coverage and trend flexibility."""

    horizon_days: int = 180
    interval_width: float = 0.8
    changepoint_prior_scale: float = 0.1
    changepoints: int = 25


DEFAULT_SETTINGS = ForecastSettings()


class LineForecastModel:
    """Forecast model for one line, fitted to positive ``values`` at ascending epoch ``days``.

    A Laplace prior keeps slope changes sparse, and Huber loss prevents one misreported month from
    distorting the trend. The model is fitted by iteratively reweighted least squares (IRLS).
    """

    def __init__(
        self, days: np.ndarray, values: np.ndarray, settings: ForecastSettings
    ):
        self.settings = settings
        self.level = np.median(values)
        self.first_day = days[0]
        self.span = days[-1] - days[0]
        self.changepoints = _select_changepoints(days, settings.changepoints)
        self.harmonics = _select_harmonics(days)
        self._fit(self._design(days), values / self.level)

    def _design(self, days: np.ndarray) -> np.ndarray:
        """Build the design matrix: intercept, initial slope, slope changes and seasonal Fourier terms."""
        slopes = (
            np.maximum(days[:, None] - np.append(self.first_day, self.changepoints), 0)
            / self.span
        )
        angles = 2 * np.pi * days[:, None] * self.harmonics / _DAYS_PER_YEAR
        return np.hstack(
            [np.ones((len(days), 1)), slopes, np.sin(angles), np.cos(angles)]
        )

    def _fit(self, x: np.ndarray, y: np.ndarray) -> None:
        delta_slice = slice(2, 2 + len(self.changepoints))
        precision = np.full(x.shape[1], _SEASON_PRIOR_SCALE**-2)
        precision[: delta_slice.stop] = _TREND_PRIOR_SCALE**-2
        weights, self.noise = (
            1 / np.maximum(np.abs(y - 1), 1) ** 2,
            _INITIAL_NOISE_SCALE,
        )
        for _ in range(_REWEIGHTINGS):
            self.gram = (x.T * weights) @ x + np.diag(self.noise**2 * precision)
            self.coefficients = np.linalg.solve(self.gram, x.T @ (weights * y))
            self.bends, self.misses = np.abs(self.coefficients[delta_slice]), np.abs(
                y - x @ self.coefficients
            )
            self.noise = max(
                _MAD_TO_STDDEV * np.sort(self.misses)[len(y) // 2], _MIN_NOISE_SCALE
            )
            weights = 1 / np.maximum(self.misses / (_HUBER_THRESHOLD * self.noise), 1)
            precision[delta_slice] = 1 / (
                self.settings.changepoint_prior_scale
                * np.maximum(self.bends, _MIN_SLOPE_CHANGE)
            )

    def predict(self, days: np.ndarray) -> list[np.ndarray]:
        """Return point forecasts, lower bounds and upper bounds, all clipped at zero.

        The interval combines residual noise, parameter uncertainty and trend uncertainty, assuming that
        future slope changes have the same frequency and magnitude as past ones.
        """
        x = self._design(days)
        interval_width = self.settings.interval_width
        scaled_horizon = np.maximum((days - self.first_day) / self.span - 1, 0)
        param_variance = self.noise**2 * np.sum(
            x @ np.linalg.inv(self.gram) * x, axis=1
        ).clip(0)
        trend_variance = (
            2 / 3 * self.bends.sum() ** 2 / max(len(self.bends), 1) * scaled_horizon**3
        )
        z_score = NormalDist().inv_cdf(0.5 + interval_width / 2)
        margin = np.sqrt(
            np.quantile(self.misses, interval_width) ** 2
            + z_score**2 * (param_variance + trend_variance)
        )
        yhat = x @ self.coefficients
        return [
            self.level * np.maximum(band, 0)
            for band in (yhat, yhat - margin, yhat + margin)
        ]


def _select_changepoints(days: np.ndarray, max_changepoints: int) -> np.ndarray:
    """Select evenly spaced trend changepoints, excluding the most recent history."""
    candidate_days = days[: int(len(days) * _CHANGEPOINT_RANGE)]
    positions = np.linspace(
        0, len(candidate_days) - 1, min(max_changepoints + 1, len(candidate_days))
    )
    return candidate_days[positions.round().astype(int)[1:]]


def _select_harmonics(days: np.ndarray) -> np.ndarray:
    """Select seasonal frequencies in cycles per year, limited by the number of distinct calendar months observed.

    For lines with a short history, the prior shrinks the seasonal terms.
    """
    num_months = len(
        np.unique(days.astype("datetime64[D]").astype("datetime64[M]").astype(int) % 12)
    )
    return np.arange(1, max((num_months - 1) // 2, 1) + 1)


def _predict_from_history(
    history: Column, dates: Column, settings: ForecastSettings
) -> Column:
    """Fit ``history``, an array of ``(ds, y)``, and return forecast, lower and upper bound arrays for ``dates``."""

    def predict(days: pa.Array, values: pa.Array, target_days: pa.Array) -> pa.Array:
        lines = (
            [np.asarray(field.values) for field in line]
            for line in zip(days, values, target_days)
        )
        bands = [
            LineForecastModel(ds, y, settings).predict(target_ds)
            for ds, y, target_ds in lines
        ]
        return pa.array(bands, pa.list_(pa.list_(pa.float64())))

    def to_epoch_days(days: Column) -> Column:
        return transform(days, lambda day: unix_date(day))

    return arrow_udf(predict, "array<array<double>>")(
        to_epoch_days(history["ds"]), history["y"], to_epoch_days(dates)
    )


def _collect_line_histories(series_df: DataFrame) -> DataFrame:
    """Return one row per line with its monthly history in date order.

    Small results are repartitioned because fitting is expensive relative to the data size.
    """
    observation = struct(col("report_month").alias("ds"), col("daily").alias("y"))
    lines_df = series_df.groupBy("line_name").agg(
        sort_array(collect_list(observation)).alias("history"),
        F.max("report_month").alias("last_month"),
    )
    return repartition_if_small(checkpoint(lines_df))


def _predict_targets(
    lines_df: DataFrame, passthrough_cols: list[str], settings: ForecastSettings
) -> DataFrame:
    """Fit each line's ``history`` and return one row per element of ``targets``, an array of ``(ds, y)``."""
    predictions_df = lines_df.withColumn(
        "band", _predict_from_history(col("history"), col("targets.ds"), settings)
    )
    exploded = inline_outer(
        expr("arrays_zip(targets.ds, targets.y, band[0], band[1], band[2])")
    )
    return predictions_df.select(
        *passthrough_cols,
        exploded.alias("ds", "actual", "yhat", "yhat_lower", "yhat_upper"),
    )


def forecast_ridership(
    series_df: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return per-line predictions and intervals for each historical month and each day of the forecast horizon."""
    future_targets = expr(
        f"transform(sequence(1, {settings.horizon_days}), n -> struct(last_month + n AS ds, double(NULL) AS y))"
    )
    lines_df = _collect_line_histories(series_df).filter(size("history") >= MIN_HISTORY)
    forecast_df = _predict_targets(
        lines_df.withColumn("targets", concat("history", future_targets)),
        ["line_name", "last_month"],
        settings,
    )
    return forecast_df.selectExpr(
        "line_name",
        "ds",
        "ds > last_month AS is_future",
        "actual",
        "yhat",
        "yhat_lower",
        "yhat_upper",
    )


def summarize_forecast(forecast_df: DataFrame) -> DataFrame:
    """Return each line's latest actual value, first and final forecasts, and implied growth."""
    return (
        forecast_df.groupBy("line_name")
        .agg(
            expr("max(ds) FILTER (WHERE NOT is_future) AS last_month"),
            expr("max_by(actual, ds) FILTER (WHERE NOT is_future) AS last_actual"),
            expr("max(ds) AS horizon_date"),
            expr("min_by(yhat, ds) FILTER (WHERE is_future) AS first_forecast"),
            expr("max_by(yhat, ds) AS final_forecast"),
            expr("max_by(yhat_lower, ds) AS final_lower"),
            expr("max_by(yhat_upper, ds) AS final_upper"),
        )
        .selectExpr("*", "100 * (final_forecast / last_actual - 1) AS growth_pct")
    )


def backtest_forecast(
    series_df: DataFrame, settings: ForecastSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Hold out each line's last ``horizon_days`` and forecast them, alongside a naive last-value baseline."""
    is_holdout = f"datediff(last_month, point.ds) < {settings.horizon_days}"
    lines_df = (
        _collect_line_histories(series_df)
        .selectExpr(
            "line_name",
            f"filter(history, point -> {is_holdout}) AS targets",
            f"filter(history, point -> NOT {is_holdout}) AS history",
        )
        .filter(size("history") >= MIN_BACKTEST_HISTORY)
        .withColumn("naive_forecast", element_at("history.y", -1))
    )
    return _predict_targets(lines_df, ["line_name", "naive_forecast"], settings).select(
        "line_name",
        "ds",
        "actual",
        "naive_forecast",
        "yhat",
        "yhat_lower",
        "yhat_upper",
    )
