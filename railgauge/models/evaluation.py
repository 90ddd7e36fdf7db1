"""Error metrics, model comparison and residual diagnostics for travel-time predictions."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, expr, grouping, row_number

from railgauge.models.encoding import get_feature_names
from railgauge.models.regressors import PREDICTION_COL, FittedModel, TrainingData
from railgauge.operators.columns import create_small_dataframe
from railgauge.operators.trips import LABEL_COLUMN, filter_labeled, with_rule_estimate

HISTOGRAM_BINS = 50
TOP_FEATURES = 15


def error_metrics(prediction_col: str) -> list[Column]:
    """Return aggregates of the residuals (label minus prediction). R-squared is null if the label is constant."""
    residual = f"({LABEL_COLUMN} - {prediction_col})"
    mse = f"avg({residual} * {residual})"
    metrics = {
        "trip_count": "count(*)",
        "mae": f"avg(abs({residual}))",
        "rmse": f"sqrt({mse})",
        "r2": f"IF(min({LABEL_COLUMN}) < max({LABEL_COLUMN}), 1 - try_divide({mse}, var_pop({LABEL_COLUMN})), NULL)",
        "mean_residual": f"avg({residual})",
        "stddev_residual": f"stddev_samp({residual})",
    }
    return [expr(f"{sql_expr} AS {name}") for name, sql_expr in metrics.items()]


@dataclass(frozen=True)
class Comparison:
    """The models from one training run and their ``metrics`` on a shared test set."""

    models: Mapping[str, FittedModel]
    data: TrainingData
    metrics: Mapping[str, Mapping[str, float]]

    @classmethod
    def of(
        cls,
        models: Mapping[str, FittedModel],
        data: TrainingData,
        predictions_df: DataFrame,
    ) -> "Comparison":
        """Evaluate the models on ``predictions_df``, which has one row per test trip and model."""
        scores = (
            predictions_df.groupBy("model_name")
            .agg(*error_metrics(PREDICTION_COL))
            .collect()
        )
        return cls(
            models,
            data,
            {
                row.model_name: {"mae": row.mae, "rmse": row.rmse, "r2": row.r2}
                for row in scores
            },
        )

    @property
    def ranking(self) -> list[str]:
        """Model names sorted by ascending MAE; ties keep their order in ``models``."""
        return sorted(self.models, key=lambda name: self.metrics[name]["mae"])

    @property
    def best(self) -> str:
        return self.ranking[0]

    def record(self) -> dict:
        """Return the metadata saved with the best model."""
        feature_names = get_feature_names(self.models[self.best].pipeline)
        return {
            "model_name": self.best,
            "features": feature_names,
            "n_features": len(feature_names),
            "metrics": self.metrics[self.best],
            "train_size": self.data.train_size,
            "test_size": self.data.test_size,
        }

    def rows(self) -> list[tuple]:
        """Return one row per model: name, metrics, train/test sizes, feature count, best-model flag and fit time."""
        sizes = (self.data.train_size, self.data.test_size, self.record()["n_features"])
        return [
            (
                name,
                *self.metrics[name].values(),
                *sizes,
                name == self.best,
                model.fit_seconds,
            )
            for name, model in self.models.items()
        ]

    def best_tree_importances(self) -> list[tuple[str, str, float]]:
        """Return ``(model, feature, importance)`` rows for the best tree-based model."""
        for name in self.ranking:
            if importances := self.models[name].importances():
                return [(name, *item) for item in importances]
        return []


def rule_baseline_metrics(features_df: DataFrame) -> DataFrame:
    """Compute error metrics for the rule-based baseline on labelled trips, overall and per origin line."""
    line_rollup = with_rule_estimate(filter_labeled(features_df)).rollup("origin_line")
    metrics_df = line_rollup.agg(
        grouping("origin_line").alias("is_total"), *error_metrics("estimated_min")
    )
    return metrics_df.filter("trip_count > 0").selectExpr(
        "IF(is_total = 1, 'all', 'line') AS scope",
        "IF(is_total = 1, 'all', origin_line) AS origin_line",
        "* EXCEPT (is_total, origin_line)",
    )


def residual_summary(predictions_df: DataFrame) -> DataFrame:
    """Return one model's residual mean and standard deviation, and the range of its labels and predictions."""
    return predictions_df.selectExpr(
        "max(model_name) AS model_name",
        "count(*) AS test_size",
        f"avg({LABEL_COLUMN} - {PREDICTION_COL}) AS mean_residual",
        f"stddev_samp({LABEL_COLUMN} - {PREDICTION_COL}) AS stddev_residual",
        f"min(least({LABEL_COLUMN}, {PREDICTION_COL})) AS min_value",
        f"max(greatest({LABEL_COLUMN}, {PREDICTION_COL})) AS max_value",
    )


def residual_histogram(
    predictions_df: DataFrame, num_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Count residuals in equal-width bins, keeping empty bins. The last bin includes its upper edge."""
    residuals_df = predictions_df.selectExpr(
        f"{LABEL_COLUMN} - {PREDICTION_COL} AS residual"
    )
    low, high, count = (
        residuals_df.agg(F.min("residual"), F.max("residual"), F.count("*"))
        .fillna(0)
        .first()
    )
    edges = np.linspace(low, high, num_bins + 1)
    if not np.all(np.diff(edges) > 0):
        edges = np.linspace(low - 0.5, high + 0.5, num_bins + 1)
    edges = edges.tolist()

    binned_df = Bucketizer(
        splits=edges, inputCol="residual", outputCol="index"
    ).transform(residuals_df)
    counts_df = binned_df.groupBy(expr("int(index) + 1 AS bin")).agg(
        F.count("*").alias("trip_count")
    )
    bounds = list(zip(range(1, num_bins + 1), edges, edges[1:])) if count else []
    bins_df = create_small_dataframe(
        predictions_df.sparkSession, bounds, "bin int, bin_low double, bin_high double"
    )
    return bins_df.join(broadcast(counts_df), "bin", "left").fillna({"trip_count": 0})


def top_features(importances_df: DataFrame, top_n: int = TOP_FEATURES) -> DataFrame:
    """Return each model's ``top_n`` features ranked by importance, breaking ties by feature name."""
    rank_window = Window.partitionBy("model_name").orderBy(
        desc("importance"), "feature"
    )
    return (
        importances_df.withColumn("importance_rank", row_number().over(rank_window))
        .filter(col("importance_rank") <= top_n)
        .selectExpr(
            "importance_rank",
            "model_name",
            "feature",
            "importance",
            "importance_rank <= 5 AS is_top_five",
        )
    )
