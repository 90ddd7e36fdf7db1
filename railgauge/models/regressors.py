"""Training and prediction for the linear, random forest and gradient-boosted travel-time regressors."""

import math
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.regression import (
    GBTRegressionModel,
    GBTRegressor,
    LinearRegression,
    LinearRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
)

from railgauge.models.boosting import BoostedModel, BoostedRegressor
from railgauge.models.encoding import (
    CATEGORICAL_FEATURES,
    NUMERIC_FEATURES,
    SEED,
    FEATURES_COL,
    get_feature_names,
    fit_encoder,
    get_tree_input_params,
    with_train_test_split,
)
from railgauge.models.ensembles import EnsembleRegressor
from railgauge.models.forest import ForestModel, ForestRegressor
from railgauge.operators.trips import LABEL_COLUMN, filter_labeled
from railgauge.runtime import (
    checkpoint,
    new_workspace_path,
    run_concurrently,
    repartition_if_small,
)
from railgauge.sources.folders import Folder
from railgauge.sources.tables import read_rows, write_rows

PREDICTION_COL = "predicted_min"
WEIGHT_COL = "trips"

# MLlib's default of 32 bins is too coarse for distance, the most important feature.
_TREE_BINS = 128
# Merging one partition's histograms takes about as long as scanning this many rows.
_ROWS_PER_HISTOGRAM = 1_500
_MAX_ROWS_PER_PARTITION = 1_000_000

_ESTIMATOR_BY_MODEL_TYPE = {
    LinearRegressionModel: LinearRegression,
    ForestModel: ForestRegressor,
    BoostedModel: BoostedRegressor,
    RandomForestRegressionModel: RandomForestRegressor,
    GBTRegressionModel: GBTRegressor,
}


def default_regressors() -> dict[str, Estimator]:
    """Return the candidate regressors in tie-breaking order."""
    return {
        # Full one-hot encodings are collinear; the tiny penalty only serves to make the solution unique.
        "linear": LinearRegression(regParam=1e-8),
        "forest": ForestRegressor().setParams(
            numTrees=100, maxDepth=15, maxBins=_TREE_BINS, idCol="trip_id", seed=SEED
        ),
        "boosted": BoostedRegressor().setParams(
            maxIter=200, maxDepth=7, stepSize=0.1, maxBins=_TREE_BINS, seed=SEED
        ),
    }


def build_regressor_from_model(model: Model) -> Estimator:
    """Build an unfitted regressor that matches the type and saved params of ``model``."""
    if type(model) not in _ESTIMATOR_BY_MODEL_TYPE:
        raise TypeError(
            f"Only linear, forest and boosted models can be fitted again, not {type(model).__name__}"
        )
    regressor = _ESTIMATOR_BY_MODEL_TYPE[type(model)]()
    params = {param.name: value for param, value in model.extractParamMap().items()}
    return regressor.setParams(
        **{name: value for name, value in params.items() if regressor.hasParam(name)}
    )


@dataclass(frozen=True)
class FittedModel:
    """A fitted encoder and regressor. ``pipeline`` adds the prediction column to a DataFrame of trip features."""

    pipeline: PipelineModel
    fit_seconds: float

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's share of the total split gain, or an empty list if the model is not tree-based."""
        importances = getattr(self.pipeline.stages[-1], "featureImportances", None)
        return (
            []
            if importances is None
            else list(
                zip(get_feature_names(self.pipeline), importances.toArray().tolist())
            )
        )


def get_labelled_trips(features_df: DataFrame) -> DataFrame:
    """Return the labelled trips with their train/test split assignment."""
    return with_train_test_split(filter_labeled(features_df))


@dataclass(frozen=True)
class TrainingData:
    """Labelled trips, materialised once per run for training and prediction, with train and test set sizes."""

    trips: DataFrame
    train_size: int
    test_size: int

    @classmethod
    def of(cls, features_df: DataFrame) -> "TrainingData":
        return cls._stored(get_labelled_trips(features_df))

    @classmethod
    def split_at(cls, features_df: DataFrame, first_test_date: date) -> "TrainingData":
        """Split by date instead of at random: trips before ``first_test_date`` form the training set."""
        split = expr(f"IF(trip_date < DATE '{first_test_date}', 'train', 'test')")
        return cls._stored(filter_labeled(features_df).withColumn("split", split))

    @classmethod
    def _stored(cls, trips_df: DataFrame) -> "TrainingData":
        """Materialise trips as Parquet in the shared workspace; low-cardinality features are compact and fast to read."""
        folder = Folder(
            trips_df.sparkSession, new_workspace_path(trips_df.sparkSession)
        )
        sizes = write_rows(
            folder,
            trips_df,
            **{split: count_if(col("split") == split) for split in ("train", "test")},
        )
        return cls(read_rows(folder), sizes["train"], sizes["test"])

    @property
    def training_trips(self) -> DataFrame:
        return self.trips.filter("split = 'train'")

    @property
    def test_trips(self) -> DataFrame:
        return self.trips.filter("split = 'test'")


def _repartition_deterministically(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition and sort by ``key_cols``.

    MLlib seeds each partition, so partition count and row order must depend only on the data, not on the cluster.
    """
    num_rows = df.count()
    # More partitions speed up the scan but slow down the histogram merge, hence the square root.
    num_partitions = math.ceil(
        max(
            math.sqrt(num_rows / _ROWS_PER_HISTOGRAM),
            num_rows / _MAX_ROWS_PER_PARTITION,
        )
    )
    return df.repartition(num_partitions, *key_cols).sortWithinPartitions(*key_cols)


def fit_regressor(
    regressor: Estimator, trips_df: DataFrame, encoder: PipelineModel
) -> Model:
    """Fit one regressor on labelled trips, with the same result on any cluster.

    Random forests bootstrap individual trips. The other models minimise squared error, so the mean label and trip
    count per feature combination are sufficient statistics. The rail network and the calendar bound the number of
    combinations, so the training cost of those models stops growing with the number of trips.
    """
    if isinstance(regressor, EnsembleRegressor):
        ensemble = regressor.copy().setParams(
            **get_tree_input_params(encoder),
            labelCol=LABEL_COLUMN,
            predictionCol=PREDICTION_COL,
        )
        return ensemble.fit(encoder.transform(trips_df))
    col_params = {"featuresCol": FEATURES_COL, "labelCol": LABEL_COLUMN}
    if regressor.hasParam("bootstrap"):
        train_df = _repartition_deterministically(trips_df, ["trip_id"])
    else:
        feature_cols, col_params["weightCol"] = (
            *CATEGORICAL_FEATURES,
            *NUMERIC_FEATURES,
        ), WEIGHT_COL
        train_df = trips_df.groupBy(*feature_cols).agg(
            avg(LABEL_COLUMN).alias(LABEL_COLUMN), count("*").alias(WEIGHT_COL)
        )
        train_df = (
            _repartition_deterministically(checkpoint(train_df), feature_cols)
            if regressor.hasParam("seed")
            else train_df
        )
    # Clear the metadata so that one-hot features are split as continuous ones, which is equivalent but faster.
    encoded_df = checkpoint(
        encoder.transform(train_df)
        .select(*col_params.values())
        .withMetadata(FEATURES_COL, {})
    )
    return (
        regressor.copy()
        .setParams(**col_params, predictionCol=PREDICTION_COL)
        .fit(encoded_df)
    )


def fit_models(
    data: TrainingData, regressors: Mapping[str, Estimator]
) -> dict[str, FittedModel]:
    """Fit the regressors concurrently on the training set, using one shared encoder."""
    encoder = fit_encoder(data.trips)

    def fit(name: str) -> FittedModel:
        start_time = time.perf_counter()
        model = fit_regressor(regressors[name], data.training_trips, encoder)
        return FittedModel(
            PipelineModel([*encoder.stages, model]), time.perf_counter() - start_time
        )

    return dict(
        zip(
            regressors,
            run_concurrently(
                data.trips.sparkSession, *(partial(fit, name) for name in regressors)
            ),
        )
    )


def predict_with_models(
    features_df: DataFrame, models: Mapping[str, FittedModel]
) -> DataFrame:
    """Return one prediction per trip and model from :func:`fit_models`. Each trip is read and encoded once."""
    encoder = PipelineModel(next(iter(models.values())).pipeline.stages[:-1])
    scored_df = encoder.transform(features_df)
    for name, model in models.items():
        scored_df = (
            model.pipeline.stages[-1]
            .transform(scored_df)
            .withColumnRenamed(PREDICTION_COL, name)
        )
    prediction_structs = [
        struct(lit(name).alias("model_name"), col(name).alias(PREDICTION_COL))
        for name in models
    ]
    return scored_df.select("trip_id", LABEL_COLUMN, inline(array(*prediction_structs)))


def fit_and_predict(features_df: DataFrame, regressor: Estimator) -> DataFrame:
    """Fit one regressor and predict every labelled trip. Return no rows if the training set is empty."""
    data = TrainingData.of(features_df)
    if data.train_size:
        scored_df = fit_models(data, {"only": regressor})["only"].pipeline.transform(
            repartition_if_small(data.trips)
        )
    else:
        scored_df = data.trips.withColumn(PREDICTION_COL, lit(0.0)).filter("false")
    return scored_df.select("trip_id", "split", LABEL_COLUMN, PREDICTION_COL)
