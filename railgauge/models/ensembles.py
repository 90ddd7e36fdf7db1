"""Shared parameters, feature binning, prediction and persistence for tree ensemble stages in an ML pipeline."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast
from pyspark.ml import Estimator, Model
from pyspark.ml.linalg import DenseVector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, col, posexplode

from railgauge.models.trees import Binning, Tree

ROWS_PER_TASK = 500_000
# Starting a task and merging its histograms takes about as long as scanning this many rows.
_ROWS_PER_INITIAL_PARTITION = 30_000

_SAVED_ARRAYS = (*Tree.NODE_ARRAYS, "gains")
_SAVED_SCHEMA = "tree bigint, depth bigint, " + ", ".join(
    f"`{name}` binary" for name in _SAVED_ARRAYS
)


class EnsembleParams(HasInputCols, HasLabelCol, HasPredictionCol, HasSeed):
    """Shared params. ``inputCols`` lists the numeric features, then one index column per ``categorySizes`` entry."""

    maxDepth = Param(
        Params._dummy(),
        "maxDepth",
        "most splits from root to leaf",
        TypeConverters.toInt,
    )
    maxBins = Param(
        Params._dummy(), "maxBins", "most bins of a numeric input", TypeConverters.toInt
    )
    categorySizes = Param(
        Params._dummy(),
        "categorySizes",
        "known values per category",
        TypeConverters.toListInt,
    )

    def setParams(self, **settings):
        return self._set(**settings)

    def _inputs(self) -> Column:
        return array(*(col(name).cast("double") for name in self.getInputCols()))


def partition_count(
    num_rows: int, rows_per_initial_partition: int = _ROWS_PER_INITIAL_PARTITION
) -> int:
    """Return the number of partitions to use for histogram aggregation.

    More partitions speed up the scan but slow down the histogram merge, hence the square root.
    """
    return math.ceil(
        max(math.sqrt(num_rows / rows_per_initial_partition), num_rows / ROWS_PER_TASK)
    )


def _compute_bin_thresholds(
    value_counts: Sequence[tuple[float, int]], max_bins: int
) -> list[float]:
    """Return midpoints between adjacent values, reduced to about ``max_bins`` equal-weight bins if needed."""
    stride = sum(count for _, count in value_counts) / max_bins
    thresholds, cumulative, target = [], 0, stride
    for (value, count), (next_value, next_count) in zip(value_counts, value_counts[1:]):
        cumulative += count
        if len(value_counts) <= max_bins or abs(cumulative - target) < abs(
            cumulative + next_count - target
        ):
            thresholds.append((value + next_value) / 2)
            target += stride
    return thresholds


def _bin_features(inputs: pa.Array, binning: Binning) -> np.ndarray:
    return binning.bins_of(
        inputs.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(binning.widths))
    )


class EnsembleRegressor(Estimator, EnsembleParams):
    """Base estimator that bins training rows and packs them into one block of NumPy arrays per partition."""

    def _binning(self, df: DataFrame, weight: Column) -> Binning:
        """Compute bin thresholds from the weighted quantiles of all rows.

        Value counts are collected to the driver, as calendar fields and rounded distances have low cardinality.
        """
        category_sizes = self.getOrDefault(self.categorySizes)
        value_counts = [
            [] for _ in range(len(self.getInputCols()) - len(category_sizes))
        ]
        values_df = df.select(
            posexplode(F.slice(self._inputs(), 1, len(value_counts))),
            weight.alias("weight"),
        )
        for pos, value, count in sorted(
            values_df.filter("NOT isnan(col)")
            .groupBy("pos", "col")
            .sum("weight")
            .collect()
        ):
            value_counts[pos].append((value, count))
        return Binning(
            [
                _compute_bin_thresholds(counts, self.getOrDefault(self.maxBins))
                for counts in value_counts
            ],
            category_sizes,
        )

    def _blocks(self, df: DataFrame, binning: Binning, *value_cols: Column) -> RDD:
        """Return one block per non-empty partition: its binned features and a double array per value column."""
        num_features = len(binning.widths)
        num_value_cols = len(value_cols)

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                bins = _bin_features(batch["inputs"], binning)
                values = batch["amounts"].flatten().to_numpy()
                yield pa.record_batch(
                    {"bins": [bins.tobytes()], "amounts": [values.tobytes()]}
                )

        def unpack(packed_rows: Iterator[tuple]) -> Iterator[tuple]:
            if chunks := list(packed_rows):
                bins, values = map(b"".join, zip(*chunks))
                columns = np.frombuffer(values).reshape(-1, num_value_cols).T.copy()
                yield np.frombuffer(bins, binning.dtype).reshape(
                    -1, num_features
                ), *columns

        arrays_df = df.select(
            self._inputs().alias("inputs"),
            array(*value_cols).cast("array<double>").alias("amounts"),
        )
        return arrays_df.mapInArrow(
            pack, "bins binary, amounts binary"
        ).rdd.mapPartitions(unpack)


class EnsembleModel(Model, EnsembleParams, MLReadable, MLWritable):
    """Predicts the sum of its trees, clipped to ``bounds``. Model size is bounded by tree count and depth."""

    def __init__(
        self, trees: Sequence[Tree] = (), bounds: Sequence[float] | None = None
    ):
        super().__init__()
        self.trees = trees
        self.bounds = bounds
        self._broadcast = None

    @property
    def numFeatures(self) -> int:
        return len(self.featureImportances)

    @property
    def featureImportances(self) -> DenseVector:
        gains = self.trees[0].binning.by_feature(sum(tree.gains for tree in self.trees))
        return DenseVector(gains / (gains.sum() or 1))

    def _shared_trees(self, spark: SparkSession) -> Broadcast:
        if self._broadcast is None:
            self._broadcast = spark.sparkContext.broadcast(self.trees)
        return self._broadcast

    def _sum_of_trees(self, spark: SparkSession) -> Callable[[np.ndarray], np.ndarray]:
        """Return a function that executors call to sum the tree predictions for binned rows."""
        broadcast_trees = self._shared_trees(spark)
        return lambda bins: sum(tree.predict(bins) for tree in broadcast_trees.value)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predict_raw = self._sum_of_trees(dataset.sparkSession)
        binning = self.trees[0].binning
        bounds = self.bounds

        @arrow_udf("double")
        def predict(inputs: pa.Array) -> pa.Array:
            predictions = predict_raw(_bin_features(inputs, binning))
            return pa.array(predictions.clip(*bounds) if bounds else predictions)

        return dataset.withColumn(self.getPredictionCol(), predict(self._inputs()))

    def write(self) -> MLWriter:
        return _EnsembleModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _EnsembleModelReader(cls)


class _EnsembleModelWriter(DefaultParamsWriter):
    """Saves the params and bin thresholds as metadata, alongside a Parquet table with one row per tree."""

    def saveImpl(self, path: str) -> None:
        model, spark = self.instance, self.sparkSession
        broadcast_trees = model._shared_trees(spark)

        def serialize_trees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree_id in (
                tree_id for batch in batches for tree_id in batch["id"].to_pylist()
            ):
                arrays = {
                    name: [getattr(broadcast_trees.value[tree_id], name).tobytes()]
                    for name in _SAVED_ARRAYS
                }
                yield pa.record_batch(
                    {
                        "tree": [tree_id],
                        "depth": [broadcast_trees.value[tree_id].depth],
                        **arrays,
                    }
                )

        self.saveMetadata(
            model,
            path,
            spark,
            {"thresholds": model.trees[0].binning.thresholds, "bounds": model.bounds},
        )
        spark.range(len(model.trees)).mapInArrow(
            serialize_trees, _SAVED_SCHEMA
        ).write.parquet(f"{path}/trees")


class _EnsembleModelReader(DefaultParamsReader):
    def load(self, path: str) -> EnsembleModel:
        metadata = self.loadMetadata(path, self.sparkSession)
        model = self.cls(bounds=metadata["bounds"])._resetUid(metadata["uid"])
        self.getAndSetParams(model, metadata)
        binning = Binning(metadata["thresholds"], model.getOrDefault("categorySizes"))
        trees = {}
        for row in (
            self.sparkSession.read.schema(_SAVED_SCHEMA)
            .parquet(f"{path}/trees")
            .toLocalIterator()
        ):
            tree = trees[row.tree] = Tree(binning, model.getOrDefault("maxDepth"))
            tree.depth = row.depth
            for name in _SAVED_ARRAYS:
                setattr(tree, name, np.frombuffer(row[name], getattr(tree, name).dtype))
        model.trees = [trees[tree_id] for tree_id in range(len(trees))]
        return model
