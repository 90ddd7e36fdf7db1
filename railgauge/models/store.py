"""Versioned storage for the travel-time model, its metadata and the tables from its training run."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import raise_error

from railgauge.models.encoding import get_feature_names
from railgauge.models.regressors import PREDICTION_COL
from railgauge.runtime import run_concurrently
from railgauge.sources.folders import Folder
from railgauge.sources.tables import SnapshotTable, read_rows, write_rows

_MODEL_DIR = "model"
_RECORD_FILE = "record.json"


class ModelError(RuntimeError):
    """Raised when no model has been saved or the saved model does not match its metadata."""


class ModelStore:
    """A versioned store of training runs. Runs are published atomically, and the latest is the current model."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Folder(spark, folder)

    def exists(self) -> bool:
        return self.folder.latest_version() is not None

    def save(
        self,
        model: PipelineModel,
        record: dict,
        tables: Mapping[str, DataFrame],
        verify: Callable[[PipelineModel], None],
    ) -> None:
        """Publish a new model version, provided that it passes ``verify`` after being reloaded from disk."""
        with self.folder.publishing_version() as staging_dir:
            staging_dir.write_json(_RECORD_FILE, record)
            writes = [
                partial(write_rows, staging_dir / name, df)
                for name, df in tables.items()
            ]
            run_concurrently(
                self.folder.spark,
                partial(model.save, (staging_dir / _MODEL_DIR).path),
                *writes,
            )
            verify(_load(staging_dir))

    def load(self) -> PipelineModel:
        """Load the current model and validate its feature order against its metadata."""
        return _load(self._current())

    def score(self, features: DataFrame) -> DataFrame:
        """Add predictions to trip features. A missing model raises an error only if the input is non-empty."""
        if self.exists():
            return self.load().transform(features)
        return features.withColumn(
            PREDICTION_COL, raise_error(self._no_model()).cast("double")
        )

    def record(self) -> dict:
        """Return the current model's metadata: name, ordered features, metrics and split sizes."""
        return self._current().read_json(_RECORD_FILE)

    def table(self, name: str) -> DataFrame:
        """Read a table that was saved with the current model."""
        return read_rows(self._current() / name)

    def report(self, name: str) -> SnapshotTable:
        """Return a store-level report table that is not tied to a single model version."""
        return SnapshotTable(self.folder / "reports" / name)

    def adopt(self, other: "ModelStore") -> None:
        """Publish a copy of another store's current model, so that replacing it here does not affect the source."""
        with self.folder.publishing_version() as staging_dir:
            other._current().copy_to(staging_dir)

    def _current(self) -> Folder:
        current = self.folder.latest_version()
        if current is None:
            raise ModelError(self._no_model())
        return current

    def _no_model(self) -> str:
        return f"No model has been saved at {self.folder.path}"


def _load(run_dir: Folder) -> PipelineModel:
    model = PipelineModel.load((run_dir / _MODEL_DIR).path)
    expected_features = run_dir.read_json(_RECORD_FILE)["features"]
    if get_feature_names(model) != expected_features or model.stages[
        -1
    ].numFeatures != len(expected_features):
        raise ModelError(
            f"The features of the model at {run_dir.path} differ from those in its record"
        )
    return model
