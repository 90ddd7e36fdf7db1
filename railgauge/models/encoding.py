"""Feature vector encoding and train/test splitting for trips."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, expr, lit, pmod, when, xxhash64

NUMERIC_FEATURES = (
    "trip_hour",
    "day_of_week",
    "month",
    "is_weekend",
    "is_holiday",
    "is_rainy_season",
    "is_rush_hour",
    "distance_km",
    "num_interchanges",
)
# These are one-hot encoded. Their values come from the station list, which bounds the cardinality.
CATEGORICAL_FEATURES = ("origin", "destination", "origin_line", "dest_line")
FEATURES_COL = "features"

TEST_FRACTION = 0.2
SEED = 42

_INDEX_COLUMNS = [f"{name}_index" for name in CATEGORICAL_FEATURES]
_SPLIT_BUCKETS = 1_000_000


def with_train_test_split(
    trips: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add a ``split`` column ('train' or 'test') by hashing the trip id, independent of row order and partitioning."""
    bucket = pmod(xxhash64(lit(seed), "trip_id"), lit(_SPLIT_BUCKETS))
    return trips.withColumn(
        "split",
        when(bucket < test_fraction * _SPLIT_BUCKETS, "test").otherwise("train"),
    )


def fit_vocabulary(features: DataFrame) -> PipelineModel:
    """Fit a string indexer on the categorical features. Unseen values get the index after the last known label."""
    # Prefix values with the column name so that labels double as feature names and MLlib never sees an empty one.
    indicator_exprs = ", ".join(
        f"concat('{name}_', {name}) AS {name}_indicator"
        for name in CATEGORICAL_FEATURES
    )
    prefixer = SQLTransformer(statement=f"SELECT *, {indicator_exprs} FROM __THIS__")
    indexer = StringIndexer(
        inputCols=[f"{name}_indicator" for name in CATEGORICAL_FEATURES],
        outputCols=_INDEX_COLUMNS,
        stringOrderType="alphabetAsc",
        handleInvalid="keep",
    )
    return Pipeline(stages=[prefixer, indexer]).fit(features)


def fit_encoder(features: DataFrame) -> PipelineModel:
    """Fit the pipeline that adds the feature vector column. Unseen categories are encoded as all zeros."""
    one_hot_cols = [f"{name}_block" for name in CATEGORICAL_FEATURES]
    one_hot_encoder = OneHotEncoder(
        inputCols=_INDEX_COLUMNS, outputCols=one_hot_cols, dropLast=True
    )
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, *one_hot_cols], outputCol=FEATURES_COL
    )
    return Pipeline(
        stages=[*fit_vocabulary(features).stages, one_hot_encoder, assembler]
    ).fit(features)


def _get_category_labels(model: PipelineModel) -> list[list[str]]:
    indexer = next(
        stage for stage in model.stages if isinstance(stage, StringIndexerModel)
    )
    return [list(labels) for labels in indexer.labelsArray]


def get_tree_input_params(encoder: PipelineModel) -> dict[str, list]:
    """Return the input params for a tree ensemble, which reads each categorical feature as one index column."""
    category_sizes = [len(labels) for labels in _get_category_labels(encoder)]
    return {
        "inputCols": [*NUMERIC_FEATURES, *_INDEX_COLUMNS],
        "categorySizes": category_sizes,
    }


def get_feature_names(model: PipelineModel) -> list[str]:
    """Return the feature names in vector order for a fitted vocabulary, encoder or full model pipeline."""
    assemblers = [stage for stage in model.stages if isinstance(stage, VectorAssembler)]
    numeric_cols = (
        assemblers[0].getInputCols()[: -len(CATEGORICAL_FEATURES)]
        if assemblers
        else NUMERIC_FEATURES
    )
    return [
        *numeric_cols,
        *(name for labels in _get_category_labels(model) for name in labels),
    ]


def encode_trips(features: DataFrame, vocabulary: PipelineModel) -> DataFrame:
    """Encode each trip's feature vector as array columns of numeric values and active one-hot indices."""
    hot_positions, offset = [], len(NUMERIC_FEATURES)
    for index_col, labels in zip(_INDEX_COLUMNS, _get_category_labels(vocabulary)):
        hot_positions.append(
            expr(f"IF({index_col} < {len(labels)}, {offset} + int({index_col}), NULL)")
        )
        offset += len(labels)
    return vocabulary.transform(features).select(
        "trip_id",
        array(*(expr(f"double({name})") for name in NUMERIC_FEATURES)).alias(
            "numeric_features"
        ),
        array_compact(array(*hot_positions)).alias("hot_positions"),
        lit(offset).alias("n_features"),
    )
