"""Random forests that estimate a footprint's height and predict its class.

Training writes ``<folder>/categories`` and ``<folder>/model``, which are used to score new footprints, and
``<folder>/report``, a single JSON line that compares the test metric with a constant baseline.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parapet.functions.values import normalise_text
from parapet.models.features import (
    SHAPE_FEATURES,
    NEIGHBOURHOOD_FEATURES,
    TEXT_ATTRIBUTES,
    data_split,
    extract_footprint_features,
    fit_category_encoder,
    with_features,
)
from parapet.session import checkpoint, checkpoint_observing

# Randomise trees by feature subsampling only, since bootstrapping could leave a tree with no training examples.
RANDOM_FOREST_PARAMS = {
    "numTrees": 12,
    "maxDepth": 7,
    "maxBins": 64,
    "minInstancesPerNode": 3,
    "bootstrap": False,
    "seed": 1,
}
# Numeric and categorical input columns for each model. The class model omits subtype, which would leak the label.
HEIGHT_INPUTS = (
    *SHAPE_FEATURES,
    *NEIGHBOURHOOD_FEATURES,
    "num_floors",
    "level",
), TEXT_ATTRIBUTES
CLASS_INPUTS = (*SHAPE_FEATURES, *NEIGHBOURHOOD_FEATURES, "num_floors", "height"), (
    "roof_material",
    "roof_shape",
)

_MEDIAN_ACCURACY = 100_000


def train_heights(buildings: DataFrame, folder: str) -> DataFrame:
    """Train and save the height model. Return ``id``, ``data_split``, ``known_height`` and ``estimated_height``."""
    label = F.when(F.col("height") > 0, F.col("height"))
    median = F.percentile_approx(_training_label("known_height"), 0.5, _MEDIAN_ACCURACY)
    dataset, baseline = _prepare_dataset(
        buildings, HEIGHT_INPUTS, folder, "known_height", label, median
    )
    columns = "id", "data_split", "known_height"
    if baseline is None:
        return dataset.select(
            *columns, F.lit(None).cast("double").alias("estimated_height")
        )

    # Log-transform the label to keep estimates positive and limit the effect of heights entered ten times too large.
    regressor = RandomForestRegressor(
        featureSubsetStrategy="0.7", **RANDOM_FOREST_PARAMS
    )
    model = regressor.fit(
        dataset.where("data_split = 'train'").select(
            "features", F.log("known_height").alias("label")
        )
    )
    model.save(f"{folder}/model")
    predictions = checkpoint(
        _apply_height_model(model, dataset).select(*columns, "estimated_height")
    )
    mae, baseline_mae = (
        F.avg(F.abs(F.col("known_height") - value))
        for value in (F.col("estimated_height"), baseline)
    )
    _write_report(
        predictions, folder, mean_absolute_error=mae, baseline_error=baseline_mae
    )
    return predictions


def estimate_heights(buildings: DataFrame, folder: str) -> DataFrame:
    """Return ``id`` and ``estimated_height`` using the saved model."""
    dataset = with_features(
        extract_footprint_features(buildings),
        HEIGHT_INPUTS[0],
        PipelineModel.load(f"{folder}/categories"),
    )
    return _apply_height_model(
        RandomForestRegressionModel.load(f"{folder}/model"), dataset
    ).select("id", "estimated_height")


def train_classes(buildings: DataFrame, folder: str) -> DataFrame:
    """Train and save the class model. Return ``id``, ``data_split``, ``known_class`` and the prediction."""
    majority_class = F.mode(_training_label("known_class"), deterministic=True)
    dataset, baseline = _prepare_dataset(
        buildings, CLASS_INPUTS, folder, "known_class", F.col("class"), majority_class
    )
    columns = "id", "data_split", "known_class"
    if baseline is None:
        return dataset.selectExpr(
            *columns, "string(NULL) AS predicted_class", "double(NULL) AS confidence"
        )

    label_indexer = StringIndexer(
        inputCol="known_class", outputCol="label", handleInvalid="keep"
    )
    stages = [
        label_indexer,
        RandomForestClassifier(featureSubsetStrategy="0.5", **RANDOM_FOREST_PARAMS),
    ]
    model = Pipeline(stages=stages).fit(dataset.where("data_split = 'train'"))
    model.save(f"{folder}/model")
    if model.stages[-1].numClasses == 2:
        # A binary model's training summary references the session and cannot be serialised to tasks; reloading drops it.
        model = PipelineModel.load(f"{folder}/model")
    predictions = checkpoint(
        _apply_class_model(model, dataset).select(
            *columns, "predicted_class", "confidence"
        )
    )
    accuracy, baseline_accuracy = (
        F.avg((F.col("known_class") == value).cast("int"))
        for value in (F.col("predicted_class"), baseline)
    )
    _write_report(
        predictions, folder, accuracy=accuracy, baseline_accuracy=baseline_accuracy
    )
    return predictions


def predict_classes(buildings: DataFrame, folder: str) -> DataFrame:
    """Return ``id``, ``predicted_class`` and ``confidence`` using the saved model."""
    dataset = with_features(
        extract_footprint_features(buildings),
        CLASS_INPUTS[0],
        PipelineModel.load(f"{folder}/categories"),
    )
    return _apply_class_model(PipelineModel.load(f"{folder}/model"), dataset).select(
        "id", "predicted_class", "confidence"
    )


def _training_label(label_name: str) -> Column:
    return F.when(F.col("data_split") == "train", F.col(label_name))


def _prepare_dataset(
    buildings: DataFrame,
    inputs: tuple,
    folder: str,
    label_name: str,
    label: Column,
    baseline: Column,
) -> tuple[DataFrame, object]:
    """Return each footprint's features, label and split, and the constant baseline (None without training rows)."""
    footprints, (numeric_columns, categorical_columns) = (
        extract_footprint_features(buildings),
        inputs,
    )
    encoder = fit_category_encoder(
        buildings.select(
            *(normalise_text(name).alias(name) for name in categorical_columns)
        ),
        categorical_columns,
    )
    dataset = with_features(footprints, numeric_columns, encoder).select(
        "id", "features", label.alias(label_name)
    )
    dataset, metrics = checkpoint_observing(
        dataset.withColumn("data_split", data_split(label_name)), guess=baseline
    )
    if metrics["guess"] is not None:
        encoder.save(f"{folder}/categories")
    return dataset, metrics["guess"]


def _apply_height_model(
    model: RandomForestRegressionModel, dataset: DataFrame
) -> DataFrame:
    return model.transform(dataset).withColumn("estimated_height", F.exp("prediction"))


def _apply_class_model(model: PipelineModel, dataset: DataFrame) -> DataFrame:
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_class",
        labels=model.stages[0].labels,
    )
    confidence = F.least(F.array_max(vector_to_array(F.col("probability"))), F.lit(1.0))
    return label_decoder.transform(model.transform(dataset)).withColumn(
        "confidence", confidence
    )


def _write_report(predictions: DataFrame, folder: str, **metrics: Column) -> None:
    columns = (metric.alias(name) for name, metric in metrics.items())
    report = predictions.where("data_split = 'test'").agg(
        F.count("*").alias("held_out"), *columns
    )
    report.write.json(f"{folder}/report")
