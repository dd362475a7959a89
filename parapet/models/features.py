"""Model features derived from a footprint's shape, attributes and neighbourhood."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parapet.functions import measures
from parapet.functions.values import finite_or_null, normalise_text
from parapet.operators.footprints import distinct_footprints
from parapet.operators.skew import join_summary
from parapet.session import checkpoint

TEXT_ATTRIBUTES = ("class", "subtype", "roof_material", "roof_shape")
SHAPE_FEATURES = ("area_sqm", "compactness", "vertex_count", "hole_count")
NEIGHBOURHOOD_FEATURES = tuple(
    f"{cell}_{stat}"
    for cell in ("block", "quarter")
    for stat in ("count", "sqm", "floors")
)
HOLDOUT_MODULUS = 5
_MISSING_SENTINEL = -1000.0


def extract_footprint_features(buildings: DataFrame) -> DataFrame:
    """Return one feature row per footprint. Neighbourhood features exclude height and class to avoid label leakage."""
    features = distinct_footprints(
        buildings,
        finite_or_null("height").alias("height"),
        "num_floors",
        "level",
        *(normalise_text(name).alias(name) for name in TEXT_ATTRIBUTES),
        area_sqm=measures.AREA,
        perimeter_m=measures.PERIMETER,
        vertex_count=measures.VERTEX_COUNT,
        hole_count=measures.HOLE_COUNT,
        block=measures.cell(10),
        quarter=measures.cell(8),
    )
    base_features = features = checkpoint(features)
    for cell in "block", "quarter":
        stats = {
            "count": F.count("*"),
            "sqm": F.avg("area_sqm"),
            "floors": F.avg("num_floors"),
        }
        cell_stats = base_features.groupBy(cell).agg(
            *(stat.alias(f"{cell}_{name}") for name, stat in stats.items())
        )
        features = join_summary(features, cell_stats, [cell])
    return features.withColumn(
        "compactness", F.try_divide("area_sqm", F.pow("perimeter_m", 2))
    )


def data_split(label_name: str) -> Column:
    """Return 'unlabelled' if the label is null, otherwise 'test' or 'train' based only on a hash of the id."""
    is_test = F.pmod(F.xxhash64("id"), F.lit(HOLDOUT_MODULUS)) == 0
    return (
        F.when(F.col(label_name).isNull(), "unlabelled")
        .when(is_test, "test")
        .otherwise("train")
    )


def fit_category_encoder(
    df: DataFrame, categorical_columns: Sequence[str]
) -> PipelineModel:
    """Fit a one-hot encoder for ``categorical_columns``. Nulls and unseen values share one extra category."""
    index_columns, one_hot_columns = (
        [f"_{name}_{suffix}" for name in categorical_columns]
        for suffix in ("number", "indicators")
    )
    indexer = StringIndexer(
        inputCols=list(categorical_columns),
        outputCols=index_columns,
        handleInvalid="keep",
    )
    encoder = OneHotEncoder(
        inputCols=index_columns, outputCols=one_hot_columns, dropLast=False
    )
    return Pipeline(stages=[indexer, encoder]).fit(df)


def with_features(
    df: DataFrame, numeric_columns: Sequence[str], encoder: PipelineModel
) -> DataFrame:
    """Add the ``features`` vector. Missing numeric values are filled with a sentinel that trees can split on."""
    imputed = {
        f"_{name}": F.coalesce(F.col(name).cast("double"), F.lit(_MISSING_SENTINEL))
        for name in numeric_columns
    }
    assembler = VectorAssembler(
        inputCols=[*imputed, *encoder.stages[-1].getOutputCols()], outputCol="features"
    )
    assembled = assembler.transform(encoder.transform(df.withColumns(imputed)))
    # Clear the metadata to treat one-hot features as continuous: the splits are identical and work with a single example.
    return assembled.select(*df.columns, "features").withMetadata("features", {})
