"""Read and write directories of newline-delimited GeoJSON features using Spark's JSON data source."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_features(
    df: DataFrame,
    folder: str,
    id_col: str,
    vertices_col: str,
    properties: Sequence[str],
    replace: bool = False,
) -> None:
    """Write one polygon feature per row. An existing ``folder`` is an error unless ``replace`` is set to overwrite it.

    ``vertices_col`` names an array of lon/lat structs in counter-clockwise order; this function closes the ring.
    """
    ring = F.transform(
        F.concat(vertices_col, F.slice(vertices_col, 1, 1)),
        lambda point: F.array(point.lon, point.lat),
    )
    features = df.select(
        F.lit("Feature").alias("type"),
        F.col(id_col).alias("id"),
        F.struct(
            F.lit("Polygon").alias("type"), F.array(ring).alias("coordinates")
        ).alias("geometry"),
        F.struct(*properties).alias("properties"),
    )
    features.write.mode("overwrite" if replace else "errorifexists").json(
        folder, ignoreNullFields=False
    )


def read_features(
    spark: SparkSession, folder: str, properties_schema: str
) -> DataFrame:
    """Read polygon features as ``id``, ``rings`` of [lon, lat] pairs, and one column per property."""
    schema = f"""
        id STRING, geometry STRUCT<coordinates: ARRAY<ARRAY<ARRAY<DOUBLE>>>>, properties STRUCT<{properties_schema}>
    """
    features = spark.read.json(folder, schema, mode="FAILFAST")
    return features.select(
        "id", F.col("geometry.coordinates").alias("rings"), "properties.*"
    )
