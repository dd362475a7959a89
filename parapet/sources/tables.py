"""Read and write plain Parquet. Each input table is a file or folder named ``<table>.parquet`` in the data folder."""

import uuid
from collections.abc import Collection, Sequence
from functools import lru_cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from parapet.session import temporary_defaults
from parapet.sources import folders

ID_TYPES = (IntegralType, StringType)

_BUILDING_FIELDS = """
    geometry BINARY, bbox STRUCT<xmin: DOUBLE, xmax: DOUBLE, ymin: DOUBLE, ymax: DOUBLE>,
    height DOUBLE, num_floors INT, level INT, class STRING, subtype STRING,
    roof_material STRING, roof_shape STRING, facade_color STRING,
    names STRUCT<primary: STRING, common: MAP<STRING, STRING>>, source_id BIGINT
"""
BUILDINGS_SCHEMA = f"id BIGINT, {_BUILDING_FIELDS}, update_time TIMESTAMP"
CHANGES_SCHEMA = f"""
    change_id BIGINT, id BIGINT, change_kind STRING, changed_at TIMESTAMP, received_at TIMESTAMP, {_BUILDING_FIELDS}
"""


class SchemaError(ValueError):
    """Raised when a required column is missing or has an unexpected type."""


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder. Schema inference runs a job, so the result is cached until the data changes."""
    return spark.read.schema(
        _infer_schema(spark, path, folders.version(spark, path))
    ).parquet(path)


@lru_cache(maxsize=256)
def _infer_schema(spark: SparkSession, path: str, version: object) -> StructType:
    return spark.read.parquet(path).schema


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, table))


def write_without_marker(
    df: DataFrame,
    folder: str,
    replace: bool,
    partition_by: Sequence[str] = (),
    scope: str = "static",
) -> None:
    """Write Parquet, leaving the completion marker to the caller.

    Fails if the folder exists unless ``replace`` is set. ``scope`` is the partition overwrite mode: 'dynamic'
    overwrites only the partitions present in ``df``.
    """
    writer = df.write.mode("overwrite" if replace else "errorifexists").partitionBy(
        *partition_by
    )
    writer = writer.option("partitionOverwriteMode", scope)
    # Spark defaults to the deprecated INT96 timestamp type, which other readers interpret as local time.
    with temporary_defaults(
        df.sparkSession, {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
    ):
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(folder)


def write_parquet(df: DataFrame, folder: str, replace: bool = False) -> None:
    """Write Parquet with a completion marker, even if markers are disabled on the cluster.

    A new folder is staged under a temporary name and renamed on success, so an interrupted write can be retried.
    """
    spark, (parent, separator, name) = df.sparkSession, folder.rstrip("/").rpartition(
        "/"
    )
    is_new = not replace and not folders.exists(spark, folder)
    write_path = f"{parent}{separator}_{name}-{uuid.uuid4().hex}" if is_new else folder
    write_without_marker(df, write_path, replace)
    folders.mark_finished(spark, write_path)
    if is_new:
        folders.rename_all(spark, {write_path: folder})


def overwrite_partitions(
    df: DataFrame, root: str, column: str, values: Collection
) -> None:
    """Overwrite only the ``root/column=value`` partitions, in one pass and without completion markers.

    Partitions with no rows get an empty file that preserves the schema.
    """
    observation = Observation()
    observed_df = df.observe(observation, F.collect_set(column).alias("values"))
    write_without_marker(
        observed_df, root, replace=True, partition_by=[column], scope="dynamic"
    )
    for value in set(values) - set(observation.get["values"]):
        write_without_marker(
            df.drop(column).limit(0), f"{root}/{column}={value}", replace=True
        )


def require_columns(
    df: DataFrame, **expected: type[DataType] | tuple[type[DataType], ...]
) -> DataFrame:
    """Validate column names and types using only the schema, without reading any rows."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        (
            f"{name} has type {actual_types[name].simpleString()}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, allowed_types in expected.items()
        if not isinstance(actual_types.get(name), allowed_types)
    ]
    if errors:
        raise SchemaError(f"Unexpected input: column {'; column '.join(errors)}")
    return df
