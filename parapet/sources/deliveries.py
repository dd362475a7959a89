"""Combine third-party GeoParquet files with differing geometry columns and coordinate reference systems (CRS)."""

from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.functions.arrow import column_function, with_struct_fields
from parapet.functions.measures import parse_crs
from parapet.functions.names import quoted
from parapet.functions.outlines import to_lon_lat
from parapet.session import create_small_df
from parapet.sources.geoparquet import Declared, file_system_of, resolve_executor_uris


class Delivery(NamedTuple):
    """A group of files whose footers declare the same primary geometry column and CRS."""

    epsg: int | None
    primary_column: str
    row_count: int
    files: list[str]

    @property
    def refusal(self) -> str | None:
        if self.epsg is None:
            return "The coordinate system is unknown"
        return (
            None
            if parse_crs(f"EPSG:{self.epsg}")
            else f"EPSG:{self.epsg} is neither lon/lat nor a WGS84 UTM zone"
        )


@column_function("struct<primary_column:string,epsg:bigint,row_count:bigint>")
def _footer(uris: pa.Array) -> pa.Array:
    footers = (
        pq.read_metadata(path, filesystem=fs)
        for fs, path in map(file_system_of, uris.to_pylist())
    )
    rows = [
        (*Declared.parse((footer.metadata or {}).get(b"geo")), footer.num_rows)
        for footer in footers
    ]
    return pa.array(
        rows,
        pa.struct(
            {"primary_column": pa.string(), "epsg": pa.int64(), "row_count": pa.int64()}
        ),
    )


def find_deliveries(spark: SparkSession, folder: str) -> list[Delivery]:
    """Group the Parquet files under ``folder`` by CRS and primary column, reading their footers on the executors."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    files = with_struct_fields(
        reader.load(resolve_executor_uris(spark, [folder])).select("path"),
        _footer("path"),
    )
    groups = files.groupBy("epsg", "primary_column").agg(
        F.sum("row_count"), F.collect_list("path")
    )
    return [Delivery(*row) for row in groups.collect()]


def union_deliveries(spark: SparkSession, deliveries: list[Delivery]) -> DataFrame:
    """Union the deliveries that have a supported CRS, adding ``delivered_epsg`` and ``delivered_column``.

    The primary column is reprojected to lon/lat as ``geometry``, with unusable values set to null.
    Other columns are matched by name.
    """
    layers = [
        create_small_df(
            spark, [], "geometry binary, delivered_epsg int, delivered_column string"
        )
    ]
    for epsg, primary_col, _, files in (
        delivery for delivery in deliveries if not delivery.refusal
    ):
        df = spark.read.option("mergeSchema", True).parquet(*files)
        df = df.withColumn(primary_col, to_lon_lat(quoted(primary_col), F.lit(epsg)))
        if primary_col != "geometry":
            df = df.withColumnRenamed(
                "geometry", "secondary_geometry"
            ).withColumnRenamed(primary_col, "geometry")
        layers.append(
            df.withColumns(
                {"delivered_epsg": F.lit(epsg), "delivered_column": F.lit(primary_col)}
            )
        )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), layers)
