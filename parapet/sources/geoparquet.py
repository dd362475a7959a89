"""Read and write GeoParquet.

Geometry is stored as WKB in a binary column, so reads use Spark's native Parquet scan with pushdown and pruning.
Spark's writer cannot add the ``geo`` footer metadata, so each task writes hidden staging files with PyArrow in a
single pass. Only files from successful task attempts are then committed by renaming them.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack
from functools import lru_cache, partial
from itertools import groupby
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet as pq
from pyspark.errors import PythonException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from parapet.functions import measures
from parapet.functions.arrow import column_function
from parapet.functions.names import quoted
from parapet.kernels.utm import LON_LAT_EPSG
from parapet.session import prepare_session, create_small_df
from parapet.sources import folders
from parapet.sources.tables import (
    SchemaError,
    read_parquet,
    require_columns,
    write_without_marker,
)

# PyArrow buffers a whole row group in memory, and every Python worker on an executor may hold one at once.
_ROW_GROUP_BYTES = 8 << 20
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Declared(NamedTuple):
    """Geometry metadata from a file's footer. ``epsg`` is None if the CRS is unknown or has no EPSG code."""

    primary_column: str = "geometry"
    epsg: int | None = LON_LAT_EPSG

    @classmethod
    def parse(cls, geo_metadata: str | bytes | None) -> "Declared":
        if not geo_metadata:
            return cls()
        geo = json.loads(geo_metadata)
        primary = geo["primary_column"]
        if "crs" not in geo["columns"][primary]:
            return cls(primary)
        crs = geo["columns"][primary]["crs"]
        crs_id = (
            "{authority}:{code}".format(**crs["id"])
            if isinstance(crs, dict) and "id" in crs
            else str(crs)
        )
        code = (
            crs_id.upper().replace("OGC:CRS84", str(LON_LAT_EPSG)).removeprefix("EPSG:")
        )
        return cls(primary, int(code) if code.isdecimal() else None)


class OutputCopy(NamedTuple):
    """Additional output folders written in the same pass, excluding the columns in ``without``."""

    folder_of: Mapping[str, str]
    without: Sequence[str] = ()


class _WriteTarget(NamedTuple):
    """An output schema and a function that maps partition values to a folder URI."""

    schema: pa.Schema
    uri_of: Callable[[tuple], str]


def read_geoparquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder of lon/lat footprints, with or without ``geo`` metadata, deriving ``bbox`` if missing.

    The primary column is renamed to ``geometry``, and any other CRS raises ``SchemaError``. The primary column, CRS and
    schema are read from a single file; use ``parapet.sources.deliveries`` to combine files that differ.
    """
    df = read_parquet(spark, path)
    primary, epsg = _read_geo_metadata(spark, path, folders.version(spark, path))
    if epsg != LON_LAT_EPSG:
        raise SchemaError(
            f"{path} is in {f'EPSG:{epsg}' if epsg else 'an unknown coordinate system'}, not in lon/lat"
        )
    if primary != "geometry":
        df = df.withColumnRenamed("geometry", "secondary_geometry").withColumnRenamed(
            primary, "geometry"
        )
    require_columns(df, geometry=BinaryType)
    return df if "bbox" in df.columns else measures.with_measures(df, bbox=measures.BOX)


@lru_cache(maxsize=256)
def _read_geo_metadata(spark: SparkSession, path: str, version: object) -> Declared:
    return Declared.parse(
        folders.read_footer_entry(
            spark, min(read_parquet(spark, path).inputFiles()), "geo"
        )
    )


def write_geoparquet(
    df: DataFrame,
    folder: str,
    replace: bool = False,
    partition_by: Sequence[str] = (),
    order_by: Sequence[Column | str] = (),
    geo: dict | None = None,
) -> None:
    """Write GeoParquet to a new folder, or overwrite one if ``replace`` is set, then write its completion marker.

    Staging files left by an interrupted write are hidden and do not block a retry. ``partition_by`` values must be
    path-safe. ``geo`` overrides the metadata for tables that do not use the default lon/lat ``geometry`` column.
    """
    spark = df.sparkSession
    schema = _file_schema(df.drop(*partition_by), geo)
    (uri,) = resolve_executor_uris(spark, [folder])
    _prepare_output_folder(spark, folder, replace)

    def build_partition_uri(values: tuple) -> str:
        return "/".join(
            [uri, *(f"{name}={value}" for name, value in zip(partition_by, values))]
        )

    if (
        not _write(
            df, [_WriteTarget(schema, build_partition_uri)], partition_by, order_by
        )
        and not partition_by
    ):
        _write_empty(spark, folder, schema)
    folders.mark_finished(spark, folder)


def write_geoparquet_folders(
    df: DataFrame,
    column: str,
    folders_by_value: Mapping[str, str],
    replace: Iterable[str] = (),
    order_by: Sequence[str] = (),
    copies: Sequence[OutputCopy] = (),
) -> None:
    """Write one folder per value of ``column`` in a single pass. The caller writes the completion markers.

    Only the folders in ``replace`` may already contain data.
    """
    spark, replace, targets, outputs = df.sparkSession, set(replace), [], []
    for paths, excluded in OutputCopy(folders_by_value), *copies:
        schema, uris = _file_schema(
            df.drop(column, *excluded), None
        ), resolve_executor_uris(spark, list(paths.values()))
        if conflicting_uris := {uri for _, uri, _ in outputs}.intersection(uris):
            raise ValueError(
                f"{min(conflicting_uris)} cannot hold both a table and its copy"
            )
        targets.append(
            _WriteTarget(
                schema, {(value,): uri for value, uri in zip(paths, uris)}.__getitem__
            )
        )
        outputs += [(folder, uri, schema) for folder, uri in zip(paths.values(), uris)]
    for folder, _, _ in outputs:
        _prepare_output_folder(spark, folder, folder in replace)
    written_uris = _write(df, targets, [column], order_by)
    for folder, uri, schema in outputs:
        if uri not in written_uris:
            _write_empty(spark, folder, schema)


def build_geo_metadata(columns: Sequence[str]) -> dict:
    """Build the GeoParquet metadata for a table. Omitting ``crs`` implies WGS84 lon/lat."""
    types = {"geometry": [], "centroid": ["Point"]}
    column_metadata = {
        name: {"encoding": "WKB", "geometry_types": types[name]}
        for name in types
        if name in columns
    }
    return {
        "version": "1.1.0",
        "primary_column": "geometry",
        "columns": column_metadata,
    }


def resolve_executor_uris(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """Resolve paths to URIs. PyArrow does not use the Hadoop configuration, so remote access is checked from a task."""
    uris = [folders.resolve_uri(spark, path) for path in paths]
    if remote := [(uri,) for uri in uris if not uri.startswith("file:")]:
        try:
            create_small_df(spark, remote, "uri string").select(
                _exists("uri")
            ).collect()
        except PythonException as error:
            raise OSError(
                f"Executors cannot reach {remote[0][0]}: {str(error).strip().splitlines()[-1]}"
            ) from None
    return uris


def file_system_of(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    scheme, _, path = uri.partition(":")
    if scheme == "file":
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(path, '/:@=')}"
    )


@column_function("boolean")
def _exists(uris: pa.Array) -> pa.Array:
    file_infos = (
        file_system.get_file_info(path)
        for file_system, path in map(file_system_of, uris.to_pylist())
    )
    return pa.array([info.type != pyarrow.fs.FileType.NotFound for info in file_infos])


def _file_schema(df: DataFrame, geo: dict | None) -> pa.Schema:
    geo = geo or build_geo_metadata(require_columns(df, geometry=BinaryType).columns)
    spark_schema: StructType = df.schema.toNullable()
    footer = {
        "geo": json.dumps(geo),
        "org.apache.spark.sql.parquet.row.metadata": spark_schema.json(),
    }
    return to_arrow_schema(spark_schema).with_metadata(footer)


def _prepare_output_folder(spark: SparkSession, folder: str, replace: bool) -> None:
    if folders.holds_data(spark, folder):
        # Delegate to Spark's save mode: an empty partitioned write either clears the folder or raises an error.
        write_without_marker(
            spark.range(0).selectExpr("id", "id AS part"), folder, replace, ["part"]
        )


def _write_empty(spark: SparkSession, folder: str, schema: pa.Schema) -> None:
    pq.write_table(schema.empty_table(), buffer := pa.BufferOutputStream())
    folders.write_bytes(
        spark, f"{folder}/part-empty.geo.parquet", buffer.getvalue().to_pybytes()
    )


def _write(
    df: DataFrame,
    targets: Sequence[_WriteTarget],
    keys: Sequence[str],
    order_by: Sequence,
) -> set[str]:
    """Write and commit the files, and return their folder URIs. The first target must include all output columns."""
    prepare_session(df.sparkSession)
    (schema, uri_of), *copies = targets
    sorted_df = df.sortWithinPartitions(*keys, *order_by) if keys or order_by else df
    # Alias columns by position because mapInArrow does not support dots in column names.
    aliased_cols = (
        F.col(quoted(name)).alias(f"_{i}") for i, name in enumerate(schema.names)
    )
    write_partition = partial(
        _write_files, schema=schema, keys=list(keys), uri_of=uri_of, copies=copies
    )
    files = (
        sorted_df.select(*keys, *aliased_cols)
        .mapInArrow(write_partition, "folder string, name string")
        .collect()
    )
    folders.rename_all(
        df.sparkSession,
        {f"{folder}/.{name}": f"{folder}/{name}" for folder, name in files},
    )
    return {folder for folder, _ in files}


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: list[str]
) -> Iterator[tuple[tuple, pa.Table]]:
    """Split sorted batches at partition key boundaries."""
    for batch in batches:
        rows, offset = pa.table(batch), 0
        for values, run in groupby(
            zip(*(rows[key].to_numpy().tolist() for key in keys))
            if keys
            else [()] * len(rows)
        ):
            yield values, rows.slice(offset, length := len(list(run))).drop_columns(
                keys
            )
            offset += length


def _write_row_groups(
    writers: Sequence[pq.ParquetWriter], tables: Iterable[pa.Table]
) -> None:
    """Buffer tables into row groups, flushing each one as it fills to keep memory usage bounded."""

    def flush(row_group: pa.Table) -> None:
        for writer in writers:
            writer.write_table(row_group.select(writer.schema.names))

    buffer, buffered_bytes = [], 0
    for table in tables:
        buffer.append(table)
        if (buffered_bytes := buffered_bytes + table.nbytes) >= _ROW_GROUP_BYTES:
            flush(pa.concat_tables(buffer))
            buffer, buffered_bytes = [], 0
    if buffer:
        flush(pa.concat_tables(buffer))


def _open_staging_writer(uri: str, name: str, schema: pa.Schema) -> pq.ParquetWriter:
    file_system, folder = file_system_of(uri)
    file_system.create_dir(folder)
    return pq.ParquetWriter(
        f"{folder}/.{name}", schema, file_system, write_page_index=True
    )


def _write_files(
    batches: Iterator[pa.RecordBatch],
    schema: pa.Schema,
    keys: list[str],
    uri_of: Callable,
    copies: Sequence = (),
):
    targets = [_WriteTarget(schema, uri_of), *copies]
    for values, chunks in groupby(
        _split_batches_by_key(batches, keys), lambda chunk: chunk[0]
    ):
        name = f"part-{uuid.uuid4().hex}.geo.parquet"
        with ExitStack() as stack:
            writers = [
                stack.enter_context(
                    _open_staging_writer(target.uri_of(values), name, target.schema)
                )
                for target in targets
            ]
            _write_row_groups(
                writers,
                (
                    table.rename_columns(schema.names).cast(schema)
                    for _, table in chunks
                ),
            )
        # Spark reuses Python workers, and Arrow's memory pool would otherwise retain the freed buffers in each one.
        pa.default_memory_pool().release_unused()
        yield pa.record_batch(
            {
                "folder": [target.uri_of(values) for target in targets],
                "name": [name] * len(targets),
            }
        )
