"""Shared Spark helpers for the text operators: size-bounded Arrow chunks, result columns and checkpoints."""

import hashlib
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from parapet.functions.arrow import with_struct_fields
from parapet.functions.names import all_columns
from parapet.kernels.arrays import offsets
from parapet.session import (
    checkpoint,
    new_work_folder,
    prepare_session,
    temporary_defaults,
)
from parapet.sources import folders

CHUNK_BYTES = 2 << 20

Columns = dict[str, np.ndarray | pa.Array | list]


def iter_chunk_slices(values: pa.Array, lot_bytes: int) -> Iterator[slice]:
    """Split a string or list column into row slices of about ``lot_bytes`` each to bound task memory."""
    if pa.types.is_struct(values.type):
        return iter_chunk_slices(values.field(0), lot_bytes)
    if pa.types.is_list(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64) * 4
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    split_points = np.flatnonzero(np.diff(offsets(sizes)[:-1] // lot_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(values)])
        if start < end
    )


def _batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def with_computed_columns(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema_ddl: str,
    *inputs: Column,
    lot_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to ``inputs``, replacing columns with the same names.

    Only the input columns are sent to Python, where they are processed in chunks sized by the first input.
    """
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for chunk in iter_chunk_slices(columns[0], lot_bytes):
                yield _batch(
                    compute(*(column[chunk] for column in columns)), arrow_schema
                ).to_struct_array()

    return with_struct_fields(
        df,
        F.arrow_udf(process_batches, spark_schema)(*inputs),
        replacing=_find_conflicting_columns(df.columns, spark_schema.names),
    )


def _find_conflicting_columns(columns: list[str], new_columns: list[str]) -> set[str]:
    new_names = {name.lower() for name in new_columns}
    return {name for name in columns if name.lower() in new_names}


def unpack_row(df: DataFrame) -> DataFrame:
    """Flatten the ``row`` struct and append the other columns, which replace fields with the same names.

    Operators that join nest the caller's columns in this struct to avoid name collisions with intermediate columns.
    """
    row_fields = df.schema["row"].dataType.names
    new_columns = [name for name in df.columns if name != "row"]
    replaced = _find_conflicting_columns(row_fields, new_columns)
    return df.select(
        *(
            F.col("row").getField(name).alias(name)
            for name in row_fields
            if name not in replaced
        ),
        *new_columns,
    )


def map_batches(
    df: DataFrame, compute: Callable[..., Iterator[Columns]], schema_ddl: str
) -> DataFrame:
    """Apply ``compute`` to each partition's Arrow batches, producing any number of output rows."""
    prepare_session(df.sparkSession)
    spark_schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(spark_schema)
    return df.mapInArrow(
        lambda batches: (_batch(columns, arrow_schema) for columns in compute(batches)),
        spark_schema,
    )


def map_chunks(
    df: DataFrame,
    compute: Callable[..., Columns],
    schema_ddl: str,
    lot_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``compute`` to chunks sized by the first column, producing any number of output rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch.column(0), lot_bytes):
                yield compute(*batch[chunk].columns)

    return map_batches(df, process_batches, schema_ddl)


def id_sort_key(name: str) -> Column:
    """Convert an integer ID column to a non-null join and sort key that orders nulls last."""
    return F.coalesce(F.col(name).cast("long"), F.lit(2**63 - 1))


def evaluate_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` or the lambdas inside it use it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def checkpoint_and_release(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder and let Spark clean up its upstream shuffle files."""
    with temporary_defaults(
        df.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return checkpoint(
            df.select("*")
        )  # Force a new plan, since the setting is read at plan creation.


def deterministic_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows deterministically by row hash.

    Rows are pre-filtered before the limit, which would otherwise collect ``max_rows`` rows from every task.
    """
    df, row_hash = checkpoint_and_release(df.distinct()), F.xxhash64(*all_columns(df))
    fraction = (2 * max_rows + 100) / max(df.count(), 1)
    return (
        df.where(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(max_rows)
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], score_col: str, limit: Column
) -> DataFrame:
    """Return the top ``limit`` distinct rows per group by descending ``score_col``, breaking ties by row hash.

    Group keys and scores must be low-cardinality and non-null. Row counts per score determine each group's cutoff, so
    at most ``limit`` scores per group are broadcast and roughly that many rows are ranked. A plain top-k would collect
    ``limit`` rows from every task.
    """
    columns = all_columns(df)
    row_hash = F.xxhash64(*all_columns(df))
    df = checkpoint_and_release(df.distinct())
    score_window = Window.partitionBy(*group_cols).orderBy(F.desc(score_col))
    score_counts = df.groupBy(*group_cols, score_col).agg(F.count("*").alias("_size"))
    score_counts = score_counts.withColumn(
        "_room", limit - F.sum("_size").over(score_window) + F.col("_size")
    ).where("_room > 0")
    fraction = (2 * F.col("_room") + 100) / F.col("_size")
    candidates = df.join(F.broadcast(score_counts), [*group_cols, score_col]).where(
        row_hash / 2.0**64 + 0.5 <= fraction
    )
    rank = F.row_number().over(score_window.orderBy(F.desc(score_col), row_hash))
    return (
        candidates.withColumn("_place", rank)
        .where(F.col("_place") <= limit)
        .select(*columns)
    )


def distribute_file(spark: SparkSession, content: bytes) -> str:
    """Distribute a small file to executors through the shared folder and return its ``SparkFiles`` name."""
    name = f"parapet-{hashlib.sha256(content).hexdigest()}"
    if not any(uri.endswith(name) for uri in spark.sparkContext.listFiles):
        spark.sparkContext.addFile(
            folders.write_bytes(
                spark, f"{new_work_folder(spark, 'file')}/{name}", content
            )
        )
    return name


def lists_from_offsets(
    list_offsets: np.ndarray,
    items: np.ndarray | pa.Array | None = None,
    **fields: np.ndarray,
) -> pa.ListArray:
    """Build a list array from ``list_offsets`` and ``items``, which defaults to structs of the given ``fields``."""
    if items is None:
        items = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(pa.array(list_offsets, pa.int32()), items)


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in ``lists.flatten()``, followed by the final end offset."""
    return offsets(pc.list_value_length(lists).fill_null(0).to_numpy())
