"""Glue between Spark columns, Arrow batches and NumPy arrays."""

from collections.abc import Callable, Collection
from functools import partial, wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parapet.functions.names import all_columns
from parapet.kernels.arrays import offsets
from parapet.kernels.shapes import NAN_POINT, in_lon_lat_range
from parapet.session import prepare_session


def make_arrow_udf(compute: Callable[..., pa.Array], return_type: str, name: str):
    """A scalar Arrow UDF that the executors can import."""
    prepare_session(SparkSession.active())

    def run(*columns: pa.Array) -> pa.Array:
        with np.errstate(
            all="ignore"
        ):  # Rows without a shape are NaN until they become null.
            return compute(*columns)

    run.__name__ = name
    return F.arrow_udf(run, return_type)


def column_function(
    return_type: str,
) -> Callable[[Callable[..., pa.Array]], Callable[..., Column]]:
    """Turn a function of Arrow arrays into a function of columns. Keyword arguments are passed as they are."""

    def decorate(compute):
        @wraps(compute)
        def call(*columns, **options):
            return make_arrow_udf(
                partial(compute, **options), return_type, compute.__name__
            )(*columns)

        return call

    return decorate


def with_struct_fields(
    df: DataFrame, struct: Column, replacing: Collection[str] = ()
) -> DataFrame:
    """Add a struct's fields as columns in place of those named in ``replacing``, computing the struct once.

    After a plain projection Catalyst would copy a UDF into every filter on its result. A one-row
    generator stops that, while filters on the other columns still reach the scan.
    """
    kept = all_columns(df, *replacing) if replacing else ["*"]
    return df.select(*kept, F.inline(F.array(struct)))


def numbers(column: pa.Array) -> np.ndarray:
    """Doubles, with NaN for null."""
    if pa.types.is_decimal(column.type):
        column = column.cast(
            pa.string()
        )  # Only the way through text is correctly rounded.
    return column.cast(pa.float64(), safe=False).to_numpy(zero_copy_only=False)


def integers(column: pa.Array) -> np.ndarray:
    """64-bit integers, with -1 for null."""
    return column.cast(pa.int64()).fill_null(-1).to_numpy()


def points_from_lon_lat(lon: pa.Array, lat: pa.Array) -> np.ndarray:
    """Points, with NaN for those that are null or off the globe."""
    points = numbers(lon) + 1j * numbers(lat)
    return np.where(in_lon_lat_range(points), points, NAN_POINT)


def to_nullable_array(values: np.ndarray, known: np.ndarray) -> pa.Array:
    return pa.array(values, mask=~(known & np.isfinite(values)))


def to_struct_array(
    known: np.ndarray | None = None, **fields: np.ndarray | pa.Array
) -> pa.StructArray:
    mask = None if known is None else pa.array(~known)
    return pa.StructArray.from_arrays(list(fields.values()), list(fields), mask=mask)


def to_list_array(
    row: np.ndarray, items: np.ndarray | pa.Array, known: np.ndarray
) -> pa.ListArray:
    """One list per row, from items that are sorted by their row."""
    bounds = offsets(np.bincount(row, minlength=len(known)))
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), items, mask=pa.array(~known)
    )
