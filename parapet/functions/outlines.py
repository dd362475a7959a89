"""Column functions that reproject hand-digitised polygons to lon/lat, then validate and repair them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from parapet.functions.arrow import column_function, integers, to_struct_array
from parapet.functions.values import normalise_text
from parapet.kernels import utm, validity, wkb
from parapet.kernels.arrays import indices_to_mask
from parapet.kernels.shapes import Shapes, in_lon_lat_range


def epsg_code(crs_col: str) -> Column:
    """Parse the EPSG code for lon/lat or a WGS84 UTM zone, ignoring case and padding. Other values return null."""
    pattern = "^epsg:(4326|32[67](?:0[1-9]|[1-5][0-9]|60))\\z"
    return F.regexp_extract(normalise_text(crs_col), pattern, 1).try_cast("int")


def _decode_to_lon_lat(geometry: pa.Array, epsg: pa.Array) -> tuple[Shapes, np.ndarray]:
    shapes, status = wkb.decode(geometry)
    codes = integers(epsg)
    shapes = shapes.only(codes > 0)
    src_epsg = codes[shapes.point_row]
    return (
        shapes.moved(
            utm.transform_points(
                shapes.points, src_epsg, np.full(len(src_epsg), utm.LON_LAT_EPSG)
            )
        ),
        status,
    )


def _filter_valid_shapes(shapes: Shapes) -> Shapes:
    usable_shapes, _ = wkb.validate_shapes(shapes, np.zeros(shapes.size, int))
    return usable_shapes.only(validity.is_valid(usable_shapes))


@column_function("struct<converted:binary,is_valid:boolean>")
def convert_and_check(geometry: pa.Array, epsg: pa.Array) -> pa.Array:
    """Reproject a geometry to lon/lat (null if the result is unusable) and check its OGC validity."""
    shapes, _ = wkb.validate_shapes(*_decode_to_lon_lat(geometry, epsg))
    return to_struct_array(
        converted=wkb.encode(shapes), is_valid=validity.is_valid(shapes)
    )


@column_function("binary")
def to_lon_lat(geometry: pa.Array, epsg: pa.Array) -> pa.Array:
    """Reproject a geometry to lon/lat, returning null if the result is unusable."""
    return wkb.encode(wkb.validate_shapes(*_decode_to_lon_lat(geometry, epsg))[0])


@column_function("struct<mended:binary,repair:string>")
def convert_and_mend(geometry: pa.Array, epsg: pa.Array) -> pa.Array:
    """Return a valid lon/lat geometry and the least invasive repair needed: 'none', 'closed' or 'rebuilt'.

    Both fields are null if the geometry cannot be repaired.
    """
    shapes, _ = _decode_to_lon_lat(geometry, epsg)
    shapes = shapes.only(
        ~indices_to_mask(
            shapes.point_row[~in_lon_lat_range(shapes.points)], shapes.size
        )
    )
    repair_steps = {
        "none": lambda x: x,
        "closed": validity.closed,
        "rebuilt": validity.rebuilt,
    }
    results = []
    applied_repairs = np.full(shapes.size, None)
    for name, repair_func in repair_steps.items():
        shapes = repair_func(shapes)
        valid_shapes = _filter_valid_shapes(shapes)
        results.append(wkb.encode(valid_shapes))
        applied_repairs[valid_shapes.present] = name
        shapes = shapes.only(~valid_shapes.present)
    return to_struct_array(
        mended=pc.coalesce(*results), repair=pa.array(applied_repairs, pa.string())
    )
