"""Convert between Arrow well-known binary (WKB) columns and ``Shapes``. Malformed input never raises."""

from enum import IntEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from parapet.kernels.arrays import expand_runs, indices_to_mask, offsets
from parapet.kernels.shapes import NAN_POINT, Shapes, in_lon_lat_range

# 2-D WKB geometry type codes, and the extended WKB (EWKB) flag indicating that an SRID follows.
POINT, POLYGON, MULTIPOLYGON = 1, 3, 6
HAS_SRID = 0x20000000


class GeometryStatus(IntEnum):
    """Validation status of a geometry. If several errors apply, the first one listed is reported."""

    OK = 0
    MISSING = 1
    WRONG_KIND = 2
    UNREADABLE = 3
    EMPTY = 4
    BAD_RING = 5
    OUT_OF_RANGE = 6
    NO_AREA = 7


def _unaligned_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a view whose element ``i`` is the value starting at byte offset ``i``."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )


class _PaddedBuffer:
    """The bytes of a binary column, zero-padded so that reading a header past the end is safe."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        _, bounds, data = column.buffers()
        bounds = np.frombuffer(bounds, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        self.missing = column.is_null().to_numpy(zero_copy_only=False)
        self.start, self.end = bounds[:-1], np.where(
            self.missing, bounds[:-1], bounds[1:]
        )
        self.data = np.concatenate(
            [np.frombuffer(data or b"", np.uint8), np.zeros(32, np.uint8)]
        )

    def integers(self, offset: np.ndarray, byte_order: np.ndarray) -> np.ndarray:
        values = _unaligned_view(self.data, "<u4")[offset]
        return np.where(byte_order == 0, values.byteswap(), values).astype(np.int64)

    def points(self, offset: np.ndarray, byte_order: np.ndarray) -> np.ndarray:
        values = _unaligned_view(self.data, "<c16")[offset]
        values[byte_order == 0] = values[byte_order == 0].byteswap()
        return values

    def kinds(self, offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Read the geometry type code of the header at each ``offset``, or -1 where there is no valid header."""
        byte_order = self.data[offset]
        return np.where(
            (offset + 5 <= end) & (byte_order <= 1),
            self.integers(offset + 1, byte_order),
            -1,
        )


def decode(column: pa.Array) -> tuple[Shapes, np.ndarray]:
    """Parse WKB polygons without validating their rings. Return the shapes and each row's parse status."""
    source = _PaddedBuffer(column)
    num_rows, end = len(column), source.end
    geom_type = source.kinds(source.start, end)
    byte_order = source.data[source.start]
    is_multi = geom_type == MULTIPOLYGON
    offset = source.start + 9 * is_multi
    num_parts = np.where(is_multi, source.integers(source.start + 5, byte_order), 1)
    parts_read = np.zeros(num_rows, int)
    rings_left = np.zeros(num_rows, int)
    readable = (is_multi | (geom_type == POLYGON)) & (offset <= end)

    # Vectorized across rows: each iteration parses one ring per row.
    ring_batches = [np.empty((5, 0), int)]
    rows = np.arange(num_rows)
    while len(
        rows := rows[
            readable[rows]
            & ((rings_left[rows] > 0) | (parts_read[rows] < num_parts[rows]))
        ]
    ):
        header_rows = rows[rings_left[rows] == 0]
        readable[header_rows] = (
            source.kinds(offset[header_rows], end[header_rows]) == POLYGON
        ) & (offset[header_rows] + 9 <= end[header_rows])
        byte_order[header_rows] = source.data[offset[header_rows]]
        rings_left[header_rows] = source.integers(
            offset[header_rows] + 5, byte_order[header_rows]
        )
        offset[header_rows] += 9
        parts_read[header_rows] += 1
        active_rows = rows[readable[rows] & (rings_left[rows] > 0)]
        length = source.integers(offset[active_rows], byte_order[active_rows])
        ring_batches.append(
            np.stack(
                [
                    active_rows,
                    parts_read[active_rows] - 1,
                    length,
                    offset[active_rows] + 4,
                    byte_order[active_rows],
                ]
            )
        )
        offset[active_rows] += 4 + 16 * length
        rings_left[active_rows] -= 1
        readable[active_rows] = offset[active_rows] <= end[active_rows]
    readable &= offset == end

    rings = np.concatenate(ring_batches, axis=1)
    rings = rings[:, readable[rings[0]]]
    ring_row, ring_part, length, first_byte, ring_byte_order = rings[
        :, np.argsort(rings[0], kind="stable")
    ]
    active_rows, position = expand_runs(length)
    points = source.points(
        first_byte[active_rows] + 16 * position, ring_byte_order[active_rows]
    )
    shapes = Shapes(points, length, ring_row, ring_part, is_multi)
    error_masks = [
        source.missing,
        ~np.isin(geom_type, (-1, POLYGON, MULTIPOLYGON)),
        ~readable,
        ~shapes.present,
    ]
    return shapes, np.select(
        error_masks,
        [
            GeometryStatus.MISSING,
            GeometryStatus.WRONG_KIND,
            GeometryStatus.UNREADABLE,
            GeometryStatus.EMPTY,
        ],
    )


def validate_shapes(
    shapes: Shapes, status: np.ndarray, projected: np.ndarray | bool = False
) -> tuple[Shapes, np.ndarray]:
    """Filter out invalid shapes and record the reason in the returned status array."""
    status = status.copy()

    def reject(is_invalid: np.ndarray, reason: GeometryStatus) -> Shapes:
        status[is_invalid & (status == GeometryStatus.OK)] = reason
        return shapes.only(~is_invalid)

    shapes = reject(
        indices_to_mask(shapes.ring_row[shapes.ring_length < 4], shapes.size),
        GeometryStatus.BAD_RING,
    )
    unclosed = (
        shapes.points[shapes.ring_start]
        != shapes.points[shapes.ring_start + shapes.ring_length - 1]
    )
    shapes = reject(
        indices_to_mask(shapes.ring_row[unclosed], shapes.size), GeometryStatus.BAD_RING
    )
    out_of_range = indices_to_mask(
        shapes.point_row[~in_lon_lat_range(shapes.points)], shapes.size
    )
    shapes = reject(
        out_of_range & np.logical_not(projected), GeometryStatus.OUT_OF_RANGE
    )
    return reject(~(shapes.area > 0), GeometryStatus.NO_AREA), status


def decode_usable_polygons(column: pa.Array) -> Shapes:
    """Decode a WKB column, keeping only the lon/lat polygons that pass validation."""
    return validate_shapes(*decode(column))[0]


def decode_points(column: pa.Array) -> np.ndarray:
    """Decode WKB points, returning NaN for any other value."""
    source = _PaddedBuffer(column)
    is_point = (source.kinds(source.start, source.end) == POINT) & (
        source.end - source.start == 21
    )
    return np.where(
        is_point, source.points(source.start + 5, source.data[source.start]), NAN_POINT
    )


def _column(data: np.ndarray, lengths: np.ndarray, is_valid: np.ndarray) -> pa.Array:
    buffers = [np.packbits(is_valid, bitorder="little"), offsets(lengths), data]
    return pa.Array.from_buffers(
        pa.large_binary(), len(is_valid), list(map(pa.py_buffer, buffers))
    ).cast(pa.binary())


def encode(shapes: Shapes) -> pa.Array:
    """Encode shapes as little-endian WKB. Rows without a shape become null."""
    row, is_shell = shapes.ring_row, shapes.is_shell
    is_multi_start = (np.diff(row, prepend=-1) != 0) & shapes.is_multi[row]
    ring_bytes = 9 * is_multi_start + 9 * is_shell + 4 + 16 * shapes.ring_length
    first_byte = np.cumsum(ring_bytes) - 16 * shapes.ring_length
    data = np.zeros(ring_bytes.sum() + 16, np.uint8)
    uint32_view = _unaligned_view(data, "<u4")

    def write_headers(offset: np.ndarray, geom_type: int, counts: np.ndarray) -> None:
        data[offset], uint32_view[offset + 1], uint32_view[offset + 5] = (
            1,
            geom_type,
            counts,
        )

    write_headers(
        first_byte[is_multi_start] - 22,
        MULTIPOLYGON,
        shapes.per_row(is_shell)[row[is_multi_start]],
    )
    write_headers(
        first_byte[is_shell] - 13,
        POLYGON,
        np.diff(np.flatnonzero(is_shell), append=len(row)),
    )
    uint32_view[first_byte - 4] = shapes.ring_length
    ring, position = expand_runs(shapes.ring_length)
    _unaligned_view(data, "<c16")[first_byte[ring] + 16 * position] = shapes.points
    return _column(data, shapes.per_row(ring_bytes).astype(int), shapes.present)


def encode_points(points: np.ndarray) -> pa.Array:
    """Encode points as little-endian WKB. NaN points become null."""
    records = np.empty(
        len(points), [("order", "u1"), ("kind", "<u4"), ("point", "<c16")]
    )
    records["order"], records["kind"], records["point"] = 1, POINT, points
    return _column(
        records.view(np.uint8), np.full(len(points), 21), np.isfinite(points)
    )


def with_srid(column: pa.Array, srid: np.ndarray) -> pa.Array:
    """Convert little-endian WKB to EWKB for rows with a non-zero ``srid``."""
    source = _PaddedBuffer(column)
    has_srid = (srid != 0) & ~source.missing
    header = np.empty(len(column), [("order", "u1"), ("kind", "<u4"), ("srid", "<u4")])
    header["order"], header["kind"], header["srid"] = (
        1,
        source.kinds(source.start, source.end) | HAS_SRID,
        srid,
    )
    return _replace_header(column, header, 5, has_srid)


def without_srid(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Strip the SRID added by ``with_srid``. Return plain WKB and each row's SRID (0 if absent)."""
    source = _PaddedBuffer(column)
    geom_type = source.kinds(source.start, source.end - 4)
    byte_order = source.data[source.start]
    has_srid = (geom_type >> 8 == HAS_SRID >> 8) & (byte_order == 1)
    header = np.empty(len(column), [("order", "u1"), ("kind", "<u4")])
    header["order"], header["kind"] = 1, geom_type & 255
    return _replace_header(
        column.cast(pa.binary()), header, 9, has_srid
    ), has_srid * source.integers(source.start + 5, byte_order)


def _replace_header(
    column: pa.Array, header: np.ndarray, old_length: int, mask: np.ndarray
) -> pa.Array:
    if not mask.any():
        return column
    new_header = _column(
        header.view(np.uint8), np.full(len(header), header.itemsize), mask
    )
    body = pc.binary_replace_slice(column, 0, old_length, b"")
    return pc.coalesce(pc.binary_join_element_wise(new_header, body, b""), column)
