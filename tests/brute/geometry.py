"""Per-shape reference geometry using exact rational arithmetic. A shape is a list of polygons, each a list of rings."""

import math
import struct
from bisect import bisect_left, bisect_right
from fractions import Fraction
from functools import cache
from itertools import combinations, pairwise, product

import numpy as np

SCALE = 2**80
A, FLATTENING = 6378137.0, 1 / 298.257223563
ECCENTRICITY = math.sqrt(FLATTENING * (2 - FLATTENING))
NODES, WEIGHTS = np.polynomial.legendre.leggauss(16)


def ring(*points):
    return [*points, points[0]]


def rectangle(xmin, ymin, xmax, ymax):
    return ring((xmin, ymin), (xmax, ymin), (xmax, ymax), (xmin, ymax))


def to_wkb(shape, order="<", multi=None):
    def pack_header(geom_type, count):
        return struct.pack(f"{order}BII", order == "<", geom_type, count)

    def pack_ring(vertices):
        return struct.pack(
            f"{order}I{2 * len(vertices)}d",
            len(vertices),
            *(c for vertex in vertices for c in vertex),
        )

    polygons = b"".join(
        pack_header(3, len(rings)) + b"".join(map(pack_ring, rings)) for rings in shape
    )
    return (
        pack_header(6, len(shape)) + polygons if multi or len(shape) != 1 else polygons
    )


def wkb_geometry_type(data):
    return (
        struct.unpack_from("<I" if data[0] else ">I", data, 1)[0]
        if len(data) >= 5 and data[0] < 2
        else None
    )


def from_wkb(data):
    """Parse WKB, returning ``(shape, None)`` on success or ``(None, reason)`` on failure."""
    if data is None:
        return None, "missing"
    if wkb_geometry_type(data) not in (None, 3, 6):
        return None, "wrong_kind"
    offset = 0

    def read_values(fmt):
        nonlocal offset
        values = struct.unpack_from(fmt, data, offset)
        offset += struct.calcsize(fmt)
        return values

    def read_geometry(allowed_types):
        order = "><"[read_values("B")[0]]
        geom_type, count = read_values(f"{order}II")
        if geom_type not in allowed_types:
            raise IndexError
        if geom_type == 6:
            return [polygon for _ in range(count) for polygon in read_geometry([3])]
        return [
            [
                [read_values(f"{order}dd") for _ in range(*read_values(f"{order}I"))]
                for _ in range(count)
            ]
        ]

    try:
        shape = read_geometry([3, 6])
    except (struct.error, IndexError):
        return None, "unreadable"
    return (shape, None) if offset == len(data) else (None, "unreadable")


def get_rings(shape):
    return [vertices for polygon in shape for vertices in polygon]


def get_edges(shape):
    return [
        (p, q) for vertices in get_rings(shape) for p, q in pairwise(vertices) if p != q
    ]


def status_of(shape):
    rings = get_rings(shape)
    if not rings:
        return "empty"
    if any(len(vertices) < 4 or vertices[0] != vertices[-1] for vertices in rings):
        return "bad_ring"
    if not all(
        abs(x) <= 180 and abs(y) <= 90 for vertices in rings for x, y in vertices
    ):
        return "out_of_range"
    return "ok" if area(shape) > 0 else "no_area"


@cache
def exact(point):
    """Convert a point to fixed-point integers in units of ``1 / SCALE``, which is lossless for all test coordinates."""
    return int(point[0] * SCALE), int(point[1] * SCALE)


def moments(shape):
    """Return twice the area and six times the first moments of area, in fixed-point units."""
    totals = [0, 0, 0]
    for polygon in shape:
        for ring_index, vertices in enumerate(polygon):
            terms = [
                (x * v - u * y, x + u, y + v)
                for (x, y), (u, v) in pairwise(map(exact, vertices))
            ]
            sums = (
                sum(c for c, _, _ in terms),
                sum(c * x for c, x, _ in terms),
                sum(c * y for c, _, y in terms),
            )
            sign = (-1 if ring_index else 1) * ((sums[0] > 0) - (sums[0] < 0))
            totals = [acc + sign * value for acc, value in zip(totals, sums)]
    return totals


def area(shape):
    return Fraction(moments(shape)[0], 2 * SCALE**2)


def centroid(shape):
    twice_area, x, y = moments(shape)
    return x / (3 * twice_area * SCALE), y / (3 * twice_area * SCALE)


def bounds(shape):
    xs, ys = zip(*(vertex for vertices in get_rings(shape) for vertex in vertices))
    return min(xs), min(ys), max(xs), max(ys)


def turn(a, b, p):
    (ax, ay), (bx, by), (px, py) = exact(a), exact(b), exact(p)
    return (bx - ax) * (py - ay) - (by - ay) * (px - ax)


def on_edge(p, edge):
    a, b = edge
    return (
        (p[0] - a[0]) * (p[0] - b[0]) <= 0
        and (p[1] - a[1]) * (p[1] - b[1]) <= 0
        and turn(a, b, p) == 0
    )


def cross_properly(e, f):
    if max(e) < min(f) or max(f) < min(e):
        return False
    return turn(*e, f[0]) * turn(*e, f[1]) < 0 and turn(*f, e[0]) * turn(*f, e[1]) < 0


def _heights_in_slabs(edges, x_splits):
    """Return, for each slab between consecutive splits, the sorted y values where edges cross its midline."""
    crossings = [[] for _ in x_splits[1:]]
    for (x, y), (u, v) in (sorted(map(exact, edge)) for edge in edges):
        for slab in range(bisect_left(x_splits, x), bisect_right(x_splits, u) - 1):
            twice_mid_x = x_splits[slab] + x_splits[slab + 1]
            crossings[slab].append(
                Fraction(
                    y * (2 * u - twice_mid_x) + v * (twice_mid_x - 2 * x), 2 * (u - x)
                )
            )
    return map(sorted, crossings)


_EDGE_SPAN_CACHE = {}


def _edges_in_x_range(shape, xmin, xmax):
    """Return the edges whose x extent overlaps ``[xmin, xmax]``. Edge extents are cached for large boundaries."""
    if len(shape[0][0]) < 20:
        return [
            (p, q)
            for p, q in get_edges(shape)
            if max(p[0], q[0]) >= xmin and min(p[0], q[0]) <= xmax
        ]
    if id(shape) not in _EDGE_SPAN_CACHE:
        _EDGE_SPAN_CACHE[id(shape)] = (
            shape,
            get_edges(shape),
            np.sort(np.array(get_edges(shape))[:, :, 0]).T.copy(),
        )
    _, edges, (edge_xmin, edge_xmax) = _EDGE_SPAN_CACHE[id(shape)]
    return [edges[i] for i in np.flatnonzero((edge_xmax >= xmin) & (edge_xmin <= xmax))]


def position(point, shape):
    edges = _edges_in_x_range(shape, point[0], point[0])
    if any(on_edge(point, edge) for edge in edges):
        return "boundary"
    spanning = (
        sorted(edge)
        for edge in edges
        if (edge[0][0] <= point[0]) != (edge[1][0] <= point[0])
    )
    candidates = ((p, q) for p, q in spanning if max(p[1], q[1]) > point[1])
    return (
        "inside"
        if sum(
            min(p[1], q[1]) > point[1] or turn(p, q, point) < 0 for p, q in candidates
        )
        % 2
        else "outside"
    )


def shared_area(a, b):
    """Return the intersection area of two shapes. Pass the smaller shape as ``a``."""
    xmin, ymin, xmax, ymax = bounds(a)
    edges_a = get_edges(a)
    edges_b = _edges_in_x_range(b, xmin, xmax)
    if all(min(p[1], q[1]) > ymax or max(p[1], q[1]) < ymin for p, q in edges_b):
        return area(a) if position(edges_a[0][0], b) == "inside" else 0
    return _area_by_slabs(tuple(edges_a), tuple(edges_b), xmin, xmax)


@cache
def _area_by_slabs(first, second, xmin, xmax):
    """Compute the intersection area by decomposing the plane into vertical slabs in which no edges cross."""
    x_splits = {
        exact(p)[0] for edge in first + second for p in edge if xmin <= p[0] <= xmax
    }
    for e, f in product(first, second):
        if cross_properly(e, f):
            det0, det1 = turn(*f, e[0]), turn(*f, e[1])
            x_splits.add(
                Fraction(exact(e[1])[0] * det0 - exact(e[0])[0] * det1, det0 - det1)
            )
    total, x_splits = 0, sorted(x_splits)
    for (left, right), ys, vs in zip(
        pairwise(x_splits),
        _heights_in_slabs(first, x_splits),
        _heights_in_slabs(second, x_splits),
    ):
        spans = product(zip(ys[::2], ys[1::2]), zip(vs[::2], vs[1::2]))
        total += (right - left) * sum(
            min(b, d) - max(a, c) for (a, b), (c, d) in spans if a < d and c < b
        )
    return Fraction(total, SCALE**2)


def relate(a, b):
    """Return the predicates ``(intersects, interiors_intersect, contains, within)`` for ``a`` relative to ``b``."""
    overlap = shared_area(a, b)
    if overlap:
        could_contain = all(x <= y for x, y in zip(bounds(a)[:2], get_rings(b)[0][0]))
        return True, True, could_contain and overlap == area(b), overlap == area(a)
    edges_b = _edges_in_x_range(b, bounds(a)[0], bounds(a)[2])
    return (
        any(
            on_edge(e[0], f) or on_edge(f[0], e)
            for e, f in product(get_edges(a), edges_b)
        ),
        False,
        False,
        False,
    )


def overlap_ratio(a, b):
    overlap = shared_area(a, b)
    return float(overlap / (area(a) + area(b) - overlap))


def rim(shapes, epsilon=1e-12):
    """Return the union's boundary segments, interior on the left, by sampling on both sides of each midpoint."""
    edges = [edge for shape in shapes for edge in get_edges(shape)]
    boxes = list(map(bounds, shapes))
    segments = set()

    def is_covered(x, y):
        candidates = (
            shape
            for shape, box in zip(shapes, boxes)
            if box[0] < x < box[2] and box[1] < y < box[3]
        )
        return any(position((x, y), shape) != "outside" for shape in candidates)

    for e in edges:
        split_points = {f[0] for f in edges if on_edge(f[0], e)}
        for f in (f for f in edges if cross_properly(e, f)):
            det0, det1 = turn(*f, e[0]), turn(*f, e[1])
            split_points.add(
                tuple(
                    (q * det0 - p * det1) / ((det0 - det1) * SCALE)
                    for p, q in zip(*map(exact, e))
                )
            )
        for p, q in pairwise(sorted(split_points)):
            x, y, step = (p[0] + q[0]) / 2, (p[1] + q[1]) / 2, epsilon / math.dist(p, q)
            left, right = (
                is_covered(x - delta * (q[1] - p[1]), y + delta * (q[0] - p[0]))
                for delta in (step, -step)
            )
            if left != right:
                segments.add((p, q) if left else (q, p))
    return segments


def is_valid(shape):
    rings = [
        (part, get_edges([[vertices]]))
        for part, polygon in enumerate(shape)
        for vertices in polygon
    ]
    edges = [
        (ring_index, edge)
        for ring_index, (_, ring_edges) in enumerate(rings)
        for edge in ring_edges
    ]
    touch_graph = set()
    for (i, e), (j, f) in combinations(edges, 2):
        touches = {
            p for p, edge in ((e[0], f), (f[0], e)) if p != edge[1] and on_edge(p, edge)
        }
        common_points = {p for p in (*e, *f) if on_edge(p, e) and on_edge(p, f)}
        if cross_properly(e, f) or len(common_points) > 1 or (touches and i == j):
            return False
        touch_graph |= {
            (index, (rings[i][0], p))
            for p in touches
            for index in (i, j)
            if rings[i][0] == rings[j][0]
        }
    components = {}
    for u, v in touch_graph:
        if components.setdefault(u, {u}) is components.setdefault(v, {v}):
            return False
        components |= dict.fromkeys(
            components[u] | components[v], components[u] | components[v]
        )
    shape = [polygon for polygon in shape if polygon]
    return (
        all(area([[vertices]]) for vertices in get_rings(shape))
        and all(
            shared_area([[hole]], [[shell]]) == area([[hole]])
            for shell, *holes in shape
            for hole in holes
        )
        and not any(
            shared_area([[g]], [[h]])
            for _, *holes in shape
            for g, h in combinations(holes, 2)
        )
        and not any(shared_area([p], [q]) for p, q in combinations(shape, 2))
    )


def utm_epsg(point):
    return (32700 if point[1] < 0 else 32600) + min(
        math.floor((point[0] + 180) / 6) + 1, 60
    )


def to_utm(points, epsg):
    """Project to UTM using the Transverse Mercator definition: the meridian arc integrated to a complex latitude."""
    lon, lat = np.radians(
        np.array(points, float).reshape(-1, 2) - (6 * (epsg % 100) - 183, 0)
    ).T
    isometric = (
        np.arcsinh(np.tan(lat))
        - ECCENTRICITY * np.arctanh(ECCENTRICITY * np.sin(lat))
        + 1j * lon
    )
    complex_lat = lat + 0j
    for _ in range(12):
        complex_lat = np.arctan(
            np.sinh(
                isometric
                + ECCENTRICITY * np.arctanh(ECCENTRICITY * np.sin(complex_lat))
            )
        )
    integrand = (
        1 - (ECCENTRICITY * np.sin(complex_lat[:, None] * (NODES + 1) / 2)) ** 2
    ) ** -1.5
    arc = 0.9996 * A * (1 - ECCENTRICITY**2) * complex_lat / 2 * (integrand @ WEIGHTS)
    return list(
        zip(
            (500_000 + arc.imag).tolist(),
            (arc.real + (10_000_000 if epsg > 32700 else 0)).tolist(),
        )
    )


def from_utm(points, epsg):
    target = np.array(points, float).reshape(-1, 2)
    estimate = np.column_stack(
        [np.full(len(target), 6 * (epsg % 100) - 183.0), np.zeros(len(target))]
    )
    for _ in range(30):
        step = (target - np.array(to_utm(estimate, epsg)).reshape(-1, 2)) / 111_000
        estimate += np.column_stack(
            [step[:, 0] / np.cos(np.radians(estimate[:, 1])), step[:, 1]]
        )
    return [tuple(point) for point in estimate.tolist()]


def transform_shape(shape, transform, epsg):
    return [[transform(vertices, epsg) for vertices in polygon] for polygon in shape]


def distance(point, shape):
    if position(point, shape) != "outside":
        return 0.0

    def distance_to_edge(a, b):
        projection = (
            sum((point[k] - a[k]) * (b[k] - a[k]) for k in (0, 1))
            / math.dist(a, b) ** 2
        )
        return math.dist(
            point, [a[k] + min(max(projection, 0), 1) * (b[k] - a[k]) for k in (0, 1)]
        )

    return min(distance_to_edge(*edge) for edge in get_edges(shape))


def great_circle_distance(point, targets):
    (lon, lat), (lons, lats) = np.radians(point), np.radians(targets).reshape(-1, 2).T
    haversine = (
        np.sin((lats - lat) / 2) ** 2
        + np.cos(lat) * np.cos(lats) * np.sin((lons - lon) / 2) ** 2
    )
    return 2 * 6_371_008.8 * np.arcsin(np.sqrt(np.minimum(haversine, 1)))
