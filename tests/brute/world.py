"""An in-memory dataset and helpers for the brute-force reference implementations of the jobs."""

import math
import re
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal
from functools import cache, cached_property

import numpy as np
import pyarrow.parquet as pq

from parapet.kernels import hexgrid, utm
from tests.brute import geometry as g

SIDES = ("xmin", "ymin", "xmax", "ymax")


def finite_or_none(number):
    return number if number is not None and math.isfinite(number) else None


def normalise_text(text):
    return (text or "").strip(" \t\r\n").lower() or None


def rounded(number, places):
    return (
        None
        if number is None
        else float(
            Decimal(str(number)).quantize(Decimal(1).scaleb(-places), ROUND_HALF_UP)
        )
    )


def known(values):
    return [value for value in values if value is not None]


def mean(values):
    return sum(values) / len(values) if (values := known(values)) else None


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def valid_box(box):
    return (
        box
        if None not in box
        and -180 <= box[0] < box[2] <= 180
        and -90 <= box[1] < box[3] <= 90
        else None
    )


def components(nodes, edges):
    """Return the connected components as sets of nodes, using breadth-first search."""
    adjacency = defaultdict(set)
    result = []
    visited = set()
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for node in nodes:
        if node not in visited:
            component = frontier = {node}
            while (
                frontier := set().union(*(adjacency[member] for member in frontier))
                - component
            ):
                component = component | frontier
            result.append(component)
            visited |= component
    return result


@cache
def cell_at(point, resolution):
    return point and int(
        hexgrid.points_to_cells(np.array([complex(*point)]), resolution)[0]
    )


@cache
def adjacent(cell):
    return set(hexgrid.grid_disk(np.array([cell]), 1)[1].tolist()) - {cell}


def grid_distances(cell, radius):
    """Return the grid distance to every cell within ``radius``, using breadth-first search."""
    distances, frontier = {cell: 0}, {cell}
    for distance in range(1, radius + 1):
        frontier = (
            set(hexgrid.grid_disk(np.array(list(frontier)), 1)[1].tolist())
            - distances.keys()
        )
        distances |= dict.fromkeys(frontier, distance)
    return distances


@cache
def hexagon(cell):
    return [
        [
            g.ring(
                *dict.fromkeys(
                    (z.real, z.imag)
                    for z in hexgrid.corners(np.array([cell]))[0].tolist()
                )
            )
        ]
    ]


def hexagon_near(cell, lon):
    return [[[(x - 360 * round((x - lon) / 360), y) for x, y in hexagon(cell)[0][0]]]]


@cache
def centre(cell):
    point = hexgrid.cell_centres(np.array([cell]))[0]
    return float(point.real), float(point.imag)


def boxes_intersect(a, b):
    return a[0] <= b[2] and b[0] <= a[2] and a[1] <= b[3] and b[1] <= a[3]


def cells_intersecting_box(box, resolution):
    """Return every cell whose bounding box intersects ``box``."""
    cells = frontier = {cell_at(box[:2], resolution)}
    while frontier:
        candidates = set().union(*map(adjacent, frontier)) - cells
        frontier = {
            cell
            for cell in candidates
            if boxes_intersect(g.bounds(hexagon_near(cell, box[0])), box)
        }
        cells = cells | frontier
    return cells


def sample_cell_centres(box, resolution, step):
    """Sample a regular grid of points over the box and map each sampled cell to its centre."""
    lon, lat = np.mgrid[box[0] : box[2] + step : step, box[1] : box[3] + step : step]
    cells = np.unique(hexgrid.points_to_cells((lon + 1j * lat).ravel(), resolution))
    return {
        cell: (z.real, z.imag)
        for cell, z in zip(cells.tolist(), hexgrid.cell_centres(cells).tolist())
    }


class Row:
    """A table row with columns exposed as attributes; ``class`` is aliased as ``use``."""

    def __init__(self, columns):
        self.__dict__.update(columns, use=columns.get("class"))

    @cached_property
    def _decoded(self):
        shape, error = g.from_wkb(self.geometry)
        return shape, error or g.status_of(shape)

    @property
    def status(self):
        return self._decoded[1]

    @property
    def shape(self):
        return self._decoded[0] if self.status == "ok" else None

    @cached_property
    def centroid(self):
        return self.shape and g.centroid(self.shape)

    @cached_property
    def bounds(self):
        return self.shape and g.bounds(self.shape)

    @cached_property
    def in_metres(self):
        return g.transform_shape(self.shape, g.to_utm, g.utm_epsg(self.centroid))

    @cached_property
    def area(self):
        return self.measure(lambda: float(g.area(self.in_metres)))

    @cached_property
    def area_56s(self):
        return self.measure(
            lambda: float(g.area(g.transform_shape(self.shape, g.to_utm, 32756)))
        )

    @cached_property
    def box(self):
        stored = tuple(finite_or_none((self.bbox or {}).get(side)) for side in SIDES)
        return self.bounds if None in stored else stored

    @property
    def name(self):
        return (self.names or {}).get("primary")

    def measure(self, compute):
        return compute() if self.shape else 0.0 if self.status == "empty" else None

    def cell(self, resolution):
        return cell_at(self.centroid, resolution)

    def above(self, metres):
        return finite_or_none(self.height) is not None and self.height > metres


class Outline(Row):
    @cached_property
    def epsg(self):
        codes = {
            f"epsg:{code}": code
            for code in (4326, *range(32601, 32661), *range(32701, 32761))
        }
        return codes.get(normalise_text(self.crs))

    @cached_property
    def _decoded(self):
        shape, _ = g.from_wkb(self.geometry)
        if not self.epsg:
            return None, "bad_crs"
        if shape and self.epsg != 4326:
            shape = g.transform_shape(shape, _to_lon_lat, self.epsg)
        if not shape or g.status_of(shape) != "ok":
            return None, "unusable"
        return shape, "ok" if g.is_valid(shape) else "invalid"


def _to_lon_lat(points, epsg):
    if all(0 < x < 1e6 for x, _ in points):
        return g.from_utm(points, epsg)
    # The iterative inverse projection doesn't converge far outside the UTM zone (e.g. with swapped axes).
    lon_lat = utm.to_degrees(
        np.array([complex(*point) for point in points]), np.full(len(points), epsg)
    )
    return [(z.real, z.imag) for z in lon_lat.tolist()]


class ReferenceDataset:
    def __init__(self, data_dir):
        self.data_dir = data_dir
        self.buildings, self.changes = self.table("buildings"), self.table(
            "building_changes"
        )
        self.zones, self.districts = self.table("zones"), self.table("districts")
        self.outlines = self.table("traced_outlines", Outline)
        self.by_id = {row.id: row for row in self.buildings}
        self.footprints = [row for row in self.buildings if row.shape]
        self.distinct = [row for row in self.by_id.values() if row.shape]
        self.areas = [district for district in self.districts if district.shape]
        self.place_rows = self.table("places")
        for place in self.place_rows:
            has_valid_coords = (
                None not in (place.lon, place.lat)
                and abs(place.lon) <= 180
                and abs(place.lat) <= 90
            )
            place.point = (place.lon, place.lat) if has_valid_coords else None
        self.places = list(
            {place.place_id: place for place in self.place_rows}.values()
        )
        self.located = [place for place in self.places if place.point]
        for zone in self.zones:
            zone.rectangle = valid_box(tuple(getattr(zone, side) for side in SIDES))
        self._bounds = (
            np.array([row.bounds for row in self.distinct]).reshape(-1, 4).T.copy()
        )
        self.centroids = np.array([row.centroid for row in self.distinct])

    def table(self, name, row_class=Row):
        return [
            row_class(columns)
            for columns in pq.read_table(f"{self.data_dir}/{name}.parquet").to_pylist()
        ]

    def near(self, box):
        """Return the deduplicated footprints whose bounding boxes intersect ``box``."""
        xmin, ymin, xmax, ymax = self._bounds
        intersects = (
            (xmin <= box[2]) & (xmax >= box[0]) & (ymin <= box[3]) & (ymax >= box[1])
        )
        return [self.distinct[i] for i in np.flatnonzero(intersects)]

    @cached_property
    def cities(self):
        """The buildings that intersect each city's bounding box, ordered by city name."""
        by_city = {}
        for city in sorted(self.table("cities"), key=lambda city: city.city):
            bbox_match = re.fullmatch(",".join([r"\s*(-?[\d.]+)\s*"] * 4), city.bbox)
            extent = bbox_match and valid_box(tuple(map(float, bbox_match.groups())))
            by_city[city.city] = [
                row
                for row in self.buildings
                if extent and row.box and boxes_intersect(row.box, extent)
            ]
        return by_city

    @cached_property
    def city_footprints(self):
        return {
            city: [row for row in rows if row.shape]
            for city, rows in self.cities.items()
        }

    @cached_property
    def edits(self):
        """The deduplicated changes for each building id, oldest first."""
        deduplicated = {change.change_id: change for change in self.changes}.values()
        return group_by_key(
            sorted(
                deduplicated, key=lambda change: (change.changed_at, change.change_id)
            ),
            lambda c: c.id,
        )

    @cached_property
    def current(self):
        state = self.by_id | {key: changes[-1] for key, changes in self.edits.items()}
        return {
            key: row
            for key, row in state.items()
            if getattr(row, "change_kind", None) != "delete"
        }

    @cached_property
    def residents(self):
        """For each district, the deduplicated footprints whose centroid lies inside it."""
        return {
            district.district_id: [
                r
                for r in self.near(district.bounds)
                if g.position(r.centroid, district.shape) == "inside"
            ]
            for district in self.areas
        }

    @cached_property
    def touching(self):
        """The intersecting pairs of deduplicated footprints, with their spatial relation."""
        pairs = (
            (a, b) for a in self.distinct for b in self.near(a.bounds) if a.id < b.id
        )
        return [
            (a, b, relation)
            for a, b in pairs
            if (relation := g.relate(a.shape, b.shape))[0]
        ]

    def cells(self, resolution, rows=None):
        return group_by_key(
            self.footprints if rows is None else rows, lambda row: row.cell(resolution)
        )

    def scores(self, resolution):
        return {cell: heat(rows) for cell, rows in self.cells(resolution).items()}


def total_area(rows):
    return math.fsum(row.area for row in rows)


def heat(rows):
    return len(rows) * total_area(rows) / 1e6


def filter_by_rectangle(rows, box):
    if not box:
        return []
    candidates = (row for row in rows if row.shape and boxes_intersect(row.bounds, box))
    return [row for row in candidates if g.relate(row.shape, [[g.rectangle(*box)]])[0]]
