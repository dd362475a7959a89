"""Expected output rows for each job, as tuples in the job's column order."""

import math
import statistics
import unicodedata
from collections import Counter
from datetime import UTC, datetime, timedelta
from itertools import pairwise

import numpy as np

from parapet.kernels import hexgrid
from tests.brute import geometry as g
from tests.brute.world import (
    SIDES,
    adjacent,
    boxes_intersect,
    cell_at,
    cells_intersecting_box,
    centre,
    sample_cell_centres,
    components,
    finite_or_none,
    group_by_key,
    heat,
    hexagon,
    hexagon_near,
    filter_by_rectangle,
    known,
    mean,
    normalise_text,
    rounded,
    grid_distances,
    total_area,
)

SYDNEY = (150.5, -34.2, 151.5, -33.5)
CBDS = {
    "sydney": (151.19, -33.88, 151.22, -33.86),
    "melbourne": (144.95, -37.82, 144.98, -37.80),
    "brisbane": (153.02, -27.48, 153.05, -27.45),
    "perth": (115.84, -31.96, 115.87, -31.93),
}
STUDY_AREA = [
    [
        g.ring(
            (150.7, -34.3),
            (151.7, -34.3),
            (151.7, -33.4),
            (151.205, -33.87),
            (150.7, -33.4),
        ),
        g.rectangle(151.19, -33.88, 151.22, -33.872),
    ]
]

EXPECTED = {}


def expected(restatement):
    EXPECTED[restatement.__name__] = restatement
    return restatement


def view_name(city):
    return "buildings_" + city.replace(" ", "_")


def lon_lat(row):
    return row.centroid or (None, None)


def h3_cell_ids(row):
    return row.cell(7), row.cell(8), row.cell(9)


def cell_count(rows, resolution):
    return len({row.cell(resolution) for row in rows} - {None})


def mode_with_count(values):
    return min(
        Counter(values).items(),
        key=lambda item: (-item[1], item[0]),
        default=(None, None),
    )


def heat_rows(cells, get_area, limit):
    rows = []
    for cell, members in cells.items():
        areas = known(map(get_area, members))
        metrics = (
            (sum(areas), mean(areas), len(members) * sum(areas) / 1e6)
            if areas
            else (None, None, None)
        )
        rows.append((cell, len(members), *map(rounded, metrics, (0, 1, 2))))
    return sorted(
        rows, key=lambda row: (row[4] is None, -(row[4] or 0), row[0] is None, row[0])
    )[:limit]


def cbd_origins(w):
    cbds = [zone for zone in w.zones if zone.kind == "cbd" and zone.rectangle]
    return [
        (zone, cell_at(((zone.xmin + zone.xmax) / 2, (zone.ymin + zone.ymax) / 2), 8))
        for zone in cbds
    ]


def grid_steps(origin, cells):
    return hexgrid.grid_distance(
        np.full(len(cells), origin), np.array(cells, int)
    ).tolist()


@expected
def city_extract(w):
    return [(city, row.id, *row.box) for city, rows in w.cities.items() for row in rows]


@expected
def city_building_counts(w):
    return [(city, len(rows)) for city, rows in w.cities.items()]


@expected
def city_load(w):
    for city, rows in w.cities.items():
        yield city, view_name(city), len(rows), len(w.city_footprints[city]), *(
            cell_count(rows, r) for r in (7, 8, 9)
        )


@expected
def city_publish(w):
    built, loaded, session = set(), set(), None
    for request in sorted(
        w.table("load_requests"), key=lambda request: request.request_id
    ):
        loaded = loaded if request.session_id == session else set()
        session = request.session_id
        if (city := normalise_text(request.city)) in w.cities:
            outcome = (
                "already_loaded"
                if city in loaded
                else "reloaded" if city in built else "built"
            )
            built, loaded = built | {city}, loaded | {city}
            yield request.request_id, outcome, view_name(city), len(
                w.cities[city]
            ), None
        else:
            yield request.request_id, "unsupported", None, None, ", ".join(w.cities)


@expected
def city_union(w):
    n_cities = Counter(
        key for rows in w.cities.values() for key in {row.id for row in rows}
    )
    return [
        (city, r.id, r.use, r.height, r.cell(7), n_cities[r.id])
        for city, rows in w.cities.items()
        for r in rows
    ]


@expected
def city_preview(w):
    for city, rows in w.cities.items():
        yield from (
            (city, r.id, r.name, r.use, r.height, r.cell(7))
            for r in sorted(rows, key=lambda r: r.id)[:20]
        )


@expected
def stream_city_enrich(w):
    return [
        (city, row.id, *lon_lat(row), *h3_cell_ids(row))
        for city, rows in w.cities.items()
        for row in rows
    ]


@expected
def geoparquet_scan(w):
    for row in w.buildings:
        if row.shape:
            kind = {3: "Polygon", 6: "MultiPolygon"}[g.wkb_geometry_type(row.geometry)]
            rings = g.get_rings(row.shape)
            yield row.id, kind, len(row.shape), len(rings) - len(row.shape), sum(
                map(len, rings)
            ), *row.bounds
        else:
            yield row.id, *[None] * 8


@expected
def geoparquet_write(w):
    for row in w.buildings:
        wkb_hex = (
            row.shape
            and g.to_wkb(row.shape, multi=g.wkb_geometry_type(row.geometry) == 6).hex()
        )
        yield row.id, wkb_hex, *lon_lat(row), row.height, row.name, row.update_time


@expected
def footprint_enrich(w):
    return [
        (row.id, *lon_lat(row), *h3_cell_ids(row), row.height, row.use)
        for row in w.buildings
    ]


@expected
def footprint_validation(w):
    for key, (row, *duplicates) in group_by_key(
        w.buildings, lambda row: row.id
    ).items():
        no_bbox = any(
            finite_or_none((row.bbox or {}).get(side)) is None for side in SIDES
        )
        yield key, row.status, 1 + len(duplicates), no_bbox, finite_or_none(
            row.height
        ) is not None and row.height <= 0


@expected
def footprint_centroid(w):
    return [
        (r.id, *lon_lat(r), r.shape and g.position(r.centroid, r.shape) == "inside")
        for r in w.buildings
    ]


@expected
def footprint_area(w):
    for row in w.buildings:
        perimeter = row.measure(
            lambda row=row: sum(math.dist(*edge) for edge in g.get_edges(row.in_metres))
        )
        yield row.id, row.area, row.area_56s, perimeter


@expected
def footprint_reproject(w):
    for row in w.distinct:
        for i, polygon in enumerate(row.in_metres, 1):
            for j, ring in enumerate(polygon, 1):
                yield from (
                    (row.id, i, j, k, g.utm_epsg(row.centroid), *vertex)
                    for k, vertex in enumerate(ring, 1)
                )


@expected
def shape_intersects_filter(w):
    return [
        (row.id, row.use, row.height)
        for row in w.footprints
        if g.relate(row.shape, STUDY_AREA)[0]
    ]


@expected
def shape_contains_filter(w):
    rows = (
        (
            row.id,
            g.relate(row.shape, STUDY_AREA)[3],
            g.position(row.centroid, STUDY_AREA) == "inside",
        )
        for row in w.footprints
    )
    return [row for row in rows if any(row[1:])]


@expected
def cbd_building_count(w):
    xmin, ymin, xmax, ymax = SYDNEY
    rows = [row for row in w.buildings if row.box and boxes_intersect(row.box, SYDNEY)]
    return [(len(rows), len(filter_by_rectangle(rows, CBDS["sydney"])))]


@expected
def cbd_comparison(w):
    counts = {
        city: len(filter_by_rectangle(w.footprints, box)) for city, box in CBDS.items()
    }
    return [
        (city, count, 1 + sum(other > count for other in counts.values()))
        for city, count in counts.items()
    ]


@expected
def cbd_tall_buildings(w):
    tall_buildings = (
        row for row in filter_by_rectangle(w.footprints, CBDS["perth"]) if row.above(20)
    )
    return [
        (row.id, row.name, row.use, row.height, row.num_floors)
        for row in tall_buildings
    ]


@expected
def densest_cells(w):
    for city, rows in w.city_footprints.items():
        ranked = sorted(
            (-len(members), cell) for cell, members in w.cells(7, rows).items()
        )
        yield from (
            (city, rank, cell, -neg_count)
            for rank, (neg_count, cell) in enumerate(ranked[:20], 1)
        )


@expected
def zone_comparison(w):
    for zone in w.zones:
        rows = filter_by_rectangle(w.footprints, zone.rectangle)
        n_contained = sum(
            g.relate(row.shape, [[g.rectangle(*zone.rectangle)]])[3] for row in rows
        )
        n_tall = sum(row.above(20) for row in rows)
        mean_height = mean(finite_or_none(row.height) for row in rows)
        yield zone.zone_id, zone.zone_name, len(rows), n_contained, n_tall, total_area(
            rows
        ), mean_height


@expected
def spatial_sql_functions(w):
    cells = w.cells(7, filter_by_rectangle(w.footprints, SYDNEY))
    cbd = [[g.rectangle(*CBDS["sydney"])]]
    for (cell, rows), distance in zip(
        cells.items(), grid_steps(cell_at(g.centroid(cbd), 7), list(cells))
    ):
        n_contained = sum(g.relate(row.shape, cbd)[3] for row in rows)
        area = sum(row.area_56s for row in rows)
        cell_area = float(g.area(g.transform_shape(hexagon(cell), g.to_utm, 32756)))
        yield cell, len(rows), n_contained, area, distance, len(
            adjacent(cell) & cells.keys()
        ), cell_area


@expected
def name_search(w):
    def matches(name):
        decomposed = unicodedata.normalize("NFD", name or "")
        return (
            "cafe"
            in "".join(
                char for char in decomposed if not unicodedata.combining(char)
            ).lower()
        )

    for row in w.by_id.values():
        if count := sum(
            map(
                matches,
                [
                    row.name,
                    *(text for _, text in (row.names or {}).get("common") or []),
                ],
            )
        ):
            yield row.id, row.name, matches(row.name), count, *lon_lat(row)


@expected
def attribute_rollup(w):
    for city, members in w.city_footprints.items():
        labels = {
            row: (
                normalise_text(row.subtype) or "unknown",
                normalise_text(row.use) or "unknown",
            )
            for row in members
        }
        for depth in 1, 2, 3:
            keys = {row: (*labels[row][: depth - 1], None, None)[:2] for row in members}
            for key, rows in group_by_key(members, keys.get).items():
                n_tall = sum(r.above(20) for r in rows)
                floor_area = sum(r.area * max(r.num_floors or 0, 0) for r in rows)
                yield city, depth, *key, len(rows), n_tall, total_area(
                    rows
                ), floor_area, len(rows) / len(members)


@expected
def height_outliers(w):
    eligible = (row for row in w.distinct if row.above(0) and normalise_text(row.use))
    for key, rows in group_by_key(
        eligible, lambda row: (row.cell(7), normalise_text(row.use))
    ).items():
        median = statistics.median_low(row.height for row in rows)
        outliers = (
            row
            for row in rows
            if len(rows) >= 5 and not median / 4 <= row.height <= median * 4
        )
        yield from ((row.id, *key, row.height, median, len(rows)) for row in outliers)


@expected
def source_completeness(w):
    for source, all_rows in group_by_key(
        w.buildings, lambda row: row.source_id
    ).items():
        rows = list({row.id: row for row in all_rows}.values())
        checks = [
            (row.shape, row.above(0), normalise_text(row.use), normalise_text(row.name))
            for row in rows
        ]
        completeness = [mean(map(bool, column)) for column in zip(*checks)]
        areas = [row.area for row in rows if row.shape]
        latest = max(known(r.update_time for r in rows), default=None)
        median = statistics.median(areas) if areas else None
        yield source, len(all_rows), len(rows), *completeness, cell_count(
            rows, 9
        ), median, latest


@expected
def place_cell_index(w):
    for place in w.place_rows:
        cells = [cell_at(place.point, resolution) for resolution in (7, 8, 9)]
        yield place.place_id, *cells, place.point and f"{cells[2]:x}"


@expected
def cell_density(w):
    return [
        (res, cell, len(rows))
        for res in (7, 8, 9)
        for cell, rows in w.cells(res, w.buildings).items()
    ]


@expected
def cell_footprint_stats(w):
    for cell, rows in w.cells(7).items():
        yield cell, len(rows), total_area(rows), total_area(rows) / len(rows), max(
            row.area for row in rows
        )


@expected
def cell_class_mix(w):
    for cell, rows in w.cells(8, w.distinct).items():
        uses = known(normalise_text(row.use) for row in rows)
        shares = [count / len(uses) for count in Counter(uses).values()]
        metrics = (
            (max(shares), -sum(share * math.log(share) for share in shares))
            if uses
            else (None, None)
        )
        yield cell, len(rows), len(uses), mode_with_count(uses)[0], *metrics


@expected
def cell_kring(w):
    return [
        (cell, *neighbour)
        for cell in w.cells(9)
        for neighbour in grid_distances(cell, 2).items()
    ]


@expected
def cell_boundary(w):
    for cell in w.cells(8):
        vertices = hexagon(cell)[0][0][:-1]
        start = vertices.index(
            max(vertices, key=lambda vertex: (vertex[1], -vertex[0]))
        )
        yield from (
            (cell, index, *vertex)
            for index, vertex in enumerate(vertices[start:] + vertices[:start], 1)
        )


@expected
def cell_neighbourhood(w):
    cells = w.cells(9)
    for cell, rows in cells.items():
        neighbourhood = [
            cells[other] for other in grid_distances(cell, 2) if other in cells
        ]
        yield cell, len(rows), len(neighbourhood), sum(map(len, neighbourhood)), sum(
            map(total_area, neighbourhood)
        )


@expected
def builtup_depth(w):
    cells = w.cells(9)
    for cell, rows in cells.items():
        depth = 1
        while grid_distances(cell, depth).keys() <= cells.keys():
            depth += 1
        yield cell, len(rows), depth


@expected
def footprint_cell_cover(w):
    for row in w.distinct:
        candidates = cells_intersecting_box(row.bounds, 9)
        intersecting = (
            cell
            for cell in candidates
            if g.relate(row.shape, hexagon_near(cell, row.bounds[0]))[0]
        )
        yield from (
            (row.id, cell, g.position(centre(cell), row.shape) == "inside")
            for cell in intersecting
        )


@expected
def cell_built_cover(w):
    built_area = Counter()
    for row in w.distinct:
        for cell in cells_intersecting_box(row.bounds, 9):
            built_area[cell] += (
                row.area
                * g.shared_area(row.shape, hexagon_near(cell, row.bounds[0]))
                / g.area(row.shape)
            )
    for cell, area in built_area.items():
        boundary = hexagon_near(cell, centre(cell)[0])
        if area >= 1:
            yield cell, area, area / g.area(
                g.transform_shape(boundary, g.to_utm, g.utm_epsg(g.centroid(boundary)))
            )


@expected
def cbd_cell_distance(w):
    for zone, origin in cbd_origins(w):
        cells = {row.id: row.cell(8) for row in w.city_footprints.get(zone.city, [])}
        distances = grid_steps(origin, list(cells.values()))
        yield from (
            (zone.zone_id, *row) for row in zip(cells, cells.values(), distances)
        )


@expected
def cbd_density_gradient(w):
    cells = w.cells(8)
    for zone, origin in cbd_origins(w):
        distances = grid_distances(origin, 30)
        running_count = 0
        for distance, ring in group_by_key(distances, distances.get).items():
            rows = [row for cell in ring for row in cells.get(cell, [])]
            running_count = running_count + len(rows)
            mean_height = mean(finite_or_none(row.height) for row in rows)
            yield zone.zone_id, distance, len(rows), total_area(rows), len(rows) / len(
                ring
            ), mean_height, running_count


@expected
def heat_proxy(w):
    return heat_rows(w.cells(7, w.buildings), lambda row: row.area_56s, 15)


@expected
def city_heat_ranking(w):
    for city, rows in w.city_footprints.items():
        yield from (
            (city, rank, *row)
            for rank, row in enumerate(
                heat_rows(w.cells(7, rows), lambda r: r.area, 15), 1
            )
        )


@expected
def hot_cell_roof_mix(w):
    for city, _, cell, *_ in city_heat_ranking(w):
        members = [row for row in w.city_footprints[city] if row.cell(7) == cell]
        for material, rows in group_by_key(
            members, lambda row: normalise_text(row.roof_material) or "unknown"
        ).items():
            yield city, cell, material, len(rows), total_area(rows), total_area(
                rows
            ) / total_area(members)


@expected
def heat_map_export(w):
    cells, scores = w.cells(7), w.scores(7)
    for rank, cell in enumerate(
        sorted(cells, key=lambda cell: (scores[cell], cell)), 1
    ):
        bounds = g.bounds(hexagon_near(cell, centre(cell)[0]))
        yield f"{cell:x}", len(cells[cell]), scores[cell], math.ceil(
            5 * rank / len(cells)
        ), *bounds


@expected
def heat_hotspots(w):
    if scores := w.scores(8):
        n = len(scores)
        mean_score = mean(scores.values())
        stddev = statistics.pstdev(scores.values())
        for cell, score in scores.items():
            local_scores = [
                scores[other] for other in grid_distances(cell, 1) if other in scores
            ]
            k = len(local_scores)
            std_error = stddev * math.sqrt((n * k - k * k) / (n - 1)) if k < n else 0
            z = (sum(local_scores) - mean_score * k) / std_error if std_error else None
            yield cell, score, k, z, (
                "neutral" if abs(z or 0) <= 1.96 else "hot" if z > 0 else "cold"
            )


@expected
def heat_islands(w):
    cells, scores = w.cells(9), w.scores(9)
    mean_score = mean(scores.values())
    hot = {cell for cell, score in scores.items() if score > mean_score}
    for island in components(
        hot, ((cell, other) for cell in hot for other in adjacent(cell) & hot)
    ):
        peak = min(island, key=lambda c: (-scores[c], c))
        perimeter = sum(len(adjacent(cell) - hot) for cell in island)
        yield min(island), len(island), sum(len(cells[c]) for c in island), sum(
            map(scores.get, island)
        ), peak, perimeter


@expected
def heat_exposed_places(w):
    scores = w.scores(8)
    top_decile = sorted(scores, key=lambda cell: (-scores[cell], cell))[
        : math.ceil(len(scores) / 10)
    ]
    for place in w.located:
        category, cell = normalise_text(place.category), cell_at(place.point, 8)
        if (
            category in ("school", "childcare", "aged_care", "hospital")
            and cell in top_decile
        ):
            yield place.place_id, category, cell, scores[cell], top_decile.index(
                cell
            ) + 1


@expected
def district_join(w):
    for district in w.areas:
        members = set(w.residents[district.district_id])
        for row in w.near(district.bounds):
            if (relation := g.relate(row.shape, district.shape))[0]:
                yield district.district_id, row.id, district.kind, relation[
                    3
                ], row in members


@expected
def district_built_cover(w):
    for d in w.areas:
        built_area = math.fsum(
            r.area * g.shared_area(r.shape, d.shape) / g.area(r.shape)
            for r in w.near(d.bounds)
        )
        yield d.district_id, d.kind, built_area, d.area, built_area / d.area


@expected
def district_cell_cover(w):
    for district in w.areas:
        cells = sample_cell_centres(district.bounds, 7, step=0.01)
        yield from (
            (district.district_id, c)
            for c in cells
            if g.position(cells[c], district.shape) == "inside"
        )


@expected
def tallest_per_district(w):
    for district_id, rows in w.residents.items():
        tallest = sorted(
            (row for row in rows if row.above(0)), key=lambda row: (-row.height, row.id)
        )[:5]
        yield from (
            (district_id, rank, row.id, row.height, row.name)
            for rank, row in enumerate(tallest, 1)
        )


@expected
def district_heat_ranking(w):
    scores = w.scores(8)
    id_counts = Counter(row.id for row in w.footprints)
    suburbs = []
    for district in w.areas:
        values = [
            scores[row.cell(8)]
            for row in w.residents[district.district_id]
            for _ in range(id_counts[row.id])
        ]
        if district.kind == "suburb" and values:
            suburbs.append(
                (
                    district.district_id,
                    district.parent_id,
                    len(values),
                    mean(values),
                    max(values),
                )
            )
    for rows in group_by_key(suburbs, lambda row: row[1]).values():
        yield from (
            (*row, rank)
            for rank, row in enumerate(
                sorted(rows, key=lambda r: (-rounded(r[3], 6), r[0])), 1
            )
        )


@expected
def district_hierarchy_rollup(w):
    children = group_by_key(w.districts, lambda district: district.parent_id)
    for district in w.districts:
        subtree = frontier = {district.district_id}
        while (
            frontier := {
                child.district_id for key in frontier for child in children.get(key, [])
            }
            - subtree
        ):
            subtree = subtree | frontier
        leaves = subtree - children.keys()
        rows = {row for leaf in leaves for row in w.residents.get(leaf, [])}
        yield district.district_id, len(subtree), len(leaves), len(rows), total_area(
            rows
        )


@expected
def place_footprint_join(w):
    for place in w.places:
        candidates = w.near(place.point * 2) if place.point else []
        matches = [
            (r.id, r.use, r.height)
            for r in candidates
            if g.position(place.point, r.shape) == "inside"
        ]
        yield from (
            (place.place_id, *match) for match in matches or [(None, None, None)]
        )


@expected
def footprints_with_places(w):
    pairs = ((row, place) for place in w.located for row in w.near(place.point * 2))
    matches = (
        pair for pair in pairs if g.position(pair[1].point, pair[0].shape) != "outside"
    )
    for key, members in group_by_key(matches, lambda pair: pair[0].id).items():
        categories = known(normalise_text(place.category) for _, place in members)
        yield key, len(members), len(set(categories)), mode_with_count(categories)[0]


@expected
def nearest_footprint(w):
    for (lon, lat), places in group_by_key(
        w.located, lambda place: place.point
    ).items():
        epsg = g.utm_epsg((lon, lat))
        lon_buffer = 0.001 / math.cos(math.radians(lat))
        candidates = []
        (utm_point,) = g.to_utm([(lon, lat)], epsg)
        for x in lon - 360, lon, lon + 360:
            for row in w.near(
                (x - lon_buffer, lat - 0.001, x + lon_buffer, lat + 0.001)
            ):
                shape = (
                    row.in_metres
                    if g.utm_epsg(row.centroid) == epsg
                    else g.transform_shape(row.shape, g.to_utm, epsg)
                )
                candidates.append(
                    (
                        rounded(distance := g.distance(utm_point, shape), 3),
                        row.id,
                        distance,
                    )
                )
        nearest = (
            min(candidates)[1:]
            if candidates and min(candidates)[2] <= 100
            else (None, None)
        )
        yield from ((place.place_id, *nearest) for place in places)


@expected
def footprints_near_places(w):
    for point, places in group_by_key(w.located, lambda place: place.point).items():
        rows = [
            w.distinct[i]
            for i in np.flatnonzero(g.great_circle_distance(point, w.centroids) <= 100)
        ]
        max_height = max(
            known(finite_or_none(row.height) for row in rows), default=None
        )
        yield from (
            (place.place_id, len(rows), total_area(rows), max_height)
            for place in places
        )


@expected
def outline_ingest(w):
    return [
        (
            o.outline_id,
            o.status.replace("ok", "accepted"),
            o.epsg,
            *lon_lat(o),
            o.cell(9),
        )
        for o in w.outlines
    ]


@expected
def outline_footprint_join(w):
    pairs = (
        (outline, row)
        for outline in w.outlines
        if outline.shape
        for row in w.near(outline.bounds)
    )
    return [
        (o.outline_id, row.id, *relation[2:])
        for o, row in pairs
        if (relation := g.relate(o.shape, row.shape))[0]
    ]


@expected
def unmapped_outlines(w):
    mapped = {row[0] for row in outline_footprint_join(w)}
    unmapped = (
        outline
        for outline in w.outlines
        if outline.shape and outline.outline_id not in mapped
    )
    return [
        (outline.outline_id, outline.confidence, outline.area, outline.cell(8))
        for outline in unmapped
    ]


@expected
def outline_best_match(w):
    for outline in (outline for outline in w.outlines if outline.shape):
        ratios = [
            (row.id, rounded(g.overlap_ratio(outline.shape, row.shape), 6))
            for row in w.near(outline.bounds)
        ]
        candidates = sorted(
            (pair for pair in ratios if pair[1] >= 0.5),
            key=lambda pair: (-pair[1], pair[0]),
        )
        yield outline.outline_id, *(candidates or [(None, None)])[0], len(candidates)


@expected
def layer_conflation(w):
    def conflicts(a, b):
        overlap = boxes_intersect(a.bounds, b.bounds) and g.shared_area(
            a.shape, b.shape
        )
        return (
            overlap
            and rounded(float(overlap / min(g.area(a.shape), g.area(b.shape))), 6)
            >= 0.5
        )

    def priority_key(outline):
        return (
            math.inf
            if finite_or_none(outline.confidence) is None
            else -outline.confidence
        ), outline.outline_id

    accepted, rejected = [], []
    for outline in sorted(
        (outline for outline in w.outlines if outline.shape), key=priority_key
    ):
        (
            rejected
            if any(conflicts(outline, r) for r in w.near(outline.bounds) + accepted)
            else accepted
        ).append(outline)
    counts = Counter(
        r
        for outline in rejected
        for r in w.near(outline.bounds) + accepted
        if conflicts(outline, r)
    )
    yield from (
        ("published", row.id, row.area, row.cell(9), counts[row]) for row in w.distinct
    )
    yield from (
        ("traced", row.outline_id, row.area, row.cell(9), counts[row])
        for row in accepted
    )


@expected
def footprint_overlaps(w):
    names = {
        (True, True): "equal",
        (True, False): "contains",
        (False, True): "within",
        (False, False): "overlaps",
    }
    return [
        (a.id, b.id, names[relation[2:]] if relation[1] else "touches")
        for a, b, relation in w.touching
    ]


@expected
def attached_building_groups(w):
    for group in components(w.distinct, (pair[:2] for pair in w.touching)):
        summary = min(row.id for row in group), len(group), total_area(group)
        yield from ((row.id, *summary) for row in group)


@expected
def duplicate_footprint_merge(w):
    edges = (
        (a, b)
        for a, b, rel in w.touching
        if rel[1] and rounded(g.overlap_ratio(a.shape, b.shape), 6) >= 0.5
    )
    for group in components(w.distinct, edges):
        survivor = min(
            group,
            key=lambda row: (
                -row.update_time.timestamp() if row.update_time else math.inf,
                row.id,
            ),
        )
        yield from ((row.id, survivor.id, len(group)) for row in group)


@expected
def nearest_neighbours(w):
    for row in w.distinct:
        distances = g.great_circle_distance(row.centroid, w.centroids)
        candidates = np.flatnonzero(
            distances
            <= np.partition(distances, min(3, len(distances) - 1))[:4].max() + 1
        )
        ranked = sorted(
            (rounded(distances[i], 3), w.distinct[i].id, distances[i])
            for i in candidates
        )
        neighbours = [candidate for candidate in ranked if candidate[1] != row.id]
        yield from (
            (row.id, rank, *neighbour[1:])
            for rank, neighbour in enumerate(neighbours[:3], 1)
        )


@expected
def building_clusters(w):
    ids = np.array([row.id for row in w.distinct])
    adjacency = {
        r.id: set(ids[g.great_circle_distance(r.centroid, w.centroids) <= 100].tolist())
        for r in w.distinct
    }
    cores = {key for key, neighbours in adjacency.items() if len(neighbours) >= 10}
    cluster_ids = {}
    for group in components(
        cores, ((key, other) for key in cores for other in adjacency[key] & cores)
    ):
        cluster_ids |= dict.fromkeys(group, min(group))
    for key, neighbours in adjacency.items():
        kind = "core" if key in cores else "border" if neighbours & cores else "noise"
        yield key, len(neighbours), kind, min(
            map(cluster_ids.get, neighbours & cores), default=None
        )


@expected
def footprint_upsert(w):
    for key, row in w.current.items():
        version = (
            (row.change_id, row.changed_at)
            if key in w.edits
            else (None, row.update_time)
        )
        yield key, *version, row.height, row.use, *h3_cell_ids(row)


@expected
def release_diff(w):
    for key in w.edits:
        old, new = w.by_id.get(key), w.current.get(key)
        cells = old and old.cell(9), new and new.cell(9)
        if bool(old) != bool(new):
            yield key, "removed" if old else "added", None, None, None, *cells
        elif old:
            flags = (
                old.shape != new.shape,
                finite_or_none(old.height) != finite_or_none(new.height),
                old.use != new.use,
            )
            if any(flags):
                yield key, "modified", *flags, *cells


@expected
def footprint_history(w):
    for key in w.by_id.keys() | w.edits.keys():
        events = [(None, None, w.by_id[key])] if key in w.by_id else []
        events += [
            (c.change_id, c.changed_at, c.change_kind != "delete" and c)
            for c in w.edits.get(key, [])
        ]
        versions = [
            (*event, next_event[1])
            for event, next_event in pairwise([*events, (None, None)])
            if event[2]
        ]
        for version, (change_id, valid_from, row, valid_to) in enumerate(versions, 1):
            yield key, version, change_id, valid_from, valid_to, row.height, row.use, row.cell(
                9
            )


@expected
def footprints_as_of(w):
    as_of = datetime(2025, 4, 1, tzinfo=UTC)
    started = (row for row in footprint_history(w) if row[3] is None or row[3] <= as_of)
    return [row[:4] + row[5:] for row in started if row[4] is None or row[4] > as_of]


@expected
def heat_incremental_refresh(w):
    before = w.cells(7, w.distinct)
    after = w.cells(7, [row for row in w.current.values() if row.shape])
    for cell in before.keys() | after.keys():
        old = before.get(cell, [])
        new = after.get(cell, [])
        yield cell, len(old), heat(old), len(new), heat(new)


@expected
def stream_heat_proxy(w):
    return [
        (cell, len(rows), total_area(rows), heat(rows))
        for cell, rows in w.cells(7, w.distinct).items()
    ]


@expected
def stream_latest_footprints(w):
    for key, (*_, latest) in w.edits.items():
        is_deleted = latest.change_kind == "delete"
        payload = (
            (True, None, None, None)
            if is_deleted
            else (False, latest.height, latest.use, latest.cell(9))
        )
        yield key, latest.change_id, latest.changed_at, *payload


@expected
def stream_zone_counts(w):
    for zone in w.zones:
        before, after = filter_by_rectangle(
            w.distinct, zone.rectangle
        ), filter_by_rectangle(w.current.values(), zone.rectangle)
        yield zone.zone_id, len(before), len(after), sum(row.above(20) for row in after)


@expected
def stream_overlay_alerts(w):
    tall = [
        c
        for changes in w.edits.values()
        for c in changes
        if c.change_kind != "delete" and c.above(20) and c.shape
    ]
    pairs = (
        (change, district)
        for district in w.areas
        if district.kind == "overlay"
        for change in tall
    )
    alerts = (
        (change, district)
        for change, district in pairs
        if g.relate(change.shape, district.shape)[0]
    )
    return [
        (c.change_id, district.district_id, c.id, c.changed_at, c.height)
        for c, district in alerts
    ]


@expected
def stream_daily_changes(w):
    distinct = (change for changes in w.edits.values() for change in changes)
    for key, changes in group_by_key(
        distinct, lambda change: (change.changed_at.date(), change.cell(7))
    ).items():
        kind_counts = Counter(change.change_kind for change in changes)
        n_late = sum(
            change.received_at - change.changed_at > timedelta(hours=24)
            for change in changes
        )
        yield *key, len(changes), kind_counts["insert"], kind_counts[
            "update"
        ], kind_counts["delete"], n_late
