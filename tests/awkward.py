"""A small edge-case test dataset. All data, including the corrupt bytes, is synthetic."""

import math
import random
import struct
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute import geometry as g

UTC_TIMESTAMP = pa.timestamp("us", "UTC")
BUILDING_FIELDS = {
    "geometry": pa.binary(),
    "bbox": pa.struct(
        {side: pa.float64() for side in ("xmin", "xmax", "ymin", "ymax")}
    ),
    "height": pa.float64(),
    "num_floors": pa.int32(),
    "level": pa.int32(),
    **dict.fromkeys(
        ("class", "subtype", "roof_material", "roof_shape", "facade_color"), pa.string()
    ),
    "names": pa.struct(
        {"primary": pa.string(), "common": pa.map_(pa.string(), pa.string())}
    ),
    "source_id": pa.int64(),
}
KEY = pa.int64()
TEXT = pa.string()
NUMBER = pa.float64()
SCHEMAS = {
    "buildings": {"id": KEY, **BUILDING_FIELDS, "update_time": UTC_TIMESTAMP},
    "building_changes": {
        "change_id": KEY,
        "id": KEY,
        "change_kind": TEXT,
        "changed_at": UTC_TIMESTAMP,
    }
    | {"received_at": UTC_TIMESTAMP, **BUILDING_FIELDS},
    "traced_outlines": {
        "outline_id": KEY,
        "crs": TEXT,
        "geometry": pa.binary(),
        "confidence": NUMBER,
    },
    "places": {"place_id": KEY, "lon": NUMBER, "lat": NUMBER, "category": TEXT},
    "cities": {"city": TEXT, "bbox": TEXT},
    "zones": {"zone_id": KEY, "zone_name": TEXT, "city": TEXT, "kind": TEXT}
    | dict.fromkeys(("xmin", "ymin", "xmax", "ymax"), NUMBER),
    "districts": {
        "district_id": KEY,
        "kind": TEXT,
        "parent_id": KEY,
        "geometry": pa.binary(),
    },
    "load_requests": {"request_id": KEY, "session_id": KEY, "city": TEXT},
    "sql_requests": {"request_id": KEY, "query_text": TEXT},
}

NEW_YEAR = datetime(2025, 1, 1, tzinfo=UTC)
PENTAGON = (122.3004, 39.1)
EDGE_CASE_HEIGHTS = [None, math.nan, math.inf, 0.0, -1.0, 20.0, 400.0]
UNIT_SHAPES = [
    [[g.rectangle(0, 0, 4, 4)]],
    [[g.ring((0, 0), (0, 4), (4, 0))]],
    [[g.ring((0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4))]],
    [[g.rectangle(0, 0, 4, 4), g.rectangle(1, 1, 3, 3)]],
    [[g.rectangle(0, 0, 2, 2)], [g.rectangle(3, 3, 4, 4)]],
]
SQUARE = g.rectangle(151.2, -33.87, 151.2001, -33.8699)
UNUSABLE_WKB = [
    None,
    b"",
    b"\x07 not geometry",
    struct.pack("<BII", 1, 3, 0),
    struct.pack(">BII", 0, 6, 0),
    struct.pack("<BII", 1, 3, 4_000_000_000),
    struct.pack("<BIdd", 1, 1, 151.2, -33.87),
    g.to_wkb([[SQUARE]])[:-9],
    g.to_wkb([[SQUARE[:-1]]]),
    g.to_wkb([[[(y, x) for x, y in SQUARE]]]),
    g.to_wkb([[g.rectangle(151.2, -33.87, 151.3, -33.87)]]),
    g.to_wkb([[[*SQUARE[:2], (math.nan, -33.0), *SQUARE[3:]]]]),
]


def scale_and_translate(shape, dx, dy, scale=4e-5):
    return [
        [[(dx + scale * x, dy + scale * y) for x, y in ring] for ring in polygon]
        for polygon in shape
    ]


def make_star_ring(x, y, radius, num_points):
    angles = (2 * math.pi * i / num_points for i in range(num_points))
    polar_coords = (
        (angle, radius * (1 + 0.25 * math.sin(17 * angle))) for angle in angles
    )
    return g.ring(
        *(
            (x + r * math.cos(angle), y + r * math.sin(angle))
            for angle, r in polar_coords
        )
    )


def write_table(path, table, rows):
    """Write ``rows``, given as dicts or tuples in column order, to a Parquet file."""
    records = [
        row if isinstance(row, dict) else dict(zip(SCHEMAS[table], row)) for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, pa.schema(SCHEMAS[table])), path)


def write_tables(folder, **tables):
    """Write every input table to ``folder``. Omitted tables are written with no rows."""
    for table in SCHEMAS:
        write_table(f"{folder}/{table}.parquet", table, tables.get(table, []))
    return str(folder)


def _generate_shapes(rng):
    clusters = [
        (151.205, -33.871, 0.002, 120),
        (151.2, -33.87, 0.03, 60),
        (115.841, -31.931, 0.003, 25),
    ]
    clusters += [
        (150.0, -35.95, 0.0004, 8),
        (*PENTAGON, 0.004, 40),
        (153.03, -27.46, 0.012, 330),
    ]
    for x, y, spread, count in clusters:
        for _ in range(count):
            origin = x + rng.uniform(-spread, spread), y + rng.uniform(-spread, spread)
            yield scale_and_translate(
                rng.choice(UNIT_SHAPES), *origin, rng.uniform(2e-5, 7e-5)
            )
    wall_lons = [151.21 + i * 2**-14 for i in range(41)]
    yield from (
        [[g.rectangle(west, -33.865, east, -33.8649)]]
        for west, east in zip(wall_lons, wall_lons[1:])
    )
    # Overlapping near-duplicates and exact duplicates, surrounded by a ring of buildings about 100 m away.
    yield from (
        scale_and_translate(
            UNIT_SHAPES[0], 144.96 + rng.random() * 2e-5, -37.81 + rng.random() * 2e-5
        )
        for _ in range(90)
    )
    yield from [scale_and_translate(UNIT_SHAPES[1], 144.96, -37.81)] * 15
    for angle in range(9):
        yield scale_and_translate(
            UNIT_SHAPES[0],
            144.96 + math.cos(angle) * 0.00114,
            -37.81 + math.sin(angle) * 0.0009,
        )
    yield from (
        scale_and_translate(UNIT_SHAPES[0], x, -16.8)
        for x in (179.9993, 179.9998, -179.99995, -179.9993)
    )
    yield [[g.rectangle(151.22, -33.86, 151.2203, -33.8597)]]
    yield [[g.ring((151.2199, -33.8597), (151.2203, -33.8597), (151.2203, -33.8601))]]
    yield [
        [
            g.rectangle(151.17, -33.8735, 151.23, -33.8685),
            g.rectangle(151.2041, -33.8721, 151.2062, -33.8698),
        ]
    ]


def _generate_building_fields(rng, shape):
    geometry, bbox = shape, None
    if isinstance(shape, list):
        geometry = g.to_wkb(shape, rng.choice("<<>"))
        bbox = dict(zip(("xmin", "ymin", "xmax", "ymax"), g.bounds(shape)))
        bbox = rng.choice(
            [bbox] * 7 + [None, bbox | {"ymax": None}, bbox | {"xmin": math.nan}]
        )
    elif rng.random() < 0.7:
        bbox = {"xmin": 151.2, "xmax": 151.2001, "ymin": -33.87, "ymax": -33.8699}
    names = [None, "Café Nord", "CAFÉ", " ", "咖啡", "Depot"]
    common_names = rng.choice(
        [None, [], [("en", rng.choice(names)), ("fr", "Le cafè")]]
    )
    return {
        "geometry": geometry,
        "bbox": bbox,
        "height": rng.choice(
            [*EDGE_CASE_HEIGHTS, *(rng.randint(6, 60) / 2 for _ in range(14))]
        ),
        "num_floors": rng.choice([None, None, -1, 0, 2, 9]),
        "class": rng.choice(
            [
                None,
                "",
                "house",
                " House\t",
                "house",
                "residential",
                "commercial",
                "Commercial",
            ]
        ),
        "subtype": rng.choice(
            [None, "residential", "RESIDENTIAL ", "civic", "unknown"]
        ),
        "roof_material": rng.choice([None, "", "tile", "Metal\n"]),
        "names": rng.choice(
            [None, None, {"primary": rng.choice(names), "common": common_names}]
        ),
        "source_id": rng.choice([None, 1, 1, 1, 2, 3]),
    }


def _generate_changes(rng, buildings, shapes):
    ids = [row["id"] for row in rng.sample(buildings, 60)] + list(range(5000, 5015))
    for i in range(240):
        kind = rng.choice(["insert", "update", "update", "delete", "DELETE"])
        changed_at = NEW_YEAR + timedelta(
            days=rng.randrange(60, 105), hours=rng.choice([0, 23])
        )
        received_at = changed_at + timedelta(hours=rng.choice([0, 1, 24, 25, 700]))
        fields = (
            {}
            if kind == "delete" and i % 3
            else _generate_building_fields(rng, rng.choice(shapes[:200] + UNUSABLE_WKB))
        )
        building_id = ids[0] if i % 3 == 0 else rng.choice(ids)
        yield fields | {
            "change_id": i,
            "id": building_id,
            "change_kind": kind,
            "changed_at": changed_at,
            "received_at": received_at,
        }
    for i, row in enumerate(buildings[:12], 1000):
        shape, _ = g.from_wkb(row["geometry"])
        timestamps = dict.fromkeys(
            ("changed_at", "received_at"), NEW_YEAR + timedelta(days=110)
        )
        yield row | timestamps | {
            "change_id": i,
            "change_kind": "update",
            "geometry": g.to_wkb(shape or [], ">"),
        }


def _generate_outlines(rng, shapes):
    invalid_shapes = [
        [[g.ring((0, 0), (5, 3), (5, 0), (0, 4))]],
        [[g.rectangle(0, 0, 4, 4), g.rectangle(5, 5, 6, 6)]],
        [[g.rectangle(0, 0, 4, 4)], [g.rectangle(1, 1, 6, 3)]],
        [[g.rectangle(0, 0, 4, 4)[:-1]]],
    ]
    yield from (("EPSG:4326", g.to_wkb(shape)) for shape in rng.sample(shapes, 20))
    yield from (("epsg:4326", wkb) for wkb in UNUSABLE_WKB)
    yield from (
        (crs, g.to_wkb([[SQUARE]]))
        for crs in (None, "", "EPSG:3857", "EPSG:32761", "EPSG:32700", "4326")
    )
    for shape in rng.sample(shapes[:-8], 70) + [
        scale_and_translate(shape, 151.204, -33.8712) for shape in invalid_shapes * 2
    ]:
        shifted = scale_and_translate(
            shape,
            rng.uniform(-1, 1) * rng.choice([1e-5, 3e-4]),
            rng.uniform(-1e-5, 1e-5),
            1,
        )
        epsg = g.utm_epsg(shifted[0][0][0])
        utm_outline = f" EPSG:{epsg}\n", g.to_wkb(
            g.transform_shape(shifted, g.to_utm, epsg)
        )
        yield rng.choice([("EPSG:4326", g.to_wkb(shifted, ">")), utm_outline])


def _generate_points(rng, shapes):
    yield from [
        (None, 1.0),
        (math.nan, -33.0),
        (-33.87, 151.2),
        (179.99999, -16.79995),
        (0.0, 0.0),
    ]
    yield from [g.centroid(shapes[0])] * 40
    for shape in rng.sample(shapes, 120):
        x, y = shape[0][0][0]
        yield rng.choice(
            [
                (x, y),
                (x + 1e-5, y + 1e-5),
                (x + rng.uniform(-1, 1) * 2e-3, y + rng.uniform(-1, 1) * 1e-3),
            ]
        )


def _generate_districts():
    def make_box_wkb(*bounds):
        return g.to_wkb([[g.rectangle(*bounds)]])

    flood_zone = [
        [
            make_star_ring(151.205, -33.871, 0.02, 400),
            make_star_ring(151.205, -33.871, 0.001, 40),
        ],
        [make_star_ring(153.03, -27.46, 0.006, 90)],
    ]
    return [
        (1, "province", None, None),
        (2, "metro", 1, make_box_wkb(151.0, -34.0, 151.4, -33.7)),
        (3, "suburb", 2, make_box_wkb(151.1, -33.9, 151.205, -33.8)),
        (4, "suburb", 2, make_box_wkb(151.205, -33.9, 151.22, -33.8)),
        (5, "suburb", 2, make_box_wkb(151.2035, -33.8725, 151.21, -33.865)),
        (6, "suburb", 999, make_box_wkb(144.9, -37.9, 145.0, -37.8)),
        (7, "overlay", None, g.to_wkb(flood_zone, ">")),
        (8, "overlay", None, UNUSABLE_WKB[3]),
        (9, "suburb", None, g.to_wkb([[make_star_ring(*PENTAGON, 0.05, 60)]])),
        (10, "council", 11, None),
        (11, "council", 10, None),
        (12, "council", 12, make_box_wkb(115.8, -32.0, 115.9, -31.9)),
        *(
            (district_id, "council", district_id - 1 if district_id > 20 else 10, None)
            for district_id in range(20, 30)
        ),
        (30, "suburb", 29, make_box_wkb(153.0, -27.5, 153.03, -27.4)),
    ]


def generate_edge_case_tables(seed=11):
    rng = random.Random(seed)
    shapes = list(_generate_shapes(rng))
    update_times = [None, *(NEW_YEAR - timedelta(days=days) for days in (3, 3, 400))]
    ids = rng.sample(range(-50, 4000), len(shapes) + len(UNUSABLE_WKB))
    buildings = [
        {"id": building_id, "update_time": rng.choice(update_times)}
        | _generate_building_fields(rng, shape)
        for building_id, shape in zip(ids, shapes + UNUSABLE_WKB)
    ]
    changes = list(_generate_changes(rng, buildings, shapes))
    categories = [None, "", "school", " School", "hospital", "shop"]
    places = [
        (i, *point, rng.choice(categories))
        for i, point in enumerate(_generate_points(rng, shapes))
    ]
    outlines = [
        (i, *row, rng.choice([None, 0.5]))
        for i, row in enumerate(_generate_outlines(rng, shapes))
    ]
    city_names = [
        "Harbour Town",
        " harbour town\t",
        None,
        "harbour_town",
        "",
        "st. bride's",
        "nowhere",
    ]
    city_names += ["st. bride's", "upside"]
    return {
        "buildings": buildings + rng.sample(buildings, 20) + [buildings[5]] * 30,
        "building_changes": changes + rng.sample(changes, 25),
        "traced_outlines": outlines,
        "places": places + rng.sample(places, 10),
        "cities": [
            ("harbour town", "150.9,-34.1,151.22,-33.5"),
            ("st. bride's", " 151.205 , -33.9,151.3,-33.8 "),
            ("éast", "100,-40,180,45"),
            ("upside", "151.3,-33.8,151.0,-34.0"),
            ("vague", "around the harbour"),
        ],
        "zones": [
            (1, "centre", "harbour town", "cbd", 151.19, -33.88, 151.22, -33.86),
            (2, "centre", "éast", "cbd", 122.29, 39.09, 122.32, 39.12),
            (3, "lane", None, "cbd", 151.2045, -33.8715, 151.2055, -33.8705),
            (4, "everything", None, "study", -180.0, -90.0, 180.0, 90.0),
            (5, "inverted", "upside", "cbd", 151.22, -33.88, 151.19, -33.86),
            (6, "flat", None, "study", 151.19, -33.87, 151.22, -33.87),
            (7, "open", None, "study", 151.19, None, 151.22, math.nan),
        ],
        "districts": _generate_districts(),
        "load_requests": [
            (request_id, request_id // 7, city)
            for request_id, city in enumerate(city_names)
        ],
    }
