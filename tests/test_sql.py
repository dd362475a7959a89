"""Tests for the read-only SQL runner and the spatial SQL functions."""

import pytest

from parapet.cities.sql import ReadOnlySql
from parapet.plans import loading, statements
from tests.awkward import generate_edge_case_tables, write_tables
from tests.brute import geometry as g
from tests.brute.expected import EXPECTED
from tests.brute.world import (
    cell_at,
    cells_intersecting_box,
    centre,
    hexagon,
    filter_by_rectangle,
)
from tests.compare import assert_rows_equal, get_executed_plan


@pytest.fixture(scope="module")
def sql(spark):
    spark.range(1500).createOrReplaceTempView("numbers")
    return ReadOnlySql(spark)


@pytest.mark.parametrize(
    "text",
    [
        None,
        " ;",
        "-- SELECT 1",
        "how hot is it?",
        "CREATE TABLE t (a INT)",
        "DROP VIEW numbers",
        "INSERT INTO numbers VALUES (1)",
        "SET parapet.note = 1",
        "EXPLAIN SELECT 1",
        "SELECT IDENTIFIER('reflect')('java.lang.System', 'nanoTime')",
        "SELECT (SELECT IDENTIFIER('try_' || 'reflect')('java.lang.System', 'nanoTime'))",
        "SELECT 1; DROP VIEW numbers",
        "SHOW VIEWS; DROP VIEW numbers",
        "/* SELECT */ DROP VIEW numbers",
        "/* /* */ SHOW */ DROP VIEW numbers",
        "-- a comment that goes on \\\nSHOW\nDROP VIEW numbers",
        "SELECT r'\\'; DROP VIEW numbers --'",
        "WITH n AS (SELECT 1) INSERT INTO numbers SELECT * FROM n",
        "WITH n AS (SELECT 1) DELETE FROM numbers",
        "SELECT TRANSFORM(id) USING 'cat' AS x FROM numbers",
        "WITH n AS (SELECT (SELECT `Reflect`('java.lang.System', 'nanoTime'))) SELECT * FROM n",
    ],
)
def test_refuses_disallowed_statements(spark, sql, text):
    result = sql.answer(text)
    assert (result.outcome, result.row_count) == ("refused", None) and result.reason
    assert (
        spark.catalog.tableExists("numbers")
        and spark.conf.get("parapet.note", None) is None
    )


@pytest.mark.parametrize(
    ("text", "row_count"),
    [
        ("SELECT * from Numbers", 1000),
        ("  with x AS (SELECT 1) SELECT * FROM x ; -- done", 1),
        (
            "/* a; b */ (SELECT 'x; DROP \\' --', \"/*\" AS `;`, 'reflect(1)' AS reflect)",
            1,
        ),
        ("SELECT /*+ COALESCE(1) */ id AS insert FROM numbers WHERE id < 0", 0),
        (
            "SELECT rank() OVER w FROM numbers WHERE id IN (SELECT 1) WINDOW w AS (PARTITION BY id ORDER BY id DESC)",
            1,
        ),
        (
            "SELECT x'00', INTERVAL 1 DAY, DATE '2025-01-01', transform(array(1.5), n -> n::int), map(1, NULL)",
            1,
        ),
        (
            "SELECT * FROM VALUES (1, 2) t(a, b) PIVOT (sum(b) FOR a IN (1)) LATERAL VIEW explode(array(1, 2)) e",
            2,
        ),
        (
            "WITH RECURSIVE n(i) AS (SELECT 1 UNION ALL SELECT i + 1 FROM n WHERE i < 3) SELECT i FROM n",
            3,
        ),
        (
            "SELECT id % 2, count(*) FILTER (WHERE id > 1) FROM numbers GROUP BY ROLLUP (id % 2) HAVING true",
            3,
        ),
        ("SHOW VIEWS", None),
        ("desc numbers;", None),
    ],
)
def test_accepts_read_only_statements(sql, text, row_count):
    assert sql.answer(text) == ("ok", row_count, None)


@pytest.mark.parametrize(
    "text",
    [
        "SELECT * FROM nowhere",
        "SELECT ST_Unheard(id) FROM numbers",
        "SELECT (1",
        "SELECT 1 / id FROM numbers",
        "SELECT ST_Transform(ST_PolygonFromEnvelope(0, 0, 1, 1), 'EPSG:4326', 'EPSG:3857')",
        "DESCRIBE nowhere",
    ],
)
def test_reports_query_errors_as_failed(sql, text):
    result = sql.answer(text)
    assert (result.outcome, result.row_count) == ("failed", None) and result.reason


def evaluate(sql, expressions):
    return dict(zip(expressions, sql.run(f"SELECT {', '.join(expressions)}").first()))


def test_spatial_functions_propagate_nulls(sql):
    box = "ST_PolygonFromEnvelope(0, 0, 1, 1)"
    cell = cell_at((0.5, 0.5), 3)
    args_by_function = {
        "ST_Area": [box],
        "ST_Centroid": [box],
        "ST_Contains": [box, box],
        "ST_Intersects": [box, box],
        "ST_Transform": [box, "'EPSG:4326'", "'EPSG:32631'"],
        "ST_PolygonFromEnvelope": [0, 0, 1.5, 1],
        "ST_H3CellIDs": [box, 2, "true"],
        "ST_H3CellDistance": [cell, cell],
        "ST_H3KRing": [cell, 1, "true"],
        "ST_H3ToGeom": [f"array({cell})"],
    }
    expressions = [
        f"{name}({', '.join('NULL' if i == null_index else str(arg) for i, arg in enumerate(args))})"
        for name, args in args_by_function.items()
        for null_index in range(len(args))
    ]
    assert evaluate(sql, expressions) == dict.fromkeys(expressions)


def test_spatial_functions_on_points_polygons_and_h3_cells(sql):
    bounds = 151.19, -33.88, 151.22, -33.86
    box = f"ST_PolygonFromEnvelope{bounds}"
    shape = [[g.rectangle(*bounds)]]
    cell = cell_at((151.205, -33.87), 8)
    utm_box = f"ST_Transform({box}, 'epsg:4326', 'EPSG:32756')"
    cells = sorted(cells_intersecting_box(bounds, 8))
    expected = {
        box: g.to_wkb([[shape[0][0][::-1]]]),
        f"ST_Area({utm_box})": pytest.approx(
            float(g.area(g.transform_shape(shape, g.to_utm, 32756)))
        ),
        f"ST_Area(ST_Transform({utm_box}, 'EPSG:32756', 'EPSG:4326'))": pytest.approx(
            0.0006
        ),
        f"ST_Area(ST_Centroid({box}))": 0,
        f"ST_Contains({utm_box}, ST_Centroid({utm_box}))": True,
        f"ST_Contains(ST_Centroid({box}), {box})": False,
        "ST_Contains(ST_PolygonFromEnvelope(0, 0, 1, 1), ST_Centroid(ST_PolygonFromEnvelope(0, 0, 2, 2)))": False,
        "ST_Intersects(ST_Centroid(ST_PolygonFromEnvelope(0, 0, 2, 2)), ST_PolygonFromEnvelope(0, 0, 1, 1))": True,
        f"ST_H3CellIDs(ST_Centroid({box}), 8, false)": [cell],
        f"sort_array(ST_H3CellIDs({box}, 8, true))": [
            c for c in cells if g.relate(hexagon(c), shape)[0]
        ],
        f"sort_array(ST_H3CellIDs({box}, 8, false))": [
            c for c in cells if g.position(centre(c), shape) == "inside"
        ],
        f"size(ST_H3KRing({cell}, 2, false))": 19,
        f"size(ST_H3KRing({cell}, 2, true))": 12,
        f"ST_H3CellDistance({cell}, ST_H3KRing({cell}, 3, true)[0])": 3,
        f"ST_H3CellDistance({cell}, {cell_at((151.205, -33.87), 7)})": None,
        f"ST_H3ToGeom(array({cell}, 5))": [g.to_wkb(hexagon(cell)), None],
    }
    assert evaluate(sql, list(expected)) == expected


def test_requests_query_city_views_and_tolerate_invalid_geometry(
    spark, worlds, tmp_path
):
    rows = worlds("awkward").cities["harbour town"]
    bounds = (151.203, -33.877, 151.213, -33.864)
    rows_by_filter = {
        "true": rows,
        "ST_Area(ST_Transform(geometry, 'EPSG:4326', 'EPSG:32756')) < 150": [
            row for row in rows if row.area_56s is not None and row.area_56s < 150
        ],
        f"ST_Intersects(geometry, ST_PolygonFromEnvelope{bounds})": filter_by_rectangle(
            rows, bounds
        ),
        f"ST_Contains(ST_PolygonFromEnvelope{bounds}, centroid)": [
            row
            for row in rows
            if row.shape
            and g.position(row.centroid, [[g.rectangle(*bounds)]]) == "inside"
        ],
    }
    queries = [
        "DROP VIEW buildings_harbour_town",
        "SELECT storeys FROM buildings_vague",
    ]
    queries += [
        f"SELECT * FROM buildings_harbour_town WHERE {condition}"
        for condition in rows_by_filter
    ]
    data_dir = write_tables(
        tmp_path, **generate_edge_case_tables(), sql_requests=list(enumerate(queries))
    )
    results = (
        statements.readonly_sql_requests(spark, data_dir)
        .orderBy("request_id")
        .drop("request_id")
        .collect()
    )
    assert results == [
        ("refused", None),
        ("failed", None),
        *(("ok", len(found)) for found in rows_by_filter.values()),
    ]


def test_duplicate_queries_run_once_and_return_a_result_per_request(
    spark, tmp_path, monkeypatch
):
    cases = {
        "SELECT 1": ("ok", 1),
        "SELECT storeys": ("failed", None),
        "": ("refused", None),
        None: ("refused", None),
    }
    requests = list(enumerate([*cases] * 10))
    calls = []
    original_answer = ReadOnlySql.answer
    monkeypatch.setattr(
        ReadOnlySql,
        "answer",
        lambda sql, text: calls.append(text) or original_answer(sql, text),
    )
    result_df = statements.readonly_sql_requests(
        spark, write_tables(tmp_path, sql_requests=requests)
    )
    assert_rows_equal(
        result_df, [(request_id, *cases[text]) for request_id, text in requests]
    )
    assert len(calls) == len(cases)


@pytest.mark.parametrize(
    "value",
    ["timestamp_seconds(1700000000000)", "map(array(1), 2)", "INTERVAL 1 YEAR", "1, 1"],
)
def test_counts_rows_with_values_not_representable_in_python(sql, value):
    assert sql.answer(f"SELECT {value}") == ("ok", 1, None)
    assert sql.answer(f"SELECT {value} WHERE false") == ("ok", 0, None)


def test_spatial_join_on_cover_views_is_planned_as_equi_join(spark, sql, worlds):
    world = worlds("awkward")
    loading.publish_city_views(spark, world.data_dir, None)
    pairs_df = spark.sql("""
        WITH small AS (SELECT * FROM cover_harbour_town WHERE bbox.xmax - bbox.xmin < 0.01)
        SELECT DISTINCT a.id AS one, b.id AS other FROM small a JOIN small b USING (h3_cell)
        WHERE a.id < b.id AND ST_Intersects(a.geometry, b.geometry)
    """)
    assert "Cartesian" not in get_executed_plan(
        pairs_df
    ) and "NestedLoop" not in get_executed_plan(pairs_df)
    ids = {
        row.id
        for row in spark.table("buildings_harbour_town")
        .where("bbox.xmax - bbox.xmin < 0.01")
        .collect()
    }
    assert_rows_equal(
        pairs_df,
        [
            row[:2]
            for row in EXPECTED["footprint_overlaps"](world)
            if ids.issuperset(row[:2])
        ],
    )
