"""Check that files produced by the writers are read correctly by other tools and later runs."""

import json
from functools import partial

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from parapet.functions.geometry import polygon_wkb
from parapet.operators.footprints import enrich, validate
from parapet.plans import heat, layers, neighbours, outlines
from parapet.session import create_small_df
from parapet.sources import geoparquet
from parapet.sources.geoparquet import read_geoparquet, write_geoparquet
from parapet.sources.keyed_table import KeyedTable, with_batch_id
from parapet.sources.tables import SchemaError, read_table, write_parquet
from tests.brute import geometry as g
from tests.compare import assert_rows_equal, collect_rows


@pytest.fixture
def buildings(spark, tables):
    return read_table(spark, tables("sf0.001"), "buildings")


def test_geoparquet_overwrite_round_trips_data_and_schema(spark, buildings, tmp_path):
    output_dir = tmp_path / "odd name 100%"
    enriched_df = enrich(buildings)
    write_geoparquet(buildings.select("geometry").repartition(5), str(output_dir))
    assert read_geoparquet(spark, str(output_dir)).columns == ["geometry", "bbox"]
    with pytest.raises(AnalysisException, match="already exists"):
        write_geoparquet(enriched_df, str(output_dir))
    write_geoparquet(enriched_df.repartition(3), str(output_dir), replace=True)
    stored_df = read_geoparquet(spark, str(output_dir))
    assert stored_df.dtypes == enriched_df.dtypes
    assert_rows_equal(stored_df, collect_rows(enriched_df))
    assert (output_dir / "_SUCCESS").exists() and len(
        files := list(output_dir.glob("*.parquet"))
    ) == 3
    for file in files:
        geo_metadata = json.loads(pq.read_metadata(file).metadata[b"geo"])
        assert (geo_metadata["primary_column"], list(geo_metadata["columns"])) == (
            "geometry",
            ["geometry", "centroid"],
        )
        assert (
            str(pq.read_schema(file).field("update_time").type)
            == "timestamp[us, tz=UTC]"
        )


def test_duckdb_reads_exported_geometry(spark, worlds, tmp_path):
    layers.geoparquet_write(spark, worlds("awkward").data_dir, str(tmp_path))
    file_glob = f"{tmp_path}/footprints/*.parquet"
    wkt_rows = duckdb.sql(
        f"SELECT ST_AsText(geometry), ST_AsText(centroid) FROM '{file_glob}'"
    ).fetchall()
    geometry_types = [
        (shape.split()[0], point.split()[0]) for shape, point in wkt_rows if shape
    ]
    assert set(geometry_types) == {("POLYGON", "POINT"), ("MULTIPOLYGON", "POINT")}
    assert len(geometry_types) == len(worlds("awkward").footprints)


def test_task_retry_does_not_duplicate_output(spark, buildings, out, monkeypatch):
    def write_twice(batches, write=geoparquet._write_files, **options):
        batches = list(batches)
        list(write(batches, **options))
        return write(batches, **options)

    monkeypatch.setattr(
        geoparquet, "partial", lambda _, **options: partial(write_twice, **options)
    )
    write_geoparquet(buildings.repartition(2), str(out))
    assert [
        b"geo" in pq.read_metadata(file).metadata for file in out.glob("part*.parquet")
    ] == [True, True]
    assert_rows_equal(read_geoparquet(spark, str(out)), collect_rows(buildings))


def test_writer_memory_does_not_grow_with_row_count(tmp_path):
    shape = polygon_wkb([(i, i**2) for i in range(60)])
    schema = pa.schema({"id": pa.int64(), "geometry": pa.binary()})

    def measure_peak_bytes(row_count):
        output_dir = tmp_path / str(row_count)
        baseline_bytes = pa.total_allocated_bytes()
        memory_samples = []

        def generate_batches():
            for start in range(0, row_count, 1_000):
                yield pa.record_batch(
                    {"id": range(start, start + 1_000), "geometry": [shape] * 1_000},
                    schema,
                )
                memory_samples.append(pa.total_allocated_bytes() - baseline_bytes)

        list(
            geoparquet._write_files(
                generate_batches(), schema, [], lambda _: f"file:{output_dir}"
            )
        )
        (file,) = output_dir.iterdir()
        assert pq.ParquetFile(file).read(use_threads=False).to_pydict() == {
            "id": list(range(row_count)),
            "geometry": [shape] * row_count,
        }
        return max(memory_samples)

    assert measure_peak_bytes(60_000) < 1.2 * measure_peak_bytes(10_000)


def test_partitioned_write_produces_one_sorted_file_per_partition_with_small_row_groups(
    spark, out
):
    shape = polygon_wkb([(i, i**2) for i in range(20)])
    df = spark.range(0, 120_001, 1, 1).selectExpr(
        "-id AS id", "id > 0 AS large", f"X'{shape.hex()}' AS geometry"
    )
    write_geoparquet(df, str(out), partition_by=["large"], order_by=["id"])
    small_file, large_file = map(pq.ParquetFile, sorted(out.glob("*/*.parquet")))
    assert small_file.read().to_pydict() == {"id": [0], "geometry": [shape]}
    assert large_file.read().to_pydict() == {
        "id": list(range(-120_000, 0)),
        "geometry": [shape] * 120_000,
    }
    assert (
        max(
            large_file.read_row_group(i).nbytes
            for i in range(large_file.num_row_groups)
        )
        < 16 << 20
    )


@pytest.mark.parametrize("write", [write_geoparquet, write_parquet])
def test_failed_write_leaves_no_success_marker_and_can_be_retried(
    spark, buildings, out, write
):
    with pytest.raises(Exception, match="stopped"):
        write(
            buildings.selectExpr(
                "geometry", "if(id > 0, int(raise_error('stopped')), 0) AS n"
            ),
            str(out),
        )
    assert not (out / "_SUCCESS").exists()
    write(buildings, str(out))
    assert_rows_equal(read_geoparquet(spark, str(out)), collect_rows(buildings))


def test_geometry_column_and_crs_are_read_from_footer(spark, tmp_path):
    def write_input_file(name, **column_metadata):
        geo_metadata = {
            "version": "1.1.0",
            "primary_column": "shape",
            "columns": {"shape": {"encoding": "WKB"} | column_metadata},
        }
        table = pa.table(
            {"shape": [polygon_wkb([(0, 0), (1, 0), (0, 1)])]},
            metadata={"geo": json.dumps(geo_metadata)},
        )
        pq.write_table(table, tmp_path / f"{name}.parquet")
        return f"{tmp_path}/{name}.parquet"

    lonlat_df = read_geoparquet(
        spark,
        write_input_file("plain", crs={"id": {"authority": "OGC", "code": "CRS84"}}),
    )
    assert lonlat_df.columns == ["geometry", "bbox"] and lonlat_df.first().bbox == (
        0,
        0,
        1,
        1,
    )
    for name, epsg in {"metres": 32631, "web": 3857, "unknown": None}.items():
        with pytest.raises(SchemaError, match="not in lon/lat"):
            read_geoparquet(
                spark,
                write_input_file(
                    name, crs=epsg and {"id": {"authority": "EPSG", "code": epsg}}
                ),
            )
    report_df = layers.geoparquet_import(spark, str(tmp_path)).selectExpr(
        "epsg", "status", "usable_count", "round(xmin, 2)"
    )
    rejected_rows = [(epsg, "refused", None, None) for epsg in (3857, None)]
    assert_rows_equal(
        report_df,
        [(4326, "imported", 1, 0.0), (32631, "imported", 1, -1.49), *rejected_rows],
    )


def test_missing_or_mistyped_columns_raise_schema_error(spark, tables, buildings):
    with pytest.raises(SchemaError, match="geometry is missing"):
        read_geoparquet(spark, f"{tables('sf0.001')}/places.parquet")
    with pytest.raises(SchemaError, match="height has type string"):
        validate(buildings.selectExpr("id", "geometry", "bbox", "class AS height"))


def test_validation_preserves_wkb_of_quarantined_rows(spark, worlds, tmp_path):
    dataset = worlds("awkward")
    layers.footprint_validation(spark, dataset.data_dir, str(tmp_path))
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/clean").select("id"),
        [(row.id,) for row in dataset.distinct],
    )
    invalid_rows = [
        (row.id, row.status, row.geometry)
        for row in dataset.by_id.values()
        if not row.shape
    ]
    assert len({status for _, status, _ in invalid_rows}) == 7
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").select("id", "status", "geometry"),
        invalid_rows,
    )


def test_outlines_are_stored_or_quarantined_and_then_repaired(spark, world, tmp_path):
    outlines.outline_ingest(spark, world.data_dir, str(tmp_path))
    stored_by_id = dict(
        collect_rows(
            read_geoparquet(spark, f"{tmp_path}/accepted").select(
                "outline_id", "geometry"
            )
        )
    )
    rejected_rows = [
        (outline.outline_id, outline.status)
        for outline in world.outlines
        if not outline.shape
    ]
    assert stored_by_id.keys() == {
        outline.outline_id for outline in world.outlines if outline.shape
    }
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/quarantine").select("outline_id", "status"),
        rejected_rows,
    )

    repaired_by_id = {
        row.outline_id: row
        for row in outlines.outline_repair(spark, world.data_dir).collect()
    }
    for outline in world.outlines:
        row = repaired_by_id[outline.outline_id]
        allowed_repairs = {
            "ok": ["none"],
            "bad_crs": ["bad_crs"],
            "invalid": ["rebuilt"],
        }
        assert row.repair in allowed_repairs.get(
            outline.status, ["closed", "rebuilt", "beyond_repair"]
        )
        assert (row.geometry_hex is None) == (
            row.repair in ("bad_crs", "beyond_repair")
        )
        if row.repair == "none":
            assert bytes.fromhex(row.geometry_hex) == stored_by_id[outline.outline_id]
        elif row.geometry_hex:
            shape, _ = g.from_wkb(bytes.fromhex(row.geometry_hex))
            assert g.status_of(shape) == "ok" and g.is_valid(shape) and row.area_sqm > 0
    assert not world.outlines or "closed" in {
        row.repair for row in repaired_by_id.values()
    }


def test_deduplicated_footprints_are_written_with_all_columns(
    spark, tables, buildings, out
):
    result_df = neighbours.duplicate_footprint_merge(spark, tables("sf0.001"), str(out))
    survivor_ids = {row.survivor_id for row in result_df.collect()}
    expected = {
        row[0]: row for row in collect_rows(buildings) if row[0] in survivor_ids
    }
    assert_rows_equal(read_geoparquet(spark, str(out)), expected.values())


def test_heat_map_is_geojson_with_closed_counter_clockwise_rings(
    spark, tables, tmp_path
):
    (tmp_path / "features").mkdir()
    (tmp_path / "features" / "part-earlier.json").write_text("{}")
    (tmp_path / "unrelated.txt").write_text("not the job's")
    row_count = heat.heat_map_export(spark, tables("awkward"), str(tmp_path)).count()
    features = [
        json.loads(line)
        for file in tmp_path.glob("*/*.json")
        for line in file.read_text().splitlines()
    ]
    assert len(features) == row_count > 0 and (tmp_path / "unrelated.txt").exists()
    for feature in features:
        (ring,) = feature["geometry"]["coordinates"]
        assert (feature["type"], feature["geometry"]["type"], ring[0]) == (
            "Feature",
            "Polygon",
            ring[-1],
        )
        assert g.turn(*map(tuple, ring[:3])) > 0
        assert list(feature["properties"]) == [
            "building_count",
            "heat_proxy_score",
            "heat_class",
        ]


def test_keyed_table_upserts_skips_replays_and_ignores_uncommitted_batches(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), ["key"], max_deltas=2)

    def create_df(*rows):
        return create_small_df(spark, rows, "key int, value string")

    expected = {}
    for batch_id in range(5):
        updates = {None: f"null {batch_id}", batch_id: "new", 0: f"zero {batch_id}"}
        open_table().upsert(create_df(*updates.items()), batch_id)
        expected |= updates
    open_table().upsert(create_df((0, "replayed")), 4)
    assert_rows_equal(
        open_table().written_by([2]),
        [(None, "null 2", 2), (2, "new", 2), (0, "zero 2", 2)],
    )
    assert sorted(path.name for path in tmp_path.glob("full=*")) == [
        "full=0",
        "full=2",
        "full=4",
    ]

    open_table().upsert_backlog(with_batch_id(create_df((0, "stopped")), 7), [7])
    (tmp_path / "delta=7" / "_SUCCESS").unlink()
    assert_rows_equal(open_table().read(), expected.items())
    open_table().upsert_backlog(with_batch_id(create_df((1, "later")), 8), [4, 7, 8])
    result_df = open_table().lookup(create_df((0, ""), (1, ""), (None, ""), (99, "")))
    assert_rows_equal(
        result_df, [(0, "zero 4", 4), (1, "later", 8), (None, "null 4", 4)]
    )
    with pytest.raises(ValueError, match="comes before"):
        open_table().upsert(create_df(), 6)


def test_small_upserts_compact_only_deltas_and_lookups_prune_files(
    spark, settings, tmp_path
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    table = KeyedTable(spark, str(tmp_path), ["id"], max_deltas=2, by_key=True)
    table.upsert(
        spark.range(80_000).selectExpr("nullif(id, 5) AS id", "id AS value"), 0
    )
    for batch_id in 1, 2, 3:
        table.upsert(
            spark.range(batch_id, 4).selectExpr("id", f"-{batch_id}L AS value"),
            batch_id,
        )
    assert sorted(path.name for path in tmp_path.glob("[fm]*")) == [
        "full=0",
        "merged=2",
    ]
    result_df = table.lookup(
        create_small_df(
            spark, [(None,), (1,), (2,), (3,), (79_999,), (10**6,)], "id bigint"
        )
    )
    assert_rows_equal(
        result_df,
        [(None, 5, 0), (1, -1, 1), (2, -2, 2), (3, -3, 3), (79_999, 79_999, 0)],
    )
    assert (
        sum("full=0" in file for file in result_df.inputFiles()) == 2
        and len(list(tmp_path.glob("full=0/part*"))) == 8
    )
    assert table.lookup(spark.range(80_000)).count() == 79_999
