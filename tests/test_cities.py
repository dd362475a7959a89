"""Tests for the city store and its views, including restart recovery and behaviour across sessions."""

from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from parapet.cities import compaction
from parapet.cities.store import CityStore, Layer
from parapet.cities.views import CityViews, UnknownCityError
from parapet.operators.hexagons import hottest_cells
from parapet.plans import loading
from parapet.session import create_small_df
from parapet.sources.tables import read_table
from tests.awkward import generate_edge_case_tables, write_tables
from tests.brute.expected import EXPECTED, heat_rows
from tests.brute.world import group_by_key
from tests.compare import assert_rows_equal, collect_rows


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


@pytest.fixture
def awkward(worlds):
    return worlds("awkward")


@pytest.fixture
def store(spark, awkward, tmp_path):
    return CityStore.over(spark, awkward.data_dir, str(tmp_path))


@pytest.fixture(scope="module")
def built(spark, tables, tmp_path_factory):
    """Return the root directory of a store with every city fully built."""
    store_dir = tmp_path_factory.mktemp("store")
    store = CityStore.over(spark, tables("awkward"), str(store_dir))
    store.build(store.cities)
    return store_dir


def test_restart_reruns_only_incomplete_stages(spark, awkward, store, tmp_path):
    complete_city, partial_city, raw_only_city, *_ = store.cities
    store.extract([complete_city, partial_city, raw_only_city])
    CityStore(spark, store.root, "/no/such/source", store.cities).build(
        [complete_city, partial_city]
    )
    partial_dir, complete_dir = (
        tmp_path / "enriched" / f"city_key={city.key}"
        for city in (partial_city, complete_city)
    )
    (partial_dir / "_SUCCESS").unlink()
    (partial_dir / "part-torn.parquet").write_bytes(
        b"PAR1"
    )  # Simulate a truncated Parquet file.
    mtimes_before = get_file_mtimes(complete_dir)

    report_df = loading.city_load_restart(spark, awkward.data_dir, store.root)
    actions = ["reused", "enriched", "enriched", "extracted", "extracted"]
    expected = [
        (
            city,
            action,
            len(rows),
            len({row.id for row in rows}),
            len({row.cell(9) for row in rows} - {None}),
        )
        for (city, rows), action in zip(awkward.cities.items(), actions)
    ]
    assert_rows_equal(report_df, expected)
    assert get_file_mtimes(complete_dir) == mtimes_before
    assert all(
        b"geo" in pq.read_metadata(file).metadata
        for file in tmp_path.rglob("*.parquet")
    )


def test_reload_writes_nothing_and_reports_actual_schema(spark, awkward, built):
    mtimes_before = get_file_mtimes(built)
    added_columns = [
        ("centroid", "binary"),
        ("h3_r7", "bigint"),
        ("h3_r8", "bigint"),
        ("h3_r9", "bigint"),
    ]
    expected = [
        (city, column, "buildings_" + city.replace(" ", "_"), len(rows), data_type)
        for city, rows in awkward.cities.items()
        for column, data_type in read_table(spark, awkward.data_dir, "buildings").dtypes
        + added_columns
    ]
    assert_rows_equal(
        loading.view_schema_report(spark, awkward.data_dir, str(built)), expected
    )
    assert get_file_mtimes(built) == mtimes_before


def test_enriched_files_are_ordered_by_cell(built):
    paths = built.glob("enriched/*/*.parquet")
    cells_per_file = [
        pq.ParquetFile(path).read()["h3_r9"].drop_null().to_pylist() for path in paths
    ]
    assert max(map(len, cells_per_file)) > 100 and all(
        cells == sorted(cells) for cells in cells_per_file
    )


def test_status_reflects_each_load_stage(spark, awkward, store, tmp_path):
    views, city = CityViews(store), store.cities[0]

    def get_status():
        return views.status().where(f"city = '{city.name}'").first()

    assert get_status()[1:] == (
        "needs_download",
        True,
        False,
        False,
        None,
        True,
        None,
        None,
        None,
    )
    assert not get_file_mtimes(tmp_path)
    store.extract([city])
    assert get_status()[1:] == (
        "raw_only",
        True,
        False,
        False,
        None,
        False,
        None,
        None,
        None,
    )
    view = views.load(" Harbour TOWN\n")
    size_mb = (
        sum(file.stat().st_size for file in (tmp_path / "enriched").rglob("*.parquet"))
        / 1e6
    )
    assert get_status()[1:] == (
        "loaded",
        True,
        True,
        True,
        "local",
        False,
        view.name,
        len(awkward.cities[city.name]),
        size_mb,
    )
    assert (
        spark.catalog.isCached("buildings_harbour_town")
        and views.load(city.name) is view
    )
    spark.range(1).createOrReplaceTempView(view.name)
    assert get_status().state == "enriched"

    views.load(city.name)
    views.close()
    assert not spark.catalog.tableExists(view.name)
    report_df = loading.city_status_report(spark, awkward.data_dir, store.root)
    assert {row.city for row in report_df.where("state = 'unsupported'").collect()} == {
        "harbour_town",
        "nowhere",
    }


def test_load_preserves_string_ids_and_extra_columns(spark, awkward, store, tmp_path):
    custom_columns = {
        "id": F.hex("id"),
        "roof.colour": F.lit("red"),
        "city": F.lit("as typed"),
        "extent": F.lit(7),
    }
    source_df = (
        read_table(spark, awkward.data_dir, "buildings")
        .drop("bbox")
        .withColumns(custom_columns)
    )
    source_df.write.parquet(f"{tmp_path}/source")
    view = CityViews(
        CityStore(spark, store.root, f"{tmp_path}/source", store.cities)
    ).load("harbour town")
    expected = [
        (f"{row.id % 2**64:X}", "red", "as typed", 7)
        for row in awkward.city_footprints["harbour town"]
    ]
    assert_rows_equal(
        view.rows.select("id", "`roof.colour`", "city", "extent"), expected
    )


def test_unknown_cities_and_unlistable_stores_raise(spark, store, tmp_path):
    with pytest.raises(UnknownCityError, match="harbour town, st. bride's, upside"):
        CityViews(store).load("atlantis")
    (tmp_path / "file").touch()
    with pytest.raises(NotADirectoryError):
        CityStore(spark, f"{tmp_path}/file", store.source, store.cities).build(
            store.cities
        )


def test_union_matches_columns_by_name_and_fills_missing_with_null(spark, store):
    first_city, second_city, *_ = store.cities
    wide_df = create_small_df(
        spark,
        [(1, b"", 5.0, first_city.key)],
        "id int, geometry binary, height double, city_key string",
    )
    store.write(Layer.RAW, wide_df, [first_city])
    narrow_df = create_small_df(
        spark, [(b"", second_city.key, 2)], "geometry binary, city_key string, id int"
    )
    store.write(Layer.RAW, narrow_df, [second_city])
    union_df = CityStore(spark, store.root, store.source, store.cities).union(
        Layer.RAW, [first_city, second_city]
    )
    assert_rows_equal(
        union_df.select("city", "id", "height"),
        [(first_city.name, 1, 5.0), (second_city.name, 2, None)],
    )


def test_hottest_cells_uses_precomputed_cells_from_view(spark, awkward, built):
    view = CityViews(CityStore.over(spark, awkward.data_dir, str(built))).load(
        "harbour town"
    )
    expected = heat_rows(
        awkward.cells(7, awkward.cities["harbour town"]), lambda row: row.area_56s, 15
    )
    assert_rows_equal(hottest_cells(view.rows), expected)


def test_published_views_are_reused_across_calls(spark, awkward, built, monkeypatch):
    loading.city_load(spark, awkward.data_dir, str(built))
    report_df = loading.city_status_report(spark, awkward.data_dir, str(built)).where(
        "supported"
    )
    expected = [(city, "loaded", len(rows)) for city, rows in awkward.cities.items()]
    assert_rows_equal(report_df.select("city", "state", "building_count"), expected)

    views = CityViews(CityStore.over(spark, awkward.data_dir, str(built)))
    monkeypatch.delattr(CityStore, "read")
    assert (
        views.load("harbour town").row_count
        == views.status_of(" Harbour TOWN").building_count
        == expected[0][2]
    )
    assert views.status_of("Atlantis")[:3] == ("atlantis", "unsupported", False)


def test_status_lookup_is_consistent_with_publish_outcomes(spark, awkward):
    prior_state_by_outcome = {
        "built": "needs_download",
        "reloaded": "enriched",
        "already_loaded": "loaded",
        "unsupported": "unsupported",
    }
    expected = [
        (
            request_id,
            prior_state_by_outcome[outcome],
            "loaded" if view_name else "unsupported",
            view_name,
            count,
        )
        for request_id, outcome, view_name, count, _ in EXPECTED["city_publish"](
            awkward
        )
    ]
    status_df = loading.city_status_lookup(spark, awkward.data_dir)
    assert_rows_equal(status_df.drop("city", "loaded_cities"), expected)
    assert all(
        row.city in row.loaded_cities.split(", ")
        for row in status_df.collect()
        if row.view_name
    )


def test_view_requests_are_deduplicated_by_session_and_city(
    spark, built, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    # Each step is requested seven times: (session, city, first outcome, first state, cities loaded afterwards).
    steps = [
        (5, "atlantis", "unsupported", "unsupported", ""),
        (5, "vague", "reloaded", "enriched", "vague"),
        (5, None, "unsupported", "unsupported", "vague"),
        (5, "upside", "reloaded", "enriched", "upside, vague"),
        (5, "vague", "already_loaded", "loaded", "upside, vague"),
        (None, "atlantis", "unsupported", "unsupported", ""),
        (5, "vague", "reloaded", "enriched", "vague"),
        (None, "upside", "reloaded", "enriched", "upside"),
        (None, "upside", "already_loaded", "loaded", "upside"),
        (6, None, "unsupported", "unsupported", ""),
    ]
    requests = []
    expected_outcomes = []
    expected_states = []
    for request_id in range(7 * len(steps)):
        session_id, city, outcome, state, loaded_cities = steps[request_id // 7]
        is_repeat = request_id % 7 and state != "unsupported"
        requests.append((request_id, session_id, city and f" {city.upper()}\t"))
        expected_outcomes.append(
            (request_id, "already_loaded" if is_repeat else outcome)
        )
        expected_states.append(
            (request_id, city, "loaded" if is_repeat else state, loaded_cities)
        )
    data_dir = write_tables(
        tmp_path, **generate_edge_case_tables() | {"load_requests": requests[::-1]}
    )
    served_names = []
    status_lookups = []
    original_serve = CityViews.serve
    original_status_of = CityViews.status_of
    monkeypatch.setattr(
        CityViews,
        "serve",
        lambda views, names: served_names.extend(names) or original_serve(views, names),
    )
    monkeypatch.setattr(
        CityViews,
        "status_of",
        lambda views, name: status_lookups.append(name)
        or original_status_of(views, name),
    )

    assert_rows_equal(
        loading.city_publish(spark, data_dir, str(built)).select(
            "request_id", "outcome"
        ),
        expected_outcomes,
    )
    status_df = loading.city_status_lookup(spark, data_dir, str(built))
    assert_rows_equal(
        status_df.select("request_id", "city", "state_before", "loaded_cities"),
        expected_states,
    )
    assert not CityViews(CityStore.over(spark, data_dir, str(built))).published()
    assert (len(served_names), len(status_lookups)) == (4, 8)


def test_user_supplied_raw_file_is_fully_imported_and_not_modified(
    spark, awkward, tmp_path
):
    supplied_city, extracted_city, *_ = awkward.cities
    supplied_table = pq.read_table(f"{awkward.data_dir}/buildings.parquet").slice(0, 7)
    pq.write_table(supplied_table, tmp_path / "mine.parquet")
    raw_paths = {
        supplied_city: f"{tmp_path}/mine.parquet",
        extracted_city: f"{tmp_path}/elsewhere",
    }
    paths = str(tmp_path / "store"), raw_paths, {supplied_city: f"{tmp_path}/enriched"}
    expected = [
        (supplied_city, "supplied", building_id)
        for building_id in supplied_table["id"].to_pylist()
    ]
    expected += [
        (city, "extracted", row.id)
        for city, rows in awkward.cities.items()
        if city != supplied_city
        for row in rows
    ]
    mtimes_before = get_file_mtimes(tmp_path)
    assert_rows_equal(
        loading.city_raw_import(spark, awkward.data_dir, *paths).select(
            "city", "origin", "id"
        ),
        expected,
    )
    assert (mtimes_after := get_file_mtimes(tmp_path)).items() > mtimes_before.items()
    assert_rows_equal(
        loading.city_raw_import(spark, awkward.data_dir, *paths).select(
            "city", "origin", "id"
        ),
        expected,
    )
    assert get_file_mtimes(tmp_path) == mtimes_after


def test_import_does_not_rescan_newly_written_extracts(
    spark, awkward, tmp_path, monkeypatch
):
    supplied_city, extracted_city, *_ = awkward.cities
    pq.write_table(
        pq.read_table(f"{awkward.data_dir}/buildings.parquet").slice(0, 7),
        tmp_path / "mine.parquet",
    )
    raw_paths = {
        supplied_city: f"{tmp_path}/mine.parquet",
        extracted_city: f"{tmp_path}/elsewhere",
    }
    scan_calls = []
    original_scan = CityStore.scan
    monkeypatch.setattr(
        CityStore,
        "scan",
        lambda store, *args: scan_calls.append(args) or original_scan(store, *args),
    )
    loading.city_raw_import(spark, awkward.data_dir, str(tmp_path / "store"), raw_paths)
    assert [
        city.name
        for layer, cities in scan_calls
        if layer == Layer.RAW
        for city in cities
    ] == [supplied_city]

    shared_paths = {extracted_city: f"{tmp_path}/both"}
    with pytest.raises(ValueError, match="cannot hold both"):
        loading.city_raw_import(
            spark, awkward.data_dir, str(tmp_path / "other"), shared_paths, shared_paths
        )


@pytest.mark.parametrize("own_column", ["roof.colour", "centroid"])
def test_one_pass_and_two_pass_builds_write_identical_layers(
    spark, awkward, store, tmp_path, own_column
):
    buildings_df = read_table(spark, awkward.data_dir, "buildings").withColumn(
        own_column, F.lit("mine")
    )
    duplicates_df = buildings_df.withColumn(
        "id", F.when(F.col("id") % 2 == 0, F.col("id"))
    )
    buildings_df.union(duplicates_df).write.parquet(source_path := f"{tmp_path}/source")

    def build_and_snapshot(one_pass):
        actions = CityStore(
            spark, f"{tmp_path}/{one_pass}", source_path, store.cities, one_pass
        ).build(store.cities)
        reopened_store = CityStore(
            spark, f"{tmp_path}/{one_pass}", source_path, store.cities
        )
        assert all(
            reopened_store.finished(layer) == set(store.cities) for layer in Layer
        )
        layer_dfs = [reopened_store.scan(layer, store.cities) for layer in Layer]
        files = tmp_path.glob(f"{one_pass}/*/*/*.parquet")
        footers = {
            (*file.parts[-3:-1], pq.read_metadata(file).metadata[b"geo"])
            for file in files
        }
        return (
            actions,
            footers,
            [
                (df.schema, sorted(collect_rows(df.selectExpr("to_json(struct(*))"))))
                for df in layer_dfs
            ],
        )

    assert build_and_snapshot(one_pass=True) == build_and_snapshot(one_pass=False)


def test_mounted_root_works_and_unreachable_path_fails_before_writing(
    spark, awkward, tmp_path
):
    with pytest.raises(OSError, match="cannot be reached"):
        loading.city_raw_import(
            spark,
            awkward.data_dir,
            str(tmp_path),
            {},
            {"harbour town": "nowhere://bucket/city"},
        )
    assert not get_file_mtimes(tmp_path)
    spark.conf.set("fs.viewfs.mounttable.cities.link./store", tmp_path.as_uri())
    loaded_df = loading.city_load(spark, awkward.data_dir, "viewfs://cities/store/new")
    assert_rows_equal(loaded_df, EXPECTED["city_load"](awkward))


def test_readers_use_compacted_files_only_after_compaction_completes(
    spark, awkward, store, monkeypatch
):
    def get_input_files():
        enriched_df = CityStore.over(spark, awkward.data_dir, store.root).read(
            Layer.ENRICHED, store.cities[0]
        )
        assert (
            enriched_df.count() == len(awkward.cities["harbour town"])
            and "file_no" not in enriched_df.columns
        )
        return enriched_df.inputFiles()

    cells_df = loading.store_compaction(
        spark, awkward.data_dir, store.root, rows_per_file=50
    )
    expected = [
        (city, cell, len(cell_rows))
        for city, rows in awkward.cities.items()
        for cell, cell_rows in group_by_key(rows, lambda row: row.cell(7)).items()
    ]
    assert_rows_equal(cells_df.select("city", "h3_cell", "row_count"), expected)
    assert len(compacted_files := get_input_files()) > 1 and all(
        "/compacted/000001-" in file for file in compacted_files
    )
    monkeypatch.setattr(compaction, "write_parquet", Mock(side_effect=InterruptedError))
    with pytest.raises(InterruptedError):
        loading.store_compaction(spark, awkward.data_dir, store.root)
    assert get_input_files() == compacted_files


def test_compaction_preserves_rows_and_range_partitions_files_by_cell(
    spark, awkward, store, tmp_path
):
    store.build(store.cities)
    enriched_df = store.scan(Layer.ENRICHED, store.cities)
    compacted_df = compaction.compact(store, rows_per_file=50)
    row_json_expr = f"to_json(struct({', '.join(enriched_df.columns)}))"
    assert_rows_equal(
        compacted_df.selectExpr(row_json_expr),
        collect_rows(enriched_df.selectExpr(row_json_expr)),
    )

    index_entries = (
        spark.read.parquet(
            *map(str, tmp_path.glob(f"compacted/*/{compaction.CELL_INDEX_PATH}"))
        )
        .orderBy("file_no")
        .collect()
    )
    assert (
        len(index_entries) == len(list(tmp_path.glob("compacted/**/*.geo.parquet"))) > 6
    )
    for city_entries in group_by_key(
        index_entries, lambda entry: entry.city_key
    ).values():
        assert [entry.file_no for entry in city_entries] == list(
            range(1, len(city_entries) + 1)
        )
        for entry, next_entry in zip(city_entries, city_entries[1:]):
            assert not entry.has_unlocated and (
                next_entry.first_cell is None or entry.last_cell < next_entry.first_cell
            )
            assert entry.row_count + next_entry.row_count > 50

    cell, cell_rows = next(
        iter(awkward.cells(7, awkward.cities["harbour town"]).items())
    )
    result_df = compaction.read_cells(store, store.cities[0], [cell])
    assert_rows_equal(result_df.select("id"), [(row.id,) for row in cell_rows])
