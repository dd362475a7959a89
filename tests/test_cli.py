from parapet.cli import find_jobs, main


def test_jobs_command_lists_all_jobs(capsys):
    assert main(["jobs"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        find_jobs()
    )


def test_run_accepts_job_parameters_and_saves_result(spark, tables, tmp_path):
    cli_args = ["--data", tables("awkward"), "--save", f"{tmp_path}/top"]
    assert main(["run", "heat_proxy", "top=3", "crs=null", *cli_args]) == 0
    assert spark.read.parquet(f"{tmp_path}/top").count() == 3
    assert main(["run", "heat_proxy", "tops=3", "--data", tables("awkward")]) == 1


def test_run_accepts_bounding_boxes_as_json(spark, worlds, capsys):
    dataset = worlds("awkward")
    assert (
        main(
            [
                "run",
                "cbd_comparison",
                'cbds={"earth": [-180, -90, 180, 90]}',
                "--data",
                dataset.data_dir,
            ]
        )
        == 0
    )
    assert f"|earth|{len(dataset.footprints)} " in capsys.readouterr().out


def test_sql_loads_requested_city_and_rejects_writes(spark, worlds, tmp_path, capsys):
    cli_args = [
        "--data",
        worlds("awkward").data_dir,
        "--store",
        str(tmp_path),
        "--city",
        "Harbour Town",
    ]
    assert (
        main(["sql", "SELECT count(*) AS n FROM buildings_harbour_town", *cli_args])
        == 0
    )
    assert (
        f"|{len(worlds('awkward').cities['harbour town'])}|" in capsys.readouterr().out
    )
    assert (
        main(
            [
                "sql",
                "SELECT ST_PolygonFromEnvelope(0, 0, 2, 1) AS box, ST_Centroid(box) AS middle",
                *cli_args,
            ]
        )
        == 0
    )
    assert (
        "|POLYGON ((0.0 0.0, 0.0 1.0, 2.0 1.0, 2.0 0.0, 0.0 0.0))|POINT (1.0 0.5)|"
        in capsys.readouterr().out
    )
    assert main(["sql", "DROP VIEW buildings_harbour_town", *cli_args]) == 1
    assert "must start with" in capsys.readouterr().err
