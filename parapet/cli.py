"""Command-line interface for running jobs and for loading, inspecting and querying cities."""

import argparse
import importlib
import inspect
import json
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from parapet import plans
from parapet.cities.config import City
from parapet.cities.sql import MAX_ROWS, ReadOnlySql
from parapet.cities.store import CityStore
from parapet.cities.views import CityViews, UnknownCityError
from parapet.functions.boxes import Box
from parapet.functions.geometry import as_text, polygon_wkb
from parapet.functions.names import quoted
from parapet.operators.hexagons import hottest_cells
from parapet.session import build_session

# Converters for parameter types with no JSON equivalent: a box is passed as four numbers, a polygon as its rings.
_OPTION_CONVERTERS = {
    Box: Box._make,
    Mapping[str, Box]: lambda boxes: {
        name: Box(*bounds) for name, bounds in boxes.items()
    },
    City: lambda city: City(city["name"], Box(*city["extent"])),
    bytes: lambda rings: polygon_wkb(*rings),
}


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover jobs: public ``parapet.plans`` functions that take a session and data directory and return a DataFrame."""
    jobs = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            is_public = function.__module__ == module_info.name and not name.startswith(
                "_"
            )
            if is_public and inspect.signature(function).return_annotation is DataFrame:
                jobs[name] = function
    return dict(sorted(jobs.items()))


def _option(text: str) -> tuple[str, object]:
    """Parse a ``NAME=VALUE`` option, decoding the value as JSON and falling back to a plain string."""
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_job_arguments(job: Callable, options: dict) -> dict:
    params = dict(list(inspect.signature(job).parameters.items())[2:])
    if unknown := options.keys() - params:
        raise ValueError(
            f"{job.__name__} takes {', '.join(params) or 'no parameters'}, not {', '.join(unknown)}"
        )
    return {
        name: _OPTION_CONVERTERS.get(params[name].annotation, lambda v: v)(value)
        for name, value in options.items()
    }


def _show_result(result: DataFrame, max_rows: int) -> None:
    geometry_cols = {
        name: as_text(quoted(name))
        for name, data_type in result.dtypes
        if data_type == "binary"
    }
    result.limit(max_rows + 1).withColumns(geometry_cols).show(max_rows, truncate=False)


def _parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--data", required=True, help="folder of the input tables"
    )
    common_parser.add_argument(
        "--save",
        help="write the whole result to this new Parquet folder instead of showing it",
    )
    common_parser.add_argument(
        "--show", type=int, default=MAX_ROWS, help="how many rows to show"
    )
    store_parser = argparse.ArgumentParser(add_help=False, parents=[common_parser])
    store_parser.add_argument("--store", required=True, help="folder of the city store")

    parser = argparse.ArgumentParser(
        prog="parapet", description="Building-footprint analytics on PySpark"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs")
    run_parser = subparsers.add_parser("run", parents=[common_parser], help="run a job")
    run_parser.add_argument("job", choices=find_jobs(), metavar="JOB")
    run_parser.add_argument(
        "options",
        nargs="*",
        type=_option,
        metavar="NAME=VALUE",
        help="the job's own parameters",
    )
    subparsers.add_parser(
        "status", parents=[store_parser], help="report how far each city has got"
    )
    load_parser = subparsers.add_parser(
        "load",
        parents=[store_parser],
        help="extract and enrich cities, unless that is done",
    )
    load_parser.add_argument("cities", nargs="*", help="all if none is named")
    sql_parser = subparsers.add_parser(
        "sql", parents=[store_parser], help="run a read-only statement over city views"
    )
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--city",
        action="append",
        dest="cities",
        help="a city to publish first; all if none is named",
    )
    heat_parser = subparsers.add_parser(
        "heat", parents=[store_parser], help="rank a city's hexagons by heat score"
    )
    heat_parser.add_argument("city")
    return parser


def _result(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.command == "run":
        job = find_jobs()[args.job]
        return job(spark, args.data, **_build_job_arguments(job, dict(args.options)))
    views = CityViews(CityStore.over(spark, args.data, args.store), cache=False)
    if args.command == "status":
        return views.status()
    if args.command == "heat":
        return hottest_cells(views.load(args.city).rows, crs=None)
    views.publish(
        [views.city(name) for name in args.cities]
        if args.cities
        else views.store.cities
    )
    return (
        ReadOnlySql(spark).run(args.statement)
        if args.command == "sql"
        else views.overview()
    )


def main(argv: Sequence[str] | None = None) -> int:
    args = _parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in find_jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        result = _result(SparkSession.getActiveSession() or build_session(), args)
        if args.save:
            result.write.parquet(args.save)
        else:
            _show_result(result, args.show)
    except (OSError, PySparkException, UnknownCityError, ValueError) as error:
        print(f"parapet: {error}", file=sys.stderr)
        return 1
    return 0
