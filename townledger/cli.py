"""The command line: land downloads, build the warehouse, run single jobs and read the results."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from townledger import plans, streaming, topics
from townledger.errors import QualityError, UnknownTableError, WarehouseError
from townledger.operators.quality import summarize
from townledger.plans import overview, source_list
from townledger.plans.catalog import DEFAULT_LIMIT, MAX_LIMIT, MartCatalog
from townledger.plans.checks import ALL_CHECKS, RELEASE_CHECKS, RESULTS_TABLE
from townledger.plans.mart_build import build_marts, get_mart_dataset
from townledger.plans.raw_build import RawBuild, build_raw
from townledger.plans.reports import REPORTS, Reports
from townledger.run import Run
from townledger.session import build_session
from townledger.settings import City, Settings
from townledger.sources.downloads import land_downloads
from townledger.storage.folders import Location
from townledger.storage.releases import CANDIDATE_MARKER, SERVED_MARKER, Release
from townledger.storage.retention import find_unused_releases

log = logging.getLogger(__name__)

Job = Callable[[SparkSession, str, Settings], DataFrame]

_COLUMN_WIDTH = 60


def jobs() -> dict[str, Job]:
    """Discover jobs (public functions taking ``(spark, landing, settings)``), keyed by name."""
    jobs_by_name = {}
    for package in (plans, topics, streaming):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                leading_params = list(inspect.signature(function).parameters)[:3]
                if leading_params == [
                    "spark",
                    "landing",
                    "settings",
                ] and not name.startswith("_"):
                    jobs_by_name[name] = function
    return jobs_by_name


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if input was rejected or a release was blocked."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("townledger").setLevel(logging.INFO)
    if args.command == "jobs":
        for name, job in sorted(jobs().items()):
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    try:
        args.action(build_session(args.master), args)
    except (WarehouseError, ValueError, AnalysisException) as error:
        log.error("%s", error)
        return 1
    return 0


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    city = City.from_toml(args.city) if args.city else City()
    print(
        "landed:",
        ", ".join(land_downloads(spark, args.downloads, args.landing, city.time_zone)),
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    jobs()[args.job](spark, args.landing, _build_settings(args)).show(
        args.show, truncate=_COLUMN_WIDTH
    )


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    settings = _build_settings(args)
    warehouse = Location(spark, args.output)
    if args.landing:
        raw = build_raw(Run(spark, args.landing, settings))
    else:
        raw = RawBuild.served(warehouse)
        settings = replace(
            settings, built_at=args.built_at or raw.provenance.first().built_at
        )
    suite = ALL_CHECKS if args.all_checks else RELEASE_CHECKS
    status_df = build_marts(raw.tables, warehouse, settings, suite, args.waive)
    _show_rows(status_df.orderBy("mart"))
    if not status_df.first().released:
        raise QualityError("the new marts were kept as a candidate and are not served")


def _check_results(spark: SparkSession, args: argparse.Namespace) -> None:
    results_df = _get_built_release(spark, args).read(RESULTS_TABLE)
    _show_rows(results_df.orderBy("passed", "model", "column_name", "test_type"))
    _show_rows(summarize(results_df).orderBy("test_type"))


def _marts(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_rows(
        _load_catalog(spark, args).describe(*args.names).orderBy("mart", "ordinal")
    )


def _page(spark: SparkSession, args: argparse.Namespace) -> None:
    mart = _load_catalog(spark, args).open(args.name)
    _show_rows(mart.page(args.limit, args.offset).orderBy("row_no"))
    print(f"total: {mart.total}")


def _overview(spark: SparkSession, args: argparse.Namespace) -> None:
    _show_rows(
        overview.build_tiles(spark, _load_catalog(spark, args), args.theme, args.search)
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    _load_reports(spark, args)[args.name].show(args.show, truncate=_COLUMN_WIDTH)


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    _load_reports(spark, args).sql(args.query).show(args.show, truncate=_COLUMN_WIDTH)


def _sources(spark: SparkSession, args: argparse.Namespace) -> None:
    provenance_df = RawBuild.served(Location(spark, args.output)).provenance
    sources_df = source_list.documented_sources(provenance_df)
    if args.city:
        sources_df = source_list.with_attributions(
            sources_df, City.from_toml(args.city)
        )
    _show_rows(sources_df.orderBy("catalog_order"))
    _show_rows(source_list.summarize_freshness(provenance_df).orderBy("topic"))


def _unused(spark: SparkSession, args: argparse.Namespace) -> None:
    for folder in find_unused_releases(Location(spark, args.output), args.keep):
        print(folder.path)


def _show_rows(df: DataFrame) -> None:
    df.show(MAX_LIMIT, truncate=False)


def _build_settings(args: argparse.Namespace) -> Settings:
    return Settings(
        city=City.from_toml(args.city) if args.city else City(),
        built_at=args.built_at or datetime.now(UTC).replace(microsecond=0),
        output_dir=args.output,
        strict=args.strict,
    )


def _load_catalog(spark: SparkSession, args: argparse.Namespace) -> MartCatalog:
    if args.candidate:
        return MartCatalog(_get_built_release(spark, args))
    return MartCatalog.served(Location(spark, args.output))


def _get_built_release(spark: SparkSession, args: argparse.Namespace) -> Release:
    dataset = get_mart_dataset(Location(spark, args.output))
    release = dataset.latest(CANDIDATE_MARKER if args.candidate else SERVED_MARKER)
    if release is None:
        state = (
            "built"
            if args.candidate
            else "released (--candidate reads a held-back build)"
        )
        raise UnknownTableError(f"no marts in {args.output} have been {state}")
    return release


def _load_reports(spark: SparkSession, args: argparse.Namespace) -> Reports:
    return Reports(_load_catalog(spark, args), Settings(built_at=datetime.now(UTC)))


def _build_parser() -> argparse.ArgumentParser:
    warehouse_options = argparse.ArgumentParser(add_help=False)
    warehouse_options.add_argument(
        "--output", required=True, help="the warehouse folder"
    )

    build_options = argparse.ArgumentParser(add_help=False, parents=[warehouse_options])
    build_options.add_argument("--city", help="a TOML file with the city's settings")
    build_options.add_argument(
        "--built-at", type=datetime.fromisoformat, help="UTC; the default is now"
    )
    build_options.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )

    read_options = argparse.ArgumentParser(add_help=False, parents=[warehouse_options])
    read_options.add_argument(
        "--candidate", action="store_true", help="read the newest build's marts"
    )

    show_options = argparse.ArgumentParser(add_help=False)
    show_options.add_argument(
        "--show", type=int, default=20, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="townledger", description=__doc__)
    parser.add_argument("--master", help="the Spark master, such as local[8]")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action: Callable, summary: str, *parents
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(action=action)
        return subparser

    land_parser = add_command(
        "land", _land, "add newly downloaded files to a landing folder"
    )
    land_parser.add_argument(
        "--downloads", required=True, help="the folder of downloaded files"
    )
    land_parser.add_argument(
        "--landing", required=True, help="the landing folder to fill"
    )
    land_parser.add_argument(
        "--city", help="a TOML file with the time zone of dates given as text"
    )

    build_parser = add_command(
        "build", _build, "build, test and release the warehouse", build_options
    )
    build_parser.add_argument(
        "--landing", help="without it, marts are rebuilt from the last raw build"
    )
    build_parser.add_argument(
        "--all-checks", action="store_true", help="also check every mart's grain"
    )
    build_parser.add_argument(
        "--waive",
        nargs="+",
        default=[],
        choices=ALL_CHECKS,
        metavar="model",
        help="release even if the checks of these models fail",
    )

    subparsers.add_parser("jobs", help="list the jobs")
    run_parser = add_command("run", _run, "run one job", build_options, show_options)
    run_parser.add_argument("job", choices=sorted(jobs()), metavar="job")
    run_parser.add_argument(
        "--landing", required=True, help="the folder of landed feeds"
    )

    add_command(
        "checks",
        _check_results,
        "print the results of a release's checks",
        read_options,
    )

    marts_parser = add_command(
        "marts", _marts, "describe the published marts", read_options
    )
    marts_parser.add_argument("names", nargs="*", help="the default is all")

    page_parser = add_command("page", _page, "print one page of a mart", read_options)
    page_parser.add_argument("name")
    page_parser.add_argument("--limit", type=int, default=DEFAULT_LIMIT)
    page_parser.add_argument("--offset", type=int, default=0)

    report_parser = add_command(
        "report", _report, "print one report from the marts", read_options, show_options
    )
    report_parser.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )

    sql_parser = add_command(
        "sql",
        _sql,
        "query the marts and reports in Spark SQL",
        read_options,
        show_options,
    )
    sql_parser.add_argument("query")

    overview_parser = add_command(
        "overview", _overview, "print each topic's headline", read_options
    )
    overview_parser.add_argument(
        "--theme", choices=[overview.BUILT, overview.NATURAL, overview.EVERYDAY]
    )
    overview_parser.add_argument(
        "--search", default="", help="text to look for in titles and captions"
    )

    sources_parser = add_command(
        "sources",
        _sources,
        "list the sources and how fresh they are",
        warehouse_options,
    )
    sources_parser.add_argument("--city", help="a TOML file whose attributions to show")

    unused_parser = add_command(
        "unused",
        _unused,
        "list the release folders that nothing needs",
        warehouse_options,
    )
    unused_parser.add_argument(
        "--keep", type=int, default=2, help="served releases to keep per dataset"
    )
    return parser
