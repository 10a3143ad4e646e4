"""The command line. Exit status 1 means that a job finished but something needs attention."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from pkgutil import resolve_name
from typing import Any

from pyspark.sql import DataFrame

from rainshed.analytics import dashboard, exposure, reports
from rainshed.analytics.filters import FactFilter
from rainshed.bronze.extract import Territory, ingest_extract
from rainshed.bronze.fetch import RetryPolicy, fetch_forecasts, read_landed_files
from rainshed.bronze.ingest import ForecastIngest
from rainshed.bronze.profiles import ProfileIngest
from rainshed.bronze.snapshots import SNAPSHOT_PREFIX, compact_objects
from rainshed.errors import RainshedError
from rainshed.gold.integrity import check_keys
from rainshed.gold.publish import describe_export, export_star
from rainshed.gold.star import STAR_EXPORT, Star
from rainshed.gold.statements import run_statement_file
from rainshed.plans.inputs import Inputs
from rainshed.plans.refresh import STAGES, Refresh
from rainshed.session import get_session
from rainshed.sources.files import scan_folder, scan_objects, scan_run_folders
from rainshed.sources.query_results import parse_bindings
from rainshed.sources.transports import LiveTransport, UrlClient
from rainshed.storage.lake import Lake
from rainshed.streaming.documents import BronzeStream, SilverStream
from rainshed.streaming.monitor import FeedMonitor
from rainshed.streaming.slots import CurrentSlots, RiskWindows, ThunderstormAlerts
from rainshed.weather import RISK_LEVELS

log = logging.getLogger(__name__)

REPORTS = {
    "risky-temperatures": reports.risky_temperatures,
    "affected-districts": reports.affected_districts,
    "affected-districts-top50": lambda star: reports.affected_districts(star).limit(50),
    "condition-shares": reports.condition_shares,
    "populated-condition-shares": partial(
        reports.condition_shares, populated_only=True
    ),
    "hottest": reports.hottest,
    "risk-exposure": reports.risk_exposure,
    "risk-ranking": reports.risk_ranking,
    "risk-ranking-by-name": partial(
        reports.risk_ranking, names=["kabupaten", "kecamatan", "nama_desa"]
    ),
    "population-exposure": reports.population_exposure,
    "daily-population-exposure": exposure.daily_population_exposure,
    "density-priorities": exposure.density_priorities,
    "regency-overview": reports.regency_overview,
    "village-coverage": exposure.village_coverage,
    "filter-choices": dashboard.filter_choices,
    "key-integrity": check_keys,
}
STREAMS = {
    job.name: job
    for job in (
        BronzeStream,
        SilverStream,
        CurrentSlots,
        RiskWindows,
        ThunderstormAlerts,
        FeedMonitor,
    )
}


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status: 0, 1 for attention, or 2 for a refusal."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rainshed").setLevel(logging.INFO)
    try:
        return int(bool(options.command(options)))
    except RainshedError as refusal:
        log.error("%s", refusal)
        return 2


def _fetch(options: argparse.Namespace) -> int:
    """fetch a forecast for every listed village into the lake's landing folder"""
    transport = LiveTransport(UrlClient(options.url), options.rate, options.workers)
    policy = RetryPolicy(options.attempts, options.delay, options.backoff)
    run = fetch_forecasts(
        _open_lake(options), options.codes, transport, policy, not options.again
    )
    return run.counts["failed"]


def _ingest(options: argparse.Namespace) -> int:
    """store changed forecast files in Bronze, by default those in the landing folder"""
    lake = _open_lake(options)
    if options.folder:
        files = scan_folder(lake.spark, options.folder, datetime.now(UTC))
    elif options.run_folders:
        files = scan_run_folders(lake.spark, options.run_folders)
    else:
        files = read_landed_files(lake)
    return ForecastIngest(lake, options.source, options.operator).run(files)["failed"]


def _ingest_profiles(options: argparse.Namespace) -> None:
    """store a knowledge base's query results in Bronze as a pull, unless they are unchanged"""
    lake = _open_lake(options)
    pull = parse_bindings(scan_folder(lake.spark, options.folder, datetime.now(UTC)))
    ProfileIngest(lake, options.endpoint, options.api_version, options.operator).run(
        pull
    )


def _compact(options: argparse.Namespace) -> None:
    """copy a raw store of one object per snapshot into Bronze"""
    lake = _open_lake(options)
    compact_objects(
        lake, scan_objects(lake.spark, options.store, SNAPSHOT_PREFIX), options.day
    )


def _extract(options: argparse.Namespace) -> bool:
    """extract village profiles from an entity graph and store them in Bronze as a pull"""
    lake = _open_lake(options)
    territory = Territory(options.root, options.types, options.languages)
    inputs = Inputs(lake.spark, options.inputs)
    graph = inputs.table("entity_statements"), inputs.table("entity_labels")
    ingest = ProfileIngest(
        lake, source_endpoint=options.inputs, operator_id=options.operator
    )
    return ingest_extract(ingest, *graph, territory, datetime.now(UTC)) == "failed"


def _refresh(options: argparse.Namespace) -> bool:
    """bring Silver and Gold up to date, after ingesting any input tables"""
    refresh = Refresh(_open_lake(options), options.inputs)
    refresh.run(options.stage)
    return refresh.is_blocked()


def _export(options: argparse.Namespace) -> None:
    """export the published star as compressed Parquet"""
    lake = _open_lake(options)
    export_star(lake)
    describe_export(lake).show()
    print(lake.export(STAR_EXPORT).uri)


def _report(options: argparse.Namespace) -> None:
    """run a standing report on the published star"""
    _output_result(REPORTS[options.name](Star.published(_open_lake(options))), options)


def _explore(options: argparse.Namespace) -> None:
    """filter the published facts and show the dashboard's table, cards or map points"""
    star = Star.published(_open_lake(options))
    tests = FactFilter(
        options.regency,
        options.risk,
        options.condition,
        options.min_t,
        options.max_t,
        options.date,
    )
    if options.view == "table":
        rows = dashboard.get_top_groups(star, tests, [options.by])
    elif options.view == "cards":
        rows = dashboard.build_summary_cards(star, {"selection": tests})
    else:
        rows = dashboard.build_map_points(star, tests)
    _output_result(rows, options)


def _sql(options: argparse.Namespace) -> None:
    """run a SQL file on the published star"""
    star = Star.published(_open_lake(options))
    _output_result(run_statement_file(star, options.file, dict(options.param)), options)


def _stream(options: argparse.Namespace) -> None:
    """run a streaming job on an inbox of Parquet files"""
    job = STREAMS[options.name](_open_lake(options))
    job.start(options.inbox, options.every, options.batch_bytes).awaitTermination()


def _job(options: argparse.Namespace) -> None:
    """run one of the jobs in rainshed.plans on a folder of input tables"""
    _output_result(options.job(get_session(), options.inputs), options)


def _open_lake(options: argparse.Namespace) -> Lake:
    return Lake(get_session(), options.lake)


def _output_result(rows: DataFrame, options: argparse.Namespace) -> None:
    if options.explain:
        rows.explain("formatted")
    elif options.output:
        rows.write.parquet(options.output)
    else:
        rows.show(options.rows, truncate=40)


def _parameter(text: str) -> tuple[str, Any]:
    """NAME=VALUE, where a value that is not JSON is taken as text."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _plan(name: str) -> Callable[..., DataFrame]:
    try:
        return resolve_name(f"rainshed.plans.{name.replace('.', ':')}")
    except (ImportError, AttributeError) as unknown:
        raise argparse.ArgumentTypeError(f"there is no job {name}") from unknown


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rainshed")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    on_lake = argparse.ArgumentParser(add_help=False)
    on_lake.add_argument("lake", help="the lake's root folder")
    with_result = argparse.ArgumentParser(add_help=False)
    with_result.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    with_result.add_argument(
        "--rows", type=int, default=50, help="otherwise print this many"
    )
    with_result.add_argument(
        "--explain", action="store_true", help="print the plan instead"
    )

    def command(run: Callable, *parents: argparse.ArgumentParser) -> Callable:
        name = run.__name__.lstrip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, parents=parents)
        added.set_defaults(command=run)
        return added.add_argument

    option = command(_fetch, on_lake)
    option(
        "codes", help="a text file of village codes, or an earlier fetch's failed codes"
    )
    option("url", help="the service's URL, with {adm4} in place of the code")
    option(
        "--rate",
        type=float,
        default=LiveTransport.requests_per_second,
        help="per second",
    )
    option("--workers", type=int, default=LiveTransport.workers)
    option("--attempts", type=int, default=RetryPolicy.max_attempts)
    option(
        "--delay",
        type=float,
        default=RetryPolicy.delay_seconds,
        help="before the first retry",
    )
    option(
        "--backoff", type=float, default=RetryPolicy.backoff, help="growth of the delay"
    )
    option(
        "--again",
        action="store_true",
        help="also fetch villages that were fetched before",
    )

    option = command(_ingest, on_lake)
    option("--folder", help="a folder of {code}.json files, ingested as a new run")
    option(
        "--run-folders", help="a folder of such folders, each named by its run stamp"
    )
    option("--source", default=ForecastIngest.source)
    option("--operator", default=ForecastIngest.operator_id)

    option = command(_ingest_profiles, on_lake)
    option("folder", help="a folder of SPARQL JSON results, one .json file per page")
    option("--endpoint", default=ProfileIngest.source_endpoint)
    option("--api-version", default=ProfileIngest.source_api_version)
    option("--operator", default=ProfileIngest.operator_id)

    option = command(_compact, on_lake)
    option("store", help="the folder that holds {key}/raw_{stamp}.json")
    option(
        "--day",
        action="append",
        help="only this run day, like 20260112; may be repeated",
    )

    option = command(_extract, on_lake)
    option(
        "inputs", help="a folder with the tables entity_statements and entity_labels"
    )
    option("--root", default=Territory.root)
    option("--types", nargs="+", default=Territory.village_types)
    option("--languages", nargs="+", default=Territory.languages)
    option("--operator", default=ProfileIngest.operator_id)

    option = command(_refresh, on_lake)
    option(
        "--inputs", help="a folder with the tables forecast_files and profile_bindings"
    )
    option("--stage", choices=STAGES, help="run only this stage")

    command(_export, on_lake)
    command(_report, on_lake, with_result)("name", choices=REPORTS)

    option = command(_explore, on_lake, with_result)
    option("view", choices=("table", "cards", "map"))
    option(
        "--by",
        choices=dashboard.GROUPINGS,
        default="kabupaten",
        help="the table's grouping",
    )
    option("--regency")
    option("--risk", nargs="+", choices=RISK_LEVELS)
    option("--condition", help="a description from the weather dimension")
    option("--min-t", type=float)
    option("--max-t", type=float)
    option("--date", help="a local date, like 2026-01-20")

    option = command(_sql, on_lake, with_result)
    option("file")
    option(
        "--param", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )

    option = command(_stream, on_lake)
    option("name", choices=STREAMS)
    option("inbox")
    option(
        "--every", help='keep running and look for files this often, like "1 minute"'
    )
    option(
        "--batch-bytes",
        type=int,
        help="work through a backlog in batches of about this size",
    )

    option = command(_job, with_result)
    option("job", type=_plan, help="module and function, like reports.hottest_villages")
    option("inputs", help="the folder of input tables")
    return parser
