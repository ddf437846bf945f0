"""Load, check, publish and report on a lending warehouse."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lendmart import model
from lendmart.catalog import QUERIES, REPORTS, SLICEABLE_REPORTS
from lendmart.folders import materialize
from lendmart.monitoring import runs
from lendmart.plans.calendar import FIRST_DAY, LAST_DAY
from lendmart.plans.star import filter_star
from lendmart.quality import feed_checks, star_checks
from lendmart.session import build_session
from lendmart.sources.csv_files import Headers
from lendmart.sources.database import Database
from lendmart.staging import deliveries
from lendmart.staging.ingest import ingest, ingest_summary
from lendmart.streaming.jobs import Source, stream_feeds
from lendmart.streaming.runner import Pace
from lendmart.streaming.views import DailyCollections, Watchlist
from lendmart.warehouse import publish
from lendmart.warehouse.daily import (
    check_and_publish,
    run_daily_load,
    find_unfinished_load,
)
from lendmart.warehouse.incremental import LoanBalances
from lendmart.warehouse.store import Warehouse
from lendmart.warehouse.transform import LoadRules, Phase, UnknownCustomers, transform

Arguments = argparse.Namespace

_FEEDS = dict(
    zip(("customers", "originations", "disbursements", "repayments"), model.FEEDS)
)
_VIEWS = {
    "loan_balances": LoanBalances,
    "daily_collections": DailyCollections,
    "watchlist": Watchlist,
}
_PARSERS_BY_TYPE = {date: date.fromisoformat, bool: json.loads, int: int, float: float}
_REPORT_DATE_PARAMS = ("as_of", "through")


class UsageError(Exception):
    """The arguments do not make sense together."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data broke a constraint."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))
    except model.ValidationError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


def _run(arguments: Arguments) -> None:
    """Ingest, transform, check and publish: the scheduled run."""
    warehouse = _open_warehouse(arguments)
    destination = _build_destination(warehouse.spark, arguments)
    sources = _build_deliveries(warehouse.spark, arguments)
    load_id = _resolve_load_id(warehouse, arguments)
    rules = _build_load_rules(arguments)
    halt = not arguments.allow_empty
    run_daily_load(warehouse, sources, destination, load_id, rules, halt_on_empty=halt)
    _show_manifest(destination)


def _ingest(arguments: Arguments) -> None:
    """Validate the sources and copy them into staging."""
    warehouse = _open_warehouse(arguments)
    sources = _build_deliveries(warehouse.spark, arguments)
    ingest(warehouse, sources, arguments.load_id, arguments.append, arguments.strict)
    ingest_summary(warehouse, sources).show(truncate=False)


def _transform(arguments: Arguments) -> None:
    """Merge staging into the star schema and refresh loan statuses."""
    warehouse = _open_warehouse(arguments)
    load_id = _resolve_load_id(warehouse, arguments)
    rules = _build_load_rules(arguments)
    transform(
        warehouse, warehouse.staged_feeds(), load_id, rules, arguments.stop_before
    )


def _publish(arguments: Arguments) -> None:
    """Check the star schema and deliver it to the serving layer."""
    warehouse = _open_warehouse(arguments)
    destination = _build_destination(warehouse.spark, arguments)
    check_and_publish(warehouse, destination)
    _show_manifest(destination)


def _check(arguments: Arguments) -> None:
    """Verify row counts, calendar coverage, constraints, grain and loan statuses."""
    warehouse = _open_warehouse(arguments)
    staged = warehouse.staged_feeds()
    star = warehouse.star()
    feed_checks.count_feed_rows(staged).show()
    feed_checks.require_non_empty(staged)
    feed_checks.find_calendar_gaps(
        staged, warehouse.calendar(), FIRST_DAY, LAST_DAY
    ).show()
    failed = []
    for check in (
        star_checks.constraint_violations,
        star_checks.grain_violations,
        star_checks.stale_loans,
    ):
        findings = materialize(check(star), "findings")
        if count := findings.count():
            failed.append(f"{check.__name__} found {count}")
            findings.show(truncate=False)
    if failed:
        raise model.ValidationError("; ".join(failed))


def _history(arguments: Arguments) -> None:
    """List the runs of a warehouse, newest first."""
    _write_or_show(
        runs.build_run_history(_open_warehouse(arguments).log.events()).orderBy(
            "recency"
        ),
        arguments,
    )


def _obsolete(arguments: Arguments) -> None:
    """Print the paths of superseded table versions, for a retention job to expire."""
    for path in _open_warehouse(arguments).obsolete_paths():
        print(path)


def _stream(arguments: Arguments) -> None:
    """Apply the files that land in some folders, resuming where the last such stream left off."""
    sources = [
        *(Source(feed, folder) for feed, folder in arguments.parquet),
        *(Source(feed, folder, arguments.headers) for feed, folder in arguments.csv),
    ]
    if not sources:
        raise UsageError("name at least one source")
    warehouse = _open_warehouse(arguments)
    pace = Pace(arguments.files_per_batch, arguments.interval)
    views = [view(warehouse) for view in _VIEWS.values()]
    stream_feeds(
        warehouse, sources, views, pace, not arguments.unscreened
    ).awaitTermination()


def _view(arguments: Arguments) -> None:
    """Show a result that the streams keep current."""
    _write_or_show(_VIEWS[arguments.name](_open_warehouse(arguments)).read(), arguments)


def _report(arguments: Arguments) -> None:
    """Run a report on the published tables."""
    report = REPORTS[arguments.name]
    options = _parse_settings(report, arguments.set, given=1)
    if (
        arguments.customers or arguments.days
    ) and arguments.name not in SLICEABLE_REPORTS:
        raise UsageError(
            f"{arguments.name} needs whole payment histories and takes no filter"
        )
    star = _build_destination(build_session(), arguments).read()
    _write_or_show(
        report(filter_star(star, arguments.customers, arguments.days), **options),
        arguments,
    )


def _query(arguments: Arguments) -> None:
    """Run a query straight on a landing area."""
    query = QUERIES[arguments.name]
    options = _parse_settings(query, arguments.set, given=2)
    _write_or_show(query(build_session(), arguments.landing, **options), arguments)


def _list(_: Arguments) -> None:
    """Describe the reports and queries."""
    for command, functions in (("report", REPORTS), ("query", QUERIES)):
        for name, function in functions.items():
            print(f"{command} {name}: {inspect.getdoc(function).splitlines()[0]}")


def _open_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse, arguments.buckets)


def _resolve_load_id(warehouse: Warehouse, arguments: Arguments) -> str:
    if not arguments.resume:
        return arguments.load_id or datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    if load_id := find_unfinished_load(warehouse):
        return load_id
    raise UsageError("there is no unfinished load to resume")


def _build_load_rules(arguments: Arguments) -> LoadRules:
    return LoadRules(
        **{rule.name: getattr(arguments, rule.name) for rule in fields(LoadRules)}
    )


def _build_deliveries(
    spark: SparkSession, arguments: Arguments
) -> list[deliveries.Delivery]:
    if arguments.table and not arguments.source_database:
        raise UsageError("--table needs --source-database")
    database = arguments.source_database
    headers = arguments.headers
    sources = [
        *(
            deliveries.deliveries_from_landing(spark, arguments.landing)
            if arguments.landing
            else ()
        ),
        *(
            deliveries.delivery_from_parquet(spark, path, feed)
            for feed, path in arguments.parquet
        ),
        *(
            deliveries.delivery_from_csv(spark, path, feed, headers)
            for feed, path in arguments.csv
        ),
        *(
            deliveries.delivery_from_database(spark, database, name, feed)
            for feed, name in arguments.table
        ),
    ]
    if not sources:
        raise UsageError("name at least one source")
    return sources


def _build_destination(
    spark: SparkSession, arguments: Arguments
) -> publish.Destination:
    if arguments.serving_namespace:
        return publish.CatalogDestination(spark, arguments.serving_namespace)
    if arguments.serving_database:
        return publish.DatabaseDestination(spark, arguments.serving_database)
    return publish.FolderDestination(spark, arguments.serving)


def _parse_settings(
    function: Callable, settings: Sequence[str], given: int
) -> dict[str, object]:
    """NAME=VALUE settings as typed keyword arguments that follow `given` positional ones.

    A report runs up to today unless a setting names another day.
    """
    signature = inspect.signature(function)
    today = {
        name: str(date.today())
        for name in _REPORT_DATE_PARAMS
        if name in signature.parameters
    }
    try:
        texts = today | dict(setting.split("=", 1) for setting in settings)
        signature.bind(*[None] * given, **texts)
        return {
            name: _PARSERS_BY_TYPE.get(signature.parameters[name].annotation, str)(text)
            for name, text in texts.items()
        }
    except (TypeError, ValueError) as error:
        names = ", ".join(list(signature.parameters)[given:]) or "none"
        raise UsageError(f"{error} (settings: {names})") from error


def _write_or_show(rows: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(arguments.rows, truncate=False)


def _show_manifest(destination: publish.Destination) -> None:
    publish.manifest(destination.read()).orderBy("table_name", "data_year").show(1000)


def _feed_and_place(text: str) -> tuple[model.FeedSpec, str]:
    name, _, place = text.partition("=")
    if name not in _FEEDS or not place:
        raise argparse.ArgumentTypeError(
            f"expected FEED=..., with FEED one of {', '.join(_FEEDS)}"
        )
    return _FEEDS[name], place


def _database(path: str) -> Database:
    """A connection from a JSON file, which keeps credentials off the command line."""
    return Database(**json.loads(Path(path).read_text(encoding="utf-8")))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lendmart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(function: Callable, *groups: Callable) -> argparse.ArgumentParser:
        name = function.__name__.lstrip("_")
        summary = function.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=function)
        for add_arguments in groups:
            add_arguments(subparser)
        return subparser

    run_parser = command(
        _run, _add_warehouse, _add_sources, _add_load, _add_destination
    )
    run_parser.add_argument(
        "--allow-empty", action="store_true", help="go on without a feed"
    )
    ingest_parser = command(_ingest, _add_warehouse, _add_sources, _add_strict)
    ingest_parser.add_argument("--load-id", help="makes a repeated call do nothing")
    ingest_parser.add_argument(
        "--append", action="store_true", help="keep the staged rows"
    )
    transform_parser = command(_transform, _add_warehouse, _add_load)
    transform_parser.add_argument("--stop-before", type=Phase, choices=list(Phase))
    command(_publish, _add_warehouse, _add_destination)
    command(_check, _add_warehouse)
    command(_history, _add_warehouse, _add_output)
    command(_obsolete, _add_warehouse)
    command(_stream, _add_warehouse, _add_stream)
    command(_view, _add_warehouse, _add_output).add_argument("name", choices=_VIEWS)

    report_parser = command(_report, _add_destination, _add_settings, _add_output)
    report_parser.add_argument("name", choices=REPORTS, metavar="NAME")
    report_parser.add_argument(
        "--customers", metavar="SQL", help="a filter on dim_customer"
    )
    report_parser.add_argument("--days", metavar="SQL", help="a filter on dim_date")
    query_parser = command(_query, _add_settings, _add_output)
    query_parser.add_argument("name", choices=QUERIES, metavar="NAME")
    query_parser.add_argument("--landing", required=True, metavar="FOLDER")
    command(_list)
    return parser


def _add_warehouse(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--warehouse", required=True, metavar="FOLDER")
    parser.add_argument(
        "--buckets", type=int, help="partitions per keyed table of a new warehouse"
    )


def _add_feed_option(parser: argparse.ArgumentParser, option: str, place: str) -> None:
    parser.add_argument(
        option,
        type=_feed_and_place,
        action="append",
        default=[],
        metavar=f"FEED={place}",
        help=f"FEED is one of {', '.join(_FEEDS)}",
    )


def _add_file_options(parser: argparse.ArgumentParser) -> None:
    _add_feed_option(parser, "--parquet", "PATH")
    _add_feed_option(parser, "--csv", "FOLDER")
    parser.add_argument(
        "--any-header-spelling",
        dest="headers",
        action="store_const",
        const=Headers.ANY,
        default=Headers.CAPITALIZED,
        help="accept more than loan_id and LoanID in CSV headers",
    )


def _add_sources(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", metavar="FOLDER", help="all six tables of a landing area"
    )
    _add_file_options(parser)
    _add_feed_option(parser, "--table", "TABLE")
    parser.add_argument("--source-database", type=_database, metavar="JSON_FILE")


def _add_strict(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining"
    )


def _add_load(parser: argparse.ArgumentParser) -> None:
    _add_strict(parser)
    identity = parser.add_mutually_exclusive_group()
    identity.add_argument(
        "--load-id", help="the same id again does only what is missing"
    )
    identity.add_argument(
        "--resume", action="store_true", help="finish the load that stopped"
    )
    parser.add_argument("--first-day", type=date.fromisoformat, default=FIRST_DAY)
    parser.add_argument("--last-day", type=date.fromisoformat, default=LAST_DAY)
    parser.add_argument(
        "--unknown-customers",
        type=UnknownCustomers,
        choices=list(UnknownCustomers),
        default=LoadRules.unknown_customers,
    )
    parser.add_argument("--match-null-amounts", action="store_true")
    parser.add_argument(
        "--ignore-case", action="store_true", help="in loan ids and statuses"
    )
    parser.add_argument(
        "--new-payments-only",
        action="store_true",
        help="staging has only recent repayments",
    )


def _add_destination(parser: argparse.ArgumentParser) -> None:
    serving = parser.add_mutually_exclusive_group(required=True)
    serving.add_argument("--serving", metavar="FOLDER")
    serving.add_argument("--serving-namespace", metavar="NAME")
    serving.add_argument("--serving-database", type=_database, metavar="JSON_FILE")


def _add_stream(parser: argparse.ArgumentParser) -> None:
    _add_file_options(parser)
    parser.add_argument(
        "--unscreened", action="store_true", help="keep unknown customers' facts"
    )
    parser.add_argument("--files-per-batch", type=int)
    parser.add_argument(
        "--interval", type=int, help="seconds between batches; else run once"
    )


def _add_settings(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="FOLDER", help="write all rows to a new Parquet folder"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows to show otherwise"
    )
