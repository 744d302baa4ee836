"""CLI to extract, refresh and load data, run batch jobs, update tables and start streams."""

from __future__ import annotations

import inspect
import logging
import os
from argparse import ArgumentParser, BooleanOptionalAction
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.incremental import commands as updates
from tillhouse.incremental.calendars import extend_calendar
from tillhouse.jobs import JOBS
from tillhouse.operators.profile import column_fingerprint, count_rows, profile_tables
from tillhouse.plans.refresh import refresh_warehouse
from tillhouse.quality.calendars import check_calendar
from tillhouse.session import build_session
from tillhouse.shop import Shop
from tillhouse.sources.delimited import land_delimited
from tillhouse.sources.documents import land_collections
from tillhouse.sources.relational import Database, land_tables
from tillhouse.sources.workbooks import land_workbooks
from tillhouse.storage.parquet import replace_folder
from tillhouse.streaming.base import LandingZone
from tillhouse.streaming.clicks import ClickFactsJob, HourlyClicksJob
from tillhouse.streaming.closing import FinalizedDailyClicksJob
from tillhouse.streaming.conversions import ClickToCartJob
from tillhouse.streaming.dispatch import UnshippedOrdersJob
from tillhouse.streaming.events import EventTablesJob
from tillhouse.streaming.stock import CurrentStockJob
from tillhouse.streaming.visits import CartVisitsJob
from tillhouse.warehouse.commands import erase_customers, load_zone, publish_star

MAX_DISPLAY_ROWS = 70

UPDATES = {
    "warehouse": updates.apply_delivery,
    "order_totals": updates.merge_order_lines,
    "shipments": updates.merge_shipments,
    "sites": updates.extend_sites,
    "sessions": updates.reload_sessions,
    "deliveries": updates.append_delivery,
    "changes": updates.capture_changes,
}

STREAMS = {
    "event_tables": EventTablesJob,
    "ad_clicks": ClickFactsJob,
    "hourly_clicks": HourlyClicksJob,
    "late_click_quarantine": FinalizedDailyClicksJob,
    "cart_visits": CartVisitsJob,
    "click_to_cart": ClickToCartJob,
    "current_stock": CurrentStockJob,
    "unshipped_orders": UnshippedOrdersJob,
}

# Parameters with these type annotations are exposed as command-line arguments.
_ARGPARSE_OPTIONS_BY_TYPE = {
    "str": {},
    "str | None": {},
    "Sequence[str]": {"nargs": "+"},
    "int": {"type": int},
    "date": {"type": date.fromisoformat},
    "bool": {"action": BooleanOptionalAction},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, reusing the active Spark session if there is one."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    command = options.pop("command")
    save_to = options.pop("save_to")
    result = command(SparkSession.getActiveSession() or build_session(), **options)
    if isinstance(result, Mapping):
        result = count_rows(row_count=result)
    (replace_folder(result, save_to) if save_to else result).show(
        MAX_DISPLAY_ROWS, truncate=40
    )


def build_parser() -> ArgumentParser:
    """Build the parser, deriving each command's arguments from its function signature."""
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_group(name: str, help_text: str, metavar: str):
        return commands.add_parser(name, help=help_text).add_subparsers(
            required=True, metavar=metavar
        )

    sources = add_group(
        "extract", "Land source systems as raw Parquet tables.", "SOURCE"
    )
    _add(sources, "database", _extract_database)
    _add(sources, "documents", land_collections)
    _add(sources, "delimited", land_delimited)
    _add(sources, "workbooks", land_workbooks)

    _add(commands, "refresh", refresh_warehouse)
    _add(commands, "load", load_zone)
    _add(commands, "publish", publish_star)
    _add(commands, "erase", erase_customers)

    calendars = add_group("calendar", "Look after a stored calendar.", "STEP")
    _add(calendars, "check", check_calendar)
    _add(calendars, "extend", extend_calendar)

    jobs = add_group(
        "run", "Run one batch job on a folder of raw tables or on a lake.", "JOB"
    )
    for name, job in JOBS.items():
        _add(jobs, name, job)

    tables = add_group("update", "Work one delivery into a stored table.", "TABLE")
    for name, update in UPDATES.items():
        _add(tables, name, update)

    streams = add_group("stream", "Keep a table current as raw files land.", "JOB")
    for name, job in STREAMS.items():
        stream = _add(streams, name, job, partial(_run_stream, job))
        stream.add_argument(
            "landing_dir", help="where files arrive, in one folder per table"
        )
        stream.add_argument(
            "--interval", help='such as "1 minute"; default: catch up and end'
        )
        if "campaigns" in inspect.signature(job).parameters:
            stream.add_argument(
                "--data-dir", required=True, help="the folder with the campaigns"
            )
    return parser


def _add(
    subparsers, name: str, function: Callable, handler: Callable | None = None
) -> ArgumentParser:
    description = inspect.getdoc(function)
    summary = description.splitlines()[0].replace("%", "%%")
    parser = subparsers.add_parser(name, help=summary, description=description)
    parser.set_defaults(command=handler or function)
    parser.add_argument(
        "--save-to", help="replace this folder with the result that is shown"
    )
    for parameter in inspect.signature(function).parameters.values():
        arg_options = _ARGPARSE_OPTIONS_BY_TYPE.get(parameter.annotation)
        if arg_options is None:
            continue
        if parameter.default is parameter.empty:
            parser.add_argument(parameter.name, **arg_options)
        else:
            flag = "--" + parameter.name.replace("_", "-")
            parser.add_argument(
                flag, default=parameter.default, help="[%(default)s]", **arg_options
            )
    return parser


def _extract_database(
    spark: SparkSession,
    url: str,
    raw_dir: str,
    tables: Sequence[str],
    user: str | None = None,
    password_variable: str | None = None,
    connections: int = 8,
    fingerprint: bool = False,
) -> DataFrame:
    """Extract full tables from the database at a JDBC URL to `<raw_dir>/<table>`.

    The password is read from the environment variable named by --password-variable. With
    --fingerprint, every extracted column is profiled for reconciliation with the source.
    """
    credentials = {
        "user": user,
        "password": password_variable and os.environ[password_variable],
    }
    options = {key: value for key, value in credentials.items() if value is not None}
    raw_tables = land_tables(
        spark, Database(url, options, connections), tables, raw_dir
    )
    if fingerprint:
        return profile_tables(raw_tables, column_fingerprint)
    return count_rows(row_count=raw_tables)


def _run_stream(
    kind: type,
    spark: SparkSession,
    landing_dir: str,
    interval: str | None,
    data_dir: str | None = None,
    **settings,
) -> DataFrame:
    if data_dir:
        settings["campaigns"] = lambda: Shop(spark, data_dir).cleaned("campaigns")
    job = kind(spark, **settings)
    started = job.start(LandingZone(landing_dir, interval))
    queries = started if kind is EventTablesJob else [started]
    # Poll the queries round-robin so that a failure in any of them ends the command.
    while queries:
        queries = [query for query in queries if not query.awaitTermination(1)]
    return job.daily_summary() if kind is EventTablesJob else job.read()
