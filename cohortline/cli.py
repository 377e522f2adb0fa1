"""The command line: refresh the model, read a report, run a query or keep a table current."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Row

from cohortline import catalog
from cohortline.errors import CohortlineError
from cohortline.functions.periods import GRAINS
from cohortline.model.staging import register_staging_views
from cohortline.plans import outputs, refresh
from cohortline.session import build_session
from cohortline.sources.inputs import read_inputs
from cohortline.storage.warehouse import Warehouse
from cohortline.streaming.base import read_streams
from cohortline.streaming.entities import (
    CurrentListings,
    DailyCohorts,
    ListingLtv,
    Signups,
)
from cohortline.streaming.ingestion import DeliveryIngestion
from cohortline.streaming.totals import BookingWindows, DailySpend

STREAM_JOBS = {
    "deliveries": DeliveryIngestion,
    "ad_spend_daily": DailySpend,
    "signups": Signups,
    "listing_ltv": ListingLtv,
    "ltv_cac_daily": DailyCohorts,
    "listings_current": CurrentListings,
    "booking_windows": BookingWindows,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("cohortline").setLevel(
        logging.INFO if options.verbose else logging.WARNING
    )
    try:
        options.command(options)
    except CohortlineError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cohortline", description=__doc__)
    parser.add_argument("-v", "--verbose", action="store_true", help="log progress")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable[[argparse.Namespace], None]
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh_parser = add_command("refresh", _refresh)
    refresh_parser.add_argument("input_dir", help="folder of the five CSV inputs")
    refresh_parser.add_argument("output_dir", help="folder for the tables and exports")

    add_command("maintain", _maintain).add_argument(
        "output_dir", help="folder of an earlier refresh"
    )

    report_parser = add_command("report", _report)
    report_parser.add_argument("grain", choices=GRAINS)
    report_parser.add_argument("output_dir", help="folder of an earlier refresh")

    sql_parser = add_command("sql", _sql)
    sql_parser.add_argument("statement", help="e.g. 'SELECT * FROM fct_ltv_cac_yearly'")
    sql_parser.add_argument(
        "output_dir", nargs="?", help="folder of an earlier refresh"
    )
    sql_parser.add_argument(
        "--data-dir", help="folder of the inputs, to offer them as stg_* views"
    )
    sql_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: 20)"
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument("query", choices=catalog.get_all_queries(), metavar="query")
    run_parser.add_argument("data_dir", help="folder of the Parquet or CSV inputs")
    run_parser.add_argument(
        "--output-dir", help="where a query that stores tables keeps them"
    )
    run_parser.add_argument(
        "--save-as", help="write the whole result to this new Parquet folder"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show (default: 20)"
    )

    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("job", choices=STREAM_JOBS)
    stream_parser.add_argument(
        "inbox", help="folder with a subfolder of arriving Parquet files per input"
    )
    stream_parser.add_argument(
        "output_dir", help="folder for this job's tables and checkpoint"
    )
    mode_group = stream_parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every", help="keep running, e.g. '5 minutes' (default: catch up, stop)"
    )
    mode_group.add_argument(
        "--compact", action="store_true", help="then drop superseded rows"
    )
    stream_parser.add_argument(
        "--data-dir", help="folder of the fixed listings, for booking_windows"
    )

    add_command("list", _list)
    return parser


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild all tables and exports from CSV inputs."""
    spark = build_session()
    summary = refresh.refresh(spark, options.input_dir, options.output_dir)
    _print_rows(
        "Rows", [Row(output=name, rows=n) for name, n in summary.row_counts.items()]
    )
    _print_rows("Totals", [summary.totals])
    _print_rows("By signup year", summary.years)
    _print_rows("Earliest months", summary.first_months)


def _maintain(options: argparse.Namespace) -> None:
    """Compact the stored tables after deliveries, and export them again."""
    refresh.maintain(Warehouse(build_session(), options.output_dir))


def _report(options: argparse.Namespace) -> None:
    """Print a cohort report from the stored tables."""
    report = refresh.read_report(
        Warehouse(build_session(), options.output_dir), options.grain
    )
    _print_rows(f"LTV to CAC, {options.grain}", report.collect())


def _sql(options: argparse.Namespace) -> None:
    """Query the stored tables and the staged inputs by name in Spark SQL."""
    spark = build_session()
    if options.output_dir:
        outputs.register_tables(Warehouse(spark, options.output_dir))
    if options.data_dir:
        register_staging_views(read_inputs(spark, options.data_dir))
    spark.sql(options.statement).show(options.rows, truncate=60)


def _run(options: argparse.Namespace) -> None:
    """Run one query over Parquet or CSV inputs."""
    query = catalog.get_all_queries()[options.query]
    kwargs = {"output_dir": options.output_dir} if options.output_dir else {}
    if kwargs and "output_dir" not in inspect.signature(query).parameters:
        raise CohortlineError(
            f"{options.query} stores no table; use --save-as for its result"
        )
    result = query(build_session(), options.data_dir, **kwargs)
    if options.save_as:
        result.write.parquet(options.save_as)
    else:
        result.show(options.rows, truncate=60)


def _stream(options: argparse.Namespace) -> None:
    """Keep a stored table current as files arrive."""
    spark = build_session()
    warehouse = Warehouse(spark, options.output_dir)
    if STREAM_JOBS[options.job] is not BookingWindows:
        job = STREAM_JOBS[options.job](warehouse)
    elif options.data_dir:
        job = BookingWindows(warehouse, read_inputs(spark, options.data_dir).listings)
    else:
        raise CohortlineError("booking_windows needs --data-dir")
    job.start(read_streams(spark, options.inbox), options.every).awaitTermination()
    if options.compact:
        job.compact()


def _list(_: argparse.Namespace) -> None:
    """List the queries with their purposes."""
    for package in catalog.QUERY_PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:<28}{query.__doc__.splitlines()[0]}")


def _print_rows(title: str, rows: Sequence[Row]) -> None:
    table = pd.DataFrame([row.asDict() for row in rows])
    print(f"\n{title}\n{table.to_string(index=False, na_rep='') if rows else '(none)'}")
