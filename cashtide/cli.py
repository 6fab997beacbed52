"""Run the treasury jobs from a shell or with spark-submit."""

import argparse
import datetime
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cashtide.jobs.corrections import MonthlyLedger
from cashtide.jobs.dashboard import (
    publish_single_selection,
    publish_selections,
    refresh_dashboard,
)
from cashtide.jobs.database import (
    ConstraintError,
    LedgerDatabase,
    compute_report_totals,
    run_database_reports,
)
from cashtide.jobs.export import export_ledger
from cashtide.jobs.report import run_report
from cashtide.operators.catalog import enrich_with_product
from cashtide.operators.cleaning import UnreadableDateError
from cashtide.operators.filters import slice_movements
from cashtide.plans.registry import named_queries
from cashtide.schemas import TABLES
from cashtide.session import build_session
from cashtide.sources.filesystem import FileSystem
from cashtide.sources.publishing import TableFolder
from cashtide.sources.tables import read_tables
from cashtide.streaming.csv_ingest import ingest_csv_folder
from cashtide.streaming.registry import LIVE_JOBS, build_live_job


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Refused input gives exit status 1 and a one-line message."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("cashtide").setLevel(logging.INFO)
    try:
        args.run(args)
    except (UnreadableDateError, ConstraintError, FileNotFoundError) as error:
        print(f"cashtide: {error}", file=sys.stderr)
        return 1
    return 0


def _report(args: argparse.Namespace) -> None:
    """Clean the ledger's CSV files and publish the daily report."""
    run_date = args.run_date or datetime.date.today()
    options = {
        name: getattr(args, name)
        for name in ("multiline", "strict", "csv", "changes", "register_as")
    }
    run_report(
        build_session(), args.ledger, args.products, args.output, run_date, **options
    )


def _load(args: argparse.Namespace) -> None:
    """Load CSV files into the ledger database under its constraints and store the standard reports."""
    state = run_database_reports(
        build_session(),
        args.ledger,
        args.database,
        args.products,
        args.register_as,
        multiline=args.multiline,
    )
    compute_report_totals(state).orderBy("report").show(truncate=False)


def _merge(args: argparse.Namespace) -> None:
    """Merge a Parquet feed of new postings into the ledger database."""
    spark = build_session()
    outcomes = LedgerDatabase(spark, args.database).merge_feed(
        _read_parquet(spark, args.feed, "movement_feed")
    )
    outcomes.groupBy("outcome").count().show()


def _correct(args: argparse.Namespace) -> None:
    """Apply corrected postings to a copy of the ledger that is stored by month, keeping the replaced rows."""
    spark = build_session()
    feed, (movements, products) = _read_parquet(
        spark, args.feed, "movement_feed"
    ), _read_ledger_tables(spark, args)
    ledger = MonthlyLedger(spark, args.output)
    ledger.store(movements)
    ledger.apply_corrections(feed, products)
    ledger.with_status().groupBy("status").count().show()


def _dashboard(args: argparse.Namespace) -> None:
    """Refresh the dashboard's tables: for the whole ledger, for the given filters, or for saved selections."""
    spark = build_session()
    inputs = (*_read_ledger_tables(spark, args), args.output)
    filters = (args.currency, args.product, args.start, args.end)
    if args.selections and any(filters):
        raise SystemExit("cashtide: give either --selections or filters, not both")
    if args.selections:
        publish_selections(
            *inputs,
            _read_parquet(spark, args.selections, "dashboard_filters"),
            args.register_as,
        )
    elif any(filters):
        publish_single_selection(*inputs, *filters, args.register_as)
    else:
        refresh_dashboard(*inputs, args.register_as)
    _print_versions(TableFolder(spark, args.output))


def _slice(args: argparse.Namespace) -> None:
    """List the movements that pass the given filters."""
    movements, products = _read_ledger_tables(build_session(), args)
    chosen = slice_movements(
        movements, args.currency, args.product_id, args.start, args.end
    )
    _write_or_show(enrich_with_product(chosen, products), args.output)


def _export(args: argparse.Namespace) -> None:
    """Export the ledger and the catalogue as CSV files."""
    spark = build_session()
    export_ledger(*_read_ledger_tables(spark, args), args.output)
    _print_versions(TableFolder(spark, args.output))


def _ingest(args: argparse.Namespace) -> None:
    """Append the CSV files that land in a folder to a raw table, each exactly once."""
    live = ingest_csv_folder(build_session(), args.landing, multiline=args.multiline)
    live.start(args.output, args.every, args.register_as).awaitTermination()


def _live(args: argparse.Namespace) -> None:
    """Keep a table current from the Parquet files that are added to the feed or the raw export."""
    live = build_live_job(build_session(), args.tables, args.name)
    live.start(args.output, args.every, args.register_as).awaitTermination()


def _query(args: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    _write_or_show(
        named_queries()[args.name](build_session(), args.tables), args.output
    )


def _queries(args: argparse.Namespace) -> None:
    """List the named queries."""
    for name, query in sorted(named_queries().items()):
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _read_ledger_tables(
    spark: SparkSession, args: argparse.Namespace
) -> list[DataFrame]:
    if args.tables:
        return read_tables(spark, args.tables, "movements", "products")
    state = TableFolder(spark, args.database).current()
    return [state.read("movements"), state.read("products")]


def _read_parquet(spark: SparkSession, path: str, table: str) -> DataFrame:
    FileSystem(spark, path).require(path)
    return spark.read.schema(TABLES[table]).parquet(path)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _print_versions(folder: TableFolder) -> None:
    print(folder.current().path)
    for path in folder.superseded():
        print(f"Superseded: {path}", file=sys.stderr)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cashtide", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        return options

    report = command(_report)
    report.add_argument(
        "--ledger", required=True, help="a ledger CSV file, or a folder of them"
    )
    report.add_argument("--products", required=True, help="the product CSV file")
    report.add_argument(
        "--output", required=True, help="the folder that holds one report per run date"
    )
    report.add_argument(
        "--run-date",
        type=datetime.date.fromisoformat,
        help="yyyy-mm-dd; today if left out",
    )
    report.add_argument(
        "--strict",
        action="store_true",
        help="stop at an unreadable date instead of dropping its row",
    )
    report.add_argument(
        "--csv", action="store_true", help="also write the sheets as CSV files"
    )
    report.add_argument(
        "--changes",
        action="store_true",
        help="also list the rows that differ from the last issue",
    )

    load = command(_load)
    load.add_argument(
        "--ledger", required=True, help="a ledger CSV file, or a folder of them"
    )
    load.add_argument("--products", help="a product CSV file to load first")
    load.add_argument("--database", required=True, help="the database's folder")

    merge = command(_merge)
    correct = command(_correct)
    for options in (merge, correct):
        options.add_argument(
            "--feed",
            required=True,
            help="a Parquet file of postings, or a folder of them",
        )
    merge.add_argument("--database", required=True, help="the database's folder")

    dashboard = command(_dashboard)
    sliced = command(_slice)
    export = command(_export)
    for options in (correct, dashboard, sliced, export):
        source = options.add_mutually_exclusive_group(required=True)
        source.add_argument("--database", help="a ledger database's folder")
        source.add_argument(
            "--tables", help="a folder with movements.parquet and products.parquet"
        )
    for options in (correct, dashboard, export):
        options.add_argument("--output", required=True, help="the folder to publish in")
    for options in (dashboard, sliced):
        options.add_argument("--currency", nargs="+", help="only these currencies")
        options.add_argument(
            "--start",
            type=datetime.date.fromisoformat,
            help="the first value date, yyyy-mm-dd",
        )
        options.add_argument(
            "--end",
            type=datetime.date.fromisoformat,
            help="the last value date, yyyy-mm-dd",
        )
    dashboard.add_argument(
        "--product", nargs="+", metavar="NAME", help="only these products"
    )
    dashboard.add_argument(
        "--selections",
        help="a Parquet table of saved selections, in place of the filters",
    )
    sliced.add_argument("--product-id", nargs="+", type=int, help="only these products")

    ingest = command(_ingest)
    ingest.add_argument(
        "--landing", required=True, help="the folder in which complete files appear"
    )
    live = command(_live)
    live.add_argument("name", choices=list(LIVE_JOBS))
    live.add_argument(
        "--tables",
        required=True,
        help="the folder that holds <table>.parquet for each input",
    )
    for options in (ingest, live):
        options.add_argument(
            "--output", required=True, help="the folder to publish in and resume from"
        )
        options.add_argument(
            "--every",
            help="keep running at this interval, such as '1 minute', instead of stopping",
        )

    query = command(_query)
    query.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="see the command 'queries'",
    )
    query.add_argument(
        "--tables",
        required=True,
        help="the folder that holds <table>.parquet for each input",
    )
    for options in (sliced, query):
        options.add_argument(
            "--output",
            help="a new folder for the whole result; by default its first rows are shown",
        )

    for options in (report, load, ingest):
        options.add_argument(
            "--multiline",
            action="store_true",
            help="allow line breaks in quoted fields",
        )
    for options in (report, load, dashboard, ingest, live):
        options.add_argument(
            "--register-as",
            metavar="NAME",
            help="give the tables fixed names in this SQL database",
        )

    command(_queries)
    return parser
