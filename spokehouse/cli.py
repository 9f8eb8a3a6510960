"""Load, query and maintain a bike-share warehouse, or run any built-in query on a dataset folder."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from spokehouse.analytics.availability import DEFAULT_CITY_NAMES, build_standard_reports
from spokehouse.catalog import QUERIES, get_query_description
from spokehouse.functions.times import today
from spokehouse.operators.constraints import BatchValidationError
from spokehouse.plans.daily import run_daily_load
from spokehouse.plans.rollback import roll_back
from spokehouse.plans.star import backfill_star
from spokehouse.plans.summaries import FactRetention
from spokehouse.schemas import HISTORY_TABLES, WAREHOUSE_TABLES, ddl
from spokehouse.session import build_session
from spokehouse.sources.fetch import REQUEST_COLUMNS, fetch_responses
from spokehouse.sources.responses import RESPONSE_COLUMNS
from spokehouse.sources.warehouse import Warehouse

Options = argparse.Namespace

_TABLES = {name: spec for spec in WAREHOUSE_TABLES for name in (spec.name, spec.alias)}


def _open_warehouse(options: Options) -> Warehouse:
    return Warehouse(build_session(), options.tables)


def _fetch_feed_responses(spark: SparkSession, options: Options) -> DataFrame | None:
    if options.responses:
        return spark.read.schema(ddl(RESPONSE_COLUMNS)).parquet(options.responses)
    if not options.fetch:
        return None
    requests, n_zones = [], Counter()
    for feed, url in options.fetch:
        requests.append((feed, n_zones[feed], url))
        n_zones[feed] += 1
    return fetch_responses(spark.createDataFrame(requests, ddl(REQUEST_COLUMNS)))


def _create(options: Options) -> None:
    """Create any missing tables. Other commands also create them, but cannot configure buckets or shards."""
    Warehouse(
        build_session(), options.tables, buckets=options.buckets, shards=options.shards
    ).create_tables()


def _load(options: Options) -> int:
    """Load raw feeds into the warehouse. Exits with status 1 if any daily load stops early."""
    spark = build_session()
    run_date = None if options.all_days else options.date
    responses = _fetch_feed_responses(spark, options)
    reports = run_daily_load(
        spark,
        run_date,
        options.raw,
        options.tables,
        responses=responses,
        history_only=options.history_only,
    )
    for report in reports:
        print(
            report.run_date,
            (
                f"stopped at {report.stopped_at}: {report.reason}"
                if report.stopped_at
                else "loaded"
            ),
        )
    return int(any(report.stopped_at for report in reports))


def _import(options: Options) -> int:
    """Validate Parquet rows and upsert them into a table. Exits with status 1 if validation fails."""
    warehouse = _open_warehouse(options)
    spec = _TABLES[options.table]
    try:
        warehouse.table(spec).upsert(
            warehouse.spark.read.parquet(options.source),
            parents=warehouse.parents_of(spec),
        )
    except BatchValidationError as error:
        print(error)
        return 1
    return 0


def _backfill(options: Options) -> None:
    """Backfill the star schema from the history tables, building each day's facts from that day's snapshots."""
    warehouse = _open_warehouse(options)
    cities, stations, statements = (warehouse.table(spec) for spec in HISTORY_TABLES)
    days = [day for day in statements.days() if day >= options.since]
    backfill_star(warehouse, statements.read(days), stations.read(), cities.read())


def _roll_up(options: Options) -> None:
    """Aggregate old facts into weekly totals."""
    print(
        f"rolled up {len(FactRetention(_open_warehouse(options)).roll_up(options.keep_days))} day(s)"
    )


def _roll_back(options: Options) -> None:
    """Roll back all loads after the given date in the history, fact and dimension tables."""
    roll_back(_open_warehouse(options), options.to)


def _report(options: Options) -> None:
    """Print available docks per city and average bikes per station."""
    for title, report in build_standard_reports(
        _open_warehouse(options), options.cities
    ).items():
        print(title)
        report.show(options.rows, truncate=False)


def _sql(options: Options) -> None:
    """Run a SQL query against the six warehouse tables."""
    _write_or_show(_open_warehouse(options).sql.query(options.text), options)


def _list(_: Options) -> None:
    """List the built-in queries."""
    for name, query in QUERIES.items():
        print(f"{name:30}{get_query_description(query)}")


def _run(options: Options) -> None:
    """Run a built-in query on a dataset folder."""
    _write_or_show(QUERIES[options.query](build_session(), options.data), options)


def _write_or_show(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="spokehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    tables_parent, rows_parent, output_parent = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    tables_parent.add_argument(
        "--tables", required=True, help="folder of the warehouse tables"
    )
    rows_parent.add_argument(
        "--rows", type=int, default=50, help="number of rows to print"
    )
    output_parent.add_argument(
        "--output", help="write the whole result as Parquet to this new folder instead"
    )

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    create_parser = add_command("create", _create, tables_parent)
    create_parser.add_argument(
        "--buckets",
        type=int,
        help="bucket the tables by id, for joins without a shuffle",
    )
    create_parser.add_argument(
        "--shards",
        type=int,
        help="partition each day by id, for small and frequent batches",
    )
    load_parser = add_command("load", _load, tables_parent)
    load_parser.add_argument("--raw", required=True, help="folder of the raw payloads")
    source_group = load_parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--responses", help="Parquet table of fetched responses to land first"
    )
    source_group.add_argument(
        "--fetch",
        nargs=2,
        action="append",
        metavar=("FEED", "URL"),
        help="zone to download first",
    )
    date_group = load_parser.add_mutually_exclusive_group()
    date_group.add_argument(
        "--date",
        type=dt.date.fromisoformat,
        default=today(),
        help="run date (default: today in UTC)",
    )
    date_group.add_argument(
        "--all-days", action="store_true", help="load every day of the raw folder"
    )
    load_parser.add_argument(
        "--history-only", action="store_true", help="leave the star to a later backfill"
    )

    import_parser = add_command("import", _import, tables_parent)
    import_parser.add_argument(
        "table", type=str.lower, choices=_TABLES, metavar="table"
    )
    import_parser.add_argument("source", help="Parquet file or folder")
    backfill_parser = add_command("backfill", _backfill, tables_parent)
    backfill_parser.add_argument(
        "--since",
        type=dt.date.fromisoformat,
        default=dt.date.min,
        help="first day (default: all)",
    )
    add_command("roll-up", _roll_up, tables_parent).add_argument(
        "--keep-days", type=int, default=28
    )
    rollback_parser = add_command("roll-back", _roll_back, tables_parent)
    rollback_parser.add_argument(
        "--to", type=dt.date.fromisoformat, required=True, help="last day to keep"
    )
    add_command("report", _report, tables_parent, rows_parent).add_argument(
        "--cities", nargs="+", default=DEFAULT_CITY_NAMES
    )
    add_command("sql", _sql, tables_parent, rows_parent, output_parent).add_argument(
        "text"
    )
    add_command("list", _list)
    run_parser = add_command("run", _run, rows_parent, output_parent)
    run_parser.add_argument("query", choices=QUERIES, metavar="query")
    run_parser.add_argument("--data", required=True, help="dataset folder")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("spokehouse").setLevel(logging.INFO)
    return options.action(options) or 0
