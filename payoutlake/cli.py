"""Build, repair, stream into and report on a dividend warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from payoutlake.analytics.pages import export_pages
from payoutlake.functions.dates import run_date
from payoutlake.layers.bronze import exclude_sources
from payoutlake.layers.dataset import Dataset
from payoutlake.plans import repairs
from payoutlake.plans.refresh import LAYERS, refresh, report_bronze_tests
from payoutlake.plans.summaries import compute_control_totals, compute_partition_totals
from payoutlake.reports import REPORTS, parameters
from payoutlake.session import build_session
from payoutlake.sources import inputs
from payoutlake.sources.catalog import build_data_dictionary, publish
from payoutlake.sources.scratch import materialise
from payoutlake.sources.warehouse import (
    DIVIDEND_GROWTH,
    GOLD_TABLES,
    YIELD_HISTORY,
    Warehouse,
)
from payoutlake.streaming import ingest, monitors, notices

STREAMS = {
    "messages": ingest.land_messages,
    "bronze": ingest.append_to_bronze,
    "silver": ingest.upsert_into_silver,
    "hours": monitors.count_by_hour,
    "sessions": monitors.track_batch_sessions,
    "confirmations": monitors.confirm_across_sources,
    "restatements": notices.alert_on_restatements,
    "holders": notices.notify_holders,
    "next-payments": notices.track_next_payments,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv`, by default the command-line arguments, and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("payoutlake").setLevel(logging.INFO)
    options.run(options)


def _refresh(options: argparse.Namespace) -> None:
    """Refresh bronze, silver and gold from the landing table."""
    refresh(
        _read_landing(options),
        _open_warehouse(options),
        options.today,
        options.layers,
        options.full_refresh,
        options.strict,
        options.exclude_source,
        options.catalog_schema,
    )


def _test(options: argparse.Namespace) -> None:
    """Run the not-null tests on bronze, and exit with an error if one fails."""
    results = report_bronze_tests(
        _open_warehouse(options, read_only=True).bronze.read()
    )
    if failed := [result.column_name for result in results if not result.passed]:
        raise SystemExit(f"bronze has nulls in {', '.join(failed)}")


def _append_missing(options: argparse.Namespace) -> None:
    """Append rows whose key is missing from bronze, regardless of batch ID."""
    print(
        repairs.append_missing_rows(
            _read_landing(options), _open_warehouse(options).bronze
        ).count(),
        "rows appended",
    )


def _merge_late(options: argparse.Namespace) -> None:
    """Merge late-arriving rows into silver, regardless of ingestion time."""
    repairs.merge_late_rows(_read_landing(options), _open_warehouse(options).silver)


def _replay(options: argparse.Namespace) -> None:
    """Rebuild a range of years in silver from bronze."""
    warehouse = _open_warehouse(options)
    bronze = exclude_sources(warehouse.bronze.read(), options.exclude_source)
    repairs.replay_years(
        bronze, warehouse.silver, options.first_year, options.last_year
    )


def _retract(options: argparse.Namespace) -> None:
    """Retract a faulty source's records from silver."""
    warehouse = _open_warehouse(options)
    repairs.retract_source(
        warehouse.bronze.read(), warehouse.silver, options.name
    ).groupBy("action").count().show()


def _refresh_changed(options: argparse.Namespace) -> None:
    """Recompute the yield and growth tables for the symbols that changed in silver."""
    for name in (YIELD_HISTORY, DIVIDEND_GROWTH):
        repairs.refresh_changed_symbols(_open_warehouse(options), name)


def _export_pages(options: argparse.Namespace) -> None:
    """Write one JSON document per symbol, and print the output directory."""
    warehouse = _open_warehouse(options)
    securities = Dataset(warehouse.spark, options.data).securities()
    print(
        export_pages(warehouse.silver.read(), securities, options.today, warehouse).path
    )


def _status(options: argparse.Namespace) -> None:
    """Show control totals per table, or per bronze and silver partition."""
    totals = (
        compute_partition_totals if options.partitions else compute_control_totals
    )(_open_warehouse(options, read_only=True))
    totals.orderBy(*totals.columns).show(options.rows, truncate=False)


def _sql(options: argparse.Namespace) -> None:
    """Run a SQL statement against the warehouse tables and show the result."""
    warehouse = _open_warehouse(options, read_only=True)
    warehouse.create_views()
    warehouse.spark.sql(options.statement).show(options.rows)


def _compact(options: argparse.Namespace) -> None:
    """Compact a table's fragmented partitions into fewer files."""
    _open_warehouse(options).table(options.table).compact()


def _publish(options: argparse.Namespace) -> None:
    """Create or update the five tables in a catalog schema, and show their data dictionary."""
    warehouse = _open_warehouse(options, read_only=True)
    publish(warehouse, options.schema)
    build_data_dictionary(warehouse.spark, options.schema).show(options.rows)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job that updates a table as files arrive in a directory."""
    warehouse = _open_warehouse(options)
    static_inputs = ()
    if options.job == "restatements":
        static_inputs = (
            materialise(warehouse.silver.read().select(*notices.SILVER_LOOKUP_COLUMNS)),
        )
    elif options.job == "holders":
        static_inputs = (
            Dataset(warehouse.spark, options.data or options.target).trades(),
            options.today,
        )
    schema = inputs.SCHEMAS[
        inputs.MESSAGES if options.job == "messages" else inputs.LANDING
    ]
    source_stream = inputs.read_stream(
        warehouse.spark, options.source, schema, options.files_per_batch
    )
    job = STREAMS[options.job](source_stream, warehouse, *static_inputs)
    if options.every:
        job.keep_running(options.every).awaitTermination()
    else:
        job.catch_up()


def _report(options: argparse.Namespace) -> None:
    """Run a built-in report on a data directory."""
    defaults = parameters(options.name)
    overrides = dict(setting.partition("=")[::2] for setting in options.set)
    if unknown := overrides.keys() - defaults.keys():
        raise SystemExit(
            f"{options.name} has no parameter {', '.join(unknown)}; it has {list(defaults)}"
        )
    report_kwargs = {
        name: _parse_parameter(defaults[name], text) for name, text in overrides.items()
    }
    result = REPORTS[options.name](build_session(), options.data, **report_kwargs)
    if options.output:
        result.write.save(options.output, format=options.format, header=True)
    else:
        result.show(options.rows)


def _reports(options: argparse.Namespace) -> None:
    """List the built-in reports and their parameters."""
    for name, report in REPORTS.items():
        print(f"{name}({', '.join(parameters(name))})\n    {report.__doc__}")


def _open_warehouse(options: argparse.Namespace, read_only: bool = False) -> Warehouse:
    return Warehouse(build_session(), options.target, read_only=read_only)


def _read_landing(options: argparse.Namespace) -> DataFrame:
    if options.source_table:
        return inputs.read_landing_table(build_session(), options.source_table)
    return inputs.read_landing(build_session(), *options.source)


def _parse_parameter(default: object, text: str) -> object:
    if isinstance(default, tuple):
        return tuple(_parse_parameter(default[0], part) for part in text.split(","))
    return (
        date.fromisoformat(text) if isinstance(default, date) else type(default)(text)
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="payoutlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    target, source, excluded, today, table, rows = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    target.add_argument("--target", required=True, help="the folder of the warehouse")
    source_group = source.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--source", nargs="+", help="Parquet files or folders of landed rows"
    )
    source_group.add_argument("--source-table", help="a catalog table of landed rows")
    excluded.add_argument(
        "--exclude-source",
        action="append",
        default=[],
        help="a _source to keep out of silver",
    )
    today.add_argument(
        "--today",
        type=date.fromisoformat,
        default=run_date(),
        help="by default the run date in UTC",
    )
    table.add_argument("table", help="the name of a table of the warehouse")
    rows.add_argument("--rows", type=int, default=50, help="how many rows to show")

    subparser = add_command("refresh", _refresh, source, target, excluded, today)
    subparser.add_argument(
        "--layers", nargs="+", choices=LAYERS + GOLD_TABLES, default=LAYERS
    )
    subparser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild bronze and silver from the landing table",
    )
    subparser.add_argument(
        "--strict",
        action="store_true",
        help="fail on a date or number that can't be read",
    )
    subparser.add_argument(
        "--catalog-schema",
        help="a catalog schema in which to publish the tables by name",
    )
    add_command("test", _test, target)

    add_command("append-missing", _append_missing, source, target)
    add_command("merge-late", _merge_late, source, target)
    subparser = add_command("replay", _replay, target, excluded)
    subparser.add_argument("first_year", type=int)
    subparser.add_argument("last_year", type=int)
    add_command("retract", _retract, target).add_argument(
        "name", help="the value of _source to withdraw"
    )
    add_command("refresh-changed", _refresh_changed, target)

    subparser = add_command("export-pages", _export_pages, target, today)
    subparser.add_argument(
        "--data", required=True, help="the data folder that holds the securities"
    )
    add_command("status", _status, target, rows).add_argument(
        "--partitions", action="store_true"
    )
    add_command("sql", _sql, target, rows).add_argument("statement")
    add_command("compact", _compact, table, target)
    add_command("publish", _publish, target, rows).add_argument("schema")

    subparser = add_command("stream", _stream, target, today)
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument(
        "--source", required=True, help="the folder in which Parquet files arrive"
    )
    subparser.add_argument(
        "--every",
        help="an interval such as '1 minute'; without it the job stops once it has caught up",
    )
    subparser.add_argument(
        "--files-per-batch", type=int, default=inputs.FILES_PER_BATCH
    )
    subparser.add_argument(
        "--data",
        help="for 'holders', the data folder that holds the trades; by default the target",
    )

    subparser = add_command("report", _report, rows)
    subparser.add_argument("name", choices=REPORTS, metavar="NAME")
    subparser.add_argument("--data", required=True, help="the folder of input tables")
    subparser.add_argument(
        "--set", action="append", default=[], metavar="PARAMETER=VALUE"
    )
    subparser.add_argument(
        "--output",
        help="a new folder for the whole result; without it the first rows are shown",
    )
    subparser.add_argument(
        "--format", default="parquet", help="the format of the output"
    )
    add_command("reports", _reports)
    return parser
