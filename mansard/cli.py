"""Land, clean and analyse a city's housing open data with Apache Spark."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession

from mansard.catalog import all_queries
from mansard.datasets import Datasets
from mansard.operators.columns import MissingColumnsError
from mansard.plans import cleaning, intake, landing
from mansard.plans.rebuild import DATASETS, rebuild_all_layers
from mansard.plans.release import ReleaseError, publish_clean_release
from mansard.plans.reports import log
from mansard.plans.tabulate import tabulate_sources
from mansard.session import build_session
from mansard.sources.csv_checks import MalformedCsvError
from mansard.sources.csv_files import write_csv
from mansard.sources.replacing import sink_parquet
from mansard.streaming import jobs
from mansard.streaming.arrivals import FILES_PER_BATCH, run_inbox_stream
from mansard.warehouse.dimensions import IntegrityError
from mansard.warehouse.sales import sales_warehouse

STREAMS = {
    "clean_sales": jobs.stream_clean_sales,
    "monthly_prices": jobs.stream_monthly_prices,
    "parcel_latest": jobs.stream_parcel_latest,
    "distinct_lines": jobs.stream_distinct_lines,
    "price_alerts": jobs.stream_price_alerts,
}

_PATH_ARGUMENT_HELP = {
    "source": "folder with the publishers' files",
    "raw": "folder of the raw layer",
    "clean": "folder of the clean layer",
    "tables": "folder of raw Parquet tables",
    "download": "folder with yearly sales extracts",
    "src": "the dataset's folder in the raw layer, or for income the published file",
    "dst": "folder to replace",
    "inbox": "folder in which files of register lines arrive",
    "deliveries": "folder with small delivered CSV files, at any depth",
    "quarantine": "folder to replace with the refused files",
    "releases": "folder of the numbered releases",
    "warehouse": "the folder sales_warehouse that the query load_sales_warehouse stores",
    "table": "folder of the table to keep up to date",
    "progress": "shared folder in which the stream records its position",
}
_SHOW_TRUNCATE_WIDTH = 60


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit status."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if (
        options.command is _run
        and all_queries()[options.query].stores_files
        and not options.store
    ):
        parser.error(f"{options.query} stores files and needs --store")
    if options.command is _stream and (options.job == "price_alerts") != bool(
        options.baseline
    ):
        parser.error("--baseline is needed for price_alerts, and for no other stream")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(options) or 0
    except (
        FileNotFoundError,
        MissingColumnsError,
        MalformedCsvError,
        ReleaseError,
        IntegrityError,
    ) as error:
        log.error("%s", error)
        return 1


def _land(options: Namespace) -> int:
    """Ingest source files into the raw layer, continuing if a dataset fails."""
    datasets = options.datasets or landing.LANDING_ORDER
    outcomes = landing.run_all_landings(
        _create_session(options),
        options.source,
        options.raw,
        datasets,
        options.multiline,
    )
    _show(outcomes)
    return int(options.strict and not outcomes.filter("outcome = 'failed'").isEmpty())


def _reland(options: Namespace) -> None:
    """Ingest a newer download of the sales register, overwriting only the years it contains."""
    landing.reland_sales_years(
        _create_session(options), options.download, f"{options.raw}/sales"
    )


def _land_deliveries(options: Namespace) -> None:
    """Ingest small CSV deliveries file by file, quarantining those that are malformed or not UTF-8."""
    files = intake.read_inbox(_create_session(options), options.deliveries)
    _show(
        intake.land_deliveries(files, f"{options.raw}/deliveries", options.quarantine)
        .groupBy("outcome")
        .count()
    )


def _clean(options: Namespace) -> None:
    """Clean one dataset."""
    cleaning.clean_dataset(
        _create_session(options),
        options.dataset,
        options.src,
        options.dst,
        options.multiline,
    )


def _clean_extracts(options: Namespace) -> None:
    """Clean a folder of yearly sales extracts without landing them first."""
    cleaning.clean_sales_extracts(
        _create_session(options), options.download, options.dst
    )


def _rebuild(options: Namespace) -> None:
    """Land and clean all six datasets."""
    _show(
        rebuild_all_layers(
            _create_session(options), options.source, options.raw, options.clean
        )
    )


def _release(options: Namespace) -> None:
    """Clean the five tables and publish them atomically as the next release."""
    _show(
        publish_clean_release(
            _create_session(options), options.source, options.releases
        ).rows_by_year()
    )


def _dump_warehouse(options: Namespace) -> None:
    """Export the four warehouse tables, or their changes since a given load, as CSV for bulk loading."""
    warehouse = sales_warehouse(_create_session(options), options.warehouse)
    load_no = warehouse.latest_load()
    tables = (
        warehouse.tables(load_no)
        if options.since is None
        else warehouse.changes(options.since, load_no)
    )
    for name, table in tables.items():
        write_csv(table, f"{options.dst}/{name}")
    log.info("%s is as of load %d", options.dst, load_no)


def _tabulate(options: Namespace) -> None:
    """Convert source files to the Parquet tables used by the queries."""
    _show(tabulate_sources(_create_session(options), options.source, options.tables))


def _prepare(options: Namespace) -> None:
    """Materialize typed sales tables for queries to read instead of the raw ones."""
    Datasets(_create_session(options), options.tables).prepare()


def _list(_options: Namespace) -> None:
    """List the available queries."""
    for package, queries in groupby(
        all_queries().items(), key=lambda item: item[1].package
    ):
        print(f"{package}:")
        for name, query in queries:
            print(f"  {name:30}{query.summary}")


def _run(options: Namespace) -> None:
    """Run a query on the Parquet tables and show or write its result."""
    result = all_queries()[options.query].run(
        _create_session(options), options.tables, options.store
    )
    if options.output is None:
        _show(result)
    elif options.format == "csv":
        write_csv(result, options.output)
    else:
        sink_parquet(result, options.output)


def _baseline(options: Namespace) -> None:
    """Write the price baseline used by the price_alerts stream."""
    jobs.write_price_baseline(
        Datasets(_create_session(options), options.tables).sales(), options.dst
    )


def _stream(options: Namespace) -> None:
    """Incrementally update a table with register lines that have arrived since the last run."""
    baseline_kwargs = {"baseline": options.baseline} if options.baseline else {}
    job = partial(STREAMS[options.job], table=options.table, **baseline_kwargs)
    settings = {
        "file_format": options.format,
        "files_per_batch": options.files_per_batch,
        "interval": options.interval,
    }
    run_inbox_stream(
        _create_session(options), options.inbox, job, options.progress, **settings
    )


def _create_session(options: Namespace) -> SparkSession:
    return build_session(options.master, dict(options.conf))


def _parse_conf_entry(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _show(table: DataFrame) -> None:
    table.show(truncate=_SHOW_TRUNCATE_WIDTH)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="mansard", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_conf_entry,
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[[Namespace], int | None], *path_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for path_arg in path_args:
            subparser.add_argument(
                f"--{path_arg}", required=True, help=_PATH_ARGUMENT_HELP[path_arg]
            )
        return subparser

    land_parser = add_command("land", _land, "source", "raw")
    land_parser.add_argument(
        "datasets",
        nargs="*",
        help=f"default: {' '.join(landing.LANDING_ORDER)}; also: boundaries",
    )
    land_parser.add_argument(
        "--strict", action="store_true", help="exit with status 1 if any landing failed"
    )
    add_command("reland", _reland, "download", "raw")
    add_command("land-deliveries", _land_deliveries, "deliveries", "raw", "quarantine")
    clean_parser = add_command("clean", _clean, "src", "dst")
    clean_parser.add_argument("dataset", choices=DATASETS)
    for command_parser in (land_parser, clean_parser):
        no_multiline_help = (
            "no CSV record spans lines, so many tasks may share a large plain file"
        )
        command_parser.add_argument(
            "--no-multiline",
            dest="multiline",
            action="store_false",
            help=no_multiline_help,
        )
    add_command("clean-extracts", _clean_extracts, "download", "dst")
    add_command("rebuild", _rebuild, "source", "raw", "clean")
    add_command("release", _release, "source", "releases")
    dump_parser = add_command("dump-warehouse", _dump_warehouse, "warehouse", "dst")
    dump_parser.add_argument(
        "--since",
        type=int,
        metavar="LOAD",
        help="write only what changed after this load",
    )
    add_command("tabulate", _tabulate, "source", "tables")
    add_command("prepare", _prepare, "tables")
    add_command("list", _list)

    run_parser = add_command("run", _run, "tables")
    run_parser.add_argument(
        "query",
        choices=all_queries(),
        metavar="QUERY",
        help="a name shown by 'mansard list'",
    )
    run_parser.add_argument(
        "--output",
        help="folder to replace with the result; without it the first rows are shown",
    )
    run_parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="format of the output",
    )
    run_parser.add_argument(
        "--store", help="folder for the files that the query itself stores"
    )

    add_command("baseline", _baseline, "tables", "dst")
    stream_parser = add_command("stream", _stream, "inbox", "table", "progress")
    stream_parser.add_argument("job", choices=STREAMS)
    stream_parser.add_argument(
        "--format",
        choices=("parquet", "csv"),
        default="parquet",
        help="format of arriving files",
    )
    stream_parser.add_argument(
        "--files-per-batch",
        type=int,
        default=FILES_PER_BATCH,
        help="most files in one batch",
    )
    stream_parser.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '10 minutes'",
    )
    stream_parser.add_argument(
        "--baseline", help="folder written by 'mansard baseline'"
    )
    return parser
