"""Command-line interface. Exits with 0 on success and 1 on any failure, including usage errors."""

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict

from pyspark.sql import SparkSession

from feedmetrics.catalog import QUERIES, Query
from feedmetrics.operators.routing import FIXED_ROUTING, Routing
from feedmetrics.operators.validation import STORE_FEED_LAYOUT, FeedLayout
from feedmetrics.plans.feeds.importing import import_files
from feedmetrics.plans.report.job import (
    Counters,
    ReportSummary,
    read_counters,
    run_report_job,
)
from feedmetrics.plans.report.publishing import (
    MAX_REJECT_PERCENT,
    MANIFEST_TABLE,
    publish_deliveries,
)
from feedmetrics.session import build_session
from feedmetrics.sources.deliveries import read_deliveries
from feedmetrics.sources.generator import FEED_PRESETS, generate_feed
from feedmetrics.sources.reports import report_file_name
from feedmetrics.sources.storage import validate_no_path_overlap, warn_if_overwriting
from feedmetrics.sources.tables import SCHEMAS, table_path, write_table
from feedmetrics.sources.text import MAX_LINES_PER_FILE, write_feed
from feedmetrics.streaming.inputs import read_deliveries_stream, read_feed_stream
from feedmetrics.streaming.report import (
    get_running_totals_table,
    start_delivery_audit,
    start_region_report,
)

_log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    logging.basicConfig(format="%(levelname)s %(message)s")
    try:
        arguments = _build_parser().parse_args(argv)
    except SystemExit as exc:
        return 1 if exc.code else 0
    try:
        arguments.command(arguments)
    except Exception:
        _log.exception("The job failed")
        return 1
    return 0


def _report(arguments: Namespace) -> None:
    """Write the region report of a text feed."""
    spark = build_session("region report")
    layout = FeedLayout(
        arguments.group_field, arguments.measure_field, arguments.min_fields
    )
    routing = _build_routing(spark, arguments)
    summary = run_report_job(spark, arguments.input, arguments.output, routing, layout)
    _print_summary(summary)


def _publish(arguments: Namespace) -> None:
    """Write the region report of delivered files, without those that look corrupt."""
    spark = build_session("checked region report")
    validate_no_path_overlap(spark, arguments.input, arguments.output)
    deliveries = read_deliveries(spark, arguments.input)
    routing = _build_routing(spark, arguments)
    _print_summary(
        publish_deliveries(deliveries, arguments.output, routing, arguments.hold_above)
    )
    print(f"Every file's status is in {arguments.output}/{MANIFEST_TABLE}")


def _print_summary(summary: ReportSummary) -> None:
    print(f"Report written to {summary.output}")
    for file in summary.files:
        suffix = f" and {file.regions - 1} more" if file.regions > 1 else ""
        print(f"  {report_file_name(file.file_index)}: {file.main_region}{suffix}")
    _print_counters(summary.counters)
    for reason, count in sorted(summary.reject_reasons.items()):
        print(f"skipped for {reason}: {count}")


def _print_counters(counters: Counters) -> None:
    for name, count in asdict(counters).items():
        print(f"{name}: {count}")


def _watch(arguments: Namespace) -> None:
    """Keep the region report and its counters current while files arrive in a folder."""
    spark = build_session("streaming region report")
    validate_no_path_overlap(spark, arguments.input, arguments.output)
    settings = (arguments.output, arguments.interval, _build_routing(spark, arguments))
    if arguments.whole_files:
        stream = start_delivery_audit(
            read_deliveries_stream(spark, arguments.input), *settings
        )
    else:
        stream = start_region_report(
            read_feed_stream(spark, arguments.input), *settings
        )
    stream.awaitTermination()
    if get_running_totals_table(spark, arguments.output).version() >= 0:
        _print_counters(read_counters(spark, f"{arguments.output}/report"))


def _generate(arguments: Namespace) -> None:
    """Write a synthetic text feed."""
    spark = build_session("feed generator")
    lines = generate_feed(
        spark, arguments.stores, arguments.seed, FEED_PRESETS[arguments.recipe]
    )
    warn_if_overwriting(spark, arguments.output)
    write_feed(lines, arguments.output, arguments.lines_per_file)


def _import(arguments: Namespace) -> None:
    """Add newly delivered files to the table feed_lines."""
    num_added = import_files(
        build_session("feed import"), arguments.input, arguments.data_dir
    )
    print(f"{num_added} lines added to {table_path(arguments.data_dir, 'feed_lines')}")


def _run(arguments: Namespace) -> None:
    """Run a query: its result goes to OUTPUT/result, and whatever it stores to OUTPUT/stored."""
    query = QUERIES[arguments.query]
    options = _parse_settings(query, arguments.set)
    if "output" in inspect.signature(query).parameters:
        options["output"] = f"{arguments.output}/stored"

    spark = build_session(arguments.query)
    for table in SCHEMAS:
        validate_no_path_overlap(
            spark, table_path(arguments.data_dir, table), arguments.output
        )
    warn_if_overwriting(spark, f"{arguments.output}/result")
    write_table(
        query(spark, arguments.data_dir, **options), f"{arguments.output}/result"
    ).show()


def _list(_arguments: Namespace) -> None:
    """List the queries with their purposes and parameters."""
    for name, query in QUERIES.items():
        summary = inspect.getdoc(query).splitlines()[0]
        print(
            f"{name}: {summary}",
            *(f"[{parameter}]" for parameter in _get_parameter_types(query)),
        )


def _get_parameter_types(query: Query) -> dict[str, type]:
    """Return the type, str or int, of each query parameter that `--set` accepts."""
    return {
        name: str if parameter.annotation is str else int
        for name, parameter in inspect.signature(query).parameters.items()
        if name not in ("spark", "data_dir", "output")
    }


def _parse_settings(query: Query, settings: Sequence[str]) -> dict[str, str | int]:
    types, options = _get_parameter_types(query), {}
    for setting in settings:
        name, _, value = setting.partition("=")
        if name not in types:
            raise ValueError(f"{query.__name__} has no parameter {name!r}")
        options[name] = types[name](value)
    return options


def _build_routing(spark: SparkSession, arguments: Namespace) -> Routing:
    routes = FIXED_ROUTING.routes
    if arguments.routes:
        validate_no_path_overlap(spark, arguments.routes, arguments.output)
        routes = spark.read.schema(SCHEMAS["region_routes"]).parquet(arguments.routes)
    return Routing(routes, arguments.default_route, arguments.outputs)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="feedmetrics", description="Visitor metrics from store feeds."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Callable[[Namespace], None]) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        return subparser

    report = add_command("report", _report)
    report.add_argument(
        "input", help="a text file, a glob, or a folder with its subfolders"
    )
    report.add_argument("output", help="the report folder; an existing one is replaced")
    _add_int_option(
        report,
        "--group-field",
        STORE_FEED_LAYOUT.group_field,
        "the field to group by, from 1",
    )
    _add_int_option(
        report,
        "--measure-field",
        STORE_FEED_LAYOUT.measure_field,
        "the field to sum, from 1",
    )
    _add_int_option(
        report,
        "--min-fields",
        STORE_FEED_LAYOUT.min_fields,
        "the fields that a line must have",
    )
    _add_routing_options(report)

    publish = add_command("publish", _publish)
    publish.add_argument("input", help="a folder with a subfolder of files per sender")
    publish.add_argument(
        "output", help="the report folder; an existing one is replaced"
    )
    _add_int_option(
        publish,
        "--hold-above",
        MAX_REJECT_PERCENT,
        "the percent of bad lines tolerated",
    )
    _add_routing_options(publish)

    watch = add_command("watch", _watch)
    watch.add_argument("input", help="the folder in which text files arrive")
    watch.add_argument(
        "output", help="the folder for the report and the stream's checkpoint"
    )
    watch.add_argument(
        "--interval", help='such as "1 minute"; without it, catch up once and end'
    )
    watch.add_argument(
        "--whole-files",
        action="store_true",
        help="set damaged archives aside, and give rejected lines their line numbers",
    )
    _add_routing_options(watch)

    generate = add_command("generate", _generate)
    generate.add_argument("output", help="the feed folder; an existing one is replaced")
    generate.add_argument("--recipe", choices=FEED_PRESETS, default="varied")
    _add_int_option(generate, "--stores", 16_000_000, "the stores, of one line each")
    _add_int_option(generate, "--seed", 0, "the same seed gives the same feed")
    _add_int_option(
        generate, "--lines-per-file", MAX_LINES_PER_FILE, "the most lines in one file"
    )

    importer = add_command("import", _import)
    importer.add_argument(
        "input", help="a folder with a subfolder of text files per sender"
    )
    importer.add_argument(
        "data_dir", help="the folder of the tables; feed_lines is added to"
    )

    run = add_command("run", _run)
    run.add_argument(
        "query", choices=QUERIES, metavar="query", help="see the command `list`"
    )
    run.add_argument("data_dir", help="the folder of the input tables")
    run.add_argument(
        "output", help="the folder for the result and for what the query stores"
    )
    run.add_argument("--set", action="append", default=[], metavar="PARAMETER=VALUE")

    add_command("list", _list)
    return parser


def _add_routing_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--routes", metavar="PATH", help="a Parquet table of region and route"
    )
    _add_int_option(
        parser, "--default-route", FIXED_ROUTING.default_route, "for unlisted regions"
    )
    _add_int_option(
        parser, "--outputs", FIXED_ROUTING.outputs, "the number of report files"
    )


def _add_int_option(
    parser: ArgumentParser, option: str, default: int, help_text: str
) -> None:
    parser.add_argument(
        option,
        type=int,
        default=default,
        metavar="N",
        help=f"{help_text} (default: {default})",
    )
