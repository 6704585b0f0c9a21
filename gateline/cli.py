"""Process-compliance reports for assembly lines."""

import inspect
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession

from gateline import catalog, defaults, filesystem
from gateline.plans.feeds.ingest import summarize_loads, load_feeds
from gateline.plans.feeds.validation import check_deliveries, line_faults
from gateline.plans.mailing.attachments import latest_report_path
from gateline.plans.mailing.contacts import load_contact_files
from gateline.plans.mailing.outbox import OutboxError, write_outbox
from gateline.plans.report.backfill import backfill
from gateline.plans.report.daily import run_daily_report
from gateline.plans.report.publish import ReportRun, publish_report
from gateline.plans.report.sheets import LATE_SHEET, MATRIX_SHEETS, PERCENTAGE_SHEET
from gateline.plans.report.wide import format_sheet_rows
from gateline.retry import RetryPolicy
from gateline.session import build_session
from gateline.sources.deliveries import Deliveries
from gateline.sources.listing import list_reports
from gateline.sources.literals import literal_table
from gateline.sources.rule_file import read_rules
from gateline.sources.schemas import MAIL_TEMPLATES
from gateline.sources.tables import Tables

_DATA_DIR_HELP = "folder of Parquet tables"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result and return the exit status."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        sys.stdout.write("".join(_iter_catalog_lines()))
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gateline").setLevel(logging.INFO)
    try:
        options.run(build_session(options.master), options).show(
            options.rows, options.truncate
        )
    except (FileExistsError, FileNotFoundError, OutboxError, ValueError) as error:
        print(f"gateline: {error}", file=sys.stderr)
        return 1
    return 0


def _run_daily(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load delivered text files, publish the day's report and prepare its messages."""
    deliveries = Deliveries(spark, options.input, options.file_prefix)
    rules = read_rules(spark, options.rules)
    templates = _build_template_df(spark, options)
    day = options.day
    settings = (options.run_time, options.report_code, not options.no_details)

    def run_attempt(_: int) -> ReportRun:
        return run_daily_report(
            deliveries, options.output, day, rules, templates, *settings
        )

    run = RetryPolicy(options.attempts).run(run_attempt, f"the report of {day}")
    return run.summary().orderBy("sheet_position")


def _run_check(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tell whether each feed was delivered to each folder, or list the faulty lines."""
    lines_df = Deliveries(spark, options.input, options.file_prefix).feed_lines()
    result_df = line_faults(lines_df) if options.faults else check_deliveries(lines_df)
    return result_df.orderBy("folder", "file_name")


def _run_load(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load delivered text files into a folder of tables, quarantining broken lines."""
    deliveries = Deliveries(spark, options.input, options.file_prefix)
    return summarize_loads(load_feeds(deliveries, options.output))


def _run_publish(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish one day's report from loaded tables."""
    tables = Tables(spark, options.data)
    run = publish_report(
        tables.feeds,
        tables.rules,
        options.output,
        _get_run_datetime(options),
        as_text=True,
    )
    return run.summary().orderBy("sheet_position")


def _run_backfill(spark: SparkSession, options: Namespace) -> DataFrame:
    """Recompute and store the sheets of a range of days, by default all."""
    tables = Tables(spark, options.data)
    result_df = backfill(
        tables.feeds, tables.rules, options.output, options.first, options.last
    )
    return result_df.orderBy("report_date", "sheet")


def _run_show(spark: SparkSession, options: Namespace) -> DataFrame:
    """Print one sheet of a published report, with a value for every unit."""
    run = ReportRun(spark, options.reports, _get_run_datetime(options))
    if not run.is_published:
        raise FileNotFoundError(f"{run.path} is not published.")
    if options.sheet == LATE_SHEET:
        return run.late_signoffs().drop("sheet").orderBy("sequence_rank")
    return format_sheet_rows(run.matrices(), options.sheet)


def _run_mail(spark: SparkSession, options: Namespace) -> DataFrame:
    """Prepare messages about the newest report for hand-kept contact lists."""
    contacts = load_contact_files(spark, options.contacts, options.output).accepted
    report = latest_report_path(list_reports(spark, options.reports))
    outbox = write_outbox(
        contacts,
        _build_template_df(spark, options),
        report,
        options.output,
        options.day,
    )
    return outbox.accepted


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query on a folder of tables."""
    query = catalog.QUERIES[options.name]
    optional_args = {
        "output": options.output,
        "day": options.day,
        "trained": options.trained,
    }
    query_kwargs = {key: value for key, value in optional_args.items() if value}
    param_names = inspect.signature(query).parameters.keys()
    if unsupported := sorted(query_kwargs.keys() - param_names):
        raise ValueError(f"{options.name} does not take --{unsupported[0]}.")
    if "output" in param_names - query_kwargs.keys():
        raise ValueError(f"{options.name} stores what it makes, so it needs --output.")
    if options.save and filesystem.exists(spark, options.save):
        raise FileExistsError(f"{options.save} exists already.")
    result_df = query(spark, options.data, **query_kwargs)
    if options.save is None:
        return result_df
    result_df.write.parquet(options.save)
    return spark.read.parquet(options.save)


def _get_run_datetime(options: Namespace) -> datetime:
    return datetime.combine(options.day, options.run_time)


def _build_template_df(spark: SparkSession, options: Namespace) -> DataFrame:
    body = filesystem.read_text(spark, options.template)
    return literal_table(
        spark, [(defaults.MAIL_TEMPLATE, options.subject, body)], MAIL_TEMPLATES
    )


def _iter_catalog_lines() -> Iterator[str]:
    for subject, queries in catalog.QUERIES_BY_SUBJECT.items():
        yield f"{subject}\n"
        for name, query in queries.items():
            yield f"  {name:31}{catalog.get_query_description(query)}\n"


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="gateline", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    common_args, input_args, date_args, time_args, mail_args = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    common_args.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    common_args.add_argument(
        "--rows", type=int, default=60, help="how many result rows to print"
    )
    input_args.add_argument(
        "--input", required=True, nargs="+", help="delivery folders"
    )
    input_args.add_argument(
        "--file-prefix", default="", help="text before each file's usual name"
    )
    date_args.add_argument(
        "--day", type=date.fromisoformat, default=date.today(), help="or today"
    )
    time_args.add_argument(
        "--run-time", type=time.fromisoformat, default=defaults.RUN_TIME
    )
    mail_args.add_argument(
        "--template", required=True, help="mail body with ${PERSON_NAME} in it"
    )
    mail_args.add_argument("--subject", default="End-of-line report")

    def add_command(name: str, handler: Callable, *parents: ArgumentParser) -> Callable:
        doc = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, parents=[*parents, common_args]
        )
        subparser.set_defaults(run=handler, truncate=0 if handler is _run_show else 60)
        return subparser.add_argument

    add_arg = add_command(
        "daily", _run_daily, input_args, date_args, time_args, mail_args
    )
    add_arg("--output", required=True)
    add_arg("--rules", required=True, help="TOML file of the site's rules")
    add_arg(
        "--report-code",
        default=defaults.REPORT_CODE,
        help="the subscriptions to mail to",
    )
    add_arg(
        "--no-details",
        action="store_true",
        help="mail even if no details file was delivered",
    )
    add_arg("--attempts", type=int, default=RetryPolicy.attempts)

    add_arg = add_command("check", _run_check, input_args)
    add_arg("--faults", action="store_true", help="list the faulty lines instead")

    add_arg = add_command("load", _run_load, input_args)
    add_arg("--output", required=True)

    add_arg = add_command("publish", _run_publish, date_args, time_args)
    add_arg("--data", required=True, help=_DATA_DIR_HELP)
    add_arg("--output", required=True)

    add_arg = add_command("backfill", _run_backfill)
    add_arg("--data", required=True, help=_DATA_DIR_HELP)
    add_arg("--output", required=True)
    add_arg("--first", type=date.fromisoformat)
    add_arg("--last", type=date.fromisoformat)

    add_arg = add_command("show", _run_show, date_args, time_args)
    add_arg("--reports", required=True, help="folder of published reports")
    add_arg("--sheet", choices=[*MATRIX_SHEETS, LATE_SHEET], default=PERCENTAGE_SHEET)

    add_arg = add_command("mail", _run_mail, date_args, mail_args)
    add_arg(
        "--contacts",
        required=True,
        nargs="+",
        help=f"folders with a {defaults.CONTACT_FILE}",
    )
    add_arg("--reports", required=True, help="folder of published reports")
    add_arg("--output", required=True)

    add_arg = add_command("query", _run_query)
    add_arg(
        "name", choices=catalog.QUERIES, metavar="NAME", help="see the list command"
    )
    add_arg("--data", required=True, help=_DATA_DIR_HELP)
    add_arg("--output", help="required by the jobs that store or resume something")
    add_arg(
        "--day", type=date.fromisoformat, help="the day to report on, or to score from"
    )
    add_arg(
        "--trained", action="store_true", help="score with the model stored in --output"
    )
    add_arg("--save", help="a new folder to write the whole result to, as Parquet")
    return parser
