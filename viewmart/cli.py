"""The command line: ``python -m viewmart <job> ...``, or ``spark-submit viewmart/__main__.py <job> ...``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from functools import partial
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from viewmart import queries
from viewmart.functions.dates import is_in_window
from viewmart.plans import etl, marts
from viewmart.plans.audience import AudienceTables
from viewmart.plans.backfill import MonthlyProfiles
from viewmart.plans.chain import run_logs_to_mart
from viewmart.plans.erasure import Erasure
from viewmart.plans.incremental import CorrectedLog, CurrentUsage, SlidingSummary
from viewmart.plans.ingest import IngestedLog, apply_quality_gate, load_inferred
from viewmart.plans.star import StarSchema
from viewmart.plans.warehouse import Warehouse
from viewmart.queries import sql_parts
from viewmart.rules import DEFAULT_RULES, Rules
from viewmart.session import build_session
from viewmart.sources.csv_exports import CsvExport
from viewmart.sources.daily_files import DailyFiles
from viewmart.sources.database import Database
from viewmart.sources.parquet_tables import replace_table
from viewmart.sources.state_table import StateTable
from viewmart.sources.tables import (
    read_table,
    stream_log_archive,
    stream_table,
    viewing_log,
)
from viewmart.streaming import alerts, records, sittings, usage
from viewmart.window import ReportingWindow, day_from_text

Arguments = argparse.Namespace
Job = Callable[[SparkSession, Arguments], None]


def available_reports() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The reports of ``viewmart.queries`` by name."""
    modules = [
        import_module(found.name)
        for found in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}.")
    ]
    return {
        name: function
        for module in modules
        if module is not sql_parts
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_") and function.__module__ == module.__name__
    }


def _get_database(spark: SparkSession) -> Database:
    database = Database.from_settings(spark)
    if database is None:
        raise ValueError("this job needs a database: set spark.viewmart.jdbc.url")
    return database


def _build_csv_export(args: Arguments, folder: str) -> CsvExport:
    return CsvExport(folder, args.single_file, args.replace)


def _run_log_job(
    job: Callable[..., etl.JobResult],
    spark: SparkSession,
    args: Arguments,
    **targets: object,
) -> None:
    job(
        spark,
        args.logs,
        args.start_day,
        args.end_day,
        skip_missing=args.skip_missing,
        rules=args.rules,
        **targets,
    )


def contract_profile(spark: SparkSession, args: Arguments) -> None:
    """Append a profile per contract to the database; export the wide profile and the usage summary."""
    exports = {
        "wide_export": _build_csv_export(args, args.wide_csv),
        "summary_export": _build_csv_export(args, args.summary_csv),
    }
    _run_log_job(
        etl.run_contract_profile, spark, args, database=_get_database(spark), **exports
    )


def usage_summary(spark: SparkSession, args: Arguments) -> None:
    """Export viewing time per contract and append it to the database."""
    _run_log_job(
        etl.run_usage_summary,
        spark,
        args,
        database=_get_database(spark),
        export=_build_csv_export(args, args.csv),
    )


def keyless_profile(spark: SparkSession, args: Arguments) -> None:
    """Export profiles without their contract and append them to the database."""
    _run_log_job(
        etl.run_keyless_profile,
        spark,
        args,
        database=_get_database(spark),
        export=_build_csv_export(args, args.csv),
    )


def wide_profile(spark: SparkSession, args: Arguments) -> None:
    """Export each contract's measures and attributes."""
    _run_log_job(
        etl.run_wide_profile, spark, args, export=_build_csv_export(args, args.csv)
    )


def csv_summary(spark: SparkSession, args: Arguments) -> None:
    """Sum viewing time from CSV logs, set bad lines aside, and export and store the result."""
    paths = {"table_path": args.table, "quarantine_path": args.quarantine}
    _run_log_job(
        etl.run_csv_summary,
        spark,
        args,
        export=_build_csv_export(args, args.csv),
        **paths,
    )


def logs_to_mart(spark: SparkSession, args: Arguments) -> None:
    """Take JSON logs through a CSV export and the warehouse to the segment mart, skipping finished stages."""
    paths = {
        "exports_root": args.exports,
        "warehouse_path": args.warehouse,
        "mart_path": args.mart,
    }
    run_logs_to_mart(
        spark,
        args.logs,
        args.start_day,
        args.end_day,
        export_id=args.run,
        rules=args.rules,
        **paths,
    )


def ingest(spark: SparkSession, args: Arguments) -> None:
    """Load daily files into a typed table and a quarantine."""
    window = ReportingWindow.parse(*args.days) if args.days else None
    IngestedLog(spark, args.table).load(
        DailyFiles.find(spark, args.logs, args.format, window)
    )


def ingest_inferred(spark: SparkSession, args: Arguments) -> None:
    """Load all daily JSON files with a typed column for every payload field, and describe those fields."""
    replace_table(
        load_inferred(DailyFiles.find(spark, args.logs, "json"), args.table),
        f"{args.table}/fields",
    )


def load_star(spark: SparkSession, args: Arguments) -> None:
    """Load days of the archive into a star schema of daily facts, contracts and apps."""
    log = viewing_log(spark, args.data)
    days = (
        log.filter(is_in_window(ReportingWindow.parse(*args.days)))
        if args.days
        else log
    )
    StarSchema(spark, args.warehouse, args.rules).load(
        days, read_table(spark, args.data, "subscribers")
    )


def audience(spark: SparkSession, args: Arguments) -> None:
    """Replace the monthly profiles, segment sizes and tier alerts with those under one set of rules."""
    AudienceTables(spark, args.out).publish(
        viewing_log(spark, args.data), stream_log_archive(spark, args.data), args.rules
    )


def erase(spark: SparkSession, args: Arguments) -> None:
    """Erase contracts cancelled on or before a day from the data folder's tables, for good, and store an account."""
    Erasure(spark, args.data, args.account).run(args.cutoff)


def superseded(spark: SparkSession, args: Arguments) -> None:
    """List the folders of a table updated in place that it no longer uses, for a retention job to remove."""
    for folder in StateTable.open(spark, args.table).superseded_folders():
        print(folder)


def load_warehouse(spark: SparkSession, args: Arguments) -> None:
    """Import the usage summaries that are newer than what the warehouse holds."""
    Warehouse(spark, args.warehouse, args.rules).import_csv(args.exports)


def publish(spark: SparkSession, args: Arguments) -> None:
    """Replace a mart with the result of a SQL procedure over the warehouse."""
    database = _get_database(spark) if args.database_table else None
    sql = args.sql.read_text(encoding="utf-8") if args.sql else marts.SEGMENTS_PROCEDURE
    mart = marts.publish(
        Warehouse(spark, args.warehouse, args.rules), sql, args.mart, args.parameters
    )
    if database:
        database.replace(mart, args.database_table)


def gate(spark: SparkSession, args: Arguments) -> None:
    """Check each day of the archive, and release or quarantine its rows."""
    apply_quality_gate(viewing_log(spark, args.data), args.table)


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Build the profiles of the archive's unfinished months."""
    MonthlyProfiles(spark, args.table, args.rules).backfill(
        viewing_log(spark, args.data), args.rebuild
    )


def slide(spark: SparkSession, args: Arguments) -> None:
    """Bring the stored 30-day summary up to a day, starting it if there is none."""
    SlidingSummary(spark, args.table, args.rules).catch_up(
        viewing_log(spark, args.data), args.day
    )


def upsert(spark: SparkSession, args: Arguments) -> None:
    """Merge the exported summaries into the table of each contract's current usage."""
    CurrentUsage(spark, args.table, args.rules).upsert(
        read_table(spark, args.data, "summary_exports")
    )


def correct(spark: SparkSession, args: Arguments) -> None:
    """Apply the late records to the stored log, storing the archive first if there is none."""
    corrected = CorrectedLog(spark, args.table)
    if not corrected.exists():
        corrected.start(viewing_log(spark, args.data))
    corrected.apply(read_table(spark, args.data, "late_records"))
    if args.compact:
        corrected.compact()


def _read_log_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return stream_table(spark, args.inbox, "viewing_log", args.files_per_batch)


def watch(spark: SparkSession, args: Arguments) -> None:
    """Bring the usage summary up to date with the JSON files that have arrived."""
    options = {
        "files_per_batch": args.files_per_batch,
        "interval": args.every,
        "rules": args.rules,
    }
    usage.keep_usage_summary(spark, args.logs, args.table, **options).wait()


def stream(spark: SparkSession, args: Arguments) -> None:
    """Bring a table up to date with the Parquet files of log records that have arrived in an inbox."""
    whole_days = not (args.files_per_batch or args.every)
    jobs = {
        "profiles": partial(usage.keep_contract_profiles, rules=args.rules),
        "hourly-usage": partial(usage.keep_hourly_usage, rules=args.rules),
        "sittings": sittings.keep_device_sittings,
        "alerts": partial(
            alerts.raise_tier_alerts, rules=args.rules, whole_days=whole_days
        ),
    }
    jobs[args.name](
        _read_log_stream(spark, args), args.table, interval=args.every
    ).wait()


def stream_records(spark: SparkSession, args: Arguments) -> None:
    """Append each log record that has arrived to a table, once however often it was delivered."""
    records.pass_records_once(
        _read_log_stream(spark, args), args.table, interval=args.every
    ).wait()


def stream_areas(spark: SparkSession, args: Arguments) -> None:
    """Bring each service area's seven-day viewing up to date with the log records that have arrived."""
    subscribers = read_table(spark, args.data, "subscribers")
    usage.keep_area_windows(
        _read_log_stream(spark, args), subscribers, args.table, interval=args.every
    ).wait()


def stream_corrections(spark: SparkSession, args: Arguments) -> None:
    """Pair the corrections that have arrived with the log records that have arrived."""
    log = _read_log_stream(spark, args)
    late = stream_table(spark, args.corrections, "late_records", args.files_per_batch)
    records.match_corrections(log, late, args.table, interval=args.every).wait()


def report(spark: SparkSession, args: Arguments) -> None:
    """Write a ready-made report to a new Parquet folder."""
    run = available_reports()[args.name]
    options = {
        name: value
        for name in ("cutoff", "target", "table", "rules")
        if (value := getattr(args, name))
    }
    if unknown := options.keys() - inspect.signature(run).parameters.keys():
        raise ValueError(f"{args.name} takes no {' or '.join(sorted(unknown))}")
    run(spark, args.data, **options).write.parquet(args.out)


def _rules_file(path: str) -> Rules:
    return Rules.from_json(Path(path).read_text(encoding="utf-8"))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="viewmart", description="Turn viewing logs into profiles and marts."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(
        job: Job, *folders: str, positional: Sequence[str] = (), rules: bool = True
    ) -> argparse.ArgumentParser:
        command = jobs.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for name in positional:
            command.add_argument(
                name, help="yyyyMMdd" if name.endswith("_day") else "folder"
            )
        for name in folders:
            command.add_argument(f"--{name}", required=True, metavar="FOLDER")
        if rules:
            command.add_argument(
                "--rules",
                type=_rules_file,
                default=DEFAULT_RULES,
                help="JSON file of other rules",
            )
        return command

    _add_log_jobs(add)
    _add_table_jobs(add)
    _add_streams(add)
    command = add(report, "data", "out", rules=False)
    command.add_argument("name", choices=sorted(available_reports()))
    command.add_argument(
        "--cutoff",
        type=day_from_text,
        help="the last day that a prediction may learn from",
    )
    command.add_argument(
        "--target", metavar="FOLDER", help="the mart or model that the report replaces"
    )
    command.add_argument(
        "--table",
        help="the database table that the report appends to; by default a new one",
    )
    command.add_argument("--rules", type=_rules_file, help="JSON file of other rules")
    return parser


def _add_log_jobs(add: Callable[..., argparse.ArgumentParser]) -> None:
    window = ("logs", "start_day", "end_day")
    for command in (
        add(contract_profile, "wide-csv", "summary-csv", positional=window),
        add(usage_summary, "csv", positional=window),
        add(keyless_profile, "csv", positional=window),
        add(wide_profile, "csv", positional=window),
        add(csv_summary, "csv", "table", "quarantine", positional=window),
    ):
        command.add_argument(
            "--skip-missing",
            action="store_true",
            help="go on although a day has no file",
        )
        command.add_argument(
            "--single-file", action="store_true", help="write each export as one file"
        )
        command.add_argument(
            "--replace", action="store_true", help="replace existing exports"
        )
    command = add(logs_to_mart, "exports", "warehouse", "mart", positional=window)
    command.add_argument(
        "--run", type=int, default=1, help="export id; raise it to redo a period"
    )
    add(ingest_inferred, "table", positional=["logs"], rules=False)
    command = add(ingest, "table", positional=["logs"], rules=False)
    command.add_argument("--format", choices=["json", "csv"], default="json")
    command.add_argument(
        "--days", nargs=2, metavar=("START", "END"), help="load only these days"
    )


def _add_table_jobs(add: Callable[..., argparse.ArgumentParser]) -> None:
    add(load_warehouse, "exports", "warehouse")
    command = add(load_star, "data", "warehouse")
    command.add_argument(
        "--days", nargs=2, metavar=("START", "END"), help="load only these days"
    )
    add(audience, "data", "out")
    add(erase, "data", "account", rules=False).add_argument(
        "cutoff", type=day_from_text, help="yyyyMMdd"
    )
    add(superseded, "table", rules=False)
    command = add(publish, "warehouse", "mart")
    command.add_argument(
        "--sql",
        type=Path,
        help="file with the procedure; by default the audience segments",
    )
    command.add_argument(
        "--parameters",
        type=json.loads,
        help="JSON object of the procedure's named parameters",
    )
    command.add_argument(
        "--database-table", help="also replace this database table with the mart"
    )
    add(gate, "data", "table", rules=False)
    command = add(backfill, "data", "table")
    command.add_argument(
        "--rebuild",
        nargs="+",
        type=day_from_text,
        default=[],
        help="a day of each month to redo",
    )
    add(slide, "data", "table").add_argument("day", type=day_from_text, help="yyyyMMdd")
    add(upsert, "data", "table")
    command = add(correct, "data", "table", rules=False)
    command.add_argument(
        "--compact",
        action="store_true",
        help="also move the corrections into the stored weeks",
    )


def _add_streams(add: Callable[..., argparse.ArgumentParser]) -> None:
    def paced(command: argparse.ArgumentParser) -> argparse.ArgumentParser:
        command.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, such as every "5 minutes"',
        )
        command.add_argument(
            "--files-per-batch", type=int, help="cut a backlog into batches"
        )
        return command

    def add_stream(job: Job, *folders: str) -> argparse.ArgumentParser:
        return paced(add(job, "inbox", *folders, "table", rules=False))

    paced(add(watch, "table", positional=["logs"]))
    command = paced(add(stream, "inbox", "table"))
    command.add_argument(
        "name", choices=["profiles", "hourly-usage", "sittings", "alerts"]
    )
    add_stream(stream_records)
    add_stream(stream_areas, "data")
    add_stream(stream_corrections, "corrections")


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("viewmart").setLevel(logging.INFO)
    try:
        args.job(build_session(f"viewmart {args.job.__name__}"), args)
    except (ValueError, FileNotFoundError, FileExistsError) as error:
        parser.exit(2, f"viewmart: {error}\n")
