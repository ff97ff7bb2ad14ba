"""Command-line interface for managing a lakehouse or running a single job on a folder of tables."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from typing import get_type_hints

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import all_jobs
from tillhouse.plans.lakehouse import STAGES, Lakehouse, control, run_lakehouse
from tillhouse.plans.lakehouse.analyses import ANALYSES, Star
from tillhouse.plans.lakehouse.compaction import TARGET_BYTES, compact_fact
from tillhouse.plans.lakehouse.erasure import erase_inactive_customers
from tillhouse.plans.lakehouse.run import get_pending_loads, refresh_ages, set_up
from tillhouse.plans.lakehouse.withdrawal import withdraw_deliveries
from tillhouse.session import build_session
from tillhouse.sources import files

Jobs = Mapping[str, Callable[..., DataFrame]]

REPORTS: dict[str, Callable[[Lakehouse], DataFrame]] = {
    "monthly": lambda lake: lake.spark.table(lake.monthly_view),
    "demographic": lambda lake: lake.spark.table(lake.demographic_view),
    "row-counts": control.row_counts,
    "layer-totals": control.layer_totals,
    "deliveries": control.delivery_totals,
    "partitions": lambda lake: control.partition_sizes(lake.fact_order),
    "quarantine": lambda lake: lake.csv_landing.quarantined.read(),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected subcommand."""
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    arguments = _build_parser().parse_args(argv)
    arguments.run(arguments)


def run_jobs(jobs: Jobs, program: str, argv: Sequence[str] | None = None) -> None:
    """Run a CLI for another package's jobs, with only the ``job`` and ``jobs`` subcommands."""
    parser = argparse.ArgumentParser(prog=program)
    _add_job_commands(parser.add_subparsers(required=True), jobs)
    arguments = parser.parse_args(argv)
    arguments.run(arguments)


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    parser.add_argument(
        flag,
        type=_assignment,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


def _build_session_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of the cluster",
    )
    _add_key_value_option(parser, "--conf", "a Spark setting, over the recommended one")
    return parser


def _build_output_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet to this new folder",
    )
    parser.add_argument(
        "--rows",
        type=int,
        default=20,
        help="without --output, the rows to show (default: 20)",
    )
    return parser


def _add_job_commands(subparsers, jobs: Jobs) -> None:
    parents = [_build_output_parser(), _build_session_parser()]
    job = subparsers.add_parser(
        "job", parents=parents, help="run one job over a folder of tables"
    )
    job.add_argument(
        "job", choices=jobs, metavar="JOB", help="a name that the command 'jobs' lists"
    )
    job.add_argument("data_dir", help="the folder that holds the input tables")
    _add_key_value_option(job, "--set", "override one of its defaults")
    job.set_defaults(run=_job, jobs=jobs)
    subparsers.add_parser("jobs", help="list the jobs and their options").set_defaults(
        run=_list_jobs, jobs=jobs
    )


def _build_parser() -> argparse.ArgumentParser:
    session_parser = _build_session_parser()
    output_parser = _build_output_parser()
    lake_parser = argparse.ArgumentParser(add_help=False)
    lake_parser.add_argument("root", help="the folder that holds the lakehouse")
    lake_parser.add_argument(
        "--name",
        default="retail",
        help="the prefix of its schemas (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A layered retail lakehouse on PySpark."
    )
    subparsers = parser.add_subparsers(required=True)

    load = subparsers.add_parser(
        "load",
        parents=[lake_parser, session_parser],
        help="take new files through all layers",
    )
    load.add_argument(
        "--clock", type=_utc_time, help="the time to stamp rows with (default: now)"
    )
    load.add_argument(
        "--stop-after",
        choices=STAGES,
        help="stop early; the next run finishes the load",
    )
    load.set_defaults(run=_load)

    report = subparsers.add_parser(
        "report",
        parents=[lake_parser, output_parser, session_parser],
        help="read a lakehouse's reports",
    )
    report.add_argument("report", choices=[*REPORTS, *ANALYSES])
    report.set_defaults(run=_report)

    status = subparsers.add_parser(
        "status",
        parents=[lake_parser, session_parser],
        help="show loads, versions and spare folders",
    )
    status.set_defaults(run=_status)

    ages = subparsers.add_parser(
        "refresh-ages",
        parents=[lake_parser, session_parser],
        help="re-age all customers in a new year",
    )
    ages.add_argument(
        "--year",
        type=int,
        default=datetime.now(UTC).year,
        help="the year of the ages (default: this)",
    )
    ages.set_defaults(run=_refresh_ages)

    _add_maintenance_commands(subparsers, [lake_parser, session_parser])
    _add_job_commands(subparsers, all_jobs())
    return parser


def _add_maintenance_commands(
    subparsers, parents: Sequence[argparse.ArgumentParser]
) -> None:
    compact = subparsers.add_parser(
        "compact", parents=parents, help="merge the small files of the fact"
    )
    compact.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_BYTES,
        help="per file (default: %(default)s)",
    )
    compact.set_defaults(run=_compact)

    erase = subparsers.add_parser(
        "erase", parents=parents, help="erase inactive customers from all layers"
    )
    erase.add_argument(
        "cutoff",
        type=_utc_time,
        help="customers without an order from this time on are erased",
    )
    erase.set_defaults(run=_erase)

    withdraw = subparsers.add_parser(
        "withdraw", parents=parents, help="take back what landed in a period"
    )
    withdraw.add_argument(
        "start", type=_utc_time, help="the first landing time to take back"
    )
    withdraw.add_argument(
        "end", type=_utc_time, help="the first landing time after the period"
    )
    withdraw.set_defaults(run=_withdraw)


def _load(arguments: argparse.Namespace) -> None:
    lake = Lakehouse(_get_or_create_session(arguments), arguments.root, arguments.name)
    completed_loads = run_lakehouse(lake, arguments.clock, arguments.stop_after)
    print(f"finished loads: {_format_list(completed_loads)}")


def _report(arguments: argparse.Namespace) -> None:
    lake = _open_existing_lakehouse(arguments)
    name = arguments.report
    set_up(lake)
    _write_or_show(
        REPORTS[name](lake) if name in REPORTS else ANALYSES[name](Star.of(lake)),
        arguments,
    )


def _status(arguments: argparse.Namespace) -> None:
    lake = _open_existing_lakehouse(arguments)
    print(f"ingested loads: {_format_list(lake.transactions.load_ids())}")
    print(f"unfinished loads: {_format_list(get_pending_loads(lake))}")
    print(f"unfinished rewrites: {_format_list(lake.rewrites.unfinished())}")
    _print_retained_folders(lake)
    for table in lake.keyed_tables:
        print(f"{table.name}: version {table.version}")
        for folder in table.superseded_snapshots():
            print(f"    superseded: {folder}")


def _refresh_ages(arguments: argparse.Namespace) -> None:
    refresh_ages(_open_existing_lakehouse(arguments), arguments.year)


def _compact(arguments: argparse.Namespace) -> None:
    lake = _open_existing_lakehouse(arguments)
    partition_stats = compact_fact(lake, arguments.target_bytes)
    print(
        f"compacted dates: {partition_stats.filter('files_after < files_before').count()}"
    )
    _print_retained_folders(lake)


def _erase(arguments: argparse.Namespace) -> None:
    lake = _open_existing_lakehouse(arguments)
    print(f"erased customers: {erase_inactive_customers(lake, arguments.cutoff)}")
    _print_retained_folders(lake)


def _withdraw(arguments: argparse.Namespace) -> None:
    lake = _open_existing_lakehouse(arguments)
    print(
        f"withdrawn orders: {withdraw_deliveries(lake, arguments.start, arguments.end)}"
    )
    _print_retained_folders(lake)


def _print_retained_folders(lake: Lakehouse) -> None:
    for folder in lake.rewrites.kept_folders():
        print(f"replaced files, with their old rows, stay until you remove: {folder}")


def _job(arguments: argparse.Namespace) -> None:
    job = arguments.jobs[arguments.job]
    options = _parse_options(job, arguments.set)
    _write_or_show(
        job(_get_or_create_session(arguments), arguments.data_dir, **options), arguments
    )


def _list_jobs(arguments: argparse.Namespace) -> None:
    for name, job in arguments.jobs.items():
        options = "".join(
            f" [{option}={default}]"
            for option, default in (job.__kwdefaults__ or {}).items()
        )
        print(f"{name}{options}\n    {inspect.getdoc(job).splitlines()[0]}")


def _get_or_create_session(arguments: argparse.Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(
        arguments.local, dict(arguments.conf)
    )


def _open_existing_lakehouse(arguments: argparse.Namespace) -> Lakehouse:
    lake = Lakehouse(_get_or_create_session(arguments), arguments.root, arguments.name)
    if not files.exists(lake.spark, lake.transactions.folder):
        raise SystemExit(f"there is no lakehouse at {lake.root}")
    return lake


def _format_list(items: Iterable[object]) -> str:
    return ", ".join(map(str, items)) or "none"


def _write_or_show(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        df.write.parquet(arguments.output)
    else:
        df.show(arguments.rows, truncate=60)


def _parse_options(
    job: Callable[..., DataFrame], overrides: Sequence[tuple[str, str]]
) -> dict[str, object]:
    """Convert ``(name, value)`` string pairs to keyword arguments using the type hints of ``job``."""
    parsers = {int: int, date: date.fromisoformat, datetime: _utc_time, bool: _flag}
    defaults = job.__kwdefaults__ or {}
    type_hints = get_type_hints(job)
    options = {}
    for name, raw_value in overrides:
        if name not in defaults:
            raise SystemExit(
                f"{job.__name__} has no option {name!r}; it has: {_format_list(defaults)}"
            )
        try:
            options[name] = parsers.get(type_hints[name], str)(raw_value)
        except ValueError as error:
            raise SystemExit(f"cannot read option {name}: {error}") from error
    return options


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value


def _utc_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp into a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _flag(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError(f"{text!r} is neither true nor false")
    return text.lower() == "true"
