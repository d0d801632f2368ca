"""CLI subcommand and option definitions."""

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date, datetime, timezone

from shoptrail.catalog import discover_queries
from shoptrail.cli import commands
from shoptrail.plans.bronze import RETENTION_DAYS
from shoptrail.plans.warehouse import COPY_STATEMENT
from shoptrail.sources.inputs import FILES_PER_BATCH

# Registers a subcommand given its name, handler and required option names.
AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "shoptrail",
        description="Web-shop event analytics on Spark.",
        fromfile_prefix_chars="@",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *required_options: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(job=handler)
        for option in required_options:
            subparser.add_argument(f"--{option}", required=True)
        return subparser

    now = datetime.now(timezone.utc)
    _add_build_commands(add_command, now)
    _add_update_commands(add_command, now.date())
    _add_query_commands(add_command, now.date())
    _add_maintenance_commands(add_command)
    return parser


def _add_output_argument(subparser: ArgumentParser) -> ArgumentParser:
    subparser.add_argument("--output", help="store the whole result in this folder")
    return subparser


def _add_build_commands(add_command: AddCommand, now: datetime) -> None:
    for subparser in (
        add_command("run", commands.run_all, "landing", "lake", "run-id"),
        add_command("ingest", commands.ingest, "landing", "bronze"),
    ):
        subparser.add_argument("--run-time", type=datetime.fromisoformat, default=now)
        subparser.add_argument(
            "--lookback-days",
            type=int,
            default=0,
            help="also skip files loaded on earlier days",
        )
    add_command(
        "ingest-messages", commands.ingest_messages, "messages", "bronze", "batch-id"
    )
    add_command("import-bronze", commands.import_bronze, "source", "bronze", "batch-id")
    silver_parser = add_command("silver", commands.rebuild_silver, "silver")
    silver_parser.add_argument("--bronze", nargs="+", required=True)
    add_command(
        "gate",
        commands.gate_silver,
        "bronze",
        "silver",
        "quarantine",
        "rules",
        "thresholds",
    )
    add_command("gold", commands.rebuild_gold, "silver", "gold")
    add_command("reports", commands.reports, "gold", "reports")
    export_parser = add_command("export", commands.export, "gold", "release")
    export_parser.add_argument("--copy-statement", default=COPY_STATEMENT)


def _add_update_commands(add_command: AddCommand, today: date) -> None:
    silver_parser = add_command(
        "update-silver", commands.update_silver, "bronze", "silver"
    )
    silver_parser.add_argument("--before", type=date.fromisoformat, default=today)
    for subparser in (
        add_command("update-gold", commands.update_gold, "silver", "gold"),
        add_command("restate-totals", commands.restate_totals, "silver", "totals"),
    ):
        subparser.add_argument("--date", type=date.fromisoformat, required=True)
    add_command("retract", commands.retract, "loads", "silver", "gold")
    stream_parser = add_command("stream", commands.stream, "source", "folder")
    stream_parser.add_argument("name", choices=commands.STREAMS)
    stream_parser.add_argument("--interval", help="such as '1 minute'")
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream_parser.add_argument(
        "--thresholds", help="the table of limits, for the alerts stream"
    )


def _add_query_commands(add_command: AddCommand, today: date) -> None:
    _add_output_argument(add_command("sql", commands.sql, "gold")).add_argument(
        "statement"
    )
    analyse_parser = _add_output_argument(
        add_command("analyse", commands.analyse, "gold")
    )
    analyse_parser.add_argument("name", choices=commands.ANALYSES)
    add_command("rfm-baseline", commands.store_rfm_baseline, "gold", "baseline")
    _add_output_argument(
        add_command("rfm-migration", commands.rfm_migration, "gold", "baseline")
    )
    _add_output_argument(
        add_command("score-rfm", commands.score_rfm, "gold", "cut-points")
    )
    _add_output_argument(
        add_command("estimate-users", commands.estimate_users, "summaries")
    )
    _add_output_argument(add_command("trace", commands.trace, "silver", "gold"))
    predict_parser = _add_output_argument(
        add_command("predict", commands.predict, "gold")
    )
    predict_parser.add_argument("name", choices=commands.PREDICTIONS)
    predict_parser.add_argument("--cutoff", type=date.fromisoformat, default=today)
    query_parser = _add_output_argument(
        add_command("query", commands.query, "data-dir")
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.epilog = "\n".join(
        f"{name:28}{query_fn.__doc__}" for name, query_fn in discover_queries().items()
    )
    query_parser.formatter_class = RawDescriptionHelpFormatter


def _add_maintenance_commands(add_command: AddCommand) -> None:
    audit_parser = add_command("audit", commands.audit, "bronze", "gold", "audits")
    for table in ("rules", "thresholds", "receipts"):
        audit_parser.add_argument(
            f"--{table}", help=f"also check bronze against this table of {table}"
        )
    add_command("quarantine-lines", commands.quarantine_lines, "landing", "quarantine")
    add_command("quarantine-rows", commands.quarantine_rows, "bronze", "quarantine")
    extract_parser = add_command(
        "extract-silver", commands.extract_silver, "silver", "output"
    )
    extract_parser.add_argument("--first", type=date.fromisoformat, required=True)
    extract_parser.add_argument("--last", type=date.fromisoformat, required=True)
    add_command("dedup-bronze", commands.dedup_bronze, "bronze")
    add_command("compact", commands.compact, "layer")
    archive_parser = add_command(
        "archive-bronze", commands.archive_bronze, "bronze", "archive"
    )
    archive_parser.add_argument("--live-days", type=int, default=RETENTION_DAYS)
    _add_output_argument(add_command("costs", commands.costs, "lake", "run-id"))
