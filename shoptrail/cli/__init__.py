"""Command-line interface. Each job is a subcommand that takes its paths as arguments."""

import logging
from collections.abc import Sequence

from shoptrail.cli.arguments import build_parser
from shoptrail.session import build_session
from shoptrail.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shoptrail").setLevel(logging.INFO)
    with scratch_scope():
        args.job(build_session(f"shoptrail {args.command}"), args)
