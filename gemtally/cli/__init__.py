"""Command-line interface: ``python -m gemtally [COMMAND] --source ... [--output ...]``."""

import argparse
import inspect
import signal
import sys
from collections.abc import Sequence

from gemtally import catalog
from gemtally.cli import batch_commands, stream_commands
from gemtally.session import build_session

DEFAULT_COMMAND = "run"


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gemtally",
        description="Revenue, ad attribution and load-test analytics on Spark.",
        epilog=f"Without a command, the options are those of '{DEFAULT_COMMAND}'.",
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for name, (action, *options) in (
        stream_commands.COMMANDS | batch_commands.COMMANDS
    ).items():
        subparser = subparsers.add_parser(
            name, help=catalog.summary(action), description=catalog.summary(action)
        )
        subparser.set_defaults(action=action)
        for add_option in options:
            add_option(subparser)
    list_parser = subparsers.add_parser(
        "list", help="Describe the reports and the jobs of the 'stream' command."
    )
    list_parser.add_argument(
        "name", nargs="?", help="a report or job to describe in full"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    argv = list(sys.argv[1:] if argv is None else argv)
    if argv and argv[0].startswith("--") and argv[0] != "--help":
        argv.insert(0, DEFAULT_COMMAND)
    args = build_parser().parse_args(argv)
    if args.command == "list":
        _print_catalog(args.name)
        return
    spark = build_session(f"gemtally {args.command}")
    # All jobs are crash-safe, so Ctrl-C can terminate the process instead of unwinding through Spark.
    previous_handler = signal.signal(signal.SIGINT, signal.SIG_DFL)
    try:
        args.action(spark, args)
    except FileNotFoundError as exc:
        raise SystemExit(str(exc)) from None
    finally:
        signal.signal(signal.SIGINT, previous_handler)


def _print_catalog(name: str | None) -> None:
    """Print a one-line summary of each report and job, or the full details for ``name`` if given."""
    queries = catalog.queries()
    jobs = catalog.STREAMING_JOBS
    if name in queries:
        print(inspect.getdoc(queries[name]))
    elif name in jobs:
        print(
            inspect.getdoc(jobs[name].job),
            f"Settings: {jobs[name].parameters}",
            sep="\n\n",
        )
    elif name:
        raise SystemExit(f"there is no report or job {name!r}")
    else:
        for query_name, query in queries.items():
            print(f"report {query_name:30} {catalog.summary(query)}")
        for job_name, entry in jobs.items():
            print(f"stream {job_name:30} {catalog.summary(entry.job)}")
