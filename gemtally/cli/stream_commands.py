"""CLI commands for streaming jobs. Rerunning a command with the same output directory resumes the job."""

import json
from argparse import BooleanOptionalAction, Namespace
from collections.abc import Sequence
from functools import partial
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from gemtally.catalog import STREAMING_JOBS
from gemtally.cli.options import (
    OFFSET,
    OUTPUT,
    STRICT,
    TABLES,
    WINDOW,
    named_number,
    option,
    positive,
)
from gemtally.functions.times import WINDOW_SECONDS
from gemtally.operators.windows import TumblingWindow
from gemtally.settings import get_batch_bytes
from gemtally.sources.feeds import DEFAULT_RATE
from gemtally.sources.tables import WIRE_LINES, Table
from gemtally.sources.text import read_socket_stream, read_text_file_stream
from gemtally.storage import SharedPath, create_scratch_folder
from gemtally.streaming.aggregation import aggregate_lines
from gemtally.streaming.closed_windows import MATCHES_PER_PACK, run_stream_sql
from gemtally.streaming.joins import join_line_windows, join_lines, serve_all_modes
from gemtally.streaming.landing import land_lines, land_and_run
from gemtally.streaming.live_latency import measure_latency
from gemtally.streaming.records import register_typed_views, pass_through, split_lines
from gemtally.streaming.replay import drain_into, is_replay, replay_into
from gemtally.streaming.run import Job, StreamRun, Until

TCP, TEXT = "tcp://", "text:"
_IMMUTABLE_RUN_ARGS = (
    "command",
    "job",
    "mode",
    "replay",
    "set",
    "text",
    "window_seconds",
    "offset_seconds",
)


def run_mode(spark: SparkSession, args: Namespace) -> None:
    """Aggregate revenue per window, join purchases to ads, or pass the decoded records through."""
    if args.mode == "aggregation":
        job = partial(
            aggregate_lines, size_s=args.window_seconds, offset_s=args.offset_seconds
        )
    else:
        job = (
            partial(join_lines, show_schemas=True)
            if args.mode == "join"
            else pass_through
        )
    _run(spark, args, partial(job, strict=args.strict), needs_order=args.mode == "join")


def window_join(spark: SparkSession, args: Namespace) -> None:
    """Join purchases to ads on user, pack and arrival window."""
    _run(
        spark,
        args,
        partial(join_line_windows, size_s=args.window_seconds, strict=args.strict),
    )


def all_modes(spark: SparkSession, args: Namespace) -> None:
    """Write records, windowed revenue and the window join in a single pass over the input."""
    _run(
        spark,
        args,
        partial(serve_all_modes, size_s=args.window_seconds, strict=args.strict),
    )


def stream_sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the streamed purchases and ads of each window as it closes."""
    window = TumblingWindow(args.window_seconds, args.offset_seconds, "ingest_ts")
    _run(
        spark,
        args,
        partial(
            run_stream_sql,
            text=args.text or MATCHES_PER_PACK,
            window=window,
            strict=args.strict,
        ),
    )


def typed_tables(spark: SparkSession, args: Namespace) -> None:
    """Split the lines into purchase and ad tables, and register a view for each."""
    register_typed_views(
        _run(spark, args, partial(split_lines, strict=args.strict), needs_order=False),
        args.database,
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job by name; see 'list' for the available jobs."""
    entry = STREAMING_JOBS[args.job]
    overrides = dict(args.set or [])
    if not overrides.keys() <= entry.parameters.keys():
        raise SystemExit(f"the settings of {args.job} are {entry.parameters}")
    _run(
        spark,
        args,
        partial(entry.job, **overrides),
        entry.tables,
        needs_order=entry.totals is None,
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Add arrival timestamps to raw lines and write them to a wire_lines table."""
    raw_stream = _read_raw_stream(spark, args)
    if raw_stream is None:
        raise SystemExit(f"ingest reads from {TCP}HOST:PORT or {TEXT}FOLDER")
    run = _build_stream_run(spark, args)
    _claim_output_folder(run, args)
    land_lines(raw_stream, run, can_reread=not args.source.startswith(TCP))


def load_test(spark: SparkSession, args: Namespace) -> None:
    """Replay stored lines at a target rate and measure the wall-clock latency of each window firing."""
    run = StreamRun(SharedPath(spark, args.output))
    rate = None if args.recorded_pace else args.rate
    measure_latency(
        WIRE_LINES.read(spark, args.source), run, rate, args.window_seconds, args.budget
    )


def _run(
    spark: SparkSession,
    args: Namespace,
    job: Job,
    tables: Sequence[Table] = (WIRE_LINES,),
    needs_order: bool = True,
) -> StreamRun:
    run = _build_stream_run(spark, args)
    raw_stream = _read_raw_stream(spark, args)
    if args.replay is None:
        is_new_or_replay = is_replay(run) or not (run.state / run.checkpoint).exists()
        args.replay = (
            needs_order
            and raw_stream is None
            and run.until is Until.END
            and is_new_or_replay
        )
    _claim_output_folder(run, args)
    if raw_stream is not None:
        if tables != (WIRE_LINES,) or args.replay:
            raise SystemExit(
                "this job, and --replay, need a folder of tables as the source"
            )
        land_and_run(raw_stream, run, job, can_reread=not args.source.startswith(TCP))
    elif args.replay:
        replay_into(run, args.source, tables, job)
    elif run.until is Until.END:
        drain_into(run, args.source, tables, job)
    else:
        job(
            *(
                table.stream(spark, args.source, get_batch_bytes(spark))
                for table in tables
            ),
            run,
        )
    return run


def _build_stream_run(spark: SparkSession, args: Namespace) -> StreamRun:
    default_stop_condition = Until.STOPPED if args.source.startswith(TCP) else Until.END
    return StreamRun(
        folder=(
            SharedPath(spark, args.output)
            if args.output
            else create_scratch_folder(spark, "console")
        ),
        until=Until(args.until) if args.until else default_stop_condition,
        delay_s=args.delay_seconds,
        silence_s=args.silence_seconds,
        interval_s=args.interval_seconds,
        console_rows=args.console or (0 if args.output else None),
    )


def _claim_output_folder(run: StreamRun, args: Namespace) -> None:
    """Record which job owns the output directory. Another job reusing its checkpoint would skip or mix up rows."""
    job_config = {
        name: value for name, value in vars(args).items() if name in _IMMUTABLE_RUN_ARGS
    }
    config_path = run.state / "job.json"
    config_json = json.dumps(job_config, sort_keys=True)
    if not config_path.exists():
        config_path.write_text(config_json)
    elif json.loads(config_path.read_text()) != json.loads(config_json):
        raise SystemExit(
            f"{run.folder.uri} belongs to the job {config_path.read_text()}; choose another --output"
        )


def _read_raw_stream(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Return a stream of raw lines for a TCP or text source, or None if the source is a directory of tables."""
    if args.source.startswith(TCP):
        address = urlsplit(args.source)
        if not address.hostname or not address.port:
            raise SystemExit(f"{args.source} lacks a host or a port")
        return read_socket_stream(spark, address.hostname, address.port, args.feed_id)
    if args.source.startswith(TEXT):
        return read_text_file_stream(
            spark, args.source.removeprefix(TEXT), args.feed_id
        )
    return None


_STREAM_OPTIONS = (
    option(
        "--source",
        f"a folder of Parquet tables, {TCP}HOST:PORT, or {TEXT}FOLDER of text files",
        required=True,
    ),
    option(
        "--output",
        "the folder for outputs and checkpoint; without it rows are printed and nothing is kept",
    ),
    option(
        "--until",
        "when to return; by default a TCP source is followed",
        choices=[condition.value for condition in Until],
    ),
    option(
        "--replay",
        "order stored tables by arrival; by default if the job needs it",
        action=BooleanOptionalAction,
    ),
    option(
        "--console",
        "print just so many rows of each batch, also beside --output",
        type=int,
        metavar="ROWS",
    ),
    option(
        "--feed-id", "the feed that received lines are filed under", type=int, default=0
    ),
    option(
        "--interval-seconds",
        "the pause between micro-batches of a live run",
        type=positive,
        default=1,
    ),
    option(
        "--delay-seconds",
        "how far arrival stamps may run backwards",
        type=float,
        default=StreamRun.delay_s,
    ),
    option(
        "--silence-seconds",
        "how long followed tables may be silent before the wall clock closes windows",
        type=float,
        default=StreamRun.silence_s,
    ),
)

COMMANDS = {
    "run": (
        run_mode,
        option(
            "--mode",
            "aggregation, join, or anything else to pass records through",
            default="aggregation",
        ),
        *_STREAM_OPTIONS,
        WINDOW,
        OFFSET,
        STRICT,
    ),
    "window-join": (window_join, *_STREAM_OPTIONS, WINDOW, STRICT),
    "all-modes": (all_modes, *_STREAM_OPTIONS, WINDOW, STRICT),
    "stream-sql": (
        stream_sql,
        option(
            "text",
            "the query; by default it counts matched and unmatched purchases per pack",
            nargs="?",
        ),
        *_STREAM_OPTIONS,
        WINDOW,
        OFFSET,
        STRICT,
    ),
    "typed-tables": (
        typed_tables,
        *_STREAM_OPTIONS,
        STRICT,
        option("--database", "the database that keeps the two names"),
    ),
    "stream": (
        stream,
        option("job", "the job's name", choices=list(STREAMING_JOBS)),
        option(
            "--set",
            "change one of the job's settings",
            type=named_number,
            action="append",
            metavar="NAME=NUMBER",
        ),
        *_STREAM_OPTIONS,
    ),
    "ingest": (ingest, *_STREAM_OPTIONS),
    "load-test": (
        load_test,
        TABLES,
        OUTPUT,
        option("--rate", "lines per second", type=int, default=DEFAULT_RATE),
        option(
            "--recorded-pace",
            "keep the gaps between the lines' arrivals instead",
            action="store_true",
        ),
        option(
            "--budget", "stop after so many lines instead of offering all", type=int
        ),
        option("--window-seconds", "the window size", type=int, default=WINDOW_SECONDS),
    ),
}
