"""CLI commands for batch loads and reports. Loads can be rerun without duplicating rows."""

from argparse import Namespace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gemtally import catalog
from gemtally.cli.options import OFFSET, OUTPUT, SEED, STRICT, TABLES, WINDOW, option
from gemtally.functions.times import start_of_day
from gemtally.operators.windows import TumblingWindow
from gemtally.plans import (
    audiences,
    backfill,
    joins,
    recordings,
    results,
    revenue,
    wire_quality,
)
from gemtally.sinks.console import print_rows
from gemtally.sources.feeds import check_weights
from gemtally.sources.tables import (
    ADS,
    PURCHASES,
    RECORDING_LINES,
    RESULT_LINES,
    WIRE_LINES,
    Table,
)
from gemtally.sources.text import read_recording_files, read_result_files
from gemtally.sources.wire import decode_lines, filter_rejected_lines
from gemtally.storage import SharedPath
from gemtally.streaming.aggregation import window_totals
from gemtally.streaming.recordings import aggregate_recordings
from gemtally.streaming.run import StreamRun


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query over a directory of tables; see 'list' for the available reports."""
    query = catalog.queries().get(args.name)
    if query is None:
        raise SystemExit(f"there is no report {args.name!r}; see 'gemtally list'")
    _write_or_print(query(spark, args.source), args)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run Spark SQL over the purchases and ads views and their windowed_ variants."""
    _write_or_print(
        joins.run_sql(
            spark,
            args.source,
            args.text,
            TumblingWindow(args.window_seconds, args.offset_seconds),
        ),
        args,
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Print or export a job's current totals from the partial results in its output directory."""
    _write_or_print(
        _TOTALS_READERS[args.job](StreamRun(SharedPath(spark, args.source))), args
    )


def backfill_results(spark: SparkSession, args: Namespace) -> None:
    """Recompute the JSON result files from stored lines, overwriting the affected hours."""
    lines_df = WIRE_LINES.read_for_parsing(spark, args.source)
    output_dir = SharedPath(spark, args.output)
    lines_df = backfill.filter_lines_by_hour_range(
        lines_df,
        TumblingWindow(args.window_seconds, args.offset_seconds),
        args.since,
        args.before,
    )
    backfill.write_backfill_results(
        lines_df, output_dir, args.window_seconds, args.offset_seconds, args.strict
    )


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Write invalid wire lines and their rejection reasons to a new table."""
    result = wire_quality.quarantine_lines(
        WIRE_LINES.read_for_parsing(spark, args.source), args.output
    )
    print(f"{result.accepted_count} lines accepted, {result.rejected_count} rejected")


def repair(spark: SparkSession, args: Namespace) -> None:
    """Recover records from invalid lines with concatenated objects, quoted numbers or millisecond timestamps."""
    rejected_df = filter_rejected_lines(
        decode_lines(WIRE_LINES.read_for_parsing(spark, args.source))
    )
    wire_quality.repair_lines(rejected_df, SharedPath(spark, args.output))


def strict_load(spark: SparkSession, args: Namespace) -> None:
    """Load each feed up to its first invalid line, and show where each stopped."""
    lines_df = WIRE_LINES.read_for_parsing(spark, args.source)
    print_rows(
        wire_quality.load_until_first_invalid(lines_df, SharedPath(spark, args.output))
    )


def load_recordings(spark: SparkSession, args: Namespace) -> None:
    """Load CSV recordings into a typed table, overwriting existing rows for the same recordings."""
    recordings.load_recordings(
        _read_recording_lines(spark, args), SharedPath(spark, args.output)
    )


def replay_recordings(spark: SparkSession, args: Namespace) -> None:
    """Convert CSV recordings into purchase and ad lines that the streaming jobs can read."""
    try:
        check_weights(args.p_purchase, args.p_ad)
    except ValueError as exc:
        raise SystemExit(str(exc)) from None
    lines_df = _read_recording_lines(spark, args)
    output_dir = SharedPath(spark, args.output)
    recordings.write_replay(
        lines_df, output_dir, args.p_purchase, args.p_ad, args.start, args.seed
    )


def recording_revenue(spark: SparkSession, args: Namespace) -> None:
    """Replay CSV recordings through the revenue aggregation, using the recorded second as the clock."""
    aggregate_recordings(
        _read_recording_lines(spark, args), StreamRun(SharedPath(spark, args.output))
    )


def archive_results(spark: SparkSession, args: Namespace) -> None:
    """Archive collected result lines in a single compact, typed table."""
    if args.run_id is None:
        lines_df = RESULT_LINES.read_for_parsing(spark, args.source)
    else:
        lines_df = read_result_files(spark, args.source, args.run_id)
    results.archive_results(lines_df, SharedPath(spark, args.output))


def rollup(spark: SparkSession, args: Namespace) -> None:
    """Write revenue rollups by minute, hour and day, overwriting the affected days."""
    revenue.store_rollup(_read_date_range(spark, PURCHASES, args), args.output)


def merge_loads(spark: SparkSession, args: Namespace) -> None:
    """Incrementally merge unprocessed arrival dates into the hourly revenue table."""
    merged_days = revenue.merge_loads(
        _read_date_range(spark, PURCHASES, args), SharedPath(spark, args.output)
    )
    print(f"{len(merged_days)} days merged")


def daily_reach(spark: SparkSession, args: Namespace) -> None:
    """Write a sketch of distinct ad viewers per pack and day, overwriting the affected days."""
    audiences.store_daily_reach(_read_date_range(spark, ADS, args), args.output)


def sample_users(spark: SparkSession, args: Namespace) -> None:
    """Sample a fraction of users and write all their purchases and ads to a new directory of tables."""
    audiences.write_user_sample(spark, args.source, args.output, args.share, args.seed)


def _write_or_print(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.option("header", True).save(args.output, args.format)
    else:
        print_rows(df, args.rows)


def _read_recording_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    return (
        read_recording_files(spark, args.source)
        if args.csv
        else RECORDING_LINES.read_for_parsing(spark, args.source)
    )


def _read_date_range(spark: SparkSession, table: Table, args: Namespace) -> DataFrame:
    df = table.read(spark, args.source)
    arrival_ts = col(table.arrival)
    if args.since:
        df = df.filter(arrival_ts >= start_of_day(args.since))
    return df.filter(arrival_ts < start_of_day(args.before)) if args.before else df


_TOTALS_READERS = {
    "aggregation": window_totals,
    "merge-loads": lambda run: revenue.hourly_revenue(run.folder),
    **{
        name: entry.totals
        for name, entry in catalog.STREAMING_JOBS.items()
        if entry.totals
    },
}
_OUTPUT_OPTIONS = (
    option("--output", "a new folder for the result; without it the rows are printed"),
    option(
        "--format",
        "the format of the result",
        choices=["parquet", "json", "csv"],
        default="parquet",
    ),
    option("--rows", "print just so many rows", type=int),
)
_RECORDING_OPTIONS = (
    TABLES,
    OUTPUT,
    option(
        "--csv", "the source holds files named <recording_id>.csv", action="store_true"
    ),
)
_DATE_RANGE_OPTIONS = (
    option(
        "--since",
        "the first UTC day of arrival to take, as YYYY-MM-DD",
        type=date.fromisoformat,
    ),
    option(
        "--before",
        "the first UTC day to leave out, such as one that isn't complete yet",
        type=date.fromisoformat,
    ),
)
_HOUR_RANGE_OPTIONS = (
    option(
        "--since",
        "the first UTC hour to recompute, as YYYY-MM-DDTHH",
        type=datetime.fromisoformat,
    ),
    option("--before", "the first UTC hour to leave out", type=datetime.fromisoformat),
)

COMMANDS = {
    "report": (report, option("name", "the report's name"), TABLES, *_OUTPUT_OPTIONS),
    "sql": (sql, option("text", "the query"), TABLES, *_OUTPUT_OPTIONS, WINDOW, OFFSET),
    "export": (
        export,
        option("job", "the job that wrote the folder", choices=list(_TOTALS_READERS)),
        option("--source", "that job's output folder", required=True),
        *_OUTPUT_OPTIONS,
    ),
    "backfill": (
        backfill_results,
        TABLES,
        OUTPUT,
        WINDOW,
        OFFSET,
        STRICT,
        *_HOUR_RANGE_OPTIONS,
    ),
    "quarantine": (quarantine, TABLES, OUTPUT),
    "repair": (repair, TABLES, OUTPUT),
    "strict-load": (strict_load, TABLES, OUTPUT),
    "load-recordings": (load_recordings, *_RECORDING_OPTIONS),
    "replay-recordings": (
        replay_recordings,
        *_RECORDING_OPTIONS,
        option("--p-purchase", "the weight of purchases", type=float, default=0.8),
        option(
            "--p-ad",
            "the weight of ads; the two must add up to 1",
            type=float,
            default=0.2,
        ),
        option("--start", "the epoch second of tick 0", type=float, default=0),
        SEED,
    ),
    "recording-revenue": (recording_revenue, *_RECORDING_OPTIONS),
    "archive-results": (
        archive_results,
        TABLES,
        OUTPUT,
        option(
            "--run-id",
            "the source is the result folder of the run with this id",
            type=int,
        ),
    ),
    "rollup": (rollup, TABLES, OUTPUT, *_DATE_RANGE_OPTIONS),
    "merge-loads": (merge_loads, TABLES, OUTPUT, *_DATE_RANGE_OPTIONS),
    "daily-reach": (daily_reach, TABLES, OUTPUT, *_DATE_RANGE_OPTIONS),
    "sample-users": (
        sample_users,
        TABLES,
        OUTPUT,
        option("--share", "the share of users to keep", type=float, default=0.1),
        SEED,
    ),
}
