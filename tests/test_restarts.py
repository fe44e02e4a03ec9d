"""Tests that each streaming job matches its batch result given incremental input, crashes and restarts."""

from contextlib import contextmanager
from dataclasses import replace
from operator import itemgetter, methodcaller
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import input_file_name, regexp_extract

from gemtally.functions.duckdb_sql import floor_time_sql
from gemtally.operators.purchase_ads import apply_join_changes
from gemtally.plans.wire_quality import WIRE_QUARANTINE_SQL
from gemtally.session import session_settings
from gemtally.settings import BATCH_BYTES_PER_CORE, get_core_count
from gemtally.sources.tables import ADS, JOIN_CHANGES, PURCHASES, WIRE_LINES
from gemtally.sources.wire import VALID_RECORDS_SQL
from gemtally.storage import OwnFiles
from gemtally.streaming import (
    ad_outcomes,
    changelogs,
    clock_firing,
    closed_windows,
    joins,
    recordings,
    records,
    revenue,
    screening,
    stalls,
    users,
)
from gemtally.streaming.replay import replay_into
from gemtally.streaming.run import StreamRun, Until
from tests.building import write_table
from tests.comparing import assert_matches_sql, collect_sorted_tuples


def output(name):
    return methodcaller("read", name)


def without_ids(read):
    return lambda run: read(run).drop("purchase_id", "ad_id")


def count_matches_in_sql(lines, run):
    closed_windows.run_stream_sql(lines, run, closed_windows.MATCHES_PER_PACK)


LINES, BOTH = [WIRE_LINES], [PURCHASES, ADS]
# The sketches give exact distinct buyer counts at this low cardinality.
ACTIVE_BUYERS_SQL = f"""
SELECT {floor_time_sql("process_time", 3600)} AS window_start, count(*) AS purchases,
       count(DISTINCT user_id) AS buyers_estimate
FROM purchases WHERE user_id IS NOT NULL GROUP BY ALL
"""
INVERSIONS_SQL = f"""
WITH sold AS (FROM ({VALID_RECORDS_SQL}) WHERE kind = 'purchase')
SELECT gem_pack_id, window_start, count(DISTINCT a.line_id) AS purchases,
       count(*) FILTER ((a.ingest_ts, a.line_id) < (b.ingest_ts, b.line_id) AND a.event_s > b.event_s) AS inversions
FROM sold a JOIN sold b USING (gem_pack_id, window_start) GROUP BY ALL
"""

# Each case is (job, input tables, result reader, reference SQL).
ORDER_DEPENDENT_CASES = [
    (
        joins.join_line_windows,
        LINES,
        without_ids(output("joined")),
        joins.WINDOW_JOIN_JOB_SQL,
    ),
    (joins.serve_all_modes, LINES, joins.count_outputs, joins.ALL_MODES_JOB_SQL),
    (
        joins.join_typed_streams,
        BOTH,
        output("joined"),
        joins.TYPED_WINDOW_JOIN_STREAM_SQL,
    ),
    (stalls.report_stalls, LINES, output("stalls"), stalls.FEED_STALLS_STREAM_SQL),
    (
        revenue.total_by_event_time,
        [PURCHASES],
        revenue.with_late_sales,
        revenue.EVENT_TIME_REVENUE_STREAM_SQL,
    ),
    (
        revenue.total_sliding,
        [PURCHASES],
        revenue.sliding_totals,
        revenue.SLIDING_REVENUE_STREAM_SQL,
    ),
    (
        screening.drop_resends,
        [PURCHASES],
        output("kept"),
        screening.PURCHASE_DEDUP_STREAM_SQL,
    ),
    (
        screening.alert_on_bursts,
        [PURCHASES],
        output("alerts"),
        screening.PURCHASE_BURST_ALERTS_STREAM_SQL,
    ),
    (
        ad_outcomes.decide_ads,
        BOTH,
        output("outcomes"),
        ad_outcomes.AD_OUTCOME_STREAM_SQL,
    ),
    (users.sessionize, BOTH, output("sessions"), users.USER_SESSIONS_STREAM_SQL),
    (users.count_active_buyers, [PURCHASES], users.active_buyers, ACTIVE_BUYERS_SQL),
    (count_matches_in_sql, LINES, output("results"), closed_windows.STREAM_SQL_JOB_SQL),
    (
        closed_windows.measure_disorder,
        LINES,
        lambda run: run.read("results").drop("displaced"),
        INVERSIONS_SQL,
    ),
    (
        clock_firing.fire_by_clock,
        LINES,
        clock_firing.current_firings,
        clock_firing.CLOCK_FIRING_JOB_SQL,
    ),
]
ORDER_INDEPENDENT_CASES = [
    (records.pass_through, LINES, output("records"), records.PASSTHROUGH_JOB_SQL),
    (records.split_lines, LINES, records.typed_records, records.TYPED_TABLES_JOB_SQL),
    (
        joins.join_lines,
        LINES,
        without_ids(lambda run: apply_join_changes(run.read("changes"))),
        joins.JOIN_JOB_SQL,
    ),
    (
        revenue.fire_partials,
        [PURCHASES],
        revenue.fired_totals,
        revenue.PARTIAL_FIRE_REVENUE_STREAM_SQL,
    ),
    (
        clock_firing.fire_by_clock,
        LINES,
        clock_firing.current_firings,
        clock_firing.CLOCK_FIRING_JOB_SQL,
    ),
    (
        revenue.rank_packs,
        [PURCHASES],
        revenue.leaderboard,
        revenue.TOP_PACKS_STREAM_SQL,
    ),
    (
        users.upsert_user_totals,
        BOTH,
        users.user_totals,
        users.USER_TOTALS_UPSERT_STREAM_SQL,
    ),
    (
        changelogs.merge_changelogs,
        [JOIN_CHANGES],
        changelogs.joined_rows,
        changelogs.CHANGELOG_MERGE_STREAM_SQL,
    ),
]
CASES = [
    *(pytest.param(*case, True, id=case[0].__name__) for case in ORDER_DEPENDENT_CASES),
    *(
        pytest.param(*case, False, id=f"{case[0].__name__} in any order")
        for case in ORDER_INDEPENDENT_CASES
    ),
]
VALIDATING_JOBS = {
    joins.join_lines,
    joins.join_line_windows,
    joins.serve_all_modes,
    records.split_lines,
    count_matches_in_sql,
    closed_windows.measure_disorder,
    clock_firing.fire_by_clock,
}


@contextmanager
def crash_after(owner, *methods, calls=1):
    """Inject a failure after ``calls`` calls to the given methods and assert that the streaming query fails."""
    call_results = []

    def inject_failure(method):
        def wrapper(*args, **kwargs):
            call_results.append(method(*args, **kwargs))
            if len(call_results) >= calls:
                raise RuntimeError("simulated crash")

        return wrapper

    with patch.multiple(
        owner, **{name: inject_failure(getattr(owner, name)) for name in methods}
    ):
        with pytest.raises(StreamingQueryException, match="simulated crash"):
            yield


def deliveries(data_dir, tables, in_arrival_order):
    """Yield the tables in three batches. In arrival order, rows with the same timestamp may span batches."""
    arrow_tables = {table: pq.read_table(table.path(data_dir)) for table in tables}
    row_refs = sorted(
        (
            (table, index)
            for table in tables
            for index in range(len(arrow_tables[table]))
        ),
        key=itemgetter(1),
    )
    if in_arrival_order:
        row_refs.sort(
            key=lambda ref: arrow_tables[ref[0]][ref[0].arrival][ref[1]].value
        )
    batch_size = len(row_refs) // 3 + 1
    for offset in range(0, len(row_refs), batch_size):
        batch_refs = row_refs[offset : offset + batch_size]
        yield {
            table: rows.take([index for source, index in batch_refs if source is table])
            for table, rows in arrow_tables.items()
        }


@pytest.mark.parametrize(("job", "tables", "read", "sql", "in_arrival_order"), CASES)
def test_job_recovers_from_crashes(
    spark, awkward_dir, tmp_path, folder, job, tables, read, sql, in_arrival_order
):
    input_dir = tmp_path / "inbox"
    run = StreamRun(folder, Until.CAUGHT_UP)
    batches = deliveries(awkward_dir, tables, in_arrival_order)

    def write_next_batch():
        for table, rows in next(batches).items():
            write_table(input_dir, table, rows)

    def run_job(until=Until.CAUGHT_UP):
        job(
            *(table.stream(spark, input_dir) for table in tables),
            replace(run, until=until),
        )

    write_next_batch()
    with crash_after(
        OwnFiles, "write_text"
    ):  # All outputs are written, but Spark hasn't committed the batch.
        run_job()
    run_job()
    write_next_batch()
    with crash_after(
        DataFrameWriter, "save", "parquet"
    ):  # Only the batch's first output is written.
        run_job()
    write_next_batch()
    run_job(Until.END)

    assert_matches_sql(read(run), sql, awkward_dir)
    if job in VALIDATING_JOBS:
        assert_matches_sql(
            run.read("quarantine").drop("ingest_ts"), WIRE_QUARANTINE_SQL, awkward_dir
        )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (screening.purchase_dedup_stream, screening.PURCHASE_DEDUP_STREAM_SQL),
        (
            screening.purchase_burst_alerts_stream,
            screening.PURCHASE_BURST_ALERTS_STREAM_SQL,
        ),
        (ad_outcomes.ad_outcome_stream, ad_outcomes.AD_OUTCOME_STREAM_SQL),
        (joins.join_job, joins.JOIN_JOB_SQL),
        (joins.window_join_job, joins.WINDOW_JOIN_JOB_SQL),
        (joins.typed_window_join_stream, joins.TYPED_WINDOW_JOIN_STREAM_SQL),
        (stalls.feed_stalls_stream, stalls.FEED_STALLS_STREAM_SQL),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_streaming_query_splits_hot_keys(spark, awkward_dir, as_if_huge, query, sql):
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)


def test_large_replay_runs_in_micro_batches_and_resumes_after_crash(
    spark, awkward_dir, folder
):
    run = StreamRun(folder)
    total_bytes = sum(table.size(spark, awkward_dir) for table in BOTH)
    with session_settings(
        spark, {BATCH_BYTES_PER_CORE.key: total_bytes // get_core_count(spark) // 3}
    ):
        with crash_after(OwnFiles, "write_text", calls=2):
            replay_into(run, awkward_dir, BOTH, users.sessionize)
        sessions_before_restart = run.read("sessions").count()
        replay_into(run, awkward_dir, BOTH, users.sessionize)
    assert 0 < sessions_before_restart < run.read("sessions").count()
    assert_matches_sql(
        run.read("sessions"), users.USER_SESSIONS_STREAM_SQL, awkward_dir
    )


def test_recording_totals_are_emitted_in_tick_order(spark, awkward_dir):
    totals_df = recordings.recording_revenue_stream(spark, awkward_dir)
    batch_id = (
        regexp_extract(input_file_name(), r"batch_id=(\d+)", 1)
        .cast("int")
        .alias("batch_id")
    )
    emitted_ticks = [
        tick
        for _, tick in collect_sorted_tuples(totals_df.select(batch_id, "window_tick"))
    ]
    assert emitted_ticks == sorted(emitted_ticks)
    assert len({file.rpartition("/")[0] for file in totals_df.inputFiles()}) > 2
    assert_matches_sql(totals_df, recordings.RECORDING_REVENUE_STREAM_SQL, awkward_dir)
