"""Runtime behavior of streaming jobs: output timing, state eviction, and failure and stop conditions."""

import json
import time
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gemtally.operators.purchase_ads import apply_join_changes
from gemtally.operators.windows import TumblingWindow
from gemtally.session import session_settings
from gemtally.settings import COMPACT_BATCHES
from gemtally.sources.tables import ADS, PURCHASES, WIRE_LINES
from gemtally.sources.text import read_socket_stream, read_text_file_stream
from gemtally.streaming.ad_outcomes import decide_ads
from gemtally.streaming.clock_firing import current_firings, fire_by_clock
from gemtally.streaming.closed_windows import calculate_per_window
from gemtally.streaming.joins import join_line_windows, join_lines, join_typed_streams
from gemtally.streaming.landing import land_lines, land_and_run
from gemtally.streaming.past import BatchHistory
from gemtally.streaming.records import register_typed_views, pass_through, split_lines
from gemtally.streaming.revenue import fire_partials
from gemtally.streaming.run import StreamRun, Until
from gemtally.streaming.users import upsert_user_totals, user_totals
from tests.building import MINUTE, SECOND, ad_line, make_df, purchase_line, write_table
from tests.comparing import collect_sorted_tuples
from tests.test_restarts import crash_after


class StreamingInputFolder:
    """A directory of source tables that a test appends to between job runs."""

    def __init__(self, spark, path):
        self.spark = spark
        self.path = path
        self.lines_sent = 0

    def send(self, *lines):
        """Append wire lines given as (ingest time in seconds, payload) and return their stream."""
        numbered_lines = enumerate(lines, self.lines_sent)
        write_table(
            self.path,
            WIRE_LINES,
            [
                (line_id, 1, ingest_s * SECOND, payload)
                for line_id, (ingest_s, payload) in numbered_lines
            ],
        )
        self.lines_sent += len(lines)
        return WIRE_LINES.stream(self.spark, self.path)

    def send_typed(self, purchases=(), ads=()):
        """Append purchases and ads for one gem pack, given as (ID, user ID, timestamp), and return both streams."""
        write_table(
            self.path,
            PURCHASES,
            [
                (purchase_id, user_id, 1, 2.0, timestamp, timestamp)
                for purchase_id, user_id, timestamp in purchases
            ],
        )
        write_table(
            self.path,
            ADS,
            [
                (ad_id, user_id, 1, timestamp, timestamp)
                for ad_id, user_id, timestamp in ads
            ],
        )
        return PURCHASES.stream(self.spark, self.path), ADS.stream(
            self.spark, self.path
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamingInputFolder(spark, tmp_path / "inbox")


@pytest.fixture
def run(folder):
    return StreamRun(folder, Until.CAUGHT_UP, delay_s=0)


def held(run):
    return run.spark.read.parquet(
        (run.state / "held" / (run.finished_batches() - 1)).uri
    )


def test_join_retracts_unmatched_purchase_only_on_first_matching_ad(inbox, run):
    for payload in (purchase_line(1, 1, 1, 0), ad_line(1, 1, 1), ad_line(1, 1, 2)):
        join_lines(inbox.send((0, payload)), run)
    changes_df = run.spark.read.parquet((run.folder / "changes").uri)
    expected = [(0, "+I", None), (1, "+I", 1), (1, "-D", None), (2, "+I", 2)]
    assert (
        collect_sorted_tuples(changes_df, "batch_id", "change_kind", "ad_id")
        == expected
    )


def test_join_matches_records_in_compacted_history(spark, inbox, run):
    for payload in (
        purchase_line(1, 1, 1, 0),
        ad_line(2, 1, 1),
        purchase_line(2, 1, 1, 2),
        "",
        ad_line(1, 1, 4),
    ):
        inbox.send((0, payload))
    with session_settings(spark, {COMPACT_BATCHES.key: 2}):
        join_lines(WIRE_LINES.stream(spark, inbox.path, batch_bytes=1), run)
        join_lines(inbox.send((0, purchase_line(1, 1, 1, 5))), run)
    assert collect_sorted_tuples(
        apply_join_changes(run.read("changes")), "purchase_id", "ad_id"
    ) == [(0, 4), (2, 1), (5, 4)]
    assert [
        compacted_dir.name
        for compacted_dir in (run.state / "past" / "records").glob("*")
    ] == ["0-2", "0-4"]


def test_window_join_evicts_closed_windows_from_state(inbox, run):
    lines_df = inbox.send(
        (0, purchase_line(1, 1, 1, 0)), (9, ad_line(1, 1, 9)), (10, ad_line(1, 1, 10))
    )
    join_line_windows(lines_df, run, size_s=10)
    assert collect_sorted_tuples(run.read("joined"), "purchase_id", "ad_id") == [(0, 1)]
    assert collect_sorted_tuples(held(run), "line_id") == [(2,)]


def test_typed_join_emits_match_before_window_closes(inbox, run):
    join_typed_streams(
        *inbox.send_typed(purchases=[(1, 1, 0), (2, 2, 0)], ads=[(5, 1, SECOND)]), run
    )
    assert collect_sorted_tuples(run.read("joined"), "purchase_id", "ad_id") == [(1, 5)]
    join_typed_streams(
        *inbox.send_typed(ads=[(6, 1, 3 * SECOND), (7, 2, 4 * SECOND)]), run
    )
    assert collect_sorted_tuples(run.read("joined"), "purchase_id", "ad_id") == [
        (1, 5),
        (1, 6),
        (2, None),
    ]


def test_converted_and_expired_ads_are_evicted_from_state(inbox, run):
    ads = [(1, 1, 0), (2, 2, 8 * MINUTE), (3, 3, 11 * MINUTE)]
    decide_ads(*inbox.send_typed(purchases=[(9, 2, 9 * MINUTE)], ads=ads), run)
    assert collect_sorted_tuples(run.read("outcomes"), "ad_id", "outcome") == [
        (1, "expired"),
        (2, "converted"),
    ]
    assert collect_sorted_tuples(held(run), "kind", "record_id") == [("ad", 3)]


def test_partial_aggregate_includes_only_records_since_previous_trigger(inbox, run):
    for purchases in ([(1, 1, 0), (2, 1, 1)], [(3, 1, 2)]):
        fire_partials(inbox.send_typed(purchases)[0], run)
    assert collect_sorted_tuples(run.read("partials"), "purchases", "revenue") == [
        (1, 2.0),
        (2, 4.0),
    ]


def test_batch_is_visible_only_after_all_outputs_are_written(inbox, run):
    def write_batch(batch_df, batch_id):
        run.append("first", batch_df, batch_id)
        assert batch_id == 0, "simulated crash"

    run.execute(inbox.send((0, "a")), write_batch)
    with pytest.raises(StreamingQueryException, match="simulated crash"):
        run.execute(inbox.send((1, "b")), write_batch)
    assert collect_sorted_tuples(run.read("first"), "payload") == [("a",)]


@pytest.mark.parametrize(
    "job", [join_lines, join_line_windows, pass_through, split_lines]
)
def test_strict_job_fails_on_invalid_line(inbox, run, job):
    with pytest.raises(
        StreamingQueryException, match="invalid line 1 of feed 1: malformed"
    ):
        job(inbox.send((0, ad_line(1, 1, 0)), (0, "{")), run, strict=True)
    assert run.finished_batches() == 0


def test_line_is_late_only_if_its_window_closed_after_watermark_delay(inbox, run):
    delayed_run = replace(run, folder=run.folder / "patient", delay_s=30)
    lines_df = inbox.send((23, purchase_line(1, 1, 1, 0)))
    join_line_windows(lines_df, run)
    join_line_windows(lines_df, delayed_run)
    inbox.send((20, purchase_line(1, 1, 1, 0)), (19, purchase_line(1, 1, 1, 0)))
    for stream_run in (run, delayed_run):
        join_line_windows(lines_df, replace(stream_run, until=Until.END))
    assert collect_sorted_tuples(
        run.read("joined"), "purchase_id"
    ) + collect_sorted_tuples(run.read("late"), "line_id") == [(0,), (1,), (2,)]
    assert run.read("late").count() == 1
    assert collect_sorted_tuples(delayed_run.read("joined"), "purchase_id") == [
        (0,),
        (1,),
        (2,),
    ]


def test_feed_window_fires_on_next_line_and_is_updated_by_out_of_order_lines(
    inbox, run
):
    def process_lines(*lines):
        fire_by_clock(inbox.send(*lines), replace(run, delay_s=60), wait_s=6)
        return collect_sorted_tuples(
            current_firings(run).selectExpr(
                "revenue", "closing_line_id", "unix_seconds(due_at) AS due"
            )
        )

    assert process_lines((1, purchase_line(1, 7, 1, 0))) == []
    assert process_lines((9, None)) == [(1.0, 1, 9)]
    assert process_lines((2, purchase_line(1, 7, 10, 0)), (5, ad_line(1, 7, 0))) == [
        (11.0, 3, 5)
    ]
    assert process_lines((6, ad_line(1, 7, 0))) == [(11.0, 3, 5)]
    assert run.read("firings").count() == 2


@pytest.mark.parametrize(("job", "output"), [(fire_by_clock, "firings")])
def test_processing_time_closes_idle_source_windows_after_restart(
    inbox, run, job, output
):
    lines_df = inbox.send((3, purchase_line(1, 7, 2.5, 0)))
    deadline = time.time() + 120
    job(lines_df, run)
    assert run.read(output).isEmpty()

    def has_output_or_timed_out():
        return time.time() > deadline or not run.read(output).isEmpty()

    job(
        lines_df,
        replace(
            run,
            until=Until.STOPPED,
            interval_s=0.1,
            silence_s=1,
            is_done=has_output_or_timed_out,
        ),
    )
    assert collect_sorted_tuples(run.read(output), "revenue") == [(2.5,)]


def test_windowed_stream_supports_custom_key_window_and_aggregation(inbox, run):
    def aggregate_max_price(df, group_cols):
        return df.groupBy(*group_cols).agg(F.max("price").alias("price"))

    for ingest_s, user_id, price in ((1, 1, 5), (9, 1, 8), (10, 2, 3), (11, 2, 4)):
        lines_df = inbox.send((ingest_s, purchase_line(user_id, 7, price, 0)))
        calculate_per_window(
            lines_df,
            run,
            ["user_id"],
            TumblingWindow(10, 1, "ingest_ts"),
            aggregate_max_price,
        )
    assert collect_sorted_tuples(run.read("results"), "user_id", "price") == [
        (1, 8.0),
        (2, 3.0),
    ]


def test_small_batches_do_not_rewrite_or_scan_full_history(spark, inbox, run):
    def count_rows(folder):
        return spark.read.parquet(folder.uri).count()

    history_dir = run.state / "past" / "users"
    with session_settings(spark, {COMPACT_BATCHES.key: 2}):
        upsert_user_totals(
            *inbox.send_typed([(user_id, user_id, 0) for user_id in range(500)]), run
        )
        for purchase_id in range(500, 506):
            upsert_user_totals(*inbox.send_typed([(purchase_id, 1, 0)]), run)
    assert (
        count_rows(run.folder / "users" / "batch_id=6")
        == count_rows(history_dir / "4-6")
        == 1
    )
    assert count_rows(history_dir / "0-4") == 500
    assert (
        BatchHistory(run, "users", ["user_id"])
        .before(6, near=make_df(spark, "user_id bigint", [(2,)]))
        .count()
        == 1
    )
    assert collect_sorted_tuples(user_totals(run), "user_id", "purchases") == [
        (user_id, 7 if user_id == 1 else 1) for user_id in range(500)
    ]


def test_typed_views_stay_consistent_after_crash_between_writes(spark, inbox, run):
    lines = [(0, purchase_line(1, 7, 1, 0)), (0, ad_line(1, 7, 0))]
    split_lines(inbox.send(*lines), run)
    register_typed_views(run)
    with crash_after(StreamRun, "append"):
        split_lines(inbox.send(*lines), run)
    assert (
        spark.table("typed_purchases").count(),
        spark.table("typed_ads").count(),
    ) == (1, 1)
    split_lines(inbox.send(), run)
    assert (
        spark.table("typed_purchases").count(),
        spark.table("typed_ads").count(),
    ) == (2, 2)


def test_socket_and_file_sources_have_same_schema(spark, tmp_path):
    # The socket is not opened until a query starts. The landing tests below simulate connections with files.
    assert (
        read_socket_stream(spark, "sender.invalid", 9999).dtypes
        == read_text_file_stream(spark, str(tmp_path)).dtypes
    )


def test_line_ids_are_sequential_across_connections(spark, run, tmp_path):
    for connection_id, text in enumerate(["a\n\nb\n", "c\n"]):
        source_dir = tmp_path / f"connection-{connection_id}"
        source_dir.mkdir()
        (source_dir / "lines.txt").write_text(text)
        land_lines(
            read_text_file_stream(spark, str(source_dir), feed_id=4),
            run,
            can_reread=False,
        )
    landed_df = WIRE_LINES.read(spark, run.folder.uri)
    assert collect_sorted_tuples(landed_df, "line_id", "feed_id", "payload") == [
        (0, 4, "a"),
        (1, 4, ""),
        (2, 4, "b"),
        (3, 4, "c"),
    ]
    assert (
        landed_df.orderBy("ingest_ts", "line_id").collect()
        == landed_df.orderBy("line_id").collect()
    )


def test_live_job_processes_lines_as_they_are_ingested(spark, run, tmp_path):
    source_dir = tmp_path / "sent"
    deadline = time.time() + 120
    source_dir.mkdir()

    def write_next_line_or_stop():
        user_id = run.finished_batches()
        if user_id < 2 and not (source_dir / f"{user_id}.txt").exists():
            (tmp_path / "draft").write_text(ad_line(user_id, 1, 0))
            (tmp_path / "draft").rename(source_dir / f"{user_id}.txt")
        return user_id == 2 or time.time() > deadline

    live_run = replace(
        run, until=Until.STOPPED, interval_s=0.1, is_done=write_next_line_or_stop
    )
    land_and_run(read_text_file_stream(spark, str(source_dir)), live_run, pass_through)
    assert collect_sorted_tuples(run.read("records"), "line_id", "user_id") == [
        (0, 0),
        (1, 1),
    ]
    assert len((run.folder / "quarantine").glob("batch_id=*")) == 1
    assert spark.streams.active == []


@pytest.mark.parametrize(("job", "output"), [(join_line_windows, "joined")])
def test_live_window_closes_on_processing_time_when_source_is_idle(
    spark, run, tmp_path, job, output
):
    source_dir = tmp_path / "sent"
    deadline = time.time() + 120
    source_dir.mkdir()
    (source_dir / "lines.txt").write_text(purchase_line(1, 7, 2.5, 0))

    def has_output_or_timed_out():
        return time.time() > deadline or (
            run.finished_batches() > 0 and not run.read(output).isEmpty()
        )

    live_run = replace(
        run, until=Until.STOPPED, interval_s=0.1, is_done=has_output_or_timed_out
    )
    land_and_run(
        read_text_file_stream(spark, str(source_dir)), live_run, partial(job, size_s=1)
    )
    assert collect_sorted_tuples(run.read(output), "gem_pack_id") == [(7,)]
