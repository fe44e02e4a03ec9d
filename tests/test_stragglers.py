"""Out-of-order records are never lost and never cause a job to fail."""

from dataclasses import replace

import pytest

from gemtally.sources.tables import ADS, PURCHASES, WIRE_LINES
from gemtally.streaming import ad_outcomes, screening, stalls, users
from gemtally.streaming.run import StreamRun, Until
from tests.building import MINUTE, SECOND, ad_line, purchase_line, write_table
from tests.comparing import collect_sorted_tuples

# The out-of-order record falls in a day-long gap that has not been reported yet, so it is processed normally.
JOBS_WITH_OPEN_STATE = {stalls.report_stalls}


def make_purchase_and_ad_rows(record_id, timestamp, user=1):
    """Build a purchase and an ad for the same user and gem pack, as rows keyed by source table."""
    lines = [
        (2 * record_id, 1, timestamp, purchase_line(user, 7, record_id + 1, 0)),
        (2 * record_id + 1, 1, timestamp, ad_line(user, 7, 0)),
    ]
    return {
        WIRE_LINES: lines,
        PURCHASES: [(record_id, user, 7, 2.0, timestamp, timestamp)],
        ADS: [(record_id, user, 7, timestamp, timestamp)],
    }


def write_input_streams(spark, input_dir, tables, *batches):
    for table in tables:
        write_table(
            input_dir, table, [row for batch in batches for row in batch.get(table, [])]
        )
    return [table.stream(spark, input_dir) for table in tables]


def test_out_of_order_record_is_late_only_if_its_session_was_emitted(
    spark, tmp_path, folder
):
    run = StreamRun(folder, Until.CAUGHT_UP)
    tables = [PURCHASES, ADS]
    users.sessionize(
        *write_input_streams(
            spark,
            tmp_path,
            tables,
            make_purchase_and_ad_rows(0, 0, user=1),
            make_purchase_and_ad_rows(1, 40 * MINUTE, user=2),
        ),
        run,
    )
    out_of_order_batches = (
        make_purchase_and_ad_rows(2, 20 * MINUTE, user=1),
        make_purchase_and_ad_rows(3, 20 * MINUTE, user=2),
        make_purchase_and_ad_rows(4, 35 * MINUTE, user=1),
    )
    users.sessionize(
        *write_input_streams(spark, tmp_path, tables, *out_of_order_batches),
        replace(run, until=Until.END),
    )
    assert collect_sorted_tuples(run.read("sessions"), "user_id", "purchases") == [
        (1, 1),
        (1, 1),
        (2, 2),
    ]
    assert collect_sorted_tuples(run.read("late"), "record_id") == [(2,), (2,)]


def test_out_of_order_purchase_is_late_only_if_a_later_duplicate_was_processed(
    spark, tmp_path, folder
):
    def write_purchases(*purchases):
        rows = [
            (purchase_id, user_id, 7, 2.0, 0, minute * MINUTE)
            for purchase_id, user_id, minute in purchases
        ]
        return write_input_streams(spark, tmp_path, [PURCHASES], {PURCHASES: rows})

    run = StreamRun(folder, Until.CAUGHT_UP)
    screening.drop_resends(*write_purchases((0, 1, 0), (1, 2, 60), (2, 3, 90)), run)
    screening.drop_resends(
        *write_purchases((3, 1, 50), (4, 2, 50), (5, 4, 50)),
        replace(run, until=Until.END),
    )
    assert collect_sorted_tuples(run.read("kept"), "purchase_id") == [
        (0,),
        (1,),
        (2,),
        (5,),
    ]
    assert collect_sorted_tuples(run.read("late"), "purchase_id") == [(4,)]


def test_out_of_order_record_is_late_only_if_it_precedes_an_ad_outcome_for_its_key(
    spark, tmp_path, folder
):
    def write_purchases_and_ads(purchases, ads):
        purchase_rows = [
            (purchase_id, user_id, 7, 2.0, 0, minute * MINUTE)
            for purchase_id, user_id, minute in purchases
        ]
        ad_rows = [
            (ad_id, user_id, 7, 0, minute * MINUTE) for ad_id, user_id, minute in ads
        ]
        return write_input_streams(
            spark, tmp_path, [PURCHASES, ADS], {PURCHASES: purchase_rows, ADS: ad_rows}
        )

    run = StreamRun(folder, Until.CAUGHT_UP)
    ad_outcomes.decide_ads(
        *write_purchases_and_ads([(0, 1, 24), (1, 9, 28)], [(0, 1, 20), (1, 2, 20)]),
        run,
        memory_s=600,
    )
    out_of_order_streams = write_purchases_and_ads(
        [(2, 1, 22), (3, 2, 22), (4, 3, 1)], [(2, 1, 23), (3, 3, 23)]
    )
    ad_outcomes.decide_ads(
        *out_of_order_streams, replace(run, until=Until.END), memory_s=600
    )
    expected_outcomes = [
        (0, 0, 240_000),
        (1, 3, 120_000),
        (2, 0, 60_000),
        (3, None, None),
    ]
    assert (
        collect_sorted_tuples(run.read("outcomes"), "ad_id", "purchase_id", "wait_ms")
        == expected_outcomes
    )
    assert collect_sorted_tuples(run.read("late"), "kind", "record_id") == [
        ("purchase", 2),
        ("purchase", 4),
    ]


def test_out_of_order_line_is_late_only_up_to_the_last_reported_stall_of_its_feed(
    spark, tmp_path, folder
):
    def write_lines(seconds_by_feed):
        arrivals = [
            (feed_id, int(second * SECOND))
            for feed_id, seconds in seconds_by_feed.items()
            for second in seconds
        ]
        lines = [
            (ingest_ts + feed_id, feed_id, ingest_ts, "")
            for feed_id, ingest_ts in arrivals
        ]
        return write_input_streams(spark, tmp_path, [WIRE_LINES], {WIRE_LINES: lines})

    run = StreamRun(folder, Until.CAUGHT_UP)
    stalls.report_stalls(*write_lines({1: [0, *range(10, 61, 2)], 2: [0]}), run)
    during_stall_s = 5
    during_catch_up_s = 10.5
    during_steady_state_s = 11
    stalls.report_stalls(
        *write_lines(
            {
                1: [during_stall_s, during_catch_up_s, during_steady_state_s, 31],
                2: [20],
                3: [1, 9],
            }
        ),
        run,
    )
    stalls.report_stalls(*write_lines({2: [21, 70]}), replace(run, until=Until.END))
    expected_stalls = [(1, 10_000, 1), (2, 20_000, 1), (2, 49_000, 1), (3, 8_000, 1)]
    assert (
        collect_sorted_tuples(
            run.read("stalls"), "feed_id", "stall_ms", "catch_up_lines"
        )
        == expected_stalls
    )
    assert collect_sorted_tuples(
        run.read("late").selectExpr("feed_id", "unix_millis(ingest_ts) AS at")
    ) == [(1, 5_000), (1, 10_500)]
