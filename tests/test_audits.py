"""Test the load test audits and the join window tradeoff report against hand-computed results."""

import json

from gemtally.plans.joins import join_window_tradeoff
from gemtally.plans.run_quality import changelog_delivery_audit, window_firing_audit
from gemtally.sources.tables import ADS, JOIN_CHANGES, PURCHASES, RESULT_LINES
from tests.building import SECOND, write_table
from tests.comparing import collect_sorted_tuples


def test_detects_duplicate_and_missing_window_firings(spark, tmp_path):
    def make_result_line(end, latest_arrival):
        latencies = {
            "event time latency": 1,
            "processing time latency": end - latest_arrival,
        }
        return json.dumps({"gemPackID": 7, "price": 1, "end": end, **latencies})

    # Firings by window start: 100 fires twice, 104 and 108 never fire, and 112 fires once.
    lines = [
        make_result_line(104, 101),
        make_result_line(109, 103),
        make_result_line(117, 115),
    ]
    write_table(
        tmp_path,
        RESULT_LINES,
        [(1, "a.json", line_number, text) for line_number, text in enumerate(lines)]
        * 2,
    )
    assert collect_sorted_tuples(window_firing_audit(spark, str(tmp_path))) == [
        (1, 7, 2, 1, 2, 5.0)
    ]


def test_detects_corrupt_duplicate_and_missing_changelog_records(spark, tmp_path):
    changes = [
        (1, 5, "+I"),
        (1, 5, "+I"),
        (1, 6, "-D"),
        (1, 9, "+I"),
        (1, 10, "+i"),
        (2, 0, "+I"),
        (2, 0, "+I"),
    ]
    write_table(
        tmp_path,
        JOIN_CHANGES,
        [(*change, 1, 1, 0, 0, None, None) for change in changes],
    )
    expected = [(1, 2, 1, 1, 1, 2, False), (2, 1, 0, 0, 1, 0, True)]
    assert (
        collect_sorted_tuples(changelog_delivery_audit(spark, str(tmp_path)))
        == expected
    )


def test_counts_purchases_unmatched_due_to_window_boundary(spark, tmp_path):
    # User 1 buys 2s after an ad, across the 4s boundary; user 2 buys 20s after, across the 60s boundary; user 3 sees no ad.
    write_table(tmp_path, ADS, [(1, 1, 7, 0, 3 * SECOND), (2, 2, 7, 0, 50 * SECOND)])
    write_table(
        tmp_path,
        PURCHASES,
        [
            (user_id, user_id, 7, 1.0, 0, arrival_s * SECOND)
            for user_id, arrival_s in ((1, 5), (2, 70), (3, 5))
        ],
    )
    actual = collect_sorted_tuples(
        join_window_tradeoff(spark, str(tmp_path)),
        "size_s",
        "purchases",
        "matched",
        "cut_off",
    )
    assert actual[:5] == [
        (1, 3, 0, 0),
        (4, 3, 0, 1),
        (15, 3, 1, 0),
        (60, 3, 1, 1),
        (600, 3, 2, 0),
    ]
