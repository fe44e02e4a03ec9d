"""Compare operators with native Spark or brute-force equivalents and check how they handle data skew."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    lag,
    lit,
    row_number,
    spark_partition_id,
    unix_millis,
    when,
)

from gemtally.operators.chains import expected_visits
from gemtally.operators.components import connected_components
from gemtally.operators.cooccurrence import shared_buyers
from gemtally.operators.disorder import event_disorder
from gemtally.operators.joins import lookup_join, prefilter_by_keys, skew_join
from gemtally.operators.nearby import aggregate_nearby
from gemtally.operators.ranges import explode_range
from gemtally.operators.sequences import (
    BEFORE_CURRENT_ROW,
    FROM_CURRENT_ROW,
    MAX,
    MIN,
    SUM,
    WHOLE_GROUP,
    Previous,
    Running,
    Sequences,
    position,
)
from gemtally.operators.windows import (
    TumblingWindow,
    pandas_calculation,
    apply_per_window,
    tumble,
)
from gemtally.session import session_settings
from gemtally.settings import BLOCK_ROWS
from tests.building import SECOND, make_df
from tests.comparing import assert_same_rows, collect_sorted_tuples


def make_keyed_rows(spark, num_rows, seed):
    rng = Random(seed)
    rows = [
        (
            row_id,
            rng.choice([1, 1, None, rng.randrange(50)]),
            rng.randrange(-20, 20),
            rng.choice([None, -1, 2, 9]),
        )
        for row_id in range(num_rows)
    ]
    return (
        make_df(spark, "id bigint, key bigint, at timestamp, value bigint", rows),
        rows,
    )


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition of ``df``."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.fixture
def many_tasks(spark):
    with session_settings(
        spark, {BLOCK_ROWS.key: 500, "spark.sql.shuffle.partitions": 16}
    ):
        yield


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "one group"])
def test_split_sequences_match_native_window_functions(spark, as_if_huge, keys):
    df, _ = make_keyed_rows(spark, 400, seed=1)
    scanned = Sequences.of(df, keys, ["at", "id"]).scan(
        place=position(),
        earlier_max=Running(MAX, "value", BEFORE_CURRENT_ROW),
        later_sum=Running(SUM, "value", FROM_CURRENT_ROW),
        total=Running(SUM, "value", WHOLE_GROUP),
        previous=Previous("value"),
    )
    window = Window.partitionBy(*keys).orderBy("at", "id")
    expected_df = df.withColumns(
        {
            "place": row_number().over(window).cast("long"),
            "earlier_max": F.max("value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "later_sum": F.sum("value").over(
                window.rowsBetween(0, Window.unboundedFollowing)
            ),
            "total": F.sum("value").over(Window.partitionBy(*keys)),
            "previous": lag("value").over(window),
        }
    )
    assert_same_rows(
        scanned.scan(places=Running(SUM, "place")).rows,
        expected_df.withColumn("places", F.sum("place").over(window)),
    )


def test_sequence_scan_distributes_hot_key_across_partitions(spark, many_tasks):
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 2 == 0, 0).otherwise(col("id") % 999)
    )
    numbered_df = Sequences.of(df, ["key"], ["id"]).scan(place=position()).rows
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert max_partition_fraction(numbered_df.where(col("place") > 0)) < 0.15


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize(("lefts", "rights"), [(200, 200), (400, 6), (6, 400)])
def test_skew_join_matches_native_join(spark, as_if_huge, how, lefts, rights):
    left_df = make_keyed_rows(spark, lefts, seed=2)[0]
    right_df = make_keyed_rows(spark, rights, seed=3)[0].select(
        "key", col("value").alias("other")
    )
    assert_same_rows(
        skew_join(left_df, right_df, ["key"], how), left_df.join(right_df, "key", how)
    )


def test_skew_join_distributes_hot_key_across_partitions(spark, many_tasks):
    skewed_df = spark.range(1_500).withColumn(
        "key", when(col("id") % 3 == 0, 0).otherwise(col("id"))
    )
    assert (
        max_partition_fraction(
            skew_join(skewed_df, skewed_df.toDF("other", "key"), ["key"])
        )
        < 0.2
    )


def test_lookup_is_broadcast_only_below_threshold(spark, as_if_huge, capsys):
    for size, is_broadcast in ((3, True), (4, False)):
        lookup_join(
            spark.range(10), spark.range(size).withColumn("found", lit(1)), ["id"]
        ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
        assert prefilter_by_keys(
            spark.range(10), spark.range(size), ["id"]
        ).count() == (size if is_broadcast else 10)


@pytest.mark.parametrize("within_us", [(-5, 0), (0, 7), (0, 0), (3, 50), (-9, -2)])
def test_aggregate_nearby_matches_brute_force(spark, as_if_huge, within_us):
    (df, rows), (events_df, events) = make_keyed_rows(
        spark, 150, seed=4
    ), make_keyed_rows(spark, 200, seed=5)
    aggregates = {"events": (SUM, lit(1)), "first_id": (MIN, "id")}
    actual_df = aggregate_nearby(
        df,
        events_df,
        ["key"],
        row_time="at",
        event_time="at",
        within_us=within_us,
        aggregates=aggregates,
    )
    expected = []
    for row_id, key, row_time, _ in rows:
        key_events = [event for event in events if key is not None and event[1] == key]
        nearby_ids = [
            event[0]
            for event in key_events
            if within_us[0] <= event[2] - row_time <= within_us[1]
        ]
        expected.append(
            (row_id, len(nearby_ids) or None, min(nearby_ids, default=None))
        )
    assert collect_sorted_tuples(actual_df, "id", "events", "first_id") == expected


def test_connected_components_handles_long_chains_and_stars(spark, as_if_huge):
    chain = Random(6).sample(range(1_000), 300)
    star = [(5_000, leaf) for leaf in range(5_001, 5_100)]
    edges = [
        *zip(chain, chain[1:]),
        *star,
        *star,
        (-(2**63), 2**63 - 1),
        (7_000, 7_000),
    ]
    members = {}
    for node, component in connected_components(
        make_df(spark, "a bigint, b bigint", edges)
    ).collect():
        members.setdefault(component, []).append(node)
    assert sorted(map(sorted, members.values())) == [
        [-(2**63), 2**63 - 1],
        sorted(chain),
        list(range(5_000, 5_100)),
    ]


def test_shared_buyers_matches_brute_force(spark):
    rng = Random(7)
    pack_ids = [-(2**63), -65, -1, 0, 1, 63, 64, 2**63 - 1]
    baskets = {user: rng.sample(pack_ids, rng.randint(1, 5)) for user in range(40)}
    owned_df = make_df(
        spark,
        "user_id bigint, gem_pack_id bigint",
        [(user, pack) for user in baskets for pack in baskets[user]],
    )
    pair_counts = Counter(
        pair for packs in baskets.values() for pair in product(packs, packs)
    )
    assert collect_sorted_tuples(shared_buyers(owned_df)) == sorted(
        (*pair, count) for pair, count in pair_counts.items()
    )


def test_expected_visits_converges_with_low_absorption_probability(spark):
    transitions_df = make_df(
        spark,
        "source string, target string, chance double",
        [("a", "b", 1.0), ("b", "a", 0.9999)],
    )
    visits = collect_sorted_tuples(
        expected_visits(
            transitions_df,
            make_df(spark, "state string, blocked string", [("a", "none")]),
        ),
        "visits",
    )
    assert visits == [(pytest.approx(10_000, rel=1e-7),)] * 2


def test_expected_visits_handles_markov_chain_with_self_loop(spark):
    transitions = [
        ("a", "b", 0.5),
        ("a", "c", 0.25),
        ("b", "b", 0.1),
        ("b", "c", 0.45),
        ("d", "a", 1.0),
    ]
    transitions_df = make_df(
        spark, "source string, target string, chance double", transitions
    )
    start_states_df = make_df(
        spark, "state string, blocked string", [("a", "none"), ("a", "b")]
    )
    visits = {
        (row.blocked, row.state): row.visits
        for row in expected_visits(transitions_df, start_states_df).collect()
    }
    expected = {
        ("none", "a"): 1,
        ("none", "b"): 0.5 / 0.9,
        ("none", "c"): 0.5,
        ("b", "a"): 1,
        ("b", "c"): 0.25,
    }
    assert visits == pytest.approx(expected, rel=1e-7)


def test_explode_range_distributes_full_range_across_partitions(spark, many_tasks):
    numbers_df = explode_range(spark.range(1), lit(-3), lit(499_996), "number")
    summary = numbers_df.agg(
        F.count("*"), count_distinct("number"), F.min("number"), F.max("number")
    ).first()
    assert tuple(summary) == (500_000, 500_000, -3, 499_996)
    assert max_partition_fraction(numbers_df) < 0.25


@pytest.mark.parametrize(
    ("offset_s", "at_us", "start_s"),
    [
        (0, 3_999_999, 0),
        (0, 4_000_000, 4),
        (0, -1, -4),
        (4, 0, 0),
        (1, 0, -3),
        (-1, 0, -1),
        (9, 1_000_000, 1),
    ],
)
def test_windows_are_half_open_and_offsets_wrap(spark, offset_s, at_us, start_s):
    windowed_df = tumble(
        make_df(spark, "at timestamp", [(at_us,)]), TumblingWindow(4, offset_s, "at")
    )
    bounds = windowed_df.select(
        *map(unix_millis, ["window_start", "window_end", "window_time"])
    ).first()
    assert tuple(bounds) == (
        start_s * 1_000,
        start_s * 1_000 + 4_000,
        start_s * 1_000 + 3_999,
    )


def test_tumbling_window_requires_positive_size():
    with pytest.raises(ValueError, match="positive size"):
        TumblingWindow(0)


def test_pandas_calculation_receives_window_in_ordered_batches(spark, as_if_huge):
    def summarize_batches(batches):
        values = [batch["value"].tolist() for batch in batches]
        yield {"values": sum(values, []), "largest_piece": max(map(len, values))}

    keys = [None, 2**63 - 1]
    df = make_df(
        spark,
        "key bigint, at timestamp, value int",
        [(keys[n % 2], SECOND, -n) for n in range(200)],
    )
    calculation = pandas_calculation(
        summarize_batches, "values array<int>, largest_piece int", order=["value"]
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        actual = collect_sorted_tuples(
            apply_per_window(df, ["key"], TumblingWindow(time="at"), calculation),
            "key",
            "values",
            "largest_piece",
        )
    assert actual == [
        (keys[0], list(range(-198, 1, 2)), 7),
        (keys[1], list(range(-199, 0, 2)), 7),
    ]


def test_event_disorder_matches_brute_force(spark):
    rng = Random(8)
    windows = {
        size: [float(rng.randrange(40) + index // 9) for index in range(size)]
        for size in (1, 2, 30, 700)
    }
    rows = [
        (size, index // 3, index, time)
        for size, times in windows.items()
        for index, time in enumerate(times)
    ]
    expected = []
    for size, times in windows.items():
        subsequence_lengths = []
        for time in times:
            subsequence_lengths.append(
                1
                + max(
                    (
                        length
                        for length, prev_time in zip(subsequence_lengths, times)
                        if prev_time <= time
                    ),
                    default=0,
                )
            )
        expected.append(
            (
                size,
                size,
                sum(a > b for a, b in combinations(times, 2)),
                size - max(subsequence_lengths),
            )
        )
    records_df = make_df(
        spark,
        "key int, ingest_ts timestamp, line_id bigint, event_s double",
        rng.sample(rows, len(rows)),
    )
    assert collect_sorted_tuples(event_disorder(records_df, ["key"])) == expected
