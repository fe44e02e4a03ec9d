"""Test sketches and samples against exact counts, and Markov chains against iterative reference implementations."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from gemtally.plans import audiences, journeys, lateness
from gemtally.sources.activity import ACTIVITY_SQL
from gemtally.sources.tables import ADS, PURCHASES
from gemtally.streaming.users import approx_active_buyers_stream
from tests.comparing import fetch, collect_sorted_tuples

pytestmark = pytest.mark.parametrize("data_dir", ["awkward", "large"], indirect=True)

NON_NULL_KEY_ACTIVITY_SQL = (
    f"(FROM ({ACTIVITY_SQL}) WHERE user_id IS NOT NULL AND gem_pack_id IS NOT NULL)"
)


def approx_count(true_count, scale=None):
    return pytest.approx(
        true_count, abs=0.05 * (true_count if scale is None else scale) + 2
    )


def test_active_buyers(spark, data_dir):
    exact = fetch(
        data_dir,
        """SELECT epoch(date_trunc('hour', process_time)), count(*), count(DISTINCT user_id)
           FROM purchases WHERE user_id IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    result_df = approx_active_buyers_stream(spark, data_dir)
    result_df = result_df.withColumn("hour_start", result_df["hour_start"].cast("long"))
    assert collect_sorted_tuples(result_df) == [
        (hour, purchases, approx_count(buyers)) for hour, purchases, buyers in exact
    ]


def test_rolling_reach(spark, data_dir):
    exact = fetch(
        data_dir,
        f"""WITH views AS (SELECT *, process_time::DATE AS seen FROM {NON_NULL_KEY_ACTIVITY_SQL} WHERE kind = 'ad')
            SELECT gem_pack_id, day, count(*) FILTER (seen = day), count(DISTINCT user_id) FILTER (seen = day),
                   count(DISTINCT user_id)
            FROM (SELECT DISTINCT gem_pack_id, seen AS day FROM views) JOIN views USING (gem_pack_id)
            WHERE day - seen BETWEEN 0 AND 6 GROUP BY ALL ORDER BY ALL""",
    )
    expected = [
        (*row, approx_count(daily_reach), approx_count(weekly_reach))
        for *row, daily_reach, weekly_reach in exact
    ]
    assert (
        collect_sorted_tuples(audiences.approx_rolling_ad_reach(spark, data_dir))
        == expected
    )


def test_audience_overlap(spark, data_dir):
    exact = fetch(
        data_dir,
        f"""SELECT gem_pack_id, count_if(saw), count_if(bought), count_if(saw AND bought), count(*)
            FROM (SELECT gem_pack_id, user_id, bool_or(kind = 'ad') AS saw, bool_or(kind <> 'ad') AS bought
                  FROM {NON_NULL_KEY_ACTIVITY_SQL} GROUP BY ALL)
            GROUP BY ALL ORDER BY ALL""",
    )
    actual = collect_sorted_tuples(audiences.approx_audience_overlap(spark, data_dir))
    assert actual == [
        (
            pack,
            approx_count(viewers),
            approx_count(buyers),
            approx_count(overlap, union_size),
        )
        for pack, viewers, buyers, overlap, union_size in exact
    ]
    assert all(
        0 <= overlap <= min(est_viewers, est_buyers)
        for _, est_viewers, est_buyers, overlap in actual
    )


def test_heavy_users(spark, data_dir):
    exact = fetch(
        data_dir,
        f"""SELECT kind, user_id, count(*), sum(count(*)) OVER (PARTITION BY kind)
            FROM ({ACTIVITY_SQL}) WHERE user_id IS NOT NULL GROUP BY kind, user_id""",
    )
    heavy_hitters = {
        (kind, user_id): counts
        for kind, user_id, *counts in collect_sorted_tuples(
            audiences.approx_heavy_users(spark, data_dir)
        )
    }
    for kind, user_id, record_count, total_count in exact:
        if (kind, user_id) in heavy_hitters:
            assert record_count >= 0.0025 * total_count
            assert heavy_hitters.pop((kind, user_id)) == [
                pytest.approx(record_count, abs=0.001 * total_count + 1),
                total_count,
            ]
        else:
            assert record_count < 0.005 * total_count
    assert not heavy_hitters


def test_lag_quantiles(spark, data_dir):
    exact = fetch(
        data_dir,
        f"""SELECT kind, process_time::DATE,
                   list_sort(list(floor((epoch_us(process_time) - epoch_us(event_time)) / 1000)::BIGINT))
            FROM ({ACTIVITY_SQL}) GROUP BY ALL ORDER BY 1, 2""",
    )
    actual = collect_sorted_tuples(
        lateness.approx_arrival_lag_quantiles(spark, data_dir)
    )
    for (*key, lags), (kind, day, record_count, *estimates, max_lag) in zip(
        exact, actual, strict=True
    ):
        assert (kind, day, record_count, max_lag) == (*key, len(lags), lags[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = math.floor((quantile - 0.002) * record_count)
            max_rank = math.ceil((quantile + 0.002) * record_count) + 1
            assert (
                lags[max(min_rank, 1) - 1]
                <= estimate
                <= lags[min(max_rank, record_count) - 1]
            )


def test_sample_keeps_all_records_of_sampled_users(spark, data_dir, tmp_path):
    all_users = fetch(
        data_dir,
        f"""SELECT user_id, count_if(kind = 'purchase'), count_if(kind = 'ad')
            FROM ({ACTIVITY_SQL}) WHERE user_id IS NOT NULL GROUP BY ALL""",
    )
    sampled_users = collect_sorted_tuples(
        audiences.user_consistent_sample(spark, data_dir)
    )
    assert set(sampled_users) <= set(all_users)
    assert len(sampled_users) == pytest.approx(
        0.1 * len(all_users), abs=1.5 * math.sqrt(len(all_users)) + 1
    )

    # Sampling depends only on the user ID, so resampling a sample returns the same rows.
    audiences.write_user_sample(spark, data_dir, str(tmp_path))
    assert (
        collect_sorted_tuples(audiences.user_consistent_sample(spark, str(tmp_path)))
        == sampled_users
    )
    for table in (PURCHASES, ADS):
        assert (
            spark.read.parquet(table.path(tmp_path)).dtypes
            == table.read(spark, data_dir).dtypes
        )


def compute_transition_probabilities(transition_counts):
    outgoing_counts = Counter(source for source, _ in transition_counts.elements())
    return [
        (source, target, count / outgoing_counts[source])
        for (source, target), count in transition_counts.items()
    ]


def test_removal_effect(spark, data_dir):
    daily_journeys = fetch(
        data_dir,
        f"""SELECT list(if(kind = 'ad', gem_pack_id::VARCHAR, 'buy') ORDER BY event_time, kind, record_id)
            FROM {NON_NULL_KEY_ACTIVITY_SQL} GROUP BY user_id, event_time::DATE""",
    )
    paths = [
        events[: events.index("buy") + 1] if "buy" in events else [*events, "quit"]
        for (events,) in daily_journeys
        if events[0] != "buy"
    ]
    transition_probs = compute_transition_probabilities(
        Counter(edge for path in paths for edge in pairwise(["start", *path]))
    )

    def compute_conversion_rate(removed_pack=None):
        conversion_prob = 0
        state_probs = Counter(start=1.0)
        while state_probs.total() > 1e-10:
            next_state_probs = Counter()
            for source, target, prob in transition_probs:
                next_state_probs[target] += (
                    state_probs[source] * prob * (target != removed_pack)
                )
            conversion_prob = conversion_prob + next_state_probs["buy"]
            state_probs = next_state_probs
        return pytest.approx(conversion_prob, rel=1e-6)

    path_counts = Counter(pack for path in paths for pack in set(path[:-1]))
    base_rate = compute_conversion_rate()
    expected = [
        (int(pack), path_counts[pack], base_rate, compute_conversion_rate(pack))
        for pack in sorted(path_counts, key=int)
    ]
    assert (
        collect_sorted_tuples(journeys.ad_removal_effect(spark, data_dir)) == expected
    )


def test_flow_rank(spark, data_dir):
    histories = fetch(
        data_dir,
        f"""SELECT list(gem_pack_id ORDER BY event_time, record_id)
            FROM {NON_NULL_KEY_ACTIVITY_SQL} WHERE kind = 'purchase' GROUP BY user_id""",
    )
    packs = sorted({pack for (history,) in histories for pack in history})
    transition_counts = Counter(
        edge
        for (history,) in histories
        for edge in pairwise(history)
        if edge[0] != edge[1]
    )
    outgoing_counts, incoming_counts = (
        Counter(edge[endpoint] for edge in transition_counts.elements())
        for endpoint in (0, 1)
    )
    transition_probs, scores = compute_transition_probabilities(
        transition_counts
    ), dict.fromkeys(packs, 1 / len(packs))
    for _ in range(150):
        inflow = dict.fromkeys(
            packs,
            sum(scores[pack] for pack in packs if not outgoing_counts[pack])
            / len(packs),
        )
        for source, target, prob in transition_probs:
            inflow[target] += scores[source] * prob
        scores = {pack: 0.15 / len(packs) + 0.85 * inflow[pack] for pack in packs}
    expected = [
        (
            pack,
            incoming_counts[pack],
            outgoing_counts[pack],
            pytest.approx(scores[pack], rel=1e-6),
        )
        for pack in packs
    ]
    assert collect_sorted_tuples(journeys.pack_flow_rank(spark, data_dir)) == expected
