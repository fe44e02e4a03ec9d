"""Compare each model with a simple baseline on held-out days and check for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, log

from gemtally.models import capacity, forecast, recommendations, segments
from gemtally.session import session_settings
from gemtally.sources.tables import ADS, GEM_PACKS, PURCHASES
from gemtally.streaming.ad_outcomes import AD_OUTCOME_STREAM_SQL
from tests.building import make_df, write_table
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    fetch,
    collect_sorted_tuples,
)


def parametrize_datasets(*names):
    return pytest.mark.parametrize("data_dir", names, indirect=True)


def to_sorted_pandas(df, *sort_cols):
    return df.toArrow().to_pandas().sort_values(list(sort_cols), ignore_index=True)


def copy_with_replaced_purchases(data_dir, target_dir, purchases_sql):
    """Copy the purchase, ad and gem pack tables, replacing purchases with the result of ``purchases_sql``."""
    for table, query in (
        (PURCHASES, purchases_sql),
        (ADS, "FROM ads"),
        (GEM_PACKS, "FROM gem_packs"),
    ):
        write_table(
            target_dir, table, connect_duckdb(data_dir).sql(query).to_arrow_table()
        )
    return str(target_dir)


@parametrize_datasets("awkward", "medium", "large")
def test_forecast_error_is_comparable_to_hourly_mean_baseline(spark, data_dir):
    ((training_days, last_day_purchases),) = fetch(
        data_dir,
        """SELECT max(process_time::DATE) - min(process_time::DATE),
                  count_if(process_time::DATE = (SELECT max(process_time::DATE) FROM purchases)) FROM purchases""",
    )
    expected = (
        connect_duckdb(data_dir)
        .sql(
            f"""SELECT gem_pack_id, hour, coalesce(sum(price) FILTER (is_last), 0) AS actual,
                   coalesce(sum(price) FILTER (NOT is_last), 0) / {training_days} AS mean
            FROM (SELECT gem_pack_id, unnest(range(24)) AS hour FROM gem_packs)
            LEFT JOIN (SELECT *, hour(process_time) AS hour,
                              process_time::DATE = (SELECT max(process_time::DATE) FROM purchases) AS is_last
                       FROM purchases WHERE isfinite(price)) USING (gem_pack_id, hour)
            GROUP BY ALL ORDER BY 1, 2"""
        )
        .df()
    )
    result = to_sorted_pandas(
        forecast.revenue_forecast(spark, data_dir), "gem_pack_id", "hour_start"
    )
    np.testing.assert_allclose(result["actual"], expected["actual"])
    assert result["forecast"].between(0, np.inf, inclusive="left").all()
    if last_day_purchases >= 500:
        error, baseline_error = (
            np.linalg.norm(predicted - result["actual"])
            for predicted in (result["forecast"], expected["mean"])
        )
        assert error <= 1.05 * baseline_error


def test_holdout_prices_do_not_leak_into_forecast(spark, small_dir, tmp_path):
    is_last_day = "process_time::DATE = (SELECT max(process_time::DATE) FROM purchases)"
    repriced_sql = (
        f"SELECT * REPLACE (if({is_last_day}, 99, price) AS price) FROM purchases"
    )
    repriced_dir = copy_with_replaced_purchases(small_dir, tmp_path, repriced_sql)
    assert_same_rows(
        *(
            forecast.revenue_forecast(spark, data_dir).drop("actual")
            for data_dir in (small_dir, repriced_dir)
        )
    )


@parametrize_datasets("awkward", "medium", "large")
def test_segments_converge_and_beat_spend_quintile_baseline(spark, data_dir):
    buyers_df = segments.spender_segments(spark, data_dir)
    features_sql = """
        SELECT user_id, count(*) AS purchases, coalesce(sum(price) FILTER (isfinite(price) AND price > 0), 0) AS spend,
               (SELECT count(*) FROM ads WHERE ads.user_id = p.user_id) AS ads
        FROM purchases p WHERE user_id IS NOT NULL GROUP BY user_id"""
    assert_same_rows(
        buyers_df.drop("segment"),
        connect_duckdb(data_dir).sql(features_sql).to_arrow_table(),
    )

    result = to_sorted_pandas(buyers_df, "spend", "user_id")
    features = np.log1p(result[["purchases", "spend", "ads"]])
    centroids = features.groupby(result["segment"]).mean()
    nearest_centroid = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert centroids.index.tolist() == [0, 1, 2, 3, 4]
    assert (nearest_centroid == result["segment"]).mean() >= 0.95

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    spend_quintiles = np.repeat(
        np.arange(5), [len(bucket) for bucket in np.array_split(result.index, 5)]
    )
    assert compute_inertia(result["segment"]) <= compute_inertia(spend_quintiles)


@parametrize_datasets("awkward", "medium", "large")
def test_recommendations_exclude_owned_packs_and_beat_popularity_baseline(
    spark, data_dir
):
    purchases = (
        connect_duckdb(data_dir)
        .sql(
            """SELECT DISTINCT user_id, gem_pack_id, process_time::DATE < max(process_time::DATE) OVER () - 2 AS is_training
           FROM purchases SEMI JOIN gem_packs USING (gem_pack_id) WHERE user_id IS NOT NULL"""
        )
        .df()
    )
    training = purchases[purchases["is_training"]]
    owned, holdout = (
        split.groupby("user_id")["gem_pack_id"].agg(set)
        for split in (training, purchases.drop(training.index))
    )
    buyer_counts = training["gem_pack_id"].value_counts()
    pack_ids = [
        pack for (pack,) in fetch(data_dir, "SELECT gem_pack_id FROM gem_packs")
    ]
    best_sellers = sorted(pack_ids, key=lambda pack: (-buyer_counts.get(pack, 0), pack))
    recommended_by_user = {}
    for user, rank, pack in collect_sorted_tuples(
        recommendations.pack_recommendations(spark, data_dir)
    ):
        recommended_by_user.setdefault(user, []).append(pack)
        assert rank == len(recommended_by_user[user])

    evaluated_users = hits = baseline_hits = 0
    for user, packs in owned.items():
        candidates = [pack for pack in best_sellers if pack not in packs]
        recommended = recommended_by_user.pop(user, [])
        assert (
            len(set(recommended) & set(candidates))
            == len(recommended)
            == min(5, len(candidates))
        )
        if relevant := holdout.get(user, set()) - packs:
            evaluated_users += 1
            hits += not relevant.isdisjoint(recommended)
            baseline_hits += not relevant.isdisjoint(candidates[:5])
    assert not recommended_by_user
    assert evaluated_users < 200 or hits > baseline_hits


def test_recommendations_rank_by_score_and_break_ties_by_popularity(spark):
    baskets = {
        1: [10, 10, 10, 20],
        2: [10, 30],
        3: [10, 30, 40],
        4: [50],
        5: [20, 20, 40],
        6: range(10, 90, 10),
    }
    buyers = {
        pack: {user for user, packs in baskets.items() if pack in packs}
        for pack in range(10, 110, 10)
    }

    def get_top_packs(basket):
        def score(pack):
            confidences = {
                owned: len(buyers[owned] & buyers[pack]) / len(buyers[owned])
                for owned in basket
            }
            return sum(
                np.log1p(basket.count(owned)) * confidence
                for owned, confidence in confidences.items()
            )

        return sorted(
            buyers.keys() - basket,
            key=lambda pack: (-round(score(pack), 7), -len(buyers[pack]), pack),
        )[:5]

    rows = [(user, pack) for user, packs in baskets.items() for pack in packs]
    purchases_df = make_df(spark, "user_id bigint, gem_pack_id bigint", rows)
    expected = [
        (user, *ranked_pack)
        for user, packs in baskets.items()
        for ranked_pack in enumerate(get_top_packs(packs), 1)
    ]
    assert (
        collect_sorted_tuples(
            recommendations.recommend(
                purchases_df, make_df(spark, "gem_pack_id bigint", zip(buyers))
            )
        )
        == expected
    )


def test_recommendations_do_not_depend_on_partitioning(spark, medium_dir):
    expected = collect_sorted_tuples(
        recommendations.pack_recommendations(spark, medium_dir)
    )
    shuffle_settings = {
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, shuffle_settings):
        assert (
            collect_sorted_tuples(
                recommendations.pack_recommendations(spark, medium_dir)
            )
            == expected
        )


def test_least_squares_handles_constant_and_collinear_features(spark):
    df, x = spark.range(1, 8), log("id")
    fitted = capacity.least_squares_fit(
        df, 3 * x + 1, [x, log(col("id") * 7), log(lit(3))]
    )
    assert [
        intercept for (intercept,) in df.select(fitted - 3 * x).collect()
    ] == pytest.approx([1] * 7)
