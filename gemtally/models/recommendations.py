"""Recommend new packs to buyers using item-based collaborative filtering.

A candidate's score is the sum of P(bought candidate | bought pack) over the user's purchased packs, each
weighted by the user's log-scaled purchase count for that pack. Ties go to the more popular pack.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    log1p,
    row_number,
    sequence,
)

from gemtally.models.holdout import with_holdout
from gemtally.operators.cooccurrence import shared_buyers
from gemtally.operators.joins import lookup_join
from gemtally.operators.sequences import Sequences, position
from gemtally.sources.activity import USER_AND_PACK, has_user_and_pack
from gemtally.sources.tables import GEM_PACKS, PURCHASES
from gemtally.storage import materialize

# Scores are fixed-point integers so that sums and ties don't depend on summation order.
_SCORE_SCALE = 10**9


def recommend(purchases: DataFrame, catalogue: DataFrame, top_k: int = 5) -> DataFrame:
    """Return each buyer's ``top_k`` unpurchased packs as ``user_id``, ``place`` and ``gem_pack_id``.

    Every purchase must have a user and reference a pack in the catalogue.
    """
    weight = log1p(count("*")).alias("weight")
    user_packs = materialize(
        purchases.groupBy(*USER_AND_PACK).agg(weight), "bought-packs"
    )
    ranked_packs = materialize(
        _rank_by_popularity(user_packs, catalogue), "popular-packs"
    )
    # From here on, packs are identified by their popularity rank.
    ranked_user_packs = lookup_join(user_packs, ranked_packs, ["gem_pack_id"])
    interactions = ranked_user_packs.select(
        "user_id", col("number").alias("gem_pack_id"), "weight"
    )
    cooccurrences = lookup_join(
        shared_buyers(interactions),
        ranked_packs.select(col("number").alias("pack_a"), "buyers"),
        ["pack_a"],
    )
    affinities = cooccurrences.select(
        "pack_a", "pack_b", (col("buyers_both") / col("buyers")).alias("pull")
    )
    recommendations = _select_top_packs(
        interactions, materialize(affinities, "pack-pull"), ranked_packs.count(), top_k
    )
    return lookup_join(recommendations, ranked_packs, ["number"]).select(
        "user_id", "place", "gem_pack_id"
    )


def _rank_by_popularity(user_packs: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each catalogue pack with its ``buyers`` count and rank (``number``), where 0 is the most popular."""
    grouped_by_pack = (
        catalogue.select("gem_pack_id")
        .unionByName(user_packs, allowMissingColumns=True)
        .groupBy("gem_pack_id")
    )
    buyer_counts = grouped_by_pack.agg(
        count("user_id").alias("buyers"), (-count("user_id")).alias("obscurity")
    )
    ranked = Sequences.of(buyer_counts, [], ["obscurity", "gem_pack_id"]).scan(
        rank=position()
    )
    return ranked.rows.select(
        "gem_pack_id", "buyers", (col("rank") - 1).alias("number")
    )


def _select_top_packs(
    interactions: DataFrame, affinities: DataFrame, pack_count: int, top_k: int
) -> DataFrame:
    """Select each user's ``top_k`` unpurchased packs, using the most popular packs as zero-score fallbacks."""
    scored_candidates = lookup_join(
        interactions.withColumnRenamed("gem_pack_id", "pack_a"),
        affinities,
        ["pack_a"],
        "inner",
    ).select(
        "user_id",
        col("pack_b").alias("number"),
        F.round(col("weight") * col("pull") * _SCORE_SCALE).cast("long").alias("score"),
        (col("pack_a") == col("pack_b")).alias("is_owned"),
    )
    fallback_ranks = sequence(
        lit(0).cast("long"), least(col("count") + top_k, lit(pack_count)) - 1
    )
    fallback_candidates = (
        interactions.groupBy("user_id")
        .count()
        .select("user_id", explode(fallback_ranks), lit(0), lit(False))
    )
    return (
        scored_candidates.union(fallback_candidates)
        .groupBy("user_id", "number")
        .agg(F.sum("score").alias("score"), F.max("is_owned").alias("is_owned"))
        .filter(~col("is_owned"))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("user_id").orderBy(desc("score"), "number")
            ),
        )
        .filter(col("place") <= top_k)
        .select("user_id", "place", "number")
    )


def pack_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five new packs per buyer, training on all but the last three days.

    The result lists the packs to advertise, ranked by ``place``. The last three days are held out so that
    the recommendations can be evaluated against actual purchases.
    """
    purchases = PURCHASES.read(spark, data_dir)
    catalogue = GEM_PACKS.read(spark, data_dir)
    valid_purchases = lookup_join(
        purchases.filter(has_user_and_pack()), catalogue, ["gem_pack_id"], "inner"
    )
    return recommend(with_holdout(valid_purchases).filter("is_training"), catalogue)
