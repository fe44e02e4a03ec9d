"""Markov chain models of user journeys across packs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from gemtally.functions.times import utc_day
from gemtally.operators.chains import expected_visits, transition_probabilities
from gemtally.operators.sequences import Previous, Sequences, running_count
from gemtally.sources.activity import (
    has_user_and_pack,
    is_ad,
    is_purchase,
    read_activity,
)
from gemtally.sources.tables import PURCHASES
from gemtally.storage import materialize

START, BUY, QUIT = "start", "buy", "quit"
# Sentinel for the baseline scenario: blocking a nonexistent state leaves the chain unchanged.
NO_REMOVAL = "nothing"
DAMPING = 0.85


def compute_page_rank(
    packs: DataFrame, transitions: DataFrame, damping: float = DAMPING
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``state`` in ``packs``.

    ``transitions`` holds edges from ``source`` to ``target``, weighted by ``steps``. Scores are the normalized
    expected visits of random walks that start once from each pack and continue with probability ``damping``.
    A dangling node ends the walk, which is equivalent to redistributing its score uniformly.
    """
    probabilities = transition_probabilities(transitions).withColumn(
        "chance", col("chance") * damping
    )
    visits = expected_visits(
        probabilities, packs.select("state", lit(NO_REMOVAL).alias("blocked"))
    )
    return visits.select(
        "state", (col("visits") / visits.agg(F.sum("visits")).scalar()).alias("score")
    )


def journey_steps(activity: DataFrame) -> DataFrame:
    """Return each user's daily transitions from ``START``, through the ads before the first purchase, to ``BUY``.

    Transitions to ``QUIT`` are omitted; they correspond to pack visits with no outgoing transition.
    """
    events = activity.filter(has_user_and_pack()).withColumn(
        "day", utc_day("event_time")
    )
    state = when(is_ad(), col("gem_pack_id").cast("string")).otherwise(BUY)
    # "ad" sorts before "purchase", so an ad with the same timestamp as the purchase is part of the journey.
    ordered = Sequences.of(
        events, ["user_id", "day"], ["event_time", "kind", "record_id"]
    ).scan(purchases_so_far=running_count(is_purchase()), state_before=Previous(state))
    is_step = when(is_ad(), col("purchases_so_far") == 0).otherwise(
        (col("purchases_so_far") == 1) & col("state_before").isNotNull()
    )
    source = coalesce("state_before", lit(START))
    return ordered.rows.filter(is_step).select(
        "user_id", "day", source.alias("source"), state.alias("target")
    )


def ad_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the conversion probability of an ad journey with and without each pack's ads.

    A journey is a user's ads on one day up to the first purchase. The larger the drop from ``base_rate``
    to ``rate_without``, the more the pack's ads contribute to conversions.
    """
    steps = materialize(journey_steps(read_activity(spark, data_dir)), "journey-steps")
    counts = materialize(
        steps.groupBy("source", "target").agg(count("*").alias("steps")), "step-counts"
    )
    inflow = counts.filter(col("target") != BUY).select(
        col("target").alias("source"), "steps"
    )
    outflow = counts.filter(col("source") != START).select("source", -col("steps"))
    quits = (
        inflow.union(outflow)
        .groupBy("source")
        .agg(lit(QUIT).alias("target"), F.sum("steps").alias("steps"))
    )

    scenarios = counts.select(
        explode(array("target", lit(NO_REMOVAL))).alias("blocked")
    ).distinct()
    visits = expected_visits(
        transition_probabilities(counts.unionByName(quits)),
        scenarios.withColumn("state", lit(START)),
    )
    conversion_rates = visits.filter(col("state") == BUY).select("blocked", "visits")
    base_rate = (
        conversion_rates.filter(col("blocked") == NO_REMOVAL)
        .agg(F.sum("visits"))
        .scalar()
    )
    return (
        steps.filter(col("target") != BUY)
        .groupBy(col("target").alias("blocked"))
        .agg(count_distinct("user_id", "day").alias("journeys"))
        .join(conversion_rates, "blocked", "left")
        .select(col("blocked").cast("long"), "journeys", base_rate, "visits")
        .toDF("gem_pack_id", "journeys", "base_rate", "rate_without")
        .fillna(0.0)
    )


def pack_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score packs by PageRank over buyers' pack-to-pack transitions, excluding self-loops.

    A high ``score`` indicates a pack that buyers tend to switch to. Scores sum to 1.
    """
    df = PURCHASES.read(spark, data_dir).filter(has_user_and_pack())
    ordered = Sequences.of(df, ["user_id"], ["purchase_time", "purchase_id"]).scan(
        before=Previous("gem_pack_id")
    )
    pair_counts = ordered.rows.groupBy("before", "gem_pack_id").count()
    state_pairs = pair_counts.select(
        col("before").cast("string"), col("gem_pack_id").cast("string"), "count"
    )
    edges = materialize(state_pairs.toDF("source", "target", "steps"), "pack-moves")

    is_pack_change = col("source") != col("target")
    transitions = edges.filter(is_pack_change)
    moves_in = F.sum(when(is_pack_change, col("steps"))).alias("moves_in")
    packs = edges.groupBy(col("target").alias("state")).agg(moves_in)
    outgoing_counts = transitions.groupBy(col("source").alias("state")).agg(
        F.sum("steps").alias("moves_out")
    )
    return (
        packs.join(outgoing_counts, "state", "left")
        .join(compute_page_rank(packs, transitions), "state")
        .select(
            col("state").cast("long").alias("gem_pack_id"),
            "moves_in",
            "moves_out",
            "score",
        )
        .fillna(0)
    )
