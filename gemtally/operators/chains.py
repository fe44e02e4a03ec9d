"""Markov chain random walks, shared by the PageRank and removal effect calculations."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from gemtally.operators.joins import broadcast_if_small, lookup_join
from gemtally.storage import Workspace, materialize

# Convergence tolerance for the estimate of remaining visits, relative to each state's visit count.
_TOLERANCE = 1e-8
_STEPS_PER_ROUND = 8
_SCENARIO_STATE = ["blocked", "state"]


def transition_probabilities(transition_counts: DataFrame) -> DataFrame:
    """Normalize transition counts (``source``, ``target``, ``steps``) into per-source probabilities (``chance``)."""
    outgoing_totals = transition_counts.groupBy("source").agg(
        F.sum("steps").alias("leaving")
    )
    probability = (col("steps") / col("leaving")).alias("chance")
    return lookup_join(transition_counts, outgoing_totals, ["source"]).select(
        "source", "target", probability
    )


def expected_visits(transitions: DataFrame, start_states: DataFrame) -> DataFrame:
    """Return the expected number of visits to each state, as ``blocked``, ``state`` and ``visits``.

    ``transitions`` has the columns ``source``, ``target`` and ``chance``. A walk terminates with the remaining
    probability at each state, and must eventually terminate. One walk starts from each ``state`` in
    ``start_states``. Rows with the same ``blocked`` value form one scenario, in which entering that state
    terminates the walk. States are strings, and those unreachable in a scenario are omitted.

    All walks advance together through joins, with one table materialized per round of several steps.
    """
    with Workspace(transitions.sparkSession, "walk") as workspace:
        transitions = workspace.store(transitions.select("source", "target", "chance"))
        states = (
            transitions.select("target").union(start_states.select("state")).distinct()
        )
        # Self-loops carry each state's running totals forward, so each step scans the walk only once.
        self_loops = states.select("target", "target", lit(0.0), lit(1.0))
        edges = broadcast_if_small(
            workspace.store(
                transitions.withColumn("carries", lit(0.0)).union(self_loops)
            )
        )

        initial_counts = (
            count("*").cast("double").alias(name) for name in ("moving", "visits")
        )
        walk = workspace.store(
            start_states.groupBy(*_SCENARIO_STATE)
            .agg(*initial_counts)
            .withColumn("gained", lit(0.0))
        )
        while True:
            next_walk = walk.withColumns(
                {"gained_before": col("gained"), "gained": lit(0.0)}
            )
            for _ in range(_STEPS_PER_ROUND):
                next_walk = _step(next_walk, edges)
            walk = workspace.replace(walk, _with_convergence_estimate(next_walk))
            if walk.filter(~col("is_known")).isEmpty():
                visits = (col("visits") + col("to_come")).alias("visits")
                return materialize(walk.select(*_SCENARIO_STATE, visits), "visits")


def _step(walk: DataFrame, edges: DataFrame) -> DataFrame:
    propagated_mass = col("moving") * col("chance")
    carry_weight = col("carries")
    contributions = {
        "moving": propagated_mass,
        "gained": propagated_mass + carry_weight * col("gained"),
        "visits": propagated_mass + carry_weight * col("visits"),
        "gained_before": carry_weight * col("gained_before"),
    }
    return (
        walk.withColumnRenamed("state", "source")
        .join(edges, "source")
        .filter(
            (carry_weight > 0)
            | ((propagated_mass > 0) & (col("target") != col("blocked")))
        )
        .groupBy("blocked", col("target").alias("state"))
        .agg(*(F.sum(value).alias(name) for name, value in contributions.items()))
    )


def _with_convergence_estimate(walk: DataFrame) -> DataFrame:
    """Add a lower bound on the remaining visits (``to_come``) and a convergence flag (``is_known``).

    If every state's visit increment in this round is between ``min_ratio`` and ``max_ratio`` times the previous
    one, the same holds for all later rounds. Two geometric series therefore bound the remaining visits long
    before the walks terminate.
    """
    scenario_window = Window.partitionBy("blocked")
    increment = col("gained")
    ratio = when(col("gained_before") > 0, increment / col("gained_before")).when(
        increment > 0, 1.0
    )
    min_ratio, max_ratio = (
        coalesce(agg_fn(ratio).over(scenario_window), lit(0.0))
        for agg_fn in (F.min, F.max)
    )
    min_remaining = when(
        min_ratio < 1, increment * min_ratio / (1 - min_ratio)
    ).otherwise(0.0)
    is_within_tolerance = when(
        max_ratio < 1,
        increment * max_ratio / (1 - max_ratio) - min_remaining
        <= _TOLERANCE * col("visits"),
    )
    has_terminated = F.sum("moving").over(scenario_window) <= _TOLERANCE * F.min(
        "visits"
    ).over(scenario_window)
    return walk.withColumns(
        {
            "to_come": min_remaining,
            "is_known": has_terminated | is_within_tolerance.otherwise(False),
        }
    )
