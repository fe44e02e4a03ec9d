"""Latency reports for load test results."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    every,
    floor,
    inline,
    lag,
    lit,
    regr_slope,
    struct,
    when,
)

from gemtally.functions.columns import all_not_null, record
from gemtally.functions.times import WINDOW_SECONDS
from gemtally.operators.joins import lookup_join
from gemtally.operators.quantiles import percentile, with_ranks
from gemtally.operators.sequences import (
    WHOLE_GROUP,
    Previous,
    Sequences,
    position,
    running_count,
)
from gemtally.sources.results import RESULTS_SQL, read_results
from gemtally.sources.tables import BENCH_RUNS
from gemtally.storage import materialize

RUN_CONFIG_COLUMNS = ["workers", "target_rate", "build_no"]
TIMELINE_STEP_S = 20
# Minimum duration for a run to be evaluated, and maximum latency slope (seconds per second) to count as sustained.
SHORTEST_JUDGED_RUN_S, SUSTAINED_SLOPE = 20, 0.05
# A build has regressed if its p95 latency exceeds the previous build's p95 multiplied by this factor.
REGRESSION_FACTOR = 1.2


def _materialize_results(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Materialize decoded results so that multi-pass reports decode them only once."""
    return materialize(
        read_results(spark, data_dir).select("run_id", "line_no", *columns), "results"
    )


def _read_run_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        BENCH_RUNS.read(spark, data_dir)
        .filter(all_not_null(*RUN_CONFIG_COLUMNS))
        .select("run_id", *RUN_CONFIG_COLUMNS)
    )


def find_spike_episodes(results: DataFrame, above_s: float) -> DataFrame:
    """Group consecutive results with event-time latency over ``above_s`` into episodes per run and pack."""

    def is_spike(latency_col: str) -> Column:
        return coalesce(col(latency_col) > above_s, lit(False))

    ordered = (
        Sequences.of(
            results, ["run_id", "gem_pack_id"], ["end_s", "file_name", "line_no"]
        )
        .scan(
            place=position(),
            length=running_count(span=WHOLE_GROUP),
            latency_before=Previous("event_latency"),
        )
        .scan(
            episode_no=running_count(
                is_spike("event_latency") & ~is_spike("latency_before")
            )
        )
    )
    return (
        ordered.rows.filter(is_spike("event_latency"))
        .groupBy("run_id", "gem_pack_id", "episode_no")
        .agg(
            F.min("end_s").alias("first_end_s"),
            F.max("end_s").alias("last_end_s"),
            count("*").alias("results"),
            F.max("event_latency").alias("peak_s"),
            every(col("place") < col("length")).alias("recovered"),
        )
    )


def run_latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, mean, exact percentiles and maximum latency for each load test run.

    Returns one row per run and metric (event or processing). Percentiles use the nearest-rank method:
    the smallest latency with at least that fraction of results at or below it.
    """
    metrics = (
        record(metric=metric, latency=col(f"{metric}_latency"))
        for metric in ("event", "processing")
    )
    results = _materialize_results(
        spark, data_dir, "event_latency", "processing_latency"
    )
    latencies = results.select("run_id", "line_no", inline(array(*metrics)))
    return (
        with_ranks(latencies, ["run_id", "metric"], "latency")
        .groupBy("run_id", "metric")
        .agg(
            count("*").alias("results"),
            F.min("latency").alias("min_s"),
            avg("latency").alias("mean_s"),
            *(
                percentile("latency", percent).alias(f"p{percent}_s")
                for percent in (50, 95, 99)
            ),
            F.max("latency").alias("max_s"),
        )
    )


def run_latency_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report event-time latency, processing latency and the slowest pack per run in 20-second buckets.

    Helps distinguish warm-up from overload. Buckets start at the run's first result, and the slowest pack
    is the one with the highest processing latency.
    """
    results = _materialize_results(
        spark, data_dir, "gem_pack_id", "end_s", "event_latency", "processing_latency"
    )
    run_starts = results.groupBy("run_id").agg(F.min("end_s").alias("start_s"))
    slowest_pack_id = F.min(struct(-col("processing_latency"), "gem_pack_id"))[
        "gem_pack_id"
    ]
    return (
        lookup_join(results, run_starts, ["run_id"])
        .groupBy(
            "run_id",
            floor((col("end_s") - col("start_s")) / TIMELINE_STEP_S).alias("step_no"),
        )
        .agg(
            count("*").alias("results"),
            avg("event_latency").alias("mean_event_s"),
            F.max("event_latency").alias("max_event_s"),
            avg("processing_latency").alias("mean_processing_s"),
            slowest_pack_id.alias("slowest_pack_id"),
        )
    )


def sustainable_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the highest sustained rate below the lowest failed rate for each build and cluster size.

    Measures a build's capacity. A run is sustained if its event-time latency grows by at most
    0.05 seconds per second. Runs that are too short or have an incomplete configuration are excluded.
    """
    eligible_runs = (
        read_results(spark, data_dir)
        .groupBy("run_id")
        .agg(
            regr_slope("event_latency", "end_s").alias("slope"),
            (F.max("end_s") - F.min("end_s")).alias("length_s"),
        )
        .filter(col("length_s") >= SHORTEST_JUDGED_RUN_S)
    )
    run_counts = (
        eligible_runs.join(_read_run_configs(spark, data_dir), "run_id")
        .groupBy(*RUN_CONFIG_COLUMNS)
        .agg(
            count("*").alias("runs"),
            count_if(col("slope") <= SUSTAINED_SLOPE).alias("sustained"),
        )
    )
    rate = col("target_rate")
    failed_rate = col("failed_rate")
    min_failed_rate = F.min(when(col("sustained") < col("runs"), rate))
    return (
        run_counts.withColumn(
            "failed_rate",
            min_failed_rate.over(Window.partitionBy("build_no", "workers")),
        )
        .groupBy("build_no", "workers")
        .agg(
            F.sum("runs").alias("runs"),
            F.sum("sustained").alias("sustained_runs"),
            F.min(failed_rate).alias("lowest_failed_rate"),
            F.max(when(failed_rate.isNull() | (rate < failed_rate), rate)).alias(
                "sustainable_rate"
            ),
        )
    )


def latency_spike_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find episodes where a pack's event-time latency exceeded one window length, and flag whether it recovered.

    An episode that never ``recovered`` indicates overload; short episodes suggest pauses such as garbage
    collection.
    """
    results = _materialize_results(
        spark, data_dir, "file_name", "gem_pack_id", "end_s", "event_latency"
    )
    return find_spike_episodes(results, above_s=WINDOW_SECONDS)


def build_latency_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each build's p95 event-time latency with the previous build's under the same load.

    A build has ``regressed`` if its p95 is more than 20% higher than that of the previous build tested with
    the same worker count and target rate. Runs with the same configuration are pooled.
    """
    results = _materialize_results(spark, data_dir, "event_latency")
    results_with_config = lookup_join(
        results, _read_run_configs(spark, data_dir), ["run_id"], "inner"
    )
    build_window = Window.partitionBy("workers", "target_rate").orderBy("build_no")
    return (
        with_ranks(results_with_config, RUN_CONFIG_COLUMNS, "event_latency")
        .groupBy(*RUN_CONFIG_COLUMNS)
        .agg(
            count_distinct("run_id").alias("runs"),
            percentile("event_latency", 95).alias("p95_s"),
        )
        .withColumns(
            {
                f"previous_{name}": lag(name).over(build_window)
                for name in ("build_no", "p95_s")
            }
        )
        .withColumn(
            "regressed", col("p95_s") > REGRESSION_FACTOR * col("previous_p95_s")
        )
    )


RUN_LATENCY_SUMMARY_SQL = f"""
SELECT run_id, metric, count(*) AS results, min(latency) AS min_s, avg(latency) AS mean_s,
       list_sort(list(latency))[(count(*) * 50 + 99) // 100] AS p50_s,
       list_sort(list(latency))[(count(*) * 95 + 99) // 100] AS p95_s,
       list_sort(list(latency))[(count(*) * 99 + 99) // 100] AS p99_s, max(latency) AS max_s
FROM (SELECT run_id, unnest(['event', 'processing']) AS metric, unnest([event_latency, processing_latency]) AS latency
      FROM ({RESULTS_SQL}))
GROUP BY ALL
"""

RUN_LATENCY_TIMELINE_SQL = f"""
SELECT run_id, step_no, count(*) AS results, avg(event_latency) AS mean_event_s, max(event_latency) AS max_event_s,
       avg(processing_latency) AS mean_processing_s,
       first(gem_pack_id ORDER BY processing_latency DESC, gem_pack_id) AS slowest_pack_id
FROM (SELECT *, floor((end_s - min(end_s) OVER (PARTITION BY run_id)) / 20)::BIGINT AS step_no FROM ({RESULTS_SQL}))
GROUP BY ALL
"""

SUSTAINABLE_RATE_SQL = f"""
WITH judged AS (
    SELECT build_no, workers, target_rate, regr_slope(event_latency, end_s) <= 0.05 AS sustained
    FROM ({RESULTS_SQL}) JOIN bench_runs USING (run_id)
    WHERE build_no IS NOT NULL AND workers IS NOT NULL AND target_rate IS NOT NULL
    GROUP BY run_id, build_no, workers, target_rate HAVING max(end_s) - min(end_s) >= 20)
SELECT build_no, workers, count(*) AS runs, count(*) FILTER (sustained) AS sustained_runs, lowest_failed_rate,
       max(target_rate) FILTER (sustained AND (target_rate >= lowest_failed_rate) IS NOT TRUE) AS sustainable_rate
FROM (SELECT *, min(target_rate) FILTER (NOT sustained) OVER (PARTITION BY build_no, workers) AS lowest_failed_rate
      FROM judged)
GROUP BY ALL
"""

LATENCY_SPIKE_EPISODES_SQL = f"""
SELECT run_id, gem_pack_id, row_number() OVER (PARTITION BY run_id, gem_pack_id ORDER BY calm_so_far) AS episode_no,
       min(end_s) AS first_end_s, max(end_s) AS last_end_s, count(*) AS results, max(event_latency) AS peak_s,
       calm_so_far < calm_in_all AS recovered
FROM (SELECT *, count(*) FILTER (event_latency <= 4) OVER (pack ORDER BY end_s, file_name, line_no) AS calm_so_far,
             count(*) FILTER (event_latency <= 4) OVER pack AS calm_in_all
      FROM ({RESULTS_SQL}) WINDOW pack AS (PARTITION BY run_id, gem_pack_id))
WHERE event_latency > 4 GROUP BY run_id, gem_pack_id, calm_so_far, calm_in_all
"""

BUILD_LATENCY_COMPARISON_SQL = f"""
SELECT *, lag(build_no) OVER builds AS previous_build_no, lag(p95_s) OVER builds AS previous_p95_s,
       p95_s > 1.2 * previous_p95_s AS regressed
FROM (SELECT workers, target_rate, build_no, count(DISTINCT run_id) AS runs,
             list_sort(list(event_latency))[(count(*) * 95 + 99) // 100] AS p95_s
      FROM ({RESULTS_SQL}) JOIN bench_runs USING (run_id)
      WHERE build_no IS NOT NULL AND workers IS NOT NULL AND target_rate IS NOT NULL GROUP BY ALL)
WINDOW builds AS (PARTITION BY workers, target_rate ORDER BY build_no)
"""
