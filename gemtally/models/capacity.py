"""Model processing latency as a function of input rate and cluster size."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, covar_pop, exp, lit, log

from gemtally.sources.results import read_results
from gemtally.sources.tables import BENCH_RUNS
from gemtally.storage import materialize

# Features whose correlation is within this tolerance of perfect are treated as collinear.
_COLLINEARITY_TOLERANCE = 1e-11


def least_squares_fit(
    df: DataFrame, target: Column, features: Sequence[Column]
) -> Column:
    """Fit a linear regression of ``target`` on ``features`` and return the prediction expression.

    Covariances are computed in a single pass. Features may be constant or collinear, for example when
    only one cluster size was tested.
    """
    variables = [*features, target]
    covariance_expr = array(
        *(array(*(covar_pop(x, y) for y in variables)) for x in features)
    )
    means, covariances = df.agg(array(*map(avg, variables)), covariance_expr).first()
    if means[-1] is None:
        return lit(None).cast("double")
    feature_cov = np.array(covariances)[:, :-1]
    target_cov = np.array(covariances)[:, -1]
    stddevs = np.sqrt(np.diag(feature_cov))
    stddevs[stddevs == 0] = 1
    correlations = feature_cov / np.outer(stddevs, stddevs)
    slopes = (
        np.linalg.lstsq(
            correlations, target_cov / stddevs, rcond=_COLLINEARITY_TOLERANCE
        )[0]
        / stddevs
    )
    return sum(
        (
            (feature - mean) * float(slope)
            for feature, mean, slope in zip(features, means, slopes)
        ),
        lit(means[-1]),
    )


def latency_capacity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each run's processing latency with a power-law model of rate and workers fitted to all runs.

    Use the fit to size a cluster. A ``slowdown`` well above 1 indicates a run that was slower than its
    configuration predicts. Observed latency is the run's geometric mean.
    """
    latency_stats = (
        read_results(spark, data_dir)
        .filter(col("processing_latency") > 0)
        .groupBy("run_id")
        .agg(
            count("*").alias("results"),
            avg(log("processing_latency")).alias("log_latency"),
        )
    )
    run_configs = BENCH_RUNS.read(spark, data_dir).filter(
        (col("target_rate") >= 1) & (col("workers") >= 1)
    )
    runs = materialize(
        latency_stats.join(
            run_configs.select("run_id", "target_rate", "workers"), "run_id"
        ),
        "run-latencies",
    )
    observed = exp("log_latency")
    predicted = exp(
        least_squares_fit(
            runs, col("log_latency"), [log("target_rate"), log("workers")]
        )
    )
    return runs.select(
        "run_id",
        "results",
        observed.alias("observed_s"),
        predicted.alias("predicted_s"),
        (observed / predicted).alias("slowdown"),
    )
