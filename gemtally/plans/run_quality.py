"""Completeness checks for the collected output of load tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from gemtally.functions.numbers import floor_div
from gemtally.functions.times import WINDOW_SECONDS
from gemtally.operators.purchase_ads import change_sign
from gemtally.plans.results import RESULT_WINDOW_REFOLD_SQL, result_window_refold
from gemtally.sources.tables import JOIN_CHANGES


def window_firing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the windows that fired, fired more than once, or never fired, per aggregation run and pack.

    An unfired window counts toward ``silent_windows`` if it lies between the pack's first and last window in the run.
    """
    expected_windows = (
        floor_div(F.max("window_start_s") - F.min("window_start_s"), WINDOW_SECONDS) + 1
    )
    return (
        result_window_refold(spark, data_dir)
        .groupBy("run_id", "gem_pack_id")
        .agg(
            count("*").alias("fired_windows"),
            count_if(col("firings") > 1).alias("refired_windows"),
            (expected_windows - count("*")).alias("silent_windows"),
            F.max(col("last_end_s") - col("window_start_s") - WINDOW_SECONDS).alias(
                "longest_overrun_s"
            ),
        )
    )


def changelog_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, deletes, and malformed, duplicate or missing changelog records per join run.

    Missing records are detected as gaps in ``change_no``, so losses at either end of a log are undetectable.
    """
    sign, change_count = col("sign"), count("*")
    return (
        JOIN_CHANGES.read(spark, data_dir)
        .groupBy("run_id", "change_no", change_sign().alias("sign"))
        .agg(count("*").alias("deliveries"))
        .groupBy("run_id")
        .agg(
            count_if(sign > 0).alias("inserts"),
            count_if(sign < 0).alias("deletes"),
            count_if(sign.isNull()).alias("garbled"),
            (F.sum("deliveries") - change_count).alias("repeated"),
            (F.max("change_no") - F.min("change_no") + 1 - change_count).alias("lost"),
        )
        .withColumn("is_intact", col("garbled") + col("lost") == 0)
    )


WINDOW_FIRING_AUDIT_SQL = f"""
SELECT run_id, gem_pack_id, count(*) AS fired_windows, count(*) FILTER (firings > 1) AS refired_windows,
       coalesce(sum(skipped), 0)::BIGINT AS silent_windows, max(last_end_s - window_start_s - 4) AS longest_overrun_s
FROM (SELECT *, (window_start_s - lag(window_start_s) OVER pack) // 4 - 1 AS skipped
      FROM ({RESULT_WINDOW_REFOLD_SQL}) WINDOW pack AS (PARTITION BY run_id, gem_pack_id ORDER BY window_start_s))
GROUP BY ALL
"""

CHANGELOG_DELIVERY_AUDIT_SQL = """
SELECT run_id, count(DISTINCT change_no) FILTER (change_kind = '+I') AS inserts,
       count(DISTINCT change_no) FILTER (change_kind = '-D') AS deletes,
       count(DISTINCT change_no) - inserts - deletes AS garbled, count(*) FILTER (step = 0) AS repeated,
       coalesce(sum(step - 1) FILTER (step > 1), 0)::BIGINT AS lost, garbled + lost = 0 AS is_intact
FROM (SELECT *, change_no - lag(change_no) OVER (PARTITION BY run_id ORDER BY change_no) AS step FROM join_changes)
GROUP BY run_id
"""
