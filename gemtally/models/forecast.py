"""Day-ahead forecasts of hourly revenue per pack."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    sequence,
    timestamp_seconds,
    try_divide,
    when,
)

from gemtally.functions.numbers import finite_or_null, finite_sum
from gemtally.functions.times import DAY, HOUR, period_index, utc_hour_of_day
from gemtally.sources.tables import GEM_PACKS, PURCHASES


def forecast_day(
    purchases: DataFrame, catalogue: DataFrame, first_day: int, target_day: int
) -> DataFrame:
    """Forecast hourly revenue for ``target_day`` from the history since ``first_day`` (both in epoch days).

    A pack's hourly means are noisy. Scaling the daily seasonality of all packs to the pack's level gives a
    stable pooled estimate, but misses pack-specific seasonality. The forecast shrinks the hourly means toward
    the pooled estimate by the fraction of their squared deviation that day-to-day variance explains.
    """
    num_days = max(target_day - first_day, 1)
    revenue = col("revenue")
    training_revenue = when(col("day").between(first_day, target_day - 1), revenue)
    hour = utc_hour_of_day("process_time").alias("hour")
    day = period_index("process_time", DAY).alias("day")
    hourly_stats = (
        purchases.groupBy("gem_pack_id", hour, day)
        .agg(finite_sum("price").alias("revenue"))
        .groupBy("gem_pack_id", "hour")
        .agg(
            F.sum(when(col("day") == target_day, revenue)).alias("actual"),
            (F.sum(training_revenue) / num_days).alias("mean"),
            (F.sum(training_revenue * training_revenue) / num_days).alias(
                "mean_square"
            ),
        )
    )
    pack_hours = catalogue.select(
        "gem_pack_id", explode(sequence(lit(0), lit(23))).alias("hour")
    )
    pack_window = Window.partitionBy("gem_pack_id")
    hourly_mean = greatest("mean", lit(0.0))
    seasonality = try_divide("all_packs", F.sum("all_packs").over(pack_window))
    sampling_variance = try_divide(
        F.sum(col("mean_square") - col("mean") ** 2).over(pack_window),
        lit(num_days - 1),
    )
    # Variance can't be estimated from a single day, so fall back to weighting both estimates equally.
    shrinkage = coalesce(
        try_divide(
            sampling_variance,
            F.sum((hourly_mean - col("common")) ** 2).over(pack_window),
        ),
        lit(0.5),
    )
    forecast = hourly_mean + least(shrinkage, lit(1.0)) * (col("common") - hourly_mean)
    return (
        pack_hours.join(hourly_stats, pack_hours.columns, "left")
        .fillna(0.0)
        .withColumn("all_packs", F.sum(hourly_mean).over(Window.partitionBy("hour")))
        .withColumn(
            "common",
            F.sum(hourly_mean).over(pack_window) * coalesce(seasonality, lit(0.0)),
        )
        .select(
            "gem_pack_id",
            timestamp_seconds(col("hour").cast("long") * HOUR + target_day * DAY).alias(
                "hour_start"
            ),
            "actual",
            greatest(finite_or_null(forecast), lit(0.0)).alias("forecast"),
        )
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual revenue for the last day in the data, training on the preceding days.

    Every catalogue pack has a row for each of the 24 hours. Use this backtest to gauge the accuracy
    of the next day's forecast.
    """
    purchases = PURCHASES.read(spark, data_dir)
    day = period_index("process_time", DAY)
    first_day, last_day = purchases.agg(F.min(day), F.max(day)).first()
    forecast = forecast_day(
        purchases, GEM_PACKS.read(spark, data_dir), first_day or 0, last_day or 0
    )
    return forecast.filter(lit(last_day is not None))
