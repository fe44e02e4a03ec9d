"""Purchases and ads combined into one user activity dataset, for batch or streaming."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from gemtally.functions.columns import all_not_null
from gemtally.sources.tables import ADS, PURCHASES

PURCHASE, AD = "purchase", "ad"
# Join keys for matching purchases to ads.
USER_AND_PACK = ["user_id", "gem_pack_id"]


def is_purchase() -> Column:
    return col("kind") == PURCHASE


def is_ad() -> Column:
    return col("kind") == AD


def has_user_and_pack() -> Column:
    return all_not_null(*USER_AND_PACK)


def kind_counts() -> list[Column]:
    """Return aggregate expressions that count the ``purchases`` and ``ads`` in activity rows."""
    return [count_if(is_purchase()).alias("purchases"), count_if(is_ad()).alias("ads")]


def union_activity(purchases: DataFrame, ads: DataFrame) -> DataFrame:
    """Union purchases and ads as kind, record_id, user_id, gem_pack_id, price, event_time and process_time."""

    def to_activity_schema(df: DataFrame, kind: str, price: Column) -> DataFrame:
        return df.select(
            lit(kind).alias("kind"),
            col(f"{kind}_id").alias("record_id"),
            *USER_AND_PACK,
            price.alias("price"),
            col(f"{kind}_time").alias("event_time"),
            "process_time",
        )

    null_price = lit(None).cast("double")
    return to_activity_schema(purchases, PURCHASE, col("price")).unionByName(
        to_activity_schema(ads, AD, null_price)
    )


def filter_by_kind(activity: DataFrame, kind: str) -> DataFrame:
    """Filter activity to one kind and restore the id and event time column names of its source table."""
    column_mapping = {"record_id": f"{kind}_id", "event_time": f"{kind}_time"}
    return activity.filter(col("kind") == kind).withColumnsRenamed(column_mapping)


def read_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_activity(PURCHASES.read(spark, data_dir), ADS.read(spark, data_dir))


ACTIVITY_SQL = """
SELECT 'purchase' AS kind, purchase_id AS record_id, user_id, gem_pack_id, price,
       purchase_time AS event_time, process_time
FROM purchases
UNION ALL
SELECT 'ad', ad_id, user_id, gem_pack_id, NULL, ad_time, process_time FROM ads
"""

REVENUE_SQL = "coalesce(sum(price) FILTER (isfinite(price)), 0)"
