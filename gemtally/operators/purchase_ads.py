"""Left join of purchases to ads on user and pack: unwindowed, windowed, or as a changelog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    every,
    explode,
    greatest,
    inline,
    lit,
    when,
)

from gemtally.functions.columns import record
from gemtally.operators.joins import skew_join
from gemtally.operators.windows import TumblingWindow
from gemtally.sources.activity import USER_AND_PACK, has_user_and_pack

# Changelog row kinds. Each inserts or deletes a single copy of a row.
INSERT, DELETE = "+I", "-D"

PURCHASE_COLUMNS = ["purchase_id", *USER_AND_PACK, "purchase_time", "process_time"]
JOINED_TIMES = ["purchase_time", "process_time", "ad_time", "ad_process_time"]


def join_ads(
    purchases: DataFrame,
    ads: DataFrame,
    window: TumblingWindow | None = None,
    how: str = "left",
) -> DataFrame:
    """Join purchases to ads on user and pack, restricted to the same ``window`` if one is given."""
    window_start = [window.start.alias("window_start")] if window else []
    join_keys = [*USER_AND_PACK, "window_start"] if window else USER_AND_PACK
    joined = skew_join(
        purchases.select(*PURCHASE_COLUMNS, *window_start),
        ads.select(*ad_columns(), *window_start),
        join_keys,
        how,
    )
    return joined.select("purchase_id", "ad_id", *join_keys, *JOINED_TIMES)


def ad_columns() -> list[Column | str]:
    return [
        "ad_id",
        *USER_AND_PACK,
        "ad_time",
        col("process_time").alias("ad_process_time"),
    ]


def join_changes(purchases: DataFrame, ads: DataFrame) -> DataFrame:
    """Return the changelog of the unwindowed join for rows processed in arrival order, ads first on ties.

    No sequential replay is needed: a match is inserted when the later of its two rows arrives, and a
    purchase is unmatched from its arrival until the first ad for its key, if that ad arrives later.
    """
    matched = join_ads(purchases, ads, how="inner").withColumns(
        {
            "change_kind": lit(INSERT),
            "changed_at": greatest("process_time", "ad_process_time"),
        }
    )
    first_ads = (
        ads.filter(has_user_and_pack())
        .groupBy(*USER_AND_PACK)
        .agg(F.min("process_time").alias("first_ad"))
    )
    insert_change = record(change_kind=INSERT, changed_at=col("process_time"))
    delete_change = record(change_kind=DELETE, changed_at=col("first_ad"))
    unmatched = (
        skew_join(
            purchases.select(*PURCHASE_COLUMNS),
            first_ads,
            USER_AND_PACK,
            right_is_unique=True,
        )
        .filter(col("first_ad").isNull() | (col("first_ad") > col("process_time")))
        .select(*PURCHASE_COLUMNS, inline(array(insert_change, delete_change)))
        .filter(col("changed_at").isNotNull())
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def join_delta(
    old_purchases: DataFrame,
    old_ads: DataFrame,
    new_purchases: DataFrame,
    new_ads: DataFrame,
) -> DataFrame:
    """Return the inserts and deletes that incrementally update the join with a batch of new rows.

    Uses a single join that never matches old rows to each other. New purchases join to all ads. Old purchases join
    to the new ads and, if those are the first for their key, to a tombstone that retracts their unmatched row.
    """

    def with_is_new(df: DataFrame, is_new: bool) -> DataFrame:
        return df.withColumn("_is_new", lit(is_new))

    old_ads, new_ads = (
        as_changes(df.select(*ad_columns()), INSERT) for df in (old_ads, new_ads)
    )
    ads_by_key = (
        with_is_new(old_ads, False)
        .union(with_is_new(new_ads, True))
        .groupBy(*USER_AND_PACK)
    )
    new_ad_keys = ads_by_key.agg(every("_is_new").alias("_is_new")).filter("_is_new")
    ad_changes = new_ads.unionByName(
        as_changes(new_ad_keys, DELETE), allowMissingColumns=True
    )
    left = (
        with_is_new(old_purchases, False)
        .unionByName(with_is_new(new_purchases, True))
        .select(*PURCHASE_COLUMNS, "_is_new")
    )
    right = with_is_new(ad_changes, False).unionByName(
        with_is_new(old_ads.union(new_ads), True)
    )
    changes = skew_join(left, right, [*USER_AND_PACK, "_is_new"]).filter(
        "_is_new OR change_kind IS NOT NULL"
    )
    change_kind = coalesce("change_kind", lit(INSERT)).alias("change_kind")
    return changes.select(
        change_kind, "purchase_id", "ad_id", *USER_AND_PACK, *JOINED_TIMES
    )


def as_changes(df: DataFrame, change_kind: str) -> DataFrame:
    return df.select(lit(change_kind).alias("change_kind"), "*")


def change_sign() -> Column:
    """Return 1 for an insert, -1 for a delete and null otherwise."""
    return when(col("change_kind") == INSERT, 1).when(col("change_kind") == DELETE, -1)


def apply_join_changes(changes: DataFrame) -> DataFrame:
    """Return the join result after applying all ``changes``.

    Only unmatched rows are ever deleted, so matched rows, which are the majority, need no shuffle.
    """
    columns = [
        name for name in changes.columns if name not in ("change_kind", "changed_at")
    ]
    is_matched = col("ad_id").isNotNull()
    remaining_unmatched = (
        changes.filter(~is_matched)
        .groupBy(*columns)
        .agg(F.sum(change_sign()).cast("int").alias("copies"))
        .withColumn("copy", explode(array_repeat(lit(True), col("copies"))))
    )
    return (
        changes.filter(is_matched)
        .select(*columns)
        .unionByName(remaining_unmatched.select(*columns))
    )
