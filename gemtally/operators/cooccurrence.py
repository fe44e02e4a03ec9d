"""Co-occurrence counts of buyers for pairs of packs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    expr,
    lit,
    pmod,
    posexplode,
)

from gemtally.functions.numbers import floor_div
from gemtally.operators.joins import skew_join

_MASK_BITS = 64


def shared_buyers(user_packs: DataFrame) -> DataFrame:
    """Count ``buyers_both`` for each (``pack_a``, ``pack_b``) pair with a common buyer, including self-pairs.

    ``user_packs`` must be unique on (``user_id``, ``gem_pack_id``). To avoid enumerating pairs per user,
    each user's packs are encoded as bitmasks of 64 consecutive ids, and the masks of each pack's buyers
    are summed by bit position. This keeps the intermediate row count close to that of ``user_packs``.
    """
    pack_id = col("gem_pack_id")
    pack_bit = call_function(
        "shiftleft", lit(1).cast("long"), pmod(pack_id, lit(_MASK_BITS)).cast("int")
    )
    masks = user_packs.groupBy(
        "user_id", (floor_div(pack_id, _MASK_BITS) * _MASK_BITS).alias("first_pack")
    ).agg(bit_or(pack_bit).alias("mask"))
    counts = array(
        *(expr(f"sum(getbit(mask, {bit_index}))") for bit_index in range(_MASK_BITS))
    )
    return (
        skew_join(
            user_packs.select("user_id", "gem_pack_id"), masks, ["user_id"], "inner"
        )
        .groupBy(pack_id.alias("pack_a"), "first_pack")
        .agg(counts.alias("counts"))
        .select(
            "pack_a", "first_pack", posexplode("counts").alias("place", "buyers_both")
        )
        .filter(col("buyers_both") > 0)
        .select(
            "pack_a", (col("first_pack") + col("place")).alias("pack_b"), "buyers_both"
        )
    )
